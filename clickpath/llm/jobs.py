"""The operators applied to whole tables of a data folder, with their production parameters.

Every function takes (spark, data_dir) and returns one row per row of its
table. Learned operators leave out a quarter of the documents, by a checksum of
their ids, on which their accuracy can be measured.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpath.llm import (alignment, bpe, html, language, mixing, phrases, quality, simhash, topk, toxicity, urls,
                           vectors)
from clickpath.llm.batches import stored

HOST_RULES = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
              ("net", "/es/", "block"), ("net", "/fr/", "block")]


def _read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def held_out(id_col: str = "doc_id") -> Column:
    """True for the quarter of the documents that nothing is learned from."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 4 == 2, F.lit(False))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 5 rows of highest integer inner product with every fiftieth embedding."""
    rows = _read(spark, data_dir, "embeddings").select("vec_id", F.when(
        vectors.is_finite("embedding"),
        F.transform("embedding", lambda x: F.floor(x.cast("double") * 256))).alias("vector"))
    return topk.top_k(rows, F.col("vec_id") % 50 == 0)


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document."""
    docs = _read(spark, data_dir, "documents")
    labels = _read(spark, data_dir, "labels").where(~held_out())
    scored = toxicity.with_toxicity(docs.select("doc_id", "text"), toxicity.learn_insults(docs, labels), out="score")
    return scored.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document."""
    docs = _read(spark, data_dir, "documents")
    found = language.with_language(docs.select("doc_id", "text"), language.fit(docs.where(~held_out())), score="score")
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document a mix of all sources takes."""
    plan = mixing.schedule(_read(spark, data_dir, "documents"))
    return plan.select(F.col("id").alias("doc_id"), "size", "source_size", "target",
                       (F.col("size") * F.col("taken_copies")).alias("taken"))


def filtered_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict of the host rules on every page's URL."""
    rules = spark.createDataFrame(HOST_RULES, "host string, path string, verdict string")
    return urls.judge_urls(_read(spark, data_dir, "pages"), rules)


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of every embedding."""
    return vectors.near_duplicate_vectors(_read(spark, data_dir, "embeddings"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    groups = simhash.near_duplicate_groups(_read(spark, data_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page."""
    pages = html.extract_main_text(_read(spark, data_dir, "pages"), out="text")
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def encoded_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    return encode_with_digests(_read(spark, data_dir, "documents"), tokenizer_dir)


def encode_with_digests(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    definition = bpe.read_definition(os.path.join(folder, "word_bpe_49k.json"))
    encoded = bpe.with_decoded(bpe.encode(docs, definition), definition)
    return encoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                          F.sha2("ids", 256).alias("ids_sha256"),
                          F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def aligned_tokenizers(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of two tokenizers overlap in every document, and how common their linked pairs are."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    tokenizers = [alignment.read_tokenizer(os.path.join(folder, name)) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    aligned = alignment.align(_read(spark, data_dir, "documents"), *tokenizers).withColumn("groups", digest)
    counted = alignment.with_link_counts(stored(aligned), "groups")
    return counted.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum",
                          F.col("groups").alias("groups_sha256"))


def judged_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of every document that the quality rules look at, and their verdict."""
    judged = quality.with_quality(_read(spark, data_dir, "documents").select("doc_id", "text"))
    words, again = F.col("quality.n_words"), F.col("quality.n_repeat_words")
    failed = (words < 10) | (100 * again > 20 * words)
    return judged.select("doc_id", *[f"quality.{c}" for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
                         failed.alias("base_failed"), (F.col("kept") & ~failed).alias("kept"), "broken_rules")


def strongest_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 strongest collocations of every language."""
    return phrases.collocations(_read(spark, data_dir, "documents"))
