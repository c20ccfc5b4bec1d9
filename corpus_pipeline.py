"""Preparing a text corpus for training: five stages from raw documents to token digests.

Each stage takes (spark, docs, data_dir) and returns a DataFrame that is
written as Parquet and read again as the next stage's `docs`. All but the last
return the columns of `documents`.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpath.llm import jobs, language, mixing, simhash, toxicity
from clickpath.session import output_root


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that score below the toxicity threshold; what counts as an insult is learned from `labels`."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where(~jobs.held_out())
    scored = toxicity.with_toxicity(docs, toxicity.learn_insults(docs, labels), out="_toxicity")
    return scored.where(F.col("_toxicity") < toxicity.THRESHOLD).drop("_toxicity")


def drop_unknown_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose language can be told: their text has letters."""
    model = language.fit(docs.where(~jobs.held_out()))
    if not model.languages:  # nothing to learn from, and every text would be of unknown language
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = language.with_language(docs, model, lang="_lang", score="_score")
    return found.where(F.col("_lang") != language.UNKNOWN).drop("_lang", "_score")


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of every group of near-duplicates."""
    return simhash.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as a mix of the sources by target weights takes them."""
    return mixing.mix(docs)


def encode_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token count and digests of every document's encoding."""
    return jobs.encode_with_digests(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("language", drop_unknown_language),
    ("near_duplicates", drop_near_copies),
    ("mixing", mix_sources),
    ("encoding", encode_texts),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to `documents`; each stage's result is kept in a new folder under the output root."""
    root = output_root(spark, f"corpus/{uuid.uuid4().hex}")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{root}/{name}")
        docs = spark.read.parquet(f"{root}/{name}")
    return docs
