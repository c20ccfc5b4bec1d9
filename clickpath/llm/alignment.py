"""Alignment of two tokenizers over the same texts by merge-path partitioning.

Both tokenizers cut a text's bytes; the sorted ends of their tokens are merged.
Every stretch between neighbouring ends lies in one token of each side, which
gives one link, and where both sides end a token, a group ends.

The merging of a long text is divided into pieces of equal work: a binary
search on each diagonal (so many ends of both sides together) finds how far
either side has come there. Pieces know nothing of each other. They emit their
overlaps, and only the open group at each border is stitched afterwards.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from clickpath.llm.batches import bound_batches, stored

PIECE_ENDS, TEXTS_AT_ONCE = 32_768, 256
KNOWN_PAIRS = 2 ** 20
# How the byte-level tokenizer splits text before merging.
SPLITS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class Vocabulary(NamedTuple):
    """A tokenizer that sees every text behind one space: `encode` gives the ids, `pieces` the bytes of each id."""

    encode: Callable[[list[str]], list[list[int]]]
    pieces: list[bytes]


def _byte_level(definition: bytes) -> Vocabulary:
    """Byte-level BPE from a definition in JSON; strings of special tokens are plain text."""
    parts = json.loads(definition)
    # Visible characters stand for the byte of their own number, those from 256 on for the other bytes in order.
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in visible]
    byte_of = {chr(b): b for b in visible} | {chr(256 + n): b for n, b in enumerate(others)}
    special = {t["id"] for t in parts["added_tokens"]}
    ranks = {bytes(byte_of[c] for c in token): n for token, n in parts["model"]["vocab"].items() if n not in special}
    tokenizer = tiktoken.Encoding("byte level", pat_str=SPLITS, mergeable_ranks=ranks, special_tokens={})
    pieces = [b""] * (max(ranks.values()) + 1)
    for piece, n in ranks.items():
        pieces[n] = piece
    return Vocabulary(lambda texts: [tokenizer.encode_ordinary(" " + text) for text in texts], pieces)


def _pieces(model: bytes) -> Vocabulary:
    """A sentencepiece model, which puts the space before the text itself."""
    tokenizer = SentencePieceProcessor(model_proto=model)
    piece = lambda n: (bytes([int(tokenizer.id_to_piece(n)[3:5], 16)]) if tokenizer.is_byte(n)
                       else tokenizer.id_to_piece(n).replace("▁", " ").encode())
    return Vocabulary(lambda texts: tokenizer.encode(texts, num_threads=1),
                      [piece(n) for n in range(tokenizer.get_piece_size())])


@lru_cache(maxsize=2)
def _vocabulary(content: bytes) -> tuple[Vocabulary, np.ndarray, np.ndarray]:
    """The tokenizer with the byte length of each id, and each id in decimal digits before a comma, a bar and a semicolon."""
    known = _byte_level(content) if content[:1] == b"{" else _pieces(content)
    digits = np.array([[f"{n}{mark}" for n in range(len(known.pieces))] for mark in ",|;"], object)
    return known, np.array([len(p) for p in known.pieces]), digits


class Tokens(NamedTuple):
    ids: np.ndarray
    ends: np.ndarray


def tokens_of(content: bytes, texts: list[str]) -> list[Tokens | None]:
    """Token ids and the byte offsets of their ends; None if the tokens don't spell the text behind a space."""
    known, lengths, _ = _vocabulary(content)
    out = []
    for text, ids in zip(texts, known.encode(texts)):
        spelled = b"".join(map(known.pieces.__getitem__, ids)) == b" " + text.encode()
        ids = np.array(ids, np.int64)
        out.append(Tokens(ids, np.cumsum(lengths[ids])) if spelled else None)
    return out


def split_at(a: np.ndarray, b: np.ndarray, diagonal: int) -> tuple[int, int]:
    """How many ends of `a` and `b` come first in merged order, `diagonal` of them together; a shared end stays whole."""
    low, high = max(0, diagonal - len(b)), min(diagonal, len(a))
    while low < high:
        middle = (low + high) // 2
        if a[middle] <= b[diagonal - middle - 1]:
            low = middle + 1
        else:
            high = middle
    i, j = low, diagonal - low
    return i, j + bool(i and j < len(b) and a[i - 1] == b[j])


def cut(a: Tokens, b: Tokens, size: int = PIECE_ENDS) -> Iterator[tuple[Tokens, Tokens, int, int]]:
    """Pieces of about `size` ends: the tokens of both sides that end there, followed by the ones that only begin."""
    borders = [split_at(a.ends, b.ends, d) for d in range(0, len(a.ids) + len(b.ids), size)]
    borders.append((len(a.ids), len(b.ids)))
    for (i, j), (k, m) in zip(borders, borders[1:]):
        yield Tokens(a.ids[i:k + 1], a.ends[i:k + 1]), Tokens(b.ids[j:m + 1], b.ends[j:m + 1]), k - i, m - j


class Overlaps(NamedTuple):
    """What a piece finds: id pairs with their numbers of links, groups, and the text of the groups.

    `first` are the ids up to the first shared end, `last` those after the last one. Without a shared end, all are `first`.
    """

    pairs: np.ndarray
    times: np.ndarray
    n_groups: int
    first: tuple[str, str]
    middle: str
    last: tuple[str, str]


def overlaps(a: Tokens, b: Tokens, n_a: int, n_b: int, digits_a: np.ndarray, digits_b: np.ndarray) -> Overlaps:
    """Links and groups of one piece, of whose tokens the first `n_a` and `n_b` end in it."""
    ends = np.concatenate([a.ends[:n_a], b.ends[:n_b]])
    ends.sort(kind="stable")
    ends = ends[np.append(ends[1:] != ends[:-1], True)] if len(ends) else ends
    in_a, in_b = np.searchsorted(a.ends, ends), np.searchsorted(b.ends, ends)
    pairs, times = np.unique(a.ids[in_a] << 32 | b.ids[in_b], return_counts=True)
    shared = (a.ends[in_a] == ends) & (b.ends[in_b] == ends)
    upto_a, upto_b = in_a[shared] + 1, in_b[shared] + 1
    join = lambda digits, ids: "".join(digits[0][ids].tolist())
    if not len(upto_a):
        return Overlaps(pairs, times, 0, (join(digits_a, a.ids[:n_a]), join(digits_b, b.ids[:n_b])), "", ("", ""))
    # Between the first and the last shared end, the groups' ids stand in their final order at once.
    sizes_a, sizes_b = np.diff(upto_a), np.diff(upto_b)
    words = np.empty(upto_a[-1] - upto_a[0] + upto_b[-1] - upto_b[0], object)
    for ids, upto, sizes, before, digits, mark in ((a.ids, upto_a, sizes_a, upto_b[:-1] - upto_b[0], digits_a, 1),
                                                   (b.ids, upto_b, sizes_b, upto_a[1:] - upto_a[0], digits_b, 2)):
        marks = np.zeros(upto[-1] - upto[0], np.int64)
        marks[upto[1:] - upto[0] - 1] = mark
        words[np.arange(len(marks)) + np.repeat(before, sizes)] = digits[marks, ids[upto[0]:upto[-1]]]
    return Overlaps(pairs, times, len(upto_a), (join(digits_a, a.ids[:upto_a[0]]), join(digits_b, b.ids[:upto_b[0]])),
                    "".join(words.tolist()), (join(digits_a, a.ids[upto_a[-1]:n_a]), join(digits_b, b.ids[upto_b[-1]:n_b])))


def stitch(pieces: list[Overlaps]) -> tuple[np.ndarray, np.ndarray, int, str]:
    """Id pairs, their numbers of links, the number of groups and the groups' text of neighbouring pieces together."""
    text, open_a, open_b = [], "", ""
    for piece in pieces:
        open_a, open_b = open_a + piece.first[0], open_b + piece.first[1]
        if piece.n_groups:
            text += [open_a[:-1], "|", open_b[:-1], ";", piece.middle]
            open_a, open_b = piece.last
    pairs, times = pieces[0].pairs, pieces[0].times
    if len(pieces) > 1:
        pairs, at = np.unique(np.concatenate([p.pairs for p in pieces]), return_inverse=True)
        times = np.bincount(at, np.concatenate([p.times for p in pieces])).astype(np.int64)
    return pairs, times, sum(p.n_groups for p in pieces), "".join(text)[:-1]


def read_tokenizer(path: str) -> bytes:
    """A tokenizer file's content; read once and sent to the tasks, which need not see the file."""
    with open(path, "rb") as file:
        return file.read()


ALIGNED = "n_a long, n_b long, n_groups long, groups string, pairs array<long>, times array<int>"
PIECE = "a_ids array<long>, a_ends array<long>, b_ids array<long>, b_ends array<long>, n_a long, n_b long"
FOUND = "pairs array<long>, times array<int>, n_groups long, first_a string, first_b string, middle string, last_a string, last_b string"


def align(docs: DataFrame, tokenizer_a: bytes, tokenizer_b: bytes, id_col: str = "doc_id", text_col: str = "text",
          long_chars: int = 50_000, piece_ends: int = PIECE_ENDS) -> DataFrame:
    """(id, n_a, n_b, n_groups, groups, pairs, times) for every row.

    `groups` lists the ids between ends that both sides share, `a1,a2|b1;a3|b2,b3`. `pairs` holds each linked pair of ids
    once, the id of side A in the upper 32 bits, and `times` how many links of the text join it. Both tokenizers see the
    text behind one space. NULL and empty texts, and those that a tokenizer doesn't spell exactly, have no tokens.
    Repeated rows come back as often as they went in. Other columns are not read.
    """
    spark = docs.sparkSession
    bound_batches(spark)
    shared = spark.sparkContext.broadcast((tokenizer_a, tokenizer_b))
    texts = docs.select(F.col(id_col).alias("_id"), F.coalesce(F.col(text_col), F.lit("")).alias("_text"))
    kind = texts.schema["_id"].dataType.simpleString()
    digits = lambda: [_vocabulary(content)[2] for content in shared.value]

    def both(texts: list[str]) -> Iterator[tuple[Tokens, Tokens] | None]:
        for a, b in zip(*(tokens_of(content, texts) for content in shared.value)):
            yield (a, b) if a and b and len(a.ids) > 0 and len(b.ids) > 0 else None

    @F.pandas_udf(ALIGNED)
    def align_short(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), TEXTS_AT_ONCE):
                texts, rows = batch.iloc[at:at + TEXTS_AT_ONCE].tolist(), []
                for text, tokens in zip(texts, both(texts)):
                    if not text or not tokens:
                        rows.append((0, 0, 0, "", [], []))
                        continue
                    pairs, times, n, groups = stitch([overlaps(*p, *digits()) for p in cut(*tokens, piece_ends)])
                    rows.append((len(tokens[0].ids), len(tokens[1].ids), n, groups, pairs, times))
                yield pd.DataFrame(rows, columns=["n_a", "n_b", "n_groups", "groups", "pairs", "times"])

    def cut_long(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row_id, key, text in zip(batch["_id"], batch["_key"], batch["_text"]):
                tokens = next(both([text])) or (Tokens(np.zeros(0, np.int64), np.zeros(0, np.int64)),) * 2
                for at, (a, b, n_a, n_b) in enumerate(cut(*tokens, piece_ends) if len(tokens[0].ids) else [(*tokens, 0, 0)]):
                    yield pd.DataFrame([(row_id, key, at, *a, *b, n_a, n_b)], columns=[
                        "_id", "_key", "at", "a_ids", "a_ends", "b_ids", "b_ends", "n_a", "n_b"])

    @F.pandas_udf(FOUND)
    def align_piece(pieces: pd.DataFrame) -> pd.DataFrame:
        found = [overlaps(Tokens(p.a_ids, p.a_ends), Tokens(p.b_ids, p.b_ends), p.n_a, p.n_b, *digits())
                 for p in pieces.itertuples()]
        return pd.DataFrame([(f.pairs, f.times, f.n_groups, *f.first, f.middle, *f.last) for f in found],
                            columns=[c.split()[0] for c in FOUND.split(", ")])

    def stitch_text(rows: pd.DataFrame) -> pd.DataFrame:
        copies = int((rows["at"] == 0).sum())
        rows = rows.drop_duplicates("at").sort_values("at")
        pairs, times, n, groups = stitch([
            Overlaps(r.pairs, r.times, r.n_groups, (r.first_a, r.first_b), r.middle, (r.last_a, r.last_b))
            for r in rows.itertuples()])
        return pd.DataFrame([(rows["_id"].iloc[0], rows["n_a"].sum(), rows["n_b"].sum(), n, groups, pairs, times)] * copies,
                            columns=["_id", "n_a", "n_b", "n_groups", "groups", "pairs", "times"])

    short = texts.where(F.length("_text") <= long_chars).select("_id", align_short("_text").alias("_found")).select("_id", "_found.*")
    pieces = (texts.where(F.length("_text") > long_chars).withColumn("_key", F.xxhash64("_text"))
              .mapInPandas(cut_long, f"_id {kind}, _key long, at long, {PIECE}").repartition("_key", "at"))
    long = (pieces.select("_id", "_key", "at", "n_a", "n_b", align_piece(F.struct(
                "a_ids", "a_ends", "b_ids", "b_ends", "n_a", "n_b")).alias("_found"))
            .select("_id", "_key", "at", "n_a", "n_b", "_found.*")
            .groupBy("_id", "_key").applyInPandas(stitch_text, f"_id {kind}, {ALIGNED}"))
    return short.union(long).withColumnRenamed("_id", id_col)


def pair_counts(aligned: DataFrame) -> DataFrame:
    """(pair, links, best) over all rows: how many links join each pair of ids, and whether none of its B id's pairs has more."""
    links = (aligned.select(F.inline(F.arrays_zip("pairs", "times"))).groupBy(F.col("pairs").alias("pair"))
             .agg(F.sum("times").alias("links")))
    links = stored(links)
    most = links.groupBy(F.col("pair").bitwiseAND(2 ** 32 - 1).alias("_b")).agg(F.max("links").alias("_most"))
    return (links.join(most, F.col("pair").bitwiseAND(2 ** 32 - 1) == F.col("_b"))
            .select("pair", "links", (F.col("links") == F.col("_most")).alias("best")))


def with_link_counts(aligned: DataFrame, key_col: str, known_pairs: int = KNOWN_PAIRS) -> DataFrame:
    """Add `n_links`, `n_best` and `count_sum`: all links, those whose pair is the best of its B id, and the sum of their pairs' counts.

    Equal values of `key_col` must stand for equal links. `aligned` is read twice, so it should be a stored table.
    The pairs with the most links, at most `known_pairs`, are sent to all tasks; all others are looked up by a join.
    """
    counted = stored(pair_counts(aligned))
    # The smallest power of two that not too many pairs reach.
    power = F.floor(F.log2("links")).cast("int")
    sizes = dict(counted.groupBy(power.alias("power")).count().collect())
    least = next((2 ** p for p in range(64) if sum(n for q, n in sizes.items() if q >= p) <= known_pairs), 2 ** 63)
    known = counted.where(F.col("links") >= least).toPandas().sort_values("pair")
    shared = aligned.sparkSession.sparkContext.broadcast(tuple(known[c].to_numpy() for c in ("pair", "links", "best")))

    @F.pandas_udf("n_links long, n_best long, count_sum long, rare array<long>, rare_times array<long>")
    def look_up(pairs: pd.Series, times: pd.Series) -> pd.DataFrame:
        known, links, best = shared.value
        rows = []
        for pair, n in zip(pairs, times):
            n = n.astype(np.int64)
            at = np.minimum(np.searchsorted(known, pair), max(len(known) - 1, 0))
            found = known[at] == pair if len(known) else np.zeros(len(pair), bool)
            at, hit = at[found], n[found]
            rows.append((n.sum(), hit[best[at]].sum() if len(at) else 0, hit @ links[at] if len(at) else 0, pair[~found], n[~found]))
        return pd.DataFrame(rows, columns=["n_links", "n_best", "count_sum", "rare", "rare_times"])

    own = [c for c in aligned.columns if c not in ("pairs", "times")]
    found = stored(aligned.select(*own, look_up("pairs", "times").alias("_found")).select(*own, "_found.*"))
    # Rows of equal links are looked up once.
    rare = (found.where(F.size("rare") > 0).select(F.col(key_col).alias("_key"), "rare", "rare_times").dropDuplicates(["_key"])
            .select("_key", F.inline(F.arrays_zip("rare", "rare_times"))).toDF("_key", "pair", "n").join(counted, "pair")
            .groupBy("_key").agg(F.sum(F.when(F.col("best"), F.col("n")).otherwise(0)).alias("_best"),
                                 F.sum(F.col("n") * F.col("links")).alias("_sum")))
    total = lambda name, more: (F.col(name) + F.coalesce(more, F.lit(0))).alias(name)
    return (found.join(rare, F.col(key_col) == F.col("_key"), "left")
            .select(*own, "n_links", total("n_best", "_best"), total("count_sum", "_sum")))
