"""Near-duplicate texts by 64-bit SimHash, compared through pivot distance tables.

A text's fingerprint sets each bit that is set in over half of its word
shingles' hashes. Texts link when their fingerprints differ in at most
`max_bits` bits, and links are followed to groups.

Distances to a set of reference fingerprints (pivots) are computed once per
fingerprint. By the triangle inequality, two fingerprints at distance d have
pivot distances that differ by at most d at every pivot, so a pair whose
largest coordinate difference exceeds `max_bits` is discarded unseen; the
survivors are verified bit by bit.

Which pairs meet at all: the 64 bits are cut into blocks, and `max_bits`
differences leave all but `max_bits` blocks equal. Fingerprints therefore meet
under every choice of that many equal blocks; no link is lost. More blocks are
cut as the table grows, which keeps the meeting groups small. Equal
fingerprints are one node, so a text copied a million times costs one row
here. A meeting group over `BLOCK_ROWS` is dealt out as pairs of sub-blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, islice, repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickpath.llm.links import component_roots, smallest_reachable
from clickpath.session import materialize

LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))
SEED = 42
BLOCK_ROWS = 8192
PART_ROWS = 100_000
PIVOTS = np.random.default_rng(8).integers(0, 2**64, 16, dtype=np.uint64)


def fingerprint(text: bytes | None, shingle_words: int) -> int:
    """Signed 64-bit SimHash of a UTF-8 text; 0 for a text without words."""
    words = (text or b"").translate(LOWER).split()
    if not words:
        return 0
    shingles = zip(*(islice(words, i, None) for i in range(shingle_words))) if len(words) >= shingle_words else [words]
    digests = map(xxhash.xxh64_digest, map(b" ".join, shingles), repeat(SEED))
    counts, total = np.zeros(64, np.int64), 0
    while block := b"".join(islice(digests, 65_536)):
        bits = np.unpackbits(np.frombuffer(block, np.uint8).reshape(-1, 8), axis=1)
        counts += bits.sum(axis=0, dtype=np.uint32)
        total += len(bits)
    return int.from_bytes(np.packbits(counts * 2 > total).tobytes(), "big", signed=True)


def with_fingerprint(df: DataFrame, text: str, out: str, shingle_words: int) -> DataFrame:
    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return df.withColumn(out, of(F.col(text).cast("binary")))


def _meeting_keys(fp: Column, rows: int, max_bits: int) -> Column:
    """Array of (choice, bits kept by that choice): two fingerprints within `max_bits` share at least one entry."""
    blocks = max_bits + 1
    while rows >> (64 * (blocks - max_bits) // blocks) > 256 and blocks < max_bits + 4:
        blocks += 1
    edges = [64 * i // blocks for i in range(blocks + 1)]
    masks = [sum(((1 << edges[i + 1]) - 1) ^ ((1 << edges[i]) - 1) for i in kept)
             for kept in combinations(range(blocks), blocks - max_bits)]
    signed = [m - 2**64 if m >= 2**63 else m for m in masks]
    return F.array(*[F.struct(F.lit(i).alias("choice"), fp.bitwiseAND(F.lit(m)).alias("bits"))
                     for i, m in enumerate(signed)])


def links_in_runs(fps: np.ndarray, run_end: np.ndarray, max_bits: int) -> np.ndarray:
    """Component root of each row, linking rows of one run (a stretch up to `run_end`) within `max_bits` bits."""
    table = np.bitwise_count(fps[:, None] ^ PIVOTS[None, :]).astype(np.int8)
    left, step, roots = np.arange(len(fps)), 1, None
    waiting: list[tuple[np.ndarray, np.ndarray]] = []
    while True:
        left = left[left + step < run_end[left]]
        if not len(left):
            break
        a = left
        for pivots in (table[:, :4], table[:, 4:]):
            a = a[np.abs(pivots[a] - pivots[a + step]).max(axis=1) <= max_bits]
        a = a[np.bitwise_count(fps[a] ^ fps[a + step]) <= max_bits]
        if len(a):
            waiting.append((a, a + step))
        if sum(len(x) for x, _ in waiting[-64:]) > 1_000_000:
            roots, waiting = component_roots(len(fps), *map(np.concatenate, zip(*waiting)), roots), []
        step += 1
    return component_roots(len(fps), *map(np.concatenate, zip(*waiting)), roots) if waiting else \
        np.arange(len(fps)) if roots is None else roots


def fingerprint_links(nodes: DataFrame, node: str, fp: str, max_bits: int) -> DataFrame:
    """Links (a, b) that connect exactly the nodes whose distinct fingerprints are chained by `max_bits` or fewer bits."""
    rows = nodes.count()
    met = nodes.select(F.col(node).alias("node"), F.col(fp).alias("fp"),
                       F.explode(_meeting_keys(F.col(fp), rows, max_bits)).alias("k")).select("node", "fp", "k.*")
    # Only groups too large for one block are listed; there are at most rows * choices / BLOCK_ROWS of them.
    large = (met.groupBy("choice", "bits").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > BLOCK_ROWS)
             .select("choice", "bits", F.ceil(F.col("n") / BLOCK_ROWS).cast("int").alias("blocks")))
    own = F.pmod(F.xxhash64("node"), F.coalesce("blocks", F.lit(1))).cast("int")
    met = met.join(large, ["choice", "bits"], "left").withColumn("own", own)
    met = met.withColumn("other", F.explode(F.sequence(F.lit(0), F.coalesce("blocks", F.lit(1)) - 1)))
    pair = [F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j")]
    parts = max(1, rows * 5 // PART_ROWS)
    met = met.select("node", "fp", F.xxhash64("choice", "bits", *pair).alias("run"))

    def link(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values("run", kind="stable")
        run, ids = part["run"].to_numpy(), part["node"].to_numpy()
        ends = np.searchsorted(run, run, side="right")
        roots = links_in_runs(part["fp"].to_numpy().astype(np.int64).view(np.uint64), ends, max_bits)
        linked = roots != np.arange(len(roots))
        return pd.DataFrame({"a": ids[linked], "b": ids[roots[linked]]}).drop_duplicates()

    return (met.withColumn("part", F.pmod(F.col("run"), F.lit(parts)))
            .groupBy("part").applyInPandas(link, "a long, b long"))


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """(id, text_hash, fingerprint, component_id) for every row of `docs` that has an id.

    `component_id` is the smallest id reachable over links, itself included.
    Empty and NULL texts have fingerprint 0 and link like any other. Repeated
    rows come back as often as they went in. Rows without an id are left out.
    Other columns are not read.
    """
    rows = docs.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("_id"), F.col(text_col).alias("_text"))
    rows = with_fingerprint(rows, "_text", "fingerprint", shingle_words)
    rows = materialize(rows.select(F.col("_id"), F.xxhash64("_text").alias("text_hash"), "fingerprint"))
    nodes = materialize(rows.groupBy("fingerprint").agg(F.min("_id").alias("first")))
    # Different fingerprints may share their smallest id only when an id repeats; they are then one group.
    links = fingerprint_links(nodes, "first", "fingerprint", max_bits)
    groups = smallest_reachable(nodes, links, "first", "component_id").select("fingerprint", "component_id")
    return rows.join(groups, "fingerprint").select(
        F.col("_id").alias(id_col), "text_hash", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """The rows of `docs` with one document left of every near-duplicate group: that with the smallest id.

    Repeated rows are left once. Rows without an id belong to no group; only exact copies among them are dropped.
    """
    groups = near_duplicate_groups(docs, id_col, text_col, shingle_words, max_bits)
    gone = groups.where(F.col(id_col) != F.col("component_id")).select(
        F.col(id_col).alias("_gone"), F.col("text_hash").alias("_gone_hash")).distinct()
    hashed = docs.withColumn("_text_hash", F.xxhash64(text_col))
    kept = hashed.join(gone, (F.col(id_col) == F.col("_gone")) & (F.col("_text_hash") == F.col("_gone_hash")), "anti")
    return kept.dropDuplicates([id_col, "_text_hash"]).drop("_text_hash")
