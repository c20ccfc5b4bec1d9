"""Exact top-k inner-product search over an impact-ordered index, processed score at a time.

Vector components are integers. The index of a block of rows keeps its
postings (dimension, row, component) in segments by quantised impact, which
is the component's magnitude. A search adds up the segments from the highest
impact down. After each, what a row can still gain or lose is bounded by the
query's length times the length of the row's unprocessed part
(Cauchy-Schwarz). Processing stops only when that bound proves all but a few
rows out of the top k; the rows that may belong to it are then scored exactly.

Queries and rows are both cut into blocks of bounded size, and each task
searches one block of rows for one block of queries. A query keeps k rows per
block, of which the best k are taken at the end.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROW_BLOCK, QUERY_BLOCK, QUERIES_AT_ONCE = 4096, 8192, 512
IMPACTS = (32, 8, 2)
RESCORED = 0.05


def impact_segments(x: np.ndarray, impacts=IMPACTS) -> list[tuple[np.ndarray, np.ndarray]]:
    """(postings, length of each row's rest) per segment of falling impact; a posting outside the segment is 0."""
    size, rest, out = np.abs(x), x.astype(np.float64), []
    for low in (*[i for i in impacts if i <= size.max(initial=0)], 0):
        segment = np.where(np.abs(rest) >= low, rest, 0)
        rest = rest - segment
        out.append((segment, np.linalg.norm(rest, axis=1)))
    return out


def search_block(queries: np.ndarray, query_ids: np.ndarray, rows: np.ndarray, row_ids: np.ndarray,
                 k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query position, row position, score) of each query's k best rows other than its own, ties to the smaller id."""
    found = []
    segments = impact_segments(rows)
    for at in range(0, len(queries), QUERIES_AT_ONCE):
        q, own = queries[at:at + QUERIES_AT_ONCE].astype(np.float64), query_ids[at:at + QUERIES_AT_ONCE]
        length, scores = np.linalg.norm(q, axis=1), np.zeros((len(q), len(rows)))
        possible = scores == 0
        scores[own[:, None] == row_ids] = -np.inf
        for segment, rest in segments:
            scores += q @ segment.T
            if len(rows) > k:
                # One unit covers the rounding of the lengths; scores themselves are exact integers.
                open_ = length[:, None] * rest + 1
                kth = np.partition(scores - open_, len(rows) - k, axis=1)[:, [len(rows) - k]]
                possible = scores + open_ >= kth
                if possible.sum(axis=1).max() <= k + RESCORED * len(rows):
                    break
        a, b = np.nonzero(possible & (scores > -np.inf))
        exact = np.einsum("ij,ij->i", queries[at + a], rows[b])
        order = np.lexsort((row_ids[b], -exact, a))
        a, b, exact = a[order], b[order], exact[order]
        best = np.arange(len(a)) - np.searchsorted(a, a) < k
        found.append((a[best] + at, b[best], exact[best]))
    return tuple(np.concatenate(x) for x in zip(*found))


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    out = np.zeros((len(vectors), width), np.int64)
    for i, v in enumerate(vectors):
        out[i, :len(v)] = v
    return out


def top_k(df: DataFrame, is_query: Column, k: int = 5, id_col: str = "vec_id", vector_col: str = "vector") -> DataFrame:
    """(query_id, rank, vec_id, score): the k rows of highest inner product with each query row, never itself.

    `vector_col` holds integer arrays; a shorter one counts as filled up with zeros. Fewer than k other rows give
    fewer results. Rows with a NULL id or vector take no part. Of rows with equal ids one is used, that with the
    smallest vector.
    """
    rows = df.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<long>").alias("v"),
                     F.coalesce(is_query, F.lit(False)).alias("q")).where("id is not null and v is not null")
    n, queries = rows.agg(F.count(F.lit(1)), F.count_if("q")).first()
    row_blocks, query_blocks = -(-n // ROW_BLOCK) or 1, -(-queries // QUERY_BLOCK) or 1
    spread = lambda blocks: F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")
    every = lambda blocks: F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    met = (rows.select("id", "v", F.lit(False).alias("q"), spread(row_blocks).alias("i"), every(query_blocks).alias("j"))
           .union(rows.where("q").select("id", "v", "q", every(row_blocks).alias("i"), spread(query_blocks).alias("j"))))

    def search(part: pd.DataFrame) -> pd.DataFrame:
        part = part.assign(v=part["v"].map(tuple)).sort_values(["q", "id", "v"]).drop_duplicates(["q", "id"])
        x = _matrix(part["v"], max(map(len, part["v"])))
        q, ids = part["q"].to_numpy(bool), part["id"].to_numpy()
        if q.all() or not q.any():
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")
        a, b, score = search_block(x[q], ids[q], x[~q], ids[~q], k)
        return pd.DataFrame({"query_id": ids[q][a], "vec_id": ids[~q][b], "score": score})

    found = met.groupBy("i", "j").applyInPandas(search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
