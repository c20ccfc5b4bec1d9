"""Ordered-sequence primitives that stay parallel when one key is hot.

A plain `Window.partitionBy(key).orderBy(time)` puts every row of a key into
one task. One automated device can hold a large share of all events, so the
helpers here sort within (key, time bucket) instead and patch the bucket edges
from a bucket-level table. That table has at most one row per key and bucket,
and the number of buckets of a key is bounded by the period covered, not by
the number of rows; so the per-key window that runs over it stays small.

Keys may contain NULLs: a NULL key is its own group. The helpers replace the
keys by a (value, is-null) pair of surrogate columns so that windows, the
bucket aggregate and the join back all hash-partition on the same columns and
the large side is shuffled only once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickpath.functions.columns import HOUR_MICROS, time_bucket

_UNBOUNDED = Window.unboundedPreceding


def _surrogates(df: DataFrame, keys: list[str], tag: str) -> tuple[DataFrame, list[str]]:
    """Add non-NULL surrogate columns that group exactly like `keys` with NULL as a value."""
    names = []
    exprs = {}
    types = dict((f.name, f.dataType) for f in df.schema.fields)
    for i, key in enumerate(keys):
        value_name, null_name = f"_{tag}k{i}", f"_{tag}n{i}"
        exprs[value_name] = F.coalesce(F.col(key), F.lit(0).cast(types[key]))
        exprs[null_name] = F.col(key).isNull()
        names += [value_name, null_name]
    return df.withColumns(exprs), names


def with_neighbor(df: DataFrame, keys: list[str], ts_micros: str, tie: str,
                  values: list[str], direction: str = "previous",
                  prefix: str | None = None,
                  bucket_micros: int = HOUR_MICROS) -> DataFrame:
    """Add `<prefix><value>` columns: the values of the previous (or next) row of the same keys.

    Rows are ordered by (`ts_micros`, `tie`); the first (last) row gets NULLs.
    Also adds `<prefix>exists` telling whether such a neighbour exists.
    """
    if direction not in ("previous", "next"):
        raise ValueError("direction must be 'previous' or 'next'")
    prefix = prefix if prefix is not None else ("prev_" if direction == "previous" else "next_")
    keyed, gk = _surrogates(df, keys, "nb")
    keyed = keyed.withColumn("_nb_b", time_bucket(ts_micros, bucket_micros))
    payload = F.struct(*[F.col(v).alias(v) for v in values])
    order = F.struct(F.col(ts_micros), F.col(tie))

    w = Window.partitionBy(*gk, "_nb_b").orderBy(ts_micros, tie)
    shift = F.lag if direction == "previous" else F.lead
    inner = keyed.withColumn("_nb_in", shift(payload, 1).over(w))

    # Head and tail row of each (key, bucket), then the neighbouring bucket's edge.
    edge_agg = F.max_by(payload, order) if direction == "previous" else F.min_by(payload, order)
    edges = keyed.groupBy(*gk, "_nb_b").agg(edge_agg.alias("_nb_edge"))
    wb = Window.partitionBy(*gk).orderBy("_nb_b")
    edges = edges.select(*gk, "_nb_b", shift("_nb_edge", 1).over(wb).alias("_nb_from_bucket"))

    joined = inner.join(edges, on=[*gk, "_nb_b"], how="left")
    neighbour = F.coalesce(F.col("_nb_in"), F.col("_nb_from_bucket"))
    out = joined.withColumns({f"{prefix}{v}": neighbour[v] for v in values})
    out = out.withColumn(f"{prefix}exists", neighbour.isNotNull())
    return out.drop(*gk, "_nb_b", "_nb_in", "_nb_from_bucket")


def gap_session_index(df: DataFrame, key: str, ts_micros: str, tie: str,
                      gap_micros: int, out: str = "session_index",
                      bucket_micros: int = HOUR_MICROS) -> DataFrame:
    """Number each key's rows into sessions split by gaps of at least `gap_micros`.

    Ordered by (`ts_micros`, `tie`). The first row of a key opens session 1; a
    row opens the next session when the time since the previous row is at
    least `gap_micros`. Rows with a NULL key get a NULL index. Indices are
    consecutive from 1 per key.

    One shuffle of the rows by (key, hour bucket): within a bucket a running
    count of gap starts is taken; per bucket the first and last times and the
    count of inner starts go to a bucket table, whose per-key window decides
    whether each bucket's first row opens a session and adds up the starts of
    the earlier buckets.
    """
    ts, kb = F.col(ts_micros), "_gs_b"
    rows = df.withColumn(kb, time_bucket(ts_micros, bucket_micros))
    w = Window.partitionBy(key, kb).orderBy(ts_micros, tie)
    prev_ts = F.lag(ts, 1).over(w)
    rows = rows.withColumn("_gs_inner", (prev_ts.isNotNull() & ((ts - prev_ts) >= F.lit(gap_micros))).cast("long"))
    rows = rows.withColumn("_gs_run", F.sum("_gs_inner").over(w.rowsBetween(_UNBOUNDED, 0)))

    buckets = (rows.where(F.col(key).isNotNull())
               .groupBy(key, kb)
               .agg(F.min(ts).alias("_gs_first"), F.max(ts).alias("_gs_last"),
                    F.sum("_gs_inner").alias("_gs_inner_starts")))
    wb = Window.partitionBy(key).orderBy(kb)
    prev_last = F.lag("_gs_last", 1).over(wb)
    buckets = buckets.withColumn(
        "_gs_head", (prev_last.isNull() | ((F.col("_gs_first") - prev_last) >= F.lit(gap_micros))).cast("long"))
    buckets = buckets.withColumn(
        "_gs_before",
        F.coalesce(F.sum(F.col("_gs_head") + F.col("_gs_inner_starts")).over(wb.rowsBetween(_UNBOUNDED, -1)),
                   F.lit(0).cast("long")))
    buckets = buckets.select(key, kb, "_gs_head", "_gs_before")

    joined = rows.join(buckets, on=[key, kb], how="left")
    index = F.col("_gs_before") + F.col("_gs_head") + F.col("_gs_run")
    return (joined.withColumn(out, F.when(F.col(key).isNotNull(), index).cast("long"))
            .drop(kb, "_gs_inner", "_gs_run", "_gs_head", "_gs_before"))


def bucketed_row_number(df: DataFrame, keys: list[str], bucket: Column, order: list,
                        out: str, total: str | None = None) -> DataFrame:
    """`row_number()` per `keys` over `order`, without sorting a whole key in one task.

    `bucket` must be monotone in `order` (for rows of one key, a smaller
    bucket never sorts after a larger one); e.g. the day of the leading time
    column. Rows are numbered within (keys, bucket) and offset by the sizes of
    the key's earlier buckets. With `total`, the key's row count is added too.
    """
    keyed, gk = _surrogates(df, keys, "rn")
    keyed = keyed.withColumn("_rn_b", bucket)
    w = Window.partitionBy(*gk, "_rn_b").orderBy(*order)
    ranked = keyed.withColumn("_rn_in", F.row_number().over(w))
    # Sizes are read off the numbered rows (the largest number per bucket), so
    # both branches share the shuffle below the window instead of
    # recomputing the input.
    sizes = ranked.groupBy(*gk, "_rn_b").agg(F.max("_rn_in").cast("long").alias("_rn_n"))
    wb = Window.partitionBy(*gk).orderBy("_rn_b")
    cols = [*gk, "_rn_b",
            F.coalesce(F.sum("_rn_n").over(wb.rowsBetween(_UNBOUNDED, -1)), F.lit(0)).alias("_rn_off")]
    if total:
        cols.append(F.sum("_rn_n").over(Window.partitionBy(*gk)).alias(total))
    sizes = sizes.select(*cols)
    joined = ranked.join(sizes, on=[*gk, "_rn_b"], how="inner")
    return (joined.withColumn(out, (F.col("_rn_off") + F.col("_rn_in")).cast("long"))
            .drop(*gk, "_rn_b", "_rn_in", "_rn_off"))
