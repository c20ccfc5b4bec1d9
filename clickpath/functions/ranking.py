"""Exact `ntile` over a whole table without a single-partition window.

`ntile(5) OVER (ORDER BY ...)` with no partition sorts every row in one task.
Here the rows are cut into ranges of the sort key by boundaries taken from a
bounded sample, numbered within each range in parallel, and offset by the
sizes of the earlier ranges. The boundaries only affect balance, never the
result: they are a scalar subquery, evaluated once per run of the plan, so a
row is in the same range wherever the plan asks for it. The sort key includes a unique column, so heavily tied
metric values still spread over many ranges.

With 0-based position i among N rows, q = N div k and r = N mod k, the tile
is i div (q+1) + 1 when i < r(q+1), else r + (i - r(q+1)) div q + 1: the
first r tiles hold one row more, and sizes differ by at most one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickpath.functions.sequence import bucketed_row_number

SAMPLE_ROWS = 20_000
RANGES = 256


def tile_of(position0: Column, total: Column, tiles: int) -> Column:
    """Tile (1-based) of a 0-based position among `total` rows, as `ntile(tiles)` numbers them."""
    q = F.floor(total / F.lit(tiles)).cast("long")
    r = (total % F.lit(tiles)).cast("long")
    big = r * (q + 1)
    first_part = F.floor(position0 / (q + 1)).cast("long") + 1
    second_part = r + F.floor((position0 - big) / F.greatest(q, F.lit(1))).cast("long") + 1
    return F.when(position0 < big, first_part).otherwise(second_part).cast("long")


def range_bounds(df: DataFrame, key: Column, sample_rows: int = SAMPLE_ROWS, ranges: int = RANGES,
                 seed: int = 17) -> Column:
    """Sorted array of up to `ranges - 1` sampled sort keys, as a scalar subquery.

    About `sample_rows` rows are sampled (the fraction comes from the row
    count, itself a scalar subquery); the sample is numbered in one small
    window and every (size/ranges)-th key is kept. Everything stays inside
    the plan: no driver round trip and no literal boundaries.
    """
    total = df.agg(F.count(F.lit(1)).alias("n")).scalar()
    sample = df.where(F.rand(seed) * total < F.lit(sample_rows)).select(key.alias("k"))
    # A single-partition window over a bounded sample (about `sample_rows` rows).
    numbered = sample.select("k", F.row_number().over(Window.orderBy("k")).alias("i"),
                             F.count(F.lit(1)).over(Window.partitionBy()).alias("m"))
    step_changes = (F.floor((F.col("i") - 1) * ranges / F.col("m")) < F.floor(F.col("i") * ranges / F.col("m")))
    picked = numbered.where(step_changes & (F.col("i") < F.col("m")))
    return picked.agg(F.array_sort(F.collect_set("k")).alias("bounds")).scalar()


def exact_ntiles(df: DataFrame, specs: dict, tiles: int = 5, sample_rows: int = SAMPLE_ROWS,
                 ranges: int = RANGES, seed: int = 17) -> DataFrame:
    """Add one tile column per entry of `specs`.

    `specs` maps an output column to a list of (column name, ascending) pairs
    forming the sort key; NULLs sort first. Numeric descending keys are
    negated. `df` should be materialized by the caller, since it is read for
    a count, a bounded sample and the ranking itself.
    """
    out = df
    for out_col, spec in specs.items():
        values = [(F.col(name) if ascending else -F.col(name)) for name, ascending in spec]
        key = F.struct(*[v.alias(f"k{i}") for i, v in enumerate(values)])
        bounds = range_bounds(df, key, sample_rows, ranges, seed)
        # Number of boundaries below the key: its position once inserted in the sorted boundaries.
        bucket = F.array_position(F.sort_array(F.array_append(bounds, key)), key) - 1
        order = [v.asc_nulls_first() for v in values]
        ranked = bucketed_row_number(out, [], bucket, order, out="_tile_rn", total="_tile_n")
        out = ranked.withColumn(out_col, tile_of(F.col("_tile_rn") - 1, F.col("_tile_n"), tiles)) \
            .drop("_tile_rn", "_tile_n")
    return out
