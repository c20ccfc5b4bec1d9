"""The skew-safe ordering helpers equal plain per-key windows, on rows with a hot key and ties."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from clickpath.functions.ranking import exact_ntiles
from clickpath.functions.sequence import bucketed_row_number, gap_session_index, with_neighbor


def _rows(seed=3, n=600):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        key = "hot" if rng.random() < 0.4 else rng.choice(["k1", "k2", "k3", None])
        ts = rng.randrange(0, 40) * 7_000_000 * rng.choice([1, 1, 1, 60])
        rows.append((key, ts, i, rng.choice(["x", "y", None])))
    return rows


def _frame(spark):
    return spark.createDataFrame(_rows(), "k string, ts long, id long, v string")


def test_neighbors_match_lag_and_lead(spark):
    df = _frame(spark)
    w = Window.partitionBy("k").orderBy("ts", "id")
    want = df.select("id", F.lag("v").over(w).alias("p"), F.lead("v").over(w).alias("n"),
                     F.lag("ts").over(w).alias("pts"))
    got_prev = with_neighbor(df, ["k"], "ts", "id", ["v", "ts"], "previous", bucket_micros=50_000_000)
    got_next = with_neighbor(df, ["k"], "ts", "id", ["v"], "next", bucket_micros=50_000_000)
    joined = want.join(got_prev.select("id", "prev_v", "prev_ts"), "id").join(got_next.select("id", "next_v"), "id")
    bad = joined.where(~F.col("p").eqNullSafe(F.col("prev_v")) | ~F.col("n").eqNullSafe(F.col("next_v"))
                       | ~F.col("pts").eqNullSafe(F.col("prev_ts")))
    assert joined.count() == df.count() and bad.count() == 0


def test_gap_sessions_match_running_sum(spark):
    df = _frame(spark)
    gap = 120_000_000
    w = Window.partitionBy("k").orderBy("ts", "id")
    prev = F.lag("ts").over(w)
    flagged = df.withColumn("s", F.when(prev.isNull() | (F.col("ts") - prev >= gap), 1).otherwise(0))
    want = flagged.select("id", F.when(F.col("k").isNotNull(),
                                       F.sum("s").over(w.rowsBetween(Window.unboundedPreceding, 0))).alias("want"))
    got = gap_session_index(df, "k", "ts", "id", gap, bucket_micros=30_000_000)
    bad = want.join(got, "id").where(~F.col("want").eqNullSafe(F.col("session_index")))
    assert bad.count() == 0


def test_bucketed_row_number_matches_row_number(spark):
    df = _frame(spark)
    w = Window.partitionBy("k").orderBy("ts", "id")
    want = df.select("id", F.row_number().over(w).alias("want"), F.count("*").over(Window.partitionBy("k")).alias("n"))
    got = bucketed_row_number(df, ["k"], F.floor(F.col("ts") / 100_000_000), [F.col("ts"), F.col("id")],
                              out="rn", total="tot")
    bad = want.join(got, "id").where((F.col("want") != F.col("rn")) | (F.col("n") != F.col("tot")))
    assert bad.count() == 0


def test_exact_ntiles_match_ntile(spark):
    rng = random.Random(5)
    rows = [(f"id{i:04d}" if i else None, rng.choice([1, 1, 1, 2, 3, 8]), rng.choice([None, 1.5, 2.5, 9.0]))
            for i in range(503)]
    df = spark.createDataFrame(rows, "anonymous_id string, p long, m double")
    got = exact_ntiles(df, {"f": [("p", True), ("anonymous_id", True)],
                            "r": [("p", False), ("anonymous_id", True)],
                            "mm": [("m", True), ("anonymous_id", True)]}, sample_rows=50, ranges=8)
    want = df.select(
        "anonymous_id", "p", "m",
        F.ntile(5).over(Window.orderBy(F.col("p").asc(), F.col("anonymous_id").asc_nulls_first())).alias("wf"),
        F.ntile(5).over(Window.orderBy(F.col("p").desc(), F.col("anonymous_id").asc_nulls_first())).alias("wr"),
        F.ntile(5).over(Window.orderBy(F.col("m").asc_nulls_first(), F.col("anonymous_id").asc_nulls_first()))
        .alias("wm"))
    cond = (got["anonymous_id"].eqNullSafe(want["anonymous_id"]))
    joined = got.join(want.drop("p", "m"), cond)
    assert joined.count() == 503
    assert joined.where((F.col("f") != F.col("wf")) | (F.col("r") != F.col("wr")) | (F.col("mm") != F.col("wm"))
                        ).count() == 0
