"""Mixing sources to target weights by weighted fair queueing.

Every source hands out its documents in a shuffled order, from the start again
when its target exceeds what it has. A copy's virtual finish time is the
number of words its source has handed out by then, divided by the source's
target. Sorting all copies by finish time interleaves the sources in
proportion to their targets all the way; the mix ends where its word budget
is used up.

Nothing sorts a whole source, or the whole mix, in one task. Within a source,
running sums are taken in slices of the shuffle key and offset by the sums of
earlier slices. Over the mix, equal slices of virtual time hold about equal
numbers of words by construction, so the end is looked for in one slice only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickpath.session import materialize

WEIGHTS = (5, 2, 1)
MOST_REPEATS = 3
SLICES = 4096
TIME_SLICES = 16_384


def word_count(text: str) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights=WEIGHTS, most_repeats: int = MOST_REPEATS) -> DataFrame:
    """Add `target` to one row (source, source_size) per source.

    Sources in code-point order, NULL last, take the weights in turn. Targets share the total size by weight but
    stop at `most_repeats` times the source's size; what is over is shared again by weight. With the level L that
    uses up the total, each target is min(most_repeats * size, L * weight). Assuming the sources that fill up
    first to be full gives a lower bound of L for each number of them, and the right number gives L itself.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(order) - 1) % len(weights)
    table = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), turn + 1).cast("double"))
    table = table.withColumn("most", F.col("source_size") * F.lit(float(most_repeats)))
    by_filling = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    full = F.coalesce(F.sum("most").over(by_filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_ = F.sum("weight").over(by_filling.rowsBetween(0, Window.unboundedFollowing))
    table = table.withColumn("level", (F.sum("source_size").over(Window.partitionBy()) - full) / open_)
    level = F.max("level").over(Window.partitionBy())
    return table.withColumn("target", F.least("most", level * F.col("weight"))).drop("weight", "most", "level")


def schedule(docs: DataFrame, weights=WEIGHTS, most_repeats: int = MOST_REPEATS, seed: int = 11,
             id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """(id, order_key, size, source_size, target, finishes, taken_copies) for every row of `docs`.

    `finishes` are the virtual finish times of the row's possible copies, `taken_copies` says how many of them
    the mix takes. Sizes count words; a NULL text has none. Reruns give the same mix. Other columns are not read.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), word_count(text_col).alias("size"),
                       F.xxhash64(F.lit(seed), F.col(id_col), F.col(source_col), F.col(text_col)).alias("order_key"))
    rows = materialize(rows.withColumns({
        "_slice": F.pmod("order_key", F.lit(SLICES)).cast("int"), "_source": F.coalesce("source", F.lit("")),
        "_none": F.col("source").isNull()}))
    keys = ["_source", "_none", "_slice"]
    slices = rows.groupBy(*keys, "source").agg(F.sum("size").alias("slice_size"))
    sizes = slices.groupBy("source").agg(F.sum("slice_size").alias("source_size"))
    targets = source_targets(sizes, weights, most_repeats)
    earlier = Window.partitionBy("_source", "_none").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = (slices.withColumn("before", F.coalesce(F.sum("slice_size").over(earlier), F.lit(0)))
              .join(targets.withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s")))
              .select(*keys, "before", "source_size", "target"))
    within = Window.partitionBy(*keys).orderBy("order_key", "id").rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumn("_sum", F.sum("size").over(within)).join(slices, keys)
    handed_out = F.col("before") + F.col("_sum")
    copies = F.transform(F.sequence(F.lit(0), F.lit(most_repeats - 1)),
                         lambda i: (handed_out + i * F.col("source_size")) / F.col("target"))
    rows = materialize(rows.select("id", "order_key", "size", "source_size", "target",
                                   F.when(F.col("target") > 0, copies).otherwise(F.array().cast("array<double>"))
                                   .alias("finishes")))
    end, key = _end_of_mix(rows)
    taken = F.size(F.filter("finishes", lambda t: (t < end) | ((t == end) & (F.col("order_key") <= key))))
    return rows.withColumn("taken_copies", taken)


def _end_of_mix(rows: DataFrame) -> tuple[float, int]:
    """Finish time and order key of the last copy that fits into the budget, which is the size of all documents."""
    budget = rows.agg(F.sum("size")).first()[0] or 0
    copies = rows.where("size > 0").select(F.explode("finishes").alias("finish"), "order_key", "size")
    copies = copies.withColumn("_time", F.floor(F.col("finish") * TIME_SLICES))
    times = copies.groupBy("_time").agg(F.sum("size").alias("n"))
    running = F.sum("n").over(Window.orderBy("_time"))
    last = (times.withColumn("upto", running).where(F.col("upto") > budget).orderBy("_time").limit(1)
            .select("_time", (F.col("upto") - F.col("n")).alias("before"))).first()
    if last is None:
        return float("inf"), 0
    upto = F.sum("size").over(Window.orderBy("finish", "order_key")) + last["before"]
    end = (copies.where(F.col("_time") == last["_time"]).withColumn("upto", upto).where(F.col("upto") <= budget)
           .orderBy(F.desc("finish"), F.desc("order_key")).select("finish", "order_key").first())
    return tuple(end) if end else (last["_time"] / TIME_SLICES, -2**63)


def mix(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
        seed: int = 11, **parameters) -> DataFrame:
    """The mixed documents: each row of `docs` as often as the mix takes it, with all its columns.

    Identical rows are taken equally often.
    """
    plan = schedule(docs, seed=seed, id_col=id_col, text_col=text_col, source_col=source_col, **parameters)
    times = (plan.where("taken_copies > 0").groupBy(F.col("order_key").alias("_order_key"))
             .agg(F.min("taken_copies").alias("_times")))
    keyed = docs.withColumn("_key", F.xxhash64(F.lit(seed), F.col(id_col), F.col(source_col), F.col(text_col)))
    return (keyed.join(times, F.col("_key") == F.col("_order_key"))
            .withColumn("_copy", F.explode(F.sequence(F.lit(1), "_times")))
            .drop("_key", "_order_key", "_times", "_copy"))
