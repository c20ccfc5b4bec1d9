"""Market basket: product pairs bought together and their association rules.

Baskets are purchased item names grouped by transaction id (so a shared
placeholder id merges purchases). Names are compared exactly. Pairs are
generated with an equi self-join on the transaction id with `item_a < item_b`,
not by collecting a basket into one array: a very large basket is then a
skewed join key, which adaptive execution splits across tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickpath.session import materialize

RULE_COLUMNS = ["item_a", "item_b", "pair_txn_count", "item_a_txn_count", "item_b_txn_count", "support",
                "confidence_a_to_b", "confidence_b_to_a", "lift"]
TOP_RULE_COLUMNS = ["item_a", "item_b", "pair_txn_count", "support", "confidence_a_to_b", "confidence_b_to_a",
                    "lift"]


def basket_lines(items: DataFrame) -> DataFrame:
    """Distinct (transaction, item name) of staged items with a name."""
    return items.where(F.col("item_name").isNotNull()).select("transaction_id", "item_name").distinct()


def _pairs(lines: DataFrame) -> DataFrame:
    a = lines.select("transaction_id", F.col("item_name").alias("item_a"))
    b = lines.select("transaction_id", F.col("item_name").alias("item_b"))
    return a.join(b, on="transaction_id", how="inner").where(F.col("item_a") < F.col("item_b"))


def item_pairs(items: DataFrame) -> DataFrame:
    """One row per transaction and unordered pair of different names, `item_a < item_b`."""
    return _pairs(basket_lines(items)).select("transaction_id", "item_a", "item_b")


def total_transactions(items: DataFrame) -> DataFrame:
    """One row: distinct transaction ids among all staged items (baskets of only NULL names count)."""
    return items.agg(F.count_distinct("transaction_id").alias("total_txn"))


def item_counts(items: DataFrame) -> DataFrame:
    """Distinct transactions per item name (NULL is one name)."""
    lines = items.select("transaction_id", "item_name").distinct()
    return lines.groupBy("item_name").agg(F.count("transaction_id").alias("item_txn_count"))


def item_frequencies(items: DataFrame) -> DataFrame:
    """Transactions per item name, with the total number of transactions on every row.

    The total is a one-value scalar subquery, evaluated once and broadcast.
    """
    return item_counts(items).withColumn("total_txn", total_transactions(items).scalar())


def association_rules(items: DataFrame, min_count: int = 5, min_lift: float = 1.0) -> DataFrame:
    """Support, confidences and lift of item pairs seen in at least `min_count` transactions.

    A pair can only reach `min_count` if both items do, so infrequent items
    are dropped before pairs are generated; N is counted before that, so the
    result is unchanged while the pair expansion shrinks.
    """
    counts = item_counts(items).where(F.col("item_name").isNotNull())
    frequent = counts.where(F.col("item_txn_count") >= min_count)
    lines = basket_lines(items).join(frequent.select("item_name"), on="item_name", how="left_semi")
    pair_counts = (_pairs(lines).groupBy("item_a", "item_b")
                   .agg(F.count(F.lit(1)).alias("pair_txn_count"))
                   .where(F.col("pair_txn_count") >= min_count))
    a = frequent.select(F.col("item_name").alias("item_a"), F.col("item_txn_count").alias("item_a_txn_count"))
    b = frequent.select(F.col("item_name").alias("item_b"), F.col("item_txn_count").alias("item_b_txn_count"))
    total = total_transactions(items).scalar()
    ab, ca, cb, n = (F.col("pair_txn_count").cast("double"), F.col("item_a_txn_count").cast("double"),
                     F.col("item_b_txn_count").cast("double"), F.col("total_txn").cast("double"))
    rules = (pair_counts.join(a, on="item_a").join(b, on="item_b").withColumn("total_txn", total)
             .select("item_a", "item_b", F.col("pair_txn_count").cast("long").alias("pair_txn_count"),
                     F.col("item_a_txn_count").cast("long").alias("item_a_txn_count"),
                     F.col("item_b_txn_count").cast("long").alias("item_b_txn_count"),
                     F.try_divide(ab, n).alias("support"),
                     F.try_divide(ab, ca).alias("confidence_a_to_b"),
                     F.try_divide(ab, cb).alias("confidence_b_to_a"),
                     F.try_divide(F.try_divide(ab, n), F.try_divide(ca, n) * F.try_divide(cb, n)).alias("lift")))
    return (rules.where(F.col("lift") > F.lit(min_lift))
            .orderBy(F.col("lift").desc(), "item_a", "item_b"))


def rule_summary(rules: DataFrame) -> DataFrame:
    return rules.agg(F.count(F.lit(1)).alias("rule_count"), F.max("lift").alias("max_lift"),
                     F.max("confidence_a_to_b").alias("max_confidence_a_to_b"))


def top_rules(rules: DataFrame, min_lift: float = 1.5, k: int = 20) -> DataFrame:
    """Up to `k` rules with lift above `min_lift`, strongest first (a top-k, planned as one)."""
    return (rules.where(F.col("lift") > F.lit(min_lift))
            .orderBy(F.col("lift").desc(), F.col("item_a").asc(), F.col("item_b").asc())
            .limit(k).select(*TOP_RULE_COLUMNS))


def rule_items(top: DataFrame) -> DataFrame:
    """Distinct names on either side of the top rules, numbered from 0 by name.

    The top rules are at most k rows, so the numbering window is tiny.
    """
    names = top.select(F.col("item_a").alias("item_name")).union(
        top.select(F.col("item_b").alias("item_name"))).distinct()
    return names.select((F.row_number().over(Window.orderBy("item_name")) - 1).cast("int").alias("item_index"),
                        "item_name")


def lift_matrix(top: DataFrame) -> DataFrame:
    """Long-form grid of the top rules' lift: every (row item, column item), 0.0 where no rule."""
    # The column items are the distinct right-hand sides of at most k rules,
    # attached to every row item as one scalar array: a k x k grid.
    columns = top.agg(F.sort_array(F.collect_set("item_b")).alias("_cols")).scalar()
    grid = top.select("item_a").distinct().select("item_a", F.explode(columns).alias("item_b"))
    return (grid.join(top.select("item_a", "item_b", "lift"), on=["item_a", "item_b"], how="left")
            .select("item_a", "item_b", F.coalesce("lift", F.lit(0.0)).alias("lift")))


def _continued(rows: DataFrame) -> DataFrame:
    """(names, rest, n) with each name of `rest` moved to `names` in turn, and the names behind it left as `rest`."""
    return (rows.where(F.size("rest") > 1).select("*", F.explode(F.sequence(F.lit(1), F.size("rest") - 1)).alias("_at"))
            .select(F.concat("names", F.array(F.element_at("rest", F.col("_at")))).alias("names"),
                    F.slice("rest", F.col("_at") + 1, F.size("rest")).alias("rest"), "n"))


def frequent_item_sets(items: DataFrame, min_count: int = 5, min_items: int = 3) -> DataFrame:
    """Sets of at least `min_items` product names that at least `min_count` transactions hold in full, of any size.

    `items` lists the names in binary order; `support` is the share of all transactions with items. Frequent sets grow by
    one name at a time: each is kept with what its baskets hold besides, and only names that are frequent there stay. Rare
    names are dropped first and lead the sets, so few names follow them. A basket, even one of a shared placeholder id,
    then holds at most the frequent products, and is dealt to the tasks by the sets that it holds.
    """
    lines = basket_lines(items).where(F.col("transaction_id").isNotNull())
    frequent = lines.groupBy("item_name").agg(F.count(F.lit(1)).alias("txn_count")).where(F.col("txn_count") >= min_count)
    # Numbers in ascending order of frequency stand for the names.
    numbered = materialize(frequent.orderBy("txn_count", "item_name").withColumn("item", F.monotonically_increasing_id()))
    rows = (lines.join(numbered, "item_name").groupBy("transaction_id").agg(F.sort_array(F.collect_list("item")).alias("rest"))
            .where(F.size("rest") >= min_items).groupBy("rest").agg(F.count(F.lit(1)).alias("n"))
            .select(F.array().cast("array<bigint>").alias("names"), "rest", "n"))
    found = grown = numbered.select(F.array("item").alias("names"), "txn_count")
    while not grown.isEmpty():
        rows = materialize(_continued(rows).repartition("names"))
        more = materialize(rows.select("names", F.explode("rest").alias("item"), "n").groupBy("names", "item")
                           .agg(F.sum("n").alias("txn_count")).where(F.col("txn_count") >= min_count))
        following = more.groupBy("names").agg(F.collect_list("item").alias("_frequent"))
        rows = rows.join(following, "names").select("names", F.array_intersect("rest", "_frequent").alias("rest"), "n")
        grown = more.select(F.concat("names", F.array("item")).alias("names"), "txn_count")
        found = found.union(grown)
    named = (found.where(F.size("names") >= min_items).select("names", "txn_count", F.explode("names").alias("item"))
             .join(numbered.select("item", "item_name"), "item").groupBy("names", "txn_count")
             .agg(F.sort_array(F.collect_list("item_name")).alias("items")))
    return (named.select("items", F.size("items").alias("item_count"), "txn_count")
            .withColumn("support", F.col("txn_count") / total_transactions(items).scalar()))


def basket_value_uplift(staged_items: DataFrame, products: DataFrame) -> DataFrame:
    """Mean order value of baskets with and without each of a few products (`item_name`, of bounded number).

    `staged_items` has the device, transaction id, revenue and item names of purchase hits. Hits of a device with one
    transaction id are one basket, so orders of different devices under a placeholder id stay apart; its value is the
    highest revenue reported for it, which counts an order sent twice once. Baskets without value or items are left out.
    """
    wanted = F.coalesce(products.agg(F.collect_set("item_name")).scalar(), F.array().cast("array<string>"))
    lines = staged_items.select("anonymous_id", "transaction_id", "purchase_revenue", (F.size("item_names") > 0).alias("filled"),
                                F.explode_outer(F.array_intersect("item_names", wanted)).alias("item_name"))
    # At most the few wanted names are kept per basket, however many hits share its key.
    found = (lines.groupBy("anonymous_id", "transaction_id")
             .agg(F.max("purchase_revenue").cast("decimal(38,18)").alias("value"), F.max("filled").alias("filled"),
                  F.collect_set("item_name").alias("names"))
             .where(F.col("filled") & F.col("value").isNotNull()))
    # Each basket counts for all baskets (NULL) and for every product in it.
    sums = (found.select("value", F.explode(F.concat(F.array(F.lit(None).cast("string")), "names")).alias("item_name"))
            .groupBy("item_name").agg(F.count(F.lit(1)).alias("n"), F.sum("value").alias("total")))
    every = sums.where("item_name is null").select(F.col("n").alias("all_n"), F.col("total").alias("all_total"))
    without = F.coalesce("all_n", F.lit(0)) - F.coalesce("n", F.lit(0))
    rest = F.col("all_total") - F.coalesce("total", F.lit(0))
    return (products.select("item_name").join(sums, "item_name", "left").join(every, F.lit(True), "left")  # one row
            .select("item_name", F.coalesce("n", F.lit(0)).alias("baskets_with"), without.alias("baskets_without"),
                    F.try_divide(F.col("total").cast("double"), F.col("n")).alias("mean_value_with"),
                    F.try_divide(rest.cast("double"), without).alias("mean_value_without"))
            .withColumn("value_uplift", F.col("mean_value_with") - F.col("mean_value_without")))
