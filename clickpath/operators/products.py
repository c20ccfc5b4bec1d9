"""Products: performance per item, rules between categories, offers per customer and profit after item costs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickpath.functions.columns import exact_sum
from clickpath.operators.baskets import association_rules
from clickpath.operators.identity import resolve_identity
from clickpath.operators.staging import PURCHASE

VIEW, CART = "view_item", "add_to_cart"
RULES_PER_BLOCK = 10


def product_performance(raw: DataFrame) -> DataFrame:
    """Views, cart adds, orders, units and revenue per item id; redelivered hits count once.

    Elements are first added up per hit and item, so one hit counts once however often it lists the item.
    """
    hits = (raw.where(F.col("event_name").isin(VIEW, CART, PURCHASE)).dropDuplicates(["event_id"])
            .select("event_id", "event_name", F.col("ecommerce.transaction_id").alias("transaction_id"),
                    F.explode("items").alias("item")).select("*", "item.*").drop("item"))
    per_hit = hits.groupBy("item_id", "event_id", "event_name", "transaction_id").agg(
        F.max("item_name").alias("item_name"), F.max("item_category").alias("item_category"),
        F.sum("quantity").alias("quantity"), exact_sum(F.col("price") * F.col("quantity")).alias("revenue"))
    is_ = lambda name: F.col("event_name") == name
    items = per_hit.groupBy("item_id").agg(
        F.max("item_name").alias("item_name"), F.max("item_category").alias("item_category"),
        F.count_if(is_(VIEW)).alias("views"), F.count_if(is_(CART)).alias("cart_adds"),
        F.count_distinct(F.when(is_(PURCHASE), F.col("transaction_id"))).alias("orders"),
        F.coalesce(F.sum(F.when(is_(PURCHASE), F.col("quantity"))), F.lit(0)).alias("units"),
        F.coalesce(exact_sum(F.when(is_(PURCHASE), F.col("revenue"))), F.lit(0.0)).alias("item_revenue"))
    return items.withColumns({"cart_rate": F.try_divide("cart_adds", "views"),
                              "purchase_rate": F.try_divide("orders", "views")})


def category_rules(raw: DataFrame, min_count: int = 5, min_lift: float = 1.0) -> DataFrame:
    """Association rules between item categories that are bought in one transaction."""
    lines = (raw.where((F.col("event_name") == PURCHASE) & F.col("ecommerce.transaction_id").isNotNull())
             .select(F.col("ecommerce.transaction_id").alias("transaction_id"), F.explode("items").alias("item"))
             .select("transaction_id", F.col("item.item_category").alias("item_name")))
    rules = association_rules(lines, min_count, min_lift)
    return rules.withColumnsRenamed({c: c.replace("item_", "category_") for c in rules.columns})


def offer_candidates(owned: DataFrame, rules: DataFrame, top_k: int = 5) -> DataFrame:
    """(global_user_id, owned, item_name, confidence) of all rules that can give one of a customer's best `top_k` offers.

    `owned` has each customer's products once. A customer of n products needs the first `top_k` + n - 1 rules of each
    product: what stands before an offer there is an offer at least as good, or one of the other n - 1 products. Rules are
    met in blocks of a few places, so a customer meets no more of them than that, however many a product has.
    """
    both_ways = F.array(
        F.struct(F.col("item_a").alias("owned"), F.col("item_b").alias("item_name"),
                 F.col("confidence_a_to_b").alias("confidence")),
        F.struct(F.col("item_b").alias("owned"), F.col("item_a").alias("item_name"),
                 F.col("confidence_b_to_a").alias("confidence")))
    block = lambda place: F.floor((place - 1) / RULES_PER_BLOCK)
    place = F.row_number().over(Window.partitionBy("owned").orderBy(F.col("confidence").desc(), "item_name"))
    ranked = rules.select(F.inline(both_ways)).withColumn("place", place).withColumn("block", block(F.col("place")))
    needed = F.count(F.lit(1)).over(Window.partitionBy("global_user_id")) + (top_k - 1)
    wanted = (owned.select("global_user_id", "owned", needed.alias("needed"))
              .withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), block(F.col("needed"))))))
    return (wanted.join(ranked, ["owned", "block"]).where(F.col("place") <= F.col("needed"))
            .select("global_user_id", "owned", "item_name", "confidence"))


def cross_sell_offers(raw: DataFrame, identities: DataFrame, rules: DataFrame, top_k: int = 5) -> DataFrame:
    """Up to `top_k` products per customer that are most often bought together with one the customer owns."""
    bought = (raw.where((F.col("event_name") == PURCHASE) & F.col("user_pseudo_id").isNotNull())
              .select(F.col("user_pseudo_id").alias("anonymous_id"), F.explode("items.item_name").alias("owned"))
              .where("owned is not null").distinct())
    owned = resolve_identity(bought, identities).select("global_user_id", "owned").distinct()
    offers = (offer_candidates(owned, rules, top_k).groupBy("global_user_id", "item_name")
              .agg(F.min(F.struct((-F.col("confidence")).alias("minus"), "owned")).alias("best"))
              .join(owned.withColumnRenamed("owned", "item_name"), ["global_user_id", "item_name"], "anti"))
    rank = F.row_number().over(Window.partitionBy("global_user_id").orderBy("best.minus", "item_name"))
    return (offers.withColumn("offer_rank", rank).where(F.col("offer_rank") <= top_k)
            .select("global_user_id", "offer_rank", "item_name", F.col("best.owned").alias("because_of"),
                    (-F.col("best.minus")).alias("confidence")))


def profit_lifetime_value(raw: DataFrame, identities: DataFrame, costs: DataFrame) -> DataFrame:
    """Revenue, cost of the items bought and profit per customer.

    An item costs what its latest cost entry up to the day of purchase says. Each entry is valid until the item's
    next one, so every element of a purchase meets at most one.
    """
    latest = costs.groupBy("item_id", "valid_from").agg(F.max_by("unit_cost_usd", "cost_id").alias("unit_cost"))
    until = F.lead("valid_from").over(Window.partitionBy("item_id").orderBy("valid_from"))
    latest = latest.withColumn("valid_until", until)
    purchases = raw.where((F.col("event_name") == PURCHASE) & F.col("user_pseudo_id").isNotNull()).select(
        F.col("user_pseudo_id").alias("anonymous_id"), F.to_date(F.timestamp_micros("event_timestamp")).alias("day"),
        F.col("ecommerce.purchase_revenue_in_usd").alias("revenue"), F.posexplode_outer("items").alias("place", "item"))
    elements = resolve_identity(purchases, identities).select(
        "global_user_id", "day", "place", F.col("item.item_id").alias("item_id"), F.col("item.quantity").alias("quantity"),
        F.when(F.coalesce("place", F.lit(0)) == 0, F.col("revenue")).alias("revenue"))
    costed = elements.join(latest, (elements["item_id"] == latest["item_id"]) & (F.col("valid_from") <= F.col("day"))
                           & (F.col("valid_until").isNull() | (F.col("day") < F.col("valid_until"))), "left")
    cost = F.col("quantity") * F.col("unit_cost")
    return (costed.groupBy("global_user_id").agg(
        exact_sum("revenue").alias("revenue"), F.coalesce(exact_sum(cost), F.lit(0.0)).alias("item_cost"),
        F.count_if(F.col("place").isNotNull() & cost.isNull()).alias("uncosted_items"))
        .withColumn("profit", F.col("revenue") - F.col("item_cost")))
