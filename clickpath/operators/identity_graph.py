"""Multi-hop identity resolution: connected components of the device-login graph.

Nodes are devices and logins; a raw hit carrying both links them. Components
are found with the alternating large-star / small-star rounds of Kiveris et
al., "Connected Components in MapReduce and Beyond" (SoCC 2014), written as
DataFrame aggregations and joins. Each round shrinks every component towards
a star around its smallest node; the number of rounds grows with the
logarithm of the component size, not with its diameter. The edge table is
written out (checkpointed) after every round so the plan does not grow.

A very popular node (the empty-string login shared by unrelated devices, for
instance) is a skewed join key; the joins are plain equi-joins that adaptive
execution splits, and the per-node minimum is a partial aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpath.session import materialize

DEVICE_TAG, LOGIN_TAG = "d", "l"


def link_edges(raw: DataFrame) -> DataFrame:
    """Distinct (device node, login node) edges of hits that carry both ids."""
    linked = raw.where(F.col("user_pseudo_id").isNotNull() & F.col("user_id").isNotNull())
    return linked.select(F.concat(F.lit(DEVICE_TAG), "user_pseudo_id").alias("a"),
                         F.concat(F.lit(LOGIN_TAG), "user_id").alias("b")).distinct()


def _both_directions(edges: DataFrame) -> DataFrame:
    return edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))) \
        .where(F.col("a") != F.col("b")).distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    # Every node links its larger neighbours to the smallest of its neighbourhood (itself included).
    lowest = edges.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("m"))
    out = (edges.where(F.col("b") > F.col("a")).join(lowest, on="a")
           .select(F.col("b").alias("a"), F.col("m").alias("b")))
    return _both_directions(out)


def _small_star(edges: DataFrame) -> DataFrame:
    # Every node links itself and its smaller neighbours to the smallest of them.
    smaller = edges.where(F.col("b") < F.col("a"))
    lowest = smaller.groupBy("a").agg(F.min("b").alias("m"))
    moved = smaller.join(lowest, on="a").select(F.col("b").alias("a"), "m")
    own = lowest.select("a", "m")
    # A node without smaller neighbours emits nothing: its edges come back
    # through the larger neighbours, which list it among their smaller ones.
    return _both_directions(moved.union(own).select("a", F.col("m").alias("b")))


def _labels(edges: DataFrame) -> DataFrame:
    return edges.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("label"))


def connected_components(edges: DataFrame, max_rounds: int = 64) -> DataFrame:
    """(node, label) for every node of an undirected edge list (a, b); the label is the component's smallest node.

    Stops when adjacent nodes carry equal labels, checked with one count per round.
    """
    current = materialize(_both_directions(edges))
    for _ in range(max_rounds):
        current = materialize(_small_star(_large_star(current)))
        labels = _labels(current)
        disagreeing = (current.join(labels, on="a")
                       .join(labels.select(F.col("a").alias("b"), F.col("label").alias("other")), on="b")
                       .where(F.col("label") != F.col("other")))
        if disagreeing.limit(1).count() == 0:
            return labels.select(F.col("a").alias("node"), "label")
    raise RuntimeError(f"connected components did not converge in {max_rounds} rounds")


def identity_components(raw: DataFrame) -> DataFrame:
    """(anonymous_id, person_id, _label) per signed-in device; person_id is the component's smallest login."""
    nodes = connected_components(link_edges(raw))
    devices = (nodes.where(F.col("node").startswith(DEVICE_TAG))
               .select(F.expr("substring(node, 2)").alias("anonymous_id"), "label"))
    persons = (nodes.where(F.col("node").startswith(LOGIN_TAG))
               .groupBy("label").agg(F.min(F.expr("substring(node, 2)")).alias("person_id")))
    return devices.join(persons, on="label").select("anonymous_id", "person_id", "label")


def identity_graph_components(raw: DataFrame) -> DataFrame:
    return identity_components(raw).select("anonymous_id", "person_id")


def identity_graph_persons(raw: DataFrame) -> DataFrame:
    """Per component: its smallest login, distinct devices, distinct logins and raw hits of its devices."""
    components = materialize(identity_components(raw))
    logins = (link_edges(raw).select(F.col("a").alias("_d"), F.expr("substring(b, 2)").alias("login"))
              .join(components.select(F.concat(F.lit(DEVICE_TAG), "anonymous_id").alias("_d"), "person_id"),
                    on="_d")
              .groupBy("person_id").agg(F.count_distinct("login").alias("logins")))
    hits = (raw.where(F.col("user_pseudo_id").isNotNull())
            .groupBy(F.col("user_pseudo_id").alias("anonymous_id")).agg(F.count(F.lit(1)).alias("_hits")))
    per_person = (components.join(hits, on="anonymous_id", how="left")
                  .groupBy("person_id").agg(F.count(F.lit(1)).alias("devices"),
                                            F.sum(F.coalesce("_hits", F.lit(0))).alias("events")))
    return per_person.join(logins, on="person_id").select(
        "person_id", F.col("devices").cast("long"), F.col("logins").cast("long"), F.col("events").cast("long"))
