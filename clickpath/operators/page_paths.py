"""Frequent sequences of pages on the way to a first purchase."""

from __future__ import annotations

from math import ceil

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpath.operators.staging import PURCHASE

LONGEST = 2**31 - 1


def purchase_journeys(staged: DataFrame) -> DataFrame:
    """(anonymous_id, pages): the pages a device viewed before its first purchase, in order; none is an empty list.

    A page is the address up to its query. Repeated hits count once.
    """
    at = F.struct("event_time", "event_id")
    view = (F.col("event_name") == "page_view") & F.col("page_location").isNotNull()
    hits = staged.where(F.col("anonymous_id").isNotNull() & (view | (F.col("event_name") == PURCHASE)))
    first = hits.where(F.col("event_name") == PURCHASE).groupBy("anonymous_id").agg(F.min(at).alias("first"))
    views = hits.where(view).select("anonymous_id", at.alias("at"), F.substring_index("page_location", "?", 1).alias("page"))
    before = (views.join(first, "anonymous_id").where(F.col("at") < F.col("first")).groupBy("anonymous_id")
              .agg(F.array_sort(F.collect_set(F.struct("at", "page"))).alias("views")))
    return first.join(before, "anonymous_id", "left").select(
        "anonymous_id", F.coalesce(F.col("views.page"), F.array().cast("array<string>")).alias("pages"))


def page_path_patterns(journeys: DataFrame, min_count: int = 5, min_share: float = 0.001) -> DataFrame:
    """(pages, journeys, share) of every sequence of two or more pages that enough journeys hold in this order.

    Other pages may lie between. Patterns grow page by page from the frequent ones, on the rest of the journeys that
    hold them; Spark deals that work out by first pages. `share` is of all journeys, empty ones included.
    """
    total, several = journeys.agg(F.count(F.lit(1)), F.count_if(F.size("pages") > 1)).first()
    needed = max(min_count, ceil(min_share * total - 1e-9), 1)
    if several < needed:
        return journeys.sparkSession.createDataFrame([], "pages array<string>, journeys long, share double")
    sequences = journeys.where(F.size("pages") > 1).select(F.transform("pages", lambda page: F.array(page)).alias("sequence"))
    # Half a journey less than needed, so that rounding can't ask for one more.
    found = PrefixSpan(minSupport=(needed - 0.5) / several, maxPatternLength=LONGEST).findFrequentSequentialPatterns(sequences)
    return found.where(F.size("sequence") > 1).select(
        F.flatten("sequence").alias("pages"), F.col("freq").alias("journeys"), (F.col("freq") / total).alias("share"))
