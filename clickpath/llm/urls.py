"""URL filter lists applied by a sort-merge range join.

A canonical key writes the host's labels in reverse (`com`, `example`, `www`),
so a rule for a host and all its subdomains covers one interval of keys. URLs
and rules are cut into key ranges; a rule is copied to each range it overlaps.
One sorted sweep over a range keeps a stack of the hosts whose intervals are
open: nested rules lie above each other, and each URL asks only those.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

END_OF_LABEL = "\x01"
RANGE_ROWS = 50_000
MOST_RANGES = 4096
SAMPLED_PER_RANGE = 20
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: str) -> dict[str, Column]:
    """`host` and `path` of a URL; both empty for a NULL URL or one without `://`."""
    part = lambda i: F.coalesce(F.regexp_extract(url, "://([^/?#]*)([^?#]*)", i), F.lit(""))
    return {"host": F.translate(part(1), UPPER, LOWER), "path": part(2)}


def host_key(host: str) -> Column:
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), END_OF_LABEL), F.lit(END_OF_LABEL))


def sweep(part: pd.DataFrame) -> pd.DataFrame:
    """Judge the URLs (`is_rule` false) of one key range by its rules."""
    part = part.sort_values(["key", "is_rule"], ascending=[True, False])
    open_: list[tuple[str, dict[str, tuple[str, str]], set[int]]] = []
    out = []
    for r in part.itertuples():
        while open_ and not r.key.startswith(open_[-1][0]):
            open_.pop()
        if r.is_rule:
            if not open_ or open_[-1][0] != r.key:
                open_.append((r.key, {}, set()))
            _, rules, lengths = open_[-1]
            rules[r.path] = min(rules.get(r.path, ("~", "")), (r.verdict, r.host + r.path))
            lengths.add(len(r.path))
            continue
        fitting = [rules[r.path[:n]] for _, rules, lengths in open_ for n in lengths
                   if n <= len(r.path) and r.path[:n] in rules]
        # Longest text first; of equally long rules, that of the longer host, which was opened last.
        verdict, rule = max(enumerate(fitting), key=lambda x: (len(x[1][1]), x[0]))[1] if fitting else (None, None)
        out.append((r.id, r.host, r.path, rule, verdict))
    return pd.DataFrame(out, columns=["id", "host", "path", "rule", "verdict"]).astype({"id": "int64"})


def judge_urls(pages: DataFrame, rules: DataFrame, id_col: str = "page_id", url_col: str = "url",
               default: str = "allow") -> DataFrame:
    """(id, host, path, rule, verdict) for every row that has an id.

    `rules` has (host, path, verdict). A rule fits its host and all subdomains when the URL's path starts with the
    rule's; the longest fitting rule decides, and `default` where none fits. Of contradicting equal rules the
    alphabetically first verdict holds. NULL hosts or paths of rules count as empty. Repeated rows are judged each.
    """
    urls = pages.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("id"), F.col(url_col).alias("url"))
    urls = urls.withColumns(host_and_path("url")).withColumn("key", host_key("host"))
    urls = urls.withColumn("tie", F.xxhash64("id", "url")).drop("url")
    n = urls.count()
    ranges = min(MOST_RANGES, max(1, n // RANGE_ROWS * 2))
    # About SAMPLED_PER_RANGE keys a range, at most 82,000 in all, tell where to cut. The tie cuts a repeated key too.
    share = min(1.0, SAMPLED_PER_RANGE * ranges / max(n, 1))
    sampled = urls.where(F.pmod("tie", F.lit(1_000_003)) < share * 1_000_003) if ranges > 1 else urls.limit(0)
    keys = sorted((r["key"], r["tie"]) for r in sampled.select("key", "tie").collect())
    cuts = [keys[len(keys) * i // ranges] for i in range(1, ranges)] if keys else []

    @F.pandas_udf("int")
    def range_of(key: pd.Series, tie: pd.Series) -> pd.Series:
        return pd.Series([bisect_right(cuts, x) for x in zip(key, tie)], dtype="int32")

    @F.pandas_udf("array<int>")
    def ranges_of(key: pd.Series) -> pd.Series:
        return pd.Series([list(range(bisect_left(cuts, (k,)), bisect_right(cuts, (k + "\U0010ffff",)) + 1)) for k in key])

    columns = ["range", "key", "is_rule", "id", "host", "path", "verdict"]
    text = lambda c: F.coalesce(F.col(c), F.lit(""))
    listed = (rules.select(F.translate(text("host"), UPPER, LOWER).alias("host"), text("path").alias("path"), "verdict")
              .where("verdict is not null").distinct().withColumn("key", host_key("host"))
              .withColumns({"range": F.explode(ranges_of("key")), "is_rule": F.lit(True), "id": F.lit(0).cast("long")}))
    urls = urls.withColumns({"range": range_of("key", "tie"), "is_rule": F.lit(False), "verdict": F.lit("")})
    judged = (urls.select(columns).union(listed.select(columns)).groupBy("range")
              .applyInPandas(sweep, "id long, host string, path string, rule string, verdict string"))
    return judged.select(F.col("id").alias(id_col), "host", "path", "rule",
                         F.coalesce("verdict", F.lit(default)).alias("verdict"))
