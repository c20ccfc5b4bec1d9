"""Days on which a channel's revenue level shifted for good."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Costs closer than this share of the series' own variation are equal; what is left between them is rounding.
TIE = 1e-9


def cut_series(values: np.ndarray, min_days: int) -> list[int]:
    """Starts of the periods that a daily series falls into.

    The cost of a cut series is the squared differences from each period's mean, plus a price per cut of twice the sample
    variance times the logarithm of the length. The cheapest one is found from the end: the best way to cut what follows
    a day doesn't depend on what came before. Equal costs go to fewer periods, then to earlier cuts.
    """
    n = len(values)
    if n < 2 * min_days:
        return [0]
    values = values - values.mean()
    sums, squares = (np.concatenate([[0.0], np.cumsum(v)]) for v in (values, values ** 2))
    price, near = 2 * values.var(ddof=1) * np.log(n), TIE * squares[-1]
    cost, periods, after = np.full(n + 1, np.inf), np.zeros(n + 1, int), np.full(n + 1, n)
    for start in range(n - min_days, -1, -1):
        ends = np.arange(start + min_days, n + 1)
        spread = squares[ends] - squares[start] - (sums[ends] - sums[start]) ** 2 / (ends - start)
        total = spread + np.where(ends < n, price + cost[ends], 0.0)
        ties = np.flatnonzero(total <= total.min() + near)
        best = ties[np.argmin(periods[ends[ties]])]  # the first of the fewest, so the earliest cut
        cost[start], periods[start], after[start] = total[best], periods[ends[best]] + 1, ends[best]
    starts = [0]
    while after[starts[-1]] < n:
        starts.append(int(after[starts[-1]]))
    return starts


def revenue_change_points(daily: DataFrame, min_days: int = 14) -> DataFrame:
    """(channel, first_day, last_day, mean_revenue, previous_mean) of each period with a level of its own.

    `daily` has purchase_date, channel and daily_revenue. Days without revenue count as 0, from the first to the last
    day of any channel. A task holds the days of one channel, of which the calendar allows only so many.
    """
    days = daily.agg(F.min("purchase_date").alias("first"), F.max("purchase_date").alias("last"))
    known = daily.where(F.col("purchase_date").isNotNull()).select(
        "channel", "purchase_date", F.coalesce("daily_revenue", F.lit(0.0)).alias("revenue"))
    series = known.join(F.broadcast(days), F.lit(True))  # one row

    def cut(rows: pd.DataFrame) -> pd.DataFrame:
        calendar = pd.date_range(rows["first"].iloc[0], rows["last"].iloc[0], freq="D")
        values = rows.assign(day=pd.to_datetime(rows["purchase_date"])).groupby("day")["revenue"].sum()
        values = values.reindex(calendar, fill_value=0.0).to_numpy(float)
        starts = cut_series(values, min_days)
        ends = [*starts[1:], len(values)]
        means = [float(values[a:b].mean()) for a, b in zip(starts, ends)]
        return pd.DataFrame({"channel": rows["channel"].iloc[0], "first_day": calendar[starts].date,
                             "last_day": calendar[[e - 1 for e in ends]].date, "mean_revenue": means,
                             "previous_mean": pd.array([None, *means[:-1]], "Float64")})

    return series.groupBy("channel").applyInPandas(
        cut, "channel string, first_day date, last_day date, mean_revenue double, previous_mean double")
