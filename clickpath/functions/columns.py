"""Column expressions shared by the operators. All are Spark built-ins."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE_MICROS = 60_000_000
HOUR_MICROS = 60 * MINUTE_MICROS
DAY_MICROS = 24 * HOUR_MICROS

# Money is summed as an exact decimal and returned as a double, so totals do
# not depend on the order in which partitions are added up.
# Eighteen decimals hold every digit of an amount of a cent or more.
MONEY_TYPE = "decimal(38,18)"


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def event_param(key: str, slot: str, params: str = "event_params") -> Column:
    """Value slot of the first parameter entry whose key equals `key`.

    A missing key, a NULL list, or a value stored only in another slot gives
    NULL; a repeated key yields its first entry.
    """
    first = F.get(F.filter(F.col(params), lambda p: p["key"] == F.lit(key)), 0)
    return first["value"][slot]


def exact_sum(c, dtype: str = MONEY_TYPE) -> Column:
    """Sum skipping NULLs (NULL when all are NULL), exact and order independent."""
    return F.sum(col(c).cast(dtype)).cast("double")


def whole_units(start_micros, end_micros, unit_micros: int) -> Column:
    """Whole units elapsed from start to end, rounded toward zero (exact integer arithmetic)."""
    return int_div(col(end_micros) - col(start_micros), unit_micros)


def int_div(numerator: Column, divisor: int) -> Column:
    """64-bit integer division truncating toward zero."""
    exact_multiple = numerator - (numerator % F.lit(divisor))
    return (exact_multiple / F.lit(divisor)).cast("long")


def whole_minutes(start_micros, end_micros) -> Column:
    return whole_units(start_micros, end_micros, MINUTE_MICROS)


def whole_days(start_micros, end_micros) -> Column:
    return whole_units(start_micros, end_micros, DAY_MICROS)


def micros(ts) -> Column:
    return F.unix_micros(col(ts))


def utc_month(ts) -> Column:
    """First day of the UTC calendar month of a timestamp (session zone is UTC)."""
    return F.trunc(F.to_date(col(ts)), "month")


def month_offset(start_month, month) -> Column:
    """Whole calendar months between two month starts."""
    return ((F.year(col(month)) - F.year(col(start_month))) * 12
            + (F.month(col(month)) - F.month(col(start_month)))).cast("long")


def time_bucket(ts_micros, bucket_micros: int) -> Column:
    """Fixed-width time bucket number of an epoch-microsecond value."""
    return F.floor(col(ts_micros) / F.lit(bucket_micros)).cast("long")
