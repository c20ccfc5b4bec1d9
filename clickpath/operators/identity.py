"""Identity: map devices to customer logins.

A device that ever signed in is stitched to the login it used first; every
event of that device, before or after sign-in, then belongs to that login.
The map is one row per device and is joined to events on the device id with a
shuffle or, when adaptive execution measures it small, a broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def stitch_identities(staged: DataFrame) -> DataFrame:
    """Per device that signed in, the login with the earliest first use (ties: smaller login).

    The earliest (time, login) pair of the device is the same as taking each
    login's first time and then the smallest, so one partially aggregated
    `min` over a struct does it. Repeated rows change nothing.
    """
    signed_in = staged.where(F.col("anonymous_id").isNotNull() & F.col("user_id").isNotNull())
    return (signed_in.groupBy("anonymous_id")
            .agg(F.min(F.struct("event_time", "user_id")).alias("_first"))
            .select("anonymous_id", F.col("_first.user_id").alias("stitched_user_id")))


def resolve_identity(staged: DataFrame, identities: DataFrame) -> DataFrame:
    """Attach `global_user_id`: the device's stitched login, else the device id.

    The row's own `user_id` is ignored. All staged columns are kept.
    """
    joined = staged.join(identities, on="anonymous_id", how="left")
    return joined.withColumn("global_user_id", F.coalesce("stitched_user_id", "anonymous_id")).drop("stitched_user_id")


def resolved_events(staged: DataFrame, identities: DataFrame) -> DataFrame:
    """The resolve_identity result in its published shape."""
    return resolve_identity(staged, identities).select(
        "event_id", "anonymous_id", "event_time", "event_name", "global_user_id")
