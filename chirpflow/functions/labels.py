"""Small output helpers: dashboard labels, JSON objects and ingest stamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def total_label(total: Column) -> Column:
    """``"<n> Tweets"``, or ``" Zero Tweets"`` (leading space) for none."""
    return F.when(total > 0, F.concat(total.cast("string"), F.lit(" Tweets"))).otherwise(
        F.lit(" Zero Tweets"))


def count_object(key: Column, count: Column) -> Column:
    """JSON object ``{"_id": key, "count": n}``; a null key stays ``null``."""
    return F.to_json(F.struct(key.alias("_id"), count.alias("count")),
                     {"ignoreNullFields": "false"})


def ingest_stamp(clock_ms: int | None = None) -> Column:
    """Processing time in epoch milliseconds.

    One value per query (and so per micro-batch in a stream); pass
    ``clock_ms`` to pin it, e.g. for repeatable backfills.
    """
    if clock_ms is not None:
        return F.lit(int(clock_ms)).cast("bigint")
    return F.unix_millis(F.current_timestamp())
