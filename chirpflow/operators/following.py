"""The next event after each row, per user, however far away it is.

Rows and events meet in slots of time, so that an account with a large share
of all rows is spread over as many tasks as it was active in. What a slot
can't answer itself is answered by the first event of a later one, of which
there is one row per user and slot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SLOT_SECONDS = 3600


def with_next_event(rows: DataFrame, events: DataFrame, at: str, event_at: str, slot_seconds: int = SLOT_SECONDS) -> DataFrame:
    """The rows with ``event_at``: the earliest such time among their user's events that isn't before ``at``; null if there is none.

    Both frames have a ``user``, compared exactly. Repeated events change nothing; rows without a user or time get null.
    """
    slot = lambda c: F.floor(F.unix_micros(c) / (slot_seconds * 1_000_000))
    times = events.select(events["user"], F.col(event_at).alias("_event")).where(F.col("_event").isNotNull()).distinct()
    times = times.withColumns({"_at": F.col("_event"), "_slot": slot("_event")})
    mine = rows.withColumns({"_at": F.col(at), "_slot": slot(at), "_row": F.lit(True)})
    # From the latest time down, the smallest event so far is the next one; rows at an event's own time are answered by it.
    later = Window.partitionBy("user", "_slot").orderBy(F.desc("_at")).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    near = mine.unionByName(times, allowMissingColumns=True).withColumn("_near", F.min("_event").over(later)).where("_row")

    asked = mine.select(mine["user"], "_slot", F.lit(None).cast("timestamp").alias("_event"))
    slots = times.select(times["user"], "_slot", "_event").unionByName(asked).groupBy("user", "_slot").agg(F.min("_event").alias("_first"))
    after = Window.partitionBy("user").orderBy(F.desc("_slot")).rowsBetween(Window.unboundedPreceding, -1)
    far = slots.withColumn("_far", F.min("_first").over(after)).where("_far IS NOT NULL").select("user", "_slot", "_far")
    return near.join(far, ["user", "_slot"], "left").select(*(near[c] for c in rows.columns), F.coalesce("_near", "_far").alias(event_at))
