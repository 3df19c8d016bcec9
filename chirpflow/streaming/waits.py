"""How long posts wait for the next dashboard lookup of their account, kept current.

Posts and lookups arrive in one stream, in any order. Every post has one row:
its next lookup, or none while it waits. A lookup that arrives late may be
earlier than the one a post already has, so a micro-batch judges its own posts
and all earlier ones that its lookups could answer better. Those are found by
account: rows are stored in the order of a hash bucket of the name, so that
Parquet's statistics leave most rows of other accounts unread.

Rows live beside the checkpoint as a log of changes, so waiting posts outlast
a restart, and a micro-batch that runs twice changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chirpflow.operators.analytics import user_col
from chirpflow.operators.dashboard import timeline_requests
from chirpflow.operators.following import with_next_event
from chirpflow.operators.serving import user_bucket
from chirpflow.sources import store
from chirpflow.streaming.live import LIVE_TRIGGER, read_appended, read_keyed, start_publishing

BUCKETS = 256
KEYS = ["bucket", "user", "doc_id"]


def posts_and_lookups(posts: DataFrame, hits: DataFrame, buckets: int = BUCKETS) -> DataFrame:
    """Both streams as one: a post has a ``doc_id`` and ``stored_at``, a lookup of a named account ``looked_at``."""
    lookups = timeline_requests(hits).where(user_col(hits) != "")
    both = posts.select(user_col(posts).alias("user"), "doc_id", F.timestamp_millis("producedTweetTime").alias("stored_at")).unionByName(
        lookups.select(user_col(lookups).alias("user"), F.col("requested_at").alias("looked_at")), allowMissingColumns=True)
    return both.withColumn("bucket", user_bucket(F.col("user"), buckets))


def start_waits(events: DataFrame, root: str, checkpoint: str, trigger: str = LIVE_TRIGGER, compact_every: int = 100) -> StreamingQuery:
    """Keep every post's next lookup published under ``root``, from the stream that ``posts_and_lookups`` gives."""
    spark = events.sparkSession

    def in_order(rows: DataFrame) -> DataFrame:
        return rows.repartitionByRange(*rows.columns[:3]).sortWithinPartitions("bucket")

    def publish(batch: DataFrame, batch_id: int) -> None:
        lookups = batch.where("looked_at IS NOT NULL").select("bucket", "user", "looked_at").distinct()
        store.log_append(in_order(lookups), f"{root}/lookups", batch_id)
        posts = batch.where("doc_id IS NOT NULL").select(*KEYS, "stored_at")
        buckets = [r.bucket for r in batch.select("bucket").distinct().collect()]
        if store.committed_versions(spark, f"{root}/waits/{store.LOG_BATCHES}"):
            span = lookups.groupBy("bucket", "user").agg(F.min("looked_at").alias("first"), F.max("looked_at").alias("last"))
            earlier = read_waits(spark, root).where(F.col("bucket").isin(buckets)).join(span, ["bucket", "user"])
            open_to = (F.col("stored_at") <= F.col("last")) & (F.col("next_lookup").isNull() | (F.col("next_lookup") > F.col("first")))
            posts = posts.unionByName(earlier.where(open_to).select(*KEYS, "stored_at")).distinct()
        known = read_appended(spark, f"{root}/lookups").where(F.col("bucket").isin(buckets)).withColumnRenamed("looked_at", "next_lookup")
        store.log_append(in_order(with_next_event(posts, known, "stored_at", "next_lookup")), f"{root}/waits", batch_id)
        if (batch_id + 1) % compact_every == 0:
            store.log_compact(in_order(read_waits(spark, root)), f"{root}/waits", batch_id)
            store.log_compact(in_order(read_appended(spark, f"{root}/lookups").distinct()), f"{root}/lookups", batch_id)

    return start_publishing(events, "append", publish, checkpoint, trigger)


def read_waits(spark: SparkSession, root: str) -> DataFrame:
    """Every post's ``bucket, user, doc_id, stored_at, next_lookup`` as of the last micro-batch."""
    return read_keyed(spark, f"{root}/waits", KEYS)
