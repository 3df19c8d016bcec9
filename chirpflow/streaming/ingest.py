"""Streaming ingest: topic messages to typed posts, with rejects kept.

One Structured Streaming query parses each micro-batch once and writes
through Spark's file sink, whose commit log makes every micro-batch land
exactly once, also across restarts and lost executors. The sink's table is
partitioned by ``outcome``: ``post`` rows are the store, ``reject`` rows
(with their message text and reason) are the rejects table, and readers
pick one through partition pruning.

The trigger is a parameter: a processing-time interval in production
(2 seconds, as the first consumer used), ``available_now`` to drain what
is there and stop. Restarting with the same checkpoint resumes after the
last committed offset.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chirpflow.functions.pyliteral import message_text
from chirpflow.operators import ingest as I
from chirpflow.session import run_dir
from chirpflow.sources import store

AVAILABLE_NOW = "available_now"
INGEST_TRIGGER = "2 seconds"
POST = I.POST
REJECT = I.REJECT
ingest_rows = I.ingest_rows


def trigger_options(trigger: str) -> dict:
    if trigger == AVAILABLE_NOW:
        return {"availableNow": True}
    return {"processingTime": trigger}


def from_marks(messages: DataFrame, marks: DataFrame) -> DataFrame:
    """Messages at or after their partition's start mark; unmarked partitions from 0.

    Marks hold one row per topic partition, so the join broadcasts a table
    bounded by the partition count.
    """
    m = marks.groupBy("topic", "partition").agg(F.min("start_offset").alias("_start"))
    joined = messages.join(F.broadcast(m), ["topic", "partition"], "left")
    kept = joined.where(F.col("offset") >= F.coalesce(F.col("_start"), F.lit(0)))
    return kept.drop("_start")


def end_marks(messages: DataFrame) -> DataFrame:
    """Each partition's end offset (last offset + 1) in a batch read of the topic.

    Recorded at the first start, these are the marks ``from_marks`` keeps to.
    """
    return messages.groupBy("topic", "partition").agg(
        (F.max("offset") + 1).alias("start_offset"))


def record_marks(spark: SparkSession, messages: DataFrame, root: str) -> DataFrame:
    """The start marks under ``root``, recording them from ``messages`` on the first start only."""
    if not store.committed_versions(spark, root):
        store.replace_table(end_marks(messages).coalesce(1), root)
    return store.read_current(spark, root)


def kafka_starting_offsets(marks: DataFrame) -> str:
    """Marks as the Kafka source's ``startingOffsets`` JSON (one entry per partition)."""
    offsets: dict[str, dict[str, int]] = {}
    for row in marks.select("topic", "partition", "start_offset").collect():
        offsets.setdefault(row.topic, {})[str(row.partition)] = int(row.start_offset)
    return json.dumps(offsets)


def pace_options(fmt: str, cap: int) -> dict:
    """Source options that bound a micro-batch: ``cap`` offsets on Kafka.

    A topic folder is paced by files instead (one file per trigger), so its
    files must hold at most ``cap`` messages each.
    """
    if fmt == "kafka":
        return {"maxOffsetsPerTrigger": int(cap)}
    return {"maxFilesPerTrigger": 1}


def once_each(rows: DataFrame) -> DataFrame:
    """The rows of ``ingest_rows`` with each post once, however often and late it is delivered again.

    Posts are the same if they have an id and agree in all of id, date, user
    and text. Streaming state keeps a digest of every post, for ever. Rejects
    and posts without an id are all kept, as nothing proves them repeats.
    """
    # Each part's length keeps its end apart from the next part's start.
    content = F.sha2(F.concat_ws(":", "id", F.length("date"), "date", F.length("user"), "user", "text"), 256)
    same = F.when((F.col("outcome") == POST) & F.col("id").isNotNull(), content).otherwise(F.concat_ws(":", *I.POSITION))
    return rows.withColumn("delivery", same).dropDuplicates(["delivery"]).drop("delivery")


def start_ingest(messages: DataFrame, table: str, checkpoint: str,
                 trigger: str = INGEST_TRIGGER, query_name: str | None = None,
                 parallelism: int | None = None, once: bool = False) -> StreamingQuery:
    """Start the ingest of a stream of topic messages into the table at ``table``.

    ``parallelism`` deals each micro-batch round-robin over that many tasks
    before parsing; use it for a narrow source (few topic partitions or
    files). With Kafka, the source's ``minPartitions`` option does the same
    without a shuffle. With ``once``, posts that are delivered again are left out.
    """
    if parallelism:
        messages = messages.repartition(parallelism)
    rows = ingest_rows(messages)
    writer = ((once_each(rows) if once else rows).writeStream
              .format("parquet")
              .partitionBy("outcome")
              .option("checkpointLocation", checkpoint)
              .trigger(**trigger_options(trigger)))
    if query_name:
        writer = writer.queryName(query_name)
    return writer.start(table)


def await_idle(query: StreamingQuery, timeout_s: float | None = None) -> None:
    """Wait for an ``available_now`` query to drain its input and stop; without a limit unless one is given."""
    if timeout_s is None:
        query.awaitTermination()
    elif not query.awaitTermination(timeout_s):
        query.stop()
        raise TimeoutError(f"stream {query.name or query.id} still running after {timeout_s}s")
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def stored_posts(spark: SparkSession, table: str) -> DataFrame:
    """The posts of an ingest table (the store)."""
    return I.posts_of(spark.read.parquet(table))


def stored_rejects(spark: SparkSession, table: str) -> DataFrame:
    return I.rejects_of(spark.read.parquet(table))


def compat_rows(messages: DataFrame) -> DataFrame:
    """The old consumer's rows (``outcome = post``) and its unsplittable messages (``reject``)."""
    withc = I.with_compat_fields(messages)
    ok = F.col("value").isNotNull() & (F.size("c.fragments") >= 4)
    reason = F.when(F.col("value").isNull(), F.lit("null_value")).otherwise(F.lit("too_few_fragments"))
    return withc.select(
        *I.POSITION,
        F.col("c.id").alias("id"), F.col("c.date").alias("date"),
        F.col("c.user").alias("user"), F.col("c.text").alias("text"),
        F.unix_millis(F.current_timestamp()).alias("producedTweetTime"),
        F.when(ok, F.lit(None)).otherwise(message_text(F.col("value"))).alias("value"),
        F.when(ok, F.lit(None)).otherwise(reason).alias("reason"),
        F.when(ok, F.lit(POST)).otherwise(F.lit(REJECT)).alias("outcome"),
    )


def start_compat_ingest(messages: DataFrame, table: str, checkpoint: str,
                        trigger: str = INGEST_TRIGGER) -> StreamingQuery:
    """The old consumer's ingest, without its data loss on failure: same fields, checkpointed."""
    return (compat_rows(messages).writeStream.format("parquet").partitionBy("outcome")
            .option("checkpointLocation", checkpoint).trigger(**trigger_options(trigger))
            .start(table))


def compat_posts(spark: SparkSession, table: str) -> DataFrame:
    rows = spark.read.parquet(table)
    return rows.where(F.col("outcome") == POST).select("id", "date", "user", "text", "producedTweetTime")


def topic_stream(spark: SparkSession, source: DataFrame, topics: Sequence[str] = (I.MAIN_TOPIC,)
                 ) -> DataFrame:
    """Restrict a stream of topic messages to the subscribed topics."""
    return source.where(F.col("topic").isin(list(topics)))


def start_console_preview(messages: DataFrame, n: int = 10,
                          trigger: str = INGEST_TRIGGER) -> StreamingQuery:
    """Print the first ``n`` messages of each micro-batch as the old consumer's four fields.

    For watching a live topic by eye; the batch job ``batch_preview`` gives a
    repeatable preview of a retained topic.
    """
    withc = I.with_compat_fields(messages.where(F.col("value").isNotNull()))
    frag = F.col("c.fragments")
    fields = withc.where(F.size(frag) >= 4).select(
        "partition", "offset",
        *[F.get(frag, i).alias(name) for i, name in enumerate(("id", "date", "user", "text"))])
    checkpoint = run_dir(messages.sparkSession, "console-preview")
    return (fields.writeStream.format("console").option("numRows", n).option("truncate", "false")
            .option("checkpointLocation", checkpoint).trigger(**trigger_options(trigger)).start())
