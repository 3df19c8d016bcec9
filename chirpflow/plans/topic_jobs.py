"""Batch jobs over the retained message topic.

Each job takes ``(spark, tables_dir)`` and reads ``topic_log`` (the topic as
a Kafka source presents it: key, value, topic, partition, offset, timestamp)
from that folder. Jobs that must publish a table write it under the
session's shared folder and return what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chirpflow.operators import ingest as I
from chirpflow.session import run_dir, use_utc
from chirpflow.sources.store import read_current, replace_table
from chirpflow.sources.tables import read_table, spread


def _topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, tables_dir, "topic_log")


def _main(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages of the main topic, spread over the cores for parsing."""
    return spread(I.subscribe(_topic(spark, tables_dir), [I.MAIN_TOPIC]))


def topic_subscribe_job(spark: SparkSession, tables_dir: str,
                        topics: tuple[str, ...] = (I.MAIN_TOPIC,)) -> DataFrame:
    return I.subscribe(_topic(spark, tables_dir), topics)


TOPIC_SUBSCRIBE_SQL = """
SELECT "key", "value", topic, "partition", "offset", "timestamp" FROM topic_log
WHERE topic IN ('posts_live')
"""


def reparse_topic(spark: SparkSession, messages: DataFrame, root: str) -> DataFrame:
    """Parse the whole retained topic into a fresh version of the ingest table at ``root``.

    Each message is parsed once; the version holds the posts (``outcome =
    post``) and the rejects (``outcome = reject``) and becomes current
    atomically when its write commits, so readers see the previous version
    until then. Returns the new posts with their positions.
    """
    replace_table(I.ingest_rows(messages), root, partition_by=["outcome"])
    return I.posts_of(read_current(spark, root), with_position=True)


def reparsed_rejects(spark: SparkSession, root: str) -> DataFrame:
    """The rejects of the current version of a reparsed table."""
    return I.rejects_of(read_current(spark, root))


def topic_reparse_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reparse_topic(spark, _main(spark, tables_dir), f"{run_dir(spark, 'topic_reparse')}/table")


def ingest_rejects_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return I.rejected(I.parse_lossless(_main(spark, tables_dir)))


def batch_preview_job(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    return I.preview(_main(spark, tables_dir), n)


def compat_drift_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return I.compat_drift(_main(spark, tables_dir))


def topic_partition_stats_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return I.partition_stats(_topic(spark, tables_dir))


TOPIC_PARTITION_STATS_SQL = """
SELECT topic, "partition", count(*) AS messages, count(*) FILTER (WHERE "value" IS NULL) AS null_values,
       min("offset") AS min_offset, max("offset") AS max_offset,
       min("timestamp") AS first_ts, max("timestamp") AS last_ts
FROM topic_log GROUP BY topic, "partition"
"""


def late_arrivals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return I.late_arrivals(_main(spark, tables_dir))


def topic_ingest_compat_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The old consumer's rows for the whole retained topic, in one batch."""
    return I.clean_compat(_main(spark, tables_dir))


def message_fields_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every main-topic message split the old consumer's way into four raw fragments.

    ``fragments`` counts the comma fragments (trailing empty ones dropped);
    the four fields are null when there are fewer than four.
    """
    withc = I.with_compat_fields(_main(spark, tables_dir).where(F.col("value").isNotNull()))
    frag = F.col("c.fragments")
    enough = F.size(frag) >= 4
    return withc.select(
        "partition", "offset", F.size(frag).alias("fragments"),
        *[F.when(enough, F.get(frag, i)).alias(n) for i, n in enumerate(("id", "date", "user", "text"))])


def clean_compat_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The old consumer's cleaned rows for every splittable main-topic message, with position."""
    withc = I.with_compat_fields(_main(spark, tables_dir).where(F.col("value").isNotNull()))
    ok = withc.where(F.size("c.fragments") >= 4)
    return ok.select("partition", "offset", F.col("c.id").alias("id"), F.col("c.date").alias("date"),
                     F.col("c.user").alias("user"), F.col("c.text").alias("text"))
