"""Batch jobs over the CSV archive of posts.

Each job takes ``(spark, tables_dir)`` and reads ``archive_lines``: one row
per archive record with its file name and position. Records with fewer
than six fields are quarantined with their place; outputs that a job must
publish are written under the session's shared folder and read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chirpflow.functions.compat import strip_quotes
from chirpflow.operators import archive as R
from chirpflow.operators import polarity
from chirpflow.session import run_dir, use_utc
from chirpflow.sources import store, topic
from chirpflow.sources.tables import read_table, spread

MAIN_TOPIC = "posts_live"


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return spread(read_table(spark, tables_dir, "archive_lines"))


def read_archive(spark: SparkSession, tables_dir: str, base: str) -> DataFrame:
    """The usable records, from one parse of the archive that also writes the short records to quarantine."""
    records = R.sort_out(_lines(spark, tables_dir))
    records.write.partitionBy("outcome").parquet(f"{base}/records")
    # An empty archive leaves no file to take the columns from.
    return R.usable_records(spark.read.schema(records.schema).parquet(f"{base}/records"))


def archive_scan_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_archive(spark, tables_dir, run_dir(spark, "archive_scan"))


def archive_rejects_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.reject_records(_lines(spark, tables_dir))


def publish_archive(records: DataFrame, target: str, topic_name: str = MAIN_TOPIC,
                    fmt: str = "parquet", **options) -> None:
    """Publish one message per usable record; its file and line travel as message headers."""
    topic.publish(topic.as_messages(R.publish_values(records), topic_name, ["file_name", "line_no"]),
                  target, fmt, **options)


def archive_publish_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    base = run_dir(spark, "archive_publish")
    publish_archive(read_archive(spark, tables_dir, base), f"{base}/topic")
    sent = spark.read.parquet(f"{base}/topic")
    return sent.select(
        topic.header_value("file_name").alias("file_name"),
        topic.header_value("line_no").cast("bigint").alias("line_no"),
        F.decode("value", "UTF-8").alias("value"),
    )


def archive_backfill_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    base = run_dir(spark, "archive_backfill")
    store.append(R.backfill_posts(read_archive(spark, tables_dir, base)), f"{base}/posts")
    return spark.read.parquet(f"{base}/posts")


def archive_compat_backfill_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    base = run_dir(spark, "archive_compat_backfill")
    lines = _lines(spark, tables_dir)
    store.append(R.compat_backfill(R.scan_records(lines)), f"{base}/store")
    return spark.read.parquet(f"{base}/store")


def polarity_classifier_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train on labelled archive texts, save model and accuracy, predict the held-out records."""
    records = R.scan_records(_lines(spark, tables_dir))
    return polarity.train_and_evaluate(records, run_dir(spark, "polarity_classifier"))


def archive_project_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each usable record as the producer's record: id, date, user, cleaned text, empty time."""
    records = R.scan_records(_lines(spark, tables_dir))
    return records.select("file_name", "line_no", "id", "date", "user",
                          strip_quotes(F.col("text")).alias("text"),
                          F.lit("").alias("producedTweetTime"))


# Field count per record: drop quoted sections, then count the commas left.
ARCHIVE_REJECTS_SQL = """
SELECT file_name, line_no, line, CAST(fields AS INTEGER) AS fields FROM (
  SELECT file_name, line_no, line,
         CASE WHEN line = '' THEN 0
              ELSE length(bare) - length(replace(bare, ',', '')) + 1 END AS fields
  FROM (SELECT *, regexp_replace(line, '"(?:[^"]|"")*"', '', 'g') AS bare FROM archive_lines))
WHERE fields < 6
"""
