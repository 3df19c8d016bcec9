"""Serving layouts: exports, the per-user timeline table and store compaction.

Rows are laid out by a hash bucket of the user, so a one-user read touches
one bucket folder: ``bucket = pmod(xxhash64(user), buckets)``. Writers
range-partition on (bucket, key) so that a hot user's bucket is split over
many tasks and files instead of landing in one.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chirpflow.functions.labels import count_object
from chirpflow.operators.analytics import top_users, user_col, user_timeline
from chirpflow.sources import store

ROWS_PER_BUCKET = 10_000_000
ROWS_PER_FILE = 2_000_000


def user_bucket(user: Column, buckets: int) -> Column:
    return F.pmod(F.xxhash64(user), F.lit(buckets)).cast("int")


def bucket_count(keyed: DataFrame) -> int:
    """The number of buckets a table was laid out in, kept with its ``user`` column."""
    return keyed.schema["user"].metadata["buckets"]


def top_users_objects(posts: DataFrame, k: int = 20) -> DataFrame:
    """``rank`` and the ``{_id: user, count: n}`` object of each top user."""
    best = top_users(posts, k)
    return best.select("rank", count_object(F.col("user"), F.col("tweet_count")).alias("json"))


def user_timeline_objects(posts: DataFrame, user: str) -> DataFrame:
    """One user's timeline rows with their ``{_id: day, count: n}`` objects."""
    tl = user_timeline(posts, user)
    return tl.withColumn("json", count_object(F.col("day"), F.col("tweet_count")))


def export_objects(result: DataFrame, path: str) -> DataFrame:
    """Write ``result.json`` as a JSON-lines export and return ``result``.

    The result is checkpointed first, so the export and the caller read
    the same rows and the query behind them runs once.
    """
    fixed = result.checkpoint(eager=True)
    store.export_json_lines(fixed.coalesce(1), path)
    return fixed


def write_keyed_by_user(df: DataFrame, root: str, rows_per_file: int = ROWS_PER_FILE, tie_key: str | None = None,
                        rows_per_bucket: int = ROWS_PER_BUCKET) -> str:
    """Replace the table at ``root`` with ``df`` laid out by user bucket; returns the version path.

    The numbers of buckets and files follow the row count. Range partitioning on
    (bucket, user[, tie_key]) balances the files; with a unique ``tie_key``
    even one user holding a third of all rows is spread over many files.
    """
    rows = df.count()
    files, buckets = (max(1, math.ceil(rows / n)) for n in (rows_per_file, rows_per_bucket))
    keys = ["bucket", "user"] + ([tie_key] if tie_key else [])
    keyed = df.withColumn("bucket", user_bucket(user_col(df), buckets)).withMetadata("user", {"buckets": buckets})
    laid_out = keyed.repartitionByRange(files, *keys).sortWithinPartitions(*keys)
    return store.replace_table(laid_out, root, partition_by=["bucket"])


def read_user(keyed: DataFrame, user: str) -> DataFrame:
    """Rows of one user from a table laid out by user bucket; other buckets are not read."""
    return keyed.where((F.col("bucket") == user_bucket(F.lit(user), bucket_count(keyed)))
                       & (user_col(keyed) == F.lit(user)))
