"""Tables that jobs write: append-only stores, atomically replaced tables, exports.

Paths may be any Hadoop-compatible file system. An atomically replaced
table is a folder of versions named so that they sort by write time. A
version counts only once its writing job has committed (the committer's
``_SUCCESS`` marker), and readers take the newest committed version, so a
reader sees either all of the old rows or all of the new ones. Nothing is
deleted in place; a retention job can drop old versions later.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chirpflow.session import run_dir

COMMIT_MARKER = "_SUCCESS"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def replace_table(df: DataFrame, root: str, partition_by: list[str] | None = None,
                  sequence: int | None = None) -> str:
    """Write ``df`` as a new version of the table at ``root``; it becomes current on commit.

    Versions sort by ``sequence`` (a micro-batch id, say) or else by write
    time. Returns the version's path.
    """
    order = time.time_ns() if sequence is None else sequence
    version = f"v-{order:020d}-{uuid.uuid4().hex[:8]}"
    path = f"{root.rstrip('/')}/{version}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def committed_versions(spark: SparkSession, root: str) -> list[str]:
    """Paths of all committed versions under ``root``, oldest first (one listing call)."""
    fs, _ = _fs(spark, root.rstrip("/"))
    base = root.rstrip("/")
    pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{base}/v-*/{COMMIT_MARKER}")
    found = fs.globStatus(pattern)
    names = sorted({st.getPath().getParent().getName() for st in (found or [])})
    return [f"{base}/{n}" for n in names]


def version_sequence(path: str) -> int:
    """The sequence number a version was written with."""
    return int(path.rstrip("/").rsplit("/", 1)[-1].split("-")[1])


def current_path(spark: SparkSession, root: str) -> str:
    """Path of the newest committed version under ``root``."""
    versions = committed_versions(spark, root)
    if not versions:
        raise FileNotFoundError(f"no committed version under {root}")
    return versions[-1]


def read_current(spark: SparkSession, root: str) -> DataFrame:
    """The current version of an atomically replaced table."""
    return spark.read.parquet(current_path(spark, root))


def read_versions(spark: SparkSession, root: str) -> DataFrame:
    """The rows of every committed version, each with its sequence number as ``version``."""
    rows = spark.read.parquet(*committed_versions(spark, root))
    return rows.withColumn("version", F.regexp_extract(F.col("_metadata.file_path"), r"/v-(\d{20})-", 1).cast("int"))


# A version log is a table kept as a folder of committed batches plus, from
# time to time, a compacted base: readers take the newest base and the
# batches written after it, so a read touches a bounded number of folders.
LOG_BATCHES = "batches"
LOG_BASE = "base"


def log_append(df: DataFrame, root: str, sequence: int) -> str:
    """Add one batch (e.g. one micro-batch's rows) to the log at ``root``."""
    return replace_table(df, f"{root.rstrip('/')}/{LOG_BATCHES}", sequence=sequence)


def log_parts(spark: SparkSession, root: str) -> tuple[str | None, list[str]]:
    """The newest committed base and the committed batches newer than it."""
    bases = committed_versions(spark, f"{root.rstrip('/')}/{LOG_BASE}")
    base = bases[-1] if bases else None
    since = version_sequence(base) if base else -1
    # A micro-batch replayed after a failure may have committed twice with
    # the same rows; one folder per sequence number is kept.
    by_sequence: dict[int, str] = {}
    for path in committed_versions(spark, f"{root.rstrip('/')}/{LOG_BATCHES}"):
        by_sequence.setdefault(version_sequence(path), path)
    return base, [p for seq, p in sorted(by_sequence.items()) if seq > since]


def log_compact(merged: DataFrame, root: str, sequence: int) -> str:
    """Write ``merged`` (the log's content up to ``sequence``) as the new base."""
    return replace_table(merged, f"{root.rstrip('/')}/{LOG_BASE}", sequence=sequence)


class Retention:
    """Versions one writer made in this run, dropped once enough newer ones exist.

    Only folders this writer created are ever deleted, and the newest
    ``keep`` stay so that readers of a recent version are not cut off.
    """

    def __init__(self, spark: SparkSession, keep: int = 10):
        self.spark = spark
        self.keep = keep
        self.made: list[str] = []

    def add(self, path: str) -> None:
        self.made.append(path)
        while len(self.made) > self.keep:
            self.drop(self.made.pop(0))

    def drop(self, path: str) -> None:
        fs, hpath = _fs(self.spark, path)
        fs.delete(hpath, True)


def staged(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared folder and read back.

    Later steps then neither compute it again nor guess its size: joins see
    how large the files are and broadcast them only where they are small.
    """
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def append(df: DataFrame, path: str, fmt: str = "parquet", **options) -> None:
    """Append rows; the store has no key, so repeated rows stay."""
    df.write.format(fmt).options(**options).mode("append").save(path)


def scan(spark: SparkSession, path: str, fmt: str = "parquet", schema=None, **options) -> DataFrame:
    reader = spark.read.format(fmt).options(**options)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


def export_json_lines(df: DataFrame, path: str, column: str = "json") -> None:
    """Write a column of JSON text as a JSON-lines export (one object per line)."""
    df.select(column).write.mode("errorifexists").text(path)
