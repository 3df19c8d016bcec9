"""Files that Python workers write and read in the storage Spark uses."""

from __future__ import annotations

from pyarrow import fs
from pyspark.sql import SparkSession


def whole_path(spark: SparkSession, path: str) -> str:
    """The path with its scheme, as Spark itself takes it.

    A path without one belongs to the cluster's default file system, not to
    the disk of whichever worker opens it. Storage that workers can't reach
    is refused here, before any task runs.
    """
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    found = hadoop.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(hadoop).toString()
    scheme, _, rest = found.partition(":")
    found = f"{ {'s3a': 's3', 's3n': 's3'}.get(scheme, scheme)}:{rest if rest.startswith('//') else '//' + rest}"
    try:
        fs.FileSystem.from_uri(found)
    except Exception as e:
        raise ValueError(f"Python workers can't write to {found}: {e}") from e
    return found


def open_storage(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a whole path, and the path within it."""
    return fs.FileSystem.from_uri(path)
