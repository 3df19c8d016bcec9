"""Named Parquet tables in a folder, read in batch or as a stream.

A folder of tables holds one ``<name>.parquet`` per table. Batch reads go
straight to Parquet so filters and column pruning reach the scan. Stream
reads watch the table's folder, which lets a table that grows by new files
feed a Structured Streaming query.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def read_table_stream(spark: SparkSession, tables_dir: str, name: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """The table as an unbounded stream of its files, schema from the current data.

    The table may be one file or a folder of files; files added to the folder
    are read when they appear. The path is written as a pattern, because a
    stream accepts a single file only where a pattern names it.
    """
    schema = read_table(spark, tables_dir, name).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(f"{tables_dir.rstrip('/')}/{name}.parque[t]")


def spread(df: DataFrame) -> DataFrame:
    """Spread a narrow input over the cluster's cores before heavy per-row work.

    A table stored as one large row group is read by one task; parsing it
    would then run on one core. When the scan yields fewer than half as
    many partitions as the cluster has cores, rows are dealt round-robin to
    one partition per core. Wide inputs are returned unchanged.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() * 2 < cores:
        return df.repartition(cores)
    return df
