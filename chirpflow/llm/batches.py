"""How the operators hand texts to Python and store what they compute on the way."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chirpflow.session import run_dir

ROWS_PER_BATCH = 500


def small_text_batches(spark: SparkSession) -> None:
    """Hand texts to Python workers a few hundred at a time.

    Spark's default of 10,000 rows suits short columns; with documents it
    would hold tens of megabytes, or far more where long texts meet.
    """
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(ROWS_PER_BATCH))


def stored(frame: DataFrame, name: str) -> DataFrame:
    """The frame written to a fresh folder of the cluster's shared storage and read from there.

    Cuts lineage in loops and keeps costly results when executors are lost.
    Unlike a checkpoint, the table that is read has its true size, by which
    Spark chooses its joins.
    """
    path = run_dir(frame.sparkSession, name)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def free_name(frame: DataFrame, name: str) -> str:
    """The name, with underscores after it until the frame has no such column; names count as equal in any case."""
    taken = {c.lower() for c in frame.columns}
    while name.lower() in taken:
        name += "_"
    return name
