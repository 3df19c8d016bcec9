"""Exact deduplication of a stream of documents with state kept on disk.

Texts are equal when they are the same after each run of ASCII white space
became one space. The stream keeps one entry per distinct digest, for ever:
the smallest document id with the file that holds it, and how many documents
had that digest. Entries live in RocksDB and are saved to the shared folder
with each micro-batch, so the job may stop and resume. Entries that changed
are published after each micro-batch.

A digest is only a claim. The whole texts behind each digest are compared,
and documents that merely share a digest are told apart by their text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chirpflow.llm.batches import stored
from chirpflow.session import run_dir

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def normalised(text: Column) -> Column:
    """The text with single spaces for runs of ASCII white space; empty for null."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), "[\\x20\\x09-\\x0D]+", " ")


def text_digest(text: Column) -> Column:
    """SHA-256 of the normalised text, as hexadecimal digits."""
    return F.sha2(F.encode(normalised(text), "UTF-8"), 256)


def keep_entries(stream: DataFrame, folder: str, key: str = "doc_id", text: str = "text", digest=text_digest) -> DataFrame:
    """Read the stream to its present end and return the entries: ``digest``, ``keep_id``, ``keep_file``, ``n``.

    ``folder`` holds the state and the published entries; the same folder
    again goes on with documents that arrived since.
    """
    spark = stream.sparkSession
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)
    spark.conf.set("spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage", "true")
    # Many stores hold little each: no disk set aside ahead of use, and only changes saved with a batch.
    spark.conf.set("spark.sql.streaming.stateStore.rocksdb.allowFAllocate", "false")
    spark.conf.set("spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled", "true")
    entries = (stream.select(digest(stream[text]).alias("digest"), stream[key].alias("id"), stream["_metadata.file_path"].alias("file"))
               .groupBy("digest").agg(F.min(F.struct(F.col("id").isNull().alias("none"), "id", "file")).alias("least"), F.count("*").alias("n")))

    def publish(changed: DataFrame, batch: int) -> None:
        changed.select("digest", F.col("least.id").alias("keep_id"), F.col("least.file").alias("keep_file"), "n").write.mode("overwrite").parquet(f"{folder}/entries/batch={batch}")

    (entries.writeStream.outputMode("update").option("checkpointLocation", f"{folder}/state")
     .trigger(availableNow=True).foreachBatch(publish).start().awaitTermination())
    changes = spark.read.parquet(f"{folder}/entries")
    latest = F.max_by(F.struct("keep_id", "keep_file", "n"), "batch").alias("latest")
    return changes.groupBy("digest").agg(latest).select("digest", "latest.*")


def group_copies(docs: DataFrame, entries: DataFrame, key: str = "doc_id", text: str = "text", digest=text_digest) -> DataFrame:
    """One row per document: key, ``keep_id``, ``group_size``, ``kept`` and ``digest``.

    Of equal texts the smallest key stays. Null counts as empty text. Rows
    that share a key are one document and share its fate; a group without any
    key keeps no row by name, its ``keep_id`` is null and all its rows stay.
    """
    entries = stored(entries.select("digest", "keep_id", "n"), "entries")
    rows = docs.select(docs[key].alias("id"), digest(docs[text]).alias("digest"))
    # Each task passes on one copy of a text at most, so the largest group stays small here.
    texts = docs.select(digest(docs[text]).alias("digest"), normalised(docs[text]).alias("body")).distinct()
    clashes = stored(texts.groupBy("digest").agg(F.count("*").alias("texts")).where("texts > 1").select("digest"), "clashes")
    plain = rows.join(entries, "digest")
    if not clashes.isEmpty():
        clashing = docs.select(docs[key].alias("id"), digest(docs[text]).alias("digest"), normalised(docs[text]).alias("body")).join(clashes, "digest", "left_semi")
        own = clashing.groupBy("body").agg(F.min("id").alias("keep_id"), F.count("*").alias("n"))
        plain = plain.join(clashes, "digest", "left_anti").unionByName(clashing.join(own, "body").drop("body"))
    return plain.select(F.col("id").alias(key), "keep_id", F.col("n").alias("group_size"),
                        F.coalesce(F.col("id") == F.col("keep_id"), F.col("keep_id").isNull()).alias("kept"), "digest")


def deduplicate(docs: DataFrame, stream: DataFrame, key: str = "doc_id", text: str = "text", digest=text_digest) -> DataFrame:
    """``group_copies`` of a table, with entries made from the same table read as a stream."""
    return group_copies(docs, keep_entries(stream, run_dir(docs.sparkSession, "dedup"), key, text, digest), key, text, digest)
