"""Versioned tables, version logs and retention."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from chirpflow.session import run_dir
from chirpflow.sources import store


def test_newest_committed_version_is_current(spark):
    root = f"{run_dir(spark, 'versions')}/t"
    store.replace_table(spark.range(3), root, sequence=1)
    store.replace_table(spark.range(5), root, sequence=2)
    assert store.read_current(spark, root).count() == 5
    # A version folder without a commit marker is invisible to readers.
    os.makedirs(f"{root.removeprefix('file:')}/v-{9:020d}-unfinished")
    assert store.read_current(spark, root).count() == 5
    assert [store.version_sequence(p) for p in store.committed_versions(spark, root)] == [1, 2]


def test_log_reads_base_and_newer_batches(spark):
    root = f"{run_dir(spark, 'log')}/l"
    for seq in range(4):
        store.log_append(spark.range(seq * 10, seq * 10 + 2), root, seq)
    base, batches = store.log_parts(spark, root)
    assert base is None and len(batches) == 4
    merged = spark.read.parquet(*batches)
    store.log_compact(merged, root, 3)
    store.log_append(spark.range(100, 101), root, 4)
    base, batches = store.log_parts(spark, root)
    assert store.version_sequence(base) == 3
    assert [store.version_sequence(p) for p in batches] == [4]
    rows = spark.read.parquet(base, *batches).agg(F.count("*")).first()[0]
    assert rows == 9


def test_retention_drops_only_its_own_older_versions(spark):
    root = f"{run_dir(spark, 'retention')}/t"
    outsider = store.replace_table(spark.range(1), root, sequence=0)
    keep = store.Retention(spark, keep=2)
    for seq in range(1, 5):
        keep.add(store.replace_table(spark.range(seq), root, sequence=seq))
    left = store.committed_versions(spark, root)
    assert outsider in left
    assert [store.version_sequence(p) for p in left] == [0, 3, 4]
