"""Topic and archive jobs against plain-Python statements of the same rules."""

from __future__ import annotations

import os

import pytest

from chirpflow.plans import archive_jobs as R
from chirpflow.plans import topic_jobs as T
from tests import reference_parsers as ref
from tests.compare import assert_same, duck

FOLDERS = ["sf0.01", "odd"]


def tables(folder: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], folder)


def live_messages(folder):
    rows = duck(tables(folder), 'SELECT "partition", "offset", "value", "timestamp" FROM topic_log '
                                "WHERE topic = 'posts_live'")
    return {(p, o): (v, ts) for p, o, v, ts in rows}


@pytest.mark.parametrize("folder", FOLDERS)
def test_reparse_and_rejects_partition_the_topic(spark, folder):
    msgs = live_messages(folder)
    posts = {(r.partition, r.offset): (r.id, r.date, r.user, r.text)
             for r in T.topic_reparse_job(spark, tables(folder)).collect()}
    rejects = {(r.partition, r.offset) for r in T.ingest_rejects_job(spark, tables(folder)).collect()}
    assert not set(posts) & rejects
    assert set(posts) | rejects == set(msgs)
    for key, (value, _) in msgs.items():
        assert posts.get(key) == ref.lossless(value), key


@pytest.mark.parametrize("folder", FOLDERS)
def test_compat_drift_flags(spark, folder):
    msgs = live_messages(folder)
    rows = T.compat_drift_job(spark, tables(folder)).collect()
    assert len(rows) == sum(1 for v, _ in msgs.values() if ref.lossless(v) is not None)
    for r in rows:
        value = msgs[(r.partition, r.offset)][0]
        good, old = ref.lossless(value), ref.compat(value)
        want = (True,) * 4 if old is None else tuple(a != b for a, b in zip(good, old))
        assert (r.id_differs, r.date_differs, r.user_differs, r.text_differs) == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_old_consumer_rows(spark, folder):
    msgs = live_messages(folder)
    got = sorted(tuple(map(str, r[:4])) for r in T.topic_ingest_compat_batch(spark, tables(folder)).collect())
    want = sorted(tuple(map(str, c)) for c in (ref.compat(v) for v, _ in msgs.values()) if c is not None)
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_batch_preview(spark, folder):
    msgs = live_messages(folder)
    eligible = sorted(k for k, (v, _) in msgs.items()
                      if v is not None and len(ref.java_split(bytes(v).decode("utf-8", "replace"))) >= 4)
    rows = T.batch_preview_job(spark, tables(folder)).collect()
    assert [(r.partition, r.offset) for r in rows] == eligible[:10]
    for r in rows:
        parts = ref.java_split(bytes(msgs[(r.partition, r.offset)][0]).decode("utf-8", "replace"))
        assert [r.id, r.date, r.user, r.text] == parts[:4]


@pytest.mark.parametrize("folder", FOLDERS)
def test_late_arrivals(spark, folder):
    parsed = {(r.partition, r.offset): r for r in T.topic_reparse_job(spark, tables(folder)).collect()}
    msgs = live_messages(folder)
    want = set()
    for key, r in parsed.items():
        ts = msgs[key][1]
        if r.created_at is not None:
            delay = (ts.replace(tzinfo=None) - r.created_at).total_seconds()
            if delay > 86400:
                want.add((key, int(delay // 1)))
    got = {((r.partition, r.offset), r.delay_s) for r in T.late_arrivals_job(spark, tables(folder)).collect()}
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_partition_stats(spark, folder):
    assert_same(T.topic_partition_stats_job(spark, tables(folder)), tables(folder),
                T.TOPIC_PARTITION_STATS_SQL)


@pytest.mark.parametrize("folder", FOLDERS)
def test_archive_scan_rejects_publish(spark, folder):
    lines = duck(tables(folder), "SELECT file_name, line_no, line FROM archive_lines")
    scanned = {(r.file_name, r.line_no): tuple(r[2:]) for r in R.archive_scan_job(spark, tables(folder)).collect()}
    rejected = {(r.file_name, r.line_no): r.fields for r in R.archive_rejects_job(spark, tables(folder)).collect()}
    published = {(r.file_name, r.line_no): r.value for r in R.archive_publish_job(spark, tables(folder)).collect()}
    assert len(scanned) + len(rejected) == len(lines)
    for f, n, line in lines:
        fields = ref.csv_fields(line)
        if len(fields) >= 6:
            assert scanned[(f, n)] == tuple(fields[:6])
            assert published[(f, n)] == ref.message(fields[1], fields[2], fields[4], fields[5])
        else:
            assert rejected[(f, n)] == len(fields)


@pytest.mark.parametrize("folder", FOLDERS)
def test_backfills_equal_publish_then_parse(spark, folder):
    lines = duck(tables(folder), "SELECT file_name, line_no, line FROM archive_lines")
    want, want_old = [], []
    for _, _, line in lines:
        fields = ref.csv_fields(line)
        if len(fields) >= 6:
            msg = ref.message(fields[1], fields[2], fields[4], fields[5]).encode()
            want.append(tuple(map(str, ref.lossless(msg))))
            want_old.append(tuple(map(str, ref.compat(msg))))
    got = [tuple(map(str, r[:4])) for r in R.archive_backfill_job(spark, tables(folder)).collect()]
    assert sorted(got) == sorted(want)
    got_old = [tuple(map(str, r[2:6])) for r in R.archive_compat_backfill_job(spark, tables(folder)).collect()]
    assert sorted(got_old) == sorted(want_old)
