"""Jobs that give one row per message or record, against plain-Python statements of their rules."""

from __future__ import annotations

import os

import pytest

from chirpflow.plans import archive_jobs, topic_jobs
from tests.reference_parsers import compat, csv_fields, java_split


@pytest.fixture(params=["sf0.01", "odd"])
def tables(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def _messages(spark, tables):
    log = spark.read.parquet(f"{tables}/topic_log.parquet").where("topic = 'posts_live' and value is not null")
    return [(r["partition"], r["offset"], bytes(r["value"])) for r in log.collect()]


def test_message_fields(spark, tables):
    want = []
    for partition, offset, value in _messages(spark, tables):
        parts = java_split(value.decode("utf-8", "replace"))
        want.append((partition, offset, len(parts), *(parts[:4] if len(parts) >= 4 else [None] * 4)))
    assert sorted(map(tuple, topic_jobs.message_fields_job(spark, tables).collect()), key=repr) == sorted(want, key=repr)


def test_clean_compat(spark, tables):
    want = [(p, o, *c[:4]) for p, o, v in _messages(spark, tables) if (c := compat(v))]
    assert sorted(map(tuple, topic_jobs.clean_compat_job(spark, tables).collect()), key=repr) == sorted(want, key=repr)


def test_archive_project(spark, tables):
    want = []
    for r in spark.read.parquet(f"{tables}/archive_lines.parquet").collect():
        f = csv_fields(r.line)
        if len(f) >= 6:
            want.append((r.file_name, r.line_no, f[1], f[2], f[4], f[5].replace("'text': '", "").replace("'", ""), ""))
    assert sorted(map(tuple, archive_jobs.archive_project_job(spark, tables).collect()), key=repr) == sorted(want, key=repr)
