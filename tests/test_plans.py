"""Physical plans: pruning, pushdown, top-k operators, and no Python row evaluation."""

from __future__ import annotations

import os

import pytest

from chirpflow.plans import store_jobs, topic_jobs


def tables() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_top_users_reads_one_column_and_takes_ordered(spark):
    p = plan(store_jobs.top_users_job(spark, tables()))
    assert "TakeOrderedAndProject" in p
    assert "partial_count" in p
    assert "ReadSchema: struct<user:string>" in p or "struct<user:string>" in p


def test_user_timeline_pushes_the_user_filter(spark):
    p = plan(store_jobs.user_timeline_job(spark, tables()))
    assert "EqualTo(user,relay_newsdesk)" in p


def test_top_users_by_day_limits_before_shuffle(spark):
    p = plan(store_jobs.top_users_by_day_job(spark, tables()))
    assert "WindowGroupLimit" in p


def test_topic_jobs_push_the_topic_filter(spark):
    p = plan(topic_jobs.ingest_rejects_job(spark, tables()))
    assert "EqualTo(topic,posts_live)" in p


def test_filters_do_not_repeat_the_parse(spark):
    for job in (topic_jobs.compat_drift_job, topic_jobs.ingest_rejects_job, topic_jobs.late_arrivals_job):
        assert len(plan(job(spark, tables()))) < 100_000


def test_range_counts_are_dealt_by_user_before_rows_multiply(spark):
    p = plan(store_jobs.range_top_users_job(spark, tables()))
    assert "REPARTITION_BY_NUM" in p


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas",
                "PythonUDF")
