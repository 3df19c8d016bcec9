"""Laws that tie the jobs together: totals add up across different groupings."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from chirpflow.plans import store_jobs as S

FOLDERS = ["sf0.001", "odd"]


def tables(folder):
    return os.path.join(os.environ["TEST_DATA_DIR"], folder)


@pytest.mark.parametrize("folder", FOLDERS)
def test_counts_add_up_to_rows(spark, folder):
    rows = spark.read.parquet(os.path.join(tables(folder), "post_store.parquet")).count()
    for job, col in ((S.user_counts_job, "tweet_count"), (S.daily_counts_job, "tweet_count"),
                     (S.all_user_timelines_job, "tweet_count"), (S.store_batch_sizes_job, "rows"),
                     (S.user_activity_summary_job, "total")):
        assert job(spark, tables(folder)).agg(F.sum(col)).first()[0] == rows, job.__name__


@pytest.mark.parametrize("folder", FOLDERS)
def test_user_total_equals_timeline_sum(spark, folder):
    total = S.user_total_job(spark, tables(folder)).first()
    timeline = S.user_timeline_job(spark, tables(folder)).agg(F.sum("tweet_count")).first()[0] or 0
    assert total.total == timeline
    unknown = S.user_total_job(spark, tables(folder), user="RELAY_NEWSDESK ").first()
    assert (unknown.total, unknown.label) == (0, " Zero Tweets")


@pytest.mark.parametrize("folder", FOLDERS)
def test_shares_add_up_to_one(spark, folder):
    shares = [r.share for r in S.top_user_share_job(spark, tables(folder)).collect()]
    assert abs(sum(shares) - 1.0) < 1e-9


@pytest.mark.parametrize("folder", FOLDERS)
def test_timelines_per_user_match_user_counts(spark, folder):
    per_user = S.all_user_timelines_job(spark, tables(folder)).groupBy("user").agg(
        F.sum("tweet_count").alias("n"))
    counts = S.user_counts_job(spark, tables(folder))
    assert per_user.join(counts, "user", "full").where(
        F.col("n").isNull() | F.col("tweet_count").isNull() | (F.col("n") != F.col("tweet_count"))
    ).count() == 0


@pytest.mark.parametrize("folder", FOLDERS)
def test_leaderboard_last_day_is_top_users_of_dated_rows(spark, folder):
    history = S.leaderboard_history_job(spark, tables(folder))
    last = history.agg(F.max("day")).first()[0]
    final = sorted((r.rank, r.user, r.tweet_count) for r in history.where(F.col("day") == last).collect())
    dated = S.all_user_timelines_job(spark, tables(folder)).where(F.col("day").isNotNull())
    totals = dated.groupBy("user").agg(F.sum("tweet_count").alias("n")).collect()
    best = sorted(((-r.n, r.user.encode()), r.user, r.n) for r in totals)[:20]
    assert final == [(i + 1, u, n) for i, (_, u, n) in enumerate(best)]
