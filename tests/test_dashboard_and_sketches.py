"""Dashboard lookups, exports and approximate reports on the shared test tables."""

from __future__ import annotations

import json
import os

import pytest
from chirpflow.plans import store_jobs as S
from tests.compare import duck

FOLDERS = ["sf0.01", "odd"]


def tables(folder: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], folder)


@pytest.mark.parametrize("folder", FOLDERS)
def test_timeline_cache_matches_timelines(spark, folder):
    t = tables(folder)
    got = {r.user: (r.days, json.loads(r.json)) for r in S.timeline_cache_job(spark, t).collect()}
    per = {}
    for user, day, n in duck(t, S.ALL_USER_TIMELINES_SQL):
        per.setdefault(user, []).append((day is None, day or "", day, n))
    want = {u: (len(v), [{"_id": d, "count": n} for _, _, d, n in sorted(v)]) for u, v in per.items()}
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_user_timeline_export(spark, folder):
    t = tables(folder)
    rows = S.user_timeline_export_job(spark, t).collect()
    want = duck(t, S.USER_TIMELINE_SQL)
    assert sorted((r.day or "", r.tweet_count) for r in rows) == sorted((d or "", n) for d, n in want)
    for r in rows:
        assert json.loads(r.json) == {"_id": r.day, "count": r.tweet_count}


@pytest.mark.parametrize("folder", FOLDERS)
def test_store_compaction_round_trip(spark, folder):
    t = tables(folder)
    got = S.store_compaction_job(spark, t)
    before = spark.read.parquet(os.path.join(t, "post_store.parquet"))
    assert got.columns == before.columns
    assert got.exceptAll(before).count() == 0 and before.exceptAll(got).count() == 0


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_distinct_users_within_five_percent(spark, folder):
    t = tables(folder)
    exact = dict(duck(t, f"WITH {S.POSTS_DATED_CTE} SELECT \"day\", count(DISTINCT \"user\") "
                         "FROM posts_dated WHERE \"day\" IS NOT NULL GROUP BY 1"))
    got = dict((r.day, r.users_est) for r in S.approx_distinct_users_job(spark, t).collect())
    assert set(got) == set(exact)
    for day, n in exact.items():
        assert abs(got[day] - n) <= 0.05 * n


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_top_users_bounds(spark, folder):
    t = tables(folder)
    counts = dict(duck(t, S.USER_COUNTS_SQL))
    total = sum(counts.values())
    c20 = sorted(counts.values(), reverse=True)[min(19, len(counts) - 1)]
    rows = S.approx_top_users_job(spark, t).collect()
    eps = 0.001 * total
    names = {r.user for r in rows}
    assert len(rows) <= 20
    for u, c in counts.items():
        if c >= c20 + eps:
            assert u in names
        if c < c20 - eps:
            assert u not in names
    for r in rows:
        assert abs(r.count_est - counts[r.user]) <= eps
    order = [(-r.count_est, r.user) for r in sorted(rows, key=lambda r: r.rank)]
    assert order == sorted(order)


def _rank_ok(values, v, q, slack):
    below = sum(1 for x in values if x < v)
    upto = sum(1 for x in values if x <= v)
    target = q * len(values)
    return below - slack <= target <= upto + slack


@pytest.mark.parametrize("folder", FOLDERS)
def test_posts_per_user_quantiles(spark, folder):
    t = tables(folder)
    counts = [n for _, n in duck(t, S.USER_COUNTS_SQL)]
    row = S.approx_posts_per_user_quantiles_job(spark, t).collect()[0]
    assert row.users == len(counts)
    for q, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
        assert _rank_ok(counts, v, q, 0.01 * len(counts))


@pytest.mark.parametrize("folder", FOLDERS)
def test_ingest_delay_quantiles(spark, folder):
    t = tables(folder)
    rows = duck(t, f"WITH {S.POSTS_DATED_CTE} SELECT \"day\", producedTweetTime / 1000.0 - "
                   "epoch_us(created_at) / 1000000.0 FROM posts_dated WHERE created_at IS NOT NULL")
    per = {}
    for day, d in rows:
        per.setdefault(day, []).append(d)
    got = S.ingest_delay_quantiles_job(spark, t).collect()
    assert {r.day for r in got} == set(per)
    for r in got:
        vals = per[r.day]
        assert r.rows == len(vals)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert _rank_ok(vals, v, q, 0.01 * len(vals) + 1e-9)
