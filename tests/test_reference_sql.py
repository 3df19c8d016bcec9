"""Exports, serving tables and live results against their reference SQL."""

from __future__ import annotations

import os

import pytest

from chirpflow.plans import archive_jobs as R
from chirpflow.plans import store_jobs as S
from chirpflow.plans import stream_jobs as L
from tests.compare import assert_same

CASES = [
    (S.timeline_cache_job, S.TIMELINE_CACHE_SQL),
    (S.user_timeline_export_job, S.USER_TIMELINE_EXPORT_SQL),
    (S.store_compaction_job, S.STORE_COMPACTION_SQL),
    (S.filter_user_job, S.FILTER_USER_SQL),
    (L.live_top_users_job, L.LIVE_TOP_USERS_SQL),
    (L.live_top_user_share_job, L.LIVE_TOP_USER_SHARE_SQL),
    (L.live_user_timelines_job, L.LIVE_USER_TIMELINES_SQL),
    (L.live_daily_counts_job, L.LIVE_DAILY_COUNTS_SQL),
    (L.live_user_totals_job, L.LIVE_USER_TOTALS_SQL),
    (L.live_lookup_totals_job, L.LIVE_LOOKUP_TOTALS_SQL),
    (L.live_post_to_lookup_job, L.LIVE_POST_TO_LOOKUP_SQL),
    (L.live_posting_sessions_job, L.LIVE_POSTING_SESSIONS_SQL),
    (L.trending_users_job, L.TRENDING_USERS_SQL),
    (S.range_top_users_job, S.RANGE_TOP_USERS_SQL),
    (R.archive_rejects_job, R.ARCHIVE_REJECTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, job, sql, folder):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same(job(spark, tables), tables, sql)
