"""Store jobs against their reference SQL on the shared test tables."""

from __future__ import annotations

import os

import pytest

from chirpflow.operators.ingest import migrate_store
from chirpflow.plans import store_jobs as J
from tests.compare import assert_same

CASES = [
    (J.top_users_job, J.TOP_USERS_SQL, True),
    (J.user_counts_job, J.USER_COUNTS_SQL, False),
    (J.daily_counts_job, J.DAILY_COUNTS_SQL, False),
    (J.top_user_share_job, J.TOP_USER_SHARE_SQL, True),
    (J.user_timeline_job, J.USER_TIMELINE_SQL, True),
    (J.user_total_job, J.USER_TOTAL_SQL, True),
    (J.store_parse_dates_job, J.STORE_PARSE_DATES_SQL, False),
    (J.unparsed_dates_job, J.UNPARSED_DATES_SQL, False),
    (J.all_user_timelines_job, J.ALL_USER_TIMELINES_SQL, False),
    (J.top_users_by_day_job, J.TOP_USERS_BY_DAY_SQL, False),
    (J.user_activity_summary_job, J.USER_ACTIVITY_SUMMARY_SQL, False),
    (J.distinct_top_users_job, J.DISTINCT_TOP_USERS_SQL, True),
    (J.duplicate_posts_job, J.DUPLICATE_POSTS_SQL, False),
    (J.store_health_job, J.STORE_HEALTH_SQL, False),
    (J.store_batch_sizes_job, J.STORE_BATCH_SIZES_SQL, False),
    (J.leaderboard_history_job, J.LEADERBOARD_HISTORY_SQL, False),
    (J.store_deduplicate_job, J.STORE_DEDUPLICATE_SQL, False),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_store_job_matches_sql(spark, job, sql, ordered, folder):
    import os
    tables = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same(job(spark, tables), tables, sql, ordered=ordered)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_migration_mends_texts(spark, folder):
    import re
    path = os.path.join(os.environ["TEST_DATA_DIR"], folder)

    def character(m):
        plain = {"\\\\": "\\", "\\n": "\n", "\\r": "\r", "\\t": "\t"}
        if m[0] in plain:
            return plain[m[0]]
        code = int(m[0][2:], 16)
        return m[0] if code > 0x10FFFF or 0xD800 <= code < 0xE000 else chr(code)

    def mended(text):
        text = text.removeprefix(" ")
        cut = not text.endswith("'")
        escape = r"\\(?:[\\nrt]|x[0-9a-fA-F]{2}|u[0-9a-fA-F]{4}|U[0-9a-fA-F]{8})"
        return re.sub(escape, character, text.removesuffix("'")), cut

    posts = spark.read.parquet(f"{path}/post_store.parquet")
    # Made-up texts with every kind of escape, and some that name no character.
    odd = [" a\\\\n'", " \\x41\\u00e9\\U0001F600'", "\\ud800 \\UFFFFFFFF \\q \\", "'", " ", "", "  it's''", "\\ufeff\\x4"]
    extra = spark.createDataFrame([(f"made-{i}", None, "", "", t, 1) for i, t in enumerate(odd)], posts.schema)
    rows = posts.unionByName(extra)
    got = {r.doc_id: (r.id, r.date, r.user, r.text, r.is_cut, r.ingested_at_ms) for r in migrate_store(rows).collect()}
    assert got == {r.doc_id: (r.id, r.date, r.user, *mended(r.text), r.producedTweetTime) for r in rows.collect()}
    dates = {r.doc_id: r.created_at for r in J.store_parse_dates_job(spark, path).collect()}
    assert {r.doc_id: r.created_at for r in J.store_migration_job(spark, path).collect()} == dates
