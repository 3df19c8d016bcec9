"""Jobs over the stored posts: the dashboard's questions and store reports.

Each job takes ``(spark, tables_dir)``, reads ``post_store`` from that
folder of Parquet tables and returns a DataFrame. The ``*_SQL`` constants
restate each job in plain SQL over the same tables; the tests compare both.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chirpflow.operators import analytics as A
from chirpflow.operators import ranges as R
from chirpflow.operators import serving, shifts, sketches
from chirpflow.operators.ingest import migrate_store
from chirpflow.plans.sql_common import POSTS_DATED_CTE
from chirpflow.session import run_dir, use_utc
from chirpflow.sources.store import read_current, replace_table, staged
from chirpflow.sources.tables import read_table, spread
from chirpflow.streaming.live import distinct_users_stream

DEFAULT_USER = "relay_newsdesk"
TOP_K = 20


def _posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, tables_dir, "post_store")


def _dated_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The store spread over the cores, for jobs that parse every date."""
    return spread(_posts(spark, tables_dir))


def top_users_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.top_users(_posts(spark, tables_dir), TOP_K)


TOP_USERS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY tweet_count DESC, "user") AS INTEGER) AS rank, "user", tweet_count
FROM (SELECT "user", count(*) AS tweet_count FROM post_store GROUP BY "user")
ORDER BY tweet_count DESC, "user" LIMIT 20
"""


def user_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.user_counts(_posts(spark, tables_dir))


USER_COUNTS_SQL = 'SELECT "user", count(*) AS tweet_count FROM post_store GROUP BY "user"'


def daily_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.daily_counts(_dated_posts(spark, tables_dir))


DAILY_COUNTS_SQL = f"""
WITH {POSTS_DATED_CTE}
SELECT "day", count(*) AS tweet_count FROM posts_dated GROUP BY "day"
"""


def top_user_share_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.top_user_share(_posts(spark, tables_dir), TOP_K)


TOP_USER_SHARE_SQL = f"""
SELECT *, tweet_count / CAST(sum(tweet_count) OVER () AS DOUBLE) AS share
FROM ({TOP_USERS_SQL})
"""


def user_timeline_job(spark: SparkSession, tables_dir: str, user: str = DEFAULT_USER) -> DataFrame:
    return A.user_timeline(_posts(spark, tables_dir), user)


USER_TIMELINE_SQL = f"""
WITH {POSTS_DATED_CTE}
SELECT "day", count(*) AS tweet_count FROM posts_dated WHERE "user" = '{DEFAULT_USER}'
GROUP BY "day" ORDER BY "day" NULLS LAST
"""


def user_total_job(spark: SparkSession, tables_dir: str, user: str = DEFAULT_USER) -> DataFrame:
    return A.user_total(_posts(spark, tables_dir), user)


USER_TOTAL_SQL = f"""
SELECT '{DEFAULT_USER}' AS "user", count(*) AS total,
       CASE WHEN count(*) > 0 THEN CAST(count(*) AS VARCHAR) || ' Tweets' ELSE ' Zero Tweets' END AS label
FROM post_store WHERE "user" = '{DEFAULT_USER}'
"""


def store_parse_dates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.store_parse_dates(_dated_posts(spark, tables_dir))


STORE_PARSE_DATES_SQL = f"""
WITH {POSTS_DATED_CTE}
SELECT doc_id, created_at, "day" FROM posts_dated
"""


def unparsed_dates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.unparsed_dates(_dated_posts(spark, tables_dir))


UNPARSED_DATES_SQL = f"""
WITH {POSTS_DATED_CTE}
SELECT "date", count(*) AS posts FROM posts_dated WHERE created_at IS NULL GROUP BY "date"
"""


def all_user_timelines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.all_user_timelines(_dated_posts(spark, tables_dir))


ALL_USER_TIMELINES_SQL = f"""
WITH {POSTS_DATED_CTE}
SELECT "user", "day", count(*) AS tweet_count FROM posts_dated GROUP BY "user", "day"
"""


def top_users_by_day_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.top_users_by_day(_dated_posts(spark, tables_dir), TOP_K)


TOP_USERS_BY_DAY_SQL = f"""
WITH {POSTS_DATED_CTE}
SELECT "day", rank, "user", tweet_count FROM (
  SELECT "day", "user", tweet_count,
         CAST(row_number() OVER (PARTITION BY "day" ORDER BY tweet_count DESC, "user") AS INTEGER) AS rank
  FROM (SELECT "day", "user", count(*) AS tweet_count FROM posts_dated
        WHERE "day" IS NOT NULL GROUP BY "day", "user"))
WHERE rank <= 20
"""


def user_activity_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.user_activity_summary(_dated_posts(spark, tables_dir))


USER_ACTIVITY_SUMMARY_SQL = f"""
WITH {POSTS_DATED_CTE}
SELECT "user", count(*) AS total, count(DISTINCT "day") AS active_days,
       min("day") AS first_day, max("day") AS last_day,
       count(*) FILTER (WHERE "day" IS NULL) AS undated
FROM posts_dated GROUP BY "user"
"""


def distinct_top_users_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.distinct_top_users(_posts(spark, tables_dir), TOP_K)


DISTINCT_TOP_USERS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY posts DESC, "user") AS INTEGER) AS rank, "user", posts
FROM (SELECT "user", count(DISTINCT id) AS posts FROM post_store GROUP BY "user")
ORDER BY posts DESC, "user" LIMIT 20
"""


def duplicate_posts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.duplicate_posts(_posts(spark, tables_dir))


DUPLICATE_POSTS_SQL = """
SELECT id, count(*) AS copies, count(DISTINCT "user") AS users,
       min(producedTweetTime) AS first_stored, max(producedTweetTime) AS last_stored
FROM post_store WHERE id IS NOT NULL GROUP BY id HAVING count(*) >= 2
"""


def store_health_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.store_health(_dated_posts(spark, tables_dir))


STORE_HEALTH_SQL = f"""
WITH {POSTS_DATED_CTE}
SELECT count(*) AS "rows",
       count(*) FILTER (WHERE id IS NULL) AS null_ids,
       count(*) FILTER (WHERE "user" = '') AS empty_users,
       count(*) FILTER (WHERE created_at IS NULL) AS undated,
       (SELECT count(*) FROM (SELECT id FROM post_store WHERE id IS NOT NULL
                              GROUP BY id HAVING count(*) >= 2)) AS repeated_ids,
       min(producedTweetTime) AS first_stored, max(producedTweetTime) AS last_stored
FROM posts_dated
"""


def store_batch_sizes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.store_batch_sizes(_posts(spark, tables_dir))


STORE_BATCH_SIZES_SQL = """
SELECT producedTweetTime, count(*) AS "rows" FROM post_store GROUP BY producedTweetTime
"""


def leaderboard_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.leaderboard_history(_dated_posts(spark, tables_dir), TOP_K)


LEADERBOARD_HISTORY_SQL = f"""
WITH {POSTS_DATED_CTE},
days AS (SELECT DISTINCT "day" FROM posts_dated WHERE "day" IS NOT NULL),
upto AS (
  SELECT d."day", p."user", count(*) AS tweet_count
  FROM days d JOIN posts_dated p ON p."day" IS NOT NULL AND p."day" <= d."day"
  GROUP BY d."day", p."user"
)
SELECT "day", rank, "user", tweet_count FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY "day" ORDER BY tweet_count DESC, "user") AS INTEGER) AS rank
  FROM upto)
WHERE rank <= 20
"""


def timeline_cache_table(spark: SparkSession, tables_dir: str, root: str) -> DataFrame:
    """Write every user's timeline JSON to the keyed serving table at ``root`` and read it back."""
    cache = A.timeline_cache(_dated_posts(spark, tables_dir)).checkpoint(eager=True)
    serving.write_keyed_by_user(cache, root)
    return read_current(spark, root).select("user", "days", "json")


def timeline_cache_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return timeline_cache_table(spark, tables_dir, run_dir(spark, "timeline_cache"))


def top_users_export_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    objects = serving.top_users_objects(_posts(spark, tables_dir), TOP_K)
    return serving.export_objects(objects, f"{run_dir(spark, 'top_users_export')}/json")


TOP_USERS_EXPORT_SQL = f"""
SELECT rank, to_json({{'_id': "user", 'count': tweet_count}}) AS json FROM ({TOP_USERS_SQL})
"""


def user_timeline_export_job(spark: SparkSession, tables_dir: str,
                             user: str = DEFAULT_USER) -> DataFrame:
    objects = serving.user_timeline_objects(_posts(spark, tables_dir), user)
    return serving.export_objects(objects, f"{run_dir(spark, 'user_timeline_export')}/json")


def store_compaction_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rewrite the store laid out by user bucket, in few large files, and read the new version."""
    posts = _posts(spark, tables_dir)
    root = run_dir(spark, "store_compaction")
    serving.write_keyed_by_user(posts, root, tie_key="doc_id")
    return read_current(spark, root).select(*posts.columns)


def store_migration_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Move the old consumer's store into a typed posts table, its texts mended, and read that table."""
    return staged(migrate_store(_dated_posts(spark, tables_dir)), "store_migration")


def approx_distinct_users_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sketches.approx_distinct_users(_dated_posts(spark, tables_dir))


def approx_top_users_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sketches.approx_top_users(_posts(spark, tables_dir), TOP_K)


def approx_posts_per_user_quantiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sketches.posts_per_user_quantiles(_posts(spark, tables_dir))


def ingest_delay_quantiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sketches.ingest_delay_quantiles(_dated_posts(spark, tables_dir))


def filter_user_job(spark: SparkSession, tables_dir: str, user: str = DEFAULT_USER) -> DataFrame:
    """Every stored row of one account, matched exactly; the filter reaches the scan."""
    posts = _posts(spark, tables_dir)
    return posts.where(A.user_col(posts) == user)


FILTER_USER_SQL = f"""SELECT * FROM post_store WHERE "user" = '{DEFAULT_USER}'"""


TIMELINE_CACHE_SQL = f"""
SELECT "user", count(*) AS days,
       to_json(list({{'_id': "day", 'count': tweet_count}} ORDER BY "day" NULLS LAST)) AS json
FROM ({ALL_USER_TIMELINES_SQL}) GROUP BY "user"
"""

USER_TIMELINE_EXPORT_SQL = f"""
SELECT "day", tweet_count, to_json({{'_id': "day", 'count': tweet_count}}) AS json
FROM ({USER_TIMELINE_SQL})
"""

STORE_COMPACTION_SQL = 'SELECT doc_id, id, "date", "user", text, producedTweetTime FROM post_store'

USER_TOTALS_SQL = f"""
SELECT "user", tweet_count AS total, CAST(tweet_count AS VARCHAR) || ' Tweets' AS label
FROM ({USER_COUNTS_SQL})
"""


def store_deduplicate_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace the store by its posts without the copies that replays and redelivery left.

    Copies share a non-null id, date, user and text; the one stored first
    stays. Posts without an id all stay, as nothing proves them copies.
    """
    posts = read_table(spark, tables_dir, "post_store")
    first = F.min(F.struct("producedTweetTime", "doc_id")).alias("first")
    kept = (posts.where(posts["id"].isNotNull()).groupBy(posts["id"], posts["date"], posts["user"], posts["text"]).agg(first)
            .select("first.doc_id", "id", "date", posts["user"], "text", "first.producedTweetTime"))
    root = f"{run_dir(spark, 'store_deduplicate')}/store"
    replace_table(kept.unionByName(posts.where(posts["id"].isNull())), root)
    return read_current(spark, root)


STORE_DEDUPLICATE_SQL = """
SELECT doc_id, id, date, "user", text, producedTweetTime FROM (
  SELECT *, row_number() OVER (PARTITION BY id, date, "user", text ORDER BY producedTweetTime, doc_id) AS copy FROM post_store)
WHERE copy = 1 OR id IS NULL
"""


def _ranges(spark: SparkSession, days: DataFrame, ranges: Sequence[tuple[str, str]] | None) -> DataFrame:
    """The given ranges of days (yyyy/MM/dd, both ends included), by default the 7 and the 30 days that end with each of ``days``."""
    if ranges is None:
        return R.trailing_ranges(days)
    given = spark.createDataFrame(list(ranges), "a string, b string")
    return given.select(R.day_number(F.col("a")).alias("first"), R.day_number(F.col("b")).alias("last")).where("first <= last")


def range_top_users_job(spark: SparkSession, tables_dir: str, ranges: Sequence[tuple[str, str]] | None = None) -> DataFrame:
    """The 20 most active accounts of any ranges of days, from counts stored once."""
    stretches = staged(R.stretch_counts(_dated_posts(spark, tables_dir)), "stretch_counts")
    days = stretches.where("level = 0").select(R.day_name(F.col("stretch")).alias("day")).distinct()
    return R.range_top_users(_ranges(spark, days, ranges), stretches, TOP_K)


RANGE_TOP_USERS_SQL = f"""
WITH {POSTS_DATED_CTE}, daily AS (
  SELECT CAST(created_at AS DATE) AS d, "user", count(*) AS n FROM posts_dated WHERE created_at IS NOT NULL GROUP BY ALL
), spans AS (
  SELECT DISTINCT d - len + 1 AS a, d AS b FROM daily, (VALUES (7), (30)) lengths(len)
), counts AS (
  SELECT a, b, "user", CAST(sum(n) AS BIGINT) AS tweet_count FROM spans JOIN daily ON d BETWEEN a AND b GROUP BY ALL
)
SELECT strftime(a, '%Y/%m/%d') AS first_day, strftime(b, '%Y/%m/%d') AS last_day,
       CAST(row_number() OVER (PARTITION BY a, b ORDER BY tweet_count DESC, "user") AS INTEGER) AS rank, "user", tweet_count
FROM counts QUALIFY rank <= 20
"""


def range_distinct_users_job(spark: SparkSession, tables_dir: str, ranges: Sequence[tuple[str, str]] | None = None) -> DataFrame:
    """How many accounts posted in any ranges of days, within 5%, from one sketch stored per day."""
    daily = staged(distinct_users_stream(_dated_posts(spark, tables_dir)), "daily_sketches")
    return R.range_distinct_users(_ranges(spark, daily.select("day"), ranges), daily)


def activity_shifts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days on which an account went quiet, took off or otherwise changed its level of posting for good."""
    return shifts.activity_shifts(_dated_posts(spark, tables_dir))
