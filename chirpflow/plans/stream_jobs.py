"""Streaming jobs, run to completion over a folder of tables.

Each job takes ``(spark, tables_dir)``, treats a table of that folder as a
stream of arriving files, runs its Structured Streaming query with the
``available_now`` trigger (drain everything, then stop) and returns the
published result as a batch DataFrame. In production the same builders run
with their processing-time triggers against Kafka or a growing store.
Checkpoints and outputs go to a fresh folder under the session's shared
folder.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chirpflow.operators import ingest as I
from chirpflow.operators.topk import top_k
from chirpflow.plans import archive_jobs as AJ
from chirpflow.plans import dashboard_jobs as DJ
from chirpflow.plans import store_jobs as SJ
from chirpflow.plans.sql_common import POSTS_DATED_CTE
from chirpflow.session import run_dir, use_utc
from chirpflow.sources import topic
from chirpflow.sources.tables import read_table, read_table_stream
from chirpflow.streaming import activity as A
from chirpflow.streaming import dashboard as R
from chirpflow.streaming import ingest as S
from chirpflow.streaming import live as L
from chirpflow.streaming import waits as W

NOW = S.AVAILABLE_NOW
TRENDS_AT = dt.datetime(2025, 6, 1, tzinfo=dt.timezone.utc)


def _topic_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return S.topic_stream(spark, read_table_stream(spark, tables_dir, "topic_log"))


def _store_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    L.use_rocksdb_state(spark)
    return read_table_stream(spark, tables_dir, "post_store")


def _narrow_topic(spark: SparkSession, tables_dir: str) -> int | None:
    """Cores to spread a micro-batch over when the topic table is read by few tasks."""
    cores = spark.sparkContext.defaultParallelism
    narrow = read_table(spark, tables_dir, "topic_log").rdd.getNumPartitions() * 2 < cores
    return cores if narrow else None


def run_ingest(spark: SparkSession, messages: DataFrame, base: str,
               parallelism: int | None = None, once: bool = False) -> DataFrame:
    """Drain ``messages`` into the ingest table under ``base``; returns the stored posts."""
    query = S.start_ingest(messages, f"{base}/table", f"{base}/checkpoint", trigger=NOW,
                           parallelism=parallelism, once=once)
    S.await_idle(query)
    return S.stored_posts(spark, f"{base}/table")


def topic_ingest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return run_ingest(spark, _topic_stream(spark, tables_dir), run_dir(spark, "topic_ingest"),
                      _narrow_topic(spark, tables_dir))


def live_ingest_once_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest the topic so that a post delivered again, in whatever partition and however late, is stored once."""
    L.use_rocksdb_state(spark)
    return run_ingest(spark, _topic_stream(spark, tables_dir), run_dir(spark, "live_ingest_once"), _narrow_topic(spark, tables_dir), once=True)


def topic_ingest_compat_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    base = run_dir(spark, "topic_ingest_compat")
    query = S.start_compat_ingest(_topic_stream(spark, tables_dir), f"{base}/table",
                                  f"{base}/checkpoint", trigger=NOW)
    S.await_idle(query)
    return S.compat_posts(spark, f"{base}/table")


def ingest_from_latest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest only messages at or after each partition's mark from the first start."""
    marks = read_table(spark, tables_dir, "topic_marks")
    base = run_dir(spark, "ingest_from_latest")
    messages = S.from_marks(_topic_stream(spark, tables_dir), marks)
    run_ingest(spark, messages, base)
    # A restart resumes from the checkpoint, not from the end of the topic.
    return run_ingest(spark, S.from_marks(_topic_stream(spark, tables_dir), marks), base)


def live_top_users_job(spark: SparkSession, tables_dir: str, with_share: bool = False) -> DataFrame:
    base = run_dir(spark, "live_top_users")
    counts = L.user_counts_stream(_store_stream(spark, tables_dir))
    query = L.start_top_users(counts, f"{base}/top", f"{base}/checkpoint",
                              with_share=with_share, trigger=NOW)
    S.await_idle(query)
    return L.read_snapshot(spark, f"{base}/top")


def live_top_user_share_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return live_top_users_job(spark, tables_dir, with_share=True)


def live_user_timelines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    base = run_dir(spark, "live_user_timelines")
    counts = L.user_day_counts_stream(_store_stream(spark, tables_dir))
    S.await_idle(L.start_changes(counts, f"{base}/timelines", f"{base}/checkpoint",
                                 ["user", "day"], trigger=NOW))
    return L.read_keyed(spark, f"{base}/timelines", ["user", "day"])


def live_user_totals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    base = run_dir(spark, "live_user_totals")
    counts = L.user_counts_stream(_store_stream(spark, tables_dir))
    S.await_idle(L.start_changes(counts, f"{base}/totals", f"{base}/checkpoint", ["user"],
                                 shape=L.totals_shape, trigger=NOW))
    return L.read_keyed(spark, f"{base}/totals", ["user"])


def live_daily_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    base = run_dir(spark, "live_daily_counts")
    counts = L.day_counts_stream(_store_stream(spark, tables_dir))
    S.await_idle(L.start_snapshots(counts, f"{base}/days", f"{base}/checkpoint", trigger=NOW))
    return L.read_snapshot(spark, f"{base}/days")


def live_approx_distinct_users_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    base = run_dir(spark, "live_approx_distinct_users")
    sketches = L.distinct_users_stream(_store_stream(spark, tables_dir))
    S.await_idle(L.start_snapshots(sketches, f"{base}/days", f"{base}/checkpoint",
                                   shape=L.distinct_users_shape, trigger=NOW))
    return L.read_snapshot(spark, f"{base}/days")


def live_ingest_health_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    base = run_dir(spark, "live_ingest_health")
    S.await_idle(L.start_ingest_health(_topic_stream(spark, tables_dir), f"{base}/partitions", f"{base}/checkpoint", trigger=NOW))
    return L.read_snapshot(spark, f"{base}/partitions")


def live_replayed_ids_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    base = run_dir(spark, "live_replayed_ids")
    L.use_rocksdb_state(spark)
    S.await_idle(L.start_id_copies(_topic_stream(spark, tables_dir), f"{base}/ids", f"{base}/checkpoint", trigger=NOW))
    return L.read_replayed_ids(spark, f"{base}/ids")


def _posts_stream(spark: SparkSession, base: str) -> DataFrame:
    """The posts of the ingest table under ``base`` as a stream."""
    schema = spark.read.parquet(f"{base}/table").schema
    return spark.readStream.schema(schema).parquet(f"{base}/table").where(F.col("outcome") == S.POST)


def live_topic_top_users_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top users of the raw topic: each message is parsed once, into a table of posts and rejects that the counts follow."""
    base = run_dir(spark, "live_topic_top_users")
    L.use_rocksdb_state(spark)
    run_ingest(spark, _topic_stream(spark, tables_dir), base)
    counts = L.user_counts_stream(_posts_stream(spark, base))
    S.await_idle(L.start_top_users(counts, f"{base}/top", f"{base}/checkpoint-top", trigger=NOW))
    return L.read_snapshot(spark, f"{base}/top")


def _answers(spark: SparkSession, tables_dir: str, base: str, answer) -> DataFrame:
    """All timeline requests answered as they stream in, from the keyed table under ``base``."""
    hits = read_table_stream(spark, tables_dir, "dashboard_hits")
    S.await_idle(R.start_answers(hits, answer, f"{base}/keyed", f"{base}/answers", f"{base}/checkpoint", trigger=NOW))
    return L.read_appended(spark, f"{base}/answers")


def live_lookup_totals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Answer timeline requests as they stream in, against the store's per-user totals."""
    use_utc(spark)
    base = run_dir(spark, "live_lookup_totals")
    R.write_user_totals(read_table(spark, tables_dir, "post_store"), f"{base}/keyed")
    return _answers(spark, tables_dir, base, R.total_answers)


def live_lookup_timelines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Answer timeline requests as they stream in, each with the name's posts per day as JSON."""
    base = run_dir(spark, "live_lookup_timelines")
    SJ.timeline_cache_table(spark, tables_dir, f"{base}/keyed")
    return _answers(spark, tables_dir, base, R.timeline_answers)


def live_top_tags_job(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The k most used hashtags of every UTC day, from tag counts kept current as messages arrive."""
    base = run_dir(spark, "live_top_tags")
    L.use_rocksdb_state(spark)
    counts = L.tag_counts_stream(I.accepted(I.parse_lossless(_topic_stream(spark, tables_dir))))
    S.await_idle(L.start_changes(counts, f"{base}/tags", f"{base}/checkpoint", ["day", "tag"], trigger=NOW))
    best = top_k(L.read_keyed(spark, f"{base}/tags", ["day", "tag"]), "posts", "tag", k, groups=["day"])
    return best.select("day", "rank", "tag", "posts")


def archive_to_dashboard_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """An archive published to the topic, stored from it as a stream, and shown by account and day.

    Timelines, totals and top users each follow the stored posts as a stream
    of their own; the result puts the three side by side.
    """
    base = run_dir(spark, "archive_to_dashboard")
    L.use_rocksdb_state(spark)
    AJ.publish_archive(AJ.read_archive(spark, tables_dir, base), f"{base}/topic")
    run_ingest(spark, topic.subscribe(spark, f"{base}/topic", [I.MAIN_TOPIC], stream=True), base)
    posts = _posts_stream(spark, base)
    running = [
        L.start_changes(L.user_day_counts_stream(posts), f"{base}/timelines", f"{base}/checkpoint-timelines",
                        ["user", "day"], trigger=NOW),
        L.start_changes(L.user_counts_stream(posts), f"{base}/totals", f"{base}/checkpoint-totals",
                        ["user"], shape=L.totals_shape, trigger=NOW),
        L.start_top_users(L.user_counts_stream(posts), f"{base}/top", f"{base}/checkpoint-top",
                          with_share=True, trigger=NOW)]
    for query in running:
        S.await_idle(query)
    totals = L.read_keyed(spark, f"{base}/totals", ["user"]).select("user", "total")
    top = L.read_snapshot(spark, f"{base}/top").select("user", "rank", "share")
    shown = L.read_keyed(spark, f"{base}/timelines", ["user", "day"]).join(totals, "user").join(top, "user", "left")
    return shown.select("user", "day", "tweet_count", "total", "rank", "share")


def dashboard_refresh_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refresh top users, shares and every opened page's timeline and total per trigger."""
    base = run_dir(spark, "dashboard_refresh")
    posts = _store_stream(spark, tables_dir)
    hits = read_table_stream(spark, tables_dir, "dashboard_hits")
    S.await_idle(R.start_refresh(hits, base, f"{base}/refreshes", f"{base}/checkpoint", lambda: R.start_tables(posts, base, trigger=NOW), trigger=NOW))
    return R.read_refreshes(spark, f"{base}/refreshes").select("refresh", *R.REFRESH_COLUMNS)


def live_post_to_lookup_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long each stored post waited for the next dashboard lookup of its account; null while it still waits."""
    base = run_dir(spark, "live_post_to_lookup")
    events = W.posts_and_lookups(_store_stream(spark, tables_dir), read_table_stream(spark, tables_dir, "dashboard_hits"))
    S.await_idle(W.start_waits(events, base, f"{base}/checkpoint", trigger=NOW))
    waited = F.floor((F.unix_micros("next_lookup") - F.unix_micros("stored_at")) / 1000)
    return W.read_waits(spark, base).select("doc_id", "user", "stored_at", "next_lookup", waited.cast("bigint").alias("wait_ms"))


def live_posting_sessions_job(spark: SparkSession, tables_dir: str, pause: dt.timedelta = A.PAUSE) -> DataFrame:
    """Each account's runs of posts without a longer pause; late posts extend and join them."""
    base = run_dir(spark, "live_posting_sessions")
    pieces = A.burst_pieces_stream(_store_stream(spark, tables_dir), pause)
    S.await_idle(L.start_changes(pieces, f"{base}/pieces", f"{base}/checkpoint", ["user", "slot"], trigger=NOW))
    return A.posting_sessions(L.read_keyed(spark, f"{base}/pieces", ["user", "slot"]), pause)


def trending_users_job(spark: SparkSession, tables_dir: str, now: dt.datetime = TRENDS_AT, half_life: dt.timedelta = A.HALF_LIFE) -> DataFrame:
    """The 20 accounts with the most recent activity, each post counting half as much for every half-life since."""
    base = run_dir(spark, "trending_users")
    hourly = A.hourly_scores_stream(_store_stream(spark, tables_dir), half_life)
    S.await_idle(L.start_changes(hourly, f"{base}/hours", f"{base}/checkpoint", ["user", "hour"], trigger=NOW))
    return A.trending_users(L.read_keyed(spark, f"{base}/hours", ["user", "hour"]), now, half_life)


# Once all input is processed, each live result equals a batch answer.
LIVE_TOP_USERS_SQL = SJ.TOP_USERS_SQL
LIVE_TOP_USER_SHARE_SQL = SJ.TOP_USER_SHARE_SQL
LIVE_USER_TIMELINES_SQL = SJ.ALL_USER_TIMELINES_SQL
LIVE_DAILY_COUNTS_SQL = SJ.DAILY_COUNTS_SQL
LIVE_USER_TOTALS_SQL = SJ.USER_TOTALS_SQL
LIVE_LOOKUP_TOTALS_SQL = DJ.LOOKUP_TOTALS_SQL

LIVE_LOOKUP_TIMELINES_SQL = f"""
SELECT h.requested_at, h.session_id, h."user", coalesce(CAST(c.json AS VARCHAR), '[]') AS json
FROM dashboard_hits h LEFT JOIN ({SJ.TIMELINE_CACHE_SQL}) c ON c."user" = h."user" AND h."user" <> ''
WHERE h.route = '/tweet_distribution'
"""

LIVE_POST_TO_LOOKUP_SQL = """
WITH posts AS (SELECT doc_id, "user", make_timestamp(producedTweetTime * 1000) AS stored_at FROM post_store),
     lookups AS (SELECT DISTINCT "user", CAST(requested_at AS TIMESTAMP) AS next_lookup FROM dashboard_hits
                 WHERE route = '/tweet_distribution' AND "user" <> '')
SELECT p.doc_id, p."user", p.stored_at, l.next_lookup,
       CAST(floor((epoch_us(l.next_lookup) - epoch_us(p.stored_at)) / 1000) AS BIGINT) AS wait_ms
FROM posts p ASOF LEFT JOIN lookups l ON p."user" = l."user" AND p.stored_at <= l.next_lookup
"""

LIVE_POSTING_SESSIONS_SQL = f"""
WITH {POSTS_DATED_CTE}, marked AS (
  SELECT "user", created_at, coalesce(created_at - lag(created_at) OVER w > INTERVAL 30 MINUTE, true) AS starts
  FROM posts_dated WHERE created_at IS NOT NULL WINDOW w AS (PARTITION BY "user" ORDER BY created_at)
), numbered AS (
  SELECT *, count(*) FILTER (starts) OVER (PARTITION BY "user" ORDER BY created_at ROWS UNBOUNDED PRECEDING) AS session FROM marked
)
SELECT "user", min(created_at) AS first_post, max(created_at) AS last_post, count(*) AS posts FROM numbered GROUP BY "user", session
"""

TRENDING_USERS_SQL = f"""
WITH {POSTS_DATED_CTE}, scores AS (
  SELECT "user", sum(power(0.5, epoch(TIMESTAMP '2025-06-01' - created_at) / 86400)) AS score
  FROM posts_dated WHERE created_at <= TIMESTAMP '2025-06-01' GROUP BY "user"
)
SELECT CAST(row_number() OVER (ORDER BY score DESC, "user") AS INTEGER) AS rank, "user", score FROM scores ORDER BY rank LIMIT 20
"""
