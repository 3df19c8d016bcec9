"""Streaming jobs: the final published result equals the batch answer."""

from __future__ import annotations

import json
import os

import pytest

from chirpflow.operators import analytics as A
from chirpflow.plans import store_jobs as SJ
from chirpflow.plans import stream_jobs as J
from chirpflow.plans import topic_jobs as T
from chirpflow.session import run_dir
from chirpflow.sources import store
from chirpflow.streaming import ingest as S
from chirpflow.streaming import live as L
from tests import reference_parsers as ref
from tests.compare import duck, rows_of

FOLDER = "sf0.01"


def tables(folder: str = FOLDER) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], folder)


def bag(df, cols):
    return sorted(rows_of(df.select(*cols)), key=repr)


POST_COLS = ["id", "date", "user", "text", "created_at"]


def test_topic_ingest_equals_reparse(spark):
    got = J.topic_ingest_job(spark, tables())
    want = T.topic_reparse_job(spark, tables())
    assert bag(got, POST_COLS) == bag(want, POST_COLS)
    assert got.select("ingested_at_ms").distinct().count() >= 1


def test_ingest_from_latest_keeps_only_marked(spark):
    marks = dict(((t, p), o) for t, p, o in duck(tables(), "SELECT topic, \"partition\", start_offset FROM topic_marks"))
    want = T.topic_reparse_job(spark, tables()).collect()
    want = [r for r in want if r.offset >= marks.get((r.topic, r.partition), 0)]
    got = J.ingest_from_latest_job(spark, tables())
    assert got.count() == len(want)
    assert bag(got, POST_COLS) == sorted(
        [tuple(None if v is None else (v.isoformat() if hasattr(v, "isoformat") else v)
               for v in (r.id, r.date, r.user, r.text, r.created_at)) for r in want], key=repr)


def test_topic_ingest_compat_equals_batch(spark):
    cols = ["id", "date", "user", "text"]
    assert bag(J.topic_ingest_compat_job(spark, tables()), cols) == bag(
        T.topic_ingest_compat_batch(spark, tables()), cols)


def test_live_user_totals(spark):
    got = bag(J.live_user_totals_job(spark, tables()), ["user", "total", "label"])
    want = [(u, n, f"{n} Tweets") for u, n in duck(tables(), SJ.USER_COUNTS_SQL)]
    assert got == sorted(want, key=repr)


def test_live_approx_distinct_users(spark):
    exact = dict(duck(tables(), f"WITH {SJ.POSTS_DATED_CTE} SELECT \"day\", count(DISTINCT \"user\") "
                                "FROM posts_dated WHERE \"day\" IS NOT NULL GROUP BY 1"))
    got = {r.day: r.users_est for r in J.live_approx_distinct_users_job(spark, tables()).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[d] - n) <= 0.05 * n for d, n in exact.items())


def _live_messages():
    return duck(tables(), 'SELECT "partition", "offset", "value", "timestamp" FROM topic_log '
                          "WHERE topic = 'posts_live'")


def test_live_ingest_health(spark):
    want = {}
    for p, o, v, _ in _live_messages():
        m, a, mx = want.get(p, (0, 0, -1))
        want[p] = (m + 1, a + (ref.lossless(v) is not None), max(mx, o))
    got = {r.partition: (r.messages, r.accepted, r.max_offset) for r in
           J.live_ingest_health_job(spark, tables()).collect()}
    assert got == want
    for r in J.live_ingest_health_job(spark, tables()).collect():
        assert r.rejected == r.messages - r.accepted


def test_live_replayed_ids(spark):
    seen = {}
    for _, _, v, ts in _live_messages():
        parsed = ref.lossless(v)
        if parsed and parsed[0] is not None:
            n, first = seen.get(parsed[0], (0, ts))
            seen[parsed[0]] = (n + 1, min(first, ts))
    want = {i: (n, first.replace(tzinfo=None)) for i, (n, first) in seen.items() if n >= 2}
    got = {r.id: (r.copies, r.first_seen) for r in J.live_replayed_ids_job(spark, tables()).collect()}
    assert got == want


def test_live_topic_top_users(spark):
    counts = {}
    for _, _, v, _ in _live_messages():
        parsed = ref.lossless(v)
        if parsed:
            counts[parsed[2]] = counts.get(parsed[2], 0) + 1
    best = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0].encode()))[:20]
    got = [(r.user, r.tweet_count) for r in sorted(J.live_topic_top_users_job(spark, tables()).collect(),
                                                    key=lambda r: r.rank)]
    assert got == best


def _staged_store_stream(spark, pieces: int = 4):
    """The store split into several files, fed one file per micro-batch."""
    folder = f"{run_dir(spark, 'staged-store')}/posts"
    posts = spark.read.parquet(os.path.join(tables(), "post_store.parquet"))
    posts.repartition(pieces, "doc_id").write.parquet(folder)
    return spark.readStream.schema(posts.schema).option("maxFilesPerTrigger", 1).parquet(folder), posts


def test_live_top_users_over_many_batches(spark):
    stream, posts = _staged_store_stream(spark, pieces=8)
    base = run_dir(spark, "many-batches-top")
    q = L.start_top_users(L.user_counts_stream(stream), f"{base}/top", f"{base}/ck",
                          trigger=S.AVAILABLE_NOW, keep=2)
    S.await_idle(q)
    assert q.lastProgress is not None
    cols = ["rank", "user", "tweet_count"]
    assert bag(L.read_snapshot(spark, f"{base}/top"), cols) == bag(A.top_users(posts), cols)
    assert len(store.committed_versions(spark, f"{base}/top")) == 2


def test_live_timelines_over_many_batches(spark):
    stream, posts = _staged_store_stream(spark, pieces=8)
    base = run_dir(spark, "many-batches-tl")
    S.await_idle(L.start_changes(L.user_day_counts_stream(stream), f"{base}/tl", f"{base}/ck",
                                 ["user", "day"], trigger=S.AVAILABLE_NOW, compact_every=2))
    cols = ["user", "day", "tweet_count"]
    assert bag(L.read_keyed(spark, f"{base}/tl", ["user", "day"]), cols) == bag(
        A.all_user_timelines(posts), cols)


def test_marks_are_recorded_once(spark):
    topic = T.topic_subscribe_job(spark, tables())
    root = f"{run_dir(spark, 'marks')}/marks"
    first = {(r.topic, r.partition): r.start_offset for r in S.record_marks(spark, topic, root).collect()}
    want = {(t, p): o + 1 for t, p, o in duck(
        tables(), "SELECT topic, \"partition\", max(\"offset\") FROM topic_log "
                  "WHERE topic = 'posts_live' GROUP BY 1, 2")}
    assert first == want
    later = S.record_marks(spark, topic.limit(0), root)
    assert {(r.topic, r.partition): r.start_offset for r in later.collect()} == first
    assert set(json.loads(S.kafka_starting_offsets(later))["posts_live"]) == {
        str(p) for _, p in first}


def test_subscribe_as_stream_equals_batch(spark):
    from chirpflow.sources.tables import read_table_stream
    base = run_dir(spark, "subscribe-stream")
    stream = S.topic_stream(spark, read_table_stream(spark, tables(), "topic_log"))
    cols = ["key", "value", "topic", "partition", "offset", "timestamp"]
    query = (stream.select(*cols).writeStream.format("parquet")
             .option("checkpointLocation", f"{base}/ck").trigger(availableNow=True).start(f"{base}/out"))
    S.await_idle(query)
    got = spark.read.parquet(f"{base}/out")
    want = T.topic_subscribe_job(spark, tables())
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_late_rows_raise_their_own_day(spark):
    from pyspark.sql import functions as F

    from chirpflow.functions.dates import post_day
    posts = spark.read.parquet(os.path.join(tables(), "post_store.parquet"))
    dated = posts.withColumn("_day", post_day(F.col("date")))
    oldest = dated.where(F.col("_day").isNotNull()).agg(F.min("_day")).first()[0]
    folder = f"{run_dir(spark, 'late-rows')}/posts"
    late = F.col("_day").eqNullSafe(F.lit(oldest))
    dated.where(~late).drop("_day").coalesce(1).write.parquet(f"{folder}/first")
    stream = spark.readStream.schema(posts.schema).option("recursiveFileLookup", "true").parquet(folder)
    base = run_dir(spark, "late-rows-out")
    counts = L.day_counts_stream(stream)
    S.await_idle(L.start_snapshots(counts, f"{base}/days", f"{base}/ck", trigger=S.AVAILABLE_NOW))
    before = {r.day: r.tweet_count for r in L.read_snapshot(spark, f"{base}/days").collect()}
    assert oldest not in before
    dated.where(late).drop("_day").coalesce(1).write.parquet(f"{folder}/second")
    S.await_idle(L.start_snapshots(L.day_counts_stream(spark.readStream.schema(posts.schema)
                                                       .option("recursiveFileLookup", "true").parquet(folder)),
                                   f"{base}/days", f"{base}/ck", trigger=S.AVAILABLE_NOW))
    after = bag(L.read_snapshot(spark, f"{base}/days"), ["day", "tweet_count"])
    assert after == bag(SJ.daily_counts_job(spark, tables()), ["day", "tweet_count"])


def test_distinct_sketch_counts_the_empty_user(spark):
    # Made-up posts on one day, the empty user among them.
    rows = [(u, "Sat Mar 01 10:00:00 UTC 2025") for u in ["", "a", "a", "b", ""]]
    posts = spark.createDataFrame(rows, "user string, date string")
    est = L.distinct_users_shape(L.distinct_users_stream(posts)).collect()
    assert [(r.day, r.users_est) for r in est] == [("2025/03/01", 3.0)]


def test_console_preview_runs_to_the_end(spark):
    from chirpflow.sources.tables import read_table_stream
    stream = S.topic_stream(spark, read_table_stream(spark, tables(), "topic_log"))
    query = S.start_console_preview(stream, 3, trigger=S.AVAILABLE_NOW)
    S.await_idle(query)
    assert query.lastProgress["numInputRows"] > 0


def test_jobs_follow_a_table_stored_as_a_growing_folder(spark, tmp_path):
    """The store in several files; a file arrives while the stream is stopped, and the restart adds just its rows."""
    from chirpflow.sources.tables import read_table, read_table_stream

    posts = spark.read.parquet(f"{tables()}/post_store.parquet")
    late = posts.where("pmod(hash(doc_id), 4) = 0")
    path = f"{tmp_path}/post_store.parquet"
    posts.where("pmod(hash(doc_id), 4) <> 0").repartition(3).write.parquet(path)
    for _ in range(2):
        counts = L.user_counts_stream(read_table_stream(spark, str(tmp_path), "post_store"))
        S.await_idle(L.start_changes(counts, f"{tmp_path}/totals", f"{tmp_path}/ck", ["user"], trigger=S.AVAILABLE_NOW))
        got = {r[0]: r[1] for r in L.read_keyed(spark, f"{tmp_path}/totals", ["user"]).collect()}
        want = {r[0]: r[1] for r in read_table(spark, str(tmp_path), "post_store").groupBy("user").count().collect()}
        assert got == want
        late.write.mode("append").parquet(path)


@pytest.mark.parametrize("folder", [FOLDER, "odd"])
def test_live_lookup_timelines(spark, folder):
    def answers(rows):
        return sorted(((str(r[0]), r[1], r[2], json.loads(r[3])) for r in rows), key=repr)
    got = J.live_lookup_timelines_job(spark, tables(folder))
    shown = got.selectExpr("cast(requested_at as timestamp_ntz)", "session_id", "user", "json").collect()
    want = duck(tables(folder), f"SELECT CAST(requested_at AS TIMESTAMP), * EXCLUDE requested_at FROM ({J.LIVE_LOOKUP_TIMELINES_SQL})")
    assert answers(shown) == answers(want)


def test_live_top_tags(spark):
    import regex
    counts = {}
    for r in T.topic_reparse_job(spark, tables()).where("created_at is not null").collect():
        for tag in {t.lower() for t in regex.findall(r"(?<![\p{L}\p{M}\p{Nd}_])#([\p{L}\p{Nd}_][\p{L}\p{M}\p{Nd}_]*)", r.text)}:
            day = counts.setdefault(r.created_at.strftime("%Y/%m/%d"), {})
            day[tag] = day.get(tag, 0) + 1
    want = [(d, i + 1, t, n) for d, tags in counts.items()
            for i, (t, n) in enumerate(sorted(tags.items(), key=lambda kv: (-kv[1], kv[0].encode()))[:20])]
    assert sorted(tuple(r) for r in J.live_top_tags_job(spark, tables()).collect()) == sorted(want)


def test_tags_by_hand(spark):
    # Made-up posts: tags inside words, repeated in other case, after another # and before a combining mark.
    texts = ["a#no #Yes #yes ##x2", "#\u0301 (#caf\u00e9_1)", "#"]
    posts = spark.createDataFrame([(t, "Sat Mar 01 10:00:00 UTC 2025") for t in texts], "text string, date string")
    got = {(r.tag, r.posts) for r in L.tag_counts_stream(posts).collect()}
    assert got == {("yes", 1), ("x2", 1), ("caf\u00e9_1", 1)}


@pytest.mark.parametrize("folder", [FOLDER, "odd"])
def test_archive_to_dashboard(spark, folder):
    from chirpflow.plans import archive_jobs as R
    stored = R.archive_backfill_job(spark, tables(folder))
    days = {(r.user, r.day): r.tweet_count for r in A.all_user_timelines(stored).collect()}
    totals = {r.user: r.tweet_count for r in A.user_counts(stored).collect()}
    top = {r.user: (r.rank, r.share) for r in A.top_user_share(stored).collect()}
    rows = J.archive_to_dashboard_job(spark, tables(folder)).collect()
    assert {(r.user, r.day): r.tweet_count for r in rows} == days and len(rows) == len(days)
    for r in rows:
        rank, share = top.get(r.user, (None, None))
        assert (r.total, r.rank) == (totals[r.user], rank)
        assert r.share == pytest.approx(share) if share is not None else r.share is None
