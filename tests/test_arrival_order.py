"""Live results when posts, lookups and messages arrive in any order, over many micro-batches and restarts."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict

import pytest

from chirpflow.functions.pyliteral import post_message
from chirpflow.operators import ranges as R
from chirpflow.session import run_dir
from chirpflow.sources.tables import read_table_stream
from chirpflow.streaming import activity as A
from chirpflow.streaming import dashboard as D
from chirpflow.streaming import ingest as S
from chirpflow.streaming import live as L
from chirpflow.streaming import waits as W
from pyspark.sql import functions as F

UTC = dt.timezone.utc
START = dt.datetime(2025, 5, 30, tzinfo=UTC)
POSTS = "doc_id string, user string, date string, producedTweetTime long"
HITS = "requested_at timestamp, session_id string, route string, user string"


def made_up(rng, n):
    """Posts of a few accounts, one of which writes most, with many equal times and gaps of exactly half an hour."""
    moments = [START + dt.timedelta(minutes=30 * rng.randint(0, 120), seconds=rng.choice([0, 0, 1, 700])) for _ in range(40)]
    posts = []
    for i in range(n):
        at, user = rng.choice(moments), rng.choice(["hot", "hot", "hot", "ann", "Ann", "", "é", "never"])
        posts.append((f"d{i}", user, at.strftime("%Y-%m-%dT%H:%M:%SZ") if rng.random() < 0.95 else "junk", int(at.timestamp() * 1000)))
    hits = [(rng.choice(moments) + dt.timedelta(milliseconds=rng.choice([0, 0, 1, 999])), "s", rng.choice(["/tweet_distribution"] * 3 + ["/top_users"]),
             rng.choice(["hot", "ann", "Ann", "é", " hot", "", None])) for _ in range(30)]
    return posts, hits


def arrive(spark, rng, base, name, rows, schema, batches):
    """The rows in a random order, a file for each micro-batch."""
    rows = rng.sample(rows, len(rows))
    for i in range(batches):
        spark.createDataFrame(rows[i::batches], schema).coalesce(1).write.mode("append").parquet(f"{base}/{name}.parquet")


@pytest.mark.parametrize("seed", [1, 2])
def test_waits_are_the_same_in_any_order(spark, seed):
    rng, base = random.Random(seed), run_dir(spark, "waits-test")
    posts, hits = made_up(rng, 120)
    for part in (0, 1):
        arrive(spark, rng, base, "post_store", posts[part::2], POSTS, 3)
        arrive(spark, rng, base, "dashboard_hits", hits[part::2], HITS, 2)
        events = W.posts_and_lookups(read_table_stream(spark, base, "post_store", 1), read_table_stream(spark, base, "dashboard_hits", 1), buckets=3)
        S.await_idle(W.start_waits(events, f"{base}/out", f"{base}/checkpoint", trigger=S.AVAILABLE_NOW, compact_every=2))
    looked = defaultdict(list)
    for at, _, route, user in hits:
        if route == "/tweet_distribution" and user:
            looked[user].append(at)
    stored = {d: dt.datetime.fromtimestamp(ms / 1000, UTC) for d, _, _, ms in posts}
    want = {(d, user, min((t for t in looked[user] if t >= stored[d]), default=None)) for d, user, _, _ in posts}
    naive = lambda t: t and t.astimezone(UTC)
    got = [(r.doc_id, r.user, naive(r.next_lookup)) for r in W.read_waits(spark, f"{base}/out").collect()]
    assert len(got) == len(posts) and set(got) == want and len({w[2] for w in want}) > 5


def test_sessions_and_trends_are_the_same_in_any_order(spark):
    rng, base = random.Random(3), run_dir(spark, "activity-test")
    posts, _ = made_up(rng, 200)
    for part in (0, 1):
        arrive(spark, rng, base, "post_store", posts[part::2], POSTS, 3)
        stream = lambda: read_table_stream(spark, base, "post_store", 1)
        S.await_idle(L.start_changes(A.burst_pieces_stream(stream()), f"{base}/pieces", f"{base}/c1", ["user", "slot"], trigger=S.AVAILABLE_NOW))
        S.await_idle(L.start_changes(A.hourly_scores_stream(stream()), f"{base}/hours", f"{base}/c2", ["user", "hour"], trigger=S.AVAILABLE_NOW))
    times = defaultdict(list)
    for _, user, date, _ in posts:
        if date != "junk":
            times[user].append(dt.datetime.fromisoformat(date))
    sessions = []
    for user, own in times.items():
        own.sort()
        runs = [[own[0]]]
        for t in own[1:]:
            runs[-1].append(t) if t - runs[-1][-1] <= A.PAUSE else runs.append([t])
        sessions += [(user, r[0], r[-1], len(r)) for r in runs]
    pieces = L.read_keyed(spark, f"{base}/pieces", ["user", "slot"])
    got = [(r.user, r.first_post.astimezone(UTC), r.last_post.astimezone(UTC), r.posts) for r in A.posting_sessions(pieces).collect()]
    assert sorted(got) == sorted(sessions)
    hours = L.read_keyed(spark, f"{base}/hours", ["user", "hour"])
    for now in (START + dt.timedelta(hours=20), START + dt.timedelta(days=9)):
        scores = {u: sum(0.5 ** ((now - t) / A.HALF_LIFE) for t in own if t <= now) for u, own in times.items()}
        want = sorted(((u, s) for u, s in scores.items() if s), key=lambda x: (-x[1], x[0].encode()))
        got = A.trending_users(hours, now).orderBy("rank").collect()
        assert [r.user for r in got] == [u for u, _ in want] and [r.score for r in got] == pytest.approx([s for _, s in want])
    with pytest.raises(ValueError):
        A.trending_users(hours, START + dt.timedelta(minutes=1))


def test_each_post_is_stored_once(spark):
    """Messages made up for the test: repeats within and across micro-batches and partitions, and near repeats that differ in one field."""
    rng, base = random.Random(4), run_dir(spark, "once-test")
    fields = [(str(i % 7) if i % 5 else "x", f"d{i % 2}", rng.choice(["a", "a:1", ""]), rng.choice(["t", ":t", "1:t"])) for i in range(90)]
    rows = spark.createDataFrame([(i, *f) for i, f in enumerate(fields)], "n long, id string, date string, user string, text string")
    messages = rows.select(F.lit(None).cast("binary").alias("key"), F.when(F.col("n") % 30 == 0, F.lit("junk")).otherwise(
        post_message(*(rows[c] for c in ("id", "date", "user", "text")))).cast("binary").alias("value"), F.lit("posts_live").alias("topic"),
        (F.col("n") % 3).cast("int").alias("partition"), F.col("n").alias("offset"), F.lit(START).alias("timestamp"), F.lit(0).alias("timestampType"))
    for part in range(4):
        messages.where(F.col("offset") % 4 == part).coalesce(1).write.mode("append").parquet(f"{base}/topic_log.parquet")
        if part % 2:
            S.await_idle(S.start_ingest(read_table_stream(spark, base, "topic_log", 1), f"{base}/table", f"{base}/checkpoint", trigger=S.AVAILABLE_NOW, once=True))
    sent = [f for i, f in enumerate(fields) if i % 30]
    want = Counter({(int(f[0]), *f[1:]): 1 for f in sent if f[0] != "x"}) + Counter((None, *f[1:]) for f in sent if f[0] == "x")
    assert Counter((r.id, r.date, r.user, r.text) for r in S.stored_posts(spark, f"{base}/table").collect()) == want
    assert S.stored_rejects(spark, f"{base}/table").count() == 3


def test_any_range_of_days(spark):
    rng = random.Random(6)
    days = [dt.date(2025, 1, 1) + dt.timedelta(days=rng.choice([0, 1, 2, 5, 31, 32, 33, 100, 300])) for _ in range(400)]
    rows = [(f"{d:%Y-%m-%d}T10:00:00Z", rng.choice("abcdefgh") if i % 3 else "hot") for i, d in enumerate(days)] + [("junk", "a")]
    posts = spark.createDataFrame(rows, "date string, user string")
    spans = [(-40, -30), (0, 0), (0, 1), (1, 2), (3, 4), (-5, 33), (5, 99), (1, 299), (0, 300), (-900, 900), (7, 7)]
    number = lambda d: (d - dt.date(1970, 1, 1)).days
    first = number(dt.date(2025, 1, 1))
    ranges = spark.createDataFrame([(first + a, first + b) for a, b in spans * 2], "first int, last int")
    name = lambda n: f"{dt.date(1970, 1, 1) + dt.timedelta(days=n):%Y/%m/%d}"
    top, distinct = set(), {}
    for a, b in spans:
        counts = Counter(u for d, (_, u) in zip(days, rows) if a <= number(d) - first <= b)
        for rank, (user, n) in enumerate(sorted(counts.items(), key=lambda x: (-x[1], x[0]))[:4], 1):
            top.add((name(first + a), name(first + b), rank, user, n))
        if counts:
            distinct[name(first + a), name(first + b)] = len(counts)
    for levels in (0, 3, 7):
        got = R.range_top_users(ranges, R.stretch_counts(posts, levels), 4, levels).collect()
        assert len(got) == len(top) and {tuple(r) for r in got} == top
    got = R.range_distinct_users(ranges, L.distinct_users_stream(posts)).collect()
    assert {(r.first_day, r.last_day): round(r.users_est) for r in got} == distinct


def test_each_refresh_shows_the_posts_stored_before_it(spark):
    rng, base = random.Random(8), run_dir(spark, "refresh-test")
    posts, _ = made_up(rng, 150)
    asked = [["hot", "é", "nobody"], ["Ann", ""], ["hot", None]]
    for n, names in enumerate(asked):
        arrive(spark, rng, base, "post_store", posts[n::3], POSTS, 2)
        arrive(spark, rng, base, "dashboard_hits", [(START, "s", "/tweet_distribution", name) for name in names * 2], HITS, 1)
        stream = read_table_stream(spark, base, "post_store")
        S.await_idle(D.start_refresh(read_table_stream(spark, base, "dashboard_hits"), base, f"{base}/out", f"{base}/checkpoint",
                                     lambda: D.start_tables(stream, base, 3, S.AVAILABLE_NOW), S.AVAILABLE_NOW))
        stored = [p for m in range(n + 1) for p in posts[m::3]]
        rows = [r for r in D.read_refreshes(spark, f"{base}/out").collect() if r.refresh == n]
        totals = Counter(user for _, user, _, _ in stored)
        best = sorted(totals.items(), key=lambda x: (-x[1], x[0].encode()))[:3]
        assert [(r.user, r.tweet_count) for r in sorted((r for r in rows if r.kind == "top_user"), key=lambda r: r.rank)] == best
        days = Counter((user, None if date == "junk" else date[:10].replace("-", "/")) for _, user, date, _ in stored if user and user in names)
        assert {(r.user, r.day): r.tweet_count for r in rows if r.kind == "timeline"} == days
        assert {r.user: r.tweet_count for r in rows if r.kind == "total"} == {x: totals[x] if x else 0 for x in names if x is not None}
