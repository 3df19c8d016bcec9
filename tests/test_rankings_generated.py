"""Rankings on generated stores with many ties and one hot account, against brute force."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st

from chirpflow.operators import analytics as A

# Made-up accounts and days for generated stores; "hot" posts far more often.
USERS = ["hot", "a", "b", "B", "b ", "", "zoë", "z"]
DAYS = ["Sat Mar 01 10:00:00 UTC 2025", "Sun Mar 02 10:00:00 UTC 2025",
        "Mon Mar 03 10:00:00 UTC 2025", "Tue Mar 04 10:00:00 UTC 2025", "junk"]

posts_strategy = st.lists(
    st.tuples(st.sampled_from(USERS + ["hot"] * 6), st.sampled_from(DAYS)), min_size=1, max_size=60)


def _store(spark, rows):
    data = [(f"d{i}", i, date, user, "t", 0) for i, (user, date) in enumerate(rows)]
    return spark.createDataFrame(
        data, "doc_id string, id int, date string, user string, text string, producedTweetTime long")


def _day(date):
    return {DAYS[0]: "2025/03/01", DAYS[1]: "2025/03/02", DAYS[2]: "2025/03/03",
            DAYS[3]: "2025/03/04"}.get(date)


def _rank(counts, k):
    best = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0].encode()))[:k]
    return [(i + 1, u, n) for i, (u, n) in enumerate(best)]


@settings(max_examples=25, deadline=None)
@given(posts_strategy, st.integers(min_value=1, max_value=4))
def test_leaderboard_history_brute_force(spark, rows, k):
    got = sorted((r.day, r.rank, r.user, r.tweet_count)
                 for r in A.leaderboard_history(_store(spark, rows), k).collect())
    days = sorted({_day(d) for _, d in rows if _day(d)})
    want = []
    for day in days:
        counts = {}
        for user, date in rows:
            if _day(date) and _day(date) <= day:
                counts[user] = counts.get(user, 0) + 1
        want += [(day, r, u, n) for r, u, n in _rank(counts, k)]
    assert got == sorted(want)


@settings(max_examples=25, deadline=None)
@given(posts_strategy, st.integers(min_value=1, max_value=4))
def test_top_users_and_by_day_brute_force(spark, rows, k):
    store = _store(spark, rows)
    counts = {}
    for user, _ in rows:
        counts[user] = counts.get(user, 0) + 1
    assert [tuple(r) for r in A.top_users(store, k).orderBy("rank").collect()] == _rank(counts, k)
    want = []
    for day in sorted({_day(d) for _, d in rows if _day(d)}):
        per = {}
        for user, date in rows:
            if _day(date) == day:
                per[user] = per.get(user, 0) + 1
        want += [(day, r, u, n) for r, u, n in _rank(per, k)]
    got = sorted(tuple(r) for r in A.top_users_by_day(store, k).collect())
    assert got == sorted(want)


def test_approx_top_users_with_more_accounts_than_counters(spark):
    # Made-up skewed store: one account with a third of the rows, a few warm
    # ones, and many more rare ones than the sketch can track.
    import random
    from collections import Counter

    from chirpflow.operators import sketches
    rnd = random.Random(5)
    users = (["hot"] * 3000 + [f"warm{i}" for i in range(10) for _ in range(300)]
             + [f"rare{rnd.randrange(3000)}" for _ in range(3000)])
    rnd.shuffle(users)
    df = spark.createDataFrame([(u,) for u in users], "user string").repartition(6)
    exact, counters = Counter(users), 512
    approx = sketches.approx_top_users(df, 11, counters).collect()
    assert approx[0].user == "hot"
    assert {r.user for r in approx} == {"hot", *(f"warm{i}" for i in range(10))}
    assert all(abs(r.count_est - exact[r.user]) <= 3.5 * len(users) / counters for r in approx)


def test_ties_across_the_cut_go_by_name(spark):
    # Made-up store: 21 accounts with one post each.
    rows = [(f"user{i:02d}", DAYS[0]) for i in range(21)]
    shares = A.top_user_share(_store(spark, rows), 20).orderBy("rank").collect()
    assert [r.user for r in shares] == [f"user{i:02d}" for i in range(20)]
    assert all(abs(r.share - 0.05) < 1e-12 for r in shares)


def test_timeline_of_unknown_or_recased_user_is_empty(spark):
    store = _store(spark, [("ann_1", DAYS[0]), ("ann_1", DAYS[2]), ("ann_1", "junk")])
    assert [tuple(r) for r in A.user_timeline(store, "ann_1").collect()] == [
        ("2025/03/01", 1), ("2025/03/03", 1), (None, 1)]
    assert A.user_timeline(store, "ANN_1").count() == 0
    total = A.user_total(store, "ANN_1").first()
    assert (total.total, total.label) == (0, " Zero Tweets")
    assert A.user_total(store, "ann_1").first().label == "3 Tweets"
