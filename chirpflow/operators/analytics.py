"""The dashboard's questions, and the store reports around them, as DataFrame jobs.

Every function takes the stored posts (``user``, ``date`` and, where needed,
``id``, ``doc_id``, ``producedTweetTime``) and returns a DataFrame. Counts are
of rows: a post stored twice counts twice, and the empty user ``''`` is an
account like any other. Users are compared exactly as stored.

Aggregations group on the narrowest key first so that partial (map-side)
aggregation absorbs hot accounts before any shuffle; no step collects a
group whose size grows with the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chirpflow.functions.dates import parse_post_date, utc_day
from chirpflow.functions.labels import total_label
from chirpflow.operators.topk import top_k
from chirpflow.sources.store import staged


def with_post_dates(posts: DataFrame) -> DataFrame:
    """Add ``created_at`` (instant of the date text) and its UTC ``day``.

    A table that already carries ``created_at`` (parsed once at ingest)
    keeps it, and only the day label is derived.
    """
    if "created_at" not in posts.columns:
        posts = posts.withColumn("created_at", parse_post_date(F.col("date")))
    return posts.withColumn("day", utc_day(F.col("created_at")))


def user_col(df: DataFrame) -> Column:
    # Indexing the frame raises on a missing column instead of falling back
    # to the SQL ``user`` function (the login name).
    return df["user"]


def user_counts(posts: DataFrame) -> DataFrame:
    """Rows per user over the whole store."""
    return posts.groupBy(user_col(posts).alias("user")).agg(F.count(F.lit(1)).alias("tweet_count"))


def daily_counts(posts: DataFrame) -> DataFrame:
    """Rows per UTC day of each post's own date; null day for unreadable dates."""
    return with_post_dates(posts).groupBy("day").agg(F.count(F.lit(1)).alias("tweet_count"))


def top_users(posts: DataFrame, k: int = 20) -> DataFrame:
    """The k users with the most rows, ranked 1..k, ties by name."""
    best = top_k(user_counts(posts), "tweet_count", "user", k)
    return best.select(F.col("rank").cast("int"), "user", "tweet_count")


def top_user_share(posts: DataFrame, k: int = 20) -> DataFrame:
    """Each top user's share of the top-k total (not of all posts)."""
    best = top_users(posts, k)
    total = F.sum("tweet_count").over(Window.partitionBy())
    return best.withColumn("share", F.col("tweet_count") / total.cast("double"))


def user_timeline(posts: DataFrame, user: str) -> DataFrame:
    """One user's rows per UTC day, day order, unreadable dates last."""
    mine = posts.where(user_col(posts) == F.lit(user))
    per_day = with_post_dates(mine).groupBy("day").agg(F.count(F.lit(1)).alias("tweet_count"))
    return per_day.orderBy(F.col("day").asc_nulls_last())


def user_total(posts: DataFrame, user: str) -> DataFrame:
    """Exactly one row: the user's total rows and the dashboard label."""
    mine = posts.where(user_col(posts) == F.lit(user))
    total = mine.agg(F.count(F.lit(1)).alias("total"))
    return total.select(F.lit(user).alias("user"), "total",
                        total_label(F.col("total")).alias("label"))


def store_parse_dates(posts: DataFrame) -> DataFrame:
    """Every document with its parsed instant and UTC day; nothing dropped."""
    return with_post_dates(posts).select("doc_id", "created_at", "day")


def unparsed_dates(posts: DataFrame) -> DataFrame:
    """Distinct date texts (as stored) that do not parse, with their row counts."""
    bad = posts.where(parse_post_date(F.col("date")).isNull())
    return bad.groupBy("date").agg(F.count(F.lit(1)).alias("posts"))


def all_user_timelines(posts: DataFrame) -> DataFrame:
    """Rows per (user, UTC day) for every user; null day for unreadable dates."""
    dated = with_post_dates(posts)
    return dated.groupBy(user_col(dated).alias("user"), "day").agg(
        F.count(F.lit(1)).alias("tweet_count"))


def top_users_by_day(posts: DataFrame, k: int = 20) -> DataFrame:
    """The k most active users of every UTC day (undated rows left out)."""
    per_day = all_user_timelines(posts).where(F.col("day").isNotNull())
    best = top_k(per_day, "tweet_count", "user", k, groups=["day"])
    return best.select("day", F.col("rank").cast("int"), "user", "tweet_count")


def user_activity_summary(posts: DataFrame) -> DataFrame:
    """Per user: total rows, active days, first and last day, undated rows."""
    per_day = all_user_timelines(posts)
    return per_day.groupBy("user").agg(
        F.sum("tweet_count").alias("total"),
        F.count("day").alias("active_days"),
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
        F.coalesce(F.sum(F.when(F.col("day").isNull(), F.col("tweet_count"))),
                   F.lit(0)).cast("bigint").alias("undated"),
    )


def distinct_top_users(posts: DataFrame, k: int = 20) -> DataFrame:
    """The k users with the most distinct non-null post ids.

    Deduplicating (user, id) first spreads a hot user's rows over many
    tasks; the second aggregation then sees one row per distinct id.
    """
    pairs = posts.select(user_col(posts).alias("user"), "id").distinct()
    per_user = pairs.groupBy("user").agg(F.count("id").alias("posts"))
    best = top_k(per_user, "posts", "user", k)
    return best.select(F.col("rank").cast("int"), "user", "posts")


def duplicate_posts(posts: DataFrame) -> DataFrame:
    """Ids stored two or more times, with copies, distinct users and store times."""
    with_id = posts.where(F.col("id").isNotNull())
    per_user = with_id.groupBy("id", user_col(with_id).alias("user")).agg(
        F.count(F.lit(1)).alias("n"),
        F.min("producedTweetTime").alias("first_stored"),
        F.max("producedTweetTime").alias("last_stored"),
    )
    per_id = per_user.groupBy("id").agg(
        F.sum("n").alias("copies"),
        F.count(F.lit(1)).alias("users"),
        F.min("first_stored").alias("first_stored"),
        F.max("last_stored").alias("last_stored"),
    )
    return per_id.where(F.col("copies") >= 2)


def store_health(posts: DataFrame) -> DataFrame:
    """One row: rows, null ids, empty users, undated rows, repeated ids, stored time range.

    Everything comes from one per-id aggregate, so the report needs a single
    pass and a single shuffle.
    """
    undated = parse_post_date(F.col("date")).isNull()
    per_id = posts.groupBy("id").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum((user_col(posts) == "").cast("int")).alias("empty"),
        F.sum(undated.cast("int")).alias("undated"),
        F.min("producedTweetTime").alias("lo"),
        F.max("producedTweetTime").alias("hi"),
    )
    zero = F.lit(0).cast("bigint")
    return per_id.agg(
        F.coalesce(F.sum("n"), zero).cast("bigint").alias("rows"),
        F.coalesce(F.sum(F.when(F.col("id").isNull(), F.col("n"))), zero).cast("bigint")
        .alias("null_ids"),
        F.coalesce(F.sum("empty"), zero).cast("bigint").alias("empty_users"),
        F.coalesce(F.sum("undated"), zero).cast("bigint").alias("undated"),
        F.count(F.when(F.col("id").isNotNull() & (F.col("n") >= 2), F.lit(1)))
        .alias("repeated_ids"),
        F.min("lo").alias("first_stored"),
        F.max("hi").alias("last_stored"),
    )


def store_batch_sizes(posts: DataFrame) -> DataFrame:
    """Rows per consumer clock value, i.e. per past micro-batch."""
    return posts.groupBy("producedTweetTime").agg(F.count(F.lit(1)).alias("rows"))


def leaderboard_history(posts: DataFrame, k: int = 20) -> DataFrame:
    """For every day D with posts, the top k users by rows dated on or before D.

    Counts only grow, so a user in the top k of day D is in the top k of its
    own last active day d <= D among that day's active users. The job ranks
    each day's active users by running count, carries each of these winners
    up to the day before the same user wins again, and ranks the carried
    rows. The winners, at most k a day, are written once: the store is read
    once, and every later step works on them alone.
    """
    # Undated rows add nothing and go after the running sum: a filter before it
    # would move into the scan and parse every date a second time there.
    dated = F.when(F.col("day").isNotNull(), F.col("tweet_count"))
    running = all_user_timelines(posts).withColumn(
        "running",
        F.sum(dated).over(
            Window.partitionBy("user").orderBy("day")
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)),
    ).where(F.col("day").isNotNull())
    winners = top_k(running, "running", "user", k, groups=["day"], rank_col="_r")

    # Every day with posts has a winner, so the winners' days are all days.
    winners = winners.withColumn("idx", F.dense_rank().over(Window.orderBy("day")))
    winners = winners.withColumn("last_idx", F.max("idx").over(Window.partitionBy()))
    next_win = F.lead("idx").over(Window.partitionBy("user").orderBy("idx"))
    winners = staged(winners.withColumn("until", F.coalesce(next_win - 1, F.col("last_idx"))), "leaderboard_winners")
    days = winners.select("day", "idx").distinct()
    at_day = winners.select("user", F.col("running").alias("tweet_count"), F.explode(F.sequence("idx", "until")).alias("to_idx"))
    labelled = at_day.join(days.select(F.col("idx").alias("to_idx"), "day"), "to_idx")
    best = top_k(labelled, "tweet_count", "user", k, groups=["day"])
    return best.select("day", F.col("rank").cast("int"), "user", "tweet_count")


def timeline_objects(per_day: DataFrame) -> DataFrame:
    """Per user, the timeline as a JSON array of ``{_id, count}`` in day order.

    Each user's list holds one entry per distinct day (bounded by the time
    span) plus one for unreadable dates, never one per post.
    """
    entries = F.struct(F.col("day").isNull().alias("undated"), F.col("day").alias("_id"),
                       F.col("tweet_count").alias("count"))
    grouped = per_day.groupBy("user").agg(F.sort_array(F.collect_list(entries)).alias("e"))
    objects = F.transform("e", lambda x: F.struct(x["_id"].alias("_id"), x["count"].alias("count")))
    return grouped.select(
        "user",
        F.size("e").cast("bigint").alias("days"),
        F.to_json(objects, {"ignoreNullFields": "false"}).alias("json"),
    )


def timeline_cache(posts: DataFrame) -> DataFrame:
    """Every user's timeline as the JSON array the timeline endpoint returns."""
    return timeline_objects(all_user_timelines(posts))
