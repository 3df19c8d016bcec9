"""When accounts are active: bursts of posts, and who is active just now.

Both keep a small summary per account and slot of time as streaming state.
Summaries add up in any order, so posts may arrive weeks late, and an account
with a large share of all posts is summed up before it is shuffled. The
answers are worked out from the summaries, of which there are no more than
slots in which an account posted.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chirpflow.operators.analytics import user_col, with_post_dates
from chirpflow.operators.topk import top_k

PAUSE = dt.timedelta(minutes=30)
HALF_LIFE = dt.timedelta(hours=24)
HOUR_US = 3_600_000_000


def _micros(span: dt.timedelta) -> int:
    return span // dt.timedelta(microseconds=1)


def burst_pieces_stream(posts: DataFrame, pause: dt.timedelta = PAUSE) -> DataFrame:
    """First and last post and number of posts per user and slot as long as the pause.

    Two posts of one slot are less than the pause apart, so a piece never has
    to be cut again. Undated posts are left out.
    """
    dated = with_post_dates(posts).where(F.col("created_at").isNotNull())
    slot = F.floor(F.unix_micros("created_at") / _micros(pause))
    return dated.groupBy(user_col(dated).alias("user"), slot.alias("slot")).agg(
        F.min("created_at").alias("first_post"), F.max("created_at").alias("last_post"), F.count(F.lit(1)).alias("posts"))


def posting_sessions(pieces: DataFrame, pause: dt.timedelta = PAUSE) -> DataFrame:
    """Each user's runs of posts that are at most the pause apart: ``user, first_post, last_post, posts``."""
    order = Window.partitionBy("user").orderBy("slot")
    gap = F.unix_micros("first_post") - F.unix_micros(F.lag("last_post").over(order))
    marked = pieces.withColumn("starts", (F.coalesce(gap, F.lit(_micros(pause) + 1)) > _micros(pause)).cast("int"))
    numbered = marked.withColumn("session", F.sum("starts").over(order))
    return numbered.groupBy("user", "session").agg(F.min("first_post").alias("first_post"), F.max("last_post").alias("last_post"),
                                                   F.sum("posts").alias("posts")).drop("session")


def _halved(micros: Column, half_life: dt.timedelta) -> Column:
    """How much is left of a weight of 1 after so many microseconds."""
    return F.pow(F.lit(0.5), micros / _micros(half_life))


def hourly_scores_stream(posts: DataFrame, half_life: dt.timedelta = HALF_LIFE) -> DataFrame:
    """Per user and hour, what the hour's posts weigh at its end. A post on the full hour belongs to the hour that ends there."""
    dated = with_post_dates(posts).where(F.col("created_at").isNotNull())
    at = F.unix_micros("created_at")
    ends = F.ceil(at / HOUR_US)
    return dated.groupBy(user_col(dated).alias("user"), ends.alias("hour")).agg(F.sum(_halved(ends * HOUR_US - at, half_life)).alias("score"))


def trending_users(hourly: DataFrame, now: dt.datetime, half_life: dt.timedelta = HALF_LIFE, k: int = 20) -> DataFrame:
    """The k users whose posts up to ``now``, a full hour, weigh most, each half as much for every half-life since it was written."""
    hour, rest = divmod(now - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc), dt.timedelta(hours=1))
    if rest:
        raise ValueError("scores are kept by the hour: ask for a full one")
    weighed = hourly.where(F.col("hour") <= hour).groupBy("user").agg(F.sum(F.col("score") * _halved((F.lit(hour) - F.col("hour")) * HOUR_US, half_life)).alias("score"))
    return top_k(weighed, "score", "user", k).select(F.col("rank").cast("int"), "user", "score")
