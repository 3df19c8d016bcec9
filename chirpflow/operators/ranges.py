"""Questions about any range of days, answered without reading the posts again.

Counts per account are stored for every day and for every aligned stretch of
2, 4, 8, ... days. Any range is made of a few such stretches, two of each
length at most, so a month reads about as many rows as a few days do. Distinct
accounts can't be added up; for them each day keeps a sketch that merges.

Days are numbered from 1970-01-01.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chirpflow.operators.analytics import all_user_timelines
from chirpflow.operators.topk import top_k

#: Stretches are 1 to 2^LEVELS days long; longer ranges take several of the longest.
LEVELS = 7
DAY_FORMAT = "yyyy/MM/dd"


def day_number(day: Column) -> Column:
    return F.unix_date(F.to_date(day, DAY_FORMAT))


def day_name(number: Column) -> Column:
    return F.date_format(F.date_from_unix_date(number), DAY_FORMAT)


def trailing_ranges(days: DataFrame, lengths: tuple[int, ...] = (7, 30)) -> DataFrame:
    """``first, last`` of the ranges of the given lengths that end with each ``day``."""
    last = days.select(day_number(F.col("day")).alias("last")).where("last IS NOT NULL").distinct()
    return last.select(F.explode(F.array(*(F.col("last") - (n - 1) for n in lengths))).alias("first"), "last")


def _by_user(rows: DataFrame) -> DataFrame:
    """The rows dealt by user to as many tasks as ``spark.sql.shuffle.partitions`` says.

    Every row becomes several in the step that follows. Spark merges small
    partitions by their size before that step, but not those asked for by number.
    """
    return rows.repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), "user")


def stretch_counts(posts: DataFrame, levels: int = LEVELS) -> DataFrame:
    """Posts per user in every stretch: ``level, stretch, user, tweet_count``, a stretch being ``2^level`` days from day ``stretch * 2^level`` on."""
    daily = all_user_timelines(posts).where("day IS NOT NULL").withColumn("number", day_number(F.col("day")))
    each = _by_user(daily).select("user", "tweet_count", "number", F.explode(F.sequence(F.lit(0), F.lit(levels))).alias("level"))
    return each.groupBy("level", F.expr("shiftright(number, level)").alias("stretch"), each["user"]).agg(F.sum("tweet_count").alias("tweet_count"))


def stretches_of(ranges: DataFrame, levels: int = LEVELS) -> DataFrame:
    """The stretches that make up each distinct range: those that lie in it and in no longer one that does."""
    each = ranges.select("first", "last").distinct().withColumn("level", F.explode(F.sequence(F.lit(0), F.lit(levels))))
    each = each.withColumns({"lo": F.expr("shiftright(first + shiftleft(1, level) - 1, level)"), "hi": F.expr("shiftright(last + 1, level) - 1")}).where("lo <= hi")
    inside = each.select("first", "last", "level", F.explode(F.when(F.col("level") == levels, F.sequence("lo", "hi")).otherwise(F.array_distinct(F.array("lo", "hi")))).alias("stretch"))
    longer = F.expr("shiftleft(shiftright(stretch, 1), level + 1)")
    covered = (F.col("level") < levels) & (longer >= F.col("first")) & (longer + F.expr("shiftleft(1, level + 1)") - 1 <= F.col("last"))
    return inside.where(~covered)


def range_top_users(ranges: DataFrame, stretches: DataFrame, k: int = 20, levels: int = LEVELS) -> DataFrame:
    """The k users with the most posts of every range (``first, last``), from ``stretch_counts``.

    The ranges' stretches go to every task: a few per range, however many posts there are.
    """
    counts = _by_user(stretches).join(F.broadcast(stretches_of(ranges, levels)), ["level", "stretch"]).groupBy("first", "last", "user").agg(F.sum("tweet_count").alias("tweet_count"))
    best = top_k(counts, "tweet_count", "user", k, groups=["first", "last"])
    return best.select(day_name(F.col("first")).alias("first_day"), day_name(F.col("last")).alias("last_day"), F.col("rank").cast("int"), "user", "tweet_count")


def range_distinct_users(ranges: DataFrame, sketches: DataFrame) -> DataFrame:
    """The estimated number of users of every range that has posts, from one sketch per ``day``."""
    daily = sketches.select(day_number(F.col("day")).alias("number"), "sketch")
    days = ranges.select("first", "last").distinct().withColumn("number", F.explode(F.sequence("first", "last")))
    merged = days.join(daily, "number").groupBy("first", "last").agg(F.hll_union_agg("sketch").alias("sketch"))
    return merged.select(day_name(F.col("first")).alias("first_day"), day_name(F.col("last")).alias("last_day"), F.hll_sketch_estimate("sketch").cast("double").alias("users_est"))
