"""Approximate answers with stated error bounds, for stores too large to count exactly.

* distinct accounts per day: HyperLogLog++ (``approx_count_distinct``),
  merged from per-task sketches, relative standard error 1%;
* quantiles: Greenwald-Khanna summaries (``percentile_approx``) with
  accuracy 10,000, i.e. rank error at most 0.01% of the rows;
* heavy hitters: frequent-items sketches (``approx_top_k``), merged from
  per-task sketches; counts are exact while the accounts fit the counters,
  and else off by at most about 3.5 x rows / counters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chirpflow.operators.analytics import user_col, user_counts, with_post_dates
from chirpflow.operators.topk import top_k

QUANTILES = (0.5, 0.9, 0.99)
QUANTILE_ACCURACY = 10_000
DISTINCT_RSD = 0.01


def approx_distinct_users(posts: DataFrame) -> DataFrame:
    """Estimated distinct users per UTC day (undated rows left out)."""
    dated = with_post_dates(posts).where(F.col("day").isNotNull())
    return dated.groupBy("day").agg(
        F.approx_count_distinct(user_col(dated), DISTINCT_RSD).cast("double").alias("users_est"))


def _quantile_columns(values) -> list:
    return [F.get(values, i).cast("double").alias(f"p{int(round(q * 100))}")
            for i, q in enumerate(QUANTILES)]


def posts_per_user_quantiles(posts: DataFrame) -> DataFrame:
    """Exact number of users and approximate p50/p90/p99 of rows per user."""
    counts = user_counts(posts)
    q = F.percentile_approx("tweet_count", list(QUANTILES), QUANTILE_ACCURACY)
    summary = counts.agg(F.count(F.lit(1)).alias("users"), q.alias("_q"))
    return summary.select("users", *_quantile_columns(F.col("_q")))


def ingest_delay_quantiles(posts: DataFrame) -> DataFrame:
    """Per UTC day: rows and approximate p50/p90/p99 of store time minus post time (seconds)."""
    dated = with_post_dates(posts).where(F.col("created_at").isNotNull())
    delay = (F.col("producedTweetTime") / F.lit(1000.0)
             - F.unix_micros("created_at") / F.lit(1_000_000.0))
    q = F.percentile_approx(delay, list(QUANTILES), QUANTILE_ACCURACY)
    per_day = dated.groupBy("day").agg(F.count(F.lit(1)).alias("rows"), q.alias("_q"))
    return per_day.select("day", "rows", *_quantile_columns(F.col("_q")))


def approx_top_users(posts: DataFrame, k: int = 20, counters: int = 10_000) -> DataFrame:
    """Top-k users by a frequent-items sketch that tracks at most ``counters`` accounts."""
    users = posts.select(user_col(posts).alias("user"))
    top = users.agg(F.expr(f"approx_top_k(user, {int(k)}, {int(counters)})").alias("top"))
    est = top.select(F.inline("top")).select(F.col("item").alias("user"), F.col("count").cast("double").alias("count_est"))
    best = top_k(est, "count_est", "user", k)
    return best.select(F.col("rank").cast("int"), "user", "count_est")
