"""Days on which an account's level of posting changed for good.

An account's posts per day, quiet days included, are cut into stretches of an
even level. A stretch of n days with s posts costs ``-s * ln(s / n)``, which is
low where its days are alike, and each cut costs a penalty; the cheapest set
of cuts is found exactly.

Two facts keep this cheap for many accounts. No cut can pay where even a cut
at every day would save less than one penalty, so most accounts are settled by
sums that Spark works out. And the best cuts lie next to days with posts,
so an account takes time by its active days, not by the store's age.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chirpflow.operators.analytics import all_user_timelines
from chirpflow.operators.ranges import day_name, day_number
from chirpflow.sources.store import staged

PENALTY = 10.0


def best_cuts(days: np.ndarray, posts: np.ndarray, n_days: int, penalty: float) -> list[tuple[int, float, float]]:
    """(first day after the cut, posts per day before, and after) of the cheapest cuts of days 0 to n_days - 1.

    ``days`` are the days with posts, in order, and ``posts`` their numbers.
    """
    places = np.unique(np.concatenate(([0, n_days], days, days + 1)))
    before = np.concatenate(([0], np.cumsum(posts)))[np.searchsorted(days, places)].astype(float)
    cost, last = np.full(len(places), -float(penalty)), np.zeros(len(places), int)
    for j in range(1, len(places)):
        s, n = before[j] - before[:j], (places[j] - places[:j]).astype(float)
        total = cost[:j] + penalty - s * np.log(np.where(s > 0, s, n) / n)
        last[j] = total.argmin()
        cost[j] = total[last[j]]
    ends, j = [len(places) - 1], len(places) - 1
    while j:
        j = last[j]
        ends.append(j)
    ends.reverse()
    level = [(before[b] - before[a]) / (places[b] - places[a]) for a, b in zip(ends[:-1], ends[1:])]
    return [(int(places[e]), float(x), float(y)) for e, x, y in zip(ends[1:-1], level[:-1], level[1:])]


def activity_shifts(posts: DataFrame, penalty: float = PENALTY) -> DataFrame:
    """``user, day, before, after``: the first day of each new level, with posts per day before and after; undated posts are left out.

    All series run from the store's first day to its last.
    """
    daily = staged(all_user_timelines(posts).where("day IS NOT NULL").select("user", day_number(F.col("day")).alias("day"), "tweet_count"), "daily_counts")
    first, last = daily.agg(F.min("day"), F.max("day")).first()
    if first is None:
        first, last = 0, 0
    n_days = last - first + 1
    s, n = F.sum("tweet_count"), F.col("tweet_count")
    saved = s * F.log(n_days / s) + F.sum(n * F.log(n))
    lists = F.sort_array(F.collect_list(F.struct((F.col("day") - first).alias("day"), "tweet_count")))
    uneven = daily.groupBy("user").agg(saved.alias("saved"), lists.alias("days")).where(F.col("saved") > penalty * (1 - 1e-9))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(user, first + day, a, b) for user, days, posts in zip(batch["user"], batch["days"], batch["posts"]) for day, a, b in best_cuts(days, posts, n_days, penalty)]
            yield pd.DataFrame(rows, columns=["user", "day", "before", "after"])

    found = uneven.select("user", F.col("days.day").alias("days"), F.col("days.tweet_count").alias("posts")).mapInPandas(cut, "user string, day int, before double, after double")
    return found.select("user", day_name(F.col("day")).alias("day"), "before", "after")
