"""Top-k with a total order: the largest counts first, ties by name.

Ties are broken by the name in binary UTF-8 order, also across the cut,
so a leaderboard is the same on every run and on every engine.

Without groups the plan is one ``TakeOrderedAndProject``: each task keeps
its own k best rows and only those reach the final merge, so no full sort
and no skew, however hot an account is. With groups, a ``row_number``
filter lets Spark insert a per-partition group limit before the shuffle,
so each map task sends at most k rows per group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, by: str, name: str, k: int = 20,
          groups: Sequence[str] = (), rank_col: str = "rank") -> DataFrame:
    """Keep the ``k`` rows with the largest ``by`` per group, ties by ``name``.

    Adds ``rank_col`` (int, 1..k within each group).
    """
    order: list[Column] = [F.col(by).desc(), F.col(name).asc_nulls_last()]
    if not groups:
        best = df.orderBy(*order).limit(k)
        return best.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))
    w = Window.partitionBy(*groups).orderBy(*order)
    ranked = df.withColumn(rank_col, F.row_number().over(w))
    return ranked.where(F.col(rank_col) <= k)
