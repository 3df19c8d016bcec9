"""Passages that repeat themselves: runs of words with a period, found whole and cut to one round.

A run is a stretch of consecutive words in which words ``period`` apart are
identical, as long as it can be, with the smallest such period. Loops of
generated text, stuck templates and pasted rows look like that.

Runs are found with a dictionary of basic factors: every stretch of 1, 2, 4,
8, ... words gets a number, equal ones the same, each length's numbers made
from pairs of the length before. In a run whose period is at most that length
and more than half of it, every stretch recurs after exactly one period, so
the distances to the next equal stretch stay the same from word to word. Such
an even row of successors names one run with its start, period and end.
Lengths end where no stretch recurs, which for common prose is soon.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chirpflow.llm.batches import small_text_batches

LEAST_WORDS = 24
LEAST_TIMES = 3
FOUND = "runs array<struct<start:long,length:long,period:long>>, collapsed string"


def find_runs(words: list, least_words: int = LEAST_WORDS, least_times: int = LEAST_TIMES) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run of ``least_words`` or more that holds its period ``least_times`` (3 or more), by start and period."""
    if least_times < 3:
        raise ValueError("runs are told apart from single repeats by three rounds at least")
    n, found, numbers = len(words), [], {}
    if n < max(least_words, least_times):
        return []
    names = np.fromiter([numbers.setdefault(w, len(numbers)) for w in words], np.int64, n)
    length = 1
    while length // 2 < n // least_times:
        order = np.argsort(names, kind="stable")
        ranked = names[order]
        new = ranked[1:] != ranked[:-1]
        if new.all():
            break
        ahead = np.zeros(len(names) + 1, np.int64)
        ahead[order[:-1]] = np.where(new, 0, order[1:] - order[:-1])
        ahead[(ahead <= length // 2) | (ahead > length)] = 0
        # Where the distance changes, an even row of successors begins or ends.
        cuts = np.flatnonzero(np.diff(ahead, prepend=0))
        for start, stop in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
            if period := int(ahead[start]):
                words_in = stop - start - 1 + length + period
                if words_in >= max(least_words, least_times * period):
                    found.append((start, words_in, period))
        numbered = np.empty(len(names), np.int64)
        numbered[order] = np.concatenate(([0], np.cumsum(new)))
        names = numbered[:-length] * len(names) + numbered[length:]
        length *= 2
        if not len(names):
            break
    return sorted(found, key=lambda r: (r[0], r[2]))


def collapse(words: list, runs: list[tuple[int, int, int]]) -> list:
    """The words without those that any run repeats: of each run, the first round stays."""
    depth = np.zeros(len(words) + 1, np.int64)
    for start, length, period in runs:
        depth[start + period] += 1
        depth[start + length] -= 1
    return [w for w, d in zip(words, np.cumsum(depth).tolist()) if not d]


def runs_of(docs: DataFrame, text: str = "text", least_words: int = LEAST_WORDS, least_times: int = LEAST_TIMES) -> Column:
    """A struct of the text's ``runs`` and its ``collapsed`` form, whose words are joined by single spaces.

    Words are split at ASCII white space and compared exactly. Null and empty
    texts have no runs and collapse to an empty text. Each text is read on its
    own, in memory proportional to its length.
    """
    small_text_batches(docs.sparkSession)

    @F.pandas_udf(FOUND)
    def find(texts: pd.Series) -> pd.DataFrame:
        runs, collapsed = [], []
        for x in texts:
            words = (x or "").encode("utf-8", "replace").split()
            own = find_runs(words, least_words, least_times)
            runs.append([{"start": s, "length": n, "period": p} for s, n, p in own])
            collapsed.append(b" ".join(collapse(words, own) if own else words).decode())
        return pd.DataFrame({"runs": runs, "collapsed": collapsed})

    return find(docs[text])


def strongest(runs: Column) -> Column:
    """The run with the most rounds, compared exactly; of equal ones the first, then the one with the smallest period. Null if there is none."""
    def compare(a: Column, b: Column) -> Column:
        rounds = F.signum(b["length"] * a["period"] - a["length"] * b["period"])
        order = F.when(rounds != 0, rounds).when(a["start"] != b["start"], F.signum(a["start"] - b["start"])).otherwise(F.signum(a["period"] - b["period"]))
        return order.cast("int")

    return F.get(F.array_sort(runs, compare), F.lit(0))
