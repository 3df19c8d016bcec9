"""Mixing documents to target shares: iterative proportional fitting, then sampling.

Documents fall into cells, one per combination of source, language and topic
(any columns may serve). Tokens are summed by cell; the cells' weights are
then raked: scaled to the target share of each value of the first dimension,
then of the second and so on, over and over until all shares hold. A cell's
fitted weight over its own tokens, scaled to a budget of tokens, is the rate at
which its documents are wanted: below one a document is drawn with that
probability, above one it is repeated. So a rare cell that is wanted often
takes nothing from the others.
"""

from __future__ import annotations

import warnings
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chirpflow.llm.batches import free_name, stored
from chirpflow.session import run_dir

MOST_SWEEPS = 30
TOLERANCE = 1e-3
SWEEPS_AT_ONCE = 3
#: Shares that are off by more than this part of their target are reported.
MARGIN = 0.01
_UNIT = 1 << 52


def tempered(cells: DataFrame, dimension: str, power: float) -> DataFrame:
    """Target shares (value, target) of a dimension in proportion to its tokens to the ``power``.

    Below 1 this lifts small values and holds back large ones; 1 keeps the
    shares as they are and 0 makes all values equal.
    """
    sums = cells.groupBy(F.col(dimension).alias("value")).agg(F.sum("tokens").alias("n"))
    wanted = sums.select("value", F.pow("n", F.lit(float(power))).alias("target"))
    return wanted.crossJoin(F.broadcast(wanted.agg(F.sum("target").alias("all")))).select("value", (F.col("target") / F.col("all")).alias("target"))


def count_cells(docs: DataFrame, dimensions: list[str], tokens: str) -> DataFrame:
    """Tokens by cell. Only cells that have some count; a null value is a value of its own, written as empty text."""
    return (docs.groupBy(*(F.coalesce(docs[d].cast("string"), F.lit("")).alias(d) for d in dimensions))
            .agg(F.sum(docs[tokens].cast("double")).alias("tokens")).where("tokens > 0"))


def rake(cells: DataFrame, targets: dict[str, DataFrame], tolerance: float = TOLERANCE, most_sweeps: int = MOST_SWEEPS) -> DataFrame:
    """The cells with ``weight``: shares that add up to each dimension's targets, as near as the cells allow.

    ``targets`` maps a dimension to a table (value, target). Values without a
    target, or with a target of zero, get weight zero; targets are taken in
    proportion, so they need not add up to one. Ends when no share is off by
    more than ``tolerance`` of its target, or after ``most_sweeps``. What a
    window gathers here are cells, sums over any number of documents.
    """
    columns = [*cells.columns, "weight"]
    for d, wanted in targets.items():
        cells = cells.join(wanted.select(F.col("value").alias(d), F.col("target").alias(f"_target_{d}")), d, "left")
    cells = cells.withColumn("weight", F.col("tokens"))
    for _ in range(0, most_sweeps, SWEEPS_AT_ONCE):
        for _ in range(SWEEPS_AT_ONCE):
            for d in targets:
                cells = cells.withColumn("_sum", F.sum("weight").over(Window.partitionBy(d)))
                cells = cells.withColumn("_factor", F.when(F.col("_sum") > 0, F.coalesce(f"_target_{d}", F.lit(0.0)) / F.col("_sum")).otherwise(0.0))
                cells = cells.withColumn("weight", F.col("weight") * F.col("_factor")).withColumn(f"_off_{d}", F.abs(F.col("_factor") - 1))
        cells = stored(cells, "cells")
        # In balance, the factors of all dimensions after the first are one.
        later = [F.max(f"_off_{d}") for d in list(targets)[1:]]
        if not later or max((x or 0.0 for x in cells.where("weight > 0").agg(*later).first()), default=0.0) <= tolerance:
            break
    return cells.select(*columns)


def missed_targets(cells: DataFrame, targets: dict[str, DataFrame], margin: float = MARGIN) -> DataFrame:
    """Targets that the raked cells miss by more than ``margin`` of the target: dimension, value, target and share.

    Shares contradict each other where, for instance, all texts of a language
    come from one source but the two have different targets. A value that no
    cell has cannot be met either.
    """
    found = []
    for d, wanted in targets.items():
        sums = cells.groupBy(F.col(d).alias("value")).agg(F.sum("weight").alias("weight"))
        whole = cells.agg(F.sum("weight").alias("weights")).crossJoin(wanted.agg(F.sum("target").alias("targets")))
        found.append(wanted.join(sums, "value", "left").crossJoin(F.broadcast(whole)).select(
            F.lit(d).alias("dimension"), "value", (F.col("target") / F.col("targets")).alias("target"),
            F.when(F.col("weights") > 0, F.coalesce("weight", F.lit(0.0)) / F.col("weights")).otherwise(0.0).alias("share")))
    return reduce(DataFrame.unionAll, found).where(F.abs(F.col("share") - F.col("target")) > margin * F.col("target"))


def _report_missed(cells: DataFrame, targets: dict[str, DataFrame]) -> None:
    """Store the missed targets, and warn with their number, the worst of them and where all are."""
    path = run_dir(cells.sparkSession, "missed_targets")
    missed_targets(cells, targets).write.parquet(path)
    missed = cells.sparkSession.read.parquet(path)
    if worst := missed.orderBy(F.desc(F.abs(F.col("share") - F.col("target"))), "dimension", "value").first():
        warnings.warn(f"{missed.count()} target shares are missed, most of all {worst.dimension} {worst.value!r}: "
                      f"{worst.share:.3g} in place of {worst.target:.3g}; all are in {path}", stacklevel=3)


def sampling_rates(cells: DataFrame, budget: float | None = None) -> DataFrame:
    """Raked cells with ``rate``: how many times each document is wanted for ``budget`` tokens in all, by default as many as there are."""
    sums = cells.agg(F.sum("weight").alias("_weights"), F.sum("tokens").alias("_budget"))
    whole = F.col("_budget") if budget is None else F.lit(float(budget))
    return cells.crossJoin(F.broadcast(sums)).withColumn(
        "rate", F.when(F.col("_weights") > 0, F.col("weight") / F.col("_weights") * whole / F.col("tokens")).otherwise(0.0)).drop("_weights", "_budget")


def draw(key: Column, seed: int) -> Column:
    """A number from 0 up to 1 that depends on the key and the seed alone, so that reruns choose alike."""
    return F.pmod(F.xxhash64(key, F.lit(seed)), F.lit(_UNIT)) / float(_UNIT)


def count_copies(docs: DataFrame, dimensions: dict[str, Column], tokens: Column, power: float | dict[str, float] = 0.8,
                 targets: dict[str, DataFrame] | None = None, key: str = "doc_id", seed: int = 42,
                 into: str = "mix", budget: float | None = None) -> DataFrame:
    """The documents with a struct ``into``: their cell, ``tokens``, ``probability``, whether they are ``sampled``, ``rate`` and ``copies``.

    ``copies`` is how often the sample holds the document, ``rate`` on average
    and ``probability`` the chance that it does at all. The sample has about
    ``budget`` tokens, by default as many as the documents.

    Dimensions without a table in ``targets`` get tempered shares; targets
    that cannot be met give a warning. Documents without tokens belong to no
    cell and are never sampled. Rows that share a key are drawn alike. An
    empty table gives an empty result.
    """
    names = list(dimensions)
    own = F.struct(*(F.coalesce(c.cast("string"), F.lit("")).alias(n) for n, c in dimensions.items()),
                   F.coalesce(tokens.cast("double"), F.lit(0.0)).alias("tokens"))
    docs = docs.withColumn(into, own)
    small = docs.select(f"{into}.*")
    cells = count_cells(small, names, "tokens")
    cells = stored(cells, "cells")
    powers = power if isinstance(power, dict) else dict.fromkeys(names, power)
    wanted = {n: (targets or {}).get(n) or stored(tempered(cells, n, powers.get(n, 1.0)), "targets") for n in names}
    raked = rake(cells, wanted)
    _report_missed(raked, wanted)
    rates = sampling_rates(raked, budget).select(*(F.col(n).alias(f"_{n}") for n in names), F.col("rate").alias("_rate"))
    same = reduce(lambda a, b: a & b, (docs[into][n] == rates[f"_{n}"] for n in names))
    rate = F.when(docs[into]["tokens"] > 0, F.coalesce(rates["_rate"], F.lit(0.0))).otherwise(0.0)
    copies = F.floor(rate) + (draw(docs[key], seed) < rate - F.floor(rate)).cast("long")
    return docs.join(rates, same, "left").select(*(docs[c] for c in docs.columns if c != into), F.struct(
        *(docs[into][n].alias(n) for n in names), docs[into]["tokens"].alias("tokens"), F.least(rate, F.lit(1.0)).alias("probability"),
        (copies > 0).alias("sampled"), rate.alias("rate"), copies.alias("copies")).alias(into))


def mix(docs: DataFrame, dimensions: dict[str, Column], tokens: Column, power: float | dict[str, float] = 0.8,
        targets: dict[str, DataFrame] | None = None, key: str = "doc_id", seed: int = 42,
        into: str = "mix", budget: float | None = None) -> DataFrame:
    """The documents, with a row for each copy that may be drawn, and a struct ``into``: cell, ``tokens``, ``probability``, ``sampled`` and ``copy``.

    The rows that are ``sampled`` are the mixed corpus. Every document has one
    row at least; see ``count_copies`` for the rest.
    """
    found = count_copies(docs, dimensions, tokens, power, targets, key, seed, into, budget)
    own, copy = found[into], free_name(found, "copy")
    rows = found.select("*", F.explode(F.sequence(F.lit(0).cast("long"), F.greatest(F.ceil(own["rate"]), F.lit(1)) - 1)).alias(copy))
    return rows.withColumn(into, F.struct(
        *(own[n].alias(n) for n in dimensions), own["tokens"].alias("tokens"), F.least(own["rate"] - F.col(copy), F.lit(1.0)).alias("probability"),
        (F.col(copy) < own["copies"]).alias("sampled"), F.col(copy).alias("copy"))).drop(copy)
