from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from chirpflow.llm import mixing


def test_raking_matches_numpy(spark):
    rng = np.random.default_rng(5)
    seen = rng.integers(1, 500, (4, 3, 2)).astype(float)
    cells = spark.createDataFrame([(str(i), str(j), str(k), float(seen[i, j, k])) for i in range(4) for j in range(3) for k in range(2)],
                                  "a string, b string, c string, tokens double")
    goals = [np.array([.1, .2, .3, .4]), np.array([.5, .25, .25]), np.array([.7, .3])]
    tables = {n: spark.createDataFrame([(str(i), float(x)) for i, x in enumerate(g)], "value string, target double") for n, g in zip("abc", goals)}
    want = seen.copy()
    for _ in range(200):
        for axis, goal in enumerate(goals):
            other = tuple(x for x in range(3) if x != axis)
            want *= np.expand_dims(goal / want.sum(axis=other), other)
    for r in mixing.rake(cells, tables, tolerance=1e-9, most_sweeps=60).collect():
        assert abs(r.weight - want[int(r.a), int(r.b), int(r.c)]) < 1e-6


def test_sample_has_the_target_shares(documents):
    """A source with a third of all rows, and a rare language."""
    docs = documents([(i, "word " * (1 + i % 7), "xx" if i % 19 == 0 else "en", "hot" if i % 3 == 0 else f"s{i % 5}") for i in range(6000)])
    found = mixing.mix(docs, {"source": docs["source"], "lang": docs["lang"]}, F.length("text"), power=0.0)
    assert found.columns == [*docs.columns, "mix"]
    kept = found.where("mix.sampled")
    for d, n in (("source", 6), ("lang", 2)):
        sums = {r[0]: r[1] for r in kept.groupBy(f"mix.{d}").agg(F.sum("mix.tokens")).collect()}
        assert len(sums) == n
        assert all(abs(v / sum(sums.values()) - 1 / n) < 0.5 / n for v in sums.values())
        hoped = [r[0] for r in found.groupBy(f"mix.{d}").agg(F.sum(F.col("mix.tokens") * F.col("mix.probability"))).drop(d).collect()]
        assert all(abs(v / sum(hoped) - 1 / n) < 0.01 / n for v in hoped)
    again = mixing.mix(docs.repartition(5), {"source": docs["source"], "lang": docs["lang"]}, F.length("text"), power=0.0)
    assert {r.doc_id for r in again.where("mix.sampled").collect()} == {r.doc_id for r in kept.collect()}


def test_nulls_empty_texts_and_empty_tables(documents):
    docs = documents([(1, None, None, None), (2, "", "en", "a"), (3, "text", None, ""), (None, "text", "en", "a")]).withColumn("tokens", F.lit("mine"))
    found = {r.doc_id: r for r in mixing.mix(docs, {"source": docs["source"], "lang": docs["lang"]}, F.length("text")).collect()}
    assert len(found) == 4
    assert not found[1].mix.sampled and not found[2].mix.sampled
    assert found[3].mix.lang == "" and found[3].tokens == "mine"
    assert mixing.mix(docs.limit(0), {"source": docs["source"]}, F.length("text")).count() == 0


def test_a_rare_document_takes_nothing_from_the_others(documents):
    """One short document in a language and source of its own: the sample keeps its size, and the shares that contradict each other are reported."""
    rows = [(i, "word " * (1 + i % 7), "xx" if i % 5 == 0 else "en", f"s{i % 3}") for i in range(3000)]
    docs = documents([*rows, (3000, "three words here", "yy", "new")])
    terms = {"source": docs["source"], "lang": docs["lang"]}, F.length("text")
    with pytest.warns(UserWarning, match="target shares are missed"):
        found = mixing.count_copies(docs, *terms, power={"source": 0.8, "lang": 0.5})
    whole, drawn = found.agg(F.sum("mix.tokens"), F.sum(F.col("mix.tokens") * F.col("mix.copies"))).first()
    assert abs(drawn / whole - 1) < 0.05
    rare = found.where("doc_id = 3000").first().mix
    assert rare.copies > 1 and abs(rare.copies - rare.rate) < 1
    with pytest.warns(UserWarning):
        half = mixing.mix(docs, *terms, power={"source": 0.8, "lang": 0.5}, budget=whole / 2).where("mix.sampled")
    assert abs(half.agg(F.sum("mix.tokens")).first()[0] / whole - 0.5) < 0.05
    assert half.where("doc_id = 3000").count() > 1
