from __future__ import annotations

import random

from pyspark.sql import functions as F

import corpus_pipeline
from chirpflow.llm import sharding
from chirpflow.session import run_dir

#: Names that the operators use themselves, or once did.
CLASHING = ["copy", "_copy", "found", "_found", "leaks", "_leaks", "mix", "key", "_key", "slot", "fp", "text_", "id"]


def prose(rng, n):
    """Made-up English-like text of n words."""
    return " ".join(rng.choices("the a river stone and house of winter letter was in garden morning it bridge on colour with paper".split(), k=n))


def test_all_stages_drop_what_they_should_and_keep_all_columns(spark, documents):
    rng, folder = random.Random(1), run_dir(spark, "pipeline-test")
    texts = [prose(rng, 60) for _ in range(80)]
    leak = prose(rng, 30)
    rows = [(i, t, "en", f"s{i % 3}") for i, t in enumerate(texts)]
    rows += [(100 + i, texts[i], "en", "s0") for i in range(10)] + [(200, f"{texts[0]} {leak}", "en", "s1"), (201, "1 2 3", "en", "s1"), (202, None, "en", "s1"), (203, leak, "en", "s2")]
    docs = documents(rows)
    docs = docs.select("*", *(F.concat(F.lit(f"{c}-"), "doc_id").alias(c) for c in CLASHING))
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([("q1", leak)], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    now, left = spark.read.parquet(f"{folder}/documents.parquet"), []
    for n, (name, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        stage(spark, now, folder).write.parquet(f"{folder}/{n}")
        now = spark.read.parquet(f"{folder}/{n}")
        assert now.columns == docs.columns, name
        kept = now.collect()
        assert all(r[c] == f"{c}-{r.doc_id}" for r in kept for c in CLASHING), name
        left.append({r.doc_id for r in kept})
    assert left[:3] == [{r[0] for r in rows} - {201, 202}, set(range(80)) | {200, 203}, set(range(80))]
    assert left[3] <= left[2] and len(left[3]) > 40
    tokens = corpus_pipeline.run(spark, folder).collect()
    assert sorted(r.doc_id for r in tokens) == sorted(r.doc_id for r in kept) and min(r.n_tokens for r in tokens) > 60


def test_shards_keep_all_columns(spark, documents):
    docs = documents(["a", "b", None, "c d"]).select("*", *(F.lit(c).alias(c) for c in CLASHING))
    folder = run_dir(spark, "shards")
    sharding.write_shards(docs, sharding.assign_shards(docs, ["lang"], 2), folder)
    rows = spark.read.parquet(folder).collect()
    assert sorted(r.doc_id for r in rows) == [0, 1, 2, 3] and all(r[c] == c for r in rows for c in CLASHING) and {r.shard for r in rows} == {0, 1}


def test_the_predicted_language_decides(spark, documents, monkeypatch):
    """A missing label is filled in; a text in another language than wanted goes, also under a wrong label."""
    english, german = "the cat and the dog and the house", "der hund und die katze und das haus"
    rows = [(i, *((english, "en") if i % 2 else (german, "de")), "s") for i in range(20)]
    docs = documents([*rows, (20, english, None, "s"), (21, german, "en", "s"), (22, "12 34", "en", "s")])
    kept = lambda: {r.doc_id: r.lang for r in corpus_pipeline.known_language(spark, docs, "").collect()}
    assert kept() == {**{r[0]: r[2] for r in rows}, 20: "en", 21: "en"}
    monkeypatch.setattr(corpus_pipeline, "WANTED_LANGUAGES", {"en"})
    assert kept() == {**{r[0]: "en" for r in rows if r[2] == "en"}, 20: "en"}
