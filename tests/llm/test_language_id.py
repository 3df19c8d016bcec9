from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from chirpflow.llm import language_id, queries
from tests.llm.conftest import ODD_TEXTS


def test_held_out_accuracy(spark, sf001):
    found = queries.language_id_job(spark, sf001)
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet")).select("doc_id", "lang")
    right = found.where("held_out").join(docs, "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert right[1] > 100
    assert right[0] > 0.97


def test_odd_texts_and_repeatable_scores(documents):
    docs = documents([(i, t, lang, "s") for i, (t, lang) in enumerate(
        [("the cat and the dog", "en"), ("der hund und die katze", "de"), ("nichts lernen", None)])])
    model = language_id.train(docs)
    assert model.languages == ["de", "en"]
    found = [model.predict(t) for t in ODD_TEXTS]
    for text, (lang, score) in zip(ODD_TEXTS, found):
        letters = any(c.isalpha() for c in text or "")
        assert (lang != "und") == letters
        assert 0 <= score <= 1
    assert model.predict("the dog and the cat")[0] == "en"
    assert model.predict("die katze und der hund")[0] == "de"


def test_slices_count_the_same_ngrams(monkeypatch):
    text = "Schöne neue Welt, und was nun? " * 40
    whole = sorted(x for b in language_id.ngram_buckets(text) for x in b.tolist())
    monkeypatch.setattr(language_id, "SLICE", 97)
    cut = sorted(x for b in language_id.ngram_buckets(text) for x in b.tolist())
    assert abs(len(cut) - len(whole)) <= 6 * (len(text) // 97 + 1)


def test_no_labels_and_no_rows(documents):
    assert language_id.train(documents([(1, "text", None, "s")])).predict("text") == ("und", 0.0)
    empty = documents(["x"]).limit(0)
    model = language_id.train(empty)
    assert empty.select(language_id.language_of(empty, model)).count() == 0


@pytest.mark.parametrize("name", ["lang", "score"])
def test_extra_columns_with_the_same_names_stay(documents, name):
    docs = documents(["the cat"]).withColumn(name, F.lit("mine"))
    model = language_id.train(docs)
    assert docs.select("*", language_id.language_of(docs, model).alias("found")).first()[name] == "mine"


def test_every_label_is_learned(documents):
    """More labels than a block of the matrix holds, each with a word of its own; the rarest come last."""
    word = lambda i: "".join(chr(97 + i // 15 ** k % 15 + 3 * k) * 2 for k in range(3)) * 3
    n = language_id.LANGUAGES_AT_ONCE + 30
    docs = documents([(3 * i + j, word(i), f"l{i:03}", "s") for i in range(n) for j in range(1 if i >= n - 30 else 2)] + [(-1, "12", None, "s")])
    model = language_id.train(docs)
    assert len(model.languages) == n
    found = docs.select("doc_id", "lang", language_id.language_of(docs, model).alias("found")).collect()
    assert all(r.found.lang == (r.lang or "und") for r in found)


def test_blocks_give_the_same_answers(documents, monkeypatch):
    texts = ["the cat and the dog", "der hund und die katze", "le chat et le chien", "il gatto e il cane", "el gato y el perro"]
    docs = documents([(i, t, f"l{i}", "s") for i, t in enumerate(texts)])
    whole = language_id.train(docs).predict_all([*texts, "cat", "e", None])
    monkeypatch.setattr(language_id, "LANGUAGES_AT_ONCE", 2)
    model = language_id.train(docs)
    assert len(model.blocks) == 3
    for (lang, score), (want, its_score) in zip(model.predict_all([*texts, "cat", "e", None]), whole, strict=True):
        assert lang == want and abs(score - its_score) < 1e-9
