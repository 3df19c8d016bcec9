"""Language identification: multinomial naive Bayes over hashed character n-grams.

A text becomes lower-case letters with single spaces between words. Its runs
of one to three characters are hashed into a fixed number of buckets, and a
language's score is the sum of its log-probabilities over all of them. The
log-probability matrix (buckets x languages) is broadcast; scoring is numpy
over one text at a time, in slices, so memory does not grow with a text. With
many languages the matrix is cut into blocks in shared storage, and workers
hold one block at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chirpflow.llm.batches import small_text_batches, stored
from chirpflow.llm.shared_files import open_storage, whole_path
from chirpflow.llm.token_files import map_numbers
from chirpflow.session import run_dir

UNDETERMINED = "und"
BUCKET_BITS = 16
BUCKETS = 1 << BUCKET_BITS
LONGEST = 3
SLICE = 1 << 18
SMOOTHING = 0.5
PREDICTION = "lang string, score double"

#: N-grams whose rows of the matrix are gathered at once.
GATHERED = 1 << 14

#: Training reads about so many texts of each language.
SAMPLE_PER_LANGUAGE = 2000
#: Languages in a block of the matrix; a block takes a quarter of a megabyte for each.
LANGUAGES_AT_ONCE = 200


@cache
def _letters() -> np.ndarray:
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


def ngram_buckets(text: str | None) -> Iterator[np.ndarray]:
    """Bucket numbers of the text's n-grams, a slice of the text at a time."""
    text = text or ""
    for at in range(0, len(text), SLICE):
        # A slice starts a few characters early, so that only n-grams across a cut are counted anew.
        part = text[max(0, at - LONGEST + 1):at + SLICE].lower()
        chars = np.frombuffer(part.encode("utf-32-le", "replace"), "<u4")
        letter = _letters()[chars]
        if not letter.any():
            continue
        after_letter = np.concatenate(([True], letter[:-1]))
        chars = np.where(letter, chars, 32)[letter | after_letter].astype(np.uint32)
        chars = np.concatenate((np.array([32], np.uint32), chars))
        grams, found = chars.copy(), []
        for n in range(1, LONGEST + 1):
            if n > 1:
                grams = grams[:-1] * np.uint32(0x01000193) + chars[n - 1:]
            found.append(((grams + np.uint32(n)) * np.uint32(0x9E3779B1)) >> np.uint32(32 - BUCKET_BITS))
        yield np.concatenate(found)


class LanguageModel:
    """Languages in ascending order with their log-priors and log-probability matrix, whole or as files of its blocks."""

    def __init__(self, languages: list[str], prior: np.ndarray, blocks: list[np.ndarray | str]):
        self.languages, self.prior, self.blocks = languages, prior, blocks

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and its posterior; ties go to the first in order."""
        return self.predict_all([text])[0]

    def predict_all(self, texts: list[str | None]) -> list[tuple[str, float]]:
        """``predict`` for many texts, which reads each block once."""
        # By text: the best language so far, its score, and the sum of all likelihoods over the best one's.
        best, top, mass = [-1] * len(texts), [-np.inf] * len(texts), [0.0] * len(texts)
        first = 0
        for block in self.blocks:
            matrix = map_numbers(block, "<f4").reshape(BUCKETS, -1) if isinstance(block, str) else block
            prior = self.prior[first:first + matrix.shape[1]]
            for i, text in enumerate(texts):
                total, seen = prior.copy(), False
                for buckets in ngram_buckets(text):
                    for at in range(0, len(buckets), GATHERED):
                        total += matrix[buckets[at:at + GATHERED]].sum(axis=0, dtype=np.float64)
                    seen = True
                if seen:
                    k = int(total.argmax())
                    own = float(np.exp(total - total[k]).sum())
                    if total[k] > top[i]:
                        mass[i] = own + mass[i] * float(np.exp(top[i] - total[k]))
                        best[i], top[i] = first + k, float(total[k])
                    else:
                        mass[i] += own * float(np.exp(total[k] - top[i]))
            first += matrix.shape[1]
        return [(self.languages[k], 1.0 / m) if k >= 0 else (UNDETERMINED, 0.0) for k, m in zip(best, mass)]


def train(docs: DataFrame, text: str = "text", lang: str = "lang", key: str = "doc_id",
          per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """Learn from the labelled rows: about ``per_language`` texts of each label, picked by a hash of the key.

    Rows without a label teach nothing; without any label the model answers
    ``und`` for every text. The n-grams are counted by Spark; only the matrix
    of buckets and languages reaches the driver, a block at a time.
    """
    spark = docs.sparkSession
    small_text_batches(spark)
    rows = docs.select(docs[lang].cast("string").alias("lang"), docs[text].alias("text"),
                       F.xxhash64(docs[key]).alias("pick")).where("lang is not null")
    shares = {r.lang: r.n for r in rows.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    languages = sorted(shares)
    if not languages:
        return LanguageModel([], np.zeros(0), [])
    share = spark.createDataFrame([(k, min(1.0, per_language / shares[k])) for k in languages], "lang string, share double")
    sample = rows.join(F.broadcast(share), "lang").where((F.pmod("pick", F.lit(1 << 20)) / float(1 << 20)) < F.col("share"))

    def summed(sums: dict[str, np.ndarray]) -> Iterator[pd.DataFrame]:
        for label, own in sums.items():
            at = np.flatnonzero(own)
            yield pd.DataFrame({"lang": label, "bucket": at, "n": own[at]})

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for label, body in zip(batch["lang"], batch["text"]):
                if label not in sums and len(sums) >= LANGUAGES_AT_ONCE:
                    yield from summed(sums)
                    sums = {}
                own = sums.setdefault(label, np.zeros(BUCKETS, np.int64))
                for buckets in ngram_buckets(body):
                    own += np.bincount(buckets, minlength=BUCKETS)
        yield from summed(sums)

    counts = (sample.select("lang", "text").mapInPandas(count, "lang string, bucket long, n long")
              .groupBy("lang", "bucket").agg(F.sum("n").alias("n")))
    prior = np.array([shares[k] for k in languages], np.float64)
    prior = np.log(prior / prior.sum())
    if len(languages) <= LANGUAGES_AT_ONCE:
        return LanguageModel(languages, prior, [_log_matrix(counts, languages)])
    counts, folder, blocks = stored(counts, "ngrams"), whole_path(spark, run_dir(spark, "languages")), []
    files, inside = open_storage(folder)
    files.create_dir(inside, recursive=True)
    for at in range(0, len(languages), LANGUAGES_AT_ONCE):
        own = languages[at:at + LANGUAGES_AT_ONCE]
        blocks.append(f"{folder}/{at}.f4")
        with files.open_output_stream(open_storage(blocks[-1])[1]) as out:
            # Labels are in Python's order, which is not Spark's for all characters, so they are named one by one.
            out.write(_log_matrix(counts.where(F.col("lang").isin(own)), own).astype("<f4").tobytes())
    return LanguageModel(languages, prior, blocks)


def _log_matrix(counts: DataFrame, languages: list[str]) -> np.ndarray:
    """Smoothed log-probabilities of buckets by language, from rows of lang, bucket and n."""
    found = counts.toPandas()
    matrix = np.full((BUCKETS, len(languages)), SMOOTHING)
    column = {k: i for i, k in enumerate(languages)}
    matrix[found["bucket"].to_numpy(np.int64), found["lang"].map(column).to_numpy(np.int64)] += found["n"].to_numpy()
    return np.log(matrix / matrix.sum(axis=0)).astype(np.float32)


def language_of(docs: DataFrame, model: LanguageModel, text: str = "text") -> Column:
    """A struct of ``lang`` and ``score`` (0 to 1) for the text column.

    Null, empty and letterless texts give ``und`` with score 0. Only the text is read.
    """
    small_text_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf(PREDICTION)
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(shared.value.predict_all(texts.tolist()), columns=["lang", "score"])

    # Else Spark would predict once for a filter on the result and again for the result itself.
    return predict.asNondeterministic()(docs[text])
