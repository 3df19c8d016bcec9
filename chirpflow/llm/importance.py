"""Resampling documents towards a target: texts that resemble the target's are drawn more often.

A text's features are its words and pairs of neighbouring words, hashed into
a fixed number of buckets. A bucket's gain is the logarithm of how much more
often the target uses it than the documents do; a document's weight is the
mean gain of its features. Gumbel noise on the weights makes the highest
scores a sample without replacement by importance.

Much of a corpus is the same line over and over. Newlines end words, so texts
are cut into lines: features are counted once for each distinct line and
multiplied by how often it occurs; pairs that reach over a line's end are
counted apart. Scoring remembers the lines it has judged in the same way.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from zlib import crc32

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chirpflow.llm.batches import small_text_batches, stored

BUCKETS = 10_000
#: Scoring remembers lines of up to so many bytes, and so many of them; others are judged anew each time.
SHORT_LINE, REMEMBERED = 500, 50_000
_WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
_COUNTS = "bucket int, n long"


def words_of(line: bytes) -> list[bytes]:
    """Runs of digits, letters and anything beyond ASCII, lower-cased in A-Z only."""
    return _WORD.findall(line.lower())


def pair_hash(first: bytes, second: bytes) -> int:
    return crc32(b" " + second, crc32(first))


def feature_hashes(words: list[bytes]) -> list[int]:
    """CRC-32 of every word and of every two neighbouring words joined by a space."""
    ones = [crc32(w) for w in words]
    return ones + [crc32(b" " + w, c) for w, c in zip(words[1:], ones)]


def _lines(text: str) -> list[bytes]:
    return text.encode("utf-8", "replace").split(b"\n")


def _as_counts(counts: list[int]) -> Iterator[pd.DataFrame]:
    yield pd.DataFrame([(b, n) for b, n in enumerate(counts) if n], columns=["bucket", "n"])


def feature_counts(docs: DataFrame, text: str = "text", buckets: int = BUCKETS) -> DataFrame:
    """How many features all texts together have in each bucket (``bucket``, ``n``); empty buckets are left out."""
    small_text_batches(docs.sparkSession)
    texts = docs.select(docs[text].alias("text")).where("text <> ''")
    lines = texts.select(F.explode(F.split("text", "\n")).alias("line")).where("line <> ''").groupBy("line").agg(F.count("*").alias("n"))

    def inside_lines(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = [0] * buckets
        for batch in batches:
            for line, n in zip(batch["line"], batch["n"].tolist()):
                for h in feature_hashes(words_of(line.encode("utf-8", "replace"))):
                    counts[h % buckets] += n
        yield from _as_counts(counts)

    def across_lines(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = [0] * buckets
        for batch in batches:
            for body in batch["text"]:
                last = None
                for line in _lines(body):
                    if words := words_of(line):
                        if last is not None:
                            counts[pair_hash(last, words[0]) % buckets] += 1
                        last = words[-1]
        yield from _as_counts(counts)

    seams = texts.where(F.contains("text", F.lit("\n"))).mapInPandas(across_lines, _COUNTS)
    return lines.mapInPandas(inside_lines, _COUNTS).unionByName(seams).groupBy("bucket").agg(F.sum("n").alias("n"))


def bucket_gains(documents: dict[int, int], target: dict[int, int], buckets: int = BUCKETS) -> list[int]:
    """By bucket, 1000 times the logarithm of its share in the target over its share in the documents, rounded down; each bucket counts one more than seen."""
    own, wanted = float(sum(documents.values()) + buckets), float(sum(target.values()) + buckets)
    return [math.floor(1000 * math.log((target.get(b, 0) + 1.0) * own / ((documents.get(b, 0) + 1.0) * wanted))) for b in range(buckets)]


class Scorer:
    """Weighs texts by the gains of their features."""

    def __init__(self, gains: list[int]):
        self.gains, self.seen = gains, {}

    def line(self, line: bytes) -> tuple[int, int, bytes, bytes]:
        """Words and summed gains of a line, and its first and last word."""
        if (known := self.seen.get(line)) is None:
            words, gains, n = words_of(line), self.gains, len(self.gains)
            known = (len(words), sum([gains[h % n] for h in feature_hashes(words)]), words[0], words[-1]) if words else (0, 0, b"", b"")
            if len(line) <= SHORT_LINE:
                if len(self.seen) >= REMEMBERED:
                    self.seen.clear()
                self.seen[line] = known
        return known

    def text(self, text: str | None) -> tuple[int, int, int]:
        """Words, features and weight: the mean gain, rounded down; a text without words has none of them."""
        n, total, last = 0, 0, None
        for line in _lines(text or ""):
            words, gain, first, end = self.line(line)
            if words:
                total += gain + (self.gains[pair_hash(last, first) % len(self.gains)] if n else 0)
                n, last = n + words, end
        return n, max(2 * n - 1, 0), total // (2 * n - 1) if n else 0


def weights_of(docs: DataFrame, gains: list[int], text: str = "text") -> Column:
    """A struct of the text's ``n_words``, ``n_features`` and ``weight``."""
    spark = docs.sparkSession
    small_text_batches(spark)
    shared = spark.sparkContext.broadcast(gains)

    @F.pandas_udf("n_words long, n_features long, weight long")
    def weigh(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        scorer = Scorer(shared.value)
        for texts in batches:
            yield pd.DataFrame([scorer.text(x) for x in texts], columns=["n_words", "n_features", "weight"])

    return weigh(docs[text])


def gumbel_noise(key: Column, seed: int) -> Column:
    """1000 times a Gumbel variate, rounded down, that depends on seed and key alone."""
    h = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256), 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((h + 0.5) / (1 << 32))))


def resample(docs: DataFrame, target: DataFrame, percent: int = 25, least_words: int = 20, seed: int = 7, key: str = "doc_id", text: str = "text",
             target_text: str = "text", buckets: int = BUCKETS) -> DataFrame:
    """One row per document: the key, ``n_features``, ``weight``, ``score`` and, where drawn, ``rank`` from 1 on.

    Of the documents with ``least_words`` or more, the given percentage (rounded
    down) with the highest scores is drawn, ties to the smaller key. Null texts
    count as empty. Rows without a key are drawn like others, with one noise
    for them all. An empty target draws by how rare a text's features are.
    """
    counted = [{r.bucket: r.n for r in feature_counts(table, column, buckets).collect()} for table, column in ((docs, text), (target, target_text))]
    weighed = docs.select(docs[key].alias("id"), weights_of(docs, bucket_gains(*counted, buckets), text).alias("w")).select("id", "w.*")
    scored = stored(weighed.withColumn("score", F.col("weight") + gumbel_noise(F.col("id"), seed)), "scores")
    able = scored.where(F.col("n_words") >= least_words)
    # Scores are whole numbers within a few ten thousand, so there is one row for each.
    by_score = able.groupBy("score").agg(F.count("*").alias("n"))
    higher = Window.orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, -1)
    places = by_score.select("score", F.coalesce(F.sum("n").over(higher), F.lit(0)).alias("before"),
                             F.expr(f"{int(percent)} * sum(n) over () div 100").alias("wanted")).where("before < wanted")
    places = stored(places, "places")
    rank = F.col("before") + F.row_number().over(Window.partitionBy("score").orderBy(F.col("id").asc_nulls_last()))
    top = able.join(F.broadcast(places), "score").withColumn("place", rank).withColumn("rank", F.when(F.col("place") <= F.col("wanted"), F.col("place")))
    rest = scored.join(F.broadcast(places.select("score", F.lit(True).alias("high"))), "score", "left").where(F.col("high").isNull() | (F.col("n_words") < least_words))
    shown = [F.col("id").alias(key), "n_features", "weight", "score"]
    return top.select(*shown, "rank").unionByName(rest.select(*shown, F.lit(None).cast("long").alias("rank")))
