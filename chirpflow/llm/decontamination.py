"""Benchmark decontamination: find benchmark passages inside training texts.

Texts are compared as sequences of words: A-Z lower-cased, every character
below U+0080 that is no letter or digit separates words. A benchmark item's
windows are its runs of ``width`` words, or all its words when it has fewer.
Their hashes form a set that is broadcast with the benchmark's words; each
training text is scanned for stretches of benchmark vocabulary, only there
windows are looked up by their hash, and every hit is verified by its words.

The set is broadcast in blocks of bounded size. A benchmark above the bound
takes several passes, each adding its hits to those found before.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable
from itertools import count, repeat

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chirpflow.llm.batches import small_text_batches, stored

WIDTH = 10
#: Bytes of benchmark text whose windows one pass holds in memory; they take about three times as much there, and their distinct words.
BLOCK_BYTES = 64 << 20
FOUND = "n_words long, runs array<struct<start:long,stop:long>>, items array<string>"

_WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
_WORD = re.compile("[^\\x00-\\x2F\\x3A-\\x40\\x5B-\\x60\\x7B-\\x7F]+")


def words(text: str | None) -> list[bytes]:
    """The text's words in order, as UTF-8."""
    return (text or "").encode("utf-8", "replace").translate(_WORD_BYTES).split()


def _window_hashes(ids: np.ndarray, at: np.ndarray, size: int, factor: np.uint64) -> np.ndarray:
    """A 64-bit number for the ``size`` words from each place on."""
    found = np.zeros(len(at), np.uint64)
    for k in range(size):
        found = found * factor + ids[at + k].astype(np.uint64)
    return found


class Windows:
    """Benchmark windows by their number of words, as sorted hashes and the places in the benchmark where they start."""

    def __init__(self, items: Iterable[tuple[str | None, str | None]], width: int):
        numbers: defaultdict[bytes, int] = defaultdict()
        numbers.default_factory = numbers.__len__
        numbered = ((item, np.fromiter(map(numbers.__getitem__, words(text)), np.int32)) for item, text in items)
        kept = [(item, ids) for item, ids in numbered if len(ids)]
        self.names = [item for item, _ in kept]
        self.words = np.concatenate([np.zeros(0, np.int32), *(ids for _, ids in kept)])
        self.vocabulary = dict(numbers)
        lengths = np.array([len(ids) for _, ids in kept], np.int64)
        self.starts = np.cumsum(lengths) - lengths
        sizes = np.minimum(lengths, width)
        self.by_size = {}
        for size in np.unique(sizes).tolist():
            own = sizes == size
            n = lengths[own] - size + 1
            self.by_size[size] = self._sorted(np.repeat(self.starts[own] - np.cumsum(n) + n, n) + np.arange(n.sum()), size)

    def _sorted(self, at: np.ndarray, size: int) -> tuple[np.uint64, np.ndarray, np.ndarray]:
        """The windows from these places on in the order of their hashes, by a factor with which different windows never share one."""
        for attempt in count():
            factor = np.uint64(0x9E3779B97F4A7C15 + 2 * attempt)
            hashes = _window_hashes(self.words, at, size, factor)
            order = np.argsort(hashes, kind="stable")
            hashes, places = hashes[order], at[order].astype(np.int32)
            same = np.flatnonzero(hashes[1:] == hashes[:-1])
            if all((self.words[places[same] + k] == self.words[places[same + 1] + k]).all() for k in range(size)):
                return factor, hashes, places

    def scan(self, text: str | None) -> tuple[int, np.ndarray, set[str]]:
        """The number of words, a mark for each word inside a window that occurs, and those windows' items."""
        own, items = words(text), set()
        ids = np.fromiter(map(self.vocabulary.get, own, repeat(-1)), np.int32, len(own))
        known = np.concatenate(([0], np.cumsum(ids >= 0)))
        edges = np.zeros(len(own) + 1, np.int64)
        for size, (factor, hashes, places) in self.by_size.items():
            at = np.flatnonzero(known[size:] - known[:-size] == size)
            if not len(at):
                continue
            wanted = _window_hashes(ids, at, size, factor)
            first = np.minimum(np.searchsorted(hashes, wanted), len(hashes) - 1)
            hits = hashes[first] == wanted
            at, first = at[hits], first[hits]
            for k in range(size):
                hits = self.words[places[first] + k] == ids[at + k]
                at, first = at[hits], first[hits]
            edges[at] += 1
            edges[at + size] -= 1
            first = np.unique(first)
            for start, stop in zip(first.tolist(), np.searchsorted(hashes, hashes[first], "right").tolist()):
                owners = np.unique(np.searchsorted(self.starts, places[start:stop], "right") - 1)
                items.update(self.names[i] for i in owners.tolist())
        return len(own), np.cumsum(edges[:-1]) > 0, items - {None}


def _scan(docs: DataFrame, text: str, windows: Windows, before: Column | None) -> Column:
    shared = docs.sparkSession.sparkContext.broadcast(windows)

    def found(texts: pd.Series, earlier: pd.DataFrame | None) -> pd.DataFrame:
        rows = []
        for i, body in enumerate(texts):
            n, hit, items = shared.value.scan(body)
            if earlier is not None:
                for run in earlier["runs"].iloc[i]:
                    hit[run["start"]:run["stop"]] = True
                items |= set(earlier["items"].iloc[i])
            edges = np.flatnonzero(np.diff(np.concatenate(([False], hit, [False])).view(np.int8))).tolist()
            rows.append((n, [{"start": a, "stop": b} for a, b in zip(edges[::2], edges[1::2])], sorted(items)))
        return pd.DataFrame(rows, columns=["n_words", "runs", "items"])

    if before is None:
        @F.pandas_udf(FOUND)
        def first(texts: pd.Series) -> pd.DataFrame:
            return found(texts, None)

        return first(docs[text])

    @F.pandas_udf(FOUND)
    def further(texts: pd.Series, earlier: pd.DataFrame) -> pd.DataFrame:
        return found(texts, earlier)

    return further(docs[text], before)


def find_leaks(docs: DataFrame, benchmark: DataFrame, into: str = "leaks", text: str = "text", item: str = "item_id",
               item_text: str = "text", width: int = WIDTH, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The documents with a struct column ``into``: ``n_words``, ``runs`` of leaked words and the ``items`` they come from.

    ``runs`` are disjoint (start, stop) word positions, stop excluded;
    ``items`` are ids as strings, sorted. Null and wordless texts have no
    words and no runs; null and wordless items match nothing; an item without
    an id marks words but is not listed.
    """
    spark = docs.sparkSession
    small_text_batches(spark)
    tests = benchmark.select(benchmark[item].cast("string").alias("item"), benchmark[item_text].alias("text"))
    size = tests.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + size // block_bytes
    before = None
    for n in range(blocks):
        # Placed by text, so that copies of an item meet in one block and each block stays near its size.
        block = tests.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == n)
        windows = Windows(((r["item"], r["text"]) for r in block.toLocalIterator()), width)
        if n:
            docs = stored(docs, "leaks")
            before = docs[into]
        docs = docs.withColumn(into, _scan(docs, text, windows, before))
    return docs


def n_leaked(leaks: Column) -> Column:
    """How many words the struct made by ``find_leaks`` marks."""
    return F.aggregate(leaks["runs"], F.lit(0).cast("long"), lambda n, run: n + run["stop"] - run["start"])


def without_leaks(text: Column, leaks: Column) -> Column:
    """The text with its leaked runs cut out, from each run's first word to its last; other characters stay."""

    @F.pandas_udf("string")
    def cut(texts: pd.Series, found: pd.DataFrame) -> pd.Series:
        kept = []
        for body, runs in zip(texts, found["runs"]):
            if body is not None and len(runs):
                at, spans, parts = 0, [m.span() for m in _WORD.finditer(body)], []
                for run in runs:
                    parts.append(body[at:spans[run["start"]][0]])
                    at = spans[run["stop"] - 1][1]
                body = "".join([*parts, body[at:]])
            kept.append(body)
        return pd.Series(kept, dtype=object)

    return cut(text, leaks)
