"""Near duplicates by SimHash: fingerprints, links within a few bits, and groups.

A fingerprint has one bit per position of a 64-bit hash: 1 where more than
half of the text's shingles have it set. Two texts are linked when their
fingerprints differ in at most ``max_bits`` (3) bits.

Links come from deletion variants. A fingerprint is cut into two segments of
32 bits, so that of two linked fingerprints one segment differs by at most
one bit. Each fingerprint is indexed by both segments as they are and with
each single bit left out; linked ones then share a key, an equality join
finds them, and the bits are counted. Equal fingerprints are one row from the
start, so copies never multiply pairs. Keys that too many fingerprints share
are made longer by variants of the other segment's halves.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chirpflow.llm.batches import small_text_batches, stored
from chirpflow.llm.components import components

SEED = 42
MAX_BITS = 3
DENSE = 2000
BLOCK = 1 << 16


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """The text's fingerprint as an unsigned number; 0 when it has no words.

    Words are split at ASCII white space and lower-cased in A-Z only. A text
    of fewer words than ``shingle`` is one shingle.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    joined, width = b" ".join(words), min(shingle, len(words))
    starts, ends = starts[:len(words) - width + 1].tolist(), ends[width - 1:].tolist()
    ones = np.zeros(64, np.int64)
    digest = xxhash.xxh64_intdigest
    for at in range(0, len(starts), BLOCK):
        hashes = np.array([digest(joined[i:j], SEED) for i, j in zip(starts[at:at + BLOCK], ends[at:at + BLOCK])], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(starts), bitorder="little").view("<u8")[0])


def fingerprint_of(docs: DataFrame, text: str = "text", shingle: int = 3) -> Column:
    """The fingerprint of a text column, as the signed 64-bit number with the same bits."""
    small_text_batches(docs.sparkSession)

    @F.pandas_udf("long")
    def fingerprints(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(x, shingle) for x in texts], np.uint64).astype(np.int64))

    return fingerprints(docs[text])


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def _variants(rows: DataFrame, low: int, width: int) -> DataFrame:
    """Each row once for every deletion variant of the two halves of ``width`` bits from ``low`` on.

    ``k`` numbers the variant, ``part`` holds the bits that must be equal and
    ``out`` the bits left out, on which a pair must differ (equal halves meet
    once, under the variant that leaves nothing out).
    """
    found = []
    for start in (low, low + width // 2):
        half = ((1 << width // 2) - 1) << start
        found += [(half, 0), *((half & ~(1 << b), 1 << b) for b in range(start, start + width // 2))]
    variants = F.array(*(F.struct(F.lit(i).alias("i"), F.lit(_signed(m)).alias("mask"), F.lit(_signed(x)).alias("out"))
                         for i, (m, x) in enumerate(found)))
    return rows.select("fp", "k", "part", "out", F.explode(variants).alias("v")).select(
        "fp", (F.col("k") * 100 + F.col("v.i")).alias("k"),
        F.col("part").bitwiseOR(F.col("fp").bitwiseAND(F.col("v.mask"))).alias("part"),
        F.col("out").bitwiseOR(F.col("v.out")).alias("out"))


def _index(fingerprints: DataFrame) -> DataFrame:
    """Deletion variants of both 32-bit segments: numbers 0 to 32 for the lower one, 33 to 65 for the upper."""
    return _variants(fingerprints.select("fp", F.lit(0).alias("k"), F.lit(0).cast("long").alias("part"),
                                         F.lit(0).cast("long").alias("out")), 0, 64)


def _pairs(rows: DataFrame, max_bits: int) -> DataFrame:
    """Linked pairs among rows that share a key.

    Spark takes the variants for no more rows than the fingerprints they are
    made of, and would send all of them through the driver to every executor
    if these look small. The hint has both sides sorted and merged instead.
    """
    a, b = rows.alias("a"), rows.hint("merge").alias("b")
    differ = F.col("a.fp").bitwiseXOR(F.col("b.fp"))
    return a.join(b, (F.col("a.k") == F.col("b.k")) & (F.col("a.part") == F.col("b.part")) & (F.col("a.fp") < F.col("b.fp"))
                  & (differ.bitwiseAND(F.col("a.out")) == F.col("a.out")) & (F.bit_count(differ) <= max_bits)
                  ).select(F.col("a.fp").alias("a"), F.col("b.fp").alias("b"))


def links(fingerprints: DataFrame, max_bits: int = MAX_BITS, dense: int = DENSE) -> DataFrame:
    """All pairs (a, b), a < b, of the distinct ``fp`` values that differ in at most ``max_bits`` (up to 3) bits.

    A pair may appear more than once. Keys shared by more than about
    ``dense`` fingerprints are split by the deletion variants of the other
    segment's halves: what is left free are 16 bits, so a group stays bounded
    however many documents there are, and no pair is lost.
    """
    if not 0 <= max_bits <= 3:
        raise ValueError("two segments find links of up to 3 differing bits")
    lower, upper = F.lit(0xFFFFFFFF), F.lit(_signed(0xFFFFFFFF << 32))
    halves = F.array(*(F.struct(F.lit(s).alias("s"), F.col("fp").bitwiseAND(m).alias("fp")) for s, m in enumerate((lower, upper))))
    crowded = stored(fingerprints.select(F.explode(halves).alias("h")).select("h.s", "h.fp").groupBy("s", "fp")
                     .agg(F.count("*").alias("n")).where(F.col("n") > dense), "crowded")
    rows = _index(fingerprints)
    if crowded.isEmpty():
        return _pairs(rows, max_bits)
    keys = _index(crowded.where("s = 0")).where("k < 33").unionByName(_index(crowded.where("s = 1")).where("k > 32")).select("k", "part").distinct()
    full = rows.join(keys, ["k", "part"], "left_semi")
    finer = _variants(full.where("k < 33"), 32, 32).unionByName(_variants(full.where("k > 32"), 0, 32))
    return _pairs(rows.join(keys, ["k", "part"], "left_anti"), max_bits).unionByName(_pairs(finer, max_bits))


def groups(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 3, max_bits: int = MAX_BITS,
           dense: int = DENSE) -> DataFrame:
    """One row per input row: the key, its ``fingerprint`` (signed 64 bits) and ``component_id``.

    ``component_id`` is the smallest key reachable over links, the row's own
    included. Texts without words (null, empty, blank) share fingerprint zero
    and are linked like any other. Rows without a key are linked too but
    never name a group; a group of such rows alone has a null id.

    Ids and fingerprints are far smaller in files than in memory. Tables with
    a row per document are therefore never on a side that Spark may send
    through the driver: the last join keeps all rows, though each has a match,
    and the names of linked fingerprints are merged in.
    """
    rows = stored(docs.select(docs[key].alias("id"), fingerprint_of(docs, text, shingle).alias("fp")), "fingerprints")
    distinct = stored(rows.groupBy("fp").agg(F.min("id").alias("first")), "fingerprints")
    joined = components(links(distinct.select("fp"), max_bits, dense))
    named = distinct.join(joined.hint("merge"), distinct["fp"] == joined["node"], "left").select("fp", "first", F.coalesce("component", "fp").alias("component"))
    least = named.groupBy("component").agg(F.min("first").alias("component_id"))
    of_print = named.join(least, "component").select("fp", "component_id")
    return rows.join(of_print, "fp", "left").select(F.col("id").alias(key), F.col("fp").alias("fingerprint"), "component_id")


def keep_one_of_each(docs: DataFrame, key: str = "doc_id", text: str = "text", **how) -> DataFrame:
    """The rows whose key names their group of near duplicates, and rows without a key; all columns stay."""
    found = groups(docs, key, text, **how)
    # With a plain comparison Spark would turn the join in groups() into one that may send all rows through the driver.
    dropped = found.where(found[key] != F.coalesce(found["component_id"], found[key])).select(found[key].alias("_dropped")).distinct()
    return docs.join(dropped, docs[key] == dropped["_dropped"], "left_anti")
