"""Shards along a Hilbert curve over document metadata.

Several columns are quantised to a few levels each, at quantiles of the data.
A Hilbert curve runs through the grid of levels so that neighbours on the
curve are neighbours in every column. Documents sorted by their place on the
curve and cut into equal runs give shards with narrow ranges in all of these
columns at once, which file statistics can prune by.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chirpflow.llm.batches import free_name, stored

LEVEL_BITS = 4
#: Documents take this much besides their text when a shard's size is judged.
ROW_BYTES = 16
_ROWS = (1 << 33) - 1


def hilbert_index(levels: list[int], bits: int) -> int:
    """Place on the curve of a grid cell, by Skilling's transform (2004) of its levels."""
    x, n = list(levels), len(levels)
    q = 1 << (bits - 1)
    while q > 1:
        for i in range(n):
            if x[i] & q:
                x[0] ^= q - 1
            else:
                t = (x[0] ^ x[i]) & (q - 1)
                x[0], x[i] = x[0] ^ t, x[i] ^ t
        q >>= 1
    for i in range(1, n):
        x[i] ^= x[i - 1]
    t = reduce(lambda a, b: a ^ b, (b - 1 for b in (1 << k for k in range(1, bits)) if x[-1] & b), 0)
    x = [v ^ t for v in x]
    return sum(((x[i] >> b) & 1) << (b * n + n - 1 - i) for b in range(bits) for i in range(n))


def curve_place(levels: list[Column], bits: int = LEVEL_BITS) -> Column:
    """The curve index of a cell given by its levels: one look into a constant table of all cells."""
    n = len(levels)
    if n * bits > 16:
        raise ValueError("the table of cells is meant for 16 bits at most: use fewer columns or levels")
    table = ",".join(str(hilbert_index([(cell >> (i * bits)) & ((1 << bits) - 1) for i in range(n)], bits)) for cell in range(1 << (n * bits)))
    cell = reduce(lambda a, b: a + b, (v * (1 << (i * bits)) for i, v in enumerate(levels)))
    return F.split(F.lit(table), ",")[cell].cast("int")


def text_bounds(docs: DataFrame, columns: list[str], levels: int) -> dict[str, list[str]]:
    """By column, the values at which its documents, sorted by it, pass each of ``levels`` equal shares; ``levels`` values at most.

    Values are counted before they are sorted, so one that most documents
    have is one row, and sorted in ranges, however many values there are.
    """
    named = F.explode(F.array(*(F.struct(F.lit(i).alias("column"), docs[c].alias("value")) for i, c in enumerate(columns))))
    counts = docs.select(named.alias("v")).where("v.value IS NOT NULL").groupBy("v.column", "v.value").agg(F.count("*").alias("n"))
    placed = stored(counts.repartitionByRange("column", "value").withColumn("range", F.spark_partition_id()), "values")
    before = Window.partitionBy("column").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)  # one row per range and column
    bases = (placed.groupBy("column", "range").agg(F.sum("n").alias("n"))
             .select("column", "range", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"), F.sum("n").over(Window.partitionBy("column")).alias("total")))
    upto = F.col("base") + F.sum("n").over(Window.partitionBy("column", "range").orderBy("value").rowsBetween(Window.unboundedPreceding, 0))
    passed = placed.join(F.broadcast(bases), ["column", "range"]).withColumn("upto", upto).where(f"(upto * {levels}) div total > ((upto - n) * {levels}) div total")
    found = passed.select("column", "value").collect()
    return {c: sorted(r["value"] for r in found if r["column"] == i) for i, c in enumerate(columns)}


def column_levels(docs: DataFrame, columns: list[str], bits: int) -> list[Column]:
    """Each column's level from 0 to 2^bits - 1, cut so that levels hold like numbers of documents where values allow it."""
    levels, types = 1 << bits, dict(docs.dtypes)
    texts = [c for c in columns if types[c] == "string"]
    bounds = text_bounds(docs, texts, levels) if texts else {}
    numbers = {f"n{i}": docs[c].cast("double") for i, c in enumerate(columns) if c not in texts}
    if numbers:
        cuts = [i / levels for i in range(1, levels)]
        found = docs.select(*(n.alias(k) for k, n in numbers.items())).agg(*(F.percentile_approx(k, cuts, 1000).alias(k) for k in numbers)).first()
        bounds |= {columns[int(k[1:])]: sorted(set(found[k] or [])) for k in numbers}
    values = {c: docs[c] if c in texts else docs[c].cast("double") for c in columns}
    # The last value of all is a bound of no level.
    return [reduce(lambda a, b: a + b, (F.coalesce((values[c] > F.lit(b)).cast("int"), F.lit(0)) for b in bounds[c][:levels - 1]), F.lit(0)) for c in columns]


def assign_shards(docs: DataFrame, columns: list[str], shards: int, key: str = "doc_id", text: str = "text", bits: int = LEVEL_BITS) -> DataFrame:
    """One row per document: the key, ``size``, ``text_crc32``, ``curve``, ``shard`` and ``slot``.

    Shard sizes differ by one row at most, whatever the data; ``slot`` counts
    from 0 in each shard. ``size`` is the text's UTF-8 bytes plus 16. Null
    metadata take the lowest level. In one cell, documents are ordered by
    their text's checksum, so that copies lie together, then by key. Rows that
    share a key, or have none, each get a place of their own; an empty table
    gives no rows.
    """
    levels = column_levels(docs, columns, bits)
    rows = docs.select(docs[key].alias("id"), (F.coalesce(F.octet_length(docs[text]), F.lit(0)).cast("long") + ROW_BYTES).alias("size"),
                       F.coalesce(F.crc32(docs[text]), F.lit(0).cast("long")).alias("text_crc32"), curve_place(levels, bits).alias("curve"))
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = ["curve", "text_crc32", "id"]
    # The position holds the range's number above 33 bits and the row's place in it below.
    placed = stored(rows.repartitionByRange(parts, *order).sortWithinPartitions(*order).withColumn("at", F.monotonically_increasing_id()), "shards")
    counts = placed.groupBy(F.shiftright("at", 33).alias("range")).agg(F.count("*").alias("n"))
    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)  # one row per range
    total = F.sum("n").over(Window.partitionBy())
    bases = counts.select("range", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"), total.alias("total"))
    ranked = placed.join(F.broadcast(bases), F.shiftright(placed["at"], 33) == bases["range"]).withColumn("rank", F.col("base") + F.col("at").bitwiseAND(F.lit(_ROWS)))
    shard = F.expr(f"(rank * {shards}) div total")
    first = F.expr(f"(shard * total + {shards - 1}) div {shards}")
    return ranked.withColumn("shard", shard).select(F.col("id").alias(key), "size", "text_crc32", "curve", F.col("shard").cast("int").alias("shard"),
                                                    (F.col("rank") - first).alias("slot"))


def write_shards(docs: DataFrame, placed: DataFrame, folder: str, key: str = "doc_id", name: str = "shard") -> None:
    """Write the documents into one folder ``shard=N`` per shard, in the order of their slots.

    ``name`` says what the folders are called instead; the documents can't have a column of that name.
    """
    if name.lower() in (c.lower() for c in docs.columns):
        raise ValueError(f"the documents have a column {name} already: give the shard folders another name")
    own, slot = free_name(docs, "key"), free_name(docs, "slot")
    places = placed.select(placed[key].alias(own), placed["shard"].alias(name), placed["slot"].alias(slot))
    rows = docs.join(places, docs[key] == places[own]).drop(places[own])
    rows.repartitionByRange(F.col(name), F.col(slot)).sortWithinPartitions(name, slot).drop(slot).write.partitionBy(name).parquet(folder)
