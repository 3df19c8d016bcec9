from __future__ import annotations

import hashlib
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from chirpflow.llm import exact_dedup, sharding
from tests.llm.conftest import ODD_TEXTS


def weak_digest(text):
    """Made-up digest that many different texts share."""
    return F.pmod(F.length(exact_dedup.normalised(text)), F.lit(3)).cast("string")


@pytest.mark.parametrize("digest", [exact_dedup.text_digest, weak_digest])
def test_equal_texts_form_groups(spark, documents, tmp_path, digest):
    texts = ODD_TEXTS + ["a  b", "a\tb", "a\n\x0b b", "a b", " a b", "a\xa0b"] * 3
    documents(texts).repartition(3).write.parquet(f"{tmp_path}/docs")
    docs = spark.read.parquet(f"{tmp_path}/docs")
    stream = spark.readStream.schema(docs.schema).option("maxFilesPerTrigger", 1).parquet(f"{tmp_path}/docs")
    plain = [re.sub("[ \t-\r]+", " ", t or "") for t in texts]
    size = Counter(plain)
    found = {r.doc_id: r for r in exact_dedup.deduplicate(docs, stream, digest=digest).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(plain):
        assert (found[i].keep_id, found[i].group_size, found[i].kept) == (plain.index(text), size[text], plain.index(text) == i)
        if digest is exact_dedup.text_digest:
            assert found[i].digest == hashlib.sha256(text.encode()).hexdigest()


def test_shards_are_even_gapless_and_along_the_curve(documents):
    docs = documents([(i, ODD_TEXTS[i % 12], [None, "en", "de"][i % 3], "hot" if i % 3 else f"s{i}") for i in range(1003)])
    rows = sharding.assign_shards(docs, ["lang", "source", "n_chars"], 40).collect()
    assert sorted(r.doc_id for r in rows) == list(range(1003))
    slots: dict[int, list[int]] = {}
    for r in rows:
        slots.setdefault(r.shard, []).append(r.slot)
        text = (ODD_TEXTS[r.doc_id % 12] or "").encode()
        assert (r.size, r.text_crc32) == (len(text) + 16, zlib.crc32(text))
    assert sorted(slots) == list(range(40)) and {len(s) for s in slots.values()} <= {25, 26}
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    ends = [(min(c), max(c)) for c in ([r.curve for r in rows if r.shard == s] for s in range(40))]
    assert all(a[1] <= b[0] for a, b in zip(ends, ends[1:]))
    assert sharding.assign_shards(docs.limit(0), ["lang"], 40).count() == 0


def test_values_that_start_alike_get_levels_of_their_own(documents):
    """A column of addresses, one of them on a third of all rows, some on one row only, some null."""
    sources = [f"https://www.example.org/{i % 40:02d}" if i % 3 else "https://www.example.org/20" if i % 2 else f"https://www.example.org/x{i}" if i % 5 else None for i in range(900)]
    docs = documents([(i, "text", "en", s) for i, s in enumerate(sources)])
    known, levels = sorted(s for s in sources if s is not None), 8
    wanted = sorted({known[-(-k * len(known) // levels) - 1] for k in range(1, levels + 1)})
    assert sharding.text_bounds(docs, ["lang", "source"], levels) == {"lang": ["en"], "source": wanted}
    found = docs.select("source", *(v.alias(n) for n, v in zip(("of_lang", "of_source"), sharding.column_levels(docs, ["lang", "source"], 3)))).collect()
    assert {r.of_lang for r in found} == {0}
    assert all(r.of_source == (sum(r.source > b for b in wanted[:7]) if r.source else 0) for r in found)
    assert len({r.of_source for r in found}) >= 6


def test_neighbours_on_the_curve_touch():
    for n, bits in ((2, 4), (3, 4), (3, 2)):
        cells = {sharding.hilbert_index(v, bits): v for v in ([(k >> (i * bits)) % (1 << bits) for i in range(n)] for k in range(1 << (n * bits)))}
        assert all(sum(abs(a - b) for a, b in zip(cells[k], cells[k + 1])) == 1 for k in range(len(cells) - 1))
