from __future__ import annotations

import random

import pytest
import xxhash
from pyspark.sql import functions as F

from chirpflow.llm import simhash
from chirpflow.llm.components import components
from tests.llm.conftest import ODD_TEXTS


def plain_fingerprint(text):
    words = [w for w in "".join(c.lower() if "A" <= c <= "Z" else " " if c in " \t\n\x0b\x0c\r" else c for c in text or "").split(" ") if w]
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(prints, bits=3):
    name = list(range(len(prints)))

    def top(i):
        while name[i] != i:
            i = name[i]
        return i

    for i, a in enumerate(prints):
        for j in range(i):
            if (a ^ prints[j]).bit_count() <= bits:
                x, y = sorted((top(i), top(j)))
                name[y] = x
    return [top(i) for i in range(len(prints))]


def test_fingerprint_matches_plain_statement(monkeypatch):
    rng = random.Random(1)
    texts = [t for t in ODD_TEXTS if not t or len(t) < 1000] + [" ".join(rng.choices("a b C dd é".split(), k=n)) for n in range(40)]
    assert [simhash.fingerprint(t) for t in texts] == [plain_fingerprint(t) for t in texts]
    monkeypatch.setattr(simhash, "BLOCK", 7)
    assert [simhash.fingerprint(t) for t in texts] == [plain_fingerprint(t) for t in texts]


@pytest.mark.parametrize("dense", [2000, 3])
def test_links_equal_all_pairs(spark, dense):
    """Clusters around random centres; a low ``dense`` sends crowded segments through the longer keys."""
    rng = random.Random(2)
    prints = {0, (1 << 64) - 1}
    for _ in range(12):
        centre = rng.getrandbits(64)
        for _ in range(12):
            prints.add(centre ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 4))))
    prints = sorted(p - (1 << 64) if p >> 63 else p for p in prints)
    frame = spark.createDataFrame([(p,) for p in prints], "fp long")
    got = {tuple(r) for r in simhash.links(frame, dense=dense).collect()}
    mask = (1 << 64) - 1
    want = {(a, b) for a in prints for b in prints if a < b and ((a ^ b) & mask).bit_count() <= 3}
    assert got == want


def test_variants_never_go_through_the_driver(spark):
    few = spark.range(100).select(F.col("id").alias("fp"))
    plan = simhash.links(few)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_rows_of_documents_never_go_through_the_driver(documents):
    """Of a left outer join only the right side can be broadcast, and the merge hint rules that out too."""
    docs = documents([f"some words {i // 2} and more" for i in range(50)])
    for frame in (simhash.groups(docs), simhash.keep_one_of_each(docs)):
        plan = frame._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("Join LeftOuter") == 3 and plan.count("rightHint=(strategy=merge)") == 2  # one join is read twice


def test_components_of_chains_stars_and_loops(spark):
    chain = [(i, i + 1) for i in range(0, 60)]
    star = [(100, i) for i in range(101, 160)]
    loop = [(200, 201), (201, 202), (202, 200), (203, 203)]
    found = {r.node: r.component for r in components(spark.createDataFrame(chain + star + loop, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(61)}, **{i: 100 for i in range(100, 160)}, 200: 200, 201: 200, 202: 200}
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_groups_of_odd_and_near_texts(documents):
    rng = random.Random(3)
    base = [rng.choice("abcdefghij") + str(rng.randint(0, 400)) for _ in range(400)]
    near = []
    for _ in range(25):
        copy = list(base)
        copy[rng.randrange(400)] = "changed"
        near.append(" ".join(copy))
    texts = ODD_TEXTS + near
    want = plain_components([plain_fingerprint(t) for t in texts])
    got = {r.doc_id: r.component_id for r in simhash.groups(documents(texts)).collect()}
    assert [got[i] for i in range(len(texts))] == want
    kept = {r.doc_id for r in simhash.keep_one_of_each(documents(texts)).collect()}
    assert kept == set(want)


def test_no_rows_and_rows_without_key(documents):
    assert simhash.groups(documents(["x"]).limit(0)).count() == 0
    rows = documents([(None, "a b c", "en", "s"), (4, "a b c", "en", "s"), (None, "other words here", "en", "s")])
    assert sorted(str(r.component_id) for r in simhash.groups(rows).collect()) == ["4", "4", "None"]
    assert simhash.keep_one_of_each(rows).count() == 3
