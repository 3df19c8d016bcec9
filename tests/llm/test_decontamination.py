from __future__ import annotations

import pickle
import random
import re

import pytest

from chirpflow.llm import decontamination as d
from tests.llm.conftest import ODD_TEXTS

WORD = re.compile("[^\\x00-\\x2F\\x3A-\\x60\\x7B-\\x7F]+")


def plain(text, items, width=10):
    words = WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    hit, found = set(), set()
    for item, body in items:
        own = WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in body or ""))
        size = min(width, len(own))
        for i in range(len(own) - size + 1 if own else 0):
            for j in range(len(words) - size + 1):
                if words[j:j + size] == own[i:i + size]:
                    hit |= set(range(j, j + size))
                    found |= {str(item)} if item is not None else set()
    return len(words), len(hit), sorted(found)


@pytest.mark.parametrize("block_bytes", [1 << 20, 300])
def test_matches_all_windows(spark, documents, block_bytes):
    """Random texts over few words, so that many windows nearly match; small blocks take several passes."""
    rng = random.Random(4)
    line = lambda n: " ".join(rng.choices(["x", "Y", "z9", "é", "w-v"], k=n))
    items = [(1, line(25)), (2, "only four words here"), (3, None), (4, " .. "), (5, line(10)), (5, line(12)), (None, line(11)), (10, line(14))]
    texts = ODD_TEXTS[:12] + ["Only FOUR, words: here!", "only four words"]
    for _ in range(30):
        body = [line(rng.randint(0, 30)), rng.choice([b for _, b in items if b]), line(5)]
        texts.append(rng.choice([", ", " ", ""]).join(body))
    frame = spark.createDataFrame(items, "item_id long, text string")
    found = d.find_leaks(documents(texts), frame, block_bytes=block_bytes)
    rows = found.select("doc_id", found["leaks"]["n_words"].alias("n"), d.n_leaked(found["leaks"]).alias("hit"), found["leaks"]["items"].alias("items")).collect()
    assert {r.doc_id: (r.n, r.hit, r["items"]) for r in rows} == {i: plain(t, items) for i, t in enumerate(texts)}


def test_spans_are_cut_out(spark, documents):
    bench = spark.createDataFrame([(1, "alpha beta gamma")], "item_id long, text string")
    docs = documents(["Start, Alpha beta -- GAMMA! End", "nothing", None])
    found = d.find_leaks(docs, bench)
    texts = [r.t for r in found.orderBy("doc_id").select(d.without_leaks(found["text"], found["leaks"]).alias("t")).collect()]
    assert texts == ["Start, ! End", "nothing", None]


def test_empty_tables(spark, documents):
    none = spark.createDataFrame([], "item_id long, text string")
    assert [r.leaks["items"] for r in d.find_leaks(documents(["a b"]), none).collect()] == [[]]
    assert d.find_leaks(documents(["a b"]).limit(0), none).count() == 0


def test_windows_take_little_memory_and_find_every_item():
    """A benchmark of 3 MB, one passage of which is in every item."""
    rng = random.Random(8)
    vocabulary = [f"w{i}" for i in range(20_000)]
    shared = " ".join(rng.choices(vocabulary, k=12))
    items = [(str(i), " ".join(rng.choices(vocabulary, k=500)) + " " + shared) for i in range(1000)]
    windows = d.Windows(items, 10)
    assert len(pickle.dumps(windows)) < 4 * sum(len(t) for _, t in items)
    n, hit, found = windows.scan(f"before it {shared} after it")
    assert (n, hit.tolist(), found) == (16, [False] * 2 + [True] * 12 + [False] * 2, {i for i, _ in items})
    own = " ".join(items[7][1].split()[100:111])
    assert (windows.scan(own)[1].all(), windows.scan(own)[2]) == (True, {"7"})
    assert not windows.scan(" ".join(own.split()[:9]))[2]
