"""Importance resampling against a plain restatement that counts every text whole."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest

from chirpflow.llm import importance
from tests.llm.conftest import ODD_TEXTS


def features(text):
    words = re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return len(words), words + [f"{a} {b}" for a, b in zip(words, words[1:])]


def plain(docs, target, percent, least_words, seed):
    bucket = lambda f: zlib.crc32(f.encode()) % 10000
    s, t = (Counter(bucket(f) for x in texts for f in features(x)[1]) for texts in (docs.values(), target))
    total_s, total_t = sum(s.values()), sum(t.values())
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (total_s + 10000) / ((s[b] + 1) * (total_t + 10000))))
    rows = {}
    for key, text in docs.items():
        n_words, own = features(text)
        weight = math.floor(sum(gain(bucket(f)) for f in own) / len(own)) if own else 0
        h = int(hashlib.sha256(f"{seed}:{key}".encode()).hexdigest()[:8], 16)
        rows[key] = [len(own), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None, n_words]
    able = sorted((k for k, r in rows.items() if r[4] >= least_words), key=lambda k: (-rows[k][2], k))
    for rank, k in enumerate(able[:percent * len(able) // 100], 1):
        rows[k][3] = rank
    return {(k, *r[:4]) for k, r in rows.items()}


@pytest.mark.parametrize("percent, least_words", [(25, 20), (100, 0), (60, 3)])
def test_resampling_equals_a_plain_count(spark, documents, percent, least_words):
    rng = random.Random(percent)
    lines = [" ".join(rng.choices("Red green BLUE ünï 42 x-ray don't old".split(), k=rng.randint(0, 12))) for _ in range(30)] + ["", "...", "\r", " a"]
    texts = ODD_TEXTS + ["\n".join(rng.choices(lines, k=rng.randint(1, 9))) for _ in range(300)]
    target = [None, "", "red green\nblue 42 42", "old x-ray"]
    table = spark.createDataFrame([(x, i) for i, x in enumerate(target)], "passage string, text long")
    got = importance.resample(documents(texts), table, percent, least_words, 7, target_text="passage").collect()
    assert len(got) == len(texts) and {tuple(r) for r in got} == plain(dict(enumerate(texts)), target, percent, least_words, 7)


def test_empty_tables_repeated_keys_and_none(spark, documents):
    empty = documents([]).limit(0)
    assert importance.resample(empty, empty).collect() == []
    rows = documents([(None, "a b c", "en", "a"), (None, "a b c", "en", "a"), (3, "a b", "en", "a"), (3, "a b", "en", "a"), (4, None, None, None)])
    got = importance.resample(rows, empty, 50, 1).collect()
    assert len(got) == 5 and sorted(r.rank for r in got if r.rank) == [1, 2]
