"""Changes of level against every possible set of cuts, and suggestions against every pair of names."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random

import numpy as np
import pytest

from chirpflow.operators import shifts


def cost(series, cuts, penalty):
    edges = [0, *cuts, len(series)]
    parts = [series[a:b] for a, b in zip(edges[:-1], edges[1:])]
    return penalty * len(cuts) + sum(-sum(p) * math.log(sum(p) / len(p)) if sum(p) else 0 for p in parts)


def made_up(rng, n):
    series = []
    while len(series) < n:
        series += [rng.choice([0, 0, 1, 5]) + rng.randint(0, 1)] * rng.randint(1, 5) if rng.random() < 0.5 else [0] * rng.randint(1, 4)
    return series[:n]


def test_cuts_cost_least(spark):
    rng, people, found = random.Random(2), {}, 0
    for i in range(150):
        series, penalty = made_up(rng, 11), rng.choice([0.5, 2, 10])
        active = [d for d, n in enumerate(series) if n]
        cuts = shifts.best_cuts(np.array(active, int), np.array([series[d] for d in active], int), 11, penalty)
        best = min(cost(series, c, penalty) for k in range(11) for c in itertools.combinations(range(1, 11), k))
        assert cost(series, [c[0] for c in cuts], penalty) == pytest.approx(best)
        people[f"u{i}"] = series
        found += len(cuts)
    assert found > 50
    start, rows = dt.date(2025, 2, 25), [("junk", "u1")]
    for user, series in people.items():
        rows += [(f"{start + dt.timedelta(days=d)}T12:00:00Z", user) for d, n in enumerate(series) for _ in range(n)]
    got = shifts.activity_shifts(spark.createDataFrame(rows, "date string, user string"), 2.0).collect()
    for user, series in people.items():
        own = sorted((dt.datetime.strptime(r.day, "%Y/%m/%d").date() - start).days for r in got if r.user == user)
        best = min(cost(series, c, 2.0) for k in range(11) for c in itertools.combinations(range(1, 11), k))
        assert cost(series, own, 2.0) == pytest.approx(best)
        edges = [0, *own, 11]
        levels = [sum(series[a:b]) / (b - a) for a, b in zip(edges[:-1], edges[1:])]
        assert sorted((r.day, r.before, r.after) for r in got if r.user == user) == [
            (f"{start + dt.timedelta(days=d):%Y/%m/%d}", pytest.approx(a), pytest.approx(b)) for d, a, b in zip(own, levels, levels[1:])]


def test_no_posts_have_no_shifts(spark):
    assert shifts.activity_shifts(spark.createDataFrame([("junk", "a")], "date string, user string")).collect() == []


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, left = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(left[j] + 1, row[-1] + 1, left[j - 1] + (x != y)))
    return row[-1]


def plain(names, users, largest):
    fold = lambda s: s.strip().casefold()
    out = set()
    for name in names:
        near = [(d, -n, u.encode(), u) for u, n in users.items() if u and abs(len(fold(u)) - len(fold(name))) <= largest and (d := edits(fold(name), fold(u))) <= largest]
        out.add((name, min(near)[3], min(near)[0]) if near else (name, None, None))
    return out
