"""Deterministic automata over bytes, compiled from regular expressions.

Patterns use literals, sets, groups, alternatives and greedy repeats; their
characters are ASCII. They become one nondeterministic automaton, that by
subset construction a deterministic one, and that the smallest equal one.
"""

from __future__ import annotations

import re
from re import _constants as op
from re import _parser

import numpy as np

OTHER = frozenset(range(256))


class Fragments:
    """States of a nondeterministic automaton: steps by byte set, and free moves."""

    def __init__(self):
        self.steps: list[list[tuple[frozenset[int], int]]] = []
        self.free: list[list[int]] = []

    def state(self) -> int:
        self.steps.append([])
        self.free.append([])
        return len(self.steps) - 1

    def add(self, tree, start: int, any_case: bool, reverse: bool) -> int:
        """Add what a parsed pattern matches after ``start`` and return the state behind it."""
        for kind, value in (reversed(list(tree)) if reverse else tree):
            if kind in (op.LITERAL, op.NOT_LITERAL, op.IN):
                end = self.state()
                self.steps[start].append((_bytes(kind, value, any_case), end))
            elif kind is op.SUBPATTERN:
                end = self.add(value[3], start, any_case, reverse)
            elif kind is op.BRANCH:
                end = self.state()
                for way in value[1]:
                    self.free[self.add(way, start, any_case, reverse)].append(end)
            elif kind is op.MAX_REPEAT:
                least, most, inner = value
                end = start
                for _ in range(least):
                    end = self.add(inner, end, any_case, reverse)
                if most is op.MAXREPEAT:
                    loop, out = self.state(), self.state()
                    self.free[end].append(loop)
                    self.free[self.add(inner, loop, any_case, reverse)].append(loop)
                    self.free[loop].append(out)
                    end = out
                else:
                    out = self.state()
                    for _ in range(most - least):
                        self.free[end].append(out)
                        end = self.add(inner, end, any_case, reverse)
                    self.free[end].append(out)
                    end = out
            else:
                raise ValueError(f"patterns may not hold {kind}")
            start = end
        return start


def _bytes(kind, value, any_case: bool) -> frozenset[int]:
    found: set[int] = set()
    items = [(kind, value)] if kind is not op.IN else value
    for k, v in items:
        found |= set(range(v[0], v[1] + 1)) if k is op.RANGE else {v} if k in (op.LITERAL, op.NOT_LITERAL) else set()
    if any_case:
        found |= {ord(chr(b).swapcase()) for b in found if b < 128 and chr(b).isalpha()}
    return OTHER - found if kind is op.NOT_LITERAL or items[0][0] is op.NEGATE else frozenset(found)


def compile_patterns(patterns: list[tuple[str, bool]], anywhere: bool, reverse: bool) -> tuple[np.ndarray, np.ndarray]:
    """Transitions (states x 256) and, by state, a bit for each pattern that ends there. State 0 is the start.

    Patterns come with a mark for letters of either case. ``anywhere`` lets
    matches begin at every byte; ``reverse`` is for text read from its end.
    """
    parts = Fragments()
    start, ends = parts.state(), {}
    for i, (pattern, any_case) in enumerate(patterns):
        own = parts.state()
        parts.free[start].append(own)
        ends[parts.add(_parser.parse(pattern, re.ASCII), own, any_case, reverse)] = 1 << i
    sets = sorted({s for steps in parts.steps for s, _ in steps}, key=sorted)
    kinds: dict[tuple[bool, ...], int] = {}
    kind_of = np.array([kinds.setdefault(tuple(b in s for s in sets), len(kinds)) for b in range(256)])
    samples = [int(np.flatnonzero(kind_of == k)[0]) for k in range(len(kinds))]

    def closed(states: set[int]) -> frozenset[int]:
        seen, todo = set(states), list(states)
        while todo:
            for s in parts.free[todo.pop()]:
                if s not in seen:
                    seen.add(s)
                    todo.append(s)
        # Only states with steps or an end matter from here on.
        return frozenset(s for s in seen if parts.steps[s] or s in ends)

    begin = closed({start})
    numbers, todo, rows = {begin: 0}, [begin], []
    for states in todo:
        row = []
        for b in samples:
            after = closed({t for s in states for on, t in parts.steps[s] if b in on})
            after = after | begin if anywhere else after
            if after not in numbers:
                numbers[after] = len(numbers)
                todo.append(after)
            row.append(numbers[after])
        rows.append(row)
    moves = np.array(rows)
    marks = np.array([sum(ends.get(s, 0) for s in states) for states in todo])
    moves, marks = _smallest(moves, marks)
    return moves[:, kind_of], marks


def _smallest(moves: np.ndarray, marks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge states that no text can tell apart: split by marks, then by where steps lead, until nothing splits."""
    _, group = np.unique(marks, return_inverse=True)
    while True:
        _, finer = np.unique(np.column_stack((group, group[moves])), axis=0, return_inverse=True)
        finer = finer.ravel()
        if finer.max() == group.max():
            break
        group = finer
    # Number the groups by their first state, so that the start stays state 0.
    _, first = np.unique(group, return_index=True)
    order = np.argsort(first)
    rank = np.empty_like(order)
    rank[order] = np.arange(len(order))
    return rank[group[moves[first[order]]]], marks[first[order]]
