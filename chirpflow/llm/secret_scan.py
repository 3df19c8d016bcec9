"""Secrets in texts: all rules in one pass of a deterministic automaton.

The rules' expressions are compiled together into one automaton that reads a
text's bytes from the end. Wherever it says that a match of some rule begins,
that rule's own small automaton reads forward for the longest match. Where the
match only announces the secret, as a key's heading does, a further expression
takes in what follows. A rule's matches are taken from left to right without
overlap.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chirpflow.llm.automaton import compile_patterns
from chirpflow.llm.batches import small_text_batches

SPANS = "array<struct<kind:string,start:long,stop:long>>"


@dataclass(frozen=True)
class Rule:
    """A kind of secret. ``group`` of the expression must have ``least`` characters; shorter matches are dropped.

    What ``rest`` matches right behind belongs to the secret too; it may use all of Python's syntax.
    """

    kind: str
    pattern: str
    least: int = 1
    group: int = 0
    any_case: bool = False
    rest: str = ""


#: Between a key's lines: white space, also written as an escape, and marks of quoting or of joined strings.
_BETWEEN = r"(?:[\s\"'`>#*|,;]|\\+[nrt]|\+(?=\s))++"
#: All up to the END line; where there is none, the header lines and the lines of the key, of which the last may be short or cut off.
KEY_LINES = (r"(?:(?!-----)[\s\S])*+-----END [A-Z ]*PRIVATE KEY-----"
             rf"|(?:{_BETWEEN}[A-Za-z-]+:\x20[^\r\n\\]*+)*+(?:{_BETWEEN}[A-Za-z0-9+/]{{16,}}+=*+)++"
             rf"(?:{_BETWEEN}(?:(?:[A-Za-z0-9+/]{{4}})*(?:[A-Za-z0-9+/]{{4}}|[A-Za-z0-9+/]{{3}}=|[A-Za-z0-9+/]{{2}}==)(?![^\s\"'`\\])|[A-Za-z0-9+/]+=?\Z))?")

BASE_RULES = (
    Rule("assign", "(password|passwd|secret|token|api_?key)[\"']?\\x20*[:=]\\x20*[\"']?([A-Za-z0-9+/_.=-]+)", 6, 2, True),
    Rule("access", "AKIA[A-Z0-9]+", 20),
    # Runs below 24 never count, and asking for 24 in the expression keeps the automaton from stopping at every digit.
    Rule("hex", "[0-9a-f]{24,}", 24),
)
MORE_RULES = (
    Rule("private_key", "-----BEGIN [A-Z ]*PRIVATE KEY-----", rest=KEY_LINES),
    Rule("code_host", "gh[opsur]_[A-Za-z0-9]+", 40),
    Rule("chat_bot", "xox[abprs]-[A-Za-z0-9-]+", 20),
    Rule("web_token", "eyJ[A-Za-z0-9_-]+\\.[A-Za-z0-9_-]+\\.[A-Za-z0-9_-]+", 40),
)


class Scanner:
    """Finds the spans of all rules; made once per worker from the rules alone."""

    def __init__(self, rules: tuple[Rule, ...]):
        self.rules = rules
        self.checks = [re.compile(r.pattern.encode(), re.IGNORECASE if r.any_case else 0) for r in rules]
        self.rests = [re.compile(r.rest.encode()) for r in rules]
        self.begins = _linked(*compile_patterns([(r.pattern, r.any_case) for r in rules], True, True))
        self.longest = [_linked(*compile_patterns([(r.pattern, r.any_case)], False, False)) for r in rules]

    def spans(self, text: str | None) -> list[tuple[int, int, str]]:
        """(start, stop, kind) in code points, by start and then in the rules' order."""
        data = (text or "").encode("utf-8", "replace")
        row, marked = self.begins, []
        for i, b in enumerate(data[::-1], 1):
            row = row[b]
            if row[256]:
                marked.append((len(data) - i, row[256]))
        found, free = [], [0] * len(self.rules)
        for start, marks in reversed(marked):
            for k, rule in enumerate(self.rules):
                if marks >> k & 1 and start >= free[k]:
                    stop = free[k] = self._stop(k, data, start)
                    whole = self.checks[k].fullmatch(data, start, stop)
                    if whole and len(whole[rule.group]) >= rule.least:
                        if rule.rest and (rest := self.rests[k].match(data, stop)):
                            stop = free[k] = rest.end()
                        found.append((start, k, stop))
        if not text or len(text) == len(data):
            return [(a, b, self.rules[k].kind) for a, k, b in sorted(found)]
        # Continuation bytes are no characters of their own.
        points, at, spans = 0, 0, []
        for a, k, b in sorted(found):
            points, at = points + len(data[at:a].decode("utf-8", "replace")), a
            spans.append((points, points + len(data[a:b].decode("utf-8", "replace")), self.rules[k].kind))
        return spans

    def _stop(self, k: int, data: bytes, start: int) -> int:
        row, stop = self.longest[k], start
        for i in range(start, len(data)):
            row = row[data[i]]
            if row[256]:
                stop = i + 1
            if row[257]:
                break
        return stop


def _linked(moves, marks) -> list:
    """The automaton as rows that hold the next rows, so that a step is one look-up; then the marks, and whether it is a dead end."""
    rows: list[list] = [[] for _ in marks]
    for i, row in enumerate(rows):
        row.extend(rows[t] for t in moves[i])
        row.extend((int(marks[i]), bool((moves[i] == i).all())))
    return rows[0]


def secret_spans(docs: DataFrame, text: str = "text", rules: tuple[Rule, ...] = BASE_RULES + MORE_RULES) -> Column:
    """An array of (kind, start, stop) for the text column, in code points, stop excluded; empty for null and empty texts."""
    small_text_batches(docs.sparkSession)
    scanners: list[Scanner] = []

    @F.pandas_udf(SPANS)
    def find(texts: pd.Series) -> pd.Series:
        if not scanners:
            scanners.append(Scanner(rules))
        return pd.Series([[{"kind": k, "start": a, "stop": b} for a, b, k in scanners[0].spans(x)] for x in texts], dtype=object)

    return find(docs[text])


def redacted(text: str, spans: list[tuple[int, int, str]], mark: Callable[[str], str] = "[{}]".format) -> str:
    """The text with each span replaced by its kind; overlapping spans go together, under the first one's kind."""
    at, parts = 0, []
    for start, stop, kind in sorted(spans):
        if start >= at:
            parts += [text[at:start], mark(kind)]
        at = max(at, stop)
    return "".join([*parts, text[at:]])
