"""Personal data in texts: exact forms, and a semi-Markov random field for the rest.

Four base kinds (email, ip, card, phone) have exact forms and are always
found. Around digits and at-signs, a semi-Markov conditional random field
looks for more: it scores whole candidate spans by their own features (digit
groups, checksum, separators, the word before) and picks the likeliest
segmentation of a stretch, boundaries and kinds together, by dynamic
programming over spans of bounded length. Spans it finds beside the base ones
are added: phone numbers without a country code and national id numbers, and
as kinds of their own what it takes for an address or number of a base kind
though the exact form says otherwise, such as an email address with an umlaut.

The field is trained here on generated stretches of known segmentation.
"""

from __future__ import annotations

import math
import random
import re
from functools import cache

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chirpflow.llm.batches import small_text_batches

SPANS = "array<struct<kind:string,start:long,stop:long>>"
BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "local_phone", "national_id")
#: What the field's own spans of the base kinds are called, so that those names stand for the exact forms alone.
LIKELY = {k: f"likely_{k}" for k in BASE_KINDS}
#: A span has at most so many tokens; the longest form, a card in groups, has about nine.
LONGEST = 14
TRAINING_STRETCHES = 900

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_IP = re.compile(r"[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_MARK = re.compile(r"[0-9@]+")
_TOKEN = re.compile(r"[0-9]+|[^\W0-9_]+|\S")
_GAP = re.compile(r"\s")
_BEFORE = re.compile(r"([^\W0-9_]+)\W{0,3}$")


def luhn(digits: str) -> bool:
    """Whether the number's last digit is its checksum."""
    odd = sum(map(int, digits[-1::-2]))
    return (odd + sum(d - 9 if d > 9 else d for d in (2 * int(c) for c in digits[-2::-2]))) % 10 == 0


def _digits(span: str) -> str:
    return "".join(c for c in span if "0" <= c <= "9")


def base_spans(text: str) -> list[tuple[int, int, str]]:
    """(start, stop, kind) of the exact forms: per kind from left to right without overlap, by start and then kind."""
    found, free = [], 0
    for m in _DOMAIN.finditer(text) if "@" in text else ():
        # The name before the sign reaches back as far as its characters do, but not into the match before.
        at = m.start()
        while at > free and text[at - 1] in _LOCAL:
            at -= 1
        if at < m.start():
            found.append((at, 0, m.end()))
            free = m.end()
    found += [(m.start(), 1, m.end()) for m in _IP.finditer(text) if all(len(n := p.lstrip("0")) < 4 and int(n or 0) <= 255 for p in m[0].split("."))]
    found += [(m.start(), 2, m.end()) for m in _CARD.finditer(text) if 14 <= len(d := _digits(m[0])) <= 19 and luhn(d)]
    found += [(m.start(), 3, m.end()) for m in _PHONE.finditer(text) if 10 <= len(_digits(m[0])) <= 15]
    return [(a, b, BASE_KINDS[k]) for a, k, b in sorted(found)]


def stretches(text: str) -> list[tuple[int, int]]:
    """Parts of the text worth a look: blank-separated words with a digit or at-sign, joined when next to each other."""
    found: list[list[int]] = []
    for m in _MARK.finditer(text):
        if found and m.start() < found[-1][1]:
            continue
        start = m.start()
        least = found[-1][1] if found else 0
        while start > least and not text[start - 1].isspace():
            start -= 1
        gap = _GAP.search(text, m.end())
        stop = gap.start() if gap else len(text)
        if found and start - found[-1][1] <= 1:
            found[-1][1] = stop
        else:
            found.append([start, stop])
    return [(a, b) for a, b in found]


def span_features(text: str, start: int, stop: int) -> list[str]:
    """What the field knows of a candidate: features of the whole span and of what stands beside it."""
    span = text[start:stop]
    digits = _digits(span)
    letters = any(c.isalpha() for c in span)
    shape = "".join("a" if c.isalpha() else c for c in re.sub("[0-9]+", lambda m: str(len(m[0])) + "d", span)) if not letters else "letters"
    before = _BEFORE.search(text, max(0, start - 24), start)
    beside = (start > 0 and (text[start - 1].isalnum() or text[start - 1] in ".-/@+(,:$")) or (
        stop < len(text) and (text[stop].isalnum() or text[stop] in "-/@)%" or text[stop] in ".,:" and text[stop + 1:stop + 2].isalnum()))
    parts = span.split(".")
    return ["any", f"shape {shape[:24]}", f"digits {min(len(digits), 20)}", f"cut {beside}", f"at {span.count('@')} dot {'.' in span.rpartition('@')[2]}",
            f"sum {13 < len(digits) < 20 and not letters and luhn(digits)}", f"bytes {len(parts) == 4 and all(p.isdecimal() and len(p) < 4 and int(p) < 256 for p in parts)}",
            f"plus {span[0] == '+'}", f"word {before[1].lower() if before else ''}"]


class SpanField:
    """Weights by feature and kind; a token outside any span scores nothing."""

    def __init__(self):
        self.weights: dict[str, list[float]] = {}

    def spans_ending(self, text: str, tokens: list[tuple[int, int]], j: int) -> list[tuple[int, list[str], list[float]]]:
        """The spans that may end with token ``j``: first token, features and scores by kind.

        A span holds a digit or at-sign, and letters only beside an at-sign.
        """
        first, (at, end) = max(0, j - LONGEST + 1), tokens[j]
        if not text[at].isalnum() or text[at].isalpha() and "@" not in text[tokens[first][0]:at]:
            return []
        found, digits, sign, letters = [], False, False, False
        for i in range(j, first - 1, -1):
            c = text[tokens[i][0]]
            digits, sign, letters = digits or c.isdecimal(), sign or c == "@", letters or c.isalpha()
            if (sign or digits and not letters) and (c.isalnum() or c in "+("):
                features = span_features(text, tokens[i][0], end)
                scores = [0.0] * len(KINDS)
                for f in features:
                    if (own := self.weights.get(f)) is not None:
                        scores = [a + b for a, b in zip(scores, own)]
                found.append((i, features, scores))
        return found

    def decode(self, text: str, start: int, stop: int) -> list[tuple[int, int, str]]:
        """The likeliest segmentation's spans.

        Where no span ended for as many tokens as the longest span has, all
        later choices leave what lies before as it is; it is settled there
        and forgotten, so a long stretch takes no more memory than its spans.
        """
        found, tokens, best, back, quiet = [], [], [0.0], [], 0

        def settle(j: int) -> None:
            own = []
            while j:
                if (how := back[j - 1]) is None:
                    j -= 1
                else:
                    own.append((tokens[how[0]][0], tokens[j - 1][1], KINDS[how[1]]))
                    j = how[0]
            found.extend(reversed(own))

        for token in _TOKEN.finditer(text, start, stop):
            tokens.append(token.span())
            top, how = best[-1], None
            for i, _, scores in self.spans_ending(text, tokens, len(tokens) - 1):
                k = max(range(len(KINDS)), key=scores.__getitem__)
                if best[i] + scores[k] > top:
                    top, how = best[i] + scores[k], (i, k)
            best.append(top)
            back.append(how)
            quiet = 0 if how else quiet + 1
            if quiet >= LONGEST and len(tokens) > 50 * LONGEST:
                settle(len(tokens) - LONGEST)
                tokens, best, back = tokens[-LONGEST:], best[-LONGEST - 1:], back[-LONGEST:]
        settle(len(tokens))
        return found

    def learn(self, text: str, start: int, stop: int, truth: set[tuple[int, int, str]], rate: float) -> None:
        """One step up the likelihood of the true segmentation among all."""
        tokens = [m.span() for m in _TOKEN.finditer(text, start, stop)]
        ending = [self.spans_ending(text, tokens, j) for j in range(len(tokens))]
        ahead = [0.0]
        for j, spans in enumerate(ending):
            ahead.append(_log_sum([ahead[j], *(ahead[i] + s for i, _, scores in spans for s in scores)]))
        behind = [-math.inf] * len(tokens) + [0.0]
        for j in range(len(tokens) - 1, -1, -1):
            # All spans that end here are complete from behind; add them to where they begin.
            behind[j] = _log_sum([behind[j], behind[j + 1]])
            for i, _, scores in ending[j]:
                behind[i] = _log_sum([behind[i], *(behind[j + 1] + s for s in scores)])
        for j, spans in enumerate(ending):
            for i, features, scores in spans:
                own = (tokens[i][0], tokens[j][1])
                steps = [rate * (((*own, kind) in truth) - math.exp(min(0.0, ahead[i] + s + behind[j + 1] - ahead[-1]))) for kind, s in zip(KINDS, scores)]
                if max(map(abs, steps)) > 1e-4:
                    for f in features:
                        self.weights[f] = [a + b for a, b in zip(self.weights.get(f, [0.0] * len(KINDS)), steps)]


def _log_sum(values: list[float]) -> float:
    top = max(values)
    return top if top == -math.inf else top + math.log(sum(math.exp(v - top) for v in values))


def generated_stretch(rng: random.Random) -> tuple[str, list[tuple[int, int, str]]]:
    """A short text with known spans, all invented: one to three items, personal or merely numeric, between words."""
    d = lambda n: "".join(rng.choices("0123456789", k=n))
    word = lambda: "".join(rng.choices("abcdefghilmnorstu", k=rng.randint(2, 8)))

    def card() -> str:
        body = rng.choice("3456") + d(14)
        body += next(c for c in "0123456789" if luhn(body + c))
        return body if rng.random() < 0.5 else rng.choice(" -").join(body[i:i + 4] for i in range(0, 16, 4))

    def not_card() -> str:
        body = d(16)
        return body if not luhn(body) else body[:-1] + str((int(body[-1]) + 1) % 10)

    kinds = {
        "email": lambda: f"{word()}{rng.choice(['', '.', '_'])}{rng.choice([word(), d(2)])}@{word()}{rng.choice(['', d(1)])}.{rng.choice(['example.com', 'example', 'test'])}",
        "ip": lambda: ".".join(str(rng.randint(0, 255)) for _ in range(4)),
        "card": card,
        "phone": lambda: rng.choice([f"+1 ({d(3)}) {d(3)}-{d(4)}", f"+{d(2)} {d(3)} {d(7)}", f"+{d(2)}-{d(3)}-{d(3)}-{d(4)}", f"+{d(11)}"]),
        "local_phone": lambda: rng.choice([f"({d(3)}) {d(3)}-{d(4)}", f"{d(3)}-{d(3)}-{d(4)}"]),
        "national_id": lambda: f"{d(3)}-{d(2)}-{d(4)}",
        None: lambda: rng.choice([
            f"20{d(2)}-0{d(1)}-1{d(1)}", f"{d(2)}/{d(2)}/20{d(2)}", f"{d(1)},{d(3)}.{d(2)}", f"{d(1)}.{d(1)}.{d(1)}", f"{d(2)}:{d(2)}", d(rng.randint(1, 13)),
            f"19{d(2)}-20{d(2)}", not_card(), f"{d(3)}-{d(1)}-{d(2)}-{d(6)}-{d(1)}", f"{word()}{d(2)}", f"@{word()}", f"{d(2)}%", f"{d(3)}.{d(3)}",
            f"{d(3)}-{d(4)}", f"{d(8)}-{d(4)}-{d(4)}", "".join(rng.choices("0123456789abcdef", k=32)), f"{d(3)}-{d(3)}-{d(4)}-{d(3)}", f"({d(4)})"]),
    }
    text, spans = f"{word()} ", []
    for _ in range(rng.randint(1, 3)):
        kind = rng.choice([*KINDS, None, None, None, None, None, None])
        item = kinds[kind]()
        if kind:
            spans.append((len(text), len(text) + len(item), kind))
        text += item + rng.choice([" ", ". ", ", ", f" {word()} "])
    return text, spans


@cache
def trained_field(stretches_seen: int = TRAINING_STRETCHES, rounds: int = 3, seed: int = 7) -> SpanField:
    """The field after a few passes over generated stretches; the same every time."""
    field, rng = SpanField(), random.Random(seed)
    data = [generated_stretch(rng) for _ in range(stretches_seen)]
    for n in range(rounds):
        for text, spans in data:
            for start, stop in stretches(text):
                field.learn(text, start, stop, set(spans), 0.3 / (1 + n))
    return field


def find_spans(text: str | None, field: SpanField) -> list[tuple[int, int, str]]:
    """All spans in code points: the base ones, those of further kinds that touch none of them, and likely ones that equal none."""
    if not text or not _MARK.search(text):
        return []
    base = base_spans(text)
    more, at = [], 0
    taken = sorted((a, b) for a, b, _ in base)
    exact = set(taken)
    for start, stop in stretches(text):
        for a, b, kind in field.decode(text, start, stop):
            while at < len(taken) and taken[at][1] <= a:
                at += 1
            if kind in LIKELY:
                if (a, b) not in exact:
                    more.append((a, b, LIKELY[kind]))
            elif not any(x < b and a < y for x, y in taken[max(0, at - 4):at + 4]):
                more.append((a, b, kind))
    order = {k: i for i, k in enumerate((*KINDS, *LIKELY.values()))}
    return sorted(base + more, key=lambda s: (s[0], order[s[2]]))


def personal_spans(docs: DataFrame, text: str = "text") -> Column:
    """An array of (kind, start, stop) for the text column, in code points, stop excluded; empty for null and empty texts."""
    spark = docs.sparkSession
    small_text_batches(spark)
    shared = spark.sparkContext.broadcast(trained_field())

    @F.pandas_udf(SPANS)
    def find(texts: pd.Series) -> pd.Series:
        return pd.Series([[{"kind": k, "start": a, "stop": b} for a, b, k in find_spans(x, shared.value)] for x in texts], dtype=object)

    return find(docs[text])
