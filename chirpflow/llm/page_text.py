"""Main text of web pages: boosted trees over the page's blocks, then a consistent choice.

A page becomes a tree of its block elements. Each block is described by its
tag, the words in its class and id, its depth, how dense its subtree is in
text and links, and how it compares with its siblings. Gradient-boosted trees
turn that into the log-odds that the block holds some of the article, given
that the block around it does. The choice goes from the top down: inside a
dropped block everything is dropped, so ancestors and descendants always agree.

The trees are trained on generated pages of known content, see ``layouts``.
"""

from __future__ import annotations

import random
import re
from collections import Counter
from functools import cache
from html import unescape

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chirpflow.llm.batches import small_text_batches
from chirpflow.llm.boosting import BoostedTrees
from chirpflow.llm.layouts import generated_page

TRAINING_PAGES = 1500

BLOCKS = ("article main section div p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd table thead tbody tfoot tr td th caption blockquote pre figure figcaption "
          "aside nav header footer form fieldset address body details summary menu dialog hr").split()
#: Elements whose text is no text of the page. The head is not among them: what may stand in it is, and all else belongs to the body.
NEVER = set("script style template noscript title svg iframe object select textarea button canvas audio video annotation annotation-xml".split())
RAW = set("script style title textarea iframe noscript".split())
#: The symbols of a formula, which are set apart by blanks.
SYMBOLS = {"mi", "mn", "mo", "ms", "mtext"}
VOID = set("br hr img input meta link area base col embed source track wbr".split())
#: What an opening tag closes: itself and its like, up to an enclosing element of the second set.
CLOSES = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}), "tr": ({"tr", "td", "th"}, {"table"}),
          "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"})}
#: Words of class and id attributes, and tags, that say what a block is for.
HINTS = ("article content post entry story text body main page nav menu navbar breadcrumb breadcrumbs sidebar side aside widget rail ad ads advert advertisement sponsor "
         "sponsored promo banner cookie consent notice alert gdpr popup modal overlay comment comments reply replies discussion respond footer foot copyright "
         "header head masthead top logo share social related recommended more newsletter subscribe signup form search login tags meta author byline "
         "pagination pager toolbar skip").split()

_TAG_AT = {t: i for i, t in enumerate(BLOCKS)}
_HINT_AT = {h: i + len(BLOCKS) for i, h in enumerate(HINTS)}
_NUMBERS = len(BLOCKS) + len(HINTS)
WIDTH = _NUMBERS + 13
#: A tag: quotes count right after an equals sign alone, so a stray one hides nothing.
_TAG = re.compile(r"<(/?)([A-Za-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:\"[^\"]*+\"|'[^']*+')|=)*+)>")
#: A tag that ends at the next bracket, whatever its quotes.
_PLAIN_TAG = re.compile(r"<(/?)([A-Za-z][^\s/>]*+)([^>]*+)>")
_NAMED = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.IGNORECASE)
_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


class Page:
    """A page's blocks in page order: tag, parent, attributes, link characters, and their own runs of text."""

    def __init__(self, html: str):
        self.tags, self.parents, self.attributes, self.links = ["body"], [-1], [""], [0]
        #: (block, text) in page order; a run ends where another block begins or ends.
        self.runs: list[tuple[int, str]] = []
        #: Skipped elements without an end, by where their opening tag stops; and by name, from where on it has no end tag.
        self._unclosed: set[int] = set()
        self._endless: dict[str, int] = {}
        self._tag, self._last_end = _TAG, html.rfind(">")
        self._read(html)

    def _tag_at(self, html: str, start: int) -> re.Match | None:
        """The tag that begins at ``start``, if one does.

        Where quotes leave a tag without an end, they no longer count from
        there on. Each character is thus looked at a few times at most,
        however many tags lack their end.
        """
        if start > self._last_end:
            return None
        found = self._tag.match(html, start)
        if not found and self._tag is _TAG and _PLAIN_TAG.match(html, start):
            self._tag = _PLAIN_TAG
            found = self._tag.match(html, start)
        return found

    def _next_tag(self, html: str, at: int) -> re.Match | None:
        """The first tag from ``at`` on, outside comments."""
        while 0 <= (at := html.find("<", at)) <= self._last_end:
            if html.startswith("<!--", at):
                stop = html.find("-->", at + 4)
                if stop < 0:
                    return None
                at = stop + 3
            elif tag := self._tag_at(html, at):
                return tag
            else:
                at += 1
        return None

    def _raw_end(self, html: str, at: int, name: str) -> int:
        """Where the next end tag of the name stops, or -1."""
        end = None if at >= self._endless.get(name, len(html)) else re.compile(f"</{name}\\b[^>]*+>", re.IGNORECASE).search(html, at, self._last_end + 1)
        if not end:
            self._endless[name] = min(at, self._endless.get(name, at))
        return end.end() if end else -1

    def _skipped(self, html: str, at: int, name: str, here: int) -> int:
        """Where the page goes on after an element of NEVER whose opening tag stops at ``at``.

        That is behind its end tag. If a block around it closes first, or the
        page ends, the end tag was left out, and the element ends at the next
        tag of a block.
        """
        if name in RAW:
            end = self._raw_end(html, at, name)
            if end >= 0 or name in ("script", "style"):
                return end if end >= 0 else len(html)
            self._unclosed.add(at)
        known, next_block, inside, starts = at in self._unclosed, -1, Counter(), [at]
        while tag := self._next_tag(html, at):
            at = tag.end()
            closing, other = tag[1], tag[2].lower()
            if other == name:
                if not closing:
                    starts += [] if tag[3].endswith("/") else [at]
                elif len(starts) > 1 or not known:
                    starts.pop()
                    if not starts:
                        return at
            elif other in RAW:
                at = at if closing else max(at, self._raw_end(html, at, other))
            elif other in _TAG_AT or other in ("body", "html"):
                next_block = tag.start() if next_block < 0 else next_block
                if known or other in ("body", "html"):
                    break
                if not closing:
                    inside[other] += other not in VOID
                elif inside[other]:
                    inside[other] -= 1
                elif self._open(other, here):
                    break
        self._unclosed.update(starts)
        return next_block if next_block >= 0 else len(html)

    def _open(self, name: str, here: int) -> int:
        """The nearest block of the name around ``here`` or there itself; 0 if there is none."""
        while here > 0 and self.tags[here] != name:
            here = self.parents[here]
        return max(here, 0)

    def _read(self, html: str) -> None:
        at, here, parts, in_link = 0, 0, [], 0

        def end_run() -> None:
            if parts:
                if text := " ".join(unescape("".join(parts)).split()):
                    self.runs.append((here, text))
                parts.clear()

        while at < len(html):
            start = html.find("<", at)
            text = html[at:start if start >= 0 else len(html)]
            if text:
                parts.append(text)
                if in_link:
                    self.links[here] += len(text)
            if start < 0:
                break
            if html.startswith("<!--", start):
                stop = html.find("-->", start + 4)
                at = stop + 3 if stop >= 0 else len(html)
                continue
            tag = self._tag_at(html, start)
            if not tag:
                if html[start + 1:start + 2] in ("!", "?", "/"):
                    stop = html.find(">", start)
                    at = stop + 1 if stop >= 0 else len(html)
                else:
                    parts.append("<")
                    at = start + 1
                continue
            at, closing, name = tag.end(), tag[1], tag[2].lower()
            if name in NEVER:
                if not closing and not tag[3].endswith("/"):
                    at = self._skipped(html, at, name, here)
                parts.append(" ")
            elif name == "a":
                in_link = 0 if closing else 1
            elif name == "br" or name in SYMBOLS:
                parts.append(" ")
            elif name == "body":
                if not closing:
                    self.attributes[0] = tag[3]
            elif name in _TAG_AT:
                end_run()
                if closing:
                    found = self._open(name, here)
                    here = self.parents[found] if found else here
                    continue
                own, within = CLOSES.get(name, ({"p"}, {"td", "th", "li", "div", "article", "section", "blockquote"}))
                up = here
                while up > 0 and self.tags[up] not in within:
                    if self.tags[up] in own:
                        here = self.parents[up]
                    up = self.parents[up]
                if name not in VOID:
                    self.tags.append(name)
                    self.parents.append(here)
                    self.attributes.append(tag[3])
                    self.links.append(0)
                    here = len(self.tags) - 1
        end_run()

    def split_mixed(self) -> None:
        """Give text that stands beside blocks a block of its own, so that it can be judged apart."""
        inner = set(self.parents)
        runs = []
        for block, text in self.runs:
            if block in inner:
                self.tags.append("p")
                self.parents.append(block)
                self.attributes.append("")
                self.links.append(0)
                block = len(self.tags) - 1
            runs.append((block, text))
        self.runs = runs

    def features(self) -> np.ndarray:
        """A row per block."""
        n = len(self.tags)
        x = np.zeros((n, WIDTH), np.float32)
        chars, links, blocks, stops, texts = [0] * n, list(self.links), [1] * n, [0] * n, [0] * n
        for block, text in self.runs:
            chars[block] += len(text)
            texts[block] += 1
            stops[block] += text.count(".") + text.count(",")
        depth, children = [0] * n, [0] * n
        for i in range(1, n):
            p = self.parents[i]
            depth[i] = depth[p] + 1
            children[p] += 1
        for i in range(n - 1, 0, -1):
            p = self.parents[i]
            for counts in (chars, links, blocks, stops, texts):
                counts[p] += counts[i]
        for i in range(n):
            x[i, _TAG_AT[self.tags[i]]] = 1
            if (k := _HINT_AT.get(self.tags[i])) is not None:
                x[i, k] = 1
            if self.attributes[i]:
                for value in _NAMED.findall(self.attributes[i]):
                    for word in _WORDS.findall("".join(value)):
                        if (k := _HINT_AT.get(word.lower())) is not None:
                            x[i, k] = 1
            p = max(self.parents[i], 0)
            mean = (chars[p] / max(children[p], 1)) or 1
            x[i, _NUMBERS:] = (depth[i], np.log1p(chars[i]), chars[i] / max(chars[0], 1), links[i] / max(chars[i], 1), chars[i] / blocks[i], np.log1p(blocks[i]),
                               stops[i] / max(chars[i], 1), children[p], chars[i] / mean, chars[i] / max(chars[p], 1),
                               chars[i] / max(texts[i], 1), children[i], links[p] / max(chars[p], 1))
        # A block also carries the hints of all blocks around it.
        for i in range(1, n):
            np.maximum(x[i, len(BLOCKS):_NUMBERS], x[self.parents[i], len(BLOCKS):_NUMBERS], out=x[i, len(BLOCKS):_NUMBERS])
        return x

    def kept(self, odds: np.ndarray) -> list[bool]:
        """Which blocks are kept, from the top down; ``odds`` are log-odds to be kept inside a kept block.

        A block is only judged where all blocks around it are kept, so no
        choice can contradict another. The body itself is always open.
        """
        odds, choice = odds.tolist(), [True] * len(self.tags)
        for i in range(1, len(self.tags)):
            choice[i] = choice[self.parents[i]] and odds[i] > 0
        return choice


def main_text(html: str | None, trees: BoostedTrees) -> str:
    """The kept blocks' text, a line for each run, with single spaces; empty if there is none."""
    page = Page(html or "")
    page.split_mixed()
    if not page.runs:
        return ""
    kept = page.kept(trees.log_odds(page.features()))
    return "\n".join(text for block, text in page.runs if kept[block])


@cache
def trained_trees(pages: int = TRAINING_PAGES, seed: int = 11) -> BoostedTrees:
    """Trees that tell blocks with article text from others, from generated pages; the same every time."""
    rng, rows, labels = random.Random(seed), [], []
    for _ in range(pages):
        page = Page(generated_page(rng))
        page.split_mixed()
        inside = ["data-part=main" in page.attributes[0]] + [False] * (len(page.tags) - 1)
        for i in range(1, len(page.tags)):
            inside[i] = "data-part=main" in page.attributes[i] or inside[page.parents[i]] and "data-part=other" not in page.attributes[i]
        wanted = [False] * len(page.tags)
        for block, _ in page.runs:
            wanted[block] |= inside[block]
        for i in range(len(page.tags) - 1, 0, -1):
            wanted[page.parents[i]] |= wanted[i]
        judged = [i for i in range(1, len(page.tags)) if wanted[page.parents[i]]]
        rows.append(page.features()[judged])
        labels += [wanted[i] for i in judged]
    return BoostedTrees.fit(np.concatenate(rows), np.array(labels, np.float64))


def text_of(pages: DataFrame, html: str = "html") -> Column:
    """The main text of the html column; empty for null, empty and textless pages."""
    spark = pages.sparkSession
    small_text_batches(spark)
    shared = spark.sparkContext.broadcast(trained_trees())

    @F.pandas_udf("string")
    def extract(column: pd.Series) -> pd.Series:
        return pd.Series([main_text(x, shared.value) for x in column], dtype=object)

    return extract(pages[html])
