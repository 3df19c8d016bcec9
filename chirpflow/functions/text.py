"""Whitespace and case helpers that follow Python's string semantics.

Names typed on the dashboard and dates written by people carry stray blanks
and odd casing. These builders trim and fold with the same character sets
Python's ``str.strip()`` and ``str.casefold()`` use, so that Spark results
agree with what an analyst gets from plain Python on the same value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters Python's str.isspace() accepts: ASCII blanks, the
# information separators 0x1C-0x1F, NEL, NBSP, and the Unicode space
# separators and line/paragraph separators.
PY_WHITESPACE_CLASS = (
    r"[\t\n\x0B\f\r\x1C-\x1F \x85\xA0\u1680\u2000-\u200A"
    r"\u2028\u2029\u202F\u205F\u3000]"
)


# The same characters as a plain string, for trimming without a regex.
PY_WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)


def py_strip(col: Column) -> Column:
    """Remove leading and trailing whitespace as ``str.strip()`` does."""
    return F.btrim(col, F.lit(PY_WHITESPACE))


# Characters whose Unicode case folding is more than one character, in the
# scripts account names use, and their folded forms.
MULTI_CHAR_FOLDS = {
    "ß": "ss",
    "ẞ": "ss",
    "ŉ": "ʼn",
    "ﬀ": "ff",
    "ﬁ": "fi",
    "ﬂ": "fl",
    "ﬃ": "ffi",
    "ﬄ": "ffl",
    "ﬅ": "st",
    "ﬆ": "st",
}


def casefold(col: Column) -> Column:
    """Case-insensitive comparison key, like Python's ``str.casefold()``.

    The characters that fold to several characters are expanded first;
    upper- then lower-casing folds the rest (``ς`` and ``σ`` meet at ``σ``).
    """
    expanded = col
    for ch, folded in MULTI_CHAR_FOLDS.items():
        expanded = F.replace(expanded, F.lit(ch), F.lit(folded))
    special = "[" + "".join(MULTI_CHAR_FOLDS) + "]"
    return F.lower(F.upper(F.when(col.rlike(special), expanded).otherwise(col)))
