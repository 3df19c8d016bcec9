"""Post messages: the Python-dict text a producer sends, both directions.

The producer renders each record with Python's ``str()`` of a dict, e.g.
``{'id': '1', 'date': '...', 'user': 'ann_1', 'text': 'hi', 'producedTweetTime': ''}``.
That is not JSON: strings use ``'`` (or ``"`` when they hold an apostrophe)
and carry Python escapes such as ``\\x07`` and ``\\U000e0041``.

``py_repr`` renders a string column exactly as Python's ``repr`` does, and
``parse_post_messages`` reads a message back without loss. Both are built from
native Spark expressions (regular expressions, ``transform`` and charset
codecs), so no row leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Code points assigned in Unicode 14.0 to 15.1. Python 3.13's tables list
# them as printable; Java 17's Unicode 13 tables still call them unassigned.
ASSIGNED_AFTER_UNICODE_13 = (
    r"\x{061D}\x{0870}-\x{088E}\x{0898}-\x{089F}\x{08B5}\x{08C8}-\x{08D2}\x{0C3C}\x{0C5D}"
    r"\x{0CDD}\x{0CF3}\x{0ECE}\x{170D}\x{1715}\x{171F}\x{180F}\x{1AC1}-\x{1ACE}\x{1B4C}"
    r"\x{1B7D}-\x{1B7E}\x{1DFA}\x{20C0}\x{2C2F}\x{2C5F}\x{2E53}-\x{2E5D}\x{2FFC}-\x{2FFF}"
    r"\x{31EF}\x{9FFD}-\x{9FFF}\x{A7C0}-\x{A7C1}\x{A7D0}-\x{A7D1}\x{A7D3}\x{A7D5}-\x{A7D9}"
    r"\x{A7F2}-\x{A7F4}\x{FBC2}\x{FD40}-\x{FD4F}\x{FDCF}\x{FDFE}-\x{FDFF}"
    r"\x{10570}-\x{1057A}\x{1057C}-\x{1058A}\x{1058C}-\x{10592}\x{10594}-\x{10595}"
    r"\x{10597}-\x{105A1}\x{105A3}-\x{105B1}\x{105B3}-\x{105B9}\x{105BB}-\x{105BC}"
    r"\x{10780}-\x{10785}\x{10787}-\x{107B0}\x{107B2}-\x{107BA}\x{10EFD}-\x{10EFF}"
    r"\x{10F70}-\x{10F89}\x{11070}-\x{11075}\x{110C2}\x{1123F}-\x{11241}\x{116B9}"
    r"\x{11740}-\x{11746}\x{11AB0}-\x{11ABF}\x{11B00}-\x{11B09}\x{11F00}-\x{11F10}"
    r"\x{11F12}-\x{11F3A}\x{11F3E}-\x{11F59}\x{12F90}-\x{12FF2}\x{1342F}"
    r"\x{13440}-\x{13455}\x{16A70}-\x{16ABE}\x{16AC0}-\x{16AC9}\x{1AFF0}-\x{1AFF3}"
    r"\x{1AFF5}-\x{1AFFB}\x{1AFFD}-\x{1AFFE}\x{1B11F}-\x{1B122}\x{1B132}\x{1B155}"
    r"\x{1CF00}-\x{1CF2D}\x{1CF30}-\x{1CF46}\x{1CF50}-\x{1CFC3}\x{1D1E9}-\x{1D1EA}"
    r"\x{1D2C0}-\x{1D2D3}\x{1DF00}-\x{1DF1E}\x{1DF25}-\x{1DF2A}\x{1E030}-\x{1E06D}"
    r"\x{1E08F}\x{1E290}-\x{1E2AE}\x{1E4D0}-\x{1E4F9}\x{1E7E0}-\x{1E7E6}"
    r"\x{1E7E8}-\x{1E7EB}\x{1E7ED}-\x{1E7EE}\x{1E7F0}-\x{1E7FE}\x{1F6DC}-\x{1F6DF}"
    r"\x{1F774}-\x{1F776}\x{1F77B}-\x{1F77F}\x{1F7D9}\x{1F7F0}\x{1F979}\x{1F9CC}"
    r"\x{1FA75}-\x{1FA77}\x{1FA7B}-\x{1FA7C}\x{1FA87}-\x{1FA88}\x{1FAA9}-\x{1FAAF}"
    r"\x{1FAB7}-\x{1FABD}\x{1FABF}\x{1FAC3}-\x{1FAC5}\x{1FACE}-\x{1FACF}"
    r"\x{1FAD7}-\x{1FADB}\x{1FAE0}-\x{1FAE8}\x{1FAF0}-\x{1FAF8}\x{2A6DE}-\x{2A6DF}"
    r"\x{2B735}-\x{2B739}\x{2EBF0}-\x{2EE5D}\x{31350}-\x{323AF}"
)

# Characters Python's str.isprintable() rejects: control, format, surrogate,
# private-use, unassigned, and every separator except the ASCII space.
NON_PRINTABLE = (
    r"[[\p{Cc}\p{Cf}\p{Cs}\p{Co}\p{Zl}\p{Zp}\p{Zs}&&[^ ]]"
    r"[\p{Cn}&&[^" + ASSIGNED_AFTER_UNICODE_13 + "]]]"
)
# Its complement: printable characters, the ASCII space included.
PRINTABLE = (
    r"[[[^\p{Cc}\p{Cf}\p{Cs}\p{Co}\p{Zl}\p{Zp}\p{Zs}] ]"
    r"&&[\P{Cn}" + ASSIGNED_AFTER_UNICODE_13 + "]]"
)

# One quoted Python string literal, optionally u-prefixed. The body is an
# unrolled loop (plain run, then escape + plain run) so long texts do not
# recurse deeply in the regex engine. Raw line breaks and NUL end a literal,
# and only escapes Python accepts are allowed: a message with a truncated
# \x, \u or \U escape, or one past U+10FFFF, anywhere is not a literal.
# Three quotes open a triple-quoted string, which producers never write.
_ESC =r"\\(?:x[0-9a-fA-F]{2}|u[0-9a-fA-F]{4}|U(?:000[0-9a-fA-F]|0010)[0-9a-fA-F]{4}|[^xuUN\x00])"
_SQ = rf"[uU]?(?!''')'[^'\\\n\r\x00]*+(?:{_ESC}[^'\\\n\r\x00]*+)*+'"
_DQ = rf'[uU]?(?!""")"[^"\\\n\r\x00]*+(?:{_ESC}[^"\\\n\r\x00]*+)*+"'
_STR = f"(?:{_SQ}|{_DQ})"
# Adjacent string literals form one string, as in Python source.
_STRS = rf"{_STR}(?:\s*+{_STR})*+"
_NUM = r"(?:[+-]?(?:\d[\d_]*+(?:\.[\d_]*+)?|\.\d[\d_]*+)(?:[eE][+-]?\d++)?[jJ]?)"
_ATOM = f"(?:{_STRS}|{_NUM}|None|True|False)"
_PAIR = rf"{_ATOM}\s*+:\s*+{_ATOM}"
DICT_LITERAL = rf"^\s*+\{{\s*+(?:{_PAIR}(?:\s*+,\s*+{_PAIR})*+\s*+,?\s*+)?\}}\s*+$"
PAIR_CAPTURE = rf"({_ATOM})\s*+:\s*+({_ATOM})"

# The escapes of a Python string body, one token each, and runs without one.
_ESCAPE_TOKEN = (
    r"\\(?:x[0-9a-fA-F]{2}|u[0-9a-fA-F]{4}|U[0-9a-fA-F]{8}|[0-7]{1,3}|[\s\S])|[^\\]+"
)

# Single-character escapes of Python string literals and what they stand for.
SIMPLE_ESCAPES = {
    "\\\\": "\\",
    "\\'": "'",
    '\\"': '"',
    "\\a": "\x07",
    "\\b": "\x08",
    "\\f": "\x0c",
    "\\n": "\n",
    "\\r": "\r",
    "\\t": "\t",
    "\\v": "\x0b",
    "\\\n": "",
}

POST_FIELDS = ("id", "date", "user", "text")


def _map_literal(mapping: dict) -> Column:
    return F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])


def _char_from_code(code: Column) -> Column:
    """The character with the given code point.

    Code points of the basic plane are decoded as UTF-16BE, so that U+FEFF
    stays a character instead of being read as a byte-order mark; the
    others as UTF-32.
    """
    bmp = F.decode(F.unhex(F.lpad(F.hex(code), 4, "0")), "UTF-16BE")
    astral = F.decode(F.unhex(F.lpad(F.hex(code), 8, "0")), "UTF-32")
    return F.when(code < 0x10000, bmp).otherwise(astral)


def _decode_token(tok: Column) -> Column:
    """Decoded text of one body token (a run without backslash, or one escape)."""
    simple = _map_literal(SIMPLE_ESCAPES)[tok]
    code = (F.when(tok.rlike(r"^\\[0-7]{1,3}$"), F.conv(F.substring(tok, 2, 3), 8, 10))
            .when(tok.rlike(r"^\\(x..|u....|U.{8})$"), F.conv(F.substring(tok, 3, 8), 16, 10))
            .cast("bigint"))
    return (
        F.when(~tok.startswith("\\"), tok)
        .when(simple.isNotNull(), simple)
        .when(code.isNotNull(), _char_from_code(code))
        .otherwise(tok)
    )


def _decode_one(literal: Column) -> Column:
    """Value of one string literal whose escapes are known to be valid."""
    body = F.regexp_extract(literal, r"^[uU]?(['\"])([\s\S]*)\1$", 2)
    tokens = F.regexp_extract_all(body, F.lit(_ESCAPE_TOKEN), 0)
    return F.when(body.contains("\\"), F.array_join(F.transform(tokens, _decode_token), "")
                  ).otherwise(body)


def decode_py_string(literal: Column) -> Column:
    """Value of a Python string literal (quotes included), or of adjacent ones joined.

    Null when the text is not string literals with escapes Python accepts.
    """
    pieces = F.regexp_extract_all(literal, F.lit(_STR), 0)
    return F.when(literal.rlike(f"^{_STRS}$"),
                  F.array_join(F.transform(pieces, _decode_one), ""))


_HEX = "[0-9a-fA-F]"
# Escapes repr writes besides quotes; those naming a surrogate or no character are left out.
_REPR_ESCAPE = (rf"\\(?:[\\nrt]|x{_HEX}{{2}}|u(?![dD][89a-fA-F]){_HEX}{{4}}"
                rf"|U(?!0000[dD][89a-fA-F])(?:000{_HEX}|0010){_HEX}{{4}})")


def undo_escapes(text: Column) -> Column:
    """Text with the escapes of Python's ``repr`` replaced once, left to right; other backslashes stay."""
    tokens = F.regexp_extract_all(text, F.lit(rf"{_REPR_ESCAPE}|\\|[^\\]++"), 0)
    return F.when(text.contains("\\"), F.array_join(F.transform(tokens, _decode_token), "")).otherwise(text)


def message_text(value: Column) -> Column:
    """UTF-8 text of a message value; invalid bytes become U+FFFD."""
    return F.make_valid_utf8(value.cast("string"))


# The layout the producer writes: the five keys in order, one blank after
# each colon and comma. Messages in this layout skip the general parse.
PRODUCER_LAYOUT = (
    rf"^\{{'id': ({_STR}), 'date': ({_STR}), 'user': ({_STR}), 'text': ({_STR}), "
    rf"'producedTweetTime': ({_STR})\}}$"
)


def _key_value_pairs(text: Column) -> Column:
    """Every (decoded key, raw value) pair of a dict literal, in order."""
    keys = F.transform(F.regexp_extract_all(text, F.lit(PAIR_CAPTURE), 1), decode_py_string)
    vals = F.regexp_extract_all(text, F.lit(PAIR_CAPTURE), 2)
    return F.arrays_zip(keys.alias("k"), vals.alias("v"))


def _last_value(pairs: Column, name: str) -> Column:
    """Raw value of the last pair whose key is ``name``, as in a Python dict."""
    hits = F.filter(pairs, lambda p: p["k"] == F.lit(name))
    return F.try_element_at(hits, F.lit(-1))["v"]


def _literal_value(raw: Column, single: Column) -> Column:
    """Value of string literal text; escapes are decoded only where present.

    ``single`` marks text known to be one quoted literal without prefix: if
    it has no backslash, its value is the text between the quotes.
    """
    plain = single & ~raw.contains("\\") & ~raw.startswith("u") & ~raw.startswith("U")
    body = F.substring(raw, F.lit(2), F.length(raw) - 2)
    return F.when(plain, body).otherwise(decode_py_string(raw))


def parse_post_messages(df: DataFrame, value: str = "value") -> DataFrame:
    """Lossless parse of the binary message column ``value``.

    Adds ``reason`` (null for an accepted message, else a short code), ``id``
    (``bigint`` when the decoded id is 1 to 19 ASCII digits within range),
    ``date``, ``user`` and ``text``. Later duplicates of a key win, as in a
    Python dict. Messages in the producer's own layout are read with one
    regular expression; any other dict literal takes the general pair scan.
    Each step is its own projection so that the optimizer does not repeat
    the expensive scans of the text per output column.
    """
    raw = F.col(value).cast("string")
    staged = df.withColumns({
        "_m_valid": F.is_valid_utf8(raw),
        "_m_text": F.make_valid_utf8(raw),
    })
    text = F.col("_m_text")
    staged = staged.withColumn("_m_fast", text.rlike(PRODUCER_LAYOUT))
    fast = F.col("_m_fast")
    # One pass pulls all four fields of a producer-layout message; NUL cannot
    # occur inside a literal, so it separates them.
    # Other literals get one scan of all their pairs.
    staged = staged.withColumns({
        "_m_parts": F.when(fast, F.split(
            F.regexp_replace(text, PRODUCER_LAYOUT, "$1\u0000$2\u0000$3\u0000$4"), "\u0000")),
        "_m_pairs": F.when(~fast, _key_value_pairs(text)),
        "_m_is_dict": fast | text.rlike(DICT_LITERAL),
    })
    staged = staged.withColumns({
        f"_m_raw_{n}": F.when(fast, F.get(F.col("_m_parts"), i))
        .otherwise(_last_value(F.col("_m_pairs"), n))
        for i, n in enumerate(POST_FIELDS)
    })
    staged = staged.withColumns(
        {f"_m_dec_{n}": _literal_value(F.col(f"_m_raw_{n}"), fast) for n in POST_FIELDS})

    # Spark takes the partition's number for one that may change, and so leaves
    # filters on what was parsed above this projection. Moved below it, a filter
    # would hold the whole parse again, many times over.
    reason = F.when(F.spark_partition_id() < 0, F.lit("no_partition")).when(F.col(value).isNull(), F.lit("null_value"))
    reason = reason.when(~F.col("_m_valid"), F.lit("invalid_utf8"))
    reason = reason.when(~F.col("_m_is_dict"), F.lit("not_a_dict_literal"))
    for name in POST_FIELDS:
        rawf = F.col(f"_m_raw_{name}")
        reason = reason.when(rawf.isNull(), F.lit(f"missing_{name}"))
        reason = reason.when(~fast & ~rawf.rlike(f"^{_STRS}$"), F.lit(f"{name}_not_a_string"))
    for name in POST_FIELDS:
        reason = reason.when(F.col(f"_m_dec_{name}").isNull(), F.lit(f"bad_escape_in_{name}"))

    id_text = F.col("_m_dec_id")
    post_id = F.when(id_text.rlike(r"^[0-9]{1,19}\z"), id_text.try_cast("bigint"))
    out = staged.withColumns({
        "reason": reason,
        "id": post_id,
        "date": F.col("_m_dec_date"),
        "user": F.col("_m_dec_user"),
        "text": F.col("_m_dec_text"),
    })
    drop = ["_m_text", "_m_valid", "_m_fast", "_m_parts", "_m_pairs", "_m_is_dict"]
    drop += [f"_m_raw_{n}" for n in POST_FIELDS] + [f"_m_dec_{n}" for n in POST_FIELDS]
    return out.drop(*drop)


def _escape_char(ch: Column) -> Column:
    code = F.ascii(ch)
    digits = F.lower(F.hex(code))
    return (
        F.when(ch == "\n", F.lit("\\n"))
        .when(ch == "\r", F.lit("\\r"))
        .when(ch == "\t", F.lit("\\t"))
        .when(code < 0x100, F.concat(F.lit("\\x"), F.lpad(digits, 2, "0")))
        .when(code < 0x10000, F.concat(F.lit("\\u"), F.lpad(digits, 4, "0")))
        .otherwise(F.concat(F.lit("\\U"), F.lpad(digits, 8, "0")))
    )


def py_repr(s: Column) -> Column:
    """Python's ``repr`` of a string column.

    Single quotes unless the text holds ``'`` and no ``"``; backslash, the
    chosen quote and non-printable characters escaped; printable Unicode kept.
    """
    dq = s.contains("'") & ~s.contains('"')
    quote = F.when(dq, F.lit('"')).otherwise(F.lit("'"))
    esc = F.regexp_replace(s, r"\\", r"\\\\")
    esc = F.when(dq, esc).otherwise(F.regexp_replace(esc, "'", r"\\'"))
    # The pieces are printable runs and single characters to escape.
    pieces = F.regexp_extract_all(esc, F.lit(f"{NON_PRINTABLE}|{PRINTABLE}++"), 0)
    escaped = F.array_join(
        F.transform(pieces, lambda p: F.when(p.rlike(f"^{NON_PRINTABLE}$"), _escape_char(p))
                    .otherwise(p)),
        "",
    )
    body = F.when(esc.rlike(NON_PRINTABLE), escaped).otherwise(esc)
    return F.concat(quote, body, quote)


def post_message(id_: Column, date: Column, user: Column, text: Column) -> Column:
    """The producer's message for one record, with an empty time field."""
    return F.concat(
        F.lit("{'id': "), py_repr(id_),
        F.lit(", 'date': "), py_repr(date),
        F.lit(", 'user': "), py_repr(user),
        F.lit(", 'text': "), py_repr(text),
        F.lit(", 'producedTweetTime': ''}"),
    )
