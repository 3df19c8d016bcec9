"""Column functions on worked cases and generated input."""

from __future__ import annotations

import ast
import datetime as dt

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from chirpflow.functions import  dates, labels, pyliteral, text
from tests import reference_parsers as ref

# Worked parsing cases, made up for the test: archive fields in, what the old consumer stores and
# what the lossless parse stores.
CASES = [
    (["1", "ann_1", "hi"], [1, "ann_1", " hi'"], [1, "ann_1", "hi"]),
    (["2", "ann_1", "hi, there"], [2, "ann_1", " hi"], [2, "ann_1", "hi, there"]),
    (["3", "bo", "it's"], [3, "bo", " its'"], [3, "bo", "its"]),
    (["4", "bo", "a 'text': 'b"], [4, "bo", " a b'"], [4, "bo", "a b"]),
    (["5", "bo", "a\\b"], [5, "bo", " a\\\\b'"], [5, "bo", "a\\b"]),
    (["6", "bo", "a\nb"], [6, "bo", " a\\nb'"], [6, "bo", "a\nb"]),
    (["7", "bo", ""], [7, "bo", " '"], [7, "bo", ""]),
    (["8", "a-b", "x"], [8, "", " x'"], [8, "a-b", "x"]),
    (["9", "zoë", "café"], [9, "", " café'"], [9, "zoë", "café"]),
    (["10", "a,b", "x"], [10, "", "b'"], [10, "a,b", "x"]),
    (["2147483647", "bo", "x"], [2147483647, "bo", " x'"], [2147483647, "bo", "x"]),
    (["2147483648", "bo", "x"], [None, "bo", " x'"], [2147483648, "bo", "x"]),
    (["abc", "bo", "x"], [None, "bo", " x'"], [None, "bo", "x"]),
]


@pytest.mark.parametrize("value", [None, b"", b"junk", b"{}", b"a,b,c", b"{'id': '",
                                   b"{'id': '1', 'date': 'd', 'user': 'u'}",
                                   b"{'id': 1, 'date': 'd', 'user': 'u', 'text': 't'}",
                                   b"{'id': '1', 'date': 'd', 'user': 'u', 'text': 'bad \\x4'}",
                                   b"\xff\xfe{}"])
def test_rejected_messages(spark, value):
    df = spark.createDataFrame([(value,)], "value binary")
    row = pyliteral.parse_post_messages(df).collect()[0]
    assert row.reason is not None
    assert ref.lossless(value) is None


def test_escapes_and_quotes(spark):
    # Made-up messages exercising every escape form the producer can emit.
    values = [
        "{'id': '1', 'date': 'd', 'user': 'u', 'text': 'tab\\there \\x07 \\u200b \\U0001f600 \\\\ end'}",
        '{"id": "2", "date": "d", "user": "o\'k", "text": "C:\\tmp\\my", "producedTweetTime": ""}',
        "{'id': '3', 'date': 'd', 'user': 'u', 'text': 'x', 'text': 'last wins'}",
        "{ 'id' : '4' , 'date':'d','user':'u','text':'spaced' , }",
    ]
    df = spark.createDataFrame([(v.encode(),) for v in values], "value binary")
    got = [(r.id, r.date, r.user, r.text) for r in pyliteral.parse_post_messages(df).collect()]
    assert got == [ref.lossless(v.encode()) for v in values]


printable = st.text(alphabet=st.characters(blacklist_categories=("Cs",)), max_size=30)


@settings(max_examples=30, deadline=None)
@given(st.lists(st.tuples(printable, printable, printable, printable), min_size=1, max_size=20))
def test_encode_then_parse_round_trip(spark, records):
    df = spark.createDataFrame(records, "id string, date string, user string, text string")
    msgs = df.select(pyliteral.post_message(*[F.col(c) for c in df.columns]).alias("m"))
    rows = msgs.select("m", F.encode("m", "UTF-8").alias("value"))
    parsed = pyliteral.parse_post_messages(rows).collect()
    for (i, d, u, t), row in zip(records, parsed):
        want = str({"id": i, "date": d, "user": u, "text": t, "producedTweetTime": ""})
        assert row.m == want
        assert row.reason is None
        assert (row.date, row.user, row.text) == (d, u, t)
        assert ast.literal_eval(row.m)["text"] == t


@settings(max_examples=25, deadline=None)
@given(st.lists(printable, min_size=1, max_size=25))
def test_repr_matches_python(spark, strings):
    df = spark.createDataFrame([(s,) for s in strings], "s string")
    assert [r[0] for r in df.select(pyliteral.py_repr(F.col("s"))).collect()] == [repr(s) for s in strings]


field = st.text(alphabet=st.sampled_from(list('ab ,"\\\t\n\'é')), max_size=8)


DATE_CASES = [
    ("Mon Apr 06 16:59:59 PDT 2009", "2009/04/06"),
    ("Mon Apr 06 17:00:00 PDT 2009", "2009/04/07"),
    ("Mon Jan 15 16:30:00 PDT 2024", "2024/01/15"),
    ("Thu Dec 31 16:00:00 PST 2009", "2010/01/01"),
    ("2009-04-06T23:30:00-02:00", "2009/04/07"),
    ("  sat apr 05  9:19:45 pdt 2025 ", "2025/04/05"),
    ("Sat Apr  5 22:19:45 UTC 2025", "2025/04/05"),
    ("2025-05-17T20:02:04Z", "2025/05/17"),
    ("2025-02-30T10:00:00Z", None),
    ("Sun Feb 30 10:00:00 GMT 2025", None),
    ("Sat Apr 05 22:19:45 XYZ 2025", None),
    ("2025-05-17", None),
    ("junk", None),
    ("", None),
    ("NaN", None),
    ("0000-00-00", None),
]


def test_date_rule(spark):
    df = spark.createDataFrame([(d,) for d, _ in DATE_CASES], "date string")
    got = [r[0] for r in df.select(dates.post_day(F.col("date"))).collect()]
    assert got == [want for _, want in DATE_CASES]


def test_date_rule_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        df = spark.createDataFrame([("Mon Apr 06 17:00:00 PDT 2009",)], "date string")
        row = df.select(dates.post_day(F.col("date")).alias("d"),
                        F.unix_seconds(dates.parse_post_date(F.col("date"))).alias("s")).first()
        assert row.d == "2009/04/07"
        assert row.s == int(dt.datetime(2009, 4, 7, 0, 0, tzinfo=dt.timezone.utc).timestamp())
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_labels_and_objects(spark):
    df = spark.createDataFrame([(0,), (1,), (12,)], "n long")
    assert [r[0] for r in df.select(labels.total_label(F.col("n"))).collect()] == [
        " Zero Tweets", "1 Tweets", "12 Tweets"]
    obj = spark.createDataFrame([(None, 3)], "k string, n long").select(
        labels.count_object(F.col("k"), F.col("n"))).first()[0]
    assert obj == '{"_id":null,"count":3}'


def test_strip_and_fold(spark):
    df = spark.createDataFrame([("\u3000 Straße\t\n",)], "s string")
    row = df.select(text.py_strip(F.col("s")), text.casefold(text.py_strip(F.col("s")))).first()
    assert row[0] == "\u3000 Straße\t\n".strip()
    assert row[1] == "strasse"


def test_repr_and_round_trip_across_unicode(spark):
    # Every 61st code point plus boundary cases: controls, U+FEFF, and
    # characters added in recent Unicode versions.
    cps = sorted(set(range(0, 0x110000, 61)) | {0x7F, 0xAD, 0xFEFF, 0x2028, 0x1FAE0, 0x31350, 0xE0041}
                 - set(range(0xD800, 0xE000)))
    strings = ["a" + chr(cp) + "'b" for cp in cps]
    df = spark.createDataFrame([(s,) for s in strings], "s string").repartition(8)
    msgs = df.select("s", pyliteral.py_repr(F.col("s")).alias("r"),
                     pyliteral.post_message(F.lit("1"), F.lit("d"), F.lit("u"), F.col("s")).alias("m"))
    parsed = pyliteral.parse_post_messages(msgs.withColumn("value", F.encode("m", "UTF-8"))).collect()
    assert [r.r for r in parsed if r.r != repr(r.s)] == []
    assert [r.s for r in parsed if r.text != r.s or r.reason is not None] == []


def test_fuzzed_dict_literals_match_python(spark):
    # Made-up dict literals mixing quote styles, prefixes, escapes (valid and
    # truncated), adjacent literals, numbers and extra keys.
    import random
    rnd = random.Random(11)
    bs = "\\"
    pieces = [bs + bs, bs + "'", bs + '"', bs + "n", bs + "x41", bs + "x4", bs + "u00e9",
              bs + "U0001F600", bs + "U00110000", bs + "0", bs + "12", bs + "777", bs + "q", "\t",
              "é", "😀", ",", ":", "{", "}", " ", "a", "1", bs + "\n", "\x0b", bs + "ufeff", "'", '"']

    def string():
        q = rnd.choice(["'", '"', "u'", 'U"'])
        return q + "".join(rnd.choice(pieces) for _ in range(rnd.randint(0, 5))) + q[-1]

    def value():
        return string() if rnd.random() < 0.8 else rnd.choice(["1", "-2.5", "None", "True", "1e5"])

    def message():
        keys = ["id", "date", "user", "text", "producedTweetTime", "x"]
        rnd.shuffle(keys)
        keys = keys[: rnd.randint(4, 6)] + ([rnd.choice(keys)] if rnd.random() < 0.2 else [])
        items = []
        for k in keys:
            quote = rnd.choice(["'", '"'])
            items.append(quote + k + quote + rnd.choice([": ", ":", " : ", ":\n"]) + value())
        body = rnd.choice([", ", ",", " ,\n"]).join(items) + ("," if rnd.random() < 0.2 else "")
        return rnd.choice(["{", " {", "\n{"]) + body + rnd.choice(["}", "} ", "}\n"])

    values = [message().encode("utf-8") for _ in range(1500)]
    rows = pyliteral.parse_post_messages(spark.createDataFrame([(v,) for v in values], "value binary")).collect()
    got = [None if r.reason is not None else (r.id, r.date, r.user, r.text) for r in rows]
    assert got == [ref.lossless(v) for v in values]
    assert sum(g is not None for g in got) > 50
