"""From raw topic messages to typed posts, rejects, previews and drift reports.

The functions are plain DataFrame transformations, so the same code serves a
one-off batch over the retained topic and every micro-batch of a stream.
Nothing here shuffles: parsing is a per-row projection that stays in the
scan's stage.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chirpflow.functions.compat import compat_fields
from chirpflow.functions.dates import parse_post_date
from chirpflow.functions.labels import ingest_stamp
from chirpflow.functions.pyliteral import message_text, parse_post_messages, undo_escapes

MAIN_TOPIC = "posts_live"
# Outcome of a parsed message in an ingest table.
POST = "post"
REJECT = "reject"
POSITION = ("topic", "partition", "offset")
POST_COLUMNS = ("id", "date", "user", "text", "created_at", "ingested_at_ms")


def subscribe(messages: DataFrame, topics: Sequence[str] = (MAIN_TOPIC,)) -> DataFrame:
    """Messages of the listed topics with their position and broker time, bytes unchanged."""
    wanted = messages.where(F.col("topic").isin(list(topics)))
    return wanted.select("key", "value", "topic", "partition", "offset", "timestamp")


def parse_lossless(messages: DataFrame, clock: Column | None = None) -> DataFrame:
    """Parse every message; keeps the position, adds the post fields and ``reason``.

    ``reason`` is null for accepted messages. ``created_at`` is the instant of
    the post's date and ``ingested_at_ms`` the processing clock (one value per
    query, so one per micro-batch in a stream).
    """
    parsed = parse_post_messages(messages.select(*POSITION, "value", "timestamp"))
    return parsed.withColumns({
        "created_at": parse_post_date(F.col("date")),
        "ingested_at_ms": clock if clock is not None else ingest_stamp(),
    })


def accepted(parsed: DataFrame, with_position: bool = False) -> DataFrame:
    cols = (list(POSITION) if with_position else []) + list(POST_COLUMNS)
    return parsed.where(F.col("reason").isNull()).select(*cols)


def rejected(parsed: DataFrame) -> DataFrame:
    """Rejected messages with their position, text (U+FFFD for bad bytes) and reason."""
    bad = parsed.where(F.col("reason").isNotNull())
    return bad.select(*POSITION, message_text(F.col("value")).alias("value"), "reason")


def ingest_rows(messages: DataFrame, clock: Column | None = None) -> DataFrame:
    """Every message parsed once, as one table: ``outcome`` is ``post`` or ``reject``.

    Posts carry the typed fields; rejects carry the message text and reason.
    Partitioned by ``outcome``, the table serves as both the posts table and
    the rejects table without parsing twice.
    """
    parsed = parse_lossless(messages, clock)
    is_post = F.col("reason").isNull()
    return parsed.select(
        *POSITION, *POST_COLUMNS,
        F.when(is_post, F.lit(None)).otherwise(message_text(F.col("value"))).alias("value"),
        "reason",
        F.when(is_post, F.lit(POST)).otherwise(F.lit(REJECT)).alias("outcome"),
    )


def posts_of(rows: DataFrame, with_position: bool = False) -> DataFrame:
    """The posts of an ingest table."""
    cols = (list(POSITION) if with_position else []) + list(POST_COLUMNS)
    return rows.where(F.col("outcome") == POST).select(*cols)


def rejects_of(rows: DataFrame) -> DataFrame:
    """The rejected messages of an ingest table."""
    return rows.where(F.col("outcome") == REJECT).select(*POSITION, "value", "reason")


def with_compat_fields(messages: DataFrame) -> DataFrame:
    """Add the old consumer's fields (``c.fragments``, ``c.id`` ...) as struct ``c``."""
    text = message_text(F.col("value"))
    return messages.withColumn("c", compat_fields(text))


def clean_compat(messages: DataFrame, clock: Column | None = None) -> DataFrame:
    """Rows the old comma-splitting consumer would store; unsplittable messages excluded.

    Columns: ``id int, date, user, text, producedTweetTime``.
    """
    withc = with_compat_fields(messages.where(F.col("value").isNotNull()))
    ok = withc.where(F.size("c.fragments") >= 4)
    return ok.select(
        F.col("c.id").alias("id"), F.col("c.date").alias("date"), F.col("c.user").alias("user"),
        F.col("c.text").alias("text"),
        (clock if clock is not None else ingest_stamp()).alias("producedTweetTime"),
    )


def compat_rejects(messages: DataFrame) -> DataFrame:
    """Messages the old consumer could not split into four fragments."""
    withc = with_compat_fields(messages)
    bad = withc.where(F.col("value").isNull() | (F.size("c.fragments") < 4))
    reason = F.when(F.col("value").isNull(), F.lit("null_value")).otherwise(F.lit("too_few_fragments"))
    return bad.select(*POSITION, message_text(F.col("value")).alias("value"), reason.alias("reason"))


def preview(messages: DataFrame, n: int = 10, clock: Column | None = None) -> DataFrame:
    """The first ``n`` splittable messages by (partition, offset), as four raw fragments.

    A top-n by position: each task keeps its own first ``n`` rows before the
    final merge, so the preview costs one pass and no full sort.
    """
    withc = with_compat_fields(messages.where(F.col("value").isNotNull()))
    ok = withc.where(F.size("c.fragments") >= 4)
    frag = F.col("c.fragments")
    first = ok.select(
        "partition", "offset",
        F.get(frag, 0).alias("id"), F.get(frag, 1).alias("date"),
        F.get(frag, 2).alias("user"), F.get(frag, 3).alias("text"),
    ).orderBy("partition", "offset").limit(n)
    return first.withColumn("producedTweetTime", clock if clock is not None else ingest_stamp())


def compat_drift(messages: DataFrame) -> DataFrame:
    """Per accepted message, which of id, date, user and text the old consumer stores differently."""
    parsed = parse_post_messages(messages.select(*POSITION, "value"))
    good = with_compat_fields(parsed.where(F.col("reason").isNull()))
    split_ok = F.size("c.fragments") >= 4

    def differs(name: str, same: Column) -> Column:
        return F.when(split_ok, ~same).otherwise(F.lit(True)).alias(f"{name}_differs")

    return good.select(
        *POSITION,
        differs("id", F.col("id").eqNullSafe(F.col("c.id").cast("bigint"))),
        differs("date", F.col("date") == F.col("c.date")),
        differs("user", F.col("user") == F.col("c.user")),
        differs("text", F.col("text") == F.col("c.text")),
    )


def partition_stats(messages: DataFrame) -> DataFrame:
    """Per (topic, partition): messages, tombstones, offset range and broker time range."""
    return messages.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count(F.when(F.col("value").isNull(), F.lit(1))).alias("null_values"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"),
    )


def late_arrivals(messages: DataFrame, min_delay_s: int = 86_400) -> DataFrame:
    """Accepted posts that reached the topic more than ``min_delay_s`` after their date."""
    parsed = parse_lossless(messages).where(F.col("reason").isNull())
    delay_us = F.unix_micros("timestamp") - F.unix_micros("created_at")
    late = parsed.where(F.col("created_at").isNotNull() & (delay_us > F.lit(min_delay_s * 1_000_000)))
    return late.select(
        *POSITION, "created_at", "timestamp",
        F.floor(delay_us / F.lit(1_000_000)).cast("bigint").alias("delay_s"),
    )


def migrate_store(posts: DataFrame) -> DataFrame:
    """The old consumer's rows as typed posts, one for one.

    That consumer kept the blank before a text's opening quote, the closing
    quote and all escapes, and cut texts at their first comma. A text without
    a closing quote was cut (``is_cut``).
    """
    text = F.regexp_replace("text", "^ ", "")
    closed = text.endswith("'")
    return posts.select(
        "doc_id", F.col("id").cast("bigint").alias("id"), "date", posts["user"],
        undo_escapes(F.when(closed, F.substring(text, F.lit(1), F.length(text) - 1)).otherwise(text)).alias("text"),
        (~closed).alias("is_cut"), parse_post_date(F.col("date")).alias("created_at"),
        F.col("producedTweetTime").alias("ingested_at_ms"))
