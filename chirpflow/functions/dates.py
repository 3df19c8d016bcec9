"""Post dates: the text a post carries, read once into an instant and a day.

A stored post keeps its date as free text. Most dates look like
``Sat Apr 05 22:19:45 PDT 2025``; others are ISO 8601 stamps, lower-cased,
padded or with doubled blanks, and some are junk. The rule here:

* trim outer whitespace;
* ``EEE MMM d HH:mm:ss ZONE yyyy``: English names in any case, blanks may
  repeat, the weekday is not checked, and the zone is one of the fixed
  abbreviations below (a ``PDT`` on a winter date still means -07:00);
* else ISO 8601 ``yyyy-MM-ddTHH:mm:ss[.fff]`` ending in ``Z`` or ``+hh:mm``;
* anything else, or an impossible calendar date, gives null.

Everything is a native expression, so the rule runs inside whole-stage
code generation and gives the same instant whatever the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from chirpflow.functions.text import py_strip

# Fixed UTC offsets of the zone abbreviations a post date may carry.
ZONE_OFFSETS = {
    "UTC": "+00:00",
    "GMT": "+00:00",
    "EDT": "-04:00",
    "EST": "-05:00",
    "CDT": "-05:00",
    "CST": "-06:00",
    "MDT": "-06:00",
    "MST": "-07:00",
    "PDT": "-07:00",
    "PST": "-08:00",
}

_TEXT_FORM = (
    r"^[A-Za-z]+\s+([A-Za-z]{3})\s+(\d{1,2})\s+(\d{1,2}):(\d{1,2}):(\d{1,2})"
    r"\s+([A-Za-z]{3})\s+(\d{4})$"
)
# The text form rewritten in one pass as "yyyy Mon d H:m:s|ZONE".
_TEXT_REWRITE = "$7 $1 $2 $3:$4:$5|$6"
_TEXT_PATTERN = "yyyy MMM d H:m:s XXX"
_ISO_FORM = (
    r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})$"
)
_ISO_PATTERN = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSSSSS]XXX"


def _map_literal(mapping: dict) -> Column:
    return F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])


def parse_post_date(date: Column) -> Column:
    """Instant (``timestamp``) of a post's date text, null when unreadable.

    One regular-expression pass rewrites the text form with its zone split
    off; the zone becomes a fixed offset and a case-insensitive, strict
    calendar parse does the rest. ISO stamps are tried only when that fails.
    """
    s = py_strip(date)
    rewritten = F.regexp_replace(s, _TEXT_FORM, _TEXT_REWRITE)
    offset = _map_literal(ZONE_OFFSETS)[F.upper(F.substring_index(rewritten, "|", -1))]
    local = F.substring_index(rewritten, "|", 1)
    # A text that is left as it was has another form, even if it looks like a rewritten one.
    from_text = F.when(rewritten != s, F.try_to_timestamp(F.concat(local, F.lit(" "), offset), F.lit(_TEXT_PATTERN)))
    from_iso = F.when(s.rlike(_ISO_FORM), F.try_to_timestamp(s, F.lit(_ISO_PATTERN)))
    return F.coalesce(from_text, from_iso)


def utc_day(ts: Column) -> Column:
    """UTC calendar day of an instant as ``yyyy/MM/dd``; sorts in time order.

    Computed from epoch microseconds, so it does not depend on the session
    time zone.
    """
    days = F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int")
    return F.date_format(F.date_from_unix_date(days), "yyyy/MM/dd")


def utc_hour(ts: Column) -> Column:
    """The instant truncated to its UTC hour."""
    secs = F.floor(F.unix_seconds(ts) / F.lit(3600)) * F.lit(3600)
    return F.timestamp_seconds(secs)


def post_day(date: Column) -> Column:
    """UTC day label of a post's date text, null when unreadable."""
    return utc_day(parse_post_date(date))
