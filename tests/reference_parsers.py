"""Plain-Python statements of the message and record rules, for brute-force checks."""

from __future__ import annotations

import ast
import csv
import io
import re
import warnings


def lossless(value: bytes | None):
    """(id, date, user, text) of an accepted message, or None when rejected."""
    if value is None:
        return None
    try:
        text = bytes(value).decode("utf-8")
    except UnicodeDecodeError:
        return None
    try:
        with warnings.catch_warnings():
            warnings.simplefilter("ignore")
            d = ast.literal_eval(text)
    except (ValueError, SyntaxError, MemoryError, RecursionError):
        return None
    if not isinstance(d, dict) or not all(isinstance(d.get(k), str) for k in ("id", "date", "user", "text")):
        return None
    i = d["id"]
    pid = int(i) if re.fullmatch(r"[0-9]{1,19}", i) and int(i) < 2**63 else None
    return pid, d["date"], d["user"], d["text"]


def java_split(text: str) -> list[str]:
    parts = text.split(",")
    while parts and parts[-1] == "" and len(parts) > 0:
        parts.pop()
    return parts if text != "" else [""]


def compat(value: bytes | None):
    """(id, date, user, text) the old consumer stores, or None when it cannot split."""
    if value is None:
        return None
    text = bytes(value).decode("utf-8", errors="replace")
    parts = java_split(text)
    if len(parts) < 4:
        return None
    m = re.search(r"'id': '([0-9]+)'", parts[0])
    pid = int(m.group(1)) if m and int(m.group(1)) <= 2147483647 else None
    m = re.search(r"'date': '(.*?)'", parts[1])
    date = m.group(1) if m else ""
    m = re.search(r"'user': '([A-Za-z0-9_]+)'", parts[2])
    user = m.group(1) if m else ""
    body = re.sub(r"'text': '|'}$", "", parts[3])
    return pid, date, user, body


def csv_fields(line: str) -> list[str]:
    rows = list(csv.reader(io.StringIO(line)))
    return rows[0] if rows else []


def message(i: str, d: str, u: str, t: str) -> str:
    t = re.sub(r"'text': '|'", "", t)
    return str({"id": i, "date": d, "user": u, "text": t, "producedTweetTime": ""})
