"""Archives written, deduplicated and read back, against plain grouping; pages are made up for the tests."""

from __future__ import annotations

import gzip
import random

import pytest

from chirpflow.llm import web_archives as W
from chirpflow.llm.shared_files import open_storage, whole_path
from chirpflow.session import run_dir

SCHEMA = "page_id long, url string, html string, uri string"


def pages_of(n):
    rng = random.Random(n)
    bodies = [None, "", "<p>one", "\r\n\r\n", "ünï 日本\n", "WARC/1.1\r\n\r\n", "x" * 200_000] + [f"<p>{i}" for i in range(20)]
    rows = [(i, rng.choice([None, "", "http://a.example/x y\r\nz", f"http://b.example/{i}"]), rng.choice(bodies), "clash") for i in range(n)]
    rng.shuffle(rows)
    return rows


def wanted(rows, least_bytes=0):
    first = {}
    for key, _, html, _ in sorted(rows):
        first.setdefault((html or "").encode(), key)
    out = []
    for key, _, html, _ in rows:
        payload = (html or "").encode()
        again = len(payload) >= least_bytes and first[payload] != key
        out.append((key, len(payload), W.payload_digest(payload), W.REVISIT if again else W.RESPONSE, first[payload] if again else None))
    return sorted(out)


def read(spark, folder):
    found = W.read_records(spark, folder).selectExpr("cast(key as long)", "payload_bytes", "digest", "record_type", "cast(refers_to as long)")
    return sorted(tuple(r) for r in found.collect())


@pytest.mark.parametrize("n, least_bytes", [(400, 0), (60, 5), (0, 0)])
def test_each_payload_is_kept_once(spark, n, least_bytes):
    rows, raw, fresh, again = pages_of(n), *(run_dir(spark, "archives") for _ in range(3))
    W.write_responses(spark.createDataFrame(rows, SCHEMA).repartition(5), raw)
    assert read(spark, raw) == sorted((k, b, d, W.RESPONSE, None) for k, b, d, _, _ in wanted(rows))
    W.deduplicate(spark, raw, fresh, "long", least_bytes)
    assert read(spark, fresh) == wanted(rows, least_bytes)
    # Archives that hold revisit records already come out the same.
    W.deduplicate(spark, fresh, again, "long", least_bytes)
    assert read(spark, again) == wanted(rows, least_bytes)


def test_records_follow_the_format(spark):
    folder = run_dir(spark, "archives")
    W.write_responses(spark.createDataFrame([(7, "http://a.example/é x", "<p>é", "")], SCHEMA).coalesce(1), folder)
    path = spark.read.parquet(f"{folder}/files.parquet").where("records > 0").first().path
    storage, inside = open_storage(path)
    with storage.open_input_stream(inside, compression=None) as f:
        lines = gzip.decompress(f.read()).decode().split("\r\n")
    assert lines[0] == "WARC/1.1" and "WARC-Type: response" in lines and "WARC-Target-URI: http://a.example/é%20x" in lines
    length = int(next(x for x in lines if x.startswith("Content-Length")).split()[1])
    assert length == len("\r\n".join(lines[lines.index("HTTP/1.1 200 OK"):]).encode()) - 4


def test_unreachable_storage_is_refused(spark):
    assert whole_path(spark, "/a/b") == "file:///a/b"
    with pytest.raises(Exception):
        whole_path(spark, "viewfs://store/a")
