"""Web archives (WARC 1.1): written, read by their headers, and rid of repeated payloads.

A folder of archives holds gzip files with one member per record, and
``files.parquet`` with the files that count: a task that ran twice leaves a
file that no reader sees.

Crawls fetch the same page again and again. ``deduplicate`` reads the headers
of all records, brings those of equal payload together by its digest, and
joins each to the one response that keeps it. The archives are then written
anew: that response in full, all others as revisit records, a header that
says where the payload is. Only headers are shuffled; payloads go straight
from the old file to the new one.
"""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chirpflow.llm.batches import small_text_batches, stored
from chirpflow.llm.shared_files import open_storage, whole_path

RESPONSE, REVISIT = "response", "revisit"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Header of our own that carries the key of the row a record was made from.
KEY = "X-Record-Key"
FILES = "path string, records long"
HEADERS = ("path string, offset long, size long, record_type string, record_id string, key string, uri string, date string, "
           "digest string, payload_sha256 string, payload_bytes long, refers_to string")
_READ = 1 << 16
_CONTROL = re.compile(r"[\x00-\x20\x7F]")


def payload_digest(payload: bytes) -> str:
    """SHA-1 in upper-case base32, as archives name payloads."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def packed(fields: dict[str, str | None], block: bytes) -> bytes:
    """A record as one gzip member; fields without a value are left out."""
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None)
    pack = zlib.compressobj(4, zlib.DEFLATED, 31)
    return pack.compress(f"WARC/1.1\r\n{head}Content-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n") + pack.flush()


def response_record(record_id: str, key: str | None, uri: str | None, date: str, payload: bytes) -> bytes:
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    return packed({"WARC-Type": RESPONSE, "WARC-Record-ID": record_id, "WARC-Date": date, "WARC-Target-URI": uri, KEY: key,
                   "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}", "Content-Type": "application/http; msgtype=response"}, http + payload)


def members(file) -> Iterator[tuple[int, int, bytes]]:
    """(offset, size, content) of each gzip member of an open file, one at a time."""
    at, chunk = 0, file.read(_READ)
    while chunk:
        unpack, parts, size = zlib.decompressobj(31), [], 0
        while chunk and not unpack.eof:
            parts.append(unpack.decompress(chunk))
            size += len(chunk)
            chunk = file.read(_READ) if not unpack.eof else chunk
        if not unpack.eof:
            raise ValueError(f"the archive breaks off within the record at byte {at}")
        size -= len(unpack.unused_data)
        yield at, size, b"".join(parts)
        at, chunk = at + size, unpack.unused_data or file.read(_READ)


def unpacked(record: bytes) -> tuple[dict[str, str], bytes]:
    """A record's fields by lower-case name, and its payload: the block without HTTP headers."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])}
    block = rest[:int(fields.get("content-length", 0))]
    return fields, block.partition(b"\r\n\r\n")[2] if fields.get("content-type", "").startswith("application/http") else block


def _written(rows: DataFrame, folder: str, records) -> None:
    """One archive per task from the records that ``records`` makes of its batches."""
    spark = rows.sparkSession
    small_text_batches(spark)
    whole = whole_path(spark, folder)

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        name = f"{whole}/part-{TaskContext.get().partitionId():05d}-{uuid.uuid4().hex[:8]}.warc.gz"
        storage, path = open_storage(name)
        storage.create_dir(path.rsplit("/", 1)[0], recursive=True)
        n = 0
        with storage.open_output_stream(path, compression=None) as out:
            for record in records(batches):
                out.write(record)
                n += 1
        yield pd.DataFrame([(name, n)], columns=["path", "records"])

    rows.mapInPandas(write, FILES).write.parquet(f"{folder}/files.parquet")


def write_responses(pages: DataFrame, folder: str, key: str = "page_id", uri: str = "url", payload: str = "html", fetched_at: dt.datetime | None = None) -> None:
    """A response record for every row, its payload in UTF-8; null counts as empty. Each task writes the rows it reads to a file of its own."""
    date = (fetched_at or dt.datetime.now(dt.timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows = pages.select(pages[key].cast("string").alias("key"), pages[uri].alias("uri"), pages[payload].alias("payload"))

    def records(batches: Iterator[pd.DataFrame]) -> Iterator[bytes]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                # A field is one line; a blank or line break within an address is written as such addresses are.
                address = _CONTROL.sub(lambda m: f"%{ord(m[0]):02X}", row.uri) if isinstance(row.uri, str) else None
                yield response_record(f"<{uuid.uuid4().urn}>", row.key if isinstance(row.key, str) else None, address, date,
                                      row.payload.encode("utf-8", "replace") if isinstance(row.payload, str) else b"")

    _written(rows, folder, records)


def read_headers(spark: SparkSession, folder: str) -> DataFrame:
    """One row per record of the folder's archives: its place, its header fields, and size and SHA-256 of a response's payload.

    Files are read record by record, so memory follows the largest record. A
    payload that differs from its digest raises an error.
    """
    files = spark.read.parquet(f"{folder}/files.parquet").where("records > 0")
    names = [c.split()[0] for c in HEADERS.split(", ")]

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for path in (p for batch in batches for p in batch["path"]):
            storage, inside = open_storage(path)
            rows = []
            with storage.open_input_stream(inside, compression=None) as file:
                for offset, size, record in members(file):
                    f, payload = unpacked(record)
                    digest = f.get("warc-payload-digest", "").removeprefix("sha1:") or None
                    whole = f["warc-type"] == RESPONSE
                    if whole and digest and digest != payload_digest(payload):
                        raise ValueError(f"{path}: the payload at byte {offset} is damaged")
                    rows.append((path, offset, size, f["warc-type"], f["warc-record-id"], f.get(KEY.lower()), f.get("warc-target-uri"), f.get("warc-date"),
                                 digest or (payload_digest(payload) if whole else None), hashlib.sha256(payload).hexdigest() if whole else None,
                                 len(payload) if whole else None, f.get("warc-refers-to")))
                    if len(rows) == 5000:
                        yield pd.DataFrame(rows, columns=names)
                        rows = []
            yield pd.DataFrame(rows, columns=names)

    return files.repartitionByRange(max(1, files.count()), "path").mapInPandas(read, HEADERS)


def originals_of(headers: DataFrame, key_type: str = "string", least_bytes: int = 0) -> DataFrame:
    """The headers with ``original``: record id, address and date of the response that keeps the payload; null where a record keeps its own.

    Of the responses with equal payloads it is the one with the smallest key.
    Payloads under ``least_bytes`` stay where they are. A revisit record read
    from an archive knows its payload by SHA-1 alone and goes to the first
    response with that digest; if there is none, it stays as it is.
    """
    large = headers.where((F.col("record_type") == RESPONSE) & (F.col("payload_bytes") >= least_bytes))
    place = F.struct(F.col("key").isNull().alias("none"), F.col("key").cast(key_type).alias("key"), "record_id", "uri", "date")
    kept = (large.select(F.explode(F.array("payload_sha256", "digest")).alias("payload"), place.alias("place"))
            .groupBy("payload").agg(F.min("place").alias("original")))
    small = (F.col("record_type") == RESPONSE) & (F.col("payload_bytes") < least_bytes)
    named = headers.withColumn("payload", F.when(~small, F.coalesce("payload_sha256", "digest")))
    own = F.col("original.record_id").isNull() | (F.col("original.record_id") == F.col("record_id"))
    return named.join(kept, "payload", "left").withColumn("original", F.when(~own, F.col("original"))).drop("payload")


def deduplicate(spark: SparkSession, folder: str, into: str, key_type: str = "string", least_bytes: int = 0) -> None:
    """Write the archives of ``folder`` anew into ``into``, each payload once, with headers made afresh."""
    headers = stored(read_headers(spark, folder), "headers")
    found = originals_of(headers, key_type, least_bytes).select(
        "path", "offset", "size", "record_type", "record_id", "key", "uri", "date", "digest", "refers_to",
        F.col("original.record_id").alias("first_id"), F.col("original.uri").alias("first_uri"), F.col("original.date").alias("first_date"))
    parts = max(1, spark.read.parquet(f"{folder}/files.parquet").count())
    rows = found.repartitionByRange(parts, "path", "offset").sortWithinPartitions("path", "offset")
    fresh = lambda record_id: f"<{uuid.uuid5(uuid.NAMESPACE_URL, record_id).urn}>"

    def records(batches: Iterator[pd.DataFrame]) -> Iterator[bytes]:
        path = file = None
        for batch in batches:
            for r in batch.astype(object).where(batch.notna(), None).itertuples(index=False):
                if r.record_type == REVISIT or r.first_id:
                    yield packed({"WARC-Type": REVISIT, "WARC-Record-ID": fresh(r.record_id), "WARC-Date": r.date, "WARC-Target-URI": r.uri, KEY: r.key,
                                  "WARC-Profile": SAME_PAYLOAD, "WARC-Payload-Digest": r.digest and f"sha1:{r.digest}",
                                  "WARC-Refers-To": fresh(r.first_id) if r.first_id else r.refers_to,
                                  "WARC-Refers-To-Target-URI": r.first_uri, "WARC-Refers-To-Date": r.first_date}, b"")
                    continue
                if r.path != path:
                    if file:
                        file.close()
                    storage, inside = open_storage(r.path)
                    path, file = r.path, storage.open_input_file(inside)
                file.seek(r.offset)
                record = zlib.decompress(file.read(r.size), 31)
                if r.record_type == RESPONSE:
                    yield response_record(fresh(r.record_id), r.key, r.uri, r.date, unpacked(record)[1])
                else:
                    yield packed({"WARC-Type": r.record_type, "WARC-Record-ID": fresh(r.record_id), "WARC-Date": r.date, "WARC-Target-URI": r.uri, KEY: r.key}, unpacked(record)[1])
        if file:
            file.close()

    _written(rows, into, records)


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """What the archives hold by record, revisits resolved: ``key``, ``record_type``, ``uri``, ``payload_bytes``, ``digest`` and ``refers_to``, the key of the response with the payload."""
    headers = stored(read_headers(spark, folder), "headers")
    responses = headers.where(F.col("record_type") == RESPONSE).select(F.col("record_id").alias("refers_to"), F.col("key").alias("first_key"), F.col("payload_bytes").alias("bytes"))
    return headers.join(responses, "refers_to", "left").select(
        "key", "record_type", "uri", F.coalesce("payload_bytes", "bytes").alias("payload_bytes"), "digest", F.col("first_key").alias("refers_to"))
