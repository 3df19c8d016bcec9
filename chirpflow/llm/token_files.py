"""Token ids in flat binary files that training code can memory-map.

A folder holds, for each part, ``part-00000.ids`` (unsigned ids one after the
other, little-endian, 16 bits wide where the vocabulary allows and else 32)
and ``part-00000.index`` (document ids, then the offsets at which documents
start within the part and the part's end, all 64-bit). Documents are in
ascending order of their id over all parts. ``parts.parquet`` gives each part
its base: how many ids and documents all parts before it hold, prefix sums of
the parts' counts.

Texts are encoded by the tokenizers library. Where a tokenizer drops white
space and never joins over it, as a probe text shows, that is done a
blank-separated piece at a time, and repeated pieces are encoded once; any
other tokenizer gets whole texts.
"""

from __future__ import annotations

import os
import uuid
import zlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from chirpflow.llm.batches import small_text_batches
from chirpflow.llm.shared_files import open_storage, whole_path

#: Pieces whose ids a worker remembers; beyond that it starts anew.
REMEMBERED = 1_000_000
#: Text of about so many bytes goes into one part.
PART_BYTES = 256 << 20
PARTS = "part int, ids_path string, index_path string, width int, n_docs long, n_ids long"
DOCUMENTS = "doc_id long, start long, n_tokens long, ids_crc32 long"


#: Text on which encoding by pieces and as a whole differ if blanks, line breaks or the start of a text matter to a tokenizer.
PROBE = " The quick  brown fox, isn't it?\n\nNew line:\tx = 3.14 \n  indented 12 345 (a b) , . Ünï 日本 語 \U0001F600 end \n"


class PieceEncoder(dict):
    """Ids of blank-separated pieces of text, as little-endian bytes of ``width`` each."""

    def __init__(self, tokenizer_path: str):
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_file(tokenizer_path)
        self.width = 2 if self.tokenizer.get_vocab_size(with_added_tokens=True) <= 1 << 16 else 4
        self.by_piece = self._by_piece(PROBE) == self._ids(PROBE)

    def _ids(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, f"<u{self.width}").tobytes()

    def __missing__(self, piece: str) -> bytes:
        self[piece] = found = self._ids(piece)
        return found

    def _by_piece(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))

    def encode(self, text: str | None) -> bytes:
        if len(self) > REMEMBERED:
            self.clear()
        return self._by_piece(text or "") if self.by_piece else self._ids(text or "")


@cache
def piece_encoder(tokenizer_path: str) -> PieceEncoder:
    """The worker's encoder, which stays for its later tasks with all it remembers."""
    return PieceEncoder(tokenizer_path)


def write_token_files(docs: DataFrame, folder: str, tokenizer_path: str, end_id: int, key: str = "doc_id", text: str = "text",
                      parts: int | None = None) -> DataFrame:
    """Encode every text, add ``end_id`` to each, write the files into ``folder`` and return its table of parts.

    There are as many ``parts`` as the text's size asks for, by default.

    Null and empty texts hold the end id alone. Rows without a key come first
    and are written with id -1; rows of one key are ordered by text. A task
    that runs again writes under new names, and only the files of the attempt
    that counted are named in the table of parts.
    """
    spark = docs.sparkSession
    small_text_batches(spark)
    if not isinstance(docs.schema[key].dataType, IntegralType):
        raise TypeError(f"the files hold whole numbers as document ids, and {key} is {docs.schema[key].dataType.simpleString()}")
    if not parts:
        size = docs.agg(F.sum(F.octet_length(docs[text]))).first()[0] or 0
        parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1 + size // PART_BYTES)
    whole = whole_path(spark, folder)
    rows = (docs.select(docs[key].cast("long").alias("id"), docs[text].alias("text"))
            .repartitionByRange(parts, "id").sortWithinPartitions("id", "text"))

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part = TaskContext.get().partitionId()
        name = f"{whole}/part-{part:05d}-{uuid.uuid4().hex[:8]}"
        files, _ = open_storage(name)
        encoder, keys, sizes = piece_encoder(tokenizer_path), [], []
        end = np.array([end_id], f"<u{encoder.width}").tobytes()
        files.create_dir(open_storage(whole)[1], recursive=True)
        with files.open_output_stream(open_storage(f"{name}.ids")[1]) as out:
            for batch in batches:
                keys.append(batch["id"].fillna(-1).to_numpy("<i8"))
                for body in batch["text"]:
                    ids = encoder.encode(body) + end
                    out.write(ids)
                    sizes.append(len(ids) // encoder.width)
        offsets = np.concatenate(([0], np.cumsum(np.array(sizes, "<i8")))).astype("<i8")
        with files.open_output_stream(open_storage(f"{name}.index")[1]) as out:
            out.write(np.concatenate([*keys, offsets]).astype("<i8").tobytes())
        yield pd.DataFrame([(part, f"{name}.ids", f"{name}.index", encoder.width, len(sizes), int(offsets[-1]))],
                           columns=["part", "ids_path", "index_path", "width", "n_docs", "n_ids"])

    rows.mapInPandas(write, PARTS).write.parquet(f"{folder}/counts.parquet")
    counts = spark.read.parquet(f"{folder}/counts.parquet")
    # One row per part, so one window over all of them is small.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    (counts.select("*", *(F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"{c}_before") for c in ("n_docs", "n_ids")))
     .write.parquet(f"{folder}/parts.parquet"))
    return spark.read.parquet(f"{folder}/parts.parquet")


def map_numbers(path: str, kind: str) -> np.ndarray:
    """The file's numbers: mapped where the file system allows it, else read."""
    files, inside = open_storage(path)
    if not files.get_file_info(inside).size:
        return np.zeros(0, kind)
    if isinstance(files, fs.LocalFileSystem):
        return np.memmap(inside, kind, "r")
    with files.open_input_file(inside) as f:
        return np.frombuffer(f.read(), kind)


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """What the files hold, by document: its id, where its ids start over all parts, how many it has, and their checksum.

    The checksum is the CRC-32 of the ids as little-endian unsigned 32-bit numbers.
    """
    parts = spark.read.parquet(f"{folder}/parts.parquet")
    n = max(1, parts.count())

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for p in batch.itertuples():
                index, ids = map_numbers(p.index_path, "<i8"), map_numbers(p.ids_path, f"<u{p.width}")
                keys, offsets = index[:p.n_docs], index[p.n_docs:]
                for at in range(0, p.n_docs, 5000):
                    own = offsets[at:at + 5001].tolist()
                    yield pd.DataFrame({
                        "doc_id": keys[at:at + 5000], "start": np.array(own[:-1], np.int64) + p.n_ids_before, "n_tokens": np.diff(own),
                        "ids_crc32": [zlib.crc32(ids[a:b].astype("<u4").tobytes()) for a, b in zip(own[:-1], own[1:])]})

    return parts.repartition(n, "part").mapInPandas(read, DOCUMENTS)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """A tokenizer file in ``folder``, by default the one that the environment variable TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
