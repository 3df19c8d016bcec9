from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from chirpflow.llm import queries, token_files
from chirpflow.llm.shared_files import open_storage
from chirpflow.session import run_dir
from tests.llm.conftest import ODD_TEXTS


def encoded(texts):
    tokenizer = Tokenizer.from_file(token_files.tokenizer_file(queries.TOKENIZER))
    return [np.array(tokenizer.encode(t or "", add_special_tokens=False).ids + [2], "<u4") for t in texts]


def test_round_trip_of_odd_texts(spark, documents):
    rng = random.Random(6)
    odd = "a B é é ́     \t \r\n ' 's I'll 12 ... <|endoftext|> 日本 ẞ İ ß \x1c ͅ ςΣ Σ".split(" ") + ["", "\n"]
    texts = ODD_TEXTS + [rng.choice(["", " "]).join(rng.choices(odd, k=30)) for _ in range(200)]
    folder = run_dir(spark, "tokens")
    parts = token_files.write_token_files(documents(texts).repartition(3), folder, token_files.tokenizer_file(queries.TOKENIZER), 2, parts=4)
    want, start = encoded(texts), 0
    got = {r.doc_id: r for r in token_files.read_documents(spark, folder).collect()}
    for i, ids in enumerate(want):
        assert (got[i].start, got[i].n_tokens, got[i].ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes())), texts[i]
        start += len(ids)
    rows = parts.orderBy("part").collect()
    files = [(open_storage(r.ids_path)[1], r.width) for r in rows]
    flat = np.concatenate([np.memmap(path, f"<u{width}", "r") for path, width in files if os.path.getsize(path)])
    assert np.array_equal(flat, np.concatenate(want))
    assert [r.n_ids_before for r in rows] == [0, *np.cumsum([r.n_ids for r in rows])[:-1]]


def test_no_rows(spark, documents):
    folder = run_dir(spark, "tokens")
    token_files.write_token_files(documents(["x"]).limit(0), folder, token_files.tokenizer_file(queries.TOKENIZER), 2)
    assert token_files.read_documents(spark, folder).count() == 0


@pytest.mark.parametrize("name, by_piece", [(queries.TOKENIZER, True), ("byte_bpe_50k.json", False)])
def test_tokenizers_that_keep_blanks_get_whole_texts(name, by_piece):
    encoder = token_files.PieceEncoder(token_files.tokenizer_file(name))
    assert encoder.by_piece == by_piece
    tokenizer = Tokenizer.from_file(token_files.tokenizer_file(name))
    for text in [*ODD_TEXTS, "two words", "line\nline  \n\n end "]:
        assert np.frombuffer(encoder.encode(text), f"<u{encoder.width}").tolist() == tokenizer.encode(text or "", add_special_tokens=False).ids


def test_ids_that_are_no_whole_numbers_are_refused(spark):
    docs = spark.createDataFrame([("a", "text")], "doc_id string, text string")
    with pytest.raises(TypeError, match="doc_id is string"):
        token_files.write_token_files(docs, run_dir(spark, "tokens"), token_files.tokenizer_file(queries.TOKENIZER), 2)
