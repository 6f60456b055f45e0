import os
import random
from unicodedata import normalize
from zlib import crc32

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from epiboard.llm.jobs import token_files_job
from epiboard.llm.token_files import (load_tokenizer, pack_ids, read_token_files, unpack_ids, unpack_records,
                                      write_token_files)


@pytest.fixture(scope="module")
def tokenizer_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@settings(deadline=None)
@given(st.lists(st.integers(0, 2**32 - 1) | st.integers(0, 300), max_size=2500))
def test_packed_ids_round_trip(ids):
    record = pack_ids(np.array(ids, np.uint32))
    assert unpack_ids(record).tolist() == ids
    assert unpack_ids(record, 1, 2).tolist() == ids[1024:2048]


def test_files_hold_the_library_s_ids_in_order(spark, scratch, tokenizer_path):
    # Made-up texts of characters that combine, change case or mark tokens.
    dice = random.Random(5)
    parts = ["a", "É", "é", "́", "̸", " ", "\n", "\t", "\x1c", "1", "'s", "Σ", "İ", "漢", "\u09df",
             "<|endoftext|>", "\x01", "!", "'", ",", "=", "_", "."]
    texts = [None, "", " "] + ["".join(dice.choices(parts, k=40)) for _ in range(400)]
    rows = [(n * 7 % 1009, text, "x") for n, text in enumerate(texts)] + [(None, "none", "x"), (14, "b", "x")]
    df = spark.createDataFrame(rows, "doc_id long, text string, record string")
    write_token_files(df, f"{scratch}/files", tokenizer_path, 2)
    found = unpack_records(read_token_files(spark, f"{scratch}/files")).orderBy("start").collect()
    library = Tokenizer.from_file(tokenizer_path)
    ids = lambda text: library.encode(text or "", add_special_tokens=False).ids + [2]
    assert sorted((str(row.doc_id), row.ids) for row in found) == sorted(
        (str(name), ids(text)) for name, text, _ in rows)
    names = [-1 if row.doc_id is None else row.doc_id for row in found]
    assert names == sorted(names)
    assert [row.start for row in found] == np.cumsum([0, *(row.n_tokens for row in found)])[:-1].tolist()


def test_letters_that_composing_splits(tokenizer_path):
    """Letters that become a letter and a mark, before each sign at which texts are cut."""
    split = [letter for letter in map(chr, range(0x110000)) if letter.isalpha() and len(normalize("NFC", letter)) > 1]
    assert len(split) > 50
    signs = ',.!?;:%&*$#()"/@[]{}+-_~^\\'
    texts = [f"a{letter}{sign}b {sign}{letter}" for letter in split for sign in signs] + ["হয়, " * 600_000]
    library = Tokenizer.from_file(tokenizer_path)
    with open(tokenizer_path, encoding="utf-8") as file:
        ids, bounds = load_tokenizer(file.read()).encode(texts)
    for text, start, end in zip(texts, bounds, bounds[1:]):
        assert ids[start:end].tolist() == library.encode(text, add_special_tokens=False).ids, ascii(text[:20])


def test_table_of_checksums(spark, sf001, tokenizer_path):
    library = Tokenizer.from_file(tokenizer_path)
    rows = spark.read.parquet(f"{sf001}/documents.parquet").orderBy("doc_id").collect()
    found = {row.doc_id: row for row in token_files_job(spark, sf001).collect()}
    start = 0
    for row in rows:
        ids = library.encode(row.text or "", add_special_tokens=False).ids + [2]
        assert tuple(found[row.doc_id]) == (row.doc_id, start, len(ids), crc32(np.array(ids, "<u4")))
        start += len(ids)


def test_empty_table(spark, scratch, tokenizer_path):
    df = spark.createDataFrame([], "doc_id long, text string")
    write_token_files(df, f"{scratch}/files", tokenizer_path, 2)
    assert read_token_files(spark, f"{scratch}/files").collect() == []
