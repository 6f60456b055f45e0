"""Token ids of a corpus in compact files, in document order.

Ids are stored in blocks by patched frames of reference: the block's least id is
subtracted, the differences are packed at a width that most of them fit, and the
high bits of the others go to an exception list. Each document's record begins
with the places at which its blocks start, so any part of it can be read alone.

The files are Parquet, written and read by Spark on any storage: one row for
each document with its id, its number of ids and its record, sorted by id.
"""

from __future__ import annotations

import functools
import os
import re
import struct
from collections.abc import Iterator
from unicodedata import normalize

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType
from tokenizers import Tokenizer

from epiboard.llm.columns import WordIds, add_columns

BLOCK = 1024
# Share of a block's ids that must fit the packed width.
FITTING = 0.95
HEAD = struct.Struct("<IHHB")
# Text is cut at blanks, and where letters or digits meet this punctuation. The
# apostrophe and what combines with other characters stay with their neighbours,
# and so do İ, whose small letter ends in a combining dot, and letters that the
# tokenizer's normal form splits into a letter and a mark.
SPLIT = "İ" + "".join(letter for letter in map(chr, range(0x10000))
                      if letter.isalpha() and len(normalize("NFC", letter)) > 1)
APART = re.escape(',.!?;:%&*$#()"/@[]{}+-_~^\\')
FOLLOWED = rf"(?=[ \n{APART}]|\Z)"
WORDS = re.compile(rf"[A-Za-z]++{FOLLOWED}|[^\W_{SPLIT}]++{FOLLOWED}|[{APART}]++(?=[^\W_]|[ \n]|\Z)|[^ \n]+"
                   ).findall


def _pack_block(ids: np.ndarray) -> bytes:
    least = int(ids.min())
    rest = ids - np.uint32(least)
    width = int(np.partition(rest, at := int(FITTING * (len(rest) - 1)))[at]).bit_length()
    size = 2 if width <= 16 else 4
    bits = rest.astype(f"<u{size}").view(np.uint8).reshape(-1, size)
    packed = np.packbits(np.unpackbits(bits, axis=1, bitorder="little")[:, :width], bitorder="little")
    high = rest >> np.uint32(width) if width < 32 else np.zeros_like(rest)
    patched = np.flatnonzero(high)
    return (HEAD.pack(least, len(ids), len(patched), width) + packed.tobytes()
            + patched.astype("<u2").tobytes() + high[patched].astype("<u4").tobytes())


def pack_ids(ids: np.ndarray) -> bytes:
    """Ids (unsigned, 32 bits) as a record of patched frame-of-reference blocks."""
    ids = np.asarray(ids, np.uint32)
    blocks = [_pack_block(ids[at:at + BLOCK]) for at in range(0, len(ids), BLOCK)]
    starts = np.cumsum([4 + 4 * len(blocks), *map(len, blocks)])[:-1]
    return struct.pack("<I", len(blocks)) + starts.astype("<u4").tobytes() + b"".join(blocks)


def _unpack_block(record: bytes, start: int) -> np.ndarray:
    least, count, patches, width = HEAD.unpack_from(record, start)
    start += HEAD.size
    size = (count * width + 7) // 8
    bits = np.unpackbits(np.frombuffer(record, np.uint8, size, start), count=count * width,
                         bitorder="little").reshape(count, width)
    whole = np.zeros((count, 32), np.uint8)
    whole[:, :width] = bits
    rest = np.packbits(whole, axis=1, bitorder="little").view("<u4")[:, 0].copy()
    at = np.frombuffer(record, "<u2", patches, start + size)
    high = np.frombuffer(record, "<u4", patches, start + size + 2 * patches)
    if patches:
        rest[at] |= high << np.uint32(width)
    return rest + np.uint32(least)


def unpack_ids(record: bytes, first: int = 0, last: int | None = None) -> np.ndarray:
    """The ids of a record, or of its blocks from ``first`` up to ``last``."""
    count, = struct.unpack_from("<I", record)
    starts = np.frombuffer(record, "<u4", count, 4)[first:last]
    return np.concatenate([np.zeros(0, np.uint32), *(_unpack_block(record, int(at)) for at in starts)])


class WordTokenizer:
    """A tokenizer that drops white space and splits at it, with the ids of known words.

    Words go through the library together, with a control character between
    them that has a single id of its own.
    """

    MARK = "\x01"

    def __init__(self, content: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark shares out the cores
        self.library = Tokenizer.from_str(content)
        self.mark_id, = self._library_ids(self.MARK)
        # The library takes long over a new word, so more of them are kept.
        self.known = WordIds(self._word_ids, characters=8_000_000)

    def _library_ids(self, text: str) -> list[int]:
        return self.library.encode(text, add_special_tokens=False).ids

    def _word_ids(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        marked = [at for at, word in enumerate(words) if self.MARK in word]
        plain = ["" if self.MARK in word else word for word in words]
        parts = self.library.encode_batch_fast(
            [f" {self.MARK} ".join([*plain[at:at + 500], ""]) for at in range(0, len(plain), 500)],
            add_special_tokens=False)
        flat = np.concatenate([np.array(part.ids, np.int64) for part in parts])
        ends = np.flatnonzero(flat == self.mark_id)
        start = np.append(0, ends[:-1] + 1)
        length = ends - start
        for at in marked:
            ids = self._library_ids(words[at])
            start[at], length[at] = len(flat), len(ids)
            flat = np.append(flat, ids)
        return flat, start, length

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and where each text's ids begin and end."""
        return self.known.encode([WORDS(text or "") for text in texts])


@functools.lru_cache(maxsize=2)
def load_tokenizer(content: str) -> WordTokenizer:
    """The tokenizer of a file's content, kept with its known words by each Python worker."""
    return WordTokenizer(content)


def encode_words(df: DataFrame, tokenizer_file: str, end_id: int, text: str = "text",
                 record: str = "record") -> DataFrame:
    """Add ``n_tokens`` and ``record``: the packed ids of each text and ``end_id``.

    A null text is empty.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        content = df.sparkSession.sparkContext.broadcast(file.read())
    added = StructType().add("n_tokens", "long", False).add(record, "binary", False)

    def compute(texts: pa.Array) -> list[pa.Array]:
        ids, bounds = load_tokenizer(content.value).encode(texts.to_pylist())
        rows = [pack_ids(np.append(ids[a:b], end_id)) for a, b in zip(bounds, bounds[1:])]
        return [pa.array(np.diff(bounds) + 1), pa.array(rows, pa.binary())]

    return add_columns(df, text, added, compute)


def _number_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add the file's number and the number of ids before each document in it."""
    before, part = 0, TaskContext.get().partitionId()
    for batch in batches:
        ends = before + np.cumsum(batch.column("n_tokens").to_numpy())
        starts = ends - batch.column("n_tokens").to_numpy()
        before = int(ends[-1]) if len(ends) else before
        yield pa.RecordBatch.from_arrays(
            [*batch.columns, pa.array(np.full(len(ends), part, np.int32)), pa.array(starts)],
            [*batch.schema.names, "file", "start_in_file"])


def write_token_files(documents: DataFrame, folder: str, tokenizer_file: str, end_id: int) -> None:
    """Write the ids of doc_id and text in ascending doc_id order below ``folder``.

    The documents are cut into even ranges by the quantiles of their ids, one for
    each file. Documents with the same id lie together; those with a null id
    come first.
    """
    spark = documents.sparkSession
    files = int(spark.conf.get("spark.sql.shuffle.partitions"))
    shares = [n / files for n in range(1, files)] or [0.5]
    cuts = documents.agg(F.percentile_approx("doc_id", shares, 10_000)).first()[0] or []
    cuts = sorted(set(cuts))
    place = F.lit(0) if not cuts else F.coalesce(
        F.size(F.filter(F.array(*map(F.lit, cuts)), lambda cut: cut < F.col("doc_id"))), F.lit(0))
    records = encode_words(documents.select("doc_id", "text"), tokenizer_file, end_id).drop("text")
    (records.repartitionById(len(cuts) + 1, place.cast("int")).sortWithinPartitions("doc_id")
     .mapInArrow(_number_ids, "doc_id long, n_tokens long, record binary, file int, start_in_file long")
     .write.parquet(f"{folder}/records"))
    (spark.read.parquet(f"{folder}/records").groupBy("file").agg(F.sum("n_tokens").alias("n_tokens"))
     .withColumn("start", F.coalesce(F.sum("n_tokens").over(
         Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
     .coalesce(1).write.parquet(f"{folder}/index"))


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """(doc_id, start, n_tokens, record); start counts the ids of all documents before."""
    # The index has one row for each file.
    index = spark.read.parquet(f"{folder}/index").select("file", F.col("start").alias("_start"))
    return spark.read.parquet(f"{folder}/records").join(F.broadcast(index), "file").select(
        "doc_id", (F.col("_start") + F.col("start_in_file")).alias("start"), "n_tokens", "record")


def unpack_records(df: DataFrame, record: str = "record", ids: str = "ids") -> DataFrame:
    """Add ``ids``, the token ids of each record."""
    added = StructType([StructField(ids, ArrayType(LongType(), False), False)])

    def compute(records: pa.Array) -> list[pa.Array]:
        return [pa.array([unpack_ids(content).astype(np.int64) for content in records.to_pylist()],
                         pa.list_(pa.field("element", pa.int64(), False)))]

    return add_columns(df, record, added, compute)
