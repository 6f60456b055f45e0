"""Columns computed from a column of texts or ids in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

# Bytes of text or ids that a Python worker handles at once; a longer row comes alone.
SLICE_BYTES = 2 << 20
# Characters of distinct words about which a worker keeps what it has worked out.
KEPT_CHARACTERS = 3_000_000


class KnownWords(dict):
    """What a Python worker has worked out about words, within bounded memory."""

    characters = 0

    def learn(self, words: list[str], values: Iterable) -> None:
        self.update(zip(words, values))
        self.characters += sum(map(len, words))

    def make_room(self) -> None:
        """Start afresh once the words have grown too many."""
        if self.characters > KEPT_CHARACTERS:
            self.clear()
            self.characters = 0


class WordNumbers(dict):
    """Numbers words as they are looked up; ``new`` lists those not learnt yet."""

    def __init__(self):
        super().__init__()
        self.new: list[str] = []
        self.characters = 0

    def __missing__(self, word: str) -> int:
        number = self[word] = len(self)
        self.new.append(word)
        self.characters += len(word)
        return number


class WordIds:
    """Ids of texts put together from the ids of their words.

    ``learn`` gets distinct new words and returns ids in a row, and where each
    word's ids start and how many they are.
    """

    def __init__(self, learn: Callable[[list[str]], tuple[np.ndarray, np.ndarray, np.ndarray]],
                 characters: int = KEPT_CHARACTERS):
        self.learn, self.characters = learn, characters
        self._forget()

    def _forget(self) -> None:
        self.index = WordNumbers()
        self.flat = np.zeros(0, np.int32)
        self.start, self.length = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def encode(self, texts: list[list[str]]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, given as words, and where each text's ids begin and end."""
        if self.index.characters > self.characters:
            self._forget()
        counts = np.array(list(map(len, texts)), np.int64)
        which = np.fromiter(map(self.index.__getitem__, chain.from_iterable(texts)), np.int64,
                            int(counts.sum()))
        if self.index.new:
            flat, start, length = self.learn(self.index.new)
            self.index.new = []
            self.start = np.concatenate([self.start, start + len(self.flat)])
            self.length = np.concatenate([self.length, length])
            self.flat = np.concatenate([self.flat, flat.astype(np.int32)])
        length = self.length[which]
        ends = np.append(0, np.cumsum(length))
        ids = self.flat[np.repeat(self.start[which] - ends[:-1], length) + np.arange(ends[-1])]
        return ids, ends[np.append(0, np.cumsum(counts))]


def text_slices(batch: pa.RecordBatch, column: str) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that each part holds about SLICE_BYTES of the column."""
    values = batch.column(column)
    if pa.types.is_list(values.type):
        sizes = pc.multiply(pc.list_value_length(values), 4)
    else:
        sizes = pc.binary_length(values)
    sizes = pc.fill_null(sizes, 0).to_numpy(zero_copy_only=False)
    part = np.cumsum(sizes, dtype=np.int64) // SLICE_BYTES
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
    for start, end in zip(cuts, cuts[1:]):
        if end > start:
            yield batch.slice(start, end - start)


def add_columns(df: DataFrame, source: str, added: StructType,
                compute: Callable[[pa.Array], list[pa.Array]]) -> DataFrame:
    """``df`` with the ``added`` columns, computed from the column ``source``.

    ``compute`` gets the source column of some rows and returns one array for
    each added column. A column of ``df`` with the name of an added one is
    replaced.
    """
    kept = [field for field in df.schema if field.name not in added.names]
    names = [field.name for field in kept]
    schema = StructType(kept + list(added))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, source):
                columns = [part.column(name) for name in names]
                yield pa.RecordBatch.from_arrays(columns + compute(part.column(source)),
                                                 names=schema.names)

    return df.mapInArrow(run, schema)
