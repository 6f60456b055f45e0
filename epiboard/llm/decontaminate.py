"""Benchmark passages in training text, found with a suffix automaton.

The words of all benchmark items make one generalised suffix automaton. Each
document streams through it while the length of the longest match that ends at
the current word is tracked. A match of a whole window (so many consecutive
words of an item, or all words of a shorter one) marks its words.
"""

from __future__ import annotations

import functools
import pickle
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, IntegerType, LongType, StringType, StructField,
                               StructType)

from epiboard.llm.columns import add_columns

WINDOW = 10
# Words of benchmark items in one automaton, which every task holds in memory.
AUTOMATON_WORDS = 200_000
# A to Z become a to z; all other ASCII but a to z and 0 to 9 parts words.
TO_WORDS = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127
                 else 32 for c in range(256))
WORD = re.compile("[0-9A-Za-z\x80-\U0010ffff]+")


def split_words(text: str | None) -> list[bytes]:
    """The normalised words of a text, in UTF-8."""
    return (text or "").encode().translate(TO_WORDS).split()


class ItemAutomaton:
    """Suffix automaton of the words of benchmark items."""

    def __init__(self, items: list[list[bytes]], window: int):
        self.window = window
        self.word: dict[bytes, int] = {}
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        numbered = [[self.word.setdefault(w, len(self.word) + 1) for w in words] for words in items]
        for words in numbered:
            last = 0
            for word in words:
                last = self._extend(last, word)
        self.least = min([window, *(len(words) for words in numbered if words)])
        # Items by the state of their windows, and the next state up the links
        # at which a short item ends.
        self.items: list[list[int]] = [[] for _ in self.next]
        short = [False] * len(self.next)
        for item, words in enumerate(numbered):
            size = min(window, len(words))
            for state, length in self.follow(words):
                if length >= size > 0:
                    state = self._cut(state, size)
                    if item not in self.items[state][-1:]:
                        self.items[state].append(item)
                    short[state] = short[state] or size < window
        self.short = [0] * len(self.next)
        for state in sorted(range(1, len(self.next)), key=self.length.__getitem__):
            self.short[state] = state if short[state] else self.short[self.link[state]]

    def _extend(self, last: int, word: int) -> int:
        if word in self.next[last]:
            found = self.next[last][word]
            if self.length[found] == self.length[last] + 1:
                return found
            return self._split(last, word, found)
        state = self._add(self.length[last] + 1, {})
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = state
            last = self.link[last]
        if last >= 0:
            found = self.next[last][word]
            if self.length[found] != self.length[last] + 1:
                found = self._split(last, word, found)
            self.link[state] = found
        return state

    def _add(self, length: int, following: dict[int, int], link: int = 0) -> int:
        self.next.append(following)
        self.link.append(link)
        self.length.append(length)
        return len(self.next) - 1

    def _split(self, last: int, word: int, found: int) -> int:
        part = self._add(self.length[last] + 1, dict(self.next[found]), self.link[found])
        self.link[found] = part
        while last >= 0 and self.next[last].get(word) == found:
            self.next[last][word] = part
            last = self.link[last]
        return part

    def _cut(self, state: int, size: int) -> int:
        """The state of the last ``size`` words of a match that ends in ``state``."""
        while self.length[self.link[state]] >= size:
            state = self.link[state]
        return state

    def follow(self, words: list[int]) -> Iterator[tuple[int, int]]:
        """State and length of the longest match that ends at each word."""
        state = length = 0
        for word in words:
            while state and word not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            if word in self.next[state]:
                state = self.next[state][word]
                length += 1
            yield state, length

    def search(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[int]]:
        """Matched spans of words (start, end), merged, and the items they hold."""
        known = np.fromiter((self.word.get(w, 0) for w in words), np.int64, len(words))
        edges = np.flatnonzero(np.diff(known > 0, prepend=False, append=False)).reshape(-1, 2)
        spans: list[tuple[int, int]] = []
        items: set[int] = set()
        for begin, end in edges[edges[:, 1] - edges[:, 0] >= self.least].tolist():
            for at, (state, length) in enumerate(self.follow(known[begin:end].tolist()), begin + 1):
                reach = 0
                if length >= self.window:
                    reach = length
                    items.update(self.items[self._cut(state, self.window)])
                # Short items end here if they are suffixes of the match.
                state = self.short[state]
                while state:
                    if self.length[state] <= length:
                        reach = max(reach, self.length[state])
                        items.update(self.items[state])
                    state = self.short[self.link[state]]
                if reach:
                    start = at - reach
                    while spans and spans[-1][1] >= start:
                        start = min(start, spans.pop()[0])
                    spans.append((start, at))
        return spans, items


def _item_blocks(benchmark: DataFrame, item_id: str, text: str) -> Iterator[list[tuple]]:
    """The benchmark's rows in blocks of at most AUTOMATON_WORDS words or one item."""
    rows = benchmark.select(F.col(item_id).cast("string"), text).distinct()
    block, size = [], 0
    for name, content in rows.toLocalIterator():
        words = split_words(content)
        if block and size + len(words) > AUTOMATON_WORDS:
            yield block
            block, size = [], 0
        block.append((name, words))
        size += len(words)
    yield block


def find_benchmark_text(df: DataFrame, benchmark: DataFrame, text: str = "text",
                        item_id: str = "item_id", item_text: str = "text",
                        window: int = WINDOW, cut: str | None = None) -> DataFrame:
    """Add ``n_words``, ``hit_spans`` and ``item_ids`` to each document.

    hit_spans are the stretches of words (start, end; from 0, end excluded)
    that lie in an occurrence of a benchmark window; item_ids are the items
    found there, as sorted strings. ``cut`` names a further column for the text
    without those stretches. A null text has no words. An item without
    words matches nothing; one without an id marks words but is not listed.

    A benchmark beyond AUTOMATON_WORDS is searched in blocks of items, one pass
    of the documents' tasks for all of them.
    """
    context = df.sparkSession.sparkContext
    blocks = [context.broadcast(pickle.dumps(block)) for block in _item_blocks(benchmark, item_id, item_text)]
    span = StructType([StructField("start", IntegerType(), False),
                       StructField("end", IntegerType(), False)])
    added = StructType([StructField("n_words", LongType(), False),
                        StructField("hit_spans", ArrayType(span, False), False),
                        StructField("item_ids", ArrayType(StringType(), False), False)])

    if cut:
        added.add(cut, StringType())

    def compute(column: pa.Array) -> list[pa.Array]:
        texts = column.to_pylist()
        parts = list(map(split_words, texts))
        spans: list[list] = [[] for _ in parts]
        names: list[set] = [set() for _ in parts]
        for block in blocks:
            items, automaton = _automaton(block.value, window)
            for row, words in enumerate(parts):
                found, which = automaton.search(words)
                spans[row] += found
                names[row].update(items[item] for item in which)
        merged = [_merge(found) if len(blocks) > 1 else found for found in spans]
        kind = pa.struct([pa.field("start", pa.int32(), False), pa.field("end", pa.int32(), False)])
        result = [pa.array([len(part) for part in parts], pa.int64()),
                  pa.array([[{"start": a, "end": b} for a, b in found] for found in merged],
                           pa.list_(pa.field("element", kind, False))),
                  pa.array([sorted(found - {None}) for found in names],
                           pa.list_(pa.field("element", pa.string(), False)))]
        return result + [pa.array(map(_without, texts, merged), pa.string())] * bool(cut)

    return add_columns(df, text, added, compute)


@functools.lru_cache(maxsize=2)
def _automaton(content: bytes, window: int) -> tuple[list[str | None], ItemAutomaton]:
    """Item ids and automaton of a pickled block, built once in each Python worker."""
    block = pickle.loads(content)
    return [name for name, _ in block], ItemAutomaton([words for _, words in block], window)


def _merge(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged


def _without(text: str | None, spans: list[tuple[int, int]]) -> str | None:
    if not spans:
        return text
    words = [match.span() for match in WORD.finditer(text)]
    kept, last = [], 0
    for start, end in spans:
        kept.append(text[last:words[start][0]])
        last = words[end - 1][1]
    return "".join(kept) + text[last:]


def remove_benchmark_text(df: DataFrame, benchmark: DataFrame, text: str = "text",
                          window: int = WINDOW, coverage: float = 0.5) -> DataFrame:
    """``df`` with benchmark passages cut out of its texts.

    Documents that benchmark passages cover to more than ``coverage`` of their
    words are dropped; documents without any stay as they are.
    """
    own = df.select(F.struct(*df.columns).alias("_row"), F.col(text).alias("_whole"))
    found = find_benchmark_text(own, benchmark, "_whole", window=window, cut="_clean")
    hits = F.aggregate("hit_spans", F.lit(0).cast("long"), lambda n, x: n + x["end"] - x["start"])
    return (found.filter(hits <= coverage * F.col("n_words"))
            .select(*(F.col("_clean").alias(name) if name == text else F.col("_row")[name].alias(name)
                      for name in df.columns)))
