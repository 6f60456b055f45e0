"""Toxic text, by a linear classifier over character n-grams.

Each n-gram counts by its naive Bayes log-count ratio between toxic and clean
training texts, and logistic regression then weighs those scaled features, all of
them. An n-gram's value in a text is the number of distinct words that hold it, over
the root of the text's number of distinct words. So a text's score is a sum over its
distinct words, and a Python worker works out each word once.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from epiboard.llm.columns import KnownWords, add_columns

WORDS = re.compile(r"\w+").findall
GRAM_LENGTHS = (3, 4, 5)
BUCKET_BITS = 18
# Labelled texts that the classifier is fitted on, at most.
TRAINING_ROWS = 20_000
# Ridge penalty on the weights of the scaled n-grams.
PENALTY = 0.01


def word_grams(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams of words, hashed: each one's word number and bucket."""
    marked = "".join(f"\x02{word}\x03" for word in words)
    codes = np.frombuffer(marked.encode("utf-32-le"), "<u4").astype(np.uint64)
    owner = np.repeat(np.arange(len(words)), [len(word) + 2 for word in words])
    found = []
    for length in GRAM_LENGTHS:
        count = max(0, len(codes) - length + 1)
        value = np.full(count, length, np.uint64)
        for at in range(length):
            value = value * np.uint64(0x100000001B3) + codes[at:at + count]
        value ^= value >> np.uint64(29)
        value *= np.uint64(0x9E3779B97F4A7C15)
        inside = owner[:count] == owner[length - 1:]
        found.append((owner[:count][inside],
                      (value[inside] >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)))
    return np.concatenate([x for x, _ in found]), np.concatenate([x for _, x in found])


@dataclass
class ToxicityModel:
    """Weight of each hashed n-gram, log-count ratio included, and the bias."""

    weights: np.ndarray
    bias: float


def distinct_words(text: str | None) -> set[str]:
    return set(WORDS((text or "").lower()))


def _word_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct words of each labelled text."""
    for batch in batches:
        yield pa.RecordBatch.from_arrays(
            [pa.array([sorted(distinct_words(text)) for text in batch.column("text").to_pylist()],
                      pa.list_(pa.string())), batch.column("toxic")], ["words", "toxic"])


class TrainingTexts:
    """n-grams of training texts as sparse matrices: texts by words, and words by n-grams.

    Words are taken in parts, which keeps the memory for their n-grams small.
    """

    def __init__(self, words: pa.ListArray, part: int = 50_000):
        self.counts = pc.list_value_length(words).to_numpy(zero_copy_only=False)
        coded = words.flatten().dictionary_encode()
        self.word = coded.indices.to_numpy().copy()
        self.text = np.repeat(np.arange(len(self.counts), dtype=np.int32), self.counts)
        self.scale = 1 / np.sqrt(np.maximum(self.counts, 1))
        self.words = len(coded.dictionary)
        # For each part, its n-grams in the order of its words, and how many each word has.
        self.parts = []
        for start in range(0, self.words, part):
            owner, bucket = word_grams(coded.dictionary.slice(start, part).to_pylist())
            self.parts.append((bucket[np.argsort(owner, kind="stable")].astype(np.int32), np.bincount(owner)))

    def sums(self, weights: np.ndarray) -> np.ndarray:
        """Each text's sum of the weights of its n-grams."""
        by_word = np.concatenate([np.zeros(0), *(np.add.reduceat(weights[bucket], np.cumsum(many) - many)
                                                 for bucket, many in self.parts)])
        return np.bincount(self.text, by_word[self.word], len(self.counts)) * self.scale

    def gathered(self, values: np.ndarray) -> np.ndarray:
        """Each n-gram's sum of the values of its texts."""
        by_word, total, start = np.bincount(self.word, values[self.text], self.words), np.zeros(1 << BUCKET_BITS), 0
        for bucket, many in self.parts:
            total += np.bincount(bucket, np.repeat(by_word[start:start + len(many)], many), len(total))
            start += len(many)
        return total


def _solve(product: Callable[[np.ndarray], np.ndarray], goal: np.ndarray, steps: int = 30) -> np.ndarray:
    """x with product(x) close to ``goal``, by conjugate gradients."""
    found, rest, along = np.zeros_like(goal), goal, goal
    size = first = rest @ rest
    for _ in range(steps):
        if size <= 1e-2 * first:
            break
        image = product(along)
        step = size / (along @ image)
        found, rest = found + step * along, rest - step * image
        along, size = rest + (rest @ rest) / size * along, rest @ rest
    return found


def _fit(texts: TrainingTexts, ratio: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Logistic regression on the scaled n-grams, by Newton steps; the bias comes last.

    Both classes weigh the same, however rare one is.
    """
    share = np.where(toxic == 1, 1, toxic.sum() / (len(toxic) - toxic.sum()))
    share *= len(toxic) / share.sum()
    ridge = np.append(np.full(len(ratio), PENALTY), 1e-6)
    value = lambda weights: texts.sums(ratio * weights[:-1]) + weights[-1]
    slope = lambda values: np.append(ratio * texts.gathered(values * texts.scale), values.sum())

    def loss(weights: np.ndarray, total: np.ndarray) -> float:
        return share @ (np.logaddexp(0, total) - toxic * total) + ridge @ weights ** 2 / 2

    weights = np.zeros(len(ratio) + 1)
    total = value(weights)
    for _ in range(15):
        chance = 1 / (1 + np.exp(-total))
        curve = share * chance * (1 - chance)
        step = _solve(lambda x: slope(curve * value(x)) + ridge * x,
                      slope(share * (toxic - chance)) - ridge * weights)
        change, before = value(step), loss(weights, total)
        while loss(weights + step, total + change) > before and np.abs(change).max() > 1e-3:
            step, change = step / 2, change / 2
        weights, total = weights + step, total + change
        if np.abs(change).max() < 1e-2:
            break
    return weights


def train_toxicity(documents: DataFrame, labels: DataFrame,
                   rows: int = TRAINING_ROWS) -> ToxicityModel:
    """Fit the classifier on texts of ``documents`` with a ``toxic`` label of 0 or 1.

    ``labels`` has doc_id and toxic. With more than ``rows`` labels, those whose
    ids hash lowest are used, so the sample is small enough to broadcast, and its distinct
    words to be fitted on in one process. Labels that are null are left out; of repeated ones,
    1 counts. Without labels of both kinds every score is
    their share, or one half if there are none.
    """
    sample = (labels.filter("toxic IN (0, 1) AND doc_id IS NOT NULL")
              .groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))
    found = (documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
             .mapInArrow(_word_lists, "words array<string>, toxic int").toArrow())
    toxic, words = found.column("toxic").to_numpy().astype(np.float64), found.column("words")
    del found
    weights = np.zeros(1 << BUCKET_BITS, np.float32)
    if not 0 < toxic.sum() < len(toxic):
        share = (toxic.sum() + 0.5) / (len(toxic) + 1)
        return ToxicityModel(weights, float(np.log(share / (1 - share))))
    texts = TrainingTexts(words.combine_chunks())
    del words
    pa.default_memory_pool().release_unused()
    counts = [texts.gathered((toxic == label) * 1.0) for label in (0, 1)]
    ratio = np.log((counts[1] + 1) / (counts[1] + 1).sum()) - np.log((counts[0] + 1) / (counts[0] + 1).sum())
    coefficients = _fit(texts, ratio, toxic)
    return ToxicityModel((coefficients[:-1] * ratio).astype(np.float32), float(coefficients[-1]))


def score_toxicity(df: DataFrame, model: ToxicityModel, text: str = "text",
                   score: str = "score") -> DataFrame:
    """Add ``score``, from 0 to 1: how likely each whole text is toxic.

    Null and empty texts get the score of a text without words.
    """
    shared = df.sparkSession.sparkContext.broadcast(model)
    known = KnownWords()

    def compute(texts: pa.Array) -> list[pa.Array]:
        weights, bias = shared.value.weights, shared.value.bias
        known.make_room()
        parts = list(map(distinct_words, texts.to_pylist()))
        if new := list(set().union(*parts) - known.keys()):
            owner, bucket = word_grams(new)
            known.learn(new, np.bincount(owner, weights[bucket], len(new)).tolist())
        total = np.array([sum(sorted(map(known.__getitem__, words))) / max(1, len(words)) ** 0.5
                          for words in parts]) + bias
        return [pa.array(1 / (1 + np.exp(-np.clip(total, -700, 700))))]

    return add_columns(df, text, StructType([StructField(score, DoubleType(), False)]), compute)


def drop_toxic(df: DataFrame, model: ToxicityModel, text: str = "text",
               threshold: float = 0.7) -> DataFrame:
    """``df`` without the texts whose score is ``threshold`` or more."""
    return (score_toxicity(df, model, text, "_toxic_score")
            .filter(F.col("_toxic_score") < threshold).drop("_toxic_score"))
