"""Documents resampled to resemble a target text, by importance.

Two generative models of hashed word n-grams are counted, one of the target and
one of the raw text. A document's log importance weight is the sum of the log
ratios of its n-grams. Adding Gumbel noise and keeping the largest values draws
documents without replacement in proportion to their weights.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from epiboard.llm.columns import KnownWords, add_columns, text_slices
from epiboard.session import shared_dir

BUCKETS = 10_000
# Words and runs of signs; their case counts, as it tells headings from prose.
WORDS = re.compile(r"\w+|[^\w\s]+").findall


def gram_buckets(texts: list[str | None], known: KnownWords) -> tuple[np.ndarray, np.ndarray]:
    """Hashed words and word pairs of all texts, and the text each belongs to."""
    known.make_room()
    parts = [WORDS(text or "") for text in texts]
    words = [word for part in parts for word in part]
    if new := list(set(words) - known.keys()):
        known.learn(new, [crc32(word.encode()) for word in new])
    single = np.fromiter(map(known.__getitem__, words), np.uint64, len(words))
    owner = np.repeat(np.arange(len(texts)), list(map(len, parts)))
    pair = (single[:-1] * np.uint64(0x9E3779B97F4A7C15)) ^ single[1:]
    pair = ((pair * np.uint64(0xC2B2AE3D27D4EB4F)) >> np.uint64(32))[owner[:-1] == owner[1:]]
    buckets = np.concatenate([single, pair]) % np.uint64(BUCKETS)
    return buckets.astype(np.int64), np.concatenate([owner, owner[:-1][owner[:-1] == owner[1:]]])


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each n-gram stands in all texts, and in those of the target."""
    total, known = np.zeros((2, BUCKETS), np.int64), KnownWords()
    for batch in batches:
        for part in text_slices(batch, "text"):
            buckets, owner = gram_buckets(part.column("text").to_pylist(), known)
            wanted = part.column("target").to_numpy(zero_copy_only=False)[owner]
            total += [np.bincount(buckets, minlength=BUCKETS),
                      np.bincount(buckets[wanted], minlength=BUCKETS)]
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(BUCKETS)), *map(pa.array, total)],
                                     ["bucket", "raw", "target"])


def gram_models(texts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Log probability of each hashed n-gram in the target text and in all text.

    ``texts`` has the columns text and target, which is true for rows of the target;
    null is false.
    """
    counts = (texts.select("text", F.coalesce("target", F.lit(False)).alias("target"))
              .mapInArrow(_count, "bucket long, raw long, target long")
              .groupBy("bucket").agg(F.sum("raw").alias("raw"), F.sum("target").alias("target")).toPandas())
    models = []
    for name in ("target", "raw"):
        many = np.ones(BUCKETS)
        many[counts["bucket"].to_numpy(int)] += counts[name].to_numpy(int)
        models.append(np.log(many / many.sum()))
    return models[0], models[1]


def add_importance(df: DataFrame, target: np.ndarray, raw: np.ndarray, text: str = "text",
                   weight: str = "log_weight") -> DataFrame:
    """Add ``weight``: the log ratio of target and raw text; 0 without words."""
    ratio = df.sparkSession.sparkContext.broadcast(target - raw)
    known = KnownWords()

    def compute(texts: pa.Array) -> list[pa.Array]:
        buckets, owner = gram_buckets(texts.to_pylist(), known)
        return [pa.array(np.bincount(owner, ratio.value[buckets], len(texts)), pa.float64())]

    return add_columns(df, text, StructType([StructField(weight, DoubleType(), False)]), compute)


def _least_of_largest(values: DataFrame, count: int) -> float:
    """The value that ``count`` rows reach or exceed, from counts in ever finer ranges."""
    low, high = values.agg(F.min("value"), F.max("value")).first()
    while low < high:
        step = (high - low) / 1000
        place = F.least(F.floor((F.col("value") - low) / step), F.lit(999))
        found = (values.filter(F.col("value").between(low, high)).groupBy(place.alias("place"))
                 .agg(F.count(F.lit(1)).alias("many"), F.min("value").alias("low"),
                      F.max("value").alias("high")).orderBy(F.desc("place")).collect())
        for row in found:
            if count <= row["many"]:
                break
            count -= row["many"]
        low, high = row["low"], row["high"]
    return low


def resample(df: DataFrame, count: int, doc_id: str = "doc_id", weight: str = "log_weight",
             seed: int = 42) -> DataFrame:
    """Draw ``count`` rows without replacement in proportion to exp(``weight``).

    The noise depends on the id and the seed only, so a second run draws the
    same rows. Rows with one id have the same noise; rows that tie for the last
    place all stay. With ``count`` rows or fewer, all stay.
    """
    shared_dir(df.sparkSession)
    even = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), doc_id), 11) + 0.5) / float(1 << 53)
    drawn = df.withColumn("_drawn", F.col(weight) - F.log(-F.log(even))).checkpoint()
    if count <= 0:
        return drawn.limit(0).drop("_drawn")
    if drawn.count() > count:
        least = _least_of_largest(drawn.select(F.col("_drawn").alias("value")), count)
        drawn = drawn.filter(F.col("_drawn") >= least)
    return drawn.drop("_drawn")
