"""Nearest neighbours of vectors along shifted Hilbert curves.

Each curve orders all vectors by the Hilbert key of their projection to a few
dimensions, turned and shifted anew, so that near vectors tend to stand near
each other in some ordering. Spark partitions each ordering by ranges of the
key. A query is compared with the vectors in the key ranges around its own; the
best of all curves are merged and ranked by the exact inner product.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Orderings, and dimensions and bits of their projections.
CURVES, DIMS, BITS = 4, 4, 8
# Each ordering is cut into SLICES equal ranges of the key, and a query visits its
# own and REACH on either side. Vectors without clusters need such wide windows.
SLICES, REACH = 8, 2
# Rows that one task compares at once: vectors of a range, and queries.
VECTOR_ROWS, QUERY_ROWS = 16_384, 4_096
# Low bits that part vectors with one key, as copies have.
SPREAD = 20


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Positions along the Hilbert curve of grid cells, one row of coordinates each.

    Coordinates are integers from 0 to 2**bits - 1; rows times bits is at most 62.
    """
    axes = cells.astype(np.int64).T.copy()
    dims = len(axes)
    for level in range(bits - 1, 0, -1):
        bit, low = 1 << level, (1 << level) - 1
        for axis in range(dims):
            turned = (axes[axis] & bit) > 0
            swap = np.where(turned, 0, (axes[0] ^ axes[axis]) & low)
            axes[0] ^= np.where(turned, low, swap)
            axes[axis] ^= swap
    for axis in range(1, dims):
        axes[axis] ^= axes[axis - 1]
    flip = np.zeros_like(axes[0])
    for level in range(bits - 1, 0, -1):
        flip ^= np.where(axes[-1] & (1 << level), (1 << level) - 1, 0)
    axes ^= flip
    keys = np.zeros_like(axes[0])
    for level in range(bits - 1, -1, -1):
        for axis in range(dims):
            keys = keys << 1 | axes[axis] >> level & 1
    return keys


def _curve_keys(points: np.ndarray, names: np.ndarray) -> np.ndarray:
    """The keys of unit vectors on every curve, one row for each vector."""
    spread = (names.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - SPREAD)
    keys = []
    for curve in range(CURVES):
        dice = np.random.default_rng(curve)
        turn = np.linalg.qr(dice.normal(size=(points.shape[1],) * 2))[0][:, :DIMS]
        # About even shares of [0, 1] for vectors of all directions, then the shift.
        even = 1 / (1 + np.exp(-1.7 * np.sqrt(points.shape[1]) * (points @ turn)))
        cells = (0.75 * even + 0.25 * dice.random(turn.shape[1])) * (1 << BITS)
        keys.append(hilbert_keys(cells.astype(np.int64), BITS) << SPREAD | spread.astype(np.int64))
    return np.stack(keys, axis=1)


def _add_keys(vectors: DataFrame, size: int, longest: float) -> DataFrame:
    """Add each vector's keys as a candidate and as a query.

    One more dimension evens out the lengths, so that the candidates with the
    largest inner product are those in the direction nearest to the query's.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = batch.column("vec_id").to_numpy()
            points = batch.column("vector").flatten().to_numpy().astype(float).reshape(-1, size)
            length = np.linalg.norm(points, axis=1, keepdims=True)
            rest = np.sqrt(np.clip(1 - (length / longest) ** 2, 0, None))
            columns = [np.hstack([points / longest, rest]), np.hstack([points / length, 0 * rest])]
            keys = [pa.FixedSizeListArray.from_arrays(pa.array(_curve_keys(x, names).ravel()), CURVES)
                    .cast(pa.list_(pa.int64())) for x in columns]
            yield pa.RecordBatch.from_arrays([*batch.columns, *keys],
                                             ["vec_id", "vector", "keys", "query_keys"])

    return vectors.mapInArrow(run, "vec_id long, vector array<double>, keys array<long>, "
                                   "query_keys array<long>")


def _places(keys: str, cuts: list[list[int]]) -> Column:
    """One row for each curve, with the slice that the vector's key falls into."""
    return F.explode(F.array(*(
        F.struct(F.lit(curve).alias("curve"),
                 F.size(F.filter(F.array(*map(F.lit, ends)),
                                 lambda end, key=F.col(keys)[curve]: end < key)).alias("slice"))
        for curve, ends in enumerate(cuts))))


def _best_of_group(count: int):
    def compare(table: pa.Table) -> pa.Table:
        names = table.column("vec_id").to_numpy()
        asks = table.column("asks").to_numpy()
        vectors = table.column("vector").combine_chunks().flatten().to_numpy()
        vectors = vectors.reshape(len(names), -1)
        own, others = names[~asks], vectors[~asks]
        found: list[tuple] = []
        for query, vector in zip(names[asks], vectors[asks]):
            rough = others @ vector
            rough[own == query] = -np.inf
            least = np.partition(rough, -count)[-count] if len(rough) > count else -np.inf
            # Rounding differs within a product, so near ties are scored alike.
            near = np.flatnonzero((rough >= least - 1e-9 * max(1, abs(least))) & (own != query))
            exact = (others[near] * vector).sum(axis=1)
            best = np.lexsort((own[near], -exact))[:count]
            found.append((np.full(len(best), query), own[near][best], exact[best]))
        columns = [np.concatenate(x) for x in zip(*found)] or [[], [], []]
        return pa.table([pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()),
                         pa.array(columns[2], pa.float64())], ["query_id", "vec_id", "score"])

    return compare


def nearest_vectors(vectors: DataFrame, queries: Column, count: int = 20) -> DataFrame:
    """The ``count`` vectors found with the largest inner product for each query.

    ``vectors`` has vec_id (an integer) and vector; ``queries`` is a condition on
    vec_id. Returns query_id, rank (from 1), vec_id and score, the exact inner
    product; ties go to the smaller vec_id. A vector is not its own neighbour.

    Vectors that are null, zero or hold a null or non-finite component take no
    part, nor do those of another length than most and those without an id.
    """
    parts = F.col("vector")
    sound = (F.forall(parts, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
             & F.exists(parts, lambda x: x != 0))
    vectors = vectors.select(F.col("vec_id").cast("long"), parts.cast("array<double>")).filter(
        F.col("vec_id").isNotNull() & sound)
    size = vectors.agg(F.mode(F.size("vector"), True)).first()[0] or 0
    vectors = vectors.filter(F.size("vector") == size)
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    total, asked, longest = vectors.agg(F.count(F.lit(1)), F.count_if(queries), F.max(length)).first()
    keyed = _add_keys(vectors, size, longest or 1.0)
    shares = [n / SLICES for n in range(1, SLICES)]
    cuts = keyed.agg(*(F.percentile_approx(F.col("keys")[curve], shares)
                       for curve in range(CURVES))).first()
    cuts = [ends or [0] for ends in cuts]
    vector_blocks = total // (SLICES * VECTOR_ROWS) + 1
    query_blocks = asked * (2 * REACH + 1) // (SLICES * QUERY_ROWS) + 1

    def block(count: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(count)).cast("int")

    def every(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    candidates = (keyed.select("vec_id", "vector", F.lit(False).alias("asks"),
                               _places("keys", cuts).alias("at"))
                  .select("vec_id", "vector", "asks", "at.curve", "at.slice",
                          block(vector_blocks).alias("vectors"), every(query_blocks).alias("queries")))
    first = F.greatest(F.lit(0), F.least(F.col("at.slice") - REACH, F.lit(SLICES - 1 - 2 * REACH)))
    asking = (keyed.filter(queries)
              .select("vec_id", "vector", F.lit(True).alias("asks"),
                      _places("query_keys", cuts).alias("at"))
              .select("vec_id", "vector", "asks", "at.curve",
                      F.explode(F.sequence(first, first + 2 * REACH)).alias("slice"),
                      block(query_blocks).alias("queries"))
              .select("vec_id", "vector", "asks", "curve", "slice",
                      every(vector_blocks).alias("vectors"), "queries"))
    found = (candidates.union(asking).groupBy("curve", "slice", "vectors", "queries")
             .applyInArrow(_best_of_group(count), "query_id long, vec_id long, score double")
             .distinct())
    # A query has at most ``count`` rows from each group that it visited.
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= count)
            .select("query_id", "rank", "vec_id", "score"))
