"""Near-duplicate documents by SimHash fingerprints.

Fingerprints are cut into blocks. Two fingerprints that differ in at most
``distance`` bits leave at least two of ``distance + 2`` blocks equal, so
joining on every pair of blocks finds all of them; the distance of each pair
found is then counted. Copies share one fingerprint and take part once.

Where many fingerprints crowd the same two blocks, comparing each with each
would grow with the square of the crowd. Those look up their links through
shared neighbours instead: two fingerprints are close exactly if turning a few
bits of either gives the same value.
"""

from __future__ import annotations

from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType
from xxhash import xxh64_intdigest

from epiboard.llm.columns import add_columns
from epiboard.llm.components import connected_components
from epiboard.session import shared_dir

SEED = 42
# Fingerprints in one pair of blocks that are still compared with each other.
CROWD = 64


def fingerprint(text: str | None, words: int) -> int:
    """The 64 majority bits of a text's shingle hashes; 0 for a text without words."""
    found = (text or "").encode().lower().split()
    if not found:
        return 0
    if len(found) < words:
        shingles, count = [b" ".join(found)], 1
    else:
        shingles = map(b" ".join, zip(*(found[i:] for i in range(words))))
        count = len(found) - words + 1
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), "<u8", count)
    ones = np.zeros(64, np.int64)
    for part in np.array_split(hashes, count // 65536 + 1):
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1,
                              bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > count, bitorder="little").view("<i8")[0])


def add_fingerprints(df: DataFrame, text: str = "text", words: int = 3,
                     name: str = "fingerprint") -> DataFrame:
    """Add the SimHash of each whole text over shingles of so many words.

    A to Z are lower-cased and words end at ASCII white space. A shorter text
    is one shingle; a null text or one without words has fingerprint 0.
    """
    added = StructType([StructField(name, LongType(), False)])

    def compute(texts: pa.Array) -> list[pa.Array]:
        return [pa.array([fingerprint(text, words) for text in texts.to_pylist()], pa.int64())]

    return add_columns(df, text, added, compute)


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def _block_keys(distance: int) -> F.Column:
    """One (slot, key) for each pair of blocks of the column ``fingerprint``."""
    edges = [64 * i // (distance + 2) for i in range(distance + 3)]
    masks = [_signed((1 << high) - (1 << low)) for low, high in zip(edges, edges[1:])]
    return F.explode(F.array(*(
        F.struct(F.lit(slot).alias("slot"),
                 F.col("fingerprint").bitwiseAND(F.lit(one | other)).alias("key"))
        for slot, (one, other) in enumerate(combinations(masks, 2)))))


def _shared_neighbours(crowded: DataFrame, distance: int) -> DataFrame:
    """Links among fingerprints that meet in a value a few turned bits away."""
    near, far = distance // 2, (distance + 1) // 2
    flips = [(_signed(sum(1 << bit for bit in bits)), count)
             for count in range(far + 1) for bits in combinations(range(64), count)]
    turned = F.explode(F.array(*(F.struct(F.lit(mask).alias("mask"), F.lit(count).alias("count"))
                                 for mask, count in flips)))
    # A value has only so many neighbours, which bounds each group.
    return (crowded.select("node", "fingerprint", turned.alias("flip"))
            .groupBy(F.col("fingerprint").bitwiseXOR(F.col("flip.mask")).alias("value"))
            .agg(F.min(F.when(F.col("flip.count") <= near, F.col("node"))).alias("a"),
                 F.collect_set("node").alias("nodes"))
            .filter(F.col("a").isNotNull() & (F.size("nodes") > 1))
            .select("a", F.explode("nodes").alias("b")))


def fingerprint_links(distinct: DataFrame, distance: int) -> DataFrame:
    """Links (a, b) that connect the same fingerprints as all close pairs do.

    ``distinct`` holds each fingerprint once, with its ``node``.
    """
    keys = distinct.select("node", "fingerprint", _block_keys(distance).alias("_k")).select(
        "node", "fingerprint", "_k.slot", "_k.key")
    shared = keys.groupBy("slot", "key").agg(F.count(F.lit(1)).alias("many")).filter("many > 1")
    keys = keys.join(shared, ["slot", "key"]).checkpoint()
    few = keys.filter(F.col("many") <= CROWD).drop("many")
    other = few.toDF("slot", "key", "b", "_other")
    apart = F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("_other")))
    pairs = (few.join(other, ["slot", "key"])
             .filter((F.col("node") < F.col("b")) & (apart <= distance))
             .select(F.col("node").alias("a"), "b"))
    crowded = keys.filter(F.col("many") > CROWD).select("node", "fingerprint").distinct()
    return pairs.union(_shared_neighbours(crowded, distance))


def near_duplicate_groups(df: DataFrame, doc_id: str = "doc_id", text: str = "text",
                          words: int = 3, distance: int = 2) -> DataFrame:
    """(doc_id, fingerprint, component_id) of every document.

    Documents link when their fingerprints differ in at most ``distance`` bits
    (0 to 3); component_id is the smallest id that links reach. Texts without
    words link with each other. Ids are integers; rows with a null id form no
    group and are left out.
    """
    return _grouped(df.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")), words, distance)


def _grouped(texts: DataFrame, words: int, distance: int) -> DataFrame:
    """``texts`` (doc_id, text and others) with the groups in place of the text."""
    if not 0 <= distance <= 3:
        raise ValueError("distance must be from 0 to 3 bits")
    shared_dir(texts.sparkSession)
    marked = add_fingerprints(texts.filter("doc_id IS NOT NULL"), "text", words).drop("text").checkpoint()
    # One id may stand on several texts, so the fingerprint is part of the node.
    distinct = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id")).select(
        "fingerprint", F.struct("doc_id", "fingerprint").alias("node")).checkpoint()
    groups = connected_components(fingerprint_links(distinct, distance), "a", "b")
    found = distinct.join(groups, "node", "left").select(
        "fingerprint", F.coalesce("component", "node")["doc_id"].alias("component_id"))
    return marked.join(found, "fingerprint").select(*marked.columns, "component_id")


def drop_near_duplicates(df: DataFrame, doc_id: str = "doc_id", text: str = "text",
                         words: int = 3, distance: int = 2) -> DataFrame:
    """``df`` with one document of each group of near duplicates: the smallest id.

    Rows with a null id are kept. If an id is repeated, each of its texts is judged
    by itself, and of the smallest id all rows stay.
    """
    keyed = df.select("*", F.xxhash64(text).alias("_version"))
    groups = _grouped(keyed.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"),
                                   F.col("_version").alias("_ver")), words, distance)
    others = groups.filter("doc_id != component_id").select(F.col("doc_id").alias("_doc"), "_ver").distinct()
    return keyed.join(others, (F.col(doc_id) == F.col("_doc")) & (F.col("_version") == F.col("_ver")),
                      "left_anti").select(df.columns)
