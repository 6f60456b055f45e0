"""Lines that recur across documents, found by their templates.

A tree of fixed depth sorts the lines: by number of words, then by the leading
words. Fields that vary by nature (words with digits) are masked before. In
each leaf, the words of a template stand in their places in all of its lines,
and a value of a variable field only in some of them. So a word that is much
rarer in its place than the other words of its line is a variable field, in few
lines as in many. Lines with the same template are repeats of each other,
whatever their variable fields hold.

Only hashes of lines are shuffled, and those of words only for distinct lines in leaves
where lines differ; they are wide enough for billions of lines. Every count is summed
before the shuffle, and what frequent lines, words and templates are joined with is
broadcast, so a line that a large part of all documents shares costs no more than another.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from epiboard.llm.columns import text_slices
from epiboard.session import shared_dir

DIGIT = re.compile(rb"[0-9]").search
FIELD = b"<*>"
# Leading words that a leaf of the tree fixes.
DEPTH = 4
# Lines with fewer words are plain: for each word that they lack, they must recur
# in twice as many documents before they are dropped.
PLAIN_WORDS = 5
# Documents in which a template recurs before it is dropped.
LEAST_DOCUMENTS = 2
# Share of a template's words that must be fixed.
LEAST_FIXED = 0.8
# Share of a template's lines above which a word in them is fixed.
FIXED_SHARE = 0.5


# Places in the map of leaves whose lines differ, which every task holds (8 MB). With many more
# leaves than places, words of more lines than needed are looked at; results stay the same.
LEAF_BITS = 26


def _masked(text: str | None) -> Iterator[tuple[int, list[bytes], int]]:
    """Number and words of each line that has any, and the words by which it is plain.

    A plain line of nothing but fields, such as a number, is taken as it is.
    """
    for number, line in enumerate((text or "").encode().split(b"\n")):
        if words := line.split():
            lacks = max(0, PLAIN_WORDS - len(words))
            if DIGIT(line) and not (lacks and all(map(DIGIT, words))):
                words = [FIELD if DIGIT(word) else word for word in words]
            yield number, words, lacks


def _leaf(words: list[bytes]) -> int:
    return xxh64_intdigest(b" ".join(words[:DEPTH]), len(words))


def _signed(hashes: list[int]) -> pa.Array:
    return pa.array(np.array(hashes, np.uint64).view(np.int64))


def _lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The lines of each document that have words.

    leaf and content are hashes; again marks a line that its document already had.
    """
    for batch in batches:
        for part in text_slices(batch, "text"):
            rows = []
            for row, text in enumerate(part.column("text").to_pylist()):
                seen = set()
                for number, words, lacks in _masked(text):
                    content = xxh64_intdigest(b" ".join(words))
                    rows.append((row, number, _leaf(words), content, content in seen, lacks))
                    seen.add(content)
            row, number, leaf, content, again, lacks = list(zip(*rows)) or [()] * 6
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id").take(pa.array(row, pa.int64())),
                 part.column("version").take(pa.array(row, pa.int64())), pa.array(number, pa.int32()),
                 _signed(leaf), _signed(content), pa.array(again, pa.bool_()), pa.array(lacks, pa.int8())],
                ["doc_id", "version", "line", "leaf", "content", "again", "lacks"])


def _leaf_map(leaves: DataFrame) -> np.ndarray:
    """One bit for each place that the hash of one of the leaves falls on."""
    place = F.col("leaf").bitwiseAND(F.lit((1 << LEAF_BITS) - 1)) + 1
    parts = leaves.groupBy(F.bitmap_bucket_number(place).alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")).collect()
    found = np.zeros((1 << LEAF_BITS) // 8, np.uint8)
    for part, bits in parts:
        found[(part - 1) * len(bits):part * len(bits)] = np.frombuffer(bits, np.uint8)
    return found


def _words(documents: DataFrame, leaves: DataFrame) -> DataFrame:
    """(content, words) of the distinct lines in ``leaves``, and perhaps some others.

    words has a hash of each word after the leading ones, together with its leaf and place.
    """
    shared = documents.sparkSession.sparkContext.broadcast(_leaf_map(leaves))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = shared.value
        for batch in batches:
            for part in text_slices(batch, "text"):
                found = {}
                for text in part.column("text").to_pylist():
                    for _, words, _ in _masked(text):
                        if len(words) <= DEPTH:
                            continue
                        leaf = _leaf(words)
                        place = leaf & ((1 << LEAF_BITS) - 1)
                        if bits[place >> 3] >> (place & 7) & 1:
                            content = xxh64_intdigest(b" ".join(words))
                            if content not in found:
                                found[content] = [xxh64_intdigest(word, (leaf + at) % (1 << 64))
                                                  for at, word in enumerate(words[DEPTH:])]
                ends = np.cumsum([0, *map(len, found.values())])
                yield pa.RecordBatch.from_arrays(
                    [_signed(list(found)), pa.ListArray.from_arrays(
                        pa.array(ends, pa.int32()), _signed(list(chain.from_iterable(found.values()))))],
                    ["content", "words"])

    return (documents.select("text").mapInArrow(run, "content long, words array<long>")
            .groupBy("content").agg(F.any_value("words").alias("words")))


def _join_evenly(rows: DataFrame, table: DataFrame, keys: list[str], share: float = 1e-4) -> DataFrame:
    """``rows`` joined with ``table``, which has one row for each key and, in ``rows``, how many have it.

    Keys that more than ``share`` of all rows have are broadcast, at most 1 / ``share`` of them, so none
    of their rows meet in one task. Both tables are read twice.
    """
    total = table.agg(F.sum("rows")).first()[0] or 0
    frequent = F.col("rows") > share * total
    few = F.broadcast(table.filter(frequent))
    often = rows.join(few, keys)
    rare = rows.join(few.select(*keys), keys, "left_anti").join(table.filter(~frequent), keys)
    return often.unionByName(rare).drop("rows")


def _common_words(contents: DataFrame, least_documents: int) -> DataFrame:
    """Contents most of whose words recur in their places within the leaf.

    ``common`` has the words that recur, with the number of lines that have each, and
    ``lines`` the number that have the rarest of the words that must be fixed.
    """
    counts = (contents.select("many", F.explode("words").alias("word")).groupBy("word")
              .agg(F.sum("many").alias("lines"), F.count(F.lit(1)).alias("rows"))
              .filter(F.col("lines") >= least_documents).checkpoint())
    places = contents.select("content", F.explode("words").alias("word"))
    common = (_join_evenly(places, counts, ["word"]).groupBy("content")
              .agg(F.sort_array(F.collect_list(F.struct("lines", "word")), asc=False).alias("common")))
    needed = F.greatest(F.lit(1), F.ceil(LEAST_FIXED * (F.col("size") + DEPTH)).cast("int") - DEPTH)
    return (common.join(contents.select("content", "many", "size"), "content")
            .withColumn("lines", F.get("common", needed - 1)["lines"])
            .filter(F.col("lines").isNotNull()))


def recurring_lines(documents: DataFrame, least_documents: int = LEAST_DOCUMENTS) -> DataFrame:
    """Lines whose template recurs across documents, but for the first document's.

    ``documents`` has doc_id (an integer), text and version, which tells rows
    with one id apart. Returns doc_id, version, line (from 0) and template. The
    document with the smallest id keeps its lines of a template.
    """
    shared_dir(documents.sparkSession)
    lines = documents.select("doc_id", "version", "text").mapInArrow(
        _lines, "doc_id long, version long, line int, leaf long, content long, again boolean, lacks byte").checkpoint()
    least = least_documents * F.pow(F.lit(2), F.col("lacks"))
    contents = lines.groupBy("leaf", "content").agg(
        F.count_if(~F.col("again")).alias("many"), F.count(F.lit(1)).alias("rows")).checkpoint()
    # In a leaf with a single content nothing varies.
    mixed = contents.groupBy("leaf").agg(F.count(F.lit(1)).alias("kinds")).filter("kinds > 1")
    varied = _words(documents, mixed).join(contents, "content").select(
        "content", "many", F.size("words").alias("size"), "words").checkpoint()
    # Lines of one template are about as common by most of their words. Counted among
    # themselves, they don't take a field's value for fixed because other templates have it.
    parents = _common_words(varied, least_documents).select(
        "content", "many", "size",
        F.transform("common", lambda word: F.xxhash64(word["word"], "lines")).alias("words")).checkpoint()
    general = _common_words(parents, least_documents).select("content", F.xxhash64(F.array_sort(F.transform(
        F.filter("common", lambda word: word["lines"] > FIXED_SHARE * F.col("lines")),
        lambda word: word["word"]))).alias("general"))
    alone = F.when(F.col("many") >= least_documents, F.col("content"))
    templates = (contents.join(general, "content", "left")
                 .select("content", F.coalesce("general", alone).alias("template"), "rows")
                 .filter(F.col("template").isNotNull()).checkpoint())
    marked = _join_evenly(lines.select("doc_id", "version", "line", "content", "lacks"), templates,
                          ["content"]).checkpoint()
    first = (marked.groupBy("template", "lacks", "doc_id").agg(F.count(F.lit(1)).alias("rows"))
             .groupBy("template", "lacks").agg(F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("many"),
                                               F.sum("rows").alias("rows"))
             .filter(F.col("many") >= least).drop("many", "lacks").checkpoint())
    return (_join_evenly(marked, first, ["template"]).filter("doc_id != first")
            .select("doc_id", "version", "line", "template"))


def drop_recurring_lines(df: DataFrame, doc_id: str = "doc_id", text: str = "text",
                         least_documents: int = LEAST_DOCUMENTS,
                         dropped: str | None = None) -> DataFrame:
    """``df`` with each recurring line left in the first document that has it only.

    A line recurs when ``least_documents`` have it, or more if it has few words.
    All other lines, and documents without recurring lines, stay as they are.
    Rows with a null id or text are kept unchanged. ``dropped`` names a further
    column for the number of lines taken out.
    """
    keyed = df.select("*", F.xxhash64(text).alias("_version"))
    recurring = recurring_lines(
        keyed.filter(F.col(doc_id).isNotNull() & F.col(text).isNotNull())
        .select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"),
                F.col("_version").alias("version")), least_documents)
    # At most one number for each line of a document.
    numbers = recurring.groupBy(F.col("doc_id").alias("_doc"), F.col("version").alias("_ver")).agg(
        F.collect_set("line").alias("_lines"))
    joined = keyed.join(numbers, (F.col(doc_id) == F.col("_doc"))
                        & (F.col("_version") == F.col("_ver")), "left")
    left = F.array_join(F.filter(F.split(text, "\n", -1),
                                 lambda line, at: ~F.array_contains("_lines", at)), "\n")
    clean = F.when(F.col("_lines").isNull(), F.col(text)).otherwise(left).alias(text)
    count = [F.coalesce(F.size("_lines"), F.lit(0)).alias(dropped)] if dropped else []
    return joined.select(*(clean if name == text else name for name in df.columns), *count)
