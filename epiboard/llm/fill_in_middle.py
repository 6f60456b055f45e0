"""Texts cut in three and reordered, so that a model learns to fill in the middle.

The cuts fall between lines. A text's lines make an indexable skip list: above the
lines run express lanes, each entry of which spans several entries of the lane below
and knows how many lines and how many characters that is. Descending from the top
lane, a cut's place among the lines leads to its place among the characters.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from epiboard.llm.columns import text_slices

# What stands before each part in the output.
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
# Entries of a lane that one entry of the lane above spans.
STRIDE = 8


class LineSkipList:
    """The lines of a text, each with the line break that ends it, by their number."""

    def __init__(self, text: str):
        widths = [len(line) + 1 for line in text.split("\n")]
        widths[-1] -= 1
        if not widths[-1]:
            widths.pop()
        self.lines = len(widths)
        # Lanes from the lines up: lines and characters that each entry spans.
        self.lanes = [([1] * len(widths), widths)]
        while len(widths) > STRIDE:
            lines, widths = ([sum(lane[at:at + STRIDE]) for at in range(0, len(lane), STRIDE)]
                             for lane in self.lanes[-1])
            self.lanes.append((lines, widths))

    def characters_before(self, line: int) -> int:
        """Characters before the line with this number, from 0 to the number of lines."""
        at = passed = characters = 0
        for lines, widths in reversed(self.lanes):
            at *= STRIDE
            while at < len(lines) and passed + lines[at] <= line:
                passed += lines[at]
                characters += widths[at]
                at += 1
        return characters


def _rearranged(text: str, draw: str, rate: int, suffix_first: int) -> tuple:
    """(lines, form, prefix and middle characters, output) of a text and its random digits."""
    numbers = [int(draw[at:at + 8], 16) for at in range(0, 32, 8)]
    lines = LineSkipList(text)
    if (not text or numbers[2] % 100 >= rate
            or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE))):
        return lines.lines, "plain", None, None, text
    start, end = (lines.characters_before(line)
                  for line in sorted(number % (lines.lines + 1) for number in numbers[:2]))
    prefix, suffix = PREFIX + text[:start], SUFFIX + text[end:]
    form = "spm" if numbers[3] % 100 < suffix_first else "psm"
    order = suffix + prefix if form == "spm" else prefix + suffix
    return lines.lines, form, start, end - start, order + MIDDLE + text[start:end]


def fill_in_middle(df: DataFrame, doc_id: str = "doc_id", text: str = "text",
                   output: str = "output", seed: int = 7, rate: int = 100,
                   suffix_first: int = 50) -> DataFrame:
    """Add ``output``, each whole text as a fill-in-middle example, and how it was made.

    ``n`` counts the text's lines, and ``form`` is psm (prefix, suffix, middle), spm
    (suffix, prefix, middle) or plain. Of 100 texts about ``rate`` are rearranged,
    ``suffix_first`` of 100 of those as spm. Empty texts and those that hold one of
    the marks stay plain; ``prefix_chars`` and ``middle_chars`` are null for them.

    The cuts follow from the seed and the id alone, so a lost task's rows come out the
    same again, and rows with one id are cut by the same random numbers. A null text is
    empty; a null id draws as an empty one. Columns of ``df`` with the names of added
    ones are replaced.
    """
    added = [StructField("n", LongType(), False), StructField("form", StringType(), False),
             StructField("prefix_chars", LongType()), StructField("middle_chars", LongType()),
             StructField(output, StringType(), False)]
    names = {field.name for field in added}
    source = df.select(*(name for name in df.columns if name not in names),
                       F.col(text).alias("_text"),
                       F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(doc_id).cast("string"), F.lit(""))),
                              256).alias("_draw"))
    schema = StructType([field for field in source.schema if field.name not in ("_text", "_draw")] + added)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "_text"):
                rows = [_rearranged(content or "", draw, rate, suffix_first) for content, draw in
                        zip(part.column("_text").to_pylist(), part.column("_draw").to_pylist())]
                yield pa.RecordBatch.from_arrays(
                    part.columns[:-2] + [pa.array(values, pa.string() if field.dataType == StringType()
                                                  else pa.int64())
                                         for values, field in zip(zip(*rows), added)], schema.names)

    return source.mapInArrow(run, schema)


def restored(output: F.Column, form: F.Column) -> F.Column:
    """The text that an output was made from."""
    parts = F.split(F.when(form != "plain", output), f"{PREFIX}|{SUFFIX}|{MIDDLE}", -1)
    prefix = F.when(form == "psm", 1).otherwise(2)
    return F.coalesce(F.concat(F.get(parts, prefix), F.get(parts, F.lit(3)), F.get(parts, 3 - prefix)), output)
