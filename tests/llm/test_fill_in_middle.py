import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from epiboard.llm.fill_in_middle import LineSkipList, fill_in_middle, restored
from epiboard.llm.jobs import fill_in_middle_job


def example(doc_id, text):
    """The example of a text, worked out line by line."""
    text = text or ""
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    digits = hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()
    h1, h2, _, h4 = (int(digits[at:at + 8], 16) for at in range(0, 32, 8))
    if not text or any(mark in text for mark in ("<P>", "<S>", "<M>")):
        return len(lines), "plain", None, None, text
    low, high = sorted((h1 % (len(lines) + 1), h2 % (len(lines) + 1)))
    prefix, middle, suffix = "".join(lines[:low]), "".join(lines[low:high]), "".join(lines[high:])
    if h4 % 100 < 50:
        return len(lines), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(lines), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize("lines", [0, 1, 7, 8, 9, 64, 65, 700])
def test_skip_list_reaches_every_line(lines):
    dice = random.Random(lines)
    for end in ("", "no line break"):
        parts = ["ä" * dice.randrange(5) + "\n" for _ in range(lines)] + [end] * bool(end)
        found = LineSkipList("".join(parts))
        assert found.lines == len(parts)
        assert [found.characters_before(n) for n in range(len(parts) + 1)] == [
            len("".join(parts[:n])) for n in range(len(parts) + 1)]


def test_examples_and_their_texts(spark):
    dice = random.Random(3)
    # Made-up texts of line breaks, characters outside the basic plane and parts of marks.
    pieces = ["\n", "\r\n", "a", "😀", "é", " ", "<", "<S", "P>", "$1", "\\", "\u2028", "\x0b"]
    texts = [None, "", "\n", "a <P> mark\nhere", "x<M>"] + [
        "".join(dice.choices(pieces, k=dice.randrange(1, 60))) for _ in range(200)]
    texts.append("A line of a text that is longer than a slice.\n" * 60_000)
    rows = [(n, text, "kept", 5) for n, text in enumerate(texts)] + [(3, "again\nthe same id", "kept", 5)]
    df = spark.createDataFrame(rows, "doc_id long, text string, form_ string, n int")
    found = fill_in_middle(df).withColumn("back", restored(F.col("output"), F.col("form"))).collect()
    assert {row.form_ for row in found} == {"kept"}
    assert sorted((row.doc_id, row.output, row.n, row.form, row.prefix_chars or 0, row.middle_chars or 0)
                  for row in found) == sorted(
        (doc_id, output, lines, form, prefix or 0, middle or 0) for doc_id, text, *_ in rows
        for lines, form, prefix, middle, output in [example(doc_id, text)])
    assert all(row.back == (row.text or "") for row in found)
    assert {row.form for row in found} == {"psm", "spm", "plain"}


def test_rates_null_ids_and_empty_table(spark):
    df = spark.createDataFrame([(n, "a\nb\nc") for n in range(400)] + [(None, "a\nb")], "doc_id long, text string")
    forms = [row.form for row in fill_in_middle(df, rate=50, suffix_first=0).collect()]
    assert len(forms) == 401 and set(forms) == {"plain", "psm"} and 140 < forms.count("psm") < 260
    assert fill_in_middle(df.limit(0)).collect() == []


def test_table(spark, sf001):
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    want = {}
    for row in spark.read.parquet(f"{sf001}/documents.parquet").collect():
        *figures, output = example(row.doc_id, row.text)
        want[row.doc_id] = (row.doc_id, *figures, digest(output), digest(row.text or ""))
    assert {row.doc_id: tuple(row) for row in fill_in_middle_job(spark, sf001).collect()} == want
