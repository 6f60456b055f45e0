import os
import re
from collections import Counter
from itertools import permutations

import pytest

from epiboard.llm.filter_audit import audit_filters, audit_text_filters
from epiboard.llm.jobs import filter_audit_job


def failed(rows):
    """The filters that each (doc_id, text) fails, each looked at by itself."""
    found, first = [], {}
    for doc_id, text in rows:
        first[text or ""] = min(doc_id, first.get(text or "", doc_id))
    for doc_id, text in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        found.append("".join(name for name, fails in {
            "A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
            "D": bool(re.search(r"[#$%&*|]", text)), "E": first[text] < doc_id}.items() if fails))
    return found


def audit(rows):
    """Apply every order to every row; rows are (part, failed filters, good, toxic)."""
    removed, result = Counter(), {}
    for order in map("".join, permutations("ABCDE")):
        for part in {row[0] for row in rows}:
            left = [row for row in rows if row[0] == part]
            everyone = left
            for step, name in enumerate(order, 1):
                gone = [row for row in left if name in row[1]]
                left = [row for row in left if name not in row[1]]
                removed[part, name] += len(gone)
                result[part, order, step] = (
                    len(left), len(gone), sum(name in row[1] for row in everyone) - len(gone),
                    sum(row[1] == name for row in everyone), sum(row[2] for row in gone),
                    sum(row[3] for row in gone))
    return {(part, order, step, *counts, removed[part, order[step - 1]])
            for (part, order, step), counts in result.items()}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_tables(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    documents = spark.read.parquet(f"{tables}/documents.parquet").collect()
    marks = {row.doc_id: (row.quality == 1, row.toxic == 1)
             for row in spark.read.parquet(f"{tables}/labels.parquet").collect()}
    rows = [(row.lang or "", fails, *marks.get(row.doc_id, (False, False))) for row, fails in
            zip(documents, failed([(row.doc_id, row.text) for row in documents]))]
    found = filter_audit_job(spark, tables).collect()
    assert len(found) == 600 * len({row[0] for row in rows})
    assert {tuple(row) for row in found} == audit(rows)


def test_repeated_ids_and_nulls(spark):
    long = " ".join(f"w{n}" for n in range(120))
    df = spark.createDataFrame(
        [(None, long, "x", 1), (1, long, "x", 1), (1, long, None, 1), (2, None, "", 1), (3, "", None, 1),
         (4, long + " " + "Z" * 3_000_000, "x", 1)], "doc_id long, text string, lang string, A int")
    labels = spark.createDataFrame([(4, 1, 0), (4, 0, None), (None, 1, 1)], "doc_id long, quality int, toxic int")
    found = {(row.part, row.step): row for row in audit_text_filters(df, labels).filter(
        "filter_order = 'EDCBA'").collect()}
    # The row without an id is the first with its text; of the empty ones it is id 2.
    assert [found["x", step].removed for step in range(1, 6)] == [1, 0, 1, 0, 0]
    assert [found["", step].removed for step in range(1, 6)] == [2, 0, 0, 0, 1]
    assert found["x", 3].good_lost == 1 and found["x", 3].toxic_lost == 0
    assert audit_text_filters(df.limit(0), labels).collect() == []


def test_any_filters(spark):
    df = spark.createDataFrame([(1, True, None), (1, True, True), (2, False, False)], "kind int, x boolean, y boolean")
    rows = audit_filters(df, ["x", "y"], part="kind").orderBy("part", "filter_order", "step").collect()
    assert [tuple(row) for row in rows] == [
        (1, "xy", 1, 0, 2, 0, 1, 3), (1, "xy", 2, 0, 0, 1, 0, 1), (1, "yx", 1, 1, 1, 0, 0, 1),
        (1, "yx", 2, 0, 1, 1, 1, 3), (2, "xy", 1, 1, 0, 0, 0, 0), (2, "xy", 2, 1, 0, 0, 0, 0),
        (2, "yx", 1, 1, 0, 0, 0, 0), (2, "yx", 2, 1, 0, 0, 0, 0)]
