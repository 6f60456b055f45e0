import random
import re

from epiboard.llm import decontaminate
from epiboard.llm.decontaminate import find_benchmark_text, remove_benchmark_text

PATTERN = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def plain_words(text):
    return PATTERN.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def plain_hits(text, items, window=10):
    words, hit, found = plain_words(text), set(), set()
    for name, content in items:
        item = plain_words(content)
        size = min(window, len(item))
        windows = {tuple(item[i:i + size]) for i in range(len(item) - size + 1)} if item else set()
        for at in range(len(words) - size + 1):
            if tuple(words[at:at + size]) in windows:
                hit.update(range(at, at + size))
                found.add(name)
    return len(words), hit, sorted(str(name) for name in found if name is not None)


def check(spark, texts, items):
    documents = spark.createDataFrame([(n, text, "old") for n, text in enumerate(texts)],
                                      "doc_id int, text string, n_words string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = {row.doc_id: row for row in find_benchmark_text(documents, benchmark).collect()}
    for number, text in enumerate(texts):
        row = found[number]
        hit = {at for span in row.hit_spans for at in range(span.start, span.end)}
        assert (row.n_words, hit, row.item_ids) == plain_hits(text, items)
    return documents, benchmark


def made_up_rows(seed):
    """Texts of a tiny alphabet, so that windows overlap and repeat in every way."""
    dice = random.Random(seed)
    text = lambda least, most: " ".join(dice.choices("abcd", k=dice.randint(least, most)))
    items = [(n, text(1, 9) if n % 3 == 0 else text(10, 40)) for n in range(12)]
    items += [(50, None), (51, "..."), (None, "q r s"), (items[1][0], items[1][1]), (52, "x Y-z É")]
    texts = [text(0, 120) for _ in range(60)] + [None, "", "!!", "q r s", "X y Z é", "x y z É", "x"]
    for _, item in items[1:9]:
        texts.append(f"Before it, {item.upper()}! after it {text(5, 9)}")
    return texts, items


def test_hits_equal_brute_force(spark):
    for seed in range(4):
        check(spark, *made_up_rows(seed))


def test_benchmark_in_several_blocks(spark, monkeypatch):
    monkeypatch.setattr(decontaminate, "AUTOMATON_WORDS", 40)
    check(spark, *made_up_rows(9))


def test_tables(spark, sf001):
    texts = [row.text for row in spark.read.parquet(f"{sf001}/documents.parquet").limit(300).collect()]
    items = [tuple(row) for row in spark.read.parquet(f"{sf001}/benchmark.parquet").collect()]
    documents, benchmark = check(spark, texts + [item[1] for item in items[:3]], items)
    clean = remove_benchmark_text(documents, benchmark)
    assert clean.columns == documents.columns
    kept = {row.doc_id: row.text for row in clean.collect()}
    for number, text in enumerate(texts):
        if not plain_hits(text, items)[1]:
            assert kept[number] == text
    assert not any(plain_hits(text, items)[1] for text in kept.values())
    assert not any(len(texts) + n in kept for n in range(3))


def test_empty_tables(spark):
    documents = spark.createDataFrame([(1, "a b")], "doc_id int, text string")
    nothing = spark.createDataFrame([], "item_id long, text string")
    assert [tuple(row) for row in remove_benchmark_text(documents, nothing).collect()] == [(1, "a b")]
    assert remove_benchmark_text(documents.limit(0), nothing).collect() == []


def test_own_columns_stay(spark):
    item = "one two three four five six seven eight nine ten"
    documents = spark.createDataFrame([(1, f"Here is {item} and a good deal of other text, more than the item has words",
                                        "own", 2.5, None), (2, item, "x", 0.5, "y")],
                                      "n_words int, text string, hit_spans string, item_ids double, _clean string")
    benchmark = spark.createDataFrame([("a", item)], "item_id string, text string")
    rows = remove_benchmark_text(documents, benchmark)
    assert rows.dtypes == documents.dtypes
    assert [tuple(row) for row in rows.collect()] == [
        (1, "Here is  and a good deal of other text, more than the item has words", "own", 2.5, None)]
