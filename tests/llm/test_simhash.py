import random
import re

import pytest
from xxhash import xxh64

from epiboard.llm import simhash
from epiboard.llm.components import connected_components
from epiboard.llm.simhash import drop_near_duplicates, near_duplicate_groups


def plain_fingerprint(text, size=3):
    text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    if not words:
        return 0
    shingles = [" ".join(words[i:i + size]) for i in range(max(1, len(words) - size + 1))]
    hashes = [xxh64(s.encode(), seed=42).intdigest() for s in shingles]
    return sum(1 << bit for bit in range(64)
               if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_groups(values, distance):
    """Smallest index reachable from each value over links of few bits."""
    group = list(range(len(values)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(values):
            for j, b in enumerate(values):
                if (a ^ b).bit_count() <= distance and group[j] < group[i]:
                    group[i], changed = group[j], True
    return group


def test_groups_equal_brute_force(spark, data_root):
    rows = (spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")
            .select("doc_id", "text").orderBy("doc_id").collect())
    texts = [row.text for row in rows] + [None, "", " \n", "Two words", "two\twords", "É é", "É é\x85"]
    base = rows[0].text.split()
    for at in range(40):
        texts.append(" ".join(base[:at] + ["changed"] + base[at + 1:]))
    df = spark.createDataFrame([(n, text, n) for n, text in enumerate(texts)],
                               "doc_id long, text string, fingerprint int")
    found = {row.doc_id: row for row in near_duplicate_groups(df).collect()}
    values = [plain_fingerprint(text) for text in texts]
    assert [found[n].fingerprint % (1 << 64) for n in range(len(texts))] == values
    groups = plain_groups(values, 2)
    assert [found[n].component_id for n in range(len(texts))] == groups
    kept = drop_near_duplicates(df)
    assert kept.columns == df.columns
    assert sorted(row.doc_id for row in kept.collect()) == sorted(set(groups))


@pytest.mark.parametrize("distance", [0, 1, 2, 3])
def test_crowded_blocks_lose_no_link(spark, monkeypatch, distance):
    dice = random.Random(distance)
    centre = dice.getrandbits(64)
    values = list({centre ^ sum(1 << dice.randrange(12) for _ in range(4)) for _ in range(120)}
                  | {dice.getrandbits(64) for _ in range(20)})
    signed = [(n, simhash._signed(value % (1 << 64))) for n, value in enumerate(values)]
    df = spark.createDataFrame(signed, "node long, fingerprint long")
    monkeypatch.setattr(simhash, "CROWD", 8)
    found = {row.node: row.component for row in connected_components(
        simhash.fingerprint_links(df, distance), "a", "b").collect()}
    assert [found.get(n, n) for n in range(len(values))] == plain_groups(
        [value % (1 << 64) for value in values], distance)


def test_components_of_chains_stars_and_nothing(spark):
    chain = [(n, n + 1) for n in range(40)] + [(100, n) for n in range(101, 140)]
    odd = [(7, 7), (3, 2), (2, 3), (None, 5), (200, 100)]
    links = spark.createDataFrame(chain + odd, "x long, y long")
    found = {row.node: row.component for row in connected_components(links, "x", "y").collect()}
    assert found == {n: 0 for n in range(41)} | {n: 100 for n in [*range(100, 140), 200]}
    assert connected_components(links.limit(0), "x", "y").collect() == []


def test_rows_without_id_and_empty_table(spark):
    df = spark.createDataFrame([(None, "a b c d"), (1, "a b c d"), (1, "a b c d"), (2, "a b c d")],
                               "doc_id long, text string")
    assert sorted((row.doc_id is None, row.doc_id or 0) for row in drop_near_duplicates(df).collect()) \
        == [(False, 1), (False, 1), (True, 0)]
    assert near_duplicate_groups(df.limit(0)).collect() == []


def test_one_id_on_two_texts(spark):
    unique = "rivers run slowly to the far sea"
    df = spark.createDataFrame([(1, "a b c d"), (5, "a b c d"), (5, unique), (7, unique)],
                               "doc_id long, text string")
    assert sorted(map(tuple, drop_near_duplicates(df).collect())) == [(1, "a b c d"), (5, unique)]
    # Near copies with different fingerprints, whose smallest ids are the same as another text's.
    words = [f"w{n}" for n in range(3000)]
    near = [" ".join(words), " ".join(words[:-1] + ["end"])]
    prints = [simhash.fingerprint(text, 3) for text in near]
    distance = (prints[0] % (1 << 64) ^ prints[1] % (1 << 64)).bit_count()
    assert 0 < distance <= 3
    df = spark.createDataFrame([(1, near[0]), (5, near[1]), (5, unique)], "doc_id long, text string")
    assert sorted(map(tuple, drop_near_duplicates(df, distance=distance).collect())) == [
        (1, near[0]), (5, unique)]
