"""Tables with rows replaced by key when written."""

import random

from epiboard.sources.keyed_tables import merge_by_key, read_keyed
from epiboard.sources.sinks import child_names

SCHEMA = "name string, part int, at int, value string"


def test_random_merges_equal_a_dictionary(spark, scratch):
    dice, table, want = random.Random(6), f"{scratch}/table", {}
    frame = lambda rows: spark.createDataFrame(rows, SCHEMA)
    state = lambda: {(row.name, row.part): (row.at, row.value) for row in read_keyed(spark, table, frame([]).schema).collect()}
    assert state() == {}
    for step in range(4):
        rows = [(dice.choice(["a", "b", "", None]), dice.choice([1, 2, None]), dice.randrange(50), f"{step}-{n}")
                for n in range(dice.choice([3, 12]))]
        for name, part, at, value in rows:
            want[name, part] = max(want.get((name, part), (-1, "")), (at, value))
        for _ in range(2):  # a repeated write changes nothing
            merge_by_key(frame(rows), table, ["name", "part"], ["at", "value"], buckets=4)
            assert state() == want
    merge_by_key(frame([]), table, ["name", "part"], ["at"], buckets=4)
    assert state() == want


def test_only_touched_buckets_are_written_and_unfinished_writes_ignored(spark, scratch):
    table = f"{scratch}/table"
    rows = spark.createDataFrame([(f"n{n}", n, 1, "old") for n in range(200)], SCHEMA)
    merge_by_key(rows, table, ["name"], ["at"], buckets=8)
    before = read_keyed(spark, table, rows.schema)
    merge_by_key(spark.createDataFrame([("n7", 7, 2, "new")], SCHEMA), table, ["name"], ["at"], buckets=8)
    buckets = lambda version: [name for name in child_names(spark, f"{table}/rows/{version}") if name.startswith("_bucket")]
    assert len(buckets(0)) == 8 and len(buckets(1)) == 1
    # A write that died before its list of versions.
    rows.withColumn("_bucket", rows.part % 8).write.partitionBy("_bucket").parquet(f"{table}/rows/2")
    values = lambda df: {row.name: row.value for row in df.collect()}
    assert values(before)["n7"] == "old" and len(values(before)) == 200
    now = values(read_keyed(spark, table, rows.schema))
    assert now.pop("n7") == "new" and set(now.values()) == {"old"} and len(now) == 199
    merge_by_key(spark.createDataFrame([("n8", 8, 2, "new")], SCHEMA), table, ["name"], ["at"], buckets=8)
    assert values(read_keyed(spark, table, rows.schema))["n8"] == "new"
