"""Ledgers of overlapping batches and their folds, on messages made up for the test."""

import datetime as dt
from pathlib import Path

from helpers import topic_log
from epiboard import schemas
from epiboard.operators import delivery
from epiboard.operators.batch_ledgers import batch_ledgers
from epiboard.plans.jobs import supply_ledger_compaction_job
from epiboard.sources.folds import fold_batches, read_fold, read_totals
from epiboard.streaming.supply_streams import LEDGER_TOTALS

NOW = dt.datetime(2022, 4, 1)


def batch(number, start, end, committed=NOW, partition=0):
    return (number, "item_data", partition, start, end, committed)


def message(count, item="a"):
    return f'{{"count":{count},"from":"采购","name":"{item}"}}'


def ledgers(spark, log, batches):
    found = batch_ledgers(log, spark.createDataFrame(batches, schemas.LEDGER_BATCHES)).collect()
    return {(row.batch_id, row.item): row.purchased for row in found}


def test_a_message_counts_once_in_each_batch_that_read_it(spark):
    log = topic_log(spark, [message(10 ** n, "ab"[n % 2]) for n in range(6)] + ["junk"], "item_data").union(
        topic_log(spark, [message(7)], "item_data", partition=1))
    batches = [batch(1, 0, 3), batch(2, 2, 5), batch(2, 4, 6), batch(2, 4, 6), batch(3, 3, 3), batch(4, 6, 9),
               batch(5, 0, 99, None, 1)]
    assert ledgers(spark, log, batches) == {(1, "a"): 101, (1, "b"): 10, (2, "a"): 10100, (2, "b"): 101000, (5, "a"): 7}
    assert ledgers(spark, log, []) == {}


def test_batches_across_blocks_of_offsets(spark):
    first = 3 * delivery.BLOCK - 2
    log = topic_log(spark, [message(10 ** n) for n in range(5)], "item_data", first_offset=first)
    assert ledgers(spark, log, [batch(1, 5, first + 3), batch(2, first + 2, first + 9)]) == {
        (1, "a"): 111, (2, "a"): 11100}


def test_open_batches_fold_later_and_folding_again_changes_nothing(spark, scratch):
    deltas, folds = f"{scratch}/deltas", f"{scratch}/folds"
    rows = [("a", 1, 1), ("b", 2, 1), ("a", 4, 2), (None, 8, 3)]
    (spark.createDataFrame([(item, n, 0, 0, 0, 0, n, number) for item, n, number in rows],
                           f"{LEDGER_TOTALS.simpleString()[7:-1]},batch_id:bigint")
     .write.partitionBy("batch_id").parquet(deltas))
    finished = lambda *ids: spark.createDataFrame([(n,) for n in ids], "batch_id long")
    state = lambda df: {row.item: row.stock for row in df.collect()}
    fold = lambda *ids: fold_batches(spark, deltas, folds, LEDGER_TOTALS, finished(*ids), ["item"])
    totals = lambda *ids: state(read_totals(spark, deltas, folds, LEDGER_TOTALS, finished(*ids), ["item"]))
    held = lambda: sorted(row.batch_id for row in read_fold(spark, folds, LEDGER_TOTALS)[1].collect())
    assert totals(1, 3) == {"a": 1, "b": 2, None: 8} and held() == []
    fold(1, 3)
    assert totals(1, 3) == {"a": 1, "b": 2, None: 8} and held() == [1, 3]
    fold(1, 3)
    # A fold that died before its list of batches was written.
    spark.createDataFrame([("a", 99, 0, 0, 0, 0, 99)], LEDGER_TOTALS).write.parquet(f"{folds}/1/rows")
    assert totals(1, 2, 3) == {"a": 5, "b": 2, None: 8} and held() == [1, 3]
    fold(1, 2, 3, 4)  # 4 has no movements
    assert held() == [1, 2, 3, 4]
    assert state(read_fold(spark, folds, LEDGER_TOTALS)[0]) == totals(1, 2, 3, 4) == {"a": 5, "b": 2, None: 8}


def test_a_later_run_folds_what_was_open(spark, scratch):
    topic_log(spark, [message(1), message(2), message(4)], "item_data").write.parquet(f"{scratch}/supply_log.parquet")

    def run(*batches):
        spark.createDataFrame(batches, schemas.LEDGER_BATCHES).write.mode("overwrite").parquet(
            f"{scratch}/ledger_batches.parquet")
        row = supply_ledger_compaction_job(spark, scratch, f"{scratch}/out").first()
        return row.batches, row.rows_before, row.rows_after, row.stock

    assert run(batch(1, 0, 2), batch(2, 1, 3, None)) == (1, 1, 1, 3)
    assert run(batch(1, 0, 2), batch(2, 1, 3)) == (2, 2, 1, 9)
    assert run(batch(1, 0, 2), batch(2, 1, 3)) == (2, 2, 1, 9)


def test_many_batches_share_files(spark, scratch):
    topic_log(spark, [message(1, "ab"[n % 2]) for n in range(60)], "item_data").write.parquet(
        f"{scratch}/supply_log.parquet")
    spark.createDataFrame([batch(n, n, n + 2) for n in range(59)], schemas.LEDGER_BATCHES).write.parquet(
        f"{scratch}/ledger_batches.parquet")
    row = supply_ledger_compaction_job(spark, scratch, f"{scratch}/out").first()
    assert (row.batches, row.rows_before, row.rows_after, row.stock) == (59, 118, 2, 118)
    files = len(list(Path(scratch, "out/batches").rglob("*.parquet")))
    assert files <= int(spark.conf.get("spark.sql.shuffle.partitions"))
