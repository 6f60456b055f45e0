"""The delivery audit on hand-worked batches, made up for the test."""

import datetime as dt

from helpers import rows, topic_log
from epiboard import schemas
from epiboard.operators import delivery

NOW = dt.datetime(2022, 4, 1)
COLUMNS = ["partition", "messages", "pending", "lost", "repeated", "extra_reads"]


def batch(number, start, end, committed=NOW, partition=0):
    return (number, "item_data", partition, start, end, committed)


def audit(spark, log, batches):
    return rows(delivery.ledger_delivery_audit(
        log, spark.createDataFrame(batches, schemas.LEDGER_BATCHES)), *COLUMNS)


def test_holes_overlaps_and_open_batches(spark):
    log = topic_log(spark, ["x"] * 10, "item_data").union(
        topic_log(spark, ["x"] * 2, "item_data", partition=1))
    batches = [batch(1, 0, 3), batch(2, 2, 5), batch(3, 2, 3), batch(4, 6, 8),
               batch(5, 0, 10, None), batch(6, 5, 6), batch(6, 0, 2, None, 1)]
    # 2 is read three times, 5 by an open batch only, and 8 and 9 not yet.
    assert audit(spark, log, batches) == [(0, 10, 2, 1, 1, 2), (1, 2, 2, 0, 0, 0)]


def test_overlapping_ranges_of_one_batch_count_once(spark):
    log = topic_log(spark, ["x"] * 6, "item_data")
    assert audit(spark, log, [batch(1, 0, 5), batch(1, 0, 5), batch(1, 1, 2), batch(1, 4, 6)]) == [
        (0, 6, 0, 0, 0, 0)]


def test_ranges_across_blocks_of_offsets(spark):
    first = 3 * delivery.BLOCK - 2
    log = topic_log(spark, ["x"] * 5, "item_data", first_offset=first)
    assert audit(spark, log, [batch(1, 5, first + 3), batch(2, 7, first + 1)]) == [
        (0, 5, 2, 0, 1, 1)]
    assert audit(spark, log, []) == [(0, 5, 5, 0, 0, 0)]
