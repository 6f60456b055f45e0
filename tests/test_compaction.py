"""Streams that compact their tables as they run leave the same tables, and reads open few files."""

import os
from collections import Counter

from epiboard.operators import decode, offsets, supply
from epiboard.plans import case_tables as ct
from epiboard.sources.logs import read_topic_log
from epiboard.streaming import case_streams, supply_streams


def batches(log, count):
    return [log.filter(f"(`partition` + `offset`) % {count} = {number}") for number in range(count)]


def folders(df):
    """Batch and compaction folders that a table's read opens."""
    return {os.path.relpath(path, path.partition("/t/")[0]).split("/", 2)[2].rpartition("/")[0]
            for path in df.inputFiles()}


def test_case_tables(spark, sf001, scratch):
    log, out = read_topic_log(spark, f"{sf001}/case_log.parquet"), f"{scratch}/t"
    write = case_streams.refresh_writer(out, compact_every=2)
    for batch_id in (0, 1, 2, 3, 3, 4):  # the replayed one is compacted already
        write(batches(log, 5)[batch_id], batch_id)
    tables = case_streams.read_case_tables(spark, out)
    for name, want in ct.case_result_tables(decode.decode_case_reports(log)).items():
        assert Counter(tables[name].select(*want.columns).collect()) == Counter(want.collect()), name
        assert folders(tables[name]) == {"_compacted/upto=3", "batch_id=4"}


def test_supply_tables(spark, sf001, scratch):
    log, out = read_topic_log(spark, f"{sf001}/supply_log.parquet"), f"{scratch}/t"
    writers = [supply_streams.ledger_writer(out, compact_every=2), supply_streams.flow_writer(out, compact_every=2)]
    for batch_id, batch in enumerate(batches(log, 3)):
        for write in writers:
            write(batch, batch_id)
    moves = decode.decode_supply_movements(log)
    ledger, flow = supply_streams.read_ledger(spark, out), supply_streams.read_hourly_flow(spark, out)
    positions = supply_streams.read_offsets(spark, out)
    assert Counter(ledger.drop("update_time").collect()) == Counter(supply.supply_ledger(moves).collect())
    assert Counter(flow.collect()) == Counter(supply_streams.hourly_flow(moves).collect())
    assert Counter(positions.collect()) == Counter(offsets.next_offsets(log).collect())
    for table in (ledger, flow, positions):
        assert folders(table) == {"_compacted/upto=1", "batch_id=2"}
