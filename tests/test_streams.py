"""Streams drained over several micro-batches, with a restart and a replayed
batch, leave the same tables as the batch computation."""

import datetime as dt
import json
import os
from collections import Counter

import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import functions as F
from pyspark.sql import types as T

from helpers import T0, rows, topic_log
from epiboard.operators import decode, offsets
from epiboard.plans import case_tables as ct
from epiboard.schemas import MEASURES
from epiboard.sources.logs import read_topic_log, read_topic_stream
from epiboard.streaming import case_streams, supply_streams

ONCE = {"availableNow": True}


def split_log(src, folder, name, parts):
    """Write a log as ``parts`` segment files cut by offset."""
    table = pq.read_table(src)
    offsets_col = table.column("offset")
    hi = pc.max(offsets_col).as_py() + 1
    step = -(-hi // parts)
    os.makedirs(folder, exist_ok=True)
    paths = []
    for i in range(parts):
        mask = pc.and_(pc.greater_equal(offsets_col, i * step),
                       pc.less(offsets_col, (i + 1) * step))
        path = os.path.join(folder, f"{name}-{i}.parquet")
        pq.write_table(table.filter(mask), path)
        paths.append(path)
    return paths


def stream_of(spark, folder):
    return read_topic_stream(spark, folder, max_files_per_trigger=1)


def drained(query):
    query.awaitTermination()
    assert query.exception() is None


def test_case_tables_stream_equals_batch_across_restart(spark, sf001, scratch):
    src = os.path.join(sf001, "case_log.parquet")
    segments = split_log(src, os.path.join(scratch, "staging"), "case_log", 3)
    live = os.path.join(scratch, "live")
    os.makedirs(live)
    out, ck = os.path.join(scratch, "out"), os.path.join(scratch, "ck")

    def run():
        drained(case_streams.start_case_views(stream_of(spark, live), out, f"{ck}/v", ONCE))
        drained(case_streams.start_national_daily(stream_of(spark, live), out, f"{ck}/n", ONCE))
        drained(case_streams.start_imported_daily(stream_of(spark, live), out, f"{ck}/i", ONCE))

    for seg in segments[:2]:
        os.link(seg, os.path.join(live, os.path.basename(seg)))
    run()
    os.link(segments[2], os.path.join(live, os.path.basename(segments[2])))
    run()

    batch = ct.case_result_tables(decode.decode_case_reports(read_topic_log(spark, src)))
    streamed = case_streams.read_case_tables(spark, out)
    for name, want in batch.items():
        got = streamed[name].select(*want.columns)
        assert Counter(got.collect()) == Counter(want.collect()), name
    assert streamed["national_daily"].filter(F.col("update_time").isNull()).count() == 0


def test_replayed_batch_changes_nothing(spark, sf001, scratch):
    log = read_topic_log(spark, os.path.join(sf001, "case_log.parquet"))
    out = os.path.join(scratch, "out")
    write = case_streams.detail_writer(out)
    write(log.filter("partition = 0"), 0)
    write(log.filter("partition <> 0"), 1)
    before = case_streams.read_detail_table(spark, out, "city_daily").drop("update_time")
    snapshot = Counter(before.collect())
    write(log.filter("partition <> 0"), 1)
    after = case_streams.read_detail_table(spark, out, "city_daily").drop("update_time")
    assert Counter(after.collect()) == snapshot
    batch = ct.city_daily_table(decode.decode_case_reports(log))
    assert Counter(batch.collect()) == snapshot


# Made-up supply movements in one partition, offsets 0 to 6.
MOVES = ['{"count":289,"from":"下拨","name":"N95口罩/个"}',
         '{"count":40,"from":"采购","name":"N95口罩/个"}',
         '{"count":-7,"from":"消耗","name":"护目镜/副"}',
         '{"count":-20,"from":"采购","name":"护目镜/副"}',
         '{"count":10,"from":"捐赠","name":"N95口罩/个"}',
         '{"count":30,"from":"消耗","name":"N95口罩/个"}',
         '{"count":5,"from":"需求","name":"N95口罩/个"}']


def test_supply_ledger_stream_restart_and_offsets(spark, scratch):
    log = topic_log(spark, MOVES, topic="item_data")
    live = os.path.join(scratch, "live")
    log.filter("offset < 4").coalesce(1).write.parquet(os.path.join(live, "seg=0"))
    out, ck = os.path.join(scratch, "out"), os.path.join(scratch, "ck")
    source = f"{live}/seg=*"

    def run():
        drained(supply_streams.start_supply_ledger(
            read_topic_stream(spark, source), out, ck, trigger=ONCE))

    run()
    first = supply_streams.read_offsets(spark, out).collect()
    assert [(r["partition"], r["offset"]) for r in first] == [(0, 4)]
    log.filter("offset >= 4").coalesce(1).write.parquet(os.path.join(live, "seg=1"))
    run()
    ledger = supply_streams.read_ledger(spark, out)
    assert rows(ledger, "item", "purchased", "allocated", "donated", "consumed", "demanded",
                "stock") == [("N95口罩/个", 40, 289, 10, -30, -5, 304),
                             ("护目镜/副", -20, 0, 0, 7, 0, -13)]
    stored = supply_streams.read_offsets(spark, out)
    assert [(r["partition"], r["offset"]) for r in stored.collect()] == [(0, 7)]
    at4 = spark.createDataFrame([("item_data", 0, offsets.DEFAULT_GROUP, 4)],
                                "topic string, partition int, group_id string, offset bigint")
    assert offsets.resume_messages(log, at4).count() == 3


def test_hourly_flow_stream_equals_batch(spark, sf001, scratch):
    src = os.path.join(sf001, "supply_log.parquet")
    live = os.path.join(scratch, "live")
    split_log(src, live, "supply_log", 3)
    out, ck = os.path.join(scratch, "out"), os.path.join(scratch, "ck")
    drained(supply_streams.start_hourly_flow(stream_of(spark, live), out, ck, ONCE))
    got = supply_streams.read_hourly_flow(spark, out)
    moves = decode.decode_supply_movements(read_topic_log(spark, src))
    from epiboard.operators.supply import signed_movements
    signed = signed_movements(moves)
    want = (signed.groupBy("item", F.date_trunc("hour", "msg_time").alias("window_start"))
            .agg(F.count(F.lit(1)).alias("movements"),
                 F.sum(F.col("purchased") + F.col("allocated") + F.col("donated")).alias("inflow"),
                 F.sum(F.col("consumed") + F.col("demanded")).alias("outflow")))
    assert Counter(got.select("item", "window_start", "movements", "inflow", "outflow").collect()) \
        == Counter(want.collect())


def test_imported_stream_keeps_greatest_parent(spark, scratch):
    # Made-up reports: one day and province under two parent ids and none.
    values = ['{"cityName":"境外输入","provinceShortName":"上海","dateId":"20220401","confirmedCount":5}',
              '{"cityName":"境外输入","provinceShortName":"上海","dateId":"20220401","pid":"1","confirmedCount":7}',
              '{"cityName":"境外输入","provinceShortName":"上海","dateId":"20220401","pid":"2","confirmedCount":3}']
    live = os.path.join(scratch, "live")
    topic_log(spark, values).coalesce(1).write.parquet(os.path.join(live, "seg=0"))
    out, ck = os.path.join(scratch, "out"), os.path.join(scratch, "ck")
    drained(case_streams.start_imported_daily(read_topic_stream(spark, f"{live}/seg=*"), out,
                                              ck, ONCE))
    got = case_streams.read_imported_daily(spark, out).collect()
    assert [(r["parent_id"], r["confirmed"]) for r in got] == [("2", 3)]
    assert set(MEASURES) >= {"confirmed"}


def test_merging_replaces_by_key_and_ignores_retries(spark, scratch):
    from epiboard.sources.keyed_tables import merge_by_key, read_keyed
    schema = T.StructType([T.StructField("k", T.StringType()), T.StructField("v", T.LongType()),
                           T.StructField("seq", T.LongType())])
    table = f"{scratch}/upserts"
    merge_by_key(spark.createDataFrame([("a", 1, 1), ("a", 2, 2), (None, 5, 1)], schema), table, ["k"], ["seq"])
    merge_by_key(spark.createDataFrame([("a", 9, 0), ("b", 3, 1)], schema), table, ["k"], ["seq"])
    merge_by_key(spark.createDataFrame([("a", 9, 0), ("b", 3, 1)], schema), table, ["k"], ["seq"])
    got = sorted((r["k"] or "", r["v"]) for r in read_keyed(spark, table, schema).collect())
    assert got == [("", 5), ("a", 2), ("b", 3)]


def test_revisions_take_back_older_counts(spark, scratch):
    from epiboard.streaming.national_revisions import read_national_totals, read_revisions, revision_writer
    message = lambda province, confirmed: json.dumps(
        {"dateId": "20220331", "provinceShortName": province, "confirmedCount": confirmed})
    days = [topic_log(spark, [message(*row) for row in rows], first_offset=10 * n, start=T0 + dt.timedelta(days=n))
            for n, rows in enumerate([[("a", 5), ("b", 7)], [("a", 3)], [("c", 1), ("a", 4), ("a", 2)]])]
    write = revision_writer(scratch)
    for batch_id, day in [(0, days[1]), (1, days[0]), (1, days[0]), (2, days[2]), (2, days[2])]:
        write(day, batch_id)  # late and replayed batches
    found = read_revisions(spark, scratch).orderBy("published").collect()
    assert [(r.published, r.provinces, r.confirmed) for r in found] == [
        ("20220401", 2, 12), ("20220402", 2, 10), ("20220403", 3, 10)]
    assert [(r.date_id, r.provinces, r.confirmed) for r in read_national_totals(spark, scratch).collect()] == [
        ("20220331", 3, 10)]


def test_supply_messages_resume_from_positions(spark, sf001):
    from epiboard.sources.logs import read_supply_messages
    stored = spark.read.parquet(os.path.join(sf001, "consumer_offsets.parquet"))
    src = os.path.join(sf001, "supply_log.parquet")
    resumed = read_supply_messages(spark, src, stored, stream=False)
    assert resumed.count() == offsets.resume_messages(read_topic_log(spark, src), stored).count()
    assert resumed.count() < read_topic_log(spark, src).count()


def test_single_stream_refresh_equals_batch_across_restart_and_replay(spark, sf001, scratch):
    src = os.path.join(sf001, "case_log.parquet")
    segments = split_log(src, os.path.join(scratch, "staging"), "case_log", 3)
    live = os.path.join(scratch, "live")
    os.makedirs(live)
    out, ck = os.path.join(scratch, "out"), os.path.join(scratch, "ck")
    os.link(segments[0], os.path.join(live, os.path.basename(segments[0])))
    drained(case_streams.start_case_refresh(stream_of(spark, live), out, ck, ONCE))
    for seg in segments[1:]:
        os.link(seg, os.path.join(live, os.path.basename(seg)))
    drained(case_streams.start_case_refresh(stream_of(spark, live), out, ck, ONCE))
    log = read_topic_log(spark, src)
    # Replaying the first segment as batch 0 again leaves every table unchanged.
    first = read_topic_log(spark, segments[0])
    case_streams.refresh_writer(out)(first, 0)
    batch = ct.case_result_tables(decode.decode_case_reports(log))
    streamed = case_streams.read_case_tables(spark, out)
    for name, want in batch.items():
        got = streamed[name].select(*want.columns)
        assert Counter(got.collect()) == Counter(want.collect()), name
        assert streamed[name].filter(F.col("update_time").isNull()).count() == 0, name
    rejects = case_streams.read_case_rejects(spark, out).select("partition", "offset", "reason")
    want = decode.case_message_rejects(log).select("partition", "offset", "reason")
    assert Counter(rejects.collect()) == Counter(want.collect())


def test_compaction_keeps_the_ledger_and_later_batches_add_on(spark, scratch):
    from epiboard.sources.sinks import compact
    out = os.path.join(scratch, "out")
    write = supply_streams.ledger_writer(out)
    log = topic_log(spark, MOVES, topic="item_data")
    write(log.filter("offset < 2"), 0)
    write(log.filter("offset >= 2 and offset < 4"), 1)
    before = rows(supply_streams.read_ledger(spark, out), "item", "stock")
    table = os.path.join(out, "supply_ledger")

    def combine(df):
        return df.groupBy("item").agg(
            *[F.sum(c).cast("bigint").alias(c) for c in
              ["purchased", "allocated", "donated", "consumed", "demanded", "stock"]],
            F.max("update_time").alias("update_time"))

    assert compact(spark, table, supply_streams.LEDGER_SCHEMA, combine) == 1
    assert rows(supply_streams.read_ledger(spark, out), "item", "stock") == before
    write(log.filter("offset >= 4"), 2)
    assert rows(supply_streams.read_ledger(spark, out), "item", "stock") == [
        ("N95口罩/个", 304), ("护目镜/副", -13)]
    assert compact(spark, table, supply_streams.LEDGER_SCHEMA, combine) == 2
    assert rows(supply_streams.read_ledger(spark, out), "item", "stock") == [
        ("N95口罩/个", 304), ("护目镜/副", -13)]


def test_compacted_case_refresh_reads_the_same(spark, sf001, scratch):
    log = read_topic_log(spark, os.path.join(sf001, "case_log.parquet"))
    out = os.path.join(scratch, "out")
    write = case_streams.refresh_writer(out)
    write(log.filter("partition = 0"), 0)
    write(log.filter("partition = 1"), 1)
    before = {n: Counter(df.drop("update_time").collect())
              for n, df in case_streams.read_case_tables(spark, out).items()}
    assert case_streams.compact_case_refresh(spark, out) == 1
    write(log.filter("partition > 1"), 2)
    after = case_streams.read_case_tables(spark, out)
    whole = ct.case_result_tables(decode.decode_case_reports(log))
    for name, want in whole.items():
        assert Counter(after[name].select(*want.columns).collect()) == Counter(want.collect())
    assert before["national_daily"]
