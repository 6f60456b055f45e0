"""Messages and pages on the edge of what the formats allow, with results written by hand."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from epiboard.operators.decode import (case_message_rejects, decode_case_reports, decode_supply_movements,
                                       supply_message_rejects)
from epiboard.operators.snapshots import (city_snapshot_records, history_feed, province_snapshot_records,
                                          snapshot_page_rejects, snapshot_payloads)
from epiboard.plans.jobs import supply_ledger_refresh_job
from epiboard.sources.logs import read_topic_log, read_topic_stream, segments_glob
from epiboard.sources.sinks import compact, read_batches, write_batch

TIME = dt.datetime(2022, 3, 1)

CASES = {
    "{'confirmedCount':3}": "malformed", '{"a":1} x': "malformed", '{"confirmedCount":NaN}': "malformed",
    '{"a":1}],[{"a":1}': "malformed", '{"a":1},{"a":1}': "malformed", '{"a":1': "malformed",
    '{"confirmedCount":"12\\n"}': "bad_count", '[{"a":1,"a":2}]': "not_object", "5": "not_object",
    '{"confirmedCount":1},{}] x': "malformed", '{"a":1},{"_end":"1"}]': "malformed", "5,5] x": "malformed",
    "null": "not_object", '"{}"': "not_object", "{}": None, '{"confirmedCount":"12","confirmedCount":3}': None,
}
SUPPLY = {
    '{"count":12.0,"from":"采购","from":"采购"}': 12, '{"count":"12.0","from":"采购"}': "bad_count",
    '{"count":"12","from":"采购"}': 12, '{"count":12.5,"from":"采购"}': "bad_count",
    '{"count":10000000.0,"from":"采购"}': 10000000, '{"count":3000000000.0,"from":"采购"}': 3000000000,
    '{"count":-9007199254740993.0,"from":"采购"}': -9007199254740993, '{"count":"1.0E7","from":"采购"}': "bad_count",
    '{"count":10000000.5,"from":"采购"}': "bad_count", '{"count":1e19,"from":"采购"}': "bad_count",
    '{"count":1e3,"from":"采购"}': 1000, '{"count":12.0,"from":"采购"},{}] x': "malformed",
    '{"count":"12\\n","from":"采购"}': "bad_count", "{'count':1,'from':'采购'}": "malformed",
}


def log_of(spark, values):
    rows = [("t", 0, n, TIME, value) for n, value in enumerate(values)]
    return spark.createDataFrame(rows, "topic string, partition int, offset long, msg_time timestamp, value string")


def test_case_messages(spark):
    found = {row.value: row.reason for row in case_message_rejects(log_of(spark, CASES)).collect()}
    assert found == {value: reason for value, reason in CASES.items() if reason}


def test_supply_messages(spark):
    log, values = log_of(spark, SUPPLY), list(SUPPLY)
    found = {row.value: row.reason for row in supply_message_rejects(log).collect()}
    found |= {values[row.offset]: row.quantity for row in decode_supply_movements(log).collect()}
    assert found == SUPPLY


def test_numbers_in_text_fields(spark):
    # Large decimals keep their digits; quoted text is never touched.
    values = {'{"dateId":20220101.0,"pid":"2.0E7","locationId":330000}': ("20220101.0", "2.0E7", "330000"),
              '{"dateId":0.00001,"pid":1.5,"locationId":-12345678.25}': ("0.00001", "1.5", "-12345678.25")}
    rows = decode_case_reports(log_of(spark, values)).orderBy("offset").collect()
    assert [(row.date_id, row.parent_id, row.location_id) for row in rows] == list(values.values())


def page(payload):
    return f'<html><script id="getAreaStat">try{{window.getAreaStat = {payload}}}catch(e){{}}</script>'


PAGES = {
    1: (page('[{"provinceShortName":"a","cities":[{"cityName":"b","confirmedCount":"2"}]}]'), None),
    2: (page('["{\\"confirmedCount\\":1}"]'), "bad_json"),
    3: (page('[{"provinceShortName":"a","cities":"[{}]"}]'), "bad_json"),
    4: (page("[{'provinceShortName':'a'}]"), "bad_json"),
    5: ("<!-- " + page("[{}]") + " --><p>", "no_script"),
    6: ("<script>a('<!--')</script>" + page('[{"provinceShortName":"c","cities":null}]'), None),
    7: (page('[{"cities":[5]}]'), "bad_json"), 8: (page("[{},null]"), "bad_json"),
    9: (page('[{"cities":[{"confirmedCount":"x"}]}]'), "bad_count"), 10: (page("[]"), None),
    11: (page("[{}],[]]"), "bad_json"), 12: (page('[{}],[{"_end":"0"}]]'), "bad_json"),
}


def pages_of(spark):
    return spark.createDataFrame([(n, "u", "20220301", TIME, html) for n, (html, _) in PAGES.items()],
                                 "page_id long, url string, date_id string, fetched_at timestamp, html string")


def test_pages(spark):
    pages = pages_of(spark)
    found = {row.page_id: row.reason for row in snapshot_page_rejects(pages).collect()}
    assert found == {n: reason for n, (_, reason) in PAGES.items() if reason}
    assert {(r.page_id, r.province) for r in province_snapshot_records(pages).collect()} == {(1, "a"), (6, "c")}
    assert [(r.page_id, r.city, r.confirmed) for r in city_snapshot_records(pages).collect()] == [(1, "b", 2)]


SCRIPT = '<script id="getAreaStat">[{}]</script>'


@pytest.mark.parametrize("html, script", [
    (f"<!-->{SCRIPT}", SCRIPT), (f"<!--->{SCRIPT}-->", SCRIPT), (f"<!-- {SCRIPT} --!>", None),
    ('<script data-a="x>y" id=getAreaStat>[1]</script>',) * 2, ("<SCRIPT a='>'ID = 'getAreaStat'>[1]</SCRIPT>",) * 2,
    (SCRIPT.replace("</script>", "</script x>") + "]<p>", SCRIPT.replace("</script>", "</script x>")),
    (f"<title>{SCRIPT}</title>", None), (f"<TextArea a='>'>{SCRIPT}</titles></textarea >{SCRIPT}", SCRIPT),
    (f"<p title='{SCRIPT}'>", None), (f'<p title="a > b"{SCRIPT}>', None), (f"<p it's>{SCRIPT}<p it's>", SCRIPT),
    ('<script title=" id=getAreaStat ">[1]</script>', None), ('<script data-id="getAreaStat">[1]</script>', None),
    ('<script id="x" id="getAreaStat">[1]</script>', None), ('<script id="getAreaStat"', None),
    (f"<scripts>{SCRIPT}</scripts><? {SCRIPT[:7]}>{SCRIPT}", f"{SCRIPT}\n{SCRIPT}"), ("<script id=getAreaStat>[", None),
    (f"a < b{SCRIPT}", SCRIPT), ("<p a='>" + SCRIPT, None), ("<p " + "a=b " * 100_000 + ">" + SCRIPT, SCRIPT)])
def test_script_elements(spark, html, script):
    pages = spark.createDataFrame([(1, "u", "20220301", TIME, html)],
                                  "page_id long, url string, date_id string, fetched_at timestamp, html string")
    found = snapshot_payloads(pages).first().script
    # A page that ends inside a script ends the script.
    assert found == (html if html == "<script id=getAreaStat>[" else script)


@pytest.mark.parametrize("body, days", [
    ('{"data":[{"dateId":20220301,"deadCount":1}]}', ["20220301"]), ('{"data":"[{}]"}', []),
    ('{"data":["{}"]}', []), ('{"data":[{}]} x', []), ('{"data":null}', []), (None, [])])
def test_history_documents(spark, body, days):
    pages = pages_of(spark).filter("page_id = 1").withColumn(
        "html", F.lit(page('[{"provinceShortName":"a","statisticsData":"h"}]')))
    docs = spark.createDataFrame([("h", TIME, body)], "url string, fetched_at timestamp, body string")
    assert [row.date_id for row in history_feed(pages, docs).collect()] == days


def test_sibling_tables_are_not_read(spark, scratch):
    log_of(spark, ["{}"]).write.parquet(f"{scratch}/case_log.parquet")
    log_of(spark, ["{}", "{}"]).write.parquet(f"{scratch}/case_log_old.parquet")
    query = (read_topic_stream(spark, segments_glob(scratch, "case_log")).writeStream.format("memory")
             .queryName("siblings").trigger(availableNow=True).start())
    query.awaitTermination()
    assert spark.table("siblings").count() == 1
    assert read_topic_log(spark, f"{scratch}/case_log.parquet").count() == 1


def test_compaction_waits_for_a_half_written_batch(spark, scratch):
    table, rows = f"{scratch}/table", lambda n: spark.range(n).toDF("n")
    schema = rows(1).schema
    assert compact(spark, table, schema, lambda df: df) is None
    for batch in range(3):
        write_batch(rows(2), table, batch)
    rows(1).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{table}/batch_id=3")
    assert compact(spark, table, schema, lambda df: df) == 2
    write_batch(rows(5), table, 3)
    assert read_batches(spark, table, schema).count() == 11
    assert compact(spark, table, schema, lambda df: df) == 3
    assert read_batches(spark, table, schema).count() == 11
    with pytest.raises(Exception, match="(?i)path"):
        read_batches(spark, f"{scratch}/nothing", schema).count()


def test_a_second_run_in_the_same_folder_reads_new_messages_only(spark, scratch):
    message = '{"count":1,"from":"采购","name":"a"}'
    log = log_of(spark, [message] * 3).withColumn("topic", F.lit("item_data"))
    log.write.parquet(f"{scratch}/supply_log.parquet")
    spark.createDataFrame([], "topic string, partition int, group_id string, offset long").write.parquet(
        f"{scratch}/consumer_offsets.parquet")
    run = lambda: [row.purchased for row in supply_ledger_refresh_job(spark, scratch, out=f"{scratch}/out").collect()]
    assert run() == [3]
    assert run() == [3]
    log.limit(2).withColumn("offset", F.col("offset") + 3).write.mode("append").parquet(f"{scratch}/supply_log.parquet")
    assert run() == [5]
