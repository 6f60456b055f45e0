"""Publishing then decoding gives back every record, for generated records."""

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from helpers import topic_log
from epiboard.operators import decode, snapshots

TEXT_COLS = ["date_id", "province", "city", "location_id", "parent_id", "history_url"]
COUNT_COLS = ["current_confirmed", "confirmed", "confirmed_incr", "suspected", "cured", "dead"]

texts = st.one_of(st.none(), st.text(max_size=12))
counts = st.integers(min_value=-2**63, max_value=2**63 - 1)
records = st.lists(st.tuples(*[texts] * 6, *[counts] * 6), min_size=1, max_size=200)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(records)
def test_publish_then_decode_is_identity(spark, rows):
    schema = (", ".join(f"{c} string" for c in TEXT_COLS) + ", "
              + ", ".join(f"{c} bigint" for c in COUNT_COLS))
    df = spark.createDataFrame(rows, schema)
    values = [r["value"] for r in
              df.select(snapshots.case_message_json(df).alias("value")).collect()]
    back = decode.decode_case_reports(topic_log(spark, values)).select(*TEXT_COLS, *COUNT_COLS)
    assert Counter(tuple(r) for r in back.collect()) == Counter(rows)


junk = st.lists(st.one_of(st.none(), st.text(max_size=30),
                          st.sampled_from(['{"confirmedCount":"1,024"}', '{"count":1}', "[1]",
                                           '{"cityName":null}', " {} ", "{", "null"])),
                min_size=1, max_size=200)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(junk)
def test_any_text_is_either_decoded_or_rejected(spark, values):
    log = topic_log(spark, values)
    accepted = {r["offset"] for r in decode.decode_case_reports(log).collect()}
    rejected = {r["offset"] for r in decode.case_message_rejects(log).collect()}
    assert accepted.isdisjoint(rejected)
    assert accepted | rejected == set(range(len(values)))
    s_acc = {r["offset"] for r in decode.decode_supply_movements(log).collect()}
    s_rej = {r["offset"] for r in decode.supply_message_rejects(log).collect()}
    assert s_acc.isdisjoint(s_rej) and s_acc | s_rej == set(range(len(values)))
