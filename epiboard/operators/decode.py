"""Decoding of topic messages into typed records, with a quarantine.

Both topics carry unkeyed JSON text. A message is parsed once with a fixed
schema; a reason column then splits the log into accepted records and
rejects, so together the two outputs partition the log.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epiboard import schemas
from epiboard.functions.json_fields import (
    INTEGER_TEXT, STRICT, WHOLE_DECIMAL_TEXT, count_ok, count_value, fields_of, json_root_reason,
    parse_once, strict_object, written_out)

# The five movement kinds: purchased, allocated, donated (inflows), consumed,
# demanded (outflows).
SUPPLY_KINDS = ["采购", "下拨", "捐赠", "消耗", "需求"]


def _parsed_cases(log: DataFrame) -> DataFrame:
    j = strict_object(F.col("value"), fields_of(schemas.CASE_WIRE))
    parsed = parse_once(log, j, "_j")
    bad_count = ~reduce(lambda a, b: a & b,
                        [count_ok(F.col(f"_j.{w}")) for w, _ in schemas.COUNT_FIELDS])
    reason = F.coalesce(json_root_reason(F.col("value"), F.col("_j")),
                        F.when(bad_count, F.lit("bad_count")))
    return parsed.withColumn("_reason", reason)


_REPORT_COLUMNS = ["partition", "offset", "msg_time",
                   *[c for _, c in schemas.TEXT_FIELDS], *[c for _, c in schemas.COUNT_FIELDS]]


def case_decode_frame(log: DataFrame) -> DataFrame:
    """Every message with its decoded report columns and its reject reason (null if accepted).

    Both outputs can be drawn from this one frame, so a caller that needs
    reports and rejects of the same messages parses them once.
    """
    return _parsed_cases(log).select(
        "topic", "partition", "offset", "msg_time", "value", F.col("_reason").alias("reason"),
        *[written_out(F.col("value"), w, F.col(f"_j.{w}")).alias(c) for w, c in schemas.TEXT_FIELDS],
        *[count_value(F.col(f"_j.{w}")).alias(c) for w, c in schemas.COUNT_FIELDS])


def accepted_reports(frame: DataFrame) -> DataFrame:
    """Accepted reports of a :func:`case_decode_frame`."""
    return frame.filter(F.col("reason").isNull()).select(*_REPORT_COLUMNS)


def rejected_messages(frame: DataFrame) -> DataFrame:
    """Rejects of a decode frame: the message, unchanged, and its reason."""
    return (frame.filter(F.col("reason").isNotNull())
            .select("partition", "offset", "msg_time", "value", "reason"))


def decode_case_reports(log: DataFrame) -> DataFrame:
    """Accepted case reports: one typed row per decodable message.

    Text fields keep their exact text (a JSON number becomes its digits);
    counts are 64-bit, absent or null counts are 0. A null city marks a
    province report.
    """
    return accepted_reports(case_decode_frame(log))


def case_message_rejects(log: DataFrame) -> DataFrame:
    """Case messages that cannot be decoded, each with the first reason that applies."""
    return rejected_messages(case_decode_frame(log))


def _supply_quantity(text: Column, value: Column) -> tuple[Column, Column]:
    """(accepted, quantity) for a movement count.

    Integer text is accepted whether it was quoted or bare. A whole decimal
    such as ``12.0`` or ``1e3`` is accepted only as a bare JSON number: read as a number,
    quoted text is null. Only the rare rows that look like one are parsed again.
    """
    bare_number = F.from_json(value, "count double", STRICT)["count"].isNotNull()
    whole = F.regexp_replace(text, r"\.0+$", "")
    ok = (text.isNull()
          | (text.rlike(INTEGER_TEXT) & text.try_cast("bigint").isNotNull())
          | (text.rlike(WHOLE_DECIMAL_TEXT) & whole.try_cast("bigint").isNotNull()
             & F.when(text.rlike(WHOLE_DECIMAL_TEXT), bare_number)))
    qty = F.coalesce(F.when(text.rlike(INTEGER_TEXT), text.try_cast("bigint"))
                     .otherwise(whole.try_cast("bigint")),
                     F.lit(0).cast("bigint"))
    return F.coalesce(ok, F.lit(False)), qty


def _parsed_supply(log: DataFrame) -> DataFrame:
    j = strict_object(F.col("value"), fields_of(schemas.SUPPLY_WIRE))
    parsed = parse_once(log, j, "_j")
    ok, qty = _supply_quantity(written_out(F.col("value"), "count", F.col("_j.count")), F.col("value"))
    kind = F.col("_j.from")
    reason = F.coalesce(
        json_root_reason(F.col("value"), F.col("_j")),
        F.when(~ok, F.lit("bad_count")),
        F.when(kind.isNull() | ~kind.isin(*SUPPLY_KINDS), F.lit("bad_kind")))
    return parsed.withColumn("_reason", reason).withColumn("_qty", qty)


def supply_decode_frame(log: DataFrame) -> DataFrame:
    """Every supply message with its decoded movement and reject reason (null if accepted)."""
    return _parsed_supply(log).select(
        "topic", "partition", "offset", "msg_time", "value", F.col("_reason").alias("reason"),
        F.col("_j.name").alias("item"), F.col("_j.from").alias("kind"),
        F.col("_qty").alias("quantity"))


def accepted_movements(frame: DataFrame) -> DataFrame:
    return (frame.filter(F.col("reason").isNull())
            .select("partition", "offset", "msg_time", "item", "kind", "quantity"))


def decode_supply_movements(log: DataFrame) -> DataFrame:
    """Accepted supply movements: item, kind and quantity, exactly as sent."""
    return accepted_movements(supply_decode_frame(log))


def supply_message_rejects(log: DataFrame) -> DataFrame:
    """Supply messages that cannot be decoded, each with the first reason that applies."""
    return rejected_messages(supply_decode_frame(log))
