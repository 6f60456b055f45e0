"""Snapshot pages to case records, province histories and their quarantine.

A crawled page embeds the area statistics as a JSON array on one line inside
``<script id="getAreaStat">``. Each page is parsed once: the payload array,
each province and each city list are decoded with fixed schemas, shape and
count checks run as higher-order functions over those arrays, and only then
are records exploded. Pages are independent, so nothing here shuffles.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epiboard import schemas
from epiboard.functions.dates import with_shifted_date
from epiboard.functions.json_fields import (STRICT, all_present, count_ok, count_value, fields_of,
                                            parse_once, strict_object, strict_objects)
from epiboard.operators.decode import decode_case_reports
from epiboard.session import shared_dir

SCRIPT_ID = "getAreaStat"

# The rest of a tag after its name. A quoted attribute value may hold anything, also '>'.
_VALUE = r"""=\s*+(?:"[^"]*+(?:"|\z)|'[^']*+(?:'|\z)|[^\s>"'][^\s>]*+)?+"""
_ATTRIBUTES = rf"[^>=]*+(?:{_VALUE}[^>=]*+)*+"
_REST = rf"(?=[\s/>]){_ATTRIBUTES}(?:>|\z)"

# Comments, tags and elements that hold text only, in the order of the page, so that a script
# inside any of them is none. Only real scripts are captured.
_SCRIPTS = (r"<!--(?:-?>|[\s\S]*?(?:--!?>|\z))"
            rf"|(<(?i:script){_REST}[\s\S]*?(?:</(?i:script){_REST}|\z))"
            rf"|<((?i:title|textarea|style|xmp|iframe|noembed|noframes)){_REST}[\s\S]*?(?:</(?i:\2){_REST}|\z)"
            rf"|</?[A-Za-z][^\s/>]*+{_REST}|<[!?/][^>]*+")

# The opening tag of a script whose first id attribute is exactly the given value.
_SCRIPT_WITH_ID = (rf"^<(?i:script)(?:[\s/]*+(?!(?i:id)[\s/=>])[^\s/>=]++(?:\s*+{_VALUE})?+)*+"
                   r"[\s/]*+(?i:id)\s*+=\s*+(?:\"{id}\"|'{id}'|{id}(?=[\s>]))" + _ATTRIBUTES + ">")

# From the earliest '[' that has a later ']' on its own line, to the last ']'
# on that line.
_PAYLOAD_RE = r"\[[^\n]*\]"

RECORD_COLUMNS = ["page_id", "date_id", "province", "city", "location_id", "parent_id",
                  "history_url", *[c for _, c in schemas.COUNT_FIELDS]]


def _with_payload(pages: DataFrame, script_id: str) -> DataFrame:
    found = F.regexp_extract_all(F.col("html"), F.lit(_SCRIPTS), 1)
    with_id = _SCRIPT_WITH_ID.replace("{id}", re.escape(script_id))
    scripts = F.filter(found, lambda text: text.rlike(with_id))
    with_script = pages.withColumn("script", F.when(F.size(scripts) > 0,
                                                    F.array_join(scripts, "\n")))
    payload = F.regexp_extract(F.col("script"), _PAYLOAD_RE, 0)
    return with_script.withColumn("payload", F.when(payload != "", payload))


def snapshot_payloads(pages: DataFrame, script_id: str = SCRIPT_ID) -> DataFrame:
    """Each page's payload script(s) and the JSON array span cut out of them."""
    return _with_payload(pages, script_id).select("page_id", "date_id", "script", "payload")


def _counts_ok(s: Column) -> Column:
    return reduce(lambda a, b: a & b, [count_ok(s[w]) for w, _ in schemas.COUNT_FIELDS])


def _some(arr: Column, pred) -> Column:
    return F.coalesce(F.exists(arr, pred), F.lit(False))


def parsed_pages(pages: DataFrame, script_id: str = SCRIPT_ID) -> DataFrame:
    """Pages with decoded provinces (cities nested) and a reject reason.

    Reasons, first that applies: ``empty`` (no body), ``no_script``,
    ``no_array`` (no payload span), ``bad_json`` (not an array of objects,
    or a present cities value that is not an array of objects) and
    ``bad_count``. The parsed arrays come out of a one-element ``inline`` so that
    filters on the reason are not pushed below the parse (see :func:`epiboard.functions.json_fields.parse_once`).
    """
    df = _with_payload(pages, script_id)
    # Two parses with fixed types: a province that is no object is null in the
    # first, and cities that are no array of objects are null in the second.
    provinces = strict_objects(F.col("payload"), fields_of(schemas.SNAPSHOT_PROVINCE_WIRE))
    cities = F.from_json("payload", "array<struct<cities:array<"
                         f"{schemas.SNAPSHOT_CITY_WIRE.simpleString()}>>>", STRICT)
    df = df.withColumn("_p", provinces).withColumn("_c", cities)
    kept = [c for c in df.columns if c not in ("_p", "_c")]
    df = df.select(*kept, F.inline(F.array(F.struct("_p", "_c"))))
    df = df.withColumn("_pv", F.transform("_p", lambda p, at: F.struct(
        p.alias("p"), F.get("_c", at)["cities"].alias("cs"))))
    bad_cities = _some("_pv", lambda x: x["p"]["cities"].isNotNull() & ~all_present(x["cs"]))
    bad_json = ~all_present(F.col("_p")) | bad_cities
    bad_count = _some("_pv", lambda x: ~_counts_ok(x["p"])
                      | _some(x["cs"], lambda c: ~_counts_ok(c)))
    reason = (F.when(F.length("html") == 0, F.lit("empty"))
              .when(F.col("script").isNull(), F.lit("no_script"))
              .when(F.col("payload").isNull(), F.lit("no_array"))
              .when(bad_json, F.lit("bad_json"))
              .when(bad_count, F.lit("bad_count")))
    return df.withColumn("reason", reason).drop("_p", "_c")


def rejects_of(parsed: DataFrame) -> DataFrame:
    """Rejected pages of :func:`parsed_pages` output, with their reasons."""
    return parsed.filter(F.col("reason").isNotNull()).select("page_id", "date_id", "reason")


def snapshot_page_rejects(pages: DataFrame, script_id: str = SCRIPT_ID) -> DataFrame:
    """Pages that yield no records, each with the first reason that applies."""
    return rejects_of(parsed_pages(pages, script_id))


def _accepted(pages: DataFrame, script_id: str) -> DataFrame:
    return parsed_pages(pages, script_id).filter(F.col("reason").isNull())


def _counts(s: Column) -> list[Column]:
    return [count_value(s[w]).alias(c) for w, c in schemas.COUNT_FIELDS]


def province_snapshot_records(pages: DataFrame, script_id: str = SCRIPT_ID) -> DataFrame:
    """One record per payload element of each accepted page, without its cities."""
    return province_records_of(parsed_pages(pages, script_id))


def province_records_of(parsed: DataFrame, *more: str) -> DataFrame:
    """The province records of :func:`parsed_pages` output, with ``more`` columns of their pages."""
    rows = parsed.filter(F.col("reason").isNull()).select("page_id", "date_id", *more,
                                                          F.posexplode("_pv").alias("pos", "x"))
    p = F.col("x.p")
    return rows.select("page_id", "pos", "date_id", p["provinceShortName"].alias("province"),
                       p["locationId"].alias("location_id"),
                       p["statisticsData"].alias("history_url"), *_counts(p), *more)


def city_snapshot_records(pages: DataFrame, script_id: str = SCRIPT_ID) -> DataFrame:
    """One record per nested city, carrying its province's day, name and id."""
    provinces = _accepted(pages, script_id).select("page_id", "date_id",
                                                   F.posexplode("_pv").alias("pos", "x"))
    rows = provinces.select("page_id", "pos", "date_id", F.col("x.p").alias("p"),
                            F.posexplode("x.cs").alias("city_pos", "c"))
    p, c = F.col("p"), F.col("c")
    return rows.select("page_id", "pos", "city_pos", "date_id",
                       p["provinceShortName"].alias("province"), c["cityName"].alias("city"),
                       c["locationId"].alias("location_id"), p["locationId"].alias("parent_id"),
                       *_counts(c))


def case_feed_from_pages(pages: DataFrame, script_id: str = SCRIPT_ID) -> DataFrame:
    """Province and city records of every accepted page, together.

    One explode over an array holding each province's record followed by its
    cities' records, so each page is scanned and parsed once.
    """
    return case_feed_of(parsed_pages(pages, script_id))


def case_feed_of(parsed: DataFrame, *more: str) -> DataFrame:
    """The case feed of :func:`parsed_pages` output, with ``more`` columns of their pages.

    These may include ``pos``, the record's place in its page, and ``is_city``.
    """
    none = F.lit(None).cast("string")

    def record(province: Column, city: Column, location: Column, parent: Column,
               url: Column, counts_of: Column, is_city: Column) -> Column:
        return F.struct(province.alias("province"), city.alias("city"),
                        location.alias("location_id"), parent.alias("parent_id"),
                        url.alias("history_url"), is_city.alias("is_city"), *_counts(counts_of))

    def records_of(x: Column) -> Column:
        p = x["p"]
        own = F.array(record(p["provinceShortName"], none, p["locationId"], none,
                             p["statisticsData"], p, F.lit(False)))
        cities = F.transform(x["cs"], lambda c: record(
            p["provinceShortName"], c["cityName"], c["locationId"], p["locationId"], none, c, F.lit(True)))
        return F.when(x["cs"].isNull(), own).otherwise(F.concat(own, cities))

    recs = F.flatten(F.transform("_pv", records_of))
    return (parsed.filter(F.col("reason").isNull())
            .select("page_id", "date_id", *[name for name in more if name in parsed.columns],
                    F.posexplode(recs).alias("pos", "r"))
            .select("*", "r.*")
            .select(*RECORD_COLUMNS, *more))


# Wire names in alphabetical order, as published messages carry them.
_WIRE_ORDER = [("cityName", "city"), ("confirmedCount", "confirmed"),
               ("confirmedIncr", "confirmed_incr"), ("curedCount", "cured"),
               ("currentConfirmedCount", "current_confirmed"), ("dateId", "date_id"),
               ("deadCount", "dead"), ("locationId", "location_id"), ("pid", "parent_id"),
               ("provinceShortName", "province"), ("statisticsData", "history_url"),
               ("suspectedCount", "suspected")]


def case_message_json(records: DataFrame) -> Column:
    """A record as the case topic's compact JSON; null fields are left out."""
    present = [(w, c) for w, c in _WIRE_ORDER if c in records.columns]
    return F.to_json(F.struct(*[F.col(c).alias(w) for w, c in present]))


def publish_case_messages(records: DataFrame) -> DataFrame:
    """Each flattened record encoded as one case-topic message."""
    return records.select("page_id", case_message_json(records).alias("value"))


def _doc_status(docs: DataFrame) -> DataFrame:
    """History documents with their data elements and whether they are usable."""
    element = schemas.HISTORY_ELEMENT_WIRE.simpleString()
    df = parse_once(docs, F.struct(
        strict_object(F.col("body"), "data:array<string>")["data"].alias("any"),
        strict_object(F.col("body"), f"data:array<{element}>")["data"].alias("objects")), "_b")
    return df.select("url", "fetched_at", F.col("_b.objects").alias("_data"),
                     F.col("_b.any").isNotNull().alias("has_data"),
                     all_present(F.col("_b.objects")).alias("data_objects"))


def _referrers(provinces: DataFrame) -> DataFrame:
    return (provinces
            .filter(F.col("history_url").isNotNull())
            .select(F.col("history_url").alias("url"), "province", "location_id")
            .distinct())


def history_feed(pages: DataFrame, docs: DataFrame, script_id: str = SCRIPT_ID) -> DataFrame:
    """Dated province records expanded from each referred province's history document."""
    return history_records(province_snapshot_records(pages, script_id), docs).drop("fetched_at", "pos")


def history_records(provinces: DataFrame, docs: DataFrame) -> DataFrame:
    """The records of each history document that ``provinces`` refer to, with its fetch time
    and their place in it.

    Per URL the newest usable document counts; the join is between two
    URL-level tables, both bounded by the number of history URLs.
    """
    latest = (_doc_status(docs).filter("data_objects").groupBy("url")
              .agg(F.max_by(F.struct("_data", "fetched_at"), "fetched_at").alias("_doc")))
    elems = _referrers(provinces).join(latest, "url").select(
        "url", "province", "location_id", "_doc.fetched_at", F.posexplode("_doc._data").alias("pos", "_h"))
    return elems.select(
        F.col("url").alias("source_url"), F.col("_h.dateId").alias("date_id"), "province",
        "location_id",
        *[F.when(count_ok(F.col(f"_h.{w}")), count_value(F.col(f"_h.{w}"))).alias(c)
          for w, c in schemas.COUNT_FIELDS], "fetched_at", "pos")


def province_history_coverage(pages: DataFrame, docs: DataFrame,
                              script_id: str = SCRIPT_ID) -> DataFrame:
    """Per province, days known only from snapshots and only from its history.

    Pages are parsed once: what both sides need of them is reduced to distinct
    rows and checkpointed. The lists are bounded by the number of days.
    """
    shared_dir(pages.sparkSession)
    provinces = (province_snapshot_records(pages, script_id)
                 .select("date_id", "province", "location_id", "history_url").distinct().checkpoint())
    history = history_records(provinces, docs)
    days = (provinces.select("province", "date_id", F.lit(True).alias("snapshot"))
            .unionByName(history.select("province", "date_id", F.lit(False).alias("snapshot")))
            .filter(F.col("date_id").isNotNull())
            .groupBy("province", "date_id")
            .agg(F.bool_or("snapshot").alias("in_snapshot"),
                 F.bool_or(~F.col("snapshot")).alias("in_history")))

    def only(here: str, there: str) -> Column:
        return F.sort_array(F.collect_set(F.when(F.col(here) & ~F.col(there), F.col("date_id"))))

    return days.groupBy("province").agg(only("in_snapshot", "in_history").alias("snapshot_only"),
                                        only("in_history", "in_snapshot").alias("history_only"))


def history_messages(history: DataFrame) -> DataFrame:
    """History rows as province messages: no history URL and no city."""
    return history.select(case_message_json(history.drop("source_url")).alias("value"))


def history_fetch_backlog(pages: DataFrame, log: DataFrame, docs: DataFrame,
                          script_id: str = SCRIPT_ID) -> DataFrame:
    """Referred history URLs without a usable fetched document."""
    from_pages = (province_snapshot_records(pages, script_id)
                  .filter(F.col("history_url").isNotNull()).select(F.col("history_url").alias("url")))
    from_log = (decode_case_reports(log)
                .filter(F.col("city").isNull() & F.col("history_url").isNotNull())
                .select(F.col("history_url").alias("url")))
    referred = from_pages.unionByName(from_log).groupBy("url").agg(
        F.count(F.lit(1)).alias("referrers"))
    status = _doc_status(docs).groupBy("url").agg(F.max("has_data").alias("_usable"))
    return (referred.join(status, "url", "left")
            .filter(~F.coalesce(F.col("_usable"), F.lit(False)))
            .select("url", "referrers", F.col("_usable").isNotNull().alias("fetched")))


def shifted_dates(pages: DataFrame, days: int = -1) -> DataFrame:
    """Crawl days and fetch times moved by ``days`` calendar days."""
    return with_shifted_date(pages, "date_id", "fetched_at", days).select(
        "page_id", "shifted_at", "shifted_day")
