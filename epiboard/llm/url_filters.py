"""URL lists as they stood when each page was fetched.

List entries are dated: a rule is listed as blocked or allowed, and later changed
or removed. The dated entries of each rule become validity intervals, and every
capture is judged by the rules in force on the day of its fetch. All of it runs
as DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REST = r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?"


def rule_intervals(entries: DataFrame) -> DataFrame:
    """(rule, intervals): when each rule was in force, and its verdict then.

    ``entries`` has rule, listed_on (a date) and verdict: 'block', 'allow' or
    'remove'. An entry holds from its day until the rule's next one. Of entries
    of one rule and day, block goes before allow, and allow before remove.
    Entries with a null or another verdict are left out.
    """
    strength = F.when(F.col("verdict") == "block", 2).when(F.col("verdict") == "allow", 1).when(
        F.col("verdict") == "remove", 0)
    daily = (entries.select(F.lower(F.trim("rule")).alias("rule"), F.to_date("listed_on").alias("since"),
                            strength.alias("strength"))
             .dropna().groupBy("rule", "since").agg(F.max("strength").alias("strength")))
    # A rule has at most one entry for each day of the calendar.
    dated = daily.groupBy("rule").agg(F.sort_array(F.collect_list(F.struct("since", "strength")))
                                      .alias("dated"))
    spans = F.transform("dated", lambda entry, at: F.struct(
        entry["since"].alias("since"), F.get("dated", at + 1)["since"].alias("until"),
        F.when(entry["strength"] == 2, "block").otherwise("allow").alias("verdict"),
        entry["strength"].alias("strength")))
    return dated.select("rule", F.filter(spans, lambda span: span["strength"] > 0).alias("intervals"))


def _rules_of(url: Column, depth: Column) -> Column:
    """Every rule of up to ``depth`` path segments that covers a URL.

    Each comes with its number of host labels and path segments.
    """
    host = F.rtrim(F.lower(F.regexp_extract(url, REST + r"([^/?#:]*)", 1)), F.lit("."))
    labels = F.split(host, r"\.")
    path = F.regexp_extract(url, REST + r"[^/?#]*([^?#]*)", 1)
    segments = F.slice(F.filter(F.split(F.lower(path), "/"), lambda part: part != ""), 1, depth)
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda size: F.struct(
        F.array_join(F.slice(labels, -size, size), ".").alias("name"), size.alias("size")))
    prefixes = F.transform(F.sequence(F.lit(0), F.size(segments)), lambda size: F.struct(
        F.array_join(F.concat(F.array(F.lit("")), F.slice(segments, 1, size)), "/").alias("name"),
        size.alias("size")))
    return F.when(host != "", F.flatten(F.transform(suffixes, lambda suffix: F.transform(
        prefixes, lambda prefix: F.struct(
            suffix["size"].alias("labels"), prefix["size"].alias("segments"),
            F.concat(suffix["name"], prefix["name"]).alias("rule"))))))


def judge_captures(captures: DataFrame, entries: DataFrame, url: str = "url",
                   fetched_at: str = "fetched_at") -> DataFrame:
    """Add ``verdict``, ``rule`` and ``listed_on`` to each capture.

    A rule is a domain, which covers its subdomains, or a domain with any
    number of path segments. Of the rules in force on the day of the fetch, the
    one with the longest domain and then the longest path decides. Captures that
    no rule covers, and those without a URL or time, have nulls. Columns of
    these names in ``captures`` are replaced.
    """
    kept = [name for name in captures.columns if name not in ("verdict", "rule", "listed_on")]
    captures = captures.select(*kept, F.col(url).alias("_url"), F.to_date(fetched_at).alias("_day"))
    # A verdict depends on the URL and the day only, so each pair is judged once.
    # Paths are looked up as deep as any rule goes.
    deepest = entries.agg(F.coalesce(F.max(F.array_size(F.split("rule", "/")) - 1), F.lit(0)).alias("_depth"))
    asked = (captures.select("_url", "_day").dropna().distinct().crossJoin(F.broadcast(deepest))
             .select("_url", "_day", F.explode(_rules_of(F.col("_url"), F.col("_depth"))).alias("_covers")))
    in_force = F.get(F.filter("intervals", lambda span: (span["since"] <= F.col("_day")) & (
        span["until"].isNull() | (F.col("_day") < span["until"]))), F.lit(0))
    judged = (asked.select("_url", "_day", "_covers", F.col("_covers.rule").alias("rule"))
              .join(rule_intervals(entries), "rule").withColumn("_span", in_force)
              .filter(F.col("_span").isNotNull())
              .groupBy("_url", "_day").agg(F.max(F.struct("_covers", "_span")).alias("_best")))
    return captures.join(judged, ["_url", "_day"], "left").select(
        *kept, F.col("_best._span.verdict").alias("verdict"), F.col("_best._covers.rule").alias("rule"),
        F.col("_best._span.since").alias("listed_on"))
