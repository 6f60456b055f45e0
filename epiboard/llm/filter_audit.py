"""How quality filters interact, whatever order they are applied in.

A document is removed at the first filter it fails. For every order of the filters
that step is the least of the failed filters' places in it. Documents that fail the
same filters go at the same steps, so they are counted together first; a matrix of
failed filters and one of places, combined by minimum, then give the steps of all
groups in all orders at once.
"""

from __future__ import annotations

from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epiboard.session import shared_dir


def removal_steps(failed: np.ndarray, places: np.ndarray) -> np.ndarray:
    """The step (from 1) at which each group goes in each order; one past the last if never.

    ``failed`` says which filters a group fails (groups by filters), ``places`` at which
    step each filter is applied (orders by filters).
    """
    never = failed.shape[1] + 1
    return np.where(failed[None], places[:, None], never).min(axis=2)


def _audit(part: pd.DataFrame, filters: list[str], marks: list[str]) -> pd.DataFrame:
    """All orders and steps of one part, given as groups of documents alike."""
    size = len(filters)
    orders = np.array(list(permutations(range(size))))
    places = np.argsort(orders, axis=1) + 1
    failed, many = part[filters].to_numpy(bool), part["_many"].to_numpy(np.int64)
    step = removal_steps(failed, places)
    steps = np.arange(1, size + 1)
    gone = (step[:, None] == steps[:, None]).astype(np.int64)  # orders by steps by groups
    removed = gone @ many
    # A filter is redundant for documents that fail it after they went.
    late = (failed[None] & (places[:, None] > step[:, :, None])).astype(np.int64)
    redundant = np.einsum("ogf,g->of", late, many)
    only = failed & (failed.sum(axis=1) == 1)[:, None]
    shapley = np.zeros(size, np.int64)
    np.add.at(shapley, orders, removed)
    names = np.array(filters)[orders]
    return pd.DataFrame({
        "filter_order": np.repeat(["".join(row) for row in names], size),
        "step": np.tile(steps, len(orders)).astype(np.int32),
        "kept": (many.sum() - removed.cumsum(axis=1)).ravel(),
        "removed": removed.ravel(),
        "redundant": np.take_along_axis(redundant, orders, axis=1).ravel(),
        "unique_fails": (many @ only.astype(np.int64))[orders].ravel(),
        **{f"{mark}_lost": (gone @ (many * part[mark].to_numpy(bool))).ravel() for mark in marks},
        "shapley": shapley[orders].ravel()})


def audit_filters(df: DataFrame, filters: list[str], part: str = "part",
                  marks: list[str] = ()) -> DataFrame:
    """What each filter removes at each step of every order, for each value of ``part``.

    ``filters`` names boolean columns that are true for documents that fail; null is
    false. Returns part, filter_order (the names joined), step (from 1) and counts of
    rows: kept after the step, removed by it, redundant (failing its filter, but gone
    before), unique_fails (failing no other filter), one ``<mark>_lost`` for the rows
    removed of which the boolean column ``mark`` is true, and shapley, the rows that
    its filter removes over all orders together.

    Rows are counted before they are shuffled, so a part's task gets at most one row for each
    combination of filters and marks. Orders grow with the factorial of the filters: five
    have 120. Without rows there are no parts.
    """
    filters, marks = list(filters), list(marks)
    flags = [F.coalesce(F.col(name), F.lit(False)).alias(name) for name in filters + marks]
    groups = df.select(F.col(part).alias("part"), *flags).groupBy("part", *filters, *marks).agg(
        F.count(F.lit(1)).alias("_many"))
    counts = [*("kept removed redundant unique_fails".split()), *(f"{mark}_lost" for mark in marks), "shapley"]

    def audit(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        result = _audit(rows, filters, marks)
        result.insert(0, "part", key[0])
        return result

    return groups.groupBy("part").applyInPandas(
        audit, f"part {dict(groups.dtypes)['part']}, filter_order string, step int, "
               + ", ".join(f"`{name}` long" for name in counts))


def first_copies(df: DataFrame, doc_id: str = "doc_id", digest: str = "digest") -> DataFrame:
    """(doc_id, digest) of the smallest id that each digest stands under; a null id is smallest."""
    least = F.min(F.struct(F.col(doc_id).isNotNull().alias("known"), F.col(doc_id).alias("id")))
    return df.groupBy(digest).agg(least.alias("_first")).select(F.col("_first.id").alias(doc_id), digest)


def flag_later_copies(df: DataFrame, doc_id: str = "doc_id", digest: str = "digest",
                      flag: str = "copy") -> DataFrame:
    """Add ``flag``: whether a smaller id has the same digest.

    The first copies come back to the rows by id, so the copies of a text that a large part of
    all documents share never meet in one task.
    """
    firsts = first_copies(df, doc_id, digest).select(
        F.col(doc_id).alias("_id"), F.col(digest).alias("_digest"), F.lit(False).alias("_copy"))
    joined = df.join(firsts, F.col(doc_id).eqNullSafe(F.col("_id")) & (F.col(digest) == F.col("_digest")), "left")
    return joined.select("*", F.coalesce("_copy", F.lit(True)).alias(flag)).drop("_id", "_digest", "_copy")


def audit_text_filters(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Audit five common filters on whole texts, for each language.

    A: fewer than 100 words; B: fewer than 80% distinct words; C: more than 10% capital
    letters A to Z; D: holds one of #$%&*|; E: a smaller doc_id has the same text. Words are
    what white space of ASCII parts. ``labels`` (doc_id, quality, toxic) tells how many good and
    toxic documents each step removes; of repeated labels, one that is 1 counts.
    A null text is empty and a null lang an empty string.
    """
    shared_dir(documents.sparkSession)
    text = F.coalesce("text", F.lit(""))
    words = F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda word: word != "")
    measured = documents.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), text.alias("text"),
                                words.alias("words"))
    # Only these few columns go on; the texts are read once and never shuffled.
    judged = measured.select(
        "doc_id", "part", F.unhex(F.sha2("text", 256)).alias("digest"),
        (F.size("words") < 100).alias("A"),
        (100 * F.size(F.array_distinct("words")) < 80 * F.size("words")).alias("B"),
        (100 * F.length(F.regexp_replace("text", "[^A-Z]+", "")) > 10 * F.length("text")).alias("C"),
        F.col("text").rlike(r"[#$%&*|]").alias("D")).checkpoint()
    marks = labels.filter("doc_id IS NOT NULL").groupBy("doc_id").agg(
        F.bool_or(F.col("quality") == 1).alias("good"), F.bool_or(F.col("toxic") == 1).alias("toxic"))
    return audit_filters(flag_later_copies(judged, flag="E").join(marks, "doc_id", "left"),
                         list("ABCDE"), marks=["good", "toxic"])
