"""Web archives (WARC files) written and read by Spark tasks in parallel.

Reading cuts the files at the text that begins every record, so a large file is
read by many tasks. That text may also stand inside a page. Each place where a
record may begin names the place where the next one would, and only the places
that this chain reaches from the start of the file are records.
"""

from __future__ import annotations

import re
from base64 import b32encode
from collections.abc import Iterator
from hashlib import sha1

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from epiboard.session import shared_dir

MAGIC = b"WARC/1.1\r\n"
END = b"\r\n\r\n"
# Revisits up to this number are broadcast to the tasks that write the pages.
SMALL_TABLE = 1_000_000

FIELDS = ("record_id string, record_type string, target_uri string, refers_to string, "
          "payload_bytes long, payload_digest string, payload binary")


def payload_digest(content: Column) -> Column:
    """The base32 SHA-1 of a string's UTF-8 bytes."""
    digits = F.sha1(F.encode(content, "UTF-8"))
    # Five hexadecimal digits make four of base 32.
    groups = [F.lpad(F.conv(F.substring(digits, at, 5), 16, 32), 4, "0") for at in range(1, 41, 5)]
    return F.translate(F.concat(*groups), "0123456789ABCDEFGHIJKLMNOPQRSTUV",
                       "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _revisits(pages: DataFrame, least_bytes: int) -> DataFrame:
    """(page_id, _digest, _first) of pages whose payload a smaller page_id has."""
    named = pages.filter(F.octet_length("_payload") >= least_bytes).select("page_id", "_digest")
    shared = (named.groupBy("_digest").agg(F.min("page_id").alias("_first"),
                                           F.count(F.lit(1)).alias("_many"))
              .filter("_many > 1").drop("_many"))
    return named.join(shared, "_digest").filter("page_id != _first").distinct()


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0) -> None:
    """Write a record for each row of page_id, url and html below ``folder``.

    Of pages with equal payloads of at least ``least_bytes``, the one with the
    smallest page_id holds the payload and the others refer to it. A null html is
    an empty payload.
    """
    shared_dir(pages.sparkSession)
    pages = pages.select("page_id", F.regexp_replace("url", r"[\r\n]", "").alias("url"),
                         F.coalesce("html", F.lit("")).alias("_payload"))
    pages = pages.withColumn("_digest", payload_digest(F.col("_payload")))
    revisits = _revisits(pages, least_bytes).checkpoint()
    if revisits.count() <= SMALL_TABLE:
        revisits = F.broadcast(revisits)
    again = F.col("_first").isNotNull()
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.octet_length("_payload").cast("string"), F.lit("\r\n\r\n"))
    block = F.concat(http, F.when(again, F.lit("")).otherwise(F.col("_payload")))

    def field(name: str, value: Column) -> Column:
        return F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit(""))

    record = F.concat(
        F.lit(MAGIC.decode()), F.lit("WARC-Type: "), F.when(again, "revisit").otherwise("response"),
        F.lit("\r\n"), field("WARC-Record-ID", F.format_string("<urn:page:%d>", "page_id")),
        field("WARC-Date", F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        field("WARC-Target-URI", F.col("url")),
        field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "_digest")),
        field("WARC-Refers-To", F.when(again, F.format_string("<urn:page:%d>", "_first"))),
        field("Content-Type", F.lit("application/http;msgtype=response")),
        field("Content-Length", F.octet_length(block).cast("string")), F.lit("\r\n"), block,
        F.lit("\r\n\r"))  # the writer ends each row with the last line feed
    (pages.join(revisits, ["page_id", "_digest"], "left").select(record.alias("value"))
     .write.option("lineSep", "\n").text(folder))


def _parse(data: memoryview, start: int) -> tuple[int, int, dict] | None:
    """Where a record's block and the next record begin, and its fields."""
    head = re.compile(rb"(?:[^\r\n]+\r\n)*\r\n").match(data, start + len(MAGIC))
    if not head:
        return None
    fields = {name.lower(): value.strip() for name, _, value in (
        line.partition(b":") for line in head.group().split(b"\r\n"))}
    length = fields.get(b"content-length", b"")
    if not length.isdigit():
        return None
    return head.end(), head.end() + int(length) + len(END), fields


def _describe(fields: dict, block: bytes) -> tuple:
    """The columns FIELDS of a record."""
    head, _, payload = block.partition(END)
    text = lambda name: fields[name].decode(errors="replace") if name in fields else None
    if fields.get(b"warc-type") != b"revisit":
        size, digest = len(payload), b32encode(sha1(payload).digest()).decode()
    else:
        length = re.search(rb"(?i)\r\ncontent-length: *([0-9]+)", head)
        size = int(length[1]) if length else None
        digest = (text(b"warc-payload-digest") or "").removeprefix("sha1:") or None
    return (text(b"warc-record-id"), text(b"warc-type"), text(b"warc-target-uri"),
            text(b"warc-refers-to"), size, digest, payload)


PLACES = ("file string, split long, size long, at long, next long, leaves long, whole boolean, "
          + FIELDS)


def _splits(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, int, bytes]]:
    """The bytes of each split of a file, from the first record start in it."""
    name, parts = None, []
    for batch in batches:
        for file, split, value in zip(*(batch.column(c).to_pylist() for c in ("file", "split", "value"))):
            if (file, split) != name:
                if parts:
                    yield *name, b"".join(parts)
                name, parts = (file, split), [] if split else [value]
                if not split:
                    continue
            parts += [MAGIC, value]
    if parts:
        yield *name, b"".join(parts)


def _places(batches: Iterator[pa.RecordBatch], with_payload: bool) -> Iterator[pa.RecordBatch]:
    """Each place where a record may begin, and one row for each split itself.

    at, next and leaves count from the split's first byte; leaves is where the
    chain from here first steps out of the split, null if it breaks before.
    """
    for file, split, data in _splits(batches):
        rows, leaves = [], {}
        starts = [found.start() for found in re.finditer(re.escape(MAGIC), data)]
        for at in reversed(starts):
            if parsed := _parse(data, at):
                begin, after, fields = parsed
                leaves[at] = after if after >= len(data) else leaves.get(after)
                whole = after - len(END) <= len(data)
                found = _describe(fields, data[begin:after - len(END)]) if whole else (None,) * 7
                rows.append((file, split, None, at, after, leaves[at], whole, *found[:6],
                             found[6] if with_payload else None))
        rows.append((file, split, len(data), *[None] * 11))
        yield _batch(rows)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = {"string": pa.string(), "long": pa.int64(), "boolean": pa.bool_(), "binary": pa.binary()}
    columns = [column.split() for column in PLACES.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(values, kinds[kind]) for values, (_, kind)
                                       in zip(zip(*rows), columns)], [name for name, _ in columns])


def _reached_splits(places: DataFrame) -> DataFrame:
    """(file, entry): where the chain from each file's start enters its splits.

    Pointer jumping: every round doubles the number of splits that a jump
    crosses, so a file of a thousand splits takes ten rounds.
    """
    jumps = places.filter("leaves IS NOT NULL").select("file", F.col("start").alias("entry"),
                                                       (F.col("base") + F.col("leaves")).alias("to"))
    reached = places.filter("start = 0").select("file", F.col("start").alias("entry"))
    while True:
        step = reached.join(jumps, ["file", "entry"]).select("file", F.col("to").alias("entry"))
        more = reached.union(step).distinct().checkpoint()
        if more.count() == reached.count():
            return more
        reached = more
        after = jumps.select("file", F.col("entry").alias("to"), F.col("to").alias("_to"))
        jumps = jumps.join(after, ["file", "to"]).select("file", "entry", F.col("_to").alias("to")) \
            .checkpoint()


def _walk(table: pa.Table) -> pa.Table:
    """The rows of a split that its chain passes, from where it enters."""
    following = dict(zip(table.column("start").to_pylist(), table.column("end").to_pylist()))
    at, passed = next(filter(None.__ne__, table.column("entry").to_pylist()), None), set()
    while at in following:
        passed.add(at)
        at = following[at]
    kept = [start in passed for start in table.column("start").to_pylist()]
    return table.drop_columns(["entry"]).filter(pa.array(kept, pa.bool_()))


def _complete(records: DataFrame, pieces: DataFrame, bases: DataFrame, with_payload: bool) -> DataFrame:
    """Records whose payload goes on in later splits, put together from all of them."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file, split, data in _splits(batches):
            yield pa.RecordBatch.from_arrays([pa.array([file]), pa.array([split]), pa.array([data])],
                                             ["file", "split", "data"])

    def join(table: pa.Table) -> pa.Table:
        rows = sorted(table.select(["base", "data", "start", "end"]).to_pylist(), key=lambda x: x["base"])
        data = b"".join(row["data"] for row in rows)[rows[0]["start"] - rows[0]["base"]:]
        begin, after, fields = _parse(data, 0)
        found = _describe(fields, data[begin:after - len(END)])
        row = (table.column("file")[0].as_py(), rows[0]["start"], *found[:6],
               found[6] if with_payload else None)
        names = ["file", "start", *(field.split()[0] for field in FIELDS.split(", "))]
        kinds = [pa.string(), pa.int64(), *[pa.string()] * 4, pa.int64(), pa.string(), pa.binary()]
        return pa.table([pa.array([value], kind) for value, kind in zip(row, kinds)], names)

    wanted = records.select("file", "start", "end")
    bytes_of = (pieces.join(wanted.select("file").distinct(), "file", "left_semi")
                .mapInArrow(cut, "file string, split long, data binary").join(bases, ["file", "split"]))
    return (bytes_of.join(wanted, "file")
            .filter("base < end AND base + octet_length(data) > start")
            .groupBy("file", "start").applyInArrow(join, f"file string, start long, {FIELDS}"))


def read_archives(spark: SparkSession, folder: str, payload: bool = True) -> DataFrame:
    """The records of all WARC files in a folder, in no particular order.

    Returns file, start (the record's first byte) and the columns of FIELDS.
    payload_bytes and payload_digest are taken from the payload itself, for
    revisits from their headers. Without ``payload`` that column is null and no
    page leaves the task that reads it. A task holds one split of a file
    (spark.sql.files.maxPartitionBytes) in memory. Files must not be compressed.
    """
    shared_dir(spark)
    pieces = spark.read.option("lineSep", MAGIC.decode()).text(folder).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("split"),
        F.col("value").cast("binary").alias("value"))
    found = pieces.mapInArrow(lambda batches: _places(batches, payload), PLACES).checkpoint()
    earlier = Window.partitionBy("file").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    bases = found.filter("size IS NOT NULL").select(
        "file", "split", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("base"))
    places = (found.filter("size IS NULL").join(bases, ["file", "split"])
              .withColumn("start", F.col("base") + F.col("at")).withColumn("end", F.col("base") + F.col("next")))
    entries = _reached_splits(places.select("file", "start", "base", "leaves").checkpoint())
    narrow = places.select("file", "split", "start", "end").join(
        entries.select("file", F.col("entry").alias("start"), F.col("entry")), ["file", "start"], "left")
    chain = narrow.select("file", "split", "start", "end", "entry").groupBy("file", "split").applyInArrow(
        _walk, "file string, split long, start long, end long")
    records = places.join(chain.select("file", "start"), ["file", "start"])
    columns = ["file", "start", *(field.split()[0] for field in FIELDS.split(", "))]
    parted = records.filter("NOT whole").select("file", "start", "end").checkpoint()
    whole = records.filter("whole").select(columns)
    return whole if parted.isEmpty() else whole.union(_complete(parted, pieces, bases, payload))
