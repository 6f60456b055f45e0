"""Runnable jobs of this package over the tables of one folder.

Each job takes a session and the folder that holds ``<table>.parquet`` and
returns its whole result. Files of public tokenizers are looked up in the folder
that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import hashlib
import os
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from epiboard.llm.columns import add_columns
from epiboard.llm.decontaminate import find_benchmark_text
from epiboard.llm.fill_in_middle import fill_in_middle, restored
from epiboard.llm.filter_audit import audit_text_filters
from epiboard.llm.hilbert_search import nearest_vectors
from epiboard.llm.importance import add_importance, gram_models, resample
from epiboard.llm.line_templates import drop_recurring_lines
from epiboard.llm.piece_bpe import encode_pieces
from epiboard.llm.secret_scan import PATTERN_KINDS, find_secrets
from epiboard.llm.simhash import near_duplicate_groups
from epiboard.llm.token_files import read_token_files, unpack_ids, write_token_files
from epiboard.llm.toxicity import score_toxicity, train_toxicity
from epiboard.llm.warc import read_archives, write_archives
from epiboard.session import run_dir


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def _held_out() -> F.Column:
    """Documents that a classifier is tested on, a third of all."""
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def ids_digest(rows: pa.Array) -> list[pa.Array]:
    """SHA-256 of each row's ids as little-endian unsigned 32-bit integers."""
    flat = rows.flatten().to_numpy(zero_copy_only=False).astype("<u4")
    ends = np.append(0, np.cumsum(pc.list_value_length(rows).to_numpy(zero_copy_only=False)))
    return [pa.array([hashlib.sha256(flat[a:b]).hexdigest() for a, b in zip(ends, ends[1:])],
                     pa.string())]


def piece_round_trip_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Digests of every document's SentencePiece ids and of the text they decode to."""
    model = tokenizer_file("piece_bpe_32k.model")
    decoded = encode_pieces(_table(spark, sf_dir, "documents").select("doc_id", "text"), model,
                            decoded="decoded").drop("text")
    digest = add_columns(decoded, "piece_ids",
                         StructType([StructField("ids_sha256", StringType(), False)]), ids_digest)
    return digest.select("doc_id", F.size("piece_ids").cast("long").alias("n_tokens"), "ids_sha256",
                         F.sha2("decoded", 256).alias("decoded_sha256"))


def near_duplicates_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = near_duplicate_groups(_table(spark, sf_dir, "documents"))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def benchmark_hits_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of every document repeats which benchmark items."""
    found = find_benchmark_text(_table(spark, sf_dir, "documents").select("doc_id", "text"),
                                _table(spark, sf_dir, "benchmark"))
    hits = F.aggregate("hit_spans", F.lit(0).cast("long"), lambda n, x: n + x["end"] - x["start"])
    return found.select("doc_id", "n_words", hits.alias("n_hit"),
                        F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
                        (F.size("hit_spans") > 0).alias("contaminated"))


def toxicity_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity score of every document, by a model of two thirds of the labels."""
    documents = _table(spark, sf_dir, "documents").select("doc_id", "text")
    model = train_toxicity(documents, _table(spark, sf_dir, "labels").filter(~_held_out()))
    return score_toxicity(documents, model).select(
        "doc_id", _held_out().alias("held_out"), "score",
        (F.col("score") >= 0.7).cast("int").alias("predicted"))


def line_dedup_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document without the lines that earlier documents already have."""
    documents = _table(spark, sf_dir, "documents").select("doc_id", "text")
    return drop_recurring_lines(documents, dropped="lines_dropped")


def token_files_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's place, length and checksum in the corpus's token files."""
    folder = run_dir(spark, "tokens")
    write_token_files(_table(spark, sf_dir, "documents"), folder,
                      tokenizer_file("word_bpe_49k.json"), end_id=2)

    def checksum(records: pa.Array) -> list[pa.Array]:
        return [pa.array([crc32(unpack_ids(record).astype("<u4")) for record in records.to_pylist()],
                         pa.int64())]

    added = StructType([StructField("ids_crc32", LongType(), False)])
    return add_columns(read_token_files(spark, folder), "record", added, checksum).select(
        "doc_id", "start", "n_tokens", "ids_crc32")


def nearest_vectors_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The twenty nearest other embeddings of every twentieth one."""
    vectors = _table(spark, sf_dir, "embeddings").select("vec_id", F.col("embedding").alias("vector"))
    return nearest_vectors(vectors, F.col("vec_id") % 20 == 0)


def resampled_documents_job(spark: SparkSession, sf_dir: str, target_rows: int = 100_000) -> DataFrame:
    """Documents drawn to resemble those labelled as good.

    As many are drawn as there are good ones by the share among the labels. The
    target's model is counted on about ``target_rows`` of the good documents, those
    whose ids hash lowest, so that their ids can be broadcast however many labels
    there are; the raw text's model is counted on all documents.
    """
    documents = _table(spark, sf_dir, "documents").select("doc_id", "text")
    labels = _table(spark, sf_dir, "labels").filter("doc_id IS NOT NULL")
    share, good = labels.agg(F.avg("quality"), F.count_if(F.col("quality") == 1)).first()
    taken = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 32)) < (1 << 32) * min(1.0, target_rows / max(1, good))
    target = labels.filter((F.col("quality") == 1) & taken).select("doc_id", F.lit(True).alias("target")).distinct()
    models = gram_models(documents.join(F.broadcast(target), "doc_id", "left"))
    weighed = add_importance(documents, *models).drop("text")
    everyone = documents.count()
    return resample(weighed, everyone if share is None else round(share * everyone))


def archived_pages_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every page as its WARC record tells, after writing and reading the archives."""
    folder = f"{run_dir(spark, 'archives')}/warc"
    write_archives(_table(spark, sf_dir, "pages"), folder)
    number = lambda name: F.regexp_extract(name, r"^<urn:page:(\d+)>$", 1).cast("long")
    return read_archives(spark, folder, payload=False).select(
        number("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.when(F.col("refers_to").isNotNull(), number("refers_to")).alias("refers_to"))


def fill_in_middle_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Digests of every document as a fill-in-middle example, and of the text it gives back."""
    examples = fill_in_middle(_table(spark, sf_dir, "documents").select("doc_id", "text")).drop("text")
    return examples.select("doc_id", "n", "form", "prefix_chars", "middle_chars",
                           F.sha2("output", 256).alias("output_sha256"),
                           F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"))


def filter_audit_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What five quality filters remove at each step of every order, by language."""
    return audit_text_filters(_table(spark, sf_dir, "documents"), _table(spark, sf_dir, "labels"))


def secret_scan_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many secrets every document holds, and where they stand."""
    found = find_secrets(_table(spark, sf_dir, "documents").select("doc_id", "text"))
    base = F.filter("secrets", lambda secret: secret["kind"].isin(PATTERN_KINDS))
    listed = lambda spans: F.array_join(F.transform(
        spans, lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"])), ",")
    return found.select(
        "doc_id", *(F.size(F.filter("secrets", lambda secret: secret["kind"] == kind)).cast("long").alias(f"n_{kind}")
                    for kind in PATTERN_KINDS),
        F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))
