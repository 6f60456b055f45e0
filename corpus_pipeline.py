"""From raw documents to training text, in five stages.

Every stage takes the documents that the one before it kept. ``run`` applies
them to the table ``documents`` of a folder and writes each stage's result below
the shared folder that ``spark.checkpoint.dir`` names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epiboard.llm.decontaminate import remove_benchmark_text
from epiboard.llm.jobs import tokenizer_file
from epiboard.llm.line_templates import drop_recurring_lines
from epiboard.llm.piece_bpe import encode_pieces
from epiboard.llm.simhash import drop_near_duplicates
from epiboard.llm.toxicity import drop_toxic, train_toxicity
from epiboard.session import run_dir


def _measured(docs: DataFrame) -> DataFrame:
    """Documents whose texts may be shorter than before, with n_chars set anew."""
    return docs.withColumn("n_chars", F.length("text").cast("long"))


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a classifier trained on the table ``labels`` doesn't call toxic."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    return drop_toxic(docs, train_toxicity(docs, labels))


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that an earlier document already has."""
    return _measured(drop_recurring_lines(docs))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of the table ``benchmark``."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return _measured(remove_benchmark_text(docs, benchmark))


def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' SentencePiece ids, and the text that they decode to."""
    model = tokenizer_file("piece_bpe_32k.model")
    encoded = encode_pieces(docs.select("doc_id", "lang", "source", "text"), model, decoded="decoded")
    return encoded.drop("text").withColumnRenamed("decoded", "text")


STAGES = [
    ("toxicity", toxicity),
    ("line dedup", line_dedup),
    ("near duplicates", near_duplicates),
    ("benchmark decontamination", decontamination),
    ("SentencePiece tokens", tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the last one's result."""
    folder = run_dir(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
