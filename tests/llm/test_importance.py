from collections import Counter
from zlib import crc32

import numpy as np
from pyspark.sql import functions as F

from epiboard.llm.importance import BUCKETS, WORDS, add_importance, gram_models, resample
from epiboard.llm.jobs import resampled_documents_job


def test_good_documents_are_drawn(spark, data_root):
    folder = f"{data_root}/sf0.1"
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    drawn = resampled_documents_job(spark, folder).withColumn("drawn", F.lit(1))
    kept = {row.quality: row.kept for row in labels.join(drawn, "doc_id", "left").groupBy("quality")
            .agg(F.avg(F.coalesce("drawn", F.lit(0))).alias("kept")).collect()}
    assert kept[1] > 0.9 and kept[0] < 0.3


def test_as_many_as_asked_and_in_proportion(spark):
    rows = spark.range(20000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 2 == 0, 0.0)
                                     .otherwise(float(np.log(4))).alias("log_weight"))
    drawn = resample(rows, 1000)
    assert drawn.columns == rows.columns and drawn.count() == 1000
    assert 0.74 < drawn.filter("log_weight > 0").count() / 1000 < 0.86
    assert sorted(resample(rows, 1000).collect()) == sorted(drawn.collect())
    assert resample(rows, 30000).count() == 20000 and resample(rows, 0).count() == 0


def test_odd_texts(spark):
    df = spark.createDataFrame([(1, "good words here"), (2, None), (3, ""), (None, "bad"), (4, "bad bad")],
                               "doc_id long, text string").withColumn("log_weight", F.lit("old"))
    weighed = add_importance(df, *gram_models(df.withColumn("target", F.col("doc_id") == 1)))
    found = {row.doc_id: row.log_weight for row in weighed.collect()}
    assert found[2] == found[3] == 0 and found[1] > 0 > found[4]
    assert resample(weighed.limit(0), 5).collect() == []
    empty = gram_models(df.limit(0).withColumn("target", F.lit(None).cast("boolean")))
    assert all(np.isclose(np.exp(model).sum(), 1) for model in empty)


def buckets(text):
    """Hashed words and word pairs, one at a time."""
    codes = [crc32(word.encode()) for word in WORDS(text or "")]
    pairs = [(a * 0x9E3779B97F4A7C15 % 2**64 ^ b) * 0xC2B2AE3D27D4EB4F % 2**64 >> 32 for a, b in zip(codes, codes[1:])]
    return Counter(code % BUCKETS for code in codes + pairs)


def test_weights_equal_plain_counts(spark, sf001):
    documents = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text")
    long = spark.createDataFrame([(-3, "A line that is repeated, very often.\n" * 70_000)], documents.schema)
    documents = documents.union(long)
    found = {row.doc_id: row.log_weight for row in
             add_importance(documents, *gram_models(documents.withColumn("target", F.col("doc_id") % 3 == 0))).collect()}
    grams = {row.doc_id: buckets(row.text) for row in documents.collect()}
    raw, target = Counter(range(BUCKETS)), Counter(range(BUCKETS))
    for name, counts in grams.items():
        raw.update(counts)
        if name % 3 == 0:
            target.update(counts)
    ratio = {gram: np.log(target[gram] / target.total()) - np.log(raw[gram] / raw.total()) for gram in range(BUCKETS)}
    for name, counts in grams.items():
        assert np.isclose(found[name], sum(many * ratio[gram] for gram, many in counts.items()), rtol=1e-6, atol=1e-6)
