import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from epiboard.llm.jobs import toxicity_job
from epiboard.llm.toxicity import (PENALTY, TrainingTexts, distinct_words, drop_toxic, score_toxicity,
                                   train_toxicity, word_grams)


def test_held_out_accuracy(spark, data_root):
    folder = f"{data_root}/sf0.1"
    scored = toxicity_job(spark, folder).join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id")
    table = {(row.toxic, row.predicted): row["count"] for row in
             scored.filter("held_out").groupBy("toxic", "predicted").count().collect()}
    caught, missed = table[1, 1], table.get((1, 0), 0)
    assert caught / (caught + missed) > 0.91
    assert table.get((0, 1), 0) / (table[0, 0] + table.get((0, 1), 0)) < 0.01


def test_odd_rows(spark):
    # Made-up texts; "grumble" stands for a toxic word.
    rows = [(n, f"word{n} grumbles here" if n % 2 else f"word{n} smiles here") for n in range(60)]
    documents = spark.createDataFrame(rows + [(100, None), (101, ""), (None, "grumbles")],
                                      "doc_id long, text string").withColumn("score", F.lit("x"))
    labels = spark.createDataFrame([(n, n % 2) for n in range(60)] + [(1, 1), (2, None), (None, 1)],
                                   "doc_id long, toxic int")
    model = train_toxicity(documents, labels)
    scores = {row.doc_id: row.score for row in score_toxicity(documents, model).collect()}
    assert all((scores[n] > 0.7) == bool(n % 2) for n in range(60))
    assert scores[100] == scores[101] and scores[None] > 0.7
    kept = drop_toxic(documents, model)
    assert kept.columns == documents.columns and kept.count() == 32
    one_kind = train_toxicity(documents, labels.filter("toxic = 0"))
    assert {row.score < 0.1 for row in score_toxicity(documents, one_kind).collect()} == {True}
    nothing = train_toxicity(documents.limit(0), labels.limit(0))
    assert {row.score for row in score_toxicity(documents, nothing).collect()} == {0.5}


def test_word_grams_stay_within_words():
    owner, bucket = word_grams(["abc", "", "abcd", "abc"])
    grams = lambda word: sorted(bucket[owner == word].tolist())
    assert np.bincount(owner, minlength=4).tolist() == [6, 0, 9, 6]
    assert grams(0) == grams(3) and len(set(grams(0)) & set(grams(2))) == 3


def plain_fit(texts, toxic):
    """The same model with a full matrix and exact Newton steps; a text's score by its words."""
    kinds = sorted({gram for text in texts for gram in word_grams(list(distinct_words(text)))[1].tolist()})
    place = {gram: at for at, gram in enumerate(kinds)}

    def row(text):
        words = list(distinct_words(text))
        found = np.zeros(len(kinds))
        for gram in word_grams(words)[1].tolist():
            found[place.get(gram, 0)] += gram in place
        return found, len(words) ** 0.5

    raw = np.array([row(text)[0] for text in texts])
    rest = (1 << 18) - len(kinds)
    ratio = [np.log((raw[toxic == label].sum(0) + 1) / (raw[toxic == label].sum() + len(kinds) + rest))
             for label in (1, 0)]
    ratio = ratio[0] - ratio[1]
    data = np.array([np.append(row(text)[0] / row(text)[1] * ratio, 1) for text in texts])
    share = np.where(toxic == 1, len(toxic) / 2 / toxic.sum(), len(toxic) / 2 / (1 - toxic).sum())
    ridge, weights = np.diag([PENALTY] * len(kinds) + [1e-6]), np.zeros(len(kinds) + 1)
    for _ in range(30):
        chance = 1 / (1 + np.exp(-data @ weights))
        curve = data.T @ (data * (share * chance * (1 - chance))[:, None]) + ridge
        weights += np.linalg.solve(curve, data.T @ (share * (toxic - chance)) - ridge @ weights)
    return data @ weights


def test_every_gram_weighs_as_in_a_plain_fit(spark):
    # Made-up texts; each toxic one has a telling word that few others have.
    dice = np.random.default_rng(4)
    common = ["".join(dice.choice(list("abcdeé"), 4)) for _ in range(12)]
    rows = [(n, " ".join([*dice.choice(common, 5), f"{'gru' if n % 4 == 0 else 'smi'}{'xyz'[n // 4 % 3]}"]))
            for n in range(48)]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(n, int(n % 4 == 0)) for n in range(48)], "doc_id long, toxic int")
    toxic = np.array([n % 4 == 0 for n in range(48)]) * 1.0
    model = train_toxicity(documents, labels)
    assert np.count_nonzero(model.weights) > 100
    scores = {row.doc_id: row.score for row in score_toxicity(documents, model).collect()}
    want = 1 / (1 + np.exp(-plain_fit([text for _, text in rows], toxic)))
    assert np.abs(want - [scores[n] for n in range(48)]).max() < 0.02


def test_sparse_matrices():
    words = [["ab", "abc"], [], ["abc"]]
    texts = TrainingTexts(pa.array(words))
    full = np.zeros((3, 1 << 18))
    for row, content in enumerate(words):
        np.add.at(full[row], word_grams(content)[1], 1)
    values = np.random.default_rng(1).random(1 << 18)
    assert np.allclose(texts.sums(values), full @ values / [2 ** 0.5, 1, 1])
    assert np.allclose(texts.gathered(np.array([1., 5., 2.])), np.array([1, 5, 2]) @ full)
