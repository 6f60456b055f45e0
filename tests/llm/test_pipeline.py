"""The whole pipeline on a small table of made-up documents, each of which tests one stage."""

import os

import sentencepiece

import corpus_pipeline

WORDS = [f"{a}{b}{c}" for a in "bdfgklmnprst" for b in "aeiou" for c in "lmnrst"]


def prose(seed, count=60):
    return " ".join(WORDS[(seed * 7919 + n * n * 31 + n * seed) % len(WORDS)] for n in range(count))


def test_each_stage_takes_effect(spark, scratch):
    item = "which of these seven rivers flows from the north into the great inland sea"
    shared = "This notice stands at the end of every page of the collection"
    texts = {n: prose(n) for n in range(60)}
    texts |= {n: f"{prose(n, 40)} grumblesnort {prose(n + 1, 20)}" for n in range(100, 130)}  # toxic
    texts |= {200: f"{prose(200)}\n{shared}", 201: f"{prose(201)}\n{shared}", 202: f"{prose(202)}\n{shared}"}
    texts |= {300: prose(300, 400), 301: prose(300, 400).upper()}  # copies but for their case
    texts |= {400: f"{prose(400)} {item} {prose(401)}", 401: item, 500: "", 501: None}
    columns = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame([(n, text, "en", "web", len(text or "")) for n, text in texts.items()], columns).write.parquet(
        f"{scratch}/documents.parquet")
    spark.createDataFrame([(n, 1, int(100 <= n < 130)) for n in texts if n < 120],
                          "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([("q1", item)], "item_id string, text string").write.parquet(f"{scratch}/benchmark.parquet")

    rows = {row.doc_id: row for row in corpus_pipeline.run(spark, scratch).collect()}
    gone = set(range(100, 130)) | {301, 401}
    # Of the empty texts one stays.
    assert set(rows) | {500, 501} == set(texts) - gone | {500, 501} and len({500, 501} & set(rows)) == 1
    assert shared in rows[200].text and rows[201].text == prose(201) and rows[202].text == prose(202)
    assert item not in rows[400].text and rows[400].text.startswith(prose(400))
    assert all(rows[n].text == texts[n] for n in (*range(60), 300))
    library = sentencepiece.SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    assert rows[7].piece_ids == library.encode(texts[7], add_bos=True, add_eos=True)
