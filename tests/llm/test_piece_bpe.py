import os
import random

import pytest
import sentencepiece

from epiboard.llm.piece_bpe import decode_pieces, encode_pieces, load_model


@pytest.fixture(scope="module")
def model_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def odd_texts():
    """Texts made up for the test: white space runs, rare characters, long words."""
    dice = random.Random(7)
    texts = [None, "", " ", "  a", "a   b ", " " * 49 + "\n" + " " * 50, " " * 27 + "the", "▁▁x",
             "<s></s><0x0A>", "\x00a\x01", "漢字かな한국어", "� x", "x" * 3000, "é"]
    for alphabet in ("  ▁ab\n.", "aAbB <>=_-/1234", "éß漢😀a "):
        texts += ["".join(dice.choices(alphabet, k=dice.randint(1, 150))) for _ in range(80)]
    return texts


def test_ids_and_text_equal_the_library(spark, sf001, model_file):
    library = sentencepiece.SentencePieceProcessor(model_file=model_file)
    texts = odd_texts() + [row.text for row in spark.read.parquet(f"{sf001}/documents.parquet")
                           .select("text").collect()]
    df = spark.createDataFrame([(n, text, "old") for n, text in enumerate(texts)],
                               "id int, text string, piece_ids string")
    encoded = encode_pieces(df, model_file, decoded="at_once")
    found = {row.id: row for row in decode_pieces(encoded, model_file).collect()}
    assert len(found) == len(texts)
    for number, text in enumerate(texts):
        ids = library.encode(text or "", add_bos=True, add_eos=True)
        assert found[number].piece_ids == ids
        assert found[number].decoded == found[number].at_once == library.decode(ids)


def test_any_ids_decode_as_in_the_library(model_file):
    library = sentencepiece.SentencePieceProcessor(model_file=model_file)
    with open(model_file, "rb") as file:
        model = load_model(file.read())
    dice = random.Random(3)
    for _ in range(2000):
        ids = [dice.choice([dice.randrange(300), dice.randrange(32000)]) for _ in range(8)]
        assert model.decode(ids) == library.decode(ids)


def test_empty_table(spark, model_file):
    empty = spark.createDataFrame([], "text string")
    assert decode_pieces(encode_pieces(empty, model_file), model_file).collect() == []
