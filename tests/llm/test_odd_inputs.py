"""Inputs that once failed or gave wrong answers. All texts are made up."""

import os

import numpy as np
from pyspark.sql import functions as F

from embudo.llm.language_id import Encoders
from embudo.llm.packing import ChunkEncoder
from embudo.llm.tool_calls import checked
from embudo.llm.toxicity import Network


def test_deeply_nested_arguments_are_a_problem(spark):
    deep = "[" * 200_000 + "]" * 200_000
    calls = spark.createDataFrame([("t", deep), ("t", '{"b": 1, "a": 2}'), (None, None)], "tool string, arguments string")
    found = [row[0] for row in calls.select(checked(F.col("tool"), F.col("arguments"), {"t": {}})).collect()]
    assert found[0].arguments is None and found[0].problems == ["arguments: nested too deeply"]
    assert found[1].arguments == '{"a":2,"b":1}' and found[2].problems == ["arguments: not JSON"]


def test_special_tokens_in_capitals_are_text():
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = ["a <|ENDOFTEXT|> B", "a <|endoftext|> B", "x<|StartOfText|>Y z", "Plain Text"]
    expected = [Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids for text in texts]
    found = [np.frombuffer(b"".join(chunks), "<u4").tolist() for chunks in ChunkEncoder(path).encode(texts)]
    assert found == expected


def test_words_are_encoded_once_whatever_follows_them(monkeypatch):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = ["River stone. RIVER, don't", "(river) river's river!? été. àÿ$$$ \x01. ÷a", "river", ""]
    encoder, given = ChunkEncoder(path), []
    ids_of = encoder.ids_of
    monkeypatch.setattr(encoder, "ids_of", lambda text, *rest: given.append(text) or ids_of(text, *rest))
    found = [np.frombuffer(b"".join(parts), "<u4").tolist() for text in texts for parts in encoder.encode([text])]
    assert found == [Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids for text in texts]
    assert " ".join(map(str, given)).split().count("river") == 1


def test_fractions_and_numerals_are_no_letters():
    encoders = Encoders({"en": b"the river and the stone " * 40})
    assert [encoders.identify(text, 0, 1)[0] for text in ("½ ²", "Ⅷ 12", "the river")] == ["und", "und", "en"]


def test_learning_from_nothing_leaves_the_network_usable():
    for texts in ([], ["", " \n"]):
        network = Network()
        network.fit(texts, [0] * len(texts))
