"""Subword pieces against the library that defines them. Texts are made up."""

import os
import random

import numpy as np
import pytest

from embudo.llm import pieces

PARTS = [" ", "  ", "\n", "▁", "a", "the", "<s>", "</s>", "<0x0A>", "é", "日本", "\x00", "\t", "\r", "ing", " the", "    ", "😀", "﻿", "23", "//"]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_ids_and_texts_equal_the_library(path):
    from sentencepiece import SentencePieceProcessor

    model, encoder, random_ = SentencePieceProcessor(model_file=path), pieces.PieceEncoder(path, most=50), random.Random(3)
    texts = ["".join(random_.choices(PARTS, k=random_.randint(0, 30))) for _ in range(3000)] + [" " * 70, "a" * 3000]
    for start in range(0, len(texts), 100):  # the table is cut back between calls
        some = texts[start : start + 100]
        found = encoder.encode(some)
        expected = [model.encode(text, add_bos=True, add_eos=True) for text in some]
        assert [np.frombuffer(ids, "<u4").tolist() for ids in found] == expected
        assert encoder.decode(found) == [model.decode(ids) for ids in expected]


def test_pieces_of_a_table(spark, path):
    rows = [(1, None, "x"), (2, "", "x"), (3, "one two  three\n", "x"), (3, "one two  three\n", "x"), (None, "é" * 50_000, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    back = pieces.decoded(pieces.encoded(docs, path, block_chars=10), path).collect()
    assert sorted((row.id or 0, row.text) for row in back) == sorted((doc or 0, text or "") for doc, text, _ in rows)
    assert pieces.encoded(docs.limit(0), path).collect() == []


def test_document_pieces(spark, small):
    found = pieces.document_pieces(spark, small)
    assert found.columns == ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"]
    assert found.count() == spark.read.parquet(f"{small}/documents.parquet").count()
