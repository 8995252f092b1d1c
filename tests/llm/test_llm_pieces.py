"""SentencePiece encoding and decoding against the library."""

from __future__ import annotations

import os
import random

import pytest
import sentencepiece

from glassline.llm import piece_bpe


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def library(path):
    return sentencepiece.SentencePieceProcessor(model_file=path)


@pytest.fixture(scope="module")
def vocabulary(path):
    return piece_bpe.read_vocabulary(path)


def test_pieces_match_the_library(spark, library, vocabulary):
    pick = random.Random(5)
    pieces = [library.id_to_piece(i) for i in range(library.vocab_size())]
    odd = ["▁", " ", " " * 17, " " * 40, "\n", "\t", "\x00", "ß", "中", "😀", "1", "20", ",", ".)", "<s>",
           "<0x0A>", "é", "é", "　", "▁▁▁", "the ", "�"]
    texts = ["".join(pick.choice(pieces if pick.random() < 0.5 else odd) for _ in range(pick.randint(0, 12)))
             for _ in range(2000)]
    texts += [None, "", " ", "word " * 50_000, "a" * 100_000, texts[0], texts[0]]
    docs = spark.createDataFrame([(i, t, "x", [1]) for i, t in enumerate(texts)],
                                 "doc_id long, text string, decoded string, token_ids array<int>")
    coded = piece_bpe.decode(piece_bpe.encode(docs, vocabulary), vocabulary)
    assert sorted(coded.columns) == ["decoded", "doc_id", "text", "token_ids"]
    rows = coded.collect()
    assert len(rows) == len(texts)
    for row in rows:
        expected = library.encode(texts[row.doc_id] or "")
        assert row.token_ids == expected
        assert row.decoded == library.decode(expected)


def test_decoding_any_ids_matches_the_library(spark, library, vocabulary):
    pick = random.Random(6)
    some = [0, 1, 2, *range(3, 259), *range(259, 300), *(pick.randrange(300, 32_000) for _ in range(200))]
    ids = [pick.choices(some, k=pick.randint(0, 9)) for _ in range(1500)] + [None, []]
    docs = spark.createDataFrame(list(enumerate(ids)), "doc_id long, token_ids array<int>")
    rows = piece_bpe.decode(docs, vocabulary).collect()
    assert {r.doc_id: r.decoded for r in rows} == {i: library.decode(x or []) for i, x in enumerate(ids)}


def test_pieces_of_no_rows(spark, vocabulary):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert piece_bpe.decode(piece_bpe.encode(empty, vocabulary), vocabulary).count() == 0
