"""BPE and piece counts against the tokenizer libraries themselves."""

from __future__ import annotations

import os

import numpy as np
import pytest

from feedwarden.llm import bpe, piece_counts

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")

# Made-up texts with odd spacing, control strings and long words.
TEXTS = [
    "", " ", "  ", "a", "plain words, here.", " lead", "trail ", "two  spaces   three", "tab\tand\n\nlines \n x",
    "don't we'll IT'S", "<|endoftext|>", "x<|endoftext|> y <s> </s>", "Füße ciónñ 漢字 😀 é", "a b　c▁d",
    "1234 5a6", "z" * 3000, "ab" * 999 + " " + "!" * 50, "\x00\x1c y",
]


def path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_encode_equals_library():
    from tokenizers import Tokenizer

    with open(path(bpe.VOCABULARY), "rb") as f:
        encoder = bpe.Encoder(bpe.Vocabulary(f.read()))
    expected = [e.ids for e in Tokenizer.from_file(path(bpe.VOCABULARY)).encode_batch(TEXTS, add_special_tokens=False)]
    for _ in range(2):  # the second time from memory
        ids, counts = encoder(TEXTS)
        assert [p.tolist() for p in np.split(ids, np.cumsum(counts)[:-1])] == expected


def test_round_trip_keeps_rows_and_columns(spark):
    rows = [(i, t, "x") for i, t in enumerate([*TEXTS, None, None])]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, token_ids string")
    out = bpe.decode(bpe.encode(docs)).collect()
    assert {r.doc_id: r.decoded for r in out} == {i: t or "" for i, t, _ in rows}
    assert bpe.encode(docs.limit(0)).count() == 0


def test_piece_counts_equal_library(spark):
    from sentencepiece import SentencePieceProcessor

    encode = SentencePieceProcessor(model_file=path(piece_counts.MODEL)).encode
    docs = spark.createDataFrame([(i, t) for i, t in enumerate([*TEXTS, None])], "doc_id bigint, text string")
    out = piece_counts.count_pieces(docs).collect()
    assert {r.doc_id: r.n_tokens for r in out} == {i: len(encode(t or "")) for i, t in enumerate([*TEXTS, None])}
