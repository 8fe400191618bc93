"""Encoding, decoding and counting against the tokenizers' own libraries."""

import os
import random

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from bizregister.llm.pieces import PieceCodec, decode_pieces, encode_pieces
from bizregister.llm.token_counts import cuts_at_space, token_counts

#: Made-up texts: special strings, control characters, unknown characters, long words.
ODD = [None, "", " ", "  a  b\n", "▁▁a", "<s></s><unk><0x41>", "\0\x1c\x85", "aaaa aaaaaaaa aaaaa", "ｱ漢字😀 é é",
       "x<|endoftext|>y <|startoftext|>", "Σσς's 'LL 1234", " " * 50 + "x", "ab" * 4000]


def texts(seed, n=400):
    rng = random.Random(seed)
    pool = "abcdeinorst ABC\n\t  éèß▁ｱ漢字😀́\0<>/0123456789.,!?'s the of ing tion  "
    return ODD + ["".join(rng.choice(pool) for _ in range(rng.randrange(90))) for _ in range(n)]


def test_pieces_equal_the_library(spark, tokenizer_dir):
    path = os.path.join(tokenizer_dir, "piece_bpe_32k.model")
    model, rows = SentencePieceProcessor(model_file=path), texts(1)
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(rows)], "doc_id long, text string, ids string")
    got = {r.doc_id: r for r in decode_pieces(encode_pieces(docs, path), path).collect()}
    for i, text in enumerate(rows):
        want = model.encode(text or "", add_bos=True, add_eos=True)
        assert np.frombuffer(got[i].ids, "<u4").tolist() == want
        assert got[i].decoded == model.decode(want)
    at_once = encode_pieces(docs, path, decode=True).collect()
    assert {r.doc_id: (r.ids, r.decoded) for r in at_once} == {i: (r.ids, r.decoded) for i, r in got.items()}


def test_rows_with_missing_or_repeated_ids_are_encoded_one_by_one(spark, tokenizer_dir):
    path = os.path.join(tokenizer_dir, "piece_bpe_32k.model")
    docs = spark.createDataFrame([(None, "a a"), (None, None), (1, "b"), (1, "b"), (1, "aaaaa b")], "doc_id long, text string")
    got = encode_pieces(docs, path, decode=True).collect()
    assert sorted((r.doc_id or 0, r.decoded) for r in got) == [(0, ""), (0, "a a"), (1, "aaaaa b"), (1, "b"), (1, "b")]


def test_decoding_any_ids_equals_the_library(tokenizer_dir):
    codec, rng = PieceCodec(os.path.join(tokenizer_dir, "piece_bpe_32k.model")), random.Random(2)
    ids = [[rng.choice([0, 1, 2, rng.randrange(3, 259), rng.randrange(32000)]) for _ in range(rng.randrange(12))]
           for _ in range(2000)]
    got = codec.decode(np.array([x for row in ids for x in row]), np.array([len(row) for row in ids]))
    assert got.to_pylist() == codec.model.decode(ids)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model"])
def test_counts_equal_the_library(spark, tokenizer_dir, name):
    path, rows = os.path.join(tokenizer_dir, name), texts(3)
    if name.endswith(".model"):
        count = lambda t: len(SentencePieceProcessor(model_file=path).encode(t))
    else:
        model = Tokenizer.from_file(path)
        count = lambda t: len(model.encode(t, add_special_tokens=False))
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    for r in token_counts(docs, path, limit=20).collect():
        text = rows[r.doc_id] or ""
        assert (r.n_bytes, r.n_tokens) == (len(text.encode()), count(text))
        assert r.over_limit == (r.n_tokens > 20)


def test_empty_tables(spark, tokenizer_dir):
    empty = spark.createDataFrame([], "doc_id long, text string")
    path = os.path.join(tokenizer_dir, "piece_bpe_32k.model")
    assert decode_pieces(encode_pieces(empty, path), path).count() == 0
    assert token_counts(empty, path).count() == 0


def test_patterns_that_join_line_breaks_are_not_cut():
    split = lambda pattern: {"added_tokens": [], "pre_tokenizer": {"type": "Sequence", "pretokenizers": [
        {"type": "Split", "pattern": {"Regex": pattern}}, {"type": "ByteLevel", "add_prefix_space": False}]}}
    assert cuts_at_space(split(r"[^\s\p{L}]+|\p{L}+"))
    assert not cuts_at_space(split(r" ?[^\s\p{L}]+[\r\n]*|\p{L}+"))
