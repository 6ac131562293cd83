"""Byte-level BPE against the tiktoken library and its own round trip."""

from __future__ import annotations

import os
import random
import time

import tiktoken

from hirescope.llm import byte_bpe

ODD_TEXTS = [
    "", " ", "  ", "\n", " a", "a ", "a  b", "a \n b", "a\n\n  b\t c ", "it's  they'll 'tis", "<|endoftext|> x",
    "naïve Ünïcode 日本語 🙂🙂", "x" * 5000, "ab" * 3000, " \u00a0 \u2003b", "\x1c a\x1d b \x1e", "12345 6 7,8.9", "a\r\n b\x0b c\x0c",
    "!!??  ..", "e\u0301 \u0301",
]


def _library(path):
    return tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=byte_bpe.read_ranks(path), special_tokens={})


def test_ids_equal_the_library_and_decode_to_the_text():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    ours, library = byte_bpe.ByteBpe(byte_bpe.read_ranks(path)), _library(path)
    rng = random.Random(5)
    drawn = ["".join(rng.choice("ab e'st\n 1é,") for _ in range(rng.randint(1, 60))) for _ in range(800)]
    for text in ODD_TEXTS + drawn:
        ids = ours.encode(text)
        assert ids == library.encode_ordinary(text), repr(text)
        assert ours.decode(ids) == text.encode()


def test_long_word_takes_no_quadratic_time():
    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    began = time.process_time()
    ids = byte_bpe.merge_word(b"thequickbrownfox" * 12_500, ranks)
    assert time.process_time() - began < 60
    assert len(ids) < 200_000


def test_every_row_is_encoded(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    rows = [(1, "one two", "x"), (1, "one two", "x"), (None, None, None), (3, "", "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens string")
    library = _library(path)
    got = sorted(((r.id, r.token_ids, bytes(r.decoded)) for r in byte_bpe.encode_documents(docs, path).collect()), key=str)
    assert got == sorted(((i, library.encode_ordinary(t or ""), (t or "").encode()) for i, t, _ in rows), key=str)
    assert byte_bpe.encode_documents(docs.limit(0), path).count() == 0
