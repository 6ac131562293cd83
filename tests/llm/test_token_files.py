"""Token files read back: order, offsets and ids."""

from __future__ import annotations

import os

import numpy as np
from tokenizers import Tokenizer

from hirescope.llm import token_files

ROWS = [(7, "seven words  of text\nhere", 1), (None, "no id", 2), (3, None, 3), (3, "", 4), (5, "é" * 3000, 5), (7, "again", 6),
        (2**40, "<|endoftext|> as text ", 7), (-4, " negative", 8),
        (9, "a Größe.### Größe,b café!! it's. naïve: ×2 x<|endoftext|> end.\nend.", 9)]


def test_files_hold_every_document_in_order(spark, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = spark.createDataFrame(ROWS, "doc_id long, text string, part int")
    for wide in (False, True):
        folder = str(tmp_path / f"corpus-{wide}")
        parts = token_files.write_corpus(docs, folder, path, wide=wide)
        got = sorted(token_files.read_corpus(parts, folder, wide).collect(), key=lambda r: r.start)
        library = Tokenizer.from_file(path)
        library.encode_special_tokens = True
        ids = [np.frombuffer(r.tokens, "<u4").tolist() for r in got]
        assert [r.doc_id for r in got] == [None, -4, 3, 3, 5, 7, 7, 9, 2**40]
        assert [r.start for r in got] == np.cumsum([0, *map(len, ids)])[:-1].tolist()
        assert [r.n_tokens for r in got] == list(map(len, ids))
        expected = [(i, library.encode(t or "", add_special_tokens=False).ids + [0]) for i, t, _ in ROWS]
        assert sorted(zip([r.doc_id for r in got], ids), key=str) == sorted(expected, key=str)


def test_empty_table_gives_an_empty_corpus(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id long, text string")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    parts = token_files.write_corpus(docs, str(tmp_path / "none"), path)
    assert token_files.read_corpus(parts, str(tmp_path / "none")).count() == 0
