"""Packing: every piece placed once, no gaps, few sequences."""

from __future__ import annotations

import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from hirescope.llm import packing, pieces


def test_patterns_fill_the_sequence():
    found = packing.length_patterns(6, 3)
    assert sorted(found) == [(2, 2, 2), (3, 2, 1), (3, 3), (4, 1, 1), (4, 2), (5, 1), (6,)]


def test_fit_is_non_negative_least_squares():
    rng = np.random.default_rng(3)
    for _ in range(20):
        a, b = rng.integers(0, 3, (5, 9)).astype(float), rng.integers(0, 50, 5).astype(float)
        x = packing.fit_repeats(a, b)
        slope = a.T @ (b - a @ x)
        assert (x >= 0).all() and (slope <= 1e-4).all() and (abs(slope[x > 0]) <= 1e-4).all()


@pytest.mark.parametrize("sizes", [[], [64], [1] * 200, [33] * 50, [64] * 9 + [1], list(range(1, 65)) * 3])
def test_plan_places_every_piece_once(sizes):
    histogram = {n: sizes.count(n) for n in set(sizes)}
    plan, placed = packing.plan_sequences(histogram, 64, classes=16), defaultdict(list)
    for length, count in histogram.items():
        rows = plan[plan[:, 0] == length]
        for (_, first, sequence, offset, each), end in zip(rows, [*rows[1:, 1], count]):
            for k in range(end - first):
                placed[sequence + k // each].append((offset + k % each * length, length))
    assert sum(map(len, placed.values())) == len(sizes)
    for pieces in placed.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= 64
    assert len(placed) <= np.ceil(sum(sizes) / 64 * 1.03) + 1 or max(sizes) > 32


def test_documents_are_packed_whole(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = [None, "", "word", "Word  word\n\n wOrd", "seven tiny words are in this text", "é ü  x " * 40, "long " * 300, "word"] * 3
    docs = spark.createDataFrame([(k // 2 if k else None, t, k) for k, t in enumerate(texts)], "doc_id long, text string, length int")
    library = Tokenizer.from_file(path)
    library.encode_special_tokens = True
    rows = packing.pack_documents(docs, path, capacity=128).collect()
    expected = []
    for k, text in enumerate(texts):
        ids = library.encode(text or "", add_special_tokens=False).ids + [1]
        expected += [(k // 2 if k else None, n, at, len(ids[at:at + 128]), zlib.crc32(np.array(ids[at:at + 128], "<u4").tobytes()))
                     for n, at in enumerate(range(0, len(ids), 128))]
    assert sorted((tuple(r)[:5] for r in rows), key=str) == sorted(expected, key=str)
    sequences = defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    for pieces in sequences.values():
        pieces.sort()
        assert [o for o, _ in pieces] == np.cumsum([0, *(n for _, n in pieces)])[:-1].tolist()
        assert sum(n for _, n in pieces) <= 128
    assert packing.pack_documents(docs.limit(0), path).count() == 0


def test_plain_words_are_encoded_by_the_model_alone():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library, encoder = Tokenizer.from_file(path), pieces.text_encoder.__wrapped__(path)
    library.encode_special_tokens = True
    letters = [c for c in map(chr, range(256)) if pieces._PLAIN_WORD.fullmatch(c)]
    words = [*letters, *(f"S{c}t{c}" for c in letters), *(f"Wörd{m}" for m in ".,:;!?#*$%&|<>"), "end...", "ÀÉ&|<|>", "isn't", "a,b", "e\u0301.", "x9", "<|endoftext|>"]
    for word in words:
        assert encoder(word) == pieces.as_bytes(library.encode(word, add_special_tokens=False).ids), word
    whole, encoder.encode = encoder.encode, None  # only other words need the whole tokenizer
    assert encoder("Unheard, Wörter!") == whole("Unheard, Wörter!")
    for k in range(pieces.KEPT_WORDS + 10):
        encoder.words[f"{k:x}".translate(str.maketrans("0123456789", "ghijklmnop"))]
    assert len(encoder.words) <= pieces.KEPT_WORDS
