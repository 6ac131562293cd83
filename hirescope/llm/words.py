"""Words and word windows of whole texts as 64-bit hashes, an Arrow column at a time.

Words are runs of anything but blanks, tabs and line ends. A 64-bit hash
stands for a word or a window of words; within one text two different ones
share a hash about once in 10^10 texts of 50,000 words.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

_STEP = np.uint64(0x9E3779B97F4A7C15)


def split_words(texts: pa.Array, lower: bool = False) -> tuple[pa.Array, np.ndarray]:
    """All words in order and the position of each text's first word (and the
    end); null texts have none. ``lower`` lower-cases A-Z only."""
    texts = pc.fill_null(texts, "")
    lists = pc.ascii_split_whitespace(pc.ascii_lower(texts) if lower else texts)
    words, counts = lists.flatten(), pc.list_value_length(lists).to_numpy()
    bounds = np.append(0, np.cumsum(counts))
    full = pc.greater(pc.binary_length(words), 0)  # text ends leave empty strings
    kept = np.append(0, np.cumsum(full.to_numpy(zero_copy_only=False)))
    return words.filter(full), kept[bounds]


def hash_words(words: pa.Array) -> np.ndarray:
    distinct = words.dictionary_encode()
    digest = xxhash.xxh3_64_intdigest
    hashes = np.fromiter((digest(w) for w in distinct.dictionary.cast(pa.binary()).to_pylist()), np.uint64, len(distinct.dictionary))
    return hashes[distinct.indices.to_numpy()]


def mixed(hashes: np.ndarray) -> np.ndarray:
    """Spread hashes evenly, so that their order is as good as random."""
    hashes = (hashes ^ (hashes >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    hashes = (hashes ^ (hashes >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return hashes ^ (hashes >> np.uint64(31))


def windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """The hash of the ``size`` words from each position on."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    total = hashes[:n].copy()
    for k in range(1, size):
        total = total * _STEP + hashes[k:k + n]
    return mixed(total)


def shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """Each text's distinct windows of ``size`` lower-cased words, sorted.

    A text of fewer words has one: its whole sequence. One without words has none.
    """
    words, bounds = split_words(texts, lower=True)
    hashes = hash_words(words)
    every = windows(hashes, size)
    return [
        np.unique(every[a:b - size + 1]) if b - a >= size
        else mixed(windows(hashes[a:b], b - a) + np.uint64(b - a)) if b > a else np.empty(0, np.uint64)
        for a, b in zip(bounds, bounds[1:])]
