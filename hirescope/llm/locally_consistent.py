"""Cut texts into symbols that depend only on the words around them.

Words are renamed level by level: neighbours that are equal, and neighbours of
which the first's name has its lowest bit set and the second's has not, become
one symbol, named by what it stands for. Only symbols of at most 1, 2, 4, ...
words are joined, so whether a cut remains between two words is decided by a
few words to either side: equal passages are cut alike, except near their
ends, wherever they occur and without any exchange between tasks.
"""

from __future__ import annotations

import numpy as np

from hirescope.llm.words import mixed


def context(levels: int) -> int:
    """On how many words to either side a cut depends after so many levels."""
    return (1 << levels) - 1


def sequence_names(names: np.ndarray, first: np.ndarray) -> np.ndarray:
    """One name for each run of names; runs begin at the positions ``first``."""
    place = np.arange(len(names)) - np.repeat(first, np.diff(np.append(first, len(names))))
    return mixed(np.add.reduceat(names * (mixed(place.astype(np.uint64)) | np.uint64(1)), first))


def symbol_starts(hashes: np.ndarray, text_starts: np.ndarray, levels: int) -> np.ndarray:
    """Where symbols begin after so many levels, in words of the joined texts.

    ``hashes`` are the words of all texts one after the other; no symbol
    crosses the start of a text.
    """
    n = len(hashes)
    names, starts = hashes, np.arange(n)
    fixed = np.zeros(n + 1, bool)
    fixed[text_starts] = True
    for level in range(levels):
        short = np.diff(np.append(starts, n)) <= 1 << level
        odd = (names & np.uint64(1)).astype(bool)
        joined = short[:-1] & short[1:] & ~fixed[starts[1:]] & ((names[:-1] == names[1:]) | (odd[:-1] & ~odd[1:]))
        first = np.flatnonzero(np.append(np.ones(min(n, 1), bool), ~joined))
        if len(first):
            names = sequence_names(names, first)
        starts = starts[first]
    return starts
