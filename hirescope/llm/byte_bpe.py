"""Byte-level BPE encoding and decoding with a segment tree of pair ranks.

A pre-split word starts as single bytes. The merge that comes next is the
neighbouring pair of lowest rank, leftmost first. A segment tree over the byte
positions keeps that minimum at its root: a leaf holds the rank of the pair
that starts at its position, and each merge changes three leaves, so a word of
n bytes takes O(n log n) steps however long it is.
"""

from __future__ import annotations

import base64
import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from hirescope.llm.pieces import ByteLevelIds, as_bytes

#: How the published rank files expect a text to be split before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def merge_word(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Token ids of one pre-split word."""
    if word in ranks:
        return [ranks[word]]
    n = len(word)
    size = 1 << (n - 1).bit_length()
    never = (len(ranks) + 1) * n
    known = ranks.get
    tree = [never] * (2 * size)  # rank * n + position: ties go to the leftmost
    for i in range(n - 1):
        rank = known(word[i:i + 2])
        if rank is not None:
            tree[size + i] = rank * n + i
    for node in range(size - 1, 0, -1):
        tree[node] = min(tree[2 * node], tree[2 * node + 1])
    end = list(range(1, n + 1))  # where the token that starts here ends
    before = list(range(-1, n))  # where the token in front of it starts

    def put(i: int, value: int) -> None:
        node = size + i
        tree[node] = value
        while node > 1:
            node >>= 1
            least = min(tree[2 * node], tree[2 * node + 1])
            if tree[node] == least:
                return
            tree[node] = least

    def pair(i: int) -> int:
        """The leaf for the token at i and its right neighbour."""
        if end[i] == n:
            return never
        rank = known(word[i:end[end[i]]])
        return never if rank is None else rank * n + i

    while tree[1] < never:
        left = tree[1] % n
        right = end[left]
        end[left] = end[right]
        before[end[right]] = left
        put(right, never)
        put(left, pair(left))
        if left:
            put(before[left], pair(before[left]))
    ids, i = [], 0
    while i < n:
        ids.append(ranks[word[i:end[i]]])
        i = end[i]
    return ids


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ranks of a ``.tiktoken`` file."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class ByteBpe:
    """Encodes texts to ids and ids back to bytes."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.tokens[rank] = token
        find = regex.compile(pattern).findall

        def encode(piece: str) -> bytes:
            return as_bytes([i for word in find(piece) for i in merge_word(word.encode(), ranks)])

        self._encode = ByteLevelIds(encode)

    def encode(self, text: str) -> list[int]:
        return np.frombuffer(self._encode(text), dtype="<u4").tolist()

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


@functools.lru_cache(maxsize=2)
def worker_codec(path: str) -> ByteBpe:
    return ByteBpe(read_ranks(path))


def encode_documents(docs: DataFrame, ranks_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token ids of every text and the bytes they decode to.

    Returns (id, token_ids array<int>, decoded binary), one row per input row.
    A null text counts as empty; an empty text has no ids. Other columns are
    ignored, and ids may repeat or be null.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = worker_codec(ranks_path)
        for batch in batches:
            for part in range(0, batch.num_rows, 256):
                rows = batch.slice(part, 256)
                ids = [codec.encode(text or "") for text in rows.column(1).to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0), pa.array(ids, pa.list_(pa.int32())), pa.array(map(codec.decode, ids), pa.binary())],
                    names=["id", "token_ids", "decoded"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(run, f"id {kind}, token_ids array<int>, decoded binary")
