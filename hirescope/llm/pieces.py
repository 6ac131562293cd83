"""Encoding whole texts piece by piece, each distinct piece once per worker.

A tokenizer treats a text as a run of words that never merge with each other.
Cutting a text at places the tokenizer would cut anyway leaves the ids
unchanged, and most pieces of a corpus repeat, so a worker keeps the ids of
the pieces it has seen. The memory is bounded: a full memory starts afresh,
and long pieces are encoded without being kept.
"""

from __future__ import annotations

import functools
import os
import re
import struct
from collections.abc import Callable

#: Pieces a worker keeps (about 200 bytes each) and the longest piece kept.
KEPT_PIECES = 1_000_000
KEPT_LENGTH = 64
#: Fewer are kept of tokenizers that encode a new word quickly.
KEPT_WORDS = 250_000

_CUT_ELSEWHERE = re.compile(r"[ \n](?:\s|\Z)")
_CUT = re.compile(r"[ \n](?=\S)")
_PLAIN_WORD = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,:;!?#*$%&|<>]*)")
#: What some tokenizers take as words: endings after an apostrophe, letters, single digits, marks.
_LETTERS_OR_MARKS = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"


class PieceMemory(dict):
    """Maps a piece to its encoded form, encoding it when it is first met."""

    def __init__(self, encode: Callable[[str], bytes], limit: int = KEPT_PIECES):
        super().__init__()
        self.encode, self.limit = encode, limit

    def __missing__(self, piece: str) -> bytes:
        encoded = self.encode(piece)
        if len(piece) <= KEPT_LENGTH:
            if len(self) >= self.limit:
                self.clear()
            self[piece] = encoded
        return encoded


def words_between_blanks(text: str) -> list[str]:
    """Runs between blanks and line ends, for tokenizers that drop white space."""
    return text.replace("\n", " ").split(" ")


def as_bytes(ids) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class ByteLevelIds:
    """Whole-text ids (little-endian unsigned 32-bit) of a byte-level tokenizer.

    Such a tokenizer always cuts before a blank or line end that a word
    follows, whatever stands in front of it, and between letters and marks.
    ``encode_letters`` may be a faster way for a blank with
    letters behind it.
    """

    def __init__(self, encode: Callable[[str], bytes], encode_letters: Callable[[str], bytes] | None = None):
        self.encode = encode
        self.encode_letters = encode_letters or (lambda letters: encode(" " + letters))
        self.marks = PieceMemory(encode)
        self.heads = PieceMemory(lambda word: encode("\n" + word))
        self.words = PieceMemory(self._encode_word)

    def _encode_word(self, word: str) -> bytes:
        plain = _PLAIN_WORD.fullmatch(word)
        if not plain:
            return self.encode(" " + word)
        letters, marks = plain.groups()
        return self.words[letters] + self.marks[marks] if marks else self.encode_letters(letters)

    def __call__(self, text: str) -> bytes:
        if _CUT_ELSEWHERE.search(text):
            cuts = [0, *(m.start() for m in _CUT.finditer(text)), len(text)]
            return b"".join(
                self.words[text[a + 1:b]] if text[a:a + 1] == " " and a else self.encode(text[a:b]) if not a else self.heads[text[a + 1:b]]
                for a, b in zip(cuts, cuts[1:]) if b > a)
        first, *lines = text.split("\n")
        head, *words = first.split(" ")
        found = [self.encode(head), *map(self.words.__getitem__, words)]
        for line in lines:
            head, *words = line.split(" ")
            found.append(self.heads[head])
            found += map(self.words.__getitem__, words)
        return b"".join(found)


class WordIds:
    """Whole-text ids of a tokenizer that drops the white space between words.

    ``encode_letters`` is a faster way for a run of letters, of a tokenizer that
    always cuts between letters and marks.
    """

    def __init__(self, encode: Callable[[str], bytes], encode_letters: Callable[[str], bytes] | None = None):
        self.encode, self.encode_letters = encode, encode_letters
        self.marks = PieceMemory(encode)
        self.words = PieceMemory(self._encode_word, KEPT_WORDS if encode_letters else KEPT_PIECES)

    def _encode_word(self, word: str) -> bytes:
        plain = self.encode_letters and _PLAIN_WORD.fullmatch(word)
        if not plain:
            return self.encode(word)
        letters, marks = plain.groups()
        return self.encode_letters(letters) + self.marks[marks] if marks else self.encode_letters(letters)

    def __call__(self, text: str) -> bytes:
        return b"".join(map(self.words.__getitem__, words_between_blanks(text)))


def letter_spelling(tokenizer, settings: dict) -> dict[int, str] | None:
    """How the model of a tokenizer spells each letter of a plain word; None if
    its settings don't show that letters are changed one by one and cut from marks."""
    normal, cuts = (settings[k] or {} for k in ("normalizer", "pre_tokenizer"))
    changes = [(n["type"], n.get("pattern")) for n in normal.get("normalizers", [normal] if normal else [])]
    one_by_one = all(c in (("NFC", None), ("Lowercase", None), ("Replace", {"Regex": r"\s+"})) for c in changes)
    steps = cuts.get("pretokenizers", [])
    if not one_by_one or [s["type"] for s in steps] != ["Split", "ByteLevel"] or steps[1]["use_regex"] or steps[1]["add_prefix_space"]:
        return None
    if steps[0]["pattern"] != {"Regex": _LETTERS_OR_MARKS} or not all(t["special"] for t in settings["added_tokens"]):
        return None
    letters = filter(_PLAIN_WORD.fullmatch, map(chr, range(256)))
    return {ord(c): tokenizer.pre_tokenizer.pre_tokenize_str(tokenizer.normalizer.normalize_str(c) if normal else c)[0][0] for c in letters}


def tokenizer_folder() -> str:
    """The folder of tokenizer files that ``TOKENIZER_DIR`` names."""
    return os.environ["TOKENIZER_DIR"]


@functools.lru_cache(maxsize=4)
def text_encoder(path: str) -> ByteLevelIds | WordIds:
    """The worker's encoder for a tokenizer file of the ``tokenizers`` library.

    Special tokens' strings in a text count as ordinary text.
    """
    import json

    from tokenizers import Tokenizer, pre_tokenizers

    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs the tasks side by side
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    settings = json.loads(tokenizer.to_str())
    encode = lambda piece: as_bytes(tokenizer.encode(piece, add_special_tokens=False).ids) if piece else b""
    model = tokenizer.model
    if settings["pre_tokenizer"]["type"] != "ByteLevel":
        spelling = letter_spelling(tokenizer, settings)
        return WordIds(encode, spelling and (lambda letters: as_bytes([token.id for token in model.tokenize(letters.translate(spelling))])))
    spell = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str

    def encode_letters(letters: str) -> bytes:
        spelled = "Ġ" + letters if letters.isascii() else spell(" " + letters)[0][0]  # Ġ stands for a blank
        return as_bytes([token.id for token in model.tokenize(spelled)])

    return ByteLevelIds(encode, encode_letters)
