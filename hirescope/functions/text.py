"""Text expressions: white-space normal forms, keyword hits and code lists."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode-aware white space, so that no-break and ideographic spaces count too.
_EDGE_SPACE = r"(?U)^\s+|\s+$"
_INNER_SPACE = r"(?U)\s+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_blank(c: Column | str) -> Column:
    """Remove leading and trailing white space (Unicode-aware)."""
    return F.regexp_replace(_col(c), _EDGE_SPACE, "")


def is_blank(c: Column | str) -> Column:
    """True for a string that is empty after removing edge white space."""
    return _col(c).rlike(r"(?U)\A\s*\z")


def _lower_each(c: Column) -> Column:
    """Lower-case per character: a capital sigma gives the same letter anywhere in a word."""
    return F.lower(F.translate(c, "\u03a3", "\u03c3"))


def name_key(c: Column | str) -> Column:
    """Normal form of a name: edges trimmed, inner runs collapsed to one space,
    lower-cased per character."""
    return _lower_each(F.regexp_replace(strip_blank(c), _INNER_SPACE, " "))


def trimmed_lower(c: Column | str) -> Column:
    """Edges trimmed and lower-cased; inner white space is kept."""
    return _lower_each(strip_blank(c))


def contains_any(lowered: Column, terms: Iterable[str]) -> Column:
    """True when the already lower-cased text contains any term as a substring."""
    terms = list(terms)
    if not terms:
        return F.lit(False)
    out = lowered.contains(terms[0])
    for t in terms[1:]:
        out = out | lowered.contains(t)
    return out


def matched_terms(lowered: Column, terms: Iterable[str]) -> Column:
    """Sorted, distinct array of the terms that occur in the lower-cased text."""
    terms = sorted(set(terms))
    hits = [F.when(lowered.contains(t), F.lit(t)) for t in terms]
    return F.array_sort(F.array_distinct(F.array_compact(F.array(*hits))))


def split_pieces(c: Column | str, sep: str = ";") -> Column:
    """Split a delimited list as written; empty pieces dropped, order kept."""
    pieces = F.split(_col(c), _regex_literal(sep))
    return F.filter(pieces, lambda p: p != F.lit(""))


def normalized_codes(c: Column | str, sep: str = ";") -> Column:
    """Split combined skill values, trim and upper-case each piece, drop empties."""
    pieces = F.transform(F.split(_col(c), _regex_literal(sep)), lambda p: F.upper(strip_blank(p)))
    return F.filter(pieces, lambda p: p != F.lit(""))


def word_tokens(c: Column | str) -> Column:
    """Maximal runs of Unicode letters and digits, lower-cased."""
    words = F.split(F.lower(_col(c)), r"[^\p{L}\p{Nd}]+")
    return F.filter(words, lambda w: w != F.lit(""))


def _regex_literal(s: str) -> str:
    return "".join("\\" + ch if ch in r".^$*+?()[]{}|\/" else ch for ch in s)
