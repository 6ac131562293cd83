"""Rule-based classifiers: the tech-title rule, seniority recode and flags."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from hirescope import rules
from hirescope.functions.text import contains_any


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _sql_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _sql_any(var: str, terms: list[str]) -> str:
    if not terms:
        return "false"
    return "(" + " OR ".join(f"contains({var}, {_sql_literal(t)})" for t in terms) + ")"


def keyword_classify(
    text: Column | str,
    include: Iterable[str] = rules.TECH_INCLUDE_TERMS,
    exclude: Iterable[str] = rules.TECH_EXCLUDE_TERMS,
) -> Column:
    """True when the lower-cased text holds an include term and no exclude term.

    Plain substring matching, no word boundaries; never NULL. The text is
    lower-cased once and bound to a lambda variable, so the many `contains`
    tests share one `lower` call. For a column given by name the rule is
    written as one SQL expression, which the JVM parses in a single call.
    """
    include, exclude = list(include), list(exclude)
    if isinstance(text, str):
        name = "`" + text.replace("`", "``") + "`"
        rule = f"{_sql_any('t', include)} AND NOT {_sql_any('t', exclude)}"
        return F.expr(f"coalesce(exists(array(lower({name})), t -> {rule}), false)")

    def rule(x: Column) -> Column:
        return contains_any(x, include) & ~contains_any(x, exclude)

    hit = F.exists(F.array(F.lower(text)), rule)
    return F.coalesce(hit, F.lit(False))


def map_categories(
    c: Column | str,
    mapping: Mapping[str, str] = rules.SENIORITY_BY_LABEL,
    default: str = rules.UNKNOWN_LEVEL,
) -> Column:
    """Exact, case-sensitive recode of labels; anything else becomes the default."""
    by_target: dict[str, list[str]] = {}
    for label, target in mapping.items():
        by_target.setdefault(target, []).append(label)
    c = _col(c)
    out = None
    for target, labels in by_target.items():
        cond = c.isin(*labels)
        out = F.when(cond, F.lit(target)) if out is None else out.when(cond, F.lit(target))
    return F.lit(default) if out is None else out.otherwise(F.lit(default))


def threshold_flag(c: Column | str, minimum: int = rules.GHOST_MIN_APPLICANTS) -> Column:
    """True at or above the minimum, otherwise false (NULL gives false)."""
    return F.coalesce(_col(c) >= F.lit(minimum), F.lit(False))


def false_or_null(c: Column | str) -> Column:
    """True when a flag is false or unknown, i.e. not known to be true."""
    return ~_col(c).eqNullSafe(F.lit(True))
