"""Column rules against plain-Python statements of the same rules, on
generated inputs (odd characters, halves, negative and edge values)."""

from __future__ import annotations

import datetime as dt
import decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from hirescope import rules
from hirescope.functions.classify import keyword_classify, map_categories
from hirescope.functions.scalars import epoch_millis_to_date, float_to_long, week_start
from hirescope.functions.text import normalized_codes

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

# Titles built from rule terms, near misses and odd characters.
FRAGMENTS = list(rules.TECH_INCLUDE_TERMS[:20]) + list(rules.TECH_EXCLUDE_TERMS) + [
    "Senior", "JAVA", "Java", "Reactor", "Full-Stack", "Ｒｅａｃｔ", "développeur", " ", "  ", "(", ")", "-", "—",
    "İstanbul", "ß", ".NET", "Go", "Developer", "Engineer", "\t",
]
titles = st.lists(st.sampled_from(FRAGMENTS), min_size=0, max_size=6).map("".join)


def python_rule(title: str | None) -> bool:
    if title is None:
        return False
    t = title.lower()
    return any(x in t for x in rules.TECH_INCLUDE_TERMS) and not any(x in t for x in rules.TECH_EXCLUDE_TERMS)


@SETTINGS
@given(st.lists(st.one_of(st.none(), titles), min_size=1, max_size=40))
def test_title_rule_matches_plain_python(spark, batch):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(batch)], "i long, title string")
    got = dict(df.select("i", keyword_classify("title").alias("tech")).collect())
    for i, t in enumerate(batch):
        # Case mappings that change a string's length differ between runtimes;
        # the rule is only stated for titles whose lower-casing keeps length.
        if t is not None and len(t.lower()) != len(t):
            continue
        assert got[i] == python_rule(t), t


def half_away(x: float) -> int:
    return int(decimal.Decimal(repr(x)).quantize(decimal.Decimal(1), rounding=decimal.ROUND_HALF_UP))


@SETTINGS
@given(st.lists(st.one_of(
    st.integers(-10**6, 10**6).map(lambda n: n + 0.5),
    st.floats(-1e9, 1e9, allow_nan=False, allow_infinity=False),
), min_size=1, max_size=40))
def test_float_to_long_rounds_half_away_from_zero(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i long, v double")
    got = dict(df.select("i", float_to_long("v").alias("r")).collect())
    for i, v in enumerate(values):
        assert got[i] == half_away(v), v


@SETTINGS
@given(st.lists(st.integers(0, 4_102_444_800_000), min_size=1, max_size=40))
def test_epoch_millis_give_utc_dates_and_monday_weeks(spark, millis):
    df = spark.createDataFrame([(i, float(m)) for i, m in enumerate(millis)], "i long, ms double")
    out = df.select("i", epoch_millis_to_date("ms").alias("d"), week_start(epoch_millis_to_date("ms")).alias("w"))
    got = {r["i"]: (r["d"], r["w"]) for r in out.collect()}
    for i, m in enumerate(millis):
        day = (dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=m)).date()
        assert got[i] == (day, day - dt.timedelta(days=day.weekday())), m


CODES = ["IT", " it", "ENG ", "hr;PROD", ";", "", " ; ", "a;;b", "DSGN\t", "Qa"]


@SETTINGS
@given(st.lists(st.lists(st.sampled_from(CODES), min_size=0, max_size=3).map(";".join), min_size=1, max_size=30))
def test_skill_codes_split_trim_upper(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i long, v string")
    got = dict(df.select("i", normalized_codes("v").alias("c")).collect())
    for i, v in enumerate(values):
        expected = [p.strip().upper() for p in v.split(";") if p.strip()]
        assert got[i] == expected, v


def test_seniority_recode_is_exact(spark):
    labels = ["Entry level", "entry level", "Associate", "Internship", "Mid-Senior level", "Director", "Executive",
              "", " Director", None]
    df = spark.createDataFrame([(x,) for x in labels], "l string")
    got = [r[0] for r in df.select(map_categories("l")).collect()]
    assert got == ["Entry Level", "Unknown", "Entry Level", "Entry Level", "Mid Level", "Senior Level",
                   "Senior Level", "Unknown", "Unknown", "Unknown"]
    assert df.select(F.count_if(map_categories("l").isNull())).first()[0] == 0
