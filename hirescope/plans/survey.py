"""Developer-survey reports: AI adoption and sentiment, languages, frameworks,
countries, and framework demand in job titles versus survey usage.

About a fifth of all answers come from one country; every per-country count
is a partially aggregated ``groupBy``, so that country is combined on the map
side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirescope import rules
from hirescope.functions.scalars import count_where, percent, survey_year_from_file
from hirescope.functions.text import split_pieces
from hirescope.plans.models import UNIFIED_JOBS_SQL


def professional_answers(raw: DataFrame) -> DataFrame:
    """Rows the developer-survey model keeps, with their survey year."""
    return raw.where(F.col("MainBranch") == F.lit(rules.PROFESSIONAL_BRANCH)).withColumn(
        "survey_year", survey_year_from_file("source_file")
    )


def ai_adoption_by_year(raw: DataFrame) -> DataFrame:
    """Share of professional developers using AI tools, per survey year."""
    return professional_answers(raw).groupBy("survey_year").agg(
        F.count(F.lit(1)).alias("respondents"),
        F.count("AISelect").alias("answered"),
        count_where(F.col("AISelect") == "Yes").alias("using_ai"),
    ).withColumn("using_pct", percent("using_ai", "answered"))


def experience_band(years: str = "YearsCodePro"):
    y = F.col(years)
    n = (
        F.when(y == "Less than 1 year", F.lit(0))
        .when(y == "More than 50 years", F.lit(51))
        .when(y.rlike(r"\A[0-9]+\z"), y.try_cast("long"))
    )
    band = None
    for label, lo, hi in rules.EXPERIENCE_BANDS:
        cond = n >= lo if hi is None else (n >= lo) & (n <= hi)
        band = F.when(cond, F.lit(label)) if band is None else band.when(cond, F.lit(label))
    return band.otherwise(F.lit("unknown"))


def ai_sentiment_by_experience(raw: DataFrame) -> DataFrame:
    """AI sentiment among professional developers by experience band and year."""
    rows = professional_answers(raw).where(F.col("AISent").isNotNull())
    per = rows.groupBy("survey_year", experience_band().alias("experience_band"),
                       F.col("AISent").alias("ai_sentiment")).agg(F.count(F.lit(1)).alias("respondents"))
    band = Window.partitionBy("survey_year", "experience_band")
    return per.withColumn("pct_of_band", percent(F.col("respondents"), F.sum("respondents").over(band)))


def _with_marker(pieces):
    """Distinct pieces of a list plus one NULL marker standing for the
    response itself, so one grouped pass counts both items and responses."""
    distinct = F.coalesce(F.array_distinct(pieces), F.array().cast("array<string>"))
    return F.concat(F.array(F.lit(None).cast("string")), distinct)


def _popularity(raw: DataFrame, column: str, name: str) -> DataFrame:
    rows = professional_answers(raw)
    items = rows.select("survey_year", F.explode(_with_marker(split_pieces(column))).alias(name))
    counts = items.groupBy("survey_year", name).agg(F.count(F.lit(1)).alias("respondents"))
    # Windows run over one row per (year, item), a size bounded by the vocabulary.
    year = Window.partitionBy("survey_year")
    kept = F.max(F.when(F.col(name).isNull(), F.col("respondents"))).over(year)
    ranked = counts.withColumn("_kept", kept).where(F.col(name).isNotNull())
    by_count = Window.partitionBy("survey_year").orderBy(F.col("respondents").desc())
    return ranked.select(
        "survey_year", name, "respondents",
        percent("respondents", "_kept").alias("pct_of_respondents"),
        F.dense_rank().over(by_count).cast("long").alias("rank"),
    )


def survey_language_popularity(raw: DataFrame) -> DataFrame:
    """Languages professional developers have worked with, ranked per year."""
    return _popularity(raw, "LanguageHaveWorkedWith", "language")


def survey_webframe_popularity(raw: DataFrame) -> DataFrame:
    """Web frameworks professional developers have worked with, ranked per year."""
    return _popularity(raw, "WebframeHaveWorkedWith", "framework")


def ai_tools_usage_by_country(raw: DataFrame) -> DataFrame:
    """What professional developers who use AI use it for, per country."""
    users = professional_answers(raw).where(F.col("AISelect") == "Yes")
    tools = users.select("Country", F.explode(_with_marker(split_pieces("AIToolCurrently_Using"))).alias("tool"))
    counts = tools.groupBy("Country", "tool").agg(F.count(F.lit(1)).alias("users"))
    country = Window.partitionBy("Country")
    per_country = F.max(F.when(F.col("tool").isNull(), F.col("users"))).over(country)
    return counts.withColumn("_users", per_country).where(F.col("tool").isNotNull()).select(
        "Country", "tool", "users", percent("users", "_users").alias("pct_of_ai_users")
    )


def survey_country_profile(raw: DataFrame) -> DataFrame:
    """Respondents per country and year with the professional share."""
    return raw.groupBy(survey_year_from_file("source_file").alias("survey_year"), "Country").agg(
        F.count(F.lit(1)).alias("respondents"),
        count_where(F.col("MainBranch") == F.lit(rules.PROFESSIONAL_BRANCH)).alias("professionals"),
    ).withColumn("professional_pct", percent("professionals", "respondents"))


def framework_demand_vs_usage(jobs: DataFrame, raw_survey: DataFrame, frameworks=rules.FRAMEWORK_TITLE_TERMS) -> DataFrame:
    """How often tech job titles name each framework against how many
    developers of the latest survey year use it.

    Both sides are one-pass conditional counts (one column per framework);
    survey counts are kept per year and the latest year's row is attached to
    the one-row posting counts.
    """
    tech = jobs.where(F.col("is_tech_role"))
    title = F.lower(F.col("job_title"))
    demand = tech.agg(
        F.count(F.lit(1)).alias("_tech"),
        *[count_where(title.contains(term)).alias(f"_p{i}") for i, (_, term) in enumerate(frameworks)],
    )
    pieces = F.split(F.col("WebframeHaveWorkedWith"), ";")
    per_year = professional_answers(raw_survey).groupBy("survey_year").agg(
        F.count(F.lit(1)).alias("_devs"),
        *[count_where(F.coalesce(F.array_contains(pieces, name), F.lit(False))).alias(f"_d{i}")
          for i, (name, _) in enumerate(frameworks)],
    )
    # One row per survey year: pick the latest with a window over that tiny frame.
    latest = F.max("survey_year").over(Window.partitionBy())
    usage = per_year.withColumn("_latest", latest).where(F.col("survey_year") == F.col("_latest"))
    both = demand.join(F.broadcast(usage), F.lit(True), "left")  # one row each; without answers there is no usage
    rows = F.array(*[
        F.struct(F.lit(name).alias("framework"), F.col(f"_p{i}").alias("postings"), F.coalesce(f"_d{i}", F.lit(0)).alias("developers"))
        for i, (name, _) in enumerate(frameworks)
    ])
    out = both.select("_tech", "_devs", F.inline(rows))
    return out.select(
        "framework", "postings", percent("postings", "_tech").alias("posting_pct"),
        "developers", percent("developers", "_devs").alias("developer_pct"),
    )


# --- DuckDB statements of the same questions over the raw tables, used to test the reports ---


_PRO_SQL = f"""
SELECT *, CAST(regexp_extract(source_file, '(\\d{{4}})', 1) AS BIGINT) AS survey_year
FROM survey_responses WHERE MainBranch = '{rules.PROFESSIONAL_BRANCH}'
"""

AI_ADOPTION_BY_YEAR_SQL = f"""
SELECT survey_year, count(*) AS respondents, count(AISelect) AS answered,
       count(*) FILTER (WHERE AISelect = 'Yes') AS using_ai,
       CASE WHEN count(AISelect) = 0 THEN NULL
            ELSE round(count(*) FILTER (WHERE AISelect = 'Yes') / count(AISelect) * 100, 1) END AS using_pct
FROM ({_PRO_SQL}) GROUP BY survey_year
"""

AI_SENTIMENT_BY_EXPERIENCE_SQL = f"""
WITH r AS (SELECT survey_year, AISent AS ai_sentiment,
                  CASE WHEN YearsCodePro = 'Less than 1 year' THEN 0 WHEN YearsCodePro = 'More than 50 years' THEN 51
                       WHEN regexp_full_match(YearsCodePro, '[0-9]+') THEN TRY_CAST(YearsCodePro AS BIGINT) END AS y
           FROM ({_PRO_SQL}) WHERE AISent IS NOT NULL),
     b AS (SELECT survey_year, ai_sentiment,
                  CASE WHEN y BETWEEN 0 AND 2 THEN '0-2' WHEN y BETWEEN 3 AND 5 THEN '3-5'
                       WHEN y BETWEEN 6 AND 10 THEN '6-10' WHEN y BETWEEN 11 AND 20 THEN '11-20'
                       WHEN y >= 21 THEN '21+' ELSE 'unknown' END AS experience_band FROM r),
     g AS (SELECT survey_year, experience_band, ai_sentiment, count(*) AS respondents FROM b GROUP BY ALL)
SELECT survey_year, experience_band, ai_sentiment, respondents,
       round(respondents / sum(respondents) OVER (PARTITION BY survey_year, experience_band) * 100, 1) AS pct_of_band
FROM g
"""


def _popularity_sql(column: str, name: str) -> str:
    return f"""
WITH p AS ({_PRO_SQL}),
     k AS (SELECT survey_year, count(*) AS kept FROM p GROUP BY ALL),
     i AS (SELECT survey_year, unnest(list_distinct(list_filter(string_split({column}, ';'), lambda x: x <> '')))
                  AS {name} FROM p),
     c AS (SELECT survey_year, {name}, count(*) AS respondents FROM i GROUP BY ALL)
SELECT c.survey_year, {name}, respondents, round(respondents / kept * 100, 1) AS pct_of_respondents,
       CAST(dense_rank() OVER (PARTITION BY c.survey_year ORDER BY respondents DESC) AS BIGINT) AS rank
FROM c JOIN k USING (survey_year)
"""


SURVEY_LANGUAGE_POPULARITY_SQL = _popularity_sql("LanguageHaveWorkedWith", "language")
SURVEY_WEBFRAME_POPULARITY_SQL = _popularity_sql("WebframeHaveWorkedWith", "framework")

AI_TOOLS_USAGE_BY_COUNTRY_SQL = f"""
WITH u AS (SELECT * FROM ({_PRO_SQL}) WHERE AISelect = 'Yes'),
     n AS (SELECT Country, count(*) AS users FROM u GROUP BY Country),
     t AS (SELECT Country, unnest(list_distinct(list_filter(string_split(AIToolCurrently_Using, ';'),
                                                           lambda x: x <> ''))) AS tool FROM u),
     c AS (SELECT Country, tool, count(*) AS users FROM t GROUP BY ALL)
SELECT c.Country, c.tool, c.users, round(c.users / n.users * 100, 1) AS pct_of_ai_users
FROM c JOIN n ON c.Country IS NOT DISTINCT FROM n.Country
"""

SURVEY_COUNTRY_PROFILE_SQL = f"""
SELECT CAST(regexp_extract(source_file, '(\\d{{4}})', 1) AS BIGINT) AS survey_year, Country, count(*) AS respondents,
       count(*) FILTER (WHERE MainBranch = '{rules.PROFESSIONAL_BRANCH}') AS professionals,
       round(count(*) FILTER (WHERE MainBranch = '{rules.PROFESSIONAL_BRANCH}') / count(*) * 100, 1) AS professional_pct
FROM survey_responses GROUP BY ALL
"""

FRAMEWORK_DEMAND_VS_USAGE_SQL = f"""
WITH f(framework, term) AS (VALUES {", ".join(f"('{n}', '{t}')" for n, t in rules.FRAMEWORK_TITLE_TERMS)}),
     j AS (SELECT job_title FROM ({UNIFIED_JOBS_SQL}) WHERE is_tech_role),
     p AS ({_PRO_SQL}),
     s AS (SELECT * FROM p WHERE survey_year = (SELECT max(survey_year) FROM p))
SELECT framework,
       (SELECT count(*) FROM j WHERE contains(lower(job_title), term)) AS postings,
       round((SELECT count(*) FROM j WHERE contains(lower(job_title), term)) / nullif((SELECT count(*) FROM j), 0) * 100, 1)
         AS posting_pct,
       (SELECT count(*) FROM s WHERE list_contains(string_split(WebframeHaveWorkedWith, ';'), framework)) AS developers,
       round((SELECT count(*) FROM s WHERE list_contains(string_split(WebframeHaveWorkedWith, ';'), framework))
             / nullif((SELECT count(*) FROM s), 0) * 100, 1) AS developer_pct
FROM f
"""
