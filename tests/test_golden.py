"""Hand-worked cases: the title rule on chosen titles, and the whole transform
on fifteen made-up postings whose marts were worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from hirescope.plans import models, reports
from hirescope.sources.tables import POSTING_COLUMNS, SKILL_COLUMNS, struct_of

TITLES = [
    ("Senior Software Engineer", True),
    ("Frontend Developer", True),
    ("Data Engineer", True),
    ("DEVOPS Specialist", True),
    ("JavaScript Developer", True),
    ("Senior JavaScript Developer", False),
    ("Salesforce Developer", False),
    ("Software Engineering Manager", False),
    ("Registered Nurse", False),
    ("Nuclear Reactor Operator", True),
    (".NET Developer", True),
    ("Full Stack Engineer", True),
    ("Full-Stack Developer", False),
    ("Embedded Software Engineer", False),
    ("Machine Learning Engineer", True),
    ("iOS Developer", True),
    ("Django Developer", True),
    ("Software Engineer (Java)", True),
    ("Telnet Developer", False),
    ("Junior Developer", True),
    ("Site Reliability Engineer", True),
    ("Data Scientist", False),
    ("Barista - Bellevue", True),
]


def test_title_rule_cases(spark):
    raw = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(TITLES)], "job_id long, title string")
    got = dict(reports.tech_title_classification(raw.withColumn("formatted_experience_level", F.lit("x")))
               .select("title", "is_tech_role").collect())
    assert got == dict(TITLES)


A = 1713397508000.0  # 2024-04-17 23:45:08 UTC
B = 1713398400000.0  # 2024-04-18 00:00:00 UTC
DAY = 86_400_000.0

# (job_id, company, title, level, remote, applies, listed, expiry)
GOLDEN = [
    (1, "Acme", "Software Engineer", "Entry level", 1.0, 50.0, A, A + 30 * DAY),
    (2, "Acme", "Data Engineer", "Associate", None, 49.0, B, B + 30 * DAY),
    (3, "Acme", "Frontend Developer", "Internship", 0.0, 49.5, B, B + 10 * DAY),
    (4, "Acme", "Software Engineer", "Mid-Senior level", None, None, B, B + 30 * DAY),
    (5, "Acme", "Software Engineer", "", None, 100.0, B, B + 30 * DAY),
    (6, "Acme", "Software Engineer", None, None, 100.0, B, B + 30 * DAY),
    (7, "Birch", "Software Engineer", "Entry level", 1.0, 3.0, B, None),
    (8, "Birch", "Software Engineer", "Entry level", 1.0, None, B, B + 30 * DAY),
    (9, "Birch", "Data Engineer", "Director", None, 4.0, B, B + 30 * DAY),
    (10, None, "Data Engineer", "Mid-Senior level", None, 60.0, A, A + 30 * DAY),
    (11, None, "Data Engineer", "Mid-Senior level", None, 70.0, B, B + 30 * DAY),
    (12, "Cedar", "Software Engineer", "Executive", None, 500.0, B, B + 30 * DAY),
    (13, "Acme", "Registered Nurse", "Entry level", None, 80.0, B, B + 30 * DAY),
    (14, "Acme", None, "Entry level", None, 80.0, B, B + 30 * DAY),
    (15, "Acme", "Software Engineer", "Entry level", None, 80.0, None, None),
]
SKILLS = [(1, "IT"), (1, "IT"), (1, "ENG"), (2, "IT;ENG"), (3, None), (None, "IT"), (99, "IT")]


@pytest.fixture(scope="module")
def golden(spark):
    rows = []
    for job_id, company, title, level, remote, applies, listed, expiry in GOLDEN:
        values = dict(job_id=job_id, company_name=company, title=title, formatted_experience_level=level,
                      remote_allowed=remote, applies=applies, original_listed_time=listed,
                      listed_time=listed or B, expiry=expiry, job_posting_url=f"u{job_id}")
        rows.append(tuple(values.get(n) for n, _ in POSTING_COLUMNS))
    raw = spark.createDataFrame(rows, struct_of(POSTING_COLUMNS))
    skills = spark.createDataFrame(SKILLS, struct_of(SKILL_COLUMNS))
    clean = models.clean_postings(raw)
    jobs = models.unified_jobs(clean, models.clean_job_skills(skills))
    return raw, skills, clean, jobs


def test_staging_counts(golden):
    raw, skills, clean, jobs = golden
    assert clean.count() == 13
    assert models.clean_job_skills(skills).count() == 5
    assert jobs.count() == 12
    counts = dict(jobs.select("job_id", "skill_count").collect())
    assert counts[1] == 3 and counts[2] == 1 and all(v == 0 for k, v in counts.items() if k not in (1, 2))


def test_seniority_trends(golden):
    trends = models.seniority_trends(golden[3])
    got = sorted((r["posted_date"].isoformat(), r["seniority_category"], r["job_count"], r["pct_of_total"],
                  r["total_tech_jobs"], r["post_year"], r["data_source"]) for r in trends.collect())
    assert got == [
        ("2024-04-17", "Entry Level", 1, 10.0, 10, 2024, "linkedin_2023_2024"),
        ("2024-04-17", "Mid Level", 1, 10.0, 10, 2024, "linkedin_2023_2024"),
        ("2024-04-18", "Entry Level", 4, 40.0, 10, 2024, "linkedin_2023_2024"),
        ("2024-04-18", "Mid Level", 2, 20.0, 10, 2024, "linkedin_2023_2024"),
        ("2024-04-18", "Senior Level", 2, 20.0, 10, 2024, "linkedin_2023_2024"),
    ]


def test_ghost_postings(golden):
    got = sorted((tuple(r) for r in models.ghost_postings(golden[3]).collect()), key=repr)
    assert got == sorted([
        ("Acme", 4, 3, 75.0, 62.3, 25.0),
        ("Birch", 2, 0, 0.0, 3.5, 30.0),
        (None, 2, 2, 100.0, 65.0, 30.0),
    ], key=repr)


def test_entry_level_competition(golden):
    got = [tuple(r) for r in models.entry_level_competition(golden[3]).collect()]
    assert got == [("Acme", 3, 49.7, 23.3, 1, 2, 33.3)]


def test_distribution_peak_and_overall_rate(golden):
    trends = models.seniority_trends(golden[3])
    dist = {r[0]: (r[1], r[2]) for r in reports.seniority_distribution(trends).collect()}
    assert dist == {"Entry Level": (5, 50.0), "Mid Level": (3, 30.0), "Senior Level": (2, 20.0)}
    peak = reports.peak_day_mix(trends).first()
    assert (peak["peak_date"], peak["postings"], peak["mid_to_entry_ratio"]) == (dt.date(2024, 4, 18), 8, 0.5)
    rate = reports.overall_ghost_rate(golden[3]).first()
    assert (rate["ghost_postings"], rate["eligible_postings"], rate["ghost_pct"]) == (6, 9, 66.7)


def test_empty_input(spark, golden):
    jobs = golden[3].where(F.lit(False))
    assert models.seniority_trends(jobs).count() == 0
    assert models.ghost_postings(jobs).count() == 0
    assert models.entry_level_competition(jobs).count() == 0
    assert reports.overall_ghost_rate(jobs).first()["eligible_postings"] == 0
