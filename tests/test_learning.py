"""Learned models: seeded hold-out by job id, reproducible predictions, and
held-out accuracy on data whose labels follow from the text."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from hirescope import entrypoints as E
from hirescope.plans import learning


def _made_up_postings(spark, n=3000, seed=3):
    # Made-up postings for the test: the title wording decides the label for
    # four in five rows, the rest are noise.
    rng = random.Random(seed)
    words = {"Entry Level": "junior trainee", "Mid Level": "experienced specialist", "Senior Level": "principal director"}
    cats = list(words)
    rows = []
    for i in range(n):
        cat = rng.choice(cats)
        shown = cat if rng.random() < 0.8 else rng.choice(cats)
        title = f"{words[shown]} analyst {rng.randint(1, 9)}"
        desc = " ".join(rng.choice(["team", "work", "data", "office", "remote", "growth"]) for _ in range(30))
        rows.append((i, title, desc, cat))
    for i in range(n, n + 200):
        rows.append((i, "junior trainee analyst", "team work", "Unknown"))
    return spark.createDataFrame(rows, "job_id long, job_title string, job_description string, seniority_category string")


def test_seniority_model_beats_majority_on_learnable_labels(spark):
    clean = _made_up_postings(spark)
    reviews = clean.where("seniority_category != 'Unknown'").select("job_id", F.col("seniority_category").alias("reviewed_category"))
    report = learning.seniority_model_report(clean, reviews).first()
    assert report["held_out_rows"] > 400
    assert report["accuracy"] >= report["majority_baseline"] + 0.05
    preds = learning.seniority_label_imputation(clean, reviews)
    assert preds.count() == 200
    assert preds.where(~F.col("predicted_category").isin("Entry Level", "Mid Level", "Senior Level")).count() == 0
    assert preds.where((F.col("confidence") < 0) | (F.col("confidence") > 1)).count() == 0
    assert preds.where(F.col("predicted_category") == "Entry Level").count() > 150


def test_holdout_keeps_job_ids_together_and_is_seeded(spark, sf001):
    clean = E.clean_postings(spark, sf001)
    side = clean.select("job_id", learning.held_out("job_id", 42).alias("h"))
    assert side.groupBy("job_id").agg(F.countDistinct("h").alias("n")).where("n > 1").count() == 0
    share = side.where("h").count() / side.count()
    assert 0.12 < share < 0.28


def test_imputation_is_reproducible(spark, sf001):
    a = E.seniority_label_imputation(spark, sf001, seed=5)
    b = E.seniority_label_imputation(spark, sf001, seed=5)
    unknown = E.clean_postings(spark, sf001).where("seniority_category = 'Unknown'").count()
    assert a.count() == unknown
    ra = sorted(map(tuple, a.collect()), key=repr)
    rb = sorted(map(tuple, b.collect()), key=repr)
    assert ra == rb


def test_demand_model_ranks_later_postings_better_than_chance(spark, data_dir):
    scored = E.applicant_demand_model(spark, f"{data_dir}/sf0.1")
    report = learning.applicant_demand_report(scored).first()
    assert report["held_out_rows"] > 100
    assert report["roc_auc"] > 0.6
    tech = E.unified_jobs(spark, f"{data_dir}/sf0.1").where("is_tech_role")
    assert scored.count() == tech.count()
    # The hold-out is the latest listing days: every held-out posting is
    # listed no earlier than every training posting.
    days = scored.join(tech.select("job_id", "posted_date").distinct(), "job_id")
    last_train = days.where("not in_holdout").agg(F.max("posted_date")).first()[0]
    first_held = days.where("in_holdout").agg(F.min("posted_date")).first()[0]
    assert last_train < first_held


def test_company_history_knows_earlier_days_only(spark):
    rng = random.Random(4)
    rows = [(rng.choice([1.0, 2.0, 3.0]), day, day < 8 and rng.random() < 0.8, float(rng.random() < 0.4)) for day in range(9) for _ in range(6)]
    found = learning.company_history(spark.createDataFrame(rows, "company_id double, history_day int, counts boolean, label double"), strength=5.0)
    known = [label for _, _, counts, label in rows if counts]
    for company, day, prior in found.collect():
        earlier = [label for c, d, counts, label in rows if c == company and d < day and counts]
        assert abs(prior - (sum(earlier) + 5 * sum(known) / len(known)) / (len(earlier) + 5)) < 1e-12
    assert found.count() == len({r[:2] for r in rows})
