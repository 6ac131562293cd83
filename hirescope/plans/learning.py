"""Learned models on postings, trained and applied with Spark ML.

Both models are fitted by distributed Spark ML estimators (feature hashing,
Naive Bayes, logistic regression), so training data never passes
through the driver. The seniority model holds out job ids chosen by a seeded
hash, which keeps every row of a job id on one side and gives the same split
for the same seed and input; the demand model holds out the latest listing
days, as it predicts postings yet to come.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, NaiveBayes
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import (
    HashingTF,
    IndexToString,
    OneHotEncoder,
    RegexTokenizer,
    StringIndexer,
    VectorAssembler,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirescope import rules
from hirescope.operators.relational import attach_scalar
from hirescope.plans.reports import required_years
from hirescope.workspace import materialize

WORDS = r"[^\p{L}\p{Nd}]+"


def held_out(id_col: str, seed: int, percent: int = 20):
    """True for the ``percent`` % of ids picked by a seeded hash."""
    return F.pmod(F.xxhash64(F.col(id_col), F.lit(seed)), F.lit(100)) < F.lit(percent)


# --- seniority from titles and descriptions ---------------------------------

# Categories the seniority model predicts, in label-index order.
KNOWN_CATEGORIES = (rules.ENTRY_LEVEL, rules.MID_LEVEL, rules.SENIOR_LEVEL)


def _label_index(c: str = "reviewed_category"):
    out = None
    for i, cat in enumerate(KNOWN_CATEGORIES):
        cond = F.col(c) == F.lit(cat)
        out = F.when(cond, F.lit(float(i))) if out is None else out.when(cond, F.lit(float(i)))
    return out


def _seniority_pipeline() -> Pipeline:
    # Multinomial Naive Bayes on hashed term counts: one pass over the
    # training rows, no vocabulary or document-frequency pass.
    return Pipeline(stages=[
        RegexTokenizer(inputCol="_text", outputCol="_words", pattern=WORDS, toLowercase=True),
        HashingTF(inputCol="_words", outputCol="_features", numFeatures=1 << 18),
        NaiveBayes(labelCol="label", featuresCol="_features", modelType="multinomial", smoothing=1.0),
    ])


def _with_text(clean: DataFrame) -> DataFrame:
    # Of a description only the years of experience it asks for tell the
    # seniority; its many other words would drown the title's few.
    years = F.concat(F.lit("years"), required_years("job_description").cast("string"))
    return clean.withColumn("_text", F.concat_ws(" ", "job_title", years))


def train_seniority_model(clean: DataFrame, reviews: DataFrame, seed: int = 42, holdout_percent: int = 20):
    """Fit on reviewed postings (``reviews`` holds job_id and reviewed_category)
    outside the hold-out; returns the fitted pipeline and the held-out rows."""
    labelled = _with_text(clean.join(reviews.select("job_id", "reviewed_category"), "job_id"))
    labelled = labelled.where(F.col("reviewed_category").isin(*KNOWN_CATEGORIES)).withColumn("label", _label_index())
    hold = held_out("job_id", seed, holdout_percent)
    model = _seniority_pipeline().fit(labelled.where(~hold))
    return model, labelled.where(hold)


def _predict_categories(model: PipelineModel, rows: DataFrame) -> DataFrame:
    scored = model.transform(rows)
    back = IndexToString(inputCol="prediction", outputCol="predicted_category", labels=list(KNOWN_CATEGORIES))
    return back.transform(scored).withColumn("confidence", F.array_max(vector_to_array("probability")))


def seniority_label_imputation(clean: DataFrame, reviews: DataFrame, seed: int = 42, model_path: str | None = None) -> DataFrame:
    """Predicted seniority category and confidence for every posting labelled
    'Unknown' (repeats included), from a model trained on reviewed postings.
    The fitted model is stored at ``model_path`` when given."""
    model, _ = train_seniority_model(clean, reviews, seed)
    if model_path:
        model.write().overwrite().save(model_path)
    unknown = _with_text(clean.where(F.col("seniority_category") == rules.UNKNOWN_LEVEL))
    return _predict_categories(model, unknown).select("job_id", "predicted_category", "confidence")


def seniority_model_report(clean: DataFrame, reviews: DataFrame, seed: int = 42) -> DataFrame:
    """Held-out accuracy next to the share of the most frequent category."""
    model, test = train_seniority_model(clean, reviews, seed)
    scored = _predict_categories(model, test)
    counts = test.groupBy("reviewed_category").agg(F.count(F.lit(1)).alias("n"))
    hits = scored.agg(
        F.count(F.lit(1)).alias("held_out_rows"),
        F.count_if(F.col("predicted_category") == F.col("reviewed_category")).alias("_hits"),
    )
    top = counts.agg(F.max("n").alias("_top"))
    return hits.join(top, how="inner", on=F.lit(True)).select(
        "held_out_rows",
        (F.col("_hits") / F.col("held_out_rows")).alias("accuracy"),
        (F.col("_top") / F.col("held_out_rows")).alias("majority_baseline"),
    )


# --- applicant demand at listing time ----------------------------------------

def demand_features(jobs: DataFrame, companies: DataFrame) -> DataFrame:
    """Listing-time features of tech postings: seniority, work type, remote
    flag, company size, stated years of experience and title words. The
    company directory is joined by id after reducing it to two columns."""
    directory = companies.select(F.col("company_id").cast("double").alias("company_id"), "company_size")
    rows = jobs.where(F.col("is_tech_role")).join(directory, "company_id", "left")
    return rows.select(
        "job_id", "company_id", "company_name", "job_title", "applicant_count",
        F.unix_date("posted_date").alias("listed_day"),
        F.coalesce("seniority_category", F.lit(rules.UNKNOWN_LEVEL)).alias("seniority_category"),
        F.coalesce("work_type", F.lit("unknown")).alias("work_type"),
        F.coalesce(F.col("is_remote").cast("double"), F.lit(0.0)).alias("remote"),
        F.coalesce("company_size", F.lit(-1.0)).alias("company_size"),
        F.coalesce(required_years("job_description").cast("double"), F.lit(0.0)).alias("years"),
        (F.col("applicant_count") >= rules.GHOST_MIN_APPLICANTS).cast("double").alias("label"),
    )


def company_history(rows: DataFrame, strength: float = 5.0) -> DataFrame:
    """For each company and ``history_day``, the share of its postings of earlier
    days that drew many applicants, smoothed towards the share of all postings.

    Only rows with ``counts`` add to the history. Postings are summed per company
    and day before the running sums, so a company with very many postings costs
    one row a day.
    """
    overall = rows.where("counts").agg(F.avg("label").alias("_overall"))
    by_day = rows.groupBy("company_id", "history_day").agg(
        F.count_if("counts").alias("_n"), F.sum(F.when(F.col("counts"), F.col("label")).otherwise(0.0)).alias("_high"))
    earlier = Window.partitionBy("company_id").orderBy("history_day").rowsBetween(Window.unboundedPreceding, -1)
    so_far = lambda column: F.coalesce(F.sum(column).over(earlier), F.lit(0))
    share = (so_far("_high") + strength * F.col("_overall")) / (so_far("_n") + strength)
    return attach_scalar(by_day, overall).select("company_id", "history_day", share.alias("prior"))


def applicant_demand_model(
    jobs: DataFrame, companies: DataFrame, model_path: str | None = None, holdout_share: float = 0.2,
) -> DataFrame:
    """Probability that each tech posting draws 50 or more applicants, from
    features known when it is listed.

    The model is fitted on postings with a known applicant count listed
    before a cutoff day (the earliest 80 % of listing days by default) and
    judged on the later ones, as it would be used. A company's history
    feature comes from earlier days of the training period only, so neither a
    posting's own outcome nor a later one informs it.

    Returns job_id, company_name, ghost_probability, predicted_ghost,
    actual_ghost (NULL when the count is unknown) and in_holdout.
    """
    # Features are read by the cutoff, the prior, every fitting pass and the scoring.
    feats = materialize(demand_features(jobs, companies))
    known = feats.where(F.col("applicant_count").isNotNull())
    cutoff = known.agg(F.percentile_approx("listed_day", 1.0 - holdout_share, 10_000).alias("_cutoff"))
    dated = feats.join(F.broadcast(cutoff), how="inner", on=F.lit(True))
    hold = F.col("listed_day") > F.col("_cutoff")
    # Postings after the cutoff all see the whole training period.
    dated = dated.withColumns({
        "history_day": F.least("listed_day", F.col("_cutoff") + 1), "counts": F.coalesce(F.col("applicant_count").isNotNull() & ~hold, F.lit(False))})
    history = materialize(company_history(dated))
    overall = dated.where("counts").agg(F.avg("label").alias("_overall"))
    with_prior = attach_scalar(dated.join(history, ["company_id", "history_day"], "left"), overall).withColumn(
        "prior", F.coalesce("prior", "_overall"))  # postings without a company
    pipeline = Pipeline(stages=[
        StringIndexer(inputCols=["seniority_category", "work_type"], outputCols=["_sen_i", "_wt_i"],
                      handleInvalid="keep"),
        OneHotEncoder(inputCols=["_sen_i", "_wt_i"], outputCols=["_sen", "_wt"], handleInvalid="keep"),
        RegexTokenizer(inputCol="job_title", outputCol="_words", pattern=WORDS, toLowercase=True),
        HashingTF(inputCol="_words", outputCol="_title", numFeatures=1 << 12),
        VectorAssembler(inputCols=["_sen", "_wt", "remote", "company_size", "years", "prior", "_title"],
                        outputCol="_features"),
        LogisticRegression(labelCol="label", featuresCol="_features", maxIter=1000, regParam=0.01),
    ])
    model = pipeline.fit(with_prior.where("counts"))
    if model_path:
        model.write().overwrite().save(model_path)
    scored = model.transform(with_prior).withColumn("ghost_probability", vector_to_array("probability")[1])
    return scored.select(
        "job_id", "company_name", "ghost_probability",
        (F.col("ghost_probability") >= 0.5).alias("predicted_ghost"),
        F.when(F.col("applicant_count").isNotNull(), F.col("label") == 1.0).alias("actual_ghost"),
        F.coalesce(hold, F.lit(False)).alias("in_holdout"),
    )


def applicant_demand_report(scored: DataFrame) -> DataFrame:
    """Held-out area under the ROC curve and the base rate of ghost postings."""
    test = scored.where(F.col("in_holdout") & F.col("actual_ghost").isNotNull()).select(
        F.col("ghost_probability").alias("rawPrediction"), F.col("actual_ghost").cast("double").alias("label"))
    auc = BinaryClassificationEvaluator(rawPredictionCol="rawPrediction", labelCol="label").evaluate(test)
    stats = test.agg(F.count(F.lit(1)).alias("held_out_rows"), F.avg("label").alias("base_rate"))
    return stats.withColumn("roc_auc", F.lit(auc))
