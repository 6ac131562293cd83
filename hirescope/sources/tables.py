"""Raw table schemas and a loader for a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

POSTING_COLUMNS = (
    ("job_id", T.LongType()),
    ("company_id", T.DoubleType()),
    ("company_name", T.StringType()),
    ("title", T.StringType()),
    ("formatted_experience_level", T.StringType()),
    ("formatted_work_type", T.StringType()),
    ("remote_allowed", T.DoubleType()),
    ("location", T.StringType()),
    ("applies", T.DoubleType()),
    ("views", T.DoubleType()),
    ("description", T.StringType()),
    ("original_listed_time", T.DoubleType()),
    ("listed_time", T.DoubleType()),
    ("expiry", T.DoubleType()),
    ("application_type", T.StringType()),
    ("job_posting_url", T.StringType()),
)
# The exported postings CSV carries the first 14 posting columns.
EXPORT_POSTING_COLUMNS = POSTING_COLUMNS[:14]

SKILL_COLUMNS = (("job_id", T.LongType()), ("skill_abr", T.StringType()))
INDUSTRY_COLUMNS = (("job_id", T.LongType()), ("industry_id", T.LongType()))

COMPANY_COLUMNS = (
    ("company_id", T.LongType()),
    ("name", T.StringType()),
    ("description", T.StringType()),
    ("company_size", T.DoubleType()),
    ("state", T.StringType()),
    ("country", T.StringType()),
    ("city", T.StringType()),
    ("zip_code", T.StringType()),
    ("address", T.StringType()),
    ("url", T.StringType()),
)

SURVEY_COLUMNS = (
    ("ResponseId", T.LongType()),
    ("MainBranch", T.StringType()),
    ("Country", T.StringType()),
    ("YearsCodePro", T.StringType()),
    ("LanguageHaveWorkedWith", T.StringType()),
    ("WebframeHaveWorkedWith", T.StringType()),
    ("AISelect", T.StringType()),
    ("AISent", T.StringType()),
    ("AIToolCurrently_Using", T.StringType()),
)


def struct_of(columns) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in columns])


class Tables:
    """Lazy access to the Parquet tables in one folder (``<root>/<name>.parquet``).

    Each read is a plain Parquet scan, so filters and column selections made
    later reach the scan.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    @property
    def job_postings(self) -> DataFrame:
        return self.read("job_postings")

    @property
    def job_skills(self) -> DataFrame:
        return self.read("job_skills")

    @property
    def job_industries(self) -> DataFrame:
        return self.read("job_industries")

    @property
    def companies(self) -> DataFrame:
        return self.read("companies")

    @property
    def skill_names(self) -> DataFrame:
        return self.read("skill_names")

    @property
    def industry_names(self) -> DataFrame:
        return self.read("industry_names")

    @property
    def survey_responses(self) -> DataFrame:
        return self.read("survey_responses")

    @property
    def landed_files(self) -> DataFrame:
        return self.read("landed_files")


TABLE_NAMES = (
    "job_postings", "job_skills", "job_industries", "companies", "skill_names", "industry_names",
    "survey_responses", "landed_files",
)


def register_views(spark: SparkSession, root: str, names=TABLE_NAMES) -> list[str]:
    """Register each table under ``root`` as a temporary view of the same
    name, for queries written in Spark SQL; returns the registered names.
    A view is a named plan: nothing is read until a query runs."""
    tables = Tables(spark, root)
    for name in names:
        tables.read(name).createOrReplaceTempView(name)
    return list(names)
