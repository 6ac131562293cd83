"""Edges of landed files: long headers, empty numbers, bytes outside UTF-8."""

from __future__ import annotations

import io
import zipfile

from pyspark.sql import functions as F

from hirescope.functions import text


def test_names_match_whatever_the_place_of_a_sigma(spark):
    row = spark.createDataFrame([("ΟΔΟΣ", "οδοσ")], "a string, b string")
    assert row.select(text.name_key("a") == text.name_key("b")).first()[0]
