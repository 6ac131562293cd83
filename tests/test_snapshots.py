"""Replacing and extending published tables, and raw tables after failed loads.

All file contents are made up for the tests."""

from __future__ import annotations

import datetime as dt
import io
import zipfile

import pytest

from hirescope.plans import deliveries
from hirescope.sinks.snapshots import publish, read_published, stage

FOLDER = "raw/linkedin_2023_2024"


def _files(spark, rows):
    rows = [(path, dt.datetime(2024, 1, day), len(data), bytearray(data)) for path, day, data in rows]
    return spark.createDataFrame(rows, "path string, modification_time timestamp, length long, content binary")


def _survey(text):
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as archive:
        archive.writestr("survey_results_public.csv", text)
    return out.getvalue()


def test_tables_change_together_and_only_when_published(spark, tmp_path):
    store = str(tmp_path / "store")
    numbers = lambda *n: spark.createDataFrame([(x,) for x in n], "n long")
    held = lambda name: sorted(r.n for r in read_published(spark, store, name).collect())
    assert read_published(spark, store) is None
    publish(spark, store, {"a": stage(numbers(1, 2), store, "a"), "b": stage(numbers(3), store, "b")})
    staged = stage(numbers(4), store, "a")
    assert (held("a"), held("b")) == ([1, 2], [3])
    publish(spark, store, {"a": staged}, add=True)
    assert (held("a"), held("b")) == ([1, 2, 4], [3])
    publish(spark, store, {"a": stage(numbers(), store, "a")})
    assert (held("a"), held("b")) == ([], [3])


def test_contents_load_once_under_any_name(spark, tmp_path):
    lake, store = str(tmp_path / "lake"), str(tmp_path / "raw")
    postings, more, skills = b"job_id,title\n1,Cook\n1,Cook\n2,\n", b"title,job_id\nBaker,3\n", b"job_id,skill_abr\n1,IT\n"
    survey = _survey("ResponseId,Country\n7,Peru\n")
    first = [
        (f"{FOLDER}/postings_2.csv", 1, postings), (f"{FOLDER}/postings_1.csv", 1, postings), (f"{FOLDER}/job_skills_1.csv", 2, skills),
        ("raw/stackoverflow_survey/1/survey_2024.zip", 1, survey), ("notes/readme.txt", 1, b"hello"), (f"{FOLDER}/postings_0.csv", 5, b"job_id,title\n"),
    ]
    load = lambda rows: {r.path: (r.original_path[-14:], r.is_repeat, r.records) for r in deliveries.load_new_deliveries(spark, _files(spark, rows), lake, store).collect()}
    held = lambda name: sorted(r.source_path[-14:] for r in read_published(spark, store, name).collect())
    found = load(first)
    assert found == {
        f"{FOLDER}/postings_1.csv": ("postings_1.csv", False, 3), f"{FOLDER}/postings_2.csv": ("postings_1.csv", True, 0),
        f"{FOLDER}/job_skills_1.csv": ("b_skills_1.csv", False, 1), "raw/stackoverflow_survey/1/survey_2024.zip": ("urvey_2024.zip"[-14:], False, 1),
        "notes/readme.txt": ("tes/readme.txt", False, None), f"{FOLDER}/postings_0.csv": ("postings_0.csv", False, 0),
    }
    assert load(first) == found
    with pytest.raises(Exception, match="not a number"):  # nothing of a failed load stays
        load([(f"{FOLDER}/postings_3.csv", 6, more), (f"{FOLDER}/postings_4.csv", 6, b"job_id,title\nx,Smith\n")])
    assert held("postings") == ["postings_1.csv"] * 3
    again = load([(f"{FOLDER}/postings_3.csv", 6, more), (f"{FOLDER}/postings_9.csv", 7, postings)])
    assert again == {f"{FOLDER}/postings_3.csv": ("postings_3.csv", False, 1), f"{FOLDER}/postings_9.csv": ("postings_1.csv", True, 0)}
    assert (held("postings"), held("skills"), held("survey")) == (["postings_1.csv"] * 3 + ["postings_3.csv"], ["b_skills_1.csv"], ["urvey_2024.zip"])


def test_types_follow_from_all_values_in_any_order(spark, tmp_path):
    files = [
        (f"{FOLDER}/postings_1.csv", 1, b'id,big,half,name,none,blank,sum of\n1,9223372036854775808,.5,x,,1,-3\n-2,1,1e9,"a\nb","",1 ,4,extra\n'),
        (f"{FOLDER}/postings_2.csv", 1, b"name,id,half\n7,3,2.0\n8\n"),
        (f"{FOLDER}/job_skills_1.csv", 1, b"job_id,skill_abr\n"),
        ("raw/stackoverflow_survey/1/survey_2024.zip", 1, _survey("ResponseId,Tool Using\n7,1-2\n")),
    ]
    expected = {
        ("postings", "id", "long", 3), ("postings", "big", "double", 2), ("postings", "half", "double", 3), ("postings", "name", "string", 4),
        ("postings", "none", "string", 0), ("postings", "blank", "string", 2), ("postings", "sum_of", "long", 2),
        ("job_skills", "job_id", "string", 0), ("job_skills", "skill_abr", "string", 0), ("survey", "ResponseId", "long", 1), ("survey", "Tool_Using", "string", 1),
    }
    for k, rows in enumerate((files, files[::-1])):
        assert {tuple(r) for r in deliveries.infer_raw_schemas(spark, _files(spark, rows), str(tmp_path / str(k))).collect()} == expected
