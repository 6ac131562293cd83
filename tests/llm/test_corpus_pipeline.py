"""The stages from documents to packed sequences, on made-up documents."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

LETTERS = {"en": ["the", "river", "and", "stone", "walks", "over", "bright", "hill"], "fi": ["järvi", "talo", "yksi", "metsä", "kivi", "vanha", "tie", "kuusi"]}
EXTRA = "kept string, score double, expected_grade long, lang_pred string, n_lines_removed string, component_id int"


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Good and poor documents, with columns named like what the stages add."""
    rng = random.Random(4)
    rows, labels = [], []
    for k in range(400):
        lang = rng.choice(["en", "fi"])
        words = rng.choices(LETTERS[lang], k=60)
        poor = k % 4 == 0
        lines = [" ".join(("$$#" if poor else w) if rng.random() < 0.8 else w + str(rng.randrange(10 ** 6)) for w in words[a:a + 15]) for a in range(0, 60, 15)]
        rows.append((k, "\n".join(lines), lang, "made-up", len("\n".join(lines))))
        labels.append((k, int(not poor), 0))
    rows += [(1000 + k, rows[k][1] + " end", rows[k][2], "copy", 0) for k in (1, 2, 3)]  # near copies
    rows += [(2000, None, None, None, None), (2001, "", "en", "", 0), (2002, "tall " * 40_000, "en", "long", 0)]
    root = str(tmp_path_factory.mktemp("tables"))
    docs = spark.createDataFrame([(*r, "own", 7.0, 8, "own", "own", 9) for r in rows], f"doc_id long, text string, lang string, source string, n_chars long, {EXTRA}")
    docs.write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{root}/labels.parquet")
    return root


def test_each_stage_works_on_what_the_last_one_kept(spark, tables):
    docs = first = spark.read.parquet(f"{tables}/documents.parquet")
    kept = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, tables).checkpoint()
        assert docs.columns == first.columns, name
        rows = docs.collect()
        assert all((r.kept, r.score, r.expected_grade, r.lang_pred, r.n_lines_removed, r.component_id) == ("own", 7.0, 8, "own", "own", 9) for r in rows), name
        kept.append({r.doc_id for r in rows})
    good, poor = {k for k in range(400) if k % 4}, {k for k in range(400) if k % 4 == 0}
    assert len(kept[0] & poor) <= 5 and len(kept[0] & good) >= 295  # by quality
    assert kept[1] <= kept[0] and len(kept[1] & good) >= 290 and not {2000, 2001} & kept[1]  # by language
    assert not {1001, 1002, 1003} & kept[3] and len(kept[3] & good) >= 290  # copies go, their originals stay
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, tables).collect()
    assert {r.doc_id for r in packed} == kept[3] and max(r.offset + r.length for r in packed) <= 4096


def test_no_documents(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, tables).isEmpty()
