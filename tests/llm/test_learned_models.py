"""The learned models on held-out rows, odd rows and empty tables."""

from __future__ import annotations

import random

import numpy as np

from hirescope.llm import language_id, quality_model

# Made-up words of two invented languages.
SOUNDS = {"aa": ["lo", "mi", "ra", "te"], "bb": ["schk", "ung", "dorf", "wex"]}


def _text(rng, sounds, n):
    return " ".join("".join(rng.choices(sounds, k=rng.randint(1, 3))) for _ in range(n))


def test_languages_of_unseen_texts(spark):
    rng = random.Random(1)
    rows = [(k, _text(rng, SOUNDS[name], rng.randint(5, 60)), name) for k in range(300) for name in [rng.choice(["aa", "bb"])]]
    learned = spark.createDataFrame([*rows[:200], (None, None, "aa"), (1, "12 !", "bb")], "doc_id long, text string, lang string")
    model = language_id.fit_languages(learned)
    asked = spark.createDataFrame([*rows[200:], (-1, None, "x"), (-2, "12 !?", "x")], "doc_id long, text string, score string")
    got = {r.doc_id: r for r in language_id.identify_languages(asked, model).collect()}
    assert sum(got[k].lang_pred == name for k, _, name in rows[200:]) >= 98
    assert all(0 <= r.score <= 1 for r in got.values())
    assert got[-1].lang_pred == got[-2].lang_pred == "und"
    nothing = language_id.fit_languages(learned.limit(0))
    assert language_id.identify_languages(asked, nothing).where("lang_pred = 'und'").count() == 102


def test_rare_languages_are_learned_from_large_tables(spark):
    rng = random.Random(3)
    rare = ["qo", "zyx", "vau", "jip"]  # made-up words of a third language
    rows = [(k, _text(rng, SOUNDS[name], 20), name) for k in range(3000) for name in [rng.choice(["aa", "bb"])]]
    rows += [(3000 + k, _text(rng, rare, 20), "cc") for k in range(12)]
    model = language_id.fit_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"), most_rows=100)
    assert model.languages == ["aa", "bb", "cc"]
    assert all(model.predict(_text(rng, rare, 20))[0] == "cc" for _ in range(20))


def test_each_language_is_drawn_from_at_any_size():
    counts = {"aa": 10 ** 13, "bb": 3, "cc": 10 ** 10}
    last = language_id.last_hashes(counts, most_rows=8003, least_rows=200)
    drawn = {name: round((last[name] + 2 ** 63 + 1) / 2 ** 64 * n) for name, n in counts.items()}
    assert drawn["bb"] == 3 and all(abs(drawn[name] - 4000) <= 1 for name in ("aa", "cc"))
    assert language_id.last_hashes({}, 8000, 200) == {}


def test_grades_of_unseen_texts(spark):
    rng = random.Random(2)
    dirt = [0.9, 0.4, 0.0]
    rows = [(k, " ".join(w + ("###" if rng.random() < dirt[k % 3] else "") for w in _text(rng, SOUNDS["aa"], 40).split()), k % 3) for k in range(450)]
    rated = spark.createDataFrame([*rows[:300], (None, None, 1), (7, "a b", None)], "doc_id long, text string, grade int")
    model = quality_model.fit_quality(rated)
    assert model.thresholds[0] < model.thresholds[1]
    asked = spark.createDataFrame([*rows[300:], (-1, None, 0), (-2, "", 0)], "doc_id long, text string, kept int")
    got = {r.doc_id: r for r in quality_model.grade_documents(asked, model, least_grade=2).collect()}
    assert len(got) == 152
    assert sum(got[k].kept == (grade == 2) for k, _, grade in rows[300:]) >= 140
    nothing = quality_model.fit_quality(rated.limit(0))
    assert quality_model.grade_documents(asked, nothing).where("kept").count() == 152


def test_as_many_ratings_are_drawn_at_any_size():
    for n in (10 ** 4, 10 ** 10, 10 ** 13):
        assert round((language_id.last_hash(8000, n) + 2 ** 63 + 1) / 2 ** 64 * n) == 8000
    assert language_id.last_hash(8000, 50) == 2 ** 63 - 1  # all of them


def test_cumulative_link_slopes_equal_numeric_ones():
    """One step from equal weights moves each weight and threshold against the loss."""
    columns, values = np.arange(3), np.array([1.0, -2.0, 0.5])
    for grade in range(3):
        def loss(weights, cuts):
            above = [1.0, *(1 / (1 + np.exp(cut - weights @ values)) for cut in cuts), 0.0]
            return -np.log(above[grade] - above[grade + 1])
        start, step = np.array([-1.0, 1.0]), 1e-6
        model = quality_model.fit_cumulative_link([(columns, values, grade)], 3, rounds=1, l2=0.0)
        for k in range(3):
            slope = (loss(step * (np.arange(3) == k), start) - loss(np.zeros(3), start)) / step
            assert abs(model.weights[k] + 0.1 * slope / np.sqrt(1e-2 + slope ** 2)) < 1e-4
        for k in range(2):
            slope = (loss(np.zeros(3), start + step * (np.arange(2) == k)) - loss(np.zeros(3), start)) / step
            assert abs(model.thresholds[k] - start[k] + 0.1 * slope / np.sqrt(1 + slope ** 2)) < 1e-4
