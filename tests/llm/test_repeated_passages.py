"""Removal of repeated passages against a search through all windows."""

import random
import re

import pytest

from hirescope.llm.repeated_passages import remove_repeated_passages

SCHEMA = "doc_id long, text string, source string, spans int"


def expected(rows, size):
    seen, result = {}, []
    documents = sorted({(i, t) for i, t in rows})
    for i, text in documents:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        gone = set()
        for s in range(len(words) - size + 1):
            window = tuple(words[s:s + size])
            if seen.setdefault(window, (i, s)) != (i, s):
                gone.update(range(s, s + size))
        result.append((i, len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone)))
    return sorted(result)


def compare(spark, rows, size, levels, parts=4):
    docs = spark.createDataFrame([(i, t, None, 1) for i, t in rows], SCHEMA).repartition(parts)
    found = sorted(map(tuple, remove_repeated_passages(docs, size, levels).collect()))
    assert sorted(set(found)) == expected(rows, size)
    assert len(found) == len(rows)


@pytest.mark.parametrize(("size", "levels"), [(4, 1), (20, 2), (28, 3)])
def test_equals_a_search_through_all_windows(spark, size, levels):
    draw = random.Random(size)
    passages = [[draw.choice("abcdefgh") * draw.randint(1, 3) for _ in range(draw.randint(size - 2, 3 * size))] for _ in range(12)]
    rows = []
    for i in range(150):
        words = []
        for _ in range(draw.randint(0, 5)):
            passage = draw.choice(passages)
            start = draw.randint(0, len(passage) // 2)
            words += passage[start:] if draw.random() < 0.7 else [draw.choice("xyz") * draw.randint(1, 9) for _ in range(size)]
        rows.append((i, draw.choice([" ", "\n", " \t "]).join(words)))
    compare(spark, rows, size, levels)


def test_runs_cycles_and_odd_rows(spark):
    rows = [
        (5, "ho " * 300), (6, "ho " * 21), (7, "tick tock " * 50), (8, "a b c " * 40 + "end"), (9, None), (10, ""), (11, " \n\t"),
        (12, " ".join(map(str, range(3000)))), (13, " ".join(map(str, range(1000, 1040)))), (14, "é x " * 25),
        (15, "once only"), (15, "once only"), (3, " ".join(map(str, range(1019, 1060)))),
    ]
    compare(spark, rows, 20, 2)
    compare(spark, rows[:0], 20, 2)
