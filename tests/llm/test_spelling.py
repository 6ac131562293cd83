"""Spelling variants against a comparison of all words."""

import random
import re
from collections import Counter

from hirescope.llm.spelling import spelling_variants, word_counts


def one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def expected(counts, ratio):
    near = {w: [x for x in counts if one_edit(w, x)] for w in counts}
    best = {w: min(near[w], key=lambda x: (-counts[x], x)) if near[w] else None for w in counts}
    form = {w: b if b and counts[b] >= ratio * counts[w] else None for w, b in best.items()}

    def root(w):
        return root(form[w]) if form[w] else w
    return {(w, form[w], root(w), n, len(near[w]), counts[form[w]] if form[w] else None) for w, n in counts.items()}


def test_equals_a_comparison_of_all_words(spark):
    draw = random.Random(5)
    counts = {"".join(draw.choice("aaabcé") for _ in range(draw.randint(1, 6))): 10 ** draw.randint(0, 5) for _ in range(300)}
    found = spelling_variants(spark.createDataFrame(list(counts.items()), "word string, n long"), ratio=10)
    rows = [tuple(r) for r in found.collect()]
    assert len(rows) == len(counts)
    assert set(rows) == expected(counts, 10)
    assert any(r[2] != r[1] for r in rows if r[1])  # forms that lead on


def test_counts_whole_texts(spark):
    texts = ["Overseas overseas OVERSEAS over-seas", None, "", "élèveXY1ÉlèveXY élèvexy", "short words go", "Overseas " * 5000]
    docs = spark.createDataFrame([(t, "x", 1) for t in texts], "text string, word string, n int")
    runs = Counter(re.sub("[A-Z]", lambda m: m[0].lower(), w) for t in texts if t for w in re.findall("[A-Za-zÀ-ÿ]+", t))
    assert dict(word_counts(docs).collect()) == {w: n for w, n in runs.items() if len(w) >= 7 and n >= 2}


def test_no_words(spark):
    assert spelling_variants(word_counts(spark.createDataFrame([], "text string"))).collect() == []
