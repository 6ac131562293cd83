"""Repeated lines against comparing every line with every earlier one."""

from __future__ import annotations

import random
import re

from hirescope.llm import line_dedup


def _set(line):
    words = re.findall(r"[^\x20\x09-\x0D]+", line.lower())
    return {tuple(words[k:k + 5]) for k in range(max(len(words) - 4, min(len(words), 1)))}


def _brute(rows, threshold):
    """Kept text by id, for rows of distinct ids."""
    earlier, kept = [], {}
    for doc, text in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0)):
        left = []
        for line in (text or "").split("\n"):
            own = _set(line)
            if not (own and any(100 * len(own & e) >= threshold * len(own | e) for e in earlier)):
                left.append(line)
            earlier.append(own)
        kept[doc] = None if text is None else "\n".join(left)
    return kept


def test_lines_equal_all_pairs(spark):
    rng = random.Random(8)
    vocabulary = [f"w{k}" for k in range(400)]
    stock = [rng.choices(vocabulary, k=rng.choice([2, 4, 5, 6, 15, 40, 70])) for _ in range(60)]
    rows = []
    for doc in range(150):
        lines = []
        for _ in range(rng.randint(1, 6)):
            words = list(rng.choice(stock)) if rng.random() < 0.5 else rng.choices(vocabulary, k=rng.randint(1, 50))
            for _ in range(rng.choice([0, 0, 1, 2])):
                words[rng.randrange(len(words))] = rng.choice(vocabulary)
            lines.append(rng.choice([" ", "\t", "  "]).join(words))
        rows.append((doc, "\n".join(lines)))
    hot = rng.choices(vocabulary, k=60)  # one line with many variants
    for doc in range(200, 320):
        words = list(hot)
        for _ in range(rng.randrange(4)):
            words[rng.randrange(60)] = rng.choice(vocabulary)
        rows.append((doc, " ".join(words)))
    rows += [(None, "a b c d e f"), (400, "A b  c d e f\n\nx"), (401, None), (402, ""), (403, "\n\n")]
    docs = spark.createDataFrame([(d, t, 1, "x") for d, t in rows], "doc_id long, text string, line_no int, token string").repartition(3)
    got = line_dedup.remove_repeated_lines(docs)
    assert got.columns == ["doc_id", "text", "line_no", "token", "n_lines_removed"]
    assert {r.doc_id: r.text for r in got.collect()} == _brute(rows, 80)


def test_short_lines_match_their_repeats_only(spark):
    rows = [(1, "All rights reserved.\nHome\n\none two three four"), (2, "all  rights reserved.\nrights reserved.\n\nHome"),
            (3, "one two three four five\none two three\nfour three two one"), (4, "HOME\nOne two three four")]
    got = line_dedup.remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc_id: (r.text, r.n_lines_removed) for r in got.collect()} == {
        1: (rows[0][1], 0), 2: ("rights reserved.\n", 2), 3: (rows[2][1], 0), 4: ("", 2)}


def test_repeated_rows_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "one two three four five"), (1, "one two three four five"), (2, "one two three four five")], "doc_id long, text string")
    assert sorted(map(tuple, line_dedup.remove_repeated_lines(docs).collect())) == [
        (1, "one two three four five", 0), (1, "one two three four five", 0), (2, "", 1)]
    assert line_dedup.remove_repeated_lines(docs.limit(0)).count() == 0
