"""Group the spelling variants of a corpus's words.

A word and its end mark, written in a circle, can be read from any place: its
rotations. A rotation ends with the character before that place, so two words
that differ there by one character agree in all but the last character of one
rotation, and a word without that character has exactly the rest as a rotation
of its own. Words that are one edit apart thus share a start of their
rotations; Spark sorts these starts and each group of equal ones holds near
words only. A group has at most one word for each letter of the alphabet and
one without it, so no group grows with the corpus.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirescope.workspace import materialize

_END = "$"
_CAPITALS, _SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Latin letters, with the signs between them in their block.
LATIN = "[A-Za-zÀ-ÿ]"


def word_counts(docs: DataFrame, letter: str = LATIN, least_length: int = 7, least_count: int = 2, text_col: str = "text") -> DataFrame:
    """(word, n) of the words that occur often enough, with A-Z lower-cased.

    Words are the longest runs of ``letter`` in whole texts. Written forms are
    counted first, so that only distinct ones are lower-cased.
    """
    runs = F.regexp_extract_all(F.col(text_col), F.lit(f"{letter}{{{least_length},}}"), F.lit(0))
    written = docs.select(F.explode(runs).alias("written")).groupBy("written").agg(F.count("*").alias("n"))
    words = written.groupBy(F.translate("written", _CAPITALS, _SMALL).alias("word")).agg(F.sum("n").alias("n"))
    return words.where(F.col("n") >= least_count)


def _starts(word: Column) -> Column:
    """The rotations of a word, whole and without their last character.

    ``skips`` is 0 for a whole one. For others it is 1, or 2 where the character
    before the skipped one is the same: removing either gives the same word,
    which counts once.
    """
    length = F.length(word)
    circle = F.concat(word, F.lit(_END), word)
    whole = F.transform(F.sequence(F.lit(0), length), lambda i: F.struct(F.substring(circle, i + 1, length + 1).alias("start"), F.lit(0).alias("skips")))
    shorter = F.transform(F.sequence(F.lit(1), length), lambda i: F.struct(
        F.substring(circle, i + 1, length).alias("start"),
        F.when((i > 1) & (F.substring(word, i, F.lit(1)) == F.substring(word, i - 1, F.lit(1))), 2).otherwise(1).alias("skips")))
    return F.concat(whole, shorter)


def near_words(words: DataFrame) -> DataFrame:
    """For each of the distinct (word, n) with a near word: how many it has
    (``n_near``) and the most frequent, the first in code-point order of equals
    (``near``, ``near_n``)."""
    starts = words.select("word", "n", F.explode(_starts(F.col("word"))).alias("at")).select("at.start", "at.skips", "word", "n")
    groups = starts.groupBy("start").agg(F.collect_list(F.struct("word", "n", "skips")).alias("group")).where(F.size("group") > 1)
    # A whole rotation meets the words with one more character; the others replace one another.
    meets = lambda x: (F.col("one.word") != x["word"]) & (((x["skips"] > 0) & (F.col("one.skips") > 0)) | (x["skips"] + F.col("one.skips") == 1))
    near = groups.select("group", F.explode("group").alias("one")).select(
        "one.word", F.transform(F.filter("group", meets), lambda x: F.struct((-x["n"]).alias("less"), x["word"].alias("near"))).alias("met"))
    found = near.where(F.size("met") > 0).groupBy("word").agg(F.sum(F.size("met")).alias("n_near"), F.min(F.array_min("met")).alias("best"))
    return found.select("word", "n_near", F.col("best.near").alias("near"), (-F.col("best.less")).alias("near_n"))


def spelling_variants(words: DataFrame, ratio: int = 10) -> DataFrame:
    """The usual form of each of the distinct (word, n).

    Words are near if one inserted, deleted or replaced character makes them
    equal. A word's ``form`` is its most frequent near word, if that is at
    least ``ratio`` (2 or more) times as frequent; ``root`` is the last form
    that forms lead to, or the word itself. Returns (word, form, root, n,
    n_near, form_n), with null form and form_n for words without one.
    """
    if ratio < 2:
        raise ValueError("a form must be at least twice as frequent, so that forms lead to an end")
    words = materialize(words.select("word", F.col("n").cast("long").alias("n")))
    is_form = F.col("near_n") >= ratio * F.col("n")
    judged = materialize(words.join(near_words(words), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(is_form, F.col("near")).alias("form"), F.when(is_form, F.col("near_n")).alias("form_n")))
    roots = materialize(judged.where("form IS NOT NULL").select("word", F.col("form").alias("root")))
    while True:  # each round doubles the forms passed; forms grow by the ratio, so these are few
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("onward"))
        moved = materialize(roots.join(onward, "root", "left").select("word", F.coalesce("onward", "root").alias("root"), F.col("onward").isNotNull().alias("moved")))
        roots = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            break
    return judged.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
