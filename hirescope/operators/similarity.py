"""Near-duplicate texts by MinHash locality-sensitive hashing.

Texts become sets of word shingles (hashed to 64 bits). Identical sets are
collapsed first, so a text copied many times enters the candidate search
once. Each distinct set gets ``bands * rows`` MinHash values computed with
code-generated hash expressions and a partially aggregated ``min``; sets
sharing any band (``rows`` consecutive MinHash values) become candidates.
Every candidate's Jaccard similarity is then computed exactly from the two
shingle sets, so reported pairs are never approximate; only recall is
probabilistic. Joins with shingle sets are sort-merge joins: Spark guesses an
array's size from its type alone and would send all sets to the driver to
broadcast them. With the default 10 bands of 6 rows a pair at similarity s is
found with probability 1 - (1 - s^6)^10: 0.9995 at s = 0.9 and 0.93 at
s = 0.8, while pairs at s = 0.5 become candidates with probability 0.15.
The 60 MinHash values stay under Spark's limit for code-generated
aggregation buffers (100 fields), so the MinHash step runs as generated code.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirescope.functions.text import word_tokens
from hirescope.workspace import materialize

BANDS = 10
ROWS = 6
# Seeds of the MinHash family: the i-th hash function hashes a shingle hash
# together with the i-th seed.
_SEED_STEP = 0x9E3779B1


def _shingles_of(words: F.Column, width: int) -> F.Column:
    runs = F.greatest(F.size(words) - F.lit(width - 1), F.lit(0))
    shifted = [F.slice(words, k + 1, runs) for k in range(width)]
    hashed = F.transform(F.arrays_zip(*shifted), lambda t: F.xxhash64(*[t[str(k)] for k in range(width)]))
    return F.array_sort(F.array_distinct(hashed))


def words_and_shingles(text_col: str, width: int) -> F.Column:
    """struct(words: the number of words, shingles: the sorted distinct 64-bit
    hashes of the runs of ``width`` words).

    The word array is bound once to a lambda variable; referring to the
    tokenizing expression inside the lambda would tokenize the text for every run.
    """
    return F.transform(
        F.array(word_tokens(text_col)),
        lambda w: F.struct(F.size(w).alias("words"), _shingles_of(w, width).alias("shingles")),
    )[0]


def minhash_bands(sets: DataFrame, bands: int = BANDS, rows: int = ROWS) -> DataFrame:
    """(set_id, band, band_key) for every distinct shingle set."""
    hashes = bands * rows
    cells = sets.select("set_id", F.explode("shingles").alias("h"))
    mins = cells.groupBy("set_id").agg(
        *[F.min(F.xxhash64(F.col("h"), F.lit(i * _SEED_STEP))).alias(f"m{i}") for i in range(hashes)]
    )
    band_keys = F.array(*[
        F.xxhash64(F.lit(b), *[F.col(f"m{b * rows + r}") for r in range(rows)]) for b in range(bands)
    ])
    return mins.select("set_id", F.posexplode(band_keys).alias("band", "band_key"))


def jaccard(a: str, b: str) -> F.Column:
    inter = F.size(F.array_intersect(F.col(a), F.col(b))).cast("double")
    union = F.size(F.array_union(F.col(a), F.col(b))).cast("double")
    return inter / union


def near_duplicate_pairs(
    docs: DataFrame, id_col: str, text_col: str, min_words: int = 50, width: int = 5,
    threshold: float = 0.8, bands: int = BANDS, rows: int = ROWS,
) -> DataFrame:
    """Unordered pairs of distinct ids whose texts reach ``threshold`` Jaccard
    similarity of word shingles, with the similarity (the highest one when an
    id has several texts)."""
    # A distinct shingle set is identified by two independent 64-bit hashes of
    # it (an id taken from its documents would be shared by the different
    # texts of one document).
    # Shingling is the costly step and its result is read by several branches
    # below; both the per-document sets and the distinct sets are computed
    # once and checkpointed (64-bit hashes, a fraction of the texts' size).
    # Each text is tokenized once; the word-count filter applies to the
    # checkpointed result, so it cannot be pushed below the tokenizing step.
    tokenized = materialize(
        docs.where(F.col(text_col).isNotNull())
        .select(F.col(id_col).alias("doc"), words_and_shingles(text_col, width).alias("_t"))
    )
    per_doc = materialize(
        tokenized.where(F.col("_t.words") >= min_words)
        .select("doc", F.col("_t.shingles").alias("shingles"))
        .distinct()
        .withColumn("set_id", F.struct(F.xxhash64("shingles").alias("h1"), F.hash("shingles").alias("h2")))
    )
    reps = materialize(per_doc.groupBy("set_id").agg(F.first("shingles").alias("shingles")))
    members = per_doc.select("doc", "set_id")

    keyed = minhash_bands(reps, bands, rows)
    a, b = keyed.alias("a"), keyed.alias("b")
    candidates = a.join(
        b, (F.col("a.band") == F.col("b.band")) & (F.col("a.band_key") == F.col("b.band_key"))
        & (F.col("a.set_id") < F.col("b.set_id"))
    ).select(F.col("a.set_id").alias("sa"), F.col("b.set_id").alias("sb")).distinct()
    sets_a = reps.select(F.col("set_id").alias("sa"), F.col("shingles").alias("xa")).hint("merge")
    sets_b = reps.select(F.col("set_id").alias("sb"), F.col("shingles").alias("xb")).hint("merge")
    similar = (
        candidates.join(sets_a, "sa").join(sets_b, "sb")
        .select("sa", "sb", jaccard("xa", "xb").alias("similarity"))
        .where(F.col("similarity") >= threshold)
    )
    # Identical sets are similar at 1.0; pair a set with itself so its members pair up.
    same = reps.select(F.col("set_id").alias("sa"), F.col("set_id").alias("sb"), F.lit(1.0).alias("similarity"))
    set_pairs = similar.unionByName(same)
    ma = members.select(F.col("set_id").alias("sa"), F.col("doc").alias("da"))
    mb = members.select(F.col("set_id").alias("sb"), F.col("doc").alias("db"))
    doc_pairs = set_pairs.join(ma, "sa").join(mb, "sb").where(F.col("da") != F.col("db"))
    ordered = doc_pairs.select(
        F.least("da", "db").alias(f"{id_col}_a"), F.greatest("da", "db").alias(f"{id_col}_b"), "similarity"
    )
    return ordered.groupBy(f"{id_col}_a", f"{id_col}_b").agg(F.max("similarity").alias("similarity"))


def copy_groups(
    docs: DataFrame, id_col: str, text_col: str, min_words: int = 50, width: int = 5, threshold: float = 0.8,
) -> DataFrame:
    """(id, representative, similarity) of every text that is a near copy of its
    group's representative; texts without a copy are left out.

    Each shingle set is compared only with the first set of every band it is
    in, so work and output grow with the texts, however many copies one has.
    Sets similar to none of those represent a group; the others join the most
    similar representative, or are looked at again when they met none.
    """
    tokenized = materialize(docs.where(F.col(text_col).isNotNull()).select(F.col(id_col).alias("doc"), words_and_shingles(text_col, width).alias("_t")))
    members = tokenized.where(F.col("_t.words") >= min_words).select("doc", F.col("_t.shingles").alias("shingles")).withColumn(
        "set_id", F.struct(F.xxhash64("shingles").alias("h1"), F.hash("shingles").alias("h2")))
    sets = materialize(members.groupBy("set_id").agg(F.first("shingles").alias("shingles"), F.min("doc").alias("first_doc")))
    bands = materialize(minhash_bands(sets))

    pending = sets.select("set_id")
    leaders = pending.where("false")
    joined = pending.select("set_id", F.col("set_id").alias("leader"), F.lit(1.0).alias("similarity")).where("false")
    while not pending.isEmpty():
        ranked = pending.withColumn("open", F.lit(True)).unionByName(leaders.withColumn("open", F.lit(False))).join(bands, "set_id")
        first = ranked.groupBy("band", "band_key").agg(F.min(F.struct("open", F.xxhash64("set_id").alias("order"), "set_id")).alias("first"))
        pairs = ranked.where("open").join(first, ["band", "band_key"]).where(F.col("set_id") != F.col("first.set_id")).select(
            "set_id", F.col("first.set_id").alias("leader")).distinct()
        compared = pairs.join(sets.select("set_id", F.col("shingles").alias("a")).hint("merge"), "set_id").join(
            sets.select(F.col("set_id").alias("leader"), F.col("shingles").alias("b")).hint("merge"), "leader")
        links = materialize(compared.select("set_id", "leader", jaccard("a", "b").alias("similarity")).where(F.col("similarity") >= threshold))
        alone = pending.join(links, "set_id", "left_anti")
        leaders = materialize(leaders.unionByName(alone))
        best = links.join(leaders.withColumnRenamed("set_id", "leader"), "leader", "left_semi").groupBy("set_id").agg(
            F.max(F.struct("similarity", "leader")).alias("best"))
        joined = materialize(joined.unionByName(best.select("set_id", "best.leader", "best.similarity")))
        pending = materialize(pending.join(leaders, "set_id", "left_anti").join(joined, "set_id", "left_anti"))

    of_set = joined.unionByName(leaders.select("set_id", F.col("set_id").alias("leader"), F.lit(1.0).alias("similarity")))
    grouped = members.select("doc", "set_id").join(of_set, "set_id")
    named = grouped.groupBy("leader").agg(F.count("*").alias("n")).where("n > 1").join(
        sets.select(F.col("set_id").alias("leader"), F.col("first_doc").alias("representative")), "leader")
    return grouped.join(named, "leader").select(F.col("doc").alias(id_col), "representative", "similarity")
