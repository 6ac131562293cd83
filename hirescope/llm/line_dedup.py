"""Near-duplicate lines across documents, by an exact set-similarity join.

A line is the set of its runs of five lower-cased words (its tokens); a shorter
one has a single token, all its words, and so matches only its repeats. Two lines
match when the Jaccard similarity of their sets reaches the threshold, and of
matching lines all but the earliest are removed. The join finds every match
without comparing all lines:

- tokens are ordered by rarity, so a line's first tokens are its rarest;
- matching lines share one of their first (1 - threshold) n + 1 tokens (prefix);
- their sizes, the tokens before and after a shared one and the lines'
  sketches must leave room for enough common tokens;
- what is left is compared by whole sets.

Lines of equal sets are compared once, and lines that match the earliest line
they share a token with need no other proof. A set is named by a 64-bit hash,
which two of a billion different lines share with a chance of about 1 in 40.
Lines of up to five words have only their token's 44 bits: among a billion
different ones, about 1 in 17,000 is taken for the repeat of another.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirescope.llm.words import hash_words, mixed, split_words, windows
from hirescope.workspace import materialize, run_folder

#: Words in a run.
RUN = 5
#: Tokens are counted in classes, by the leading bits of their hash.
CLASS_BITS = 16
#: Bits of a token: its class's place by rarity, then more of its hash.
TOKEN_BITS = 44
#: Slots in which values are marked that a later step wants.
SLOTS = 1 << 24
_BATCH = 500


def split_lines(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """All lines, with the row and the number in its text of each."""
    lists = pc.split_pattern(pc.fill_null(texts, ""), "\n")
    counts = pc.list_value_length(lists).to_numpy()
    first = np.cumsum(counts) - counts
    return lists.flatten(), np.repeat(np.arange(len(counts)), counts), np.arange(counts.sum()) - np.repeat(first, counts)


def runs_of_words(lines: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(line, hash) of every run of words inside a line, and of all words of
    each line that is shorter than a run."""
    words, bounds = split_words(lines, lower=True)
    hashes = hash_words(words)
    every = windows(hashes, RUN)
    line = np.repeat(np.arange(len(lines)), np.diff(bounds))[:len(every)]
    inside = np.arange(len(every)) + RUN <= bounds[line + 1]
    found = [(line[inside], every[inside])]
    for size in range(1, RUN):
        short = np.flatnonzero(np.diff(bounds) == size)
        if len(short):
            whole = hashes[(bounds[short][:, None] + np.arange(size)).ravel()]
            found.append((short, mixed(windows(whole, size)[::size] + np.uint64(size))))
    line, run = (np.concatenate(part) for part in zip(*found))
    return line, run


def token_sets(lines: pa.Array, places: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each line's distinct tokens, rarest class first: (lines that have some,
    where each one's tokens start, and the end; all tokens)."""
    found = [(np.empty(0, np.int64), np.empty(0, np.uint64))]
    step = 1 << (64 - TOKEN_BITS)
    for start in range(0, len(lines), step):
        line, run = runs_of_words(lines.slice(start, step))
        rest = np.uint64(TOKEN_BITS - CLASS_BITS)
        place = places[(run >> np.uint64(64 - CLASS_BITS)).astype(np.int64)]
        token = (place << rest) | (run & np.uint64((1 << int(rest)) - 1))
        ordered = np.unique((line.astype(np.uint64) << np.uint64(TOKEN_BITS)) | token)
        found.append(((ordered >> np.uint64(TOKEN_BITS)).astype(np.int64) + start, ordered & np.uint64((1 << TOKEN_BITS) - 1)))
    line, token = (np.concatenate(part) for part in zip(*found))
    starts = np.flatnonzero(np.append(True, line[1:] != line[:-1])) if len(line) else np.empty(0, np.int64)
    return line[starts], np.append(starts, len(line)), token


def _lists(values: np.ndarray, counts: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(counts)), pa.int32()), pa.array(values.view(np.int64)))


def rarity(docs: DataFrame) -> np.ndarray:
    """Each token class's place by its frequency in all ``text``, rarest first."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(1 << CLASS_BITS, np.int64)
        for batch in batches:
            for start in range(0, batch.num_rows, _BATCH):
                _, runs = runs_of_words(split_lines(batch.column(0).slice(start, _BATCH))[0])
                seen += np.bincount((runs >> np.uint64(64 - CLASS_BITS)).astype(np.int64), minlength=len(seen))
        found = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(seen[found])], names=["class", "n"])

    counted = docs.select("text").mapInArrow(run, "class long, n long").groupBy("class").agg(F.sum("n").alias("n")).toArrow()
    total = np.zeros(1 << CLASS_BITS, np.int64)
    total[counted["class"].to_numpy()] = counted["n"].to_numpy()  # at most one row per class
    places = np.empty(len(total), np.uint64)
    places[np.argsort(total, kind="stable")] = np.arange(len(total), dtype=np.uint64)
    return places


def _marked(values: DataFrame):
    """A broadcast bit for every slot that one of the values falls into. It
    spares later steps most of what they don't want; joins decide exactly."""
    slots = values.select(F.pmod(F.col(values.columns[0]), F.lit(SLOTS)).cast("int").alias("slot")).distinct().toArrow()
    taken = np.zeros(SLOTS, bool)
    taken[slots["slot"].to_numpy()] = True  # at most one row per slot
    return values.sparkSession.sparkContext.broadcast(np.packbits(taken))


def _describe(docs: DataFrame, places, threshold: int) -> DataFrame:
    """One row per line with a token: its set's hash (node), size, sketch and prefix.

    A sketch has a bit for each of 64 hash slots that an odd number of tokens
    falls into, so two sets differ by at least as many tokens as their
    sketches have unequal bits.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, _BATCH):
                rows = batch.slice(start, _BATCH)
                lines, row, number = split_lines(rows.column(2))
                line, bounds, tokens = token_sets(lines, places.value)
                if not len(line):
                    continue
                n = np.diff(bounds)
                prefix = n * (100 - threshold) // 100 + 1
                at = np.arange(len(tokens)) - np.repeat(bounds[:-1], n)
                owner = pa.array(row[line])
                yield pa.RecordBatch.from_arrays([
                    rows.column(0).take(owner), rows.column(1).take(owner), pa.array(number[line], pa.int32()),
                    pa.array(np.add.reduceat(mixed(tokens + np.uint64(1)), bounds[:-1]).view(np.int64)), pa.array(n, pa.int32()),
                    pa.array(np.bitwise_xor.reduceat(np.uint64(1) << (tokens & np.uint64(63)), bounds[:-1]).view(np.int64)),
                    _lists(tokens[at < np.repeat(prefix, n)], prefix),
                ], names=["doc_id", "version", "line_no", "node", "n", "sketch", "prefix"])

    return docs.select("doc_id", "version", "text").mapInArrow(
        run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, version long, line_no int, node long, n int, sketch long, prefix array<long>")


def _shared_tokens(lines: DataFrame, sets: DataFrame) -> DataFrame:
    """(token, at, node, n, sketch, first): each set under those tokens of its
    prefix that another set's prefix has too, with the set's first line."""
    tokens = lines.select(F.explode("prefix").alias("token"), "node")
    crowded = materialize(tokens.groupBy("token").agg(F.min("node").alias("a"), F.max("node").alias("b")).where("a != b").select("token"))
    taken = _marked(crowded)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.unpackbits(taken.value).astype(bool)
        for batch in batches:
            _, once = np.unique(batch.column(1).to_numpy(), return_index=True)  # copies of a line are one set
            batch = batch.take(pa.array(once))
            prefix = batch.column(0)
            token, counts = prefix.flatten().to_numpy(), pc.list_value_length(prefix).to_numpy()
            at = np.arange(len(token)) - np.repeat(np.cumsum(counts) - counts, counts)
            kept = np.flatnonzero(held[token % SLOTS])
            row = pa.array(np.repeat(np.arange(len(counts)), counts)[kept])
            yield pa.RecordBatch.from_arrays(
                [pa.array(token[kept]), pa.array(at[kept], pa.int32()), *(batch.column(k).take(row) for k in (1, 2, 3))],
                names=["token", "at", "node", "n", "sketch"])

    index = lines.select("prefix", "node", "n", "sketch").mapInArrow(run, "token long, at int, node long, n int, sketch long")
    shared = materialize(index.join(crowded, "token").distinct())
    return materialize(shared.join(sets.select("node", "first"), "node"))


def _room(a: Column, b: Column, threshold: int) -> Column:
    """Whether sizes, places of the shared token and sketches allow enough common tokens."""
    total = a["n"] + b["n"]
    after = F.least(a["at"], b["at"]) + F.least(a["n"] - a["at"], b["n"] - b["at"])
    unequal = F.bit_count(a["sketch"].bitwiseXOR(b["sketch"]))
    sizes = 100 * F.least(a["n"], b["n"]) >= threshold * F.greatest(a["n"], b["n"])
    return sizes & ((100 + threshold) * after >= threshold * total) & ((100 + threshold) * (total - unequal) >= 2 * threshold * total)


def _sets_of(docs: DataFrame, wanted: DataFrame, places) -> DataFrame:
    """(node, tokens) of the wanted (node, first line) rows, read from the texts again."""
    taken = _marked(wanted.select((F.pmod("first.version", F.lit(SLOTS)) + F.col("first.line_no")).alias("line")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.unpackbits(taken.value).astype(bool)
        for batch in batches:
            for start in range(0, batch.num_rows, _BATCH):
                rows = batch.slice(start, _BATCH)
                lines, row, number = split_lines(rows.column(1))
                kept = np.flatnonzero(held[(rows.column(0).to_numpy()[row] % SLOTS + number) % SLOTS])
                line, bounds, tokens = token_sets(lines.take(pa.array(kept)), places.value)
                line = kept[line]
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0).take(pa.array(row[line])), pa.array(number[line], pa.int32()), _lists(tokens, np.diff(bounds))],
                    names=["version", "line_no", "tokens"])

    read = docs.select("version", "text").mapInArrow(run, "version long, line_no int, tokens array<long>")
    named = wanted.select("node", "first.version", "first.line_no")
    return materialize(read.join(named, ["version", "line_no"]).groupBy("node").agg(F.first("tokens").alias("tokens")))


def _matches(pairs: DataFrame, docs: DataFrame, places, threshold: int) -> DataFrame:
    """The later sets of those (later, earlier) pairs that are similar enough as a whole."""
    pairs = materialize(pairs.select(
        F.col("later.node").alias("later"), F.col("earlier.node").alias("earlier"),
        F.col("later.first").alias("first_later"), F.col("earlier.first").alias("first_earlier")).distinct())
    ends = pairs.select(F.explode(F.array(
        F.struct(F.col("later").alias("node"), F.col("first_later").alias("first")),
        F.struct(F.col("earlier").alias("node"), F.col("first_earlier").alias("first")))).alias("end")).select("end.*").distinct()
    sets = _sets_of(docs, ends, places)
    one = sets.select(F.col("node").alias("later"), F.col("tokens").alias("of_later"))
    other = sets.select(F.col("node").alias("earlier"), F.col("tokens").alias("of_earlier"))
    compared = pairs.select("later", "earlier").join(one, "later").join(other, "earlier").withColumn(
        "both", F.size(F.array_intersect("of_later", "of_earlier")))
    similar = 100 * F.col("both") >= threshold * (F.size("of_later") + F.size("of_earlier") - F.col("both"))
    return materialize(compared.where(similar).select(F.col("later").alias("node")).distinct())


def repeated_lines(docs: DataFrame, threshold: int = 80) -> DataFrame:
    """(doc_id, version, line_no) of every line of (doc_id, text) rows that an
    earlier line matches.

    Lines come in the order of document id (missing ids first), then of the
    text's hash (``version``), then of their place. Rows that repeat a whole
    document count as one.
    """
    spark = docs.sparkSession
    docs = docs.withColumn("version", F.xxhash64("text"))
    places = spark.sparkContext.broadcast(rarity(docs))  # one number per class
    folder = run_folder(spark, "line-dedup")
    _describe(docs, places, threshold).write.parquet(folder)
    lines = spark.read.parquet(folder)

    place = F.struct("doc_id", "version", "line_no")
    sets = materialize(lines.groupBy("node").agg(F.min(place).alias("first"), F.count("*").alias("copies")))
    shared = _shared_tokens(lines, sets)
    own = F.struct("node", "first", "n", "at", "sketch")
    earliest = shared.groupBy("token").agg(F.min(F.struct("first", "node", "n", "at", "sketch")).alias("earlier"))
    to_earliest = shared.join(earliest, "token").select(own.alias("later"), "earlier").where(
        (F.col("later.node") != F.col("earlier.node")) & _room(F.col("later"), F.col("earlier"), threshold))
    proved = _matches(to_earliest, docs, places, threshold)

    unproved = shared.join(proved, "node", "left_anti").select("token", own.alias("later"))
    met = unproved.join(shared.select("token", own.alias("earlier")), "token").where(
        (F.col("earlier.first") < F.col("later.first")) & _room(F.col("later"), F.col("earlier"), threshold))
    matched = proved.unionByName(_matches(met, docs, places, threshold)).withColumn("matched", F.lit(True))

    judged = sets.join(matched, "node", "left").where("matched OR copies > 1").drop("copies")
    return lines.select("doc_id", "version", "line_no", "node").join(judged, "node").where(
        F.col("matched") | ~place.eqNullSafe(F.col("first"))).select("doc_id", "version", "line_no").distinct()


def remove_repeated_lines(docs: DataFrame, threshold: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with every line removed that an earlier line of the table matches.

    Adds n_lines_removed. Null texts and the blank lines between others stay.
    All other columns are kept as they are, one row per input row; rows of equal
    id and text are one document.
    """
    own = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).where("text IS NOT NULL")
    repeated = repeated_lines(own, threshold).groupBy("doc_id", "version").agg(F.collect_list("line_no").alias("_dedup_lines"))
    repeated = materialize(repeated.select(F.col("doc_id").alias("_dedup_id"), F.col("version").alias("_dedup_version"), "_dedup_lines"))
    taken = _marked(repeated.select("_dedup_version"))

    @F.arrow_udf("boolean")
    def may_change(version: pa.Array) -> pa.Array:
        return pa.array(np.unpackbits(taken.value).astype(bool)[version.to_numpy() % SLOTS])

    columns = [c for c in docs.columns if c.lower() != "n_lines_removed"]
    docs = docs.select(*(F.col(f"`{c}`") for c in columns))
    version = F.xxhash64(F.col(text_col))
    unchanged = docs.where(~may_change(version)).withColumn("n_lines_removed", F.lit(0))  # without a shuffle
    rest = docs.where(may_change(version))
    joined = rest.join(repeated, rest[id_col].eqNullSafe(F.col("_dedup_id")) & (F.xxhash64(rest[text_col]) == F.col("_dedup_version")), "left")
    kept = F.filter(F.split(text_col, "\n"), lambda line, k: ~F.array_contains("_dedup_lines", k))
    text = F.when(F.col("_dedup_lines").isNull(), F.col(text_col)).otherwise(F.array_join(kept, "\n"))
    changed = joined.withColumns({text_col: text, "n_lines_removed": F.coalesce(F.size("_dedup_lines"), F.lit(0))})
    return unchanged.unionByName(changed.drop("_dedup_id", "_dedup_version", "_dedup_lines"))
