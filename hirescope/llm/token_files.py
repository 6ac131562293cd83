"""Corpora as flat binary token files with 64-bit document offsets.

A corpus is a folder of numbered parts in document order. Each part has

- ``tokens-<part>.bin``: token ids, unsigned 16-bit if every id fits, else 32-bit;
- ``offsets-<part>.bin``: unsigned 64-bit positions in the whole corpus, one per
  document and one for the part's end;
- ``documents-<part>.bin``: signed 64-bit document ids. Documents without an id
  come first in the corpus; the parts table says how many a part has.

All numbers are little-endian, so a reader maps the files into memory and finds
any document by two offsets. A part's first position is the sum of the tokens
in the parts before it.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirescope.llm.pieces import text_encoder
from hirescope.sources.lake_paths import open_lake, qualified

_PARTS = "part int, tokens_file string, documents_file string, n_documents long, n_without_id long, n_tokens long"


def _open_numbers(uri: str, kind: str) -> np.ndarray:
    """A file's numbers: mapped into memory on a shared disk, else fetched."""
    system, path = open_lake(uri)
    if system.get_file_info(path).size == 0:
        return np.empty(0, kind)
    if system.type_name == "local":
        return np.memmap(path, dtype=kind, mode="r")
    with system.open_input_file(path) as stored:
        return np.frombuffer(stored.read(), dtype=kind)


def write_corpus(
    docs: DataFrame, folder: str, tokenizer_path: str, end_id: int = 0, wide: bool = False,
    id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """Encode every text and write the corpus to ``folder``; returns its parts table.

    Documents are ordered by id and those of equal id by text. A null text
    counts as empty: each document ends with ``end_id``, so none is without
    tokens. ``wide`` stores 32-bit ids, which a vocabulary of more than 65,536
    entries needs. Other columns are ignored. The parts table is stored in the
    folder too. A task that is run again writes new files, and only files in
    the parts table belong to the corpus.
    """
    spark = docs.sparkSession
    folder = qualified(spark, folder)
    kind = "<u4" if wide else "<u2"

    def encode_part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part = text_encoder(tokenizer_path), TaskContext.get().partitionId()
        system, base = open_lake(folder)
        run = uuid.uuid4().hex[:12]
        names = [f"{what}-{part:06d}-{run}.bin" for what in ("tokens", "documents")]
        documents = without_id = total = 0
        system.create_dir(base, recursive=True)
        with system.open_output_stream(f"{base}/{names[0]}") as tokens, system.open_output_stream(f"{base}/{names[1]}") as listed:
            for batch in batches:
                for text, doc in zip(batch.column(1), batch.column(0).to_pylist()):
                    ids = np.append(np.frombuffer(encode(text.as_py() or ""), "<u4"), np.uint32(end_id))
                    if not wide and ids.max() > 0xFFFF:
                        raise ValueError(f"token id {ids.max()} needs wide=True")
                    tokens.write(ids.astype(kind).tobytes())
                    listed.write(np.array([0 if doc is None else doc, len(ids)], "<i8").tobytes())
                    documents, without_id, total = documents + 1, without_id + (doc is None), total + len(ids)
        if documents:
            yield pa.RecordBatch.from_pylist([{
                "part": part, "tokens_file": names[0], "documents_file": names[1], "n_documents": documents,
                "n_without_id": without_id, "n_tokens": total}],
                pa.schema([("part", pa.int32()), ("tokens_file", pa.string()), ("documents_file", pa.string()),
                           ("n_documents", pa.int64()), ("n_without_id", pa.int64()), ("n_tokens", pa.int64())]))

    in_order = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    in_order = in_order.repartitionByRange("id", F.xxhash64("text")).sortWithinPartitions("id", F.xxhash64("text"))
    in_order.mapInArrow(encode_part, _PARTS).write.parquet(f"{folder}/encoded")
    encoded = spark.read.parquet(f"{folder}/encoded")

    def write_offsets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, base = open_lake(folder)
        for batch in batches:
            files = []
            for row in batch.to_pylist():
                listed = _open_numbers(f"{folder}/{row['documents_file']}", "<i8").reshape(-1, 2)
                offsets = np.concatenate([[0], np.cumsum(listed[:, 1])]).astype("<u8") + np.uint64(row["first_token"])
                run = uuid.uuid4().hex[:12]
                for what, numbers in (("offsets", offsets), ("documents", listed[:, 0])):
                    with system.open_output_stream(f"{base}/{what}-{row['part']:06d}-{run}.bin") as out:
                        out.write(numbers.tobytes())
                files.append(run)
            columns = {name: batch.column(name) for name in batch.schema.names if name != "documents_file"}
            columns["offsets_file"] = pa.array(f"offsets-{p:06d}-{r}.bin" for p, r in zip(batch.column("part").to_pylist(), files))
            columns["documents_file"] = pa.array(f"documents-{p:06d}-{r}.bin" for p, r in zip(batch.column("part").to_pylist(), files))
            yield pa.RecordBatch.from_pydict(columns)

    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per part
    based = encoded.withColumn("first_token", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))
    spread = based.repartition(max(1, encoded.count()))
    spread.mapInArrow(write_offsets, "part int, tokens_file string, n_documents long, n_without_id long, n_tokens long, "
                                     "first_token long, offsets_file string, documents_file string").write.parquet(f"{folder}/parts")
    return spark.read.parquet(f"{folder}/parts")


def read_corpus(parts: DataFrame, folder: str, wide: bool = False) -> DataFrame:
    """One row per document of a corpus: (doc_id, start, n_tokens, tokens), read
    from the mapped files; ``tokens`` holds little-endian unsigned 32-bit ids."""
    folder = qualified(parts.sparkSession, folder)
    kind = "<u4" if wide else "<u2"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            tokens = _open_numbers(f"{folder}/{row['tokens_file']}", kind)
            offsets = _open_numbers(f"{folder}/{row['offsets_file']}", "<u8").astype("i8")
            ids = _open_numbers(f"{folder}/{row['documents_file']}", "<i8")
            for a in range(0, len(ids), 512):
                b = min(a + 512, len(ids))
                cuts = offsets[a:b + 1]
                inner = cuts - row["first_token"]
                yield pa.RecordBatch.from_arrays([
                    pa.array(ids[a:b], mask=np.arange(a, b) < row["n_without_id"]),
                    pa.array(cuts[:-1]), pa.array(np.diff(cuts)),
                    pa.array([tokens[x:y].astype("<u4").tobytes() for x, y in zip(inner[:-1], inner[1:])], pa.binary()),
                ], names=["doc_id", "start", "n_tokens", "tokens"])

    return parts.repartition(max(1, parts.count())).mapInArrow(run, "doc_id long, start long, n_tokens long, tokens binary")
