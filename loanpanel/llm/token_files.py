"""Token files: flat unsigned integers with 64-bit document offsets.

A folder of token files holds, for each part in document order,

* ``part-00000.ids``      the ids of all its documents, one after another,
                          little-endian unsigned integers of the index's width;
* ``part-00000.offsets``  64-bit integers: where each document starts in the
                          part, and at last the part's length;
* ``part-00000.docs``     64-bit document ids (a NULL id is the smallest integer);

and ``index.json`` with the integer width and, for each part, its documents,
its ids and its *base*: the ids of all parts before it, a prefix sum.  The ids of
any document can thus be memory-mapped without reading another one.

Documents are dealt out by ranges of their id, so parts follow each other in
id order, and every part is written by one task.  A task writes under a name
of its own attempt and renames the file when it is whole, so a repeated task
leaves the same folder.  Rows with equal ids all stay, in any order.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanpanel.llm.encoder import shared_encoder, vocabulary_size
from loanpanel.llm.shared_files import open_filesystem

NULL_ID = np.iinfo(np.int64).min
#: Documents described per batch when files are read back.
_READ_DOCS = 20_000


def _mapped(folder: str, name: str, dtype: str) -> np.ndarray:
    """A file's integers: memory-mapped on a local or mounted folder, else read."""
    files, base = open_filesystem(folder)
    path = f"{base}/{name}"
    if files.type_name == "local":
        with pa.memory_map(path) as source:
            return np.frombuffer(source.read_buffer(), dtype=dtype)
    with files.open_input_file(path) as source:
        return np.frombuffer(source.read(), dtype=dtype)


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int,
                      id_column: str = "doc_id", text: str = "text") -> None:
    """Encode every whole text (NULL: empty), append ``end_id`` and write the files.

    ``folder`` must be reachable by all executors.  An id takes two bytes when
    the tokenizer's vocabulary allows it, else four.
    """
    width = 2 if max(vocabulary_size(tokenizer), end_id + 1) <= 1 << 16 else 4
    dtype = f"<u{width}"

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(tokenizer, end_id)
        task = TaskContext.get()
        files, base = open_filesystem(folder)
        part, attempt = task.partitionId(), task.taskAttemptId()
        names = [f"{base}/part-{part:05d}.{kind}" for kind in ("ids", "offsets", "docs")]
        n_ids, n_docs = 0, 0
        ids_out, offsets_out, docs_out = (
            files.open_output_stream(f"{name}.{attempt}") for name in names)
        for batch in batches:
            keys = batch.column(0).fill_null(NULL_ID).to_numpy(zero_copy_only=False).astype("<i8")
            docs_out.write(keys.tobytes())
            for _, ids, ends in encoder.encode(batch.column(1)):
                ids_out.write(ids.astype(dtype).tobytes())
                starts = n_ids + np.concatenate([[0], ends[:-1]])
                offsets_out.write(starts.astype("<i8").tobytes())
                n_ids, n_docs = n_ids + len(ids), n_docs + len(ends)
        offsets_out.write(np.array([n_ids], dtype="<i8").tobytes())
        for name, out in zip(names, (ids_out, offsets_out, docs_out)):
            out.close()
            files.move(f"{name}.{attempt}", name)
        yield pa.RecordBatch.from_pydict({"part": [part], "docs": [n_docs], "ids": [n_ids]})

    files, base = open_filesystem(folder)
    files.create_dir(base, recursive=True)
    ordered = (docs.select(F.col(id_column).cast("long"), F.col(text))
               .repartitionByRange(F.col(id_column)).sortWithinPartitions(id_column))
    # One row per part: the driver only sees how long each part is.
    parts = sorted(ordered.mapInArrow(write, "part long, docs long, ids long").collect())
    bases = np.cumsum([0, *(p.ids for p in parts)]).tolist()
    index = {"width": width, "parts": [
        {"part": p.part, "docs": p.docs, "ids": p.ids, "base": b} for p, b in zip(parts, bases)]}
    with files.open_output_stream(f"{base}/index.json") as out:
        out.write(json.dumps(index).encode())


def read_index(folder: str) -> dict:
    files, base = open_filesystem(folder)
    with files.open_input_file(f"{base}/index.json") as source:
        return json.loads(source.read())


def document_ids(folder: str, part: int, row: int) -> np.ndarray:
    """The ids of one document, without reading the others."""
    offsets = _mapped(folder, f"part-{part:05d}.offsets", "<i8")
    ids = _mapped(folder, f"part-{part:05d}.ids", f"<u{read_index(folder)['width']}")
    return ids[offsets[row]:offsets[row + 1]]


def describe_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, read from the files: ``doc_id``, ``start`` (ids of all documents
    before it), ``n_tokens`` and ``ids_crc32`` (checksum of its ids as 32-bit integers)."""
    index = read_index(folder)
    dtype = f"<u{index['width']}"
    schema = "doc_id long, start long, n_tokens long, ids_crc32 long"
    parts = [(p["part"], p["base"]) for p in index["parts"] if p["docs"]]
    if not parts:
        return spark.createDataFrame([], schema)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, base in zip(*(c.to_pylist() for c in batch.columns)):
                docs = _mapped(folder, f"part-{part:05d}.docs", "<i8")
                offsets = _mapped(folder, f"part-{part:05d}.offsets", "<i8")
                ids = _mapped(folder, f"part-{part:05d}.ids", dtype)
                for a in range(0, len(docs), _READ_DOCS):
                    at = offsets[a:a + _READ_DOCS + 1]
                    keys = docs[a:a + _READ_DOCS]
                    yield pa.RecordBatch.from_arrays([
                        pa.array(keys, mask=keys == NULL_ID),
                        pa.array(base + at[:-1]),
                        pa.array(np.diff(at)),
                        pa.array([crc32(ids[s:e].astype("<u4", copy=False)) for s, e in zip(at, at[1:])],
                                 pa.int64()),
                    ], ["doc_id", "start", "n_tokens", "ids_crc32"])

    listed = spark.createDataFrame(parts, "part long, base long").repartition(len(parts))
    return listed.mapInArrow(read, schema)
