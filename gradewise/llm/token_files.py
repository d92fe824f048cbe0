"""Token-id files for training: flat unsigned integers with 64-bit document offsets.

Documents are laid out in id order.  Each partition writes two files on shared
storage: ``*.ids``, its token ids one after another as little-endian unsigned
integers of 16 bits (of 32 where the vocabulary needs them), and ``*.docs``, two signed 64-bit integers per document (its id and
the number of ids in the file up to its end).  The manifest names the files of
each partition and the bytes of an id; where a partition begins among all ids follows from a running sum
over the partitions.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gradewise.llm.stored import stored
from gradewise.llm.token_ids import encoder_of, share_tokenizer

NO_ID = -(2**63)
_ROWS = 500


def write_token_files(
    docs: DataFrame, folder: str, tokenizer: str, end: int, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Encode every text with a tokenizer file, append the id ``end`` to each, and write the files into ``folder``.

    Returns the manifest ``(part, path, id_bytes, n_docs, n_tokens, first_token)``, also
    kept as a table.  A null text counts as empty; documents without id come
    first; repeated rows are all written.  A task that runs again writes files
    of its own, and only those of the run that succeeded are in the manifest.
    """
    shared = share_tokenizer(docs.sparkSession, tokenizer)
    folder = folder.rstrip("/")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        path = f"{folder}/part-{part:06d}-{uuid.uuid4().hex}"
        storage, local = fs.FileSystem.from_uri(path)
        storage.create_dir(local.rpartition("/")[0], recursive=True)
        n_docs = n_tokens = 0
        encoder = encoder_of(shared)
        width = max(encoder.id_bytes, 2 if end < 1 << 16 else 4)
        with storage.open_output_stream(f"{local}.ids") as ids, storage.open_output_stream(f"{local}.docs") as index:
            for batch in batches:
                entries = []
                for doc, own in zip(batch["id"].fill_null(NO_ID).to_pylist(), encoder.encode(batch["text"], end)):
                    ids.write(own.astype(f"<u{width}").tobytes())
                    n_tokens += len(own)
                    entries.append((doc, n_tokens))
                index.write(np.array(entries, "<i8").tobytes())
                n_docs += len(entries)
        if n_docs:
            yield pa.RecordBatch.from_pylist([{"part": part, "path": path, "id_bytes": width, "n_docs": n_docs, "n_tokens": n_tokens}])

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    ordered = rows.repartitionByRange("id", F.xxhash64("text")).sortWithinPartitions("id", F.xxhash64("text"))
    written = stored(ordered.mapInArrow(write, "part long, path string, id_bytes long, n_docs long, n_tokens long"), "token-files")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return written.withColumn("first_token", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in batch.to_pylist():
            storage, local = fs.FileSystem.from_uri(part["path"])
            if isinstance(storage, fs.LocalFileSystem):
                storage = fs.LocalFileSystem(use_mmap=True)
            with storage.open_input_file(f"{local}.docs") as index, storage.open_input_file(f"{local}.ids") as ids:
                start = 0
                while len(block := index.read_buffer(16 * _ROWS)):
                    doc_ids, ends = np.frombuffer(block, "<i8").reshape(-1, 2).T
                    offsets = np.concatenate([[start], ends])
                    width = part["id_bytes"]
                    tokens = np.frombuffer(ids.read_buffer(width * int(offsets[-1] - start)), f"<u{width}").astype("<u4").tobytes()
                    cuts = 4 * (offsets - start)
                    yield pa.RecordBatch.from_pydict(
                        {
                            "id": pa.array(doc_ids, pa.int64(), mask=doc_ids == NO_ID),
                            "start": pa.array(offsets[:-1] + part["first_token"], pa.int64()),
                            "ids": pa.array([tokens[a:b] for a, b in zip(cuts, cuts[1:])], pa.binary()),
                        }
                    )
                    start = int(ends[-1])


def read_token_files(manifest: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Every document in the files of a manifest: its id, ``start`` among all ids, and its ``ids``.

    ``ids`` are little-endian unsigned 32-bit integers, whatever the files hold.
    Files on a local or mounted file system are memory-mapped.  Several files are
    read at once, each by one task.
    """
    parts = manifest.select("path", "id_bytes", "first_token").repartition(max(1, manifest.count()), "path")
    return parts.mapInArrow(_read, "id long, start long, ids binary").withColumnRenamed("id", id_col)
