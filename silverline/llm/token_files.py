"""A corpus as flat files of token ids.

Documents lie in ascending ``doc_id`` order. Each partition writes three files
of little-endian integers: the ids (16 or 32 bits, as the vocabulary needs),
the offsets of its documents (64 bits, one more than documents) and their
``doc_id`` (64 bits). A table of files, one row each, gives the first document
and token of every file as prefix sums, so a reader finds any token by
arithmetic and maps only what it needs into memory.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from silverline.llm import words as w
from silverline.llm.storage import stored
from silverline.llm.tokens import END_ID, encoder, tokenizer_file
from silverline.session import scratch_path
from silverline.sources.tables import read_table

#: Stands for a null ``doc_id`` in the files; nulls come first.
NO_ID = -(1 << 63)
PARTS = ("ids", "offsets", "docs")


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int = END_ID) -> DataFrame:
    """Write ``docs`` (doc_id, text) to ``folder`` and return the table of files:
    ``file``, ``id_bytes``, ``documents``, ``tokens``, ``first_document`` and ``first_token``.

    ``folder`` is a path or URI that executors can write to. Every document ends
    with ``end_id``; a null or empty text is that id alone. Rows with one doc_id
    stand together, in an order that their texts decide. Every attempt of a task
    writes files of its own, and the table names those of the attempt that counted,
    so a task that runs again does no harm.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        encode = encoder(tokenizer)
        kind = "<u2" if max(encode.tokenizer.get_vocab_size() - 1, end_id) < 1 << 16 else "<u4"
        task = TaskContext.get()
        name, total, documents = f"{task.partitionId():06d}-{task.taskAttemptId()}", 0, 0
        end = np.array([end_id], "<u4").tobytes()
        out = {part: store.open_output_stream(f"{root}/{name}.{part}") for part in PARTS}
        out["offsets"].write(np.zeros(1, "<i8").tobytes())
        for batch in w.slices(batches):
            ids = [encode.encode(text.as_py()) + end for text in batch.column("text")]
            offsets = total + np.cumsum([len(x) // 4 for x in ids])
            out["ids"].write(np.frombuffer(b"".join(ids), "<u4").astype(kind).tobytes())
            out["offsets"].write(offsets.astype("<i8").tobytes())
            out["docs"].write(batch.column("doc_id").fill_null(NO_ID).to_numpy().astype("<i8").tobytes())
            total, documents = int(offsets[-1]), documents + len(ids)
        for part in PARTS:
            out[part].close()
        yield pa.RecordBatch.from_pydict({"file": [name], "id_bytes": [int(kind[2])], "documents": [documents], "tokens": [total]})

    order = ["doc_id", "_text_hash"]
    ordered = (
        docs.select(docs["doc_id"].cast("long"), "text", F.xxhash64("text").alias("_text_hash"))
        .repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .drop("_text_hash")
    )
    files = stored(ordered.mapInArrow(write, "file string, id_bytes long, documents long, tokens long"), "token-files")
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    return files.withColumns(
        {f"first_{of[:-1]}": F.coalesce(F.sum(of).over(before), F.lit(0)).cast("long") for of in ("documents", "tokens")}
    )


def _one_each(files: DataFrame) -> DataFrame:
    """``files`` with a task for each; without a number, Spark would put such small rows in one."""
    return files.repartition(max(1, files.count()))


def _open(store: fs.FileSystem, path: str, kind: str) -> np.ndarray:
    """A file's integers: mapped into memory where it is local, else read."""
    if isinstance(store, fs.LocalFileSystem):
        return np.memmap(path, kind, "r") if store.get_file_info(path).size else np.zeros(0, kind)
    with store.open_input_file(path) as source:
        return np.frombuffer(source.read(), kind)


def read_token_files(files: DataFrame, folder: str, batch_documents: int = 1000) -> DataFrame:
    """Every document in the files: ``doc_id``, its ``start`` among all tokens, and its ``ids``."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        for row in (row for batch in batches for row in batch.to_pylist()):
            ids, offsets, docs = (
                _open(store, f"{root}/{row['file']}.{part}", kind) for part, kind in zip(PARTS, (f"<u{row['id_bytes']}", "<i8", "<i8"), strict=True)
            )
            for at in range(0, len(docs), batch_documents):
                found = np.asarray(docs[at : at + batch_documents])
                bounds = np.asarray(offsets[at : at + len(found) + 1])
                values = pa.array(ids[bounds[0] : bounds[-1]].astype(np.int64))
                lists = pa.LargeListArray.from_arrays(pa.array(bounds - bounds[0]), values).cast(pa.list_(pa.int64()))
                doc_id = pa.array(found, mask=found == NO_ID)
                yield pa.RecordBatch.from_arrays([doc_id, pa.array(row["first_token"] + bounds[:-1]), lists], ["doc_id", "start", "ids"])

    return _one_each(files).mapInArrow(read, "doc_id long, start long, ids array<long>")


def summarize_token_files(files: DataFrame, folder: str) -> DataFrame:
    """``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32`` (of the ids as 32-bit
    integers) of every document, read back from the files to verify them."""

    def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        for row in (row for batch in batches for row in batch.to_pylist()):
            ids, offsets, docs = (
                _open(store, f"{root}/{row['file']}.{part}", kind) for part, kind in zip(PARTS, (f"<u{row['id_bytes']}", "<i8", "<i8"), strict=True)
            )
            bounds = np.asarray(offsets).tolist()
            sums = [zlib.crc32(ids[a:b].astype("<u4").tobytes()) for a, b in zip(bounds, bounds[1:], strict=False)]
            found = np.asarray(docs)
            columns = [pa.array(found, mask=found == NO_ID), pa.array(row["first_token"] + np.asarray(offsets[:-1])), pa.array(np.diff(offsets)), pa.array(sums, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "n_tokens", "ids_crc32"])

    return _one_each(files).mapInArrow(summarize, "doc_id long, start long, n_tokens long, ids_crc32 long")


def document_token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token files, then read the files back and return each document's place and checksum."""
    folder = scratch_path(spark, "tokens")
    files = write_token_files(read_table(spark, tables_dir, "documents"), folder, tokenizer_file("word_bpe_49k.json"))
    return summarize_token_files(files, folder)
