"""Token ids in Arrow stream files of equal-length sequences.

A file is one Arrow stream. Each row is a sequence of SEQUENCE_LENGTH ids and a
mask (false where the last row is padded), both as fixed-size lists, so that a
memory-mapped file gives any sequence without copying or decoding. `documents`
names the documents that end in the row and the position after their last id.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storepulse.llm.storage import fresh_folder, stored
from storepulse.llm.tokens import default_vocabulary, ship_vocabulary, text_slices, worker_encoder

SEQUENCE_LENGTH = 2048
#: Sequences per record batch.
BATCH_ROWS = 256
MANIFEST_SCHEMA = "path string, first_id long, documents long, tokens long"
DOCUMENT_SCHEMA = "doc_id long, start long, n_tokens long, ids_crc32 long"


def file_schema(width: int, length: int = SEQUENCE_LENGTH) -> pa.Schema:
    """width: bytes per id, 2 for vocabularies of up to 65,536 ids, else 4."""
    ends = pa.list_(pa.struct([("doc_id", pa.int64()), ("end", pa.int32())]))
    ids = pa.uint16() if width == 2 else pa.uint32()
    return pa.schema([("ids", pa.list_(ids, length)), ("mask", pa.list_(pa.bool_(), length)), ("documents", ends)])


def located(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path there."""
    if path.startswith("file:/") and not path.startswith("file://"):
        path = path.removeprefix("file:")
    return fs.FileSystem.from_uri(path)


class SequenceWriter:
    """Cuts a run of documents into rows of a stream file."""

    def __init__(self, sink: pa.NativeFile, width: int):
        self.schema = file_schema(width)
        self.dtype = np.dtype(f"<u{width}")
        self.writer = pa.ipc.new_stream(sink, self.schema)
        self.waiting: list[np.ndarray] = []
        self.ends: list[tuple[int | None, int]] = []
        self.held = self.documents = self.tokens = 0

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        self.waiting.append(ids.astype(self.dtype))
        self.held += len(self.waiting[-1])
        self.tokens += len(self.waiting[-1])
        self.documents += 1
        self.ends.append((doc_id, self.held))
        if self.held >= BATCH_ROWS * SEQUENCE_LENGTH:
            self._write(self.held // SEQUENCE_LENGTH)

    def _write(self, rows: int) -> None:
        """Write so many rows of what is held, padded at the end if it is less."""
        ids, size = np.concatenate(self.waiting), rows * SEQUENCE_LENGTH
        mask = np.arange(size) < len(ids)
        written, rest = np.pad(ids[:size], (0, max(0, size - len(ids)))), ids[size:]
        ended = [(d, end) for d, end in self.ends if end <= size]
        row_of = np.array([(end - 1) // SEQUENCE_LENGTH for _, end in ended], dtype=np.int64)
        documents = pa.StructArray.from_arrays(
            [
                pa.array([d for d, _ in ended], type=pa.int64()),
                pa.array([(end - 1) % SEQUENCE_LENGTH + 1 for _, end in ended], type=pa.int32()),
            ],
            ["doc_id", "end"],
        )
        offsets = pa.array(np.searchsorted(row_of, np.arange(rows + 1)), type=pa.int32())
        columns = [
            pa.FixedSizeListArray.from_arrays(pa.array(written), SEQUENCE_LENGTH),
            pa.FixedSizeListArray.from_arrays(pa.array(mask), SEQUENCE_LENGTH),
            pa.ListArray.from_arrays(offsets, documents),
        ]
        table = pa.Table.from_arrays(columns, schema=self.schema)
        self.writer.write_table(table, max_chunksize=BATCH_ROWS)
        self.waiting, self.held = [rest], len(rest)
        self.ends = [(d, end - size) for d, end in self.ends if end > size]

    def close(self) -> None:
        if self.held:
            self._write(-(-self.held // SEQUENCE_LENGTH))
        self.writer.close()


def write_token_files(documents: DataFrame, vocabulary: str, folder: str) -> DataFrame:
    """Write the documents' ids in ascending doc_id order, one file per task.

    Returns a row of MANIFEST_SCHEMA for each file; only files named there count,
    as a repeated task writes another file. A NULL text is an empty document with
    its end id alone, a NULL id comes first, and a table without rows has no files.
    """
    name = ship_vocabulary(documents.sparkSession, vocabulary)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(name)
        width = 2 if encoder.tokenizer.get_vocab_size() <= 1 << 16 else 4
        writer = sink = None
        for batch in batches:
            for part in text_slices(batch, "text"):
                doc_ids = part.column("doc_id").to_pylist()
                if writer is None:
                    system, root = located(folder)
                    system.create_dir(root)
                    file = f"{root}/tokens-{TaskContext.get().partitionId():05d}-{uuid.uuid4().hex}.arrow"
                    first, sink = doc_ids[0], system.open_output_stream(file)
                    writer = SequenceWriter(sink, width)
                ids, bounds = encoder.encode(part.column("text"))
                for doc_id, start, end in zip(doc_ids, bounds, bounds[1:]):
                    writer.add(doc_id, ids[start:end])
        if writer is not None:
            writer.close()
            sink.close()
            row = {"path": f"{folder}/{file.rpartition('/')[2]}", "first_id": first}
            row |= {"documents": writer.documents, "tokens": writer.tokens}
            yield pa.RecordBatch.from_pylist([row])

    ordered = documents.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id")
    return ordered.sortWithinPartitions("doc_id").mapInArrow(write, MANIFEST_SCHEMA)


def read_sequences(path: str) -> pa.Table:
    """All sequences of one file; of a local file none is copied into memory."""
    system, name = located(path)
    local = isinstance(system, fs.LocalFileSystem)
    with pa.memory_map(name) if local else system.open_input_file(name) as source:
        return pa.ipc.open_stream(source).read_all()


def read_documents(manifest: DataFrame) -> DataFrame:
    """Read token files back: a row of DOCUMENT_SCHEMA for each document, with the
    number of ids of all documents before it and the checksum of its own."""
    # One row per file, so a single task can number them. Then each file has its own task:
    # without a number of them, Spark would merge the few rows into one.
    earlier = Window.orderBy(F.col("first_id").asc_nulls_first(), "path").rowsBetween(Window.unboundedPreceding, -1)
    files = manifest.select("path", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)).alias("before"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file in batch.to_pylist():
                system, name = located(file["path"])
                start, pending = file["before"], []
                with system.open_input_stream(name) as source:
                    for rows in pa.ipc.open_stream(source):
                        found = []
                        ids = rows.column("ids").flatten().to_numpy().reshape(rows.num_rows, -1)
                        for row, ended in zip(ids, rows.column("documents").to_pylist()):
                            at = 0
                            for document in ended:
                                own = np.concatenate([*pending, row[at : document["end"]]]).astype("<u4")
                                found.append((document["doc_id"], start, len(own), zlib.crc32(own.tobytes())))
                                start, at, pending = start + len(own), document["end"], []
                            pending.append(row[at:])
                        columns = [pa.array(c, type=pa.int64()) for c in (zip(*found) if found else [[]] * 4)]
                        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "n_tokens", "ids_crc32"])

    return files.repartition(max(1, manifest.count()), "path").mapInArrow(read, DOCUMENT_SCHEMA)


def document_token_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write all documents to token files and report each from what the files hold."""
    documents = spark.read.parquet(f"{source_dir}/documents.parquet")
    manifest = write_token_files(documents, default_vocabulary(), fresh_folder(spark, "token-files"))
    return read_documents(stored(manifest, "token-manifest"))
