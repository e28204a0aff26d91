"""Token ids in compressed binary files that can be read in parts.

A file holds the ids of whole documents in a row, cut into blocks of a fixed
number of ids.  A block is transposed: the lowest byte (or bit) of all its ids
makes the first plane, the next one the second, and so on.  The high planes of
token ids hardly change, so every plane is compressed on its own with zstandard.

Layout: the planes of all blocks; the index; the number of bytes of the index as
a little-endian 64-bit integer; a line feed.  The index is an Arrow stream with
one row, compressed with zstandard: where each plane ends, how many ids a block
has, and the documents with their numbers of tokens.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quizkit.llm.byte_bpe import text_encoder
from quizkit.llm.common import whole_texts
from quizkit.llm.vocabulary import ranks_path

ID = np.dtype("<u4")
END_ID = 2
BLOCK_IDS = 1 << 16
# A file is closed after the document that brings it to this many ids.
FILE_IDS = 1 << 24
LENGTH = np.dtype("<i8")


def planes(ids: np.ndarray, bits: bool) -> np.ndarray:
    """One row for each byte of the ids, or for each bit."""
    rows = ids.astype(ID).view(np.uint8).reshape(-1, ID.itemsize)
    return np.ascontiguousarray(np.packbits(np.unpackbits(rows, axis=1, bitorder="little").T, axis=1) if bits else rows.T)


def joined(rows: np.ndarray, n: int) -> np.ndarray:
    """The ``n`` ids whose planes are ``rows``."""
    if len(rows) > ID.itemsize:
        rows = np.packbits(np.unpackbits(rows, axis=1, count=n), axis=0, bitorder="little")
    return np.ascontiguousarray(rows.T).view(ID).ravel()


class IdFileWriter:
    """Takes the ids of one document after another and returns the file's bytes."""

    def __init__(self, place: tuple[int, int], block_ids: int, bits: bool):
        self.place, self.block_ids, self.bits = place, block_ids, bits
        self.compressor = zstandard.ZstdCompressor()
        self.parts, self.ends, self.waiting = [], [0], []
        self.n_waiting = self.n_ids = 0
        self.documents, self.tokens = [], []

    def add(self, document: pa.Scalar, ids: np.ndarray) -> None:
        self.documents.append(document)
        self.tokens.append(len(ids))
        self.n_ids += len(ids)
        self.waiting.append(ids)
        self.n_waiting += len(ids)
        if self.n_waiting >= self.block_ids:
            ids = np.concatenate(self.waiting)
            whole = len(ids) - len(ids) % self.block_ids
            for start in range(0, whole, self.block_ids):
                self.write(ids[start:start + self.block_ids])
            self.waiting, self.n_waiting = [ids[whole:]], len(ids) - whole

    def write(self, ids: np.ndarray) -> None:
        for plane in planes(ids, self.bits):
            self.parts.append(self.compressor.compress(plane))
            self.ends.append(self.ends[-1] + len(self.parts[-1]))

    def close(self, id_type: pa.DataType) -> bytes:
        if self.n_waiting:
            self.write(np.concatenate(self.waiting))
        listed = lambda values, kind: pa.array([values], pa.list_(kind))
        index = pa.RecordBatch.from_arrays(
            [pa.array([self.place[0]]), pa.array([self.place[1]]), pa.array([self.n_ids]), pa.array([self.block_ids]),
             listed(self.ends, pa.int64()), pa.ListArray.from_arrays([0, len(self.documents)], pa.array(
                 [d.as_py() for d in self.documents], id_type)), listed(self.tokens, pa.int64())],
            ["task", "number", "n_ids", "block_ids", "ends", "documents", "tokens"])
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, index.schema) as stream:
            stream.write_batch(index)
        packed = self.compressor.compress(sink.getvalue())
        return b"".join([*self.parts, packed, np.array([len(packed)], LENGTH).tobytes()])


class IdFile:
    """An id file in memory, of which only the blocks asked for are unpacked."""

    def __init__(self, content: memoryview):
        self.content = content
        stop = len(content) - 1 - LENGTH.itemsize
        size = int(np.frombuffer(content[stop:-1], LENGTH)[0])
        index = pa.ipc.open_stream(zstandard.decompress(content[stop - size:stop])).read_next_batch()
        self.task, self.number, self.n_ids, self.block_ids = (index.column(i)[0].as_py() for i in range(4))
        self.ends, self.documents, self.tokens = (index.column(i).flatten() for i in range(4, 7))
        self.blocks = -(-self.n_ids // self.block_ids)
        self.cached = (-1, None)

    def block(self, number: int) -> np.ndarray:
        if self.cached[0] != number:
            n = min(self.block_ids, self.n_ids - number * self.block_ids)
            per_block = (len(self.ends) - 1) // self.blocks
            edges = self.ends[number * per_block:(number + 1) * per_block + 1].to_pylist()
            rows = [np.frombuffer(zstandard.decompress(self.content[a:b]), np.uint8) for a, b in zip(edges, edges[1:])]
            self.cached = (number, joined(np.stack(rows), n))
        return self.cached[1]

    def ids(self, start: int, stop: int) -> bytes:
        """The ids from ``start`` to before ``stop``, as little-endian 32-bit integers."""
        parts = []
        for number in range(start // self.block_ids, -(-stop // self.block_ids)):
            first = number * self.block_ids
            parts.append(self.block(number)[max(0, start - first):stop - first].tobytes())
        return b"".join(parts)


def write_id_files(docs: DataFrame, path: str, end_id: int = END_ID, bits: bool = False, tokenizer_dir: str | None = None,
                   id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode all texts and write their ids to new files at ``path``, in order of id.

    Every document ends with ``end_id``, null and empty texts too.  A null id
    comes first; rows that share an id follow one another.  With ``bits`` the
    planes are those of single bits, else of bytes.  Spark's text writer puts
    the files, one for each row it gets, wherever the cluster keeps its data.
    """
    ranks, block_ids, file_ids = ranks_path(tokenizer_dir), BLOCK_IDS, FILE_IDS

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, task, number = text_encoder(ranks), TaskContext.get().partitionId(), 0
        file, id_type = None, None
        content = lambda: pa.RecordBatch.from_arrays([pa.array([file.close(id_type)], pa.binary())], ["content"])
        for batch in batches:
            id_type = batch.schema.field("doc_id").type
            for document, text in zip(batch.column("doc_id"), batch.column("text")):
                file = file or IdFileWriter((task, number), block_ids, bits)
                file.add(document, np.append(encode(text.as_py()), end_id).astype(ID))
                if file.n_ids >= file_ids:
                    yield content()
                    file, number = None, number + 1
        if file:
            yield content()

    (whole_texts(docs, id_col, text_col).repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
     .mapInArrow(work, "content binary").select(F.col("content").cast("string").alias("value"))
     .write.option("maxRecordsPerFile", 1).text(path))


def read_id_files(spark: SparkSession, path: str, id_type: str = "bigint", checksums: bool = False) -> DataFrame:
    """(doc_id, start, n_tokens, ids) of every document in the id files at ``path``.

    ``start`` counts the ids of all documents before, over all files in order.
    ``ids`` holds the document's ids as little-endian 32-bit integers.  With
    ``checksums`` their unsigned CRC-32 comes instead, as ``ids_crc32``, and the
    ids don't leave the tasks that unpack them.
    """
    last, last_type = ("ids_crc32", pa.int64()) if checksums else ("ids", pa.binary())

    def sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                file = IdFile(memoryview(content.as_buffer()))
                yield pa.RecordBatch.from_pylist([{"task": file.task, "number": file.number, "n_ids": file.n_ids}])

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                file = IdFile(memoryview(content.as_buffer()))
                edges = np.concatenate(([0], np.cumsum(file.tokens.to_numpy()))).tolist()
                step = max(1, len(edges) * file.block_ids // (file.n_ids + 1))  # about a block's worth of documents
                for first in range(0, len(file.documents), step):
                    own = edges[first:first + step + 1]
                    n = len(own) - 1
                    ids = (file.ids(a, b) for a, b in zip(own, own[1:]))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([file.task] * n, pa.int64()), pa.array([file.number] * n, pa.int64()),
                         file.documents[first:first + n], pa.array(own[:-1], pa.int64()), file.tokens[first:first + n],
                         pa.array(map(zlib.crc32, ids) if checksums else ids, last_type)],
                        ["task", "number", "doc_id", "place", "n_tokens", last])

    files = spark.read.format("binaryFile").load(path).where("length > 0").select("content")
    order = Window.orderBy("task", "number").rowsBetween(Window.unboundedPreceding, -1)
    before = (files.mapInArrow(sizes, "task long, number long, n_ids long")
              .select("task", "number", F.coalesce(F.sum("n_ids").over(order), F.lit(0)).alias("before")))
    found = files.mapInArrow(documents, f"task long, number long, doc_id {id_type}, place long, n_tokens long, {last} {'long' if checksums else 'binary'}")
    # One short row for each file, which holds FILE_IDS ids unless it is its task's last.
    return found.join(F.broadcast(before), ["task", "number"]).select("doc_id", (F.col("before") + F.col("place")).alias("start"), "n_tokens", last)
