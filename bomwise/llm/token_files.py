"""Token ids in seekable Zstandard files.

A file is a run of independent Zstandard frames whose contents, joined, are the
ids of consecutive documents (little-endian unsigned 32-bit). A skippable frame
then lists the documents and their lengths, and the usual seek table closes the
file: sizes and a checksum for each frame. Any Zstandard tool can therefore
decompress a file, while a reader that wants some documents reads the table and
the list, and decompresses only the frames that hold them.
"""

from __future__ import annotations

import struct
import uuid
from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from bomwise.llm.batches import by_size, read_documents
from bomwise.llm.tokens import vocabulary_path, word_tokenizer
from bomwise.session import scratch_dir

END_ID = 1
FRAME_BYTES = 1 << 20
# Magic numbers of the Zstandard seekable format.
_LIST_MAGIC, _TABLE_MAGIC, _SEEKABLE = 0x184D2A50, 0x184D2A5E, 0x8F92EAB1


def _located(uri: str) -> tuple[fs.FileSystem, str]:
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), "/" + uri[5:].lstrip("/")
    return fs.FileSystem.from_uri(uri) if "://" in uri else (fs.LocalFileSystem(), uri)


def _checksum(data: bytes) -> int:
    import xxhash

    return xxhash.xxh64_intdigest(data) & 0xFFFFFFFF


class TokenFileWriter:
    """Writes documents one after another; frames close after ``frame_bytes`` of ids."""

    def __init__(self, out, frame_bytes: int = FRAME_BYTES):
        import zstandard

        self._zstd = zstandard.ZstdCompressor(level=1, write_checksum=False)
        self._out, self._limit = out, frame_bytes
        self._open: list[bytes] = []
        self._held = 0
        self._table: list[tuple[int, int, int]] = []
        self._keys: list = []
        self._lengths: list[int] = []

    def add(self, key, ids: np.ndarray) -> None:
        data = ids.astype("<u4", copy=False).tobytes()
        self._open.append(data)
        self._held += len(data)
        self._keys.append(key)
        self._lengths.append(len(ids))
        if self._held >= self._limit:
            self._frame()

    def _frame(self) -> None:
        data = b"".join(self._open)
        packed = self._zstd.compress(data)
        self._out.write(packed)
        self._table.append((len(packed), len(data), _checksum(data)))
        self._open, self._held = [], 0

    def close(self, key_type: pa.DataType) -> int:
        """Write the list and the seek table; gives the number of ids."""
        if self._open:
            self._frame()
        listed = pa.record_batch([pa.array(self._keys, key_type), pa.array(self._lengths, pa.int64())], ["key", "length"])
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, listed.schema) as stream:
            stream.write_batch(listed)
        packed = self._zstd.compress(sink.getvalue())
        self._out.write(struct.pack("<II", _LIST_MAGIC, len(packed)) + packed)
        self._table.append((8 + len(packed), 0, _checksum(packed)))
        entries = b"".join(struct.pack("<III", *entry) for entry in self._table)
        footer = struct.pack("<IBI", len(self._table), 0x80, _SEEKABLE)
        self._out.write(struct.pack("<II", _TABLE_MAGIC, len(entries) + len(footer)) + entries + footer)
        return sum(self._lengths)


class TokenFileReader:
    """Random access to the documents of one file, checking each frame it reads."""

    def __init__(self, uri: str):
        import zstandard

        self._zstd = zstandard.ZstdDecompressor()
        system, path = _located(uri)
        self._file = system.open_input_file(path)
        size = self._file.size()
        frames, flags, magic = struct.unpack("<IBI", self._file.read_at(9, size - 9))
        if magic != _SEEKABLE or flags != 0x80:
            raise ValueError(f"{uri} has no seek table")
        entries = self._file.read_at(12 * frames, size - 9 - 12 * frames)
        self._table = list(struct.iter_unpack("<III", entries))
        self._at = np.cumsum([0, *(entry[0] for entry in self._table)]).tolist()
        self._from = np.cumsum([0, *(entry[1] for entry in self._table[:-1])]).tolist()
        packed = self._file.read_at(self._table[-1][0] - 8, self._at[-2] + 8)
        if _checksum(packed) != self._table[-1][2]:
            raise ValueError(f"the document list of {uri} is damaged")
        listed = pa.ipc.open_stream(self._zstd.decompress(packed)).read_all()
        self.keys = listed["key"].combine_chunks()
        self.ends = np.cumsum(listed["length"].to_numpy())
        self._last: tuple[int, bytes] = (-1, b"")

    def _frame(self, k: int) -> bytes:
        if self._last[0] != k:
            packed, size, checksum = self._table[k]
            data = self._zstd.decompress(self._file.read_at(packed, self._at[k]), max_output_size=size) if size else b""
            if _checksum(data) != checksum:
                raise ValueError(f"frame {k} is damaged")
            self._last = k, data
        return self._last[1]

    def ids(self, row: int) -> bytes:
        """The ids of the file's document ``row``, from the one frame that holds it."""
        start, end = 4 * int(self.ends[row - 1]) if row else 0, 4 * int(self.ends[row])
        k = bisect_right(self._from, start) - 1 if end > start else 0
        return self._frame(k)[start - self._from[k]:end - self._from[k]]


def write_token_files(docs: DataFrame, folder: str, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text",
                      end_id: int = END_ID, frame_bytes: int = FRAME_BYTES) -> DataFrame:
    """Encode documents and write them to ``folder`` in ascending order of their id.

    Files go to a folder that all executors share; every attempt of a task
    writes under a new name, and the returned table (written beside the files)
    names those that count: ``file``, ``first`` (its smallest id) and ``n_ids``.

    A null or empty text has the end id alone; null ids come first; rows that
    repeat are all written. An empty table gives no files. Other columns are
    ignored.
    """
    id_type = docs.schema[id_col].dataType
    schema = StructType([StructField("first", id_type), *StructType.fromDDL("part int, file string, n_ids long").fields])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        tokenizer, writer, first = word_tokenizer(tokenizer_path), None, None
        for batch in by_size(batches, 1):
            if writer is None:
                uri, first = f"{folder}/ids-{uuid.uuid4().hex}.zst", batch.column(0).slice(0, 1)
                system, path = _located(uri)
                system.create_dir(path.rpartition("/")[0], recursive=True)
                out = system.open_output_stream(path, compression=None)
                writer = TokenFileWriter(out, frame_bytes)
            flat, bounds = tokenizer.encode(batch.column(1))
            for row, key in enumerate(batch.column(0).to_pylist()):
                writer.add(key, np.append(flat[bounds[row]:bounds[row + 1]], np.uint32(end_id)))
        if writer is not None:
            n_ids = writer.close(first.type)
            out.close()
            yield pa.RecordBatch.from_arrays([first, pa.array([TaskContext.get().partitionId()], pa.int32()),
                                              pa.array([uri]), pa.array([n_ids])], schema.names)

    ordered = docs.select(id_col, text_col).repartitionByRange(id_col).sortWithinPartitions(id_col)
    ordered.mapInArrow(write, schema).write.parquet(f"{folder}/files")
    return docs.sparkSession.read.parquet(f"{folder}/files")


def read_token_files(files: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Every document of the listed files: its id, ``start`` (ids of all documents before it), ``n_tokens``, ``ids``."""
    # One row per file: its place in the order comes from the range partition that wrote it.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    placed = files.select("file", "part", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("before"))
    schema = StructType([StructField(id_col, files.schema["first"].dataType),
                         *StructType.fromDDL("start long, n_tokens long, ids binary").fields])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for uri, before in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                reader = TokenFileReader(uri)
                starts = np.concatenate([[0], reader.ends[:-1]]) + before
                for k in range(0, len(starts), 1000):
                    ids = [reader.ids(row) for row in range(k, min(k + 1000, len(starts)))]
                    yield pa.RecordBatch.from_arrays(
                        [reader.keys.slice(k, 1000), pa.array(starts[k:k + 1000]),
                         pa.array([len(x) // 4 for x in ids]), pa.array(ids, pa.binary())], schema.names)

    tasks = files.sparkSession.sparkContext.defaultParallelism * 2
    return placed.repartitionByRange(tasks, "part").select("file", "before").mapInArrow(read, schema)


def document_token_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the ids of the whole documents table, read the files back and give each document's place and checksum."""
    files = write_token_files(read_documents(spark, sf_dir), scratch_dir(spark, "token-ids"), vocabulary_path("word_bpe_49k.json"))
    return read_token_files(files).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
