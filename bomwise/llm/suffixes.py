"""Removing repeated text with a suffix array.

Every 100-byte string that starts earlier in the corpus is removed. Blocks of
text that could hold such strings (see :mod:`bomwise.llm.repeats`) go to
buckets by the hash of a 32-byte string that equal windows share: Spark samples
splitters and range-partitions the hashes. Each bucket sorts the suffixes that
start in its blocks by multikey quicksort, eight bytes at a time, where only
suffixes that still tie go on to the next bytes. Those that tie over the whole
length are equal, and all but the earliest are repeats. Range partitions never
part equal hashes, so equal strings can't lie on two sides of a boundary.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from bomwise.llm.batches import by_size, read_documents, with_keys
from bomwise.llm.repeats import byte_symbols, covered, repeated_windows, text_bytes, with_spans

LENGTH = 100
LEAD = 32


def equal_suffixes(data: np.ndarray, at: np.ndarray, group: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes of ``data`` (start ``at``) that share ``length`` bytes and their group with another, and their class.

    Gives positions in ``at``, sorted by class.
    """
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    words = np.zeros(len(data), np.uint64)
    for k in range(8):
        words = words << np.uint64(8) | padded[k:k + len(data)]
    rows = np.arange(len(at))
    for done in range(0, length, 8):
        key = words[at[rows] + done]
        if length - done < 8:
            key = key >> np.uint64(8 * (8 - length + done))
        order = np.lexsort((key, group))
        rows, group, key = rows[order], group[order], key[order]
        new = np.concatenate([[True], (group[1:] != group[:-1]) | (key[1:] != key[:-1])]) if len(rows) else np.zeros(0, bool)
        tied = ~(new & np.concatenate([new[1:], [True]])) if len(rows) else new
        rows, group = rows[tied], np.cumsum(new)[tied]
    return rows, group


def _later_copies(keys: np.ndarray, starts: np.ndarray, leads: np.ndarray, contents: list[bytes], length: int) -> pa.RecordBatch:
    """Windows of the blocks that equal an earlier one, as runs."""
    sizes = np.fromiter(map(len, contents), np.int64, len(contents))
    windows = sizes - length + 1
    block = np.repeat(np.arange(len(contents)), windows)
    offset = np.arange(len(block)) - np.repeat(np.cumsum(windows) - windows, windows)
    lead = np.cumsum(np.concatenate([[0], leads[1:] != leads[:-1]]))
    rows, group = equal_suffixes(np.frombuffer(b"".join(contents), np.uint8), (np.cumsum(sizes) - sizes)[block] + offset, lead[block], length)
    block, offset = block[rows], offset[rows]
    order = np.lexsort((starts[block] + offset, keys[block], group))
    block, offset, group = block[order], offset[order], group[order]
    later = np.concatenate([[False], group[1:] == group[:-1]]) if len(group) else np.zeros(0, bool)
    block, offset = block[later], offset[later]
    order = np.lexsort((offset, block))
    block, offset = block[order], offset[order]
    new = np.flatnonzero(np.concatenate([[True], (block[1:] != block[:-1]) | (offset[1:] != offset[:-1] + 1)])) if len(block) else np.zeros(0, np.int64)
    return pa.RecordBatch.from_arrays([pa.array(keys[block[new]]), pa.array(starts[block[new]] + offset[new]),
                                       pa.array(np.diff(np.append(new, len(block))))], ["key", "start", "windows"])


def sorted_repeats(blocks: DataFrame, length: int = LENGTH) -> DataFrame:
    """Repeats among blocks (``key``, ``start``, ``lead``, ``content``), found bucket by bucket."""
    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        size = 0

        def joined() -> tuple:
            table = pa.Table.from_batches(held)
            return (*(table[name].to_numpy() for name in ("key", "start", "lead")), table["content"].to_pylist())

        for batch in by_size(batches, 3, 1 << 20):
            held.append(batch)
            size += batch.num_rows
            leads = batch.column(2).to_numpy()
            # Blocks with the last lead may go on in the next batch.
            keep = int(np.argmax(leads == leads[-1]))
            if size >= 10_000 and keep:
                held[-1] = batch.slice(0, keep)
                yield _later_copies(*joined(), length)
                held, size = [batch.slice(keep)], batch.num_rows - keep
        if size:
            yield _later_copies(*joined(), length)

    buckets = blocks.repartitionByRange("lead").sortWithinPartitions("lead")
    return buckets.select("key", "start", "lead", "content").mapInArrow(sort, "key long, start long, windows long")


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: list[str] | None = None,
                   length: int = LENGTH, lead: int = LEAD, whole_characters: bool = False) -> DataFrame:
    """Every row's columns ``keep`` (the id by default) with ``kept`` (the UTF-8 bytes left), ``n_bytes``, ``n_removed`` and ``n_spans``.

    A byte goes if it lies in a string of ``length`` bytes that starts earlier:
    in a row with a smaller id, or before in the same text. A cut may fall
    inside a character; ``whole_characters`` then drops what is left of it. Null and empty texts have no bytes. Rows with null or
    repeated ids are ordered by id, then text, so the first of equal rows keeps
    its text. An empty table stays empty; other columns are ignored.
    """
    texts = with_keys(docs, id_col, text_col, keep or [id_col])
    repeats = repeated_windows(texts, byte_symbols, text_bytes, length, lead, True, lambda blocks: sorted_repeats(blocks, length))
    schema = StructType([texts.schema["rest"], *StructType.fromDDL("kept binary, n_bytes long, n_removed long, n_spans long").fields])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches, 1, 8 << 20):
            data, bounds = text_bytes(batch.column(1))
            gone = covered(bounds, batch.column(2), length)
            before = np.concatenate([[0], np.cumsum(gone)])
            opens = gone & ~np.concatenate([[False], gone[:-1]])
            opens[bounds[:-1][bounds[:-1] < len(gone)]] = gone[bounds[:-1][bounds[:-1] < len(gone)]]
            spans = np.concatenate([[0], np.cumsum(opens)])
            left, ends = data[~gone].tobytes(), bounds - before[bounds]
            kept = [left[a:b] for a, b in zip(ends[:-1].tolist(), ends[1:].tolist(), strict=True)]
            if whole_characters:
                kept = [part.decode(errors="ignore").encode() for part in kept]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(kept, pa.binary()), pa.array(np.diff(bounds)),
                                              pa.array(np.diff(before[bounds])), pa.array(np.diff(spans[bounds]))], schema.names)

    cleaned = with_spans(texts, repeats).select("rest", "text", "spans").mapInArrow(cut, schema)
    return cleaned.select("rest.*", "kept", "n_bytes", "n_removed", "n_spans")


def document_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of every document without the 100-byte strings that start earlier."""
    found = remove_repeats(read_documents(spark, sf_dir))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
