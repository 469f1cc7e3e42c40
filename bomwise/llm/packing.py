"""Packing documents into training sequences of several context sizes.

Documents are routed by length to tiers of context sizes (512 to 4,096 ids by
default). Each tier's windows start with one of its own documents; the gap is
filled with whole documents of shorter tiers, and what is then left with a
piece cut from one more, so every window is full. Windows of one size are dealt
into step groups with the same number of ids, so that training steps weigh the
same.

Each task packs the rows it reads, a few megabytes of ids at a time: nothing is
shuffled, and no task needs more than its own rows. The ids that a task has
left at its end go to windows of smaller powers of two, without padding.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from bomwise.llm.batches import by_size, read_documents
from bomwise.llm.tokens import vocabulary_path, word_tokenizer

TIERS = (512, 1024, 2048, 4096)
STEP_IDS = 1 << 18
END_ID = 2
_PIECES = "start long, length long, doc_tokens long, sequence_id long, offset long, sequence_length long, step_group long, ids binary"


class _Packer:
    """Fills windows from pools of pieces, one pool for each tier.

    A piece is (document, start, length); ``windows`` gets lists of pieces.
    """

    def __init__(self, tiers: tuple[int, ...]):
        self.tiers = tiers
        self.pools: list[list[tuple]] = [[] for _ in tiers]
        self.held = 0
        self.windows: list[tuple[int, list[tuple]]] = []

    def _route(self, piece: tuple) -> None:
        k = 0
        while piece[2] > self.tiers[k]:
            k += 1
        self.pools[k].append(piece)

    def add(self, doc: int, length: int, start: int = 0) -> None:
        """Whole windows of the longest tier are cut off at once; the rest is routed."""
        longest = self.tiers[-1]
        while length >= longest:
            self.windows.append((longest, [(doc, start, longest)]))
            start, length = start + longest, length - longest
        if length:
            self._route((doc, start, length))
            self.held += length

    def _fill(self, size: int, tier: int) -> None:
        gap, pieces = size, []
        for k in range(tier, -1, -1):
            pool = self.pools[k]
            while pool and pool[-1][2] <= gap:
                pieces.append(pool.pop())
                gap -= pieces[-1][2]
        if gap:
            doc, start, length = next(pool for pool in self.pools if pool).pop()
            pieces.append((doc, start, gap))
            self._route((doc, start + gap, length - gap))
        self.held -= size
        self.windows.append((size, pieces))

    def pack(self, last: bool) -> None:
        """Pack all held pieces but for less than the longest window; if ``last``, those too."""
        for tier in range(len(self.tiers) - 1, -1, -1):
            while self.pools[tier] and self.held >= self.tiers[-1]:
                self._fill(self.tiers[tier], tier)
        while last and self.held:
            self._fill(1 << (self.held.bit_length() - 1), len(self.tiers) - 1)


def pack_documents(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text",
                   tiers: tuple[int, ...] = TIERS, end_id: int = END_ID, step_ids: int = STEP_IDS) -> DataFrame:
    """One row per piece of a document, with the window that holds it.

    Every document is encoded whole and closed with ``end_id``; each id lies in
    exactly one piece. Columns: the id column, ``start`` (the document's ids
    before the piece), ``length``, ``doc_tokens``, ``sequence_id``, ``offset``
    (the piece's place in its window), ``sequence_length``, ``step_group`` and
    ``ids`` (little-endian unsigned 32-bit).

    A null or empty text is a document of the end id alone. Null and repeated
    document ids are packed like any other row; an empty table gives no rows.
    Other columns are ignored.
    """
    if any(size & (size - 1) for size in tiers) or list(tiers) != sorted(set(tiers)):
        raise ValueError("tiers must be increasing powers of two")
    id_type = docs.schema[id_col].dataType
    schema = StructType([StructField(id_col, id_type), *StructType.fromDDL(_PIECES).fields])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = word_tokenizer(tokenizer_path)
        first = TaskContext.get().partitionId() << 33
        packer, n_windows = _Packer(tiers), 0
        keys: dict[int, object] = {}
        ids: dict[int, np.ndarray] = {}
        in_tier: defaultdict[int, int] = defaultdict(int)
        n_docs = 0

        def rows(key_type) -> pa.RecordBatch:
            nonlocal n_windows
            out = []
            for size, pieces in packer.windows:
                group = in_tier[size] // max(1, step_ids // size)
                in_tier[size] += 1
                offset = 0
                for doc, start, length in pieces:
                    out.append((keys[doc], start, length, len(ids[doc]), first + n_windows, offset, size,
                                first + (group << 13) + size, ids[doc][start:start + length].tobytes()))
                    offset += length
                n_windows += 1
            packer.windows = []
            left = {doc for pool in packer.pools for doc, _, _ in pool}
            for doc in [doc for doc in keys if doc not in left]:
                del keys[doc], ids[doc]
            types = [key_type, *[pa.int64()] * 7, pa.binary()]
            columns = list(zip(*out, strict=True)) or [[]] * len(types)
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], schema.names)

        key_type = None
        for batch in by_size(batches, 1):
            key_type = batch.column(0).type
            flat, bounds = tokenizer.encode(batch.column(1))
            for row, key in enumerate(batch.column(0).to_pylist()):
                keys[n_docs] = key
                ids[n_docs] = np.append(flat[bounds[row]:bounds[row + 1]], np.uint32(end_id))
                packer.add(n_docs, len(ids[n_docs]))
                n_docs += 1
            packer.pack(last=False)
            yield rows(key_type)
        if n_docs:
            packer.pack(last=True)
            yield rows(key_type)

    return docs.select(id_col, text_col).mapInArrow(pack, schema)


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack the whole documents table; pieces carry a checksum of their ids in place of the ids."""
    pieces = pack_documents(read_documents(spark, sf_dir), vocabulary_path("word_bpe_49k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset", "sequence_length", "step_group")
