"""Near-duplicate documents by SimHash fingerprints and BK-trees.

A fingerprint holds, for each of 64 bits, what most of the text's shingles have
there, so texts that share most shingles differ in few bits. Two fingerprints
that differ in at most ``MAX_BITS`` = 4 bits agree in two or more of six blocks
of bits. Each distinct fingerprint therefore goes to one shard for each pair of
blocks, keyed by their values, and any two that link meet in some shard.

A shard's fingerprints form a BK-tree, where a child hangs below its parent by
its distance to it. A search with radius r from a node at distance d has to
follow only edges from d - r to d + r, and none into subtrees whose nodes are
all known to be in its own group. Trees of many shards are built and searched
together, level by level.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from bomwise.llm.batches import by_size, read_documents
from bomwise.llm.components import connected_components
from bomwise.session import scratch_dir

SHINGLE_WORDS = 4
SEED = 42
MAX_BITS = 4
# Searches that start together in a shard at first, and the visited nodes up to which more do.
FIRST_QUERIES = 64
VISITS = 1_000_000
_LANES = np.uint64(0x0101010101010101)


def fingerprints(texts: list[str | None], words: int = SHINGLE_WORDS) -> np.ndarray:
    """Unsigned 64-bit SimHash of each text; zero without words."""
    import xxhash

    hashes, sizes, digest = [], [], xxhash.xxh64_intdigest
    for text in texts:
        # Bytes are lower-cased and split by ASCII rules only.
        found = (text or "").encode("utf-8", "surrogatepass").lower().split()
        joined = b" ".join(found)
        ends = np.cumsum(np.fromiter(map(len, found), np.int64, len(found)) + 1) - 1
        starts = np.concatenate([[0], ends[:-1] + 1]) if len(found) else ends
        if len(found) > words:
            starts, ends = starts[:1 - words], ends[words - 1:]
        else:
            starts, ends = starts[:1], ends[-1:]
        hashes += [digest(joined[a:b], SEED) for a, b in zip(starts.tolist(), ends.tolist(), strict=True)]
        sizes.append(len(starts))
    sizes = np.array(sizes, np.int64)
    out, full = np.zeros(len(texts), np.uint64), np.flatnonzero(sizes)
    if not len(full):
        return out
    hashes, sizes = np.array(hashes, np.uint64), sizes[full]
    # Eight bits are counted at a time in the bytes of one number, over blocks too short to overflow.
    blocks = -(-sizes // 255)
    first = np.cumsum(blocks) - blocks
    within = np.arange(blocks.sum()) - np.repeat(first, blocks)
    block_starts = np.repeat(np.cumsum(sizes) - sizes, blocks) + 255 * within
    for bit in range(8):
        sums = np.add.reduceat((hashes >> np.uint64(bit)) & _LANES, block_starts)
        counts = np.add.reduceat(sums.view(np.uint8).reshape(-1, 8).astype(np.int64), first, axis=0)
        most = (2 * counts > sizes[:, None]).astype(np.uint64)
        out[full] |= (most << (np.arange(8, dtype=np.uint64) * np.uint64(8) + np.uint64(bit))).sum(axis=1, dtype=np.uint64)
    return out


def _whole_groups(levels: list[tuple[np.ndarray, np.ndarray]], group: np.ndarray) -> np.ndarray:
    """For each node, the group that its whole subtree is in, or -1; ``levels`` gives children and parents from the top."""
    whole = group.copy()
    for nodes, parents in reversed(levels):
        whole[parents[whole[nodes] != group[parents]]] = -1
    return whole


def tree_links(shard: np.ndarray, prints: np.ndarray, radius: int, at_once: int = 100_000,
               group: np.ndarray | None = None) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows of all pairs in one shard within ``radius`` bits; ``shard`` numbers the shards from 0 and is sorted.

    The caller may keep a ``group`` for each row and merge groups in place as
    pairs arrive. Subtrees that lie in the query's own group are then left out,
    so a dense group costs a few searches through it instead of all its pairs.
    """
    n = len(prints)
    rest, below = np.arange(n), shard
    edge_keys, edge_nodes, roots = [], [], None
    while len(rest):
        new = np.concatenate([[True], below[1:] != below[:-1]])
        nodes = rest[new]
        if roots is None:
            roots = nodes[np.cumsum(new) - 1]
        else:
            edge_keys.append(below[new])
            edge_nodes.append(nodes)
        parent = nodes[np.cumsum(new) - 1][~new]
        rest = rest[~new]
        below = parent * 65 + np.bitwise_count(prints[rest] ^ prints[parent])
        order = np.argsort(below, kind="stable")
        rest, below = rest[order], below[order]
    levels = [(nodes, keys // 65) for nodes, keys in zip(edge_nodes, edge_keys, strict=True)]
    keys = np.concatenate([*edge_keys, np.empty(0, np.int64)])
    children = np.concatenate([*edge_nodes, np.empty(0, np.int64)])
    order = np.argsort(keys)
    keys, children = keys[order], children[order]
    start, step = 0, at_once if group is None else min(at_once, FIRST_QUERIES)
    while start < n:
        query = np.arange(start, min(start + step, n))
        start, node, visited = start + step, roots[query], 0
        whole = None if group is None else _whole_groups(levels, group)
        while len(query):
            if whole is not None:
                apart = whole[node] != group[query]
                query, node = query[apart], node[apart]
            visited += len(query)
            distance = np.bitwise_count(prints[query] ^ prints[node]).astype(np.int64)
            near = (distance <= radius) & (query != node)
            yield query[near], node[near]
            low = np.searchsorted(keys, node * 65 + np.maximum(distance - radius, 0))
            high = np.searchsorted(keys, node * 65 + np.minimum(distance + radius, 64), side="right")
            sizes = high - low
            query = np.repeat(query, sizes)
            node = children[np.arange(len(query)) + np.repeat(low - (np.cumsum(sizes) - sizes), sizes)]
        if group is not None:
            # Searches through a dense group are few at a time; others are many.
            step = min(at_once, 4 * step) if visited < VISITS else max(FIRST_QUERIES, step // 4)


def shard_groups(shard: np.ndarray, prints: np.ndarray, radius: int) -> np.ndarray:
    """The first row that each row reaches by links within its shard."""
    root = np.arange(len(prints))
    for a, b in tree_links(shard, prints, radius, group=root):
        while len(a):
            a, b = root[a], root[b]
            apart = a != b
            a, b = a[apart], b[apart]
            np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
            while (root[root] != root).any():
                root[:] = root[root]
    return root


def _block_keys(fingerprint, radius: int) -> list:
    """A shard key for each way to choose the blocks that two linked fingerprints must share."""
    n_blocks = radius + 2
    edges = [64 * k // n_blocks for k in range(n_blocks + 1)]
    masks = [((1 << edges[k + 1]) - 1) ^ ((1 << edges[k]) - 1) for k in range(n_blocks)]
    signed = lambda mask: mask - (1 << 64) if mask >> 63 else mask
    return [F.xxhash64(F.lit(k), fingerprint.bitwiseAND(F.lit(signed(masks[a] | masks[b])).cast("long")))
            for k, (a, b) in enumerate(combinations(range(n_blocks), 2))]


def link_fingerprints(prints: DataFrame, radius: int = MAX_BITS) -> DataFrame:
    """Links that join every two fingerprints within ``radius`` bits, directly or through others.

    ``prints`` has one long column of distinct fingerprints.
    """
    name = prints.columns[0]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def linked(keys: np.ndarray, found: np.ndarray) -> pa.RecordBatch:
            shard = np.cumsum(np.concatenate([[0], keys[1:] != keys[:-1]])).astype(np.int64)
            root = shard_groups(shard, found.view(np.uint64), radius)
            moved = np.flatnonzero(root != np.arange(len(root)))
            return pa.RecordBatch.from_arrays([pa.array(found[moved]), pa.array(found[root[moved]])], ["a", "b"])

        keys, found = np.empty(0, np.int64), np.empty(0, np.int64)
        for batch in batches:
            keys = np.concatenate([keys, batch.column(0).to_numpy()])
            found = np.concatenate([found, batch.column(1).to_numpy()])
            # The last shard may go on in the next batch.
            cut = np.searchsorted(keys, keys[-1]) if len(keys) else 0
            if cut > 100_000:
                yield linked(keys[:cut], found[:cut])
                keys, found = keys[cut:], found[cut:]
        if len(keys):
            yield linked(keys, found)

    keyed = prints.select(F.explode(F.array(*_block_keys(F.col(name), radius))).alias("key"), name)
    return keyed.repartition("key").sortWithinPartitions("key").mapInArrow(search, "a long, b long")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = SHINGLE_WORDS,
                    radius: int = MAX_BITS) -> DataFrame:
    """Every row's id, ``fingerprint`` (long) and ``component_id``, the smallest id in its group of near copies.

    A null or empty text has fingerprint zero and is grouped like any other.
    Rows with null ids are grouped, but don't name a group unless all its ids
    are null; repeated ids keep a row each; an empty table stays empty.
    """
    spark = docs.sparkSession
    schema = StructType([docs.schema[id_col], *StructType.fromDDL("fingerprint long").fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches, 1):
            found = fingerprints(batch.column(1).to_pylist(), words).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found)], schema.names)

    folder = scratch_dir(spark, "fingerprints")
    docs.select(id_col, text_col).mapInArrow(run, schema).write.parquet(folder)
    prints = spark.read.parquet(folder)
    # Copies meet here: from now on each fingerprint counts once.
    first = prints.groupBy("fingerprint").agg(F.min(id_col).alias("first"))
    roots = connected_components(link_fingerprints(first.select("fingerprint")))
    groups = first.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
    groups = groups.select("fingerprint", "first", F.coalesce("root", "fingerprint").alias("root"))
    names = groups.groupBy("root").agg(F.min("first").alias("component_id"))
    named = groups.join(names, "root").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select(id_col, "fingerprint", "component_id")


def document_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = near_duplicates(read_documents(spark, sf_dir))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
