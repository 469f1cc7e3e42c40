"""The tree of shared conversation beginnings, with totals of every subtree.

Conversations that start with the same turns share the work on them, for
example the attention cache of a model. Each distinct beginning is a node; its
parent is the beginning with one turn less. Totals go from the leaves to the
root by time-forward processing: nodes are sorted with the deepest first, and
each sends its totals to its parent through a priority queue that spills to
disk, where they wait until the sort order reaches the parent.

Nodes that many conversations pass are few, and the subtrees below them are
small. Every such subtree is a shard that one task handles; their roots then
send their totals on to the few nodes above.

A beginning is known by 128 bits: two 64-bit hashes of its turns and their
places, combined by exclusive or, so that even a very long conversation is
hashed by many tasks.
"""

from __future__ import annotations

import hashlib
import heapq
import pickle
import tempfile
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bomwise.llm.batches import stored

# Fewer nodes than this are passed by more than one in so many of all turns; they are handled together.
UPPER_NODES = 4096
# Totals that a queue keeps in memory, and ids joined to one row before they are hashed.
QUEUE_ITEMS = 200_000
CHUNK_IDS = 4096
NODE = ("h1", "h2")
PARENT = ("p1", "p2")
NO_ENDS = hashlib.sha256(b"").hexdigest()


class SpillingQueue:
    """A priority queue that keeps at most ``limit`` items in memory; the rest lies sorted in temporary files.

    The files have no name, are seen by this process only and vanish with it.
    """

    def __init__(self, limit: int = QUEUE_ITEMS):
        self._limit, self._new, self._runs = limit, [], []

    @staticmethod
    def _read(file) -> Iterator[tuple]:
        file.seek(0)
        while True:
            try:
                yield from pickle.load(file)
            except EOFError:
                file.close()
                return

    def _next_of(self, run: Iterator[tuple]) -> None:
        item = next(run, None)
        if item is not None:
            # The position keeps equal items from comparing their runs.
            heapq.heappush(self._runs, (item, id(run), run))

    def push(self, item: tuple) -> None:
        heapq.heappush(self._new, item)
        if len(self._new) > self._limit:
            file, items = tempfile.TemporaryFile(), sorted(self._new)
            for k in range(0, len(items), 1000):
                pickle.dump(items[k:k + 1000], file)
            self._new = []
            self._next_of(self._read(file))

    def pop_equal(self, key: tuple) -> Iterator[tuple]:
        """Remove and give the items that start with ``key``, which must be the least one left."""
        n = len(key)
        while self._new and self._new[0][:n] == key:
            yield heapq.heappop(self._new)
        while self._runs and self._runs[0][0][:n] == key:
            item, _, run = heapq.heappop(self._runs)
            yield item
            self._next_of(run)


def _number(turns: DataFrame) -> DataFrame:
    """One row per turn: conversation, depth (from 1), hashes of the beginning that it ends and of that before it.

    Turns are dealt out in ranges of conversation and turn number, so that a
    long conversation spreads. What a range must know of earlier ones is one row
    at most, for the conversation that continues from them.
    """
    text, role = (F.coalesce(F.col(name), F.lit("")) for name in ("text", "role"))
    rows = turns.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id"), "turn", role.alias("role"), text.alias("text"))
    ordered = rows.repartitionByRange("conv_id", "turn").sortWithinPartitions("conv_id", "turn", "role", "text")
    rows = stored(ordered.select("conv_id", F.monotonically_increasing_id().alias("seq"), F.spark_partition_id().alias("part"),
                                 F.xxhash64(F.lit(1), "role", "text").alias("a"), F.xxhash64(F.lit(2), "role", "text").alias("b"),
                                 F.octet_length("text").cast("long").alias("size")), "turn-hashes")
    inside = Window.partitionBy("part", "conv_id").orderBy("seq").rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)

    def carried(table: DataFrame, totals: dict[str, Column], join) -> DataFrame:
        parts = table.groupBy("conv_id", "part").agg(*(total.alias(name) for name, total in totals.items()))
        before = parts.select("conv_id", "part", *(join(name).over(earlier).alias(name) for name in totals))
        return before.where(F.col(next(iter(totals))).isNotNull())

    # Each range continues one conversation at most, so there are no more such rows than ranges.
    starts = carried(rows, {"before": F.count("*")}, F.sum)
    placed = (rows.withColumn("place", F.row_number().over(inside))
              .join(F.broadcast(starts), ["part", "conv_id"], "left")
              .withColumn("depth", (F.col("place") + F.coalesce("before", F.lit(0))).cast("long")))
    placed = placed.withColumns({"a": F.xxhash64("depth", "a"), "b": F.xxhash64("depth", "b")}).drop("before", "place")
    hashes = carried(placed, {"a0": F.bit_xor("a"), "b0": F.bit_xor("b")}, F.bit_xor)
    placed = placed.join(F.broadcast(hashes), ["part", "conv_id"], "left")
    for node, parent, own, start in (("h1", "p1", "a", "a0"), ("h2", "p2", "b", "b0")):
        placed = placed.withColumn(node, F.bit_xor(own).over(inside).bitwiseXOR(F.coalesce(start, F.lit(0))))
        placed = placed.withColumn(parent, F.col(node).bitwiseXOR(F.col(own)))
    return placed.select("conv_id", "depth", *NODE, *PARENT, "size")


def _send_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up children, leaves and savings of nodes that come sorted by shard, the deepest first, then by node.

    What nodes below other shards' roots have sent is in the columns already.
    """
    queue = SpillingQueue()
    for batch in batches:
        columns = {name: batch.column(name).to_pylist() for name in ("s1", "s2", "depth", *NODE, *PARENT, "n_children", "n_leaves", "saved")}
        sums = []
        for s1, s2, depth, h1, h2, p1, p2, children, leaves, saved in zip(*columns.values(), strict=True):
            for item in queue.pop_equal((s1, s2, -depth, h1, h2)):
                children, leaves, saved = children + 1, leaves + item[5], saved + item[6]
            leaves = leaves or 1
            if (h1, h2) != (s1, s2):
                queue.push((s1, s2, 1 - depth, p1, p2, leaves, saved))
            sums.append((children, leaves, saved))
        for name, values in zip(("n_children", "n_leaves", "saved"), zip(*sums, strict=True), strict=False):
            batch = batch.set_column(batch.schema.get_field_index(name), name, pa.array(values, pa.int64()))
        yield batch


def _totals(nodes: DataFrame) -> DataFrame:
    """Subtree totals of ``nodes``, whose shard is ``s1``, ``s2``."""
    dealt = nodes.repartition("s1", "s2").sortWithinPartitions("s1", "s2", F.desc("depth"), *NODE)
    return dealt.mapInArrow(_send_up, dealt.schema)


def _join_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Comma-joined ids of each node, up to CHUNK_IDS in a row, from rows sorted by node and id."""
    for batch in batches:
        rows: list[tuple] = []
        for h1, h2, conv in zip(*(batch.column(name).to_pylist() for name in (*NODE, "conv_id")), strict=True):
            if rows and rows[-1][:2] == (h1, h2) and len(rows[-1][3]) < CHUNK_IDS:
                rows[-1][3].append(str(conv))
            else:
                rows.append((h1, h2, conv, [str(conv)]))
        h1s, h2s, firsts, ids = zip(*rows, strict=True) if rows else ((), (), (), ())
        yield pa.RecordBatch.from_arrays([pa.array(h1s, pa.int64()), pa.array(h2s, pa.int64()), pa.array(firsts, pa.int64()),
                                          pa.array([",".join(part) for part in ids], pa.string())], [*NODE, "conv_id", "ids"])


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's joined ids, from rows sorted by node and first id."""
    node, digest = None, None

    def row() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([node[0]]), pa.array([node[1]]), pa.array([digest.hexdigest()])], [*NODE, "ends_sha256"])

    for batch in batches:
        for h1, h2, ids in zip(*(batch.column(name).to_pylist() for name in (*NODE, "ids")), strict=True):
            if (h1, h2) == node:
                digest.update(b",")
            else:
                if node is not None:
                    yield row()
                node, digest = (h1, h2), hashlib.sha256()
            digest.update(ids.encode())
    if node is not None:
        yield row()


def _end_digests(ends: DataFrame) -> DataFrame:
    """Per node, the digest of the ids of conversations that end there; ids reach a node's task joined, not one by one."""
    chunks = ends.repartitionByRange(*NODE, "conv_id").sortWithinPartitions(*NODE, "conv_id").mapInArrow(
        _join_ids, "h1 long, h2 long, conv_id long, ids string")
    return chunks.repartition(*NODE).sortWithinPartitions(*NODE, "conv_id").mapInArrow(_digest, "h1 long, h2 long, ends_sha256 string")


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for every distinct beginning of the conversations in ``turns`` (conv_id, turn, role, text).

    Turns are ordered by ``turn`` (null first), then role and text; a null role
    or text is an empty one, repeated rows are turns of their own, and turns
    without a conv_id are left out. ``conversations`` may name ids (conv_id) that
    have no turns. Other columns are ignored. Without conversations there is no row.

    Columns: ``conv_id`` (smallest of the conversations that begin so),
    ``depth`` (turns; the root has 0), ``parent_conv_id`` (the parent's conv_id),
    ``n_convs``, ``n_children``, ``n_leaves`` (childless nodes of the subtree),
    ``saved_tokens`` (UTF-8 bytes of last turns that needn't be worked on again,
    over the subtree) and ``ends_sha256`` (of the ids of conversations that end here).
    """
    rows = stored(_number(turns), "beginnings")
    ids = rows.select("conv_id")
    if conversations is not None:
        ids = ids.union(conversations.select(F.col("conv_id").cast("long")).dropna())
    zero = F.lit(0).cast("long")
    roots = ids.distinct().select("conv_id", *(zero.alias(name) for name in ("depth", *NODE, *PARENT, "size")))
    rows = rows.unionByName(roots)

    grouped = rows.groupBy(*NODE).agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"),
                                      *(F.first(name).alias(name) for name in ("depth", *PARENT, "size")))
    nodes = stored(grouped.withColumn("saved", (F.col("n_convs") - 1) * F.col("size")).drop("size"), "trie-nodes")
    n_rows = nodes.agg(F.sum("n_convs")).first()[0] or 0
    # All nodes' n_convs add up to the number of rows, so fewer than UPPER_NODES nodes exceed this share of it.
    is_upper = F.col("n_convs") > n_rows / UPPER_NODES
    upper = nodes.where(is_upper)

    # A conversation leaves the upper nodes once, at the root of its shard.
    marked = rows.join(F.broadcast(upper.select(*NODE, F.lit(True).alias("upper"))), list(NODE), "left")
    node = F.struct(*NODE)
    paths = marked.groupBy("conv_id").agg(F.max_by(node, "depth").alias("end"), F.min_by(node, F.when(F.col("upper").isNull(), F.col("depth"))).alias("shard"))
    paths = stored(paths, "conversation-ends")
    nothing = {"n_children": zero, "n_leaves": zero}
    lower = nodes.where(~is_upper).join(paths.select("conv_id", F.col("shard.h1").alias("s1"), F.col("shard.h2").alias("s2")), "conv_id")
    lower = stored(_totals(lower.withColumns(nothing)), "lower-nodes")

    is_root = (F.col("h1") == F.col("s1")) & (F.col("h2") == F.col("s2"))
    sent = (lower.where(is_root).groupBy(F.col("p1").alias("h1"), F.col("p2").alias("h2"))
            .agg(F.count("*").alias("n_children"), F.sum("n_leaves").alias("n_leaves"), F.sum("saved").alias("sent")))
    upper_sums = upper.join(sent, list(NODE), "left").withColumns({
        "n_children": F.coalesce("n_children", zero), "n_leaves": F.coalesce("n_leaves", zero),
        "saved": F.col("saved") + F.coalesce("sent", zero), "s1": zero, "s2": zero})
    done = lower.unionByName(_totals(upper_sums.select(*lower.columns)))

    # Upper nodes may have very many children; theirs find the parent in a small table, the others by a join.
    above = upper.select(F.col("h1").alias("p1"), F.col("h2").alias("p2"), F.col("conv_id").alias("upper_conv_id"))
    done = done.join(F.broadcast(above), list(PARENT), "left")
    here = F.col("upper_conv_id").isNotNull()
    done = done.withColumns({"k1": F.when(here, F.col("h1")).otherwise(F.col("p1")), "k2": F.when(here, F.col("h2")).otherwise(F.col("p2"))})
    parents = nodes.select(F.col("h1").alias("k1"), F.col("h2").alias("k2"), F.col("conv_id").alias("lower_conv_id"))
    done = done.join(parents, ["k1", "k2"], "left").join(_end_digests(paths.select("conv_id", "end.*")), list(NODE), "left")
    parent = F.when(F.col("depth") > 0, F.coalesce("upper_conv_id", "lower_conv_id"))
    return done.select("conv_id", "depth", parent.alias("parent_conv_id"), "n_convs", "n_children", "n_leaves",
                       F.col("saved").alias("saved_tokens"), F.coalesce("ends_sha256", F.lit(NO_ENDS)).alias("ends_sha256"))
