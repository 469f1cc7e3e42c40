"""Near-duplicate embeddings by NN-descent.

A neighbour graph starts from vectors that random projections put side by side
and is refined by joins with the neighbours of neighbours, each vector keeping
its best few. Links at or above the threshold then make components. A vector
whose list is full of links searches again outside its component, so dense
groups that link to each other are joined. Each component is then compared
block by block, so links are counted, never listed pair by pair. An audit compares some vectors with all rows; while it finds too
many links missing, the graph gets more projections.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bomwise.llm.batches import stored
from bomwise.llm.components import connected_components

THRESHOLD = 0.9
NEIGHBOURS = 8
BLOCK = 1024
# Rows compared with each other at a time, and planes that order them.
STRETCH = 256
PLANES = 60
ATTEMPTS = 6
MIN_RECALL = 0.98
# Vectors audited at first and at most, and how many of them should have links.
AUDITED = 1000
MOST_AUDITED = 16_000
LINKED = 200
_PAIRS = "id long, other long, cosine double"


def _unit(vectors: pa.Array) -> np.ndarray:
    """Rows of unit length in double precision, from lists of one size."""
    rows = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _runs(batch: pa.RecordBatch, keys: int) -> Iterator[pa.RecordBatch]:
    """The batch cut where a value in its first ``keys`` columns changes."""
    if batch.num_rows:
        columns = [batch.column(k).to_numpy(zero_copy_only=False) for k in range(keys)]
        new = np.any([column[1:] != column[:-1] for column in columns], axis=0)
        edges = [0, *(np.flatnonzero(new) + 1).tolist(), batch.num_rows]
        for a, b in zip(edges[:-1], edges[1:], strict=True):
            yield batch.slice(a, b - a)


def _differ(one: pa.RecordBatch, other: pa.RecordBatch, keys: int) -> bool:
    return any(one.column(k)[0] != other.column(k)[0] for k in range(keys))


def _groups(batches: Iterator[pa.RecordBatch], keys: int) -> Iterator[pa.Table]:
    """Rows of each run of equal values in the first ``keys`` columns, whatever batches they come in."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        for part in _runs(batch, keys):
            if held and _differ(held[0], part, keys):
                yield pa.Table.from_batches(held)
                held = []
            held.append(part)
    if held:
        yield pa.Table.from_batches(held)


def _stretches(batches: Iterator[pa.RecordBatch], keys: int, size: int = STRETCH) -> Iterator[pa.RecordBatch]:
    """Runs of equal values in the first ``keys`` columns, in stretches of ``size`` rows that overlap by half.

    No more than a stretch and a batch are held, however long the run.
    """
    held, seen = None, 0
    for batch in batches:
        for part in _runs(batch, keys):
            if held is not None and _differ(held, part, keys):
                if held.num_rows > seen:
                    yield held
                held, seen = None, 0
            held = part if held is None else pa.concat_batches([held, part])
            while held.num_rows >= size:
                yield held.slice(0, size)
                held, seen = held.slice(size // 2), size - size // 2
    if held is not None and held.num_rows > seen:
        yield held


def _best(part: pa.RecordBatch, count: int) -> tuple[np.ndarray, ...]:
    """For each row, its ``count`` best others among those with another root."""
    ids, roots, unit = part["id"].to_numpy(), part["root"].to_numpy(), _unit(part["vector"])
    cosines = np.where(roots[:, None] == roots[None, :], -2.0, unit @ unit.T)
    count = min(count, len(ids))
    top = np.argpartition(-cosines, count - 1, axis=1)[:, :count]
    found = np.take_along_axis(cosines, top, axis=1).ravel()
    a, b = np.repeat(ids, count), ids[top].ravel()
    return a[found > -2], b[found > -2], found[found > -2]


def _pairs(parts: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(np.concatenate(column)) for column in zip(*parts, strict=True)], ["id", "other", "cosine"])


def _batched(parts: Iterator[tuple[np.ndarray, ...]]) -> Iterator[pa.RecordBatch]:
    held, size = [], 0
    for part in parts:
        held.append(part)
        size += len(part[0])
        if size > 50_000:
            yield _pairs(held)
            held, size = [], 0
    if held:
        yield _pairs(held)


def _keep_best(pairs: DataFrame, count: int) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy("id").orderBy(F.desc("cosine"), "other"))
    return pairs.groupBy("id", "other").agg(F.max("cosine").alias("cosine")).withColumn("rank", rank).where(F.col("rank") <= count).drop("rank")


def projected_neighbours(vectors: DataFrame, tables: range, count: int) -> DataFrame:
    """Best pairs among vectors that lie on the same sides of random planes, for each of several sets of planes.

    ``vectors`` has ``id``, ``root`` and ``vector``; those with one root are not paired.
    Rows are ordered by their sides of one plane after the other, and those
    close in this order are compared. Where many vectors agree on the first
    planes, later ones part them. Ranges of the order make the partitions, so
    vectors on the same sides of all planes spread over tasks as well.
    """
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            dims = batch.column(2).value_lengths().to_numpy()
            for dim in np.unique(dims).tolist():
                own = batch.filter(pa.array(dims == dim))
                unit = _unit(own.column(2))
                for table in tables:
                    planes = np.random.default_rng([dim, table]).standard_normal((dim, PLANES))
                    code = (unit @ planes > 0) @ (1 << np.arange(PLANES)[::-1])
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(own), table)), pa.array(np.full(len(own), dim)), pa.array(code), *own.columns],
                                                     ["table", "dim", "code", "id", "root", "vector"])

    order = ["table", "dim", "code", "id"]
    placed = vectors.mapInArrow(place, f"table long, dim long, code long, {_schema(vectors)}")
    ordered = placed.repartitionByRange(*order).sortWithinPartitions(*order)
    return ordered.mapInArrow(lambda batches: _batched(_best(part, count) for part in _stretches(batches, 2)), _PAIRS)


def _schema(vectors: DataFrame) -> str:
    return f"id long, root long, vector {vectors.schema['vector'].dataType.simpleString()}"


def neighbours_of_neighbours(graph: DataFrame, vectors: DataFrame, count: int) -> DataFrame:
    """Best pairs among all vectors that some vector lists or is listed by."""
    lists = graph.select(F.col("id").alias("centre"), F.col("other").alias("id")).union(graph.select(F.col("other").alias("centre"), "id"))
    lists = lists.distinct().join(vectors, "id")

    # The lists of a vector that very many others list spread over tasks, too.
    by_centre = lists.select("centre", "id", "root", "vector").repartitionByRange("centre", "id").sortWithinPartitions("centre", "id")
    return by_centre.mapInArrow(lambda batches: _batched(_best(part, count) for part in _stretches(batches, 1)), _PAIRS)


def tables_needed(total: int, threshold: float, missed: float) -> int:
    """Sets of planes after which two of ``total`` vectors that just link have been compared, but for a share ``missed``."""
    # As many planes must agree as leave half a stretch of evenly spread vectors.
    planes = max(0.0, np.log2(max(total, 1) / (STRETCH // 2)))
    together = (1 - np.arccos(np.clip(threshold, -1, 1)) / np.pi) ** planes
    return 1 if together >= 1 else max(2, int(np.ceil(np.log(missed) / np.log1p(-together))))


def neighbour_lists(vectors: DataFrame, tables: range, count: int, threshold: float) -> DataFrame:
    """The ``count`` best others with another root found for each vector, joined until hardly a link is new."""
    graph, listed = stored(_keep_best(projected_neighbours(vectors, tables, count), count), "neighbours"), None
    while True:
        links = graph.where(F.col("cosine") >= threshold).count()
        if not links or (listed is not None and links <= 1.001 * listed):
            return graph
        listed = links
        graph = stored(_keep_best(graph.union(neighbours_of_neighbours(graph, vectors, count)), count), "neighbours")


def _with_roots(vectors: DataFrame, roots: DataFrame) -> DataFrame:
    return vectors.join(roots, F.col("id") == F.col("node"), "left").select("id", F.coalesce("root", "id").alias("root"), "vector")


def merge_linked(vectors: DataFrame, roots: DataFrame | None, threshold: float, count: int, tables: range) -> DataFrame:
    """Components (``node``, ``root``) after joining those of ``roots`` between which links are found.

    A list full of links may hide more of them. Its vector then looks for
    neighbours outside its component, until no list is full. Each time, every
    component with such a vector has grown by another, so few passes are needed.
    """
    rest = vectors.select("id", F.col("id").alias("root"), "vector") if roots is None else _with_roots(vectors, roots)
    while True:
        links = neighbour_lists(rest, tables, count, threshold).where(F.col("cosine") >= threshold)
        pairs = links.select("id", "other")
        roots = connected_components(pairs if roots is None else pairs.union(roots))
        full = links.groupBy("id").count().where(F.col("count") >= count).select("id")
        rest = stored(_with_roots(vectors.join(full, "id"), roots), "full-lists")
        if rest.select("root").distinct().limit(2).count() < 2:
            return roots


def count_links(members: DataFrame, threshold: float, block: int = BLOCK) -> DataFrame:
    """For each member (``root``, ``id``, ``vector``, ``copies``), how many others of its component it links to.

    Components are cut into blocks of about ``block`` vectors, and each pair of
    blocks is compared on its own, so a large component spreads over many tasks.
    """
    sizes = members.groupBy("root").agg(F.ceil(F.count("*") / block).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    dealt = members.join(sizes, "root").withColumn("own", own).withColumn("peer", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    dealt = dealt.select("root", F.least("own", "peer").alias("a"), F.greatest("own", "peer").alias("b"), "own", "id", "copies", "vector")

    def count(group: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        ids, copies, own = (group[name].to_numpy() for name in ("id", "copies", "own"))
        unit, a, b = _unit(group["vector"].combine_chunks()), group["a"][0].as_py(), group["b"][0].as_py()
        for mine, theirs in {(a, b), (b, a)}:
            rows, others = np.flatnonzero(own == mine), np.flatnonzero(own == theirs)
            for k in range(0, len(rows), 1024):
                part = rows[k:k + 1024]
                linked = (unit[part] @ unit[others].T >= threshold) & (ids[part][:, None] != ids[others][None, :])
                yield ids[part], linked @ copies[others]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for group in _groups(batches, 3):
            held += count(group)
            size += group.num_rows
            if size > 50_000:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(column)) for column in zip(*held, strict=True)], ["id", "links"])
                held, size = [], 0
        if held:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(column)) for column in zip(*held, strict=True)], ["id", "links"])

    ordered = dealt.repartition("root", "a", "b").sortWithinPartitions("root", "a", "b", "id")
    return ordered.mapInArrow(run, "id long, links long").groupBy("id").agg(F.sum("links").alias("links"))


def audit_recall(vectors: DataFrame, roots: DataFrame, threshold: float, audited: int = AUDITED) -> float:
    """Mean share of a vector's links that lie within its component, over audited vectors that have links.

    The chosen vectors are compared with every row; only they go to the
    executors as a whole. While too few of them have links, more are chosen.
    Without any link there is nothing to miss.
    """
    placed = _with_roots(vectors, roots)
    chosen = placed.orderBy(F.xxhash64("id"), "id").limit(audited).toArrow().combine_chunks()
    if not chosen.num_rows:
        return 1.0
    ids, own, rows = chosen["id"].to_numpy(), chosen["root"].to_numpy(), chosen["vector"].combine_chunks()
    dims = rows.value_lengths().to_numpy()
    units = {dim: _unit(rows.filter(pa.array(dims == dim))) for dim in np.unique(dims).tolist()}

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        links, found = np.zeros(len(ids), np.int64), np.zeros(len(ids), np.int64)
        step = max(1, 4_000_000 // len(ids))
        for batch in (whole.slice(k, step) for whole in batches for k in range(0, whole.num_rows, step)):
            sizes = batch.column(2).value_lengths().to_numpy()
            for dim, unit in units.items():
                part, mine = batch.filter(pa.array(sizes == dim)), dims == dim
                if part.num_rows:
                    linked = unit @ _unit(part.column(2)).T >= threshold
                    linked &= ids[mine][:, None] != part.column(0).to_numpy()[None, :]
                    links[mine] += linked.sum(axis=1)
                    found[mine] += (linked & (own[mine][:, None] == part.column(1).to_numpy()[None, :])).sum(axis=1)
        some = links > 0
        yield pa.RecordBatch.from_arrays([pa.array(ids[some]), pa.array(links[some]), pa.array(found[some])], ["id", "links", "found"])

    each = placed.mapInArrow(compare, "id long, links long, found long").groupBy("id").agg((F.sum("found") / F.sum("links")).alias("share"))
    linked, recall = each.agg(F.count("*"), F.avg("share")).first()
    if linked < LINKED and len(ids) == audited < MOST_AUDITED:
        return audit_recall(vectors, roots, threshold, min(4 * audited, MOST_AUDITED))
    return recall if linked else 1.0


def link_embeddings(table: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", threshold: float = THRESHOLD,
                    neighbours: int = NEIGHBOURS, min_recall: float = MIN_RECALL) -> DataFrame:
    """Every row's id with ``n_links``, ``component_id`` and ``kept`` (whether it is its component's smallest id).

    Rows link if their cosine is at least ``threshold``, whatever other columns
    say. Vectors that are null, empty, zero or hold null or non-finite numbers
    link with nothing, nor do vectors of different lengths. Equal vectors are
    compared once and counted as often as they occur. A null id is no smallest
    id unless it is alone; an empty table stays empty. An audit that still finds
    less than ``min_recall`` of the links after several attempts is an error.
    """
    rows = table.select(F.col(id_col).alias("vec"), F.col(vector_col).alias("vector"))
    sound = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0)
    sound = F.coalesce(sound, F.lit(False))
    distinct = rows.where(sound).groupBy("vector").agg(F.min("vec").alias("first"), F.count("*").alias("copies"))
    distinct = stored(distinct.select(F.xxhash64("vector", "first").alias("id"), "vector", "first", "copies"), "vectors")
    vectors = distinct.select("id", "vector")
    tables, roots = tables_needed(vectors.count(), threshold, (1 - min_recall) / 2), None
    for attempt in range(ATTEMPTS):
        roots = merge_linked(vectors, roots, threshold, neighbours, range(attempt * tables, (attempt + 1) * tables))
        recall = audit_recall(vectors, roots, threshold)
        if recall >= min_recall:
            break
    else:
        raise RuntimeError(f"only {recall:.4f} of the links were found, less than {min_recall}")
    linked = roots.select(F.col("node").alias("id"), "root").union(roots.select(F.col("root").alias("id"), "root").distinct())
    members = stored(distinct.join(linked, "id"), "members")
    names = members.groupBy("root").agg(F.min("first").alias("component"))
    counts = count_links(members.select("root", "id", "vector", "copies"), threshold)
    facts = members.join(names, "root").join(counts, "id").select("id", "component", "links")
    found = distinct.join(facts, "id", "left").select(
        F.col("vector").alias("same"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "first").alias("component_id"))
    out = rows.join(found, F.when(sound, F.col("vector")) == F.col("same"), "left")
    component = F.coalesce("component_id", "vec")
    return out.select(F.col("vec").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
                      F.coalesce(component == F.col("vec"), F.col("vec").isNull() & component.isNull()).alias("kept"))


def document_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Links and near-duplicate component of every embedding."""
    return link_embeddings(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
