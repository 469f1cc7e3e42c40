"""Sampled SentencePiece segmentations that anyone can draw again.

A text can be cut into vocabulary pieces in many ways. Each way is drawn with
its probability: a forward pass sums the weights of all segmentations up to
each character, then pieces are drawn backwards from the end. The random
numbers depend on a seed, the row's key and the place in the text alone, so
every run, on any cluster, gives the same pieces.

No piece holds a space after another character, so texts fall into chunks
(spaces and the word after them) that are independent. The forward sums of each
distinct chunk are kept, and whole batches are drawn at once.

The vocabulary orders its merges by frequency; by Zipf's law a piece's
probability falls with its rank, to the power ``sharpness``.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from bomwise.llm.batches import by_size, read_documents
from bomwise.llm.tokens import vocabulary_path

# Edges of chunk lattices kept per Python worker before the memory is started anew.
KEPT_EDGES = 3_000_000
# Text bytes drawn, and bytes of ids decoded, at a time. Drawing needs about eighty times as much memory.
DRAWN_BYTES, DECODED_BYTES = 1 << 20, 4 << 20
# Chunks whose lattices are built at a time.
LEARNT_CHUNKS = 5000
_MIX = np.array([0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64)


def _uniform(key: np.ndarray) -> np.ndarray:
    """Numbers in [0, 1) from 64-bit keys, one fixed number for each key."""
    x = key * _MIX[0]
    x = (x ^ (x >> np.uint64(30))) * _MIX[1]
    x = (x ^ (x >> np.uint64(27))) * _MIX[2]
    return ((x ^ (x >> np.uint64(31))) >> np.uint64(11)) * 2.0 ** -53


class PieceSampler:
    """Draws piece ids for texts. Kept chunks are numbered lattices in flat arrays.

    A node is a place between characters; nodes of all chunks are numbered in
    one row. Each edge into a node has a piece, the node it comes from, and the
    node's number plus the cumulated probability of its edges up to this one.
    ``_first`` has each node's first edge, or -1 for the first node of a chunk.
    """

    def __init__(self, path: str, sharpness: float = 1.0):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        normal = [k for k in range(model.get_piece_size())
                  if not (model.is_unknown(k) or model.is_control(k) or model.is_byte(k) or model.is_unused(k))]
        pieces = {model.id_to_piece(k).replace("▁", " "): k for k in normal}
        single = {piece for piece in pieces if len(piece) == 1}
        self._bytes = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self._pieces = {piece: (k, (1.0 + i) ** -sharpness) for i, (piece, k) in enumerate(pieces.items()) if set(piece) <= single}
        self._single = single
        self._longest = max(map(len, self._pieces))
        if any(re.search("[^ ] |.\n|\n.", piece) for piece in self._pieces):
            raise ValueError("a piece joins words, so chunks are not independent")
        # A mark that no piece joins to a letter starts a chunk, so "word," and "word" share one.
        joined = {b for piece in self._pieces for a, b in zip(piece, piece[1:], strict=False) if a.isalnum()}
        marks = "".join(mark for mark in ".,;:!?" if mark not in joined)
        word = rf" *[^\W_]+(?=[{re.escape(marks)}])|" if marks else ""
        self._chunk = re.compile(rf"{word} *[^ \n]+| *\n| +$")
        self._tables = self._prefixes()
        texts = [b""] * model.get_piece_size()
        for piece, k in pieces.items():
            texts[k] = piece.encode()
        for b, k in enumerate(self._bytes):
            texts[k] = bytes([b])
        self.texts = pa.array(texts, pa.large_binary())
        self._forget()

    def _forget(self) -> None:
        self._chunks: dict[str, int] = {}
        self._cumulated, self._ids, self._from, self._first = array("d"), array("i"), array("i"), array("i")
        self._nodes = 0

    def _learn(self, chunk: str) -> int:
        """Add a chunk's lattice; gives the number of its last node. Each chunk's first node has no edge."""
        units: list[str | int] = []
        for c in chunk:
            units.extend([c] if c in self._single else c.encode("utf-8", "surrogatepass"))
        base, weights = self._nodes, [1.0]
        get, longest = self._pieces.get, self._longest
        for end in range(1, len(units) + 1):
            edges, total = [], 0.0
            if isinstance(units[end - 1], int):
                edges, total = [(weights[end - 1], self._bytes[units[end - 1]], end - 1)], weights[end - 1]
            else:
                piece = ""
                for start in range(end - 1, max(-1, end - 1 - longest), -1):
                    if isinstance(units[start], int):
                        break
                    piece = units[start] + piece
                    found = get(piece)
                    if found:
                        weight = weights[start] * found[1]
                        edges.append((weight, found[0], start))
                        total += weight
            done = 0.0
            for weight, k, start in edges:
                done += weight / total
                self._cumulated.append(base + end + min(done, 1.0))
                self._ids.append(k)
                self._from.append(base + start)
            self._cumulated[-1] = base + end + 1.0
            weights.append(total)
            if total < 1e-200:
                # Only proportions within reach of one piece matter.
                weights[-longest - 1:] = [w * 1e150 for w in weights[-longest - 1:]]
        self._nodes = base + len(units) + 1
        self._chunks[chunk] = self._nodes - 1
        return self._nodes - 1

    def _prefixes(self) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """For each length: sorted hashes of all beginnings of pieces, with the piece's id and weight if it is whole."""
        tables: list[dict] = [{} for _ in range(self._longest + 1)]
        for piece, found in self._pieces.items():
            h = np.zeros(1, np.uint64)
            for length, c in enumerate(piece, 1):
                h = h * _MIX[0] + np.uint64(ord(c) + 1)
                if length == len(piece):
                    tables[length][int(h[0])] = found
                else:
                    tables[length].setdefault(int(h[0]), (-1, 0.0))
        out = []
        for table in tables:
            rows = sorted(table.items())
            out.append((np.array([h for h, _ in rows], np.uint64), np.array([k for _, (k, _) in rows], np.int32),
                        np.array([w for _, (_, w) in rows], np.float64)))
        return out

    def _learn_all(self, chunks: list[str]) -> None:
        """Add the lattices of many chunks at once. Long ones and those with unlisted characters are added singly."""
        plain = [chunk for chunk in chunks if len(chunk) <= 64 and self._single.issuperset(chunk)]
        for chunk in set(chunks).difference(plain):
            self._learn(chunk)
        if not plain:
            return
        codes = np.frombuffer("".join(plain).encode("utf-32-le"), np.uint32).astype(np.uint64) + np.uint64(1)
        sizes = np.fromiter(map(len, plain), np.int64, len(plain))
        first = np.cumsum(sizes) - sizes
        place = np.arange(len(codes)) - np.repeat(first, sizes)
        left = np.repeat(sizes, sizes) - place
        # Each chunk has one node more than characters.
        node = np.arange(len(codes)) + np.repeat(np.arange(len(plain)), sizes)
        at, h, edges = np.arange(len(codes)), np.zeros(len(codes), np.uint64), []
        for length in range(1, self._longest + 1):
            open_ = left[at] >= length
            at, h = at[open_], h[open_] * _MIX[0] + codes[at[open_] + length - 1]
            hashes, ids, weights = self._tables[length]
            if not len(at) or not len(hashes):
                break
            k = np.minimum(np.searchsorted(hashes, h), len(hashes) - 1)
            known = hashes[k] == h
            at, h, k = at[known], h[known], k[known]
            whole = ids[k] >= 0
            edges.append((node[at[whole]], node[at[whole]] + length, place[at[whole]] + length, ids[k[whole]], weights[k[whole]]))
        start, end, step, ids, weights = (np.concatenate(column) for column in zip(*edges, strict=True))
        order = np.lexsort((end, step))
        start, end, ids, weights = start[order], end[order], ids[order], weights[order]
        reach = np.zeros(len(codes) + len(plain))
        reach[first + np.arange(len(plain))] = 1.0
        cumulated = np.empty(len(end))
        bounds = np.concatenate([[0], np.cumsum(np.bincount(step))])
        for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
            if a == b:
                continue
            weight = reach[start[a:b]] * weights[a:b]
            new = np.flatnonzero(np.concatenate([[True], end[a + 1:b] != end[a:b - 1]]))
            total = np.add.reduceat(weight, new)
            reach[end[a:b][new]] = total
            edges_of = np.diff(np.append(new, b - a))
            sums = np.cumsum(weight / np.repeat(total, edges_of))
            # Every node's shares add up to one, so whole numbers come off.
            share = sums - np.repeat(np.arange(len(new)), edges_of)
            share[new + edges_of - 1] = 1.0
            cumulated[a:b] = end[a:b] + np.clip(share, 0.0, 1.0)
        order = np.argsort(end, kind="stable")
        self._cumulated.frombytes((cumulated[order] + self._nodes).tobytes())
        self._ids.frombytes(ids[order].astype(np.int32).tobytes())
        self._from.frombytes((start[order] + self._nodes).astype(np.int32).tobytes())
        self._chunks.update(zip(plain, (first + sizes + np.arange(len(plain)) + self._nodes).tolist(), strict=True))
        self._nodes += len(reach)

    def _index(self, edges: int) -> None:
        """Add the first edges of all nodes that came with the edges from number ``edges`` on."""
        old = len(self._first)
        into = np.ceil(np.frombuffer(self._cumulated, np.float64, offset=8 * edges)).astype(np.int64) - 1 - old
        new = np.flatnonzero(np.concatenate([[True], into[1:] != into[:-1]]))
        first = np.full(self._nodes - old, -1, np.int32)
        first[into[new]] = new + edges
        self._first.frombytes(first.tobytes())

    def sample(self, texts: list[str], keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids of all texts in one array, and where each text starts (one entry more than texts)."""
        if len(self._ids) > KEPT_EDGES:
            self._forget()
        chunks, counts = [], []
        for text in texts:
            found = self._chunk.findall(" " + text) if text else []
            counts.append(len(found))
            chunks += found
        edges = len(self._ids)
        unseen = [chunk for chunk in dict.fromkeys(chunks) if chunk not in self._chunks]
        for k in range(0, len(unseen), LEARNT_CHUNKS):
            self._learn_all(unseen[k:k + LEARNT_CHUNKS])
        if len(self._ids) > edges:
            self._index(edges)
        if not chunks:
            return np.empty(0, np.uint32), np.zeros(len(texts) + 1, np.int64)
        node, counts = np.fromiter(map(self._chunks.__getitem__, chunks), np.int64, len(chunks)), np.array(counts, np.int64)
        cumulated = np.frombuffer(self._cumulated, np.float64)
        ids, origin, first = (np.frombuffer(column, np.int32) for column in (self._ids, self._from, self._first))
        place = np.arange(len(node)) - np.repeat(np.cumsum(counts) - counts, counts)
        key = np.repeat(keys.view(np.uint64), counts) + place.astype(np.uint64) * _MIX[1]
        active, drawn, steps = np.arange(len(node)), [], 0
        length = np.zeros(len(node), np.int64)
        while len(active):
            u = _uniform(key[active] ^ np.uint64(steps << 48))
            edge, target = first[node[active]], node[active] + u
            behind = np.flatnonzero(cumulated[edge] <= target)
            while len(behind):
                edge[behind] += 1
                behind = behind[cumulated[edge[behind]] <= target[behind]]
            drawn.append((active, ids[edge]))
            length[active] += 1
            node[active] = origin[edge]
            active, steps = active[first[origin[edge]] >= 0], steps + 1
        chunk_end = np.cumsum(length)
        out = np.empty(chunk_end[-1] if len(chunk_end) else 0, np.uint32)
        for step, (chunk, piece) in enumerate(drawn):
            out[chunk_end[chunk] - 1 - step] = piece
        return out, np.concatenate([[0], chunk_end])[np.concatenate([[0], np.cumsum(counts)])]

    def decode(self, ids: np.ndarray, bounds: np.ndarray) -> list[str]:
        """The texts that piece ids stand for, without the space put before each text."""
        joined = self.texts.take(pa.array(ids))
        places = np.frombuffer(joined.buffers()[1], np.int64, len(joined) + 1, 8 * joined.offset)[bounds]
        data = joined.buffers()[2].to_pybytes() if len(joined) else b""
        return [data[a + 1:b].decode("utf-8", "surrogatepass") for a, b in zip(places[:-1].tolist(), places[1:].tolist(), strict=True)]


@lru_cache(maxsize=2)
def _sampler(path: str, sharpness: float) -> PieceSampler:
    return PieceSampler(path, sharpness)


def sample_pieces(docs: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text", seed: int = 0,
                  sharpness: float = 1.0, keep: tuple[str, ...] = ()) -> DataFrame:
    """The id column, the columns ``keep``, and ``ids``: one sampled segmentation of each text.

    Ids are little-endian unsigned 32-bit. The same seed, key and text always
    give the same ids, so repeated rows do too. A null or empty text has no ids;
    null keys are a key of their own; an empty table stays empty.
    """
    schema = StructType([docs.schema[name] for name in (id_col, *keep)] + [StructField("ids", StructType.fromDDL("ids binary")["ids"].dataType)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sampler = _sampler(model_path, sharpness)
        for batch in by_size(batches, 0, DRAWN_BYTES):
            texts = [text or "" for text in batch.column(0).to_pylist()]
            ids, bounds = sampler.sample(texts, batch.column(1).to_numpy(zero_copy_only=False))
            parts = [ids[a:b].tobytes() for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays([*batch.columns[2:], pa.array(parts, pa.binary())], schema.names)

    key = F.xxhash64(F.col(id_col).cast("string"), F.lit(seed))
    return docs.select(F.col(text_col), key.alias("__key"), id_col, *keep).mapInArrow(run, schema)


def decode_pieces(encoded: DataFrame, model_path: str, ids_col: str = "ids", text_col: str = "text") -> DataFrame:
    """All rows and columns of ``encoded`` with the text that its ids stand for; null ids give an empty text."""
    if text_col in encoded.columns:
        raise ValueError(f"{text_col} is a column already")
    schema = StructType([*encoded.schema.fields, *StructType.fromDDL(f"`{text_col}` string").fields])
    at = encoded.columns.index(ids_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sampler = _sampler(model_path, 1.0)
        for batch in by_size(batches, at, DECODED_BYTES):
            parts = [part or b"" for part in batch.column(at).to_pylist()]
            bounds = np.concatenate([[0], np.cumsum([len(part) // 4 for part in parts])]).astype(np.int64)
            texts = sampler.decode(np.frombuffer(b"".join(parts), "<u4"), bounds)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], schema.names)

    return encoded.mapInArrow(run, schema)


def document_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One sampled segmentation of every document, decoded again: piece counts, checksums, and whether the text came back."""
    model = vocabulary_path("piece_bpe_32k.model")
    docs = read_documents(spark, sf_dir).withColumn("before", F.sha2(F.coalesce("text", F.lit("")), 256))
    texts = decode_pieces(sample_pieces(docs, model, keep=("before",)), model)
    after = F.sha2("text", 256)
    return texts.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_pieces"), F.crc32("ids").alias("ids_crc32"),
                        after.alias("text_sha256"), (after == F.col("before")).alias("restored"))
