"""Frequent phrases whose words belong together, mined as growing relations of occurrences.

The relation of a length holds every place where a frequent phrase of that
length starts. It is written in blocks, each an array with one slot for every
place in order; between pieces of text one place stays empty. Joining a block
with itself on adjacent places gives the occurrences of phrases one word longer.
These are counted over all blocks, and only those of frequent phrases go into
the next relation.

A phrase is known by a number. That of a longer phrase stands for the pair of
its parts without the last and without the first word, so counting never
compares texts. A block sends each of its phrases once with a count, so a
phrase that occurs everywhere meets in one task only once for each block. What
blocks and groups of phrases send each other is packed, one row for each pair.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bomwise.llm.batches import SLICE_BYTES, by_size, stored

MIN_COUNT = 30
MAX_WORDS = 4
TOP = 2000
# A phrase is left out if a longer one around it has at least this percentage of its occurrences.
COVERED_PERCENT = 80
SCORE_SCALE = 2_000_000
# Phrases are counted in groups, one for about this many words of all texts.
GROUP_WORDS = 1 << 21

COUNTED = pa.schema({"lang": pa.string(), "block": pa.int64(), "phrases": pa.binary(), "words": pa.string()})
DEALT = pa.schema({"lang": pa.string(), "part": pa.int64(), "block": pa.int64(), "phrases": pa.binary(), "words": pa.string()})
KEPT = pa.schema({"block": pa.int64(), "lang": pa.string(), "codes": pa.binary(), "ids": pa.binary()})

# Sentence marks and line ends become full stops, capital letters A-Z small ones; other bytes of UTF-8 stay.
_STOPS = b".,;:!?\x0a\x0b\x0c\x0d"
_PLAIN = bytes(ord(".") if b in _STOPS else b + 32 if ord("A") <= b <= ord("Z") else b for b in range(256))


def _packed(*columns: np.ndarray) -> bytes:
    """Equally long columns of whole numbers from 0, each in the narrowest type that holds it, compressed together."""
    narrow = [values.astype(np.min_scalar_type(int(values.max(initial=0)))) for values in columns]
    sizes = np.array([values.itemsize for values in narrow], np.uint8)
    return zstandard.compress(b"".join(map(np.ndarray.tobytes, [sizes, *narrow])), 1)


def _unpacked(data: bytes, n_columns: int) -> list[np.ndarray]:
    data = zstandard.decompress(data)
    sizes = np.frombuffer(data, np.uint8, n_columns).tolist()
    rows, place, columns = (len(data) - n_columns) // sum(sizes), n_columns, []
    for size in sizes:
        columns.append(np.frombuffer(data, f"u{size}", rows, place).astype(np.int64))
        place += rows * size
    return columns


def _words(texts: list[bytes]) -> pa.Array:
    """All words in order, with a full stop between pieces and between texts."""
    text = b".".join(texts).translate(_PLAIN).replace(b".", b" . ")
    words = pc.ascii_split_whitespace(pa.array([text], pa.large_binary()).cast(pa.large_string())).flatten()
    return words.filter(pc.not_equal(words, ""))


def _word_blocks(batches: Iterator[pa.RecordBatch], block_bytes: int) -> Iterator[pa.RecordBatch]:
    """Blocks of one language, from about ``block_bytes`` of text at most: a code for each place, and the word of each code."""
    numbers = count(TaskContext.get().partitionId() << 32)
    waiting: dict[str, list[bytes]] = {}
    sizes: dict[str, int] = {}

    def block(lang: str) -> pa.RecordBatch:
        del sizes[lang]
        words = _words(waiting.pop(lang)).dictionary_encode()
        codes, known = words.indices.to_numpy(), words.dictionary
        stop = pc.index(known, pa.scalar(".", known.type)).as_py()
        codes = np.where(codes == stop, -1, codes)
        row = {"block": next(numbers), "lang": lang, "n_words": int(np.count_nonzero(codes >= 0)), "codes": _packed(codes + 1), "words": " ".join(known.to_pylist())}
        return pa.RecordBatch.from_pylist([row])

    for batch in batches:
        for part in by_size([batch], 1, block_bytes):
            for lang, text in zip(part.column(0).to_pylist(), part.column(1).cast(pa.binary()).to_pylist(), strict=True):
                waiting.setdefault(lang, []).append(text)
                sizes[lang] = sizes.get(lang, 0) + len(text) + 1
            while sum(sizes.values()) > block_bytes:
                yield block(max(sizes, key=sizes.get))
    for lang in list(waiting):
        yield block(lang)


def _phrases(codes: bytes, ids: np.ndarray | None) -> np.ndarray:
    """The phrase at each place, -1 for none: the pair of codes there and at the next place, or, in a block of words without ``ids``, the code itself."""
    (codes,) = _unpacked(codes, 1)
    codes -= 1
    if ids is None:
        return codes
    return np.where((codes[:-1] >= 0) & (codes[1:] >= 0), codes[:-1] * len(ids) + codes[1:], -1)


def _dealt(batches: Iterator[pa.RecordBatch], n_groups: int) -> Iterator[pa.RecordBatch]:
    """Each block's distinct phrases with their keys and counts, one row for every group that they are counted in."""
    for batch in batches:
        for row in batch.to_pylist():
            words = row["words"].split(" ") if "words" in row else None
            ids = None if words else _unpacked(row["ids"], 1)[0]
            phrases = _phrases(row["codes"], ids)
            found, n = np.unique(phrases[phrases >= 0], return_counts=True)
            if words:
                keys, groups = [], np.array([zlib.crc32(word.encode()) for word in words], np.int64)[found]
            else:
                keys = [ids[found // max(len(ids), 1)], ids[found % max(len(ids), 1)]]
                # Multiplying by large odd numbers spreads neighbouring ids.
                groups = ((keys[0] * 0x1E3779B97F4A7C15 + keys[1]) * 0x3F58476D1CE4E5B9 >> 33) & 0x3FFFFFFF
            groups %= n_groups
            order = np.argsort(groups, kind="stable")
            used, starts = np.unique(groups[order], return_index=True)
            rows = []
            for group, places in zip(used.tolist(), np.split(order, starts[1:]), strict=bool(len(used))):
                codes = found[places]
                # Codes ascend, so that their steps are small numbers.
                data = _packed(np.diff(codes, prepend=0), n[places], *(key[places] for key in keys))
                rows.append({"lang": row["lang"], "part": group, "block": row["block"], "phrases": data,
                             "words": " ".join([words[code] for code in codes.tolist()]) if words else None})
            yield pa.RecordBatch.from_pylist(rows, DEALT)


def _counted(group: tuple, parts: pa.Table, min_count: int, n_groups: int) -> pa.Table:
    """Frequent phrases of one group: a row without block that lists them, and one for each block that has some."""
    pairs = parts["words"].null_count > 0
    columns = [_unpacked(data, 4 if pairs else 2) for data in parts["phrases"].to_pylist()]
    sizes = [len(part[0]) for part in columns]
    codes, n, *keys = (np.concatenate(column) for column in zip(*columns, strict=True))
    del columns
    if pairs:
        keys = {"left": pa.array(keys[0]), "right": pa.array(keys[1])}
    else:
        keys = {"word": pa.concat_arrays([pa.array(text.as_py().split(" "), pa.string()) for text in parts["words"]])}
    items = pa.table({**keys, "n": n, "item": np.arange(len(n))})
    frequent = items.group_by(list(keys), use_threads=False).aggregate([("n", "sum")]).filter(pc.field("n_sum") >= min_count)
    # Ids of all groups interleave, which keeps them small.
    ids = np.arange(frequent.num_rows) * n_groups + group[1].as_py()
    frequent = frequent.append_column("id", pa.array(ids, pa.int64()))
    known = items.select([*keys, "item"]).join(frequent.drop_columns("n_sum"), list(keys), join_type="inner", use_threads=False)
    id_of = np.full(len(n), -1)
    id_of[known["item"].to_numpy()] = known["id"].to_numpy()
    rows, end = [], 0
    for block, size in zip(parts["block"].to_pylist(), sizes, strict=True):
        own = id_of[end:end + size]
        has = own >= 0
        if has.any():
            rows.append({"block": block, "phrases": _packed(np.diff(np.cumsum(codes[end:end + size])[has], prepend=0), own[has])})
        end += size
    if frequent.num_rows:
        listed = [frequent[name].to_numpy() for name in ("id", "n_sum", *(keys if pairs else ()))]
        rows.append({"block": None, "phrases": _packed(*listed), "words": None if pairs else " ".join(frequent["word"].to_pylist())})
    return pa.Table.from_pylist([{"lang": group[0].as_py(), **row} for row in rows], COUNTED)


def _listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each frequent phrase: its id, its count, and its word or the ids of its two parts."""
    for batch in batches:
        for row in batch.to_pylist():
            words = row["words"].split(" ") if row["words"] is not None else None
            ids, n, *parts = _unpacked(row["phrases"], 2 if words else 4)
            left, right = parts or (None, None)
            size = len(ids)
            columns = [pa.repeat(pa.scalar(row["lang"], pa.string()), size), ids, n, pa.array(words or [None] * size, pa.string()),
                       *(pa.array(part if parts else [None] * size, pa.int64()) for part in (left, right))]
            yield pa.RecordBatch.from_arrays([pa.array(column) if isinstance(column, np.ndarray) else column for column in columns],
                                             ["lang", "id", "n", "word", "left", "right"])


def _kept(block: pa.Table, known: pa.Table) -> pa.Table:
    """The block's relation of frequent phrases: new codes for each place, and the id of each code."""
    row = block.to_pylist()[0] if block.num_rows else None
    if row is None or not known.num_rows:
        return pa.Table.from_pylist([], KEPT)
    phrases = _phrases(row["codes"], _unpacked(row["ids"], 1)[0] if "ids" in row else None)
    parts = [_unpacked(data, 2) for data in known["phrases"].to_pylist()]
    frequent = np.concatenate([np.cumsum(steps) for steps, _ in parts])
    ids = np.concatenate([ids for _, ids in parts])
    order = np.argsort(frequent)
    frequent = frequent[order]
    codes = np.minimum(np.searchsorted(frequent, phrases), len(frequent) - 1)
    codes = np.where(frequent[codes] == phrases, codes, -1)
    return pa.Table.from_pylist([{"block": row["block"], "lang": row["lang"], "codes": _packed(codes + 1), "ids": _packed(ids[order])}], KEPT)


def _extend(blocks: DataFrame, n_groups: int, min_count: int, length: int, last: bool) -> tuple[DataFrame, DataFrame | None]:
    """Frequent phrases one word longer than those of ``blocks``, and the relation of their occurrences unless they are the last."""
    dealt = blocks.drop("n_words").mapInArrow(lambda batches: _dealt(batches, n_groups), "lang string, part long, block long, phrases binary, words string")
    counted = stored(dealt.groupBy("lang", "part").applyInArrow(
        lambda group, parts: _counted(group, parts, min_count, n_groups), "lang string, block long, phrases binary, words string"), f"counts-of-{length}-words")
    frequent = counted.where("block is null").drop("block").mapInArrow(_listed, "lang string, id long, n long, word string, left long, right long")
    if last:
        return frequent, None
    known = counted.where("block is not null").select(F.col("block").alias("in_block"), "phrases")
    kept = blocks.drop("n_words", "words").groupBy("block").cogroup(known.groupBy("in_block")).applyInArrow(
        _kept, "block long, lang string, codes binary, ids binary")
    return frequent, stored(kept, f"places-of-{length}-words")


def _described(pairs: DataFrame, shorter: DataFrame) -> DataFrame:
    """Frequent pairs with their phrase, last word, and counts of all their beginnings and endings, shortest first."""
    left = shorter.select("lang", F.col("id").alias("left"), F.col("phrase").alias("begin"), "starts")
    right = shorter.select("lang", F.col("id").alias("right"), "last", "ends")
    longer = lambda counts: F.concat(F.col(counts), F.array("n"))
    return pairs.join(left, ["lang", "left"]).join(right, ["lang", "right"]).select(
        "lang", "id", "left", "right", "n", F.concat_ws(" ", "begin", "last").alias("phrase"), "last",
        longer("starts").alias("starts"), longer("ends").alias("ends"))


def _exact(value: Column) -> Column:
    return value.cast("decimal(19,0)")


def _cut(words: int) -> Column:
    """The lowest-scoring cut of a phrase: score, k, and the counts l and r of both parts."""
    def cut(k: int) -> Column:
        left, right = F.col("starts")[k - 1], F.col("ends")[words - k - 1]
        score = F.call_function("div", F.lit(SCORE_SCALE).cast("decimal(8,0)") * _exact(F.col("n")), _exact(left) + _exact(right))
        return F.struct(score.alias("score"), F.lit(k).alias("k"), left.alias("l"), right.alias("r"))
    return F.array_min(F.array(*map(cut, range(1, words))))


def collocations(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", min_count: int = MIN_COUNT, max_words: int = MAX_WORDS,
                 top: int = TOP, block_bytes: int = SLICE_BYTES) -> DataFrame:
    """The ``top`` phrases of each language whose words occur together more than apart.

    Texts are lower-cased (A-Z), cut into pieces at sentence marks and line ends,
    and those into words at spaces and tabs. A phrase of 2 to ``max_words`` words
    needs ``min_count`` occurrences within pieces, overlapping ones included. Its
    score compares its count with those of the two parts of its weakest cut.
    Phrases that mostly occur within one longer phrase are left out.

    Columns: ``lang``, ``rank`` (from 1), ``phrase``, ``a`` (its count), ``l`` and
    ``r`` (counts of the parts), ``n`` (words of the language) and ``score``. A
    null language is ``und``; null and empty texts have no words; repeated rows
    count each; an empty table gives no phrases; other columns are ignored.
    """
    texts = docs.select(F.coalesce(F.col(lang_col), F.lit("und")).alias("lang"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    blocks = stored(texts.mapInArrow(lambda batches: _word_blocks(batches, block_bytes), "block long, lang string, n_words long, codes binary, words string"), "places")
    totals = blocks.groupBy("lang").agg(F.sum("n_words").alias("total"))
    n_groups = 1 + (blocks.agg(F.sum("n_words")).first()[0] or 0) // GROUP_WORDS
    frequent, blocks = _extend(blocks, n_groups, min_count, 1, max_words < 2)
    one = F.array("n")
    shorter = frequent.select("lang", "id", "n", F.col("word").alias("phrase"), F.col("word").alias("last"), one.alias("starts"), one.alias("ends"))
    lengths = []
    for words in range(2, max_words + 1):
        frequent, blocks = _extend(blocks, n_groups, min_count, words, words == max_words)
        shorter = stored(_described(frequent, shorter), f"phrases-of-{words}-words")
        lengths.append(shorter)

    scored = None
    for words, (phrases, longer) in enumerate(zip(lengths, [*lengths[1:], None], strict=True), 2):
        if longer is not None:
            # Whatever longer phrase covers this one, the phrase one word longer within that one does too.
            around = longer.select("lang", F.explode(F.array("left", "right")).alias("id"), F.col("n").alias("around"))
            around = around.groupBy("lang", "id").agg(F.max("around").alias("around"))
            covered = 100 * _exact(F.col("around")) >= COVERED_PERCENT * _exact(F.col("n"))
            phrases = phrases.join(around, ["lang", "id"], "left").where(F.col("around").isNull() | ~covered)
        part = phrases.select("lang", "phrase", F.col("n").alias("a"), _cut(words).alias("cut"))
        scored = part if scored is None else scored.unionByName(part)
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase"))
    best = scored.withColumn("rank", rank.cast("long")).where(F.col("rank") <= top).join(totals, "lang")
    return best.select("lang", "rank", "phrase", "a", "cut.l", "cut.r", F.col("total").alias("n"), "cut.score")


def document_phrases(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Collocations of the documents table by language."""
    return collocations(spark.read.parquet(f"{sf_dir}/documents.parquet").select("lang", "text"))
