"""Finding repeated windows without comparing every place of every text.

A window is ``length`` symbols in a row. In each window, the short run of
symbols ("lead") with the smallest hash is marked, the first one if several tie.
The choice depends on the window's content alone, so equal windows have equal
leads at equal places, while neighbouring windows mostly share theirs. Windows
in a row with one lead make a block, and only blocks are sent over the network:
about one for every ``(length - lead) / 2`` symbols.

Blocks are compared where their leads meet. A lead that very many different
blocks share is parted by the text around it, which equal windows share as well.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bomwise.llm.batches import by_size, stored

# Symbols worked on at a time, few enough for the processor's cache.
PART = 1 << 17
# Blocks of one lead that are compared in one task; more are parted by the text around the lead.
FREQUENT = 10_000
_STEP = np.uint64(0xD1342543DE82EF95)
_BACK = np.uint64(pow(0xD1342543DE82EF95, -1, 1 << 64))
_MIX = np.uint64(0x9E3779B97F4A7C15)
_LOW = np.uint64(0xFFFFFFFF)
_powers: dict[int, np.ndarray] = {}


class Blocks(NamedTuple):
    """Blocks of windows: the text's row, first window, the lead's distance from there, number of windows, hash of the lead, hash of all the block holds."""

    row: np.ndarray
    start: np.ndarray
    offset: np.ndarray
    windows: np.ndarray
    lead: np.ndarray
    whole: np.ndarray


def _power(base: np.uint64, n: int) -> np.ndarray:
    known = _powers.get(int(base))
    if known is None or len(known) < n:
        known = np.full(max(n, 2 * PART), base, np.uint64)
        known[0] = 1
        known = _powers[int(base)] = np.multiply.accumulate(known)
    return known[:n]


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * _MIX
    return h ^ (h >> np.uint64(29))


def _blocks(symbols: np.ndarray, bounds: np.ndarray, length: int, lead: int) -> Blocks:
    n = len(symbols)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(symbols * _power(_STEP, n), dtype=np.uint64)])
    back = _power(_BACK, n + 1)
    leads = _mixed((sums[lead:] - sums[:-lead]) * back[:n - lead + 1])
    least = (leads & ~_LOW) | np.arange(len(leads), dtype=np.uint64)
    width, reach = length - lead + 1, 1
    while 2 * reach <= width:
        least, reach = np.minimum(least[:-reach], least[reach:]), 2 * reach
    if reach < width:
        least = np.minimum(least[:reach - width], least[width - reach:])
    valid = np.zeros(len(least) + 1, np.int8)
    sizes = np.diff(bounds)
    some = sizes >= length
    valid[bounds[:-1][some]] += 1
    valid[bounds[1:][some] - length + 1] -= 1
    valid = np.cumsum(valid[:-1], dtype=np.int8).astype(bool)
    new = valid.copy()
    new[1:] &= ~valid[:-1] | (least[1:] != least[:-1])
    start = np.flatnonzero(new)
    stops = np.flatnonzero(np.concatenate([valid[1:] < valid[:-1], valid[-1:]])) + 1
    end = np.append(start[1:], n)
    end = np.minimum(end, stops[np.searchsorted(stops, start, side="right")]) if len(start) else start
    at = (least[start] & _LOW).astype(np.int64)
    windows = end - start
    whole = (sums[end - 1 + length] - sums[start]) * back[start]
    whole = _mixed(whole + _mixed(((at - start) * 4096 + windows).astype(np.uint64) * _MIX))
    return Blocks(np.searchsorted(bounds, start, side="right") - 1, start, at - start, windows, leads[at], whole)


def window_blocks(symbols: np.ndarray, bounds: np.ndarray, length: int, lead: int) -> Iterator[Blocks]:
    """Blocks of all windows in texts laid end to end; text ``i`` spans ``bounds[i]`` to ``bounds[i + 1]``.

    Starts count from the text's own beginning. Texts shorter than a window have none.
    """
    row, last = 0, len(bounds) - 1
    while row < last:
        stop = min(last, max(row + 1, int(np.searchsorted(bounds, bounds[row] + PART, side="right")) - 1))
        own = bounds[row:stop + 1] - bounds[row]
        if own[-1] >= length:
            found = _blocks(symbols[bounds[row]:bounds[stop]], own, length, lead)
            yield found._replace(row=found.row + row, start=found.start - own[found.row])
        row = stop


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of texts without nulls, end to end, and where each text starts (one entry more than texts)."""
    texts = texts.cast(pa.large_string())
    bounds = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1, 8 * texts.offset)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    return data[bounds[0]:bounds[-1]], bounds - bounds[0]


# A fixed random number for each byte, from which strings are hashed.
_BYTE_VALUES = np.random.default_rng(20240229).integers(0, 1 << 63, 256).astype(np.uint64) * np.uint64(2) + np.uint64(1)


def byte_symbols(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit symbol for each byte."""
    data, bounds = text_bytes(texts)
    return _BYTE_VALUES[data], bounds


def word_symbols(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash for each word; words are what ASCII white space separates."""
    data, bounds = text_bytes(texts)
    space = (data == 32) | ((data >= 9) & (data <= 13))
    inner = np.zeros(len(data) + 1, bool)
    inner[bounds] = True
    word = ~space
    starts = np.flatnonzero(word & (np.concatenate([[True], space[:-1]]) | inner[:-1]))
    ends = np.flatnonzero(word & (np.concatenate([space[1:], [True]]) | inner[1:])) + 1
    hashes = np.empty(len(starts), np.uint64)
    at = 0
    while at < len(starts):
        to = max(at + 1, int(np.searchsorted(ends, starts[at] + PART, side="right")))
        first, last = starts[at], ends[to - 1]
        values = _BYTE_VALUES[data[first:last]] * _power(_STEP, last - first)
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values, dtype=np.uint64)])
        a, b = starts[at:to] - first, ends[at:to] - first
        hashes[at:to] = _mixed((sums[b] - sums[a]) * _power(_BACK, last - first)[a])
        at = to
    return hashes | np.uint64(1), np.searchsorted(starts, bounds)


def _known_copies(key: np.ndarray, place: np.ndarray, found: Blocks, within: bool) -> np.ndarray:
    """Blocks that equal an earlier one among those given."""
    order = np.lexsort((place, key, found.whole))
    whole, lead = found.whole[order], found.lead[order]
    new = np.concatenate([[True], (whole[1:] != whole[:-1]) | (lead[1:] != lead[:-1])])
    first = order[np.flatnonzero(new)[np.cumsum(new) - 1]]
    known = np.empty(len(order), bool)
    known[order] = ~new if within else key[order] > key[first]
    return known


def _halves(blocks: DataFrame, width: int, length: int) -> DataFrame:
    """Each block in two: windows with the lead less than ``width`` symbols beyond ``low``, and the others.

    Windows of a half all hold the lead and the text around it up to some
    distance on either side; the hash of that text is their new lead.
    """
    far = F.greatest(F.lit(0), F.least("windows", F.col("offset") - F.col("low") - width + 1))
    part = F.explode(F.array(
        F.struct(F.lit(0).alias("skip"), far.alias("windows"), (F.col("low") + width).alias("low")),
        F.struct(far.alias("skip"), (F.col("windows") - far).alias("windows"), F.col("low").alias("low"))))
    symbol = (F.length("content") / (F.col("windows") - 1 + length)).cast("int")
    cut = blocks.withColumn("symbol", symbol).withColumn("part", part).where("part.windows > 0")
    offset = F.col("offset") - F.col("part.skip")

    def text(first, symbols):
        return F.substring("content", first * F.col("symbol") + 1, symbols * F.col("symbol"))

    core = text(F.col("offset") - F.col("part.low"), F.lit(length - width + 1))
    return cut.select("key", (F.col("start") + F.col("part.skip")).alias("start"), offset.alias("offset"), "part.windows", "part.low",
                      F.xxhash64("lead", "part.low", core).alias("lead"), text(F.col("part.skip"), F.col("part.windows") - 1 + length).alias("content"))


def part_frequent(blocks: DataFrame, size: int, length: int, lead: int, within: bool) -> tuple[DataFrame, DataFrame | None]:
    """Blocks of which no more than ``size`` share a lead, and repeats (``key``, ``start``, ``windows``) found on the way.

    Blocks of a more frequent lead are halved by the lead's place in their
    windows, so that each half has more text in common, which becomes its lead.
    That goes on, at most until a lead is a whole window. Of halves that are
    equal, the first one stands for all. Work grows with the number of blocks,
    however many share a lead.
    """
    blocks, width = blocks.withColumn("low", F.lit(0)), length - lead + 1
    calm, repeats = [], []
    while True:
        frequent = stored(blocks.groupBy("lead").count().where(F.col("count") > size).select("lead"), "frequent-leads")
        if frequent.isEmpty():
            calm.append(blocks)
            return reduce(DataFrame.unionByName, calm), reduce(DataFrame.unionByName, repeats) if repeats else None
        calm.append(blocks.join(frequent, "lead", "left_anti"))
        width = -(-width // 2)
        halves = _halves(blocks.join(frequent, "lead"), width, length).withColumn("whole", F.xxhash64("content"))
        own = F.struct("key", "start")
        first = halves.groupBy("lead", "whole").agg(F.min(own).alias("first"))
        later = own > F.col("first") if within else F.col("key") > F.col("first.key")
        marked = halves.join(first, ["lead", "whole"]).withColumn("later", later).where(F.col("later") | (own == F.col("first")))
        marked = marked.withColumn("content", F.when(~F.col("later"), F.col("content"))).drop("whole", "first")
        marked = stored(marked, "parted-blocks")
        repeats.append(marked.where("later").select("key", "start", "windows"))
        blocks = marked.where("not later").drop("later")


def repeated_windows(texts: DataFrame, symbols: Callable, contents_of: Callable, length: int, lead: int, within: bool,
                     resolve: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Windows that occur earlier, as rows (``key``, ``start``, ``windows``): that many from ``start`` on.

    ``texts`` has a unique ``key`` and ``text``; ``symbols`` gives the symbols
    of texts as 64-bit numbers, ``contents_of`` as they go to ``resolve``. Earlier means in a text with a
    smaller key or, if ``within``, also before in the same text. A block equal
    to an earlier one is a repeat as a whole. Where blocks share a lead and are
    not equal, ``resolve`` gets their contents and gives the repeats among them,
    at most ``FREQUENT`` blocks of a lead at a time.
    """
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches, 1, 4 << 20):
            parts = list(window_blocks(*symbols(batch.column(1)), length, lead))
            if not parts:
                continue
            found = Blocks(*map(np.concatenate, zip(*parts, strict=True)))
            key, place = batch.column(0).to_numpy()[found.row], found.start << 32 | found.offset << 16 | found.windows
            known = _known_copies(key, place, found, within)
            # Copies found here need no comparison; a lead of their own spreads them over all tasks.
            leads = np.where(known, _mixed(found.whole ^ _mixed((key << 20 ^ place).view(np.uint64))), found.lead)
            yield pa.RecordBatch.from_arrays([pa.array(key), pa.array(place), pa.array(leads.view(np.int64)),
                                              pa.array(found.whole.view(np.int64)), pa.array(known)], ["key", "place", "lead", "whole", "known"])

    blocks = texts.select("key", "text").mapInArrow(find, "key long, place long, lead long, whole long, known boolean")
    same = Window.partitionBy("lead", "whole").orderBy("key", "place")
    first_key, number, shared = F.first("key").over(same), F.row_number().over(same), Window.partitionBy("lead")
    marked = blocks.withColumn("copy", F.col("known") | (number > 1 if within else F.col("key") > first_key))
    marked = marked.withColumn("others", F.min("whole").over(shared) != F.max("whole").over(shared)).where("copy or others")
    marked = stored(marked.select("key", "place", "copy", F.when(~F.col("copy"), F.col("lead")).alias("lead")), "repeated-blocks")

    def contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches, 1, 4 << 20):
            values, bounds = contents_of(batch.column(1))
            listed = batch.column(2)
            row = np.repeat(np.arange(len(listed)), np.diff(listed.offsets.to_numpy()))
            place, leads = (listed.flatten().field(k).to_numpy(zero_copy_only=False) for k in (0, 1))
            start, offset, windows = place >> 32, place >> 16 & 0xFFFF, place & 0xFFFF
            first = bounds[row] + start
            parts = [values[a:b].tobytes() for a, b in zip(first.tolist(), (first + windows - 1 + length).tolist(), strict=True)]
            for k in range(0, len(parts), 5000):
                cut = slice(k, k + 5000)
                columns = [batch.column(0).to_numpy()[row[cut]], start[cut], offset[cut].astype(np.int32), windows[cut].astype(np.int32), leads[cut]]
                yield pa.RecordBatch.from_arrays([*map(pa.array, columns), pa.array(parts[cut], pa.binary())],
                                                 ["key", "start", "offset", "windows", "lead", "content"])

    details = marked.where("not copy").groupBy("key").agg(F.collect_list(F.struct("place", "lead")).alias("blocks"))
    details = texts.select("key", "text").join(details, "key").select("key", "text", "blocks")
    details = stored(details.mapInArrow(contents, "key long, start long, offset int, windows int, lead long, content binary"), "block-contents")
    copies = marked.where("copy").select("key", F.shiftright("place", 32).alias("start"), F.col("place").bitwiseAND(0xFFFF).alias("windows"))
    blocks, parted = part_frequent(details, FREQUENT, length, lead, within)
    found = copies.unionByName(resolve(blocks))
    return found if parted is None else found.unionByName(parted)


def covered(bounds: np.ndarray, spans: pa.ListArray, length: int) -> np.ndarray:
    """Which symbols lie in the listed windows (``start``, ``windows``) of each text."""
    spans_of = np.repeat(np.arange(len(spans)), np.diff(spans.offsets.to_numpy()))
    start, windows = (spans.flatten().field(k).to_numpy(zero_copy_only=False) for k in (0, 1))
    first = bounds[spans_of] + start
    size = int(bounds[-1]) + 1
    change = np.bincount(first, minlength=size) - np.bincount(first + windows - 1 + length, minlength=size)
    return np.cumsum(change)[:-1] > 0


def with_spans(texts: DataFrame, repeats: DataFrame) -> DataFrame:
    """All texts with their repeated windows in a list column ``spans``, empty where there are none."""
    spans = repeats.groupBy("key").agg(F.collect_set(F.struct("start", "windows")).alias("spans"))
    return texts.join(spans, "key", "left").withColumn("spans", F.coalesce("spans", F.array().cast("array<struct<start:long,windows:long>>")))
