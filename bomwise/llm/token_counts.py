"""Token counts that follow edits without encoding a text again.

A text is cut at white space into short segments, where no token crosses. Their
lengths and token counts are the leaves of a segment tree. :func:`count_segments`
gives the leaves of every document, to be kept as a table beside the texts.
:func:`count_edited` joins it with a table of edits: an edit finds its leaves
from the lengths, only these are encoded anew (with the neighbour that an edit
joins when it removes the white space between them), and the sums above follow.
Documents without edits are not read again.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bomwise.llm.batches import by_size, read_documents, stored, with_keys
from bomwise.llm.tokens import vocabulary_path, word_tokenizer

Edit = tuple[int, int, str]
SEGMENT_CHARS = 256
_SPACE = " \t\n\x0b\f\r"
_SEGMENT = re.compile(rf"[\s\S]{{{SEGMENT_CHARS},}}?(?=[{_SPACE}])|[\s\S]+")
# Personal data that cleaning replaces by a short word. An address starts where a run of its characters does,
# so that a long run without one is read once.
_NAME = r"[A-Za-z0-9._%+-]"
_MAIL = rf"(?P<mail>{_NAME}++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)"
_PERSONAL = re.compile(rf"(?<!{_NAME}){_MAIL}"
                       r"|(?P<address>(?<![\w.])\d{1,3}(?:\.\d{1,3}){3}(?![\w.]))|(?P<phone>(?<!\w)\+?\d[\d() -]{7,}\d(?!\w))")
_NEXT_MAIL = re.compile(_MAIL)
TEXTS = "key long, text string"
SEGMENTS = "key long, n_tokens long, sizes array<int>, counts array<int>"
EDITS = "key long, edits array<struct<start:int,end:int,new:string>>"


class CountTree:
    """Segment tree over a text: ``sizes`` and ``counts`` hold (characters, tokens) of every subtree.

    With the ``leaves`` of an earlier tree of the text, nothing is encoded.
    """

    def __init__(self, text: str, count: Callable[[list[str]], list[int]], leaves: tuple[list[int], list[int]] | None = None):
        self._count = count
        self.encoded_chars = 0
        if leaves is None:
            self.segments = _SEGMENT.findall(text) or [""]
            leaves = list(map(len, self.segments)), count(self.segments)
        else:
            self.segments, at = [], 0
            for size in leaves[0]:
                self.segments.append(text[at:at + size])
                at += size
        self._leaves = 1 << (len(self.segments) - 1).bit_length()
        above, below = [0] * self._leaves, [0] * (self._leaves - len(self.segments))
        self.sizes, self.counts = ([*above, *values, *below] for values in leaves)
        for k in range(self._leaves - 1, 0, -1):
            self._sum(k)

    def _sum(self, k: int) -> None:
        self.sizes[k] = self.sizes[2 * k] + self.sizes[2 * k + 1]
        self.counts[k] = self.counts[2 * k] + self.counts[2 * k + 1]

    @property
    def total(self) -> int:
        return self.counts[1]

    def leaves(self) -> tuple[list[int], list[int]]:
        """Lengths and token counts of all segments, from which the tree can be built again."""
        end = self._leaves + len(self.segments)
        return self.sizes[self._leaves:end], self.counts[self._leaves:end]

    def text(self) -> str:
        return "".join(self.segments)

    def _leaf(self, at: int) -> tuple[int, int]:
        """The segment that holds character ``at`` (the last one if it is the text's end), and the place in it."""
        at, k = min(at, self.sizes[1]), 1
        while k < self._leaves:
            k *= 2
            if at >= self.sizes[k] and self.sizes[k + 1]:
                at, k = at - self.sizes[k], k + 1
        return k - self._leaves, at

    def _set(self, leaf: int, segment: str, n: int) -> None:
        self.segments[leaf] = segment
        k = leaf + self._leaves
        self.sizes[k], self.counts[k] = len(segment), n
        while k > 1:
            k //= 2
            self._sum(k)

    def _changed(self, edits: list[Edit]) -> list[list]:
        """Stretches of leaves with their new text in parts: [start in the text, first leaf, last leaf, parts]."""
        stretches, stop = [], 0
        for start, end, new in sorted(edits):
            (first, begin), (last, until) = self._leaf(start), self._leaf(end)
            if stretches and first == stretches[-1][2]:
                stretches[-1][3] += [self.segments[first][stop:begin], new]
                stretches[-1][2] = last
            else:
                if stretches:
                    stretches[-1][3].append(self.segments[stretches[-1][2]][stop:])
                stretches.append([start - begin, first, last, [self.segments[first][:begin], new]])
            stop = until
        if stretches:
            stretches[-1][3].append(self.segments[stretches[-1][2]][stop:])
        return stretches

    def edit(self, edits: list[Edit]) -> None:
        """Replace characters ``start`` to ``end`` by ``new``, for all edits together.

        Places are those in the text before; edits must not overlap. Each stretch
        of changed text is encoded once, however many edits it holds.
        """
        joined = []
        for stretch in self._changed(edits):
            at, first, last, parts = stretch
            # Without white space before it, the text goes on where the segment before it ends.
            while at > 0 and next(filter(None, parts), " ")[0] not in _SPACE:
                before, place = self._leaf(at - 1)
                if joined and before <= joined[-1][2]:
                    at, first, _, earlier = joined.pop()
                    starts_well = any(earlier)
                    earlier += parts
                    parts = earlier
                    if starts_well:
                        break
                else:
                    at, first, parts = at - 1 - place, before, [self.segments[before], *parts]
            joined.append([at, first, last, parts])
        texts = ["".join(parts) for *_, parts in joined]
        self.encoded_chars += sum(map(len, texts))
        for (_, first, last, _), text, n in zip(joined, texts, self._count(texts) if texts else [], strict=True):
            self._set(first, text, n)
            for leaf in range(first + 1, last + 1):
                if self.segments[leaf]:
                    self._set(leaf, "", 0)


def personal_edits(text: str) -> list[Edit]:
    """Replacements of e-mail addresses, network addresses and telephone numbers."""
    edits, found = [], _PERSONAL.search(text)
    while found:
        edits.append((*found.span(), f"[{found.lastgroup}]"))
        found = _NEXT_MAIL.match(text, found.end()) or _PERSONAL.search(text, found.end())
    return edits


def _counter(tokenizer_path: str) -> Callable[[list[str]], list[int]]:
    tokenizer = word_tokenizer(tokenizer_path)
    return lambda parts: tokenizer.counts(pa.array(parts, pa.string())).tolist()


def count_segments(texts: DataFrame, tokenizer_path: str) -> DataFrame:
    """Tokens of every text (``key``, ``text``) in total and by segment, to be kept for later edits."""
    schema = pa.schema([("key", pa.int64()), ("n_tokens", pa.int64()), ("sizes", pa.list_(pa.int32())), ("counts", pa.list_(pa.int32()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = _counter(tokenizer_path)
        for batch in by_size(batches, 1):
            segments = [_SEGMENT.findall(text) or [""] for text in batch.column(1).to_pylist()]
            counts, end, rows = count([segment for own in segments for segment in own]), 0, []
            for key, own in zip(batch.column(0).to_pylist(), segments, strict=True):
                start, end = end, end + len(own)
                rows.append({"key": key, "n_tokens": sum(counts[start:end]), "sizes": list(map(len, own)), "counts": counts[start:end]})
            yield pa.RecordBatch.from_pylist(rows, schema)

    return texts.select("key", "text").mapInArrow(run, SEGMENTS)


def find_edits(texts: DataFrame, edits: Callable[[str], list[Edit]] = personal_edits) -> DataFrame:
    """The edits that a rule makes, one row for each text (``key``, ``text``) that has any."""
    schema = pa.schema([("key", pa.int64()), ("edits", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("new", pa.string())])))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches, 1):
            found = ((key, edits(text)) for key, text in zip(*(column.to_pylist() for column in batch.columns), strict=True))
            rows = [{"key": key, "edits": [dict(zip(("start", "end", "new"), edit, strict=True)) for edit in own]} for key, own in found if own]
            yield pa.RecordBatch.from_pylist(rows, schema)

    return texts.select("key", "text").mapInArrow(run, EDITS)


def count_edited(texts: DataFrame, segments: DataFrame, edits: DataFrame, tokenizer_path: str) -> DataFrame:
    """Tokens of the texts that have edits, after these, and their new segments for the next edits.

    ``segments`` is what :func:`count_segments` or this function gave for the
    texts before the edits. Columns: those of ``segments``, with the edited
    text's values, ``n_edits``, and ``encoded_chars``, the characters encoded for them.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = _counter(tokenizer_path)
        for batch in by_size(batches, 1):
            rows = []
            for row in batch.to_pylist():
                tree = CountTree(row["text"], count, (row["sizes"], row["counts"]))
                tree.edit([(edit["start"], edit["end"], edit["new"]) for edit in row["edits"]])
                sizes, counts = tree.leaves()
                rows.append((row["key"], tree.total, sizes, counts, len(row["edits"]), tree.encoded_chars))
            columns = zip(*rows, strict=True) if rows else [()] * 6
            kinds = [pa.int64(), pa.int64(), pa.list_(pa.int32()), pa.list_(pa.int32()), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(columns, kinds, strict=True)],
                                             ["key", "n_tokens", "sizes", "counts", "n_edits", "encoded_chars"])

    both = edits.join(segments.select("key", "sizes", "counts"), "key").join(texts.select("key", "text"), "key")
    return both.select("key", "text", "sizes", "counts", "edits").mapInArrow(run, f"{SEGMENTS}, n_edits long, encoded_chars long")


def count_tokens(docs: DataFrame, tokenizer_path: str, edits: Callable[[str], list[Edit]] = personal_edits,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokens of every text before and after its edits.

    ``edits`` gives a text's replacements (start, end, new text), which must not
    overlap. Columns: the id column, ``n_tokens``, ``n_edits``,
    ``n_tokens_edited`` and ``encoded_chars`` (characters encoded again for the
    edits). A null or empty text has no tokens and no edits; null and repeated
    ids keep a row each; an empty table stays empty; other columns are ignored.
    """
    texts = with_keys(docs, id_col, text_col, [id_col])
    segments = stored(count_segments(texts, tokenizer_path), "segments")
    edited = count_edited(texts, segments, find_edits(texts, edits), tokenizer_path)
    edited = edited.select("key", "n_edits", F.col("n_tokens").alias("n_tokens_edited"), "encoded_chars")
    rows = segments.select("key", "n_tokens").join(edited, "key", "left").join(texts.select("key", "rest"), "key")
    zero = F.lit(0).cast("long")
    return rows.select("rest.*", "n_tokens", F.coalesce("n_edits", zero).alias("n_edits"), F.coalesce("n_tokens_edited", "n_tokens").alias("n_tokens_edited"),
                       F.coalesce("encoded_chars", zero).alias("encoded_chars"))


def document_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tokens of every document before and after its personal data is replaced."""
    return count_tokens(read_documents(spark, sf_dir), vocabulary_path("word_bpe_49k.json"))

