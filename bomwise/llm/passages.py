"""Removing passages that an earlier document holds, with suffix automata.

A suffix automaton accepts every run of words of the texts put into it. Reading
another text through it gives, at each word, the length of the longest run that
ends there and occurs in them (its matching statistics). Where that reaches 50
words, the passage is a repeat.

One automaton for a whole corpus fits no machine. Blocks of text that could
hold repeats (see :mod:`bomwise.llm.repeats`) are therefore dealt into shards by
a run of words that equal passages share; each shard's automaton grows document
by document and exists only while its blocks stream past. Shards take the place
of a broadcast, whose size would follow the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from bomwise.llm.batches import by_size, read_documents, with_keys
from bomwise.llm.repeats import covered, repeated_windows, with_spans, word_symbols

WORDS = 50
LEAD = 16


class SuffixAutomaton:
    """Accepts all runs of the sequences added so far."""

    def __init__(self):
        self._next: list[dict[int, int]] = [{}]
        self._link, self._length = [-1], [0]

    def _state(self, length: int, following: dict[int, int], link: int) -> int:
        self._next.append(following)
        self._length.append(length)
        self._link.append(link)
        return len(self._link) - 1

    def _target(self, state: int, symbol: int) -> int:
        """The state that ``symbol`` leads to from ``state``, split off if longer runs end there too."""
        to = self._next[state][symbol]
        if self._length[to] == self._length[state] + 1:
            return to
        split = self._state(self._length[state] + 1, dict(self._next[to]), self._link[to])
        self._link[to] = split
        while state >= 0 and self._next[state].get(symbol) == to:
            self._next[state][symbol] = split
            state = self._link[state]
        return split

    def add(self, sequence: list[int]) -> None:
        last = 0
        for symbol in sequence:
            if symbol in self._next[last]:
                last = self._target(last, symbol)
                continue
            new, state = self._state(self._length[last] + 1, {}, 0), last
            while state >= 0 and symbol not in self._next[state]:
                self._next[state][symbol] = new
                state = self._link[state]
            if state >= 0:
                self._link[new] = self._target(state, symbol)
            last = new

    def matches(self, sequence: list[int]) -> Iterator[int]:
        """For each symbol, the length of the longest accepted run that ends there."""
        following, link, lengths = self._next, self._link, self._length
        state = length = 0
        for symbol in sequence:
            while state and symbol not in following[state]:
                state = link[state]
                length = lengths[state]
            if symbol in following[state]:
                state, length = following[state][symbol], length + 1
            yield length


def matched_passages(blocks: DataFrame, words: int = WORDS) -> DataFrame:
    """Repeats among blocks (``key``, ``start``, ``lead``, ``content``), found shard by shard."""
    def stream(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lead = key = automaton = None
        waiting: list[list[int]] = []
        for batch in batches:
            found: list[tuple[int, int, int]] = []
            for own_key, start, own_lead, content in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if own_lead != lead:
                    lead, key, automaton, waiting = own_lead, own_key, SuffixAutomaton(), []
                if own_key != key:
                    # A document's blocks count for later documents only.
                    for sequence in waiting:
                        automaton.add(sequence)
                    key, waiting = own_key, []
                sequence = np.frombuffer(content, np.uint64).tolist()
                run = 0
                for end, length in enumerate(automaton.matches(sequence), 1):
                    if length >= words:
                        run += 1
                    elif run:
                        found.append((own_key, start + end - words - run, run))
                        run = 0
                if run:
                    found.append((own_key, start + len(sequence) + 1 - words - run, run))
                waiting.append(sequence)
            columns = list(zip(*found, strict=True)) or [[]] * 3
            yield pa.RecordBatch.from_arrays([pa.array(column, pa.int64()) for column in columns], ["key", "start", "windows"])

    shards = blocks.repartition("lead").sortWithinPartitions("lead", "key", "start")
    return shards.select("key", "start", "lead", "content").mapInArrow(stream, "key long, start long, windows long")


def remove_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: list[str] | None = None,
                    words: int = WORDS, lead: int = LEAD) -> DataFrame:
    """Every row's columns ``keep`` (the id by default) with ``kept`` (the words left, joined by one space), ``n_words`` and ``n_removed``.

    A word goes if it lies in ``words`` consecutive words that also occur in a
    row with a smaller id. Repeats within one text stay. Null and empty texts
    have no words. Rows with null or repeated ids are ordered by id, then text,
    so the first of equal rows keeps its words. An empty table stays empty;
    other columns are ignored.
    """
    texts = with_keys(docs, id_col, text_col, keep or [id_col])
    repeats = repeated_windows(texts, word_symbols, word_symbols, words, lead, False, lambda blocks: matched_passages(blocks, words))
    schema = StructType([texts.schema["rest"], *StructType.fromDDL("kept string, n_words long, n_removed long").fields])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches, 1):
            found = [text.encode().split() for text in batch.column(1).to_pylist()]
            bounds = np.cumsum([0, *map(len, found)])
            gone = covered(bounds, batch.column(2), words)
            removed = np.diff(np.concatenate([[0], np.cumsum(gone)])[bounds])
            kept = [b" ".join(compress(own, ~gone[a:a + len(own)]) if n else own)
                    for own, a, n in zip(found, bounds.tolist(), removed.tolist(), strict=False)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(kept, pa.binary()).cast(pa.string()),
                                              pa.array(np.diff(bounds)), pa.array(removed)], schema.names)

    cleaned = with_spans(texts, repeats).select("rest", "text", "spans").mapInArrow(cut, schema)
    return cleaned.select("rest.*", "kept", "n_words", "n_removed")


def document_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of every document without the 50-word passages of earlier documents."""
    found = remove_passages(read_documents(spark, sf_dir))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
