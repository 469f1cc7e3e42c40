"""Secrets in texts: credential patterns and strings that a tokenizer finds unusual.

Text made of words needs few tokens for its characters. Random strings such as
keys and passwords need many, so a long run of key characters with few
characters for each token is reported, unless it has the form of a known
digest or identifier. Where words are joined to such a string, as in a path,
the string alone is. Assignments, cloud access keys and long hexadecimal runs
are reported by pattern, whatever their tokens.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from bomwise.llm.batches import by_size, read_documents
from bomwise.llm.tokens import vocabulary_path

# In the order in which spans with one start are listed.
KINDS = ("assign", "access", "hex", "random")
MIN_VALUE = 6
MIN_RANDOM = 20
# Letters between separators, as in a/b/c, need many tokens too; random strings have longer parts.
MIN_PART = 8
MAX_CHARS_PER_TOKEN = 2.2
# Long words of languages that the vocabulary hardly knows need nearly as many tokens as random letters.
MAX_CHARS_PER_TOKEN_OF_WORDS = 1.8
MASK = "[secret]"

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
_RUN = re.compile(rf"[A-Za-z0-9+/_=-]{{{MIN_RANDOM},}}")
# Hexadecimal digests of 128, 160, 224, 256, 384 and 512 bits, UUIDs, and numbers with separators.
_KNOWN = re.compile(r"(?:[0-9a-fA-F]{32}|[0-9a-fA-F]{40}|[0-9a-fA-F]{56}|[0-9a-fA-F]{64}|[0-9a-fA-F]{96}|[0-9a-fA-F]{128}"
                    r"|[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}|[0-9+/_=-]+)")
# What lies between separators; a UUID is one part.
_PART = re.compile(r"[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}(?![A-Za-z0-9])|[A-Za-z0-9]+")
# The split pattern that belongs to the vocabulary.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@lru_cache(maxsize=2)
def _encoding(path: str):
    import tiktoken

    with open(path, "rb") as lines:
        ranks = {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("bytes", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={})


def _written_like_words(run: str) -> bool:
    """Whether all parts consist of letters in one case, but for a first capital."""
    return all(part.isalpha() and (part.isupper() or part[1:].islower() or len(part) == 1) for part in _PART.findall(run))


def _many_tokens(run: str, encoding, max_chars_per_token: float) -> bool:
    if _KNOWN.fullmatch(run):
        return False
    if _written_like_words(run):
        run, max_chars_per_token = run.lower(), min(max_chars_per_token, MAX_CHARS_PER_TOKEN_OF_WORDS)
    return len(run) < max_chars_per_token * len(encoding.encode_ordinary(run))


def looks_random(run: str, encoding, max_chars_per_token: float = MAX_CHARS_PER_TOKEN) -> bool:
    """Whether a run of key characters is no known digest or identifier and needs many tokens."""
    letters, digits = any(c.isalpha() for c in run), any(c.isdigit() for c in run)
    # The access pattern reports keys of letters alone.
    tested = letters and (digits or (_long_part(run) and not _ACCESS.fullmatch(run)))
    return tested and _many_tokens(run, encoding, max_chars_per_token)


def _long_part(run: str) -> bool:
    return any(len(part) >= MIN_PART for part in _PART.findall(run))


def random_spans(run: str, encoding, max_chars_per_token: float = MAX_CHARS_PER_TOKEN) -> list[tuple[int, int]]:
    """The whole run if it looks random, else its stretches that do between parts made of words, numbers or identifiers."""
    if looks_random(run, encoding, max_chars_per_token):
        return [(0, len(run))]
    stretches, follows = [], False
    for part in _PART.finditer(run):
        odd = _many_tokens(part[0], encoding, max_chars_per_token)
        if odd and follows:
            stretches[-1] = (stretches[-1][0], part.end())
        elif odd:
            stretches.append(part.span())
        follows = odd
    return [(a, b) for a, b in stretches
            if b - a >= MIN_RANDOM and _long_part(run[a:b]) and looks_random(run[a:b], encoding, max_chars_per_token)]


def secret_spans(text: str, encoding, max_chars_per_token: float = MAX_CHARS_PER_TOKEN) -> list[tuple[str, int, int]]:
    """(kind, start, end) of every secret, by start, then kind; ends are exclusive."""
    found = [("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[2]) >= MIN_VALUE]
    found += [("access", *m.span()) for m in _ACCESS.finditer(text)]
    found += [("hex", *m.span()) for m in _HEX.finditer(text)]
    found += [("random", m.start() + a, m.start() + b) for m in _RUN.finditer(text) for a, b in random_spans(m[0], encoding, max_chars_per_token)]
    return sorted(found, key=lambda span: (span[1], KINDS.index(span[0])))


def masked(text: str, spans: list[tuple[str, int, int]], mask: str = MASK) -> str:
    """The text with each secret, or run of overlapping secrets, replaced by ``mask``."""
    kept, at = [], 0
    for _, start, end in spans:
        if start >= at:
            kept += [text[at:start], mask]
        at = max(at, end)
    return "".join([*kept, text[at:]])


def _scanned(docs: DataFrame, text_col: str, field: str, ranks_path: str, max_chars_per_token: float,
             result: Callable[[pa.Array, list[list[tuple[str, int, int]]]], pa.Array]) -> DataFrame:
    """``docs`` with a column that ``result`` makes of the texts and their secrets; it comes last, in place of one of its name."""
    new = StructType.fromDDL(field).fields[0]
    kept = [k for k, name in enumerate(docs.columns) if name != new.name]
    schema = StructType([*(docs.schema.fields[k] for k in kept), new])
    at = docs.columns.index(text_col)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = _encoding(ranks_path)
        for batch in by_size(batches, at):
            spans = [secret_spans(text or "", encoding, max_chars_per_token) for text in batch.column(at).to_pylist()]
            yield pa.RecordBatch.from_arrays([*(batch.column(k) for k in kept), result(batch.column(at), spans)], schema.names)

    return docs.mapInArrow(scan, schema)


def find_secrets(docs: DataFrame, ranks_path: str, text_col: str = "text", spans_col: str = "spans",
                 max_chars_per_token: float = MAX_CHARS_PER_TOKEN) -> DataFrame:
    """All rows and columns of ``docs`` with the text's secrets as an array of (kind, start, end).

    Offsets count code points. A null or empty text has an empty array, repeated
    rows are each scanned, and an empty table stays empty. ``spans_col`` must be
    a new name; other columns pass through untouched.
    """
    if spans_col in docs.columns:
        raise ValueError(f"{spans_col} is a column already")
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def listed(_: pa.Array, spans: list) -> pa.Array:
        return pa.array([[dict(zip(("kind", "start", "end"), span, strict=True)) for span in found] for found in spans], kind)

    return _scanned(docs, text_col, f"`{spans_col}` array<struct<kind:string,start:long,end:long>>", ranks_path, max_chars_per_token, listed)


def mask_secrets(docs: DataFrame, ranks_path: str, text_col: str = "text", max_chars_per_token: float = MAX_CHARS_PER_TOKEN) -> DataFrame:
    """All rows and columns of ``docs``, with each secret of the text replaced by a mask; a null text stays null."""
    def hidden(texts: pa.Array, spans: list) -> pa.Array:
        return pa.array([masked(text, found) if found else text for text, found in zip(texts.to_pylist(), spans, strict=True)], pa.string())

    return _scanned(docs, text_col, f"`{text_col}` string", ranks_path, max_chars_per_token, hidden).select(*(F.col(f"`{name}`") for name in docs.columns))


def _listed(spans: Column) -> Column:
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))))


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets in every document: counts and a digest of those found by pattern, and all spans."""
    found = find_secrets(read_documents(spark, sf_dir), vocabulary_path("byte_bpe_50k.tiktoken"))
    spans = F.col("spans")
    kinds = F.transform(spans, lambda s: s["kind"])
    counts = [F.size(F.array_remove(F.array_compact(kinds), kind)) for kind in KINDS]
    counts = [(F.size(kinds) - others).cast("long").alias(f"n_{kind}") for kind, others in zip(KINDS, counts, strict=True)]
    base = F.sha2(_listed(F.filter(spans, lambda s: s["kind"] != "random")), 256)
    return found.select("doc_id", *counts[:3], base.alias("base_sha256"), _listed(spans).alias("spans"), counts[3])
