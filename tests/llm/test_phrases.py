"""Collocations against a count of all phrases in plain Python. All texts are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from bomwise.llm.phrases import collocations

DOCS = "doc_id long, lang string, text string, n string, block int"


def plain_collocations(rows, min_count, top):
    counts, totals = {}, Counter()
    for _, lang, text, *_ in rows:
        lang = lang if lang is not None else "und"
        lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for k in range(1, 5):
                for i in range(len(words) - k + 1):
                    counts.setdefault(lang, Counter())[tuple(words[i:i + k])] += 1
    out = []
    for lang, f in counts.items():
        found = []
        frequent = {p: a for p, a in f.items() if len(p) > 1 and a >= min_count}
        covering = {}
        for longer, a in frequent.items():
            for k in range(2, len(longer)):
                for i in range(len(longer) - k + 1):
                    covering[longer[i:i + k]] = max(a, covering.get(longer[i:i + k], 0))
        for p, a in frequent.items():
            if 100 * covering.get(p, 0) >= 80 * a:
                continue
            score, _, left, right = min((2000000 * a // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            found.append((" ".join(p), a, left, right, totals[lang], score))
        found.sort(key=lambda r: (-r[5], -r[1], r[0].encode()))
        out += [(lang, rank, *row) for rank, row in enumerate(found[:top], 1)]
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    rnd = random.Random(5)
    words = ["the", "of", "New", "york", "É", "é", "a", "B", "x y", "\x00", "\x1c", "日本"]
    marks = [" ", "  ", "\t", ". ", ",", "\n", " ; ", "\x0b", "\r\n"]
    out = []
    for k in range(300):
        text = "".join(rnd.choice(words) + rnd.choices(marks, [30, 2, 2, 3, 2, 1, 1, 1, 1])[0] for _ in range(rnd.choice([0, 3, 40])))
        out.append((k, rnd.choice(["en", "en", "de", None]), rnd.choice(["", "New York City Hall ", "a a a a a "]) + text, "n", 1))
    return [*out, *out[:5], (None, "en", None, None, None), (1, "fr", "", "n", 1), (2, "en", "once upon a time " * 3000, "n", 1)]


@pytest.mark.parametrize(("block_bytes", "top"), [(12 << 20, 2000), (700, 15)])
def test_collocations_equal_plain_count(spark, rows, block_bytes, top):
    found = collocations(spark.createDataFrame(rows, DOCS), min_count=5, top=top, block_bytes=block_bytes).collect()
    assert sorted(tuple(r) for r in found) == plain_collocations(rows, 5, top)


def test_texts_without_frequent_phrases(spark):
    assert collocations(spark.createDataFrame([], DOCS)).collect() == []
    assert collocations(spark.createDataFrame([(1, "en", "a few words", "", 1)], DOCS)).collect() == []
