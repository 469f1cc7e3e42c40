"""Fast, exact token ids for whole texts with a word-level BPE vocabulary.

Words of natural text repeat, so each distinct white-space separated word goes
through the tokenizers library once and its ids are kept; a batch of texts is
then put together from the kept ids with Arrow's vectorised kernels.

This is exact for a tokenizer that never joins characters across ASCII white
space, which holds for vocabularies that drop white space before merging.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Distinct words kept per Python worker before the memory is started anew.
KEPT_WORDS = 300_000
# One mark after letters is a token of its own, so "word," reuses the ids of "word".
_LETTERS = re.compile(r"[a-zß-öø-ÿ]+")


class WordTokenizer:
    """Encodes Arrow string arrays; keeps the ids of words it has seen."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._closes = bytearray(self._tokenizer.get_vocab_size())
        for piece, k in self._tokenizer.get_vocab().items():
            self._closes[k] = piece.endswith("</w>")
        self._forget()

    def _forget(self) -> None:
        self._index: dict[str, int] = {}
        self._ids = array("I")
        self._ends = array("q", [0])

    def _keep(self, ids) -> int:
        self._ids.extend(ids)
        self._ends.append(len(self._ids))
        return len(self._ends) - 2

    def _of(self, word: str) -> array:
        k = self._index[word]
        return self._ids[self._ends[k]:self._ends[k + 1]]

    def _encode(self, words: list[str]) -> Iterator[tuple[str, list[int]]]:
        """Each word with its ids.

        Words of letters only are encoded many at a time; exactly the last id of
        each of them closes a word, which tells them apart again.
        """
        encode = self._tokenizer.encode_batch_fast
        plain = [word for word in words if _LETTERS.fullmatch(word)]
        groups = [plain[k:k + 64] for k in range(0, len(plain), 64)]
        closes = self._closes
        for group, found in zip(groups, encode([" ".join(g) for g in groups], add_special_tokens=False), strict=True):
            ids, start, at = found.ids, 0, 0
            for end, token in enumerate(ids, 1):
                if closes[token]:
                    yield group[at], ids[start:end]
                    start, at = end, at + 1
        others = [word for word in words if not _LETTERS.fullmatch(word)]
        for word, found in zip(others, encode(others, add_special_tokens=False), strict=True):
            yield word, found.ids

    def _learn(self, words: list[str]) -> None:
        """Encode words not seen before, each core (lower case, without a closing mark) once."""
        index, split, cores = self._index, [], {}
        for word in words:
            # Lower-casing first is safe below U+0100, where no mark can combine with a letter.
            core = word.lower() if word.isascii() or max(word) < "Ā" else word
            mark = ""
            if core[-1] in ".," and _LETTERS.fullmatch(core, 0, len(core) - 1):
                core, mark = core[:-1], core[-1]
                if mark not in index:
                    cores[mark] = None
            if core not in index:
                cores[core] = None
            split.append((word, core, mark))
        for core, ids in self._encode(list(cores)):
            index[core] = self._keep(ids)
        for word, core, mark in split:
            if mark:
                index[word] = self._keep(self._of(core) + self._of(mark))
            else:
                index[word] = index[core]

    def _look_up(self, texts: pa.Array):
        """Word lists of the texts as a dictionary array, where each text starts, and where each distinct word's ids lie."""
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        lists = pc.ascii_split_whitespace(texts)
        words = lists.flatten().dictionary_encode()
        known = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        if len(self._index) > KEPT_WORDS:
            self._forget()
        get = self._index.get
        new = [word for word in known if word and get(word) is None]
        if new:
            self._learn(new)
        # Splitting leaves empty strings at white space on the edges; they have no ids.
        slots = np.fromiter((get(word, -1) for word in known), np.int64, len(known))
        ends = np.frombuffer(self._ends, np.int64)
        starts = np.where(slots >= 0, ends[slots], 0)
        lengths = np.where(slots >= 0, ends[(slots + 1) % len(ends)] - starts, 0)
        bounds = lists.offsets.to_numpy() - lists.offsets[0].as_py()
        return words.indices, bounds, starts, lengths

    @staticmethod
    def _before(indices: pa.Array, lengths: np.ndarray) -> np.ndarray:
        return np.concatenate([[0], np.cumsum(lengths[indices.to_numpy(zero_copy_only=False)])])

    def counts(self, texts: pa.Array) -> np.ndarray:
        """Ids of each text; a null text has none."""
        indices, bounds, _, lengths = self._look_up(texts)
        return np.diff(self._before(indices, lengths)[bounds])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of all texts in one uint32 array, and where each text starts (one entry more than texts).

        A null text has no ids.
        """
        indices, bounds, starts, lengths = self._look_up(texts)
        # The batch's own vocabulary as a list column, from which the texts are gathered.
        ends = np.concatenate([[0], np.cumsum(lengths)])
        kept = np.frombuffer(self._ids or array("I", [0]), np.uint32)
        own = kept[np.arange(ends[-1]) - np.repeat(ends[:-1] - starts, lengths)]
        pieces = pa.LargeListArray.from_arrays(pa.array(ends), pa.array(own))
        ids = pieces.take(indices).flatten().to_numpy(zero_copy_only=False)
        return ids, self._before(indices, lengths)[bounds]


@lru_cache(maxsize=2)
def word_tokenizer(path: str) -> WordTokenizer:
    """The tokenizer of ``path``, kept for all tasks of a Python worker."""
    return WordTokenizer(path)


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, by default the folder TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
