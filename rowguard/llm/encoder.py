"""Whole texts to token ids with a public vocabulary, encoding each distinct word once.

Byte-pair vocabularies never merge across the space before a word, so a text
can be cut there: every distinct word of a batch is encoded by the tokenizers
library once, kept for later batches of the same worker, and the ids of the
texts are gathered from those of their words. Texts with neighbouring white
space, where the cut could matter, are encoded whole.
"""

from __future__ import annotations

import os
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rowguard.llm.ragged import starts, take

# Two neighbouring characters that some tokenizer may treat as white space.
_WIDE_SPACE = r"[\s\x0b\x1c-\x1f\x85\p{Z}\x{200b}\x{feff}]{2}"
# A word with closing punctuation; a vocabulary's pre-tokenizer always cuts between the two.
_CLOSED_WORD = r"(?s)^(?P<word>.*[A-Za-z0-9À-ÖØ-öø-ÿ])(?P<close>[.,]+)$"


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class WordEncoder:
    """Encodes columns of texts; ``max_words`` bounds the words remembered between calls."""

    def __init__(self, path: str, max_words: int = 600_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.max_words = max_words
        self._forget()

    def _forget(self) -> None:
        self.rows: dict[str, int] = {}
        self.ids, self.ends = [], [np.zeros(1, np.int64)]

    def _ids(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found = [e.ids for e in self.tokenizer.encode_batch(texts, add_special_tokens=False)]
        lengths = np.fromiter(map(len, found), np.int64, len(found))
        return np.fromiter(chain.from_iterable(found), np.uint32, int(lengths.sum())), starts(lengths)

    def _lookup(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of distinct words, from memory where they have been met before."""
        if len(self.rows) > self.max_words:
            self._forget()
        rows = self.rows
        new = [w for w in words if w not in rows]
        for k in range(0, len(new), 20_000):
            part = new[k : k + 20_000]
            ids, offsets = self._ids(part)
            rows.update(zip(part, range(len(rows), len(rows) + len(part)), strict=True))
            self.ids.append(ids)
            self.ends.append(offsets[1:] + self.ends[-1][-1])
        if len(self.ends) > 1:
            self.ids = [np.concatenate(self.ids)]
            self.ends = [np.concatenate(self.ends)]
        if not self.ids:
            return np.zeros(0, np.uint32), np.zeros(1, np.int64)
        return take(self.ids[0], self.ends[0], np.fromiter(map(rows.__getitem__, words), np.int64, len(words)))

    def _pieces(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of distinct pieces; closing punctuation is looked up on its own."""
        parts = pc.extract_regex(words, _CLOSED_WORD)
        word = pc.coalesce(pc.struct_field(parts, "word"), words)
        close = pc.fill_null(pc.struct_field(parts, "close"), "")
        both = pa.concat_arrays([word.cast(pa.large_string()), close.cast(pa.large_string())]).dictionary_encode()
        ids, offsets = self._lookup(both.dictionary.to_numpy(zero_copy_only=False).tolist())
        code = both.indices.to_numpy()
        order = np.stack([code[: len(words)], code[len(words) :]], axis=1).ravel().astype(np.int64)
        ids, offsets = take(ids, offsets, order)
        return ids, offsets[::2]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(ids, offsets) of the texts; null counts as empty."""
        texts = pc.fill_null(texts, "").cast(pa.large_string())
        if not len(texts):
            return np.zeros(0, np.uint32), np.zeros(1, np.int64)
        whole = pc.match_substring_regex(texts, _WIDE_SPACE)
        lines = pc.replace_substring(pc.if_else(whole, "", texts), "\n", " \n")
        split = pc.split_pattern(lines, " ")
        offsets = split.offsets.to_numpy().astype(np.int64)
        words = split.flatten().dictionary_encode()
        code = words.indices.to_numpy().astype(np.int64)
        first = offsets[:-1] - offsets[0]
        spelled = words.dictionary
        # Every piece but a text's first begins with the space, or the line end, before it.
        after = pc.if_else(pc.starts_with(spelled, "\n"), spelled, pc.replace_substring_regex(spelled, r"^", " ", max_replacements=1))
        tables = [self._pieces(after), self._pieces(spelled.take(pa.array(code[first])))]
        code[first] = len(spelled) + np.arange(len(texts))
        odd = np.flatnonzero(whole.to_numpy(zero_copy_only=False))
        if len(odd):
            tables.append(self._ids(texts.take(pa.array(odd)).to_pylist()))
            code[first[odd]] = len(spelled) + len(texts) + np.arange(len(odd))
        lengths = np.concatenate([np.diff(o) for _, o in tables])
        ids, ends = take(np.concatenate([i for i, _ in tables]), starts(lengths), code)
        return ids, ends[np.append(first, len(code))]


@lru_cache(maxsize=2)
def encoder(path: str) -> WordEncoder:
    """The worker's encoder for a vocabulary file."""
    return WordEncoder(path)


def with_end(ids: np.ndarray, offsets: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """The same texts with ``end_id`` after each."""
    out = np.full(len(ids) + len(offsets) - 1, end_id, np.uint32)
    doc = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    out[np.arange(len(ids)) + doc] = ids
    return out, offsets + np.arange(len(offsets))
