"""Byte-pair encoding and decoding of whole texts, cut where no token can reach across.

Most pairs of neighbouring bytes occur inside no token of a vocabulary. Between
two such bytes a text can be cut for certain: no merge joins them, so the pieces
on both sides are encoded independently and their ids put one after another.
Texts fall into short fragments that recur very often, and a worker encodes each
distinct fragment once. Within fragments, the same pairs keep the merges apart.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowguard.llm.exchange import bound_batches
from rowguard.llm.hashing import slices
from rowguard.llm.ragged import starts, take

_NEVER = np.iinfo(np.int64).max
_ONE_WORD = re.compile(rb" ?[A-Za-z]+")
# White space beyond ASCII, which is told by the last two bytes of these characters.
_WIDE_SPACES = [0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in byte-level vocabularies, as {letter: byte}.

    Printable bytes of Latin-1 stand for themselves; the others follow from U+0100 on.
    """
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = sorted(set(range(256)) - set(shown))
    return {chr(b): b for b in shown} | {chr(0x100 + k): b for k, b in enumerate(hidden)}


class BytePairs:
    """A byte-level vocabulary of the tokenizers library, read from its file.

    ``max_fragments`` bounds the fragments remembered between calls.
    """

    def __init__(self, path: str, max_fragments: int = 300_000):
        from tokenizers import Tokenizer

        with open(path, encoding="utf-8") as file:
            model = json.load(file)
        letters = byte_letters()
        spelled = lambda token: bytes(map(letters.__getitem__, token))
        vocabulary = model["model"]["vocab"]
        self.special = {t["content"].encode(): t["id"] for t in model["added_tokens"]}
        self.pre_tokenizer = Tokenizer.from_file(path).pre_tokenizer
        tokens = {i: spelled(t) for t, i in vocabulary.items() if t.encode() not in self.special}
        tokens |= {i: t for t, i in self.special.items()}
        self.n_ids = max(tokens) + 1
        # Ids without a token stand for nothing, and so does the entry after the last.
        self.tokens = pa.array([tokens.get(i, b"") for i in range(self.n_ids + 1)], pa.large_binary())
        self.byte_ids = np.zeros(256, np.int64)
        for letter, byte in letters.items():
            self.byte_ids[byte] = vocabulary[letter]
        merges = [m if isinstance(m, list) else m.split(" ") for m in model["model"]["merges"]]
        keys = np.array([vocabulary[a] << 32 | vocabulary[b] for a, b in merges], np.int64)
        order = np.argsort(keys, kind="stable")
        self.merge_keys, self.merge_ranks = np.append(keys[order], -1), np.append(order, _NEVER)
        self.merged = np.array([vocabulary[a + b] for a, b in merges], np.int64)
        self._find_cuts([t for t in tokens.values() if t not in self.special])
        self.max_fragments = max_fragments
        self._forget()

    def _find_cuts(self, tokens: list[bytes]) -> None:
        """Mark the byte pairs that no token holds, and those where a whole text can be cut.

        The pre-tokenizer looks ahead from white space to what follows it, and
        takes an apostrophe and a letter after it for a word's ending unless
        punctuation precedes them. Texts are not cut there, nor within a character.
        """
        flat = np.frombuffer(b"".join(tokens), np.uint8).astype(np.int64)
        within = np.ones(len(flat), bool)
        within[np.cumsum([len(t) for t in tokens]) - 1] = False
        at = np.flatnonzero(within)
        self.apart = np.ones((256, 256), bool)
        self.apart[flat[at], flat[at + 1]] = False
        self.cuts = self.apart.copy()
        self.cuts[[*range(0x09, 0x0E), 0x20]] = False
        self.cuts[:, ord("'")] = False
        self.cuts[:, 0x80:0xC0] = False
        self.apart, self.cuts = self.apart.ravel(), self.cuts.ravel()
        self.wide_space = np.zeros(1 << 16, bool)
        for space in _WIDE_SPACES:
            self.wide_space[int.from_bytes(chr(space).encode()[-2:], "big")] = True

    def _forget(self) -> None:
        self.rows: dict[bytes, int] = {}
        self.ids, self.ends = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def _ranks(self, symbols: np.ndarray, piece: np.ndarray, at: np.ndarray) -> np.ndarray:
        """When the pair that begins at each of these positions was learned, if it was and lies within a piece."""
        after = np.minimum(at + 1, len(symbols) - 1)
        keys = symbols[at] << 32 | symbols[after]
        place = np.searchsorted(self.merge_keys[:-1], keys)
        known = (self.merge_keys[place] == keys) & (piece[at] == piece[after]) & (after > at)
        return np.where(known, self.merge_ranks[place], _NEVER)

    def merge(self, symbols: np.ndarray, piece: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(ids, piece) after all merges; ``piece`` numbers, in rising order, the piece of each symbol.

        All pieces are worked on together. In each step every piece merges all
        occurrences of the pair that was learned first. Pairs that arise from a
        merge were learned later, so this is what one merge at a time gives.
        """
        done = []
        rank = self._ranks(symbols, piece, np.arange(len(symbols)))
        while len(symbols):
            begin = np.flatnonzero(np.append(True, piece[1:] != piece[:-1]))
            first = np.repeat(np.minimum.reduceat(rank, begin), np.diff(np.append(begin, len(piece))))
            over = first == _NEVER
            done.append((symbols[over], piece[over]))
            # Where a pair of equal symbols overlaps itself, every second occurrence from the left counts.
            hit = (rank == first) & ~over
            index = np.arange(len(hit))
            run = np.maximum.accumulate(np.where(hit & ~np.append(False, hit[:-1]), index, 0))
            hit &= (index - run) % 2 == 0
            symbols[hit] = self.merged[rank[hit]]
            stays = ~over & ~np.append(False, hit[:-1])
            symbols, piece, rank, hit = symbols[stays], piece[stays], rank[stays], np.flatnonzero(hit[stays])
            for changed in (hit, hit[hit > 0] - 1):
                rank[changed] = self._ranks(symbols, piece, changed)
        if not done:
            return symbols, piece
        symbols, piece = (np.concatenate(x) for x in zip(*done, strict=True))
        order = np.argsort(piece, kind="stable")
        return symbols[order], piece[order]

    def _encode_fragments(self, fragments: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """(ids, offsets) of fragments without special tokens."""
        lengths: list[int] = []
        for fragment in fragments:
            if _ONE_WORD.fullmatch(fragment):
                lengths.append(len(fragment))
            else:
                lengths += [len(word) for word, _ in self.pre_tokenizer.pre_tokenize_str(fragment.decode())]
        data = np.frombuffer(b"".join(fragments), np.uint8)
        fresh = np.append(True, self.apart[data[:-1].astype(np.uint16) << 8 | data[1:]])
        fresh[starts(np.array(lengths, np.int64))[:-1]] = True
        piece = np.cumsum(fresh) - 1
        ids, piece = self.merge(self.byte_ids[data], piece)
        edges = starts(np.array([len(f) for f in fragments], np.int64))
        first_piece = np.append(np.cumsum(fresh)[edges[:-1]] - 1, len(data))
        return ids.astype(np.uint32), np.searchsorted(piece, first_piece)

    def _lookup(self, fragments: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """(ids, offsets) of distinct fragments, from memory where they have been met before."""
        if len(self.rows) > self.max_fragments:
            self._forget()
        new = [f for f in fragments if f not in self.rows]
        if new:
            plain = [f for f in new if f not in self.special]
            special = [f for f in new if f in self.special]
            ids, offsets = self._encode_fragments(plain) if plain else (np.zeros(0, np.uint32), np.zeros(1, np.int64))
            ids = np.concatenate([self.ids, ids, np.array([self.special[f] for f in special], np.uint32)])
            ends = np.concatenate([self.ends, self.ends[-1] + offsets[1:]])
            self.ids, self.ends = ids, np.concatenate([ends, ends[-1] + 1 + np.arange(len(special))])
            self.rows.update(zip(plain + special, range(len(self.rows), len(self.rows) + len(new)), strict=True))
        return take(self.ids, self.ends, np.fromiter(map(self.rows.__getitem__, fragments), np.int64, len(fragments)))

    def _special_spans(self, data: np.ndarray, edges: np.ndarray) -> Iterator[tuple[int, int]]:
        """(begin, end) of the special tokens written out in the texts."""
        if self.special:
            longest_first = sorted(self.special, key=len, reverse=True)
            for found in re.finditer(b"|".join(map(re.escape, longest_first)), data):
                begin, end = found.span()
                if np.searchsorted(edges, begin, side="right") == np.searchsorted(edges, end, side="left"):
                    yield begin, end

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(ids, offsets) of the texts; null counts as empty."""
        texts = pc.fill_null(texts, "").cast(pa.large_string())
        edges = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
        data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[edges[0] : edges[-1]]
        edges = edges - edges[0]
        if not len(data):
            return np.zeros(0, np.uint32), np.zeros(len(texts) + 1, np.int64)
        pairs = data[:-1].astype(np.uint16) << 8 | data[1:]
        fresh = np.zeros(len(data) + 1, bool)
        cut = np.flatnonzero(self.cuts[pairs])
        fresh[cut[~self.wide_space[pairs[np.maximum(cut, 1) - 1]]] + 1] = True
        fresh[edges] = True
        for begin, end in self._special_spans(data, edges):
            fresh[begin:end] = False
            fresh[[begin, end]] = True
        begin = np.flatnonzero(fresh[:-1])
        offsets = pa.py_buffer(np.append(begin, len(data)))
        fragments = pa.Array.from_buffers(pa.large_binary(), len(begin), [None, offsets, pa.py_buffer(np.ascontiguousarray(data))])
        distinct = fragments.dictionary_encode()
        ids, ends = self._lookup(distinct.dictionary.to_pylist())
        ids, ends = take(ids, ends, distinct.indices.to_numpy().astype(np.int64))
        return ids, ends[np.searchsorted(begin, edges)]

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """The texts that rows of ids stand for.

        Ids outside the vocabulary stand for nothing. Bytes that are no valid
        UTF-8 become U+FFFD.
        """
        known = (ids >= 0) & (ids < self.n_ids)
        spelled = self.tokens.take(pa.array(np.where(known, ids, self.n_ids)))
        edges = np.frombuffer(spelled.buffers()[1], np.int64)[: len(ids) + 1][offsets] if len(ids) else np.zeros(len(offsets), np.int64)
        buffers = [None, pa.py_buffer(np.ascontiguousarray(edges)), spelled.buffers()[2] or pa.py_buffer(b"")]
        texts = pa.Array.from_buffers(pa.large_string(), len(offsets) - 1, buffers)
        try:
            texts.validate(full=True)
        except pa.ArrowInvalid:
            return pa.array([t.as_py().decode(errors="replace") for t in texts.view(pa.large_binary())], pa.large_string())
        return texts


@lru_cache(maxsize=2)
def byte_pairs(path: str) -> BytePairs:
    """The worker's copy of a vocabulary."""
    return BytePairs(path)


def _encode(batches: Iterator[pa.RecordBatch], path: str) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, 1, rows=1 << 16):
            ids, offsets = byte_pairs(path).encode(part.column(1))
            lists = pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(ids.astype(np.int32)))
            yield pa.RecordBatch.from_arrays([part.column(0), lists], ["doc_id", "token_ids"])


def encode_texts(docs: DataFrame, vocabulary: str) -> DataFrame:
    """(doc_id, token_ids) of every row: the ids that the tokenizers library gives its whole ``text``.

    ``vocabulary`` is the path of a byte-level byte-pair file of that library,
    which every executor can open. Special tokens written out in a text get
    their ids, none are added. A null text counts as empty and gives an empty
    list; repeated rows stay; other columns are left out.
    """
    bound_batches(docs.sparkSession)
    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(partial(_encode, path=vocabulary), "doc_id bigint, token_ids array<int>")


def _decode(batches: Iterator[pa.RecordBatch], path: str) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lists = batch.column(1)
        lengths = pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False).astype(np.int64)
        ids = lists.flatten().fill_null(-1).to_numpy(zero_copy_only=False)
        texts = byte_pairs(path).decode(ids, starts(lengths))
        yield pa.RecordBatch.from_arrays([*batch.columns, texts.cast(pa.string())], [*batch.schema.names, "text"])


def decode_tokens(encoded: DataFrame, vocabulary: str) -> DataFrame:
    """(doc_id, token_ids, text) of every row; special tokens are written out.

    A null list or id counts as none.
    """
    rows = encoded.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("token_ids").cast("array<int>").alias("token_ids"))
    return rows.mapInArrow(partial(_decode, path=vocabulary), "doc_id bigint, token_ids array<int>, text string")
