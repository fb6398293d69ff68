"""Token ids of whole texts in compressed files that can be read from any position.

A file row holds a block of about a million token ids as a Re-Pair grammar:
frequent neighbouring pairs are replaced by new symbols again and again, so a
block is a short sequence of symbols, the two symbols behind each new one, and
the number of tokens each stands for. Those numbers let a reader find and
expand only the symbols that cover the tokens it wants.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowguard.llm.byte_pairs import byte_pairs
from rowguard.llm.encoder import with_end
from rowguard.llm.exchange import bound_batches
from rowguard.llm.ragged import binary_column, starts, take

BLOCK_TOKENS = 1 << 20
FILE_COLUMNS = (
    "part int, block int, part_start bigint, n_tokens bigint, doc_ids binary, doc_known binary, doc_tokens binary, "
    "n_terminals bigint, rules binary, rule_tokens binary, symbols binary"
)


def build_grammar(ids: np.ndarray, min_uses: int = 8) -> tuple[np.ndarray, np.ndarray, int]:
    """(symbols, rules, n_terminals) of a Re-Pair grammar of ``ids``.

    Symbols below ``n_terminals`` are token ids; symbol ``n_terminals + r``
    stands for the two symbols in ``rules[r]``. Each pass replaces the pairs
    that occur ``min_uses`` times or more, until none is that frequent. After the
    first pass only positions next to a replacement, or whose frequent pair was
    not replaced, are looked at: no other pair can be frequent.
    """
    n_terminals = int(ids.max(initial=0)) + 1
    symbols, rules = ids.astype(np.uint32), [np.zeros((0, 2), np.uint32)]
    n_symbols, bits = n_terminals, 17
    slot = lambda keys: ((keys * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - bits)).astype(np.int64)
    at = np.arange(max(len(symbols) - 1, 0))
    while True:
        pairs = (symbols[at].astype(np.uint64) << np.uint64(32)) | symbols[at + 1]
        ordered = np.sort(pairs)
        edges = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1]))
        counts = np.diff(np.append(edges, len(ordered)))
        often = np.flatnonzero(counts >= min_uses)
        if not len(often):
            return symbols, np.concatenate(rules), n_terminals
        often = often[np.argsort(counts[often], kind="stable")]
        chosen = ordered[edges[often]]
        # Rank of the pair at each position through a hash table. Pairs that lose their slot to another wait for a later pass.
        table = np.zeros(1 << bits, np.int32)
        own = slot(chosen)
        table[own] = np.arange(len(chosen))
        shared = np.zeros(1 << bits, bool)
        shared[own[table[own] != np.arange(len(chosen))]] = True
        place = slot(pairs)
        rank = table[place]
        rank[chosen[rank] != pairs] = -1
        waits = shared[place] | (rank >= 0)
        at, place, rank = at[waits], place[waits], rank[waits]
        # Of overlapping pairs the more frequent one is replaced, of a pair that overlaps itself every second occurrence.
        gap = at[1:] != at[:-1] + 1
        before, after = np.append(-1, rank[:-1]), np.append(rank[1:], -1)
        before[1:][gap] = -1
        after[:-1][gap] = -1
        index = np.arange(len(rank))
        run = np.maximum.accumulate(np.where(rank != before, index, 0))
        pick = np.flatnonzero((rank >= 0) & (rank >= before) & (rank >= after) & ((index - run) % 2 == 0))
        uses = np.bincount(rank[pick], minlength=len(chosen))
        kept = np.flatnonzero(uses >= (min_uses + 1) // 2)
        number = np.full(len(chosen), -1, np.int64)
        number[kept] = n_symbols + np.arange(len(kept))
        new = number[rank[pick]]
        here, new = at[pick][new >= 0], new[new >= 0]
        symbols[here] = new
        open_, stays = np.zeros(len(symbols), bool), np.ones(len(symbols), bool)
        open_[at] = open_[here] = open_[here - 1] = True
        stays[here + 1] = False
        symbols, open_ = symbols[stays], open_[stays]
        at = np.flatnonzero(open_[:-1])
        rules.append(np.stack([chosen[kept] >> np.uint64(32), chosen[kept] & np.uint64(0xFFFFFFFF)], 1).astype(np.uint32))
        n_symbols += len(kept)


def expansions(rules: np.ndarray, n_terminals: int) -> tuple[np.ndarray, np.ndarray]:
    """(ids, offsets) of what every symbol stands for, the token ids themselves included."""
    ids, offsets = np.arange(n_terminals, dtype=np.uint32), np.arange(n_terminals + 1)
    newest = rules.max(axis=1, initial=0)
    done = 0
    while done < len(rules):
        # The rules up to the first that needs one which is not expanded yet.
        waits = np.flatnonzero(newest[done:] >= n_terminals + done)
        end = done + int(waits[0]) if len(waits) else len(rules)
        more, ends = take(ids, offsets, rules[done:end].ravel().astype(np.int64))
        ids, offsets = np.concatenate([ids, more]), np.concatenate([offsets, offsets[-1] + ends[2::2]])
        done = end
    return ids, offsets


class Block:
    """One row of a token file."""

    def __init__(self, row: dict):
        self.rules = np.frombuffer(row["rules"], np.uint32).reshape(-1, 2)
        self.symbols = np.frombuffer(row["symbols"], np.uint32).astype(np.int64)
        self.n_terminals = row["n_terminals"]
        self.rule_tokens = np.frombuffer(row["rule_tokens"], np.uint32)
        self.doc_offsets = starts(np.frombuffer(row["doc_tokens"], np.int64))

    def ids(self) -> np.ndarray:
        """All token ids of the block."""
        return take(*expansions(self.rules, self.n_terminals), self.symbols)[0]

    def read(self, start: int, length: int) -> np.ndarray:
        """``length`` token ids from position ``start`` on, expanding only the symbols that cover them."""
        sizes = np.concatenate([np.ones(self.n_terminals, np.int64), self.rule_tokens])
        ends = np.cumsum(sizes[self.symbols])
        first, last = np.searchsorted(ends, [start, start + length - 1], side="right")
        out, stack = [], list(self.symbols[first : last + 1][::-1])
        while stack:
            s = stack.pop()
            if s < self.n_terminals:
                out.append(s)
            else:
                left, right = self.rules[s - self.n_terminals].astype(np.int64)
                stack += [right, left]
        skip = start - (int(ends[first - 1]) if first else 0)
        return np.array(out[skip : skip + length], np.uint32)


def _file_rows(batches: Iterator[pa.RecordBatch], path: str, end_id: int, block_tokens: int) -> Iterator[pa.RecordBatch]:
    from pyspark import TaskContext

    part, block, written = TaskContext.get().partitionId(), 0, 0
    for batch in batches:
        ids, offsets = with_end(*byte_pairs(path).encode(batch.column(1)), end_id)
        doc_ids = batch.column(0)
        known = doc_ids.is_valid().to_numpy(zero_copy_only=False)
        numbers = doc_ids.fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
        first = 0
        while first < len(numbers):
            end = max(first + 1, int(np.searchsorted(offsets, offsets[first] + block_tokens, side="right")) - 1)
            symbols, rules, n_terminals = build_grammar(ids[offsets[first] : offsets[end]])
            rule_tokens = np.diff(expansions(rules, n_terminals)[1])[n_terminals:].astype(np.uint32)
            n_tokens = int(offsets[end] - offsets[first])
            row = {
                "part": part, "block": block, "part_start": written, "n_tokens": n_tokens,
                "doc_ids": numbers[first:end].tobytes(), "doc_known": known[first:end].tobytes(),
                "doc_tokens": np.diff(offsets[first : end + 1]).tobytes(), "n_terminals": n_terminals,
                "rules": rules.tobytes(), "rule_tokens": rule_tokens.tobytes(), "symbols": symbols.tobytes(),
            }
            yield pa.RecordBatch.from_pylist([row], _ROW_TYPE)
            first, block, written = end, block + 1, written + n_tokens


_ROW_TYPE = pa.schema(
    [("part", pa.int32()), ("block", pa.int32()), ("part_start", pa.int64()), ("n_tokens", pa.int64())]
    + [(c, pa.binary()) for c in ("doc_ids", "doc_known", "doc_tokens")]
    + [("n_terminals", pa.int64())]
    + [(c, pa.binary()) for c in ("rules", "rule_tokens", "symbols")]
)


def write_token_files(
    docs: DataFrame, folder: str, vocabulary: str, end_id: int = 0, block_tokens: int = BLOCK_TOKENS
) -> None:
    """Encode ``text`` of every row and write the ids to a new ``folder`` in ascending ``doc_id`` order.

    Each text, null counting as empty, is followed by ``end_id``. Rows
    without a ``doc_id`` come first, rows with the same one in the order of
    their texts; other columns are left out. ``vocabulary`` is the path of a
    byte-level byte-pair file of the tokenizers library, which every executor can open.
    """
    bound_batches(docs.sparkSession)
    rows = partial(_file_rows, path=vocabulary, end_id=end_id, block_tokens=block_tokens)
    (
        docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
        .mapInArrow(rows, FILE_COLUMNS)
        .write.option("compression", "zstd")
        .parquet(folder)
    )


def _documents(batches: Iterator[pa.RecordBatch], part_starts: dict[int, int]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            block = Block(row)
            known = np.frombuffer(row["doc_known"], bool)
            start = part_starts[row["part"]] + row["part_start"]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.frombuffer(row["doc_ids"], np.int64), mask=~known),
                    pa.array(start + block.doc_offsets[:-1]),
                    pa.array(np.diff(block.doc_offsets)),
                    binary_column(block.ids(), block.doc_offsets).cast(pa.binary()),
                ],
                ["doc_id", "start", "n_tokens", "token_ids"],
            )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of a folder of token files.

    ``start`` counts the ids of all documents before one; ``token_ids`` holds
    its ids as little-endian unsigned 32-bit integers. The driver adds up one
    number for each file.
    """
    files = spark.read.schema(FILE_COLUMNS).parquet(folder)
    totals = sorted((r.part, r.n) for r in files.groupBy("part").agg(F.sum("n_tokens").alias("n")).collect())
    part_starts = dict(zip([p for p, _ in totals], starts(np.array([n for _, n in totals], np.int64)).tolist(), strict=False))
    return files.mapInArrow(
        partial(_documents, part_starts=part_starts), "doc_id bigint, start bigint, n_tokens bigint, token_ids binary"
    )
