from __future__ import annotations

import numpy as np
from tokenizers import Tokenizer

from rowguard.llm.encoder import vocabulary_path
from rowguard.llm.packing import _Placer, fullest, pack_documents
from rowguard.llm.token_files import Block, build_grammar, expansions, read_token_files, write_token_files
from rowguard.llm.ragged import take
from rowguard.session import new_state_dir


def _ids(name, text, end):
    return [*Tokenizer.from_file(vocabulary_path(name)).encode(text or "", add_special_tokens=False).ids, end]


def test_token_files_give_back_the_ids_of_the_library(spark, docs, doc_rows):
    folder = new_state_dir(spark, "test")
    write_token_files(docs, folder, vocabulary_path("byte_bpe_50k.json"), block_tokens=5000)
    got = sorted(read_token_files(spark, folder).collect(), key=lambda r: r.start)
    rows = sorted(doc_rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] is not None, (r[1] or "").encode()))
    start = 0
    for row, want in zip(got, rows, strict=True):
        ids = _ids("byte_bpe_50k.json", want[1], 0)
        assert (row.doc_id, row.start, row.n_tokens) == (want[0], start, len(ids))
        assert np.frombuffer(row.token_ids, np.uint32).tolist() == ids
        start += len(ids)


def test_any_range_of_a_block_can_be_read(spark, docs):
    folder = new_state_dir(spark, "test")
    write_token_files(docs, folder, vocabulary_path("byte_bpe_50k.json"))
    for row in spark.read.parquet(folder).collect():
        block = Block(row.asDict())
        ids = block.ids()
        for start in range(0, len(ids), 997):
            assert (block.read(start, 100) == ids[start : start + 100]).all()


def test_grammar_ends_without_frequent_pairs():
    rng = np.random.default_rng(2)
    passage = rng.integers(0, 9000, 700)
    texts = [np.zeros(3000), np.tile([1, 2, 3], 900), np.tile(np.append(passage, 9001), 20), rng.integers(0, 40, 30_000), np.zeros(1), np.zeros(0)]
    for ids in texts:
        symbols, rules, n_terminals = build_grammar(ids.astype(np.uint32))
        assert (take(*expansions(rules, n_terminals), symbols.astype(np.int64))[0] == ids).all()
        pairs = symbols[:-1].astype(np.int64) << 32 | symbols[1:]
        assert np.unique(pairs, return_counts=True)[1].max(initial=0) < 8


def test_packing_places_each_id_once_without_gaps(docs, doc_rows):
    pieces = pack_documents(docs, vocabulary_path("word_bpe_49k.json"), capacity=256, buffer_tokens=2000).collect()
    sequences, texts = {}, {}
    for p in pieces:
        assert len(p.token_ids) == 4 * p.length > 0
        sequences.setdefault(p.sequence_id, []).append((p.offset, p.length))
        texts.setdefault(p.doc_id, []).append((p.doc_tokens, p.start, np.frombuffer(p.token_ids, np.uint32).tolist()))
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at == 256 or at & (at - 1) == 0
    assert sum(p.length for p in pieces) == sum(len(_ids("word_bpe_49k.json", r[1], 2)) for r in doc_rows)
    by_id = {r[0]: r[1] for r in doc_rows}
    for doc_id in (0, 50, 61, 110):
        assert sum((ids for _, _, ids in sorted(texts[doc_id])), []) == _ids("word_bpe_49k.json", by_id[doc_id], 2)


def test_fullest_multiset():
    assert sum(k * n for k, n in fullest({7: 1, 5: 2, 3: 1}, 12).items()) == 12
    assert fullest({9: 1, 4: 3}, 10) == {9: 1}
    assert fullest({4: 9}, 16) == {4: 4}


def test_lengths_without_exact_fit_leave_other_documents_whole():
    sizes = np.array([9] * 12 + [5] * 6 + [7, 3])
    placer = _Placer(10, 0)
    assert {n for _, _, n in placer.pack(sizes, 200)} == {9}
    assert len(placer.placed) == 8
    placer = _Placer(10, 0)
    assert sum(n for _, _, n in placer.pack(sizes, 50)) <= 50
    placer = _Placer(10, 0)
    assert placer.pack(sizes, 0) == []
    assert sum(p[2] for p in placer.placed) == sizes.sum()
    parts = np.bincount([p[0] for p in placer.placed])
    assert (parts[12:] == 1).all() and (parts[:12] > 1).sum() <= 2


def test_no_documents(spark, no_docs):
    folder = new_state_dir(spark, "test")
    write_token_files(no_docs, folder, vocabulary_path("byte_bpe_50k.json"))
    assert read_token_files(spark, folder).count() == 0
    assert pack_documents(no_docs, vocabulary_path("word_bpe_49k.json")).count() == 0
