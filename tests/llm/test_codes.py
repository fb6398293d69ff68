"""Vector codes, byte-pair tokens and rearranged texts against plain versions of each."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rowguard.llm.byte_pairs import BytePairs, decode_tokens, encode_texts
from rowguard.llm.encoder import vocabulary_path
from rowguard.llm.fill_in_middle import fill_in_middle, restored, unit_ends
from rowguard.llm.vector_codes import Codebook, compress_vectors, decode_vectors, with_label_total

VOCABULARY = "byte_bpe_50k.json"


def _compressed(rows, parts, entries, rounds, scale):
    """{(vec_id, label): (code, error)} and the final entries, by comparing all parts with all entries."""
    kept = [(i, lab, [math.floor(scale * x) for x in v]) for i, v, lab in rows if v and None not in v and all(map(math.isfinite, v))]
    kept.sort(key=lambda r: (r[0] is None, r[0] or 0, r[2]))
    width = len(kept[0][2]) // parts
    cut = lambda v, p: v[p * width : (p + 1) * width]
    books = [[cut(v, p) for _, _, v in kept[:entries]] for p in range(parts)]
    near = lambda part, book: min((sum((a - b) ** 2 for a, b in zip(part, e, strict=True)), k) for k, e in enumerate(book))
    for _ in range(rounds):
        for p, book in enumerate(books):
            groups = {}
            for _, _, v in kept:
                groups.setdefault(near(cut(v, p), book)[1], []).append(cut(v, p))
            for k, own in groups.items():
                book[k] = [sum(x) // len(own) for x in zip(*own, strict=True)]
    found = []
    for i, lab, v in kept:
        best = [near(cut(v, p), books[p]) for p in range(parts)]
        found.append((i, lab, bytes(k for _, k in best), sum(d for d, _ in best)))
    return found, books


def test_vector_codes_match_comparing_all_entries(spark):
    rng = random.Random(11)
    rows = [(k, [float(rng.randrange(-9, 9)) / 8 for _ in range(8)], rng.choice([0, 0, 1, None])) for k in range(300)]
    rows += [(7, rows[7][1], 5), (7, rows[9][1], 0), (None, rows[1][1], 1), (400, None, 0), (401, [math.nan] * 8, 0)]
    rows += [(402, [None] * 8, 0), (403, [], 0), (404, [math.inf] + [0.0] * 7, 0)]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, label int").repartition(4)
    codes, books = compress_vectors(table, n_parts=4, n_entries=16, rounds=6, scale=4.0)
    found, entries = _compressed(rows, 4, 16, 6, 4.0)
    assert [b.entries.tolist() for b in books] == entries
    totals = Counter()
    for _, lab, _, error in found:
        totals[lab] += error
    for share in (1, 3, 1000):
        got = Counter((r.vec_id, r.label, bytes(r.code), r.error, r.label_error) for r in with_label_total(codes, share).collect())
        assert got == Counter((*r, totals[r[1]]) for r in found)
    back = decode_vectors(np.frombuffer(found[0][2], np.uint8)[None], books, 4.0)
    assert back.shape == (1, 8)


def test_search_finds_the_first_of_equally_near_entries():
    rng = np.random.default_rng(4)
    for size in (1, 2, 40):
        book, points = Codebook(rng.integers(-4, 5, (size, 3))), rng.integers(-6, 7, (500, 3))
        gaps = ((points[:, None] - book.entries[None]) ** 2).sum(axis=2)
        entry, distance = book.nearest(points)
        assert (entry == gaps.argmin(axis=1)).all() and (distance == gaps.min(axis=1)).all()


def test_vector_codes_of_odd_tables(spark):
    schema = "vec_id bigint, embedding array<float>"
    codes, books = compress_vectors(spark.createDataFrame([(1, None)], schema))
    assert books == [] and with_label_total(codes).count() == 0
    rows = spark.createDataFrame([(1, [1.0, 2.0, 3.0]), (2, [3e38]), (3, [-3e38]), (4, [3e38] * 9)], schema)
    codes, books = compress_vectors(rows)
    assert {r.vec_id: r.error for r in with_label_total(codes).collect()} == {1: 0, 2: 0, 3: 0, 4: 0}


def test_tokens_are_those_of_the_library(spark, docs, doc_rows, no_docs):
    path = vocabulary_path(VOCABULARY)
    library = Tokenizer.from_file(path)
    want = Counter()
    for doc_id, text, *_ in doc_rows:
        ids = library.encode(text or "", add_special_tokens=False).ids
        want[doc_id, tuple(ids), library.decode(ids, skip_special_tokens=False)] += 1
    both = decode_tokens(encode_texts(docs, path), path)
    assert Counter((r.doc_id, tuple(r.token_ids), r.text) for r in both.collect()) == want
    assert decode_tokens(encode_texts(no_docs, path), path).count() == 0


def test_cuts_never_change_tokens():
    path = vocabulary_path(VOCABULARY)
    library, own = Tokenizer.from_file(path), BytePairs(path, max_fragments=2000)
    rng = random.Random(5)
    parts = [*"abcstR  \n\t''.,%$!-_012  　\u0085éñß日本語’—…😀́\x1c\x00", "<|endoftext|>", "<|end", "oftext|>", "'s", "'ll", " the"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randrange(40))) for _ in range(5000)]
    texts += [None, "", "a" * 50_000, "aab" * 3000, " " * 999 + "x", "日本語的" * 3000]
    for some in (texts[:3000], texts[3000:]):
        ids, offsets = own.encode(pa.array(some))
        want = [e.ids for e in library.encode_batch([t or "" for t in some], add_special_tokens=False)]
        assert [ids[a:b].tolist() for a, b in zip(offsets, offsets[1:], strict=False)] == want


def test_any_ids_can_be_decoded(spark):
    path = vocabulary_path(VOCABULARY)
    library, rng = Tokenizer.from_file(path), random.Random(6)
    rows = [(k, [rng.randrange(50_400) for _ in range(rng.randrange(9))]) for k in range(200)]
    got = decode_tokens(spark.createDataFrame([*rows, (None, None), (900, [None, -1])], "doc_id bigint, token_ids array<int>"), path)
    want = {i: library.decode(ids, skip_special_tokens=False) for i, ids in rows}
    assert {r.doc_id: r.text for r in got.collect()} == want | {None: "", 900: ""}


def _rearranged(doc_id, text):
    units = re.findall("[A-Za-z]+|[^A-Za-z]", text)
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[k : k + 8], 16) for k in range(0, 32, 8)]
    n = len(units)
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    p, m, s = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if not text or any(x in text for x in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return n, "plain", None, None, text
    if h[3] % 100 < 20:
        return n, "spm", len(p), len(m), f"<S>{s}<P>{p}<M>{m}"
    return n, "psm", len(p), len(m), f"<P>{p}<S>{s}<M>{m}"


def test_rearranged_texts_can_be_restored(spark, docs, doc_rows, no_docs):
    marks = [(1000 + k, t, None, None, None, None) for k, t in enumerate(["a<P>b", "<<S", "<P<S<M", "P>S>M>", "<<<", "x<M>"] * 20)]
    made = fill_in_middle(docs.unionByName(spark.createDataFrame(marks, docs.schema)))
    rows = made.withColumn("back", restored(F.col("output"), F.col("form"))).collect()
    whole = [(r[0], r[1] or "") for r in doc_rows + marks]
    assert Counter((r.doc_id, r.back) for r in rows) == Counter(whole)
    assert Counter(tuple(r)[:6] for r in rows) == Counter((i, *_rearranged(i, t)) for i, t in whole)
    assert {r.form for r in rows} == {"plain", "psm", "spm"}
    assert fill_in_middle(no_docs).count() == 0


def test_long_texts_are_matched_in_parts():
    for text in ("ab, c" * 50, "a" * 100, "x" * 37 + "." * 30, ".", "", "é\n" * 20):
        want = [m.end() for m in re.finditer("[A-Za-z]+|[^A-Za-z]", text)]
        for size in (1, 2, 7, 30, 1000):
            assert unit_ends(text, size) == want
