from __future__ import annotations

import hashlib
import random
import re
import time
from collections import Counter
from functools import partial

import numpy as np
import pyarrow as pa

from rowguard.llm import exact_copies as exact
from rowguard.llm import near_copies as near
from rowguard.llm import repeated_passages
from rowguard.llm.components import materialised
from rowguard.llm.exact_copies import directory, drop_exact_copies, exact_copies
from rowguard.llm.repeated_passages import CHUNK, PACKED, _chunks, _extended, _probes, remove_repeated_passages

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_exact_copies(spark, docs, doc_rows):
    got = exact_copies(spark, docs).collect()
    groups = {}
    for doc_id, text, *_ in doc_rows:
        groups.setdefault(text or "", []).append(doc_id)
    want = Counter(
        (i, max((x for x in ids if x is not None), default=None), len(ids), hashlib.sha256(t.encode()).hexdigest())
        for t, ids in groups.items()
        for i in ids
    )
    assert Counter((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in got) == want
    assert Counter(r.text_sha256 for r in got if r.kept) == Counter(hashlib.sha256(t.encode()).hexdigest() for t in groups)
    stays = drop_exact_copies(spark, docs)
    assert stays.columns == docs.columns
    assert sorted(r.text or "" for r in stays.collect()) == sorted(groups)


def test_directory_splits_only_full_buckets():
    depth, slots = directory({0: 5, 1: 5, 40_000: 3}, 8)
    assert depth == 16 and slots[0] != slots[1] and slots[40_000] == slots[65_535]
    assert directory({7: 100}, 1000) == (0, [0])
    assert directory({0: 3, 1: 3, 2: 1}, 3, bits=2) == (2, [0, 1, 2, 2])


def test_lookups_go_through_the_directory(spark, docs, tmp_path, monkeypatch):
    monkeypatch.setattr(exact, "COUNTED_BITS", 1)
    exact.write_index(docs, f"{tmp_path}/index", bucket_keys=20)
    depth, slots = spark.read.parquet(f"{tmp_path}/index/directory").first()
    sizes = {r.bucket: r["count"] for r in spark.read.parquet(f"{tmp_path}/index/buckets").groupBy("bucket").count().collect()}
    assert len(slots) == 1 << depth > 1 and set(slots) >= set(sizes) and max(sizes.values()) <= 20
    key = lambda rows: sorted(map(str, rows))
    assert key(exact.find_copies(docs, f"{tmp_path}/index").collect()) == key(exact_copies(spark, docs).collect())


def _linked(rows, n, num, den):
    sets = []
    for _, text, *_ in rows:
        w = _words((text or "").translate(LOWER))
        sets.append({tuple(w[k : k + n]) for k in range(len(w) - n + 1)} if len(w) >= n else {tuple(w)} - {()})
    group = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            both = len(sets[a] & sets[b])
            if sets[a] and den * both >= num * (len(sets[a]) + len(sets[b]) - both) and group[a] != group[b]:
                old = group[a]
                group = [group[b] if g == old else g for g in group]
    least = {g: min((r[0] for r, h in zip(rows, group, strict=True) if h == g and r[0] is not None), default=None) for g in set(group)}
    return Counter((r[0], len(s), least[g]) for r, s, g in zip(rows, sets, group, strict=True))


def test_near_copies_match_all_pairs(docs, doc_rows, monkeypatch):
    for places, n, num, den in ((256, 3, 90, 100), (4, 5, 4, 5)):
        monkeypatch.setattr(near, "CLUSTER_ROWS", places)
        got = Counter(tuple(r) for r in near.near_copies(docs, n, num, den).collect())
        assert got == _linked(doc_rows, n, num, den)


def test_long_near_copies_match_all_pairs(spark, monkeypatch):
    rng = random.Random(8)
    word = lambda: f"w{rng.randrange(300)}"
    rows = []
    for length in (30, 60, 63, 64, 66, 120, 130, 250, 270, 500):
        text = [word() for _ in range(length)]
        for change in range(14):
            own = text[: length - change // 4]
            for _ in range(change % 7):
                own[rng.randrange(len(own))] = word()
            rows.append((len(rows), " ".join(own)))
    table = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(3)
    for power, n, num, den in ((5, 3, 90, 100), (6, 1, 4, 5), (4, 2, 1, 2)):
        monkeypatch.setattr(near, "LONG_POWER", power)
        monkeypatch.setattr(near, "ONE_TASK_EDGES", 0 if power == 6 else 1 << 20)
        assert Counter(tuple(r) for r in near.near_copies(table, n, num, den).collect()) == _linked(rows, n, num, den)


def test_repeated_passages_match_all_windows(docs, doc_rows):
    late = 1 << 62
    first = {}
    for doc_id, text, *_ in doc_rows:
        w = _words(text)
        for k in range(len(w) - 49):
            key = tuple(w[k : k + 50])
            first[key] = min(first.get(key, late), late if doc_id is None else doc_id)
    want = Counter()
    for doc_id, text, *_ in doc_rows:
        w, gone = _words(text), set()
        for k in range(len(w) - 49):
            if first[tuple(w[k : k + 50])] < (late if doc_id is None else doc_id):
                gone.update(range(k, k + 50))
        want[doc_id, len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone)] += 1
    assert Counter(tuple(r) for r in remove_repeated_passages(docs).collect()) == want


def test_a_chunk_sends_a_common_passage_once(spark):
    passage = " ".join(f"w{k}" for k in range(60))
    rows = spark.createDataFrame([(k, f"{k} {passage}") for k in range(300)], "doc_id bigint, text string").coalesce(1)
    chunks = rows.mapInArrow(partial(_chunks, size=1 << 20), CHUNK)
    probes = chunks.mapInArrow(partial(_probes, block=25, n_buckets=4), PACKED).collect()
    assert sum(len(r["keys"]) // 4 for r in probes) == 36 + 300
    found = chunks.selectExpr("*", "array(X'01000000') as found")
    windows = found.mapInArrow(partial(_extended, block=25, length=50, n_buckets=4), PACKED).collect()
    assert sum(len(r["keys"]) // 8 for r in windows) == 300 + 1
    assert remove_repeated_passages(rows).where("n_removed = 60").count() == 299


def test_patterned_words_are_told_apart(spark):
    """Two made-up words of 4096 letters that every polynomial modulo a power of two gives the same hash."""
    bits = [k.bit_count() % 2 for k in range(4096)]
    one, other = ("".join("ab"[b ^ flip] for b in bits) for flip in (0, 1))
    rows = [(1, " ".join([one] * 60)), (2, " ".join([other] * 60)), (3, " ".join([one] * 60))]
    table = spark.createDataFrame(rows, "doc_id bigint, text string")
    assert {r.doc_id: r.component_id for r in near.near_copies(table).collect()} == {1: 1, 2: 2, 3: 1}
    assert {r.doc_id: r.n_removed for r in remove_repeated_passages(table).collect()} == {1: 0, 2: 0, 3: 60}


def test_many_small_buckets_give_the_same_result(docs, monkeypatch):
    runs = []
    for size in (None, 1 << 10):
        if size:
            monkeypatch.setattr(near, "BUCKET_ITEMS", size)
            monkeypatch.setattr(repeated_passages, "BUCKET_BYTES", size << 6)
        runs.append([Counter(tuple(r) for r in run(docs).collect()) for run in (near.near_copies, remove_repeated_passages)])
    assert runs[0] == runs[1]


def test_no_documents(spark, no_docs):
    assert exact_copies(spark, no_docs).count() == 0
    assert near.near_copies(no_docs).count() == 0
    assert remove_repeated_passages(no_docs).count() == 0


def _shuffle_files(spark):
    disk = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    files = disk.getAllFiles()
    return {files.apply(k).getName() for k in range(files.size()) if files.apply(k).getName().startswith("shuffle_")}


def test_written_steps_leave_no_shuffle_files(spark):
    before = _shuffle_files(spark)
    rows = materialised(spark.range(1000).repartition(4, "id"), "test")
    deadline = time.time() + 20
    while _shuffle_files(spark) - before and time.time() < deadline:
        time.sleep(0.1)
    assert not _shuffle_files(spark) - before
    assert rows.count() == 1000


def test_texts_without_a_candidate_are_not_sent():
    texts = [f"{k} is a text of its own" for k in range(300)]
    nodes = near.Sets(pa.array(texts), 3).nodes
    marks = np.zeros(1 << near._MARK_BITS - 3, np.uint8)
    for batch in near._set_marks([pa.RecordBatch.from_arrays([pa.array(nodes[:5])], ["node"])]):
        for part, bits in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            size = len(bits)
            marks[part * size : (part + 1) * size] = np.frombuffer(bits, np.uint8)
    sent = near._nodes_with_text([pa.RecordBatch.from_arrays([pa.array(texts)], ["text"])], 3, marks)
    assert {t for batch in sent for t in batch.column(1).to_pylist()} == set(texts[:5])
