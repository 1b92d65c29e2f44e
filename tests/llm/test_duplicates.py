"""Near duplicates and repeated spans against brute force."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import numpy as np

from strongroom.llm import repeated_spans
from strongroom.llm.near_duplicates import group_near_duplicates, link_sets
from strongroom.llm.repeated_spans import remove_repeats


def expected_groups(docs, size, percent):
    sets = {}
    for doc, text in docs:
        words = (text or "").encode().lower().split()
        sets[doc] = {tuple(words[i:i + size]) for i in range(len(words) - size + 1)} or ({tuple(words)} if words else set())
    group = {doc: doc for doc in sets}
    for a in sets:
        for b in sets:
            shared = len(sets[a] & sets[b])
            if a < b and shared and 100 * shared >= percent * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {d: low if g == high else g for d, g in group.items()}
    return {doc: (len(sets[doc]), group[doc], group[doc] == doc) for doc in sets}


def chain(n):
    """Made-up texts of which each is near only to its neighbours."""
    words = [f"w{i}" for i in range(400)]
    return [(100 + (i * 7) % n, " ".join(words[i * 8:i * 8 + 200])) for i in range(n)]


def test_near_duplicates(spark, odd_docs, odd_rows, no_docs):
    for size, percent in ((3, 85), (5, 80)):
        got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in group_near_duplicates(odd_docs, size, percent).collect()}
        assert got == expected_groups([r[:2] for r in odd_rows], size, percent)
    links = chain(20)
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in group_near_duplicates(spark.createDataFrame(links, "doc_id int, text string"), 3, 85).collect()}
    assert got == expected_groups(links, 3, 85) and {g for _, g, _ in got.values()} == {100}
    assert group_near_duplicates(no_docs).count() == 0


def test_large_families_are_split(spark, monkeypatch):
    monkeypatch.setattr("strongroom.llm.near_duplicates.BLOCK_SHINGLES", 900)
    docs = chain(20)
    got = {r.component_id for r in group_near_duplicates(spark.createDataFrame(docs, "doc_id int, text string"), 3, 85).collect()}
    assert got == {100}


def test_rows_without_id(spark):
    docs = spark.createDataFrame([(None, "a b c d"), (None, "a b c d"), (3, "a b c d"), (4, "a b c d")], "doc_id int, text string")
    got = sorted((r.doc_id or 0, r.component_id or 0, r.kept) for r in group_near_duplicates(docs).collect())
    assert got == [(0, 0, True), (0, 0, True), (3, 3, True), (4, 3, False)]


def test_links_need_full_similarity():
    sets = [np.arange(100, dtype=np.uint64), np.arange(8, 100, dtype=np.uint64), np.arange(20, 100, dtype=np.uint64)]
    assert sorted(link_sets(np.array([5, 6, 7]), sets, 90)) == [(5, 5), (6, 5), (7, 7)]


def test_links_of_many_sets_match_all_pairs():
    pick = np.random.default_rng(6)
    base = [pick.choice(400, 40, replace=False) for _ in range(4)]
    sets = []
    for i in range(160):
        own = base[i % 4][pick.permutation(40)[:pick.integers(30, 41)]]
        sets.append(np.unique(np.concatenate([own, pick.integers(400, 600, pick.integers(0, 6))])).astype(np.uint64))
    sets += [np.array([700 + i % 3], np.uint64) for i in range(9)]
    docs = pick.permutation(len(sets)) + 10
    for percent in (50, 80, 85, 100):
        group = {int(d): int(d) for d in docs}
        for a, one in zip(docs, sets):
            for b, other in zip(docs, sets):
                shared = len(np.intersect1d(one, other))
                if shared and 100 * shared >= percent * len(np.union1d(one, other)) and group[int(a)] != group[int(b)]:
                    low, high = sorted((group[int(a)], group[int(b)]))
                    group = {d: low if g == high else g for d, g in group.items()}
        assert dict(link_sets(docs, sets, percent)) == group


def expected_removal(docs, length=50):
    first = defaultdict(lambda: 1 << 63)
    order = lambda doc: (1 << 62) if doc is None else doc
    for doc, text in docs:
        data = (text or "").encode()
        for i in range(len(data) - length + 1):
            first[data[i:i + length]] = min(first[data[i:i + length]], order(doc))
    out = []
    for doc, text in docs:
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - length + 1):
            if first[data[i:i + length]] < order(doc):
                gone[i:i + length] = b"\1" * length
        spans = sum(1 for i, g in enumerate(gone) if g and not (i and gone[i - 1]))
        out.append((order(doc), len(data), sum(gone), spans, hashlib.sha256(bytes(b for b, g in zip(data, gone) if not g)).hexdigest()))
    return sorted(out)


def removal(frame):
    return sorted(((1 << 62) if r.doc_id is None else r.doc_id, r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in frame.collect())


def test_repeated_spans(spark, odd_docs, odd_rows, no_docs):
    assert removal(remove_repeats(odd_docs)) == expected_removal([r[:2] for r in odd_rows])
    pick = random.Random(5)
    base = "".join(pick.choice("abcdé ") for _ in range(2000))
    docs = []
    for i in range(150):
        pieces = [base[(a := pick.randint(0, 1900)):a + pick.choice((30, 48, 49, 50, 51, 90))] + pick.choice("xyz") * pick.randint(0, 20) for _ in range(4)]
        docs.append((None if i % 40 == 3 else i % 140, pick.choice(("", pick.choice("ab") * 300, "".join(pieces), "".join(pieces)))))
    assert removal(remove_repeats(spark.createDataFrame(docs, "doc_id long, text string"))) == expected_removal(docs)
    assert remove_repeats(no_docs).count() == 0


def test_remaining_text_has_whole_characters(spark):
    passage = "é" * 40
    docs = spark.createDataFrame([(1, passage), (2, "start " + passage + " end")], "doc_id int, text string")
    got = {r.doc_id: r.kept_text for r in remove_repeats(docs).collect()}
    assert got == {1: passage, 2: "start  end"}


def removal_and_disk(spark, texts):
    """The rows, and the bytes that their shuffles left on disk."""
    files = lambda: spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
    on_disk = lambda: sum(found.apply(i).length() for found in [files()] for i in range(found.size()))
    before = on_disk()
    rows = remove_repeats(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), with_text=False).collect()
    return rows, on_disk() - before


def test_shared_passages_leave_little_on_disk(spark):
    """Passages that many documents share are compared once; shuffles stay near the size of the texts."""
    pick = random.Random(8)
    passages = ["".join(pick.choices("abcdefghijklmnopqrstuvwxyz ", k=600)) for _ in range(300)]  # made up for the test
    texts = ["".join(pick.choices(passages, k=8)) for _ in range(1500)]
    rows, left = removal_and_disk(spark, texts)
    assert sum(r.n_removed for r in rows) > 0.9 * sum(map(len, texts))
    assert left < 1.6 * sum(map(len, texts))


def test_messages_follow_the_texts_not_the_partitions(spark):
    """Many shuffle partitions do not multiply what is sent."""
    pick = random.Random(9)
    passages = ["".join(pick.choices("abcdefghijklmnopqrstuvwxyz ", k=300)) for _ in range(60)]  # made up for the test
    texts = ["".join(pick.choices(passages, k=4)) for _ in range(800)]
    usual = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "80")
        rows, left = removal_and_disk(spark, texts)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", usual)
    assert sum(r.n_removed for r in rows) > 0.9 * sum(map(len, texts))
    assert left < 1.6 * sum(map(len, texts))


def test_repeated_spans_over_many_parts(spark, odd_docs, odd_rows, monkeypatch):
    monkeypatch.setattr(repeated_spans, "PAIR", 500)
    assert removal(remove_repeats(odd_docs)) == expected_removal([r[:2] for r in odd_rows])
