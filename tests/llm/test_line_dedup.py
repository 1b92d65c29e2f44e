"""Common lines against a count in memory, and the perfect hash by itself."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import numpy as np
import pytest

from strongroom.llm import line_dedup
from strongroom.llm.line_dedup import build_perfect_hash, drop_common_lines, index_lines, places

SPACE = " \t\n\v\f\r"


def lower(text):
    return "".join(c.lower() if c.isascii() else c for c in text)


def expected(rows, min_docs):
    keys = [[lower(line.strip(SPACE)) for line in (text or "").split("\n")] for _, text in rows]
    docs = Counter(key for lines in keys for key in set(lines) if key)
    out = []
    for (doc, text), lines in zip(rows, keys):
        kept = [line for line, key in zip((text or "").split("\n"), lines) if docs[key] < min_docs]
        out.append((doc, len(lines), len(lines) - len(kept), "\n".join(kept), hashlib.sha256("\n".join(kept).encode()).hexdigest()))
    return sorted(out, key=str)


def made_up_rows():
    pick = random.Random(4)
    lines = ["Home | News", " home | NEWS\t", "É", "é", "", "  ", " wide", "long " * 3000] + [f"line {i}" for i in range(40)]
    rows = [(i, "\n".join(pick.choice(lines) for _ in range(pick.randint(1, 12)))) for i in range(120)]
    return rows + [(200, None), (201, ""), (None, "Home | News\nown"), (None, "Home | News\nown"), (3, "twice the id\nline 1"), (202, "x\r\ny\n")]


@pytest.mark.parametrize("size", [1 << 26, 2000])
def test_common_lines(spark, monkeypatch, size):
    monkeypatch.setattr(line_dedup, "PART_BYTES", size)
    monkeypatch.setattr(line_dedup, "SHARD_BYTES", size)
    rows = made_up_rows()
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "doc_id int, text string, part int, hashes string").repartition(3)
    for min_docs in (1, 10):
        assert sorted(map(tuple, drop_common_lines(docs, min_docs=min_docs).collect()), key=str) == expected(rows, min_docs)


def test_without_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert drop_common_lines(docs).count() == 0 and index_lines(docs).count() == 0
    empty = spark.createDataFrame([(1, None), (2, "")], "doc_id long, text string")
    assert [tuple(r)[:4] for r in drop_common_lines(empty).orderBy("doc_id").collect()] == [(1, 1, 0, ""), (2, 1, 0, "")]


def test_index_serves_later_documents(spark):
    index = index_lines(spark.createDataFrame([(i, "Menu\nstory %d" % i) for i in range(12)], "doc_id long, text string"))
    later = spark.createDataFrame([(99, "menu\nstory 3\nnew")], "doc_id long, text string")
    assert drop_common_lines(later, index).first()["kept_text"] == "story 3\nnew"


def test_perfect_hash_places():
    hashes = np.unique(np.random.default_rng(1).integers(0, 1 << 63, 20_000).astype(np.uint64))
    levels = build_perfect_hash(hashes)
    assert sorted(places(levels, hashes)) == list(range(len(hashes)))
    assert sum(map(len, levels)) < 5 * len(hashes)
    assert places(build_perfect_hash(hashes[:0]), hashes).max() == -1
