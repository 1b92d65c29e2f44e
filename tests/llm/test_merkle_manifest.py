"""The hash tree against one that is built in memory."""

from __future__ import annotations

from hashlib import sha256

import pytest

from strongroom.llm import merkle_manifest
from strongroom.llm.merkle_manifest import verify_rows

FIELDS = ["doc_id", "lang", "text"]


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(*values):
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def climb(hashes, fan_out):
    """The root of a list of nodes, and each node's siblings from the bottom up."""
    siblings, at = [[] for _ in hashes], list(range(len(hashes)))
    while len(hashes) > 1:
        runs = [hashes[i:i + fan_out] for i in range(0, len(hashes), fan_out)]
        for node, place in enumerate(at):
            run, slot = divmod(place, fan_out)
            siblings[node] += [(runs[run][:slot], runs[run][slot + 1:])]
            at[node] = run
        hashes = [digest(*run) for run in runs]
    return hashes[0], siblings


def expected(rows, fan_out):
    """`rows` are (doc_id, lang, text, received text) without repeated ids."""
    first = lambda value: (value is not None, "" if value is None else value)
    groups = {}
    for row in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0)):
        groups.setdefault(row[1], []).append(row)
    order = sorted(groups, key=first)
    trees = {lang: climb([leaf(*r[:3]) for r in groups[lang]], fan_out) for lang in order}
    root, above = climb([trees[lang][0] for lang in order], fan_out)
    out = []
    for lang, upper in zip(order, above):
        for row, path in zip(groups[lang], trees[lang][1]):
            folded = leaf(row[0], row[1], row[3])
            for left, right in path + upper:
                folded = digest(*left, folded, *right)
            proof = digest(*[h for left, right in path + upper for h in left + right])
            out.append((row[0], leaf(*row[:3]), trees[lang][0], root, proof, folded, folded == root))
    return sorted(out, key=str)


@pytest.mark.parametrize(("fan_out", "block"), [(2, 4), (2, 256), (3, 4), (5, 4)])
def test_tree_and_folds(spark, monkeypatch, fan_out, block):
    monkeypatch.setattr(merkle_manifest, "BLOCK_NODES", block)
    rows = [(i, "dé" if i % 3 else "en", "é" * i, "é" * i if i % 7 else None) for i in range(71)]
    rows += [(100, None, "", None), (101, "xx", None, ""), (None, "en", "no id", "no id")]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id int, lang string, text string, now string, place int").repartition(3)
    got = sorted(map(tuple, verify_rows(docs, FIELDS, {"text": "now"}, fan_out=fan_out).collect()), key=str)
    assert got == expected(rows, fan_out)


def test_few_rows(spark):
    rows = [(1, None, "only", "only")]
    one = spark.createDataFrame(rows, "doc_id long, lang string, text string, now string")
    assert list(map(tuple, verify_rows(one, FIELDS, {"text": "now"}).collect())) == expected(rows, 2)
    assert verify_rows(one.limit(0), FIELDS).count() == 0


def test_repeated_rows_are_leaves_of_their_own(spark):
    twice = verify_rows(spark.createDataFrame([(1, "en", "a"), (1, "en", "a"), (1, "en", "b")], "doc_id long, lang string, text string"), FIELDS).collect()
    assert len(twice) == 3 and all(r.verified for r in twice) and len({r.proof_sha256 for r in twice}) >= 2
