"""Corpus jobs on a small stored corpus: their parameters, held-out rules and results against plain Python."""

from __future__ import annotations

import math
import random
import re
import zlib
from collections import Counter

import pytest

from strongroom.llm import jobs
from tests.llm.conftest import sentences
from tests.llm.test_duplicates import expected_groups, expected_removal, removal
from tests.llm.test_native_operators import alnum_words, expected_contamination, expected_quality

PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
ITEMS = [(1, sentences(50, 30)), (2, "seven words make a short benchmark item")]


def corpus() -> list[tuple]:
    """Made-up documents in two made-up languages, with copies on both sides of 85 % and licence names."""
    pick = random.Random(8)
    rows = []
    for i in range(60):
        lang, words = ("aa", ["bado", "kiru", "molt", "sena"]) if i % 2 else ("bb", ["wexy", "zuph", "quig", "jyfv"])
        names = pick.sample(["MIT License", "the Apache\nLicense,", "GNU General Public License", "license", "general public", "mit"], 3)
        rows.append((i, " ".join([*(pick.choice(words) + pick.choice("aeiou") for _ in range(40)), *names]), lang))
    base = sentences(51, 102).split()
    rows.append((100, " ".join(base), "aa"))
    rows.append((101, " ".join(base[:94]), "aa"))  # 92 of 100 shingles
    rows.append((102, " ".join(base[16:]), "aa"))  # 84 of 100, and fewer of document 101's
    rows.append((103, "before " + ITEMS[0][1] + " after", "bb"))
    rows.append((104, None, None))
    rows.append((105, "", "bb"))
    rows += [(200 + i, f"Shared footer\nown line {i}", None) for i in range(10)]
    return rows


@pytest.fixture(scope="module")
def stored_corpus(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(corpus(), "doc_id long, text string, lang string").repartition(3).write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame(ITEMS, "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")
    return root


def remainder(doc: int, by: int) -> int:
    return zlib.crc32(str(doc).encode()) % by


def test_license_mentions_match_every_place(spark, stored_corpus):
    got = {r.doc_id: (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) for r in jobs.license_scans(spark, stored_corpus).collect()}
    expected = {}
    for doc, text, _ in corpus():
        words = alnum_words(text)
        found = sorted((i, label) for phrase, label in PHRASES.items() for i in range(len(words)) if words[i:i + len(phrase.split())] == phrase.split())
        expected[doc] = (len(words), len(found), found[0][0] if found else None, found[-1][0] if found else None, ",".join(sorted({x for _, x in found})))
    assert got == expected and len({x[4] for x in got.values()}) > 4


def test_duplicates_link_from_85_percent_of_three_word_shingles(spark, stored_corpus):
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in jobs.near_duplicates(spark, stored_corpus).collect()}
    assert got == expected_groups([r[:2] for r in corpus()], 3, 85)
    assert (got[101][1], got[102][1]) == (100, 102)


def test_quality_benchmarks_and_repeats(spark, stored_corpus):
    docs = [r[:2] for r in corpus()]
    got = {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) for r in jobs.quality_rules(spark, stored_corpus).collect()}
    assert got == {doc: expected_quality(text) for doc, text in docs}
    got = {r.doc_id: (r.n_words, r.n_hit, r.n_items, r.items_sha256, r.contaminated) for r in jobs.decontamination(spark, stored_corpus).collect()}
    assert got == {doc: expected_contamination(text, ITEMS) for doc, text in docs} and got[103][4]
    assert removal(jobs.repeated_spans(spark, stored_corpus)) == expected_removal(docs)


def test_lines_of_ten_documents_go(spark, stored_corpus):
    got = {r.doc_id: (r.n_lines, r.n_dropped) for r in jobs.common_lines(spark, stored_corpus).collect()}
    assert {got[200 + i] for i in range(10)} == {(2, 1)}
    assert sum(n for doc, (_, n) in got.items() if doc < 200) == 0


def test_scores_learn_only_from_texts_that_are_not_held_out(spark, stored_corpus):
    lower = {c: c + 32 for c in range(65, 91)}
    tokens = {doc: [*re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(lower)), " "] for doc, text, _ in corpus()}
    counts = Counter(t for doc, own in tokens.items() if remainder(doc, 5) != 1 for t in own)
    total = sum(counts.values())
    rows = jobs.lm_scoring(spark, stored_corpus).collect()
    assert len(rows) == len(tokens)
    for r in rows:
        own = tokens[r.doc_id]
        base = sum(math.log10((counts[t] + 0.5) / (total + 0.5 * (len(counts) + 1))) for t in own)
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (remainder(r.doc_id, 5) == 1, len(own), sum(t in counts for t in own), total)
        assert r.base_score == pytest.approx(base) and r.score < 0


def test_languages_of_held_out_texts(spark, stored_corpus):
    rows = {r.doc_id: r for r in jobs.language_id(spark, stored_corpus).collect()}
    assert {doc: r.held_out for doc, r in rows.items()} == {doc: remainder(doc, 4) == 2 for doc, _, _ in corpus()}
    assert rows[104].lang_pred == rows[105].lang_pred == "und"
    held_out = [(rows[doc].lang_pred, lang) for doc, _, lang in corpus() if doc < 60 and rows[doc].held_out]
    assert len(held_out) > 5 and all(a == b for a, b in held_out)


def test_url_rules(spark, tmp_path):
    expected = {"https://example.com/en/a": ("example.com/en/", "block"), "http://EXAMPLE.com/en/": ("example.com/en/", "block"),
                "x://www.example.com/en/b?q": ("www.example.com/en/", "allow"), "http://a.net/es/1": ("net/es/", "block"),
                "http://a.net/de/1": (None, None), "no scheme": (None, None)}
    spark.createDataFrame(list(enumerate(expected)), "page_id long, url string").write.parquet(f"{tmp_path}/pages.parquet")
    got = {list(expected)[r.page_id]: (r.rule, r.verdict if r.rule else None) for r in jobs.url_filters(spark, str(tmp_path)).collect()}
    assert got == expected
