"""Quality rules, licence scans and decontamination against plain Python."""

from __future__ import annotations

import hashlib
import re
from collections import Counter

from strongroom.llm.decontamination import find_contamination
from strongroom.llm.license_scans import scan_licenses
from strongroom.llm.quality_rules import score_quality

ASCII_LOWER = {c: c + 32 for c in range(65, 91)}


def alnum_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(ASCII_LOWER))


def expected_quality(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    often = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(5)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    failed = len(words) < 10 or 100 * len(repeated) > 20 * len(words)
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(repeated), failed)


def test_quality_counts(odd_docs, odd_rows, no_docs):
    got = {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) for r in score_quality(odd_docs).collect()}
    assert got == {r[0]: expected_quality(r[1]) for r in odd_rows}
    assert score_quality(no_docs).count() == 0


def test_quality_verdict(spark):
    prose = "the cat sat on a mat and then it went to see what was left of the fish in the old blue bowl"
    rows = [(1, prose), (2, prose.upper()), (3, prose.replace(" ", " ### ")), (4, "word " * 30), (5, None)]
    got = {r.doc_id: (r.kept, r.failed_rules) for r in score_quality(spark.createDataFrame(rows, "doc_id int, text string")).collect()}
    assert got[1] == (True, [])
    assert not any(got[i][0] for i in (2, 3, 4, 5))
    assert "capital_share" in got[2][1] and "symbols_per_word" in got[3][1]


def test_license_mentions_and_passages(spark, odd_docs, no_docs):
    rows = [(1, "Under the MIT License. Or the Apache\nLicense, or the mit-license!"), (2, "Redistribution and use in source and binary forms, with or without "
             "modification, are permitted provided that the following conditions are met: none"), (3, "a licence of no kind"), (4, None), (None, "GNU General Public License"),
            (5, "licensed by nobody, binary forms met")]
    got = {r.doc_id: r for r in scan_licenses(spark.createDataFrame(rows, "doc_id int, text string")).collect()}
    assert (got[1].n_base, got[1].first_word, got[1].last_word, got[1].base_labels, got[1].score) == (3, 2, 10, "apache,mit", 1.0)
    assert (got[2].n_base, got[2].first_word, got[2].base_labels, got[2].labels) == (0, None, "", "bsd")
    assert (got[3].labels, got[4].labels, got[4].n_words, got[5].labels, got[None].labels) == ("", "", 0, "", "gpl")
    assert scan_licenses(odd_docs).where("labels = 'mit' and n_base = 3").count() == 1
    assert scan_licenses(no_docs).count() == 0


def expected_contamination(text, items, window=13):
    words, hit, ids = alnum_words(text), set(), set()
    for item_id, item in items:
        own = alnum_words(item)
        n = min(window, len(own))
        for i in range(len(own) - n + 1 if own and item_id is not None else 0):
            for at in range(len(words) - n + 1):
                if words[at:at + n] == own[i:i + n]:
                    ids.add(str(item_id))
                    hit |= set(range(at, at + n))
    return len(words), len(hit), len(ids), hashlib.sha256(",".join(sorted(ids)).encode()).hexdigest(), bool(hit) and 20 * len(hit) >= len(words)


def test_contamination(spark, odd_docs, odd_rows, no_docs):
    base = odd_rows[0][1].split()
    items = [(1, " ".join(base[10:50])), (2, " ".join(base[:13])), (2, "one"), (10, "One, two?"), (3, " ".join(base[100:112]) + " other"), (4, None), (5, ""),
             (None, "one"), (6, "x y x y x y x y x y x y x y x"), (6, "x y x y x y x y x y x y x y x")]
    benchmark = spark.createDataFrame(items, "item_id int, text string")
    got = {r.doc_id: (r.n_words, r.n_hit, r.n_items, r.items_sha256, r.contaminated) for r in find_contamination(odd_docs, benchmark).collect()}
    assert got == {r[0]: expected_contamination(r[1], items) for r in odd_rows}
    assert find_contamination(no_docs, benchmark).count() == 0
    assert find_contamination(odd_docs, benchmark.limit(0)).where("n_hit > 0 or contaminated").count() == 0
