"""Language identification on held-out texts, and exact likelihoods of the word model."""

from __future__ import annotations

import itertools
import math
import random

import numpy as np
from pyspark.sql import functions as F

from strongroom.llm.language_id import predict_language, train_language_model
from strongroom.llm.lm_scoring import BORROWED, HiddenMarkov, score_texts

WORDS = {"en": "the of and to in that with from which there would house river light", "de": "der die und nicht über schön straße wasser zwischen haus fluß",
         "fr": "le les des où être déjà maison rivière lumière près avec pour"}


def labelled(n):
    pick = random.Random(2)
    return [(i, " ".join(pick.choices(WORDS[lang].split(), k=12)), lang) for i, lang in zip(range(n), itertools.cycle(WORDS))]


def test_language_on_held_out_texts(spark, odd_docs, no_docs):
    docs = spark.createDataFrame(labelled(240), "doc_id int, text string, lang string")
    model = train_language_model(docs.where("doc_id < 180"))
    got = {r.doc_id: r for r in predict_language(docs, model).collect()}
    assert sum(got[i].lang_pred == lang for i, _, lang in labelled(240) if i >= 180) >= 57
    assert all(0 <= r.score <= 1 for r in got.values())
    assert np.mean(model.weights == 0) > 0.5
    odd = {r.doc_id: r.lang_pred for r in predict_language(odd_docs, model).collect()}
    assert odd[6] == odd[7] == odd[8] == "und" and odd[0] in WORDS
    assert predict_language(no_docs, model).count() == 0
    nothing = train_language_model(docs.limit(0))
    assert {r.lang_pred for r in predict_language(docs, nothing).collect()} == {"und"}


def test_rare_language_is_known(spark):
    common = [(i, text, "en") for i, text, lang in labelled(9_000) if lang == "en"]
    rare = [(10_000 + i, text, "de") for i, text, lang in labelled(12) if lang == "de"]
    docs = spark.createDataFrame(common + rare, "doc_id int, text string, lang string")
    model = train_language_model(docs, train_rows=300)
    assert model.languages == ("de", "en")
    unseen = spark.createDataFrame(labelled(240)[100:], "doc_id int, text string, lang string").where("lang <> 'fr'")
    got = predict_language(unseen, model, carried=("lang",)).collect()
    assert np.mean([r.lang == r.lang_pred for r in got]) > 0.95


def test_forward_recursion_is_exact():
    pick = np.random.default_rng(3)
    normal = lambda x: x / x.sum(-1, keepdims=True)
    model = HiddenMarkov(normal(pick.random(3)), normal(pick.random((3, 3))), normal(pick.random((3, 5))).T)
    texts = [np.array(t) for t in ([0, 1, 4, 2], [3], [2, 2])]
    for text, got in zip(texts, model.forward(texts)):
        total = sum(model.start[path[0]] * math.prod(model.emit[c, s] for c, s in zip(text, path)) * math.prod(model.move[a, b] for a, b in zip(path, path[1:]))
                    for path in itertools.product(range(3), repeat=len(text)))
        assert math.isclose(10 ** got, total)


def test_expected_counts_add_up():
    pick = np.random.default_rng(4)
    normal = lambda x: x / x.sum(-1, keepdims=True)
    model = HiddenMarkov(normal(pick.random(3)), normal(pick.random((3, 3))), normal(pick.random((3, 50))).T)
    texts = [pick.integers(0, 50, n) for n in (5, 1, 9)]
    start, move, emit = model.expected(texts)
    assert math.isclose(start.sum(), 3) and math.isclose(move.sum(), 12) and math.isclose(emit.sum(), 15)


def test_scores(spark, odd_docs, odd_rows, no_docs):
    held_out = F.col("doc_id") % 3 == 1
    tokens = {r[0]: (r[1] or "").encode().lower().split() + [b" "] for r in odd_rows}
    train = [t for doc, own in tokens.items() if doc % 3 != 1 for t in own]
    counts = {t: train.count(t) for t in set(itertools.chain(*tokens.values()))}
    distinct = sum(c > 0 for c in counts.values())
    got = {r.doc_id: r for r in score_texts(odd_docs, held_out, rounds=2).collect()}
    assert set(got) == set(tokens)
    for doc, own in tokens.items():
        base = sum(math.log10((counts[t] + 0.5) / (len(train) + 0.5 * (distinct + 1))) for t in own)
        assert math.isclose(got[doc].base_score, base, rel_tol=1e-9)
        assert (got[doc].n_tokens, got[doc].n_known, got[doc].train_tokens) == (len(own), sum(counts[t] > 0 for t in own), len(train))
        assert math.isfinite(got[doc].score) and got[doc].score < 0
    assert score_texts(no_docs, held_out, rounds=1).count() == 0


def paths(model, words):
    """Every path of latent states through a text, with its probability."""
    start, move, emit = model
    for path in itertools.product(range(len(start)), repeat=len(words)):
        yield path, start[path[0]] * math.prod(emit(w)[s] for w, s in zip(words, path)) * math.prod(move[a][b] for a, b in zip(path, path[1:]))


def learnt(expected, start, move, with_unseen):
    """A model from expected counts; a word's states lean on the shares of all words' states."""
    counts = {w: round(e.sum()) for w, e in expected.items()}
    share = (sum(expected.values()) + 0.5) / (sum(counts.values()) + 1)
    shrunk = {w: n * (expected[w] + BORROWED * share) / (n + BORROWED) for w, n in counts.items()}
    unseen = with_unseen * (sum((expected[w] for w, n in counts.items() if n == 1), np.zeros(2)) + 0.5 * share)
    whole = sum(shrunk.values()) + unseen
    return start / start.sum(), move / move.sum(1, keepdims=True), lambda w: shrunk.get(w, unseen) / whole


def test_scores_match_enumerated_paths(spark, monkeypatch):
    monkeypatch.setattr("strongroom.llm.lm_scoring.FRACTION", 2 ** 30)
    texts = ["red fox red", "blue fox", "red sky blue", "blue blue sky", "new fox red", "sky"]
    tokens = [t.encode().split() + [b" "] for t in texts]
    train = tokens[:4]
    words = sorted(set(itertools.chain(*train)))
    weights = np.random.default_rng(0).uniform(0.5, 1.5, (len(words) + 1, 2))
    expected = {w: sum(t.count(w) for t in train) * x / x.sum() for w, x in zip(words, weights)}
    start, move = np.ones(2), np.array([[0.95, 0.05], [0.05, 0.95]])
    for _ in range(3):
        model = learnt(expected, start, move, with_unseen=False)
        last = start, move
        start, move, expected = np.full(2, 0.1), np.full((2, 2), 0.1), {w: np.zeros(2) for w in words}
        for own in train:
            whole = sum(p for _, p in paths(model, own))
            for path, p in paths(model, own):
                start[path[0]] += p / whole
                for a, b in zip(path, path[1:]):
                    move[a, b] += p / whole
                for w, s in zip(own, path):
                    expected[w][s] += p / whole
    model = learnt(expected, *last, with_unseen=True)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string").repartition(3)
    got = {r.doc_id: r.score for r in score_texts(docs, F.col("doc_id") >= 4, states=2, rounds=3).collect()}
    for i, own in enumerate(tokens):
        assert math.isclose(got[i], math.log10(sum(p for _, p in paths(model, own))), rel_tol=1e-5)


def test_parts_do_not_change_scores(spark, odd_docs, monkeypatch):
    held_out = F.col("doc_id") % 3 == 1
    monkeypatch.setattr("strongroom.llm.lm_scoring.FRACTION", 2 ** 30)
    one = {r.doc_id: r for r in score_texts(odd_docs.coalesce(1), held_out, rounds=2).collect()}
    monkeypatch.setattr("strongroom.llm.lm_scoring.PART_WORDS", 50)
    many = {r.doc_id: r for r in score_texts(odd_docs, held_out, rounds=2).collect()}
    for doc, r in one.items():
        assert math.isclose(r.score, many[doc].score, rel_tol=1e-4) and r[2:6] == many[doc][2:6]
