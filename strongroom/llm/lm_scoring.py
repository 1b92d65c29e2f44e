"""Scores texts with a hidden Markov model over words, which grows with the corpus.

Baum-Welch first trains the chain of latent states on the frequent words, of which there is a
bounded number, with all other words as one. A last pass over all training texts then counts,
for every word of the corpus, how often each state writes it. A scaled forward recursion over
these gives the exact probability of a whole text.

No task holds the whole vocabulary: texts are cut into parts, and each part gets the counts of
its own words. Words unseen in training are one event. Each state writes it as often as it
writes words that training saw once (the Good-Turing estimate).
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strongroom.llm.words import lower_words
from strongroom.plans.stored import stored

STATES = 6
ROUNDS = 4
#: Training reads texts in stretches of this many words, which run side by side.
STRETCH = 256
#: A word is frequent from this share of all tokens, so there are at most 100,000 frequent words.
FREQUENT = 1e-5
#: A word's states lean on the corpus-wide shares of the states as if it had been seen this often more.
BORROWED = 2.0
#: Expected counts travel as whole numbers of this fraction of an occurrence.
FRACTION = 64
#: The end token. No word contains a space.
END = b" "
#: A part ends when it has this many distinct words or this many tokens.
PART_WORDS = 400_000
PART_TOKENS = 4_000_000


class _Numbers(dict):
    """Numbers words in the order in which they first occur."""

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


def _encoded(docs: DataFrame) -> DataFrame:
    """Parts of the corpus, one per row: texts as word numbers, and the words in the order of their numbers with their training counts."""
    schema = pa.schema([("part", pa.int64()), ("docs", pa.list_(pa.int64())), ("held_out", pa.list_(pa.bool_())), ("lengths", pa.list_(pa.int32())),
                        ("numbers", pa.binary()), ("words", pa.list_(pa.binary())), ("counts", pa.list_(pa.int64())), ("n_trained", pa.int64())])

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, words, texts, n_tokens = TaskContext.get().partitionId() << 32, _Numbers(), [], 0

        def row():
            ids, held_out, numbers = zip(*texts)
            # Lowest bytes first, then the next ones: the high bytes, mostly zero, compress away.
            packed = np.concatenate(numbers).view(np.uint8).reshape(-1, 4).T.tobytes()
            trained = [n for n, out in zip(numbers, held_out) if not out]
            counts = np.bincount(np.concatenate(trained) if trained else np.zeros(0, np.int32), minlength=len(words))
            return pa.RecordBatch.from_arrays([pa.array([x], f.type) for x, f in zip(
                (part, ids, held_out, [len(n) for n in numbers], packed, list(words), counts, counts.sum()), schema)], schema=schema)

        for batch in batches:
            for doc, held_out, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2)):
                own = lower_words(text.as_py())
                own.append(END)
                texts.append((doc, held_out, np.fromiter(map(words.__getitem__, own), np.int32, len(own))))
                n_tokens += len(own)
                if len(words) >= PART_WORDS or n_tokens >= PART_TOKENS:
                    yield row()
                    part, words, texts, n_tokens = part + 1, _Numbers(), [], 0
        if texts:
            yield row()

    return docs.mapInArrow(encode, "part long, docs array<long>, held_out array<boolean>, lengths array<int>, numbers binary, words array<binary>, counts array<long>, n_trained long")


def _texts(part: dict) -> list[np.ndarray]:
    """The word numbers of a part's texts."""
    numbers = np.ascontiguousarray(np.frombuffer(part["numbers"], np.uint8).reshape(4, -1).T).view(np.int32).ravel()
    return np.split(numbers, np.cumsum(part["lengths"])[:-1])


def _parts(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """Parts one at a time, however many a batch has."""
    for batch in batches:
        for row in range(batch.num_rows):
            yield batch.slice(row, 1).to_pylist()[0]


def _trained(part: dict) -> list[np.ndarray]:
    return [t for t, held_out in zip(_texts(part), part["held_out"]) if not held_out]


@dataclass(frozen=True)
class HiddenMarkov:
    """Start, transition and word probabilities of the latent states."""

    start: np.ndarray
    move: np.ndarray
    emit: np.ndarray

    def _lanes(self, texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Texts side by side, longest first, and how many are still running at each step."""
        order = np.argsort([-len(t) for t in texts], kind="stable")
        lengths = np.array([len(texts[i]) for i in order])
        running = np.searchsorted(-lengths, -np.arange(lengths[0]), "left")
        return order, lengths, running

    def forward(self, texts: list[np.ndarray], keep: bool = False):
        """Log10 probability of each sequence of word numbers by the scaled forward recursion."""
        order, lengths, running = self._lanes(texts)
        first = np.cumsum(running) - running  # step t's rows start here; a lane keeps its place
        columns = np.empty(running.sum(), np.int64)
        for lane, i in enumerate(order):
            columns[first[:lengths[lane]] + lane] = texts[i]
        total = np.zeros(len(texts))
        alphas = np.empty((len(columns), len(self.start))) if keep else None
        scales = np.empty(len(columns)) if keep else None
        alpha = np.tile(self.start, (len(texts), 1))
        for t, n in enumerate(running):
            alpha = (alpha[:n] @ self.move if t else alpha) * self.emit[columns[first[t]:first[t] + n]]
            scale = alpha.sum(1)
            alpha /= scale[:, None]
            total[:n] += np.log10(scale)
            if keep:
                alphas[first[t]:first[t] + n], scales[first[t]:first[t] + n] = alpha, scale
        out = np.empty(len(texts))
        out[order] = total
        return (out, columns, first, running, alphas, scales) if keep else out

    def expected(self, texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Expected starts, moves and emissions of the texts."""
        _, columns, first, running, alphas, scales = self.forward(texts, keep=True)
        moves = np.zeros_like(self.move)
        beta = np.ones((running[0], len(self.start)))
        posterior = np.empty_like(alphas)
        for t in range(len(running) - 1, -1, -1):
            n, here = running[t], slice(first[t], first[t] + running[t])
            posterior[here] = alphas[here] * beta[:n]
            if t:
                weighted = self.emit[columns[here]] * beta[:n] / scales[here, None]
                moves += alphas[first[t - 1]:first[t - 1] + n].T @ weighted
                beta[:n] = weighted @ self.move.T
        emitted = np.stack([np.bincount(columns, posterior[:, k], len(self.emit)) for k in range(len(self.start))], 1)
        return posterior[:running[0]].sum(0), moves * self.move, emitted


def _shrunk(counts: np.ndarray, expected: np.ndarray, share: np.ndarray) -> np.ndarray:
    """Expected counts by state, leaning on the states' shares where a word was seldom seen."""
    return counts[:, None] * (expected + BORROWED * share) / (counts[:, None] + BORROWED)


def _share(expected: np.ndarray) -> np.ndarray:
    """The states' shares of all tokens."""
    return (expected + 1 / len(expected)) / (expected.sum() + 1)


def _groups(texts: list[np.ndarray], most: int) -> Iterator[list[np.ndarray]]:
    """Texts in groups of a bounded number of words, unless one text has more."""
    group, size = [], 0
    for text in texts:
        group.append(text)
        size += len(text)
        if size >= most:
            yield group
            group, size = [], 0
    if group:
        yield group


@dataclass(frozen=True)
class Frequent:
    """A model over the frequent words; the last row of its emissions is for all others."""

    numbers: dict[bytes, int]
    model: HiddenMarkov

    def expected(self, part: dict, by_word: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Expected starts, moves and emissions of a part's training texts.

        Emissions have a row for each of the part's own words if `by_word`, else for each of the model's.
        """
        known = np.fromiter((self.numbers.get(w, len(self.numbers)) for w in part["words"]), np.int64, len(part["words"]))
        model = HiddenMarkov(self.model.start, self.model.move, self.model.emit[known]) if by_word else self.model
        sums = [np.zeros(x.shape) for x in (model.start, model.move, model.emit)]
        for texts in _groups(_trained(part), 400_000):
            cut = [t[i:i + STRETCH] for t in texts for i in range(0, len(t), STRETCH)]
            for total, found in zip(sums, model.expected(cut if by_word else [known[t] for t in cut])):
                total += found
        return tuple(sums)


def train(encoded: DataFrame, counts: dict[bytes, int], n_tokens: int, states: int = STATES, rounds: int = ROUNDS) -> Frequent:
    """Baum-Welch over all training texts; each round sums the parts' expected counts.

    `counts` has the frequent words with their counts, which only set where training starts.
    Every word of every text is used, but states are not carried from one stretch of a text to
    the next. The last of the `rounds` is left to the pass that counts every word's states.
    """
    words = sorted(counts)
    seen = np.array([*(counts[w] for w in words), n_tokens - sum(counts.values())], float)
    # Words start with weights of their own, so that the states can part ways.
    weights = np.random.default_rng(0).uniform(0.5, 1.5, (len(seen), states))
    start, move = np.full(states, 1 / states), np.full((states, states), 0.1 / states) + np.eye(states) * 0.9
    expected = seen[:, None] * weights / weights.sum(1, keepdims=True)

    def frequent() -> Frequent:
        emit = _shrunk(seen, expected, _share(expected.sum(0))) + 1e-9
        return Frequent({w: i for i, w in enumerate(words)}, HiddenMarkov(start / start.sum(), move / move.sum(1, keepdims=True), emit / emit.sum(0)))

    columns = [f"s{k}" for k in range(states)]
    for _ in range(rounds - 1 if n_tokens else 0):
        model = frequent()

        def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums = None
            for part in _parts(batches):
                found = model.expected(part, by_word=False)
                sums = found if sums is None else [a + b for a, b in zip(sums, found)]
            if sums is not None:
                cells = np.vstack(sums)
                used = np.flatnonzero(cells.any(1))
                yield pa.RecordBatch.from_arrays([pa.array(used), *(pa.array(c) for c in cells[used].T)], ["row", *columns])

        # One row for each frequent word and state, so their number is bounded.
        rows = (encoded.mapInArrow(count, "row long, " + ", ".join(f"{c} double" for c in columns))
                .groupBy("row").agg(*(F.sum(c).alias(c) for c in columns)).toPandas())
        cells = np.zeros((1 + states + len(seen), states))
        cells[rows["row"]] = rows[columns]
        start, move, expected = cells[0] + 0.1, cells[1:1 + states] + 0.1, cells[1 + states:]
        seen = expected.sum(1)
    return frequent()


def _word_states(encoded: DataFrame, frequent: Frequent, states: int) -> DataFrame:
    """For each part, its words' numbers with their corpus-wide counts and expected counts by state.

    `first` marks one row of each word. A word has at most one row per part.
    """
    columns = ["n", *(f"s{k}" for k in range(states))]

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _parts(batches):
            size = len(part["words"])
            by_state = np.rint(frequent.expected(part, by_word=True)[2] * FRACTION).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(size, part["part"])), pa.array(np.arange(size)), pa.array(part["words"], pa.binary()),
                                              pa.array(part["counts"], pa.int64()), *(pa.array(c) for c in by_state.T)], ["part", "number", "word", *columns])

    word = Window.partitionBy("word")
    return encoded.mapInArrow(count, "part long, number long, word binary, " + ", ".join(f"{c} long" for c in columns)).select(
        "part", "number", (F.min("part").over(word) == F.col("part")).alias("first"), *(F.sum(c).over(word).alias(c) for c in columns))


def score_texts(docs: DataFrame, held_out, states: int = STATES, rounds: int = ROUNDS, id_col: str = "doc_id",
                text_col: str = "text") -> DataFrame:
    """Log10 probabilities of all whole texts, learnt from those for which `held_out` is false.

    Tokens are words (split at ASCII space, A-Z lower-cased) and one end per text. Returns
    the id, `held_out`, `n_tokens`, `n_known` (tokens seen in training), `train_tokens`,
    `base_score` (tokens drawn independently, with 0.5 added to every count and to one
    unseen token) and `score` (the hidden Markov model's).

    NULL and empty texts are their end alone; a NULL `held_out` counts as true. Repeated rows
    are learnt and scored as often as they occur; other columns are ignored. With nothing
    to learn from, every token is unseen.
    """
    encoded = stored(_encoded(docs.select(F.col(id_col).cast("long").alias("doc"), F.coalesce(held_out, F.lit(True)).alias("held_out"),
                                          F.col(text_col).alias("text"))), "encoded-texts")

    n_train = encoded.agg(F.sum("n_trained")).first()[0] or 0
    # A word with this share of the corpus has it in some part, too.
    often = (encoded.select("n_trained", F.explode(F.arrays_zip("words", "counts")).alias("w")).where("w.counts > 0")
             .where(F.col("w.counts") >= FREQUENT * F.col("n_trained")).groupBy("w.words").agg(F.sum("w.counts").alias("n"))
             .where(F.col("n") >= FREQUENT * n_train))
    frequent = train(encoded, {bytes(r.words): r.n for r in often.collect()}, n_train, states, rounds)
    told = stored(_word_states(encoded, frequent, states), "word-states")

    by_state = [F.col(f"s{k}") / FRACTION for k in range(states)]
    n = F.col("n")
    distinct, lent, *sums = (x or 0 for x in told.where("first and n > 0").agg(
        F.count("*"), F.sum(n / (n + BORROWED)), *(F.sum(s) for s in by_state), *(F.sum(n * s / (n + BORROWED)) for s in by_state),
        *(F.sum(F.when(n == 1, s)) for s in by_state)).first())
    expected, kept, once = np.array(sums, float).reshape(3, states)
    share = _share(expected)
    unseen = once + 0.5 * share
    of_state = kept + BORROWED * share * lent + unseen
    start, move = frequent.model.start, frequent.model.move

    whole = n_train + 0.5 * (distinct + 1)
    schema = pa.schema([("doc", pa.int64()), ("held_out", pa.bool_()), ("n_tokens", pa.int64()), ("n_known", pa.int64()), ("base_score", pa.float64()), ("score", pa.float64())])

    def score(parts: pa.Table, words: pa.Table) -> pa.Table:
        words = words.sort_by("number")
        counts, by_state = words["n"].to_numpy(), np.stack([words[f"s{k}"].to_numpy() for k in range(states)], 1) / FRACTION
        emit = np.where(counts[:, None] > 0, _shrunk(counts, by_state, share), unseen) / of_state
        model, log_word = HiddenMarkov(start, move, emit), np.log10((counts + 0.5) / whole)
        part = parts.to_pylist()[0]
        texts = _texts(part)
        scores = np.concatenate([model.forward(group) for group in _groups(texts, 3_000_000)])
        columns = (part["docs"], part["held_out"], [len(t) for t in texts], [np.count_nonzero(counts[t]) for t in texts], [log_word[t].sum() for t in texts], scores)
        return pa.Table.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)

    texts = encoded.select("part", "docs", "held_out", "lengths", "numbers")
    scored = texts.groupBy("part").cogroup(told.groupBy("part")).applyInArrow(
        score, "doc long, held_out boolean, n_tokens long, n_known long, base_score double, score double")
    return scored.select(F.col("doc").alias(id_col), "held_out", "n_tokens", "n_known", F.lit(n_train).cast("long").alias("train_tokens"), "base_score", "score")
