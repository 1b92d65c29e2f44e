"""Predicts the language of documents from character n-grams.

The model is a sparse multinomial logistic regression on TF-IDF weights of hashed n-grams of
one to four characters. It is trained with follow-the-regularised-leader and an elastic-net
penalty, which leaves most weights at zero, on a bounded sample of every label's documents, so
that rare languages are learnt too; the temperature that makes its probabilities honest is
fitted on the part of the sample that training did not see. Document frequencies are counted
over all texts.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

SIZES = (1, 2, 3, 4)
BUCKETS = 1 << 15
#: Labelled documents fitted, about, whatever the input's size; each label has an equal share.
TRAIN_ROWS = 6_000
#: The least share of a label, however many labels there are.
LABEL_ROWS = 100
#: Characters hashed at a time, to bound a task's memory.
SLAB = 1 << 20
UNKNOWN = "und"

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def ngram_counts(text: str) -> np.ndarray:
    """How often each bucket's n-grams occur in the whole lower-cased text.

    Everything but letters counts as one space, so that punctuation and digits say nothing.
    """
    counts = np.zeros(BUCKETS, np.int64)
    lowered = text.lower()
    overlap = max(SIZES) - 1
    for begin in range(0, len(lowered), SLAB):
        # A slab repeats the last characters before it; only n-grams that end in it count.
        before = min(begin, overlap)
        points = np.frombuffer(lowered[begin - before:begin + SLAB].encode("utf-32-le", "surrogatepass"), np.uint32)
        other = (points < 97) | ((points > 122) & (points < 170))
        points = np.where(other, np.uint32(32), points).astype(np.uint64)
        for size in SIZES:
            if len(points) < size:
                continue
            hashed = np.full(len(points) - size + 1, size, np.uint64)
            for k in range(size):
                hashed = (hashed ^ points[k:k + len(hashed)]) * _MULTIPLIER
            own = hashed[max(0, before - size + 1):]
            counts += np.bincount((own >> np.uint64(49)).astype(np.int64), minlength=BUCKETS)
    return counts


#: The buckets that a text has, and a value for each.
Sparse = tuple[np.ndarray, np.ndarray]


def _present(counts: np.ndarray) -> Sparse:
    buckets = np.flatnonzero(counts)
    return buckets, counts[buckets]


@dataclass(frozen=True)
class LanguageModel:
    """Weights per n-gram bucket and language, with the inverse document frequencies."""

    languages: tuple[str, ...]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def features(self, counts: Sparse) -> Sparse:
        """Log-scaled TF-IDF of unit length."""
        buckets, n = counts
        x = np.log1p(n) * self.idf[buckets]
        return buckets, x / max(np.sqrt((x * x).sum()), 1e-12)

    def scores(self, features: Sparse) -> np.ndarray:
        buckets, x = features
        return x @ self.weights[buckets]

    def probabilities(self, scores: np.ndarray) -> np.ndarray:
        scores = scores / self.temperature
        scores = np.exp(scores - scores.max(axis=-1, keepdims=True))
        return scores / scores.sum(axis=-1, keepdims=True)


def fit(features: list[Sparse], labels: np.ndarray, n_labels: int, passes: int = 3, batch: int = 16, rate: float = 1.0,
        l1: float = 0.002, l2: float = 0.001) -> np.ndarray:
    """Follow-the-regularised-leader on multinomial log loss, in small batches.

    A batch changes only the weights of the buckets that its texts have.
    """
    z = np.zeros((BUCKETS, n_labels))
    n = np.zeros_like(z)
    weights = np.zeros_like(z)
    order = np.random.default_rng(0)
    for _ in range(passes):
        shuffled = order.permutation(len(features))
        for at in range(0, len(shuffled), batch):
            rows = shuffled[at:at + batch]
            every = [features[i] for i in rows]
            own, column = np.unique(np.concatenate([buckets for buckets, _ in every]), return_inverse=True)
            x = np.zeros((len(rows), len(own)))
            x[np.repeat(np.arange(len(rows)), [len(values) for _, values in every]), column] = np.concatenate([values for _, values in every])
            scores = x @ weights[own]
            scores = np.exp(scores - scores.max(1, keepdims=True))
            error = scores / scores.sum(1, keepdims=True)
            error[np.arange(len(rows)), labels[rows]] -= 1
            gradient = x.T @ error / len(rows)
            total = n[own] + gradient * gradient
            z[own] += gradient - (np.sqrt(total) - np.sqrt(n[own])) / rate * weights[own]
            n[own] = total
            weights[own] = np.where(np.abs(z[own]) > l1, -(z[own] - np.sign(z[own]) * l1) / ((1 + np.sqrt(total)) / rate + l2), 0.0)
    return weights


def calibrate(model: LanguageModel, features: list[Sparse], labels: np.ndarray, weights: np.ndarray) -> LanguageModel:
    """The temperature with the smallest log loss on held-back rows; a row counts by its weight."""
    if not len(labels):
        return model
    scores = np.array([model.scores(x) for x in features])
    trial = lambda t: LanguageModel(model.languages, model.idf, model.weights, float(t))
    loss = lambda m: -np.average(np.log(np.maximum(m.probabilities(scores)[np.arange(len(labels)), labels], 1e-12)), weights=weights)
    return min(map(trial, np.geomspace(0.02, 4, 40)), key=loss)


def _document_frequencies(docs: DataFrame) -> tuple[int, np.ndarray]:
    """Documents, and how many have each bucket, over all whole texts."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pd.DataFrame]:
        n, seen = 0, np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for text in batch.column(0):
                seen += ngram_counts(text.as_py()) > 0
                n += 1
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(-1, BUCKETS)), pa.array(np.r_[n, seen])], ["bucket", "docs"])

    # A row for each bucket, however many documents there are.
    rows = (docs.select("text").mapInArrow(count, "bucket long, docs long").groupBy("bucket").agg(F.sum("docs").alias("docs"))).toPandas()
    found = np.zeros(BUCKETS + 1, np.int64)
    found[rows["bucket"] + 1] = rows["docs"]
    return int(found[0]), found[1:]


def _sample(labelled: DataFrame, rows: int, model: LanguageModel) -> pd.DataFrame:
    """Features of about `rows` different texts, in equal shares for the labels.

    A label with fewer texts than its share gives all of them; of others, the texts with the
    smallest hashes are taken. `weight` is how many texts of its label a row stands for.
    """

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [model.features(_present(ngram_counts(t.as_py()))) for t in batch.column(0)]
            yield pa.RecordBatch.from_arrays([pa.array([b.astype(np.uint16).tobytes() for b, _ in found], pa.binary()),
                                              pa.array([x.astype(np.float32).tobytes() for _, x in found], pa.binary()),
                                              *batch.columns[1:]], ["buckets", "values", "label", "weight"])

    hashed = labelled.withColumn("hash", F.xxhash64("text"))
    texts = hashed.groupBy("label").agg(F.approx_count_distinct("hash", 0.02).alias("texts"))
    share = F.greatest(F.lit(rows) / F.count("*").over(Window.partitionBy()), F.lit(float(LABEL_ROWS)))
    weights = texts.select("label", F.greatest(F.col("texts") / share, F.lit(1.0)).alias("weight"))  # a row for each language
    place = F.col("hash") / F.lit(2.0 ** 64) + 0.5  # between 0 and 1
    chosen = (hashed.join(F.broadcast(weights), "label").where((F.col("weight") <= 1.05) | (place * F.col("weight") < 1))
              .groupBy("label", "hash", "weight").agg(F.min("text").alias("text")))
    return (chosen.orderBy("label", "hash").select("text", "label", "weight")
            .mapInArrow(count, "buckets binary, values binary, label string, weight double").toPandas())


def train_language_model(docs: DataFrame, train_rows: int = TRAIN_ROWS, text_col: str = "text", label_col: str = "lang") -> LanguageModel:
    """Learn from the documents that have a text and a label.

    About `train_rows` of them, chosen by a hash of the text and in equal shares for the
    labels, are fitted, so every label is known; document frequencies cover every text.
    Without any labelled text the model knows no language.
    """
    labelled = docs.select(F.col(text_col).alias("text"), F.col(label_col).cast("string").alias("label")).dropna()
    n, seen = _document_frequencies(labelled)
    idf = np.log((1 + n) / (1 + seen)) + 1
    sample = _sample(labelled, train_rows, LanguageModel((), idf, np.empty((0, 0))))
    languages = tuple(sorted(set(sample["label"])))
    model = LanguageModel(languages, idf, np.zeros((BUCKETS, len(languages))))
    if not languages:
        return model
    # Views of the sample's own bytes, so that it is held once.
    features = [(np.frombuffer(b, np.uint16), np.frombuffer(x, np.float32)) for b, x in zip(sample["buckets"], sample["values"])]
    labels = np.searchsorted(languages, sample["label"])
    # Every fifth text of each label is held back.
    held = (sample.groupby("label").cumcount() % 5 == 4).to_numpy()
    part = lambda rows: [features[i] for i in np.flatnonzero(rows)]
    model = LanguageModel(languages, idf, fit(part(~held), labels[~held], len(languages)))
    return calibrate(model, part(held), labels[held], sample["weight"].to_numpy()[held])


def predict_language(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text",
                     carried: tuple[str, ...] = ()) -> DataFrame:
    """The likeliest language of every whole text, and its probability.

    Returns the id, the `carried` columns as they are, `lang_pred` and `score`. A NULL text
    and one without any letter are `und` with score 0, as is every text if the model knows
    no language. Repeated rows are judged alike; other columns are ignored.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)  # fixed size: buckets times languages

    def predict(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = sent.value
        for batch in batches:
            names, scores = [], []
            for text in batch.column(text_col):
                text = text.as_py()
                if not text or not known.languages or not any(map(str.isalpha, text)):
                    names.append(UNKNOWN)
                    scores.append(0.0)
                    continue
                p = known.probabilities(known.scores(known.features(_present(ngram_counts(text)))))
                names.append(known.languages[int(p.argmax())])
                scores.append(float(p.max()))
            yield pa.RecordBatch.from_arrays([*map(batch.column, returned), pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                                             [*returned, "lang_pred", "score"])

    returned = list(dict.fromkeys([id_col, *carried]))
    schema = T.StructType([docs.schema[c] for c in returned]).add("lang_pred", "string").add("score", "double")
    return docs.select(*dict.fromkeys([*returned, text_col])).mapInArrow(predict, schema)
