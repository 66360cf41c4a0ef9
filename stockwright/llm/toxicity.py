"""Severity of abusive language by cumulative-link ordinal regression on words.

One weight vector scores a text's words; ordered thresholds on that score part
the grades, so every grade learns from all documents. The expected grade is the
severity of a text.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockwright.llm.labelled import training_sample
from stockwright.llm.scoring import add_scores
from stockwright.llm.words import LETTERS, Words, slices

#: Labelled documents to learn from at most, places for word hashes, and words that get a weight.
SAMPLE, PLACES, WORDS = 12000, 1 << 20, 4096
#: Different abusive words from which a toxic text has the second and the third grade.
STRONG, SEVERE = 3, 6


def features(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The distinct words of each text, without case and signs, as places of a hash table; and where each text's start."""
    words = Words(column, LETTERS)
    owner = np.repeat(np.arange(len(column), dtype=np.uint64), words.counts)
    keys = (owner << np.uint64(20)) | (words.hashes(fold_case=True) % np.uint64(PLACES))
    keys.sort()
    keys = keys[np.flatnonzero(np.diff(keys, prepend=~keys[:1]))]
    return (keys % np.uint64(PLACES)).astype(np.int64), np.searchsorted(keys >> np.uint64(20), np.arange(len(column) + 1))


def _sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    total = np.concatenate([[0.0], np.cumsum(values, dtype=np.float64)])
    return total[first[1:]] - total[first[:-1]]


def _association(places: np.ndarray, first: np.ndarray, positive: np.ndarray) -> np.ndarray:
    """How many standard deviations more often than by chance each word occurs in positive texts."""
    owner = np.repeat(np.arange(len(positive)), np.diff(first))
    every = np.bincount(places, minlength=PLACES)
    hits = np.bincount(places[positive[owner]], minlength=PLACES)
    rate = positive.mean() if len(positive) else 0.0
    return (hits - every * rate) / np.sqrt(np.maximum(every * rate * (1 - rate), 1.0))


@dataclass
class OrdinalModel:
    """P(grade > k) is the logistic function of the text's score less threshold k."""

    weights: np.ndarray
    thresholds: np.ndarray

    @classmethod
    def fit(cls, places: np.ndarray, first: np.ndarray, grades: np.ndarray, steps: int = 1500, rate: float = 0.1) -> OrdinalModel:
        """Learn by full-batch descent from the words that tell grades apart; the others keep a weight of 0."""
        top = int(grades.max(initial=0))
        strength = np.abs(_association(places, first, grades > 0))
        chosen = np.argsort(-strength, kind="stable")[:WORDS]
        chosen = chosen[strength[chosen] > 3.5]
        number = np.full(PLACES, -1)
        number[chosen] = np.arange(len(chosen))
        owner = np.repeat(np.arange(len(grades)), np.diff(first))
        used = number[places] >= 0
        own, word = owner[used], number[places[used]]
        above = grades[:, None] > np.arange(top)
        weights, base, gaps = np.zeros(len(chosen)), 0.0, np.zeros(max(top - 1, 0))
        squares = [np.full_like(x, 1e-6) for x in (weights, np.zeros(1), gaps)]
        for _ in range(steps if top else 0):
            thresholds = base + np.concatenate([[0.0], np.cumsum(np.exp(gaps))])
            score = np.bincount(own, weights[word], len(grades))
            error = (1 / (1 + np.exp(np.clip(thresholds - score[:, None], -40, 40))) - above) / len(grades)
            later = np.cumsum(-error.sum(0)[::-1])[::-1]
            slopes = np.bincount(word, error.sum(1)[own], len(chosen)) + 1e-5 * weights, np.array([later[0]]), later[1:] * np.exp(gaps)
            changes = []
            for square, slope in zip(squares, slopes):
                square += slope * slope
                changes.append(rate * slope / np.sqrt(square))
            weights, base, gaps = weights - changes[0], base - changes[1][0], gaps - changes[2]
        full = np.zeros(PLACES, np.float32)
        full[chosen] = weights
        return cls(full, base + np.concatenate([[0.0], np.cumsum(np.exp(gaps))]) if top else np.zeros(0))

    def chances(self, places: np.ndarray, first: np.ndarray) -> np.ndarray:
        """For each text, the chance of more than each grade but the last."""
        score = _sums(self.weights[places], first)
        return 1 / (1 + np.exp(np.clip(self.thresholds - score[:, None], -40, 40)))


def _graded(places: np.ndarray, first: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Grades of texts labelled only toxic or not: by how many different words a toxic one has that mark toxic texts."""
    marks = _sums((_association(places, first, toxic) > 4)[places], first)
    return toxic * (1 + (marks >= STRONG) + (marks >= SEVERE))


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Add severity (the expected grade), grade (the likeliest) and toxic (whether grade is over 0) to each document.

    docs needs doc_id and text; labels needs doc_id and either grade (0, 1, 2,
    ...) or toxic (0 or 1), from which three grades of toxic texts are made. At
    most 12000 labelled documents that are not held out are learned from; every
    whole text is scored. A null text counts as empty. Without labels all are 0.
    Other columns stay as they are.
    """
    label = "grade" if "grade" in labels.columns else "toxic"
    sample = training_sample(docs, labels, label, SAMPLE)

    def extract(batches):
        for part in slices(batches):
            places, first = features(part.column("text"))
            rows = [places[a:b].astype(np.int32).tobytes() for a, b in zip(first[:-1], first[1:])]
            yield pa.RecordBatch.from_arrays([part.column("label").cast(pa.int64()), pa.array(rows, pa.binary())], ["label", "places"])

    known = sorted(sample.mapInArrow(extract, "label long, places binary").collect())
    parts = [np.frombuffer(r.places, np.int32) for r in known]
    places = np.concatenate([*parts, np.zeros(0, np.int32)]).astype(np.int64)
    first = np.concatenate([[0], np.cumsum([len(x) for x in parts], dtype=np.int64)]).astype(np.int64)
    grades = np.array([r.label for r in known], np.int64)
    if label == "toxic" and len(grades):
        grades = _graded(places, first, grades > 0)
    shared = docs.sparkSession.sparkContext.broadcast(OrdinalModel.fit(places, first, grades))

    def predict(texts):
        over = shared.value.chances(*features(texts))
        return [over.sum(1), (over >= 0.5).sum(1)]

    scored = add_scores(docs.drop("toxic"), predict, {"severity": "double", "grade": "long"})
    return scored.withColumn("toxic", F.col("grade") > 0)


def document_toxicity(spark, sf_dir: str) -> DataFrame:
    """The severity of abusive language in each document."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").select("doc_id", "toxic")
    return score_toxicity(docs, labels).drop("text")
