"""Quality scores by a vote of the nearest labelled documents in a latent-semantic space.

Terms are pairs of neighbouring character kinds and the ways in which words
repeat; they describe how a text is written in any language. A singular value
decomposition of the weighted terms of labelled documents gives the space. Each
whole document is projected into it, compared with every labelled vector in one
matrix product, and scored by the labels of the most similar ones.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockwright.llm.labelled import held_out, training_sample
from stockwright.llm.scoring import add_scores
from stockwright.llm.words import Words, slices

#: Labelled documents that are broadcast at most, dimensions of the space, and neighbours that vote.
SAMPLE, DIMENSIONS, NEIGHBOURS = 4096, 32, 15
#: Documents compared with the labelled ones in one product.
BLOCK = 512


def _kinds() -> np.ndarray:
    """32 kinds of bytes: lower and upper case, digits, blanks, line ends, other characters, and common signs."""
    of = np.full(256, 5)
    of[0x61:0x7B], of[0x41:0x5B], of[0x30:0x3A], of[0x80:] = 0, 1, 2, 0
    of[[0x20, 0x09, 0x0B, 0x0C]], of[[0x0A, 0x0D]] = 3, 4
    for k, sign in enumerate(b".,;:!?'\"()-/|#*$%&<>@=+_[]"):
        of[sign] = 6 + k
    return of


KINDS = _kinds()
#: Pairs of kinds; then words that equal the word before, or one of the last 2 to 64.
TERMS = 1024 + 7


def terms(column: pa.Array) -> np.ndarray:
    """How often each term occurs in each text."""
    words = Words(column)
    kinds = KINDS[words.data]
    texts = np.repeat(np.arange(len(column)), np.diff(words.offsets))
    pairs = texts[1:] * 1024 + kinds[:-1] * 32 + kinds[1:]
    found = np.zeros((len(column), TERMS), np.float32)
    found[:, :1024] = np.bincount(pairs[texts[1:] == texts[:-1]], minlength=len(column) * 1024).reshape(-1, 1024)
    hashes, owner = words.hashes(fold_case=True), np.repeat(np.arange(len(column)), words.counts)
    order = np.lexsort((hashes, owner))
    again = (hashes[order][1:] == hashes[order][:-1]) & (owner[order][1:] == owner[order][:-1])
    distance = (order[1:] - order[:-1])[again]
    near = distance <= 64
    steps = np.ceil(np.log2(distance[near])).astype(int)
    found[:, 1024:] = np.bincount(owner[order][1:][again][near] * 7 + steps, minlength=len(column) * 7).reshape(-1, 7) * 8
    return found


@dataclass
class LatentSpace:
    """The term weights, the projection, and the labelled documents as unit vectors."""

    weights: np.ndarray
    axes: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    @staticmethod
    def _scaled(counts: np.ndarray) -> np.ndarray:
        return np.sqrt(counts / np.maximum(counts.sum(1, keepdims=True), 1))

    @classmethod
    def fit(cls, counts: np.ndarray, labels: np.ndarray, dimensions: int) -> LatentSpace:
        weights = np.log((1 + len(counts)) / (1 + (counts > 0).sum(0))).astype(np.float32) + 0.5
        _, _, axes = np.linalg.svd(cls._scaled(counts) * weights, full_matrices=False)
        space = cls(weights, axes[:dimensions].T, np.zeros(0), labels.astype(np.float32))
        space.vectors = space.project(counts)
        return space

    def project(self, counts: np.ndarray) -> np.ndarray:
        vectors = (self._scaled(counts) * self.weights) @ self.axes
        return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)

    def vote(self, counts: np.ndarray, neighbours: int) -> np.ndarray:
        """The mean label of the nearest documents, each weighted by how much closer it is than the next one after them."""
        score = np.empty(len(counts))
        few = min(neighbours, len(self.labels))
        for low in range(0, len(counts), BLOCK):
            cosines = self.project(counts[low : low + BLOCK]) @ self.vectors.T
            near = np.argpartition(-cosines, few - 1, axis=1)[:, :few]
            close = np.take_along_axis(cosines, near, 1)
            weight = 1 / (1.0001 - np.clip(close, -1, 1))
            score[low : low + BLOCK] = (weight * self.labels[near]).sum(1) / weight.sum(1)
        return np.clip(score, 0, 1)


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Add score (0 to 1, higher is better) and predicted (1 from a score of 0.5) to each document.

    docs needs doc_id and text, labels needs doc_id and quality (0 or 1). At most
    4096 labelled documents that are not held out form the space. A null text
    counts as empty and is scored like one; without any label all scores are 0.5.
    Other columns stay as they are.
    """
    sample = training_sample(docs, labels, "quality", SAMPLE)

    def count(batches):
        for part in slices(batches):
            yield pa.RecordBatch.from_arrays([part.column("label").cast(pa.int64()), pa.array([x.tobytes() for x in terms(part.column("text"))])], ["label", "terms"])

    known = sample.mapInArrow(count, "label long, terms binary").collect()
    if not known:
        return docs.withColumns({"score": F.lit(0.5), "predicted": F.lit(1)})
    known.sort(key=lambda r: (r.label, r.terms))
    space = LatentSpace.fit(np.stack([np.frombuffer(r.terms, np.float32) for r in known]), np.array([r.label for r in known]), DIMENSIONS)
    shared = docs.sparkSession.sparkContext.broadcast(space)
    scored = add_scores(docs.drop("predicted"), lambda texts: [shared.value.vote(terms(texts), NEIGHBOURS)], {"score": "double"})
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_quality(spark, sf_dir: str) -> DataFrame:
    """The quality score of each document, with whether it was held out from learning."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    return score_quality(docs, labels).select("doc_id", held_out().alias("held_out"), "score", "predicted")
