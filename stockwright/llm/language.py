"""Language identification with a small convolutional network over bytes.

Filters of three widths slide over windows of 256 bytes; each keeps its largest
response, and a softmax layer turns these into language probabilities. The
network is trained in numpy on a bounded sample of labelled text. Every byte of
every document is scored: a document's probabilities are the mean over its
windows, weighted by their letters.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockwright.llm.labelled import held_out
from stockwright.llm.scoring import add_scores
from stockwright.llm.words import LETTERS, text_bytes

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 8
#: Documents for each language, and windows for each document, to learn from.
SAMPLE, SAMPLE_WINDOWS = 1500, 4
#: With more languages than this, each has fewer documents to learn from, so that the sample stays bounded.
LANGUAGES = 256
UNDETERMINED = "und"


def _symbols() -> np.ndarray:
    """128 classes of bytes: each letter, space, digit, other ASCII, and the bytes of longer characters."""
    of = np.full(256, 28, np.uint8)
    of[[0x20, *range(0x09, 0x0E)]] = 0
    of[0x30:0x3A] = 27
    of[0x61:0x7B] = of[0x41:0x5B] = np.arange(1, 27)
    of[0x80:0xC0] = 29 + np.arange(64)
    of[0xC0:0xE0] = 93 + np.arange(32)
    of[0xE0:0x100] = 125 + np.arange(32) // 16
    return of


SYMBOLS = _symbols()


class ByteNetwork:
    """The network: filters[w][j] holds each filter's weight for each byte class at position j."""

    def __init__(self, labels: list[str], seed: int = 7):
        random = np.random.default_rng(seed)
        self.labels = labels
        self.filters = [random.normal(0, 0.3, (width, 128, FILTERS)).astype(np.float32) for width in WIDTHS]
        self.out = random.normal(0, 0.1, (FILTERS * len(WIDTHS), len(labels))).astype(np.float32)
        self.bias = np.zeros(len(labels), np.float32)

    def fit(self, windows: np.ndarray, truth: np.ndarray, passes: int = 6, rate: float = 0.05, seed: int = 7) -> ByteNetwork:
        """Learn from rows of byte classes by minibatch descent; rare languages weigh as much as common ones."""
        random = np.random.default_rng(seed)
        weights = (len(truth) / np.bincount(truth, minlength=len(self.labels)).clip(1))[truth] / len(self.labels)
        parameters = [*self.filters, self.out, self.bias]
        squares = [np.full_like(p, 1e-3) for p in parameters]
        for _ in range(passes):
            order = random.permutation(len(truth))
            for rows in np.split(order, range(64, len(order), 64)):
                codes, pooled, tops = windows[rows], [], []
                for weight in self.filters:
                    length = codes.shape[1] - len(weight) + 1
                    response = sum(weight[j][codes[:, j : j + length]] for j in range(len(weight)))
                    tops.append(response.argmax(1))
                    pooled.append(np.take_along_axis(response, tops[-1][:, None], 1)[:, 0])
                pooled = np.concatenate(pooled, 1)
                error = _softmax(pooled @ self.out + self.bias)
                error[np.arange(len(rows)), truth[rows]] -= 1
                error *= weights[rows, None] / len(rows)
                back = np.split(error @ self.out.T, len(WIDTHS), 1)
                changes = []
                for weight, top, part in zip(self.filters, tops, back):
                    change = np.zeros_like(weight)
                    for j in range(len(weight)):
                        np.add.at(change[j], (np.take_along_axis(codes, top + j, 1), np.arange(FILTERS)), part)
                    changes.append(change)
                for p, s, change in zip(parameters, squares, [*changes, pooled.T @ error, error.sum(0)]):
                    s += change * change
                    p -= rate * change / np.sqrt(s)
        return self

    def tables(self) -> tuple[np.ndarray, np.ndarray]:
        """The filters as weights of two neighbouring bytes, so that a response is the sum of two rows."""
        near, far = [], []
        for weight in self.filters:
            near.append((weight[0][:, None] + weight[1][None]).reshape(-1, FILTERS))
            third = weight[2] if len(weight) > 2 else np.zeros((128, FILTERS), np.float32)
            fourth = weight[3] if len(weight) > 3 else np.zeros((128, FILTERS), np.float32)
            far.append((third[:, None] + fourth[None]).reshape(-1, FILTERS))
        return np.concatenate(near, 1), np.concatenate(far, 1)


def _softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(1, keepdims=True))
    return x / x.sum(1, keepdims=True)


def _score(network: ByteNetwork):
    near, far = network.tables()

    def score(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Language probabilities of each text."""
        counts = np.maximum(1, -(-np.diff(offsets) // WINDOW))
        texts = np.repeat(np.arange(len(counts)), counts)
        starts = (np.arange(len(texts)) - (np.cumsum(counts) - counts)[texts]) * WINDOW + offsets[:-1][texts]
        total = np.zeros((len(counts), len(network.labels)))
        padded = np.concatenate([SYMBOLS[data], np.zeros(WINDOW, np.uint8)])
        letters = np.concatenate([LETTERS[data], np.zeros(WINDOW, bool)])
        for low in range(0, len(texts), 512):
            own, begin = texts[low : low + 512], starts[low : low + 512]
            places = begin[:, None] + np.arange(WINDOW)
            inside = places < offsets[1:][own][:, None]
            codes = np.where(inside, padded[places], 0).astype(int)
            pairs = codes[:, :-1] * 128 + codes[:, 1:]
            response = near[pairs[:, :-2]]
            response += far[pairs[:, 2:]]
            found = _softmax(response.max(1) @ network.out + network.bias)
            np.add.at(total, own, found * ((letters[places] & inside).sum(1) + 1e-9)[:, None])
        return total / total.sum(1, keepdims=True)

    return score


def _train(docs: DataFrame) -> ByteNetwork | None:
    """Learn from windows at places drawn from the labelled documents that are not held out."""
    known = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull() & ~held_out())
    languages = F.count("*").over(Window.partitionBy(F.lit(0)))
    counts = F.broadcast(known.groupBy("lang").count().withColumn("wanted", F.least(F.lit(1.0), LANGUAGES / languages) * SAMPLE))
    share = F.col("count") * F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < F.col("wanted") * (1 << 20)
    places = [
        F.substring("text", F.pmod(F.xxhash64("doc_id", F.lit(k)), F.greatest(F.length("text") - WINDOW, F.lit(0)) + 1).cast("int") + 1, F.lit(WINDOW))
        for k in range(SAMPLE_WINDOWS)
    ]
    sample = known.join(counts, "lang").where(share).select("lang", F.explode(F.array(*places)).alias("text"))
    rows = sorted((r.lang, r.text) for r in sample.where(F.col("text").rlike(r"\p{L}")).collect())
    if not rows:
        return None
    labels = sorted({lang for lang, _ in rows})
    numbers = {lang: k for k, lang in enumerate(labels)}
    windows = np.zeros((len(rows), WINDOW), int)
    for k, (_, text) in enumerate(rows):
        codes = SYMBOLS[np.frombuffer(text.encode()[:WINDOW], np.uint8)]
        windows[k, : len(codes)] = codes
    return ByteNetwork(labels).fit(windows, np.array([numbers[lang] for lang, _ in rows]))


def identify_language(docs: DataFrame) -> DataFrame:
    """Add lang_pred, the language of each whole text, and score, its probability.

    docs needs doc_id, text and lang. The network learns from the rows with a
    lang whose doc_id is not held out; each text is then scored alone. A text
    that is null or has no letter gets 'und' and 0, and so does every text if no
    row has a lang. Other columns stay as they are.
    """
    network = _train(docs)
    if network is None:
        return docs.withColumns({"lang_pred": F.lit(UNDETERMINED), "score": F.lit(0.0)})
    shared = docs.sparkSession.sparkContext.broadcast(network)

    def predict(texts):
        chances = _score(shared.value)(*text_bytes(texts))
        return [np.array(shared.value.labels, object)[chances.argmax(1)], chances.max(1)]

    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    return add_scores(docs, predict, {"lang_pred": "string", "score": "double"}).withColumns({
        "lang_pred": F.when(lettered, F.col("lang_pred")).otherwise(UNDETERMINED),
        "score": F.when(lettered, F.col("score")).otherwise(0.0),
    })


def document_languages(spark, sf_dir: str) -> DataFrame:
    """The predicted language of each document, with whether it was held out from learning."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text", "lang")
    return identify_language(docs).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
