"""Toxicity scores by a small convolutional text classifier, trained here in numpy.

A word is the sum of hashed embeddings of itself and of its beginnings, so that
unseen forms of a known root still count. Filters over one, two and three words
are max-pooled over the whole text and feed one logistic unit. Training uses a
bounded, reproducible sample of labelled texts; every text is scored, whole, in
the task that reads it.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from boardfeed.llm.tables import corpus_table, documents
from boardfeed.llm.textbytes import BYTE_CODES, IS_LETTER, LOWER, SLICE_BYTES, Spans, Words, slices

LABELLED_ROWS = 6_000
TOXIC_FROM = 0.7
PREFIXES = (4, 6)
WIDTHS = (1, 2, 3)
FILTERS = 4
DIMS = 8
BUCKETS = 1 << 17
EPOCHS = 3
LEAST_PER_LANGUAGE = 40


def word_features(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Embedding rows of every word (letters only, lower case), and the first word of each text."""
    plain = Words(LOWER[words.data], words.bounds, words.row, IS_LETTER)
    spans = Spans(BYTE_CODES[plain.data])
    ends = [plain.end, *(np.minimum(plain.start + n, plain.end) for n in PREFIXES)]
    hashes = [spans.hash(plain.start, end) + np.uint64(k) for k, end in enumerate(ends)]
    return np.stack([(h * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(47)).astype(np.int32) for h in hashes], 1), plain.first


@dataclass
class TextNet:
    """Hashed embeddings, convolutions of several widths, max pooling and a logistic unit."""

    embeddings: np.ndarray
    filters: list[np.ndarray]
    out: np.ndarray
    bias: float = 0.0
    scale: float = 1.0
    thresholds: dict[str, float] = field(default_factory=dict)

    def _embedded(self, features: np.ndarray) -> np.ndarray:
        total = self.embeddings[features[:, 0]]
        for k in range(1, features.shape[1]):
            total += self.embeddings[features[:, k]]
        return total

    def logits(self, features: np.ndarray, first: np.ndarray) -> np.ndarray:
        """One value for each text; ``first`` bounds the texts' words."""
        text = np.flatnonzero(np.diff(first))
        pooled = np.zeros((len(first) - 1, len(self.out)), np.float32)
        x = self._embedded(features)
        left = np.repeat(first[1:], np.diff(first)) - np.arange(len(x))  # words up to the text's end
        for k, bank in enumerate(self.filters):
            width, n = len(bank), len(x) - len(bank) + 1
            if n <= 0 or not len(text):
                continue
            z = np.zeros((len(x), FILTERS), np.float32)
            for j in range(width):
                z[:n] += x[j : j + n] @ bank[j]
            z[left < width] = 0
            pooled[text, k * FILTERS : (k + 1) * FILTERS] = np.maximum(np.maximum.reduceat(z, first[text]), 0)
        return pooled @ self.out + self.bias

    def scores(self, features: np.ndarray, first: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-self.scale * np.clip(self.logits(features, first), -30, 30)))

    def learn(self, features: np.ndarray, label: int, rate: float, memory: list[np.ndarray]) -> None:
        """One gradient step on one text; only the pooled positions carry gradient."""
        x = self._embedded(features)
        taken = []
        pooled = np.zeros(len(self.out), np.float32)
        for k, bank in enumerate(self.filters):
            n = len(x) - len(bank) + 1
            if n <= 0:
                continue
            z = sum(x[j : j + n] @ bank[j] for j in range(len(bank)))
            best = z.argmax(0)
            for f, at in enumerate(best):
                if z[at, f] > 0:
                    pooled[k * FILTERS + f] = z[at, f]
                    taken.append((k, f, at))
        error = 1 / (1 + np.exp(-np.clip(pooled @ self.out + self.bias, -30, 30))) - label
        out = self.out.copy()
        self.out -= rate * error * pooled / (1 + np.abs(pooled))
        self.bias -= rate * error
        for k, f, at in taken:
            push = error * out[k * FILTERS + f]
            for j in range(len(self.filters[k])):
                step, rows = push * self.filters[k][j][:, f], features[at + j]
                self.filters[k][j][:, f] -= 0.1 * rate * push * x[at + j]
                memory[0][rows] += step @ step
                self.embeddings[rows] -= (rate / np.sqrt(1 + memory[0][rows]))[:, None] * step


def _log_odds(texts: list[np.ndarray], labels: np.ndarray) -> np.ndarray:
    """How much more often each hashed word stands in toxic texts, shrunk for rare ones."""
    seen, toxic = np.zeros(BUCKETS), np.zeros(BUCKETS)
    for features, label in zip(texts, labels, strict=True):
        rows = np.unique(features)
        seen[rows] += 1
        toxic[rows] += label
    rate = max(labels.mean(), 1e-3) if len(labels) else 0.1
    share = (toxic + 4 * rate) / (seen + 4)
    return np.log(share / (1 - np.minimum(share, 0.999))) - np.log(rate / (1 - min(rate, 0.999)))


def best_threshold(scores: np.ndarray, labels: np.ndarray) -> float:
    """The middle of the gap at which the F1 measure is highest."""
    order = np.argsort(-scores, kind="stable")
    hits = np.cumsum(labels[order])
    f1 = 2 * hits / (np.arange(1, len(order) + 1) + max(1, labels.sum()))
    ranked = scores[order]
    f1[:-1][ranked[:-1] == ranked[1:]] = -1  # equal scores can't be told apart
    at = int(f1.argmax())
    return float((ranked[at] + ranked[min(at + 1, len(order) - 1)]) / 2)


def train(texts: pa.ChunkedArray, labels: np.ndarray, languages: list[str | None]) -> TextNet:
    """Fit the net on four fifths of the texts, and the thresholds on the others."""
    rng = np.random.default_rng(5)
    features = []
    for words in slices(texts):
        found, first = word_features(words)
        features += np.split(found, first[1:-1])
    held = np.arange(len(labels)) % 5 == 0
    fitted = np.flatnonzero(~held)
    odds = _log_odds([features[i] for i in fitted], labels[fitted])
    embeddings = (rng.standard_normal((BUCKETS, DIMS)) * 0.01).astype(np.float32)
    embeddings[:, 0] = odds / (1 + len(PREFIXES))
    filters = [(rng.standard_normal((w, DIMS, FILTERS)) * 0.1).astype(np.float32) for w in WIDTHS]
    for bank in filters:
        bank[:, 0, 0] = 1 / len(bank)
    net = TextNet(embeddings, filters, np.full(len(WIDTHS) * FILTERS, 0.3, np.float32), -3.0)
    memory = [np.zeros(BUCKETS, np.float32)]
    for epoch in range(EPOCHS):
        for i in rng.permutation(fitted):
            if len(features[i]):
                net.learn(features[i], labels[i], 0.1 / (1 + epoch), memory)
    if held.any() and 0 < labels[held].sum() < held.sum():
        logits = np.array([net.logits(features[i], np.array([0, len(features[i])]))[0] for i in np.flatnonzero(held)])
        truth, spoken = labels[held], np.array([str(languages[i]) for i in np.flatnonzero(held)])
        cut = best_threshold(logits, truth)
        net.bias -= cut - np.log(TOXIC_FROM / (1 - TOXIC_FROM))
        logits -= cut - np.log(TOXIC_FROM / (1 - TOXIC_FROM))
        for language in sorted(set(spoken)):
            own = spoken == language
            if min(truth[own].sum(), (1 - truth[own]).sum()) >= LEAST_PER_LANGUAGE:
                net.thresholds[str(language)] = float(1 / (1 + np.exp(-best_threshold(logits[own], truth[own]))))
    return net


def held_out(doc_id: str = "doc_id") -> Column:
    """The third of the documents that no training reads."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 3 == 1, F.lit(False))


def fit(docs: DataFrame, labels: DataFrame, rows: int = LABELLED_ROWS) -> TextNet:
    """Train on at most ``rows`` labelled documents outside the held-out third."""
    sample = labels.where(~held_out() & F.col("toxic").isin(0, 1)).select("doc_id", "toxic").dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id")).limit(rows)
    language = "lang" if "lang" in docs.columns else F.lit(None).cast("string").alias("lang")
    table = docs.select("doc_id", "text", language).join(F.broadcast(sample), "doc_id").toArrow().sort_by("doc_id")
    return train(table["text"], table["toxic"].to_numpy().astype(np.int64), table["lang"].to_pylist())


def with_toxicity(docs: DataFrame, net: TextNet, score: str = "score", threshold: str = "threshold") -> DataFrame:
    """Adds to every row of ``docs(text, lang)`` its score and the threshold for its language.

    The score, 0 to 1, comes from the text alone; the threshold is the general
    one where the language is null or had too few ratings. Null and empty texts
    score as texts without any telling word.
    """

    @F.arrow_udf(DoubleType())
    def scored(texts: pa.Array) -> pa.Array:
        scores = [net.scores(*word_features(words)) for words in slices(texts, SLICE_BYTES // 2)]
        return pa.array(np.concatenate([np.zeros(0), *scores]), pa.float64())

    limit = F.lit(TOXIC_FROM)
    for name, value in net.thresholds.items() if "lang" in docs.columns else ():
        limit = F.when(F.col("lang") == name, F.lit(value)).otherwise(limit)
    return docs.withColumn(score, scored("text")).withColumn(threshold, limit)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, and which documents training never saw."""
    docs = documents(spark, folder)
    net = fit(docs, corpus_table(spark, folder, "labels"))
    rows = with_toxicity(docs.select("doc_id", "lang", "text"), net)
    predicted = (F.col("score") >= TOXIC_FROM).cast("int")
    return rows.select("doc_id", held_out().alias("held_out"), "score", predicted.alias("predicted"), "threshold")
