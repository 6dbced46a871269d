"""Quality grades by ordinal regression on hashed text.

Graded ratings are ordered, so one set of weights places a text on a line and
ordered thresholds cut the line into grades (a cumulative-link model). That
gives the expected grade and the probability of reaching a given grade, by which
documents are selected. Features are shares of hashed byte trigrams and of
repeated words over the whole text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from boardfeed.llm.tables import corpus_table, documents
from boardfeed.llm.textbytes import Words, slices

RATED_ROWS = 6_000
BUCKETS = 4_096
STEPS = 300
# Features are dense rows, so short texts are limited by their number.
TEXTS_AT_ONCE = 256
MIN_CHANCE = 0.5


def text_features(words: Words) -> np.ndarray:
    """Square roots of the shares of trigram buckets, and last the share of words that repeat the one before."""
    n = len(words)
    data = words.data.astype(np.uint32)
    size = np.diff(words.bounds)
    text = np.repeat(np.arange(n), size)
    code = (data[:-2] | data[1:-1] << np.uint32(8) | data[2:] << np.uint32(16)) * np.uint32(2654435761) >> np.uint32(20)
    inside = text[:-2] == text[2:]
    counts = np.bincount(text[:-2][inside] * BUCKETS + code[inside], minlength=n * BUCKETS).reshape(n, BUCKETS)
    hashes, owner = words.hashes(), words.texts_of_words()
    same = (hashes[1:] == hashes[:-1]) & (owner[1:] == owner[:-1])
    repeats = np.bincount(owner[1:][same], minlength=n) / np.maximum(1, np.diff(words.first))
    return np.concatenate([np.sqrt(counts / np.maximum(1, size - 2)[:, None]), np.sqrt(repeats)[:, None]], 1, dtype=np.float32)


@dataclass
class GradeModel:
    """P(grade > grades[k]) = sigmoid(text @ weights - cuts[k])."""

    grades: np.ndarray
    weights: np.ndarray
    cuts: np.ndarray

    def above(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(np.clip(self.cuts - (features @ self.weights)[:, None], -30, 30)))


def train(features: np.ndarray, ratings: np.ndarray, ridge: float = 1e-4) -> GradeModel:
    """Maximum likelihood by gradient steps with momentum; the cuts stay in order by construction."""
    grades, rank = np.unique(ratings, return_inverse=True)
    n, k = len(ratings), len(grades) - 1
    weights, gaps = np.zeros(features.shape[1], np.float32), np.ones(max(k, 0))
    if k < 1:
        return GradeModel(grades if len(grades) else np.zeros(1), weights, np.zeros(0))
    start = 0.0
    speed = [np.zeros_like(weights), np.zeros(k), 0.0]
    mean = features.mean(0)
    centred = features - mean
    spread = 1 / np.sqrt((centred**2).mean(0) + 1e-5)
    centred *= spread
    for _ in range(STEPS):
        cuts = start + np.concatenate([[0.0], np.cumsum(np.exp(gaps[1:]))])
        place = centred @ weights
        tail = np.concatenate([np.ones((n, 1)), 1 / (1 + np.exp(np.clip(cuts - place[:, None], -30, 30))), np.zeros((n, 1))], 1)
        chance = np.maximum(tail[np.arange(n), rank] - tail[np.arange(n), rank + 1], 1e-9)
        slope = tail * (1 - tail)
        up, down = slope[np.arange(n), rank] / chance, slope[np.arange(n), rank + 1] / chance
        toward = (centred.T @ (up - down).astype(np.float32)) / n - ridge * weights * n**0.5
        at_cut = np.zeros((n, k + 2))
        at_cut[np.arange(n), rank] -= up
        at_cut[np.arange(n), rank + 1] += down
        at_cut = at_cut[:, 1:-1].mean(0)
        after = np.cumsum(at_cut[::-1])[::-1]
        for i, (value, push) in enumerate(zip(speed, (toward * 0.02, np.r_[0.0, after[1:] * np.exp(gaps[1:])] * 0.5, at_cut.sum() * 0.5), strict=True)):
            speed[i] = 0.9 * value + push
        weights, gaps, start = weights + speed[0], gaps + speed[1], start + speed[2]
    cuts = start + np.concatenate([[0.0], np.cumsum(np.exp(gaps[1:]))])
    return GradeModel(grades, (weights * spread).astype(np.float32), cuts + float(mean @ (weights * spread)))


def fit(docs: DataFrame, ratings: DataFrame, rows: int = RATED_ROWS) -> GradeModel:
    """Train on at most ``rows`` of ``ratings(doc_id, grade)``; any ordered numbers serve as grades."""
    sample = ratings.where("grade is not null").dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id")).limit(rows)
    table = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").toArrow().sort_by("doc_id")
    features = [text_features(w) for w in slices(table["text"], texts=TEXTS_AT_ONCE)]
    return train(np.concatenate([np.zeros((0, BUCKETS + 1), np.float32), *features]), table["grade"].to_numpy())


def grade_documents(docs: DataFrame, model: GradeModel, at_least: float, min_chance: float = MIN_CHANCE) -> DataFrame:
    """Grade every row of ``docs(doc_id, text)``.

    Returns doc_id, expected_grade, chance (of a grade of ``at_least``) and
    selected (chance of ``min_chance`` or more). Null and empty texts have no
    features and get the lowest grade, with no chance of a higher one.
    """

    def graded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        passed = int(np.searchsorted(model.grades, at_least))
        for batch in batches:
            expected, chance = [np.zeros(0)], [np.zeros(0)]
            for words in slices(batch["text"], texts=TEXTS_AT_ONCE):
                above = model.above(text_features(words)) * (np.diff(words.first) > 0)[:, None]
                tail = np.concatenate([np.ones((len(above), 1)), above, np.zeros((len(above), 1))], 1)
                expected.append((-np.diff(tail, axis=1)) @ model.grades)
                chance.append(tail[:, min(passed, len(model.grades))])
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(np.concatenate(expected)), pa.array(np.concatenate(chance))], ["doc_id", "expected_grade", "chance"])

    rows = docs.select("doc_id", "text").mapInArrow(graded, f"doc_id {dict(docs.dtypes)['doc_id']}, expected_grade double, chance double")
    return rows.withColumn("selected", F.col("chance") >= min_chance)


def rating() -> Column:
    """0 for poor text, 1 for good but toxic text, 2 for good text."""
    return F.when(F.col("quality") == 0, 0).when(F.col("toxic") == 1, 1).when(F.col("quality") == 1, 2).alias("grade")


def quality_grades(spark: SparkSession, folder: str) -> DataFrame:
    """Expected grade of every document, and whether it is probably of good quality."""
    docs = documents(spark, folder)
    return grade_documents(docs, fit(docs, corpus_table(spark, folder, "labels").select("doc_id", rating())), at_least=1)
