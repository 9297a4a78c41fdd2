"""Text quality by a regularised quadratic discriminant.

Each class of labelled documents is a normal distribution over transformed text
statistics. Its covariance is shrunk towards the pooled one and the diagonal, and kept
as a Cholesky factor; a document's score compares its density under both classes.
"""

from __future__ import annotations

import math
import operator
import string
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rawform.llm.common import saved, utf8

_UPPER, _LOWER = string.ascii_uppercase.encode(), string.ascii_lowercase.encode()
_DIGITS, _STOPS = b"0123456789", b".,;:?'\"()-"
_SYMBOLS = bytes(set(string.punctuation.encode()) - set(_STOPS))
STATISTICS = 11


def _log_odds(part: float, whole: float) -> float:
    return math.log((part + 0.5) / (max(whole - part, 0) + 0.5))


def text_statistics(text: bytes | None) -> list[float]:
    """Transformed statistics of a whole text; an empty text has those of no words."""
    text = text or b""
    words, lines = text.split(), text.split(b"\n")
    n, size = len(words), len(text)

    def of(kind: bytes) -> int:
        return size - len(text.translate(None, kind))

    upper, lower = of(_UPPER), of(_LOWER)
    return [
        math.log1p(n),
        math.log1p(size / (n + 1)),
        _log_odds(upper, upper + lower),
        _log_odds(of(_DIGITS), size),
        _log_odds(of(_SYMBOLS), n),
        _log_odds(of(_STOPS), n),
        _log_odds(sum(map(operator.eq, words, words[1:])), n),
        math.log((len(set(words)) + 1) / (n + 1)) / math.log(n + 3),
        math.log1p(n / len(lines)),
        _log_odds(len(lines) - len(set(lines)), len(lines)),
        _log_odds(sum(1 for w in words if len(w) == 1), n),
    ]


class QuadraticDiscriminant:
    """Class densities from the counts, sums and products of labelled statistics."""

    def __init__(self, moments: np.ndarray, shrink: float = 0.1, ridge: float = 0.02):
        """``moments[c]`` is the sum of outer products of (1, statistics) in class c."""
        self.counts = moments[:, 0, 0]
        self.classes = []
        if (self.counts < 2).any():
            return
        means = moments[:, 0, 1:] / self.counts[:, None]
        scatter = moments[:, 1:, 1:] - self.counts[:, None, None] * (
            means[:, :, None] * means[:, None, :]
        )
        pooled = scatter.sum(0) / self.counts.sum()
        for mean, within, count in zip(means, scatter, self.counts):
            weight = shrink + (1 - shrink) * STATISTICS / (STATISTICS + count)
            covariance = (1 - weight) * within / count + weight * pooled
            covariance += ridge * np.diag(np.diag(pooled) + 1e-3)
            factor = np.linalg.cholesky(covariance)
            inverse = np.linalg.inv(factor)
            constant = math.log(count / self.counts.sum()) - np.log(np.diag(factor)).sum()
            self.classes.append((mean, inverse, constant))

    def score(self, statistics: np.ndarray) -> np.ndarray:
        """Probability of class 1; its share of the labels if a class has too few rows."""
        if not self.classes:
            return np.full(len(statistics), (self.counts[1] + 0.5) / (self.counts.sum() + 1))
        bad, good = (
            constant - 0.5 * (((statistics - mean) @ inverse.T) ** 2).sum(1)
            for mean, inverse, constant in self.classes
        )
        return 1 / (1 + np.exp(np.clip(bad - good, -500, 500)))


def _moments(labelled: DataFrame) -> np.ndarray:
    width = STATISTICS + 1

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, width, width))
        for batch in batches:
            label = batch.column(0).to_numpy(zero_copy_only=False)
            rows = batch.column(1).flatten().to_numpy().reshape(-1, STATISTICS)
            rows = np.column_stack([np.ones(len(rows)), rows])
            for kind in (0, 1):
                some = rows[label == kind]
                total[kind] += some.T @ some
        yield pa.RecordBatch.from_arrays(
            [pa.array(range(total.size), pa.int32()), pa.array(total.ravel())], ["cell", "total"]
        )

    sums = labelled.mapInArrow(add, "cell int, total double").groupBy("cell").sum("total")
    moments = np.zeros(2 * width * width)
    for cell, value in sums.collect():
        moments[cell] = value
    return moments.reshape(2, width, width)


def score_quality(docs: DataFrame, labels: DataFrame, threshold: float = 0.7) -> DataFrame:
    """Quality of every document of ``docs``, learnt from ``labels`` (``doc_id``, ``label``).

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Null texts are
    empty, repeated rows are returned as often as they occur. Labels other than 0 and 1
    are ignored; an id with both labels counts for both.

    Returns ``doc_id``, ``score`` (probability of label 1) and ``predicted``.
    """

    def measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [text_statistics(t) for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(rows, pa.list_(pa.float64()))], ["doc_id", "statistics"]
            )

    measured = saved(
        docs.select(F.col("doc_id").cast("bigint"), utf8("text")).mapInArrow(
            measure, "doc_id bigint, statistics array<double>"
        ),
        "statistics",
    )
    known = labels.where("label in (0, 1)").select("doc_id", F.col("label").cast("int")).distinct()
    model = QuadraticDiscriminant(_moments(measured.join(known, "doc_id").select("label", "statistics")))

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.column(1).flatten().to_numpy().reshape(-1, STATISTICS)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(model.score(rows), pa.float64())], ["doc_id", "score"]
            )

    return measured.mapInArrow(score, "doc_id bigint, score double").withColumn(
        "predicted", (F.col("score") >= threshold).cast("int")
    )
