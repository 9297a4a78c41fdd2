"""Toxic language by weak supervision.

Many small voters, each a word stem that speaks for toxicity, a list of common insults
or a writing pattern, vote on labelled documents together with the given label. A
generative model of the votes estimates how often each voter speaks up in toxic and in
other documents, and counts voters that repeat each other for less. A linear classifier
is then trained on its posterior labels and scores every document.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rawform.llm.common import saved

_WORD = re.compile(r"[^\W\d_]+")
_SHOUT = re.compile(r"[A-Z]{4,}[^a-z]{0,3}!")
STEM_LENGTHS = range(4, 9)
# Common English insults, as one voter.
INSULTS = frozenset(
    "idiot moron stupid loser scum trash worthless pathetic disgusting clown imbecile jerk".split()
)


def words_in(text: str | None) -> set[str]:
    return set(_WORD.findall(text.lower())) if text else set()


def stems_of(words: Iterable[str]) -> set[str]:
    """Beginnings of words, and words as a whole (ending in a space)."""
    stems = {w + " " for w in words}
    for size in STEM_LENGTHS:
        stems.update(w[:size] for w in words if len(w) >= size)
    return stems


class Voters:
    """Which voters speak up in a text: stems, then insults, then shouting."""

    def __init__(self, stems: list[str]):
        self.stems = stems
        self.by_head: dict[str, list[tuple[str, int]]] = defaultdict(list)
        for at, stem in enumerate(stems):
            self.by_head[stem[:3]].append((stem, at))

    def __len__(self) -> int:
        return len(self.stems) + 2

    def votes(self, text: str | None) -> list[int]:
        words, by_head, found = words_in(text), self.by_head, set()
        for word in words:
            if word[:3] in by_head:
                whole = word + " "
                found.update(at for stem, at in by_head[word[:3]] if whole.startswith(stem))
        if words & INSULTS:
            found.add(len(self.stems))
        if text and _SHOUT.search(text):
            found.add(len(self.stems) + 1)
        return sorted(found)


def _stem_counts(labelled: DataFrame) -> DataFrame:
    """How many toxic and other documents have each stem."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen = (Counter(), Counter())
            for text, toxic in zip(*(c.to_pylist() for c in batch.columns)):
                seen[toxic].update(stems_of(words_in(text)))
            stems = list(seen[0].keys() | seen[1].keys())
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(stems, pa.string()),
                    pa.array([seen[1][s] for s in stems], pa.int64()),
                    pa.array([seen[0][s] for s in stems], pa.int64()),
                ],
                ["stem", "toxic", "other"],
            )

    return (
        labelled.select("text", "toxic")
        .mapInArrow(count, "stem string, toxic bigint, other bigint")
        .groupBy("stem")
        .agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))
    )


def choose_stems(covered: dict[str, np.ndarray], least: int) -> list[str]:
    """Fewest stems that cover the toxic documents: each adds at least ``least`` new ones.

    ``covered`` has the toxic documents of every telling stem. Words that only appear
    beside a telling one, as in copies of one document, add none and are left out.
    """
    chosen: list[str] = []
    done: set[int] = set()
    left = {s: set(rows.tolist()) for s, rows in covered.items()}
    while left:
        best = max(left, key=lambda s: (len(left[s]), len(s), s))
        if len(left[best]) < least:
            break
        chosen.append(best)
        done |= left.pop(best)
        left = {s: rest for s, rows in left.items() if len(rest := rows - done) >= least}
    return chosen


def posterior_labels(votes: np.ndarray, given: np.ndarray, rounds: int = 25) -> np.ndarray:
    """Probability that each document is toxic under the generative model of its votes.

    The given label is one more voter, and a good start. Voters that agree more than
    their accuracy explains share their weight.
    """
    spoken = np.column_stack([given, votes]).astype(float)
    belief = np.where(given == 1, 0.95, 0.02)
    for _ in range(rounds):
        mass = np.stack([1 - belief, belief])
        rate = (mass @ spoken + 0.1) / (mass.sum(1, keepdims=True) + 1)
        rest = spoken - np.where(belief[:, None] > 0.5, rate[1], rate[0])
        size = np.sqrt((rest**2).sum(0)) + 1e-9
        related = np.maximum(rest.T @ rest / np.outer(size, size), 0)
        weight = 1 / related.sum(1)
        weight[0] = 1
        tell = np.log(rate[1] / rate[0]) * weight
        silent = np.log((1 - rate[1]) / (1 - rate[0])) * weight
        odds = math.log(mass[1].sum() / mass[0].sum()) + spoken @ tell + (1 - spoken) @ silent
        new = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
        if np.abs(new - belief).max() < 1e-4:
            break
        belief = new
    return belief


def features_of(votes: list[list[int]], voters: int, stems: int) -> np.ndarray:
    """One row per document: a constant, every vote, and whether and how many stems spoke."""
    rows = np.zeros((len(votes), voters + 3))
    rows[:, 0] = 1
    for row, found in zip(rows, votes):
        row[[1 + v for v in found]] = 1
        hits = sum(v < stems for v in found)
        row[-2:] = hits > 0, math.log1p(hits)
    return rows


def train_linear(rows: np.ndarray, target: np.ndarray, penalty: float = 0.05) -> np.ndarray:
    """Logistic regression on soft labels by Newton steps."""
    weights = np.zeros(rows.shape[1])
    ridge = np.full(len(weights), penalty)
    ridge[0] = 1e-6
    for _ in range(30):
        guess = 1 / (1 + np.exp(-np.clip(rows @ weights, -30, 30)))
        slope = rows.T @ (guess - target) + ridge * weights
        curve = (rows * (guess * (1 - guess))[:, None]).T @ rows + np.diag(ridge + 1e-9)
        step = np.linalg.solve(curve, slope)
        weights -= step * min(1.0, 5 / (np.abs(step).max() + 1e-9))
        if np.abs(step).max() < 1e-5:
            break
    return weights


def _votes(docs: DataFrame, voters: Voters) -> DataFrame:
    def vote(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [voters.votes(t) for t in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(1), pa.array(found, pa.list_(pa.int32()))], ["toxic", "votes"]
            )

    return docs.select("text", "toxic").mapInArrow(vote, "toxic int, votes array<int>")


def fit(docs: DataFrame, labels: DataFrame, fit_rows: int = 30_000):
    """Voters and classifier weights from about ``fit_rows`` labelled documents.

    The sample is drawn by a hash of ``doc_id``, so that its size, and with it the model,
    stays bounded. Without labels of both kinds the weights are None.
    """
    known = (
        labels.where("doc_id is not null and label in (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("label").cast("int").alias("toxic"))
    )
    total = known.count()
    drawn = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) < 1_000_003 * fit_rows / max(total, 1))
    sample = saved(
        # The sample's size is bounded by fit_rows.
        docs.select("doc_id", F.col("text").cast("string")).join(F.broadcast(drawn), "doc_id"),
        "toxicity-sample",
    )
    sizes = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    if len(sizes) < 2:
        return Voters([]), None
    share = sizes[1] / (sizes[0] + sizes[1])
    # Telling stems: nearly all their documents are toxic, beyond what chance gives.
    precision = F.col("toxic") / (F.col("toxic") + F.col("other"))
    telling = [
        r["stem"]
        for r in _stem_counts(sample)
        .where(precision >= 0.9)
        .where(F.col("toxic") * math.log(0.9 / share) >= 10)
        .orderBy(F.desc("toxic"), F.desc(F.length("stem")), "stem")
        .limit(20_000)
        .collect()
    ]
    toxic = [
        r["votes"] for r in _votes(sample.where("toxic = 1"), Voters(telling)).select("votes").collect()
    ]
    covered = defaultdict(list)
    for row, found in enumerate(toxic):
        for voter in found:
            if voter < len(telling):
                covered[telling[voter]].append(row)
    least = max(3, round(sizes[1] / 200))
    voters = Voters(choose_stems({s: np.array(r) for s, r in covered.items()}, least))
    rows = _votes(sample, voters).collect()
    given = np.array([r["toxic"] for r in rows])
    features = features_of([r["votes"] for r in rows], len(voters), len(voters.stems))
    return voters, train_linear(features, posterior_labels(features[:, 1:-2], given))


def score_toxicity(
    docs: DataFrame, labels: DataFrame, threshold: float = 0.7, fit_rows: int = 30_000
) -> DataFrame:
    """Toxicity of every document of ``docs``, learnt from ``labels`` (``doc_id``, ``label``).

    ``docs`` needs ``doc_id`` and ``text``. All its columns are returned, with ``score``
    (probability of label 1) and ``predicted`` in place of columns of those names. Null
    texts are empty, repeated rows are returned as often as they occur. If the labels do
    not have both kinds, every score is 0.
    """
    voters, weights = fit(docs, labels, fit_rows)
    kept = docs.drop("score", "predicted")
    at = kept.columns.index("text")

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            votes = [voters.votes(t) for t in batch.column(at).to_pylist()]
            if weights is None:
                scores = np.zeros(len(votes))
            else:
                rows = features_of(votes, len(voters), len(voters.stems))
                scores = 1 / (1 + np.exp(-np.clip(rows @ weights, -500, 500)))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(scores, pa.float64())], [*batch.schema.names, "score"]
            )

    schema = T.StructType([*kept.schema.fields, T.StructField("score", T.DoubleType())])
    return kept.mapInArrow(score, schema).withColumn(
        "predicted", (F.col("score") >= threshold).cast("int")
    )
