"""Quality classifier: a linear model over character n-grams scaled by class log-count ratios.

Each text is described by which character n-grams it holds (hashed, present or
absent), and by whether some word stands two, three and more times in a row.  Every n-gram is scaled by how much more often good texts hold it than
bad ones (the naive Bayes log-count ratio), and a support vector machine is fitted
to the scaled vectors by dual coordinate descent.  A logistic curve, fitted on
a part of the sample that the machine did not see, turns margins into scores.
"""

from __future__ import annotations

import operator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import held_out, label_share, labelled_features, read_table, sigmoid, text_score, words

BITS = 18
LENGTHS = (1, 2, 3, 4)
RUNS = 8
MULTIPLIERS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D, 0x27D4EB2F], dtype=np.uint32)


def longest_run(text: str) -> int:
    """How many times in a row the text's most repeated word stands (0 without words)."""
    held = words(text)
    same = np.fromiter(map(operator.eq, held, held[1:]), dtype=bool, count=max(len(held) - 1, 0))
    changes = np.flatnonzero(np.concatenate([[True], ~same, [True]]))
    return int(np.diff(changes).max()) if held else 0


def ngrams(text: str) -> np.ndarray:
    """Sorted distinct buckets of the text's n-grams (none for an empty text).

    The first buckets also say whether a word stands 2, 3, ... RUNS times in a row.
    """
    codes = np.frombuffer(text.encode("utf-32-le"), dtype=np.uint32)
    seen = np.zeros(1 << BITS, dtype=bool)
    for n in LENGTHS:
        if len(codes) < n:
            break
        mixed = np.full(len(codes) - n + 1, n, dtype=np.uint32)
        for i in range(n):
            mixed += codes[i:len(codes) - n + 1 + i] * MULTIPLIERS[i]
            mixed ^= mixed >> np.uint32(15)
        seen[(mixed * MULTIPLIERS[0]) >> np.uint32(32 - BITS)] = True
    seen[2:min(longest_run(text), RUNS) + 1] = True
    return np.flatnonzero(seen).astype(np.int32)


@dataclass
class QualityModel:
    """weights: per n-gram bucket; slope, offset: margin to log-odds."""

    weights: np.ndarray
    ratios: np.ndarray
    slope: float = 1.0
    offset: float = 0.0

    def margin(self, grams: np.ndarray) -> float:
        norm = np.sqrt(np.square(self.ratios[grams]).sum())
        return float(self.weights[grams].sum() / max(norm, 1e-9))

    def score(self, grams: np.ndarray) -> float:
        return float(sigmoid(np.array(self.slope * self.margin(grams) + self.offset)))


def log_count_ratios(rows: list[np.ndarray], labels: np.ndarray, smoothing: float = 1.0) -> np.ndarray:
    """Per bucket: log of its share among good texts over its share among bad ones."""
    share = []
    for label in (1, 0):
        held = [r for r, y in zip(rows, labels) if y == label]
        counts = np.bincount(np.concatenate([*held, np.zeros(0, np.int32)]), minlength=1 << BITS)
        share.append((counts + smoothing) / (len(held) + 2 * smoothing))
    return np.log(share[0] / share[1])


def dual_coordinate_descent(rows: list[np.ndarray], values: list[np.ndarray], signs: np.ndarray, costs: np.ndarray,
                            epochs: int = 12, seed: int = 7) -> np.ndarray:
    """Weights of the hinge-loss machine: one dual variable at a time, bounded by its row's cost."""
    weights, dual = np.zeros(1 << BITS), np.zeros(len(rows))
    squares = np.array([max(float(v @ v), 1e-12) for v in values])
    order = np.random.default_rng(seed)
    for _ in range(epochs):
        moved = 0.0
        for i in order.permutation(len(rows)):
            gradient = signs[i] * float(weights[rows[i]] @ values[i]) - 1.0
            new = min(max(dual[i] - gradient / squares[i], 0.0), costs[i])
            if new != dual[i]:
                weights[rows[i]] += (new - dual[i]) * signs[i] * values[i]
                moved = max(moved, abs(new - dual[i]))
                dual[i] = new
        if moved < 1e-3:
            break
    return weights


def fit_logistic(margins: np.ndarray, labels: np.ndarray, weights: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the logistic curve through weighted 0/1 labels, by damped Newton steps."""
    x = np.column_stack([margins, np.ones(len(margins))])
    beta = np.array([1.0, 0.0])
    for _ in range(50):
        p = sigmoid(x @ beta)
        gradient = x.T @ (weights * (p - labels)) + 1e-3 * beta
        curvature = (x * (weights * p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2)
        step = np.linalg.solve(curvature, gradient)
        beta -= np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-6:
            break
    return float(beta[0]), float(beta[1])


def fit(rows: list[np.ndarray], labels: np.ndarray, good_share: float = 0.5, cost: float = 1.0) -> QualityModel:
    """Fit on n-gram rows; good_share is the share of good texts that scores are calibrated to.

    Without rows of both classes there is nothing to tell apart, and every text
    scores good_share.
    """
    if len(set(labels.tolist())) < 2:
        share = min(max(good_share, 1e-6), 1 - 1e-6)
        return QualityModel(np.zeros(1 << BITS), np.ones(1 << BITS), 0.0, float(np.log(share / (1 - share))))
    fold = np.arange(len(rows)) % 5
    signs = np.where(labels == 1, 1.0, -1.0)
    counts = np.bincount(labels, minlength=2)
    costs = cost * len(rows) / (2.0 * counts[labels])

    def train(kept: np.ndarray) -> QualityModel:
        chosen = [rows[i] for i in kept]
        ratios = log_count_ratios(chosen, labels[kept])
        values = [ratios[r] / max(np.sqrt(np.square(ratios[r]).sum()), 1e-9) for r in chosen]
        return QualityModel(dual_coordinate_descent(chosen, values, signs[kept], costs[kept]) * ratios, ratios)

    first = train(np.flatnonzero(fold != 0))
    unseen = np.flatnonzero(fold == 0)
    margins = np.array([first.margin(rows[i]) for i in unseen])
    prior = np.where(labels == 1, good_share / counts[1], (1 - good_share) / counts[0]) * len(rows)
    model = train(np.arange(len(rows)))
    model.slope, model.offset = fit_logistic(margins, labels[unseen].astype(float), prior[unseen])
    return model


def quality_scores(documents: DataFrame, labels: DataFrame, threshold: float = 0.3,
                   most_per_class: int = 3000) -> DataFrame:
    """Score every whole text of documents (doc_id, text) for quality.

    labels (doc_id, quality 0/1) teach the model: at most most_per_class
    documents of each class, chosen by a hash of the id; null labels are
    ignored, and ids whose CRC is divisible by 5 are held out.  Returns doc_id,
    held_out, score (0 to 1, higher is better) and predicted (score >= threshold),
    one row per input row; null and empty texts get the score of a text without
    n-grams.  Other columns of documents are not read.
    """
    rows, known = labelled_features(documents, labels, "quality", most_per_class, ngrams)
    share = label_share(labels, "quality")
    model = fit(rows, known, 0.5 if share is None else share)
    shared = documents.sparkSession.sparkContext.broadcast(model)  # a few MB, whatever the corpus
    score = text_score(lambda batch: np.array([shared.value.score(ngrams(t)) for t in batch]))
    return documents.select("doc_id", held_out().alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= threshold).cast("int"))


def document_quality(spark, data_dir: str) -> DataFrame:
    """Quality of every document, learned from the labels table."""
    return quality_scores(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
