"""Quality rules: fixed limits, then gradient-boosted trees over document statistics.

The statistics of a text (words, symbols, repeated lines and passages) feed small
regression trees, each fitted to what the earlier ones left open.  A feature can
be bound to act in one direction only: more repetition never raises the verdict.
The trees are flattened into arrays of nodes, and a whole batch of documents
walks down all trees at once.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import label_share, labelled_features, read_table, sigmoid, texts, words

WHITE_SPACE = b" \t\n\v\f\r"
SYMBOLS = b"#*$%&|<>"
PUNCTUATION = b"!\"'(),-./:;?@[\\]^_`{}~+="
WINDOW = 8
VARIETY_WINDOW = 200
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
# Features of the trees, and the direction in which each may move the verdict (0: free).
# Of features that split alike the trees take the first: the least distinct words
# tell a bad part of a long text, which their mean levels out.
FEATURES = {"words": 0, "word_length": 0, "symbols": -1, "repeated_lines": -1, "repeated_words": -1,
            "capitals": 0, "punctuation": 0, "digits": 0, "least_distinct_words": 0, "distinct_words": 0}


def repeated_words(hashes: np.ndarray) -> int:
    """Number of words inside windows of WINDOW words that occur twice or more."""
    n = len(hashes) - WINDOW + 1
    if n < 2:
        return 0
    windows = np.zeros(n, dtype=np.uint64)
    for i in range(WINDOW):
        windows = windows * np.uint64(0x9E3779B97F4A7C15) + hashes[i:n + i]
    order = np.argsort(windows, kind="stable")
    same = windows[order[1:]] == windows[order[:-1]]
    repeated = np.zeros(n, dtype=bool)
    repeated[order[1:][same]] = True
    repeated[order[:-1][same]] = True
    edges = np.zeros(len(hashes) + 1, dtype=np.int64)
    edges[:n] += repeated
    edges[WINDOW:WINDOW + n] -= repeated
    return int((np.cumsum(edges[:-1]) > 0).sum())


def distinct_shares(held: list[bytes]) -> list[float]:
    """Share of distinct words in each window of VARIETY_WINDOW words; together the windows cover the whole text.

    The last window ends with the text and may overlap the one before, so all
    are equally long and their shares compare; a shorter text is one window.
    """
    last = max(len(held) - VARIETY_WINDOW, 0)
    size = max(min(len(held), VARIETY_WINDOW), 1)
    return [len(set(held[i:i + size])) / size for i in [*range(0, last, VARIETY_WINDOW), last]]


def statistics(text: str) -> np.ndarray:
    """The COUNTS of a text, followed by its FEATURES."""
    raw, held = text.encode(), words(text)
    n = len(held)
    hashes = np.fromiter(map(hash, held), dtype=np.int64, count=n).view(np.uint64)
    chars = len(text) - (len(raw) - len(raw.translate(None, WHITE_SPACE)))
    symbols = len(raw) - len(raw.translate(None, SYMBOLS))
    lines = [line for line in raw.split(b"\n") if line.strip(WHITE_SPACE)]
    repeated_lines = len(lines) - len(set(lines))
    repeats = repeated_words(hashes)
    distinct = distinct_shares(held)
    per_char = max(chars, 1)
    return np.array([
        n, chars, symbols, repeated_lines, repeats,
        np.log1p(n), chars / max(n, 1), symbols / per_char, repeated_lines / max(len(lines), 1), repeats / max(n, 1),
        (len(raw) - len(raw.translate(None, b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"))) / per_char,
        (len(raw) - len(raw.translate(None, PUNCTUATION))) / per_char,
        (len(raw) - len(raw.translate(None, b"0123456789"))) / per_char,
        min(distinct), sum(distinct) / len(distinct)], dtype=np.float64)


@dataclass
class Forest:
    """Trees as node arrays: a node without children points to itself and holds a value."""

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    roots: np.ndarray
    depth: int
    base: float

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of good quality for each row of features."""
        at = np.broadcast_to(self.roots, (len(x), len(self.roots)))
        rows = np.arange(len(x))[:, None]
        for _ in range(self.depth):
            at = np.where(x[rows, self.feature[at]] <= self.threshold[at], self.left[at], self.right[at])
        return sigmoid(self.base + self.value[at].sum(axis=1))


def boost(x: np.ndarray, y: np.ndarray, weights: np.ndarray, directions: np.ndarray, trees: int = 60, depth: int = 3,
          rate: float = 0.15, bins: int = 48, least: float = 10.0, ridge: float = 1.0) -> Forest:
    """Boosted trees on the weighted logistic loss; directions holds -1, 0 or 1 for each feature.

    A split on a bound feature must order its two values in that direction, and
    the middle between them limits everything below, so the whole forest is monotonic.
    """
    nodes: list[list[float]] = []
    cuts = [np.unique(np.quantile(x[:, f], np.linspace(0, 1, bins + 1)[1:-1])) for f in range(x.shape[1])]
    binned = np.column_stack([np.searchsorted(c, x[:, f], side="left") for f, c in enumerate(cuts)])
    mean = float(np.average(y, weights=weights))
    base = float(np.log(mean / (1 - mean)))
    logit, roots = np.full(len(x), base), []

    def grow(rows: np.ndarray, low: float, high: float, level: int) -> int:
        g, h = slope[rows], curve[rows]
        own = float(np.clip(-g.sum() / (h.sum() + ridge), low, high))
        place = len(nodes)
        nodes.append([0, np.inf, place, place, rate * own])
        best = (1e-6, None)
        for f in range(x.shape[1]) if level < depth else ():
            if not len(cuts[f]):
                continue
            size = len(cuts[f]) + 1
            gs, hs, ns = (np.cumsum(np.bincount(binned[rows, f], v, size))[:-1] for v in (g, h, np.ones(len(rows))))
            lefts, rights = -gs / (hs + ridge), -(g.sum() - gs) / (h.sum() - hs + ridge)
            gain = gs ** 2 / (hs + ridge) + (g.sum() - gs) ** 2 / (h.sum() - hs + ridge) - g.sum() ** 2 / (h.sum() + ridge)
            allowed = (ns >= least) & (len(rows) - ns >= least) & (directions[f] * (rights - lefts) >= 0)
            k = int(np.where(allowed, gain, -1).argmax())
            if allowed[k] and gain[k] > best[0]:
                best = (gain[k], (f, k, lefts[k], rights[k]))
        if best[1] is None:
            fitted[rows] = rate * own
            return place
        f, k, a, b = best[1]
        middle = float(np.clip((a + b) / 2, low, high))
        goes_left = binned[rows, f] <= k
        bounds = {0: ((low, high), (low, high)), 1: ((low, middle), (middle, high)), -1: ((middle, high), (low, middle))}
        (l0, l1), (r0, r1) = bounds[int(directions[f])]
        children = grow(rows[goes_left], l0, l1, level + 1), grow(rows[~goes_left], r0, r1, level + 1)
        nodes[place] = [f, cuts[f][k], *children, 0.0]
        return place

    for _ in range(trees):
        p = sigmoid(logit)
        slope, curve, fitted = weights * (p - y), weights * p * (1 - p), np.zeros(len(x))
        roots.append(grow(np.arange(len(x)), -4.0, 4.0, 0))
        logit += fitted
    feature, threshold, left, right, value = np.array(nodes).T
    return Forest(feature.astype(int), threshold, left.astype(int), right.astype(int), value, np.array(roots), depth, base)


def fit(rows: list[np.ndarray], labels: np.ndarray, good_share: float) -> Forest | None:
    """Trees over labelled statistics; None where the labels do not hold both classes."""
    if len(set(labels.tolist())) < 2:
        return None
    counts = np.bincount(labels, minlength=2)
    weights = np.where(labels == 1, good_share / counts[1], (1 - good_share) / counts[0]) * len(rows)
    return boost(np.array(rows)[:, len(COUNTS):], labels.astype(float), weights, np.array(list(FEATURES.values())))


def quality_verdict(documents: DataFrame, labels: DataFrame, threshold: float = 0.3, least_words: int = 20,
                    most_repeated_percent: int = 30, most_per_class: int = 10_000) -> Column:
    """Train on the labelled documents (doc_id, text), and return a struct column that judges `text`.

    A text fails outright (base_failed) with fewer than least_words words, or if
    more than most_repeated_percent of its words lie in repeated windows of eight
    words; null and empty texts have no words and fail.  Of the others, those are
    kept that the trees give a probability of good quality of at least threshold.
    labels (doc_id, quality 0/1) teach the trees, at most most_per_class documents
    of each class; if they do not hold both classes, the fixed limits alone decide.
    The struct holds the COUNTS, base_failed, kept and score.
    """
    rows, known = labelled_features(documents, labels, "quality", most_per_class, statistics)
    share = label_share(labels, "quality")
    shared = documents.sparkSession.sparkContext.broadcast(fit(rows, known, share or 0.5))

    @F.pandas_udf(", ".join(f"{c} bigint" for c in COUNTS) + ", base_failed boolean, kept boolean, score double")
    def judge(column: pd.Series) -> pd.DataFrame:
        found = np.array([statistics(t) for t in texts(column)]).reshape(len(column), -1)
        out = pd.DataFrame(found[:, :len(COUNTS)].astype(np.int64), columns=COUNTS)
        failed = (out["n_words"] < least_words) | (100 * out["n_repeat_words"] > most_repeated_percent * out["n_words"])
        score = shared.value.score(found[:, len(COUNTS):]) if shared.value else np.ones(len(column))
        return out.assign(base_failed=failed, kept=~failed & (score >= threshold), score=score)

    return judge("text")


def quality_verdicts(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id and the verdict (see quality_verdict) on every whole text, one row per input row."""
    return documents.select("doc_id", quality_verdict(documents, labels).alias("verdict")).select("doc_id", "verdict.*")


def without_poor(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents, with all their columns, that the rules keep."""
    return documents.where(quality_verdict(documents, labels)["kept"])


def document_verdicts(spark, data_dir: str) -> DataFrame:
    """Quality verdict on every document, learned from the labels table."""
    return quality_verdicts(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
