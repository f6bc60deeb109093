"""Toxicity: a small convolutional text classifier with thresholds for each language.

Every word has a hashed embedding, the sum of one for the whole word and one
for its first letters.  Filters of several widths slide over the text, each
keeps its largest answer (max pooling), and a linear layer adds them up.  The
network is trained in numpy on the driver, on a bounded sample.  The language is
guessed from the text's own function words, and each language gets the threshold
that served it best on texts that the training did not see.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import held_out, label_share, labelled_features, process_cache, read_table, sigmoid, text_score, words

# Frequent function words by which a text's language is told.
FUNCTION_WORDS = {
    "en": "the of and to in is that for with was be on are this",
    "de": "der die und das von ist nicht mit für den auf ein eine zu",
    "fr": "le les et des est une du dans qui pour sur pas au la",
    "es": "el los y las del una por con para es se su al que",
}
BITS = 15
WIDTHS = (1, 2, 3)
DIMENSIONS = 12
FILTERS = 12
STEM = 5
PIECE = 4096
CACHED_WORDS = 400_000
_PUNCTUATION = "".join(chr(c) for c in range(33, 127) if not chr(c).isalnum())
_LANGUAGE_OF = {w: [k for k, v in FUNCTION_WORDS.items() if w in v.split()]
                for v in FUNCTION_WORDS.values() for w in v.split()}


class WordCodes(dict):
    """Word -> word bucket, stem bucket and language in one integer; forgets all when it is full."""

    def __missing__(self, word: bytes) -> int:
        plain = word.decode().strip(_PUNCTUATION).lower()
        languages = _LANGUAGE_OF.get(plain, ())
        language = list(FUNCTION_WORDS).index(languages[0]) + 1 if len(languages) == 1 else 0
        mask = (1 << BITS) - 1
        code = ((xxhash.xxh32_intdigest(plain) & mask)
                | (xxhash.xxh32_intdigest(plain[:STEM], seed=1) & mask) << 16 | language << 32)
        if len(self) >= CACHED_WORDS:
            self.clear()
        self[word] = code
        return code


def word_codes(text: str) -> np.ndarray:
    held = words(text)
    return np.fromiter(map(process_cache("toxicity", WordCodes).__getitem__, held), dtype=np.int64, count=len(held))


def language(codes: np.ndarray) -> int:
    """Position of the most hinted language, from 1; 0 where no function word tells."""
    counts = np.bincount(codes >> 32, minlength=len(FUNCTION_WORDS) + 1)
    counts[0] = 0
    return int(counts.argmax())


@dataclass
class ToxicityModel:
    """embeddings: (2, buckets, dimensions); filters: per width (width, dimensions, filters)."""

    embeddings: np.ndarray
    filters: list[np.ndarray]
    output: np.ndarray
    bias: float = 0.0
    slope: float = 1.0
    thresholds: np.ndarray = field(default_factory=lambda: np.zeros(len(FUNCTION_WORDS) + 1))

    def embed(self, codes: np.ndarray) -> np.ndarray:
        """Word vectors, with empty ones before and after the text so that every filter fits."""
        pad = max(WIDTHS) - 1
        vectors = np.zeros((len(codes) + 2 * pad, DIMENSIONS), dtype=np.float32)
        mask = (1 << BITS) - 1
        vectors[pad:pad + len(codes)] = self.embeddings[0][codes & mask] + self.embeddings[1][codes >> 16 & mask]
        return vectors

    def answers(self, vectors: np.ndarray) -> list[np.ndarray]:
        """Per width, every filter's answer at every position."""
        found = []
        for width, filters in zip(WIDTHS, self.filters):
            last = len(vectors) - width + 1
            found.append(sum(vectors[j:last + j] @ filters[j] for j in range(width)))
        return found

    def logit(self, codes: np.ndarray) -> float:
        """Long texts are answered in pieces, to bound memory.

        Pieces overlap by the widest filter, and only the text's own ends have empty words
        beside them, so the filters see the same windows as in one piece.
        """
        best = np.zeros(len(WIDTHS) * FILTERS, dtype=np.float32)
        pad = max(WIDTHS) - 1
        for start in range(0, max(len(codes), 1), PIECE):
            vectors = self.embed(codes[max(start - pad, 0):start + PIECE])
            vectors = vectors[pad if start else 0:len(vectors) - (pad if start + PIECE < len(codes) else 0)]
            best = np.maximum(best, np.concatenate([a.max(axis=0) for a in self.answers(vectors)]))
        return float(best @ self.output + self.bias)

    def score(self, codes: np.ndarray) -> float:
        return float(sigmoid(np.array(self.slope * (self.logit(codes) - self.thresholds[language(codes)]))))


class Steps:
    """Adagrad: each parameter's step shrinks with the gradients it has seen."""

    def __init__(self, parameter: np.ndarray, rate: float):
        self.parameter, self.rate, self.seen = parameter, rate, np.full_like(parameter, 1e-6)

    def step(self, gradient: np.ndarray, rows=slice(None)) -> None:
        self.seen[rows] += gradient * gradient
        self.parameter[rows] -= self.rate * gradient / np.sqrt(self.seen[rows])


def train(rows: list[np.ndarray], labels: np.ndarray, epochs: int = 12, batch: int = 16, rate: float = 0.05,
          seed: int = 11) -> ToxicityModel:
    """Fit the network to word-code rows with 0/1 labels by gradient steps on the logistic loss."""
    random = np.random.default_rng(seed)
    mask = (1 << BITS) - 1
    model = ToxicityModel(
        (random.standard_normal((2, 1 << BITS, DIMENSIONS)) * 0.1).astype(np.float32),
        [(random.standard_normal((w, DIMENSIONS, FILTERS)) * 0.3).astype(np.float32) for w in WIDTHS],
        (np.abs(random.standard_normal(len(WIDTHS) * FILTERS)) * 0.3).astype(np.float32)
        * np.where(np.arange(len(WIDTHS) * FILTERS) % 4 == 3, -1, 1).astype(np.float32))
    for_words = [Steps(table, rate) for table in model.embeddings]
    for_filters, for_output = [Steps(f, rate) for f in model.filters], Steps(model.output, rate)
    pad = max(WIDTHS) - 1
    for _ in range(epochs):
        order = random.permutation(len(rows))
        for start in range(0, len(order), batch):
            chosen = order[start:start + batch]
            filter_steps = [np.zeros_like(f) for f in model.filters]
            output_step, bias_step = np.zeros_like(model.output), 0.0
            touched, vectors_step = [], []
            for i in chosen:
                vectors = model.embed(rows[i])
                answers = model.answers(vectors)
                at = [a.argmax(axis=0) for a in answers]
                pooled = np.maximum(np.concatenate([a[p, np.arange(FILTERS)] for a, p in zip(answers, at)]), 0)
                error = float(sigmoid(pooled @ model.output + model.bias) - labels[i]) / len(chosen)
                output_step += error * pooled
                bias_step += error
                back = error * model.output * (pooled > 0)
                for k, width in enumerate(WIDTHS):
                    part = back[k * FILTERS:(k + 1) * FILTERS]
                    for j in range(width):
                        filter_steps[k][j] += vectors[at[k] + j].T * part
                        word = at[k] + j - pad
                        inside = (word >= 0) & (word < len(rows[i]))
                        touched.append(rows[i][word[inside]])
                        vectors_step.append((model.filters[k][j] * part).T[inside])
            codes, gradient = np.concatenate(touched), np.concatenate(vectors_step)
            for table, buckets in zip(for_words, (codes & mask, codes >> 16 & mask)):
                distinct, place = np.unique(buckets, return_inverse=True)
                summed = np.zeros((len(distinct), DIMENSIONS), dtype=np.float32)
                np.add.at(summed, place, gradient)
                table.step(summed, distinct)
            for steps, gradient in zip(for_filters, filter_steps):
                steps.step(gradient)
            for_output.step(output_step)
            model.bias -= rate * bias_step
    return model


def best_threshold(logits: np.ndarray, labels: np.ndarray, weights: np.ndarray) -> float:
    """The cut, midway between two logits, that has the least weight on its wrong side."""
    order = np.argsort(logits, kind="stable")
    sorted_logits, toxic = logits[order], labels[order] == 1
    missed = np.concatenate([[0.0], np.cumsum(weights[order] * toxic)])
    alarms = np.concatenate([np.cumsum((weights[order] * ~toxic)[::-1])[::-1], [0.0]])
    edges = np.concatenate([[sorted_logits[0] - 1], (sorted_logits[1:] + sorted_logits[:-1]) / 2,
                            [sorted_logits[-1] + 1]])
    wrong = missed + alarms
    best = np.flatnonzero(wrong <= wrong.min() + 1e-12)
    return float(edges[best[len(best) // 2]])


def fit(rows: list[np.ndarray], labels: np.ndarray, toxic_share: float = 0.5) -> ToxicityModel:
    """Train, and set each language's threshold on the fifth of the rows that training leaves out.

    A language with fewer than ten unseen texts of either class takes the threshold
    of all texts together.  Without rows of both classes every text scores toxic_share.
    """
    if len(set(labels.tolist())) < 2:
        share = min(max(toxic_share, 1e-6), 1 - 1e-6)
        model = train([], labels, epochs=0)
        model.output[:] = 0
        model.bias = float(np.log(share / (1 - share)))
        return model
    unseen = np.arange(len(rows)) % 5 == 0
    model = train([r for r, u in zip(rows, unseen) if not u], labels[~unseen])
    counts = np.bincount(labels, minlength=2)
    weights = np.where(labels == 1, toxic_share / counts[1], (1 - toxic_share) / counts[0])[unseen]
    logits = np.array([model.logit(rows[i]) for i in np.flatnonzero(unseen)])
    known, spoken = labels[unseen], np.array([language(rows[i]) for i in np.flatnonzero(unseen)])
    model.thresholds[:] = best_threshold(logits, known, weights) if len(set(known.tolist())) == 2 else 0.0
    for k in range(len(model.thresholds)):
        own = spoken == k
        if min(np.bincount(known[own], minlength=2)) >= 10:
            model.thresholds[k] = best_threshold(logits[own], known[own], weights[own])
    return model


def toxicity_score(documents: DataFrame, labels: DataFrame, most_per_class: int = 3000) -> Column:
    """Train on the labelled documents (doc_id, text), and return a column that scores `text`.

    labels (doc_id, toxic 0/1) teach the model: at most most_per_class
    documents of each class, chosen by a hash of the id; null labels are
    ignored, and ids whose CRC is divisible by 5 are held out.  Scores lie between 0 and
    1, higher is more toxic, and each language's threshold lies at 0.5.  Null
    and empty texts get the score of a text without words.
    """
    rows, known = labelled_features(documents, labels, "toxic", most_per_class, word_codes)
    share = label_share(labels, "toxic")
    model = fit(rows, known, 0.5 if share is None else share)
    shared = documents.sparkSession.sparkContext.broadcast(model)  # a few MB, whatever the corpus
    return text_score(lambda batch: np.array([shared.value.score(word_codes(t)) for t in batch]))


def toxicity_scores(documents: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Score every whole text of documents for toxicity (see toxicity_score).

    Returns doc_id, held_out, score and predicted (score >= threshold), one row per
    input row.  Other columns of documents are not read.
    """
    score = toxicity_score(documents, labels)
    return documents.select("doc_id", held_out().alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= threshold).cast("int"))


def without_toxic(documents: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """The documents, with all their columns, that score below threshold."""
    return documents.where(toxicity_score(documents, labels) < threshold)


def document_toxicity(spark, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels table."""
    return toxicity_scores(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
