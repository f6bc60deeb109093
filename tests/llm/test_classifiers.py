"""Classifiers and rules: held-out accuracy on the labelled tables, and odd rows."""

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from creasekit.llm import quality_classifier, quality_rules, toxicity
from creasekit.llm.common import held_out

from .conftest import prose


def _held_out_accuracy(spark, data_root, scored, label):
    known = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet")
    rows = scored.where("held_out").join(known, "doc_id").select("predicted", label).toPandas()
    hit = rows["predicted"] == rows[label]
    return [hit[rows[label] == k].mean() for k in (0, 1)]


def test_quality_on_held_out_documents(spark, data_root):
    scored = quality_classifier.document_quality(spark, f"{data_root}/sf0.1")
    bad, good = _held_out_accuracy(spark, data_root, scored, "quality")
    assert bad > 0.9 and good > 0.98


def test_toxicity_on_held_out_documents(spark, data_root):
    clean, toxic = _held_out_accuracy(spark, data_root, toxicity.document_toxicity(spark, f"{data_root}/sf0.1"), "toxic")
    assert clean > 0.97 and toxic > 0.85


def test_counts_of_a_text_by_hand():
    text = "a b c d e f g h\n" * 2 + "#x |\n\n \n"
    assert quality_rules.statistics(text)[:5].tolist() == [18, 19, 2, 1, 16]
    assert quality_rules.statistics("")[:5].tolist() == [0] * 5


def test_trees_obey_their_directions():
    random = np.random.default_rng(3)
    x = random.random((600, 2))
    y = ((x[:, 0] < 0.5) ^ (random.random(600) < 0.2)).astype(float)
    forest = quality_rules.boost(x, y, np.ones(600), np.array([-1, 0]))
    steps = np.column_stack([np.linspace(0, 1, 200), np.full(200, 0.4)])
    assert (np.diff(forest.score(steps)) <= 1e-12).all() and np.ptp(forest.score(steps)) > 0.3


@pytest.mark.parametrize("score", [quality_classifier.quality_scores, toxicity.toxicity_scores])
def test_scores_of_odd_rows(odd, none, labels, score):
    rows = score(odd, labels).collect()
    assert len(rows) == odd.count() and all(0 <= r.score <= 1 for r in rows)
    assert score(none, labels.limit(0)).count() == 0
    assert score(odd, labels.limit(0)).where("score = 0.5").count() == odd.count()


def test_held_out_labels_teach_nothing(spark, data_root):
    documents, known = (spark.read.parquet(f"{data_root}/sf0.001/{t}.parquet") for t in ("documents", "labels"))
    flipped = known.select("doc_id", *[F.when(held_out(), 1 - F.col(c)).otherwise(F.col(c)).alias(c) for c in ("quality", "toxic")])
    assert flipped.exceptAll(known).count() > 0
    for score in (quality_classifier.quality_scores, quality_rules.quality_verdicts, toxicity.toxicity_scores):
        assert score(documents, known).exceptAll(score(documents, flipped)).isEmpty()


def test_long_texts_score_the_same_in_pieces(monkeypatch):
    draw = np.random.default_rng(2)
    rows = [draw.integers(0, 1 << 31, size=n) for n in (0, 1, 6, 7, 50, 61)]
    model = toxicity.train(rows, np.array([0, 1, 0, 1, 0, 1]), epochs=2)
    whole = [model.logit(r) for r in rows]
    monkeypatch.setattr(toxicity, "PIECE", 6)
    assert np.allclose([model.logit(r) for r in rows], whole)


def test_toxic_documents_leave(odd, none, labels):
    scores = toxicity.toxicity_scores(odd, labels)
    kept = toxicity.without_toxic(odd, labels)
    assert kept.columns == odd.columns and kept.count() == scores.where("predicted = 0").count()
    assert toxicity.without_toxic(none, labels.limit(0)).count() == 0


def test_counts_equal_brute_force(odd):
    for (text,) in odd.select("text").distinct().collect():
        text = (text or "")[:4000]
        held, lines = re.findall(r"[^\x20\x09-\x0D]+", text), [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        runs = [tuple(held[i:i + 8]) for i in range(len(held) - 7)]
        repeated = {i + k for i, r in enumerate(runs) if runs.count(r) > 1 for k in range(8)}
        want = [len(held), sum(map(len, held)), len(re.findall("[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)]
        assert quality_rules.statistics(text)[:5].tolist() == want


def test_rules_on_odd_rows(odd, none, labels):
    rows = quality_rules.quality_verdicts(odd, labels).collect()
    assert len(rows) == odd.count() and all(r.base_failed for r in rows if r.n_words < 20)
    assert quality_rules.without_poor(odd, labels).columns == odd.columns
    assert quality_rules.quality_verdicts(none, labels.limit(0)).count() == 0


def test_junk_behind_a_good_start_is_told():
    # Made-up texts that differ in variety alone: junk draws from twenty words without repeating a passage.
    good = lambda seed, count: prose(seed, count).replace(".", "")
    junk = lambda seed, count: " ".join(random.Random(seed).choices(good(seed, 20).split(), k=count))
    rows = [quality_rules.statistics(make(k, 250 + 9 * k)) for k in range(60) for make in (good, junk)]
    forest = quality_rules.fit(rows, np.array([1, 0] * 60), 0.5)
    late = [good(99, 600), good(99, 600) + " " + junk(99, 300), good(99, 3000) + " " + junk(99, 300)]
    found = np.array([quality_rules.statistics(t) for t in late])
    assert (found[:, 4] < 0.3 * found[:, 0]).all()
    assert (forest.score(found[:, len(quality_rules.COUNTS):]) >= 0.3).tolist() == [True, False, False]


def test_every_word_counts_for_variety():
    varied = [b"%d" % k for k in range(450)]
    assert quality_rules.distinct_shares(varied) == [1, 1, 1]
    assert quality_rules.distinct_shares(varied + [b"x"] * 150) == [1, 1, 51 / 200]
    assert quality_rules.distinct_shares([b"a", b"a"]) == [0.5] and quality_rules.distinct_shares([]) == [0]
