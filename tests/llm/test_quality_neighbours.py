"""Held-out documents are told apart well, and odd rows get a score."""

import os

import numpy as np
import pandas as pd

from ccrlens.llm.quality_neighbours import COLUMNS, QualityNeighbours, document_quality_scores, fit_quality, score_quality


def ranked_above(good, bad):
    """How often a good text scores above a bad one."""
    good, bad = np.array(good), np.array(bad)
    return ((good[:, None] > bad).mean() + (good[:, None] >= bad).mean()) / 2


def test_held_out_accuracy(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    found = document_quality_scores(spark, folder).toPandas().merge(pd.read_parquet(f"{folder}/labels.parquet"))
    found = found[found.held_out]
    assert len(found) > 300 and found.score.between(0, 1).all()
    assert ranked_above(found.score[found.quality == 1], found.score[found.quality == 0]) > 0.97
    assert (found.predicted[found.quality == 1] == 1).mean() > 0.99
    assert (found.predicted[found.quality == 0] == 0).mean() > 0.85


def test_odd_rows(spark):
    texts = [(k, f"good words number {k} flow gently" if k % 2 else f"$$$ ### {k}%% !!!") for k in range(60)]
    docs = spark.createDataFrame([(*x, "x") for x in texts] + [(None, "good words flow", "x"), (70, None, "x"), (71, "", "x"), (1, texts[1][1], "x")], "doc_id long, text string, score string")
    labels = spark.createDataFrame([(k, k % 2) for k in range(40)] + [(50, None), (None, 1)], "doc_id long, quality int")
    found = score_quality(docs, fit_quality(docs, labels)).collect()
    assert len(found) == 64
    assert all((r.score > 0.5) == bool(r.doc_id % 2) for r in found if r.doc_id is not None and r.doc_id < 60)
    assert [r.score for r in found if r.doc_id in (70, 71)] == [0.5, 0.5]  # 20 of 40 labelled texts are good; the repeated one counts once
    assert score_quality(docs.limit(0), fit_quality(docs, labels.limit(0))).count() == 0
    assert {r.score for r in score_quality(docs, fit_quality(docs, labels.limit(0))).collect()} == {0.5}


def test_votes_equal_a_plain_search():
    pick = np.random.default_rng(1)
    counts = pick.poisson(0.2, (200, COLUMNS)).astype(np.float32)
    model = QualityNeighbours.of(counts[:150], pick.integers(0, 2, 150).astype(float))
    for row, score in zip(counts[150:], model.scores(counts[150:]), strict=True):
        near = sorted(((float(model.place(row[None])[0] @ v), y) for v, y in zip(model.vectors, model.labels, strict=True)), reverse=True)[:15]
        votes = [(max(c, 0) ** 8, y) for c, y in near]
        assert abs(score - sum(v * y for v, y in votes) / sum(v for v, _ in votes)) < 1e-6
