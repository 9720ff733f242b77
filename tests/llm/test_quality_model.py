"""The additive quality model: plain statistics, tables that add up, held-out accuracy."""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import functions as F

from ledgerlens.llm.quality_model import STATISTICS, fit, score_quality, text_statistics, train


def test_statistics_of_a_text():
    text = "The cat saw the\nthe cat\n\nThe cat saw the\n12 &"
    found = dict(zip(STATISTICS, text_statistics([b"", text.encode(), b"one"])[1], strict=True))
    words = text.split()
    assert np.isclose(found["words"], np.log1p(len(words))) and np.isclose(found["distinct_words"], 6 / len(words))
    assert np.isclose(found["commonest_word"], 3 / len(words)) and np.isclose(found["repeated_neighbours"], 1 / len(words))
    triples = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    assert np.isclose(found["repeated_triples"], 1 - len({*triples}) / len(triples))
    assert np.isclose(found["repeated_lines"], 1 / 4) and np.isclose(found["digit"], 2 / len(text))


def test_learns_steps_and_interactions():
    chance = np.random.default_rng(1)
    x = chance.random((4000, len(STATISTICS)))
    y = ((x[:, 0] > 0.75) ^ (x[:, 1] > 0.5)).astype(float)  # an interaction at the bins' edges
    scores = fit(x[:3000], y[:3000]).scores(x[3000:])
    assert ((scores > 0.5) == (y[3000:] == 1)).mean() > 0.93


def test_held_out_accuracy(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    docs = spark.read.parquet(f"{folder}/documents.parquet").join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id")
    held_out = F.col("doc_id") % 4 == 0
    found = score_quality(docs.where(held_out), train(docs.select("doc_id", "text"), docs.where(~held_out))).join(docs, "doc_id").select("score", "quality").collect()
    assert sum((r["score"] >= 0.3) == (r["quality"] == 1) for r in found) > 0.97 * len(found)


def test_odd_rows(spark, odd_texts):
    docs = spark.createDataFrame([(i, t, "own") for i, t in enumerate(odd_texts)] + [(None, "x", "own")], "doc_id long, text string, score string")
    labels = spark.createDataFrame([(0, 1), (3, 1), (4, None), (None, 0), (99, 0)], "doc_id long, quality int")
    one_kind = train(docs, labels)
    scores = [r["score"] for r in score_quality(docs, one_kind).collect()]
    assert len(scores) == len(odd_texts) + 1 and all(0 <= s <= 1 for s in scores)
    nothing = train(docs, labels.limit(0))
    assert {r["score"] for r in score_quality(docs, nothing).collect()} == {0.5}
    assert score_quality(docs.limit(0), nothing).count() == 0
