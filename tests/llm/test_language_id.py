"""Language identification: exact code lengths and held-out accuracy."""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import functions as F

from ledgerlens.llm import language_id
from ledgerlens.llm.language_id import ORDER, SYMBOLS, UNIT, code_lengths, contexts, identify_languages, occurring, train


def full_distribution(history, size, counts):
    """Probability of each symbol after a history, from the contexts of up to `size` symbols one by one."""
    lower = full_distribution(history, size - 1, counts) if size else {s: 1 / SYMBOLS for s in range(SYMBOLS)}
    seen = {}
    for key, n in counts.items():
        if key[ORDER - size : ORDER] == history[ORDER - size :]:
            seen[key[-1]] = seen.get(key[-1], 0) + n
    if not seen:
        return lower
    total, rest = sum(seen.values()) + len(seen), sum(p for s, p in lower.items() if s not in seen)
    return {s: seen[s] / total if s in seen else len(seen) / total * p / rest for s, p in lower.items()}


def test_code_lengths_equal_a_plain_walk():
    keys, n = np.unique(contexts([b"banana bandana cabana", b"an ananas"])[0], return_counts=True)
    table = code_lengths(keys, n).reshape(-1, SYMBOLS) / UNIT
    assert np.allclose(np.exp2(-table).sum(axis=1), 1, atol=1e-3)
    split = lambda key: tuple(int(key) >> 6 * i & 63 for i in range(ORDER, -1, -1))
    counts = {split(k): int(c) for k, c in zip(keys, n, strict=True)}
    for key in [*keys[:20], 5, 77777, (1 << 24) - 1]:
        *history, symbol = split(key)
        expected = -np.log2(full_distribution(tuple(history), ORDER, counts)[symbol])
        assert abs(table[int(key) >> 6, int(key) & 63] - expected) < 1e-3


def test_contexts_that_occur_stand_for_all():
    keys, n = np.unique(contexts([b"banana bandana cabana", bytes(range(256)) * 3])[0], return_counts=True)
    table = code_lengths(keys, n)
    lengths, begin = occurring(keys, table)
    assert np.array_equal(lengths[begin[:, None] + np.arange(SYMBOLS)].ravel(), table)
    assert len(lengths) < len(table) / 50


def test_held_out_accuracy(spark):
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet"))
    held_out = F.col("doc_id") % 3 == 0
    found = identify_languages(docs.where(held_out), train(docs.where(~held_out))).join(docs, "doc_id").collect()
    assert sum(r["lang"] == r["lang_pred"] for r in found) > 0.97 * len(found)
    assert all(0 <= r["score"] <= 1 for r in found)


def test_odd_rows(spark, odd_texts, monkeypatch):
    monkeypatch.setattr(language_id, "TRAINING_DOCUMENTS", 2)
    known = spark.createDataFrame([("the house and the dog", "en"), ("das Haus und der Hund", "de"), (None, "en"), ("x", None)], "text string, lang string")
    docs = spark.createDataFrame([(i, t, "xx") for i, t in enumerate([*odd_texts, "123 %%", "der Hund und das Haus"])], "doc_id long, text string, score string")
    rows = {r["doc_id"]: r for r in identify_languages(docs, train(known)).collect()}
    assert len(rows) == len(odd_texts) + 2
    assert [rows[i]["lang_pred"] for i in (0, 1, 2, len(odd_texts))] == ["und"] * 4
    assert rows[len(odd_texts) + 1]["lang_pred"] == "de"
    nothing = train(known.limit(0))
    assert {r["lang_pred"] for r in identify_languages(docs, nothing).collect()} == {"und"}
    assert identify_languages(docs.limit(0), nothing).count() == 0
