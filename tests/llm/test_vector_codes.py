"""Vector codes against Lloyd's algorithm with every distance worked out."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pytest

from ledgerlens.llm.vector_codes import Assigner, compress_vectors


def plain_codes(vectors: dict[int, list[float]], positions: int, entries: int, rounds: int):
    ids = sorted(vectors)
    whole = np.array([[math.floor(256 * x) for x in vectors[i]] for i in ids])
    parts = whole.reshape(len(ids), positions, -1)
    books = parts[:entries].copy()

    def nearest():
        return ((parts[:, None] - books[None]) ** 2).sum(axis=3).argmin(axis=1)

    for _ in range(rounds):
        chosen = nearest()
        for p in range(positions):
            for e in range(len(books)):
                own = parts[chosen[:, p] == e, p]
                if len(own):
                    books[e, p] = [math.floor(x) for x in own.sum(axis=0) / len(own)]
    chosen = nearest()
    errors = ((parts - books[chosen, np.arange(positions)]) ** 2).sum(axis=(1, 2))
    digest = hashlib.sha256(",".join(str(x) for x in books.transpose(1, 0, 2).ravel()).encode()).hexdigest()
    return {i: ("".join(f"{c:02x}" for c in row), int(error)) for i, row, error in zip(ids, chosen, errors, strict=True)}, digest


@pytest.mark.parametrize(("rows", "entries", "spread"), [(1, 4, 9), (5, 4, 1), (3, 7, 5), (700, 13, 300), (5000, 64, 40), (4096, 64, 3)])
def test_assigner_equals_full_comparison(rows, entries, spread):
    chance = np.random.default_rng(rows)
    parts = chance.integers(-spread, spread + 1, (3, rows, 2))
    books = chance.integers(-spread, spread + 1, (3, entries, 2))
    codes, totals = Assigner(books).assign(parts)
    expected = ((parts[:, :, None] - books[:, None]) ** 2).sum(axis=3).argmin(axis=2)
    assert (codes == expected).all()
    for p in range(3):
        for e in range(entries):
            own = parts[p, expected[p] == e]
            assert totals[p, e].tolist() == [*own.sum(axis=0), len(own)]


def test_equals_plain_lloyd(spark):
    chance = np.random.default_rng(5)
    vectors = {i: [float(x) for x in chance.normal(0, 0.2, 8).round(2)] for i in range(3, 400)}
    labels = {i: None if i % 7 == 0 else i % 3 for i in vectors}
    rows = [(i, v, labels[i], "own") for i, v in vectors.items()]
    rows += [(0, None, 1, ""), (1, [float("nan")] + [0.0] * 7, 1, ""), (2, [None] + [0.0] * 7, 1, ""), (900, [float("-inf")] + [0.0] * 7, 1, "")]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int, error string").repartition(3)
    found = compress_vectors(df, positions=4, entries=16).collect()
    expected, digest = plain_codes({i: np.array(v, dtype=np.float32).tolist() for i, v in vectors.items()}, 4, 16, 2)
    assert {r["vec_id"]: (r["code"], r["error"]) for r in found} == expected
    assert {r["codebooks_sha256"] for r in found} == {digest}
    for r in found:
        assert r["label_error"] == sum(e for i, (_, e) in expected.items() if labels[i] == labels[r["vec_id"]])


def test_odd_tables(spark):
    schema = "vec_id long, embedding array<float>, label int"
    assert compress_vectors(spark.createDataFrame([], schema)).count() == 0
    twice = compress_vectors(spark.createDataFrame([(1, [0.5] * 16, None)] * 2, schema)).collect()
    assert [(r["code"], r["error"], r["label_error"]) for r in twice] == [("00" * 16, 0, 0)] * 2
    with pytest.raises(ValueError, match="one length"):
        compress_vectors(spark.createDataFrame([(1, [0.5] * 16, None), (2, [0.5] * 32, None)], schema))
