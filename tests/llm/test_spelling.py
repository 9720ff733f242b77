"""Spelling variants against a plain comparison of all words."""

from __future__ import annotations

import random
from collections import Counter

from ledgerlens.llm import spelling
from ledgerlens.llm.spelling import group_spellings, words_of
from pyspark.sql import functions as F


def one_edit(a: str, b: str) -> bool:
    short, long = sorted((a, b), key=len)
    if len(long) - len(short) > 1 or a == b:
        return False
    if len(long) == len(short):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def plain(words: list[str], least_length: int, least_count: int) -> set[tuple]:
    n = {w: c for w, c in Counter(words).items() if len(w) >= least_length and c >= least_count}
    near = {w: [v for v in n if one_edit(w, v)] for w in n}
    best = {w: min(near[w], key=lambda v: (-n[v], v)) for w in n if near[w]}
    form = {w: v for w, v in best.items() if n[v] >= 2 * n[w]}

    def root(w):
        return root(form[w]) if w in form else w

    return {(w, form.get(w), root(w), n[w], len(near[w]), n.get(form.get(w))) for w in n}


def made_up_words(seed: int) -> list[str]:
    chance = random.Random(seed)
    words = []
    for _ in range(60):
        word = "".join(chance.choice("abcdé") for _ in range(chance.randrange(3, 9)))
        for _ in range(chance.randrange(1, 6)):
            words += [word] * chance.choice([1, 2, 3, 5, 7, 13, 30])
            at = chance.randrange(len(word))
            word = chance.choice([word[:at] + word[at + 1 :], word[:at] + chance.choice("abcdé\U0001D51E") + word[at:], word[:at] + "z" + word[at + 1 :]]) or "a"
    return words


def as_table(spark, words):
    return spark.createDataFrame([(w, i) for i, w in enumerate(words)], "word string, n long").repartition(5)


def test_equals_comparing_all_words(spark):
    words = [*made_up_words(1), None, ""]
    found = {tuple(r) for r in group_spellings(as_table(spark, words), least_length=3, least_count=2).collect()}
    assert found == plain([w for w in words if w], 3, 2)
    assert any(r[1] and r[1] != r[2] for r in found)


def test_vocabulary_in_parts(spark, monkeypatch):
    """A vocabulary too large for one set of filters gives the same pairs, each once."""
    words = made_up_words(2)
    monkeypatch.setattr(spelling, "MOST_BLOCKS", 64)
    found = group_spellings(as_table(spark, words), least_length=3, least_count=1).collect()
    assert len(found) == len({r["word"] for r in found})
    assert {tuple(r) for r in found} == plain(words, 3, 1)


def test_no_words(spark):
    assert group_spellings(spark.createDataFrame([], "word string")).count() == 0
    assert group_spellings(spark.createDataFrame([("alone",)], "word string")).count() == 0


def test_words_of_a_text(spark):
    texts = spark.createDataFrame([("Straße, ÉTÉ-naïve 3D_x",), (None,), ("",)], "text string")
    assert [r[0] for r in texts.select(words_of(F.col("text"))).collect()] == [["straße", "ÉtÉ", "naïve", "d", "x"], None, []]
