"""Text statistics against plain Python, and outliers against planted ones."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np

from ledgerlens.llm.quality import chance_of, chi_square, chi_square_quantile, keep_regular, quality_verdicts, with_statistics


def plain(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    runs = Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
    again = {k for i in range(len(words) - 2) if runs[tuple(words[i : i + 3])] > 1 for k in range(i, i + 3)}
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len({*lines}), len(again)


def test_statistics(spark, odd_texts):
    chance = random.Random(9)
    texts = [*odd_texts, "a b c", "a b c a b c", "a a a a", "a a a", "# x\n# x\n \n \n"]
    texts += ["".join(chance.choice(["a ", "b ", "é\n", "#\t", "\n", "c "]) for _ in range(chance.randrange(200))) for _ in range(150)]
    rows = with_statistics(spark.createDataFrame([(t, 5) for t in texts], "text string, n_words int")).collect()
    assert [tuple(r)[1:] for r in rows] == [plain(t) for t in texts]


def made_up(chance, junk):
    word = lambda: "".join(chance.choice("abcdefghijk") for _ in range(chance.choice([2, 4, 5, 6, 8])))
    return " ".join(word() + ("***" if junk and chance.random() < 0.7 else "") for _ in range(chance.randrange(60, 200)))


def test_planted_outliers_are_rejected(spark):
    chance = random.Random(3)
    rows = [(i, made_up(chance, i % 10 == 0), chance.choice(["en", None]), chance.choice(["big", "big", "big", "rare" + str(i)])) for i in range(300)]
    rows += [(900, None, "en", "big"), (901, "too short", None, None), (902, "again and again " * 40, "en", "big"), (1, rows[1][1], rows[1][2], rows[1][3])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").withColumnRenamed("doc_id", "id")
    verdicts = quality_verdicts(docs, id_col="id").collect()
    assert len(verdicts) == len(rows)
    assert {r["id"] for r in verdicts if r["base_failed"]} == {900, 901, 902}
    regular = {i for i in range(300) if i % 10}
    assert {r["id"] for r in verdicts if r["kept"]} == regular
    left = keep_regular(docs, id_col="id")
    assert left.columns == docs.columns
    assert sorted(r["id"] for r in left.collect()) == sorted([*regular, 1])


def test_sources_that_are_almost_half_junk(spark):
    chance = random.Random(4)
    docs = spark.createDataFrame([(i, made_up(chance, i % 20 < 9), "en", "s") for i in range(400)], "doc_id long, text string, lang string, source string")
    assert {r["id"] for r in quality_verdicts(docs).collect() if r["kept"]} == {i for i in range(400) if i % 20 >= 9}


def test_small_sources_are_measured_against_their_language(spark):
    chance = random.Random(5)
    rows = [(i, made_up(chance, i in (3, 7)), "en", "small" if i < 10 else "big") for i in range(250)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    assert {r["id"] for r in quality_verdicts(docs).collect() if not r["kept"]} == {3, 7}


def test_small_corpora_and_languages_are_measured(spark):
    chance = random.Random(6)
    short = lambda text: " ".join(word[:2] for word in text.split())
    rows = [(i, made_up(chance, i in (5, 50)), "en", f"s{i % 7}") for i in range(90)]
    rows += [(i, short(made_up(chance, False)), "xx", "s1") for i in range(100, 106)] + [(110, short(made_up(chance, False)) + " ***" * 60, "xx", "s2")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    assert {r["id"] for r in quality_verdicts(docs).collect() if not r["kept"]} == {5, 50, 110}


def test_small_and_empty_tables_keep_what_passes_the_base_rules(spark):
    docs = spark.createDataFrame([(i, made_up(random.Random(i), i == 0), "en", "s") for i in range(5)], "doc_id long, text string, lang string, source string")
    assert all(r["kept"] for r in quality_verdicts(docs).collect())
    assert quality_verdicts(docs.limit(0)).count() == 0


def test_chi_square():
    sample = (np.random.default_rng(1).normal(size=(100_000, 4)) ** 2).sum(axis=1)
    assert abs((sample <= chi_square_quantile(0.75, 4)).mean() - 0.75) < 0.01
    assert abs(chi_square(chi_square_quantile(0.999, 6), 6) - 0.999) < 1e-9


def test_chance_of_a_distance(spark):
    """Against drawn samples: how far a new point is from the centre of ten others, by their own covariance."""
    draw = np.random.default_rng(2).normal(size=(20_000, 11, 4))
    known, new = draw[:, :10], draw[:, 10] - draw[:, :10].mean(axis=1)
    inverse = np.linalg.inv(np.stack([np.cov(x.T) for x in known]))
    far = np.einsum("ni,nij,nj->n", new, inverse, new)
    chances = spark.createDataFrame([(float(np.quantile(far, q)), 1 - q) for q in (0.5, 0.9, 0.99)], "d double, expected double")
    assert all(abs(r["found"] - r["expected"]) < 0.02 for r in chances.select("expected", chance_of(chances["d"], 10).alias("found")).collect())
