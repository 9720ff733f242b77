"""Repeated passages against a plain comparison of all windows."""

from __future__ import annotations

import random
import re

from ledgerlens.llm.substring_dedup import remove_repeated_passages


def expected(docs, window):
    first = {}
    split = [(i, re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t in docs]
    for i, words in split:
        for at in range(len(words) - window + 1):
            key = tuple(words[at : at + window])
            if i is not None:
                first[key] = min(i, first.get(key, i))
    out = []
    for i, words in split:
        gone = set()
        for at in range(len(words) - window + 1):
            if i is not None and first[tuple(words[at : at + window])] < i:
                gone |= set(range(at, at + window))
        out.append((i, len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone)))
    return sorted(out, key=str)


def made_up_documents(seed, window):
    chance = random.Random(seed)
    word = lambda: chance.choice("abcdefgh") + str(chance.randrange(30))
    passages = [[word() for _ in range(chance.randrange(window, 6 * window))] for _ in range(8)]
    docs = []
    for i in range(80):
        words = []
        for _ in range(chance.randrange(5)):
            words += [word() for _ in range(chance.randrange(3 * window))]
            passage = chance.choice(passages)
            cut = chance.randrange(len(passage))
            words += chance.choice([passage, passage[cut:], passage[:cut], passage * 2])
        docs.append((i, chance.choice([" ", "\n", "\t "]).join(words)))
    return docs + [(3, docs[3][1]), (3, docs[7][1]), (None, docs[5][1]), (200, None), (201, ""), (202, "x " * 400), (203, "x " * 300),
                   (204, "y x " * 200), (205, docs[0][1]), (206, docs[0][1])]


def test_equals_comparing_all_windows(spark):
    for seed, window in ((1, 20), (2, 6), (3, 50)):
        docs = made_up_documents(seed, window)
        df = spark.createDataFrame([(*d, 0) for d in docs], "doc_id long, text string, n_words int").repartition(5)
        rows = [tuple(r) for r in remove_repeated_passages(df, window=window).collect()]
        assert sorted(rows, key=str) == expected(docs, window)


def test_empty_table(spark):
    assert remove_repeated_passages(spark.createDataFrame([], "doc_id long, text string")).count() == 0
