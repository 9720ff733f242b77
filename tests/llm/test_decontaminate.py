"""Benchmark hits against a search for every window."""

from __future__ import annotations

import random
import re

from ledgerlens.llm.decontaminate import find_contamination, remove_contamination


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(text, items, window):
    own, hit, found = words(text), set(), set()
    for item, passage in items:
        parts = words(passage)
        size = min(window, len(parts))
        for i in range(len(parts) - size + 1) if parts else ():
            for j in range(len(own) - size + 1):
                if own[j : j + size] == parts[i : i + size]:
                    hit |= set(range(j, j + size))
                    found.add(str(item))
    return len(own), hit, sorted(found)


def test_hits_equal_a_search_for_every_window(spark):
    chance = random.Random(1)
    text = lambda n: " ".join(chance.choice(["a", "B", "c.", "ü", "9"]) for _ in range(n))
    items = [(i, text(chance.choice([1, 2, 3, 4, 7, 12]))) for i in range(2, 12)] + [(100, None), (101, ""), (102, "zz yy"), (103, "zz yy")]
    docs = [(i, text(chance.randrange(40))) for i in range(60)] + [(60, None), (61, ""), (62, "x ZZ--yy!"), (62, "x ZZ--yy!")]
    items = [i for i in items if len(words(i[1])) not in (1, 2) or i[0] > 100]
    docs_df = spark.createDataFrame([(*d, "own") for d in docs], "doc_id long, text string, items string")
    bench = spark.createDataFrame(items, "item_id long, text string")
    rows = find_contamination(docs_df, bench, window=4).select("row.doc_id", "text", "n_words", "spans", "items").collect()
    assert len(rows) == len(docs)
    assert any(r["items"] for r in rows)
    for r in rows:
        n, hit, found = expected(r["text"], items, 4)
        assert (r["n_words"], r["items"]) == (n, found)
        assert {i for a, b in r["spans"] for i in range(a, b)} == hit


def test_passages_are_cut_and_covered_documents_dropped(spark):
    bench = spark.createDataFrame([(1, "alpha beta gamma delta epsilon")], "item_id long, text string")
    docs = spark.createDataFrame([
        (1, "Before this, alpha Beta GAMMA delta epsilon! And then some more words.", "k"), (2, "alpha beta gamma delta epsilon", "k"),
        (3, "clean  text\nstays", "k"), (4, None, None)], "doc_id long, text string, row string")
    kept = {r["doc_id"]: r for r in remove_contamination(docs, bench, window=5).collect()}
    assert {i: r["text"] for i, r in kept.items()} == {
        1: "Before this, ! And then some more words.", 3: "clean  text\nstays", 4: None}
    assert kept[1]["row"] == "k"


def test_large_benchmarks_take_several_automata(spark, monkeypatch):
    monkeypatch.setattr("ledgerlens.llm.decontaminate.AUTOMATON_WORDS", 5)
    bench = spark.createDataFrame([(i, f"item{i} has own words") for i in range(6)], "item_id long, text string")
    docs = spark.createDataFrame([(1, " and ".join(f"item{i} has own words" for i in range(6)))], "doc_id long, text string")
    row = find_contamination(docs, bench, window=4).first()
    assert row["items"] == [str(i) for i in range(6)]
    assert sum(b - a for a, b in row["spans"]) == 24


def test_empty_tables(spark):
    bench = spark.createDataFrame([], "item_id long, text string")
    docs = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    assert find_contamination(docs, bench).first()["spans"] == []
    assert find_contamination(docs.limit(0), docs.toDF("item_id", "text")).count() == 0


def test_items_without_an_id(spark):
    bench = spark.createDataFrame([(None, "one two three"), ("b", "one two three"), (None, None)], "item_id string, text string")
    docs = spark.createDataFrame([(None, "so one two three"), (None, None)], "doc_id long, text string")
    assert [r["items"] for r in find_contamination(docs, bench, window=3).collect()] == [["", "b"], []]
