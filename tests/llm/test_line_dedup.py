"""Repeated line chunks: what goes, what stays."""

from __future__ import annotations

import random

from ledgerlens.llm.line_dedup import without_repeated_chunks


def plain(docs):
    """The same rule over a Python set of whole pairs of lines."""
    seen, out = set(), {}
    for i, text in sorted(docs):
        lines, gone, stays = text.split("\n"), set(), None
        filled = [k for k, line in enumerate(lines) if line.strip()]
        for a, b in zip(filled, filled[1:]):
            pair = tuple(lines[a : b + 1])
            if pair in seen:
                gone |= {*range(a, b + 1)} - ({a} if pair == stays else set())
                stays = None
            else:
                seen.add(pair)
                stays = pair
        left = "\n".join(line for k, line in enumerate(lines) if k not in gone)
        out[i] = left if left.strip() or not gone else ""
    return out


def test_equals_a_set_of_pairs(spark):
    chance = random.Random(8)
    line = lambda: " ".join(chance.choice("abcdé") for _ in range(chance.randrange(4)))
    blocks = [[line() + str(b) for _ in range(12)] for b in range(5)]
    docs = [(i, "\n".join([x for _ in range(3) for x in [line() + str(chance.random())] * 2 + chance.choice(blocks)])) for i in range(40)]
    docs += [(100, ""), (101, "\n\n\n\n\n\n"), (102, "one line"), (103, docs[0][1]),
             (104, "x\nx\nx\nx\nx\ny"), (105, "x\n\nx\n\nx\n \nx"), (106, "new\nx\nx\nx")]
    rows = without_repeated_chunks(spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, n_lines int")).collect()
    expected = plain(docs)
    assert {r["row"]["doc_id"]: r["text"] for r in rows} == expected
    assert sum(r["n_removed"] for r in rows) > 300
    assert all(r["n_lines"] == r["row"]["text"].count("\n") + 1 for r in rows)


def test_blocks_of_any_length_go_wholly(spark):
    own = lambda doc, n: [f"line {i} of document {doc}" for i in range(n)]
    blocks = {n: [f"shared line {i} of {n}" for i in range(n)] for n in range(2, 41)}
    docs = [(100 * copy + n, "\n".join([*own(100 * copy + n, copy + n % 3), *block, *own(-100 * copy - n, n % 4)]))
            for n, block in blocks.items() for copy in (1, 2)]
    rows = {r["row"]["doc_id"]: r for r in without_repeated_chunks(spark.createDataFrame(docs, "doc_id long, text string")).collect()}
    assert {n: rows[200 + n]["n_removed"] for n in blocks} == {n: n for n in blocks}
    assert all(rows[100 + n]["text"] == text for n in blocks for i, text in docs if i == 100 + n)


def test_exact_copies_are_empty(spark):
    texts = ["\n\n" * (n % 2) + "\n".join(f"line {i} of {n}" for i in range(n)) + "\n" * (n % 3) for n in range(2, 30)]
    rows = without_repeated_chunks(spark.createDataFrame([*enumerate(texts + texts)], "doc_id long, text string")).collect()
    assert {r["row"]["doc_id"]: r["text"] for r in rows} == dict(enumerate(texts + [""] * len(texts)))
    assert all(r["n_removed"] == r["n_lines"] for r in rows if r["row"]["doc_id"] >= len(texts))


def test_equal_lines_in_a_row(spark):
    docs = spark.createDataFrame([(1, "x\nx\nx\nx\nx\ny"), (2, "z\nz\nz")], "doc_id long, text string")
    assert {r["text"] for r in without_repeated_chunks(docs).collect()} == {"x\nx\ny", "z\nz"}


def test_nulls_repeated_rows_and_empty_tables(spark):
    text = "\n".join(f"line {i}" for i in range(30))
    docs = spark.createDataFrame([(None, text), (1, text), (1, text), (2, text), (3, None)], "doc_id long, text string")
    rows = without_repeated_chunks(docs).collect()
    by_id = {(r["row"]["doc_id"], r["text"]) for r in rows}
    assert len(rows) == 5
    assert {(None, text), (1, text), (3, None)} <= by_id
    assert all(len(t) < len(text) / 2 for i, t in by_id if i == 2)
    assert without_repeated_chunks(docs.limit(0)).count() == 0
