"""The corpus pipeline on a small and on an odd table."""

from __future__ import annotations

import os
import random

import corpus_pipeline


def test_stages_keep_columns_and_drop_rows(spark):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{tables}/documents.parquet").cache()
    sizes = [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, docs, tables)
        assert left.columns == docs.columns
        docs = left.cache()
        sizes.append(docs.count())
    assert sizes == sorted(sizes, reverse=True)
    assert sizes[-1] > 0.5 * sizes[0]
    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, tables)
    assert pieces.select("doc_id").distinct().count() == sizes[-1]
    assert corpus_pipeline.run(spark, tables).count() == pieces.count()


def test_odd_rows_pass_every_stage(spark):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    text = " ".join(random.Random(1).choices([f"word{i}" for i in range(900)], k=120))  # made up for the test
    rows = [(1, text, None, None, 1, "a"), (1, text, None, None, 1, "a"), (None, text[:500], "en", "s", None, None), (2, None, "en", "s", 0, "b"),
            (3, "", None, "s", 0, "b"), (4, text[9:], "en", None, 5, "row")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, row string")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), tables).count() == 0
        assert stage(spark, docs, tables).count() > 0


def test_copies_of_texts_with_several_lines_leave_no_row(spark, tmp_path):
    chance = random.Random(2)
    texts = ["\n".join(" ".join(f"word{chance.randrange(10**6)}" for _ in range(9)) for _ in range(n)) for n in range(8, 28)]  # made up for the test
    rows = [(i, text, "en", "s", len(text)) for i, text in enumerate(texts + texts)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "benchmark.parquet")).write.parquet(f"{tmp_path}/benchmark.parquet")
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert {r["doc_id"] for r in packed.select("doc_id").collect()} == {*range(len(texts))}
