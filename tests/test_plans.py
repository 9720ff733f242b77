"""Plan properties that matter on large inputs, and independence from partitioning."""

from __future__ import annotations

from collections import Counter

from ledgerlens.operators.matching import match_pairs
from ledgerlens.plans import jobs
from ledgerlens.plans.pipeline import Reconciliation
from ledgerlens.sources.landed import read_landed
from tests.compare import spark_rows
from tests.conftest import data_dir


def _lazy(spark) -> Reconciliation:
    return Reconciliation(read_landed(spark, data_dir("sf0.001")), materialize=False)


def _executed(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_core_plans_have_no_python(spark):
    rec = _lazy(spark)
    for name, df in (("pairs", match_pairs(rec.pairs)), ("all_findings", rec.all_findings),
                     ("summary", rec.summary)):
        plan = _executed(df)
        assert "Python" not in plan, name


def test_first_row_per_key_is_limited_before_the_shuffle(spark):
    plan = _executed(jobs.primary_settlements(spark, data_dir("sf0.001")))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_scans_prune_free_text(spark):
    df = match_pairs(_lazy(spark).pairs)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "FileScan" in plan
    assert "description" not in plan and "narrative" not in plan


def test_partitioning_does_not_change_findings(spark):
    folder = data_dir("sf0.001")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = spark_rows(jobs.final_findings(spark, folder))
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        b = spark_rows(jobs.final_findings(spark, folder))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert Counter(a) == Counter(b) and len(a) > 0


def test_shared_stages_are_files_that_readers_take_columns_from(spark):
    rec = Reconciliation(read_landed(spark, data_dir("sf0.001")))
    assert rec.checked_bank.inputFiles()
    plan = rec.checked_bank.select("file_id")._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<file_id:bigint>" in plan


def test_bank_rows_without_a_finding_are_not_kept_for_the_detectors(spark):
    rec = Reconciliation(read_landed(spark, data_dir("sf0.001")))
    found = [rec.timing_settled, rec.duplicates, rec.unmatched_bank]
    lines = {tuple(r) for df in found for r in df.select("file_id", "line_no").collect()}
    kept = [tuple(r) for r in rec.bank_facts.select("file_id", "line_no").collect()]
    assert set(kept) == lines and len(kept) == len(lines) < rec.bank.count()


def test_saved_pairs_are_those_of_the_run(spark):
    folder = data_dir("sf0.001")
    jobs.reconcile(spark, folder)
    pairs = match_pairs(_lazy(spark).pairs)
    saved = jobs.saved_pairs(spark)
    assert saved.columns == pairs.columns
    assert Counter(spark_rows(saved)) == Counter(spark_rows(pairs))
