"""Landing uploaded CSV files as the landed tables.

An upload is one ledger export or one bank settlement file. Its first record is the header as
written; the records after it are numbered from 1. Fields are bound to columns by exact header
name, so reordered, extra and unnamed columns are fine, and a missing column is null on every line.
Quoted fields may span lines. Every value stays text; validation happens downstream.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.schemas import BANK, PLATFORM
from ledgerlens.sources.landed import LandedTables
from ledgerlens.session import use_utc

LEDGER_FIELDS = ("transaction_id", "customer_id", "type", "status", "transaction_date",
                 "gross_amount", "processor_fee", "net_amount", "expected_settlement_date",
                 "currency", "description")
BANK_FIELDS = ("settlement_id", "batch_id", "transaction_id", "settlement_date", "type",
               "gross_amount", "processor_fee", "net_amount", "narrative")
# Uploads follow the usual CSV rules: quotes inside a quoted field are doubled.
CSV_OPTIONS = {"multiLine": "true", "quote": '"', "escape": '"', "header": "false"}


# Fields that a record may have beyond the widest header. They belong to no column.
SURPLUS_FIELDS = 1_000


def _widest_header(spark: SparkSession, paths) -> int:
    """Fields of the widest header: at most one more than its commas."""
    lines = spark.read.text(paths).select(
        F.col("_metadata.file_path").alias("file"), "value",
        F.struct(F.col("_metadata.file_block_start"), F.monotonically_increasing_id()).alias("at"))
    first = lines.groupBy("file").agg(F.min_by("value", "at").alias("header"))
    return first.agg(F.max(F.length("header") - F.length(F.replace("header", F.lit(","))))).first()[0] or 0


def _records(spark: SparkSession, paths, file_id: Column | None) -> DataFrame:
    """Every record of every file, numbered from 0 (the header), with its fields as an array."""
    names = [f"c{i}" for i in range(_widest_header(spark, paths) + 1)]
    # the parser reserves memory for every column it may meet; a record with more than this is broken
    raw = (spark.read.options(**CSV_OPTIONS, maxColumns=len(names) + SURPLUS_FIELDS).schema(", ".join(f"{n} string" for n in names)).csv(paths)
           .select(F.array(*names).alias("fields"), F.col("_metadata.file_path").alias("file_name"),
                   F.col("_metadata.file_modification_time").alias("received_at"),
                   F.monotonically_increasing_id().alias("at")))
    in_file = Window.partitionBy("file_name").orderBy("at")
    return raw.withColumn("line_no", F.row_number().over(in_file).cast("bigint") - 1).withColumn(
        "file_id", F.xxhash64("file_name") if file_id is None else file_id)


def _uploads(records: DataFrame, side: str) -> DataFrame:
    """The header of each file. Unnamed columns keep their place; those after the last name are left out."""
    names = F.transform("fields", lambda name: F.coalesce(name, F.lit("")))
    last = F.array_max(F.transform(names, lambda name, i: F.when(name != "", i + 1).otherwise(0)))
    return records.where("line_no = 0").select(
        "file_id", F.lit(side).alias("side"), "file_name", "received_at", F.slice(names, 1, last).alias("header"))


def _lines(records: DataFrame, uploads: DataFrame, names: tuple[str, ...]) -> DataFrame:
    body = records.where("line_no > 0").join(uploads.select("file_id", "header"), "file_id")
    place = lambda name: F.nullif(F.array_position("header", F.lit(name)).cast("int"), F.lit(0))
    return body.select("file_id", "line_no", *[F.get("fields", place(n) - 1).alias(n) for n in names],
                       F.current_timestamp().alias("ingested_at"))


def land_csv_files(spark: SparkSession, platform_paths, bank_paths, source: str = "csv-upload",
                   file_id: Column | None = None, keep: Callable[[str, DataFrame], DataFrame] = lambda name, df: df) -> LandedTables:
    """Landed tables from CSV uploads: ledger exports and bank settlement files.

    file_id makes each file's identity (a long) from its path in column file_name; by default it is a hash.
    keep may write the records under a name and reopen them, so that the CSV is parsed once however often they are read.
    """
    use_utc(spark)
    ledger, bank = (keep(f"{side}-uploads", _records(spark, paths, file_id)) for side, paths in ((PLATFORM, platform_paths), (BANK, bank_paths)))
    ledger_files, bank_files = _uploads(ledger, PLATFORM), _uploads(bank, BANK)
    return LandedTables(files=ledger_files.unionByName(bank_files).withColumn("source", F.lit(source)),
                        ledger_lines=_lines(ledger, ledger_files, LEDGER_FIELDS),
                        bank_lines=_lines(bank, bank_files, BANK_FIELDS))
