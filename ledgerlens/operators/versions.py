"""Files that were uploaded again: every file counts once, in its latest accepted version."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.schemas import ACCEPTED
from ledgerlens.sources.landed import LandedTables

VERSION_COLUMNS = ("file_id", "side", "file_name", "received_at", "header", "source")


def all_versions(landed: LandedTables, again: LandedTables) -> tuple[LandedTables, DataFrame]:
    """The landed files and the uploads of them as one set of landed tables, in which each version is a file; and
    which file each is a version of (file_id, original).

    again.files has replaces_file_id. Uploads for files that never landed are left out.
    """
    own = landed.files.select("file_id", F.col("file_id").alias("original"))
    first = landed.files.select(F.col("file_id").alias("replaces_file_id"), "side", "file_name", "source")
    uploads = again.files.join(first, "replaces_file_id")
    files = landed.files.select(*VERSION_COLUMNS).unionByName(uploads.select(*VERSION_COLUMNS))
    both = lambda table: getattr(landed, table).unionByName(getattr(again, table), allowMissingColumns=True)
    return LandedTables(files, both("ledger_lines"), both("bank_lines")), own.unionByName(
        uploads.select("file_id", F.col("replaces_file_id").alias("original")))


def versions_that_count(files: DataFrame, status: DataFrame, originals: DataFrame) -> DataFrame:
    """(file_id, original, received_at, status, failed_rule, counts) of every version. Of a file's accepted versions the
    latest counts, and of several received at once the one with the greatest file_id."""
    known = status.select("file_id", "status", "failed_rule").join(files.select("file_id", "received_at"), "file_id").join(originals, "file_id")
    latest = known.where(F.col("status") == ACCEPTED).groupBy("original").agg(F.max(F.struct("received_at", "file_id"))["file_id"].alias("latest"))
    return known.join(latest, "original", "left").select(
        "file_id", "original", "received_at", "status", "failed_rule", F.coalesce(F.col("file_id") == F.col("latest"), F.lit(False)).alias("counts"))


def under_original(rows: DataFrame, counting: DataFrame) -> DataFrame:
    """The rows of versions that count (file_id, original), under the file_id of the file they are a version of."""
    return rows.join(counting, "file_id").drop("file_id").withColumnRenamed("original", "file_id").select(*rows.columns)
