"""Stored reconciliation runs.

A run writes each output under its own folder, stamped with the run's UTC
start time, and only then appends a small commit record. Readers take the
latest commit, so a failed or interrupted run leaves the previous result
readable and unchanged, and a half-written run is never seen.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from ledgerlens.session import configured_checkpoint_dir, written

STORE_CONF = "spark.ledgerlens.store.dir"
_COMMIT_SCHEMA = "run_id string, run_timestamp string, kind string, tables string"
# Kinds of runs: findings after the primary-type filter, all of them, those of users' own detectors
# too, or all of them with files in their latest version.
STANDARD, FULL, EXTENDED, REUPLOADED = "standard", "full", "extended", "reuploaded"


class NoStoredRun(RuntimeError):
    """Raised when a stored result is read before any run has completed."""


class RunStore:
    """Folder of runs: <root>/runs/<run_id>/<table> and <root>/commits/<run_id>."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @classmethod
    def for_session(cls, spark: SparkSession) -> "RunStore":
        """The store named by spark.ledgerlens.store.dir, else a folder beside
        the shared checkpoints (spark.checkpoint.dir)."""
        root = spark.conf.get(STORE_CONF, None)
        if not root:
            root = configured_checkpoint_dir(spark) + "/ledgerlens-runs"
        return cls(spark, root)

    def start_run(self) -> "RunWriter":
        now = datetime.now(timezone.utc).replace(tzinfo=None)
        run_id = now.strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:8]
        return RunWriter(self, run_id, now)

    def latest(self, kind: str = STANDARD, tables: str | None = None) -> tuple[str, datetime]:
        """The last completed run of a kind, of the given input tables if named."""
        try:
            commits = (self.spark.read.schema(_COMMIT_SCHEMA).option("recursiveFileLookup", "true")
                       .json(f"{self.root}/commits")
                       .where(F.coalesce("kind", F.lit(STANDARD)) == kind))
            if tables is not None:
                commits = commits.where(F.col("tables") == tables)
            top = commits.orderBy(F.col("run_timestamp").desc(), F.col("run_id").desc()).limit(1).collect()
        except AnalysisException as exc:
            raise NoStoredRun(f"no completed reconciliation run is stored under {self.root}") from exc
        if not top:
            raise NoStoredRun(f"no completed reconciliation run is stored under {self.root}")
        return top[0]["run_id"], datetime.fromisoformat(top[0]["run_timestamp"])

    def publish(self, table: str, df: DataFrame) -> DataFrame:
        """Write a stand-alone table under <root>/tables/<table>/<stamp> and reopen it."""
        stamp = self.start_run()
        path = f"{self.root}/tables/{table}/{stamp.run_id}"
        return written(df.withColumn("run_timestamp", F.lit(stamp.run_timestamp).cast("timestamp")), path).drop("run_timestamp")

    def read(self, table: str, run_id: str | None = None) -> DataFrame:
        if run_id is None:
            run_id, _ = self.latest()
        return self.spark.read.parquet(f"{self.root}/runs/{run_id}/{table}")


class RunWriter:
    """Writes the tables of one run; commit() publishes them."""

    def __init__(self, store: RunStore, run_id: str, run_timestamp: datetime):
        self.store = store
        self.run_id = run_id
        self.run_timestamp = run_timestamp

    def path(self, table: str) -> str:
        return f"{self.store.root}/runs/{self.run_id}/{table}"

    def write(self, table: str, df: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
        """Write a table of this run, stamped with run_timestamp, and reopen it."""
        stamped = df.withColumn("run_timestamp", F.lit(self.run_timestamp).cast("timestamp"))
        return written(stamped, self.path(table), by).drop("run_timestamp")

    def commit(self, kind: str = STANDARD, tables: str | None = None) -> None:
        record = self.store.spark.createDataFrame(
            [(self.run_id, self.run_timestamp.isoformat(), kind, tables)], _COMMIT_SCHEMA)
        record.coalesce(1).write.mode("errorifexists").json(f"{self.store.root}/commits/{self.run_id}")
