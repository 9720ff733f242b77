"""Session settings the library relies on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Settings a reconciliation session should run with. Time zone matters for
# correctness (months and calendar days are UTC); the adaptive settings let
# Spark coalesce small shuffles, split skewed join partitions (a placeholder
# reference such as 'NOREF' can hold a large share of all bank rows) and turn
# joins against small runtime results into broadcast joins.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # checkpoints of shared stages are removed once no plan refers to them
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


# Target bytes per shuffle partition after adaptive coalescing.
PARTITION_BYTES = 128 * 1024 * 1024


def scale_conf(input_bytes: int) -> dict[str, str]:
    """Shuffle sizing for an input of input_bytes (landed lines, compressed).

    The initial partition count leaves room for the expansion of parsed rows
    (several times the compressed size) so each partition fits an executor's
    memory; adaptive execution then coalesces partitions down to
    PARTITION_BYTES and splits skewed ones above four times that.
    """
    partitions = max(200, -(-4 * int(input_bytes) // PARTITION_BYTES))
    return {
        **RECOMMENDED_CONF,
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(PARTITION_BYTES),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(PARTITION_BYTES),
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(4 * PARTITION_BYTES),
    }


def use_utc(spark: SparkSession) -> None:
    """Months, calendar days and 'no offset' all mean UTC in this library."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in spark.checkpoint.dir.

    Gap-free numbering and stored runs need a reliable folder that every
    executor can reach; a machine-local folder would not survive executor loss.
    """
    jsc = spark.sparkContext._jsc
    opt = jsc.sc().getCheckpointDir()
    if opt.isDefined():
        return opt.get()
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return jsc.sc().getCheckpointDir().get()
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a shared folder (HDFS, S3, ...) "
        "that all executors can reach")


def written(df: DataFrame, path: str, by: tuple[str, ...] = ()) -> DataFrame:
    """Write df to a new folder, with a sub-folder per value of `by`, and reopen it. zstd takes about two thirds of the
    space of Spark's default."""
    df.write.mode("errorifexists").partitionBy(*by).option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def configured_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by spark.checkpoint.dir itself (stable across sessions)."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    root = checkpoint_root(spark)
    return root.rsplit("/", 1)[0]
