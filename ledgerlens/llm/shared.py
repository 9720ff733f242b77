"""Helpers shared by the corpus operators: tables kept in the shared folder, and hashed words of whole texts."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Bytes of text handled at once inside a task; a longer text is handled alone.
SLICE_BYTES = 1 << 17


def shared_folder(spark: SparkSession) -> str:
    """The folder of spark.checkpoint.dir, which driver and executors share.

    Only a local session without that setting gets a temporary folder of its own.
    """
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not folder:
        if not context.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a folder that all executors share")
        context.setCheckpointDir(tempfile.mkdtemp(prefix="corpus-"))
        folder = context.getCheckpointDir()
    return folder.rstrip("/")


def new_path(spark: SparkSession, name: str) -> str:
    return f"{shared_folder(spark)}/{name}-{uuid.uuid4().hex}"


def kept(df: DataFrame, name: str) -> DataFrame:
    """df written once to the shared folder and read back: later steps survive lost executors without redoing it."""
    path = new_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


# Bytes that a Python worker gets at once. With Spark's own limit, thousands of whole texts would wait there.
BATCH_BYTES = 4 << 20


def map_texts(df: DataFrame, work: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: T.StructType | str) -> DataFrame:
    """df.mapInArrow for rows with whole texts. The session's Arrow batches stay this small afterwards."""
    df.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
    return df.mapInArrow(work, schema)


def slices(batches: Iterable[pa.RecordBatch], column: str, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows in order, in slices of at most `most` bytes of the column (or one row)."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes.astype(np.int64))
        at = 0
        while at < batch.num_rows:
            before = ends[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(ends, before + most, side="right")))
            yield batch.slice(at, to - at)
            at = to


def raw_bytes(column: pa.Array) -> list[bytes]:
    """UTF-8 bytes of each text; null counts as empty."""
    return [x or b"" for x in column.cast(pa.binary()).to_pylist()]


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, dtype=np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


class _Roller:
    """Hashes of any stretch of a sequence from prefix sums, modulo 2^64."""

    def __init__(self, base: int):
        self.base, self.inverse = base, pow(base, -1, 1 << 64)
        self.up = self.down = _powers(base, 1)

    def prefix(self, values: np.ndarray) -> np.ndarray:
        if len(self.up) <= len(values):
            size = 1 << (len(values) + 1).bit_length()
            self.up, self.down = _powers(self.base, size), _powers(self.inverse, size)
        out = np.zeros(len(values) + 1, dtype=np.uint64)
        np.cumsum(values * self.up[: len(values)], out=out[1:])
        return out

    def stretch(self, prefix: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mixed((prefix[end] - prefix[start]) * self.down[start])


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values, so that every output bit depends on every input bit."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


_BYTE_VALUES = mixed(np.arange(1, 257, dtype=np.uint64))
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BYTES = _Roller(0x9E3779B97F4A7C15)
SEQUENCE = _Roller(0xC2B2AE3D27D4EB4F)
SECOND = _Roller(0x165667B19E3779F9)


def stretch_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of each stretch of bytes."""
    return _BYTES.stretch(_BYTES.prefix(_BYTE_VALUES[data]), starts, ends)


def hashed_words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words (split at ASCII white space) of all texts in a row,
    and where each text's words begin (one more entry than texts)."""
    data = np.frombuffer(b" ".join([b"", *texts, b""]), dtype=np.uint8)
    space = _SPACE[data]
    edges = np.flatnonzero(space[1:] != space[:-1]) + 1
    starts, ends = edges[::2], edges[1::2]
    offsets = np.cumsum([1, *(len(t) + 1 for t in texts)])
    return stretch_hashes(data, starts, ends), np.searchsorted(starts, offsets)


# Bits of the bitmap that tells rows without a partner before a join. Its size is fixed: with very
# many keys it only sorts out fewer rows.
BITMAP_BITS = 1 << 24


def with_possible(df: DataFrame, keys: DataFrame, columns: list[str], flag: str) -> DataFrame:
    """df with a boolean column: false only where no row of keys has equal values in the columns.

    Long texts without a partner then need not be shuffled to a join.
    """
    place = F.pmod(F.xxhash64(*columns), F.lit(BITMAP_BITS))
    bit = F.expr("shiftleft(1L, cast(place & 63 as int))")
    bitmap = keys.select(place.alias("place")).select(F.shiftright("place", 6).alias("word"), bit.alias("bit")).groupBy(
        "word").agg(F.bit_or("bit").alias("bits"))
    marked = df.withColumn("place", place).withColumn("word", F.shiftright("place", 6))
    marked = marked.join(F.broadcast(bitmap), "word", "left")
    return marked.withColumn(flag, F.coalesce(F.col("bits").bitwiseAND(bit) != 0, F.lit(False))).drop("place", "word", "bits")


def without_keys(docs: DataFrame, key: Column, gone: DataFrame) -> DataFrame:
    """The rows of docs whose key is not among the keys (column `key`) of gone; null keys stay. Only rows that may go are shuffled."""
    rows = with_possible(docs.select(F.struct("*").alias("row"), key.alias("key")), gone, ["key"], "possible")
    left = rows.where("possible").join(gone, "key", "left_anti").select("row")
    return left.unionByName(rows.where("not possible").select("row")).select("row.*")
