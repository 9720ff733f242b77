"""Compresses vectors to short codes by product quantisation with a dual-tree form of Lloyd's algorithm.

Vectors are cut into equal parts, and each part position has a codebook of a few entries. A tree over a block's
parts and a tree over the entries, both of bounding boxes, are walked down together. A pair of nodes is dropped
once every part in one certainly has a nearer entry elsewhere, and parts whose node has a single entry left get
it at once, together with the node's sum. Only leaves that stay uncertain are compared one by one, in integers,
so the codes are exactly those of a full comparison.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.llm.shared import kept
from ledgerlens.operators.skew import split_join

# Vectors in a tree, and parts in a leaf of it; both are powers of two.
BLOCK, LEAF = 4096, 8
# Components stay below 2^17, so that squared distances of 1,024 components fit 64 bits after scaling by 2^8.
LARGEST, SCALE = 1 << 17, 256


class _Tree:
    """A balanced tree over the points of each position: boxes by level, from the root down.

    points has the shape (positions, a power of two, dimensions). order[p] names the points in leaf order.
    """

    def __init__(self, points: np.ndarray, leaf: int):
        positions, count, dimensions = points.shape
        self.order = np.tile(np.arange(count), (positions, 1))
        groups, order = points, self.order
        self.boxes = []
        while True:
            low, high = groups.min(axis=1), groups.max(axis=1)
            self.boxes.append((low, high))
            size = groups.shape[1]
            if size <= leaf:
                break
            widest = (high - low).argmax(axis=1)
            along = np.take_along_axis(groups, widest[:, None, None], axis=2)[:, :, 0]
            half = np.argpartition(along, size // 2, axis=1)
            groups = np.take_along_axis(groups, half[:, :, None], axis=1).reshape(-1, size // 2, dimensions)
            order = np.take_along_axis(order.reshape(-1, size), half, axis=1).reshape(-1, size // 2)
        self.order = order.reshape(positions, count)
        self.leaves = groups


def _power_of_two(points: np.ndarray, least: int) -> np.ndarray:
    """The points of each position, filled up with copies of the first."""
    count = points.shape[1]
    size = max(least, 1 << (count - 1).bit_length())
    return np.concatenate([points, np.repeat(points[:, :1], size - count, axis=1)], axis=1)


def _box_distances(low: np.ndarray, high: np.ndarray, other_low: np.ndarray, other_high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest squared distance between points of two boxes."""
    apart = np.maximum(np.maximum(low - other_high, other_low - high), 0)
    across = np.maximum(high - other_low, other_high - low)
    return (apart * apart).sum(axis=1), (across * across).sum(axis=1)


def _first_of_runs(keys: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))


class Assigner:
    """Assigns parts to the nearest entries of their positions' codebooks.

    codebooks has the shape (positions, entries, dimensions). Ties go to the lower entry.
    """

    def __init__(self, codebooks: np.ndarray):
        self.codebooks = codebooks
        self.tree = _Tree(_power_of_two(codebooks, 1), 1)
        # which entry a leaf holds; copies that fill up the tree stand for entry 0, whose copies they are
        order = self.tree.order
        self.entries = np.where(order < codebooks.shape[1], order, 0).ravel()

    def assign(self, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """parts: (positions, rows, dimensions). Returns the entry of each part, and per position and entry the sum of
        its parts with their number at the end."""
        positions, rows, dimensions = parts.shape
        points = _power_of_two(parts, LEAF)
        size = points.shape[1]
        tree = _Tree(points, LEAF)
        real = tree.order < rows
        # sums and numbers of parts by leaf, added up towards the root; filling copies don't count
        ordered = np.take_along_axis(points, tree.order[:, :, None], axis=1)
        leaves = np.concatenate([ordered, np.ones_like(ordered[:, :, :1])], axis=2) * real[:, :, None]
        sums = [leaves.reshape(-1, LEAF, dimensions + 1).sum(axis=1)]
        while len(sums[0]) > positions:
            sums.insert(0, sums[0].reshape(-1, 2, dimensions + 1).sum(axis=1))

        entry_count = self.codebooks.shape[1]
        totals = np.zeros((positions * entry_count, dimensions + 1), dtype=np.int64)
        codes = np.empty((positions, size), dtype=np.int64)
        flat = codes.ravel()

        node = other = np.arange(positions)
        level = other_level = 0
        while True:
            low, high = tree.boxes[level]
            entry_low, entry_high = self.tree.boxes[other_level]
            near, far = _box_distances(low[node], high[node], entry_low[other], entry_high[other])
            first = _first_of_runs(node)
            runs = np.diff([*first, len(node)])
            keep = near <= np.repeat(np.minimum.reduceat(far, first), runs)
            node, other = node[keep], other[keep]
            if other_level == len(self.tree.boxes) - 1:
                # nodes with one entry left are settled as a whole
                first = _first_of_runs(node)
                runs = np.diff([*first, len(node)])
                alone = first[runs == 1]
                width = size * positions // len(low)
                chosen = self.entries[other[alone]]
                flat.reshape(-1, width)[node[alone]] = chosen[:, None]
                np.add.at(totals, node[alone] // (len(low) // positions) * entry_count + chosen, sums[level][node[alone]])
                left = np.repeat(runs > 1, runs)
                node, other = node[left], other[left]
            last, other_last = level == len(tree.boxes) - 1, other_level == len(self.tree.boxes) - 1
            if not len(node) or (last and other_last):
                break
            if not other_last:
                node, other = np.repeat(node, 2), np.stack([2 * other, 2 * other + 1], axis=1).ravel()
                other_level += 1
            if not last:
                first = _first_of_runs(node)
                runs = np.diff([*first, len(node)])
                # both children meet every entry node of their parent, and stay next to each other
                start = np.repeat(first, 2)
                lengths = np.repeat(runs, 2)
                at = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths) + np.repeat(start, lengths)
                child = (2 * node[first][:, None] + [0, 1]).ravel()
                node, other = np.repeat(child, lengths), other[at]
                level += 1
        if len(node):
            self._compare(tree.leaves, node, other, flat, totals, real, positions)
        result = np.empty((positions, size), dtype=np.int64)
        np.put_along_axis(result, tree.order, codes, axis=1)
        return result[:, :rows], totals.reshape(positions, entry_count, dimensions + 1)

    def _compare(self, leaves: np.ndarray, node: np.ndarray, other: np.ndarray, flat: np.ndarray, totals: np.ndarray, real: np.ndarray,
                 positions: int) -> None:
        """Every part of the uncertain leaves against each entry left for its leaf."""
        entry_count, dimensions = self.codebooks.shape[1:]
        position = node // (len(leaves) // positions)
        entries = self.entries[other]
        apart = leaves[node] - self.codebooks[position, entries][:, None, :]
        distance = (apart * apart).sum(axis=2)
        first = _first_of_runs(node)
        runs = np.diff([*first, len(node)])
        nearest = distance == np.repeat(np.minimum.reduceat(distance, first, axis=0), runs, axis=0)
        chosen = np.minimum.reduceat(np.where(nearest, entries[:, None], entry_count), first, axis=0)
        flat.reshape(-1, LEAF)[node[first]] = chosen
        counted = np.concatenate([leaves[node[first]], np.ones((len(first), LEAF, 1), dtype=np.int64)], axis=2)
        counted *= real.reshape(-1, LEAF)[node[first]][:, :, None]
        np.add.at(totals, (position[first][:, None] * entry_count + chosen).ravel(), counted.reshape(-1, dimensions + 1))


def _blocks(batches: Iterator[pa.RecordBatch], positions: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        for at in range(0, batch.num_rows, BLOCK):
            own = batch.slice(at, BLOCK)
            values = own.column("vector").flatten().to_numpy().astype(np.int64)
            yield own, np.ascontiguousarray(values.reshape(own.num_rows, positions, -1).transpose(1, 0, 2))


def _usable(vector: Column) -> Column:
    return vector.isNotNull() & F.forall(vector, lambda x: F.coalesce(F.abs(x) < LARGEST, F.lit(False)))


def learn_codebooks(vectors: DataFrame, positions: int, entries: int, rounds: int) -> np.ndarray:
    """(positions, entries, dimensions) from rows of id and integer vector. The first codebooks are the vectors with the smallest ids."""
    first = vectors.orderBy("id", "vector").limit(entries).toArrow()
    start = np.array(first["vector"].to_pylist(), dtype=np.int64)
    codebooks = np.ascontiguousarray(start.reshape(len(start), positions, -1).transpose(1, 0, 2))
    for _ in range(rounds):
        shared = vectors.sparkSession.sparkContext.broadcast(codebooks)

        def add_up(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            assigner, totals = Assigner(shared.value), 0
            for _, parts in _blocks(batches, positions):
                totals = totals + assigner.assign(parts)[1]
            if isinstance(totals, np.ndarray):
                yield pa.RecordBatch.from_arrays([pa.array(np.arange(totals.size, dtype=np.int64)), pa.array(totals.ravel())], names=["cell", "total"])

        # as many cells as the codebooks have numbers, however many vectors there are
        cells = vectors.select("vector").mapInArrow(add_up, "cell long, total long").groupBy("cell").agg(F.sum("total").alias("total")).toArrow()
        sums = np.zeros(codebooks.size + codebooks.shape[0] * codebooks.shape[1], dtype=np.int64)
        sums[cells["cell"].to_numpy()] = cells["total"].to_numpy()
        sums = sums.reshape(*codebooks.shape[:2], -1)
        codebooks = np.where(sums[:, :, -1:] > 0, sums[:, :, :-1] // np.maximum(sums[:, :, -1:], 1), codebooks)
        shared.unpersist()
    return codebooks


def compress_vectors(df: DataFrame, *, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label", positions: int = 16,
                     entries: int = 64, rounds: int = 2) -> DataFrame:
    """(id, code, error, label_error, codebooks_sha256) per usable vector.

    Components are scaled by 256 and rounded down. code has two hexadecimal digits per part, error is the squared
    distance between vector and code, label_error the sum of errors of all vectors with the same label (nulls
    together). codebooks_sha256 is a digest of all entries.

    Vectors that are null, or have a null, non-finite or enormous component (2^17 or more in size), are left out. All
    others must have the same length, a multiple of `positions`. Repeated rows are all coded. With fewer vectors than
    entries the codebooks are smaller, and without any the result is empty.
    """
    if not 0 < entries <= 256:
        raise ValueError("entries must be from 1 to 256: a code has two hexadecimal digits per part")
    spark, vector = df.sparkSession, df[vector_col]
    whole = F.transform(vector, lambda x: F.floor(x * SCALE)).cast("array<int>")
    vectors = kept(df.select(df[id_col].alias("id"), df[label_col].alias("label"), whole.alias("vector"), _usable(vector).alias("usable"))
                   .where("usable").drop("usable"), "whole-vectors")
    lengths = [r["n"] for r in vectors.select(F.size("vector").alias("n")).distinct().limit(2).collect()]
    schema = T.StructType([T.StructField("id", df.schema[id_col].dataType), T.StructField("label", df.schema[label_col].dataType),
                           T.StructField("code", T.StringType()), T.StructField("error", T.LongType())])
    if len(lengths) > 1 or any(n == 0 or n % positions for n in lengths):
        raise ValueError(f"vectors must have one length, a multiple of {positions}")
    digest = ""
    if lengths:
        codebooks = learn_codebooks(vectors, positions, entries, rounds)
        digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
        shared = spark.sparkContext.broadcast(codebooks)

        def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            books = shared.value
            assigner, position = Assigner(books), np.arange(positions)[:, None]
            for rows, parts in _blocks(batches, positions):
                chosen = assigner.assign(parts)[0]
                apart = parts - books[position, chosen]
                digits = np.ascontiguousarray(chosen.T.astype(np.uint8)).tobytes().hex()
                codes = [digits[at : at + 2 * positions] for at in range(0, len(digits), 2 * positions)]
                yield pa.RecordBatch.from_arrays([rows.column("id"), rows.column("label"), pa.array(codes), pa.array((apart * apart).sum(axis=(0, 2)))],
                                                 names=schema.names)

        coded = kept(vectors.mapInArrow(encode, schema), "vector-codes")
    else:
        coded = spark.createDataFrame([], schema)
    coded = coded.withColumn("group", F.struct(F.col("label").isNull().alias("none"), "label").cast("string"))
    sums = coded.groupBy("group").agg(F.sum("error").alias("label_error"))
    return split_join(coded, sums, "group", "left").select(F.col("id").alias(id_col), "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
