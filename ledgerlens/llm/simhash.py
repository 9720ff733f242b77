"""Near-duplicate documents by SimHash, compared bit plane by bit plane.

Fingerprints within a few bits of each other agree on most of their blocks, so they meet in
a bucket of equal blocks. In there all distances to the neighbour n places on are computed at
once: the fingerprints lie as 64 vertical bit planes, bitwise adders count the differing
bits of all pairs side by side, and the count stops once every pair is too far apart.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.llm.components import connected_components
from ledgerlens.llm.shared import kept, map_texts, raw_bytes, slices, without_keys

# Blocks of a fingerprint. Buckets agree in all but `radius` blocks, so with 8 blocks and 2 bits
# a bucket holds at most 2^16 different fingerprints, however large the corpus is.
BLOCKS = 8


def shingle_hashes(text: bytes, size: int) -> list[int]:
    """XXH64 of each run of `size` words, repeats included; of all words if there are fewer."""
    words = text.lower().split()
    if not words:
        return []
    data = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    ends = ends.tolist()[min(size, len(words)) - 1 :]
    digest = xxhash.xxh64_intdigest
    return [digest(data[a:b], 42) for a, b in zip(starts, ends, strict=False)]


def fingerprints(docs: DataFrame, *, shingle_words: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, fingerprint long) per row: a bit is 1 if over half of the text's shingle hashes have it.

    Texts without words, null ones too, have fingerprint 0.
    """
    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            hashes = [shingle_hashes(t, shingle_words) for t in raw_bytes(batch.column("text"))]
            counts = np.array([len(h) for h in hashes])
            out = np.zeros(len(hashes), dtype=np.uint64)
            filled = np.flatnonzero(counts)
            if len(filled):
                flat = np.concatenate([np.array(hashes[i], dtype=np.uint64) for i in filled])
                bits = np.unpackbits(flat.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
                sums = np.add.reduceat(bits, np.cumsum(counts[filled]) - counts[filled], axis=0, dtype=np.int64)
                most = (2 * sums > counts[filled][:, None]).astype(np.uint8)
                out[filled] = np.packbits(most, axis=1, bitorder="little").view(np.uint64).ravel()
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(out.view(np.int64))], names=schema.names)

    schema = T.StructType([T.StructField(id_col, docs.schema[id_col].dataType), T.StructField("fingerprint", T.LongType())])
    return docs.select(docs[id_col].alias("id"), docs[text_col].alias("text")).transform(map_texts, compute, schema)


def _bits(flags: np.ndarray) -> int:
    return int.from_bytes(np.packbits(flags, bitorder="little").tobytes(), "little")


def _beyond(slices_: list[int], over: int, radius: int, everyone: int) -> int:
    """Pairs whose counted distance exceeds the radius."""
    beyond, equal = over, everyone & ~over
    for k in range(len(slices_) - 1, -1, -1):
        if radius >> k & 1:
            equal &= slices_[k]
        else:
            beyond |= equal & slices_[k]
            equal &= ~slices_[k]
    return beyond


def near_pairs(values: np.ndarray, buckets: np.ndarray, radius: int) -> Iterator[tuple[int, int]]:
    """Positions of all pairs of one bucket within the radius. Equal buckets stand side by side."""
    bounds = np.flatnonzero(np.concatenate([[True], buckets[1:] != buckets[:-1], [True]]))
    sizes = np.diff(bounds)
    size_of = np.repeat(sizes, sizes)
    largest = 2
    while (sizes >= largest).any() or largest == 2:
        rows = np.flatnonzero((size_of >= largest) & (size_of < 2 * largest))  # buckets of like size share planes
        largest *= 2
        if not len(rows):
            continue
        own, bucket = values[rows], buckets[rows]
        planes = [_bits(own >> np.uint64(b) & np.uint64(1)) for b in range(64)]
        for shift in range(1, int(size_of[rows].max())):
            pairs = _bits(bucket[shift:] == bucket[:-shift])
            counts, over = [0] * radius.bit_length(), 0
            for b in range(0, 64, 2):
                one, two = ((p ^ (p >> shift)) & pairs for p in planes[b : b + 2])
                # A full adder takes two planes at a time; carries ripple through the higher slices.
                low = counts[0] if counts else 0
                carry = (one & two) | (low & (one ^ two))
                if counts:
                    counts[0] = low ^ one ^ two
                else:
                    carry = one | two
                for k in range(1, len(counts)):
                    counts[k], carry = counts[k] ^ carry, counts[k] & carry
                over |= carry
                if b % 8 == 6 and not pairs & ~_beyond(counts, over, radius, pairs):
                    break
            near = pairs & ~_beyond(counts, over, radius, pairs)
            if near:
                flags = np.frombuffer(near.to_bytes(len(rows) // 8 + 1, "little"), dtype=np.uint8)
                for i in np.flatnonzero(np.unpackbits(flags, bitorder="little")).tolist():
                    yield int(rows[i]), int(rows[i + shift])


def _joined(pairs: Iterator[tuple[int, int]]) -> Iterator[tuple[int, int]]:
    """Those pairs that join two groups not joined before: as many as needed, not all."""
    root: dict[int, int] = {}

    def find(x: int) -> int:
        while (up := root.get(x, x)) != x:
            root[x] = root.get(up, up)
            x = up
        return x

    for a, b in pairs:
        x, y = find(a), find(b)
        if x != y:
            root[max(x, y)] = min(x, y)
            yield a, b


def fingerprint_links(distinct: DataFrame, radius: int, blocks: int = BLOCKS) -> DataFrame:
    """Links (a, b) that connect all fingerprints within the radius of each other.

    distinct holds each fingerprint once. Two within the radius agree in all but `radius` blocks.
    """
    width = 64 // blocks
    masks = []
    for gone in combinations(range(blocks), radius):
        mask = (1 << 64) - 1
        for block in gone:
            mask &= ~(((1 << width) - 1) << (block * width))
        masks.append(mask - (1 << 64) if mask >> 63 else mask)
    keyed = distinct.select("fingerprint", F.posexplode(F.array(*[F.col("fingerprint").bitwiseAND(F.lit(m)) for m in masks])).alias("mask", "key"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = [np.zeros(0, dtype=np.int64)] * 3

        def linked(columns: list[np.ndarray]) -> pa.RecordBatch:
            mask, key, value = columns
            new = np.concatenate([[True], (mask[1:] != mask[:-1]) | (key[1:] != key[:-1])])
            found = np.array([*_joined(near_pairs(value.view(np.uint64), np.cumsum(new), radius))], dtype=np.int64).reshape(-1, 2)
            return pa.RecordBatch.from_arrays([pa.array(value[found[:, 0]]), pa.array(value[found[:, 1]])], names=["a", "b"])

        for batch in batches:
            columns = [np.concatenate([r, batch.column(c).to_numpy()]) for r, c in zip(rest, ("mask", "key", "fingerprint"), strict=True)]
            if not len(columns[0]):
                continue
            last = (columns[0] == columns[0][-1]) & (columns[1] == columns[1][-1])
            whole = len(last) - int(last.sum())  # the last bucket may go on in the next batch
            if whole:
                yield linked([c[:whole] for c in columns])
            rest = [c[whole:] for c in columns]
        if len(rest[0]):
            yield linked(rest)

    return keyed.repartition("mask", "key").sortWithinPartitions("mask", "key").transform(map_texts, compare, "a long, b long")


def near_duplicates(docs: DataFrame, *, shingle_words: int = 3, radius: int = 2,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, fingerprint long, component_id) per row of docs: the smallest id reachable over links of at
    most `radius` differing bits.

    Texts without words share fingerprint 0 and so one component. Repeated rows come back repeated. A null
    id is kept and is never a component's smallest; a component of null ids only has a null component_id.
    Other columns are left out.
    """
    prints = kept(fingerprints(docs, shingle_words=shingle_words, id_col=id_col, text_col=text_col), "fingerprints")
    classes = prints.groupBy("fingerprint").agg(F.min(id_col).alias("first"))
    roots = connected_components(fingerprint_links(classes.select("fingerprint"), radius))
    rooted = kept(classes.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "first", F.coalesce("root", "fingerprint").alias("root")), "classes")
    named = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    named = kept(rooted.join(named, "root").select("fingerprint", "component_id"), "classes")
    return prints.join(named, "fingerprint").select(id_col, "fingerprint", "component_id")


def one_per_group(docs: DataFrame, *, shingle_words: int = 3, radius: int = 2, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of docs whose id is the smallest of their group of near-duplicates, with all their columns. Null ids stay."""
    found = near_duplicates(docs, shingle_words=shingle_words, radius=radius, id_col=id_col, text_col=text_col)
    gone = kept(found.where(F.col(id_col) != F.col("component_id")).select(F.col(id_col).alias("key")).distinct(), "near-duplicates")
    return without_keys(docs, docs[id_col], gone)
