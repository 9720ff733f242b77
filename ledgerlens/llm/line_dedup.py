"""Removal of repeated blocks of lines that an earlier document already has.

A block is two or more lines. Every two neighbouring lines of a text get a digest, so a repeated block is
found wherever it stands and whatever surrounds it, and goes from its first line to its last.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.shared import kept, map_texts, raw_bytes, slices, with_possible

# Bytes of a digest. Two different pairs among 10^12 share one with a chance of about 10^-15, so texts needn't be compared.
DIGEST_BYTES = 16


def line_pairs(lines: list[bytes]) -> list[tuple[int, int]]:
    """Places of each two neighbouring lines with text. Blank lines may stand between them."""
    filled = [i for i, line in enumerate(lines) if line.strip()]
    return [*zip(filled, filled[1:])]


def lines_left(lines: list[bytes], repeated: Iterable[int]) -> list[bytes]:
    """The lines that are in none of the pairs beginning at the repeated places; nothing if only blank ones would be left."""
    repeated, gone, pairs = {*repeated}, set(), line_pairs(lines)
    for (before, _), (first, last) in zip([(-1, -1), *pairs], pairs):
        if first in repeated:
            # In a run of equal lines, the first pair keeps both of its lines.
            overlaps = before >= 0 and before not in repeated and lines[before : first + 1] == lines[first : last + 1]
            gone.update(range(first + overlaps, last + 1))
    left = [line for i, line in enumerate(lines) if i not in gone]
    return left if any(line.strip() for line in left) else []


def _pairs(texts: DataFrame) -> DataFrame:
    """(id, version, begin, pair) of every pair of lines: the place of its first line, and its digest."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            row, begin, pair = [], [], []
            for i, text in enumerate(raw_bytes(batch.column("text"))):
                lines = text.split(b"\n")
                for first, last in line_pairs(lines):
                    row.append(i)
                    begin.append(first)
                    pair.append(blake2b(b"\n".join(lines[first : last + 1]), digest_size=DIGEST_BYTES).digest())
            at = pa.array(row, pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("id").take(at), batch.column("version").take(at), pa.array(begin, pa.int64()),
                                              pa.array(pair, pa.binary())], names=["id", "version", "begin", "pair"])

    return texts.transform(map_texts, digest, f"id {texts.schema['id'].dataType.simpleString()}, version int, begin long, pair binary")


def repeated_chunks(texts: DataFrame) -> DataFrame:
    """(id, version, begins) of texts (id, version, text): where the pairs of lines begin that an earlier text has,
    or the same text further up. Earlier means a smaller (id, version).

    Only digests are shuffled, never texts.
    """
    pairs = kept(_pairs(texts.where("id is not null")), "line-pairs")
    many = kept(pairs.groupBy("pair").agg(F.count("*").alias("n")).where("n > 1").select("pair"), "pair-digests")
    pairs = kept(with_possible(pairs, many, ["pair"], "possible").where("possible").drop("possible"), "possible-pairs")
    place = F.struct("id", "version", "begin")
    firsts = kept(pairs.groupBy("pair").agg(F.min(place).alias("first"), F.max(place).alias("last")).where("first < last")
                  .drop("last"), "first-pairs")
    return pairs.join(firsts, "pair").where(place > F.col("first")).groupBy("id", "version").agg(F.collect_set("begin").alias("begins"))


def without_repeated_chunks(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each row of docs as struct `row`, with its `text` without repeated chunks, and `n_lines` and `n_removed`.

    A chunk is two or more neighbouring lines with text, and the blank ones between them. The document with the
    smallest id keeps it, and the first copy of any line stays. Repeated rows are one document and fare alike.
    Null texts stay null and have no lines; rows with null ids stay as they are and don't count as earlier.
    Only texts that may hold a repeated chunk are shuffled.
    """
    texts = docs.select(docs[id_col].alias("id"), F.hash(docs[text_col]).alias("version"), docs[text_col].alias("text"))
    repeated = kept(repeated_chunks(texts), "repeated-chunks")
    rows = docs.select(docs[id_col].alias("id"), F.hash(docs[text_col]).alias("version"), F.struct("*").alias("row"))
    marked = with_possible(rows, repeated, ["id", "version"], "possible")
    text = F.col("row")[text_col].alias("text")
    joined = marked.where("possible").join(repeated, ["id", "version"], "left").select("row", text, "begins").unionByName(
        marked.where("not possible").select("row", text, F.expr("cast(null as array<bigint>)").alias("begins")))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            texts = batch.column("text").cast(pa.binary()).to_pylist()
            total, removed = [0 if t is None else t.count(b"\n") + 1 for t in texts], [0] * len(texts)
            for i, begins in enumerate(batch.column("begins").to_pylist()):
                if begins:
                    left = lines_left(texts[i].split(b"\n"), begins)
                    texts[i], removed[i] = b"\n".join(left), total[i] - len(left)
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(texts, pa.binary()).cast(pa.string()),
                                              pa.array(total, pa.int64()), pa.array(removed, pa.int64())],
                                             names=["row", "text", "n_lines", "n_removed"])

    return joined.transform(map_texts, remove, joined.select("row", "text", F.lit(0).cast("long").alias("n_lines"), F.lit(0).cast("long").alias("n_removed")).schema)
