"""Groups spelling variants of a vocabulary.

Two words are near if one inserted, deleted or replaced character turns one into the other. Every word's
deletions and replacements are probed against blocked Bloom filters of the vocabulary, one per word length,
which all tasks share. Only what a filter lets through is shuffled, to an exact join with the vocabulary
that removes false positives. An insertion is found as the other word's deletion.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.shared import kept, mixed

# A block is one 64-bit number, in which a word sets up to four bits. At most WORDS_A_BLOCK words share one on average.
WORDS_A_BLOCK = 3
# Blocks of all filters together (32 MB). A larger vocabulary is handled part by part, each with filters of this size.
MOST_BLOCKS = 1 << 22
# Words probed at once inside a task.
WORDS_AT_ONCE = 4096

_PLACES = mixed(np.arange(1, 1 << 10, dtype=np.uint64)) | np.uint64(1)


def words_of(text: Column, letters: str = r"A-Za-zÀ-ÿ") -> Column:
    """All runs of the letters in a text, in order. Only A to Z are put into lower case."""
    runs = F.regexp_extract_all(text, F.lit(f"[{letters}]+"), F.lit(0))
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return F.transform(runs, lambda run: F.when(F.length(run) == F.octet_length(run), F.lower(run)).otherwise(F.translate(run, upper, lower)))


def _characters(words: list[str], length: int) -> np.ndarray:
    return np.array(words, dtype=f"<U{length}").view(np.uint32).reshape(len(words), length)


def _texts(characters: np.ndarray) -> list[str]:
    rows = np.ascontiguousarray(characters, dtype=np.uint32)
    return rows.view(f"<U{rows.shape[1]}").ravel().tolist()


def _places(length: int) -> np.ndarray:
    """A factor for each position; words may be of any length."""
    return _PLACES[:length] if length <= len(_PLACES) else mixed(np.arange(1, length + 1, dtype=np.uint64)) | np.uint64(1)


def _spots(sums: np.ndarray, blocks: int) -> tuple[np.ndarray, np.ndarray]:
    """The block of each hashed word, and its bits there."""
    x = (sums ^ (sums >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    one, six = np.uint64(1), np.uint64(63)
    bits = (one << (x & six)) | (one << (x >> np.uint64(6) & six)) | (one << (x >> np.uint64(12) & six)) | (one << (x >> np.uint64(18) & six))
    return (x >> np.uint64(24)) & np.uint64(blocks - 1), bits


def _part(sums: np.ndarray, parts: int) -> np.ndarray:
    return mixed(sums) % np.uint64(parts)


def _by_length(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, np.ndarray]]:
    """The words of each batch as rows of characters, grouped by length."""
    for batch in batches:
        for at in range(0, batch.num_rows, WORDS_AT_ONCE):
            words = batch.column(0).slice(at, WORDS_AT_ONCE).to_pylist()
            groups: dict[int, list[str]] = {}
            for word in words:
                groups.setdefault(len(word), []).append(word)
            for length, own in groups.items():
                yield length, _characters(own, length)


def _filters(vocabulary: DataFrame, blocks: dict[int, int], part: int, parts: int) -> dict[int, np.ndarray]:
    """A blocked Bloom filter per word length, of the words in this part of the vocabulary."""

    def spots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for length, chars in _by_length(batches):
            sums = (mixed(chars.astype(np.uint64)) * _places(length)).sum(axis=1, dtype=np.uint64)
            block, bits = _spots(sums[_part(sums, parts) == part], blocks[length])
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(block), length, dtype=np.int32)), pa.array(block.astype(np.int64)),
                                              pa.array(bits.view(np.int64))], names=["length", "block", "bits"])

    found = vocabulary.select("word").mapInArrow(spots, "length int, block long, bits long")
    found = found.groupBy("length", "block").agg(F.bit_or("bits").alias("bits")).toArrow()
    length, block, bits = (found[c].to_numpy() for c in ("length", "block", "bits"))
    filters = {}
    for own in np.unique(length).tolist():
        rows = length == own
        filters[own] = np.zeros(blocks[own], dtype=np.uint64)
        filters[own][block[rows]] = bits[rows].view(np.uint64)
    return filters


def _edited(chars: np.ndarray, alphabet: np.ndarray, filters: dict[int, np.ndarray], part: int, parts: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(row, edited characters) of the deletions and replacements that are probably words of this part. Each pair
    of words is met once: of two words that differ in one character, the one with the smaller character finds the other."""
    count, length = chars.shape
    values, places = mixed(chars.astype(np.uint64)), _places(length)
    weighted = values * places
    total = weighted.sum(axis=1, dtype=np.uint64)

    def passing(sums: np.ndarray, known: np.ndarray) -> np.ndarray:
        block, bits = _spots(sums, len(known))
        return (known[block] & bits) == bits

    if length in filters:
        letters = mixed(alphabet.astype(np.uint64))
        for i in range(length):
            sums = (total - weighted[:, i])[:, None] + letters * places[i]
            row, letter = np.nonzero(passing(sums, filters[length]) & (alphabet > chars[:, i, None]))
            mine = _part(sums[row, letter], parts) == part
            row, letter = row[mine], letter[mine]
            edited = chars[row]
            edited[:, i] = alphabet[letter]
            yield row, edited
    if length - 1 in filters:
        before = np.zeros(count, dtype=np.uint64)
        after = (values[:, 1:] * places[: length - 1]).sum(axis=1, dtype=np.uint64)
        for i in range(length):
            sums = before + after
            # of equal neighbours, only the first is taken out: the others leave the same word
            own = passing(sums, filters[length - 1]) & (_part(sums, parts) == part) & ((chars[:, i] != chars[:, i - 1]) if i else True)
            row = np.flatnonzero(own)
            yield row, np.delete(chars[row], i, axis=1)
            if i + 1 < length:
                before += weighted[:, i]
                after -= values[:, i + 1] * places[i]


def near_words(vocabulary: DataFrame) -> DataFrame:
    """(word, near) for every pair of words one edit apart, once per pair. vocabulary has one row per word."""
    spark = vocabulary.sparkSession
    sizes = {r["length"]: r["n"] for r in vocabulary.groupBy(F.length("word").alias("length")).agg(F.count("*").alias("n")).collect()}
    letters = vocabulary.select(F.explode(F.array_distinct(F.split("word", ""))).alias("letter")).where("letter <> ''").distinct().collect()
    alphabet = np.array(sorted(ord(r["letter"]) for r in letters), dtype=np.uint32)
    # powers of two, up to twice the blocks that are needed
    parts = -(-2 * sum(sizes.values()) // (WORDS_A_BLOCK * MOST_BLOCKS)) or 1
    blocks = {length: 1 << max(0, -(-n // (WORDS_A_BLOCK * parts)) - 1).bit_length() for length, n in sizes.items()}
    found = []
    for part in range(parts):
        shared = spark.sparkContext.broadcast((alphabet, _filters(vocabulary, blocks, part, parts)))

        def probe(batches: Iterator[pa.RecordBatch], shared=shared, part=part) -> Iterator[pa.RecordBatch]:
            known, filters = shared.value
            for _, chars in _by_length(batches):
                for row, edited in _edited(chars, known, filters, part, parts):
                    if len(row):
                        yield pa.RecordBatch.from_arrays([pa.array(_texts(chars[row])), pa.array(_texts(edited))], names=["word", "near"])

        found.append(kept(vocabulary.select("word").mapInArrow(probe, "word string, near string"), "probable-neighbours"))
        shared.unpersist()
    probable = reduce(DataFrame.unionByName, found)
    return probable.join(vocabulary.select(F.col("word").alias("near")), "near", "left_semi").select("word", "near")


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root): where following each word's form ends. Each step doubles how far a word has been followed."""
    roots = kept(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = roots.join(further, "root", "left")
        step = kept(moved.select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        roots = step.select("word", "root")
        if step.where("moved").isEmpty():
            return roots


def group_spellings(words: DataFrame, *, word_col: str = "word", least_length: int = 5, least_count: int = 3, times: int = 2) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for each different word of at least least_length characters and
    least_count rows.

    n is the number of rows with the word, n_near how many words are one edit away. form is the most frequent of
    those (on a tie, the first in code-point order) if it is at least `times` as frequent as the word, else null.
    root is where following forms ends, or the word itself. Null words count for nothing; an empty table gives an
    empty result. Characters are code points, and case matters.
    """
    if times < 2:
        raise ValueError("times must be at least 2: forms must grow, so that following them ends")
    counted = words.select(words[word_col].alias("word")).where(F.length("word") >= least_length).groupBy("word").agg(F.count("*").alias("n"))
    vocabulary = kept(counted.where(F.col("n") >= least_count), "vocabulary")
    pairs = near_words(vocabulary)
    both = pairs.unionByName(pairs.select(F.col("near").alias("word"), F.col("word").alias("near")))
    near = both.join(vocabulary.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    best = near.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    rows = vocabulary.join(best, "word", "left")
    follows = -F.col("best.less") >= times * F.col("n")
    rows = kept(rows.select("word", F.when(follows, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
                            F.when(follows, -F.col("best.less")).alias("form_n")), "spellings")
    roots = _roots(rows.where("form is not null"))
    return rows.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
