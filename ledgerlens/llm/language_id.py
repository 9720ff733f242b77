"""Language identification by prediction by partial matching.

For each language a context tree counts which byte follows which bytes before it. A byte that a
context has not seen escapes to the next shorter context, without the bytes already excluded
there. The language under whose frozen statistics a text has the shortest code is the text's.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.llm.shared import map_texts, raw_bytes, slices

# Longest context in bytes, and bits of a symbol. Bytes are folded to 64 symbols: white space, letters
# regardless of case, digits, other ASCII, and 32 for the bytes of all other characters.
ORDER = 3
BITS = 6
SYMBOLS = 1 << BITS

# Labelled documents per language from which the trees are counted, about this many if there are more.
TRAINING_DOCUMENTS = 20_000

# Code lengths are kept in units of 1/1024 bit.
UNIT = 1024

_FOLD = np.array([0 if b in b" \t\n\v\f\r" else (b & 31) + 32 if b > 127 else (b | 32) - 96 if chr(b).isalpha()
                  else 27 if 48 <= b <= 57 else 28 for b in range(256)], dtype=np.uint32)


def contexts(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Each byte with the ORDER bytes before it as one number, for all texts in a row; and each text's first."""
    pad = b" " * ORDER
    symbols = _FOLD[np.frombuffer(pad + pad.join([*texts, b""]), dtype=np.uint8)]
    keys = symbols[ORDER:].copy()
    for back in range(1, ORDER + 1):
        keys |= symbols[ORDER - back : -back] << np.uint32(BITS * back)
    return keys, np.cumsum([0, *(len(t) + ORDER for t in texts)])


def code_lengths(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Code length of every symbol in every context of ORDER symbols, given how often each occurred, in 1/UNIT bits."""
    longest = np.zeros(SYMBOLS ** (ORDER + 1), dtype=np.float32)
    longest[keys] = counts
    by_order = [longest.reshape(-1, SYMBOLS)]
    for _ in range(ORDER):
        by_order.append(by_order[-1].reshape(SYMBOLS, -1, SYMBOLS).sum(axis=0))
    known = np.full((1, SYMBOLS), 1 / SYMBOLS, dtype=np.float32)
    lengths = np.empty_like(longest, dtype=np.uint16).reshape(-1, SYMBOLS)
    for seen in reversed(by_order):
        final = seen is by_order[0]
        shorter, known = known, None if final else np.empty_like(seen)
        for begin in range(0, len(seen), len(shorter)):
            n = seen[begin : begin + len(shorter)]
            total, distinct = n.sum(axis=1, keepdims=True), (n > 0).sum(axis=1, keepdims=True)
            unseen = np.where(n > 0, 0, shorter)
            left = unseen.sum(axis=1, keepdims=True)
            escape = np.where(left > 0, distinct, 0)
            share = np.where(total > 0, escape / np.maximum(total + escape, 1), 1)
            chance = n / np.maximum(total + escape, 1) + share * unseen / np.maximum(left, 1e-30)
            if final:
                lengths[begin : begin + len(shorter)] = np.round(-UNIT * np.log2(np.maximum(chance, 2.0**-60)))
            else:
                known[begin : begin + len(shorter)] = chance
    return lengths.ravel()


def occurring(keys: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Code lengths of the contexts that occur, and where each context's begin.

    A context that doesn't occur has the code lengths of the next shorter one, so one row does for all that share it.
    """
    contexts = np.arange(SYMBOLS**ORDER, dtype=np.int32)
    seen = np.zeros(len(contexts), dtype=bool)
    seen[keys >> BITS] = True
    shorter = contexts & (SYMBOLS ** (ORDER - 1) - 1)
    shared = np.zeros(SYMBOLS ** (ORDER - 1), dtype=np.int32)
    shared[shorter[~seen]] = contexts[~seen]
    stored, row = np.unique(np.where(seen, contexts, shared[shorter]), return_inverse=True)
    return lengths.reshape(-1, SYMBOLS)[stored].ravel(), (row * SYMBOLS).astype(np.int32)


class FrozenTrees:
    """The counts of all languages; each process works out the code lengths once. They take 1 MB per language, and
    128 bytes for each of its contexts."""

    def __init__(self, counts: dict[str, tuple[np.ndarray, np.ndarray]]):
        self.languages, self.counts = sorted(counts), counts

    def __getstate__(self) -> dict:
        return {"languages": self.languages, "counts": self.counts}

    @cached_property
    def lengths(self) -> list[tuple[np.ndarray, np.ndarray]]:
        return [occurring(self.counts[language][0], code_lengths(*self.counts[language])) for language in self.languages]

    def bits(self, texts: list[bytes]) -> np.ndarray:
        """Code length of each text under each language."""
        keys, first = contexts(texts)
        context, symbol = keys >> np.uint32(BITS), (keys & np.uint32(SYMBOLS - 1)).astype(np.int32)
        sums = [np.add.reduceat(lengths[begin[context] + symbol], first[:-1], dtype=np.int64) for lengths, begin in self.lengths]
        return np.stack(sums, axis=1) / UNIT


def train(labelled: DataFrame, *, documents: int = TRAINING_DOCUMENTS, text_col: str = "text", lang_col: str = "lang") -> FrozenTrees:
    """Context trees from rows with a text and a language.

    The driver gets one count per language and stretch of four symbols that occurs, which is bounded by
    the number of such stretches and not by the corpus.
    """
    rows = labelled.select(labelled[text_col].alias("text"), labelled[lang_col].alias("lang")).where("text is not null and lang is not null")
    sizes = rows.groupBy("lang").agg(F.count("*").alias("n"))
    chance = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) / (1 << 30)
    sample = rows.join(F.broadcast(sizes), "lang").where(chance * F.col("n") < documents).select("lang", "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[str, list[np.ndarray]] = {}

        def counted() -> Iterator[pa.RecordBatch]:
            for lang, parts in found.items():
                keys, n = np.unique(np.concatenate(parts), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(keys)), pa.array(keys.astype(np.int32)), pa.array(n)],
                                                 names=["lang", "key", "n"])
            found.clear()

        for batch in slices(batches, "text"):
            langs, texts = batch.column("lang").to_pylist(), raw_bytes(batch.column("text"))
            for lang in {*langs}:
                found.setdefault(lang, []).append(contexts([t for t, own in zip(texts, langs, strict=True) if own == lang])[0])
            if sum(len(k) for parts in found.values() for k in parts) > 20_000_000:
                yield from counted()
        yield from counted()

    counts = sample.transform(map_texts, count, "lang string, key int, n long").groupBy("lang", "key").agg(F.sum("n").alias("n")).toArrow()
    return FrozenTrees({lang: tuple(counts.filter(pc.equal(counts["lang"], lang))[c].to_numpy() for c in ("key", "n"))
                        for lang in pc.unique(counts["lang"]).to_pylist()})


def identify_languages(docs: DataFrame, trees: FrozenTrees, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, lang_pred, score) per row of docs. score is the language's share of probability, from 0 to 1.

    Texts that are null or have no letter, and all texts if nothing was learned, are `und` with score 0. On a
    tie the first language in alphabetical order wins. Repeated rows and null ids are kept.
    """
    shared = docs.sparkSession.sparkContext.broadcast(trees)

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            lang, score = ["und"] * batch.num_rows, np.zeros(batch.num_rows)
            lettered = pc.fill_null(pc.match_substring_regex(batch.column("text"), r"\p{L}"), False)
            rows = np.flatnonzero(lettered.to_numpy(zero_copy_only=False))
            if len(rows) and shared.value.languages:
                bits = shared.value.bits(raw_bytes(batch.column("text").take(pa.array(rows))))
                best = bits.argmin(axis=1)
                score[rows] = 1 / np.exp2(np.maximum(bits.min(axis=1, keepdims=True) - bits, -1000)).sum(axis=1)
                for row, i in zip(rows.tolist(), best.tolist(), strict=True):
                    lang[row] = shared.value.languages[i]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(lang), pa.array(score)], names=schema.names)

    schema = T.StructType([T.StructField(id_col, docs.schema[id_col].dataType), T.StructField("lang_pred", T.StringType()),
                           T.StructField("score", T.DoubleType())])
    return docs.select(docs[id_col].alias("id"), docs[text_col].alias("text")).transform(map_texts, identify, schema)
