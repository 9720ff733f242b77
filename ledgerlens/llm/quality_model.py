"""Scores the quality of texts with an additive model of text statistics and their pairwise interactions.

Each statistic is cut into bins. Boosting goes round the statistics in turn, each time adding a shallow tree
fitted to what is still unexplained, so that every statistic ends up with one lookup table over its bins; then
the pairs that explain most of the rest get tables too. A score is the sum of a text's table entries, turned
into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.llm.shared import SEQUENCE, hashed_words, map_texts, raw_bytes, slices

# Labelled rows that the model is fitted to, about this many if there are more.
TRAINING_ROWS = 50_000
BINS, PAIR_BINS, PAIRS = 32, 8, 10
ROUNDS, PAIR_ROUNDS, RATE, LEAST_WEIGHT = 150, 80, 0.1, 5.0

_KINDS = ["upper", "lower", "digit", "stop", "symbol", "other", "space", "line"]


def _kind(b: int) -> int:
    c = chr(b)
    return (5 if b > 127 else 0 if "A" <= c <= "Z" else 1 if "a" <= c <= "z" else 2 if c.isdigit() else 3 if c in ".,;:!?'\"()-"
            else 7 if c == "\n" else 6 if b <= 32 else 4)


_KIND = np.array([_kind(b) for b in range(256)], dtype=np.uint8)
STATISTICS = ["bytes", *_KINDS, "words", "word_bytes", "short_words", "distinct_words", "commonest_word", "repeated_neighbours", "repeated_triples",
              "repeated_lines", "line_words"]


def _repeats(group: np.ndarray, keys: np.ndarray, groups: int) -> tuple[np.ndarray, np.ndarray]:
    """Different keys of each group, and how often its commonest one occurs."""
    both, n = np.unique(np.stack([group.astype(np.uint64), keys]), axis=1, return_counts=True) if len(keys) else (np.zeros((2, 0)), np.zeros(0, int))
    own = both[0].astype(np.int64)
    most = np.zeros(groups)
    np.maximum.at(most, own, n)
    return np.bincount(own, minlength=groups), most


def text_statistics(texts: list[bytes]) -> np.ndarray:
    """One row of STATISTICS per text. Counts enter as logarithms and the rest as shares; empty texts are all zero."""
    rows, count = len(texts), np.maximum
    sizes = np.array([len(t) for t in texts])
    data = np.frombuffer(b"".join(texts), dtype=np.uint8)
    of = np.repeat(np.arange(rows), sizes)
    kinds = np.bincount(of * 8 + _KIND[data], minlength=8 * rows).reshape(rows, 8)

    words, first = hashed_words(texts)
    n = np.diff(first)
    text = np.repeat(np.arange(rows), n)
    per = count(n, 1)
    distinct, most = _repeats(text, words, rows)
    same = np.bincount(text[1:][(words[1:] == words[:-1]) & (text[1:] == text[:-1])], minlength=rows)
    sums = SEQUENCE.prefix(words)
    start = np.flatnonzero(text[2:] == text[:-2]) if len(text) > 2 else np.zeros(0, dtype=np.int64)
    triples = SEQUENCE.stretch(sums, start, start + 3)
    different = _repeats(text[start], triples, rows)[0]

    lines = [[line for line in t.split(b"\n") if line.strip()] for t in texts]
    n_lines = np.array([len(own) for own in lines])
    n_different = np.array([len({*own}) for own in lines])
    spaced = kinds[:, 6] + kinds[:, 7]
    short = np.array([sum(len(w) <= 3 for w in t.split()) for t in texts])
    return np.column_stack([
        np.log1p(sizes), kinds / count(sizes, 1)[:, None], np.log1p(n), (sizes - spaced) / per, short / per, distinct / per, most / per, same / per,
        (count(n - 2, 0) - different) / count(n - 2, 1), (n_lines - n_different) / count(n_lines, 1), np.log1p(n / count(n_lines, 1))])


def _best_cut(gradients: np.ndarray, weights: np.ndarray) -> tuple[float, int]:
    """How much the best cut of the bins explains, and the bin before it."""
    left, weight = np.cumsum(gradients)[:-1], np.cumsum(weights)[:-1]
    right, other = gradients.sum() - left, weights.sum() - weight
    gain = np.where((weight > LEAST_WEIGHT) & (other > LEAST_WEIGHT), left**2 / np.maximum(weight, 1e-9) + right**2 / np.maximum(other, 1e-9), 0)
    gain = gain - gradients.sum() ** 2 / max(weights.sum(), 1e-9)
    at = int(gain.argmax()) if len(gain) else 0
    return (float(gain[at]), at + 1) if len(gain) else (0.0, 1)


def shallow_tree(gradients: np.ndarray, weights: np.ndarray, depth: int = 2) -> np.ndarray:
    """A step function over the bins with up to 2^depth steps."""
    gain, at = _best_cut(gradients, weights) if depth else (0.0, 1)
    if gain <= 1e-9:
        return np.full(len(gradients), gradients.sum() / (weights.sum() + 1))
    return np.concatenate([shallow_tree(gradients[:at], weights[:at], depth - 1), shallow_tree(gradients[at:], weights[at:], depth - 1)])


def _quadrants(gradients: np.ndarray, weights: np.ndarray) -> tuple[float, np.ndarray]:
    """The best cut of a table of bins along its rows and then, on each side, along its columns."""
    best = (0.0, np.zeros_like(gradients))
    for flip in (False, True):
        g, w = (gradients.T, weights.T) if flip else (gradients, weights)
        for at in range(1, len(g)):
            sides = [(g[:at].sum(axis=0), w[:at].sum(axis=0)), (g[at:].sum(axis=0), w[at:].sum(axis=0))]
            if min(side[1].sum() for side in sides) <= LEAST_WEIGHT:
                continue
            steps = [shallow_tree(*side, depth=1) for side in sides]
            gain = sum(float((2 * s * side[0] - s * s * side[1]).sum()) for s, side in zip(steps, sides, strict=True))
            if gain > best[0]:
                table = np.concatenate([np.tile(steps[0], (at, 1)), np.tile(steps[1], (len(g) - at, 1))])
                best = (gain, table.T if flip else table)
    return best


@dataclass(frozen=True)
class AdditiveModel:
    """Bin edges and lookup tables: one per statistic, and one per chosen pair of statistics."""

    base: float
    edges: list[np.ndarray]
    tables: list[np.ndarray]
    coarse: list[np.ndarray]
    pairs: dict[tuple[int, int], np.ndarray]

    def scores(self, statistics: np.ndarray) -> np.ndarray:
        """Probability of the label 1 for each row of statistics."""
        total = np.full(len(statistics), self.base)
        for j, table in enumerate(self.tables):
            total += table[np.searchsorted(self.edges[j], statistics[:, j], side="right")]
        for (i, j), table in self.pairs.items():
            total += table[np.searchsorted(self.coarse[i], statistics[:, i], side="right"), np.searchsorted(self.coarse[j], statistics[:, j], side="right")]
        return 1 / (1 + np.exp(-total))


def _edges(values: np.ndarray, bins: int) -> np.ndarray:
    return np.unique(np.quantile(values, np.linspace(0, 1, bins + 1)[1:-1]))


def fit(statistics: np.ndarray, labels: np.ndarray) -> AdditiveModel:
    """The model for rows of statistics and their labels 0 or 1."""
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    base = float(np.log(share / (1 - share)))
    width = statistics.shape[1] if len(labels) else len(STATISTICS)
    if not len(labels) or labels.min() == labels.max():
        return AdditiveModel(base, [np.zeros(0)] * width, [np.zeros(1)] * width, [np.zeros(0)] * width, {})
    edges, coarse = ([_edges(column, bins) for column in statistics.T] for bins in (BINS, PAIR_BINS))
    binned, rough = ([np.searchsorted(e, column, side="right") for e, column in zip(kind, statistics.T, strict=True)] for kind in (edges, coarse))
    tables = [np.zeros(len(e) + 1) for e in edges]
    total = np.full(len(labels), base)

    def unexplained() -> tuple[np.ndarray, np.ndarray]:
        chance = 1 / (1 + np.exp(-total))
        return labels - chance, chance * (1 - chance)

    for _ in range(ROUNDS):
        for j, table in enumerate(tables):
            g, w = (np.bincount(binned[j], x, minlength=len(table)) for x in unexplained())
            step = RATE * shallow_tree(g, w)
            table += step
            total += step[binned[j]]

    def tabled(i: int, j: int, residual: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        shape = (len(coarse[i]) + 1, len(coarse[j]) + 1)
        cells = rough[i] * shape[1] + rough[j]
        return tuple(np.bincount(cells, x, minlength=shape[0] * shape[1]).reshape(shape) for x in (residual, weight))

    now = unexplained()
    gains = {(i, j): _quadrants(*tabled(i, j, *now))[0] for i, j in combinations(range(len(tables)), 2)}
    pairs = {pair: np.zeros((len(coarse[pair[0]]) + 1, len(coarse[pair[1]]) + 1)) for pair in sorted(gains, key=gains.get, reverse=True)[:PAIRS]}
    for _ in range(PAIR_ROUNDS):
        for (i, j), table in pairs.items():
            step = RATE * _quadrants(*tabled(i, j, *unexplained()))[1]
            table += step
            total += step[rough[i], rough[j]]
    return AdditiveModel(base, edges, tables, coarse, pairs)


def train(docs: DataFrame, labels: DataFrame, *, rows: int = TRAINING_ROWS, id_col: str = "doc_id", text_col: str = "text",
          label_col: str = "quality") -> AdditiveModel:
    """The model for documents with a label of 0 or 1 under their id. If there are more than `rows` labels, about so many
    are used, chosen by a hash of the id. They are few enough to be broadcast, so that no text is shuffled, and the
    driver gets the texts' statistics only. Null ids and labels don't count."""
    known = labels.select(labels[id_col].alias("id"), labels[label_col].cast("double").alias("label")).where("id is not null and label is not null")
    chance = F.pmod(F.xxhash64("id"), F.lit(1 << 30)) / (1 << 30)
    chosen = known.where(chance * known.count() < rows)
    texts = docs.select(docs[id_col].alias("id"), F.coalesce(docs[text_col], F.lit("")).alias("text"))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            found = text_statistics(raw_bytes(batch.column("text")))
            yield pa.RecordBatch.from_arrays([pa.array(found.tolist(), pa.list_(pa.float64())), batch.column("label")], names=["statistics", "label"])

    sample = texts.join(F.broadcast(chosen), "id").select("text", "label").transform(map_texts, measure, "statistics array<double>, label double").toArrow()
    statistics = np.array(sample["statistics"].to_pylist(), dtype=np.float64).reshape(sample.num_rows, len(STATISTICS))
    order = np.lexsort(statistics.T)  # the same model however Spark deals the rows out
    return fit(statistics[order], sample["label"].to_numpy()[order])


def score_quality(docs: DataFrame, model: AdditiveModel, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, score) per row of docs: the probability of the label 1, from 0 to 1. A null text counts as an empty one.
    Repeated rows and null ids are kept."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    schema = T.StructType([T.StructField(id_col, docs.schema[id_col].dataType), T.StructField("score", T.DoubleType())])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            found = shared.value.scores(text_statistics(raw_bytes(batch.column("text"))))
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(found)], names=schema.names)

    return docs.select(docs[id_col].alias("id"), docs[text_col].alias("text")).transform(map_texts, score, schema)
