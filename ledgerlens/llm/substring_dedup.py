"""Exact removal of long word passages that an earlier document already has.

The corpus is read as a De Bruijn graph whose edges are windows of consecutive words. Windows
that follow each other and share their least sub-window (their anchor) travel as one row, so the
graph has a small fraction of the corpus's words as rows. Anchors of several documents are joined
back to their occurrences: where all of them have the same neighbours, the path does not branch
and compacts into one long span; where they differ, it is broken into single windows. Spans
are then verified from their source coordinates by a digest of their words.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.shared import SECOND, SEQUENCE, hashed_words, kept, map_texts, raw_bytes, slices, with_possible

# Words of an anchor. Each window has many, so anchors of equal windows are equal too.
ANCHOR_WORDS = 15


def sliding_least(values: np.ndarray, size: int) -> np.ndarray:
    """The least of each `size` consecutive values."""
    span, out = 1, values
    while 2 * span <= size:
        out = np.minimum(out[:-span], out[span:])
        span *= 2
    return np.minimum(out[: len(values) - size + 1], out[size - span :]) if size > span else out


def window_runs(texts: list[bytes], window: int) -> tuple[np.ndarray, ...]:
    """Runs of windows with one anchor: text, first word, windows, anchor, content, anchors before and after (0: none)."""
    words, first = hashed_words(texts)
    if len(words) < window:
        return tuple(np.zeros(0, dtype=np.int64) for _ in range(7))
    size = min(ANCHOR_WORDS, window)
    at = np.arange(len(words) - size + 1)
    least = sliding_least(SEQUENCE.stretch(SEQUENCE.prefix(words), at, at + size), window - size + 1)
    text = np.repeat(np.arange(len(texts)), np.diff(first))
    whole = np.flatnonzero(text[: len(least)] == text[window - 1 :])
    least = least[whole]
    begins = np.flatnonzero(np.concatenate([[True], (whole[1:] != whole[:-1] + 1) | (least[1:] != least[:-1])])[: len(whole)])
    start, n = whole[begins], np.diff(np.append(begins, len(whole)))
    anchor, text = least[begins], text[whole[begins]]
    content = SECOND.stretch(SECOND.prefix(words), start, start + n + window - 1)
    same = text[1:] == text[:-1]
    before, after = np.zeros_like(anchor), np.zeros_like(anchor)
    before[1:][same], after[:-1][same] = anchor[:-1][same], anchor[1:][same]
    return text, start - first[text], n, anchor.view(np.int64), content.view(np.int64), before.view(np.int64), after.view(np.int64)


def _edges(docs: DataFrame, window: int) -> DataFrame:
    """The window runs of texts (id, version, text)."""
    fields = ["start", "n", "anchor", "content", "before", "after"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            text, start, n, *rest = window_runs(raw_bytes(batch.column("text")), window)
            row = pa.array(text)
            yield pa.RecordBatch.from_arrays([
                batch.column("id").take(row), batch.column("version").take(row), pa.array(start.astype(np.int32)),
                pa.array(n.astype(np.int32)), *map(pa.array, rest)], names=["id", "version", *fields])

    id_type = docs.schema["id"].dataType.simpleString()
    return docs.transform(map_texts, run, f"id {id_type}, version int, start int, n int, anchor long, content long, before long, after long")


def paths(runs: list[dict], window: int) -> Iterator[tuple[int, int]]:
    """(first window, windows) of each piece of one text: branchless runs joined end to end, others window by window."""
    begin = end = 0
    open_end = False
    for run in sorted(runs, key=lambda r: r["start"]):
        start, n = run["start"], run["n"]
        if open_end and start == end and run["plain"] and run["one_before"]:
            end += n
        else:
            if end > begin:
                yield begin, end - begin
            begin, end = start, start + n
            if not run["plain"]:
                yield from ((i, 1) for i in range(start, end))
                begin = end
        open_end = run["plain"] and run["one_after"]
    if end > begin:
        yield begin, end - begin


def _pieces(joined: DataFrame, window: int) -> DataFrame:
    """A digest of the words of each piece, with its source coordinates."""
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            rows, starts, counts, digests = [], [], [], []
            for row, (text, runs) in enumerate(zip(raw_bytes(batch.column("text")), batch.column("runs").to_pylist(), strict=True)):
                words = text.split()
                data = b" ".join(words)
                at = [0, *np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1).tolist()]
                for start, n in paths(runs, window):
                    rows.append(row)
                    starts.append(start)
                    counts.append(n)
                    digests.append(hashlib.blake2b(data[at[start] : at[start + n + window - 1] - 1], digest_size=16).digest())
            halves = np.frombuffer(b"".join(digests), dtype=np.int64).reshape(-1, 2)
            row = pa.array(rows, pa.int64())
            yield pa.RecordBatch.from_arrays([
                batch.column("id").take(row), batch.column("version").take(row), pa.array(starts, pa.int32()),
                pa.array(counts, pa.int32()), pa.array(halves[:, 0]), pa.array(halves[:, 1])],
                names=["id", "version", "start", "n", "digest", "digest2"])

    id_type = joined.schema["id"].dataType.simpleString()
    return joined.transform(map_texts, digest, f"id {id_type}, version int, start int, n int, digest long, digest2 long")


def repeated_spans(texts: DataFrame, window: int = 50) -> DataFrame:
    """(id, version, spans) of texts (id, version, text) whose windows start in a text with a smaller id too.

    spans is an array of (start, n): n windows from word `start` on, so n + window - 1 words. Windows that
    repeat only within one id are no repeats. version tells apart texts that share an id. Null ids, null
    texts and texts shorter than a window have no spans.
    """
    edges = _edges(texts, window)
    one = lambda c: (F.min(c) == F.max(c)) & (F.min(c) != 0)
    nodes = edges.groupBy("anchor").agg(
        F.min("id").alias("first"), F.max("id").alias("last"), one("content").alias("plain"),
        one("before").alias("one_before"), one("after").alias("one_after")).where("first < last").drop("first", "last")
    nodes = kept(nodes, "nodes")
    runs = edges.select("id", "version", "start", "n", "anchor").join(nodes, "anchor").groupBy("id", "version").agg(
        F.collect_set(F.struct("start", "n", "plain", "one_before", "one_after")).alias("runs"))
    runs = kept(runs, "runs")
    possible = with_possible(texts, runs, ["id", "version"], "possible").where("possible").drop("possible")
    pieces = kept(_pieces(possible.join(runs, ["id", "version"]), window), "pieces")
    firsts = pieces.groupBy("digest", "digest2").agg(F.min("id").alias("first"), F.max("id").alias("last"))
    firsts = kept(firsts.where("first < last").drop("last"), "firsts")
    again = pieces.join(firsts, ["digest", "digest2"]).where("first < id")
    return again.groupBy("id", "version").agg(F.collect_set(F.struct("start", "n")).alias("spans"))


def covered(spans: list[dict] | None, window: int, n_words: int) -> np.ndarray:
    """Which words lie in the spans."""
    steps = np.zeros(n_words + 1, dtype=np.int64)
    for span in spans or ():
        steps[span["start"]] += 1
        steps[span["start"] + span["n"] + window - 1] -= 1
    return np.cumsum(steps[:-1]) > 0


def remove_repeated_passages(docs: DataFrame, *, window: int = 50, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_words, n_removed, text) per row of docs, text being the kept words joined by single spaces.

    A word goes if it lies in a window of `window` words that also starts in a document with a smaller id,
    judged on the input. Rows that share an id never remove words of each other. Null texts have no words;
    rows with null ids are kept whole. Other columns are left out. Only documents that may hold a repeated
    passage are shuffled.
    """
    texts = docs.select(docs[id_col].alias("id"), F.hash(docs[text_col]).alias("version"), docs[text_col].alias("text"))
    spans = kept(repeated_spans(texts, window), "spans")
    marked = with_possible(texts, spans, ["id", "version"], "possible")
    empty = F.lit(None).cast(spans.schema["spans"].dataType)
    joined = marked.where("possible").join(spans, ["id", "version"], "left").select("id", "text", "spans").unionByName(
        marked.where("not possible").select("id", "text", empty.alias("spans")))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            total, removed, left = [], [], []
            for text, cut in zip(raw_bytes(batch.column("text")), batch.column("spans").to_pylist(), strict=True):
                words = text.split()
                total.append(len(words))
                if cut:
                    words = [w for w, gone in zip(words, covered(cut, window, len(words)).tolist(), strict=True) if not gone]
                removed.append(total[-1] - len(words))
                left.append(b" ".join(words))
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(total, pa.int64()), pa.array(removed, pa.int64()),
                                              pa.array(left, pa.binary()).cast(pa.string())], names=[id_col, "n_words", "n_removed", "text"])

    return joined.transform(map_texts, remove, f"`{id_col}` {docs.schema[id_col].dataType.simpleString()}, n_words long, n_removed long, text string")
