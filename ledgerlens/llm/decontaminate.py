"""Removal of benchmark passages from training documents.

All test items form one generalised suffix automaton over normalised words. The words of each
document run through it once, and the automaton tracks the longest match that ends at each
word. Wherever a whole window of an item ends, the words of that window are hit.
"""

from __future__ import annotations

import re
from array import array
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.shared import map_texts, raw_bytes, slices

# Item words in one automaton. A larger benchmark is dealt into several, which documents pass in turn.
# A full one takes about 100 MB in a Python worker, and 450 MB in the driver while it is built.
AUTOMATON_WORDS = 500_000

# ASCII letters become lower case, digits and all bytes of other characters stay, the rest separates words.
_FOLDED = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))
_WORD = re.compile(rb"[^ ]+")


def normal_words(text: bytes) -> list[bytes]:
    return text.translate(_FOLDED).split()


class SuffixAutomaton:
    """Every stretch of words of every item, with the windows that are looked for.

    Most states have one next word, and most windows one item. These stand in arrays, the others in dictionaries.
    """

    def __init__(self, items: list[tuple[str, bytes]], window: int):
        self.number: dict[bytes, int] = {}
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        windows: dict[int, set[tuple[int, int]]] = defaultdict(set)
        texts = [(item, [self.number.setdefault(w, len(self.number)) for w in normal_words(text)])
                 for item, text in items]
        for _, words in texts:
            last = 0
            for word in words:
                last = self._append(last, word)
        self.items = [item for item, _ in texts]
        for item, (_, words) in enumerate(texts):
            state, size = 0, min(window, len(words))
            for at, word in enumerate(words):
                state = self.next[state][word]
                if at + 1 >= size:
                    holder = state
                    while self.length[self.link[holder]] >= size:
                        holder = self.link[holder]
                    windows[holder].add((size, item))
        # The nearest state up the suffix links at which a window ends, the state itself included.
        self.nearest = array("i", bytes(4 * len(self.next)))
        for state in sorted(range(1, len(self.next)), key=self.length.__getitem__):
            self.nearest[state] = state if state in windows else self.nearest[self.link[state]]
        self.link, self.length = array("i", self.link), array("i", self.length)
        single = [next(iter(steps.items())) if len(steps) == 1 else (-1, 0) for steps in self.next]
        self.word, self.to = array("i", [word for word, _ in single]), array("i", [to for _, to in single])
        self.next = {state: steps for state, steps in enumerate(self.next) if len(steps) > 1}
        self.size, self.owner = array("i", bytes(4 * len(single))), array("i", bytes(4 * len(single)))
        for state, ends in windows.items():
            self.size[state], self.owner[state] = min(ends)
        self.windows = {state: sorted(ends)[1:] for state, ends in windows.items() if len(ends) > 1}

    def _copy(self, state: int, length: int) -> int:
        self.next.append(dict(self.next[state]))
        self.link.append(self.link[state])
        self.length.append(length)
        return len(self.next) - 1

    def _append(self, last: int, word: int) -> int:
        """The state of the stretch at `last` with one more word."""
        known = self.next[last].get(word)
        if known is not None and self.length[known] == self.length[last] + 1:
            return known
        if known is None:
            self.next.append({})
            self.link.append(0)
            self.length.append(self.length[last] + 1)
            new = len(self.next) - 1
            while last >= 0 and word not in self.next[last]:
                self.next[last][word] = new
                last = self.link[last]
            if last < 0:
                return new
            known = self.next[last][word]
            if self.length[known] == self.length[last] + 1:
                self.link[new] = known
                return new
        else:
            new = None
        twin = self._copy(known, self.length[last] + 1)
        self.link[known] = twin
        while last >= 0 and self.next[last].get(word) == known:
            self.next[last][word] = twin
            last = self.link[last]
        if new is None:
            return twin
        self.link[new] = twin
        return new

    def matches(self, words: list[bytes]) -> tuple[list[list[int]], set[str]]:
        """Stretches [first word, end] covered by windows, in order, and the items they belong to."""
        spans: list[list[int]] = []
        items: set[str] = set()
        link, length, nearest, word, to = self.link, self.length, self.nearest, self.word, self.to
        state = matched = 0
        for at, found in enumerate(map(self.number.get, words), 1):
            if found is None:
                state = matched = 0
                continue
            while not (after := to[state] if word[state] == found else self.next.get(state, {}).get(found, 0)) and state:
                state = link[state]
                matched = length[state]
            if after:
                state = after
                matched += 1
                holder = nearest[state]
                while holder:
                    for size, item in [(self.size[holder], self.owner[holder]), *self.windows.get(holder, ())]:
                        if size <= matched:
                            items.add(self.items[item])
                            begin = at - size
                            while spans and spans[-1][1] >= begin:
                                begin = min(begin, spans.pop()[0])
                            spans.append([begin, at])
                    holder = nearest[link[holder]]
        return spans, items


def without_words(text: bytes, spans: list[list[int]]) -> bytes:
    """The text without the given stretches of its normalised words."""
    places = [m.span() for m in _WORD.finditer(text.translate(_FOLDED))]
    kept, at = [], 0
    for first, end in spans:
        kept.append(text[at : places[first][0]])
        at = places[end - 1][1]
    return b"".join([*kept, text[at:]])


def _automata(benchmark: DataFrame, window: int, item_col: str, text_col: str) -> Iterator[tuple[SuffixAutomaton, bool]]:
    """One automaton, or as many as the benchmark needs, each of a bounded size; and whether it is the last."""
    items = benchmark.select(F.coalesce(F.col(item_col).cast("string"), F.lit("")).alias("item"), F.col(text_col).alias("text")).where("text is not null")
    words = items.agg(F.sum(F.length("text") / 2 + 1)).first()[0] or 0  # at most one word per two characters
    parts = int(words // AUTOMATON_WORDS) + 1
    for part in range(parts):
        rows = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(parts)) == part).collect()
        yield SuffixAutomaton([(r["item"], r["text"].encode()) for r in rows], window), part == parts - 1


def find_contamination(docs: DataFrame, benchmark: DataFrame, *, window: int = 10, text_col: str = "text",
                       item_col: str = "item_id", item_text_col: str = "text", cut: bool = False) -> DataFrame:
    """Each row of docs as struct `row`, with `text`, `n_words`, `spans` (array of [first word, end]) and `items`.
    With `cut`, the spans are missing from `text`.

    Words are ASCII letters in lower case, digits and all other characters beyond ASCII. A window is
    `window` consecutive words of an item, or a whole shorter item. Null and empty texts have no words
    and no hits; an empty benchmark hits nothing; items without an id share an empty one; repeated rows are each judged. Documents are never shuffled.
    """
    found = docs.select(F.struct("*").alias("row"), docs[text_col].alias("text"), F.lit(0).cast("long").alias("n_words"),
                        F.expr("cast(array() as array<array<int>>)").alias("spans"),
                        F.expr("cast(array() as array<string>)").alias("items"))
    for automaton, last in _automata(benchmark, window, item_col, item_text_col):
        shared = docs.sparkSession.sparkContext.broadcast(automaton)

        def match(batches: Iterator[pa.RecordBatch], shared=shared, cut=cut and last) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches, "text"):
                counts, all_spans, all_items = [], [], []
                before = zip(batch.column("spans").to_pylist(), batch.column("items").to_pylist(), strict=True)
                for text, (old_spans, old_items) in zip(raw_bytes(batch.column("text")), before, strict=True):
                    words = normal_words(text)
                    spans, items = shared.value.matches(words)
                    counts.append(len(words))
                    all_spans.append(_united(old_spans + spans) if old_spans else spans)
                    all_items.append(sorted({*old_items, *items}))
                texts = batch.column("text")
                if cut and any(all_spans):
                    texts = pa.array([without_words(t.encode(), s).decode() if s else t for t, s in zip(
                        texts.to_pylist(), all_spans, strict=True)], texts.type)
                yield pa.RecordBatch.from_arrays([
                    batch.column("row"), texts, pa.array(counts, pa.int64()),
                    pa.array(all_spans, pa.list_(pa.list_(pa.int32()))), pa.array(all_items, pa.list_(pa.string()))],
                    names=["row", "text", "n_words", "spans", "items"])

        found = found.transform(map_texts, match, found.schema)
    return found


def _united(spans: list[list[int]]) -> list[list[int]]:
    out: list[list[int]] = []
    for first, end in sorted(spans):
        if out and out[-1][1] >= first:
            out[-1][1] = max(out[-1][1], end)
        else:
            out.append([first, end])
    return out


def hit_words(found: DataFrame):
    """Number of words in the spans of find_contamination."""
    return F.aggregate(found["spans"], F.lit(0).cast("long"), lambda n, s: n + s[1] - s[0])


def remove_contamination(docs: DataFrame, benchmark: DataFrame, *, window: int = 10, max_coverage: float = 0.5,
                         text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """docs without benchmark passages: matched stretches are cut out of the texts, and documents of which
    they cover more than max_coverage are dropped. All columns stay; other texts stay as they are."""
    found = find_contamination(docs, benchmark, window=window, text_col=text_col, item_col=item_col,
                               item_text_col=item_text_col, cut=True)
    few = hit_words(found) <= max_coverage * F.col("n_words")
    return found.where((F.size("spans") == 0) | few).select(
        *[(F.col("text") if c == text_col else F.col("row")[c]).alias(c) for c in docs.columns])
