"""Exact token counts of every prefix of every document.

Dynamic programming over prefixes: the encoding of a prefix ends in the longest
token that the encoding before it can be followed by, so its count is the count
before that token plus one. The counts are stored as one signed step per
character. Questions such as "how many tokens are the first n characters?" or
"how much text fits into 512 tokens?" are then sums, and nothing is encoded again.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from ledgerlens.llm.pretokens import REMEMBERED, SPACE, Remembered, byte_letters, character_kinds, cut, pretoken_starts
from ledgerlens.llm.shared import map_texts, slices


class PrefixCounter:
    """Token counts of all prefixes of a text under a byte-level BPE vocabulary."""

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        described = json.loads(tokenizer_json)
        if described["model"]["type"] != "BPE" or (described["pre_tokenizer"] or {}).get("type") != "ByteLevel":
            raise ValueError("prefix counts need a byte-level BPE tokenizer")
        self.vocabulary = frozenset(described["model"]["vocab"])
        merges = [tuple(m.split(" ") if isinstance(m, str) else m) for m in described["model"]["merges"]]
        self.rank = {m: i for i, m in enumerate(merges)}
        self.halves = {a + b: (a, b) for a, b in reversed(merges)}
        self.special = [t["content"] for t in described["added_tokens"]]
        self.steps_of = Remembered(self._steps)
        self.fits: dict[tuple[str, str], bool] = {}
        self.edge = lru_cache(maxsize=None)(self._edge)

    def _edge(self, token: str, side: int) -> list[tuple[str, int]]:
        """The parts that stand at one edge of a token while it is merged, each with the rank of the
        merge that ends it. side: 0 left, 1 right."""
        parts, ends = [], 1 << 30
        while True:
            parts.append((token, ends))
            if token not in self.halves:
                return parts
            halves = self.halves[token]
            token, ends = halves[side], self.rank[halves]

    def _may_follow(self, before: str, token: str) -> bool:
        """Whether two tokens stay apart when their text is encoded as one: no merge across
        the border comes before the merges that complete them. On equal ranks the left one is first."""
        key = (before, token)
        if key not in self.fits:
            if len(self.fits) > REMEMBERED:
                self.fits.clear()
            self.fits[key] = self._stay_apart(before, token)
        return self.fits[key]

    def _stay_apart(self, before: str, token: str) -> bool:
        for left, left_ends in self.edge(before, 1):
            for right, right_ends in self.edge(token, 0):
                rank = self.rank.get((left, right))
                if rank is not None and rank < left_ends and rank <= right_ends:
                    return False
        return True

    def _counts(self, letters: str) -> list[int]:
        """Token count of each prefix of one pre-token, by byte."""
        counts, last = [0], [""]
        for end in range(1, len(letters) + 1):
            for start in range(end - 1, -1, -1):  # only one token can end here, so the order is free
                token = letters[start:end]
                if token in self.vocabulary and (not start or self._may_follow(last[start], token)):
                    break
            last.append(token)
            counts.append(counts[start] + 1)
        return counts

    def _steps(self, pretoken: str) -> bytes:
        """How the count changes with each character of a pre-token."""
        letters = byte_letters()
        data = pretoken.encode()
        by_byte = self._counts("".join(letters[b] for b in data))
        ends = [i for i in range(1, len(data) + 1) if i == len(data) or data[i] & 0xC0 != 0x80]
        counts = [0, *(by_byte[e] for e in ends)]
        if len(pretoken) == 3 and pretoken in ("'re", "'ve", "'ll"):
            counts[2] = 2  # cut short, these are a sign and a letter
        return bytes([(b - a) & 255 for a, b in zip(counts, counts[1:], strict=False)])

    def steps(self, text: str) -> np.ndarray:
        """One signed step per character; their running sum is the token count of each prefix.

        A special token's string is ordinary text until it is complete. Then it is one token, and the text
        after it is encoded by itself.
        """
        parts, at = [], 0
        while found := min(((place, -len(s)) for s in self.special if (place := text.find(s, at)) >= 0), default=None):
            begin, end = found[0] - at, found[0] - found[1]
            part = self._ordinary_steps(text[at:end]).copy()
            part[-1] = part[:begin].sum(dtype=np.int64) + 1 - part[:-1].sum(dtype=np.int64)
            parts.append(part)
            at = end
        rest = self._ordinary_steps(text[at:])
        return np.concatenate([*parts, rest]) if parts else rest

    def _ordinary_steps(self, text: str) -> np.ndarray:
        starts, kinds = pretoken_starts(text) or self._library_starts(text)
        out = np.frombuffer(b"".join(map(self.steps_of.__getitem__, cut(text, starts))), dtype=np.int8)
        # Cut right after several white spaces, all of them are one pre-token.
        ends = np.flatnonzero((kinds[2:] != SPACE) & (kinds[1:-1] == SPACE) & (kinds[:-2] == SPACE)) + 1
        if len(ends):
            out = out.copy()
            for end in ends.tolist():
                begin = end
                while begin and kinds[begin - 1] == SPACE:
                    begin -= 1
                whole = np.frombuffer(self.steps_of[text[begin : end + 1]], dtype=np.int8)
                apart = int(out[end])
                out[end] = whole[-1]
                out[end + 1] += apart - int(whole[-1])
        return out

    def _library_starts(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """What pretoken_starts gives, for characters whose kind only the tokenizer itself knows."""
        starts = [begin for _, (begin, _) in self.tokenizer.pre_tokenizer.pre_tokenize_str(text)]
        return np.array(starts, dtype=np.int64), character_kinds(text)


@lru_cache(maxsize=1)
def prefix_counter(tokenizer_json: str) -> PrefixCounter:
    """One counter for all tasks of a process, with what it remembers."""
    return PrefixCounter(tokenizer_json)


def tokens_before(steps: bytes | np.ndarray, n_chars: int) -> int:
    """Tokens of the first n_chars characters, from stored steps."""
    return int(np.frombuffer(steps, dtype=np.int8)[:n_chars].sum(dtype=np.int64))


def longest_within(steps: bytes | np.ndarray, budget: int) -> int:
    """Characters of the longest prefix of at most `budget` tokens, from stored steps."""
    counts = np.cumsum(np.frombuffer(steps, dtype=np.int8), dtype=np.int64)
    within = np.flatnonzero(counts <= budget)
    return int(within[-1]) + 1 if len(within) else 0


def count_prefix_tokens(docs: DataFrame, tokenizer_path: str, *, budget: int = 512,
                        id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of docs: the id, n_bytes, n_tokens, steps (binary, one signed byte per
    character) and fitting_chars, the longest prefix of at most `budget` tokens.

    A null text counts as empty: no bytes, no tokens. Rows are independent, so repeated rows and
    ids, and null ids, each keep their own row. Other columns are left out. The tokenizer file is
    read once on the driver. Nothing is shuffled.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        described = docs.sparkSession.sparkContext.broadcast(file.read())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = prefix_counter(described.value)
        for rows in slices(batches, "text"):
            texts = [t or "" for t in rows.column("text").to_pylist()]
            steps = [counter.steps(t) for t in texts]
            yield pa.RecordBatch.from_arrays([
                rows.column("id"), pa.array([len(t.encode()) for t in texts], pa.int64()),
                pa.array([int(s.sum(dtype=np.int64)) for s in steps], pa.int64()),
                pa.array([s.tobytes() for s in steps], pa.binary()),
                pa.array([longest_within(s, budget) for s in steps], pa.int64())], names=names)

    schema = T.StructType([T.StructField(id_col, docs.schema[id_col].dataType), T.StructField("n_bytes", T.LongType()),
                           T.StructField("n_tokens", T.LongType()), T.StructField("steps", T.BinaryType()),
                           T.StructField("fitting_chars", T.LongType())])
    names = schema.names
    return docs.select(docs[id_col].alias("id"), docs[text_col].alias("text")).transform(map_texts, count, schema)
