"""Token counts and packing against the tokenizer library itself."""

from __future__ import annotations

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
from tokenizers import Tokenizer

from ledgerlens.llm.packing import pack_documents, plan
from ledgerlens.llm.pretokens import ByteLevelEncoder
from ledgerlens.llm.token_counts import PrefixCounter, count_prefix_tokens, longest_within, tokens_before


def test_counts_equal_the_library(spark, tokenizer_path, odd_texts):
    library = Tokenizer.from_file(tokenizer_path)
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(odd_texts)], "doc_id long, text string, n_tokens string")
    rows = {r["doc_id"]: r for r in count_prefix_tokens(docs, tokenizer_path, budget=5).collect()}
    assert len(rows) == len(odd_texts)
    for i, text in enumerate(odd_texts):
        text = text or ""
        assert rows[i]["n_tokens"] == len(library.encode(text, add_special_tokens=False).ids), text
        assert rows[i]["n_bytes"] == len(text.encode())


def test_every_prefix(tokenizer_path, odd_texts):
    library = Tokenizer.from_file(tokenizer_path)
    counter = PrefixCounter(open(tokenizer_path, encoding="utf-8").read())
    more = ["hi \U0001F600  \U0001F680\U0001F680 we'll   go \U0001F600's\n\n \U0001F600", "a  <|endoftext|><|endoftext|>  b's <|endof", "x \u180e\u2060 y  \U0001F600 "]
    for text in [*filter(None, odd_texts), *more]:
        text = text[:60]
        steps = counter.steps(text)
        exact = [len(library.encode(text[:i], add_special_tokens=False).ids) for i in range(len(text) + 1)]
        assert [tokens_before(steps, i) for i in range(len(text) + 1)] == exact
        assert longest_within(steps, 4) == max(i for i, n in enumerate(exact) if n <= 4)


def test_empty_table(spark, tokenizer_path):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert count_prefix_tokens(docs, tokenizer_path).count() == 0
    assert pack_documents(docs, tokenizer_path).count() == 0


def test_packing_round_trip(spark, tokenizer_path, odd_texts):
    library = Tokenizer.from_file(tokenizer_path)
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(odd_texts)] + [(0, "again")], "doc_id long, text string")
    rows = pack_documents(docs, tokenizer_path, capacity=64).collect()
    sequences = defaultdict(list)
    for r in rows:
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for places in sequences.values():
        places.sort()
        assert [o for o, _ in places] == [0, *np.cumsum([n for _, n in places])[:-1]]
        assert sum(n for _, n in places) <= 64
    for i, text in enumerate(odd_texts[1:], 1):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 2]
        pieces = sorted((r for r in rows if r["doc_id"] == i), key=lambda r: r["piece"])
        assert [r["piece"] for r in pieces] == list(range(len(pieces)))
        assert sum(r["length"] for r in pieces) == len(ids)
        assert len(ids) > 64 or len(pieces) == 1
        assert all(r["length"] == 64 for r in pieces[1:])
        for r in pieces:
            own = np.array(ids[r["start"] : r["start"] + r["length"]], dtype="<u4")
            assert r["ids_crc32"] == zlib.crc32(own.tobytes())


def test_very_long_runs(tokenizer_path):
    """White space, words and signs of a million characters."""
    described = open(tokenizer_path, encoding="utf-8").read()
    library = Tokenizer.from_str(described)
    for text in ("a" + " " * 1_000_000 + "b", "ab" * 500_000, "\n" * 1_000_000, "-" * 1_000_000):
        ids = library.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(ByteLevelEncoder(described).ids(text), dtype="<u4").tolist() == ids
        assert PrefixCounter(described).steps(text).sum(dtype=np.int64) == len(ids)


def test_plan_places_every_piece_and_is_tight():
    chance = random.Random(5)
    counts = Counter(min(1024, int(chance.lognormvariate(6, 0.8)) + 1) for _ in range(20000))
    for groups in (8, 64, 4096):
        places, sequences = plan(counts, 1024, groups)
        placed = Counter()
        for p in places:
            placed[p.length] += p.times
        assert placed == counts
        least = -(-sum(k * v for k, v in counts.items()) // 1024)
        assert sequences <= least * (1.01 if groups == 4096 else 1.1)
