"""SimHash fingerprints and links against a plain computation over all pairs."""

from __future__ import annotations

import random

import numpy as np
import xxhash

from ledgerlens.llm.components import connected_components
from ledgerlens.llm.simhash import fingerprint_links, near_duplicates, near_pairs


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    size = min(3, len(words))
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i : i + size]), 42) for i in range(len(words) - size + 1)] if words else []
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(nodes, linked):
    root = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a in nodes:
            for b in nodes:
                if linked(a, b) and root[a] != root[b]:
                    root[a] = root[b] = min(root[a], root[b])
                    changed = True
    return root


def test_near_duplicates_equal_all_pairs(spark, odd_texts):
    chance = random.Random(3)
    base = " ".join(chance.choice("abcdefghij") + str(chance.randrange(50)) for _ in range(300)).split()
    texts = list(odd_texts)
    for _ in range(30):
        copy = list(base)
        for _ in range(chance.randrange(4)):
            copy[chance.randrange(300)] = "changed"
        texts.append(" ".join(copy))
    docs = spark.createDataFrame([(i, t, 7) for i, t in enumerate(texts)], "doc_id long, text string, fingerprint int")
    rows = {r["doc_id"]: r for r in near_duplicates(docs).collect()}
    prints = {i: plain_fingerprint(t) for i, t in enumerate(texts)}
    assert {i: r["fingerprint"] % (1 << 64) for i, r in rows.items()} == prints
    root = plain_components(prints, lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 2)
    assert {i: r["component_id"] for i, r in rows.items()} == root


def test_bit_planes_find_all_pairs():
    chance = random.Random(4)
    for radius in (0, 1, 2, 3, 5):
        values, buckets = [], []
        for bucket in range(40):
            start = chance.getrandbits(64)
            for _ in range(chance.choice([1, 2, 3, 9, 40])):
                values.append(start ^ sum(1 << b for b in chance.sample(range(64), chance.randrange(5))))
                buckets.append(bucket)
        found = {*near_pairs(np.array(values, dtype=np.uint64), np.array(buckets), radius)}
        exact = {(i, j) for i in range(len(values)) for j in range(i + 1, len(values))
                 if buckets[i] == buckets[j] and (values[i] ^ values[j]).bit_count() <= radius}
        assert found == exact


def test_links_connect_across_partitions(spark):
    chance = random.Random(6)
    values = {chance.getrandbits(63) for _ in range(200)}
    values |= {v ^ (1 << b) ^ (1 << c) for v in list(values)[:50] for b, c in [(3, 60), (17, 18)]}
    distinct = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    roots = {r["node"]: r["root"] for r in connected_components(fingerprint_links(distinct, 2)).collect()}
    expected = plain_components(sorted(values), lambda a, b: (a ^ b).bit_count() <= 2)
    assert all(roots.get(v, v) == expected[v] for v in values)


def test_long_chain_is_one_component(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(300)] + [(900, 901), (5, 5)], "a long, b long")
    roots = {r["node"]: r["root"] for r in connected_components(links).collect()}
    assert {roots[i] for i in range(301)} == {0}
    assert roots[901] == 900


def test_empty_and_null_ids(spark):
    docs = spark.createDataFrame([(None, "x y z"), (None, ""), (5, "x y z")], "doc_id long, text string")
    rows = {(r["doc_id"], r["component_id"]) for r in near_duplicates(docs).collect()}
    assert rows == {(None, 5), (None, None), (5, 5)}
    assert near_duplicates(docs.limit(0)).count() == 0
