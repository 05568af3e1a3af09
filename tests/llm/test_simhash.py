"""Fingerprints bit by bit, and groups against a comparison of all pairs."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
from xxhash import xxh64_intdigest

from salesflow.llm.simhash import (anchors_of, fingerprint, first_of_each_group, links,
                                   near_duplicates)


def plain_fingerprint(text: str, words: int) -> int:
    tokens = text.encode().lower().split()
    runs = [b" ".join(tokens[i:i + words]) for i in range(max(1, len(tokens) - words + 1))]
    hashes = [xxh64_intdigest(r, 42) for r in runs if tokens]
    bits = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    return bits - (bits >> 63 << 64)


def groups_of(prints: list[int], distance: int) -> list[int]:
    parent = list(range(len(prints)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i, a in enumerate(prints):
        for j in range(i):
            if ((a ^ prints[j]) & (1 << 64) - 1).bit_count() <= distance:
                parent[max(root(i), root(j))] = min(root(i), root(j))
    return [root(i) for i in range(len(prints))]


def test_groups_equal_those_of_all_pairs(odd_docs, odd_texts):
    got = near_duplicates(odd_docs).collect()
    prints = [plain_fingerprint(t or "", 3) for _, t in odd_texts]
    roots = groups_of(prints, 2)
    smallest = {r: min((i for (i, _), q in zip(odd_texts, roots, strict=True)
                        if q == r and i is not None), default=None) for r in roots}
    assert Counter((r.doc_id, r.fingerprint, r.component_id) for r in got) == Counter(
        (i, p, smallest[r]) for (i, _), p, r in zip(odd_texts, prints, roots, strict=True))


def test_every_near_pair_meets_at_an_anchor():
    chance = random.Random(1)
    prints = np.array([chance.getrandbits(64) - 2 ** 63 for _ in range(300)])
    row, home = anchors_of(prints, 0)
    assert row.tolist() == list(range(300))
    for at, value in zip(home, prints, strict=True):
        for _ in range(3):
            near = int(value) & (1 << 64) - 1
            for bit in chance.sample(range(64), 2):
                near ^= 1 << bit
            near -= near >> 63 << 64
            assert at in anchors_of(np.array([near]), 2)[1]


def test_chains_are_linked_once(spark):
    chain = [0, 0b11, 0b1111, 0b111111, -1]
    prints = spark.createDataFrame([(x,) for x in chain], "fingerprint long")
    assert Counter(tuple(r) for r in links(prints, 2).collect()) == Counter(
        zip(chain[:3], chain[1:4], strict=True))


def test_one_document_of_each_group_stays(odd_docs, no_docs):
    kept = first_of_each_group(odd_docs)
    assert kept.columns == odd_docs.columns
    groups = near_duplicates(odd_docs)
    assert kept.count() == groups.select("group").distinct().count()
    assert near_duplicates(kept).groupBy("group").count().where("count > 1").count() == 0
    assert {r.doc_id for r in kept.select("doc_id").collect()} == {
        r.component_id for r in groups.collect()}
    assert first_of_each_group(no_docs).count() == 0


def test_long_texts_are_hashed_in_parts(monkeypatch):
    text = " ".join(str(i % 977) for i in range(5_000))
    whole = fingerprint(text, 3)
    monkeypatch.setattr("salesflow.llm.simhash.SHINGLES_AT_ONCE", 64)
    assert fingerprint(text, 3) == whole == plain_fingerprint(text, 3)
