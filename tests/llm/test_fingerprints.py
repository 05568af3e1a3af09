"""Fingerprints: equal for equal texts, falling with edits, next documents."""

from __future__ import annotations

import random
from hashlib import sha256

from salesflow.llm import fingerprints
from salesflow.llm.fingerprints import compare_edited, fingerprint, likeness, with_fingerprints


def test_every_document_meets_its_successor(odd_docs, odd_texts, no_docs):
    order = sorted(odd_texts, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or ""))
    expected = []
    for n, (doc_id, text) in enumerate(order):
        text, after = text or "", order[(n + 1) % len(order)][1] or ""
        cut = len(text) // 4
        edited = text[:len(text) - cut] + after[:cut]
        expected.append((doc_id, len(text), sha256(edited.encode()).hexdigest(),
                         likeness(fingerprint(text), fingerprint(edited)),
                         likeness(fingerprint(text), fingerprint(after))))
    got = [(r.doc_id, r.n_chars, r.edited_sha256, r.near_edited, r.near_next)
           for r in compare_edited(odd_docs).collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)
    assert compare_edited(no_docs).count() == 0


def test_one_document_follows_itself(spark):
    row = compare_edited(spark.createDataFrame([(3, "abcdefgh")], "doc_id long, text string")).first()
    assert (row.near_next, row.edited_sha256) == (1.0, sha256(b"abcdefab").hexdigest())


def test_likeness_falls_with_edits_and_new_order(odd_docs, odd_texts):
    chance = random.Random(2)
    words = ["".join(chance.choices("abcdefghij", k=6)) for _ in range(4_000)]
    words, other = words[:2_000], words[2_000:]
    text = " ".join(words)
    near = [likeness(fingerprint(text), fingerprint(" ".join(words[:n] + other[n:])))
            for n in (1_990, 1_500, 200)]
    assert near[0] > 0.85 > near[1] > near[2]
    swapped = " ".join(words[1_000:] + words[:1_000])
    assert 0.3 < likeness(fingerprint(text), fingerprint(swapped)) < 0.75
    assert {r.fingerprint for r in with_fingerprints(odd_docs).collect()} == {
        fingerprint(t or "").tobytes().hex() for _, t in odd_texts}


def test_very_long_texts_sort_in_another_way(monkeypatch):
    text = "one two three two three " * 50
    short = fingerprint(text)
    monkeypatch.setattr(fingerprints, "ascending", lambda h: h.argsort(kind="stable"))
    assert (fingerprint(text) == short).all()
