"""Draws equal a plain computation over all rows at once."""

from __future__ import annotations

import math
import random
import re
from collections import Counter
from hashlib import sha256
from zlib import crc32

import pytest

from salesflow.llm import resampling


def features(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    runs = words + [f"{a} {b}" for a, b in zip(words, words[1:])]
    return len(words), [crc32(r.encode()) % 10_000 for r in runs]


def plain_draw(docs, target, percent, least_words):
    s = Counter(b for _, t in docs for b in features(t)[1])
    t = Counter(b for text in target for b in features(text)[1])
    s_all, t_all = sum(s.values()), sum(t.values())

    def gain(b):
        return math.floor(1000 * math.log((t[b] + 1) * (s_all + 10_000)
                                          / ((s[b] + 1) * (t_all + 10_000))))
    rows, able = [], []
    for doc_id, text in docs:
        n, found = features(text)
        weight = sum(map(gain, found)) // len(found) if found else 0
        name = "7:" if doc_id is None else f"7:{doc_id}"
        u = (int(sha256(name.encode()).hexdigest()[:8], 16) + 0.5) / 4294967296
        score = weight + math.floor(-1000 * math.log(-math.log(u)))
        rows.append([doc_id, len(found), weight, score, None])
        if n >= least_words:
            able.append(rows[-1])
    able.sort(key=lambda r: (-r[3], r[0] is not None, r[0] or 0))
    for rank, row in enumerate(able[:len(able) * percent // 100], 1):
        row[4] = rank
    return Counter(map(tuple, rows))


@pytest.mark.parametrize("few", [3, 4096])
def test_draw_equals_a_plain_one(spark, monkeypatch, odd_texts, odd_docs, few):
    monkeypatch.setattr(resampling, "FEW", few)
    target = [odd_texts[9][1], odd_texts[12][1], None, "This and THAT über_all"]
    got = resampling.draw_like(odd_docs, spark.createDataFrame([(t,) for t in target],
                                                               "text string"), 40, 5)
    assert Counter(map(tuple, got.collect())) == plain_draw(odd_texts, target, 40, 5)


def test_cutoff_among_many_equal_scores(spark, monkeypatch):
    monkeypatch.setattr(resampling, "FEW", 4)
    chance = random.Random(3)
    rows = [(chance.choice((0, 0, 0, chance.randint(-9, 9))), chance.randint(0, 30), i)
            for i in range(700)]
    keys = spark.createDataFrame(rows, "a long, b long, c long").repartition(6)
    for count in (1, 2, 350, 699, 700):
        assert resampling.cutoff(keys, count) == sorted(rows)[count - 1]
    assert resampling.cutoff(keys, 0) is None


def test_empty_tables(spark, odd_docs, no_docs):
    assert resampling.draw_like(no_docs, odd_docs).count() == 0
    assert resampling.draw_like(odd_docs, no_docs).count() == odd_docs.count()
