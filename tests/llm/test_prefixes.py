"""The tree of shared beginnings equals one built node by node."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from hashlib import sha256

import pytest

from salesflow.llm import prefixes

SCHEMA = "conv_id long, turns array<struct<role string, text string>>, slice string, n int"


def plain_tree(conversations) -> Counter:
    members = defaultdict(set)
    for conv_id, turns in conversations:
        turns = tuple((t[0] or "", t[1] or "") if t else ("", "") for t in turns or [])
        for depth in range(len(turns) + 1):
            members[turns[:depth]].add((conv_id, len(turns)))
    below = defaultdict(list)
    for node in members:
        for depth in range(len(node) + 1):
            below[node[:depth]].append(node)

    def children(node):
        return sum(len(other) == len(node) + 1 for other in below[node])

    rows = []
    for node, found in members.items():
        ids = {i for i, _ in found}
        ends = ",".join(str(i) for i in sorted({i for i, n in found if n == len(node)}))
        saved = sum((len(members[other]) - 1) * len(other[-1][1].split())
                    for other in below[node] if other)
        rows.append((min(ids), len(node), min(i for i, _ in members[node[:-1]]) if node else None,
                     len(found), children(node), sum(not children(o) for o in below[node]), saved,
                     sha256(ends.encode()).hexdigest()))
    return Counter(rows)


def made_up(seed: int, number: int) -> list[tuple]:
    """Made-up conversations of few different turns, so that many begin alike."""
    chance = random.Random(seed)
    turns = [("user", "hi there"), ("user", "hi  there you"), ("assistant", ""), (None, "a b c"),
             ("user", None), None]
    return [(i * 700 - 900, [chance.choice(turns) for _ in range(chance.choice((0, 1, 2, 3, 7)))])
            for i in range(number)]


@pytest.mark.parametrize("number,partitions", [(1, 4), (5, 4), (300, 1), (300, 7), (900, 40)])
def test_tree_equals_a_plain_one(spark, monkeypatch, number, partitions):
    monkeypatch.setattr(prefixes, "SLICE_TURNS", 1 + 4 * number // partitions)
    rows = made_up(number, number)
    rows += [(10_000_000 + i, rows[0][1]) for i in range(3 * number)]
    df = spark.createDataFrame([(i, t, "s", 1) for i, t in rows], SCHEMA).repartition(3)
    assert Counter(map(tuple, prefixes.prefix_tree(df).collect())) == plain_tree(rows)


def test_odd_rows(spark):
    long = [("user", f"turn {i}") for i in range(3000)]
    rows = [(None, [("user", "no id")]), (1, None), (2, []), (2, []), (3, long), (3, long),
            (4, long[:2500])]
    df = spark.createDataFrame([(i, t, None, None) for i, t in rows], SCHEMA)
    got = prefixes.prefix_tree(df).collect()
    assert len(got) == 3001
    by_depth = {r.depth: r for r in got}
    assert (by_depth[0].n_convs, by_depth[0].n_leaves, by_depth[0].conv_id) == (4, 1, 1)
    assert by_depth[0].ends_sha256 == sha256(b"1,2").hexdigest()
    assert by_depth[0].saved_tokens == 5000 and by_depth[2501].saved_tokens == 0
    assert prefixes.prefix_tree(df.limit(0)).count() == 0
