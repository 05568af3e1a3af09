"""The mix meets its targets, takes real passages and spreads sources over shards."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from salesflow.llm import mixing

SCHEMA = "doc_id long, source string, text string, size string, row int, key string"


def plain_targets(sizes: dict[str, int], repeats: int) -> dict[str, float]:
    """Share by weight, cap, and share what was cut off again, until nothing is cut."""
    weight = {s: n % 3 + 1 for n, s in enumerate(sizes)}
    target, left = dict.fromkeys(sizes, 0.0), float(sum(sizes.values()))
    while left > 1e-9:
        free = [s for s in sizes if target[s] < repeats * sizes[s]]
        total = sum(weight[s] for s in free)
        offer = {s: target[s] + left * weight[s] / total for s in free}
        target |= {s: min(offer[s], float(repeats * sizes[s])) for s in free}
        left = sum(max(0.0, offer[s] - repeats * sizes[s]) for s in free)
    return target


def corpus(spark):
    """Made-up sources: one with most words, tiny ones, one without words, one without a name."""
    texts = [("big", 90, 60), ("Big", 2, 3), ("small", 5, 4), ("tiny", 1, 1), ("é", 30, 7),
             ("empty", 3, 0), (None, 6, 9), ("zz", 8, 21)]
    rows = [(s, " \n".join(f"{s}{i}w{j}" for j in range(n))) for s, docs, n in texts
            for i in range(docs)]
    rows += [("big", None), ("tiny", ""), (None, " \t")]
    return spark.createDataFrame([(i, s, t, "x", 1, "k") for i, (s, t) in enumerate(rows)],
                                 SCHEMA).repartition(3)


def test_each_source_meets_its_target(spark):
    docs = corpus(spark)
    rows = docs.join(mixing.taken_words(docs, block=8, shard_slots=16).withColumnRenamed(
        "size", "words"), "doc_id").collect()
    assert len(rows) == docs.count()
    sizes, taken, target = Counter(), Counter(), {}
    for r in rows:
        assert r.words == len(re.findall(mixing.WORD, r.text or "")) and r.taken <= 3 * r.words
        sizes[r.source] += r.words
        taken[r.source] += r.taken
        target[r.source] = r.target
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    expected = plain_targets({s: sizes[s] for s in order}, 3)
    for r in rows:
        assert r.source_size == sizes[r.source]
    for s in order:
        assert abs(target[s] - expected[s]) < 1e-6 and abs(taken[s] - expected[s]) <= 0.5 + 1e-6


def test_mix_takes_passages_of_full_blocks(spark):
    docs = corpus(spark)
    rows = mixing.mix(docs, block=8, shard_slots=16).collect()
    again = mixing.mix(docs.repartition(5), block=8, shard_slots=16).collect()
    assert Counter(rows) == Counter(again)
    length = {r.doc_id: len((r.text or "").split()) for r in docs.collect()}
    slots, shards = Counter(), defaultdict(set)
    for r in rows:
        assert 0 <= r.start and r.start + r.length <= length[r.doc_id]
        slots[r.source, r.slot] += r.length
        shards[r.shard].add((r.source, r.slot))
    assert max(slots.values()) == 8
    numbers = sorted(shards)
    assert numbers == list(range(len(numbers)))
    assert all(len(shards[n]) == 16 for n in numbers[:-1])
    # A source with many slots is in every shard, in differing numbers.
    drawn = [sum(s == "big" for s, _ in shards[n]) for n in numbers[:-1]]
    assert min(drawn) > 0 and len(set(drawn)) > 1


def test_permutation_is_one_to_one(spark):
    for n in (1, 2, 7, 1000):
        got = spark.range(n).select(mixing.permuted(F.col("id"), F.lit(n), F.lit(3), F.lit("s"))
                                    .alias("to")).collect()
        assert sorted(r.to for r in got) == list(range(n))
        assert n < 1000 or sum(r.to == i for i, r in enumerate(got)) < 20


def test_odd_and_empty_tables(spark, odd_docs, no_docs):
    rows = mixing.taken_words(odd_docs).collect()
    assert Counter(r.doc_id for r in rows) == Counter(r.doc_id for r in odd_docs.collect())
    assert sum(r.taken for r in rows) == sum(r["size"] for r in rows)
    assert mixing.taken_words(no_docs).count() == 0 and mixing.mix(no_docs).count() == 0
