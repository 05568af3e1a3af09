"""Drawing the documents that look most like a target collection.

Texts are described by counts of their words and word pairs, hashed into a fixed
number of buckets.  A bucket's gain is the logarithm of how much more frequent
it is among the target texts than among all documents, and a document's weight
the mean gain over its features.  With Gumbel noise, which is the same in every
run, the highest scores are a sample drawn without replacement in proportion to
the exponentials of the weights.

The gains are one array with an entry per bucket, which every task gets.  The
exact cutoff among all scores is found by weighted medians of medians: each
partition tells the median of what it still has, and the median of these,
weighted by the partitions' sizes, splits the rest so that at least a quarter is
done with.  Only the winners are sorted.

A null text has no words.  Documents that repeat count each time and may be drawn
each time.  A null id counts as an empty one for the noise and comes first among
equal scores.  Further columns play no part.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from hashlib import sha256
from itertools import repeat
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesflow.llm.common import slabs
from salesflow.operators.ranking import global_rank
from salesflow.session import shared_dir

#: Lower case for A-Z, and a space for every ASCII character that is no letter or digit.
LETTERS = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in range(256)).lower()
#: The cutoff is looked up directly once so few scores are left.
FEW = 4096


def word_buckets(text: str | None, buckets: int) -> tuple[int, np.ndarray]:
    """The number of words, and the bucket of every word and every pair of words."""
    words = (text or "").encode("utf-8", "surrogatepass").translate(LETTERS).split()
    single = list(map(crc32, words))
    # A checksum goes on from that of the first word and the space.
    pairs = map(crc32, words[1:], map(crc32, repeat(b" "), single))
    return len(words), np.array([*single, *pairs], dtype=np.int64) % buckets


def bucket_counts(texts: DataFrame, buckets: int) -> np.ndarray:
    """How often each bucket occurs in all texts.  Each task hands on one row per
    bucket, and as many reach the driver."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, dtype=np.int64)
        for batch in slabs(batches):
            found = [word_buckets(t, buckets)[1] for t in batch.column(0).to_pylist()]
            total += np.bincount(np.concatenate(found), minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    counts = np.zeros(buckets, dtype=np.int64)
    rows = (texts.select(F.col("text").cast("string").alias("text"))
            .mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")))
    for bucket, n in rows.collect():
        counts[bucket] = n
    return counts


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the logarithm of how much likelier each bucket is in the target."""
    size, s_all, t_all = len(source), int(source.sum()), int(target.sum())
    return np.array([math.floor(1000 * math.log((t + 1) * (s_all + size)
                                                / ((s + 1) * (t_all + size))))
                     for s, t in zip(source.tolist(), target.tolist(), strict=True)])


def noise(doc_id: int | None, seed: int) -> int:
    """Thousandths of a Gumbel number that depends on the seed and the id alone."""
    name = f"{seed}:{'' if doc_id is None else doc_id}".encode()
    part = (int(sha256(name).hexdigest()[:8], 16) + 0.5) / 4294967296
    return math.floor(-1000 * math.log(-math.log(part)))


def scores(docs: DataFrame, gains: np.ndarray, seed: int) -> DataFrame:
    """``(doc_id, n_words, n_features, weight, score)`` for every document."""
    names = ["doc_id", "n_words", "n_features", "weight", "score"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slabs(batches):
            rows = []
            for doc_id, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                n_words, found = word_buckets(text, len(gains))
                weight = int(gains[found].sum()) // len(found) if n_words else 0
                rows.append((doc_id, n_words, len(found), weight, weight + noise(doc_id, seed)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, pa.int64()) for column in zip(*rows, strict=True)], names)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                       F.col("text").cast("string").alias("text")).mapInArrow(
        run, ", ".join(f"{n} long" for n in names))


Key = tuple[int, int, int]


def up_to(rows: np.ndarray, key: Key) -> np.ndarray:
    """Which rows of three numbers are at most ``key``."""
    (a, b, c), (x, y, z) = key, rows.T
    return (x < a) | (x == a) & ((y < b) | (y == b) & (z <= c))


def cutoff(keys: DataFrame, count: int) -> Key | None:
    """The ``count``-th smallest of distinct rows of three numbers; null for none.

    Each pass halves what lies between ``low`` and ``high`` at the last pivot and
    tells sizes and medians of both halves, so that it also gives the next pivot.
    """
    low = high = pivot = None

    def rest(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        found = [np.zeros((0, 3), dtype=np.int64)]
        for batch in batches:
            rows = np.column_stack([c.to_numpy() for c in batch.columns])
            kept = np.ones(len(rows), dtype=bool) if high is None else up_to(rows, high)
            found.append(rows[kept if low is None else kept & ~up_to(rows, low)])
        rows = np.concatenate(found)
        return rows[np.lexsort(rows.T[::-1])]

    def medians(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = rest(batches)
        cut = 0 if pivot is None else int(up_to(rows, pivot).sum())
        halves = [(after, len(half), *half[(len(half) - 1) // 2].tolist())
                  for after, half in enumerate((rows[:cut], rows[cut:])) if len(half)]
        if halves:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*halves, strict=True)],
                                             ["after", "n", "a", "b", "c"])

    def remaining(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in rest(batches).T], ["a", "b", "c"])

    while count > 0:
        told = sorted(map(tuple, keys.mapInArrow(
            medians, "after long, n long, a long, b long, c long").collect()), key=lambda r: r[2:])
        before = sum(n for after, n, *_ in told if not after)
        side = int(count > before)
        if pivot is not None:
            low, high = (pivot, high) if side else (low, pivot)
            count -= before * side
        half = [(n, key) for after, n, *key in told if after == side]
        size = sum(n for n, _ in half)
        if size <= FEW:
            left = keys.mapInArrow(remaining, "a long, b long, c long").collect()
            return tuple(sorted(left)[count - 1])
        seen = 0
        for n, key in half:
            seen += n
            if 2 * seen >= size:
                pivot = tuple(key)
                break
    return None


def draw_like(docs: DataFrame, target: DataFrame, percent: int = 25, least_words: int = 20,
              buckets: int = 10_000, seed: int = 7) -> DataFrame:
    """``(doc_id, n_features, weight, score, rank)`` for every document.

    ``percent`` of the documents with at least ``least_words`` words are drawn, those
    with the highest scores, and ranked from 1; the others have no rank.
    """
    shared_dir(docs.sparkSession)
    gains = bucket_gains(bucket_counts(docs, buckets), bucket_counts(target, buckets))
    found = (scores(docs, gains, seed).checkpoint(eager=True)
             .withColumn("row", F.monotonically_increasing_id()))
    able = found.where(F.col("n_words") >= least_words)
    order = [(-F.col("score")).alias("a"),
             F.coalesce("doc_id", F.lit(-(1 << 63))).alias("b"), F.col("row").alias("c")]
    last = cutoff(able.select(*order), able.count() * percent // 100)
    if last is None:
        drawn = F.lit(False)
    else:
        drawn = (F.col("n_words") >= least_words) & (
            F.struct(*order) <= F.struct(*[F.lit(v).cast("long").alias(n)
                                           for v, n in zip(last, "abc", strict=True)]))
    columns = ["doc_id", "n_features", "weight", "score"]
    ranked = global_rank(found.where(drawn), order, "rank")
    others = found.where(~drawn).withColumn("rank", F.lit(None).cast("long"))
    return ranked.select(*columns, F.col("rank").cast("long")).unionByName(
        others.select(*columns, "rank"))
