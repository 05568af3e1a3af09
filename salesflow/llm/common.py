"""Helpers shared by the text operators: batches of bounded size, a bounded
word cache and bounded samples of labelled documents."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Rows whose id falls into this fold (of FOLDS) are held out of every fit.
FOLDS = 5


def slabs(batches: Iterable[pa.RecordBatch], column: str = "text",
          limit: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that each holds about ``limit`` bytes of ``column``;
    one longer text comes alone."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(
            zero_copy_only=False)
        cuts = np.flatnonzero(np.diff(np.cumsum(sizes, dtype=np.int64) // limit)) + 1
        for start, end in pairwise([0, *cuts.tolist(), len(sizes)]):
            if end > start:
                yield batch.slice(start, end - start)


def texts_of(batch: pa.RecordBatch, column: str = "text") -> list[str]:
    """The texts of a batch, null as empty."""
    return [t or "" for t in batch.column(column).to_pylist()]


def held_out(doc_id: Column | str) -> Column:
    """True for the fold that no model learns from: crc32 of the id's digits
    divisible by FOLDS (a null id counts as the empty string, crc32 0)."""
    col = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.crc32(F.coalesce(col.cast("string"), F.lit(""))) % FOLDS == 0


class WordCache:
    """Remembers what ``encode`` returned for a word, up to ``limit`` words.

    ``encode`` takes a list of distinct words and returns one value for each.
    When the cache is full it starts anew, so its memory stays bounded while
    frequent words are encoded once per refill.
    """

    def __init__(self, encode: Callable[[list[str]], Iterable], limit: int = 400_000):
        self.encode, self.limit, self.seen = encode, limit, {}

    def learn(self, words: Iterable[str]) -> dict:
        """A mapping that has every one of ``words``."""
        distinct = set(words)
        new = distinct.difference(self.seen)
        if new and len(self.seen) + len(new) > self.limit:
            self.seen, new = {}, distinct
        if new:
            new = list(new)
            self.seen.update(zip(new, self.encode(new), strict=True))
        return self.seen


@dataclass(frozen=True)
class LabelledSample:
    """Texts to fit a classifier on, their 0/1 labels, and the share of label 1
    among all labelled rows that were open to sampling."""

    texts: list[str]
    labels: np.ndarray
    share: float


def labelled_sample(docs: DataFrame, labels: DataFrame, target: str, per_class: int,
                    longest: int = 200_000) -> LabelledSample:
    """Up to ``per_class`` labelled texts of each class.

    Only rows outside the held-out fold count, and texts above ``longest``
    characters are not used for fitting.  The ids are chosen by their hash, so
    the sample is the same in every run; 2 x ``per_class`` rows bound both the
    broadcast and what reaches the driver.
    """
    known = (labels.where(F.col(target).isin(0, 1) & F.col("doc_id").isNotNull()
                          & ~held_out("doc_id"))
             .groupBy("doc_id").agg(F.max(target).cast("int").alias("label")))
    share = known.agg(F.avg("label")).first()[0]
    order = [F.xxhash64("doc_id"), "doc_id"]
    chosen = (known.where("label = 0").orderBy(*order).limit(per_class)
              .unionByName(known.where("label = 1").orderBy(*order).limit(per_class)))
    rows = (docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
            .where(F.length("text") <= longest)
            .join(F.broadcast(chosen), "doc_id")
            .groupBy("doc_id", "label").agg(F.min("text").alias("text")).collect())
    rows.sort(key=lambda r: r.doc_id)
    return LabelledSample([r.text for r in rows], np.array([r.label for r in rows], dtype=float),
                          0.5 if share is None else min(max(share, 1e-3), 1 - 1e-3))


class Calibration:
    """Logistic regression from a few features to a probability, moved from the
    sample's share of label 1 to that of all labelled rows."""

    def __init__(self, features: np.ndarray, labels: np.ndarray, share: float):
        self.mean = features.mean(axis=0) if len(features) else np.zeros(features.shape[1])
        self.scale = features.std(axis=0) + 1e-6 if len(features) else 1.0
        x = self._rows(features)
        self.weights = np.zeros(x.shape[1])
        for _ in range(30):
            p = self._sigmoid(x @ self.weights)
            curve = (x * (p * (1 - p))[:, None]).T @ x + 1e-2 * np.eye(x.shape[1])
            self.weights += np.linalg.solve(curve, x.T @ (labels - p) - 1e-2 * self.weights)
        seen = min(max(labels.mean(), 1e-3), 1 - 1e-3) if len(labels) else 0.5
        self.weights[0] += np.log(share / (1 - share)) - np.log(seen / (1 - seen))

    def _rows(self, features: np.ndarray) -> np.ndarray:
        return np.column_stack([np.ones(len(features)), (features - self.mean) / self.scale])

    @staticmethod
    def _sigmoid(x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(x, -40, 40)))

    def __call__(self, features: np.ndarray) -> np.ndarray:
        return self._sigmoid(self._rows(features) @ self.weights)


def text_score(model, text: str = "text") -> Column:
    """The score that ``model`` gives to each whole text."""
    @F.arrow_udf("double")
    def score(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            texts = pa.RecordBatch.from_arrays([column], ["text"])
            found = [model.score(texts_of(part)) for part in slabs([texts])]
            yield pa.array(np.concatenate(found) if found else np.zeros(0), pa.float64())

    return score(F.col(text).cast("string"))


def with_scores(docs: DataFrame, model, threshold: float) -> DataFrame:
    """All columns of ``docs`` with ``held_out``, ``score`` (of ``model`` for the
    whole text) and ``predicted``, 1 if the score reaches ``threshold``.  These
    replace columns of the same names; to keep them, filter by ``text_score``."""
    own = [c for c in docs.columns if c not in ("held_out", "score", "predicted")]
    scored = docs.select(*own, held_out("doc_id").alias("held_out"), text_score(model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
