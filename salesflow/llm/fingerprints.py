"""Order MinHash fingerprints: likeness of texts under edits.

A text is taken as its runs of eight bytes, equal runs numbered by occurrence.
Each of the fingerprint's functions picks the two runs with the smallest hash,
keeps them in text order and hashes the pair.  Two texts agree in a function
when they share both runs in the same order, so moved or replaced passages lower
the likeness as they raise the edit distance; a plain MinHash would not notice a
new order.

Null texts count as empty.  Equal texts have equal fingerprints; a text of fewer
than eight bytes has one run.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from salesflow.llm.common import slabs, texts_of

RUN = 8
FUNCTIONS = 64
PLACE_BITS = 24
STARTS = np.arange(FUNCTIONS, dtype=np.uint64) * np.uint64(2 ** (64 - PLACE_BITS) // FUNCTIONS)


def hashed(x: np.ndarray) -> np.ndarray:
    """Well spread hashes of 40 bits."""
    x = (x ^ x >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ x >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return (x ^ x >> np.uint64(32)) >> np.uint64(PLACE_BITS)


def ascending(hashes: np.ndarray) -> np.ndarray:
    """The order of the hashes, equal ones by place."""
    if len(hashes) >> PLACE_BITS:
        return hashes.argsort(kind="stable")
    # Hash and place in one number sort several times faster than an index.
    both = np.sort(hashes << np.uint64(PLACE_BITS) | np.arange(len(hashes), dtype=np.uint64))
    return (both & np.uint64(2 ** PLACE_BITS - 1)).astype(np.int64)


def numbered_runs(data: bytes) -> np.ndarray:
    """A hash of every run together with its occurrence number, in text order."""
    data = data.ljust(RUN, b"\0")
    count = len(data) - RUN + 1
    runs = hashed(np.ndarray(count, dtype="<u8", buffer=data, strides=(1,)))
    order = ascending(runs)
    new = np.flatnonzero(np.diff(runs[order]))
    bounds = np.concatenate([[0], new + 1, [count]])
    nth = np.empty(count, dtype=np.uint64)
    nth[order] = np.arange(count) - np.repeat(bounds[:-1], np.diff(bounds))
    return hashed(runs + nth * np.uint64(0x9E3779B97F4A7C15))


def fingerprint(text: str) -> np.ndarray:
    """One 16-bit number for each function.

    The functions share one hash and differ in where on its circle they start:
    the smallest hashes of a function are the first two from its start on.
    """
    runs = numbered_runs(text.encode("utf-8", "surrogatepass"))
    order = ascending(runs)
    first = np.searchsorted(runs[order], STARTS)
    pair = np.sort(order[np.stack([first, first + 1]) % len(runs)], axis=0)
    one, two = runs[pair]
    return (hashed(one * np.uint64(3) + hashed(two)) >> np.uint64(24)).astype(">u2")


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    return float((a == b).mean())


def with_fingerprints(docs: DataFrame, name: str = "fingerprint") -> DataFrame:
    """``docs`` with the fingerprint of ``text`` in hexadecimal digits."""

    @F.arrow_udf("string")
    def of(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            yield pa.array([fingerprint(t).tobytes().hex() for part in slabs(
                [pa.RecordBatch.from_arrays([column], ["text"])]) for t in texts_of(part)],
                pa.string())

    return docs.withColumn(name, of(F.col("text").cast("string")))


def with_next(docs: DataFrame, schema: str, pair: Callable[[tuple, tuple], dict]) -> DataFrame:
    """Call ``pair(row, next_row)`` for every document and its successor by
    ascending doc_id (the first follows the last), each row as (doc_id, text).

    The ids are cut into blocks of equal counts at ids that occur.  Every text is
    shuffled once, to its block; only a block's first documents go to the block
    before it as well.  Null ids come first, equal ids are ordered by their text.
    """
    lowest = -2 ** 63
    keyed = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(lowest)).alias("key"),
                        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    count = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shares = [i / count for i in range(count)]
    found = keyed.agg(F.min("key"), F.percentile_approx("key", shares, 100 * count)).first()
    starts = np.array(sorted({found[0], *(found[1] or [])} - {None}), dtype=np.int64)
    last = max(len(starts) - 1, 0)

    @F.arrow_udf("array<struct<block: int, ahead: boolean>>")
    def targets(keys: pa.Array) -> pa.Array:
        keys = keys.to_numpy()
        block = np.searchsorted(starts, keys, side="right") - 1
        opens = starts[block] == keys
        size = 1 + opens
        out = np.repeat(block, size)
        ahead = np.arange(len(out)) - np.repeat(size.cumsum() - size, size) == 1
        out[ahead] = np.where(out[ahead] == 0, last, out[ahead] - 1)
        return pa.ListArray.from_arrays(
            pa.array(np.append(0, size.cumsum()), pa.int32()), pa.StructArray.from_arrays(
                [pa.array(out, pa.int32()), pa.array(ahead)], ["block", "ahead"]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before, done = None, False
        for batch in slabs(batches):
            rows = []
            for key, text, ahead in zip(batch.column("key").to_pylist(), texts_of(batch),
                                        batch.column("ahead").to_pylist(), strict=True):
                row = (None if key == lowest else key, text)
                if before is not None and not done:
                    rows.append(pair(before, row))
                before, done = row, done or ahead
            yield pa.RecordBatch.from_pylist(rows, kinds)

    kinds = to_arrow_schema(StructType.fromDDL(schema))
    return (keyed.select("key", "text", F.explode(targets("key")).alias("to"))
            .select("key", "text", "to.*").repartitionById(len(starts) or 1, F.col("block"))
            .sortWithinPartitions("ahead", "key", "text").mapInArrow(run, schema))


def compare_edited(docs: DataFrame) -> DataFrame:
    """Fingerprint every text, and the same text with its last quarter replaced
    by as many first characters of the next document: ``(doc_id, n_chars,
    edited_sha256, fingerprint, edited_fingerprint, near_edited, near_next)``."""
    recent: dict[str, np.ndarray] = {}

    def known(text: str) -> np.ndarray:
        # The next document is the text itself in the next call.
        if text not in recent:
            if len(recent) > 1:
                recent.pop(next(iter(recent)))
            recent[text] = fingerprint(text)
        return recent[text]

    def pair(row: tuple[int | None, str], following: tuple[int | None, str]) -> dict:
        (doc_id, text), (_, other) = row, following
        cut = len(text) // 4
        edited = text[:len(text) - cut] + other[:cut]
        own, after = known(text), known(other)
        changed = own if edited == text else fingerprint(edited)
        return {"doc_id": doc_id, "n_chars": len(text),
                "edited_sha256": sha256(edited.encode("utf-8", "surrogatepass")).hexdigest(),
                "fingerprint": own.tobytes().hex(), "edited_fingerprint": changed.tobytes().hex(),
                "near_edited": likeness(own, changed), "near_next": likeness(own, after)}

    return with_next(docs, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
                           "edited_fingerprint string, near_edited double, near_next double", pair)
