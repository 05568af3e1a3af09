"""Near-duplicate groups of documents by SimHash fingerprints.

A fingerprint has 64 bits; texts count as near copies when theirs differ in at
most ``distance`` bits.  The pairs are found by anchor-point covering.  The
anchors are the codewords of a covering code: the fingerprint is cut into
blocks, and each block has a perfect code (two binary Golay codes of length
23, covering radius 3, and a Hamming code of length 15, radius 1), so that
every fingerprint has exactly one home anchor within the radius of each block.
A fingerprint that differs from it in d bits lies within the radius plus d of
that anchor, block by block.  So every fingerprint is also sent to all anchors
within the covering radius plus the distance, and each anchor compares its
visitors with the fingerprints at home there.  No pair is missed, and with
2^35 anchors a home is rarely shared by fingerprints that are far apart.

Equal fingerprints are reduced to one before any of this, so a group of exact
copies, however large, costs one row.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesflow.llm.common import slabs, texts_of
from salesflow.operators.components import connected_components
from salesflow.session import shared_dir

HASH_SEED = 42
SHINGLES_AT_ONCE = 1 << 17


def fingerprint(text: str, words: int) -> int:
    """The fingerprint of one text as a signed 64-bit number: each bit is set
    if it is set in over half of the hashes of all runs of ``words`` words."""
    from xxhash import xxh64_intdigest

    tokens = text.encode("utf-8", "surrogatepass").lower().split()
    if not tokens:
        return 0
    last = max(1, len(tokens) - words + 1)
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, last, SHINGLES_AT_ONCE):
        part = tokens[at:min(at + SHINGLES_AT_ONCE, last) + words - 1]
        runs = zip(*(part[i:] for i in range(min(words, len(tokens)))), strict=False)
        hashes = np.array([xxh64_intdigest(b" ".join(r), HASH_SEED) for r in runs], dtype="<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > last, bitorder="little").view("<i8")[0])


def text_hash() -> Column:
    return F.xxhash64(F.coalesce(F.col("text").cast("string"), F.lit("")))


def fingerprints(docs: DataFrame, words: int = 3) -> DataFrame:
    """``(doc_id, text_hash, fingerprint)`` for every row, both as longs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slabs(batches):
            prints = [fingerprint(t, words) for t in texts_of(batch)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_hash"), pa.array(prints, pa.int64())],
                ["doc_id", "text_hash", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long"), text_hash().alias("text_hash"),
                       F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, text_hash long, fingerprint long")


@dataclass(frozen=True)
class Block:
    """A perfect cyclic code over ``width`` bits, as its coset table: for every
    syndrome the error patterns up to ``reach`` bits beyond the radius."""

    width: int
    units: np.ndarray    # syndrome of each single bit
    errors: np.ndarray   # patterns ordered by (syndrome, excess over the radius)
    excess: np.ndarray
    start: np.ndarray    # where a syndrome's patterns begin
    within: np.ndarray   # [syndrome, e]: number of patterns with an excess up to e

    def syndromes(self, values: np.ndarray) -> np.ndarray:
        out = np.zeros(len(values), dtype=np.int64)
        for bit, unit in enumerate(self.units):
            out ^= np.where(values >> bit & 1, unit, 0)
        return out


@cache
def block(width: int, generator: int, radius: int, reach: int) -> Block:
    degree = generator.bit_length() - 1
    units, rest = [], 1
    for _ in range(width):
        units.append(rest)
        rest <<= 1
        if rest >> degree & 1:
            rest ^= generator
    found = []
    for weight in range(min(width, radius + reach) + 1):
        for places in combinations(range(width), weight):
            syndrome = pattern = 0
            for p in places:
                syndrome, pattern = syndrome ^ units[p], pattern | 1 << p
            found.append((syndrome, max(0, weight - radius), pattern))
    syndrome, excess, errors = np.array(sorted(found), dtype=np.int64).T
    each = np.zeros((1 << degree, reach + 1), dtype=np.int64)
    np.add.at(each, (syndrome, excess), 1)
    within = each.cumsum(axis=1)
    return Block(width, np.array(units), errors, excess,
                 np.concatenate([[0], within[:-1, -1].cumsum()]), within)


def covering(reach: int) -> list[Block]:
    """The anchors' code: width, generator polynomial and covering radius of
    each block.  61 of the 64 bits choose the anchor, all are compared."""
    return [block(*code, reach) for code in ((23, 0b110001110101, 3), (23, 0b110001110101, 3),
                                             (15, 0b10011, 1))]


def anchors_of(prints: np.ndarray, reach: int) -> tuple[np.ndarray, np.ndarray]:
    """All anchors within the covering radius plus ``reach`` of each print:
    (index of the print, anchor)."""
    row, spare = np.arange(len(prints)), np.full(len(prints), reach)
    anchor, shift = np.zeros(len(prints), dtype=np.int64), 0
    for code in covering(reach):
        bits = prints >> shift & ((1 << code.width) - 1)
        syndrome = code.syndromes(bits)[row]
        count = code.within[syndrome, spare]
        nth = np.arange(count.sum()) - np.repeat(count.cumsum() - count, count)
        at = np.repeat(code.start[syndrome], count) + nth
        row, spare = np.repeat(row, count), np.repeat(spare, count) - code.excess[at]
        anchor = np.repeat(anchor, count) | (bits[row] ^ code.errors[at]) << shift
        shift += code.width
    return row, anchor


def at_anchors(prints: DataFrame, reach: int, name: str) -> DataFrame:
    """Replicate distinct fingerprints to their anchors: ``(anchor, <name>)``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(0).to_numpy()
            for at in range(0, len(values), 2048):
                part = values[at:at + 2048]
                row, anchor = anchors_of(part, reach)
                yield pa.RecordBatch.from_arrays([pa.array(anchor), pa.array(part[row])],
                                                 ["anchor", name])

    return prints.select("fingerprint").mapInArrow(run, f"anchor long, {name} long")


def links(prints: DataFrame, distance: int) -> DataFrame:
    """Every pair ``(a, b)`` of distinct fingerprints, a < b, that differ in at
    most ``distance`` bits, once."""
    visitors, homes = at_anchors(prints, distance, "a"), at_anchors(prints, 0, "b")
    near = (F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance)
    return visitors.join(homes.hint("shuffle_hash"), "anchor").where(near).select("a", "b")


def near_duplicates(docs: DataFrame, words: int = 3, distance: int = 2) -> DataFrame:
    """``(doc_id, text_hash, fingerprint, component_id, group)`` for every row.

    ``component_id`` is the smallest doc_id that can be reached over links
    between fingerprints, the row's own included; ``group`` names the same
    group by its smallest fingerprint.  A null text counts as empty; texts
    without words have fingerprint 0 and are linked like all others.  A null
    doc_id never names a group, so ``component_id`` is null only where a group
    has no id at all.  Rows that repeat are all returned.
    """
    shared_dir(docs.sparkSession)
    prints = fingerprints(docs, words).checkpoint(eager=True)
    firsts = (prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
              .checkpoint(eager=True))
    pairs = links(firsts, distance).checkpoint(eager=True)
    ends = pairs.select(F.col("a").alias("fingerprint"), F.col("a").alias("via")).unionByName(
        pairs.select(F.col("b").alias("fingerprint"), F.col("a").alias("via")))
    clusters = connected_components(ends.select("fingerprint"), ends, "fingerprint", "via")
    members = clusters.select("fingerprint", "cluster_id").join(firsts, "fingerprint")
    smallest = members.groupBy("cluster_id").agg(F.min("first_id").alias("smallest"))
    linked = members.join(smallest, "cluster_id").select("fingerprint", "cluster_id", "smallest")
    named = (firsts.join(linked, "fingerprint", "left")
             .select("fingerprint", F.coalesce("smallest", "first_id").alias("component_id"),
                     F.coalesce("cluster_id", "fingerprint").alias("group")))
    return prints.join(named, "fingerprint").select("doc_id", "text_hash", "fingerprint",
                                                    "component_id", "group")


def first_of_each_group(docs: DataFrame, words: int = 3, distance: int = 2) -> DataFrame:
    """The rows of ``docs`` with one document left of each group of near
    copies: that with the smallest doc_id.  Null ids come last, and among rows
    that share an id the text with the smallest hash stays."""
    keys = ["__unnamed", "__id", "__text"]
    first = (near_duplicates(docs, words, distance).groupBy("group")
             .agg(F.min(F.struct(F.col("doc_id").isNull().alias("__unnamed"),
                                 F.coalesce("doc_id", F.lit(0)).alias("__id"),
                                 F.col("text_hash").alias("__text"))).alias("first"))
             .select("first.*"))
    tagged = docs.withColumns({"__unnamed": F.col("doc_id").isNull(),
                               "__id": F.coalesce(F.col("doc_id").cast("long"), F.lit(0)),
                               "__text": text_hash()})
    return tagged.join(first, keys, "left_semi").dropDuplicates(keys).drop(*keys)
