"""Best-fit packing of documents into training sequences of fixed capacity.

Documents become token ids closed by an end id; only a document longer than
the capacity is cut.  Pieces above one third of the capacity are paired by
greedy matching (the longest with the longest that still fits, at most two per
sequence); smaller pieces then go, longest first, into the smallest gap that
holds them.

Only lengths matter for that, and there are at most ``capacity`` different
ones, so the plan is made on the count of pieces per length: a table of runs
("the next n pieces of this length go to sequences s, s+1, ..., q in each at
this offset") whose size depends on the capacity and not on the corpus.  Every
piece finds its run by its rank among all pieces ordered by length.  The
packing is that of one best-fit pass over the whole corpus, while no task
holds more than its share of the pieces.

Null texts count as empty: they become a piece with only the end id.  Equal
rows are packed as often as they occur.  An empty table gives an empty result.
"""

from __future__ import annotations

import bisect
import os
import string
import zlib
from collections import defaultdict
from collections.abc import Iterator
from unicodedata import is_normalized

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesflow.llm.common import WordCache, slabs, texts_of
from salesflow.operators.ranking import global_rank
from salesflow.session import shared_dir

PIECES = ("doc_id long, piece int, start long, length long, ids_crc32 long, ids binary")
ID_BYTES = 4


class WordEncoder:
    """Encodes words to little-endian 32-bit ids with a tokenizer that lower-cases,
    splits at white space and drops it, so that a text's ids are those of its words.

    Most words are letters with some punctuation behind.  Their letters take a
    short way through the tokenizer's model, many in one call: each ends with a
    piece marked as a word's end.  All other words go through every step.
    """

    def __init__(self, tokenizer_file: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer, pre_tokenizers

        self.full, self.plain = (Tokenizer.from_file(tokenizer_file) for _ in range(2))
        self.plain.normalizer = None
        self.plain.pre_tokenizer = pre_tokenizers.Sequence([
            pre_tokenizers.WhitespaceSplit(),
            pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
        vocabulary = self.full.get_vocab()
        self.last = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self.last[[i for piece, i in vocabulary.items() if piece.endswith("</w>")]] = True
        self.letters = WordCache(self._encode_letters, 600_000)
        self.words = WordCache(self._encode, 900_000)

    def _encode(self, words: list[str]) -> Iterator[bytes]:
        parts = []
        for word in words:
            core = word.rstrip(string.punctuation)
            low = core.lower()
            # A sigma's lower case depends on its place; a dotted I becomes two characters.
            simple = low.isalpha() and core.isalpha() and "\u03a3" not in core and (
                low.isascii() or is_normalized("NFC", low))
            parts.append((low, word[len(core):]) if simple else ("", word))
        low = self.letters.learn(core for core, _ in parts)
        rest = list({tail for _, tail in parts})
        found = self.full.encode_batch_fast(rest, add_special_tokens=False)
        rest = {r: np.array(f.ids, "<u4").tobytes() for r, f in zip(rest, found, strict=True)}
        return (low[core] + rest[tail] for core, tail in parts)

    def _encode_letters(self, words: list[str]) -> Iterator[bytes]:
        for at in range(0, len(words), 256):
            part = words[at:at + 256]
            ids = np.array(self.plain.encode(" ".join(part), add_special_tokens=False).ids, "<u4")
            ends = iter((np.flatnonzero(self.last[ids]) + 1).tolist())
            start = 0
            for word in part:
                end = next(ends) if word else start
                yield ids[start:end].tobytes()
                start = end


def token_pieces(docs: DataFrame, tokenizer_file: str, capacity: int = 4096, end_id: int = 1,
                 keep_ids: bool = False) -> DataFrame:
    """One row per piece of a document: its place in the document, its length,
    the checksum of its ids and, with ``keep_ids``, the ids as little-endian
    32-bit integers."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words_of, end = WordEncoder(tokenizer_file).words, np.array([end_id], "<u4").tobytes()
        for batch in slabs(batches):
            texts = [t.replace("\n", " ").split(" ") for t in texts_of(batch)]
            known = words_of.learn(w for words in texts for w in words)
            rows = []
            for doc_id, words in zip(batch.column("doc_id").to_pylist(), texts, strict=True):
                ids = b"".join([*map(known.__getitem__, words), end])
                for piece, at in enumerate(range(0, len(ids), capacity * ID_BYTES)):
                    own = ids[at:at + capacity * ID_BYTES]
                    rows.append((doc_id, piece, at // ID_BYTES, len(own) // ID_BYTES,
                                 zlib.crc32(own), own if keep_ids else None))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), kinds, strict=True)],
                names)

    names = ["doc_id", "piece", "start", "length", "ids_crc32", "ids"]
    kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
    out = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, PIECES)
    return out if keep_ids else out.drop("ids")


def plan_runs(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Place ``counts[length]`` pieces of each length: rows of (length, first
    rank within the length, pieces per sequence, first sequence, offset)."""
    left = {s: n for s, n in counts.items() if n}
    if left and not 0 < min(left) <= max(left) <= capacity:
        raise ValueError(f"piece lengths must lie between 1 and {capacity}")
    rank: dict[int, int] = defaultdict(int)
    runs: list[tuple[int, int, int, int, int]] = []
    gaps: dict[int, list[tuple[int, int]]] = defaultdict(list)  # gap: (first sequence, count)
    free: list[int] = []  # the gaps that occur, ascending
    sequences = 0

    def place(size: int, each: int, first: int, count: int, gap: int) -> None:
        runs.append((size, rank[size], each, first, capacity - gap))
        rank[size] += each * count
        left[size] -= each * count

    def leave(gap: int, first: int, count: int) -> None:
        if gap and count:
            if not gaps[gap]:
                bisect.insort(free, gap)
            gaps[gap].append((first, count))

    large = sorted(s for s in left if 3 * s > capacity)
    while large:
        a = large[-1]
        at = bisect.bisect_right(large, capacity - a) - 1
        b = large[at] if at >= 0 else 0
        if b == a and left[a] == 1:
            at -= 1
            b = large[at] if at >= 0 else 0
        count = left[a] if not b else left[a] // 2 if b == a else min(left[a], left[b])
        if b == a:
            place(a, 2, sequences, count, capacity)
        else:
            place(a, 1, sequences, count, capacity)
            if b:
                place(b, 1, sequences, count, capacity - a)
        leave(capacity - a - b, sequences, count)
        sequences += count
        large = [s for s in large if left[s]]
    for size in sorted((s for s in left if left[s]), reverse=True):
        while n := left[size]:
            at = bisect.bisect_left(free, size)
            if at == len(free):
                new = -(-n // (capacity // size))
                leave(capacity, sequences, new)
                sequences += new
                continue
            gap = free[at]
            first, count = gaps[gap].pop()
            if not gaps[gap]:
                free.pop(at)
            each = gap // size
            full = min(count, n // each)
            if full:
                place(size, each, first, full, gap)
                leave(gap - each * size, first, full)
            if full < count and left[size]:
                rest = left[size]
                if rest < each:
                    place(size, rest, first + full, 1, gap)
                    leave(gap - rest * size, first + full, 1)
                    full += 1
            leave(gap, first + full, count - full)
    return np.array(runs, dtype=np.int64).reshape(-1, 5)


def pack(pieces: DataFrame, capacity: int = 4096) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length``."""
    shared_dir(pieces.sparkSession)
    pieces = pieces.checkpoint(eager=True)  # ranking reads them twice
    counts = {r["length"]: r["n"] for r in
              pieces.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()}
    runs = plan_runs(counts, capacity)
    sizes = sorted(counts)
    first = dict(zip(sizes, np.cumsum([0, *(counts[s] for s in sizes)]).tolist(), strict=False))
    starts = np.array([first[s] for s in runs[:, 0]], dtype=np.int64) + runs[:, 1]
    order = np.argsort(starts)
    starts, runs = starts[order], runs[order]

    @F.pandas_udf("sequence_id long, offset long")
    def where(rank: pd.Series) -> pd.DataFrame:
        at = rank.to_numpy(dtype=np.int64) - 1
        run = np.searchsorted(starts, at, side="right") - 1
        size, _, each, sequence, offset = runs[run].T
        nth = at - starts[run]
        return pd.DataFrame({"sequence_id": sequence + nth // each,
                             "offset": offset + nth % each * size})

    ties = [c for c in ("doc_id", "piece") if c in pieces.columns]
    ranked = global_rank(pieces, ["length", *ties], "__rank")
    return (ranked.withColumn("__at", where("__rank"))
            .select(*pieces.columns, "__at.sequence_id", "__at.offset"))


def token_sequences(packed: DataFrame) -> DataFrame:
    """The finished sequences of packed pieces that kept their ids:
    ``(sequence_id, length, doc_ids, ids)`` with the ids in packing order."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return (packed.groupBy("sequence_id")
            .agg(F.sum("length").alias("length"), parts.alias("__parts"))
            .select("sequence_id", "length", F.col("__parts.doc_id").alias("doc_ids"),
                    F.aggregate("__parts", F.lit(b""), lambda a, p: F.concat(a, p["ids"]))
                    .alias("ids")))
