"""The tree of shared beginnings of conversations.

A node stands for a sequence of turns with which at least one conversation
starts; the root has none.  Conversations are sorted by their turns, so that the
members of a node are neighbours.  With the number of turns that each shares with
the one before it, a node of depth d reaches as far as these numbers do not fall
below d.  A sparse table of their minima over runs of 1, 2, 4, ... rows lets every
node search its first and last row for itself.  Sums over members are differences
of running totals.

Equal conversations are first reduced to one row, and the sorted rows are cut into
slices of bounded size.  A slice also sees the rows next to it, which tell which of
its nodes go on outside.  Only those, at most two per slice and depth, are added up
over the slices.

Turns are compared by 128-bit hashes.  Null turns, roles and texts count as empty.
A conversation whose id is null takes no part; one that repeats counts once.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesflow.operators.ranking import range_layout
from salesflow.session import shared_dir

WORD = r"[^\x20\x09-\x0D]+"
IDS_AT_ONCE = 1024
SLICE_TURNS = 500_000
NO_ID = np.iinfo(np.int64).max
#: Odd multipliers for the two halves of a prefix's hash.
MULTIPLIERS = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)
NODE = ("slice long, open boolean, h1 long, h2 long, depth long, conv_id long, parent_h1 long, "
        "parent_h2 long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
        "saved_tokens long, ends_sha256 string")


def turn_keys(turns: Column) -> Column:
    """Two hashes for each turn, one after the other."""
    def pair(turn: Column) -> Column:
        role, text = (F.coalesce(turn[c], F.lit("")) for c in ("role", "text"))
        return F.array(F.xxhash64(role, text), F.xxhash64(F.lit(1), text, role))
    return F.flatten(F.transform(turns, pair))


def turn_words(turns: Column) -> Column:
    return F.transform(turns, lambda t: F.coalesce(
        F.regexp_count(t["text"], F.lit(WORD)), F.lit(0)).cast("long"))


def distinct_conversations(conversations: DataFrame) -> DataFrame:
    """``(keys, words, first_id, n, ids_sha256)``: one row per sequence of turns.

    Ids are gathered in runs of nearby ids and then hashed run by run, so that no
    task holds all ids of a common conversation.
    """
    turns = F.coalesce("turns", F.array())
    runs = (conversations.where(F.col("conv_id").isNotNull())
            .select(F.col("conv_id").cast("long").alias("conv_id"), turn_keys(turns).alias("keys"),
                    turn_words(turns).alias("words"))
            .groupBy(F.xxhash64("keys").alias("h1"), F.xxhash64(F.lit(1), "keys").alias("h2"),
                     F.floor(F.col("conv_id") / IDS_AT_ONCE).alias("run"))
            .agg(F.any_value("keys").alias("keys"), F.any_value("words").alias("words"),
                 F.sort_array(F.collect_set("conv_id")).alias("ids"))
            .repartition("h1", "h2").sortWithinPartitions("h1", "h2", "run")
            .select("h1", "h2", "keys", "words", F.col("ids")[0].alias("first_id"),
                    F.size("ids").alias("n"), F.array_join("ids", ",").alias("ids")))
    kinds = pa.schema({"keys": pa.list_(pa.int64()), "words": pa.list_(pa.int64()),
                       "first_id": pa.int64(), "n": pa.int64(), "ids_sha256": pa.string()})

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name = row = digest = None
        for batch in batches:
            done = []
            for run in batch.to_pylist():
                ids = run.pop("ids").encode()
                if name == (run["h1"], run["h2"]):
                    row["n"] += run["n"]
                    digest.update(b"," + ids)
                    continue
                if row:
                    done.append(row | {"ids_sha256": digest.hexdigest()})
                name, row, digest = (run["h1"], run["h2"]), run, sha256(ids)
            yield pa.RecordBatch.from_pylist(done, kinds)
        if row:
            yield pa.RecordBatch.from_pylist([row | {"ids_sha256": digest.hexdigest()}], kinds)

    return runs.mapInArrow(hashed, "keys array<long>, words array<long>, first_id long, n long, "
                                   "ids_sha256 string")


def slices(rows: DataFrame, partitions: int) -> DataFrame:
    """Rows sorted by ``keys`` and cut into numbered slices, each of which also gets
    the row before it and the row after it, with ``n`` 0."""
    laid = range_layout(rows, ["keys"], partitions).withColumnsRenamed(
        {"__part": "slice", "__pos": "place"})
    edge = F.struct("keys", "words")
    order = Window.orderBy("slice")  # one row per slice
    ends = laid.groupBy("slice").agg(F.min_by(edge, "place").alias("first"),
                                     F.max_by(edge, "place").alias("last"),
                                     F.max("place").alias("end"))
    near = ends.select("slice", F.lag("last").over(order).alias("before"),
                       F.lead("first").over(order).alias("after"), "end")
    edges = [near.where(F.col(side).isNotNull()).select(
        f"{side}.*", F.lit(NO_ID).alias("first_id"), F.lit(0).cast("long").alias("n"),
        F.lit(None).cast("string").alias("ids_sha256"), "slice", place.alias("place"))
        for side, place in (("before", F.lit(-1).cast("long")), ("after", F.col("end") + 1))]
    return laid.unionByName(edges[0]).unionByName(edges[1])


class SparseTable:
    """Minima of ``values`` over every run whose length is a power of two."""

    def __init__(self, values: np.ndarray):
        self.levels, step = [values], 1
        while 2 * step <= len(values):
            last = self.levels[-1]
            self.levels.append(np.minimum(last[:-step], last[step:]))
            step *= 2

    def smallest(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """The minimum of each run from ``first`` to ``last``, both included."""
        out = np.empty(len(first), dtype=np.int64)
        level = np.frexp(last - first + 1)[1] - 1
        for k in np.unique(level):
            at = level == k
            out[at] = np.minimum(self.levels[k][first[at]], self.levels[k][last[at] + 1 - (1 << k)])
        return out

    def reach(self, row: np.ndarray, depth: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The first and last row that share ``depth`` turns with ``row``, if
        ``values`` tells what each row shares with the one before it."""
        left, right = row.copy(), row.copy()
        for k in reversed(range(len(self.levels))):
            step, minima = 1 << k, self.levels[k]
            at = np.flatnonzero(left >= step)
            left[at[minima[left[at] - step + 1] >= depth[at]]] -= step
            at = np.flatnonzero(right + step < len(self.levels[0]))
            right[at[minima[right[at] + 1] >= depth[at]]] += step
        return left, right


def shared_turns(start: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """How many turns each row shares with the one before it; -1 for the first."""
    length = np.diff(start)
    both = np.minimum(length[1:], length[:-1])
    row = np.repeat(np.arange(len(both)), both)
    nth = np.arange(both.sum()) - np.repeat(both.cumsum() - both, both)
    differ = keys[start[1:-1][row] + nth] != keys[start[:-2][row] + nth]
    np.minimum.at(both, row[differ], nth[differ])
    return np.concatenate([[-1], both // 2])


def prefix_hashes(keys: np.ndarray) -> np.ndarray:
    """Two hashes of the first 0, 1, 2, ... turns."""
    sums = np.zeros((len(keys) // 2 + 1, 2), dtype=np.uint64)
    for half, factor in enumerate(MULTIPLIERS):
        powers = np.cumprod(np.full(len(sums) - 1, factor, dtype=np.uint64))
        sums[1:, half] = np.cumsum(keys[half::2].astype(np.uint64) * powers)
    return sums.astype(np.int64)


def slice_nodes(rows: pa.Table) -> pa.Table:
    """The nodes of one slice; the numbers of ``open`` ones cover this slice only."""
    rows = rows.sort_by("place")
    count, own = rows["n"].to_numpy(), rows["n"].to_numpy() > 0
    keys, words = (rows[c].combine_chunks() for c in ("keys", "words"))
    start = np.concatenate([[0], np.cumsum(keys.value_lengths().to_numpy())])
    keys, length = keys.flatten().to_numpy(), np.diff(start) // 2
    shared = shared_turns(start, keys)
    table = SparseTable(shared)
    begin, end = np.flatnonzero(own)[[0, -1]]

    # Each row begins the nodes that are deeper than what it shares with the row before
    # it.  The first row of the slice also stands for those that began before the slice.
    known = shared.copy()
    known[begin] = -1
    fresh = np.where(own, length - known, 0)
    offset = fresh.cumsum() - fresh
    row = np.repeat(np.arange(len(fresh)), fresh)
    depth = np.arange(len(row)) - offset[row] + known[row] + 1
    left, right = table.reach(row, depth)
    is_open = (left < begin) | (right > end)

    # A node's parent is the one listed before it, or one that began in an earlier row.
    parent = np.maximum(np.arange(len(row)) - 1, 0)
    high = np.flatnonzero((depth == known[row] + 1) & (depth > 0))
    first = np.maximum(table.reach(row[high], depth[high] - 1)[0], begin)
    parent[high] = offset[first] + depth[high] - 2 - known[first]

    def members(values: np.ndarray, first: np.ndarray = left) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(np.where(own, values, 0))])
        return sums[right + 1] - sums[first]

    # A node saves its last turn's words for each member but one.  Over a subtree that is
    # what its members say from this turn on, less what its distinct turns say.
    said = np.concatenate([[0], np.cumsum(words.flatten().to_numpy())])
    turn = start // 2
    total = said[turn[1:]] - said[turn[:-1]]
    above = said[turn[row] + np.maximum(depth - 1, 0)] - said[turn[row]]
    new = total - (said[turn[:-1] + np.maximum(shared, 0)] - said[turn[:-1]])
    began = left >= begin
    distinct = np.where(began, total[row] - above + members(new, np.minimum(left + 1, right + 1)),
                        members(new))
    n_convs = members(count)

    name = np.zeros((len(row), 2), dtype=np.int64)
    for r in (begin, end):
        at = np.flatnonzero(is_open & (left <= r) & (r <= right))
        name[at] = prefix_hashes(keys[start[r]:start[r + 1]])[depth[at]]
    conv_id = SparseTable(rows["first_id"].to_numpy()).smallest(left, right)
    closed = ~is_open[parent] | (depth == 0)
    ends = pa.array(row, mask=depth != length[row])
    return pa.table({
        "slice": rows["slice"].take(pa.array(row)), "open": is_open,
        "h1": name[:, 0], "h2": name[:, 1], "depth": depth, "conv_id": conv_id,
        "parent_h1": pa.array(name[parent, 0], mask=closed),
        "parent_h2": pa.array(name[parent, 1], mask=closed),
        "parent_conv_id": pa.array(conv_id[parent], mask=depth == 0), "n_convs": n_convs,
        "n_children": np.bincount(parent[began & (depth > 0)], minlength=len(row)),
        "n_leaves": members(length > np.append(shared[1:], -1)),
        "saved_tokens": members(count * total) - n_convs * above - distinct,
        "ends_sha256": rows["ids_sha256"].take(ends)})


def prefix_tree(conversations: DataFrame) -> DataFrame:
    """One row per node of the tree over ``(conv_id, turns)``, where ``turns`` is an
    array of structs with ``role`` and ``text``.

    ``conv_id`` is the smallest member and ``parent_conv_id`` the parent's; ``n_convs``,
    ``n_children`` and ``n_leaves`` count members, children and childless nodes of the
    subtree; ``saved_tokens`` are the words that need not be read again if shared turns
    are read once; ``ends_sha256`` is the hash of the ids, joined by commas, of those
    conversations that end here.  Without conversations there are no nodes.
    """
    spark = conversations.sparkSession
    shared_dir(spark)
    rows = distinct_conversations(conversations).checkpoint(eager=True)
    turns = rows.agg(F.sum(F.size("words"))).first()[0] or 0
    partitions = max(int(spark.conf.get("spark.sql.shuffle.partitions")), turns // SLICE_TURNS + 1)
    nodes = (slices(rows, partitions).groupBy("slice").applyInArrow(slice_nodes, NODE)
             .checkpoint(eager=True))
    # The smallest members of open nodes, for the slices that need them as parents.
    name = ["h1", "h2", "depth"]
    opened = nodes.where("open")
    smallest = opened.groupBy(*name).agg(F.min("conv_id").alias("top_conv_id"))
    tops = opened.select("slice", *name).distinct().join(smallest, name).select(
        "slice", F.col("h1").alias("parent_h1"), F.col("h2").alias("parent_h2"),
        (F.col("depth") + 1).alias("depth"), "top_conv_id")
    linked = nodes.join(tops, ["slice", "parent_h1", "parent_h2", "depth"], "left").withColumn(
        "parent_conv_id", F.coalesce("top_conv_id", "parent_conv_id"))
    sums = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
    whole = (linked.where("open").groupBy(*name)
             .agg(F.min("conv_id").alias("conv_id"), F.min("parent_conv_id").alias("parent_conv_id"),
                  *[F.sum(c).alias(c) for c in sums], F.max("ends_sha256").alias("ends_sha256")))
    columns = ["conv_id", "depth", "parent_conv_id", *sums, "ends_sha256"]
    return (whole.select(*columns).unionByName(linked.where("NOT open").select(*columns))
            .fillna({"ends_sha256": sha256(b"").hexdigest()}))
