"""Mixing sources of text to target weights.

The words of each source are laid end to end and cut into blocks of fixed
length.  The mix is a row of slots, each of which takes one block, divided into
shards.  How many slots of a shard each source gets is a multinomial draw given
the sources' totals: all slots are dealt to the shards by one pseudorandom
permutation, so every source ends exactly on its target while single shards
vary as independent draws would.  A source's slots are then numbered through
all shards and mapped to its blocks by a pseudorandom permutation of their
numbers; when all blocks are used once, the next round begins.  The last slot
takes only the words still missing.

Everything is a Spark expression, and the result depends on the seed and the
rows alone.  Documents are laid out by ranges and joined by block, so a source
with most of the rows is spread over all tasks.  The list of sources, one row
each, is the only thing that is ordered in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesflow.operators.ranking import running_total
from salesflow.session import shared_dir

WORD = r"[^\x20\x09-\x0D]+"
SHUFFLE_ROUNDS = 24
SLOTS_AT_ONCE = 65_536


def permuted(number: Column, count: Column, *salt: Column) -> Column:
    """Where a pseudorandom permutation of 0..count-1 sends ``number``.

    Every round pairs the numbers at random and swaps some of the pairs, which
    keeps the map one to one for any ``count``.
    """
    size = F.greatest(count.cast("long"), F.lit(1).cast("long"))

    def swap(at: Column, turn: Column) -> Column:
        partner = F.pmod(F.pmod(F.xxhash64(turn, *salt), size) - at, size)
        chosen = F.xxhash64(F.greatest(at, partner), turn, *salt).bitwiseAND(F.lit(1)) == 1
        return F.when(chosen, partner).otherwise(at)

    return F.aggregate(F.sequence(F.lit(1), F.lit(SHUFFLE_ROUNDS)), number.cast("long"), swap)


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float,
                   repeats: int) -> DataFrame:
    """``(key, source_size, target)`` for each source of ``(key, size)`` rows.

    The sources, in the order of their keys, weigh ``weights`` in turn and share
    ``share`` of all words by weight.  No target exceeds ``repeats`` times its
    source; what is left over goes to the other sources by weight.
    """
    order = Window.orderBy("key")
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    sources = (sizes.groupBy("key").agg(F.sum("size").alias("source_size"))
               .withColumn("weight", F.get(cycle, (F.row_number().over(order) - 1) % len(weights)))
               .withColumn("most", F.col("source_size") * F.lit(repeats)))
    # With a level of words per unit of weight, a source gets weight x level, but
    # at most ``most``.  Filling the sources in the order in which they reach
    # their most, the level rises up to the right one and falls after it.
    fill = Window.orderBy(F.col("most") / F.col("weight"), "key")
    everyone = Window.partitionBy(F.lit(0))
    full = F.coalesce(F.sum("most").over(fill.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    open_weight = F.sum("weight").over(fill.rowsBetween(0, Window.unboundedFollowing))
    words = F.sum("source_size").over(everyone) * F.lit(float(share))
    return (sources.withColumn("level", (words - full) / open_weight)
            .withColumn("level", F.max("level").over(everyone))
            .select("key", "source_size",
                    F.least(F.col("weight") * F.col("level"), F.col("most").cast("double"))
                    .alias("target")))


def with_slots(sources: DataFrame, block: int) -> DataFrame:
    """Sources with their number of ``blocks``, the whole ``rounds`` through all
    blocks, the words of the ``rest`` and the number of ``slots``."""
    size = F.greatest("source_size", F.lit(1))
    return (sources.withColumn("words", F.round("target").cast("long"))
            .withColumn("blocks", F.ceil(F.col("source_size") / block))
            .withColumn("rounds", F.floor(F.col("words") / size))
            .withColumn("rest", F.col("words") - F.col("rounds") * F.col("source_size"))
            .withColumn("slots", F.col("rounds") * F.col("blocks") + F.ceil(F.col("rest") / block)))


def draw_counts(sources: DataFrame, shard_slots: int, seed: int) -> DataFrame:
    """``(key, shard, n)``: the slots of each shard that each source gets."""
    after = Window.orderBy("key").rowsBetween(Window.unboundedPreceding, -1)
    ranges = sources.select("key", "slots",
                            F.coalesce(F.sum("slots").over(after), F.lit(0)).alias("first"),
                            F.sum("slots").over(Window.partitionBy(F.lit(0))).alias("all"))
    step = F.lit(SLOTS_AT_ONCE)
    tasks = int(sources.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    parts = (ranges.where("slots > 0")
             .withColumn("at", F.explode(F.expr(f"sequence(0, slots - 1, {SLOTS_AT_ONCE})")))
             .repartition(tasks, "key", "at"))
    place = permuted(F.col("first") + F.col("slot"), F.col("all"), F.lit(seed))
    return (parts.withColumn("slot", F.explode(F.sequence(
                F.col("at"), F.least(F.col("at") + step, F.col("slots")) - 1)))
            .select("key", F.floor(place / shard_slots).alias("shard"))
            .groupBy("key", "shard").agg(F.count(F.lit(1)).alias("n")))


def drawn_blocks(sources: DataFrame, block: int, shard_slots: int, seed: int) -> DataFrame:
    """``(key, block, shard, slot, words)``: the block that each slot takes, and
    how many of its words.  ``slot`` counts a source's slots through all shards."""
    earlier = Window.partitionBy("key").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    # A count is a short row that turns into many slots, so counts are spread by number.
    tasks = int(sources.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counts = draw_counts(sources, shard_slots, seed).withColumn(
        "from", F.coalesce(F.sum("n").over(earlier), F.lit(0))).repartition(tasks, "key", "shard")
    slots = (counts.select("key", "shard", F.explode(F.sequence(
                 F.col("from"), F.col("from") + F.col("n") - 1)).alias("slot"))
             .join(sources, "key")
             .withColumn("round", F.floor(F.col("slot") / F.col("blocks")))
             .withColumn("nth", F.col("slot") - F.col("round") * F.col("blocks")))
    # A shorter last block stays last in every round, so that all slots before it are full.
    whole = F.floor(F.col("source_size") / block)
    number = F.when(F.col("nth") < whole, permuted(F.col("nth"), whole, F.lit(seed), F.col("key"),
                                                   F.col("round"))).otherwise(F.col("nth"))
    missing = F.least(F.lit(block), F.col("rest") - F.col("nth") * block)
    return slots.select("key", number.alias("block"), "shard", "slot",
                        F.when(F.col("round") < F.col("rounds"), F.lit(block))
                        .otherwise(missing).alias("words"))


def _passages(docs: DataFrame, weights: Sequence[float], share: float, repeats: int, block: int,
              shard_slots: int, seed: int) -> DataFrame:
    """One row per document, block that it touches and slot that took the block;
    ``length`` is 0 where no slot did."""
    shared_dir(docs.sparkSession)
    # Sources sort by code point behind a common letter, null behind all of them.
    key = F.coalesce(F.concat(F.lit("s"), F.col("source").cast("string")), F.lit("t"))
    size = F.coalesce(F.regexp_count(F.col("text").cast("string"), F.lit(WORD)), F.lit(0))
    sizes = docs.select("doc_id", "source", key.alias("key"), size.cast("long").alias("size")
                        ).checkpoint(eager=True)
    sources = with_slots(source_targets(sizes, weights, share, repeats), block).checkpoint(
        eager=True)
    numbered = sizes.withColumn("row", F.monotonically_increasing_id())
    placed = running_total(numbered, "key", ["doc_id", "size"], "size", "at").join(
        sources.select("key", "source_size", "target"), "key")
    last = F.greatest(F.col("at"), F.col("at") + F.col("size") - 1)
    pieces = placed.withColumn("block", F.explode(F.sequence(
        F.floor(F.col("at") / block), F.floor(last / block))))
    blocks = drawn_blocks(sources, block, shard_slots, seed)
    begin = F.greatest(F.col("block") * block, F.col("at"))
    end = F.least(F.col("block") * block + F.coalesce("words", F.lit(0)),
                  F.col("at") + F.col("size"))
    return pieces.join(blocks, ["key", "block"], "left").select(
        "row", "doc_id", "source", "size", "source_size", "target", "shard", "slot",
        (begin - F.col("at")).alias("start"), F.greatest(end - begin, F.lit(0)).alias("length"))


def mix(docs: DataFrame, weights: Sequence[float] = (1, 2, 3), share: float = 1.0,
        repeats: int = 3, block: int = 512, shard_slots: int = 8192, seed: int = 7) -> DataFrame:
    """The mix as ``(shard, slot, source, doc_id, start, length)``: each row is a
    run of ``length`` words of a document, from word ``start`` on.

    A null text has no words, and a null source is a source of its own.
    Documents that repeat count each time; further columns play no part.
    """
    found = _passages(docs, weights, share, repeats, block, shard_slots, seed)
    return found.where("length > 0").select("shard", "slot", "source", "doc_id", "start", "length")


def taken_words(docs: DataFrame, weights: Sequence[float] = (1, 2, 3), share: float = 1.0,
                repeats: int = 3, block: int = 512, shard_slots: int = 8192,
                seed: int = 7) -> DataFrame:
    """``(doc_id, size, source_size, target, taken)`` for every document: its words,
    those of its source, the words that the mix should take from the source, and
    the words that it takes from the document, repeats counted."""
    found = _passages(docs, weights, share, repeats, block, shard_slots, seed)
    return (found.groupBy("row", "doc_id", "size", "source_size", "target")
            .agg(F.sum("length").cast("long").alias("taken")).drop("row"))
