"""Exact top-k search by inner product over a pivot-distance index.

Vectors are keyed by their nearest pivot and cut into annuli by their distance
from it.  A query at distance D from a pivot is at least max(D - outer,
inner - D) away from everything in an annulus (triangle inequality), and since
2 q.x = |q|^2 + |x|^2 - |q - x|^2, that bounds every score in the annulus from
above.  Each query visits annuli in the order of that bound, a growing number
at a time, and leaves out all whose bound lies below its k-th score so far.
The result is exact: an annulus is only skipped when nothing in it can enter.

Pivots come from a bounded sample; the table of annuli has at most pivots x
rings rows and is the only thing every task gets.  Vectors lie in blocks of
bounded size, a large annulus having many.  Queries travel to the annuli they
visit, once for each part of so many blocks, so that a large annulus is shared
by many tasks; a whole group of queries is scored by one matrix product.

Vectors that are null, empty or hold null or non-finite components take no
part, nor do rows without an id.  Shorter vectors count as ending in zeros.  If
an id repeats, its smallest vector counts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesflow.session import shared_dir

STEPS = (1, 8)  # annuli visited in the first rounds; the last round has the rest


def scaled(vectors: DataFrame, scale: int, vec_id: str, vector: str) -> DataFrame:
    """``(vec_id, v)`` with v = floor(scale * component), one row per id."""
    ok = (F.col(vec_id).isNotNull() & (F.size(vector) > 0)
          & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x)
                     & (F.abs(x) < float("inf"))))
    v = F.transform(vector, lambda x: F.floor(F.lit(scale) * x.cast("double")).cast("long"))
    return (vectors.where(ok).select(F.col(vec_id).cast("long").alias("vec_id"), v.alias("v"))
            .groupBy("vec_id").agg(F.min("v").alias("v")))


def matrix(column: pa.Array, width: int) -> np.ndarray:
    """Rows of an Arrow list column as a matrix, padded with zeros."""
    sizes = np.diff(column.offsets.to_numpy())
    flat = column.flatten().to_numpy(zero_copy_only=False)
    if (sizes == width).all():
        return flat.reshape(len(sizes), width)
    out = np.zeros((len(sizes), width), dtype=flat.dtype)
    out[np.arange(width) < sizes[:, None]] = flat
    return out


def choose_pivots(sample: np.ndarray, count: int) -> np.ndarray:
    """Spread pivots: each is the sampled vector farthest from those before."""
    chosen, far = [0], np.full(len(sample), np.inf)
    while len(chosen) < min(count, len(sample)):
        far = np.minimum(far, np.linalg.norm(sample - sample[chosen[-1]], axis=1))
        if not far.max():
            break
        chosen.append(int(far.argmax()))
    return sample[chosen]


def exact_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """a @ b.T in whole numbers; by floating point where that is exact."""
    most = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1]
    if most < 2 ** 24:
        return (a.astype(np.float32) @ b.T.astype(np.float32)).astype(np.int64)
    if most < 2 ** 53:
        return (a.astype(np.float64) @ b.T.astype(np.float64)).astype(np.int64)
    return a.astype(np.int64) @ b.T.astype(np.int64)


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 20, scale: int = 64,
          vec_id: str = "vec_id", vector: str = "embedding", pivots: int = 32, rings: int = 8,
          sample: int = 4000, block_rows: int = 2048, part_blocks: int = 32) -> DataFrame:
    """The ``k`` highest scores of every query among all ``vectors`` but its
    own id: ``(query_id, rank, vec_id, score)``, ties to the smaller vec_id."""
    shared_dir(vectors.sparkSession)
    data = scaled(vectors, scale, vec_id, vector).checkpoint(eager=True)
    asked = scaled(queries, scale, vec_id, vector).withColumnRenamed("vec_id", "query_id")
    empty = data.sparkSession.createDataFrame(
        [], "query_id long, rank int, vec_id long, score long")
    width = data.agg(F.max(F.size("v"))).first()[0]
    if not width:
        return empty
    picked = data.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample).select("v").toArrow()
    seen = matrix(picked.column("v").combine_chunks(), width).astype(float)
    centres = choose_pivots(seen, pivots)
    reach = min(np.linalg.norm(seen - c, axis=1).max() for c in centres) or 1.0

    def distances(rows: np.ndarray) -> np.ndarray:
        return np.stack([np.linalg.norm(rows - c, axis=1) for c in centres], axis=1)

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = matrix(batch.column("v"), width).astype(float)
            away = distances(rows)
            pivot, near = away.argmin(axis=1), away.min(axis=1)
            ring = np.minimum(near / reach * rings, rings - 1).astype(int)
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), batch.column("v"), pa.array(pivot * rings + ring,
                                                                     pa.int32()),
                 pa.array(near), pa.array((rows ** 2).sum(axis=1))],
                ["vec_id", "v", "annulus", "distance", "norm2"])

    index = data.mapInArrow(keyed, "vec_id long, v array<long>, annulus int, distance double, "
                                   "norm2 double").checkpoint(eager=True)
    table = np.array([tuple(r) for r in index.groupBy("annulus").agg(
        F.min("distance"), F.max("distance"), F.max("norm2"), F.count(F.lit(1))).collect()])
    annuli, inner, outer, norm2, sizes = table.T
    pivot_of = annuli.astype(int) // rings
    blocks = F.create_map(*[F.lit(int(x)) for a, n in zip(annuli, sizes, strict=True)
                            for x in (a, -(-n // block_rows))])[F.col("annulus")]
    last_part = F.floor((blocks - 1) / part_blocks).cast("int")
    stored = (index.withColumn("block", F.pmod(F.xxhash64("vec_id"), blocks))
              .groupBy("annulus", "block")
              .agg(F.collect_list("vec_id").alias("ids"), F.flatten(F.collect_list(
                  F.concat("v", F.array_repeat(F.lit(0).cast("long"), width - F.size("v")))))
                   .alias("vs"))
              .withColumn("part", F.floor(F.col("block") / part_blocks).cast("int"))
              .drop("block").checkpoint(eager=True))

    def visits(first: int, last: int):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = matrix(batch.column("v"), width)
                away = distances(rows.astype(float))[:, pivot_of]
                gap = np.maximum(0, np.maximum(away - outer, inner - away))
                own = (rows.astype(float) ** 2).sum(axis=1)[:, None]
                bound = (own + norm2 - gap ** 2) / 2 + 1e-6 * (1 + own + norm2)
                place = bound.argsort(axis=1)[:, ::-1].argsort(axis=1)
                floor = batch.column("kth").to_numpy(zero_copy_only=False)
                goes = (place >= first) & (place < last) & ~(bound < floor[:, None])
                ids = batch.column("query_id").to_numpy()
                for at in np.flatnonzero(goes.any(axis=0)):
                    who = goes[:, at]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([int(annuli[at])], pa.int32()), pa.array([ids[who]]),
                         pa.array([rows[who].ravel()])], ["annulus", "query_ids", "qs"])
        return run

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for qi, qs, vi, vs in zip(*(batch.column(c) for c in ("query_ids", "qs", "ids", "vs")),
                                      strict=True):
                qi, vi = qi.values.to_numpy(), vi.values.to_numpy()
                order = vi.argsort()
                vi, vs = vi[order], vs.values.to_numpy().reshape(-1, width)[order]
                score = exact_products(qs.values.to_numpy().reshape(-1, width), vs)
                # The smallest number of all is its own negative and would sort first.
                score[qi[:, None] == vi] = np.iinfo(np.int64).min + 1
                best = (-score).argsort(axis=1, kind="stable")[:, :k]
                found = np.take_along_axis(score, best, axis=1)
                real = (vi[best] != qi[:, None]).ravel()
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(qi, best.shape[1])[real]), pa.array(vi[best].ravel()[real]),
                     pa.array(found.ravel()[real])], ["query_id", "vec_id", "score"])

    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    best, state, first = None, asked.withColumn("kth", F.lit(float("nan"))), 0
    for last in (*STEPS, len(annuli)):
        last = min(first + last, len(annuli))
        going = state.select("query_id", "v", "kth").mapInArrow(
            visits(first, last), "annulus int, query_ids array<long>, qs array<long>")
        going = going.withColumn("part", F.explode(F.sequence(F.lit(0), last_part)))
        found = (going.join(stored, ["annulus", "part"]).select("query_ids", "qs", "ids", "vs")
                 .mapInArrow(scored, "query_id long, vec_id long, score long"))
        best = found if best is None else best.unionByName(found)
        best = (best.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k)
                .select("query_id", "vec_id", "score", "rank").checkpoint(eager=True))
        if last == len(annuli):
            break
        worst = best.where(F.col("rank") == k).select("query_id", F.col("score").alias("kth"))
        state = asked.join(worst, "query_id", "left").withColumn(
            "kth", F.coalesce(F.col("kth").cast("double"), F.lit(float("nan"))))
        best, first = best.drop("rank"), last
    return best.select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score")
