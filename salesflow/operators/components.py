"""Connected components of a user-identity graph.

Users are linked through shared identities (e-mail, postal address).  Labels
start as each user's own id; every round, each identity takes the smallest
label of its users and each user the smallest label of its identities.  A
round is two joins and two partially aggregated group-bys, so a popular
identity is reduced map-side before its shuffle; a pointer-jumping step then
lets each user take the label of the user its label names.  The labels are
checkpointed every round to cut the lineage, and rounds run until no label
changes.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesflow.operators.facts import spread
from salesflow.session import shared_dir

log = logging.getLogger(__name__)


def connected_components(nodes: DataFrame, edges: DataFrame, node: str = "user_id",
                         via: str = "ident") -> DataFrame:
    """``(node, cluster_id, cluster_size)`` for every node; ``cluster_id`` is
    the smallest node id of its component."""
    shared_dir(nodes.sparkSession)
    edges = edges.select(node, via).distinct().checkpoint(eager=True)
    labels = nodes.select(node).distinct().withColumn("label", F.col(node)).checkpoint(eager=True)
    rounds = 0
    while True:
        rounds += 1
        via_min = (edges.join(labels, node).groupBy(via).agg(F.min("label").alias("via_label")))
        offered = (spread(edges, via).join(via_min, via).groupBy(node)
                   .agg(F.min("via_label").alias("offered")))
        step = labels.join(offered, node, "left").select(
            node, "label", F.least("label", F.coalesce("offered", "label")).alias("next"))
        # Pointer jumping: also take the label of the node the new label names,
        # which halves the remaining distance on long chains every round.
        hop = step.select(F.col(node).alias("next"), F.col("label").alias("hop"))
        new = (step.join(hop, "next", "left")
               .select(node, F.least("next", F.coalesce("hop", "next")).alias("label"),
                       (F.least("next", F.coalesce("hop", "next")) < F.col("label"))
                       .alias("changed"))
               .checkpoint(eager=True))
        changed = new.where(F.col("changed")).limit(1).count()
        labels = new.drop("changed")
        if changed == 0:
            break
    log.info("connected components converged after %d rounds", rounds)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes, "label").select(node, F.col("label").alias("cluster_id"),
                                              "cluster_size")
