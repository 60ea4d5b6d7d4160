"""Connected components of records linked through shared keys (emails, phones).

Records and keys form a bipartite graph. Each record starts labelled with its own
id; every round, each key takes the smallest label among its records and each record
the smallest label among its keys, then records jump to their label's label. The
labels settle on the smallest id of each component after a number of rounds that
grows with the logarithm of its diameter, not with its size.

Every round is a few aggregations and equi-joins: keys shared by a huge number of
records are reduced partially before the shuffle, and adaptive execution splits a
skewed join partition. Each round's labels are checkpointed, so the plan never grows
with the number of rounds and a lost executor only repeats the current round.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.session import shared_dir


def connected_components(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Label each node with the smallest node id of its component.

    ``nodes`` has a column ``node``; ``links`` has ``node`` and ``link_key`` (one row
    per record and shared value; NULL keys are ignored). Returns ``node``, ``component``.
    """
    spark = nodes.sparkSession
    shared_dir(spark)  # makes sure a checkpoint directory is set
    links = links.filter(F.col("link_key").isNotNull()).select("node", "link_key").distinct()
    links = links.persist(StorageLevel.MEMORY_AND_DISK)
    labels = nodes.select("node", F.col("node").alias("label")).distinct().checkpoint()
    try:
        while True:
            key_labels = (
                links.join(labels, "node")
                .groupBy("link_key")
                .agg(F.min("label").alias("key_label"))
            )
            offered = (
                links.join(key_labels, "link_key")
                .groupBy("node")
                .agg(F.min("key_label").alias("offered"))
            )
            stepped = labels.join(offered, "node", "left").select(
                "node",
                F.least("label", F.coalesce("offered", "label")).alias("label"),
                (F.coalesce(F.col("offered"), F.col("label")) < F.col("label")).alias("_moved"),
            )
            parents = stepped.select(F.col("node").alias("_parent"), F.col("label").alias("_parent_label"))
            jumped = stepped.join(parents, stepped["label"] == parents["_parent"], "left").select(
                "node",
                F.least("label", F.coalesce("_parent_label", "label")).alias("label"),
                (F.col("_moved") | (F.coalesce(F.col("_parent_label"), F.col("label")) < F.col("label"))).alias("_moved"),
            ).checkpoint()
            moved = jumped.agg(F.count_if("_moved").alias("n")).first()["n"]
            labels = jumped.select("node", "label")
            if moved == 0:
                break
    finally:
        links.unpersist()
    return labels.select("node", F.col("label").alias("component"))
