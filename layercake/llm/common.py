"""Helpers shared by the corpus operators: durable intermediate results and link clustering."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def use_checkpoint_folder(spark: SparkSession) -> None:
    """Make sure that checkpoints go to the folder the cluster names; else below the warehouse."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        folder = sc.getConf().get("spark.checkpoint.dir", None)
        sc.setCheckpointDir(folder or spark.conf.get("spark.sql.warehouse.dir") + "/_checkpoints")


def materialize(df: DataFrame) -> DataFrame:
    """Write df once to the shared checkpoint folder, so that lost executors cost no rerun."""
    use_checkpoint_folder(df.sparkSession)
    return df.checkpoint()


def broadcast_if_small(df: DataFrame, rows: int = 50_000) -> DataFrame:
    """Mark a materialized table of short rows for broadcast if it has at most `rows` rows.

    A larger one is left to Spark, which then shuffles both sides of the join.
    """
    return F.broadcast(df) if df.count() <= rows else df


def spanning_stars(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Reduce links a[i]-b[i] to one link from each node to the smallest node of its component."""
    ids, index = np.unique(np.concatenate([a, b]), return_inverse=True)
    i, j = index[: len(a)], index[len(a) :]
    label = np.arange(len(ids))
    while True:
        low = np.minimum(label[i], label[j])
        new = label.copy()
        np.minimum.at(new, i, low)
        np.minimum.at(new, j, low)
        new = new[new]
        if np.array_equal(new, label):
            break
        label = new
    other = label != np.arange(len(ids))
    return ids[other], ids[label[other]]


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each linked node.

    Takes two long columns (any names), one row per link, in any direction and with repeats;
    rows with a null end are ignored. Returns (node, root) for every node that is linked to a
    smaller one; a node that is absent is its own root. Alternates two steps, "link my larger
    neighbours to my smallest one" and "link my smaller neighbours to the smallest", until the
    links form stars. Both are joins and grouped minima, so no neighbour list is ever gathered.
    """
    ends = links.toDF("a", "b")
    stars = materialize(
        ends.where("a <> b")
        .select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root"))
        .distinct()
    )
    state = None
    while True:
        digest = stars.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "root"))).first()
        if digest == state or not digest[0]:
            return stars
        state = digest
        ends = stars.union(stars.select("root", "node")).toDF("end", "other")
        lowest = ends.groupBy("end").agg(F.least("end", F.min("other")).alias("low"))
        up = stars.join(lowest, stars.root == lowest.end).select("node", F.col("low").alias("root"))
        least = up.groupBy("node").agg(F.min("root").alias("least"))
        down = up.join(least, "node").where("root <> least").select("root", "least")
        stars = materialize(down.union(least).toDF("node", "root").distinct())
