"""A Merkle manifest of a dataset: which rows it holds, with a short proof for every one.

Each row is a leaf, hashed over its fields. The leaves of a tree are ranked by id, and every
run of eight consecutive nodes is hashed into a parent until one node remains. The roots of all
trees are joined to one root in the same way. A node is labelled with the interval of leaf
ranks that it covers. Parents are attached by joins on the interval's bucket at each level, with
a check that the child lies inside; the other intervals of the same parent are its siblings. A
row's siblings on the way up are its proof: they fold its leaf back to the root.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from layercake.llm.common import materialize

FANOUT = 8


def leaf_digest(*fields: Column) -> Column:
    """SHA-256 of a row's fields, in lowercase hex.

    A null field is hashed as `-`, any other as its length in UTF-8 bytes, `:` and its text, so
    no two different rows are hashed over the same bytes.
    """
    texts = [f.cast("string") for f in fields]
    framed = [F.concat(F.octet_length(t).cast("string"), F.lit(":"), t) for t in texts]
    return F.sha2(F.concat(*(F.coalesce(f, F.lit("-")) for f in framed)), 256)


def fold(leaf: Column, steps: Column) -> Column:
    """The root that a leaf leads to with the siblings of its proof."""
    return F.aggregate(
        steps, leaf, lambda digest, s: F.sha2(F.concat(s["before"], digest, s["after"]), 256)
    )


def proof_digest(steps: Column) -> Column:
    """SHA-256 of a proof's siblings, from the leaf upwards and left to right."""
    siblings = F.transform(steps, lambda s: F.concat(s["before"], s["after"]))
    return F.sha2(F.array_join(siblings, ""), 256)


def _rank(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """Add low: each row's rank in its tree, from 0, and of: how many rows its tree has.

    Rows are sorted over all tasks, and each task's rows are numbered from where the earlier
    tasks end. A tree that holds nearly all rows is spread like any other, and so are equal rows.
    """
    placed = materialize(
        rows.withColumn("any", F.rand(7))
        .repartitionByRange("tree", *order, "any")
        .sortWithinPartitions("tree", *order)
        .withColumn("place", F.monotonically_increasing_id())
        .withColumn("task", F.shiftright("place", 33))
        .drop("any")
    )
    runs = placed.groupBy("tree", "task").agg(F.min("place").alias("first"), F.count("*").alias("n"))
    tree = Window.partitionBy("tree")
    earlier = F.sum("n").over(tree.orderBy("task")) - F.col("n")
    runs = runs.select(
        "tree", "task", (earlier - F.col("first")).alias("shift"), F.sum("n").over(tree).alias("of")
    )
    ranked = placed.join(runs, ["tree", "task"]).withColumn("low", F.col("place") + F.col("shift"))
    return ranked.drop("place", "task", "shift")


def _parents(nodes: DataFrame, width: int) -> DataFrame:
    """Hash every run of nodes into its parent, whose interval covers `width` ranks at most.

    Trees of which one node is left have no more parents.
    """
    child = F.struct("low", "high", "digest")
    grouped = (
        nodes.where(F.col("of") > width // FANOUT)
        .groupBy("tree", F.expr(f"low div {width}").alias("bucket"))
        .agg(
            F.min("low").alias("low"),
            F.max("high").alias("high"),
            F.first("of").alias("of"),
            F.array_sort(F.collect_list(child)).alias("children"),
        )
    )
    digests = F.transform("children", lambda c: c["digest"])
    return grouped.withColumn("digest", F.sha2(F.array_join(digests, ""), 256))


def _levels(leaves: DataFrame) -> list[DataFrame]:
    """All nodes above the leaves, level by level; each level is written once."""
    largest = leaves.agg(F.max("of")).first()[0] or 0
    levels, width = [], 1
    while width < largest:
        width *= FANOUT
        levels.append(materialize(_parents(levels[-1] if levels else leaves, width)))
    return levels


def _tops(leaves: DataFrame, levels: list[DataFrame]) -> DataFrame:
    """The node that remains of each tree: (tree, digest)."""
    found = leaves.where("of = 1").select("tree", "digest")
    for number, nodes in enumerate(levels, 1):
        found = found.union(nodes.where(F.col("of") <= FANOUT**number).select("tree", "digest"))
    return found


def _attach(nodes: DataFrame, parents: DataFrame | None, tops: DataFrame, width: int) -> DataFrame:
    """Add to each node the siblings on its way to the root, and the roots.

    `parents` is the next level with its own way up, or None above the last one; `tops` holds
    the way from each tree's last node to the root.
    """
    last = nodes.where(F.col("of") <= width // FANOUT).join(tops, "tree")
    if parents is None:
        return last
    inside = (
        (F.col("n.tree") == F.col("p.tree"))
        & (F.expr(f"n.low div {width}") == F.col("p.bucket"))
        & (F.col("n.low") >= F.col("p.low"))
        & (F.col("n.high") <= F.col("p.high"))
    )
    before = F.filter("p.children", lambda c: c["high"] < F.col("n.low"))
    after = F.filter("p.children", lambda c: c["low"] > F.col("n.high"))
    step = F.struct(
        *(
            F.array_join(F.transform(side, lambda c: c["digest"]), "").alias(name)
            for name, side in (("before", before), ("after", after))
        )
    )
    below = nodes.where(F.col("of") > width // FANOUT).alias("n").join(parents.alias("p"), inside)
    return last.unionByName(
        below.select(
            "n.*", F.concat(F.array(step), "p.steps").alias("steps"), "p.subroot", "p.root"
        )
    )


def _prove(leaves: DataFrame, levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """Add steps, subroot and root to the leaves, from the highest level down."""
    above = None
    for number in range(len(levels), -1, -1):
        nodes = levels[number - 1] if number else leaves
        above = _attach(nodes, above, tops, FANOUT ** (number + 1))
    return above


def build(
    rows: DataFrame, id: str = "doc_id", tree: str = "lang", leaf: str = "leaf", columns: Sequence[str] = ()
) -> DataFrame:
    """The proof of every row: (id, leaf, *columns, subroot, root, steps).

    `leaf` is a column of digests (see `leaf_digest`). Rows are ranked by id within their tree,
    null first; rows that share an id follow by leaf. Rows whose `tree` is null form a tree of
    their own, the first one. `steps` lists the digests before and after the row's own node at
    each level, joined to one text each. `columns` are carried along. Repeated rows are leaves of
    their own. An empty table gives an empty result.
    """
    kept = F.struct(*(F.col(c) for c in dict.fromkeys([id, *columns])))
    # Null sorts before every name, and names by their bytes.
    named = F.coalesce(F.concat(F.lit("="), F.col(tree).cast("string")), F.lit(""))
    slim = rows.select(
        kept.alias("kept"), named.alias("tree"), F.col(id).alias("id"), F.col(leaf).alias("digest")
    )
    leaves = materialize(_rank(slim, ["id", "digest"]).drop("id").withColumn("high", F.col("low")))
    levels = _levels(leaves)
    subroots = _tops(leaves, levels).select(
        F.lit("").alias("tree"), F.col("tree").alias("name"), "digest"
    )
    subroots = materialize(_rank(subroots, ["name"]).withColumn("high", F.col("low")))
    upper = _levels(subroots)
    root = _tops(subroots, upper).select(
        "tree",
        F.array().cast("array<struct<before:string,after:string>>").alias("steps"),
        F.lit("").alias("subroot"),
        F.col("digest").alias("root"),
    )
    tops = _prove(subroots, upper, root).select(
        F.col("name").alias("tree"), "steps", F.col("digest").alias("subroot"), "root"
    )
    proven = _prove(leaves, levels, materialize(tops))
    return proven.select("kept.*", F.col("digest").alias(leaf), "subroot", "root", "steps")
