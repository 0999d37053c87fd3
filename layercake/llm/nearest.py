"""Nearest vectors by inner product, over a tree of k-means clusters.

A vector with one more component, which lifts all vectors to the same length, is near to a query
exactly if their inner product is large. So the vectors are clustered by distance: a sample is
split into a few clusters, these are split again, and so on. Every vector belongs to the leaf it
descends to. A query keeps a priority queue of the clusters met so far and always opens the
nearest one, which gives it the leaves in the order of their promise.

How many leaves a query visits is calibrated: for some queries the true nearest vectors are found
among all rows, and visits are widened until they would have met the wanted share of them.
Leaves of any size are cut into blocks, which are compared with blocks of queries.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from layercake.llm.common import materialize

BLOCK = 1024  # vectors or queries that a comparison holds on one side, on average


@dataclass(frozen=True)
class ClusterTree:
    """Nodes in order of their depth; the root is node 0. A node without children is a leaf."""

    centres: np.ndarray
    children: list[list[int]]
    longest: float  # length of the longest vector

    def lift(self, x: np.ndarray) -> np.ndarray:
        """Add the component that gives every row the length of the longest one."""
        rest = self.longest**2 - (x * x).sum(axis=1, keepdims=True)
        return np.hstack([x, np.sqrt(np.maximum(rest, 0))])

    def leaves(self, x: np.ndarray) -> np.ndarray:
        """The leaf that each row descends to."""
        x, at = self.lift(x), np.zeros(len(x), dtype=np.int64)
        for node, below in enumerate(self.children):
            if below and len(here := np.nonzero(at == node)[0]):
                at[here] = np.array(below)[_nearest_centre(x[here], self.centres[below])]
        return at

    def visits(self, queries: np.ndarray, most: int | None = None) -> list[list[int]]:
        """The first `most` leaves for each query, best bin first."""
        lengths = np.sqrt((queries * queries).sum(axis=1, keepdims=True))
        x = np.hstack([queries / lengths * self.longest, np.zeros((len(queries), 1))])
        away = (self.centres**2).sum(axis=1) - 2 * x @ self.centres.T
        found = []
        for distances in away.tolist():
            queue, order = [(0.0, 0)], []
            while queue and len(order) != most:
                _, node = heapq.heappop(queue)
                for child in self.children[node]:
                    heapq.heappush(queue, (distances[child], child))
                if not self.children[node]:
                    order.append(node)
            found.append(order)
        return found


def _nearest_centre(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((centres**2).sum(axis=1) - 2 * x @ centres.T).argmin(axis=1)


def grow_tree(sample: np.ndarray, longest: float, leaf: float, branches: int = 16) -> ClusterTree:
    """Split the sample by k-means until a cluster holds at most `leaf` of its vectors."""
    tree = ClusterTree(np.zeros((0, 0)), [], longest)
    x, draw = tree.lift(sample), np.random.default_rng(0)
    centres, members = [x.mean(axis=0) if len(x) else np.zeros(x.shape[1])], [np.arange(len(x))]
    while len(tree.children) < len(members):
        node = len(tree.children)
        tree.children.append([])
        here = x[members[node]]
        if len(here) <= leaf:
            continue
        parts = min(branches, int(np.ceil(len(here) / leaf)))
        means = here[draw.choice(len(here), parts, replace=False)]
        for _ in range(12):
            of = _nearest_centre(here, means)
            used = np.unique(of)
            means = np.array([here[of == k].mean(axis=0) for k in used])
        of = _nearest_centre(here, means)
        for k in np.unique(of) if len(np.unique(of)) > 1 else []:
            tree.children[node].append(len(members))
            centres.append(means[k])
            members.append(members[node][of == k])
    return ClusterTree(np.array(centres), tree.children, longest)


def _matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows of doubles; shorter ones are padded with zeros."""
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    sizes = vectors.value_lengths().to_numpy(zero_copy_only=False)
    if (sizes == width).all():
        return flat.reshape(len(vectors), width)
    x = np.zeros((len(vectors), width))
    x[np.arange(width) < sizes[:, None]] = flat
    return x


def _best(queries: np.ndarray, x: np.ndarray, k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each query, its k best rows of x and all that tie with the last; with their scores.

    Scores are summed in the same order wherever a vector stands, so that equal ones tie.
    """
    for i, scores in enumerate(queries @ x.T):
        least = np.partition(scores, -k)[-k] if len(scores) > k else -np.inf
        slack = 1e-9 * max(1.0, abs(least)) if np.isfinite(least) else 0
        found = np.nonzero(scores >= least - slack)[0]
        yield i, found, (x[found] * queries[i]).sum(axis=1)


def _usable(vectors: DataFrame, id: str, embedding: str) -> DataFrame:
    """(vec_id, vector), one row for each id, without vectors that can't be compared."""
    v = F.col(embedding)
    broken = F.exists(v, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = vectors.select(F.col(id).cast("long").alias("vec_id"), v.alias("vector"), broken.alias("broken"))
    some = rows.where(F.col("vec_id").isNotNull() & ~F.col("broken") & F.exists("vector", lambda x: x != 0))
    return some.groupBy("vec_id").agg(F.min("vector").alias("vector"))


def _top(found: DataFrame, k: int) -> DataFrame:
    """The k best (vec_id, score) of each query, nearest first, ties to the smaller id."""
    order = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _calibrate(index: DataFrame, tree: ClusterTree, queries: np.ndarray, k: int, recall: float) -> int:
    """How many leaves to visit so that the queries meet this share of their true neighbours."""
    width = queries.shape[1]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaves = batch.column("leaf").to_numpy()
            ids = batch.column("first").to_numpy()
            x, made = _matrix(batch.column("vector"), width), []
            for i, at, scores in _best(queries, x, k + 1):
                other = (x[at] != queries[i]).any(axis=1)
                made.append((np.full(other.sum(), i), leaves[at[other]], ids[at[other]], scores[other]))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(c)) for c in zip(*made)], ["query", "leaf", "vec_id", "score"]
            )

    found = index.select("leaf", "first", "vector").mapInArrow(
        compare, "query long, leaf long, vec_id long, score double"
    )
    order = [{leaf: n for n, leaf in enumerate(o, 1)} for o in tree.visits(queries)]
    needed = sorted(order[r["query"]][r["leaf"]] for r in _top(found, k).select("query", "leaf").collect())
    return needed[max(0, int(np.ceil(recall * len(needed))) - 1)] if needed else 1


def _search(batches: Iterator[pa.RecordBatch], width: int, k: int) -> Iterator[pa.RecordBatch]:
    """Compare blocks of queries with blocks of vectors; copies of a vector share its score.

    A join gives the blocks of a leaf one after the other for each block of queries. They are
    answered together, so a query gives k rows for a leaf of any size.
    """
    now, names, best = None, [], []

    def answers() -> pa.RecordBatch:
        found = [(name, c, -s) for name, pairs in zip(names, best) for s, c in pairs]
        types = pa.int64(), pa.int64(), pa.float64()
        columns = zip(*found) if found else ([], [], [])
        return pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, types)], ["query", "vec_id", "score"]
        )

    for batch in batches:
        for leaf, asked, queries, block in zip(*(batch.column(i) for i in range(4))):
            if now != (leaf.as_py(), asked.as_py()):
                yield answers()
                now = leaf.as_py(), asked.as_py()
                names = queries.values.field(0).to_pylist()
                best = [[] for _ in names]
                x = _matrix(queries.values.field(1), width)
            copies = block.values.field(0).to_pylist()
            for i, at, scores in _best(x, _matrix(block.values.field(1), width), k):
                pairs = [(-s, c) for j, s in zip(at.tolist(), scores.tolist()) for c in copies[j]]
                best[i] = heapq.nsmallest(k, best[i] + pairs)
    yield answers()


def _blocks(rows: DataFrame, key: str, columns: list[str], name: str) -> DataFrame:
    """Gather the rows of each leaf in blocks of about BLOCK rows: (leaf, number, <name>)."""
    sizes = rows.groupBy("leaf").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    # A tree has as many leaves as its sample allows, whatever the number of rows.
    return (
        rows.join(F.broadcast(sizes), "leaf")
        .groupBy("leaf", F.pmod(F.xxhash64(key), "blocks").alias("number"))
        .agg(F.collect_list(F.struct(*columns)).alias(name))
    )


def nearest_vectors(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    id: str = "vec_id",
    embedding: str = "embedding",
    recall: float = 0.95,
    sample: int = 10_000,
    leaves: int = 64,
    trials: int = 200,
) -> DataFrame:
    """The k vectors with the largest inner product with each query: (query_id, rank, vec_id, score).

    Candidates are all vectors but those with the query's own id. Rank counts from 1, nearest
    first; ties go to the smaller id. A query gets fewer rows only if there are fewer candidates.
    `recall` is the share of true neighbours that `trials` of the queries meet. The tree is fitted
    on about `sample` vectors, fewer if they are long (16 million components in all), drawn by
    hash, and has about `leaves` leaves. Every vector is indexed.

    Vectors that are null, empty or zero or hold a null or non-finite component take no part, nor
    do rows without an id. Of rows that share an id, the one with the smallest vector counts.
    Shorter vectors are padded with zeros. An empty table gives an empty result.
    """
    rows = _usable(vectors, id, embedding)
    # Equal vectors are compared once, and only the first k + 1 of them can be anyone's nearest.
    copy = F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    classes = materialize(
        rows.withColumn("copy", copy).where(F.col("copy") <= k + 1)
        .groupBy("vector").agg(F.array_sort(F.collect_list("vec_id")).alias("copies"))
        .withColumn("first", F.col("copies")[0])
    )
    asked = _usable(queries, id, embedding)
    kinds = materialize(asked.groupBy("vector").agg(F.min("vec_id").alias("query")))
    squared = F.aggregate("vector", F.lit(0.0), lambda a, x: a + x.cast("double") * x.cast("double"))
    n, width, longest = classes.agg(F.count("*"), F.max(F.size("vector")), F.max(F.sqrt(squared))).first()
    n_kinds, asked_width = kinds.agg(F.count("*"), F.max(F.size("vector"))).first()
    width = max(width or 1, asked_width or 1)

    def drawn(table: DataFrame, key: str, of: int, count: int) -> np.ndarray:
        share = min(1.0, count / max(1, of))
        draw = F.pmod(F.xxhash64(key, F.lit(11)), F.lit(1 << 30)) / float(1 << 30)
        got = table.where(draw < share).select(key, "vector").toArrow().sort_by(key)
        return _matrix(got.column("vector").combine_chunks(), width)

    learned = drawn(classes, "first", n, min(sample, (1 << 24) // width))
    tree = grow_tree(learned, longest or 0.0, leaf=max(8, len(learned) / leaves))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaves = pa.array(tree.leaves(_matrix(batch.column("vector"), width)), pa.int64())
            yield pa.RecordBatch.from_arrays([*batch.columns, leaves], [*batch.schema.names, "leaf"])

    kind = classes.schema["vector"].dataType.simpleString()
    index = materialize(classes.mapInArrow(place, f"vector {kind}, copies array<long>, first long, leaf long"))
    trial = drawn(kinds, "query", n_kinds, min(trials, (1 << 22) // width))
    most = _calibrate(index, tree, trial, k, recall) if len(trial) else len(tree.children)

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            visits = tree.visits(_matrix(batch.column("vector"), width), most)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(visits, pa.list_(pa.int64()))], [*batch.schema.names, "leaves"]
            )

    routed = kinds.select("query", "vector").mapInArrow(route, f"query long, vector {kind}, leaves array<long>")
    visits = routed.select("query", "vector", F.explode("leaves").alias("leaf"))
    pairs = _blocks(visits, "query", ["query", "vector"], "queries").join(
        _blocks(index, "first", ["copies", "vector"], "block").drop("number"), "leaf"
    )
    found = pairs.select("leaf", "number", "queries", "block").mapInArrow(
        lambda batches: _search(batches, width, k + 1), "query long, vec_id long, score double"
    )
    best = _top(found, k + 1).groupBy("query").agg(
        F.array_sort(F.collect_list(F.struct("rank", "vec_id", "score"))).alias("best")
    )
    others = F.slice(F.filter("best", lambda b: b["vec_id"] != F.col("query_id")), 1, k)
    answers = (
        asked.withColumnRenamed("vec_id", "query_id")
        .join(kinds.join(best, "query").select("vector", "best"), "vector")
        .select("query_id", F.posexplode(others).alias("at", "b"))
    )
    return answers.select("query_id", (F.col("at") + 1).alias("rank"), "b.vec_id", "b.score")
