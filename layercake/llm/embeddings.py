"""Near-duplicate embeddings by cross-polytope hashing, with every candidate pair verified.

Vectors are rotated by fast Hadamard transforms with random signs. The axis nearest to a
rotated vector, with its sign, is its hash; a table combines two such hashes. Each vector also
enters the buckets of its next-best axes. Vectors that share a bucket are compared by their
exact cosine. A bucket of any size is cut into blocks, and blocks are compared two by two, so
no task ever holds a whole bucket.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from layercake.llm.common import connected_components, materialize, spanning_stars

BLOCK = 512  # vectors that one side of a comparison holds, on average


def rotate(x: np.ndarray, rng: np.random.Generator, rounds: int = 3) -> np.ndarray:
    """A pseudo-random rotation of the rows: random signs, then a Hadamard transform, in rounds."""
    n = x.shape[1]
    for _ in range(rounds):
        x = x * rng.choice([-1.0, 1.0], n)
        half = 1
        while half < n:
            pairs = x.reshape(len(x), -1, 2, half)
            x = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2)
            x = x.reshape(len(pairs), n)
            half *= 2
        x = x / np.sqrt(n)
    return x


def bucket_keys(vectors: np.ndarray, tables: int, seed: int) -> np.ndarray:
    """The buckets of each row, three for each table: its own and one next-best for each hash."""
    size = 1 << max(1, (vectors.shape[1] - 1).bit_length())
    x = np.zeros((len(vectors), size))
    x[:, : vectors.shape[1]] = vectors
    rng, row, keys = np.random.default_rng(seed), np.arange(len(x)), []
    for table in range(tables):
        best, second = [], []
        for _ in range(2):
            turned = rotate(x, rng)
            two = np.argpartition(-np.abs(turned), 1, axis=1)[:, :2]
            swap = np.abs(turned[row, two[:, 0]]) < np.abs(turned[row, two[:, 1]])
            two[swap] = two[swap, ::-1]
            signed = [2 * two[:, i] + (turned[row, two[:, i]] < 0) for i in range(2)]
            best.append(signed[0])
            second.append(signed[1])
        for a, b in ((best[0], best[1]), (second[0], best[1]), (best[0], second[1])):
            keys.append((table * 2 * size + a) * 2 * size + b)
    return np.stack(keys, axis=1).astype(np.int64)


def _hash(batches: Iterator[pa.RecordBatch], tables: int, seed: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [np.array(v, dtype=np.float64) for v in batch.column("vector").to_pylist()]
        keys: list = [None] * len(rows)
        for width in {len(r) for r in rows}:
            at = [i for i, r in enumerate(rows) if len(r) == width]
            x = np.array([rows[i] for i in at])
            x /= np.abs(x).max(axis=1, keepdims=True)
            for i, k in zip(at, bucket_keys(x, tables, seed + width)):
                keys[i] = k
        yield pa.RecordBatch.from_arrays(
            [*batch.columns, pa.array(keys, pa.list_(pa.int64()))], [*batch.schema.names, "keys"]
        )


def _unpack(block: pa.Scalar) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Ids, copies, unit vectors and bucket keys of a block."""
    rows = block.values
    ids, copies, vectors, keys = (rows.field(i) for i in range(4))
    x = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(rows), -1)
    x = x / np.abs(x).max(axis=1, keepdims=True)
    x /= np.sqrt((x * x).sum(axis=1, keepdims=True))
    k = keys.flatten().to_numpy(zero_copy_only=False).reshape(len(rows), -1)
    return ids.to_numpy(zero_copy_only=False), copies.to_numpy(zero_copy_only=False), x, k


def _compare(batches: Iterator[pa.RecordBatch], least: float) -> Iterator[pa.RecordBatch]:
    """Verify the pairs of each two blocks: links counted for each vector, and links as stars.

    A pair that shares several buckets counts only in the one with the lowest key.
    """
    for batch in batches:
        out: list[tuple] = []
        columns = (batch.column(c) for c in ("bucket", "same", "left", "right"))
        for bucket, same, left, right in zip(*columns):
            a, na, x, ka = _unpack(left)
            b, nb, y, kb = _unpack(right)
            i, j = np.nonzero(x @ y.T >= least)
            i, j = (i[i < j], j[i < j]) if same.as_py() else (i, j)
            first = np.ones(len(i), dtype=bool)
            for start in range(0, len(i), 1 << 14):
                part = slice(start, start + (1 << 14))
                p, q = ka[i[part]], kb[j[part]]
                for t in range(0, p.shape[1], 3):
                    shared = p[:, t : t + 3, None] == q[:, None, t : t + 3]
                    first[part] &= ~(shared & (p[:, t : t + 3, None] < bucket.as_py())).any(axis=(1, 2))
            i, j = i[first], j[first]
            if len(i):
                counts_a = np.bincount(i, weights=nb[j], minlength=len(a))
                counts_b = np.bincount(j, weights=na[i], minlength=len(b))
                for ids, counts in ((a, counts_a), (b, counts_b)):
                    some = counts > 0
                    out.append((ids[some], ids[some], counts[some].astype(np.int64)))
                node, root = spanning_stars(a[i], b[j])
                out.append((node, root, np.zeros(len(node), np.int64)))
        if out:
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(c)) for c in zip(*out)], ["node", "root", "links"]
            )


def embedding_groups(
    vectors: DataFrame,
    id: str = "vec_id",
    embedding: str = "embedding",
    least: float = 0.95,
    tables: int = 10,
    seed: int = 0,
) -> DataFrame:
    """Near-duplicate group of each vector: (vec_id, n_links, component_id, kept).

    Vectors whose cosine is at least `least` are linked. n_links counts the other vectors
    linked directly, component_id is the smallest id reachable, and kept marks it. Equal
    vectors are hashed once and counted as copies. Null, empty and zero vectors and those with
    null or non-finite components link with nothing, nor do vectors of different lengths. Ids
    are integers; rows of a repeated id count as vectors of their own.
    """
    infinite = F.exists(
        embedding, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf"))
    )
    usable = F.when(~infinite & F.exists(embedding, lambda v: v != 0), F.col(embedding))
    rows = vectors.select(F.col(id).cast("long").alias("vec_id"), usable.alias("vector"))
    classes = materialize(
        rows.where("vector is not null").groupBy("vector")
        .agg(F.min("vec_id").alias("first"), F.count("*").alias("copies"))
        .withColumn("node", F.xxhash64("vector"))
    )
    hashed = classes.select("node", "copies", "vector").mapInArrow(
        partial(_hash, tables=tables, seed=seed),
        f"node long, copies long, vector {classes.schema['vector'].dataType.simpleString()}, keys array<long>",
    )
    entries = hashed.select(
        F.explode(F.array_distinct("keys")).alias("bucket"),
        F.size("vector").alias("width"),
        F.struct("node", "copies", "vector", "keys").alias("row"),
    )
    keys = hashed.select(F.explode(F.array_distinct("keys")).alias("bucket"), F.size("vector").alias("width"))
    sizes = keys.groupBy("bucket", "width").agg(F.count("*").alias("n")).where("n > 1")
    blocks = (
        entries.join(sizes, ["bucket", "width"])
        .withColumn("block", F.pmod(F.xxhash64("row.node"), F.ceil(F.col("n") / BLOCK)))
        .groupBy("bucket", "width", "block")
        .agg(F.collect_list("row").alias("left"), F.first("n").alias("n"))
    )
    # Most buckets are one block, compared with itself; only larger ones are joined.
    blocks = materialize(blocks)
    alone = blocks.select("bucket", F.lit(True).alias("same"), "left", F.col("left").alias("right"))
    large = blocks.where(F.col("n") > BLOCK)
    other = large.select("bucket", "width", F.col("block").alias("next"), F.col("left").alias("right"))
    across = large.join(other, ["bucket", "width"]).where("block < next")
    pairs = alone.union(across.select("bucket", F.lit(False), "left", "right"))
    found = materialize(pairs.mapInArrow(partial(_compare, least=least), "node long, root long, links long"))
    roots = connected_components(found.where("links = 0").select("node", "root"))
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    grouped = (
        classes.join(links, "node", "left").join(roots, "node", "left")
        .withColumn("root", F.coalesce("root", "node"))
    )
    lowest = grouped.groupBy("root").agg(F.min("first").alias("component"))
    grouped = materialize(
        grouped.join(lowest, "root").select(
            "vector", "component", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links")
        )
    )
    return rows.join(grouped, "vector", "left").select(
        "vec_id",
        F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component", "vec_id").alias("component_id"),
        (F.col("vec_id") == F.coalesce("component", "vec_id")).alias("kept"),
    )
