"""Near-duplicate documents by SimHash fingerprints, compared exactly in tiles.

A fingerprint holds, for each of 64 bits, the majority over the hashes of a text's word
shingles. Two documents are linked when their fingerprints differ in at most `radius` bits.
Every pair within the radius is found: distinct fingerprints are sorted into tiles by the
population counts of their 16-bit quarters. Two fingerprints whose counts differ by more
than the radius in total must differ in more bits than that, so such tile pairs are skipped;
all other tile pairs are compared with exclusive-or and bit counts, in blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import product

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from layercake.llm.common import connected_components, materialize, spanning_stars

QUARTERS = 4  # parts of a fingerprint whose population counts name its tile
STEP = 64  # distance of two counts' places in a tile's number
BLOCK = 2048  # most fingerprints that one side of a comparison holds, on average
CHUNK = 1 << 16  # hashes unpacked to bits at a time


def fingerprint(text: bytes | None, words: int = 3) -> int:
    """The 64-bit SimHash of UTF-8 text, as a signed integer.

    A-Z are lower-cased, words are separated by ASCII white space, and each run of `words`
    words is hashed with XXH64 (seed 42), repeats included. A shorter text is one shingle;
    a text without words has fingerprint zero.
    """
    tokens = (text or b"").lower().split()
    if not tokens:
        return 0
    runs = zip(*(tokens[i:] for i in range(words))) if len(tokens) > words else [tokens]
    digest = partial(xxhash.xxh64_intdigest, seed=42)
    hashes = np.fromiter(map(digest, map(b" ".join, runs)), dtype="<u8")
    ones = np.zeros(64, dtype=np.int64)
    for start in range(0, len(hashes), CHUNK):
        part = hashes[start : start + CHUNK].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view("<i8")[0])


def with_fingerprints(docs: DataFrame, text: str, name: str, words: int = 3) -> DataFrame:
    """Add the fingerprint of a text column as a long column; null text counts as empty."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(batch.num_columns - 1)
            values = pa.array([fingerprint(t.as_py(), words) for t in texts], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], values], [*batch.schema.names[:-1], name]
            )

    schema = StructType([*docs.schema.fields, StructField(name, LongType())])
    return docs.select("*", F.col(text).cast("binary").alias(name)).mapInArrow(add, schema)


def _tile(value: Column) -> Column:
    """The number of a fingerprint's tile, built from the population counts of its quarters."""
    counts = [
        F.bit_count(F.shiftrightunsigned(value, 16 * i).bitwiseAND(F.lit(0xFFFF)))
        for i in range(QUARTERS)
    ]
    return sum(((c + 8) * STEP**i for i, c in enumerate(counts)), F.lit(0))


def _near_tiles(radius: int) -> list[int]:
    """Differences of tile numbers within the radius, one of each opposite pair."""
    steps = range(-radius, radius + 1)
    moves = [m for m in product(steps, repeat=QUARTERS) if sum(map(abs, m)) <= radius]
    return sorted(d for m in moves if (d := sum(x * STEP**i for i, x in enumerate(m))) >= 0)


def _compare(batches: Iterator[pa.RecordBatch], radius: int) -> Iterator[pa.RecordBatch]:
    """Compare the two blocks of each row; give the links found as stars."""
    for batch in batches:
        found = []
        for left, right in zip(batch.column("left"), batch.column("right")):
            a = left.values.to_numpy(zero_copy_only=False)
            b = right.values.to_numpy(zero_copy_only=False)
            # Unsigned, as the bits of a negative number's absolute value would be counted.
            differ = a.view(np.uint64)[:, None] ^ b.view(np.uint64)[None, :]
            i, j = np.nonzero(np.bitwise_count(differ) <= radius)
            if (other := a[i] != b[j]).any():
                found.append(spanning_stars(a[i[other]], b[j[other]]))
        if found:
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(x)) for x in zip(*found)], ["a", "b"]
            )


def link_fingerprints(values: DataFrame, radius: int = 3) -> DataFrame:
    """Links (a, b) that connect all fingerprints within `radius` bits of each other.

    `values` has one long column of distinct fingerprints. Links are reduced to stars within
    each pair of blocks, so thousands of near copies don't give all their pairs.
    """
    tiled = values.toDF("value").withColumn("tile", _tile(F.col("value")))
    # At most 17 ** 4 tiles exist, whatever the input: this table is always small.
    sizes = tiled.groupBy("tile").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    blocks = materialize(
        tiled.join(F.broadcast(sizes), "tile")
        .withColumn("block", F.pmod(F.xxhash64("value"), "blocks"))
        .groupBy("tile", "block")
        .agg(F.collect_list("value").alias("left"))
    )
    near = F.explode(F.array(*map(F.lit, _near_tiles(radius))))
    probes = blocks.select("block", "left", F.col("tile").alias("own"), near.alias("move"))
    homes = blocks.select("tile", F.col("block").alias("other"), F.col("left").alias("right"))
    pairs = (
        probes.withColumn("tile", F.col("own") + F.col("move"))
        .join(homes, "tile")
        .where("move > 0 or block <= other")
        .select("left", "right")
    )
    return pairs.mapInArrow(partial(_compare, radius=radius), "a long, b long")


def simhash_groups(
    docs: DataFrame, id: str = "doc_id", text: str = "text", words: int = 3, radius: int = 3
) -> DataFrame:
    """The near-duplicate group of every document: (doc_id, fingerprint, component_id).

    fingerprint is 16 lowercase hex digits; component_id is the smallest id reachable over
    links, the document itself included. One row per input row; repeated rows stay. Null and
    blank texts have fingerprint zero and are linked like any other. A null id is never the
    smallest of a group unless all its ids are null. An empty table gives an empty result.
    """
    slim = docs.select(F.col(id).alias("doc_id"), F.col(text).alias("text"))
    slim = materialize(with_fingerprints(slim, "text", "value", words).select("doc_id", "value"))
    groups = fingerprint_groups(slim, radius)
    return slim.join(groups, "value").select(
        "doc_id", F.lower(F.lpad(F.hex("value"), 16, "0")).alias("fingerprint"), "component_id"
    )


def fingerprint_groups(slim: DataFrame, radius: int) -> DataFrame:
    """(value, root, component_id) of each distinct fingerprint in (doc_id, value) rows."""
    distinct = materialize(slim.groupBy("value").agg(F.min("doc_id").alias("first")))
    roots = connected_components(link_fingerprints(distinct.select("value"), radius))
    rooted = distinct.join(roots, distinct.value == roots.node, "left").select(
        "value", "first", F.coalesce("root", "value").alias("root")
    )
    lowest = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    return rooted.join(lowest, "root").select("value", "root", "component_id")


def drop_near_duplicates(
    docs: DataFrame, id: str = "doc_id", text: str = "text", words: int = 3, radius: int = 3
) -> DataFrame:
    """Keep one document of each near-duplicate group, with all its columns.

    The one with the smallest id stays (a null id only where the group has no other); among
    its repeats one row stays. Texts without words form one group.
    """
    name = "_simhash"
    while name in docs.columns:
        name += "_"
    marked = with_fingerprints(docs, text, name, words)
    slim = materialize(marked.select(F.col(id).alias("doc_id"), F.col(name).alias("value")))
    groups = fingerprint_groups(slim, radius)
    firsts = slim.groupBy("value").agg(F.min("doc_id").alias("first")).join(groups, "value")
    # Of the fingerprints that the smallest id has in a group, one stands for the group.
    keep = firsts.where(F.col("first").eqNullSafe(F.col("component_id")))
    keep = keep.groupBy("root").agg(F.min("value").alias("_value"), F.min("first").alias("_first"))
    kept = marked.join(
        keep.drop("root"),
        (F.col(name) == F.col("_value")) & marked[id].eqNullSafe(F.col("_first")),
        "left_semi",
    )
    return kept.dropDuplicates([name, id]).select(*docs.columns)
