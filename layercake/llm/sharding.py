"""Put indivisible groups of rows into shards by best-fit-decreasing bin packing.

Groups enter in order of falling size, each into the fullest shard that still has room for
it, found through a balanced search tree over the remaining capacities. A corpus has far too
many groups to pack one by one, so groups below a small share of a shard are first bundled by
hash. That leaves a bounded number of items, and a group never needs to be split.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from layercake.llm.common import materialize

PER_SHARD = 250  # bundles for each shard; a group of over 1/250 of a shard is packed alone
SLOT_PARTS = 1024  # parts of a shard whose rows are numbered side by side

Tree = tuple | None  # (left, key, right, height); keys are (remaining capacity, bin)


def _height(tree: Tree) -> int:
    return tree[3] if tree else 0


def _node(left: Tree, key: tuple, right: Tree) -> Tree:
    return left, key, right, 1 + max(_height(left), _height(right))


def _balance(left: Tree, key: tuple, right: Tree) -> Tree:
    """A node over two trees whose heights differ by at most two, rotated to within one."""
    if _height(left) > _height(right) + 1:
        a, k, b, _ = left
        if _height(b) > _height(a):
            c, m, d, _ = b
            return _node(_node(a, k, c), m, _node(d, key, right))
        return _node(a, k, _node(b, key, right))
    if _height(right) > _height(left) + 1:
        a, k, b, _ = right
        if _height(a) > _height(b):
            c, m, d, _ = a
            return _node(_node(left, key, c), m, _node(d, k, b))
        return _node(_node(left, key, a), k, b)
    return _node(left, key, right)


def _insert(tree: Tree, key: tuple) -> Tree:
    if not tree:
        return _node(None, key, None)
    left, own, right, _ = tree
    if key < own:
        return _balance(_insert(left, key), own, right)
    return _balance(left, own, _insert(right, key))


def _remove(tree: Tree, key: tuple) -> Tree:
    left, own, right, _ = tree
    if key < own:
        return _balance(_remove(left, key), own, right)
    if key > own:
        return _balance(left, own, _remove(right, key))
    if not left or not right:
        return left or right
    least = right
    while least[0]:
        least = least[0]
    return _balance(left, least[1], _remove(right, least[1]))


def _tightest(tree: Tree, size: int) -> tuple | None:
    """The key with the least remaining capacity that is at least `size`."""
    best = None
    while tree:
        left, key, right, _ = tree
        if key[0] >= size:
            best, tree = key, left
        else:
            tree = right
    return best


def best_fit_decreasing(sizes: list[int], capacity: int) -> list[int]:
    """The bin of each item; a new bin opens only when no open one has room.

    An item larger than the capacity gets a bin of its own.
    """
    bins = [0] * len(sizes)
    tree, opened = None, 0
    for i in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
        if found := _tightest(tree, sizes[i]):
            tree, (room, to) = _remove(tree, found), found
        else:
            room, to, opened = max(capacity, sizes[i]), opened, opened + 1
        tree, bins[i] = _insert(tree, (room - sizes[i], to)), to
    return bins


def pack_into(sizes: list[int], shards: int) -> list[int]:
    """The shard of each item, for the least capacity at which best fit needs `shards` bins.

    An item of more than an even share of what is left gets a shard of its own, so that one
    huge group doesn't leave the other shards uneven.
    """
    order = sorted(range(len(sizes)), key=lambda i: (-sizes[i], i))
    result, left, alone = [0] * len(sizes), sum(sizes), 0
    while alone < min(len(order), shards - 1) and sizes[order[alone]] * (shards - alone) > left:
        result[order[alone]] = alone
        left -= sizes[order[alone]]
        alone += 1
    rest = [sizes[i] for i in order[alone:]]
    low, high = ceil(left / (shards - alone)), left
    bins = best_fit_decreasing(rest, high)
    while low < high:
        middle = (low + high) // 2
        tried = best_fit_decreasing(rest, middle)
        if max(tried, default=0) < shards - alone:
            bins, high = tried, middle
        else:
            low = middle + 1
    for i, b in zip(order[alone:], bins):
        result[i] = alone + b
    return result


def shard_by_size(
    docs: DataFrame,
    shards: int | None = None,
    capacity: int | None = None,
    id: str = "doc_id",
    text: str = "text",
    overhead: int = 16,
    columns: list[str] | None = None,
) -> DataFrame:
    """Add size, shard and slot to each row; rows with equal texts share a shard.

    size is the text's UTF-8 bytes plus `overhead`. Give `shards` for that many shards of near
    equal bytes, or `capacity` for as few shards of at most so many bytes as best fit reaches
    (only a larger group exceeds it). slot numbers a shard's rows from 0 without gaps. Null
    and empty texts are one group; ids may be null or repeat. The added columns replace
    columns of those names. `columns` names those to return besides (all by default); what it
    leaves out isn't shuffled.
    """
    if (shards is None) == (capacity is None):
        raise ValueError("give either shards or capacity")
    kept = [c for c in columns or docs.columns if c not in ("size", "shard", "slot")]
    group = F.xxhash64(F.coalesce(F.col(text), F.lit("")))
    size = F.coalesce(F.octet_length(F.col(text)), F.lit(0)).cast("long") + overhead
    rows = docs.select(F.struct(*kept).alias("doc"), F.col(id).alias("id"), size.alias("size"), group.alias("group"))
    groups = rows.groupBy("group").agg(F.sum("size").alias("size"), F.count("*").alias("rows"))
    groups = materialize(groups)
    total = groups.agg(F.sum("size")).first()[0] or 0
    count = shards or max(1, ceil(total / capacity))
    bundles = count * PER_SHARD
    # At most `bundles` groups are larger than total / bundles, and as many bundles take the rest.
    alone = F.col("size") > F.lit(total / bundles)
    item = F.when(alone, F.col("group")).otherwise(F.pmod("group", F.lit(bundles)))
    items = (
        groups.groupBy(alone.alias("alone"), item.alias("item")).agg(F.sum("size").alias("size"))
        .orderBy("alone", "item").collect()
    )
    sizes = [r["size"] for r in items]
    bins = pack_into(sizes, shards) if shards else best_fit_decreasing(sizes, capacity)
    plan = docs.sparkSession.createDataFrame(
        [(r["alone"], r["item"], b) for r, b in zip(items, bins)],
        "alone boolean, item long, shard int",
    )
    large = plan.where("alone").select(F.col("item").alias("group"), F.col("shard").alias("own"))
    small = plan.where("not alone").select(F.col("item").alias("bundle"), F.col("shard").alias("shared"))
    placed = (
        rows.join(F.broadcast(large), "group", "left")
        .withColumn("bundle", F.pmod("group", F.lit(bundles)))
        .join(F.broadcast(small), "bundle", "left")
        .withColumn("shard", F.coalesce("own", "shared"))
        .withColumn("part", F.pmod(F.xxhash64("id", F.lit(1)), F.lit(SLOT_PARTS)))
    )
    return _number(placed).select("doc.*", "size", "shard", "slot")


def _number(placed: DataFrame) -> DataFrame:
    """Number each shard's rows from 0, part by part, so that no task sorts a whole shard."""
    counts = placed.groupBy("shard", "part").agg(F.count("*").alias("rows"))
    earlier = Window.partitionBy("shard").orderBy("part")
    earlier = earlier.rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("shard", "part", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("start"))
    within = Window.partitionBy("shard", "part").orderBy(F.xxhash64("doc"))
    numbered = placed.withColumn("at", F.row_number().over(within) - 1)
    return numbered.join(starts, ["shard", "part"]).withColumn("slot", F.col("start") + F.col("at"))
