"""Silver deduplication: one row per key, or one row per tuple of business columns.

Both forms are a single hash-partitioned aggregation. The survivor of each group is picked
with ``min_by`` over an explicit ordering, so it is deterministic and partial aggregation
runs before the shuffle: a key that holds a third of all rows is reduced to one row per map
task before it is exchanged, instead of being gathered into one task.

That aggregation sorts whole rows in the tasks that read them. For a stored Parquet table there is
a way without it: :func:`dedup_stored_by_key` picks the same rows by their places in the table's
files and then reads only those.

Null keys compare equal (they form one group), NaN equals NaN and -0.0 equals 0.0, as in
Spark's grouping. Maps and variants are grouped by a comparable form (see
:func:`layercake.functions.columns.comparable`).
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from layercake.functions.columns import business_columns, col, comparable, is_business

_SURVIVOR = "__survivor"
_FILE, _ROW = PLACE = ("__file", "__row")  # where a stored row is: its file, and its number in it
_WORDS = 128  # numbers of 64 rows each in one block of a list of places
MANY_ROWS = 1_000_000_000  # up to so many, every task may get a list with one bit for each row


def _orderable(dt: T.DataType) -> bool:
    if isinstance(dt, (T.MapType, T.VariantType)):
        return False
    if isinstance(dt, T.StructType):
        return all(_orderable(f.dataType) for f in dt.fields)
    if isinstance(dt, T.ArrayType):
        return _orderable(dt.elementType)
    return True


def survivor_ordering(df: DataFrame, columns: Sequence[str]) -> Column:
    """Ordering used to pick one row of a group: newest load first, then a row hash.

    ``_ingest_ts`` (when present) is compared newest first, so a later load of a key beats
    an earlier one. Ties are broken by a 64-bit hash of the remaining columns (maps and
    variants through their comparable form): the pick is deterministic, and the shuffle
    carries the row once instead of a second copy of every column for ordering.
    """
    names = [n for n in columns if n != "_ingest_ts"]
    parts: list[Column] = []
    if "_ingest_ts" in columns:
        parts.append((-F.unix_micros(col("_ingest_ts"))).alias("_o_ts"))
    if names:
        forms = [comparable(n, df.schema[n].dataType) for n in names]
        parts.append(F.xxhash64(*forms).alias("_o_hash"))
    return F.struct(*parts) if parts else F.struct(F.lit(0).alias("_o"))


def _group_and_pick(
    df: DataFrame, group_names: Sequence[str], carried: Sequence[str], order_by: Column | None
) -> DataFrame:
    """Group by `group_names` (in comparable form) and keep one full row per group."""
    schema = df.schema
    keys = []
    plain = True
    for i, name in enumerate(group_names):
        dt = schema[name].dataType
        form = comparable(name, dt)
        if _orderable(dt):
            keys.append(form.alias(name))
        else:
            plain = False
            keys.append(form.alias(f"__g{i}"))
    payload_names = list(carried) if plain else [f.name for f in schema.fields]
    if not payload_names:
        return df.select(*[col(n) for n in group_names]).distinct().select(
            *[col(f.name) for f in schema.fields]
        )
    ordering = order_by if order_by is not None else survivor_ordering(df, payload_names)
    payload = F.struct(*[col(n) for n in payload_names])
    picked = df.groupBy(*keys).agg(F.min_by(payload, ordering).alias(_SURVIVOR))
    out = []
    for f in schema.fields:
        if plain and f.name in group_names:
            out.append(col(f.name))
        else:
            out.append(F.col(f"{_SURVIVOR}.{quote_field(f.name)}").alias(f.name))
    return picked.select(*out)


def with_places(stored: DataFrame) -> DataFrame:
    """The rows of a stored Parquet table, each with its place, for `dedup_stored_by_key`."""
    file = F.xxhash64("_metadata.file_path").alias(_FILE)
    return stored.select("*", file, F.col("_metadata.row_index").alias(_ROW))


def _rows_and_ages(stored: DataFrame) -> tuple[int, bool]:
    """How many rows there are, and whether they have different load times."""
    if "_ingest_ts" not in stored.columns:
        return stored.count(), False
    time = col("_ingest_ts")
    rows, timed, first, last = stored.agg(
        F.count("*"), F.count(time), F.min(F.unix_micros(time)), F.max(F.unix_micros(time))
    ).first()
    return rows, timed not in (0, rows) or first != last


def _surviving_places(df: DataFrame, keys: Sequence[str], by_age: bool = True) -> DataFrame:
    """The places of the rows that `dedup_by_key` keeps: newest load first, then the least row hash.

    Only numbers are aggregated, so Spark hashes the keys and need not sort the rows. Rows that all
    have one load time are aggregated and shuffled once; pass `by_age=False` for them.
    """
    carried = [c for c in df.columns if c not in (*keys, *PLACE)]
    ordering = survivor_ordering(df, carried)
    groups = [comparable(k, df.schema[k].dataType).alias(f"__g{i}") for i, k in enumerate(keys)]
    names = [f"__g{i}" for i in range(len(keys))]
    # a load time that is missing comes first, as nulls do in the ordering
    age = F.coalesce(ordering["_o_ts"], F.lit(-(1 << 63))) if "_ingest_ts" in carried else F.lit(0)
    rest = ordering["_o_hash"] if set(carried) - {"_ingest_ts"} else F.lit(0)
    rows = df.select(*groups, age.alias("__age"), rest.alias("__hash"), *PLACE)
    if not by_age:
        return rows.groupBy(*names).agg(*(F.min_by(p, "__hash").alias(p) for p in PLACE)).select(*PLACE)
    of_load = rows.groupBy(*names, "__age").agg(*(F.min_by(p, "__hash").alias(p) for p in PLACE))
    return of_load.groupBy(*names).agg(*(F.min_by(p, "__age").alias(p) for p in PLACE)).select(*PLACE)


def dedup_stored_by_key(stored: DataFrame, cleaned: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The rows of `stored` whose `cleaned` forms `dedup_by_key` would keep.

    Both hold the same rows `with_places`. The places to keep are listed as bits, in blocks of 8,192
    rows of a file. Whole rows are neither sorted nor shuffled, unless the table has so many that
    the list is too long to send to every task.
    """
    n_rows, by_age = _rows_and_ages(stored)
    row = F.col(_ROW)
    block = F.floor(row / (64 * _WORDS)).alias("__block")
    word = F.floor(row / 64) % _WORDS
    bit = (row % 64).cast("int")
    # all places of a block meet in one task, which then needs no further shuffle
    places = _surviving_places(cleaned, keys, by_age)
    places = places.select(_FILE, block, word.alias("__word"), bit.alias("__bit"))
    places = places.repartition(_FILE, "__block")
    bits = F.bit_or(F.expr("shiftleft(1L, __bit)")).alias("__bits")
    words = places.groupBy(_FILE, "__block", "__word").agg(bits)
    by_word = F.map_from_entries(F.collect_list(F.struct("__word", "__bits"))).alias("__by_word")
    filled = F.expr(f"transform(sequence(0L, {_WORDS - 1}L), w -> coalesce(__by_word[w], 0L))")
    kept = words.groupBy(_FILE, "__block").agg(by_word).select(_FILE, "__block", filled.alias("__kept"))
    if n_rows <= MANY_ROWS:
        kept = F.broadcast(kept)
    found = stored.withColumn("__block", block).join(kept, [_FILE, "__block"])
    found = found.where(F.getbit(F.get("__kept", word.cast("int")), bit) == 1)
    return found.select(*[col(c) for c in stored.columns if c not in PLACE])


def quote_field(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def dedup_by_key(
    df: DataFrame,
    keys: Sequence[str],
    keep_null_keys: bool = False,
    order_by: Column | None = None,
) -> DataFrame:
    """Keep exactly one row per key value across the whole input.

    With ``keep_null_keys=False`` null compares equal to null, as in ``dropDuplicates(keys)``:
    all rows with a null key fall into one group per key combination. With
    ``keep_null_keys=True`` rows with any null key part are instead deduplicated on their
    full business tuple, so distinct null-key rows are kept (and later flagged).
    """
    keys = list(keys)
    missing = [k for k in keys if k not in df.columns]
    if missing:
        raise ValueError(f"key columns not found: {missing}; columns are {df.columns}")
    carried = [c for c in df.columns if c not in keys]
    if not keep_null_keys:
        return _group_and_pick(df, keys, carried, order_by)
    # One grouping serves both kinds of row: the other business columns take part in it only
    # where the key is incomplete, and are null elsewhere.
    incomplete = reduce(or_, (col(k).isNull() for k in keys))
    others = [c for c in _tuple_columns(df) if c not in keys]
    groups = [comparable(k, df.schema[k].dataType) for k in keys]
    groups += [F.when(incomplete, comparable(c, df.schema[c].dataType)) for c in others]
    ordering = order_by if order_by is not None else survivor_ordering(df, df.columns)
    row = F.struct(*[col(c) for c in df.columns])
    picked = df.groupBy(*[g.alias(f"__g{i}") for i, g in enumerate(groups)]).agg(
        F.min_by(row, ordering).alias(_SURVIVOR)
    )
    return picked.select(f"{_SURVIVOR}.*")


def _tuple_columns(df: DataFrame) -> list[str]:
    """The business columns, which must exist for rows to be told apart without a key."""
    business = business_columns(df)
    if not business:
        raise ValueError(
            "no business column: every column starts with '_', so keyless dedup would "
            "collapse all rows into one"
        )
    return business


def dedup_full_row(df: DataFrame, order_by: Column | None = None) -> DataFrame:
    """Keep one row per distinct tuple of business columns; other columns come from it.

    Raises when the input has no business column, since every row would then collapse
    into one.
    """
    business = _tuple_columns(df)
    carried = [c for c in df.columns if not is_business(c)]
    return _group_and_pick(df, business, carried, order_by)
