"""Data-quality flags, checks and counts on Silver.

The key flag marks rows rather than dropping them. Checks and counts are computed in one
aggregation pass (or observed while a table is written) so Silver is never re-scanned per
check.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from layercake.functions.columns import business_columns, col, is_business

PK_FLAG = "_dq_pk_complete"


def pk_complete(keys: Sequence[str]) -> Column:
    """True exactly when every key column is non-null; never null itself."""
    cond = F.lit(True)
    for k in keys:
        cond = cond & col(k).isNotNull()
    return cond


def flag_pk_complete(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add `_dq_pk_complete`; without keys the input is returned unchanged."""
    keys = list(keys)
    if not keys:
        return df
    return df.withColumn(PK_FLAG, pk_complete(keys))


def incomplete_rows(silver: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """The Silver rows that failed the key check, with the chosen columns."""
    rows = silver.where(~col(PK_FLAG))
    return rows.select(*[col(c) for c in columns]) if columns else rows


def check_counts(df: DataFrame, checks: Mapping[str, tuple[Column | str, int]]) -> DataFrame:
    """Evaluate named count checks in a single aggregation.

    Each check is (predicate, expected count). A predicate that evaluates to null counts as
    false. Returns one row per check: check, actual, expected, passed.
    """
    if not checks:
        raise ValueError("no checks given")
    aggs = []
    for i, (name, (pred, _)) in enumerate(checks.items()):
        p = F.expr(pred) if isinstance(pred, str) else pred
        aggs.append(F.count_if(F.coalesce(p, F.lit(False))).alias(f"c{i}"))
    counts = df.agg(*aggs)
    entries = [
        F.struct(
            F.lit(name).alias("check"),
            F.col(f"c{i}").cast("bigint").alias("actual"),
            F.lit(int(expected)).cast("bigint").alias("expected"),
        )
        for i, (name, (_, expected)) in enumerate(checks.items())
    ]
    return (
        counts.select(F.explode(F.array(*entries)).alias("e"))
        .select("e.*")
        .withColumn("passed", F.col("actual") == F.col("expected"))
    )


def layer_counts(silver: DataFrame) -> DataFrame:
    """Silver's row count and the number of rows flagged with an incomplete key."""
    flagged = (
        F.count_if(~col(PK_FLAG)) if PK_FLAG in silver.columns else F.lit(0)
    ).cast("bigint")
    return silver.agg(F.count(F.lit(1)).alias("silver_rows"), flagged.alias("dq_flagged"))


def all_null_columns(df: DataFrame) -> list[str]:
    """Business columns without a single non-null value (one aggregation pass)."""
    names = business_columns(df)
    if not names:
        return []
    row = df.agg(*[F.count(col(c)).alias(f"n{i}") for i, c in enumerate(names)]).first()
    return [c for i, c in enumerate(names) if row[f"n{i}"] == 0]


def drop_null_columns(df: DataFrame) -> DataFrame:
    """Drop business columns that hold no value at all; '_' columns are always kept."""
    empty = set(all_null_columns(df))
    return df.select(*[col(c) for c in df.columns if not (is_business(c) and c in empty)])
