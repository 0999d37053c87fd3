"""The three layers as DataFrame transforms: Bronze rows, Silver and Gold.

* Bronze: every row of every data file, values untouched, plus load time, run id and source
  file.
* Silver: strings cleaned first (so ' a' and 'a' are one key), then one row per key (or per
  business tuple without keys), then the key-completeness flag.
* Gold: one row with count, mean, minimum and maximum of each int, bigint, float or double
  business column, or a row count when there is none; the run id comes last.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from layercake.config import LINEAGE_COLUMNS
from layercake.functions.columns import GOLD_SUMMARY_TYPES, col, summary_columns
from layercake.operators.clean import clean_strings
from layercake.operators.dedup import PLACE, dedup_by_key, dedup_full_row, dedup_stored_by_key
from layercake.operators.lineage import add_lineage
from layercake.operators.quality import flag_pk_complete


def stamp_lineage(rows: DataFrame, run_id: str, ingest_ts: datetime) -> DataFrame:
    """Turn reader output (file columns + `_source_file`) into Bronze rows."""
    file_cols = [c for c in rows.columns if c != "_source_file"]
    renamed = rows.withColumnRenamed("_source_file", "__src")
    stamped = add_lineage(renamed, run_id, ingest_ts, F.col("__src"))
    return stamped.select(*[col(c) for c in file_cols], *[col(c) for c in LINEAGE_COLUMNS])


def build_silver(
    bronze: DataFrame,
    keys: Sequence[str] = (),
    keep_null_keys: bool = False,
    order_by: Column | None = None,
) -> DataFrame:
    """Clean, deduplicate and flag Bronze rows into Silver.

    Rows of a stored table that come `with_places` take less memory to deduplicate by key.
    """
    cleaned = clean_strings(bronze)
    keys = list(keys)
    if set(PLACE) <= set(bronze.columns):
        if keys and not keep_null_keys and order_by is None:
            return flag_pk_complete(clean_strings(dedup_stored_by_key(bronze, cleaned, keys)), keys)
        cleaned = cleaned.drop(*PLACE)
    if keys:
        kept = dedup_by_key(cleaned, keys, keep_null_keys=keep_null_keys, order_by=order_by)
        return flag_pk_complete(kept, keys)
    return dedup_full_row(cleaned, order_by=order_by)


# Statistics of the Gold summary by the suffix of their column names.
STATISTICS: dict[str, Callable[[Column], Column]] = {
    "count": F.count,
    "avg": F.avg,
    "min": F.min,
    "max": F.max,
}


def numeric_summary(
    silver: DataFrame,
    run_id: str,
    columns: Sequence[str] | None = None,
    types=GOLD_SUMMARY_TYPES,
    statistics: Sequence[str] = tuple(STATISTICS),
) -> DataFrame:
    """One row: `<column>__<statistic>` for each summarised column, then `_run_id`.

    By default the int, bigint, float and double business columns are summarised, in
    schema order; pass `columns` to choose (any numeric type; a decimal mean stays
    decimal). Without any such column the result is :func:`row_count`. All statistics come
    from one aggregation, whose partial form runs before the single-partition exchange.
    """
    chosen = summary_columns(silver, types) if columns is None else columns
    wanted = {f"{c}__{s}": STATISTICS[s](col(c)) for c in chosen for s in statistics}
    if not wanted:
        return row_count(silver, run_id)
    return silver.agg(*(value.alias(name) for name, value in wanted.items())).select(
        "*", F.lit(run_id).alias("_run_id")
    )


def row_count(silver: DataFrame, run_id: str) -> DataFrame:
    """Gold for a table without numeric columns: `row_count`, then `_run_id`."""
    return silver.agg(F.count(F.lit(1)).alias("row_count")).withColumn("_run_id", F.lit(run_id))
