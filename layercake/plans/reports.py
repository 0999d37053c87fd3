"""Reports on a landing zone and its rows, to plan and check a load.

They answer the questions a loader raises before trusting its output: which values survive
cleaning oddly, which keys are skewed or conflicting, which files are late, overwritten,
re-sent or malformed, and how schemas drift. Every report is one or two aggregations over
rows or listings; nothing is collected but small results.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from layercake.functions.columns import col, comparable
from layercake.functions.strings import (
    clean,
    has_other_whitespace_at_end,
    is_blank_after_trim,
    is_blank_line,
    strip_bom,
    strip_trailing_cr,
)
from layercake.sources import jsonl
from layercake.sources.csv import header_names

DAY_MICROS = 86_400 * 1_000_000


def _unpivot_structs(df: DataFrame, entries: list) -> DataFrame:
    return df.select(F.explode(F.array(*entries)).alias("e")).select("e.*")


def whitespace_anomalies(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per column: cleaned values that still start or end with tab, CR, LF or U+00A0."""
    aggs = [
        F.count_if(has_other_whitespace_at_end(clean(col(c)))).alias(f"a{i}")
        for i, c in enumerate(columns)
    ]
    counts = rows.agg(*aggs)
    entries = [
        F.struct(F.lit(c).alias("column"), F.col(f"a{i}").cast("bigint").alias("anomalous"))
        for i, c in enumerate(columns)
    ]
    return _unpivot_structs(counts, entries)


def numeric_special_values(rows: DataFrame, column: str) -> DataFrame:
    """Counts of values that change Gold results: nulls, NaN, -0.0, negatives and huge values."""
    c = col(column)
    nan = F.isnan(c)
    neg_zero = (c == 0) & (c.cast("string") == "-0.0")
    return rows.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(c.isNull()).alias("nulls"),
        F.count_if(nan).alias("nans"),
        F.count_if(neg_zero).alias("negative_zero"),
        F.count_if((c < 0) & ~nan).alias("negatives"),
        F.count_if((c > 1e9) & ~nan).alias("huge"),
    )


def column_null_profile(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per column: all rows, nulls, blank strings after trimming and whether all are null."""
    aggs = [F.count(F.lit(1)).alias("rows")]
    for i, name in enumerate(columns):
        dt = rows.schema[name].dataType
        aggs.append(F.count_if(col(name).isNull()).alias(f"n{i}"))
        blanks = (
            F.count_if(is_blank_after_trim(col(name)))
            if isinstance(dt, T.StringType)
            else F.lit(0).cast("bigint")
        )
        aggs.append(blanks.alias(f"b{i}"))
    counts = rows.agg(*aggs)
    entries = [
        F.struct(
            F.lit(name).alias("column"),
            F.col("rows").alias("rows"),
            F.col(f"n{i}").cast("bigint").alias("nulls"),
            F.col(f"b{i}").cast("bigint").alias("blanks"),
            (F.col(f"n{i}") == F.col("rows")).alias("all_null"),
        )
        for i, name in enumerate(columns)
    ]
    return _unpivot_structs(counts, entries)


def file_quality(rows: DataFrame, columns: Sequence[str], key: str, name: str) -> DataFrame:
    """Per file: rows, null keys, blank names, and rows repeated whole inside the file.

    Repeats compare all listed columns with nulls equal and NaN equal to NaN; they are
    counted as rows minus distinct rows, from a per-(file, row) aggregation.
    """
    forms = [comparable(c, rows.schema[c].dataType).alias(f"_k{i}") for i, c in enumerate(columns)]
    per_row = rows.groupBy("_source_file", *forms).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(col(key).isNull()).alias("null_keys"),
        F.count_if(is_blank_after_trim(col(name))).alias("blank_names"),
    )
    return per_row.groupBy("_source_file").agg(
        F.sum("n").alias("rows"),
        F.sum("null_keys").alias("null_ids"),
        F.sum("blank_names").alias("blank_names"),
        (F.sum("n") - F.count(F.lit(1))).alias("repeated_rows"),
    )


def duplicate_keys(rows: DataFrame, key: str, time_column: str) -> DataFrame:
    """Keys found in at least two rows, with their rows, files and first and last update."""
    return (
        rows.where(col(key).isNotNull())
        .groupBy(key)
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("_source_file").alias("files"),
            F.min(time_column).alias("first_update"),
            F.max(time_column).alias("last_update"),
        )
        .where("rows >= 2")
    )


def key_conflicts(rows: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Keys whose rows disagree: more than one distinct tuple of the other columns."""
    forms = [comparable(c, rows.schema[c].dataType).alias(f"_k{i}") for i, c in enumerate(columns)]
    versions = rows.where(col(key).isNotNull()).groupBy(key, *forms).agg(
        F.count(F.lit(1)).alias("n")
    )
    return (
        versions.groupBy(key)
        .agg(F.sum("n").alias("rows"), F.count(F.lit(1)).alias("versions"))
        .where("versions >= 2")
    )


def top_keys(rows: DataFrame, key: str, k: int = 10) -> DataFrame:
    """The k keys with most rows (ties by key), with their share of all rows."""
    total = rows.count()
    top = (
        rows.where(col(key).isNotNull())
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("rows"))
        .orderBy(F.col("rows").desc(), col(key).asc())
        .limit(k)
    )
    rank = F.row_number().over(Window.orderBy(F.col("rows").desc(), col(key).asc()))
    return top.select(
        rank.cast("int").alias("rank"),
        col(key),
        "rows",
        (F.col("rows") / F.lit(float(total) if total else None)).cast("double").alias("share"),
    )


def late_arrivals(listing: DataFrame, min_days: int = 30) -> DataFrame:
    """Listings whose modification time is at least `min_days` before the listing time."""
    lag = F.unix_micros("listed_ts") - F.unix_micros("modified_ts")
    return listing.where(lag >= F.lit(min_days * DAY_MICROS)).select(
        "file_id", "dataset", "path", F.floor(lag / F.lit(DAY_MICROS)).cast("int").alias("lag_days")
    )


def overwritten_paths(listing: DataFrame) -> DataFrame:
    """Paths listed more than once, with the file id of the current listing."""
    return (
        listing.groupBy("path")
        .agg(
            F.first("dataset").alias("dataset"),
            F.count(F.lit(1)).alias("listings"),
            F.min("listed_ts").alias("first_listed"),
            F.max("listed_ts").alias("last_listed"),
            F.max_by("file_id", F.struct("listed_ts", "file_id")).alias("current_file_id"),
        )
        .where("listings >= 2")
    )


def launch_validation(requests: DataFrame) -> DataFrame:
    """Check each discovery record: 'no_files', 'bad_scheme' or accepted."""
    found = F.col("files_found")
    path = F.col("abfss_path")
    reason = F.when(found.isNull() | (found <= 0), F.lit("no_files")).when(
        path.isNull() | ~path.startswith("abfss://"), F.lit("bad_scheme")
    )
    return requests.select("request_id", reason.isNull().alias("accepted"), reason.alias("reason"))


def csv_header_groups(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Per dataset and exact header line: files with it, first listing, normalized header."""
    headers = lines.where(F.col("line_no") == 1).select(
        "file_id", strip_trailing_cr(F.col("line")).alias("header")
    )
    joined = headers.join(files.select("file_id", "dataset", "listed_ts"), "file_id")
    return joined.groupBy("dataset", "header").agg(
        F.count_distinct("file_id").alias("files"),
        F.min("listed_ts").alias("first_listed"),
    ).withColumn("normalized", F.lower(strip_bom(F.col("header"))))


def file_columns_csv(lines: DataFrame) -> DataFrame:
    """(file_id, column) from each CSV file's header."""
    headers = lines.where(F.col("line_no") == 1).select(
        "file_id", header_names(strip_trailing_cr(F.col("line"))).alias("names")
    )
    return headers.select("file_id", F.explode("names").alias("column")).distinct()


def file_columns_json(lines: DataFrame) -> DataFrame:
    """(file_id, column) from the top-level keys of each JSON file's object lines."""
    keys = F.map_keys(jsonl.parsed_object(F.col("line")).cast("map<string,variant>"))
    return lines.select("file_id", F.explode(keys).alias("column")).distinct()


def schema_drift(file_columns: DataFrame, files: DataFrame) -> DataFrame:
    """Per dataset and column: files having it, first and last listing time."""
    joined = file_columns.join(files.select("file_id", "dataset", "listed_ts"), "file_id")
    return joined.groupBy("dataset", "column").agg(
        F.count_distinct("file_id").alias("files"),
        F.min("listed_ts").alias("first_listed"),
        F.max("listed_ts").alias("last_listed"),
    )


def json_corrupt_records(lines: DataFrame) -> DataFrame:
    """Per file with any corrupt line: corrupt lines and non-blank lines."""
    nonblank = lines.where(~is_blank_line(F.col("line")))
    return (
        nonblank.groupBy("path")
        .agg(
            F.count_if(jsonl.is_corrupt(F.col("line"))).alias("corrupt_lines"),
            F.count(F.lit(1)).alias("total_lines"),
        )
        .where("corrupt_lines > 0")
        .withColumnRenamed("path", "_source_file")
    )


def retried_uploads(rows: DataFrame, files: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Files whose rows repeat another file's rows exactly, with the original's path.

    Each file gets a fingerprint (row count and two independent sums of row hashes over
    line_no and all columns); files sharing one form a candidate group whose original is the
    earliest listed (then least file_id). Only the rows of such groups are read again. Each is
    compared with the original's row of the same line_no, which sorts first among them.
    """
    cols = [col(c) for c in columns]
    per_file = rows.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.xxhash64(F.col("line_no"), *cols).cast("decimal(38,0)")).alias("h1"),
        F.sum(F.hash(F.col("line_no"), *cols).cast("decimal(38,0)")).alias("h2"),
    )
    fp = per_file.join(files.select("file_id", "path", "dataset", "listed_ts"), "file_id")
    originals = fp.groupBy("n", "h1", "h2").agg(
        F.min(F.struct("listed_ts", "file_id", "path")).alias("orig"),
        F.count(F.lit(1)).alias("members"),
    ).where("members > 1")
    members = fp.join(originals, ["n", "h1", "h2"]).select(
        "file_id", "path", "dataset", "n",
        F.col("orig.file_id").alias("orig_id"), F.col("orig.path").alias("copy_of"),
    )
    is_copy = F.col("file_id") != F.col("orig_id")
    line = Window.partitionBy("orig_id", "line_no").orderBy(is_copy)
    same = (F.first("file_id").over(line) == F.col("orig_id")) & F.first("row").over(line).eqNullSafe(
        F.col("row")
    )
    checked = (
        rows.select("file_id", "line_no", F.struct(*cols).alias("row"))
        .join(members, "file_id")
        .withColumn("same", same)
        .where(is_copy)
        .groupBy("file_id", "path", "dataset", "copy_of", "n")
        .agg(F.count_if("same").alias("matched"))
        .where(F.col("matched") == F.col("n"))
    )
    return checked.select("path", "dataset", "copy_of")
