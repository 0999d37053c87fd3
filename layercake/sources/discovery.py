"""Discovery: what a dataset's folder holds, and which reader to use for it.

Both steps run as aggregations over the storage listing, never over file content, so they
cost one pass over listing rows however large the files are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from layercake.functions.strings import extension
from layercake.sources.landing import relative_path

# Formats chosen from extensions, in order of precedence, and the fallback.
FORMAT_PRECEDENCE = ("delta", "parquet", "json", "csv")
DEFAULT_FORMAT = "csv"


def source_inventory(datasets: DataFrame, listing: DataFrame) -> DataFrame:
    """Per dataset: distinct paths found at any depth and the sorted extensions seen.

    Markers and hidden files are counted too, as a storage listing shows them. A dataset with
    no listing rows gets 0 files, an empty list and ``runnable = false``; such a dataset must
    not run.
    """
    per_path = listing.select("dataset", "path").distinct()
    found = per_path.groupBy("dataset").agg(
        F.count("*").alias("files_found"),
        F.sort_array(F.collect_set(extension(F.col("path")))).alias("detected_formats"),
    )
    out = datasets.select("dataset").join(found, "dataset", "left")
    files = F.coalesce(F.col("files_found"), F.lit(0)).cast("bigint")
    return out.select(
        "dataset",
        files.alias("files_found"),
        F.coalesce(F.col("detected_formats"), F.array().cast("array<string>")).alias(
            "detected_formats"
        ),
        (files > 0).alias("runnable"),
    )


def top_level_children(path: Column, source_path: Column) -> Column:
    """Name of the direct child of the folder that holds `path` (folders end in '/')."""
    rel = relative_path(path, source_path)
    first = F.substring_index(rel, "/", 1)
    return F.when(F.instr(rel, "/") > 0, F.concat(first, F.lit("/"))).otherwise(rel)


def _child_format(child: Column) -> Column:
    ext = F.when(F.instr(child, ".") > 0, F.lower(F.substring_index(child, ".", -1)))
    return F.when(child == "_delta_log/", F.lit("delta")).otherwise(ext)


def detect_format(datasets: DataFrame, listing: DataFrame) -> DataFrame:
    """Resolve each dataset's format: the declared one, or else by its folder's children.

    A declared format other than '' or 'auto' is returned exactly as typed. Otherwise the
    direct children of the folder (files in it and its first-level folders, from any listing
    of the dataset) are inspected: delta (also for a `_delta_log/` folder) wins over parquet,
    json and csv; with none of them the result is csv. Only the top level counts, so
    `.jsonl`, `.json.gz`, `.txt` and `year=` folders resolve to csv.
    """
    children = listing.select("dataset", "path").join(
        datasets.select("dataset", "source_path"), "dataset"
    )
    fmt = _child_format(top_level_children(F.col("path"), F.col("source_path")))
    rank = F.array_position(F.array(*[F.lit(f) for f in FORMAT_PRECEDENCE]), fmt)
    sniffed = (
        children.select("dataset", fmt.alias("fmt"), rank.alias("rank"))
        .where("rank > 0")
        .groupBy("dataset")
        .agg(F.min_by("fmt", "rank").alias("sniffed"))
    )
    declared = F.col("source_format")
    is_declared = declared.isNotNull() & (declared != "") & (declared != "auto")
    return (
        datasets.select("dataset", "source_format")
        .join(sniffed, "dataset", "left")
        .select(
            "dataset",
            F.when(is_declared, declared)
            .otherwise(F.coalesce(F.col("sniffed"), F.lit(DEFAULT_FORMAT)))
            .alias("resolved_format"),
        )
    )


def detect_dataset_format(listing: DataFrame, source_path: str, declared: str | None) -> str:
    """The resolved format of one dataset, from its own listing rows.

    A declared format needs no Spark job; otherwise one aggregation over the listing finds
    the best-ranked format among the folder's direct children.
    """
    if declared is not None and declared not in ("", "auto"):
        return declared
    fmt = _child_format(top_level_children(F.col("path"), F.lit(source_path)))
    rank = F.array_position(F.array(*[F.lit(f) for f in FORMAT_PRECEDENCE]), fmt)
    row = (
        listing.select(fmt.alias("fmt"), rank.alias("rank"))
        .where("rank > 0")
        .agg(F.min_by("fmt", "rank").alias("sniffed"))
        .first()
    )
    return row["sniffed"] or DEFAULT_FORMAT


def reader_format(resolved: str) -> str:
    """The reader to use for a resolved format name: trimmed and lower-cased."""
    return resolved.strip().lower()


def file_format(path: Column) -> Column:
    """The format a single file is read as, from its lower-cased last extension."""
    return extension(path)
