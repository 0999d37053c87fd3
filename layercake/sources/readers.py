"""Read the data files of a dataset in its resolved format, as file columns plus path.

Each reader returns the rows of the given files with the file's path in `_source_file`,
taken before any union so that lineage is exact. Files whose extension belongs to a known
format other than the resolved one are left out, as they would not parse.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from layercake.functions.strings import extension
from layercake.sources import csv as csv_source
from layercake.sources import delta as delta_source
from layercake.sources import jsonl
from layercake.sources.discovery import reader_format
from layercake.sources.landing import LandingZone

# File extensions of each known format (lower case; compression suffixes are not formats).
KNOWN_EXTENSIONS = {
    "parquet": ("parquet",),
    "json": ("json", "jsonl", "ndjson"),
    "csv": ("csv", "tsv"),
}


def _other_format(ext, fmt: str):
    others = [e for f, exts in KNOWN_EXTENSIONS.items() if f != fmt for e in exts]
    return ext.isin(*others) if others else F.lit(False)


def files_for_format(files: DataFrame, fmt: str) -> DataFrame:
    """The data files a reader of `fmt` takes: all but those of another known format."""
    ext = extension(F.col("path"))
    return files.where(~F.coalesce(_other_format(ext, fmt), F.lit(False)))


def partition_values(relative_path) -> F.Column:
    """`key=value` folder segments of a relative path as a map of strings."""
    segments = F.split(relative_path, "/")
    folders = F.slice(segments, 1, F.greatest(F.size(segments) - 1, F.lit(0)))
    kv = F.filter(folders, lambda s: F.instr(s, "=") > 0)
    return F.map_from_entries(
        F.transform(
            kv,
            lambda s: F.struct(
                F.substring_index(s, "=", 1).alias("k"),
                F.substring(s, F.instr(s, "=") + 1, F.length(s)).alias("v"),
            ),
        )
    )


def partition_columns(files: DataFrame) -> list[tuple[str, str]]:
    """Partition keys found in the files' folders and their inferred types (int or string).

    Keys are taken in the order they appear in paths; a key whose values are all integers
    is int (bigint when one does not fit), otherwise string. One row per key reaches the
    driver.
    """
    first_path = files.select("relative_path").where(F.instr("relative_path", "=") > 0).first()
    if first_path is None:
        return []
    pv = files.select(F.explode(partition_values(F.col("relative_path"))).alias("k", "v"))
    is_int = F.regexp_like(F.col("v"), F.lit(r"^[+-]?[0-9]+$"))
    rows = (
        pv.groupBy("k")
        .agg(
            F.bool_and(is_int & F.col("v").try_cast("int").isNotNull()).alias("as_int"),
            F.bool_and(is_int & F.col("v").try_cast("bigint").isNotNull()).alias("as_long"),
        )
        .collect()
    )
    order = {r["k"]: i for i, r in enumerate(rows)}
    segs = [s.split("=", 1)[0] for s in first_path["relative_path"].split("/")[:-1] if "=" in s]
    order = {k: i for i, k in enumerate(segs + [k for k in order if k not in segs])}
    out = []
    for r in sorted(rows, key=lambda r: order.get(r["k"], 1 << 20)):
        out.append((r["k"], "int" if r["as_int"] else "bigint" if r["as_long"] else "string"))
    return out


# Where a row was read: (listed_ts, file_id, line_no), in the order in which rows arrived.
POSITION = "_position"


def read_parquet(
    zone: LandingZone, files: DataFrame, with_partitions: bool = False, with_positions: bool = False
) -> DataFrame:
    """Rows of Parquet data files, values as stored.

    Optional columns are the partition values from paths, and each row's `_position`.
    """
    cols = zone.parquet_file_columns()
    keep = ["path"] + (["relative_path"] if with_partitions else [])
    keep += ["listed_ts"] if with_positions else []
    rows = zone.rows_of(files, keep=keep)
    out = [F.col(c) for c in cols]
    if with_partitions:
        pv = partition_values(F.col("relative_path"))
        for name, typ in partition_columns(files):
            out.append(pv.getItem(name).try_cast(typ).alias(name))
    if with_positions:
        out.append(F.struct("listed_ts", "file_id", "line_no").alias(POSITION))
    return rows.select(*out, F.col("path").alias("_source_file"))


def read_json(
    zone: LandingZone, files: DataFrame, stored: dict[str, str] | None = None
) -> DataFrame:
    """Rows of JSON Lines files with an inferred top-level schema.

    For rows that go into a table, `stored` gives its column types; see `jsonl.schema_onto`.
    """
    lines = zone.lines_of(files, "json", keep=["path"])
    schema, reshaped = jsonl.schema_onto(lines, stored or {})
    parsed = jsonl.parse_lines(lines, schema, keep=["path"], reshaped=reshaped)
    return parsed.withColumnRenamed("path", "_source_file")


def read_csv(zone: LandingZone, files: DataFrame, infer_types: bool = False) -> DataFrame:
    """Records of CSV files aligned by header name, as text (or with inferred types)."""
    if zone.csv_lines is None:
        raise ValueError("this landing zone holds no CSV lines")
    rows = csv_source.read_csv_lines(zone.csv_lines, files, keep=["path"])
    rows = rows.withColumnRenamed("path", "_source_file")
    if infer_types:
        cols = [c for c in rows.columns if c != "_source_file"]
        rows = csv_source.apply_types(rows, csv_source.infer_types(rows, cols))
    return rows


def read_delta(zone: LandingZone, files: DataFrame) -> DataFrame:
    """Rows of the live files of every readable table folder among the given files."""
    if zone.delta_log is None:
        raise ValueError("this landing zone holds no commit logs")
    live = delta_source.readable_live_files(zone.delta_log, files.drop("table_path"))
    cols = zone.parquet_file_columns()
    rows = zone.rows_of(live, keep=["path", "table_path"])
    return rows.select(*[F.col(c) for c in cols], F.col("path").alias("_source_file"))


def read_text(zone: LandingZone, files: DataFrame) -> DataFrame:
    """Every line of the files as a `value` column, as a plain text reader gives them."""
    lines = zone.text_lines_of(files, keep=["path"])
    return lines.select(F.col("line").alias("value"), F.col("path").alias("_source_file"))


def read_format(
    zone, files: DataFrame, resolved_format: str, source_path: str | None = None, **options
) -> DataFrame:
    """Dispatch on a resolved or declared format name (trimmed, case-insensitive).

    `zone` is a table-described :class:`LandingZone` or a storage folder zone
    (:class:`layercake.sources.files.StorageZone`), which reads with Spark's file sources.
    """
    fmt = reader_format(resolved_format)
    if hasattr(zone, "read_parquet") and not isinstance(zone, LandingZone):
        selected = files if fmt in ("delta",) else files_for_format(files, fmt)
        return zone.read(selected, fmt, source_path=source_path, **options)
    if fmt == "parquet":
        return read_parquet(zone, files_for_format(files, fmt), **options)
    if fmt == "json":
        return read_json(zone, files_for_format(files, fmt), **options)
    if fmt == "csv":
        return read_csv(zone, files_for_format(files, fmt), **options)
    if fmt == "delta":
        return read_delta(zone, files)
    if fmt == "text":
        return read_text(zone, files)
    raise ValueError(
        f"format {resolved_format!r} has no content in this landing zone; "
        "read such folders from storage with layercake.sources.files.read_folder"
    )


def read_contents(
    zone,
    files: DataFrame,
    resolved_format: str,
    declared_format: str | None = None,
    source_path: str | None = None,
    stored: dict[str, str] | None = None,
    infer_types: bool = False,
    with_positions: bool = False,
) -> DataFrame:
    """Rows of a dataset's files for a table whose column types are `stored`.

    Detection falls back to csv when it sees no known format at the top of the folder. Each
    file is then read as what its own name says: Parquet, JSON Lines, or else CSV. Parquet files
    get columns for their `key=value` folders. With `infer_types`, text columns of CSV files get
    the types that their values fit, except those that the table keeps as text. With
    `with_positions`, rows of landed Parquet files get their `_position`; other rows have none.
    """
    fmt, stored = reader_format(resolved_format), stored or {}

    def typed(rows: DataFrame) -> DataFrame:
        text = [n for n, t in rows.dtypes if t == "string" and stored.get(n) != "string"]
        text = [n for n in text if n != "_source_file"]
        return csv_source.apply_types(rows, csv_source.infer_types(rows, text))

    if not isinstance(zone, LandingZone):
        rows = read_format(zone, files, fmt, source_path=source_path)
        return typed(rows) if infer_types and fmt == "csv" else rows
    if fmt == "csv" and reader_format(declared_format or "") != "csv":
        path = F.lower("path")
        holds = (
            F.when(path.endswith(".parquet"), "parquet")
            .when(F.regexp_like(path, F.lit(r"\.(json|jsonl|ndjson)(\.gz)?$")), "json")
            .otherwise("csv")
        )
        formats = sorted(r[0] for r in files.select(holds).distinct().collect()) or ["csv"]
    else:
        holds, formats = F.lit(fmt), [fmt]
    options = {"parquet": {"with_partitions": True, "with_positions": with_positions}, "json": {"stored": stored}}
    parts = [read_format(zone, files.where(holds == f), f, **options.get(f, {})) for f in formats]
    if infer_types:
        parts = [typed(rows) if f == "csv" else rows for f, rows in zip(formats, parts)]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
