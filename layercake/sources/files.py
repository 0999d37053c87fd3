"""A landing zone read straight from storage with Spark's own file sources.

Listing uses the ``binaryFile`` source without selecting ``content``, so no file body is read;
hidden files and folders (names starting with '_' or '.') are skipped as Spark's file index
does. Content is read with Spark's Parquet, JSON and CSV readers (``_metadata.file_path``
gives each row's file before any union):

* Parquet: ``mergeSchema`` across files, and partition columns from ``key=value`` folders
  below the dataset folder (``basePath``).
* JSON Lines: an inferred, possibly nested schema; malformed lines land in
  ``_corrupt_record``.
* CSV: each file is read once as text and its records are mapped to the names of its own
  header, so files whose headers differ stay aligned. Quoted fields may span lines, and
  '""' is an escaped quote.
* Any other format name is passed straight to ``spark.read.format``.

The same zone feeds the stream engine: :func:`listing_stream` turns a ``binaryFile`` stream
of the folder into listing rows, and each micro-batch is read with these readers.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from layercake.functions.columns import col
from layercake.sources import csv as csv_source
from layercake.sources.delta import live_files, partition_columns, require_readable
from layercake.sources.landing import (
    LISTING_COLUMNS,
    is_data_path,
    relative_to_folder,
    utc_instant,
)

# Keep every file a stream sees, however old its modification time (about 100 years).
MAX_FILE_AGE = "36500d"


def _path_text(col: Column) -> Column:
    """A file path as listed: `_metadata.file_path` is URL-encoded, listings are not."""
    return F.url_decode(col)


def _listing_rows(files: DataFrame, dataset: str) -> DataFrame:
    return files.select(
        F.xxhash64("path", "modificationTime").alias("file_id"),
        F.lit(dataset).alias("dataset"),
        F.col("path"),
        F.col("length").alias("size_bytes"),
        F.col("modificationTime").alias("modified_ts"),
        F.current_timestamp().alias("listed_ts"),
    )


class StorageZone:
    """Datasets read from their storage folders; `datasets` is the registry (optional)."""

    def __init__(self, spark: SparkSession, datasets: DataFrame | None = None):
        self._spark = spark
        self.datasets = datasets
        self._listings: dict[tuple[str, str], DataFrame] = {}

    @property
    def spark(self) -> SparkSession:
        return self._spark

    # -- listings -----------------------------------------------------------------------

    def listing_of(self, dataset: str, source_path: str) -> DataFrame:
        """One listing row per visible file under the folder, at any depth."""
        key = (dataset, source_path)
        if key not in self._listings:
            try:
                files = (
                    self._spark.read.format("binaryFile")
                    .option("recursiveFileLookup", "true")
                    .load(source_path)
                    .select("path", "modificationTime", "length")
                )
            except Exception as exc:
                raise FileNotFoundError(f"cannot list {source_path}: {exc}") from exc
            self._listings[key] = _listing_rows(files, dataset)
        return self._listings[key]

    def data_files(self, dataset: str, source_path: str, before=None, listing=None) -> DataFrame:
        rows = listing if listing is not None else self.listing_of(dataset, source_path)
        if before is not None:
            rows = rows.where(F.col("modified_ts") < utc_instant(before))
        rel = relative_to_folder(F.col("path"), source_path)
        return rows.withColumn("relative_path", rel).where(is_data_path(F.col("relative_path")))

    def commit_log(self, source_path: str) -> DataFrame:
        """Commit-log lines of the table folders under (or at) `source_path`.

        Returns (table_path, version, line_no, line). Commit files are small, so each is read
        whole and split into lines, which keeps line order exact.
        """
        patterns = self._log_folders(source_path.rstrip("/"))
        if not patterns:
            raise FileNotFoundError(f"no commit log under {source_path}")
        logs = self._spark.read.option("wholetext", "true").text(
            [f"{p}/*.json" for p in patterns]
        )
        path = _path_text(F.col("_metadata.file_path"))
        return logs.select(
            F.regexp_extract(path, r"^(.*)/_delta_log/[^/]*$", 1).alias("table_path"),
            F.regexp_extract(path, r"/(\d+)\.json$", 1).cast("bigint").alias("version"),
            F.posexplode(F.split(F.regexp_replace("value", "\n$", ""), "\n")).alias("pos", "line"),
        ).select("table_path", "version", (F.col("pos") + 1).alias("line_no"), "line")

    def _log_folders(self, root: str) -> list[str]:
        """Glob patterns of the commit-log folders at or below `root`.

        A table folder lies above its data files, so the deepest file bounds the search.
        """
        inside = relative_to_folder(F.col("path"), f"{root}/")
        depth = self.listing_of("", root).agg(F.max(F.size(F.split(inside, "/")))).first()[0]
        found = []
        for level in range(depth or 1):
            pattern = f"{root}{'/*' * level}/_delta_log"
            try:
                self._spark.read.format("binaryFile").load(pattern).select("path").limit(1).count()
                found.append(pattern)
            except AnalysisException as error:
                if error.getCondition() != "PATH_NOT_FOUND":
                    raise
        return found

    def resolve_format(self, dataset: str, source_path: str, declared: str | None) -> str:
        """Declared format, else delta when a commit log exists, else by the folder's files."""
        from layercake.sources.discovery import detect_dataset_format

        if declared is not None and declared not in ("", "auto"):
            return declared
        if self._log_folders(source_path.rstrip("/")):
            return "delta"
        listing = self.listing_of(dataset, source_path).withColumn(
            "path", F.concat(F.lit(source_path.rstrip("/") + "/"),
                             relative_to_folder(F.col("path"), source_path))
        )
        return detect_dataset_format(listing, source_path, None)

    # -- readers ------------------------------------------------------------------------

    @staticmethod
    def _paths(files: DataFrame) -> list[str]:
        """Paths to hand to a reader; the reader itself needs them on the driver."""
        return [r["path"] for r in files.select("path").collect()]

    def read(self, files: DataFrame, fmt: str, source_path: str | None = None, **options) -> DataFrame:
        if fmt == "delta":
            return self.read_delta(source_path)
        paths = self._paths(files)
        if not paths:
            raise FileNotFoundError("no data file to read")
        if fmt == "parquet":
            return self.read_parquet(paths, source_path)
        if fmt == "json":
            return self.read_json(paths)
        if fmt == "csv":
            return self.read_csv(paths, infer_types=options.get("infer_types", False))
        reader = self._spark.read.format(fmt)
        for k, v in options.items():
            reader = reader.option(k, v)
        return reader.load(paths).withColumn(
            "_source_file", _path_text(F.col("_metadata.file_path"))
        )

    def read_delta(self, source_path: str) -> DataFrame:
        """Rows of the live files of every table under `source_path`, with partition columns.

        Data files don't hold the partition columns; their values come from the commit log. A
        table whose log can't be read is refused by name, so that no rows go missing unnoticed.
        """
        log = self.commit_log(source_path)
        require_readable(log)
        live = live_files(log).select(
            F.concat("table_path", F.lit("/"), F.url_decode("path")).alias("_source_file"),
            F.col("partition_values").alias("_partition"),
        )
        paths = [r[0] for r in live.select("_source_file").collect()]
        if not paths:
            raise FileNotFoundError(f"no live file in the tables under {source_path}")
        rows = self.read_parquet(paths)
        partitions = partition_columns(log)
        if not partitions:
            return rows
        stored = [c for c in rows.columns if c not in partitions and c != "_source_file"]
        values = [F.col("_partition")[name].cast(kind).alias(name) for name, kind in partitions.items()]
        return rows.join(live, "_source_file").select(*map(col, stored), *values, "_source_file")

    def read_parquet(self, paths: list[str], source_path: str | None = None) -> DataFrame:
        reader = self._spark.read.option("mergeSchema", "true")
        if source_path:
            reader = reader.option("basePath", source_path)
        df = reader.parquet(*paths)
        return df.withColumn("_source_file", _path_text(F.col("_metadata.file_path")))

    def read_json(self, paths: list[str]) -> DataFrame:
        df = (
            self._spark.read.option("mode", "PERMISSIVE")
            .option("columnNameOfCorruptRecord", "_corrupt_record")
            .json(paths)
        )
        return df.withColumn("_source_file", _path_text(F.col("_metadata.file_path")))

    def text_lines(self, paths: list[str]) -> tuple[DataFrame, DataFrame]:
        """Lines of text files read once: (file_id, line_no, line) and the files' listing.

        A file may be split across tasks; lines are numbered per file by split start, then
        position within the split, which is the order they have in the file.
        """
        raw = self._spark.read.text(paths).select(
            F.xxhash64(_path_text(F.col("_metadata.file_path"))).alias("file_id"),
            _path_text(F.col("_metadata.file_path")).alias("path"),
            F.col("_metadata.file_modification_time").alias("listed_ts"),
            F.col("_metadata.file_block_start").alias("_start"),
            F.monotonically_increasing_id().alias("_pos"),
            F.col("value").alias("line"),
        )
        order = Window.partitionBy("file_id").orderBy("_start", "_pos")
        lines = raw.select("file_id", F.row_number().over(order).alias("line_no"), "line")
        files = raw.select("file_id", "path", "listed_ts").distinct()
        return lines, files

    def read_csv(self, paths: list[str], infer_types: bool = False) -> DataFrame:
        """CSV files with a header per file, aligned by lower-cased column name.

        Each file is read once as text; records are assembled across quoted line breaks and
        split with the same code as landed CSV lines (see :mod:`layercake.sources.csv`).
        """
        lines, files = self.text_lines(paths)
        rows = csv_source.read_csv_lines(lines, files, keep=["path"])
        rows = rows.withColumnRenamed("path", "_source_file")
        if infer_types:
            cols = [c for c in rows.columns if c != "_source_file"]
            rows = csv_source.apply_types(rows, csv_source.infer_types(rows, cols))
        return rows


def listing_stream(spark: SparkSession, source_path: str, dataset: str,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """The folder as a stream of listing rows: each new file once, whatever its age."""
    reader = (
        spark.readStream.format("binaryFile")
        .schema("path string, modificationTime timestamp, length bigint, content binary")
        .option("recursiveFileLookup", "true")
        .option("maxFileAge", MAX_FILE_AGE)
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    files = reader.load(source_path).select("path", "modificationTime", "length")
    return _listing_rows(files, dataset).select(*LISTING_COLUMNS)
