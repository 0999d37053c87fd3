"""A landing zone described by tables: the storage listing and the content of listed files.

Object stores can export their listing as a table (a storage inventory) and loaders can
land file content as rows keyed by file and position. This module reads a landing zone in
that shape:

* ``listing``  (file_id, dataset, path, size_bytes, modified_ts, listed_ts): one row per time
  a file was seen. A path overwritten in place is listed again with a new file_id.
* ``parquet_rows`` (file_id, line_no, <file columns...>): the rows of columnar files.
* ``json_lines`` / ``csv_lines`` (file_id, line_no, line): the physical lines of text files.
* ``delta_log`` (table_path, version, line_no, line): commit-log actions of table folders.

The *current* listing of a path is its latest (greatest listed_ts, then file_id); the
*first* listing its earliest. A *data file* is a current listing none of whose path segments
below the dataset folder starts with '_' or '.', which excludes markers, checkpoints and
hidden files.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

LISTING_COLUMNS = ("file_id", "dataset", "path", "size_bytes", "modified_ts", "listed_ts")

# Table names of a landing-zone export, by role.
DEFAULT_TABLES = {
    "listing": "drop_files",
    "parquet_rows": "raw_rows",
    "json_lines": "json_lines",
    "csv_lines": "csv_lines",
    "delta_log": "delta_log",
    "datasets": "datasets",
    "launch_requests": "launch_requests",
}

MANY_FILES = 500_000  # up to so many, every task may get the list of the files to load


def utc_instant(value: datetime | str) -> Column:
    """A timestamp literal for a UTC time, whatever the session time zone.

    Strings such as '2026-02-15 00:00:00' are read as UTC; naive datetimes are taken as UTC.
    """
    when = datetime.fromisoformat(value) if isinstance(value, str) else value
    if when.tzinfo is None:
        when = when.replace(tzinfo=timezone.utc)
    return F.lit(when).cast("timestamp")


def relative_path(path: Column, folder: str | Column) -> Column:
    """The part of `path` below `folder` (null when the path is outside it)."""
    folder_col = F.lit(folder) if isinstance(folder, str) else folder
    folder_slash = F.when(folder_col.endswith("/"), folder_col).otherwise(
        F.concat(folder_col, F.lit("/"))
    )
    return F.when(
        path.startswith(folder_slash), F.substring(path, F.length(folder_slash) + 1, 1 << 30)
    )


def relative_to_folder(path: Column, folder: str) -> Column:
    """The part of a qualified path below `folder`, which may be given unqualified.

    Storage listings return qualified paths (``file:/data/x/a.csv``, ``hdfs://nn/data/x/...``)
    while a folder is often written without scheme; the folder is located inside the path.
    """
    folder_slash = folder if folder.endswith("/") else folder + "/"
    bare = folder_slash.split(":", 1)[1] if folder_slash.startswith("file:") else folder_slash
    at = F.instr(path, F.lit(bare))
    return F.when(at > 0, F.substring(path, at + F.lit(len(bare)), 1 << 30))


def is_data_path(relative: Column) -> Column:
    """True when no segment of a relative path starts with '_' or '.'."""
    hidden = F.exists(
        F.split(relative, "/"), lambda s: s.startswith("_") | s.startswith(".")
    )
    return relative.isNotNull() & (relative != "") & ~hidden


def for_every_task(files: DataFrame, number: int) -> DataFrame:
    """The `number` files of a load, to be joined with their content where that is read.

    Spark would else shuffle and sort all landed rows as soon as the list is longer than its
    limit for such joins, which is about 60,000 files.
    """
    return F.broadcast(files) if number <= MANY_FILES else files


class LandingZone:
    """Tables that describe a landing zone; any content table may be absent.

    Tables may be given as DataFrames, or as zero-argument callables that open them on first
    use, so a job pays only for the tables it reads.
    """

    ROLES = ("listing", "parquet_rows", "json_lines", "csv_lines", "delta_log", "datasets",
             "launch_requests")

    def __init__(self, listing, parquet_rows=None, json_lines=None, csv_lines=None,
                 delta_log=None, datasets=None, launch_requests=None):
        self._sources = {
            "listing": listing, "parquet_rows": parquet_rows, "json_lines": json_lines,
            "csv_lines": csv_lines, "delta_log": delta_log, "datasets": datasets,
            "launch_requests": launch_requests,
        }
        self._opened: dict[str, DataFrame | None] = {}

    def _table(self, role: str) -> DataFrame | None:
        if role not in self._opened:
            source = self._sources[role]
            self._opened[role] = source() if callable(source) else source
        return self._opened[role]

    listing = property(lambda self: self._table("listing"))
    parquet_rows = property(lambda self: self._table("parquet_rows"))
    json_lines = property(lambda self: self._table("json_lines"))
    csv_lines = property(lambda self: self._table("csv_lines"))
    delta_log = property(lambda self: self._table("delta_log"))
    datasets = property(lambda self: self._table("datasets"))
    launch_requests = property(lambda self: self._table("launch_requests"))

    @classmethod
    def from_folder(
        cls, spark: SparkSession, folder: str, tables: dict[str, str] | None = None
    ) -> LandingZone:
        """Open an export folder holding one Parquet table per role (see DEFAULT_TABLES)."""
        names = {**DEFAULT_TABLES, **(tables or {})}
        root = folder.rstrip("/")

        def opener(role: str, name: str):
            def open_table():
                path = f"{root}/{name}.parquet"
                try:
                    return spark.read.parquet(path)
                except Exception as exc:  # a missing content table simply stays absent
                    if role == "listing":
                        raise FileNotFoundError(f"cannot list the landing zone: {path}") from exc
                    return None

            return open_table

        return cls(**{role: opener(role, name) for role, name in names.items()})

    @property
    def spark(self) -> SparkSession:
        return self.listing.sparkSession

    # -- listings -----------------------------------------------------------------------

    def listings(
        self,
        dataset: str | None = None,
        before: datetime | str | None = None,
    ) -> DataFrame:
        """All listing rows, optionally of one dataset and only those listed before a time."""
        rows = self.listing
        if dataset is not None:
            rows = rows.where(F.col("dataset") == dataset)
        if before is not None:
            rows = rows.where(F.col("listed_ts") < utc_instant(before))
        return rows

    @staticmethod
    def pick_listing(rows: DataFrame, latest: bool = True) -> DataFrame:
        """One listing per path: the latest (or earliest) by listed_ts, then file_id.

        A grouped ``max_by``/``min_by`` is used rather than a window so that a path listed
        many times (markers are rewritten constantly) is reduced map-side.
        """
        cols = [c for c in rows.columns if c != "path"]
        payload = F.struct(*[F.col(c) for c in cols])
        order = F.struct(F.col("listed_ts"), F.col("file_id"))
        pick = F.max_by(payload, order) if latest else F.min_by(payload, order)
        return rows.groupBy("path").agg(pick.alias("l")).select("path", *[f"l.{c}" for c in cols])

    def current_listing(
        self, dataset: str | None = None, before: datetime | str | None = None
    ) -> DataFrame:
        return self.pick_listing(self.listings(dataset, before), latest=True)

    def first_listing(
        self, dataset: str | None = None, before: datetime | str | None = None
    ) -> DataFrame:
        return self.pick_listing(self.listings(dataset, before), latest=False)

    def data_files(
        self,
        dataset: str,
        source_path: str,
        before: datetime | str | None = None,
        listing: DataFrame | None = None,
    ) -> DataFrame:
        """Current listings of a dataset's data files, with their path below the folder."""
        chosen = listing if listing is not None else self.current_listing(dataset, before)
        rel = relative_path(F.col("path"), source_path)
        return chosen.withColumn("relative_path", rel).where(is_data_path(F.col("relative_path")))

    # -- content ------------------------------------------------------------------------

    def parquet_file_columns(self) -> list[str]:
        """Names of the columns stored in the Parquet files (after file_id and line_no)."""
        if self.parquet_rows is None:
            return []
        return [c for c in self.parquet_rows.columns if c not in ("file_id", "line_no")]

    def rows_of(self, files: DataFrame, keep: list[str] | None = None) -> DataFrame:
        """The Parquet rows of the given files, with the listing columns named in `keep`.

        An inner join on file_id: files without content rows contribute nothing. The file
        side is a filtered listing, much smaller than the rows; adaptive execution turns the
        join into a broadcast when its measured size allows it.
        """
        if self.parquet_rows is None:
            raise ValueError("this landing zone holds no Parquet content")
        keep = keep or ["path"]
        side = files.select("file_id", *keep)
        return self.parquet_rows.join(side, "file_id")

    def lines_of(self, files: DataFrame, kind: str, keep: list[str] | None = None) -> DataFrame:
        """The text lines (file_id, line_no, line) of the given files, from `kind` content."""
        table = self.json_lines if kind == "json" else self.csv_lines
        if table is None:
            raise ValueError(f"this landing zone holds no {kind} lines")
        keep = keep or ["path"]
        return table.join(files.select("file_id", *keep), "file_id")

    def text_lines_of(self, files: DataFrame, keep: list[str] | None = None) -> DataFrame:
        """Lines of the given files from any text-content table (JSON-like or CSV-like)."""
        parts = [t for t in (self.json_lines, self.csv_lines) if t is not None]
        if not parts:
            raise ValueError("this landing zone holds no text lines")
        lines = parts[0]
        for extra in parts[1:]:
            lines = lines.unionByName(extra)
        keep = keep or ["path"]
        return lines.join(files.select("file_id", *keep), "file_id")
