"""Read-only snapshots of table folders from their commit logs (Delta Lake log format).

A table folder holds data files and a `_delta_log/` of numbered JSON commits; each line of a
commit is one action. Replaying `add` and `remove` actions in version, then line order gives
the live files. Scanning the folder as plain Parquet would bring removed files back, so only
live files are read.

A log is readable when its versions run from 0 without gaps and version 0's protocol
action asks for reader version 1 at most. The replay is a grouped ``max_by`` per (table,
file), so it needs no ordering of whole logs and no collect.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Reader versions this snapshot reader understands.
MAX_READER_VERSION = 1

ACTION_SCHEMA = (
    "add struct<path:string, partitionValues:map<string,string>, size:bigint>, "
    "remove struct<path:string>, "
    "protocol struct<minReaderVersion:int, minWriterVersion:int>, "
    "metaData struct<schemaString:string, partitionColumns:array<string>>"
)


def actions(log: DataFrame) -> DataFrame:
    """Parse log lines into (table_path, version, line_no, kind, path, reader_version)."""
    a = F.from_json(F.col("line"), ACTION_SCHEMA)
    parsed = log.select("table_path", "version", "line_no", a.alias("a"))
    kind = (
        F.when(F.col("a.add").isNotNull(), F.lit("add"))
        .when(F.col("a.remove").isNotNull(), F.lit("remove"))
        .when(F.col("a.protocol").isNotNull(), F.lit("protocol"))
        .when(F.col("a.metaData").isNotNull(), F.lit("metaData"))
    )
    return parsed.select(
        "table_path",
        "version",
        "line_no",
        kind.alias("kind"),
        F.coalesce(F.col("a.add.path"), F.col("a.remove.path")).alias("path"),
        F.col("a.protocol.minReaderVersion").alias("reader_version"),
        F.col("a.add.partitionValues").alias("partition_values"),
        F.col("a.metaData").alias("metadata"),
    )


def live_files(log: DataFrame) -> DataFrame:
    """(table_path, path, partition_values) of files whose last add/remove action is an add."""
    acts = actions(log).where(F.col("kind").isin("add", "remove"))
    order = F.struct("version", "line_no")
    last = acts.groupBy("table_path", "path").agg(
        F.max_by("kind", order).alias("last_kind"),
        F.max_by("partition_values", order).alias("partition_values"),
    )
    return last.where(F.col("last_kind") == "add").drop("last_kind")


def partition_columns(log: DataFrame) -> dict[str, str]:
    """Partition columns and their types, as the tables' latest metadata declares them.

    A column is text where tables disagree on its type, or declare none.
    """
    latest = (
        actions(log).where(F.col("kind") == "metaData").groupBy("table_path")
        .agg(F.max_by("metadata", F.struct("version", "line_no")).alias("m"))
    )
    fields = F.from_json("m.schemaString", "fields array<struct<name:string, type:string>>")["fields"]
    named = latest.select(F.explode("m.partitionColumns").alias("name"), fields.alias("fields"))
    declared = F.filter("fields", lambda f: f["name"] == F.col("name"))
    rows = (
        named.groupBy("name")
        .agg(F.collect_set(F.coalesce(F.get(declared, F.lit(0))["type"], F.lit("string"))).alias("types"))
        .orderBy("name").collect()
    )
    return {r["name"]: r["types"][0] if len(r["types"]) == 1 else "string" for r in rows}


def protocol_check(log: DataFrame) -> DataFrame:
    """Per table folder: readable, reason ('missing_versions', 'reader_version') and live files."""
    acts = actions(log)
    versions = log.groupBy("table_path").agg(
        F.min("version").alias("v_min"),
        F.max("version").alias("v_max"),
        F.count_distinct("version").alias("v_n"),
    )
    reader = (
        acts.where((F.col("version") == 0) & (F.col("kind") == "protocol"))
        .groupBy("table_path")
        .agg(F.max("reader_version").alias("reader_version"))
    )
    live = live_files(log).groupBy("table_path").agg(F.count("*").alias("n_live"))
    gaps = (F.col("v_min") != 0) | (F.col("v_n") != F.col("v_max") - F.col("v_min") + 1)
    bad_reader = F.col("reader_version").isNull() | (
        F.col("reader_version") > MAX_READER_VERSION
    )
    reason = F.when(gaps, F.lit("missing_versions")).when(bad_reader, F.lit("reader_version"))
    checked = versions.join(reader, "table_path", "left").join(live, "table_path", "left")
    return checked.select(
        "table_path",
        reason.isNull().alias("readable"),
        reason.alias("reason"),
        F.when(reason.isNull(), F.coalesce(F.col("n_live"), F.lit(0))).cast("bigint").alias(
            "live_files"
        ),
    )


def readable_live_files(log: DataFrame, listing: DataFrame) -> DataFrame:
    """Listings of the live files of readable tables: (table_path, file_id, path, ...)."""
    ok = protocol_check(log).where("readable").select("table_path")
    live = live_files(log).join(ok, "table_path")
    full = live.select(
        "table_path", F.concat(F.col("table_path"), F.lit("/"), F.col("path")).alias("path")
    )
    return full.join(listing, "path")


def version_history(log: DataFrame, listing: DataFrame, rows: DataFrame, key: str) -> DataFrame:
    """Every readable table at each version of its log, one row per table and version.

    Gives committed_at and operation of the commit, the live files, their rows and distinct `key`
    values, and the rows that the version added and removed. Only changes are counted and then
    summed up over the versions, so the work follows the size of the log and of the files it names,
    not the number of versions that a file lives through.
    """
    readable = protocol_check(log).where("readable").select("table_path")
    acts = actions(log).where(F.col("kind").isin("add", "remove")).join(readable, "table_path")
    last = acts.groupBy("table_path", "path", "version").agg(
        (F.max_by("kind", "line_no") == "add").alias("live")
    )
    of_path = Window.partitionBy("table_path", "path").orderBy("version")
    changes = last.withColumn("before", F.coalesce(F.lag("live").over(of_path), F.lit(False)))
    changes = changes.where("live <> before").select(
        "table_path", "version", F.concat_ws("/", "table_path", "path").alias("path"),
        F.when(F.col("live"), 1).otherwise(-1).alias("sign"),
    )
    changes = changes.join(listing.select("path", "file_id"), "path")
    named = rows.join(changes.select("file_id").distinct(), "file_id", "left_semi")
    sizes = named.groupBy("file_id").agg(F.count("*").alias("n"))
    n = F.coalesce("n", F.lit(0))
    by_version = changes.join(sizes, "file_id", "left").groupBy("table_path", "version").agg(
        F.sum("sign").alias("files"),
        F.sum(F.when(F.col("sign") > 0, n)).alias("rows_added"),
        F.sum(F.when(F.col("sign") < 0, n)).alias("rows_removed"),
    )
    # A value counts from the version in which its first live file comes to that of its last.
    held = named.where(F.col(key).isNotNull()).select("file_id", F.col(key).alias("value")).distinct()
    moves = changes.join(held, "file_id").groupBy("table_path", "value", "version").agg(
        F.sum("sign").alias("sign")
    )
    now = F.sum("sign").over(Window.partitionBy("table_path", "value").orderBy("version"))
    moves = moves.withColumn("now", now)
    step = (F.col("now") > 0).cast("int") - (F.col("now") > F.col("sign")).cast("int")
    ids = moves.groupBy("table_path", "version").agg(F.sum(step).alias("ids"))
    info = F.from_json("line", "commitInfo struct<timestamp:bigint, operation:string>")["commitInfo"]
    commits = log.join(readable, "table_path").groupBy("table_path", "version").agg(
        F.max(F.timestamp_millis(info["timestamp"])).alias("committed_at"),
        F.max(info["operation"]).alias("operation"),
    )
    keys = ["table_path", "version"]
    until = Window.partitionBy("table_path").orderBy("version")
    every = commits.join(by_version, keys, "left").join(ids, keys, "left")
    every = every.fillna(0, ["files", "ids", "rows_added", "rows_removed"])
    total = F.sum(F.col("rows_added") - F.col("rows_removed")).over(until)
    return every.select(
        *keys,
        "committed_at",
        "operation",
        F.sum("files").over(until).alias("files"),
        total.alias("rows"),
        F.sum("ids").over(until).alias("ids"),
        "rows_added",
        "rows_removed",
    )


class UnreadableTableError(ValueError):
    """A table folder whose log cannot be replayed safely."""


def require_readable(log: DataFrame) -> None:
    """Raise :class:`UnreadableTableError` naming every table whose log is not readable."""
    bad = protocol_check(log).where("not readable").orderBy("table_path").collect()
    if bad:
        named = ", ".join(f"{r['table_path']} ({r['reason']})" for r in bad)
        raise UnreadableTableError(f"commit logs that can't be read: {named}")
