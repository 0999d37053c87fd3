"""Run parameters of one dataset, table names and checkpoint folders.

A dataset is described by nine free-text parameters (folder, declared format, key list,
write mode, engine, catalog, schema prefix, table name, checkpoint root). The helpers here
resolve them exactly as typed, so that the names a run reports are the names it writes.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The three lineage columns stamped on every Bronze row, in this order.
LINEAGE_COLUMNS = ("_ingest_ts", "_ingest_run_id", "_source_file")

# Format of a run id: UTC time with one-second resolution.
RUN_ID_FORMAT = "%Y%m%dT%H%M%SZ"

ENGINE_STREAM = "auto_loader"
ENGINE_BATCH = "plain_read"
MODE_INCREMENTAL = "incremental"
MODE_FULL_REFRESH = "full_refresh"


def new_run_id(now: datetime | None = None) -> str:
    """A run id such as 20260301T120000Z for the given (or current) UTC time."""
    now = now or datetime.now(timezone.utc)
    return now.astimezone(timezone.utc).strftime(RUN_ID_FORMAT)


def parse_keys(text: str | list[str] | None) -> list[str]:
    """Split a comma-separated key list, strip each entry and drop empty ones.

    ' id , ' gives ['id'], 'id,' gives ['id'], None or '' gives [].
    """
    if text is None:
        return []
    parts = text if isinstance(text, list) else text.split(",")
    return [p.strip() for p in parts if p and p.strip()]


def parse_keys_column(col: Column) -> Column:
    """The Spark form of :func:`parse_keys`, for a column of key-list strings."""
    parts = F.transform(
        F.split(F.coalesce(col, F.lit("")), ","),
        lambda p: F.regexp_replace(p, r"^\s+|\s+$", ""),
    )
    return F.filter(parts, lambda p: p != F.lit(""))


@dataclass(frozen=True)
class TableNames:
    """The three table names of a dataset, built from parts exactly as typed."""

    catalog: str
    schema_prefix: str
    table_name: str

    @property
    def bronze(self) -> str:
        return f"{self.catalog}.{self.schema_prefix}_bronze.{self.table_name}"

    @property
    def silver(self) -> str:
        return f"{self.catalog}.{self.schema_prefix}_silver.{self.table_name}"

    @property
    def gold(self) -> str:
        return f"{self.catalog}.{self.schema_prefix}_gold.{self.table_name}_summary"


def table_name_columns(catalog: Column, prefix: Column, table: Column) -> dict[str, Column]:
    """The Spark form of :class:`TableNames` for a table of dataset parameters."""
    return {
        "bronze_table": F.concat_ws(".", catalog, F.concat(prefix, F.lit("_bronze")), table),
        "silver_table": F.concat_ws(".", catalog, F.concat(prefix, F.lit("_silver")), table),
        "gold_table": F.concat_ws(
            ".", catalog, F.concat(prefix, F.lit("_gold")), F.concat(table, F.lit("_summary"))
        ),
    }


def default_checkpoint_root(source_path: str) -> str:
    """The checkpoint root used when none is given: `<source_path>/_checkpoints`."""
    return source_path.rstrip("/") + "/_checkpoints"


def checkpoint_root_column(given: Column, source_path: Column) -> Column:
    """The Spark form of the checkpoint default for a table of dataset parameters."""
    default = F.concat(F.regexp_replace(source_path, "/+$", ""), F.lit("/_checkpoints"))
    return F.when(given.isNull() | (given == ""), default).otherwise(given)


@dataclass(frozen=True)
class RunParams:
    """The parameters of one dataset's run."""

    dataset: str
    source_path: str
    source_format: str = "auto"
    primary_keys: tuple[str, ...] = field(default_factory=tuple)
    write_mode: str = MODE_INCREMENTAL
    engine: str = ENGINE_STREAM
    catalog: str = "spark_catalog"
    schema_prefix: str = "medallion"
    table_name: str = "dataset"
    checkpoint_root: str | None = None
    infer_types: bool = True  # of CSV columns in batch loads; else they stay text
    keep_positions: bool = False  # store each row's file and place in it (Parquet files)

    @classmethod
    def from_row(cls, row) -> RunParams:
        """Build from a row of the dataset registry (fields named as its columns)."""
        d = row.asDict() if hasattr(row, "asDict") else dict(row)
        return cls(
            dataset=d["dataset"],
            source_path=d["source_path"],
            source_format=d.get("source_format") or "auto",
            primary_keys=tuple(parse_keys(d.get("primary_keys"))),
            write_mode=d.get("write_mode") or MODE_INCREMENTAL,
            engine=d.get("discovery_engine") or ENGINE_STREAM,
            catalog=d.get("catalog") or "spark_catalog",
            schema_prefix=d.get("schema_prefix") or "medallion",
            table_name=d.get("table_name") or "dataset",
            checkpoint_root=d.get("checkpoint_root"),
        )

    @property
    def tables(self) -> TableNames:
        return TableNames(self.catalog, self.schema_prefix, self.table_name)

    @property
    def resolved_checkpoint_root(self) -> str:
        return self.checkpoint_root or default_checkpoint_root(self.source_path)

    def with_(self, **changes) -> RunParams:
        values = {**self.__dict__, **changes}
        if "primary_keys" in changes:
            values["primary_keys"] = tuple(parse_keys(changes["primary_keys"]))
        return RunParams(**values)


def load_params(datasets: DataFrame, dataset: str) -> RunParams:
    """Read one dataset's parameters from the registry table (a few rows of configuration)."""
    rows = datasets.where(F.col("dataset") == dataset).limit(2).collect()
    if len(rows) != 1:
        raise KeyError(f"dataset {dataset!r} is registered {len(rows)} times, expected once")
    return RunParams.from_row(rows[0])


def resolve_run_parameters(datasets: DataFrame) -> DataFrame:
    """Resolve every registered dataset's checkpoint folder, engine, mode and table names.

    Raises when two datasets would share one checkpoint root, since their streams would then
    overwrite each other's progress.
    """
    resolved = datasets.select(
        "dataset",
        checkpoint_root_column(F.col("checkpoint_root"), F.col("source_path")).alias(
            "checkpoint_root"
        ),
        *[c.alias(n) for n, c in table_name_columns(
            F.col("catalog"), F.col("schema_prefix"), F.col("table_name")
        ).items()],
        F.col("discovery_engine").alias("engine"),
        F.col("write_mode").alias("mode"),
    )
    shared = (
        resolved.groupBy("checkpoint_root")
        .agg(F.count("*").alias("n"), F.sort_array(F.collect_set("dataset")).alias("datasets"))
        .where("n > 1")
        .limit(5)
        .collect()
    )
    if shared:
        detail = "; ".join(f"{r.checkpoint_root}: {', '.join(r.datasets)}" for r in shared)
        raise ValueError(f"datasets share a checkpoint root: {detail}")
    return resolved


def primary_key_parse(datasets: DataFrame) -> DataFrame:
    """Parse each dataset's free-text key list into the list Silver dedups and flags on."""
    keys = parse_keys_column(F.col("primary_keys"))
    return datasets.select("dataset", keys.alias("keys"), (F.size(keys) > 0).alias("has_keys"))


_SAFE = re.compile(r"[^A-Za-z0-9_]+")


def safe_name(text: str) -> str:
    """A string usable as a single folder or identifier segment."""
    return _SAFE.sub("_", text).strip("_") or "x"
