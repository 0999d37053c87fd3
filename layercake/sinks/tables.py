"""Layer tables in Spark's catalog, stored as Parquet under a warehouse folder.

Bronze is partitioned by ``_ingest_batch``, one value per load or stream micro-batch, and
every load is written with ``INSERT OVERWRITE ... PARTITION (_ingest_batch = ...)``: a fresh
batch id appends, and a replayed micro-batch overwrites exactly its own earlier output.
New columns are added with ``ALTER TABLE ADD COLUMNS`` before a write, so older rows read null
there.

Silver and Gold are replaced, rows and schema, on every run, and so is Bronze by a full refresh.
A table's folder has two places for its data. The new rows are written to the one that is not in
use, and the table is pointed there when they are complete. A write that fails halfway leaves the
old table as it was. Silver may instead be partitioned by ``_key_bucket``, a hash of its keys, so
that a load rewrites only the buckets of its own keys (see :mod:`layercake.plans.merge`).

Three-part names ``catalog.schema.table`` are used directly when the catalog is configured
in the session; otherwise the table lives in the session catalog, in a database named
``<catalog>_<schema>``. Each table keeps its schemas as JSON in ``_schema/`` next to its data, one
file for each version, which lets a new process register an existing table again.
"""

from __future__ import annotations

import json
import threading
import uuid
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from layercake.config import safe_name
from layercake.functions.columns import quote

BATCH_COLUMN = "_ingest_batch"
BUCKET_COLUMN = "_key_bucket"
PLACES = ("a", "b")  # folders that a table's data is written to in turn
FEW_KEYS = 50_000  # keys of outdated rows that every task may get a copy of

# Lossless widenings accepted when a load brings a column with another type.
_WIDENS = {
    ("int", "bigint"),
    ("smallint", "int"),
    ("smallint", "bigint"),
    ("tinyint", "smallint"),
    ("tinyint", "int"),
    ("tinyint", "bigint"),
    ("float", "double"),
    ("int", "double"),
    ("bigint", "string"),
    ("int", "string"),
    ("double", "string"),
    ("boolean", "string"),
}


@dataclass(frozen=True)
class Ident:
    catalog: str | None
    database: str
    table: str

    @property
    def sql(self) -> str:
        parts = ([self.catalog] if self.catalog else []) + [self.database, self.table]
        return ".".join(quote(p) for p in parts)


class SchemaConflict(ValueError):
    """A load whose column type cannot be stored in the table without losing information."""


class MissingSchema(RuntimeError):
    """A folder that holds a table's data but no schema to read it with."""


class TableStore:
    """Creates, writes and reads the layer tables of a warehouse folder."""

    def __init__(self, spark: SparkSession, root: str, namespace_prefix: str = ""):
        self.spark = spark
        self.root = root.rstrip("/")
        self.prefix = namespace_prefix
        self._appending = threading.Lock()

    # -- names ------------------------------------------------------------------------

    def ident(self, name: str) -> Ident:
        parts = name.split(".")
        if len(parts) != 3:
            raise ValueError(f"expected catalog.schema.table, got {name!r}")
        catalog, schema, table = parts
        configured = catalog == "spark_catalog" or self.spark.conf.get(
            f"spark.sql.catalog.{catalog}", None
        )
        if configured and not self.prefix:
            return Ident(catalog, schema, table)
        return Ident(None, safe_name(f"{self.prefix}{catalog}_{schema}"), table)

    def location(self, name: str) -> str:
        i = self.ident(name)
        return f"{self.root}/{i.database}/{safe_name(i.table)}"

    def ensure_namespace(self, name: str) -> None:
        """Create the table's namespace if it is missing."""
        i = self.ident(name)
        ns = (quote(i.catalog) + "." if i.catalog else "") + quote(i.database)
        self.spark.sql(
            f"CREATE NAMESPACE IF NOT EXISTS {ns} LOCATION '{self.root}/{i.database}'"
        )

    def exists(self, name: str) -> bool:
        i = self.ident(name)
        return self.spark.catalog.tableExists(i.sql.replace("`", ""))

    def read(self, name: str, with_batch: bool = False) -> DataFrame:
        """The table's rows; the column it is partitioned by is left out unless asked for."""
        df = self.spark.table(self.ident(name).sql)
        return df if with_batch else df.drop(BATCH_COLUMN, BUCKET_COLUMN)

    # -- schema artifacts ----------------------------------------------------------------

    def _save_schema(self, name: str, schema: T.StructType, place: str | None = None) -> None:
        """Add a file with the new version; earlier ones stay, so a failed write loses nothing.

        `place` tells where the data now is, if that changes.
        """
        versions = self._schema_versions(name)
        last = versions[max(versions)] if versions else {"place": PLACES[0]}
        entry = {
            "version": max(versions, default=0) + 1,
            "schema": schema.jsonValue(),
            "place": place or last["place"],
        }
        (
            self.spark.createDataFrame([(json.dumps(entry),)], "value string")
            .coalesce(1)
            .write.mode("append")
            .text(self.location(name) + "/_schema")
        )

    def _schema_versions(self, name: str) -> dict[int, dict]:
        try:
            rows = self.spark.read.text(self.location(name) + "/_schema").collect()
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return {}
        return {e["version"]: e for e in (json.loads(r["value"]) for r in rows)}

    def _saved_place(self, name: str) -> str:
        versions = self._schema_versions(name)
        return versions[max(versions)]["place"] if versions else PLACES[0]

    def saved_schema(self, name: str) -> T.StructType | None:
        """The latest stored schema, or None if the table was never stored.

        Data without a schema raises `MissingSchema`: it must not pass for an empty table.
        """
        if versions := self._schema_versions(name):
            return T.StructType.fromJson(versions[max(versions)]["schema"])
        files = self.spark.read.format("binaryFile").option("recursiveFileLookup", "true")
        try:
            found = files.load(self.location(name)).select("path").first()
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return None
        if found is not None:
            raise MissingSchema(f"{name}: there is data, such as {found['path']}, but no schema")
        return None

    def column_types(self, name: str) -> dict[str, str]:
        """The types of a Bronze table's columns; empty if nothing is stored yet."""
        return dict(self.read(name).dtypes) if self.register(name) else {}

    # -- replace (Silver, Gold, run tables) ------------------------------------------------

    def overwrite(
        self, df: DataFrame, name: str, keep_schema: bool = False, by_bucket: bool = False
    ) -> None:
        """Replace the table's rows and schema (optionally keeping a schema artifact).

        The old table stays readable until the new rows are complete. With `by_bucket`, the last
        column is `_key_bucket`, and the table is partitioned by it.
        """
        self.ensure_namespace(name)
        place = PLACES[0]
        if self.exists(name):
            described = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.ident(name).sql}")
            used = described.where("col_name = 'Location'").first()["data_type"]
            place = PLACES[used.rstrip("/").endswith(PLACES[0])]
        path = f"{self.location(name)}/{place}"
        parts = [BUCKET_COLUMN] if by_bucket else []
        whole = {"partitionOverwriteMode": "static"}
        df.write.mode("overwrite").options(**whole).partitionBy(*parts).parquet(path)
        self.forget(name)
        if by_bucket:
            self._create_partitioned(name, df.schema, BUCKET_COLUMN, path)
            self.spark.sql(f"ALTER TABLE {self.ident(name).sql} RECOVER PARTITIONS")
        else:
            self.spark.catalog.createTable(self.ident(name).sql, path, "parquet", df.schema)
        if keep_schema:
            self._save_schema(name, df.schema)

    def append(self, df: DataFrame, name: str) -> None:
        """Append rows by name to a table whose schema does not change (e.g. a runs log).

        Jobs that run at the same time may share such a table: their rows are appended in turn.
        """
        with self._appending:
            self.ensure_namespace(name)
            if not self.exists(name):
                self.overwrite(df, name)
                return
            target = self.read(name)
            df.select(*[F.col(quote(c)) for c in target.columns]).write.insertInto(
                self.ident(name).sql
            )

    # -- Bronze ----------------------------------------------------------------------------

    def _create_bronze(self, name: str, schema: T.StructType, place: str) -> None:
        stored = T.StructType([*schema.fields, T.StructField(BATCH_COLUMN, T.StringType())])
        self._create_partitioned(name, stored, BATCH_COLUMN, f"{self.location(name)}/{place}")

    def _create_partitioned(self, name: str, schema: T.StructType, by: str, path: str) -> None:
        cols = ", ".join(f"{quote(f.name)} {f.dataType.simpleString()}" for f in schema.fields)
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.ident(name).sql} ({cols}) "
            f"USING parquet PARTITIONED BY ({by}) LOCATION '{path}'"
        )

    def register(self, name: str) -> bool:
        """Register an existing Bronze folder in this session's catalog (after a restart).

        Returns False when there is nothing stored yet. Any failure to read the stored schema is
        raised: taking it for an empty folder would hide the rows already loaded.
        """
        if self.exists(name):
            return True
        schema = self.saved_schema(name)
        if schema is None:
            return False
        self.ensure_namespace(name)
        self._create_bronze(name, schema, self._saved_place(name))
        self.spark.sql(f"ALTER TABLE {self.ident(name).sql} RECOVER PARTITIONS")
        return True

    def _merge_schema(self, df: DataFrame, name: str, carried: tuple[str, ...] = ()) -> DataFrame:
        """Add new columns to the table and align `df` to the table's columns in order.

        The columns `carried` are not the table's to check; they come last, as they are.
        """
        table = self.read(name).schema
        by_lower = {f.name.lower(): f for f in table.fields}
        incoming = {f.name.lower(): f for f in df.schema.fields if f.name not in carried}
        new = [f for k, f in incoming.items() if k not in by_lower]
        conflicts = []
        for k, f in incoming.items():
            if k in by_lower:
                have, got = by_lower[k].dataType.simpleString(), f.dataType.simpleString()
                if have != got and (got, have) not in _WIDENS:
                    conflicts.append(f"{by_lower[k].name}: table {have}, load {got}")
        if conflicts:
            raise SchemaConflict("cannot store the load without losing values: " + "; ".join(conflicts))
        if new:
            cols = ", ".join(f"{quote(f.name)} {f.dataType.simpleString()}" for f in new)
            self.spark.sql(f"ALTER TABLE {self.ident(name).sql} ADD COLUMNS ({cols})")
            self.spark.catalog.refreshTable(self.ident(name).sql)
            table = self.read(name).schema
        out = []
        for f in table.fields:
            src = incoming.get(f.name.lower())
            if src is None:
                out.append(F.lit(None).cast(f.dataType).alias(f.name))
            else:
                out.append(F.col(quote(src.name)).cast(f.dataType).alias(f.name))
        return df.select(*out, *carried)

    def write_bronze(
        self, df: DataFrame, name: str, batch: str, replace_all: bool = False, reads_table: bool = False
    ) -> None:
        """Write one load into its own `_ingest_batch` partition, or replace all rows by it.

        Writing the same batch again replaces that partition only, so a replayed stream
        micro-batch leaves no duplicates. A table that is stored but not in this session's
        catalog is registered first, so earlier loads stay. Pass `reads_table` if `df` itself
        reads the table; it must then have rows.
        """
        self.ensure_namespace(name)
        created = not self.register(name)
        if created:
            self._create_bronze(name, df.schema, PLACES[0])
        before = self.read(name).schema
        aligned = self._merge_schema(df, name)
        if created or len(aligned.schema.fields) != len(before.fields):
            # the stored schema lets a new process register the table again
            self._save_schema(name, self.read(name).schema)
        if replace_all:
            place = PLACES[self._saved_place(name) == PLACES[0]]
            rows = aligned.withColumn(BATCH_COLUMN, F.lit(batch)).write.mode("overwrite")
            rows = rows.option("partitionOverwriteMode", "static").partitionBy(BATCH_COLUMN)
            rows.parquet(f"{self.location(name)}/{place}")
            self._save_schema(name, self.read(name).schema, place)
            self.forget(name)
            self.register(name)
        elif reads_table:
            rows = aligned.withColumn(BATCH_COLUMN, F.lit(batch))
            self._insert_overwrite(rows, name, f"PARTITION ({BATCH_COLUMN})", mode="dynamic")
        else:
            self._insert_overwrite(aligned, name, f"PARTITION ({BATCH_COLUMN} = '{batch}')")

    def _insert_overwrite(self, rows: DataFrame, name: str, partition: str, mode: str = "static") -> None:
        """Overwrite the table, or the partitions named or (in dynamic mode) written to."""
        # the load may come from another session (a stream micro-batch); its temp view and
        # the insert must run in that session
        session = rows.sparkSession
        view = f"bronze_load_{uuid.uuid4().hex}"
        rows.createOrReplaceTempView(view)
        cols = ", ".join(quote(c) for c in rows.columns)
        previous = session.conf.get("spark.sql.sources.partitionOverwriteMode", "static")
        # a partition named with its value is overwritten alone in either mode; other loads may be
        # running in this session, so its setting is left as it is
        if mode == "dynamic":
            session.conf.set("spark.sql.sources.partitionOverwriteMode", mode)
        try:
            target = self.ident(name).sql
            session.sql(f"INSERT OVERWRITE TABLE {target} {partition} SELECT {cols} FROM {view}")
        finally:
            if mode == "dynamic":
                session.conf.set("spark.sql.sources.partitionOverwriteMode", previous)
            session.catalog.dropTempView(view)
        self.spark.catalog.refreshTable(self.ident(name).sql)

    def replace_rows(self, name: str, fresh: DataFrame, outdated: DataFrame, key: str, batch: str) -> None:
        """Replace the Bronze rows whose `key` is listed in `outdated` by the `fresh` rows.

        Only loads that hold such rows are touched. Their other rows, unchanged, move to a
        partition beside the old one, which is emptied after that. Repeating a call that was
        interrupted, with the same batch id, completes it: nothing is lost or doubled.
        """
        if fresh.limit(1).count():
            self.write_bronze(fresh, name, batch)
        table = self.read(name, with_batch=True)
        loads = table.where(F.col(BATCH_COLUMN) != batch)
        keys = outdated.select(key).distinct()
        # All rows of a load may have the same key; sent to the keys, they would meet in one task.
        if keys.limit(FEW_KEYS + 1).count() <= FEW_KEYS:
            keys = F.broadcast(keys)
        touched = loads.join(keys, key, "left_semi").select(BATCH_COLUMN).distinct()
        parts = sorted(r[0] for r in touched.collect())
        if not parts:
            return
        moved = F.concat(F.substring_index(BATCH_COLUMN, "~", 1), F.lit(f"~{batch}"))
        kept = loads.where(F.col(BATCH_COLUMN).isin(parts)).join(keys, key, "left_anti")
        kept = kept.select(*[quote(c) for c in table.columns[:-1]], moved.alias(BATCH_COLUMN))
        # In dynamic mode, only the partitions that get rows are written.
        self._insert_overwrite(kept, name, f"PARTITION ({BATCH_COLUMN})", mode="dynamic")
        nothing = self.spark.createDataFrame([], self.read(name).schema)
        for part in parts:
            self.write_bronze(nothing, name, part)

    def is_bucketed(self, name: str) -> bool:
        """Whether the table is partitioned by `_key_bucket`."""
        return BUCKET_COLUMN in self.read(name, with_batch=True).columns

    def replace_buckets(self, df: DataFrame, name: str) -> None:
        """Replace the buckets that `df` has rows in; `df` may read the table itself.

        Its last column is `_key_bucket`. New columns are added to the table.
        """
        aligned = self._merge_schema(df, name, carried=(BUCKET_COLUMN,))
        self._insert_overwrite(aligned, name, f"PARTITION ({BUCKET_COLUMN})", mode="dynamic")

    def forget(self, name: str) -> None:
        """Remove the table from this session's catalog; its stored files stay in place."""
        if self.exists(name):
            self.spark.sql(f"DROP TABLE {self.ident(name).sql}")
