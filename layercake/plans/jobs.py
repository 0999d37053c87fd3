"""Named jobs over a landing-zone export folder: each takes (spark, folder), returns a DataFrame.

The folder holds the landing zone's tables (listing, content, dataset registry, launch
requests). Jobs that write layer tables do so in a fresh warehouse under the session's
shared folder (``spark.checkpoint.dir``, else the warehouse directory), so runs never
collide.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layercake.config import ENGINE_BATCH, MODE_FULL_REFRESH, MODE_INCREMENTAL, new_run_id
from layercake.functions.columns import col
from layercake.operators.clean import clean_strings, trim_strings
from layercake.operators.dedup import dedup_by_key, dedup_full_row
from layercake.operators.history import value_history
from layercake.operators.quality import (
    PK_FLAG,
    check_counts,
    drop_null_columns,
    flag_pk_complete,
    incomplete_rows,
    layer_counts as count_layer,
)
from layercake.plans.job import load_bronze_batch, rebuild_silver_gold, resolve_format, run_job
from layercake.plans.layers import build_silver, numeric_summary, stamp_lineage
from layercake.plans import reports
from layercake.plans.marts import orders_and_returns, plain_number
from layercake.plans.runs import Workspace
from layercake.sources.jsonl import CORRUPT, UNFIT, fitted_or_not
from layercake.sources.mixed import union_formats
from layercake.sources.readers import read_csv, read_format, read_json, read_parquet

HOT_ACCOUNT = 42000042


def _batch_run(ws: Workspace, dataset: str, **changes):
    params = ws.params(dataset).with_(engine=ENGINE_BATCH, **changes)
    result = run_job(ws.spark, ws.zone, params, ws.store, ingest_ts=ws.ingest_ts)
    return params, result


def _files(ws: Workspace, dataset: str, before=None):
    p = ws.params(dataset)
    return p, ws.zone.data_files(p.dataset, p.source_path, before)


def _file_rows(ws: Workspace, dataset: str) -> DataFrame:
    """Rows of a Parquet dataset's data files with `_source_file`."""
    _, files = _files(ws, dataset)
    return read_parquet(ws.zone, files)


# -- the three-layer job -------------------------------------------------------------------


def etl_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Batch run of accounts: Bronze with lineage, Silver deduplicated on id, Gold summary."""
    ws = Workspace.open(spark, folder)
    params, _ = _batch_run(ws, "accounts")
    return ws.store.read(params.tables.gold)


def etl_json_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Batch run of the JSON dataset orders; no numeric column remains, so Gold is a count."""
    ws = Workspace.open(spark, folder)
    params, _ = _batch_run(ws, "orders")
    return ws.store.read(params.tables.gold)


def etl_csv_returns(spark: SparkSession, folder: str) -> DataFrame:
    """Batch run of the CSV dataset returns with composite key (id, region)."""
    ws = Workspace.open(spark, folder)
    params, _ = _batch_run(ws, "returns", write_mode=MODE_INCREMENTAL)
    return ws.store.read(params.tables.gold)


def etl_finance_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Batch run of the date-partitioned finance_daily; year, month and day reach Gold."""
    ws = Workspace.open(spark, folder)
    params, _ = _batch_run(ws, "finance_daily")
    return ws.store.read(params.tables.gold)


def etl_delta_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Batch run of ledger: the live rows of every readable table folder; others are reported."""
    ws = Workspace.open(spark, folder)
    params, _ = _batch_run(ws, "ledger")
    return ws.store.read(params.tables.gold)


def run_summary(spark: SparkSession, folder: str) -> DataFrame:
    """The audit row of one batch run of accounts, read back from the runs table."""
    from layercake.plans.job import runs_table

    ws = Workspace.open(spark, folder)
    params, result = _batch_run(ws, "accounts")
    runs = ws.store.read(runs_table(params))
    return runs.where(F.col("run_id") == result.run_id)


def bronze_layer(spark: SparkSession, folder: str) -> DataFrame:
    """Batch Bronze of accounts: every row of every data file with lineage."""
    ws = Workspace.open(spark, folder)
    params = ws.params("accounts").with_(engine=ENGINE_BATCH)
    resolved = resolve_format(ws.zone, params)
    ws.store.ensure_namespace(params.tables.bronze)
    load_bronze_batch(ws.zone, params, ws.store, resolved, new_run_id(ws.ingest_ts), ws.ingest_ts)
    return ws.store.read(params.tables.bronze)


def _bronze_then_silver(ws: Workspace, dataset: str, **changes):
    params = ws.params(dataset).with_(engine=ENGINE_BATCH, **changes)
    run_id = new_run_id(ws.ingest_ts)
    resolved = resolve_format(ws.zone, params)
    for n in (params.tables.bronze, params.tables.silver, params.tables.gold):
        ws.store.ensure_namespace(n)
    load_bronze_batch(ws.zone, params, ws.store, resolved, run_id, ws.ingest_ts)
    counts = rebuild_silver_gold(ws.store, params, run_id)
    return params, counts


def silver_layer(spark: SparkSession, folder: str) -> DataFrame:
    """Silver of accounts rebuilt from one Bronze load: cleaned, one row per id, flagged."""
    ws = Workspace.open(spark, folder)
    params, _ = _bronze_then_silver(ws, "accounts")
    return ws.store.read(params.tables.silver)


def silver_json_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Silver of the JSON dataset orders, one row per id; nested strings untouched."""
    ws = Workspace.open(spark, folder)
    params, _ = _bronze_then_silver(ws, "orders")
    return ws.store.read(params.tables.silver)


def silver_composite_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Silver of returns with the composite key (id, region)."""
    ws = Workspace.open(spark, folder)
    params, _ = _bronze_then_silver(ws, "returns", write_mode=MODE_INCREMENTAL)
    return ws.store.read(params.tables.silver)


def layer_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Silver's row count and flagged rows for accounts after a batch run."""
    ws = Workspace.open(spark, folder)
    params, _ = _bronze_then_silver(ws, "accounts")
    return count_layer(ws.store.read(params.tables.silver))


def layer_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Rows in, rows out, rows removed, hot-key and null-key rows of one accounts run."""
    ws = Workspace.open(spark, folder)
    params, (silver_rows, _) = _bronze_then_silver(ws, "accounts")
    bronze = ws.store.read(params.tables.bronze)
    return bronze.agg(
        F.count(F.lit(1)).alias("bronze_rows"),
        F.count_if(F.col("id") == HOT_ACCOUNT).alias("hot_rows"),
        F.count_if(F.col("id").isNull()).alias("null_id_rows"),
    ).select(
        "bronze_rows",
        F.lit(silver_rows).cast("bigint").alias("silver_rows"),
        (F.col("bronze_rows") - F.lit(silver_rows)).alias("removed"),
        "hot_rows",
        "null_id_rows",
    )


def dq_check_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Four named count checks on accounts Silver, evaluated in one pass."""
    ws = Workspace.open(spark, folder)
    params, _ = _bronze_then_silver(ws, "accounts")
    silver = ws.store.read(params.tables.silver)
    return check_counts(
        silver,
        {
            "silver_rows": (F.lit(True), 0),
            "dq_flagged": (~F.col(PK_FLAG), 1),
            "hot_account": (F.col("id") == HOT_ACCOUNT, 1),
            "complete_rows": (F.col(PK_FLAG), 0),
        },
    )


def discovered_schema(spark: SparkSession, folder: str) -> DataFrame:
    """The Bronze schema of accounts after a batch load: position, name, type."""
    ws = Workspace.open(spark, folder)
    params = ws.params("accounts").with_(engine=ENGINE_BATCH)
    resolved = resolve_format(ws.zone, params)
    ws.store.ensure_namespace(params.tables.bronze)
    load_bronze_batch(ws.zone, params, ws.store, resolved, new_run_id(ws.ingest_ts), ws.ingest_ts)
    return schema_rows(spark, ws.store.saved_schema(params.tables.bronze))


def schema_rows(spark: SparkSession, schema) -> DataFrame:
    """A schema as rows (position from 1, name, lower-case type), without internal columns."""
    from layercake.sinks.tables import BATCH_COLUMN

    fields = [f for f in schema.fields if f.name != BATCH_COLUMN]
    rows = [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(fields)]
    return spark.createDataFrame(rows, "position int, name string, type string")


def sink_overwrite_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Silver of accounts rebuilt without keys after a run with keys: schema replaced."""
    ws = Workspace.open(spark, folder)
    params, _ = _bronze_then_silver(ws, "accounts")
    keyless = params.with_(primary_keys=[])
    rebuild_silver_gold(ws.store, keyless, new_run_id(ws.ingest_ts))
    return schema_rows(spark, ws.store.read(params.tables.silver).schema)


def gold_numeric_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Generic Gold summary of archive_dump Silver (keyless dedup)."""
    ws = Workspace.open(spark, folder)
    params, _ = _bronze_then_silver(ws, "archive_dump", write_mode=MODE_FULL_REFRESH)
    return ws.store.read(params.tables.gold)


def gold_selected_summary(spark: SparkSession, folder: str) -> DataFrame:
    """The four statistics for amount, qty and price of archive_dump Silver."""
    ws = Workspace.open(spark, folder)
    params, _ = _bronze_then_silver(ws, "archive_dump", write_mode=MODE_FULL_REFRESH)
    silver = ws.store.read(params.tables.silver)
    gold = numeric_summary(silver, new_run_id(ws.ingest_ts), columns=["amount", "qty", "price"])
    ws.store.overwrite(gold, params.tables.gold)
    return ws.store.read(params.tables.gold)


def region_mart(silver: DataFrame) -> DataFrame:
    """Per region (exact value, null its own group): rows, distinct accounts, amount totals."""
    return silver.groupBy("region").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("id").alias("accounts"),
        F.sum("amount").cast("double").alias("amount_total"),
        F.avg("amount").cast("double").alias("amount_avg"),
    )


def gold_custom_mart(spark: SparkSession, folder: str) -> DataFrame:
    """Per-region mart over archive_dump Silver in place of the generic summary."""
    ws = Workspace.open(spark, folder)
    params = ws.params("archive_dump").with_(engine=ENGINE_BATCH, write_mode=MODE_FULL_REFRESH)
    run_job(spark, ws.zone, params, ws.store, ingest_ts=ws.ingest_ts, gold_mart=region_mart)
    return ws.store.read(params.tables.gold)


def gold_row_count(spark: SparkSession, folder: str) -> DataFrame:
    """Gold of returns read as text and deduplicated without keys: a single row count."""
    ws = Workspace.open(spark, folder)
    params = ws.params("returns").with_(engine=ENGINE_BATCH, primary_keys=[],
                                        write_mode=MODE_INCREMENTAL)
    run_id = new_run_id(ws.ingest_ts)
    resolved = resolve_format(ws.zone, params)
    for n in (params.tables.bronze, params.tables.silver, params.tables.gold):
        ws.store.ensure_namespace(n)
    load_bronze_batch(ws.zone, params, ws.store, resolved, run_id, ws.ingest_ts)
    rebuild_silver_gold(ws.store, params, run_id)
    return ws.store.read(params.tables.gold)


# -- cleaning and dedup on the rows of data files --------------------------------------------


def _accounts_rows(ws: Workspace) -> DataFrame:
    return _file_rows(ws, "accounts")


def _file_columns(rows: DataFrame) -> list[str]:
    return [c for c in rows.columns if c != "_source_file"]


def trim_strings_job(spark: SparkSession, folder: str) -> DataFrame:
    """U+0020 spaces stripped from both ends of the top-level business strings of accounts."""
    ws = Workspace.open(spark, folder)
    rows = _accounts_rows(ws)
    return trim_strings(rows.select(*[col(c) for c in _file_columns(rows)]))


def blank_to_null_job(spark: SparkSession, folder: str) -> DataFrame:
    """The accounts rows with top-level business strings cleaned (trimmed, '' to null)."""
    ws = Workspace.open(spark, folder)
    rows = _accounts_rows(ws)
    return clean_strings(rows.select(*[col(c) for c in _file_columns(rows)]))


def dedup_by_key_job(spark: SparkSession, folder: str) -> DataFrame:
    """One cleaned accounts row per id; all null ids form one group."""
    ws = Workspace.open(spark, folder)
    rows = _accounts_rows(ws)
    cleaned = clean_strings(rows.select(*[col(c) for c in _file_columns(rows)]))
    return dedup_by_key(cleaned, ["id"])


def dedup_keep_null_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts deduplicated by id, keeping distinct null-id rows, with the key flag."""
    ws = Workspace.open(spark, folder)
    rows = _accounts_rows(ws)
    cleaned = clean_strings(rows.select(*[col(c) for c in _file_columns(rows)]))
    return flag_pk_complete(dedup_by_key(cleaned, ["id"], keep_null_keys=True), ["id"])


def dedup_full_row_job(spark: SparkSession, folder: str) -> DataFrame:
    """archive_dump without keys: one cleaned row per distinct tuple of business columns."""
    ws = Workspace.open(spark, folder)
    rows = _file_rows(ws, "archive_dump")
    return dedup_full_row(clean_strings(rows.select(*[col(c) for c in _file_columns(rows)])))


def drop_null_columns_job(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned accounts rows without the business columns that hold no value at all."""
    ws = Workspace.open(spark, folder)
    rows = _accounts_rows(ws)
    return drop_null_columns(clean_strings(rows.select(*[col(c) for c in _file_columns(rows)])))


def _returns_records(ws: Workspace) -> DataFrame:
    _, files = _files(ws, "returns")
    return read_csv(ws.zone, files)


def flag_pk_complete_job(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned returns records flagged on the composite key (id, region); no row removed."""
    ws = Workspace.open(spark, folder)
    params = ws.params("returns")
    return flag_pk_complete(clean_strings(_returns_records(ws)), list(params.primary_keys))


def dq_incomplete_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Silver rows of returns that failed the key check: id, region, source file."""
    ws = Workspace.open(spark, folder)
    params = ws.params("returns")
    silver = build_silver(_returns_records(ws), list(params.primary_keys))
    return incomplete_rows(silver, ["id", "region", "_source_file"])

# -- reports on rows and listings ------------------------------------------------------------


def whitespace_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts names and regions that cleaning leaves with other white space at an end."""
    ws = Workspace.open(spark, folder)
    return reports.whitespace_anomalies(_accounts_rows(ws), ["name", "region"])


def numeric_special_values(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts amounts that change Gold: nulls, NaN, -0.0, negatives and huge values."""
    ws = Workspace.open(spark, folder)
    return reports.numeric_special_values(_accounts_rows(ws), "amount")


def column_null_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per accounts file column: nulls, blanks after trimming, and whether all are null."""
    ws = Workspace.open(spark, folder)
    rows = _accounts_rows(ws)
    return reports.column_null_profile(rows, _file_columns(rows))


def file_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per accounts data file: rows, null ids, blank names and whole-row repeats."""
    ws = Workspace.open(spark, folder)
    rows = _accounts_rows(ws)
    return reports.file_quality(rows, _file_columns(rows), "id", "name")


def duplicate_key_report(spark: SparkSession, folder: str) -> DataFrame:
    """Account ids found in two or more rows, with rows, files and update range."""
    ws = Workspace.open(spark, folder)
    return reports.duplicate_keys(_accounts_rows(ws), "id", "updated_ts")


def key_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Account ids whose cleaned rows disagree in any other business column."""
    ws = Workspace.open(spark, folder)
    rows = clean_strings(_accounts_rows(ws))
    others = [c for c in _file_columns(rows) if c != "id" and not c.startswith("_")]
    return reports.key_conflicts(rows, "id", others)


def top_keys_by_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Top 10 account ids by rows, with their share of all rows."""
    ws = Workspace.open(spark, folder)
    return reports.top_keys(_accounts_rows(ws), "id", 10)


def late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Listings whose modification time is 30 or more days before their listing time."""
    ws = Workspace.open(spark, folder)
    return reports.late_arrivals(ws.zone.listing, 30)


def overwritten_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Paths listed more than once (overwritten in place)."""
    ws = Workspace.open(spark, folder)
    return reports.overwritten_paths(ws.zone.listing)


def launch_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Accept or reject each submitted discovery record before launch."""
    ws = Workspace.open(spark, folder)
    return reports.launch_validation(ws.zone.launch_requests)


def _all_data_files(ws: Workspace) -> DataFrame:
    """Current data files of every registered dataset, with their dataset."""
    current = ws.zone.current_listing()
    folders = ws.zone.datasets.select("dataset", "source_path")
    from layercake.sources.landing import is_data_path, relative_path

    joined = current.join(folders, "dataset")
    rel = relative_path(F.col("path"), F.col("source_path"))
    return joined.withColumn("relative_path", rel).where(is_data_path(F.col("relative_path")))


def csv_header_groups(spark: SparkSession, folder: str) -> DataFrame:
    """CSV-like files of the landing zone grouped by their exact header line."""
    ws = Workspace.open(spark, folder)
    return reports.csv_header_groups(ws.zone.csv_lines, _all_data_files(ws))


def schema_drift_report(spark: SparkSession, folder: str) -> DataFrame:
    """When each top-level column of the JSON and CSV datasets first appeared, in how many files."""
    ws = Workspace.open(spark, folder)
    files = _all_data_files(ws)
    cols = reports.file_columns_csv(ws.zone.csv_lines).unionByName(
        reports.file_columns_json(ws.zone.json_lines)
    )
    return reports.schema_drift(cols, files)


def retried_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """Parquet data files whose rows exactly repeat an earlier file's rows."""
    ws = Workspace.open(spark, folder)
    files = _all_data_files(ws)
    cols = ws.zone.parquet_file_columns()
    rows = ws.zone.parquet_rows.join(files.select("file_id"), "file_id")
    return reports.retried_uploads(rows, files, cols)


def json_corrupt_records(spark: SparkSession, folder: str) -> DataFrame:
    """Per JSON file of orders and sensor_feed: lines that are not one JSON object."""
    ws = Workspace.open(spark, folder)
    files = _all_data_files(ws).where(F.col("dataset").isin("orders", "sensor_feed"))
    return reports.json_corrupt_records(ws.zone.lines_of(files, "json", keep=["path"]))


# -- discovery and parameters ----------------------------------------------------------------


def source_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Per dataset: files under its folder, extensions seen, and whether it may run."""
    from layercake.sources.discovery import source_inventory as inventory

    ws = Workspace.open(spark, folder)
    return inventory(ws.zone.datasets, ws.zone.listing)


def detect_format(spark: SparkSession, folder: str) -> DataFrame:
    """Each dataset's format: declared, or sniffed from the top of its folder."""
    from layercake.sources.discovery import detect_format as detect

    ws = Workspace.open(spark, folder)
    return detect(ws.zone.datasets, ws.zone.listing)


def primary_key_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Each dataset's key list parsed from its free-text parameter."""
    from layercake.config import primary_key_parse as parse

    ws = Workspace.open(spark, folder)
    return parse(ws.zone.datasets)


def resolve_run_parameters(spark: SparkSession, folder: str) -> DataFrame:
    """Each dataset's checkpoint folder, engine, mode and three table names."""
    from layercake.config import resolve_run_parameters as resolve

    ws = Workspace.open(spark, folder)
    return resolve(ws.zone.datasets)


# -- scans -----------------------------------------------------------------------------------


def scan_parquet(spark: SparkSession, folder: str) -> DataFrame:
    """The partitioned Parquet folder of finance_daily with year, month and day recovered."""
    ws = Workspace.open(spark, folder)
    _, files = _files(ws, "finance_daily")
    return read_parquet(ws.zone, files, with_partitions=True).drop("_source_file")


def scan_json(spark: SparkSession, folder: str) -> DataFrame:
    """The JSON Lines files of orders with an inferred schema and corrupt lines kept."""
    ws = Workspace.open(spark, folder)
    _, files = _files(ws, "orders")
    return read_json(ws.zone, files).drop("_source_file")


def scan_csv(spark: SparkSession, folder: str) -> DataFrame:
    """The CSV files of returns, one header per file, columns aligned by name."""
    ws = Workspace.open(spark, folder)
    return _returns_records(ws)


def csv_type_inference(spark: SparkSession, folder: str) -> DataFrame:
    """Inferred column types of the CSV files of returns and legacy_export."""
    from layercake.sources.csv import infer_types

    ws = Workspace.open(spark, folder)
    out = []
    for dataset in ("returns", "legacy_export"):
        _, files = _files(ws, dataset)
        records = read_csv(ws.zone, files)
        cols = [c for c in records.columns if c != "_source_file"]
        for i, (name, typ) in enumerate(infer_types(records, cols).items()):
            out.append((dataset, i + 1, name, typ))
    return spark.createDataFrame(out, "dataset string, position int, column string, type string")


def scan_delta(spark: SparkSession, folder: str) -> DataFrame:
    """Current snapshot rows of each readable table folder of ledger, from its commit log."""
    from layercake.sources.delta import readable_live_files

    ws = Workspace.open(spark, folder)
    live = readable_live_files(ws.zone.delta_log, ws.zone.current_listing())
    cols = ws.zone.parquet_file_columns()
    rows = ws.zone.rows_of(live, keep=["table_path"])
    return rows.select("table_path", *[col(c) for c in cols])


def delta_protocol_check(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each table folder's log can be read, and its live file count."""
    from layercake.sources.delta import protocol_check

    ws = Workspace.open(spark, folder)
    return protocol_check(ws.zone.delta_log)


def gold_ledger_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Per readable ledger table: live rows, distinct ids, amount total, latest update."""
    from layercake.sources.delta import protocol_check

    ws = Workspace.open(spark, folder)
    snapshot = scan_delta(spark, folder)
    per_table = snapshot.groupBy("table_path").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("id").alias("ids"),
        F.sum("amount").cast("double").alias("amount_total"),
        F.max("updated_ts").alias("last_update"),
    )
    readable = protocol_check(ws.zone.delta_log).where("readable").select("table_path")
    return readable.join(per_table, "table_path", "left").select(
        "table_path",
        F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce("ids", F.lit(0)).cast("bigint").alias("ids"),
        "amount_total",
        "last_update",
    )


def scan_declared_format(spark: SparkSession, folder: str) -> DataFrame:
    """legacy_export read with a caller-named format ('text'): one row per line."""
    ws = Workspace.open(spark, folder)
    _, files = _files(ws, "legacy_export")
    return read_format(ws.zone, files, "text")


def json_inferred_schema(spark: SparkSession, folder: str) -> DataFrame:
    """The top-level schema a JSON load of orders and sensor_feed would discover."""
    from layercake.sources import jsonl

    ws = Workspace.open(spark, folder)
    files = _all_data_files(ws).where(F.col("dataset").isin("orders", "sensor_feed"))
    lines = ws.zone.lines_of(files, "json", keep=["dataset"])
    types = jsonl.infer_top_level_types(lines, ["dataset"]).collect()
    corrupt = {r["dataset"] for r in jsonl.corrupt_groups(lines, ["dataset"]).collect()}
    out = []
    for dataset in sorted({r["dataset"] for r in types} | corrupt):
        schema = sorted(
            (r["column"], jsonl.variant_type_to_sql(r["variant_type"]))
            for r in types
            if r["dataset"] == dataset
        )
        names = jsonl.simple_type_names(spark, schema)
        out += [(dataset, n, names[n]) for n, _ in schema]
        if dataset in corrupt:
            out.append((dataset, jsonl.CORRUPT, "string"))
    return spark.createDataFrame(out, "dataset string, column string, type string")


# -- Gold marts over other datasets ----------------------------------------------------------


def gold_orders_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Per order date: rows, distinct ids and amount total of orders Silver without keys."""
    ws = Workspace.open(spark, folder)
    params, _ = _bronze_then_silver(ws, "orders", primary_keys=[])
    silver = ws.store.read(params.tables.silver)
    amount = F.when(
        F.regexp_like(F.col("amount"), F.lit(r"^[+-]?(\d+\.?\d*|\.\d+)$")),
        F.col("amount").try_cast("double"),
    )
    mart = silver.groupBy(F.substring("placed_at", 1, 10).alias("order_date")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("id").alias("ids"),
        F.sum(amount).alias("amount_total"),
    )
    ws.store.overwrite(mart, params.tables.gold)
    return ws.store.read(params.tables.gold)


def gold_sensor_devices(spark: SparkSession, folder: str) -> DataFrame:
    """Per device: readings, mean temperature, lowest battery, latest timestamp, firmware seen."""
    ws = Workspace.open(spark, folder)
    params = ws.params("sensor_feed")
    _, files = _files(ws, "sensor_feed")
    rows = read_json(ws.zone, files)
    rows = rows.where(F.col("_corrupt_record").isNull()) if "_corrupt_record" in rows.columns else rows
    business = [c for c in rows.columns if not c.startswith("_")]
    silver = dedup_full_row(clean_strings(rows.select(*[col(c) for c in business])))
    firmware = F.col("firmware").isNotNull() if "firmware" in silver.columns else F.lit(False)
    mart = (
        silver.where(F.col("device_id").isNotNull())
        .groupBy("device_id")
        .agg(
            F.count(F.lit(1)).alias("readings"),
            F.avg("reading.temp_c").cast("double").alias("temp_avg"),
            F.min("reading.battery").cast("bigint").alias("battery_min"),
            F.max(F.col("ts").cast("string")).alias("last_ts"),
            F.bool_or(firmware).alias("firmware_seen"),
        )
    )
    ws.store.ensure_namespace(params.tables.gold)
    ws.store.overwrite(mart, params.tables.gold)
    return ws.store.read(params.tables.gold)


def gold_monthly_returns(spark: SparkSession, folder: str) -> DataFrame:
    """Orders and returns side by side per month and region: distinct ids and amount totals."""
    ws = Workspace.open(spark, folder)
    orders = read_json(ws.zone, _files(ws, "orders")[1])
    if CORRUPT in orders.columns:
        orders = orders.where(F.col(CORRUPT).isNull()).drop(CORRUPT)
    silvers = [dedup_full_row(clean_strings(rows)) for rows in (orders, _returns_records(ws))]
    gold = ws.params("orders").tables.gold
    ws.store.overwrite(orders_and_returns(*silvers), gold)
    return ws.store.read(gold)


def account_region_history(spark: SparkSession, folder: str) -> DataFrame:
    """The periods in which each account's region stayed the same, from all loaded rows."""
    ws = Workspace.open(spark, folder)
    _, files = _files(ws, "accounts")
    rows = ws.zone.rows_of(files, keep=["listed_ts"])
    rows = rows.select("id", "updated_ts", "region", "listed_ts", "file_id", "line_no")
    latest = F.struct("listed_ts", "file_id", "line_no")
    return value_history(clean_strings(rows), "id", "updated_ts", "region", latest)


# -- Bronze loads over several runs ----------------------------------------------------------

# The point in time at which the first of two loads sees the folder, in the multi-load jobs.
FIRST_LOAD_CUTOFF = "2026-02-15 00:00:00"
REASON_COLUMN_CUTOFF = "2026-02-20 00:00:00"


def _load(ws: Workspace, params, run_no: int, before=None, mode: str | None = None) -> str:
    """One batch Bronze load; returns its run id (distinct per load of the job)."""
    ts = ws.ingest_ts + timedelta(seconds=run_no - 1)
    run_id = new_run_id(ts)
    p = params.with_(write_mode=mode) if mode else params
    resolved = resolve_format(ws.zone, p)
    ws.store.ensure_namespace(p.tables.bronze)
    files = ws.zone.data_files(p.dataset, p.source_path, before)
    load_bronze_batch(ws.zone, p, ws.store, resolved, run_id, ts, files=files)
    return run_id


def _per_load(bronze: DataFrame, run_ids: list[str], extra=()) -> DataFrame:
    load = F.array_position(F.array(*[F.lit(r) for r in run_ids]), F.col("_ingest_run_id"))
    return bronze.groupBy("_source_file", load.cast("int").alias("load")).agg(
        F.count(F.lit(1)).alias("rows"), *extra
    )


def lineage_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Per accounts file in one Bronze load: rows, distinct run ids and load times."""
    ws = Workspace.open(spark, folder)
    params = ws.params("accounts").with_(engine=ENGINE_BATCH)
    _load(ws, params, 1)
    bronze = ws.store.read(params.tables.bronze)
    return bronze.groupBy("_source_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("_ingest_run_id").alias("run_ids"),
        F.count_distinct("_ingest_ts").alias("load_times"),
    )


def sink_append(spark: SparkSession, folder: str) -> DataFrame:
    """Two appends of accounts (folder before a cutoff, then at the end): rows per file and load."""
    ws = Workspace.open(spark, folder)
    params = ws.params("accounts").with_(engine=ENGINE_BATCH, write_mode=MODE_INCREMENTAL)
    runs = [_load(ws, params, 1, before=FIRST_LOAD_CUTOFF), _load(ws, params, 2)]
    return _per_load(ws.store.read(params.tables.bronze), runs)


def sink_full_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """An append of accounts then a full_refresh load: only the last load's rows remain."""
    ws = Workspace.open(spark, folder)
    params = ws.params("accounts").with_(engine=ENGINE_BATCH)
    _load(ws, params, 1, before=FIRST_LOAD_CUTOFF, mode=MODE_INCREMENTAL)
    _load(ws, params, 2, mode=MODE_FULL_REFRESH)
    bronze = ws.store.read(params.tables.bronze)
    return bronze.groupBy("_source_file").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("_ingest_run_id").alias("runs")
    )


def sink_merge_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Two appends of returns, the second bringing a new column: Bronze widens."""
    ws = Workspace.open(spark, folder)
    params = ws.params("returns").with_(engine=ENGINE_BATCH, write_mode=MODE_INCREMENTAL)
    runs = [_load(ws, params, 1, before=REASON_COLUMN_CUTOFF), _load(ws, params, 2)]
    bronze = ws.store.read(params.tables.bronze)
    return _per_load(bronze, runs, [F.count("reason").alias("with_reason")])


def batch_full_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Two full_refresh runs of returns: Bronze holds only the second run's rows."""
    ws = Workspace.open(spark, folder)
    params = ws.params("returns").with_(
        engine=ENGINE_BATCH, write_mode=MODE_FULL_REFRESH, infer_types=False
    )
    _load(ws, params, 1, before=FIRST_LOAD_CUTOFF)
    run_id = _load(ws, params, 2)
    rebuild_silver_gold(ws.store, params, run_id)
    bronze = ws.store.read(params.tables.bronze)
    lineage = ["_ingest_ts", "_ingest_run_id", "_source_file"]
    return bronze.select(*[c for c in bronze.columns if c not in lineage], *lineage)


def batch_incremental_rerun(spark: SparkSession, folder: str) -> DataFrame:
    """Two incremental batch runs of unchanged accounts: every row appended twice."""
    ws = Workspace.open(spark, folder)
    params = ws.params("accounts").with_(engine=ENGINE_BATCH, write_mode=MODE_INCREMENTAL)
    for run_no in (1, 2):
        run_id = _load(ws, params, run_no)
        rebuild_silver_gold(ws.store, params, run_id)
    bronze = ws.store.read(params.tables.bronze)
    return bronze.groupBy("_source_file").agg(
        F.count(F.lit(1)).alias("bronze_rows"),
        F.count_distinct("_ingest_run_id").alias("bronze_runs"),
    )


def bronze_mixed_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze of a mixed folder: the winning format is loaded, other files reported."""
    from layercake.functions.strings import extension
    from layercake.sources.discovery import reader_format
    from layercake.sources.readers import files_for_format

    ws = Workspace.open(spark, folder)
    params = ws.params("partner_mix").with_(engine=ENGINE_BATCH)
    resolved = reader_format(resolve_format(ws.zone, params))
    _load(ws, params, 1)
    _, files = _files(ws, "partner_mix")
    loaded = files_for_format(files, resolved).select("path", F.lit(True).alias("loaded"))
    counts = ws.store.read(params.tables.bronze).groupBy("_source_file").agg(
        F.count(F.lit(1)).alias("n")
    )
    return (
        files.select("path")
        .join(loaded, "path", "left")
        .join(counts, files["path"] == counts["_source_file"], "left")
        .select(
            F.col("path").alias("_source_file"),
            extension(F.col("path")).alias("file_format"),
            F.coalesce(F.col("loaded"), F.lit(False)).alias("loaded"),
            F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("rows"),
        )
    )


def bronze_all_formats(spark: SparkSession, folder: str) -> DataFrame:
    """Every row of the mixed folder partner_mix, whatever its format, from one Bronze table."""
    ws = Workspace.open(spark, folder)
    params, files = _files(ws, "partner_mix")
    path = F.lower("path")
    parquet, lines = path.endswith(".parquet"), F.regexp_like(path, F.lit(r"\.(json|jsonl|ndjson)(\.gz)?$"))
    kinds = {"parquet": parquet, "json": ~parquet & lines, "csv": ~parquet & ~lines}
    found = [k for k, of_kind in kinds.items() if files.where(of_kind).limit(1).count()]
    rows = union_formats([read_format(ws.zone, files.where(kinds[k]), k) for k in found])
    run_id = new_run_id(ws.ingest_ts)
    ws.store.write_bronze(stamp_lineage(rows, run_id, ws.ingest_ts), params.tables.bronze, run_id)
    amount = plain_number(F.trim(F.col(UNFIT)["amount"]))
    bronze = ws.store.read(params.tables.bronze)
    return bronze.select(
        "_source_file",
        fitted_or_not("id", bronze.columns).alias("id"),
        "name",
        "region",
        F.coalesce(plain_number(F.col("amount")), amount).alias("amount"),
    )


def ledger_version_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every readable ledger table at each version of its log: live files, rows and changes."""
    from layercake.sources.delta import version_history

    ws = Workspace.open(spark, folder)
    return version_history(ws.zone.delta_log, ws.zone.current_listing(), ws.zone.parquet_rows, "id")


def etl_all_datasets(spark: SparkSession, folder: str) -> DataFrame:
    """The batch job for every registered dataset; one outcome row each."""
    from layercake.plans.job import run_all

    ws = Workspace.open(spark, folder)
    outcomes = run_all(spark, ws.zone, ws.store, f"{ws.folder}/checkpoints", ingest_ts=ws.ingest_ts)
    return outcomes.drop("error")


def silver_survivor_order(spark: SparkSession, folder: str) -> DataFrame:
    """Which load each Silver row of accounts comes from after two appends.

    Load 1 sees the folder before a cutoff, load 2 at the end. Silver keeps the newest load
    of every key, so each key present in load 2 survives from load 2, and only keys that
    load 2 no longer has survive from load 1. One row per load that keeps any key, with the
    number of keys kept from it.
    """
    ws = Workspace.open(spark, folder)
    params = ws.params("accounts").with_(engine=ENGINE_BATCH, write_mode=MODE_INCREMENTAL)
    runs = [_load(ws, params, 1, before=FIRST_LOAD_CUTOFF), _load(ws, params, 2)]
    rebuild_silver_gold(ws.store, params, runs[-1])
    silver = ws.store.read(params.tables.silver)
    load = F.array_position(F.array(*[F.lit(r) for r in runs]), F.col("_ingest_run_id"))
    return silver.groupBy(load.cast("int").alias("load")).agg(F.count(F.lit(1)).alias("keys"))


def bronze_partition_recovery(spark: SparkSession, folder: str) -> DataFrame:
    """Rows written and found again per load of accounts, after the catalog lost Bronze twice."""
    ws = Workspace.open(spark, folder)
    params = ws.params("accounts").with_(engine=ENGINE_BATCH, write_mode=MODE_INCREMENTAL)
    bronze = params.tables.bronze
    runs, written = [], []
    for number, before in enumerate((FIRST_LOAD_CUTOFF, None), 1):
        runs.append(_load(ws, params, number, before=before))
        ws.store.forget(bronze)
        read = ws.zone.rows_of(_files(ws, "accounts", before)[1])
        written.append(read.agg(F.lit(number).alias("load"), F.count("*").alias("rows_written")))
    ws.store.register(bronze)
    load = F.array_position(F.array(*map(F.lit, runs)), F.col("_ingest_run_id")).cast("int")
    found = ws.store.read(bronze).groupBy(load.alias("load")).agg(F.count("*").alias("n"))
    counts = written[0].union(written[1]).where("rows_written > 0").join(found, "load", "left")
    recovered = F.coalesce("n", F.lit(0))
    return counts.select(
        "load",
        "rows_written",
        recovered.alias("rows_recovered"),
        (recovered == F.col("rows_written")).alias("recovered"),
    )
