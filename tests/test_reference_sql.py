"""Each job with reference SQL returns what DuckDB computes from the same tables."""

import datetime
import decimal
import math
import os
from pathlib import Path

import duckdb
import pytest

from layercake.plans import jobs, oracle

CASES = {
    "account_region_history": (jobs.account_region_history, oracle.ACCOUNT_REGION_HISTORY_SQL),
    "bronze_partition_recovery": (jobs.bronze_partition_recovery, oracle.BRONZE_PARTITION_RECOVERY_SQL),
    "whitespace_anomalies": (jobs.whitespace_anomalies, oracle.WHITESPACE_ANOMALIES_SQL),
    "numeric_special_values": (jobs.numeric_special_values, oracle.NUMERIC_SPECIAL_VALUES_SQL),
    "late_arrivals": (jobs.late_arrivals, oracle.LATE_ARRIVALS_SQL),
    "overwritten_paths": (jobs.overwritten_paths, oracle.OVERWRITTEN_PATHS_SQL),
    "launch_validation": (jobs.launch_validation, oracle.LAUNCH_VALIDATION_SQL),
    "top_keys_by_rows": (jobs.top_keys_by_rows, oracle.TOP_KEYS_BY_ROWS_SQL),
    "duplicate_key_report": (jobs.duplicate_key_report, oracle.DUPLICATE_KEY_REPORT_SQL),
    "layer_counts": (jobs.layer_counts, oracle.LAYER_COUNTS_SQL),
    "layer_reconciliation": (jobs.layer_reconciliation, oracle.LAYER_RECONCILIATION_SQL),
    "source_inventory": (jobs.source_inventory, oracle.SOURCE_INVENTORY_SQL),
    "resolve_run_parameters": (jobs.resolve_run_parameters, oracle.RESOLVE_RUN_PARAMETERS_SQL),
    "primary_key_parse": (jobs.primary_key_parse, oracle.PRIMARY_KEY_PARSE_SQL),
    "delta_protocol_check": (jobs.delta_protocol_check, oracle.DELTA_PROTOCOL_CHECK_SQL),
    "column_null_profile": (jobs.column_null_profile, oracle.COLUMN_NULL_PROFILE_SQL),
    "lineage_columns": (jobs.lineage_columns, oracle.LINEAGE_COLUMNS_SQL),
    "sink_full_refresh": (jobs.sink_full_refresh, oracle.SINK_FULL_REFRESH_SQL),
    "batch_incremental_rerun": (jobs.batch_incremental_rerun, oracle.BATCH_INCREMENTAL_RERUN_SQL),
    "sink_append": (jobs.sink_append, oracle.SINK_APPEND_SQL),
    "file_quality_report": (jobs.file_quality_report, oracle.FILE_QUALITY_REPORT_SQL),
    "key_conflicts": (jobs.key_conflicts, oracle.KEY_CONFLICTS_SQL),
    "scan_parquet": (jobs.scan_parquet, oracle.SCAN_PARQUET_SQL),
    "bronze_mixed_folder": (jobs.bronze_mixed_folder, oracle.BRONZE_MIXED_FOLDER_SQL),
    "silver_survivor_order": (jobs.silver_survivor_order, oracle.SILVER_SURVIVOR_ORDER_SQL),
    "trim_strings": (jobs.trim_strings_job, oracle.TRIM_STRINGS_SQL),
    "blank_to_null": (jobs.blank_to_null_job, oracle.BLANK_TO_NULL_SQL),
    "drop_null_columns": (jobs.drop_null_columns_job, oracle.DROP_NULL_COLUMNS_SQL),
    "scan_delta": (jobs.scan_delta, oracle.SCAN_DELTA_SQL),
    "gold_ledger_tables": (jobs.gold_ledger_tables, oracle.GOLD_LEDGER_TABLES_SQL),
    "csv_header_groups": (jobs.csv_header_groups, oracle.CSV_HEADER_GROUPS_SQL),
    "dq_check_counts": (jobs.dq_check_counts, oracle.DQ_CHECK_COUNTS_SQL),
    "json_corrupt_records": (jobs.json_corrupt_records, oracle.JSON_CORRUPT_RECORDS_SQL),
}


def _norm(v):
    if isinstance(v, float):
        # sums of doubles differ in the last digits with the order of addition
        return "nan" if math.isnan(v) else float(f"{v:.12g}")
    if isinstance(v, decimal.Decimal):
        return float(f"{float(v):.12g}")
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    return v


def _duck(folder):
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    for f in os.listdir(folder):
        if f.endswith(".parquet"):
            con.sql(f"CREATE VIEW {f[:-8]} AS SELECT * FROM '{folder}/{f}'")
    return con


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, name, folder_name):
    folder = str(Path(os.environ["TEST_DATA_DIR"]) / folder_name)
    job, sql = CASES[name]
    got = sorted(repr(tuple(_norm(x) for x in r)) for r in job(spark, folder).collect())
    want = sorted(repr(tuple(_norm(x) for x in r)) for r in _duck(folder).sql(sql).fetchall())
    assert got == want
