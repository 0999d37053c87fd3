"""Silver updated by key bucket equals a rebuild, and scheduled runs keep their records."""

import uuid
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from layercake.config import RunParams
from layercake.plans.layers import stamp_lineage
from layercake.plans.schedule import run_records, scheduled_run
from layercake.sinks.tables import TableStore
from layercake.sources.landing import LandingZone

START = datetime(2026, 1, 1, tzinfo=timezone.utc)
SCHEMA = (
    "id long, name string, at timestamp, _position struct<listed_ts:timestamp,file_id:long,line_no:int>, "
    "_source_file string"
)


@pytest.fixture
def table(spark, scratch):
    store = TableStore(spark, f"{scratch}/warehouse", namespace_prefix=f"t{uuid.uuid4().hex[:8]}_")
    params = RunParams("people", "/people", primary_keys=("id",), table_name="people")
    return store, params


def load(table, no, rows, extra=None):
    """Append one load: rows are (id, name, hours after the start or None)."""
    store, params = table
    at = START + timedelta(days=no)
    made = [
        (i, n, None if h is None else START + timedelta(hours=h), (at, no, line), f"f{no}")
        for line, (i, n, h) in enumerate(rows)
    ]
    df = store.spark.createDataFrame(made, SCHEMA)
    df = df.withColumn(extra, F.lit("x")) if extra else df
    store.write_bronze(stamp_lineage(df, f"run{no}", at), params.tables.bronze, f"b{no}")


def rows_of(df):
    columns = sorted(df.columns)
    return sorted(map(str, df.select(*columns).collect()))


def test_scheduled_runs_record_loads_and_refusals(spark, table, scratch):
    store, _ = table
    listed = [START, START + timedelta(days=40)]
    files = [(i, "people", f"/in/p{i}.parquet", 1, at, at) for i, at in enumerate(listed)]
    listing = spark.createDataFrame(
        files, "file_id long, dataset string, path string, size_bytes long, modified_ts timestamp, listed_ts timestamp"
    )
    rows = spark.createDataFrame([(0, 1, 5), (0, 2, 6), (1, 1, 6)], "file_id long, line_no int, id long")
    zone = LandingZone(listing, parquet_rows=rows)
    params = RunParams("people", "/in", "parquet", ("id",), engine="plain_read", write_mode="full_refresh")
    for run, before in enumerate(("2025-12-01", "2026-02-01", None), 1):
        scheduled_run(zone, params, store, run, START + timedelta(hours=run), f"{scratch}/c", before=before)
    records = {r.run: tuple(r)[2:] for r in run_records(store, params).collect()}
    assert records == {
        1: ("refused", None, None, None, None),
        2: ("loaded", 1, 2, 2, 2),
        3: ("loaded", 2, 3, 3, 2),
    }
