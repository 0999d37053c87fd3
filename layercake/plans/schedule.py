"""Scheduled runs: the three-layer job at set times, with one record for each dataset and run."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from layercake.config import RunParams, new_run_id
from layercake.plans.job import NoDataFiles, run_job
from layercake.sinks.tables import TableStore

RECORD_SCHEMA = (
    "dataset string, run int, status string, files bigint, new_rows bigint, "
    "bronze_rows bigint, silver_rows bigint"
)


def schedule_table(params: RunParams) -> str:
    return f"{params.catalog}.{params.schema_prefix}_audit.scheduled_runs"


def scheduled_run(
    zone,
    params: RunParams,
    store: TableStore,
    run: int,
    at: datetime,
    checkpoint: str,
    feed_path: str | None = None,
    before: datetime | str | None = None,
) -> None:
    """Run one dataset's job as run number `run` and append its record.

    The record tells how many files gave new rows, how many rows they gave, and what Bronze and
    Silver hold now. A dataset without data files (listed `before` a time) is recorded as refused,
    with null counts, and nothing else is written. Any other failure is raised without a record, so the
    run can be repeated: its checkpoint goes on where it stopped.
    """
    run_id = new_run_id(at)
    record = {"dataset": params.dataset, "run": run, "status": "refused"}
    try:
        result = run_job(
            store.spark, zone, params, store, run_id=run_id, ingest_ts=at, before=before,
            feed_path=feed_path, checkpoint=checkpoint,
        )
        new = F.col("_ingest_run_id") == run_id
        counts = store.read(params.tables.bronze).agg(
            F.count_distinct(F.when(new, F.col("_source_file"))).alias("files"),
            F.count_if(new).alias("new_rows"),
            F.count("*").alias("bronze_rows"),
        )
        record |= {"status": "loaded", **counts.first().asDict(), "silver_rows": result.silver_rows}
    except NoDataFiles:
        pass
    store.append(store.spark.createDataFrame([record], RECORD_SCHEMA), schedule_table(params))


def run_records(store: TableStore, params: RunParams) -> DataFrame:
    """The records of all scheduled runs that share the catalog and schema prefix of `params`."""
    return store.read(schedule_table(params))
