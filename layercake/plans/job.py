"""The three-layer job for one dataset, and for every registered dataset.

One run: resolve the format, refuse a dataset without data files before any write, create
the namespaces, load Bronze (batch read, or the incremental stream), rebuild Silver from all
of Bronze while observing its counts, rebuild Gold, and append one audit row to a runs table.
Silver and Gold are rebuilt in full from the stored Bronze table, unless the caller asks for
Silver to be updated by key bucket.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass, field
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from layercake.config import (
    ENGINE_BATCH,
    MODE_FULL_REFRESH,
    RunParams,
    new_run_id,
    safe_name,
)
from layercake.functions.columns import business_columns
from layercake.operators.dedup import with_places
from layercake.operators.quality import PK_FLAG
from layercake.plans.layers import build_silver, numeric_summary, stamp_lineage
from layercake.plans.merge import update_silver
from layercake.plans.runs import side_by_side
from layercake.sinks.tables import TableStore
from layercake.sources.delta import protocol_check
from layercake.sources.discovery import detect_dataset_format, detect_format
from layercake.sources.jsonl import restore_unfit
from layercake.sources.landing import LandingZone, for_every_task
from layercake.sources.readers import read_contents


class NoDataFiles(RuntimeError):
    """A dataset whose folder holds no data file; it is refused before any write."""


@dataclass
class RunResult:
    """What one run did: the audit row fields plus the stored table names."""

    run_id: str
    params: RunParams
    resolved_format: str
    discovered_columns: list[str]
    silver_rows: int
    dq_flagged: int
    bronze_rows: int | None = None
    extra: dict = field(default_factory=dict)

    @property
    def audit_row(self) -> dict:
        t = self.params.tables
        return {
            "run_id": self.run_id,
            "source_path": self.params.source_path,
            "resolved_format": self.resolved_format,
            "discovery_engine": self.params.engine,
            "bronze_table": t.bronze,
            "silver_table": t.silver,
            "gold_table": t.gold,
            "discovered_columns": self.discovered_columns,
            "silver_rows": self.silver_rows,
            "dq_flagged": self.dq_flagged,
        }


AUDIT_SCHEMA = (
    "run_id string, source_path string, resolved_format string, discovery_engine string, "
    "bronze_table string, silver_table string, gold_table string, "
    "discovered_columns array<string>, silver_rows bigint, dq_flagged bigint"
)


def refused_table(params: RunParams) -> str:
    return f"{params.catalog}.{params.schema_prefix}_audit.refused_tables"


def report_refused(zone: LandingZone, params: RunParams, store: TableStore, run_id: str) -> None:
    """Append (run_id, table_path, reason) for every table folder whose commit log can't be read.

    The job loads the other folders; none is left out without a word.
    """
    checked = protocol_check(zone.delta_log).where(
        ~F.col("readable") & F.startswith("table_path", F.lit(params.source_path))
    )
    store.append(checked.select(F.lit(run_id).alias("run_id"), "table_path", "reason"), refused_table(params))


def runs_table(params: RunParams) -> str:
    return f"{params.catalog}.{params.schema_prefix}_audit.runs"


def resolve_format(zone: LandingZone, params: RunParams) -> str:
    """The dataset's format as detected from its declared value and folder listing."""
    if hasattr(zone, "resolve_format"):
        return zone.resolve_format(params.dataset, params.source_path, params.source_format)
    return detect_dataset_format(
        zone.listings(params.dataset), params.source_path, params.source_format
    )


def load_bronze_batch(
    zone: LandingZone,
    params: RunParams,
    store: TableStore,
    resolved_format: str,
    run_id: str,
    ingest_ts: datetime,
    before: datetime | str | None = None,
    files: DataFrame | None = None,
) -> None:
    """Batch Bronze: read every data file and append (or, for full_refresh, replace)."""
    files = files if files is not None else zone.data_files(
        params.dataset, params.source_path, before
    )
    rows = read_contents(
        zone, files, resolved_format, params.source_format, params.source_path,
        stored=store.column_types(params.tables.bronze), infer_types=params.infer_types,
        with_positions=params.keep_positions,
    )
    rows = stamp_lineage(rows, run_id, ingest_ts)
    batch = f"b{run_id}-{uuid.uuid4().hex[:8]}"
    store.write_bronze(
        rows, params.tables.bronze, batch, replace_all=params.write_mode == MODE_FULL_REFRESH
    )


def rebuild_silver_gold(
    store: TableStore,
    params: RunParams,
    run_id: str,
    keep_null_keys: bool = False,
    gold_mart: Callable[[DataFrame], DataFrame] | None = None,
) -> tuple[int, int]:
    """Rebuild Silver from all of Bronze and Gold from Silver; returns Silver's counts.

    Columns by which rows are compared become text if some of their values didn't fit their type.
    The counts are observed while Silver is written, so Silver is not scanned again. Gold is
    the generic one-row summary, or `gold_mart(silver)` when a custom mart is given.
    """
    t = params.tables
    bronze = with_places(store.read(t.bronze))
    bronze = restore_unfit(bronze, params.primary_keys or business_columns(bronze))
    silver = build_silver(bronze, params.primary_keys, keep_null_keys=keep_null_keys)
    obs = Observation("silver_counts")
    flagged = F.count_if(~F.col(PK_FLAG)) if PK_FLAG in silver.columns else F.lit(0)
    observed = silver.observe(
        obs, F.count(F.lit(1)).alias("silver_rows"), flagged.cast("bigint").alias("dq_flagged")
    )
    store.overwrite(observed, t.silver)
    counts = obs.get
    stored = store.read(t.silver)
    gold = gold_mart(stored) if gold_mart is not None else numeric_summary(stored, run_id)
    store.overwrite(gold, t.gold)
    return int(counts["silver_rows"]), int(counts["dq_flagged"])


def update_silver_gold(
    store: TableStore,
    params: RunParams,
    run_id: str,
    buckets: int,
    order_by: Column | None = None,
    gold_mart: Callable[[DataFrame], DataFrame] | None = None,
) -> tuple[int, int]:
    """Like `rebuild_silver_gold`, but only the Silver buckets of newly loaded keys change."""
    t = params.tables
    update_silver(store, params, buckets, order_by)
    silver = store.read(t.silver)
    counts = silver.agg(F.count("*"), F.count_if(~F.col(PK_FLAG))).first()
    store.overwrite(gold_mart(silver) if gold_mart else numeric_summary(silver, run_id), t.gold)
    return counts[0], counts[1]


def run_job(
    spark: SparkSession,
    zone: LandingZone,
    params: RunParams,
    store: TableStore,
    run_id: str | None = None,
    ingest_ts: datetime | None = None,
    before: datetime | str | None = None,
    feed_path: str | None = None,
    checkpoint: str | None = None,
    keep_null_keys: bool = False,
    max_files_per_trigger: int | None = None,
    gold_mart: Callable[[DataFrame], DataFrame] | None = None,
    silver_buckets: int | None = None,
    silver_order: Column | None = None,
) -> RunResult:
    """Run the three-layer job for one dataset and append its audit row.

    The batch engine reads the data files as listed (optionally only listings before a
    time). The stream engine drains `feed_path` under `checkpoint`; both are required for
    it, and the checkpoint must be this dataset's own. With `silver_buckets`, Silver is updated by
    key instead of being rebuilt; `silver_order` then picks the row of a key that stays.
    """
    ingest_ts = ingest_ts or datetime.now(timezone.utc)
    run_id = run_id or new_run_id(ingest_ts)
    resolved = resolve_format(zone, params)
    files = zone.data_files(params.dataset, params.source_path, before)
    n_files = files.count()
    if n_files == 0:
        raise NoDataFiles(f"{params.dataset}: no data file under {params.source_path}")
    files = for_every_task(files, n_files)
    t = params.tables
    for name in (t.bronze, t.silver, t.gold):
        store.ensure_namespace(name)
    if resolved == "delta" and isinstance(zone, LandingZone):
        report_refused(zone, params, store, run_id)
    if params.engine == ENGINE_BATCH:
        load_bronze_batch(zone, params, store, resolved, run_id, ingest_ts, files=files)
    else:
        from layercake.streaming.ingest import stream_bronze

        if not checkpoint or (not feed_path and isinstance(zone, LandingZone)):
            raise ValueError("the stream engine needs a checkpoint folder (and, for a "
                             "table-described zone, a listing feed)")
        stream_bronze(
            spark, zone, params, store, feed_path, checkpoint, resolved, run_id, ingest_ts,
            max_files_per_trigger=max_files_per_trigger,
        )
    bronze_cols = store.read(t.bronze).columns
    if silver_buckets:
        if keep_null_keys:
            raise ValueError("rows with null keys are kept apart only when Silver is rebuilt")
        counts = update_silver_gold(store, params, run_id, silver_buckets, silver_order, gold_mart)
    else:
        counts = rebuild_silver_gold(store, params, run_id, keep_null_keys, gold_mart)
    silver_rows, flagged = counts
    result = RunResult(run_id, params, resolved, bronze_cols, silver_rows, flagged)
    store.append(spark.createDataFrame([result.audit_row], AUDIT_SCHEMA), runs_table(params))
    return result


def run_all(
    spark: SparkSession,
    zone: LandingZone,
    store: TableStore,
    checkpoint_base: str,
    run_id: str | None = None,
    ingest_ts: datetime | None = None,
) -> DataFrame:
    """Run the batch job for every registered dataset; one outcome row per dataset.

    A dataset without data files is refused before any write; a failing dataset is
    reported as failed and does not stop the others. Each dataset keeps its own checkpoint
    folder under `checkpoint_base` and its own tables, so several datasets run at a time.
    """
    if zone.datasets is None:
        raise ValueError("the landing zone has no dataset registry")
    ingest_ts = ingest_ts or datetime.now(timezone.utc)
    run_id = run_id or new_run_id(ingest_ts)
    formats = {
        r["dataset"]: r["resolved_format"]
        for r in detect_format(zone.datasets, zone.listing).collect()
    }

    def outcome(row) -> dict:
        params = RunParams.from_row(row).with_(engine=ENGINE_BATCH)
        t = params.tables
        base = {"dataset": params.dataset, "resolved_format": formats.get(params.dataset)}
        try:
            result = run_job(
                spark, zone, params, store, run_id=run_id, ingest_ts=ingest_ts,
                checkpoint=f"{checkpoint_base}/{safe_name(params.resolved_checkpoint_root)}",
            )
            bronze_rows = store.read(t.bronze).count()
            return {**base, "status": "loaded", "bronze_table": t.bronze, "silver_table": t.silver,
                    "gold_table": t.gold, "bronze_rows": bronze_rows, "silver_rows": result.silver_rows}
        except NoDataFiles as exc:
            return {**base, "status": "refused", "error": str(exc)}
        except Exception as exc:  # one dataset's failure must not stop the others
            return {**base, "status": "failed", "error": str(exc)}

    outcomes = side_by_side(spark, outcome, zone.datasets.orderBy("dataset").collect())
    schema = (
        "dataset string, resolved_format string, status string, bronze_table string, "
        "silver_table string, gold_table string, bronze_rows bigint, silver_rows bigint, "
        "error string"
    )
    rows = [{k: o.get(k) for k in [c.split()[0] for c in schema.split(", ")]} for o in outcomes]
    return spark.createDataFrame(rows, schema)
