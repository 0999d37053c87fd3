"""Incremental Bronze: a Structured Streaming job that loads each new file exactly once.

The stream's source is a *listing feed*: a folder into which storage-listing snapshots
(inventory reports) arrive as Parquet files. Spark's file source tracks which reports were
consumed in the checkpoint; each micro-batch then

1. keeps the data files of the dataset among the new listing rows, the first listing of each
   path (listed_ts, then file_id), so a later overwrite in place is not loaded again;
2. drops paths already recorded in the dataset's loaded-files ledger;
3. reads those files with the batch readers, stamps lineage, widens Bronze if new columns
   appear, and writes the rows into the partition ``_ingest_batch = <stream>-<batch id>``;
4. records the files in the ledger partition of the same batch.

Both writes overwrite their own partition, so re-running a micro-batch after a crash between
writing and committing replaces its earlier output instead of duplicating it. Old
modification times play no part (files are never skipped for their age). Bronze and the
ledger are registered again from storage when a new process resumes the checkpoint.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass, field
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from layercake.config import RunParams, new_run_id
from layercake.plans.layers import stamp_lineage
from layercake.sinks.tables import BATCH_COLUMN, TableStore
from layercake.sources.discovery import reader_format
from layercake.sources.landing import (
    LISTING_COLUMNS,
    LandingZone,
    for_every_task,
    is_data_path,
    relative_path,
    relative_to_folder,
)
from layercake.sources.readers import read_contents


LEDGER_COLUMNS = ("path", "file_id", "listed_ts", "modified_ts")


def ledger_name(params: RunParams) -> str:
    """Table that records which files the dataset's stream has loaded, per micro-batch."""
    t = params.tables
    return f"{t.catalog}.{t.schema_prefix}_bronze.{t.table_name}__loaded_files"


def stream_tag(checkpoint: str) -> str:
    """A stable id for one checkpoint; batch ids restart with a new checkpoint."""
    return hashlib.sha1(checkpoint.encode()).hexdigest()[:12]


@dataclass
class StreamRun:
    run_id: str
    batches: list[int] = field(default_factory=list)


def first_data_files(zone: LandingZone, params: RunParams, listings: DataFrame) -> DataFrame:
    """The first listing of each of the dataset's data files, with its path below the folder.

    Listings are short. They are shuffled to one partition for each core: with a stream's fixed number
    of partitions, most would have next to no rows, and each takes memory of its own for sorting.
    """
    below = relative_path if isinstance(zone, LandingZone) else relative_to_folder
    listed = listings.where(F.col("dataset") == params.dataset)
    listed = listed.withColumn("relative_path", below(F.col("path"), params.source_path))
    listed = listed.where(is_data_path(F.col("relative_path")))
    listed = listed.repartition(listings.sparkSession.sparkContext.defaultParallelism, "path")
    return LandingZone.pick_listing(listed, latest=False)


def _load_batch(
    batch_df: DataFrame,
    batch_id: int,
    zone: LandingZone,
    params: RunParams,
    store: TableStore,
    resolved_format: str,
    run: StreamRun,
    ingest_ts: datetime,
    tag: str,
) -> None:
    batch = f"s{tag}-{batch_id:08d}"
    bronze, ledger = params.tables.bronze, ledger_name(params)
    candidates = first_data_files(zone, params, batch_df).persist()
    new_files = candidates
    if store.exists(ledger):
        seen = store.read(ledger, with_batch=True).where(F.col(BATCH_COLUMN) != batch)
        new_files = candidates.join(seen.select("path").distinct(), "path", "left_anti")
    new_files = for_every_task(new_files, candidates.count())
    try:
        # an empty batch only updates the ledger
        rows = None
        if new_files.limit(1).count() > 0:
            rows = read_contents(
                zone, new_files, resolved_format, params.source_format, params.source_path,
                stored=store.column_types(bronze), with_positions=params.keep_positions,
            )
        if rows is not None:
            store.write_bronze(stamp_lineage(rows, run.run_id, ingest_ts), bronze, batch)
        # every candidate of this batch is recorded; a path already loaded earlier stays
        # excluded by the anti-join above, and this write does not read the ledger itself
        store.write_bronze(
            candidates.select(*LEDGER_COLUMNS, F.lit(run.run_id).alias("run_id")), ledger, batch
        )
        run.batches.append(batch_id)
    finally:
        candidates.unpersist()


def listing_stream(
    spark: SparkSession, feed_path: str, schema: T.StructType, max_files_per_trigger: int | None
) -> DataFrame:
    """The listing feed as a stream of listing rows."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(feed_path)


def stream_bronze(
    spark: SparkSession,
    zone: LandingZone,
    params: RunParams,
    store: TableStore,
    feed_path: str | None,
    checkpoint: str,
    resolved_format: str,
    run_id: str | None = None,
    ingest_ts: datetime | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamRun:
    """Drain the listing feed once (available-now trigger) into Bronze, then stop.

    With a storage zone and no `feed_path`, the feed is the dataset folder itself, seen
    through a ``binaryFile`` stream. Commit-log (delta) folders are loaded in batch only.
    """
    if reader_format(resolved_format) == "delta":
        raise ValueError(f"{params.dataset}: table folders with a commit log load in batch only")
    ingest_ts = ingest_ts or datetime.now(timezone.utc)
    run = StreamRun(run_id or new_run_id(ingest_ts))
    for name in (params.tables.bronze, ledger_name(params)):
        store.ensure_namespace(name)
        store.register(name)
    tag = stream_tag(checkpoint)
    if feed_path is None and not isinstance(zone, LandingZone):
        from layercake.sources.files import listing_stream as folder_stream

        feed = folder_stream(spark, params.source_path, params.dataset, max_files_per_trigger)
    else:
        schema = zone.listing.select(*LISTING_COLUMNS).schema
        feed = listing_stream(spark, feed_path, schema, max_files_per_trigger)
    query = (
        feed
        .writeStream.foreachBatch(
            lambda df, bid: _load_batch(
                df, bid, zone, params, store, resolved_format, run, ingest_ts, tag
            )
        )
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"stream of {params.dataset} failed: {query.exception()}")
    return run
