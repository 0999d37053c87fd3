"""Helpers shared by the named jobs: opening a landing zone and a fresh warehouse folder."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

from layercake.config import RunParams, load_params
from layercake.sinks.tables import TableStore
from layercake.sources.landing import LandingZone


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared folder for job state: the checkpoint folder, else the warehouse."""
    base = (
        spark.sparkContext.getCheckpointDir()
        or spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
        or spark.conf.get("spark.sql.warehouse.dir")
    )
    return base.rstrip("/")


def side_by_side(spark: SparkSession, task: Callable, items: Iterable, at_once: int = 4) -> list:
    """The results of `task` for each item, in order, with several items under way at a time.

    While one item's Spark job waits for its last tasks or for the driver, the others' tasks run.
    The items must not write to the same table, except by `TableStore.append`.
    """
    with ThreadPoolExecutor(at_once) as pool:
        # each item gets its own copy of the session's local properties, which Spark changes per query
        jobs = [pool.submit(inheritable_thread_target(spark)(task), item) for item in items]
        return [job.result() for job in jobs]


@dataclass
class Workspace:
    """A landing zone plus an isolated warehouse for one job run."""

    spark: SparkSession
    zone: LandingZone
    store: TableStore
    folder: str
    ingest_ts: datetime

    @classmethod
    def open(cls, spark: SparkSession, landing_folder: str) -> Workspace:
        tag = uuid.uuid4().hex[:10]
        folder = f"{shared_folder(spark)}/layercake-{tag}"
        zone = LandingZone.from_folder(spark, landing_folder)
        store = TableStore(spark, f"{folder}/warehouse", namespace_prefix=f"w{tag}_")
        return cls(spark, zone, store, folder, datetime.now(timezone.utc).replace(microsecond=0))

    def params(self, dataset: str) -> RunParams:
        if self.zone.datasets is None:
            raise ValueError("the landing zone has no dataset registry")
        return load_params(self.zone.datasets, dataset)

    def checkpoint(self, params: RunParams) -> str:
        from layercake.config import safe_name

        return f"{self.folder}/checkpoints/{safe_name(params.resolved_checkpoint_root)}"
