"""Multi-run behaviour of Bronze: stream runs, replay, restart, appends and full refresh."""

import os
import threading
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from layercake.config import RunParams
from layercake.plans import job
from layercake.plans.job import load_bronze_batch, run_job
from layercake.plans.runs import side_by_side
from layercake.sinks.tables import TableStore
from layercake.sources.landing import LISTING_COLUMNS, LandingZone
from layercake.streaming import ingest
from layercake.streaming.ingest import first_data_files, ledger_name, stream_bronze

ROOT = "s://lz/d/"


def _zone(spark):
    # made-up listing and JSON lines: f2 brings a new key, f3 is late, f1 is overwritten later,
    # plus a marker file and a checkpoint file that must never load
    listing = spark.createDataFrame(
        [
            (1, "d", ROOT + "f1.json", 10, "2026-01-01 00:00:00", "2026-01-01 00:00:00"),
            (2, "d", ROOT + "_SUCCESS", 0, "2026-01-01 00:00:00", "2026-01-01 00:00:01"),
            (3, "d", ROOT + "f2.json", 10, "2026-01-05 00:00:00", "2026-01-05 00:00:00"),
            (4, "d", ROOT + "f3.json", 10, "2025-11-01 00:00:00", "2026-01-09 00:00:00"),
            (5, "d", ROOT + "f1.json", 10, "2026-01-12 00:00:00", "2026-01-12 00:00:00"),
            (6, "d", ROOT + "_checkpoints/offsets/1", 5, "2026-01-12 00:00:00", "2026-01-12 00:00:00"),
        ],
        "file_id bigint, dataset string, path string, size_bytes bigint, modified_ts string, listed_ts string",
    )
    listing = listing.withColumns(
        {c: F.col(c).cast("timestamp") for c in ("modified_ts", "listed_ts")}
    )
    lines = spark.createDataFrame(
        [
            (1, 1, '{"k": 1, "v": "a"}'), (1, 2, '{"k": 2, "v": " b "}'),
            (3, 1, '{"k": 3, "v": "c", "extra": "x"}'), (3, 2, '{"k": 4, "v": "d", "extra": "y"}'),
            (4, 1, '{"k": 5, "v": "e"}'),
            (5, 1, '{"k": 9, "v": "rewritten"}'),
        ],
        "file_id bigint, line_no int, line string",
    )
    return LandingZone(listing=listing, json_lines=lines)


def _params(**kw):
    base = dict(dataset="d", source_path=ROOT, primary_keys=("k",), catalog="lake",
                schema_prefix="t", table_name="d", engine="auto_loader")
    base.update(kw)
    return RunParams(**base)


def _deliver(zone, feed, lo, hi):
    part = zone.listing.select(*LISTING_COLUMNS).where(
        (F.col("listed_ts") >= F.lit(lo).cast("timestamp")) & (F.col("listed_ts") < F.lit(hi).cast("timestamp"))
    )
    part.coalesce(1).write.mode("append").parquet(feed)


def test_stream_runs_replay_and_restart(spark, scratch):
    zone = _zone(spark)
    params = _params()
    store = TableStore(spark, f"{scratch}/wh", namespace_prefix="s1_")
    feed, chk = f"{scratch}/feed", f"{scratch}/chk"
    ts = datetime(2026, 2, 1, tzinfo=timezone.utc)

    def run():
        stream_bronze(spark, zone, params, store, feed, chk, "json", ingest_ts=ts, max_files_per_trigger=1)
        return store.read(params.tables.bronze)

    _deliver(zone, feed, "2026-01-01", "2026-01-02")
    assert run().count() == 2
    assert run().count() == 2
    _deliver(zone, feed, "2026-01-02", "2026-01-06")
    bronze = run()
    assert bronze.count() == 4
    assert bronze.where(F.col("extra").isNull()).count() == 2
    _deliver(zone, feed, "2026-01-06", "2026-02-01")
    bronze = run()
    assert bronze.count() == 5
    assert bronze.where("v = 'rewritten'").count() == 0
    # a crash between writing and committing: the last batch runs again with its id
    commits = os.path.join(chk, "commits")
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    os.remove(os.path.join(commits, str(last)))
    if os.path.exists(os.path.join(commits, f".{last}.crc")):
        os.remove(os.path.join(commits, f".{last}.crc"))
    assert run().count() == 5
    # a new process: the catalog forgets the tables, the checkpoint is resumed
    store.forget(params.tables.bronze)
    store.forget(ledger_name(params))
    assert run().count() == 5
    assert sorted(r._source_file.rsplit("/", 1)[1] for r in run().select("_source_file").distinct().collect()) == [
        "f1.json", "f2.json", "f3.json"
    ]


def test_listings_are_picked_in_one_partition_for_each_core(spark):
    zone = _zone(spark)
    partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "977")
    try:
        files = first_data_files(zone, _params(), zone.listing)
        assert {r.file_id for r in files.collect()} == {1, 3, 4}
        assert ", 977)" not in files._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", partitions)


def test_batch_append_full_refresh_and_job(spark, scratch):
    zone = _zone(spark)
    store = TableStore(spark, f"{scratch}/wh", namespace_prefix="b1_")
    params = _params(engine="plain_read")
    ts1 = datetime(2026, 2, 1, tzinfo=timezone.utc)
    ts2 = datetime(2026, 2, 2, tzinfo=timezone.utc)
    first = zone.data_files("d", ROOT, before="2026-01-06")
    load_bronze_batch(zone, params, store, "json", "r1", ts1, files=first)
    load_bronze_batch(zone, params, store, "json", "r2", ts2)
    bronze = store.read(params.tables.bronze)
    assert bronze.where("_ingest_run_id = 'r1'").count() == 4
    assert bronze.where("_ingest_run_id = 'r2'").count() == 4
    assert "extra" in bronze.columns
    refresh = params.with_(write_mode="full_refresh")
    load_bronze_batch(zone, refresh, store, "json", "r3", ts2)
    bronze = store.read(params.tables.bronze)
    assert {r._ingest_run_id for r in bronze.collect()} == {"r3"}
    result = run_job(spark, zone, params, store, run_id="r4", ingest_ts=ts2)
    # current listings only: f1 was rewritten with one row, so keys 9, 3, 4 and 5 remain
    assert result.silver_rows == 4 and result.dq_flagged == 0
    assert "_corrupt_record" not in result.discovered_columns
    assert result.resolved_format == "json"
    gold = store.read(params.tables.gold).first()
    assert gold.k__count == 4 and gold._run_id == "r4"


RESUME_SCRIPT = r"""
import sys
from datetime import datetime, timezone
from pyspark.sql import SparkSession
sys.path.insert(0, {repo!r})
from layercake.config import RunParams
from layercake.sinks.tables import TableStore
from layercake.sources.landing import LandingZone
from layercake.streaming.ingest import stream_bronze

spark = (SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false")
         .config("spark.sql.shuffle.partitions", "2")
         .config("spark.sql.warehouse.dir", {scratch!r} + "/wh2").getOrCreate())
zone = LandingZone(listing=spark.read.parquet({scratch!r} + "/listing"),
                   json_lines=spark.read.parquet({scratch!r} + "/lines"))
params = RunParams(dataset="d", source_path={root!r}, primary_keys=("k",), catalog="lake",
                   schema_prefix="t", table_name="d", engine="auto_loader")
store = TableStore(spark, {scratch!r} + "/wh", namespace_prefix="p1_")
stream_bronze(spark, zone, params, store, {scratch!r} + "/feed", {scratch!r} + "/chk", "json",
              ingest_ts=datetime(2026, 2, 2, tzinfo=timezone.utc), max_files_per_trigger=1)
print("ROWS", store.read(params.tables.bronze).count())
spark.stop()
"""


def test_stream_resumes_in_a_new_process(spark, scratch):
    import subprocess
    import sys
    from pathlib import Path

    zone = _zone(spark)
    zone.listing.write.parquet(f"{scratch}/listing")
    zone.json_lines.write.parquet(f"{scratch}/lines")
    params = _params()
    store = TableStore(spark, f"{scratch}/wh", namespace_prefix="p1_")
    feed, chk = f"{scratch}/feed", f"{scratch}/chk"
    _deliver(zone, feed, "2026-01-01", "2026-01-06")
    stream_bronze(spark, zone, params, store, feed, chk, "json",
                  ingest_ts=datetime(2026, 2, 1, tzinfo=timezone.utc), max_files_per_trigger=1)
    assert store.read(params.tables.bronze).count() == 4
    _deliver(zone, feed, "2026-01-06", "2026-02-01")
    repo = str(Path(__file__).resolve().parents[1])
    script = RESUME_SCRIPT.format(repo=repo, scratch=scratch, root=ROOT)
    out = subprocess.run([sys.executable, "-c", script], capture_output=True, text=True, timeout=600)
    rows = [line for line in out.stdout.splitlines() if line.startswith("ROWS")]
    assert rows == ["ROWS 5"], out.stderr[-2000:]


def test_a_short_listing_takes_few_tasks(spark, scratch):
    zone = _zone(spark)
    rows = [(i, "d", f"{ROOT}g{i}.json") for i in range(200)]  # made-up files without lines
    listing = spark.createDataFrame(rows, "file_id bigint, dataset string, path string").withColumns(
        {"size_bytes": F.lit(1).cast("bigint"), **{c: F.lit("2026-01-01").cast("timestamp") for c in LISTING_COLUMNS[4:]}}
    )
    listing.coalesce(1).write.parquet(f"{scratch}/feed")
    store, params = TableStore(spark, f"{scratch}/wh", namespace_prefix="s9_"), _params()
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "64")
    try:
        stream_bronze(spark, zone, params, store, f"{scratch}/feed", f"{scratch}/chk", "json")
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    ledger = store.read(ledger_name(params))
    assert ledger.count() == 200
    assert len(ledger.inputFiles()) <= spark.sparkContext.defaultParallelism


def test_datasets_run_side_by_side_and_share_a_log(spark, scratch):
    store = TableStore(spark, scratch, namespace_prefix="side_")
    name = "spark_catalog.side_audit.log"
    both = threading.Barrier(2, timeout=60)  # each waits until the other has begun

    def job(number):
        both.wait()
        store.append(spark.createDataFrame([(number,)], "n int"), name)
        return number * 10

    assert side_by_side(spark, job, range(6), at_once=2) == [0, 10, 20, 30, 40, 50]
    assert sorted(r.n for r in store.read(name).collect()) == list(range(6))
    store.forget(name)


@pytest.mark.parametrize("engine", ["plain_read", "auto_loader"])
def test_landed_rows_are_not_shuffled_to_find_those_of_many_files(spark, scratch, monkeypatch, engine):
    """As with a list of files that is longer than Spark's own limit for sending it to every task."""
    plans, module = [], job if engine == "plain_read" else ingest
    read = module.read_contents

    def watched(*args, **options):
        rows = read(*args, **options)
        plans.append(rows._jdf.queryExecution().executedPlan().toString())
        return rows

    monkeypatch.setattr(module, "read_contents", watched)
    zone = _zone(spark)
    _deliver(zone, f"{scratch}/feed", "2026-01-01", "2026-02-01")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        store = TableStore(spark, f"{scratch}/w", namespace_prefix=f"many_{engine}_")
        run_job(spark, zone, _params(engine=engine), store, feed_path=f"{scratch}/feed", checkpoint=f"{scratch}/c")
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert len(plans) == 1 and "BroadcastHashJoin" in plans[0] and "SortMergeJoin" not in plans[0]
