"""The job on real folders: Spark's own readers, lineage, header drift, commit logs, streams."""

import json
import os
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from layercake.config import RunParams
from layercake.plans.job import run_job
from layercake.sinks.tables import TableStore
from layercake.sources.delta import UnreadableTableError
from layercake.sources.files import StorageZone
from layercake.streaming.ingest import stream_bronze


def _write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)


def _params(folder, **kw):
    base = dict(dataset="d", source_path=folder + "/", catalog="lake", schema_prefix="fs",
                table_name="d", engine="plain_read")
    base.update(kw)
    return RunParams(**base)


def test_csv_folder_with_header_drift_and_marker(spark, scratch):
    folder = f"{scratch}/csv"
    # made-up CSV drops: a second header order with an extra column, a quoted line break,
    # and a marker file that must not be read
    _write(f"{folder}/a.csv", 'id,name,region\n1, Ann ,EU\n2,"Bo, ""B""",US\n')
    _write(f"{folder}/b.csv", '\ufeffID,Region,Name,Reason\n3,EU,"two\nlines",late\n')
    _write(f"{folder}/_SUCCESS", "")
    zone = StorageZone(spark)
    store = TableStore(spark, f"{scratch}/wh", namespace_prefix="c1_")
    params = _params(folder, primary_keys=("id",))
    result = run_job(spark, zone, params, store, run_id="r1")
    assert result.resolved_format == "csv"
    bronze = store.read(params.tables.bronze)
    rows = {r.id: r for r in bronze.collect()}
    assert set(rows) == {1, 2, 3}  # ids fit int without a change
    assert rows[1].name == " Ann " and rows[3].name == "two\nlines" and rows[3].reason == "late"
    assert rows[2].name == 'Bo, "B"'
    assert {r._source_file.rsplit("/", 1)[1] for r in bronze.collect()} == {"a.csv", "b.csv"}
    silver = {r.id: r for r in store.read(params.tables.silver).collect()}
    assert silver[1].name == "Ann"


def test_parquet_partitions_json_corrupt_and_commit_log(spark, scratch):
    pq = f"{scratch}/pq"
    spark.createDataFrame([(1, 2.5), (2, None)], "id bigint, amount double").write.parquet(f"{pq}/year=2024")
    zone = StorageZone(spark)
    store = TableStore(spark, f"{scratch}/wh", namespace_prefix="p1_")
    params = _params(pq, source_format="parquet", table_name="pq")
    run_job(spark, zone, params, store, run_id="r1")
    bronze = store.read(params.tables.bronze)
    assert sorted(r.year for r in bronze.collect()) == [2024, 2024]

    js = f"{scratch}/js"
    _write(f"{js}/a.json", '{"id": 1, "m": {"x": " a "}}\n{"id": 2\n\n')
    params = _params(js, primary_keys=("id",), table_name="js")
    result = run_job(spark, zone, params, store, run_id="r2")
    assert result.resolved_format == "json"
    bronze = store.read(params.tables.bronze)
    assert bronze.where(F.col("_corrupt_record").isNotNull()).count() == 1
    assert bronze.where("id = 1").first().m.x == " a "

    table = f"{scratch}/lg/t0"
    spark.createDataFrame([(1,)], "id bigint").coalesce(1).write.parquet(f"{table}/p1")
    spark.createDataFrame([(2,)], "id bigint").coalesce(1).write.parquet(f"{table}/p2")
    f1 = [f for f in os.listdir(f"{table}/p1") if f.endswith(".parquet")][0]
    f2 = [f for f in os.listdir(f"{table}/p2") if f.endswith(".parquet")][0]
    commits = [
        [{"protocol": {"minReaderVersion": 1, "minWriterVersion": 2}},
         {"add": {"path": f"p1/{f1}", "partitionValues": {}}}],
        [{"remove": {"path": f"p1/{f1}"}}, {"add": {"path": f"p2/{f2}", "partitionValues": {}}}],
    ]
    for v, actions in enumerate(commits):
        _write(f"{table}/_delta_log/{v:020d}.json", "\n".join(json.dumps(a) for a in actions) + "\n")
    params = _params(f"{scratch}/lg", table_name="lg")
    result = run_job(spark, zone, params, store, run_id="r3")
    assert result.resolved_format == "delta"
    assert [r.id for r in store.read(params.tables.bronze).collect()] == [2]


def test_commit_logs_restore_partitions_at_any_depth_and_refuse_by_name(spark, scratch):
    # tables made up for the test: one lies two levels below the folder, one at its top
    root = f"{scratch}/tables"

    def table(path, reader_version):
        rows = spark.createDataFrame([(1, 20), (2, 21)], "id bigint, day int")
        rows.repartition(1).write.partitionBy("day").parquet(path)
        schema = {"type": "struct", "fields": [{"name": "id", "type": "long"}, {"name": "day", "type": "integer"}]}
        log = [{"protocol": {"minReaderVersion": reader_version, "minWriterVersion": 2}},
               {"metaData": {"schemaString": json.dumps(schema), "partitionColumns": ["day"]}}]
        for day in ("20", "21"):
            name = next(f for f in os.listdir(f"{path}/day={day}") if f.endswith(".parquet"))
            log.append({"add": {"path": f"day={day}/{name}", "partitionValues": {"day": day}}})
        _write(f"{path}/_delta_log/{0:020d}.json", "\n".join(map(json.dumps, log)))

    table(f"{root}/north/stock", 1)
    table(f"{root}/sales", 1)
    rows = StorageZone(spark).read_delta(root)
    assert rows.dtypes[:2] == [("id", "bigint"), ("day", "int")]
    assert sorted((r.id, r.day) for r in rows.collect()) == [(1, 20), (1, 20), (2, 21), (2, 21)]
    table(f"{root}/locked", 3)
    with pytest.raises(UnreadableTableError, match="tables/locked"):
        StorageZone(spark).read_delta(root)


def test_folder_stream_loads_new_files_once(spark, scratch):
    folder = f"{scratch}/st"
    _write(f"{folder}/a.json", '{"k": 1}\n{"k": 2}\n')
    old = datetime(2025, 1, 1, tzinfo=timezone.utc).timestamp()
    zone = StorageZone(spark)
    store = TableStore(spark, f"{scratch}/wh", namespace_prefix="s2_")
    params = _params(folder, engine="auto_loader")
    chk = f"{scratch}/chk"
    stream_bronze(spark, zone, params, store, None, chk, "json")
    assert store.read(params.tables.bronze).count() == 2
    _write(f"{folder}/b.json", '{"k": 3, "extra": "x"}\n')
    os.utime(f"{folder}/b.json", (old, old))
    stream_bronze(spark, zone, params, store, None, chk, "json")
    bronze = store.read(params.tables.bronze)
    assert bronze.count() == 3 and bronze.where(F.col("extra").isNotNull()).count() == 1
    stream_bronze(spark, zone, params, store, None, chk, "json")
    assert store.read(params.tables.bronze).count() == 3
