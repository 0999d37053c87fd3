"""Deduplication of stored tables by the places of their rows."""

from pyspark.sql import functions as F

from layercake.operators.dedup import dedup_by_key, with_places
from layercake.plans.layers import build_silver


def visits(spark, scratch):
    """Made up for the test: two loads in several files, with padded, missing and repeated keys."""
    n = F.col("id")
    rows = spark.range(0, 30_000, 1, 2).select(
        F.when(n % 11 != 0, F.concat(F.lit(" " * 2), (n % 7_000).cast("string"))).alias("guest"),
        F.when(n % 13 != 0, n % 3).alias("room"),
        F.array((n % 5).cast("string")).alias("tags"),
        F.when(n % 4 == 0, " ").otherwise("late").alias("note"),
    )
    rows = rows.union(rows.where("room = 1"))
    for day in ("2026-03-01", "2026-03-02"):
        part = rows if day == "2026-03-01" else rows.where("guest < '  3' or guest is null")
        part.withColumn("_ingest_ts", F.lit(day).cast("timestamp")).write.mode("append").parquet(f"{scratch}/visits")
    return spark.read.parquet(f"{scratch}/visits")


def test_stored_rows_are_deduplicated_without_sorting_them(spark, scratch):
    table = visits(spark, scratch)
    for keys in (["guest"], ["guest", "room"]):
        silver = build_silver(with_places(table), keys)
        want = build_silver(table, keys)
        assert silver.columns == want.columns
        assert silver.count() == want.count() > 6_000
        assert silver.exceptAll(want).isEmpty()
        plan = silver._jdf.queryExecution().executedPlan().toString()
        assert "SortAggregate" not in plan and "SortMergeJoin" not in plan


def test_rows_without_a_load_time_or_any_row_at_all(spark, scratch):
    table = visits(spark, scratch).withColumn("_ingest_ts", F.when(F.col("room") != 2, F.col("_ingest_ts")))
    table.write.parquet(f"{scratch}/untimed")
    untimed = spark.read.parquet(f"{scratch}/untimed")
    assert build_silver(with_places(untimed), ["guest"]).exceptAll(build_silver(untimed, ["guest"])).isEmpty()
    assert build_silver(with_places(untimed.where("room > 5")), ["guest"]).isEmpty()


def test_other_ways_to_deduplicate_leave_no_places_behind(spark, scratch):
    table = visits(spark, scratch)
    for options in ({"keys": []}, {"keys": ["guest"], "keep_null_keys": True}):
        silver = build_silver(with_places(table), **options)
        assert silver.columns == build_silver(table, **options).columns
        assert silver.count() == build_silver(table, **options).count()
    assert dedup_by_key(table, ["room"]).count() == 4


def test_rows_of_one_load_are_shuffled_by_key_once(spark, scratch):
    visits(spark, scratch).where("_ingest_ts = '2026-03-01'").write.parquet(f"{scratch}/one")
    load = spark.read.parquet(f"{scratch}/one")
    silver = build_silver(with_places(load), ["guest"])
    want = build_silver(load, ["guest"])
    assert silver.exceptAll(want).isEmpty() and silver.count() == want.count()
    plan = silver._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 2  # by key, and by place
