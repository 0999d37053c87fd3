"""Silver cleaning, dedup and flags, and the Gold summary, on small hand-built inputs."""

import math
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from layercake.operators import (
    PK_FLAG,
    check_counts,
    clean_strings,
    dedup_by_key,
    dedup_full_row,
    drop_null_columns,
    flag_pk_complete,
    incomplete_rows,
    layer_counts,
    trim_strings,
)
from layercake.plans.layers import build_silver, numeric_summary


def stock(spark):
    # made up for the test: padded text, a row sent twice, blank text, nulls, a missing key
    rows = [
        (11, "bolt  ", "shelf 4", 8.0),
        (12, "nut", "  shelf 4", 2.5),
        (None, "washer", "floor", 1.0),
        (13, "", "floor", None),
        (12, "nut", "  shelf 4", 2.5),
        (14, "    ", None, 9.5),
        (15, " screw", "shelf 1", 0.0),
    ]
    stock = spark.createDataFrame(rows, "item long, label string, place string, weight double")
    return stock.withColumn("_ingest_ts", F.lit("2026-02-02 10:00:00").cast("timestamp"))


def test_stock_is_cleaned_deduplicated_flagged_and_summed_up(spark):
    silver = build_silver(stock(spark), ["item"])
    got = {r["item"]: (r["label"], r["place"], r[PK_FLAG]) for r in silver.collect()}
    assert got == {
        None: ("washer", "floor", False),
        11: ("bolt", "shelf 4", True),
        12: ("nut", "shelf 4", True),
        13: (None, "floor", True),
        14: (None, None, True),
        15: ("screw", "shelf 1", True),
    }
    gold = numeric_summary(silver, "run").first().asDict()
    assert gold == {
        "item__count": 5, "item__avg": 13.0, "item__min": 11, "item__max": 15,
        "weight__count": 5, "weight__avg": 4.2, "weight__min": 0.0, "weight__max": 9.5,
        "_run_id": "run",
    }
    few = numeric_summary(silver, "run", columns=["weight"], statistics=["max"])
    assert few.columns == ["weight__max", "_run_id"]


def test_null_keys_collapse_or_are_kept(spark):
    df = spark.createDataFrame([(None, "a"), (None, "b"), (1, "c")], "k int, v string")
    default = flag_pk_complete(dedup_by_key(df, ["k"]), ["k"])
    assert default.count() == 2 and default.where(~F.col(PK_FLAG)).count() == 1
    kept = flag_pk_complete(dedup_by_key(df, ["k"], keep_null_keys=True), ["k"])
    assert kept.count() == 3 and kept.where(~F.col(PK_FLAG)).count() == 2


def test_cleaning_runs_before_composite_key_dedup(spark):
    df = spark.createDataFrame([(1, "x"), (1, " x"), (1, "  ")], "a int, b string")
    silver = build_silver(df, ["a", "b"])
    got = {(r["b"], r[PK_FLAG]) for r in silver.collect()}
    assert got == {("x", True), (None, False)}


def test_trim_keeps_other_whitespace(spark):
    # values wrapped in tab, newline and no-break space are made up for the test
    df = spark.createDataFrame([("\ta\t",), ("\nb ",), (" c ",), ("   ",)], "s string")
    assert [r.s for r in trim_strings(df).collect()] == ["\ta\t", "\nb", " c ", ""]
    assert [r.s for r in clean_strings(df).collect()] == ["\ta\t", "\nb", " c ", None]


def test_nested_strings_and_lineage_columns_are_not_cleaned(spark):
    df = spark.createDataFrame(
        [(" a ", [" t "], (" c ",), " f ")], "s string, tags array<string>, st struct<c:string>, _src string"
    )
    row = clean_strings(df).first()
    assert (row.s, row.tags, row.st.c, row._src) == ("a", [" t "], " c ", " f ")


def test_keyless_dedup_on_maps_and_dotted_names(spark):
    df = spark.createDataFrame(
        [("x", {"a": 1, "b": 2}, 1), ("x", {"b": 2, "a": 1}, 2)],
        "`a.b` string, m map<string,int>, _export_seq bigint",
    )
    out = dedup_full_row(df)
    assert out.count() == 1
    assert out.columns == ["a.b", "m", "_export_seq"]


def test_keyless_dedup_nan_and_negative_zero(spark):
    df = spark.createDataFrame([(float("nan"),), (float("nan"),), (0.0,), (-0.0,)], "x double")
    assert dedup_full_row(df).count() == 2


def test_only_underscore_columns_are_refused(spark):
    df = spark.createDataFrame([(1,)], "_a int")
    with pytest.raises(ValueError):
        dedup_full_row(df)


def test_gold_types_and_fallbacks(spark):
    df = spark.createDataFrame(
        [(Decimal("1.10"), 2, 3, 1.5, "s")], "d decimal(12,2), s smallint, t tinyint, x double, name string"
    )
    default = numeric_summary(df, "r")
    assert [c for c in default.columns if c.endswith("__count")] == ["x__count"]
    chosen = numeric_summary(df, "r", columns=["d", "s", "t"]).first()
    assert chosen["d__avg"] == Decimal("1.100000") and chosen["s__max"] == 2
    strings = spark.createDataFrame([("a",), ("b",)], "name string")
    assert numeric_summary(strings, "r").columns == ["row_count", "_run_id"]
    empty = spark.createDataFrame([], "x double")
    row = numeric_summary(empty, "r").first()
    assert (row.x__count, row.x__avg, row.x__min, row.x__max) == (0, None, None, None)


def test_nan_makes_mean_nan_and_is_the_maximum(spark):
    df = spark.createDataFrame([(1.0,), (float("nan"),), (None,)], "x double")
    row = numeric_summary(df, "r").first()
    assert row.x__count == 2 and math.isnan(row.x__avg) and math.isnan(row.x__max)


def test_checks_counts_and_incomplete_rows(spark):
    silver = build_silver(stock(spark), ["item"])
    checks = {r.check: r for r in check_counts(silver, {
        "rows": (F.lit(True), 6),
        "flagged": (~F.col(PK_FLAG), 1),
        "null_pred": (F.lit(None).cast("boolean"), 0),
    }).collect()}
    assert all(r.passed for r in checks.values())
    assert layer_counts(silver).first().asDict() == {"silver_rows": 6, "dq_flagged": 1}
    assert [r.label for r in incomplete_rows(silver, ["label"]).collect()] == ["washer"]


def test_drop_null_columns_after_cleaning(spark):
    df = spark.createDataFrame([(1, "  ", None, None)], "id int, blank string, gone string, _x string")
    assert drop_null_columns(clean_strings(df)).columns == ["id", "_x"]


def test_silver_is_idempotent_and_keys_unique(spark):
    df = stock(spark)
    once = build_silver(df, ["item"])
    twice = build_silver(once.drop(PK_FLAG), ["item"])
    assert sorted(map(str, once.collect())) == sorted(map(str, twice.collect()))
    assert once.groupBy("item").count().where("count > 1").count() == 0


def test_silver_does_not_depend_on_partitioning(spark):
    df = stock(spark).drop("_ingest_ts")
    a = build_silver(df.repartition(1), ["item"]).collect()
    b = build_silver(df.repartition(7, "label"), ["item"]).collect()
    assert sorted(map(str, a)) == sorted(map(str, b))
