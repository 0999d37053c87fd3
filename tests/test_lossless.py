"""Nothing that a file holds is lost on its way into Bronze."""

import pytest
from pyspark.sql import functions as F

from layercake.sinks import TableStore
from layercake.sinks.tables import MissingSchema
from layercake.sources import csv, jsonl

# Lines and records here are made up for the test; some are malformed on purpose.


def test_append_keeps_rows_of_a_table_that_the_catalog_forgot(spark, scratch):
    store = TableStore(spark, scratch, namespace_prefix="lost_")
    name = "spark_catalog.lost_bronze.t"
    store.write_bronze(spark.range(2), name, "a")
    store.forget(name)
    store.write_bronze(spark.range(2), name, "b")
    assert store.read(name).count() == 4
    store.forget(name)


def test_unreadable_schema_is_an_error(spark, scratch, monkeypatch):
    store = TableStore(spark, scratch, namespace_prefix="lost_")

    def fail(name):
        raise PermissionError(name)

    monkeypatch.setattr(store, "saved_schema", fail)
    with pytest.raises(PermissionError):
        store.write_bronze(spark.range(2), "spark_catalog.lost_bronze.u", "a")


def test_value_of_another_type_keeps_the_rest_of_the_line(spark):
    line = '{"k":"X7","v":"b"}'
    lines = spark.createDataFrame([('{"k":1,"v":"a"}',), (line,)], "line string")
    schema = [("k", "bigint"), ("v", "string"), ("_corrupt_record", "string")]
    got = {tuple(r) for r in jsonl.parse_lines(lines, schema, []).collect()}
    assert got == {(1, "a", None), (None, "b", line)}


def test_keys_named_like_types_keep_their_names(spark):
    lines = spark.createDataFrame([('{"m":{"DATE":"2026","FLOAT":[1.5]}}',)], "line string")
    row = jsonl.parse_lines(lines, jsonl.infer_schema(lines), []).first()
    assert row["m"]["DATE"] == "2026" and row["m"]["FLOAT"] == [1.5]


@pytest.mark.parametrize(
    "line, corrupt",
    [('{"a":1}{"b":2}', True), ('{"a":1} x}', True), ('{"a":1},{"b":2}', True), ("[1]", True),
     ('\t{"a":1}\t', False), ("{}", False), (" ", False)],
)
def test_a_line_holds_exactly_one_object(spark, line, corrupt):
    df = spark.createDataFrame([(line,)], "line string")
    assert df.select(jsonl.is_corrupt(F.col("line"))).first()[0] is corrupt


def test_csv_fields_null_empty_and_beyond_the_header(spark):
    text = ["a,b,c", 'x,"",', ",".join(map(str, range(40))), "p,q,r\r\r"]
    lines = spark.createDataFrame([(1, i, t) for i, t in enumerate(text, 1)], "file_id long, line_no int, line string")
    files = spark.createDataFrame([(1, "2026-01-01", "f")], "file_id long, listed_ts string, path string")
    got = {tuple(r)[:3] for r in csv.read_csv_lines(lines, files, keep=["path"]).collect()}
    assert got == {("x", "", None), ("0", "1", "2"), ("p", "q", "r\r")}


def test_types_are_inferred_only_where_no_text_changes(spark):
    rows = spark.createDataFrame([("7", "007", "1.25", " 1.5", "1d")], "a string, b string, c string, d string, e string")
    assert csv.infer_types(rows, rows.columns) == {
        "a": "int", "b": "string", "c": "double", "d": "string", "e": "string"
    }


@pytest.mark.parametrize(
    "text, kind",
    [("12:30", "string"), ("1.10", "string"), ("2024-01", "string"), ("2026-01-02T03:04:05+02:00", "string"),
     ("2026-01-02 03:04:05", "timestamp"), ("2026-01-02", "date"), ("-0.5", "double"), ("TRUE", "string"), ("-0", "string")],
)
def test_a_typed_value_formats_back_to_its_text(spark, text, kind):
    rows = spark.createDataFrame([(text,)], "a string")
    assert csv.infer_types(rows, ["a"]) == {"a": kind}


def test_values_of_a_changed_type_are_kept_apart(spark):
    stored = {"id": "bigint", "meta": "struct<os:string>", "n": "double", "gone": "string"}
    texts = ['{"id":"007","meta":{"os":"x"},"n":1}', '{"id":7,"meta":{"os":"y","ver":2},"n":"1.50"}', '{"id":8,"n":null}', "no json"]
    lines = spark.createDataFrame([(t,) for t in texts], "line string")
    schema, reshaped = jsonl.schema_onto(lines, stored)
    rows = jsonl.parse_lines(lines, schema, [], reshaped)
    got = [(r.id, r.n, r._unfit_values, r._corrupt_record) for r in rows.collect()]
    assert got == [
        (None, 1.0, {"id": "007", "meta": '{"os":"x"}'}, None),
        (7, None, {"n": "1.50", "meta": '{"os":"y","ver":2}'}, None),
        (8, None, None, None),
        (None, None, None, "no json"),
    ]
    read_back = rows.select(jsonl.fitted_or_not("id", rows.columns)).collect()
    assert [r[0] for r in read_back] == ["007", "7", "8", None]


def test_a_line_is_parsed_once_for_all_that_is_kept_of_it(spark, capsys):
    lines = spark.createDataFrame([('{"id":"007"}',)], "line string")
    schema, reshaped = jsonl.schema_onto(lines, {"id": "bigint"})
    jsonl.parse_lines(lines, schema, [], reshaped).explain()
    plan = capsys.readouterr().out
    assert plan.count("parseJson(") == 1 and plan.count("from_json(") == 1


def test_unchanged_types_need_no_place_for_others(spark):
    lines = spark.createDataFrame([('{"id":1,"meta":null,"n":2}',)], "line string")
    schema, reshaped = jsonl.schema_onto(lines, {"id": "bigint", "meta": "struct<os:string>", "n": "double"})
    assert schema == [("id", "bigint"), ("meta", "struct<os:string>"), ("n", "double")] and not reshaped


def test_data_without_a_schema_is_no_empty_table(spark, scratch, monkeypatch):
    store = TableStore(spark, scratch, namespace_prefix="lost_")
    name = "spark_catalog.lost_bronze.v"
    store.write_bronze(spark.range(2), name, "a")
    store.forget(name)
    monkeypatch.setattr(store, "_schema_versions", lambda name: {})
    with pytest.raises(MissingSchema):
        store.write_bronze(spark.range(2), name, "b")
    monkeypatch.undo()
    store.write_bronze(spark.range(2).withColumn("more", F.lit(1)), name, "b")
    store.forget(name)
    assert store.register(name) and store.read(name).columns == ["id", "more"] and store.read(name).count() == 4


def broken(spark, rows):
    """The rows, with one more that can't be written."""
    bad = [F.raise_error(F.lit("stopped")).cast(f.dataType).alias(f.name) for f in rows.schema]
    return rows.union(spark.range(1).select(bad))


def test_a_failed_replacement_leaves_the_old_table(spark, scratch):
    store = TableStore(spark, scratch, namespace_prefix="lost_")
    silver, bronze = "spark_catalog.lost_silver.w", "spark_catalog.lost_bronze.w"
    for size in (2, 3):
        store.overwrite(spark.range(size), silver)
        store.write_bronze(spark.range(size), bronze, f"b{size}", replace_all=True)
        with pytest.raises(Exception, match="stopped"):
            store.overwrite(broken(spark, spark.range(9)), silver)
        with pytest.raises(Exception, match="stopped"):
            store.write_bronze(broken(spark, spark.range(9)), bronze, "bad", replace_all=True)
        store.forget(bronze)
        assert store.register(bronze)
        assert (store.read(silver).count(), store.read(bronze).count()) == (size, size)
    store.overwrite(spark.range(4).selectExpr("id AS other"), silver)
    assert store.read(silver).columns == ["other"]


def test_an_interrupted_replacement_of_rows_can_be_repeated(spark, scratch, monkeypatch):
    store = TableStore(spark, scratch, namespace_prefix="lost_")
    name = "spark_catalog.lost_bronze.x"
    for batch, first in (("a", 0), ("b", 3), ("c", 6)):
        store.write_bronze(spark.range(first, first + 3).selectExpr("id", "'old' AS v"), name, batch)
    fresh = spark.createDataFrame([(1, "new"), (1, "too"), (4, "new")], "id long, v string")
    write, calls = store.write_bronze, []

    def interrupted(df, name, batch, **options):
        calls.append(batch)
        if len(calls) == 3:  # after the new rows and one emptied partition
            raise InterruptedError
        write(df, name, batch, **options)

    monkeypatch.setattr(store, "write_bronze", interrupted)
    with pytest.raises(InterruptedError):
        store.replace_rows(name, fresh, fresh, "id", "r1")
    monkeypatch.undo()
    for _ in range(2):
        store.replace_rows(name, fresh, fresh, "id", "r1")
        rows = sorted(map(tuple, store.read(name).collect()))
        assert rows == sorted([(i, "old") for i in (0, 2, 3, 5, 6, 7, 8)] + [(1, "new"), (1, "too"), (4, "new")])
    untouched = store.read(name, with_batch=True).where("_ingest_batch = 'c'")
    assert untouched.count() == 3


@pytest.mark.parametrize("size", [1, 2, 3, 50_000])
def test_records_may_cross_the_blocks_of_a_file(spark, monkeypatch, size):
    monkeypatch.setattr(csv, "BLOCK_LINES", size)
    text = ["a,b", "1,x", '2,"y', "", 'still ""y""', 'end"', "3,z", "", '4,"open', "5,in it", '"', "6,w"]
    lines = spark.createDataFrame([(f, i, t) for f in (1, 2) for i, t in enumerate(text, 1)], "file_id long, line_no int, line string")
    files = spark.createDataFrame([(f, "2026-01-01", str(f)) for f in (1, 2)], "file_id long, listed_ts string, path string")
    got = sorted(map(tuple, csv.read_csv_lines(lines, files, keep=["path"]).collect()))
    values = [("1", "x"), ("2", 'y\n\nstill "y"\nend'), ("3", "z"), ("4", "open\n5,in it\n"), ("6", "w")]
    assert got == sorted((*v, f) for v in values for f in "12")


def test_rows_of_one_run_stay_spread_when_another_is_undone(spark, scratch, monkeypatch, capsys):
    store = TableStore(spark, scratch, namespace_prefix="lost_")
    name = "spark_catalog.lost_bronze.spread"
    for run in ("a", "b"):
        store.write_bronze(spark.range(4).withColumn("run", F.lit(run)), name, "one" if run == "a" else "two")
    written, insert = [], store._insert_overwrite
    monkeypatch.setattr(store, "_insert_overwrite", lambda rows, *a, **o: (written.append(rows), insert(rows, *a, **o)))
    store.replace_rows(name, store.read(name).limit(0), spark.createDataFrame([("b",)], "run string"), "run", "x")
    assert {tuple(r) for r in store.read(name).collect()} == {(i, "a") for i in range(4)}
    capsys.readouterr()
    written[0].explain()
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    store.forget(name)


def test_only_lines_of_the_wanted_files_are_parsed(spark, scratch, capsys):
    rows = [(1, '{"a":1}'), (1, "not json"), (2, '{"b":2}'), (1, "{}")]
    spark.createDataFrame(rows, "file_id long, line string").write.parquet(f"{scratch}/lines")
    lines = spark.read.parquet(f"{scratch}/lines").join(spark.createDataFrame([(1,)], "file_id long"), "file_id")
    assert jsonl.infer_schema(lines) == [("a", "BIGINT"), ("_corrupt_record", "string")]
    capsys.readouterr()
    jsonl.infer_top_level_types(lines).explain()
    filters = [x for x in capsys.readouterr().out.splitlines() if "Filter" in x]
    assert filters and not any("parse_json" in x for x in filters)
