"""Readers of landed content: CSV records and headers, JSON inference, commit-log replay."""

from pyspark.sql import functions as F

from layercake.sources import csv as csv_source
from layercake.sources import delta, jsonl
from layercake.sources.discovery import detect_format, source_inventory

LISTED = "2026-01-01 00:00:00"


def test_csv_records_quotes_headers_and_crlf(spark):
    # two made-up CSV files: the second has a BOM, CRLF endings, another column order and
    # a quoted field that spans two lines
    lines = spark.createDataFrame(
        [
            (1, 1, "id,name,region"),
            (1, 2, '1,"a, ""b""", EU '),
            (1, 3, ""),
            (1, 4, "2,,US"),
            (2, 1, "\ufeffID,Region,Name,Reason\r"),
            (2, 2, '3,EU,"two\r'),
            (2, 3, 'lines",late\r'),
            (3, 1, "id,name,region"),
        ],
        "file_id bigint, line_no int, line string",
    )
    files = spark.createDataFrame(
        [(1, "f1", LISTED), (2, "f2", LISTED), (3, "f3", LISTED)], "file_id bigint, path string, listed_ts string"
    ).withColumn("listed_ts", F.col("listed_ts").cast("timestamp"))
    rows = csv_source.read_csv_lines(lines, files, keep=["path"])
    assert rows.columns == ["id", "name", "region", "reason", "path"]
    got = sorted(tuple(r) for r in rows.collect())
    assert got == [
        ("1", 'a, "b"', " EU ", None, "f1"),
        ("2", None, "US", None, "f1"),
        ("3", "two\nlines", "EU", "late", "f2"),
    ]


def test_csv_type_inference(spark):
    df = spark.createDataFrame(
        [("007", "1.5", "2026-01-02", "x", "true", "7"), ("12", "2", "03/02/2026", None, "false", "12")],
        "a string, b string, c string, d string, e string, f string",
    )
    types = csv_source.infer_types(df, df.columns)
    assert types == {
        "a": "string",  # a cast would lose the zeros of 007
        "b": "double", "c": "string", "d": "string", "e": "boolean", "f": "int",
    }


def test_json_inference_and_corrupt_lines(spark):
    # made-up JSON Lines: mixed number/string ids, a nested object, blank and broken lines
    lines = spark.createDataFrame(
        [
            (1, '{"id": 1, "amount": 2.5, "meta": {"b": "x", "a": 1}, "tags": ["t"]}'),
            (2, '{"id": "2", "amount": 3, "flag": true, "z": null}'),
            (3, "   "),
            (4, '{"id": 3, "amount'),
            (5, "<!DOCTYPE html>"),
            (6, '{"id": 1,, "x": 2}'),
        ],
        "line_no int, line string",
    )
    schema = dict(jsonl.infer_schema(lines))
    names = jsonl.simple_type_names(spark, list(schema.items()))
    assert names == {
        "amount": "double", "flag": "boolean", "id": "string",
        "meta": "struct<a:bigint,b:string>", "tags": "array<string>", "z": "string",
        "_corrupt_record": "string",
    }
    rows = jsonl.parse_lines(lines, list(schema.items()), keep=["line_no"]).orderBy("line_no").collect()
    assert [r.line_no for r in rows] == [1, 2, 4, 5, 6]
    assert rows[0].id == "1" and rows[0].meta.a == 1 and rows[1].amount == 3.0
    assert [r._corrupt_record is not None for r in rows] == [False, False, True, True, True]


def add(path):
    return '{"add": {"path": "%s", "partitionValues": {}}}' % path


def rm(path):
    return '{"remove": {"path": "%s"}}' % path


def proto(version):
    return '{"protocol": {"minReaderVersion": %d, "minWriterVersion": 2}}' % version


def _log(spark, rows):
    return spark.createDataFrame(rows, "table_path string, version bigint, line_no int, line string")


def test_commit_log_replay_and_protocol(spark):
    log = _log(spark, [
        ("t1", 0, 1, proto(1)), ("t1", 0, 2, add("a")), ("t1", 0, 3, add("b")),
        ("t1", 1, 1, rm("b")), ("t1", 1, 2, add("c")),
        ("t2", 0, 1, proto(3)), ("t2", 0, 2, add("a")),
        ("t3", 1, 1, proto(1)), ("t3", 1, 2, add("a")),
    ])
    checked = {r.table_path: r for r in delta.protocol_check(log).collect()}
    assert (checked["t1"].readable, checked["t1"].live_files) == (True, 2)
    assert (checked["t2"].reason, checked["t2"].live_files) == ("reader_version", None)
    assert checked["t3"].reason == "missing_versions"
    live = sorted(r.path for r in delta.live_files(log).where("table_path = 't1'").collect())
    assert live == ["a", "c"]


def test_detect_format_and_inventory(spark):
    datasets = spark.createDataFrame(
        [("d1", "s://x/d1/", "auto"), ("d2", "s://x/d2/", " Parquet "), ("d3", "s://x/d3/", "auto"),
         ("d4", "s://x/d4/", "auto"), ("d5", "s://x/d5/", "auto")],
        "dataset string, source_path string, source_format string",
    )
    listing = spark.createDataFrame(
        [("d1", "s://x/d1/a.JSON"), ("d1", "s://x/d1/b.csv"), ("d1", "s://x/d1/_SUCCESS"),
         ("d2", "s://x/d2/a.csv"),
         ("d3", "s://x/d3/t/_delta_log/0.json"), ("d3", "s://x/d3/t/p.parquet"),
         ("d3", "s://x/d3/_delta_log/0.json"),
         ("d4", "s://x/d4/year=2024/a.parquet"), ("d4", "s://x/d4/b.json.gz")],
        "dataset string, path string",
    )
    got = {r.dataset: r.resolved_format for r in detect_format(datasets, listing).collect()}
    assert got == {"d1": "json", "d2": " Parquet ", "d3": "delta", "d4": "csv", "d5": "csv"}
    inv = {r.dataset: r for r in source_inventory(datasets, listing).collect()}
    assert inv["d1"].files_found == 3 and inv["d1"].detected_formats == ["csv", "json"]
    assert inv["d4"].detected_formats == ["gz", "parquet"]
    assert (inv["d5"].files_found, inv["d5"].detected_formats, inv["d5"].runnable) == (0, [], False)


def test_listing_cutoff_is_utc_in_any_session_time_zone(spark):
    from layercake.sources.landing import LandingZone

    # two made-up listings one hour apart around a UTC midnight
    listing = spark.createDataFrame(
        [(1, "d", "s://x/d/a.csv", 1, "2026-02-14 23:30:00", "2026-02-14 23:30:00"),
         (2, "d", "s://x/d/b.csv", 1, "2026-02-15 00:30:00", "2026-02-15 00:30:00")],
        "file_id bigint, dataset string, path string, size_bytes bigint, modified_ts string, listed_ts string",
    )
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        listing = listing.withColumns({c: F.to_timestamp(c) for c in ("modified_ts", "listed_ts")})
        zone = LandingZone(listing=listing.cache())
        for tz in ("UTC", "America/New_York", "Asia/Tokyo"):
            spark.conf.set("spark.sql.session.timeZone", tz)
            got = [r.path for r in zone.current_listing("d", before="2026-02-15 00:00:00").collect()]
            assert got == ["s://x/d/a.csv"], tz
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
