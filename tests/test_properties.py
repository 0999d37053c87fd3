"""Properties of Silver on generated inputs, and the shape of the physical plans."""

import contextlib
import io
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from layercake.operators import PK_FLAG
from layercake.plans.layers import build_silver, numeric_summary

# keys with repeats and nulls; names padded, blank or wrapped in other white space
rows_strategy = st.lists(
    st.tuples(
        st.one_of(st.none(), st.integers(min_value=0, max_value=5)),
        st.sampled_from([None, "", " ", "a", " a", "a ", "\ta", "b", "B"]),
        st.one_of(st.none(), st.floats(allow_nan=True, allow_infinity=False, width=32)),
    ),
    max_size=25,
)


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows_strategy)
def test_silver_keys_unique_and_counts_match(spark, rows):
    df = spark.createDataFrame(rows, "k int, name string, x double")
    silver = build_silver(df, ["k"])
    out = silver.collect()
    keys = [r.k for r in out]
    assert len(keys) == len(set(keys))
    assert set(keys) == {r[0] for r in rows}
    assert sum(1 for r in out if not r[PK_FLAG]) == (1 if any(r[0] is None for r in rows) else 0)
    again = build_silver(silver.drop(PK_FLAG), ["k"]).collect()
    assert Counter(map(repr, again)) == Counter(map(repr, out))


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows_strategy)
def test_keyless_silver_counts_distinct_cleaned_tuples(spark, rows):
    def clean(s):
        if s is None:
            return None
        t = s.strip(" ")
        return t or None

    def norm(x):
        if x is None:
            return None
        if x != x:
            return "nan"
        return 0.0 if x == 0 else x

    df = spark.createDataFrame(rows, "k int, name string, x double")
    want = {(k, clean(n), norm(x)) for k, n, x in rows}
    assert build_silver(df, []).count() == len(want)


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_silver_plan_has_one_shuffle_and_no_python(spark, scratch):
    path = f"{scratch}/bronze"
    spark.createDataFrame(
        [(i % 7, f" n{i} ", float(i), "x") for i in range(50)], "k int, name string, x double, _src string"
    ).write.parquet(path)
    bronze = spark.read.parquet(path)
    silver = build_silver(bronze, ["k"])
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(silver)
        assert plan.count("Exchange hashpartitioning") == 1
        assert "EvalPython" not in plan and "PythonUDF" not in plan
        gold_plan = _plan(numeric_summary(spark.read.parquet(path), "r"))
        scan = next(line for line in gold_plan.splitlines() if "FileScan parquet" in line)
        assert "ReadSchema: struct<k:int,x:double>" in scan
        assert gold_plan.count("Exchange") == 1
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")


# made-up field values: commas, quotes, line breaks, padding and empty text
field_strategy = st.sampled_from(["a", " b ", "c,d", 'q"x', "two\nlines", "", "  ", "é", "x\r"])


@settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))
@given(
    st.lists(st.lists(field_strategy, min_size=1, max_size=4), max_size=6),
    st.booleans(),
    st.booleans(),
)
def test_csv_records_match_python_csv(spark, records, crlf, blank_lines):
    import csv as pycsv
    from io import StringIO

    from layercake.sources import csv as csv_source

    def quote(v):
        return '"' + v.replace('"', '""') + '"' if any(ch in v for ch in ',"\n\r') or v == "" else v

    text_lines = ["c0,c1,c2,c3"]
    for rec in records:
        text_lines += ",".join(quote(v) for v in rec).split("\n")
        if blank_lines:
            text_lines.append("")
    end = "\r" if crlf else ""
    rows = [(1, i + 1, line + end) for i, line in enumerate(text_lines)]
    lines = spark.createDataFrame(rows, "file_id bigint, line_no int, line string")
    files = spark.createDataFrame([(1, "f")], "file_id bigint, path string").withColumn(
        "listed_ts", F.current_timestamp()
    )
    got = [
        tuple(r)[:4]
        for r in csv_source.read_csv_lines(lines, files, keep=["path"]).collect()
    ]
    body = "\n".join(line[:-1] if line.endswith("\r") else line for _, _, line in rows[1:])
    want = []
    for rec in pycsv.reader(StringIO(body)):
        if not rec:
            continue
        # every empty text was quoted, so only missing fields are null
        padded = [(rec[i] if i < len(rec) else None) for i in range(4)]
        want.append(tuple(padded))
    assert Counter(got) == Counter(want)
