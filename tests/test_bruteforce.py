"""Jobs without reference SQL, checked against plain-Python versions over the same tables."""

import csv
import io
import json
import math
import os
from collections import Counter, defaultdict
from pathlib import Path

import duckdb
import pytest

from layercake.plans import jobs

FOLDER = str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


def _con():
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    for f in os.listdir(FOLDER):
        if f.endswith(".parquet"):
            con.sql(f"CREATE VIEW {f[:-8]} AS SELECT * FROM '{FOLDER}/{f}'")
    return con


def _data_files(con, dataset):
    """(file_id, path, listed_ts) of a dataset's current data files."""
    rows = con.sql(f"""
        SELECT d.file_id, d.path, d.listed_ts, s.source_path FROM drop_files d
        JOIN datasets s USING (dataset) WHERE dataset = '{dataset}'
        QUALIFY row_number() OVER (PARTITION BY path ORDER BY listed_ts DESC, file_id DESC) = 1
    """).fetchall()
    out = []
    for file_id, path, listed, root in rows:
        rel = path[len(root):] if path.startswith(root) else None
        if rel and not any(seg.startswith(("_", ".")) for seg in rel.split("/")):
            out.append((file_id, path, listed))
    return out


def _lines(con, table, file_id):
    return [r[0] for r in con.sql(
        f"SELECT line FROM {table} WHERE file_id = {file_id} ORDER BY line_no").fetchall()]


def test_scan_csv_matches_python_csv(spark):
    con = _con()
    want = Counter()
    for file_id, path, _ in _data_files(con, "returns"):
        lines = [ln[:-1] if ln.endswith("\r") else ln for ln in _lines(con, "csv_lines", file_id)]
        if not lines:
            continue
        names = [n.lower() for n in lines[0].lstrip("\ufeff").split(",")]
        for rec in csv.reader(io.StringIO("\n".join(lines[1:]))):
            if not rec:
                continue
            values = {n: (rec[i] if i < len(rec) and rec[i] != "" else None) for i, n in enumerate(names)}
            cols = ["id", "name", "region", "amount", "return_date", "reason"]
            want[tuple(values.get(c) for c in cols) + (path,)] += 1
    got = Counter(tuple(r) for r in jobs.scan_csv(spark, FOLDER).collect())
    assert got == want


def _merge(a, b):
    if a is None:
        return b
    if b is None or a == b:
        return a
    if a in ("bigint", "double") and b in ("bigint", "double"):
        return "double"
    if isinstance(a, tuple) and isinstance(b, tuple) and a[0] == b[0] == "struct":
        keys = set(a[1]) | set(b[1])
        return ("struct", {k: _merge(a[1].get(k), b[1].get(k)) for k in keys})
    if isinstance(a, tuple) and isinstance(b, tuple) and a[0] == b[0] == "array":
        return ("array", _merge(a[1], b[1]))
    return "string"


def _kind(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return "boolean"
    if isinstance(v, int):
        return "bigint"
    if isinstance(v, float):
        return "double"
    if isinstance(v, str):
        return "string"
    if isinstance(v, dict):
        return ("struct", {k: _kind(x) for k, x in v.items()})
    elem = None
    for x in v:
        elem = _merge(elem, _kind(x))
    return ("array", elem)


def _show(t):
    if t is None:
        return "string"
    if isinstance(t, str):
        return t
    if t[0] == "array":
        return f"array<{_show(t[1])}>"
    return "struct<" + ",".join(f"{k}:{_show(t[1][k])}" for k in sorted(t[1])) + ">"


def _parse_object(line):
    try:
        v = json.loads(line)
    except ValueError:
        return None
    return v if isinstance(v, dict) else None


def test_json_inferred_schema_matches_python_rules(spark):
    con = _con()
    want = set()
    for dataset in ("orders", "sensor_feed"):
        types, corrupt = {}, False
        for file_id, _, _ in _data_files(con, dataset):
            for line in _lines(con, "json_lines", file_id):
                if not line.strip():
                    continue
                obj = _parse_object(line)
                if obj is None:
                    corrupt = True
                    continue
                for k, v in obj.items():
                    types[k] = _merge(types.get(k), _kind(v))
        want |= {(dataset, k, _show(t)) for k, t in types.items()}
        if corrupt:
            want.add((dataset, "_corrupt_record", "string"))
    got = {tuple(r) for r in jobs.json_inferred_schema(spark, FOLDER).collect()}
    assert got == want


def test_json_corrupt_records_matches_python_json(spark):
    con = _con()
    want = set()
    for dataset in ("orders", "sensor_feed"):
        for file_id, path, _ in _data_files(con, dataset):
            lines = [ln for ln in _lines(con, "json_lines", file_id) if ln.strip()]
            bad = sum(1 for ln in lines if _parse_object(ln) is None)
            if bad:
                want.add((path, bad, len(lines)))
    got = {tuple(r) for r in jobs.json_corrupt_records(spark, FOLDER).collect()}
    assert got == want


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float) and math.isnan(a) and math.isnan(b):
        return True
    return a == b


def test_retried_uploads_matches_pairwise_comparison(spark):
    con = _con()
    files = []
    for dataset in [r[0] for r in con.sql("SELECT dataset FROM datasets").fetchall()]:
        files += [(f, dataset) for f in _data_files(con, dataset)]
    content = defaultdict(list)
    for row in con.sql("SELECT * FROM raw_rows ORDER BY file_id, line_no").fetchall():
        content[row[0]].append(row[1:])
    with_rows = [(f, d) for f, d in files if content.get(f[0])]
    want = set()
    for (fid, path, listed), dataset in with_rows:
        rows = sorted(content[fid], key=lambda r: r[0])
        copies = [
            (l2, f2, p2) for (f2, p2, l2), _ in with_rows
            if f2 != fid and len(content[f2]) == len(rows)
            and all(len(x) == len(y) and all(_same(u, v) for u, v in zip(x, y))
                    for x, y in zip(rows, sorted(content[f2], key=lambda r: r[0])))
        ]
        if copies:
            group = sorted(copies + [(listed, fid, path)])
            if group[0][1] != fid:
                want.add((path, dataset, group[0][2]))
    got = {tuple(r) for r in jobs.retried_uploads(spark, FOLDER).collect()}
    assert got == want


@pytest.mark.parametrize("name", ["gold_orders_daily", "gold_sensor_devices", "gold_custom_mart"])
def test_marts_have_unique_keys(spark, name):
    df = getattr(jobs, name)(spark, FOLDER)
    key = df.columns[0]
    assert df.groupBy(key).count().where("count > 1").count() == 0
