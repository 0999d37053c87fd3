"""Jobs on several datasets, formats and versions against direct calculations on the tables."""

import json
import os
import re
from collections import Counter, defaultdict
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from layercake.plans import jobs

PLAIN = re.compile(r"-?[0-9]+(\.[0-9]+)?")


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request):
    return str(Path(os.environ["TEST_DATA_DIR"]) / request.param)


def number(value):
    text = None if value is None else str(value)
    return float(text) if text is not None and PLAIN.fullmatch(text) else None


def cleaned(value):
    return (value.strip(" ") or None) if isinstance(value, str) else value


def test_months_hold_distinct_orders_and_returns(spark, folder):
    want = defaultdict(lambda: [set(), set(), [], []])
    for side, job in enumerate((jobs.scan_json, jobs.scan_csv)):
        rows = job(spark, folder)
        names = [c for c in rows.columns if not c.startswith("_")]
        seen = set()
        for r in rows.collect():
            row = tuple(cleaned(r[c]) for c in names)
            if repr(row) in seen or (side == 0 and r["_corrupt_record"] is not None):
                continue
            seen.add(repr(row))
            r = dict(zip(names, row))
            day = r["return_date" if side else "placed_at"] or ""
            month = day[:7] if re.match(r"\d{4}-\d\d-", day) else None
            if side and re.fullmatch(r"\d\d/\d\d/\d{4}", day):
                month = f"{day[6:]}-{day[:2]}"
            cell = want[month, r["region"]]
            cell[side].add(r["id"])
            cell[2 + side].append(number(r["amount"]))
    got = {(r.month, r.region): r for r in jobs.gold_monthly_returns(spark, folder).collect()}
    assert got.keys() == want.keys()
    for key, (orders, returns, *amounts) in want.items():
        r = got[key]
        assert (r.orders, r.returns) == (len(orders - {None}), len(returns - {None}))
        for total, values in zip((r.order_amount, r.return_amount), amounts):
            known = [v for v in values if v is not None]
            assert total == (pytest.approx(sum(known)) if known else None)


def test_ledger_history_replays_each_version(spark, folder):
    files = {}
    for f in pq.read_table(f"{folder}/drop_files.parquet").sort_by([("listed_ts", "ascending"), ("file_id", "ascending")]).to_pylist():
        files[f["path"]] = f["file_id"]
    ids = defaultdict(list)
    for r in pq.read_table(f"{folder}/raw_rows.parquet", columns=["file_id", "id"]).to_pylist():
        ids[r["file_id"]].append(r["id"])
    readable = {r.table_path for r in jobs.delta_protocol_check(spark, folder).collect() if r.readable}
    log = pq.read_table(f"{folder}/delta_log.parquet").to_pylist()
    log.sort(key=lambda a: (a["table_path"], a["version"], a["line_no"]))
    live, want = defaultdict(set), {}
    for a in log:
        table, action = a["table_path"], json.loads(a["line"])
        if table not in readable:
            continue
        if "add" in action:
            live[table] |= {f"{table}/{action['add']['path']}"} & files.keys()
        if "remove" in action:
            live[table].discard(f"{table}/{action['remove']['path']}")
        want[table, a["version"]] = set(live[table])
    got = {(r.table_path, r.version): r for r in jobs.ledger_version_history(spark, folder).collect()}
    assert got.keys() == want.keys()

    def rows(paths):
        return [i for p in paths for i in ids[files[p]]]

    for (table, version), now in want.items():
        r, before = got[table, version], want.get((table, version - 1), set())
        counts = len(now), len(rows(now)), len(set(rows(now)) - {None}), len(rows(now - before)), len(rows(before - now))
        assert (r.files, r["rows"], r.ids, r.rows_added, r.rows_removed) == counts


def test_mixed_folder_keeps_every_row_and_id(spark, folder):
    listed = jobs.bronze_all_formats(spark, folder).collect()
    datasets = pq.read_table(f"{folder}/datasets.parquet").to_pylist()
    [root] = [d["source_path"] for d in datasets if d["dataset"] == "partner_mix"]
    current = {}
    for f in pq.read_table(f"{folder}/drop_files.parquet").sort_by([("listed_ts", "ascending"), ("file_id", "ascending")]).to_pylist():
        if f["path"].startswith(root) and not re.search(r"(^|/)[_.]", f["path"][len(root) :]):
            current[f["path"]] = f["file_id"]
    paths = {i: p for p, i in current.items()}
    want = Counter()
    for r in pq.read_table(f"{folder}/raw_rows.parquet").to_pylist():
        if r["file_id"] in paths:
            want[paths[r["file_id"]], None if r["id"] is None else str(r["id"]), r["name"], repr(r["amount"])] += 1
    for r in pq.read_table(f"{folder}/json_lines.parquet").to_pylist():
        if r["file_id"] in paths and r["line"].strip():
            try:
                o = json.loads(r["line"])
                o = o if isinstance(o, dict) else {}
            except ValueError:
                o = {}
            id_ = o.get("id")
            amount = o.get("amount")
            amount = number(amount.strip(" ")) if isinstance(amount, str) else amount
            want[paths[r["file_id"]], None if id_ is None else str(id_), o.get("name"), repr(amount)] += 1
    texts = {p for p in current if not re.search(r"\.(parquet|json|jsonl)(\.gz)?$", p.lower())}
    got = Counter((r._source_file, r.id, r.name, repr(r.amount)) for r in listed if r._source_file not in texts)
    assert got == want
    padded = [r.id for r in listed if r._source_file in texts]
    assert not texts or padded
