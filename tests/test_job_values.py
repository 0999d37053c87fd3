"""Values of jobs whose surviving rows are open: what every right result has in common."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from layercake.operators.clean import clean_strings
from layercake.operators.quality import PK_FLAG
from layercake.plans import jobs
from layercake.plans.job import refused_table, run_job
from layercake.plans.runs import Workspace


def tuples(df, leave_out=()):
    """Rows as text, with -0.0 written as 0.0, so that equal rows are equal texts."""
    return [
        repr(tuple(0.0 if v == 0 and isinstance(v, float) else v for c, v in r.asDict().items() if c not in leave_out))
        for r in df.collect()
    ]


@pytest.fixture(scope="module")
def accounts(spark, sf0001):
    return jobs.blank_to_null_job(spark, sf0001).cache()


@pytest.fixture(scope="module")
def archive(spark, sf0001):
    return jobs.dedup_full_row_job(spark, sf0001).cache()


@pytest.mark.parametrize("job", [jobs.dedup_by_key_job, jobs.silver_layer])
def test_one_cleaned_row_is_kept_for_each_id(spark, sf0001, accounts, job):
    kept = job(spark, sf0001)
    ids = [r.id for r in kept.select("id").collect()]
    assert Counter(ids) == Counter({r.id for r in accounts.select("id").collect()})
    assert set(tuples(kept.select(accounts.columns))) <= set(tuples(accounts))
    if PK_FLAG in kept.columns:
        assert kept.where(F.col(PK_FLAG) != F.col("id").isNotNull()).count() == 0


def test_rows_without_an_id_are_kept_once_per_tuple(spark, sf0001, accounts):
    kept = jobs.dedup_keep_null_keys(spark, sf0001)
    with_id = [r.id for r in kept.where("id is not null").collect()]
    assert Counter(with_id) == Counter({r.id for r in accounts.where("id is not null").collect()})
    without = tuples(kept.where("id is null").drop(PK_FLAG), ["_export_seq"])
    assert Counter(without) == Counter(set(tuples(accounts.where("id is null"), ["_export_seq"])))
    assert kept.where(F.col(PK_FLAG) != F.col("id").isNotNull()).count() == 0


def test_batch_summary_and_audit_row_count_the_kept_accounts(spark, sf0001, accounts):
    ids = {r.id for r in accounts.select("id").collect()}
    gold = jobs.etl_batch(spark, sf0001).first()
    known = ids - {None}
    assert (gold.id__count, gold.id__min, gold.id__max) == (len(known), min(known), max(known))
    run = jobs.run_summary(spark, sf0001).first()
    assert (run.silver_rows, run.dq_flagged) == (len(ids), int(None in ids))


def test_archive_summaries_follow_from_its_distinct_rows(spark, sf0001, archive):
    rows = archive.collect()
    assert max(Counter(tuples(archive, ["_export_seq"])).values()) == 1
    ids = [r.id for r in rows if r.id is not None]
    gold = jobs.gold_numeric_summary(spark, sf0001).first()
    assert (gold.id__count, gold.id__min, gold.id__max) == (len(ids), min(ids), max(ids))
    assert gold.id__avg == pytest.approx(sum(ids) / len(ids))
    assert gold.amount__count == sum(r.amount is not None for r in rows)
    chosen = jobs.gold_selected_summary(spark, sf0001).first()
    prices = [r.price for r in rows if r.price is not None]
    assert (chosen.price__count, chosen.price__min, chosen.price__max) == (len(prices), min(prices), max(prices))
    mart = {r.region: (r["rows"], r.accounts) for r in jobs.gold_custom_mart(spark, sf0001).collect()}
    regions = {r.region for r in rows}
    assert mart == {
        g: (sum(r.region == g for r in rows), len({r.id for r in rows if r.region == g} - {None}))
        for g in regions
    }


def test_returns_are_flagged_and_listed_by_their_two_keys(spark, sf0001):
    records = clean_strings(jobs.scan_csv(spark, sf0001)).collect()
    pairs = {(r.id, r.region) for r in records}
    flags = Counter((r.id, r.region, r[PK_FLAG]) for r in jobs.flag_pk_complete_job(spark, sf0001).collect())
    assert flags == Counter((r.id, r.region, None not in (r.id, r.region)) for r in records)
    listed = [(r.id, r.region) for r in jobs.dq_incomplete_rows(spark, sf0001).collect()]
    assert Counter(listed) == Counter(p for p in pairs if None in p)


def test_dataset_runs_summarise_every_row_they_load(spark, sf0001):
    rows = jobs.scan_parquet(spark, sf0001)
    ids = {r.id for r in rows.select("id").collect()}
    gold = jobs.etl_finance_daily(spark, sf0001).first()
    known = ids - {None}
    assert (gold.id__count, gold.id__min, gold.id__max) == (len(known), min(known), max(known))
    assert gold.year__count == gold.month__count == gold.day__count == len(ids)
    live = {r.id for r in jobs.scan_delta(spark, sf0001).select("id").collect()} - {None}
    ledger = jobs.etl_delta_ledger(spark, sf0001).first()
    assert (ledger.id__count, ledger.id__min, ledger.id__max) == (len(live), min(live), max(live))


def test_unreadable_tables_are_reported_by_name(spark, sf0001):
    ws = Workspace.open(spark, sf0001)
    params = ws.params("ledger")
    run_job(spark, ws.zone, params, ws.store)
    checked = jobs.delta_protocol_check(spark, sf0001).where("not readable").collect()
    reported = ws.store.read(refused_table(params)).collect()
    assert {(r.table_path, r.reason) for r in reported} == {(r.table_path, r.reason) for r in checked}
