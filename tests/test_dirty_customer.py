"""Silver counts on a dirtied copy of the customer table, built by the same SQL in both engines.

The copy adds null keys, padded and blank names, null measures, exact duplicates and
conflicting duplicates (an altered balance for the same key).
"""

import os
from pathlib import Path

import duckdb
from pyspark.sql import functions as F

from layercake.operators import PK_FLAG
from layercake.plans.layers import build_silver

DIRTY_CUSTOMER_SQL = """
WITH base AS (
  SELECT CASE WHEN c.c_custkey % 50 = 0 THEN NULL ELSE c.c_custkey END AS c_custkey,
         CASE WHEN c.c_custkey % 7 = 0 THEN '  '
              WHEN c.c_custkey % 3 = 0 THEN ' ' || c.c_name || '  '
              ELSE c.c_name END AS c_name,
         c.c_nationkey,
         CASE WHEN c.c_custkey % 11 = 0 THEN NULL ELSE c.c_acctbal END AS c_acctbal,
         c.c_mktsegment
  FROM customer c)
SELECT * FROM base
UNION ALL SELECT * FROM base WHERE c_custkey % 5 = 1
UNION ALL SELECT c_custkey, c_name, c_nationkey, c_acctbal + 1, c_mktsegment
          FROM base WHERE c_custkey % 13 = 2
"""

FOLDER = Path(os.environ["TEST_DATA_DIR"]) / "sf0.01"


def test_dirty_customer_silver_counts(spark):
    spark.read.parquet(str(FOLDER / "customer.parquet")).createOrReplaceTempView("customer")
    dirty = spark.sql(DIRTY_CUSTOMER_SQL)
    con = duckdb.connect()
    con.sql(f"CREATE VIEW customer AS SELECT * FROM '{FOLDER}/customer.parquet'")
    d = con.sql(DIRTY_CUSTOMER_SQL)
    assert dirty.count() == d.count("*").fetchall()[0][0] == 1914

    keyed = build_silver(dirty, ["c_custkey"])
    assert (keyed.count(), keyed.where(~F.col(PK_FLAG)).count()) == (1471, 1)
    kept = build_silver(dirty, ["c_custkey"], keep_null_keys=True)
    assert (kept.count(), kept.where(~F.col(PK_FLAG)).count()) == (1500, 30)
    assert build_silver(dirty, []).count() == 1604
    assert keyed.where(F.col("c_name").startswith(" ")).count() == 0
