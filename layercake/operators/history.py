"""History of a value per key: the periods in which it stayed the same."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SLICE_SECONDS = 3600


def value_history(rows: DataFrame, key: str, ts: str, value: str, latest: Column) -> DataFrame:
    """One row per unbroken run of equal values: (key, value, valid_from, valid_to, is_current).

    Rows are taken in the order of `ts`; of rows that share key and `ts`, the one with the
    greatest `latest` counts. Null is a value of its own. A key's last period has no valid_to.
    Rows with a null key or `ts` are ignored.

    The rows of a key are first reduced to changes within each hour. Only these changes are then
    put in order per key, so a key that holds a third of all rows is spread over many tasks.
    """
    known = rows.where(F.col(key).isNotNull() & F.col(ts).isNotNull())
    single = known.groupBy(F.col(key).alias("key"), F.col(ts).alias("at")).agg(
        F.max_by(F.struct(F.col(value).alias("value")), latest).alias("v")
    )
    hours = single.groupBy("key", F.floor(F.unix_seconds("at") / SLICE_SECONDS).alias("hour")).agg(
        F.array_sort(F.collect_list(F.struct("at", F.col("v.value").alias("value")))).alias("rows")
    )

    def changes(x: Column, i: Column) -> Column:
        return (i == 0) | ~x["value"].eqNullSafe(F.get("rows", i - 1)["value"])

    hours = hours.select("key", "hour", F.filter("rows", changes).alias("runs"))
    per_key = Window.partitionBy("key")
    before = F.lag(F.struct(F.element_at("runs", -1)["value"].alias("value"))).over(per_key.orderBy("hour"))
    goes_on = before.isNotNull() & before["value"].eqNullSafe(F.col("runs")[0]["value"])
    runs = F.when(goes_on, F.slice("runs", F.lit(2), F.size("runs"))).otherwise(F.col("runs"))
    hours = hours.select("key", "hour", runs.alias("runs"))
    # Backwards, the next change is the last one seen so far.
    later = per_key.orderBy(F.desc("hour")).rowsBetween(Window.unboundedPreceding, -1)
    following = F.last(F.get("runs", F.lit(0))["at"], ignorenulls=True).over(later)
    hours = hours.withColumn("following", following)
    periods = F.transform(
        "runs",
        lambda x, i: F.struct(
            x["value"].alias(value),
            x["at"].alias("valid_from"),
            F.coalesce(F.get("runs", i + 1)["at"], F.col("following")).alias("valid_to"),
        ),
    )
    return hours.select(F.col("key").alias(key), F.explode(periods).alias("p")).select(
        key, "p.*", F.col("p.valid_to").isNull().alias("is_current")
    )
