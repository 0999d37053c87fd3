"""Column selection by role and type, identifier quoting, and comparable forms.

A *business* column is a top-level column whose name does not start with '_'. Only business
columns are cleaned, compared by keyless dedup and summarised in Gold.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Types summarised by the generic Gold summary: int, bigint, float and double.
GOLD_SUMMARY_TYPES = (T.IntegerType, T.LongType, T.FloatType, T.DoubleType)


def quote(name: str) -> str:
    """Quote an identifier for SQL text and column references (handles '.', '`')."""
    return "`" + name.replace("`", "``") + "`"


def col(name: str) -> Column:
    """A top-level column reference that is safe for names such as 'a.b'."""
    return F.col(quote(name))


def is_business(name: str) -> bool:
    return not name.startswith("_")


def business_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if is_business(f.name)]


def string_business_columns(df: DataFrame) -> list[str]:
    return [
        f.name
        for f in df.schema.fields
        if is_business(f.name) and isinstance(f.dataType, T.StringType)
    ]


def summary_columns(df: DataFrame, types=GOLD_SUMMARY_TYPES) -> list[str]:
    """Business columns of the summarised types, in schema order."""
    return [
        f.name for f in df.schema.fields if is_business(f.name) and isinstance(f.dataType, types)
    ]


def _contains_map_or_variant(dt: T.DataType) -> bool:
    if isinstance(dt, (T.MapType, T.VariantType)):
        return True
    if isinstance(dt, T.StructType):
        return any(_contains_map_or_variant(f.dataType) for f in dt.fields)
    if isinstance(dt, T.ArrayType):
        return _contains_map_or_variant(dt.elementType)
    return False


def comparable(name: str, dt: T.DataType) -> Column:
    """A form of a column that Spark can group and sort on.

    Maps become their entries sorted by key and variants their JSON text, so that equal
    values compare equal whatever the order they were written in. Other types are already
    comparable; Spark treats NaN as equal to NaN and -0.0 as 0.0 in grouping keys.
    """
    c = col(name)
    if isinstance(dt, T.MapType):
        return F.array_sort(F.map_entries(c))
    if isinstance(dt, T.VariantType) or _contains_map_or_variant(dt):
        return F.to_json(c)
    return c
