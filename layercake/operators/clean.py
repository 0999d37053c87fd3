"""Silver cleaning: trim top-level business strings and turn blanks into null.

Only top-level string columns whose names do not start with '_' are touched; strings nested
in arrays and structs, lineage columns and every other type pass through unchanged. All
columns are rewritten in one projection so the plan stays a single codegen stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from layercake.functions.columns import col, string_business_columns
from layercake.functions.strings import clean, trim_spaces


def trim_strings(df: DataFrame) -> DataFrame:
    """Strip U+0020 spaces from both ends of each top-level business string column."""
    cols = string_business_columns(df)
    return df.withColumns({c: trim_spaces(col(c)) for c in cols}) if cols else df


def clean_strings(df: DataFrame) -> DataFrame:
    """Trim each top-level business string column and turn empty results into null."""
    cols = string_business_columns(df)
    return df.withColumns({c: clean(col(c)) for c in cols}) if cols else df


blank_to_null = clean_strings
