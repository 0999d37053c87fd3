"""String expressions: cleaning, blank tests, white-space anomalies and file extensions.

Cleaning trims only U+0020 spaces, so tabs, newlines and no-break spaces survive it; the
anomaly test finds the values where that matters.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def trim_spaces(col: Column) -> Column:
    """Remove U+0020 spaces from both ends only."""
    return F.btrim(col, F.lit(" "))


def clean(col: Column) -> Column:
    """Trim U+0020 spaces at both ends, then turn an empty result into null."""
    return F.nullif(trim_spaces(col), F.lit(""))


def is_blank_after_trim(col: Column) -> Column:
    """True for a non-null value that is empty once U+0020 spaces are trimmed."""
    return col.isNotNull() & (trim_spaces(col) == F.lit(""))


def is_blank_line(col: Column) -> Column:
    """True for an empty line or one made of white space only."""
    return F.regexp_like(col, F.lit(r"^\s*$"))


def has_other_whitespace_at_end(col: Column) -> Column:
    """True when a value starts or ends with a tab, newline, carriage return or U+00A0."""
    cls = "[\\t\\n\\r\\x{00A0}]"
    return F.regexp_like(col, F.lit(f"^{cls}|{cls}$"))


def last_segment(path: Column) -> Column:
    """The part of a path after its last '/'."""
    return F.substring_index(path, "/", -1)


def extension(path: Column) -> Column:
    """Lower-cased text after the last '.' of the last path segment; null without a '.'."""
    name = last_segment(path)
    return F.when(F.instr(name, ".") > 0, F.lower(F.substring_index(name, ".", -1)))


def strip_trailing_cr(col: Column) -> Column:
    """Drop one trailing carriage return, as left by files written with CRLF line ends."""
    return F.regexp_replace(col, r"\r\z", "")


def strip_bom(col: Column) -> Column:
    """Drop a leading U+FEFF byte-order mark."""
    return F.regexp_replace(col, "^\ufeff", "")
