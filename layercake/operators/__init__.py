"""DataFrame-to-DataFrame transforms of the Silver layer and the Bronze lineage."""

from layercake.operators.clean import blank_to_null, clean_strings, trim_strings
from layercake.operators.dedup import dedup_by_key, dedup_full_row
from layercake.operators.lineage import add_lineage
from layercake.operators.quality import (
    PK_FLAG,
    check_counts,
    drop_null_columns,
    flag_pk_complete,
    incomplete_rows,
    layer_counts,
)

__all__ = [
    "PK_FLAG",
    "add_lineage",
    "blank_to_null",
    "check_counts",
    "clean_strings",
    "dedup_by_key",
    "dedup_full_row",
    "drop_null_columns",
    "flag_pk_complete",
    "incomplete_rows",
    "layer_counts",
    "trim_strings",
]
