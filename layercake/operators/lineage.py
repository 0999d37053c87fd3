"""Bronze lineage: load time, run id and source file stamped on every row."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from layercake.config import LINEAGE_COLUMNS


def add_lineage(
    df: DataFrame, run_id: str, ingest_ts: datetime, source_file: Column | str
) -> DataFrame:
    """Append `_ingest_ts`, `_ingest_run_id` and `_source_file` to the file columns.

    The load time and run id are literals computed once per run, so every row of one load
    shares them. A file column with one of these names is refused rather than overwritten.
    """
    clash = [c for c in df.columns if c in LINEAGE_COLUMNS]
    if clash:
        raise ValueError(f"source columns clash with lineage columns: {clash}")
    ts = ingest_ts if ingest_ts.tzinfo else ingest_ts.replace(tzinfo=timezone.utc)
    src = F.col(source_file) if isinstance(source_file, str) else source_file
    return df.withColumns(
        {
            "_ingest_ts": F.lit(ts).cast("timestamp"),
            "_ingest_run_id": F.lit(run_id),
            "_source_file": src,
        }
    )
