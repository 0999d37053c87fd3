"""layercake: turn a landing zone of raw files into Bronze, Silver and Gold tables on Spark.

The job discovers a folder's format and schema, loads every row with lineage into Bronze
(in batch, or incrementally as a stream), cleans, deduplicates and quality-flags the rows
into Silver, and summarises Silver into a one-row Gold table or a custom mart.

Everything is expressed with the DataFrame, SQL and Structured Streaming APIs so that
Catalyst plans the work and it scales out with the cluster.
"""

from layercake.config import LINEAGE_COLUMNS, RunParams, TableNames, parse_keys

__all__ = ["LINEAGE_COLUMNS", "RunParams", "TableNames", "parse_keys"]
