"""Writers of the layer tables."""

from layercake.sinks.tables import BATCH_COLUMN, SchemaConflict, TableStore

__all__ = ["BATCH_COLUMN", "SchemaConflict", "TableStore"]
