"""Structured Streaming ingest of new files into Bronze."""

from layercake.streaming.ingest import StreamRun, ledger_name, stream_bronze

__all__ = ["StreamRun", "ledger_name", "stream_bronze"]
