"""Structured Streaming jobs: spool-folder ingestion and running event counts."""

from quarry.streaming.ingest import (HOURLY_COUNTS, count_actions, count_hours, ingest_spool, read_counts,
                                     read_ingested, stamp_ingest_time, stream_spool_directory)

__all__ = ["HOURLY_COUNTS", "count_actions", "count_hours", "ingest_spool", "read_counts", "read_ingested",
           "stamp_ingest_time", "stream_spool_directory"]
