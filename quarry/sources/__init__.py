"""Readers, writers and catalog tables."""

from quarry.sources.access_log import ACCESS_LOG_PATTERN, format_access_log, parse_access_log
from quarry.sources.catalog import create_database, create_table, describe_tables, load_overwrite
from quarry.sources.files import (read_table, scan_csv, scan_delimited, scan_glob, scan_json,
                                  scan_text_lines, scan_whole_files, scan_with_header)
from quarry.sources.sinks import sink_key_value, sink_single_file, sink_text_lines

__all__ = [
    "ACCESS_LOG_PATTERN", "create_database", "create_table", "describe_tables",
    "format_access_log", "load_overwrite", "parse_access_log", "read_table", "scan_csv",
    "scan_delimited", "scan_glob", "scan_json", "scan_text_lines", "scan_whole_files",
    "scan_with_header", "sink_key_value", "sink_single_file", "sink_text_lines",
]
