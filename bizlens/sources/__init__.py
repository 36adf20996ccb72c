"""Readers and writers."""

from bizlens.sources.tables import from_rows, read_table, read_with_schema, stream_source_path
from bizlens.sources.files import read_csv, read_delimited
from bizlens.sources.sinks import append_table, overwrite_table, replace_partitions, replace_time_range
