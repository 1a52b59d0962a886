"""Readers for the raw input tables and parsers for the legacy text exports."""

from tablewise.sources.lines import (
    latest_per_member,
    parse_flower_lines,
    parse_member_lines,
    parse_rating_lines,
)
from tablewise.sources.files import import_files, read_csv, read_lines
from tablewise.sources.tables import SCHEMAS, check_schema, read_table, read_table_stream

__all__ = [
    "SCHEMAS",
    "check_schema",
    "import_files",
    "latest_per_member",
    "parse_flower_lines",
    "parse_member_lines",
    "parse_rating_lines",
    "read_csv",
    "read_lines",
    "read_table",
    "read_table_stream",
]
