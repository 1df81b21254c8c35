"""Readers for the raw results tables and files, with explicit schemas."""

from tally.sources.tables import (
    CONTEST_RESULTS_SCHEMA,
    REFERENDUM_RESULTS_SCHEMA,
    ELECTIONS_SCHEMA,
    DIVISIONS_SCHEMA,
    PARTIES_SCHEMA,
    SCHEMAS,
    table_path,
    read_table,
    require_columns,
)

__all__ = [
    "CONTEST_RESULTS_SCHEMA",
    "REFERENDUM_RESULTS_SCHEMA",
    "ELECTIONS_SCHEMA",
    "DIVISIONS_SCHEMA",
    "PARTIES_SCHEMA",
    "SCHEMAS",
    "table_path",
    "read_table",
    "require_columns",
]
