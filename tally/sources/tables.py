"""The loaded results tables (Parquet), read with explicit schemas.

Every published value of a results file is kept as text; only the load
metadata (ids, line number, publication time) is typed. Reading with a fixed
schema means no inference pass over the data, and a file that lacks an
expected column is rejected instead of silently read as nulls.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_TEXT_RESULT_COLUMNS = [
    "constituency_no",
    "division",
    "constituency_name",
    "poverty_rate",
    "literacy_rate",
    "winner_candidate",
    "winner_party",
    "winner_votes",
    "runner_candidate",
    "runner_party",
    "runner_votes",
    "margin",
    "total_voters",
    "male_voters",
    "female_voters",
    "transgender_voters",
]

CONTEST_RESULTS_SCHEMA = StructType(
    [
        StructField("line_id", LongType()),
        StructField("election_id", LongType()),
        StructField("source_file", StringType()),
        StructField("line_no", IntegerType()),
        StructField("reported_at", TimestampType()),
    ]
    + [StructField(c, StringType()) for c in _TEXT_RESULT_COLUMNS]
)

REFERENDUM_RESULTS_SCHEMA = StructType(
    [
        StructField("line_id", LongType()),
        StructField("referendum_id", LongType()),
        StructField("area_code", StringType()),
        StructField("division", StringType()),
        StructField("choice", StringType()),
        StructField("votes", StringType()),
        StructField("percentage", StringType()),
        StructField("reported_at", TimestampType()),
    ]
)

ELECTIONS_SCHEMA = StructType(
    [
        StructField("election_id", LongType()),
        StructField("election_name", StringType()),
        StructField("kind", StringType()),
        StructField("polling_day", DateType()),
        StructField("seats", IntegerType()),
        StructField("announced_at", TimestampType()),
    ]
)

DIVISIONS_SCHEMA = StructType(
    [
        StructField("division", StringType()),
        StructField("lat", DoubleType()),
        StructField("lon", DoubleType()),
    ]
)

PARTIES_SCHEMA = StructType(
    [
        StructField("party_code", StringType()),
        StructField("party_name", StringType()),
        StructField("founded_year", IntegerType()),
        StructField("tracked", BooleanType()),
    ]
)

REFERENDUM_REGISTER_SCHEMA = StructType(
    [
        StructField("entry_id", LongType()),
        StructField("referendum_id", LongType()),
        StructField("area_code", StringType()),
        StructField("registered_voters", LongType()),
    ]
)

PUBLISHED_FILES_SCHEMA = StructType(
    [
        StructField("file_id", LongType()),
        StructField("election_id", LongType()),
        StructField("kind", StringType()),
        StructField("area_code", StringType()),
        StructField("division", StringType()),
        StructField("path", StringType()),
        StructField("published_at", TimestampType()),
        StructField("content", StringType()),
    ]
)

SCHEMAS = {
    "published_files": PUBLISHED_FILES_SCHEMA,
    "referendum_register": REFERENDUM_REGISTER_SCHEMA,
    "contest_results": CONTEST_RESULTS_SCHEMA,
    "referendum_results": REFERENDUM_RESULTS_SCHEMA,
    "elections": ELECTIONS_SCHEMA,
    "divisions": DIVISIONS_SCHEMA,
    "parties": PARTIES_SCHEMA,
}


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` below ``base_dir`` (one Parquet dataset each)."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def require_columns(found: StructType, expected: StructType, what: str) -> None:
    """Fail when an expected column is missing from the stored data."""
    have = {f.name for f in found.fields}
    missing = [f.name for f in expected.fields if f.name not in have]
    if missing:
        raise ValueError(f"{what}: expected input column(s) missing: {', '.join(missing)}")


def read_table(spark: SparkSession, base_dir: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Read one of the known tables with its explicit schema.

    The stored schema is checked first (a footer read, no data scan) so that a
    missing column fails the job. ``columns`` restricts the projection; the
    scan then reads only those columns.
    """
    schema = SCHEMAS[name]
    path = table_path(base_dir, name)
    stored = spark.read.parquet(path).schema
    require_columns(stored, schema, path)
    df = spark.read.schema(schema).parquet(path)
    return df.select(*columns) if columns else df
