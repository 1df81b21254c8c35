"""The maintained contests table: built once, then kept current by upserts.

The table holds one row per contest that has at least one data line: its
counted (latest) line, typed as in the clean contests table, plus ``status``
(held, postponed, no_party) and ``first_reported_at`` (publication time of the
contest's earliest line). Readers of the clean contests keep the held rows.
Keeping postponed contests as rows means a contest removed by a later report
stays removed even if an older line of it is merged afterwards.

A merge appends the contests that its lines report (see
``tally.operators.upsert``). Because the latest line of a contest wins, merging the same lines twice changes nothing, and the
result does not depend on how the lines were split into merges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType, TimestampType

from tally.operators.upsert import VersionedTable
from tally.operators.versions import annotate_versions, latest_only
from tally.plans.contests import (
    CLEAN_COLUMNS,
    CONTEST_KEY,
    add_party_simple,
    add_position,
    data_lines,
    raw_contests,
    typed,
)
from tally.session import new_run_dir
from tally.sources.tables import read_table

# Lines published after this instant are the corrections merged into a table
# built from the lines up to it.
DEFAULT_CUTOFF = "2024-01-10 00:00:00"

_LONG = {"election_id", "constituency_no", "line_id"}
_TIME = {"reported_at"}
_TEXT = {"division", "constituency_name", "winner_candidate", "winner_party", "runner_candidate", "runner_party", "party_simple"}


def _type_of(c: str):
    if c in _LONG:
        return LongType()
    if c in _TIME:
        return TimestampType()
    if c in _TEXT:
        return StringType()
    return DoubleType()


CONTEST_TABLE_SCHEMA = StructType(
    [StructField(c, _type_of(c)) for c in CLEAN_COLUMNS]
    + [StructField("status", StringType()), StructField("first_reported_at", TimestampType())]
)
CONTEST_TABLE = VersionedTable(CONTEST_TABLE_SCHEMA, CONTEST_KEY, ["reported_at", "line_id"], keep_min=["first_reported_at"])


def contest_rows(lines: DataFrame, divisions: DataFrame, parties: DataFrame) -> DataFrame:
    """One table row per contest of ``lines``: its latest line, typed, with
    status and the time of its earliest line among ``lines``."""
    versions = annotate_versions(data_lines(lines), CONTEST_KEY, earliest=["reported_at"])
    rows = typed(latest_only(versions))
    rows = add_position(add_party_simple(rows, parties), divisions)
    return rows.select(*CLEAN_COLUMNS, "status", F.col("_first_reported_at").alias("first_reported_at"))


def merge_lines(table_dir: str, lines: DataFrame, divisions: DataFrame, parties: DataFrame) -> None:
    """Upsert ``lines`` into the table: contests they report are updated,
    inserted, or marked removed when their latest line is not held."""
    CONTEST_TABLE.upsert(contest_rows(lines, divisions, parties), table_dir)


def read_contest_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """All contests of the table, held or not."""
    return CONTEST_TABLE.read(spark, table_dir)


def read_clean_contests(spark: SparkSession, table_dir: str) -> DataFrame:
    """The clean contests held in the table."""
    return read_contest_table(spark, table_dir).filter(F.col("status") == "held").select(*CLEAN_COLUMNS)


def merge_contest_corrections(
    spark: SparkSession, base_dir: str, cutoff: str = DEFAULT_CUTOFF, table_dir: str | None = None
) -> DataFrame:
    """Build the contests table from the lines published up to ``cutoff``,
    merge the later lines into it, and return the clean contests it holds.

    The result equals the clean contests over all lines for any cutoff."""
    table_dir = table_dir or new_run_dir(spark, "contests")
    raw = raw_contests(spark, base_dir)
    divisions = read_table(spark, base_dir, "divisions")
    parties = read_table(spark, base_dir, "parties")
    cut = F.lit(cutoff).cast("timestamp")
    merge_lines(table_dir, raw.filter(F.col("reported_at") <= cut), divisions, parties)
    merge_lines(table_dir, raw.filter(F.col("reported_at") > cut), divisions, parties)
    return read_clean_contests(spark, table_dir)
