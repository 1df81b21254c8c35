"""What was known of each contest at any moment.

The history table keeps what every instant of publication said of a contest:
its latest line then, typed. Lines may arrive in any order and more than once
(see ``tally.operators.upsert``). Readers get spans of time in which the
published result of a contest stayed the same.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tally.operators.upsert import VersionedTable, latest_per_key
from tally.plans import sqlparts as S
from tally.plans.contests import CONTEST_KEY, data_lines, raw_contests, typed
from tally.plans.merge import CONTEST_TABLE_SCHEMA, DEFAULT_CUTOFF
from tally.session import new_run_dir

STATE_COLUMNS = [
    "division", "constituency_name", "winner_candidate", "winner_party", "winner_votes",
    "runner_candidate", "runner_party", "runner_votes", "margin", "total_voters",
]
HISTORY_TABLE = VersionedTable(
    StructType([CONTEST_TABLE_SCHEMA[c] for c in [*CONTEST_KEY, "reported_at", "line_id", "status", *STATE_COLUMNS]]),
    [*CONTEST_KEY, "reported_at"], ["line_id"],
)


def extend_history(table_dir: str, lines: DataFrame) -> None:
    """Add published ``lines`` to the history; lines it already has add nothing."""
    rows = typed(latest_per_key(data_lines(lines), HISTORY_TABLE.keys, HISTORY_TABLE.order_desc))
    HISTORY_TABLE.upsert(rows.select(*HISTORY_TABLE.schema.names), table_dir)


def read_history(spark: SparkSession, table_dir: str) -> DataFrame:
    """One row per contest and unbroken span of time with the same result.

    ``valid_to`` is null for what still holds. A contest has no row while it is
    unreported, postponed or without a winning party."""
    in_time = Window.partitionBy(*CONTEST_KEY).orderBy("reported_at")
    state = F.when(F.col("status") == "held", F.struct(*STATE_COLUMNS))
    states = HISTORY_TABLE.read(spark, table_dir).select(*CONTEST_KEY, "reported_at", state.alias("_state"))
    changes = states.withColumn("_before", F.lag("_state").over(in_time)).filter(~F.col("_state").eqNullSafe(F.col("_before")))
    spans = changes.withColumn("valid_to", F.lead("reported_at").over(in_time)).filter("_state IS NOT NULL")
    return spans.select(*CONTEST_KEY, F.col("reported_at").alias("valid_from"), "valid_to", "_state.*")


def contest_history(spark: SparkSession, base_dir: str, cutoff: str = DEFAULT_CUTOFF, table_dir: str | None = None) -> DataFrame:
    """Build the history from the lines published up to ``cutoff``, extend it
    with the later ones and return it. The result is the same for any cutoff."""
    table_dir = table_dir or new_run_dir(spark, "history")
    raw, cut = raw_contests(spark, base_dir), F.lit(cutoff).cast("timestamp")
    extend_history(table_dir, raw.filter(F.col("reported_at") <= cut))
    extend_history(table_dir, raw.filter(F.col("reported_at") > cut))
    return read_history(spark, table_dir)


# reference SQL (DuckDB)

_TYPED = ", ".join(f"{c} := {S.num(c) if CONTEST_TABLE_SCHEMA[c].dataType.simpleString() == 'double' else S.text(c)}" for c in STATE_COLUMNS)

CONTEST_HISTORY_SQL = S.with_clean(
    f"""
, instants AS (
  SELECT * FROM data_lines
  QUALIFY row_number() OVER (PARTITION BY election_id, constituency_no, reported_at ORDER BY line_id DESC) = 1
),
states AS (
  SELECT election_id, constituency_no, reported_at,
    CASE WHEN {S.text('winner_party')} IS NOT NULL AND {S.strip('winner_candidate')} IS DISTINCT FROM 'Election postponed'
         THEN struct_pack({_TYPED}) END AS state
  FROM instants
),
changes AS (
  SELECT * FROM states
  QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY election_id, constituency_no ORDER BY reported_at)
),
spans AS (
  SELECT *, lead(reported_at) OVER (PARTITION BY election_id, constituency_no ORDER BY reported_at) AS valid_to FROM changes
)
SELECT election_id, constituency_no, reported_at AS valid_from, valid_to, {', '.join(f'state.{c}' for c in STATE_COLUMNS)}
FROM spans WHERE state IS NOT NULL
"""
)
