"""Structured Streaming jobs that keep result tables current as lines arrive.

Result lines land as Parquet files in a folder; each job reads the folder as a
stream with the fixed all-text schema and adds every micro-batch to a table of
versions (see ``tally.operators.upsert``):

  contest feed     the contests table of ``tally.plans.merge``
  seat feed        the contests table and, after every batch, the seat tally
  progress feed    election, contest and time of every data line
  referendum feed  the clean referendum rows; the totals are summed from them

Progress lives in a checkpoint folder. A batch that runs again after a stop or
a lost executor adds the same versions again, which readers see once. So no
line is lost or counted twice, whatever the batch sizes and however often the
job stops. There is no streaming state and no watermark: every line counts
however late it arrives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType, DoubleType

from tally.operators.upsert import VersionedTable
from tally.plans.contests import data_lines
from tally.plans.merge import merge_lines, read_contest_table
from tally.plans import sqlparts as S
from tally.plans.referendum import AREA_CHOICE_KEY, CLEAN_REFERENDUM_COLUMNS, REFERENDUM_ROWS_CTE, clean_referendum_from
from tally.sources.tables import CONTEST_RESULTS_SCHEMA, REFERENDUM_RESULTS_SCHEMA

DATA_LINE_SCHEMA = StructType(
    [
        StructField("line_id", LongType()),
        StructField("election_id", LongType()),
        StructField("constituency_no", LongType()),
        StructField("reported_at", TimestampType()),
    ]
)
REFERENDUM_ROW_SCHEMA = StructType(
    [
        StructField("referendum_id", LongType()),
        StructField("area_code", StringType()),
        StructField("choice", StringType()),
        StructField("division", StringType()),
        StructField("votes", DoubleType()),
        StructField("percentage", DoubleType()),
        StructField("reported_at", TimestampType()),
        StructField("line_id", LongType()),
    ]
)
SEAT_TALLY_SCHEMA = StructType(
    [
        StructField("election_id", LongType()),
        StructField("winner_party", StringType()),
        StructField("seats", LongType()),
        StructField("version", LongType()),
    ]
)
SEAT_TALLY = VersionedTable(SEAT_TALLY_SCHEMA, ["election_id", "winner_party"], ["version"])
DATA_LINES = VersionedTable(DATA_LINE_SCHEMA, ["line_id"], ["reported_at"])
REFERENDUM_ROWS = VersionedTable(REFERENDUM_ROW_SCHEMA, AREA_CHOICE_KEY, ["reported_at", "line_id"])


def line_stream(spark: SparkSession, landing_dir: str, schema: StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """Files landing in ``landing_dir`` (any depth), oldest first, as a stream."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(landing_dir)


def _start(stream: DataFrame, apply_batch, checkpoint_dir: str, name: str, trigger: dict | None) -> StreamingQuery:
    writer = stream.writeStream.queryName(name).option("checkpointLocation", checkpoint_dir).foreachBatch(apply_batch)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start()


# ---------------------------------------------------------------------------
# contests and seat tally
# ---------------------------------------------------------------------------


def contests_dir(out_dir: str) -> str:
    return f"{out_dir}/contests"


def start_contest_feed(
    spark: SparkSession,
    lines: DataFrame,
    divisions: DataFrame,
    parties: DataFrame,
    out_dir: str,
    checkpoint_dir: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Keep ``out_dir``'s contests table current from the streaming DataFrame
    ``lines`` of contest result lines."""

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        merge_lines(contests_dir(out_dir), batch, divisions, parties)

    return _start(lines, apply_batch, checkpoint_dir, "contest_feed", trigger)


def seat_tally_dir(out_dir: str) -> str:
    return f"{out_dir}/seat_tally"


def update_seat_tally(spark: SparkSession, out_dir: str) -> None:
    """Count the seats of the contests table anew and write the parties whose
    number changed. A party that lost all its seats keeps a row with 0.

    The count needs no list of the elections in a batch, for which its lines would
    be read once more: the table is read as a whole in any case."""
    held = read_contest_table(spark, contests_dir(out_dir)).filter((F.col("status") == "held") & F.col("election_id").isNotNull())
    now = held.groupBy("election_id", "winner_party").agg(F.count(F.lit(1)).alias("_seats"))
    before = SEAT_TALLY.read(spark, seat_tally_dir(out_dir))
    both = now.join(before, ["election_id", "winner_party"], "full_outer").withColumn("_seats", F.coalesce("_seats", F.lit(0)))
    changed = both.filter(~F.col("_seats").eqNullSafe(F.col("seats")))
    version = F.coalesce("version", F.lit(0)) + 1
    SEAT_TALLY.upsert(changed.select("election_id", "winner_party", F.col("_seats").alias("seats"), version.alias("version")), seat_tally_dir(out_dir))


def start_seat_feed(
    spark: SparkSession,
    lines: DataFrame,
    divisions: DataFrame,
    parties: DataFrame,
    out_dir: str,
    checkpoint_dir: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """As :func:`start_contest_feed`, and update the seat tally with every batch."""

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        merge_lines(contests_dir(out_dir), batch, divisions, parties)
        update_seat_tally(batch.sparkSession, out_dir)

    return _start(lines, apply_batch, checkpoint_dir, "seat_feed", trigger)


def read_seat_tally(spark: SparkSession, out_dir: str) -> DataFrame:
    """Seats per election and winning party after the latest batch."""
    return SEAT_TALLY.read(spark, seat_tally_dir(out_dir)).filter("seats > 0").select("election_id", "winner_party", "seats")


# ---------------------------------------------------------------------------
# reporting progress
# ---------------------------------------------------------------------------


def data_lines_dir(out_dir: str) -> str:
    return f"{out_dir}/data_lines"


def start_progress_feed(
    spark: SparkSession, lines: DataFrame, out_dir: str, checkpoint_dir: str, trigger: dict | None = None
) -> StreamingQuery:
    """Record when each data line of the stream ``lines`` was published."""

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        DATA_LINES.upsert(data_lines(batch), data_lines_dir(out_dir))

    return _start(lines, apply_batch, checkpoint_dir, "progress_feed", trigger)


def read_reporting_progress(spark: SparkSession, out_dir: str) -> DataFrame:
    """Per election and hour: data lines published and contests first reported."""
    seen = DATA_LINES.read(spark, data_lines_dir(out_dir))
    hour = F.date_trunc("hour", F.col("reported_at")).alias("window_start")
    lines = seen.groupBy("election_id", hour).agg(F.count(F.lit(1)).alias("lines"))
    firsts = seen.groupBy("election_id", "constituency_no").agg(F.min("reported_at").alias("reported_at"))
    new = firsts.groupBy("election_id", hour).agg(F.count(F.lit(1)).alias("new_contests"))
    out = lines.join(new, ["election_id", "window_start"], "left")
    return out.select("election_id", "window_start", "lines", F.coalesce(F.col("new_contests"), F.lit(0)).cast("long").alias("new_contests"))


# ---------------------------------------------------------------------------
# referendum totals
# ---------------------------------------------------------------------------


def referendum_rows_dir(out_dir: str) -> str:
    return f"{out_dir}/referendum"


def choice_tally(rows: DataFrame) -> DataFrame:
    """Votes (nulls skipped, 0 if none) and areas per referendum and choice."""
    return rows.groupBy("referendum_id", "choice").agg(
        F.coalesce(F.sum("votes"), F.lit(0.0)).alias("votes"), F.count(F.lit(1)).alias("areas")
    )


def start_referendum_feed(
    spark: SparkSession, lines: DataFrame, out_dir: str, checkpoint_dir: str, trigger: dict | None = None
) -> StreamingQuery:
    """Keep the clean referendum rows current."""

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        REFERENDUM_ROWS.upsert(clean_referendum_from(batch), referendum_rows_dir(out_dir))

    return _start(lines, apply_batch, checkpoint_dir, "referendum_feed", trigger)


def read_referendum_rows(spark: SparkSession, out_dir: str) -> DataFrame:
    return REFERENDUM_ROWS.read(spark, referendum_rows_dir(out_dir)).select(*CLEAN_REFERENDUM_COLUMNS)


def read_referendum_tally(spark: SparkSession, out_dir: str) -> DataFrame:
    """Votes and areas per referendum and choice, as the areas stand now."""
    return choice_tally(REFERENDUM_ROWS.read(spark, referendum_rows_dir(out_dir)))


def contest_line_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    return line_stream(spark, landing_dir, CONTEST_RESULTS_SCHEMA, max_files_per_trigger)


def referendum_line_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    return line_stream(spark, landing_dir, REFERENDUM_RESULTS_SCHEMA, max_files_per_trigger)


# ---------------------------------------------------------------------------
# reference SQL (DuckDB): what each maintained table holds once every line
# has been read, stated over the whole loaded table
# ---------------------------------------------------------------------------

SEAT_TALLY_SQL = S.with_clean(
    "SELECT election_id, winner_party, count(*) AS seats FROM clean GROUP BY election_id, winner_party"
)

REPORTING_PROGRESS_SQL = S.with_clean(
    """
, per_hour AS (
  SELECT election_id, date_trunc('hour', reported_at) AS window_start, count(DISTINCT line_id) AS lines
  FROM data_lines GROUP BY ALL
)
SELECT h.election_id, h.window_start, h.lines, coalesce(f.n, 0) AS new_contests
FROM per_hour h LEFT JOIN (
  SELECT election_id, date_trunc('hour', reported_at) AS window_start, count(*) AS n
  FROM (SELECT election_id, constituency_no, min(reported_at) AS reported_at FROM data_lines GROUP BY ALL)
  GROUP BY ALL
) f USING (election_id, window_start)
"""
)

REFERENDUM_TALLY_SQL = REFERENDUM_ROWS_CTE + """
SELECT referendum_id, choice, coalesce(sum(votes), 0) AS votes, count(*) AS areas
FROM rclean GROUP BY referendum_id, choice
"""
