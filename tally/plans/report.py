"""The whole batch analysis in one job: raw lines in, one table per figure out.

The raw lines are cleaned once: the clean contests and clean referendum tables
are written first, and every figure is computed from those written tables
(read back, so the raw scan and the contest shuffle are not repeated and a
lost executor never reaches back to the raw files). Each run writes its tables
to a new folder below ``out_dir``; once all are complete they replace those of
the run before, for readers that use :func:`read_report_table`. Nothing is
deleted, so whoever still reads the older tables is not disturbed. The job
returns the row count of every table it wrote.
"""

from __future__ import annotations

import uuid
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from tally.operators.upsert import VersionedTable
from tally.plans import geography, margins, matrices, referendum, seats, socio, turnout
from tally.plans.contests import raw_contests, write_clean_tables
from tally.session import new_run_dir, run_concurrently
from tally.sources.tables import read_table

# One result table per figure of the analysis, in the order they are written.
FIGURES = {
    "voter_gender_totals": geography.voter_gender_totals,
    "division_voter_sums": geography.division_voter_sums,
    "party_seats_top7_others": seats.party_seats_top7_others,
    "party_seats_top12": seats.party_seats_top12,
    "referendum_yes_no_share": referendum.referendum_yes_no_share,
    "referendum_choice_totals": referendum.referendum_choice_totals,
    "division_map_summary": geography.division_map_summary,
    "contest_markers": geography.contest_markers,
    "turnout_box_by_division": turnout.turnout_box_by_division,
    "party_turnout_top10": turnout.party_turnout_top10,
    "margin_histogram": margins.margin_histogram,
    "margin_extremes": margins.margin_extremes,
    "pearson_matrix": matrices.pearson_matrix,
    "spearman_matrix": matrices.spearman_matrix,
    "division_party_crosstab": geography.division_party_crosstab,
    "division_party_rates": geography.division_party_rates,
    "literacy_party_density": socio.literacy_party_density,
    "literacy_mean_by_party": socio.literacy_mean_by_party,
    "poverty_turnout_ols": socio.poverty_turnout_ols,
    "poverty_mean_by_party": socio.poverty_mean_by_party,
}

WRITE_PARALLELISM = 4

CLEAN_CONTESTS_TABLE = "clean_contest_results"
CLEAN_REFERENDUM_TABLE = "clean_referendum_results"

# What was written: of each table the latest run counts.
WRITTEN_TABLES = VersionedTable(
    StructType([
        StructField("table_name", StringType()), StructField("rows", LongType()), StructField("run", StringType()), StructField("written_at", TimestampType()),
    ]),
    ["table_name"], ["written_at", "run"],
)


def run_report(spark: SparkSession, base_dir: str, run_dir: str) -> dict[str, int]:
    """Write every table of the analysis below ``run_dir``; returns row counts."""
    divisions = read_table(spark, base_dir, "divisions")
    parties = read_table(spark, base_dir, "parties")
    write_clean_tables(raw_contests(spark, base_dir), divisions, parties, run_dir, clean_name=CLEAN_CONTESTS_TABLE, rejects_name=None)
    referendum.load_clean_referendum(spark, base_dir).write.parquet(f"{run_dir}/{CLEAN_REFERENDUM_TABLE}")
    contests_table, referendum_table = (spark.read.parquet(f"{run_dir}/{name}") for name in (CLEAN_CONTESTS_TABLE, CLEAN_REFERENDUM_TABLE))

    def write(name: str) -> None:
        clean = referendum_table if name.startswith("referendum") else contests_table
        FIGURES[name](spark, base_dir, clean=clean).write.parquet(f"{run_dir}/{name}")

    # The figure tables are independent small jobs over the written clean
    # tables; a few are written at once so they share the cluster.
    run_concurrently({name: partial(write, name) for name in FIGURES}, WRITE_PARALLELISM)
    # Row counts come from the Parquet footers of the written files.
    return {name: spark.read.parquet(f"{run_dir}/{name}").count() for name in (CLEAN_CONTESTS_TABLE, CLEAN_REFERENDUM_TABLE, *FIGURES)}


def read_report_table(spark: SparkSession, out_dir: str, name: str) -> DataFrame:
    """A table of the latest complete report below ``out_dir``."""
    run = WRITTEN_TABLES.read(spark, f"{out_dir}/written_tables").filter(F.col("table_name") == name).first()
    if run is None:
        raise ValueError(f"no report below {out_dir} has a table {name}")
    return spark.read.parquet(f"{out_dir}/{run.run}/{name}")


def election_report(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the analysis from ``base_dir`` into ``out_dir`` (a new folder below
    the shared folder by default); one row per written table with its size."""
    out_dir, run = out_dir or new_run_dir(spark, "election_report"), f"run-{uuid.uuid4().hex[:12]}"
    counts = spark.createDataFrame(sorted(run_report(spark, base_dir, f"{out_dir}/{run}").items()), "table_name string, rows long")
    WRITTEN_TABLES.upsert(counts.withColumns({"run": F.lit(run), "written_at": F.current_timestamp()}), f"{out_dir}/written_tables")
    return counts
