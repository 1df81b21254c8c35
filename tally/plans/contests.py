"""From raw result lines to one clean row per held contest.

Rules (applied in this order):
  * A data line has a constituency number that, stripped of white space, is a
    digit string; banner and header lines of each file are skipped.
  * A line loaded twice (same line id) counts once.
  * A contest is (election_id, integer constituency number); its latest line
    by publication time counts, ties to the greater line id. Corrections
    published later therefore replace the first report.
  * Contests whose counted line is postponed ('Election postponed' winner) or
    has no winning party are not clean contests.
  * Text is stripped, empty text is null, case is kept. Numbers lose commas
    and outer white space and must then be plain decimals, else null.
  * Shares are per registered voter x100 (margin_pct per winner vote),
    rounded half-even to 2 places (4 for the transgender share), null for a
    zero or missing divisor.
  * party_simple is the winning party when it is a tracked party, else
    'Other'; lat/lon come from the divisions table, 0 for unknown names.

All steps are lazy DataFrame transformations; the only shuffle is the window
keyed by contest (see ``tally.operators.versions``).
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.functions.numeric import parse_number, parse_numbers, pct
from tally.functions.text import clean_text, is_digit_string, strip_ws
from tally.operators.dimension import lookup, small_side
from tally.operators.versions import annotate_versions, latest_only
from tally.plans import sqlparts as S
from tally.session import new_run_dir
from tally.sources.tables import read_table

CONTEST_KEY = ["election_id", "constituency_no"]
POSTPONED_MARK = "Election postponed"

NUMBER_COLUMNS = [
    "poverty_rate",
    "literacy_rate",
    "winner_votes",
    "runner_votes",
    "margin",
    "total_voters",
    "male_voters",
    "female_voters",
    "transgender_voters",
]
TEXT_COLUMNS = [
    "division",
    "constituency_name",
    "winner_candidate",
    "winner_party",
    "runner_candidate",
    "runner_party",
]

CLEAN_COLUMNS = [
    "election_id",
    "constituency_no",
    "line_id",
    "reported_at",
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
    "cast_votes",
    "turnout_pct",
    "male_pct",
    "female_pct",
    "trans_pct",
    "margin_pct",
    "party_simple",
    "lat",
    "lon",
]


# ---------------------------------------------------------------------------
# building blocks
# ---------------------------------------------------------------------------


def data_lines(raw: DataFrame) -> DataFrame:
    """Data lines only, with the contest number as a bigint."""
    return raw.filter(is_digit_string("constituency_no")).withColumn(
        "constituency_no", strip_ws("constituency_no").try_cast("bigint")
    ).filter(F.col("constituency_no").isNotNull())


def contest_versions(raw: DataFrame, earliest: list[str] | None = None) -> DataFrame:
    """Every data line annotated with its contest's versions (one window)."""
    return annotate_versions(data_lines(raw), CONTEST_KEY, earliest=earliest)


def line_status(winner_candidate: Column, winner_party: Column) -> Column:
    """'postponed', 'no_party' or 'held' for a counted line, from its clean texts."""
    return (
        F.when(winner_candidate == POSTPONED_MARK, F.lit("postponed"))
        .when(winner_party.isNull(), F.lit("no_party"))
        .otherwise(F.lit("held"))
    )


def parsed(lines: DataFrame) -> DataFrame:
    """Clean the text columns, parse the number columns and add ``status``."""
    keep = [c for c in lines.columns if c not in NUMBER_COLUMNS + TEXT_COLUMNS]
    # As with numbers, a text is stripped once if what follows is a step of its own.
    out = parse_numbers(lines.withColumns({c: strip_ws(c) for c in TEXT_COLUMNS}), NUMBER_COLUMNS)
    out = out.withColumns({c: F.when(F.col(c) != "", F.col(c)) for c in TEXT_COLUMNS})
    status = line_status(F.col("winner_candidate"), F.col("winner_party")).alias("status")
    return out.select(*keep, status, *TEXT_COLUMNS, *NUMBER_COLUMNS)


def with_shares(lines: DataFrame) -> DataFrame:
    """Add votes cast and shares to parsed lines."""
    cast_votes = F.col("winner_votes") + F.col("runner_votes")
    total = F.col("total_voters")
    return lines.withColumn("cast_votes", cast_votes).select(
        "*",
        pct(F.col("cast_votes"), total, 2).alias("turnout_pct"),
        pct(F.col("male_voters"), total, 2).alias("male_pct"),
        pct(F.col("female_voters"), total, 2).alias("female_pct"),
        pct(F.col("transgender_voters"), total, 4).alias("trans_pct"),
        pct(F.col("margin"), F.col("winner_votes"), 2).alias("margin_pct"),
    )


def typed(lines: DataFrame) -> DataFrame:
    """Parse text and number columns and derive votes cast and shares."""
    return with_shares(parsed(lines))


def counted_contests(raw: DataFrame) -> DataFrame:
    """One typed row per contest (its counted line), with ``status`` and
    ``_versions`` (number of distinct lines of the contest).

    Lines are typed before the window: numbers take less room in its shuffle, and
    the filters of later steps test parsed values instead of parsing once more."""
    return latest_only(annotate_versions(typed(data_lines(raw)), CONTEST_KEY))


def held(contests: DataFrame) -> DataFrame:
    return contests.filter(F.col("status") == "held")


def add_party_simple(df: DataFrame, parties: DataFrame) -> DataFrame:
    """party_simple = winner_party when it is a tracked party code, else 'Other'."""
    tracked = parties.filter(F.col("tracked")).select(F.col("party_code").alias("_tracked_code")).distinct()
    j = df.join(small_side(tracked), F.col("winner_party") == F.col("_tracked_code"), "left")
    return j.withColumn(
        "party_simple", F.when(F.col("_tracked_code").isNotNull(), F.col("winner_party")).otherwise(F.lit("Other"))
    ).drop("_tracked_code")


def add_position(df: DataFrame, divisions: DataFrame, default: tuple[float | None, float | None] = (0.0, 0.0),
                 names: tuple[str, str] = ("lat", "lon")) -> DataFrame:
    """Division centre by exact name; unknown or null names get ``default``."""
    lat, lon = names
    return lookup(
        df,
        divisions,
        F.col("division"),
        "division",
        {"lat": lat, "lon": lon},
        defaults={lat: default[0], lon: default[1]},
    )


def clean_from(raw: DataFrame, divisions: DataFrame, parties: DataFrame) -> DataFrame:
    """The clean contests table from raw lines and the two lookup tables."""
    c = held(counted_contests(raw))
    c = add_position(add_party_simple(c, parties), divisions)
    return c.select(*CLEAN_COLUMNS)


def rejects_from(versions: DataFrame) -> DataFrame:
    """Every distinct data line that is not the counted line of a clean contest."""
    status = line_status(clean_text("winner_candidate"), clean_text("winner_party"))
    reason = (
        F.when(F.col("line_id") != F.col("_latest_id"), F.lit("superseded"))
        .when(status == "postponed", F.lit("postponed"))
        .when(status == "no_party", F.lit("no_party"))
    )
    return (
        versions.filter(F.col("_first_copy"))
        .select("line_id", "election_id", "constituency_no", "source_file", reason.alias("reason"))
        .filter(F.col("reason").isNotNull())
    )


# ---------------------------------------------------------------------------
# loading helpers used by all jobs over the clean contests
# ---------------------------------------------------------------------------


def raw_contests(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "contest_results")


def load_clean(spark: SparkSession, base_dir: str, party: bool = True, position: bool = True, clean: DataFrame | None = None) -> DataFrame:
    """Clean contests computed from ``base_dir`` (lazy, nothing written).

    ``party``/``position`` add party_simple and lat/lon; jobs that do not need
    them skip the lookup joins. A job that was given ``clean``, an already
    written clean contests table, works on that instead.
    """
    if clean is not None:
        return clean
    c = held(counted_contests(raw_contests(spark, base_dir)))
    if party:
        c = add_party_simple(c, read_table(spark, base_dir, "parties"))
    if position:
        c = add_position(c, read_table(spark, base_dir, "divisions"))
    return c


# ---------------------------------------------------------------------------
# jobs
# ---------------------------------------------------------------------------


def write_clean_tables(
    raw: DataFrame,
    divisions: DataFrame,
    parties: DataFrame,
    out_dir: str,
    clean_name: str = "clean_contests",
    rejects_name: str | None = "contest_rejects",
) -> dict[str, str]:
    """Write the clean contests table and the reject (quarantine) table, neither
    of which may exist yet.

    If both are written, the annotated lines are kept on executors' disks in
    between, so the raw scan and the contest shuffle run once; a lost executor
    only means its blocks are recomputed from the lineage.
    """
    # Parsed values take less room in the contest shuffle than their texts; shares
    # are derived after it, as all columns of the table would take more.
    versions = contest_versions(parsed(raw))
    if rejects_name:
        versions.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        clean = with_shares(latest_only(versions))
        clean = add_position(add_party_simple(held(clean), parties), divisions).select(*CLEAN_COLUMNS)
        paths = {"clean_contests": f"{out_dir}/{clean_name}"}
        clean.write.parquet(paths["clean_contests"])
        if rejects_name:
            paths["contest_rejects"] = f"{out_dir}/{rejects_name}"
            rejects_from(versions).write.parquet(paths["contest_rejects"])
    finally:
        versions.unpersist()
    return paths


def clean_contest_results(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean contests of ``base_dir``; writes them and the rejects to ``out_dir``
    (a new folder below the shared folder by default) and returns the table."""
    out_dir = out_dir or new_run_dir(spark, "clean_contest_results")
    raw = raw_contests(spark, base_dir)
    paths = write_clean_tables(raw, read_table(spark, base_dir, "divisions"), read_table(spark, base_dir, "parties"), out_dir)
    return spark.read.parquet(paths["clean_contests"])


def contest_reject_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quarantine of the ingest: each data line that does not count, with why."""
    return rejects_from(contest_versions(raw_contests(spark, base_dir)))


def election_overview(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per election: contests reported, held, postponed, corrected,
    registered voters and mean turnout of the held contests."""
    c = counted_contests(raw_contests(spark, base_dir))
    is_held = F.col("status") == "held"
    per_election = c.groupBy("election_id").agg(
        F.count(F.lit(1)).alias("contests"),
        F.count_if(is_held).alias("held"),
        F.count_if(F.col("status") == "postponed").alias("postponed"),
        F.count_if(F.col("_versions") > 1).alias("corrected"),
        F.coalesce(F.sum(F.when(is_held, F.col("total_voters"))), F.lit(0.0)).alias("voters"),
        F.avg(F.when(is_held, F.col("turnout_pct"))).alias("avg_turnout"),
    )
    elections = read_table(spark, base_dir, "elections", ["election_id", "election_name", "kind"])
    out = per_election.join(small_side(elections), "election_id", "left")
    return out.select(
        "election_id", "election_name", "kind", "contests", "held", "postponed", "corrected", "voters", "avg_turnout"
    )


def correction_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Contests reported more than once: first and final winner votes and
    margin, and whether the winning candidate changed."""
    v = contest_versions(raw_contests(spark, base_dir), earliest=["reported_at", "winner_votes", "margin", "winner_candidate"])
    last = latest_only(v).filter(F.col("_versions") >= 2)
    return last.select(
        "election_id",
        "constituency_no",
        F.col("_versions").alias("reports"),
        F.col("_first_reported_at").alias("first_at"),
        F.col("reported_at").alias("final_at"),
        parse_number("_first_winner_votes").alias("first_winner_votes"),
        parse_number("winner_votes").alias("final_winner_votes"),
        parse_number("_first_margin").alias("first_margin"),
        parse_number("margin").alias("final_margin"),
        (~strip_ws("_first_winner_candidate").eqNullSafe(strip_ws("winner_candidate"))).alias("winner_changed"),
    )


def contest_value_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per election and number column: data lines, missing and unparsable values.

    Each line is reduced to a few flags before the de-duplication shuffle, and
    the per-election counts are aggregated map-side before the small unpivot.
    """
    raw = read_table(spark, base_dir, "contest_results", ["line_id", "election_id", "constituency_no"] + NUMBER_COLUMNS)
    lines = raw.filter(is_digit_string("constituency_no")).filter(strip_ws("constituency_no").try_cast("bigint").isNotNull())
    flags = []
    for c in NUMBER_COLUMNS:
        missing = clean_text(c).isNull()
        flags.append(missing.alias(f"m_{c}"))
        flags.append((~missing & parse_number(c).isNull()).alias(f"b_{c}"))
    narrow = lines.select("line_id", "election_id", *flags).dropDuplicates(["line_id"])
    aggs = [F.count(F.lit(1)).alias("lines")]
    for c in NUMBER_COLUMNS:
        aggs.append(F.count_if(F.col(f"m_{c}")).alias(f"m_{c}"))
        aggs.append(F.count_if(F.col(f"b_{c}")).alias(f"b_{c}"))
    per = narrow.groupBy("election_id").agg(*aggs)
    stacked = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(c).alias("column_name"),
                    F.col(f"m_{c}").alias("missing"),
                    F.col(f"b_{c}").alias("bad"),
                )
                for c in NUMBER_COLUMNS
            ]
        )
    ).alias("s")
    return per.select("election_id", "lines", stacked).select(
        "election_id", "s.column_name", "lines", "s.missing", "s.bad"
    )


def duplicate_line_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per source file: rows loaded, distinct line ids, repeats, time range."""
    raw = read_table(spark, base_dir, "contest_results", ["source_file", "line_id", "reported_at"])
    return raw.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("line_id").alias("distinct_lines"),
        F.min("reported_at").alias("first_reported"),
        F.max("reported_at").alias("last_reported"),
    ).select(
        "source_file",
        "lines",
        "distinct_lines",
        (F.col("lines") - F.col("distinct_lines")).alias("repeated"),
        "first_reported",
        "last_reported",
    )


def unknown_code_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Party codes and division names of clean contests missing from the
    lookup tables, with the number of contests carrying each."""
    c = load_clean(spark, base_dir, party=False, position=False).select("election_id", "winner_party", "division")
    parties = read_table(spark, base_dir, "parties", ["party_code"]).withColumnRenamed("party_code", "value")
    divisions = read_table(spark, base_dir, "divisions", ["division"]).withColumnRenamed("division", "value")
    pairs = c.select(
        "election_id",
        F.explode(
            F.array(
                F.struct(F.lit("winner_party").alias("field"), F.col("winner_party").alias("value")),
                F.struct(F.lit("division").alias("field"), F.col("division").alias("value")),
            )
        ).alias("p"),
    ).select("election_id", "p.field", "p.value").filter(F.col("value").isNotNull())
    known = parties.select(F.lit("winner_party").alias("field"), "value").unionByName(
        divisions.select(F.lit("division").alias("field"), "value")
    )
    unknown = pairs.join(small_side(known), ["field", "value"], "left_anti")
    return unknown.groupBy("election_id", "field", "value").agg(F.count(F.lit(1)).alias("contests"))


def _issues(df: DataFrame, issues: list[tuple[str, Column, Column]]) -> DataFrame:
    """One row per (row, issue) whose condition holds, in a single pass."""
    arr = F.array(*[F.when(cond, F.struct(F.lit(name).alias("issue"), diff.alias("diff"))) for name, cond, diff in issues])
    return df.select("election_id", "constituency_no", F.explode(F.filter(arr, lambda x: x.isNotNull())).alias("i")).select(
        "election_id", "constituency_no", "i.issue", "i.diff"
    )


def margin_consistency_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean contests whose margin disagrees with the votes, or whose
    runner-up has more votes than the winner."""
    c = load_clean(spark, base_dir, party=False, position=False)
    w, r, m = F.col("winner_votes"), F.col("runner_votes"), F.col("margin")
    c = c.filter(w.isNotNull() & r.isNotNull() & m.isNotNull())
    return _issues(c, [("margin_mismatch", m != (w - r), m - (w - r)), ("runner_ahead", r > w, w - r)])


def voter_count_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean contests whose voter groups do not add up to the registered
    total, or with more votes cast than registered voters."""
    c = load_clean(spark, base_dir, party=False, position=False)
    m, f, t, tot, cv = (F.col(x) for x in ["male_voters", "female_voters", "transgender_voters", "total_voters", "cast_votes"])
    s = m + f + t
    return _issues(
        c,
        [
            ("gender_sum", s.isNotNull() & tot.isNotNull() & (s != tot), s - tot),
            ("over_total", tot.isNotNull() & cv.isNotNull() & (cv > tot), cv - tot),
        ],
    )


# ---------------------------------------------------------------------------
# reference SQL (DuckDB) for the jobs above
# ---------------------------------------------------------------------------

CLEAN_CONTESTS_SQL = S.with_clean(f"SELECT {S.CLEAN_COLUMNS_SQL} FROM clean")

CONTEST_REJECTS_SQL = S.with_clean(
    f"""
, ranked AS (
  SELECT line_id, election_id, constituency_no, source_file, winner_candidate, winner_party,
    first_value(line_id) OVER (PARTITION BY election_id, constituency_no ORDER BY reported_at DESC, line_id DESC) AS latest_id
  FROM data_lines
)
SELECT line_id, election_id, constituency_no, source_file,
  CASE WHEN line_id <> latest_id THEN 'superseded'
       WHEN {S.strip('winner_candidate')} = 'Election postponed' THEN 'postponed'
       ELSE 'no_party' END AS reason
FROM ranked
WHERE line_id <> latest_id OR {S.strip('winner_candidate')} = 'Election postponed' OR {S.text('winner_party')} IS NULL
"""
)

ELECTION_OVERVIEW_SQL = S.with_clean(
    """
SELECT c.election_id, e.election_name, e.kind,
  count(*) AS contests,
  count(*) FILTER (WHERE status = 'held') AS held,
  count(*) FILTER (WHERE status = 'postponed') AS postponed,
  count(*) FILTER (WHERE versions > 1) AS corrected,
  coalesce(sum(total_voters) FILTER (WHERE status = 'held'), 0) AS voters,
  avg(turnout_pct) FILTER (WHERE status = 'held') AS avg_turnout
FROM contests_all c LEFT JOIN elections e USING (election_id)
GROUP BY c.election_id, e.election_name, e.kind
"""
)

CORRECTION_CHANGES_SQL = S.with_clean(
    f"""
, firsts AS (
  SELECT * FROM data_lines
  QUALIFY row_number() OVER (PARTITION BY election_id, constituency_no ORDER BY reported_at, line_id) = 1
), lasts AS (
  SELECT *, count(*) OVER (PARTITION BY election_id, constituency_no) AS reports FROM data_lines
  QUALIFY row_number() OVER (PARTITION BY election_id, constituency_no ORDER BY reported_at DESC, line_id DESC) = 1
)
SELECT l.election_id, l.constituency_no, l.reports,
  f.reported_at AS first_at, l.reported_at AS final_at,
  {S.num('f.winner_votes')} AS first_winner_votes, {S.num('l.winner_votes')} AS final_winner_votes,
  {S.num('f.margin')} AS first_margin, {S.num('l.margin')} AS final_margin,
  {S.strip('f.winner_candidate')} IS DISTINCT FROM {S.strip('l.winner_candidate')} AS winner_changed
FROM lasts l JOIN firsts f USING (election_id, constituency_no)
WHERE l.reports >= 2
"""
)

CONTEST_VALUE_AUDIT_SQL = S.with_clean(
    "\n, cols AS (SELECT * FROM (VALUES "
    + ", ".join(f"('{c}')" for c in NUMBER_COLUMNS)
    + ") t(column_name)),\nlong_values AS (\n"
    + "\nUNION ALL\n".join(f"  SELECT election_id, '{c}' AS column_name, {c} AS v FROM data_lines" for c in NUMBER_COLUMNS)
    + f"""
)
SELECT election_id, column_name, count(*) AS lines,
  count(*) FILTER (WHERE {S.text('v')} IS NULL) AS missing,
  count(*) FILTER (WHERE {S.text('v')} IS NOT NULL AND {S.num('v')} IS NULL) AS bad
FROM long_values GROUP BY election_id, column_name
"""
)

DUPLICATE_LINE_REPORT_SQL = """
SELECT source_file, count(*) AS lines, count(DISTINCT line_id) AS distinct_lines,
  count(*) - count(DISTINCT line_id) AS repeated,
  min(reported_at) AS first_reported, max(reported_at) AS last_reported
FROM contest_results GROUP BY source_file
"""

UNKNOWN_CODE_REPORT_SQL = S.with_clean(
    """
SELECT election_id, 'winner_party' AS field, winner_party AS value, count(*) AS contests
FROM clean WHERE winner_party NOT IN (SELECT party_code FROM parties)
GROUP BY ALL
UNION ALL
SELECT election_id, 'division', division, count(*)
FROM clean WHERE division IS NOT NULL AND division NOT IN (SELECT division FROM divisions)
GROUP BY ALL
"""
)

MARGIN_CONSISTENCY_SQL = S.with_clean(
    """
SELECT election_id, constituency_no, 'margin_mismatch' AS issue, margin - (winner_votes - runner_votes) AS diff
FROM clean WHERE margin <> winner_votes - runner_votes
UNION ALL
SELECT election_id, constituency_no, 'runner_ahead', winner_votes - runner_votes
FROM clean WHERE runner_votes > winner_votes AND margin IS NOT NULL
"""
)

VOTER_COUNT_SQL = S.with_clean(
    """
SELECT election_id, constituency_no, 'gender_sum' AS issue,
  male_voters + female_voters + transgender_voters - total_voters AS diff
FROM clean WHERE male_voters + female_voters + transgender_voters <> total_voters
UNION ALL
SELECT election_id, constituency_no, 'over_total', cast_votes - total_voters
FROM clean WHERE cast_votes > total_voters
"""
)
