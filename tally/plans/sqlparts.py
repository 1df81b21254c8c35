"""SQL (DuckDB dialect) fragments that restate the cleaning rules, used by the
reference SQL of each job so that tests can compare the Spark result with an
independent engine over the same tables."""

from __future__ import annotations

from tally.functions.numeric import NUMBER_PATTERN
from tally.functions.text import WHITE_SPACE_CLASS

_OUTER = f"^{WHITE_SPACE_CLASS}+|{WHITE_SPACE_CLASS}+$"


def strip(x: str) -> str:
    return f"regexp_replace({x}, '{_OUTER}', '', 'g')"


def text(x: str) -> str:
    return f"nullif({strip(x)}, '')"


def num(x: str) -> str:
    t = strip(f"replace({x}, ',', '')")
    v = f"TRY_CAST({t} AS DOUBLE)"
    return f"(CASE WHEN regexp_full_match({t}, '{NUMBER_PATTERN[1:-1]}') AND isfinite({v}) THEN {v} END)"


def pct(n: str, d: str, digits: int | None = None) -> str:
    v = f"(CASE WHEN {d} <> 0 THEN {n} / {d} * 100 END)"
    return f"round_even({v}, {digits})" if digits is not None else v


# Data lines of contest_results, each line id once, with the integer contest
# number; and the counted (latest) line of each contest with its status.
CONTEST_LINES_CTE = f"""
data_lines AS (
  SELECT * REPLACE (CAST({strip('constituency_no')} AS BIGINT) AS constituency_no)
  FROM contest_results
  WHERE regexp_full_match({strip('constituency_no')}, '[0-9]+')
  QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY reported_at) = 1
),
counted AS (
  SELECT *,
    count(*) OVER (PARTITION BY election_id, constituency_no) AS versions,
    CASE WHEN {strip('winner_candidate')} = 'Election postponed' THEN 'postponed'
         WHEN {text('winner_party')} IS NULL THEN 'no_party'
         ELSE 'held' END AS status
  FROM data_lines
  QUALIFY row_number() OVER (PARTITION BY election_id, constituency_no
                             ORDER BY reported_at DESC, line_id DESC) = 1
),
typed AS (
  SELECT election_id, constituency_no, line_id, reported_at, status, versions,
    {text('division')} AS division,
    {text('constituency_name')} AS constituency_name,
    {num('poverty_rate')} AS poverty_rate,
    {num('literacy_rate')} AS literacy_rate,
    {text('winner_candidate')} AS winner_candidate,
    {text('winner_party')} AS winner_party,
    {num('winner_votes')} AS winner_votes,
    {text('runner_candidate')} AS runner_candidate,
    {text('runner_party')} AS runner_party,
    {num('runner_votes')} AS runner_votes,
    {num('margin')} AS margin,
    {num('total_voters')} AS total_voters,
    {num('male_voters')} AS male_voters,
    {num('female_voters')} AS female_voters,
    {num('transgender_voters')} AS transgender_voters
  FROM counted
),
derived AS (
  SELECT *, winner_votes + runner_votes AS cast_votes FROM typed
),
contests_all AS (
  SELECT d.*,
    {pct('cast_votes', 'total_voters', 2)} AS turnout_pct,
    {pct('male_voters', 'total_voters', 2)} AS male_pct,
    {pct('female_voters', 'total_voters', 2)} AS female_pct,
    {pct('transgender_voters', 'total_voters', 4)} AS trans_pct,
    {pct('margin', 'winner_votes', 2)} AS margin_pct,
    CASE WHEN d.winner_party IN (SELECT party_code FROM parties WHERE tracked) THEN d.winner_party
         ELSE 'Other' END AS party_simple,
    coalesce(v.lat, 0.0) AS lat, coalesce(v.lon, 0.0) AS lon
  FROM derived d LEFT JOIN divisions v ON v.division = d.division
),
clean AS (SELECT * EXCLUDE (status, versions) FROM contests_all WHERE status = 'held')
"""

CLEAN_COLUMNS_SQL = """election_id, constituency_no, line_id, reported_at, division, constituency_name,
  poverty_rate, literacy_rate, winner_candidate, winner_party, winner_votes, runner_candidate,
  runner_party, runner_votes, margin, total_voters, male_voters, female_voters, transgender_voters,
  cast_votes, turnout_pct, male_pct, female_pct, trans_pct, margin_pct, party_simple, lat, lon"""


def with_clean(select_sql: str) -> str:
    """A statement over the clean contests (CTE ``clean``) and helpers."""
    return "WITH " + CONTEST_LINES_CTE.strip() + "\n" + select_sql.strip()
