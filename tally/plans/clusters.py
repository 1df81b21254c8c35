"""Socio-economic clusters of contests: training set, standardised features,
k-means cost per k, labels, and per-cluster profiles and party counts.

The standardised frame is built once and cached for the k sweep. Labels come
from starting centres that the rows' keys decide, followed by Lloyd steps (assign
to nearest centre, recompute centre means) until the centres have settled, so
every row ends up nearest to the mean of its own cluster. Centres are k x 6 numbers; they are
the only values brought to the driver.
"""

from __future__ import annotations

import functools
import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StructField, StructType

from tally.functions.numeric import round_half_even
from tally.operators.correlation import all_present
from tally.operators.pivot import pivot_counts
from tally.plans import sqlparts as S
from tally.plans.contests import CONTEST_KEY, load_clean
from tally.plans.geography import PARTY_COLUMNS
from tally.session import checkpointed, run_concurrently

FEATURES = ["poverty_rate", "literacy_rate", "turnout_pct", "male_pct", "female_pct", "margin"]
Z = [f"z_{f}" for f in FEATURES]
SEED = 42
MAX_ROUNDS = 20
K_RANGE = range(2, 9)
# Centres that move less than this have settled.
SETTLED = 1e-9
# From steps shorter than this on, most rows are far from changing their cluster.
SHORT_STEP = 0.02
# Centres are expected to go on for so many times the length of the last step.
AHEAD = 16
# Independent k-means fits submitted at once (each fit is a series of small
# jobs that leave most of the cluster idle).
FIT_PARALLELISM = 4


def cluster_training_set(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean contests with all six features, division and simplified party."""
    c = load_clean(spark, base_dir, position=False)
    c = c.filter(all_present(FEATURES + ["division", "party_simple"]))
    return c.select(*CONTEST_KEY, *FEATURES, "division", F.col("party_simple").alias("party"))


def standard_scores(df: DataFrame, features: list[str]) -> list[Column]:
    """z = (x - mean) / sample sd over all rows of ``df``; 0 for a constant feature.

    The statistics are one global aggregate (partial per task, one row at
    the end); its 2 x features numbers become literals of the projection.
    """
    stats = df.agg(*[F.avg(f).alias(f"m_{f}") for f in features], *[F.stddev_samp(f).alias(f"s_{f}") for f in features]).first()
    zs = []
    for f in features:
        m, s = stats[f"m_{f}"], stats[f"s_{f}"]
        if m is None or s is None or not s > 0:
            zs.append(F.lit(0.0).alias(f"z_{f}"))
        else:
            zs.append(((F.col(f) - F.lit(m)) / F.lit(s)).alias(f"z_{f}"))
    return zs


def standardized_cluster_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """The six features of every clustering row, standardised."""
    rows = cluster_training_set(spark, base_dir)
    return rows.select(*CONTEST_KEY, *standard_scores(rows, FEATURES))


def _vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    rows = checkpointed(cluster_training_set(spark, base_dir).select(*FEATURES))
    z = rows.select(*standard_scores(rows, FEATURES))
    return VectorAssembler(inputCols=Z, outputCol="features").transform(z).select("features")


def kmeans_cost_sweep(spark: SparkSession, base_dir: str) -> DataFrame:
    """Within-cluster sum of squares for k = 2..8 (seed 42, up to 20 rounds).

    The block solver takes the same steps as the row solver, but on matrices of
    many rows, which it does not unpack again in every round."""
    vec = _vectors(spark, base_dir).cache()
    try:
        fits = {k: (lambda k=k: KMeans(k=k, seed=SEED, maxIter=MAX_ROUNDS, featuresCol="features", solver="block").fit(vec)) for k in K_RANGE}
        models = run_concurrently(fits, FIT_PARALLELISM)
        rows = [(k, float(models[k].summary.trainingCost)) for k in K_RANGE]
    finally:
        vec.unpersist()
    return spark.createDataFrame(rows, StructType([StructField("k", IntegerType()), StructField("cost", DoubleType())]))


def _distances(centres: list[list[float]]) -> list[Column]:
    """The squared Euclidean distance of a row from each centre."""
    away = [[F.col(z) - F.lit(c[i]) for i, z in enumerate(Z)] for c in centres]
    return [functools.reduce(lambda a, b: a + b, [d * d for d in from_one]) for from_one in away]


def _nearest(centres: list[list[float]]) -> Column:
    """Index of the nearest centre as a column expression."""
    dists = _distances(centres)
    best = F.lit(0)
    best_d = dists[0]
    for j in range(1, len(dists)):
        closer = dists[j] < best_d
        best = F.when(closer, F.lit(j)).otherwise(best)
        best_d = F.when(closer, dists[j]).otherwise(best_d)
    return best


def _sums(rows: DataFrame, centres: list[list[float]]) -> dict[int, list[float]]:
    """How many rows are nearest to each centre that has any, and the sums of their
    features. Every task adds up its rows for itself, so one row per centre and task
    is shuffled."""
    near = rows.groupBy(_nearest(centres).alias("_near")).agg(F.count(F.lit(1)), *[F.sum(z) for z in Z])
    return {centre: sums for centre, *sums in near.collect()}


def _undecided(centres: list[list[float]], reach: float) -> Column:
    """Whether a row could get nearer to another centre before any centre has moved
    farther than ``reach``: its own may go that far away and the other come as close."""
    away = [F.sqrt(d) for d in _distances(centres)]
    limit = F.least(*away, F.lit(float("inf"))) + F.lit(2 * reach + SETTLED)
    return functools.reduce(lambda a, b: a + b, [(d <= limit).cast("int") for d in away]) > 1


def _starting_centres(rows: DataFrame, k: int) -> list[list[float]]:
    """``k`` rows far from each other, or all distinct ones if there are fewer.

    As in k-means++, a row becomes the next centre with a chance proportional
    to its squared distance from the nearest one so far. The chance is drawn
    from a hash of the row's key, so partitioning makes no difference."""
    centres: list[list[float]] = []
    for number in range(k):
        chance = (F.shiftrightunsigned(F.xxhash64(F.lit(SEED), F.lit(number), *CONTEST_KEY), 11) + 1) / F.lit(float((1 << 53) + 1))
        away = F.least(*_distances(centres), F.lit(float("inf"))) if centres else F.lit(1.0)
        place = F.struct((-F.log(chance) / away).alias("wait"), *CONTEST_KEY)
        chosen = rows.filter(away > 0).agg(F.min_by(F.array(*Z), place).alias("centre")).first()
        if chosen.centre is None:
            break
        centres.append(chosen.centre)
    return centres


def settled_centres(rows: DataFrame, k: int) -> list[list[float]]:
    """The centres of k-means over standardised rows.

    Lloyd steps go on until the centres have settled, so every row is nearest to
    the mean of its own cluster. A step is one aggregate; only the centres
    change between steps. A centre without rows goes.

    The more rows there are, the more steps it takes, most of them short. Once they
    are, rows that keep their centre however it moves within ``reach`` are added up
    once, and steps read only the others. The centres are those of steps over all rows."""
    centres, moved = _starting_centres(rows, k), float("inf")
    origin, reach, decided, open_rows = centres, 0.0, {}, rows
    try:
        while moved > SETTLED:
            if open_rows is not rows:
                strayed = len(centres) < len(origin) or max(map(math.dist, centres, origin)) > reach
                if strayed or reach > max(SHORT_STEP, 10 * AHEAD * moved):
                    open_rows.unpersist()
                    decided, open_rows = {}, rows
            if open_rows is rows and moved < SHORT_STEP:
                origin, reach = centres, AHEAD * moved
                undecided = _undecided(origin, reach)
                decided = _sums(rows.filter(~undecided), origin)
                open_rows = rows.filter(undecided).cache()
            parts = [decided, _sums(open_rows, centres) if centres else {}]
            totals = [[sum(t) for t in zip(*[p[c] for p in parts if c in p])] for c in sorted({*parts[0], *parts[1]})]
            means = [[total / n for total in sums] for n, *sums in totals]
            gone = len(means) < len(centres)
            moved = float("inf") if gone else max((abs(a - b) for m, c in zip(means, centres) for a, b in zip(m, c)), default=0.0)
            centres = means
    finally:
        if open_rows is not rows:
            open_rows.unpersist()
    return centres


def _with_cluster(rows: DataFrame, k: int) -> DataFrame:
    """``rows``, which hold standardised features, with their cluster 0..k-1."""
    scores = rows.select(*CONTEST_KEY, *Z).cache()
    try:
        centres = settled_centres(scores, k)
    finally:
        scores.unpersist()
    return rows.withColumn("cluster", (_nearest(centres) if centres else F.lit(0)).cast("int"))


def cluster_rows(rows: DataFrame, k: int = 3) -> DataFrame:
    """Cluster 0..k-1 of every standardised row (k-means)."""
    return _with_cluster(rows, k).select(*CONTEST_KEY, "cluster")


def _clustered_set(spark: SparkSession, base_dir: str, k: int) -> DataFrame:
    """The clustering rows with their cluster. They are cleaned once and keep the
    columns that results show, so labels need no join back to them."""
    rows = checkpointed(cluster_training_set(spark, base_dir).drop("division"))
    return _with_cluster(rows.select("*", *standard_scores(rows, FEATURES)), k)


def _labelled_rows(spark: SparkSession, base_dir: str, k: int) -> DataFrame:
    """The clustered contests; a row without an election is none."""
    return _clustered_set(spark, base_dir, k).filter(all_present(CONTEST_KEY))


def kmeans_cluster_labels(spark: SparkSession, base_dir: str, k: int = 3) -> DataFrame:
    """The socio-economic cluster of every clustering row."""
    return _clustered_set(spark, base_dir, k).select(*CONTEST_KEY, "cluster")


def cluster_profile(spark: SparkSession, base_dir: str, k: int = 3) -> DataFrame:
    """Rows and mean of each feature (original units, 2 places) per cluster."""
    rows = _labelled_rows(spark, base_dir, k)
    return rows.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("n"), *[round_half_even(F.avg(f), 2).alias(f) for f in FEATURES]
    )


def cluster_party_crosstab(spark: SparkSession, base_dir: str, k: int = 3) -> DataFrame:
    """Contests per cluster won by each simplified party."""
    return pivot_counts(_labelled_rows(spark, base_dir, k), ["cluster"], "party", PARTY_COLUMNS)


def cluster_scatter_points(spark: SparkSession, base_dir: str, k: int = 3) -> DataFrame:
    """Poverty and literacy of every clustering row with its cluster."""
    return _labelled_rows(spark, base_dir, k).select(*CONTEST_KEY, "poverty_rate", "literacy_rate", "cluster")


# reference SQL (DuckDB)

_CLUSTER_SET = """
, cs AS (
  SELECT election_id, constituency_no, poverty_rate, literacy_rate, turnout_pct, male_pct, female_pct, margin,
    division, party_simple AS party
  FROM clean WHERE poverty_rate IS NOT NULL AND literacy_rate IS NOT NULL AND turnout_pct IS NOT NULL
    AND male_pct IS NOT NULL AND female_pct IS NOT NULL AND margin IS NOT NULL AND division IS NOT NULL
)
"""

CLUSTER_TRAINING_SET_SQL = S.with_clean(_CLUSTER_SET + "SELECT * FROM cs")

STANDARDIZED_CLUSTER_FEATURES_SQL = S.with_clean(
    _CLUSTER_SET
    + "SELECT election_id, constituency_no, "
    + ", ".join(
        f"CASE WHEN stddev_samp({f}) OVER () > 0 THEN ({f} - avg({f}) OVER ()) / stddev_samp({f}) OVER () ELSE 0.0 END AS z_{f}"
        for f in FEATURES
    )
    + " FROM cs"
)
