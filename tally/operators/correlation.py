"""Correlation, ranks and straight-line fits per group.

Pearson matrices come from one grouped aggregate of plain sums (combined
map-side, inside generated code), then the one wide row per group is
unpivoted into a long (x, y, r) table.

Spearman needs average ranks within each group. ``average_ranks`` sorts each
group where its rows lie together, so all features are ranked after one shuffle.
Groups of more than ``LARGE_GROUP`` rows are too much for one task.
``spread_ranks`` counts their values first and range-partitions the counts by
(group, value), so that a group spans many tasks; the ranks before each partition
are added back as offsets.
"""

from __future__ import annotations

import functools
import itertools
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tally.functions.numeric import finite_or_null
from tally.functions.stats import t_pvalue
from tally.operators.dimension import measured_side, small_side
from tally.session import checkpointed

# Features whose correlation matrix has a smaller eigenvalue depend on each other.
LEAST_EIGENVALUE = 1e-10

# Rows of a group that one task may sort to rank them.
LARGE_GROUP = 100_000


def _r(x: Column) -> Column:
    """NaN (0/0 for a constant column) -> null, and clamp rounding overshoot."""
    v = finite_or_null(x)
    return F.greatest(F.least(v, F.lit(1.0)), F.lit(-1.0))


def pearson(x: str | Column, y: str | Column) -> Column:
    """Pearson r as an aggregate that is null (not an error) for a constant
    column: sample covariance over the product of sample deviations, with a
    null-on-zero division. Spark's own ``corr`` divides by zero under ANSI
    mode when a group has no spread."""
    return F.try_divide(F.covar_samp(x, y), F.stddev_samp(x) * F.stddev_samp(y))


def all_present(features: list[str]) -> Column:
    """True when every listed column is non-null."""
    return functools.reduce(lambda a, b: a & b, [F.col(f).isNotNull() for f in features])


def corr_matrix_long(df: DataFrame, group: list[str], features: list[str]) -> DataFrame:
    """Pearson r for every ordered pair of ``features`` per group.

    Only rows with all features non-null count (n). r is null when n < 2 or a
    feature is constant; the diagonal of a non-constant feature is exactly 1.

    One row of sums per group holds all pairs, so rows are read once and never
    multiplied. The aggregates update means and deviations step by step, so
    features with a large mean and a small spread keep their digits.
    """
    value = {f: F.col(f).cast("double") for f in features}
    of_each = [a for f in features for a in ((F.min(value[f]) < F.max(value[f])).alias(f"_varies_{f}"), F.stddev_samp(value[f]).alias(f"_sd_{f}"))]
    together = {(a, b): f"_cov_{a}_{b}" for a, b in itertools.combinations(features, 2)}
    sums = df.filter(all_present(features)).groupBy(*group).agg(
        F.count(F.lit(1)).alias("n"), *of_each, *[F.covar_samp(value[a], value[b]).alias(name) for (a, b), name in together.items()]
    )

    def r(a: str, b: str) -> Column:
        if a == b:
            return F.when(F.col(f"_varies_{a}"), 1.0)
        name = together.get((a, b)) or together[b, a]
        return F.when(F.col(f"_varies_{a}") & F.col(f"_varies_{b}"), _r(F.try_divide(F.col(name), F.col(f"_sd_{a}") * F.col(f"_sd_{b}"))))

    cells = [F.struct(F.lit(a).alias("feature_x"), F.lit(b).alias("feature_y"), "n", r(a, b).alias("r")) for a, b in itertools.product(features, features)]
    return sums.select(*group, F.inline(F.array(*cells)))


def average_ranks(df: DataFrame, group: list[str], value: str, rank_name: str = "rank") -> DataFrame:
    """Add the average (tie-aware) rank of ``value`` within ``group``: the mean
    of the first and the last place that rows with this value take.

    One task sorts a whole group; for groups without a bound see
    :func:`spread_ranks`."""
    upto = Window.partitionBy(*group).orderBy(value)
    return df.withColumn(rank_name, (F.rank().over(upto) + F.count(F.lit(1)).over(upto)) / 2.0)


def spread_ranks(long_df: DataFrame, group: list[str], value: str, rank_name: str = "rank") -> DataFrame:
    """Average (tie-aware) rank of each distinct ``value`` within ``group``.

    Returns one row per (group, value) with its rank: ranks before it, plus
    (count + 1) / 2. Steps: count equal values (partial aggregation); sort by
    (group, value), which range-partitions so a big group is split across
    partitions; cumulative counts inside each partition; offsets per
    partition from a small aggregate of partition totals. The partitioned
    counts are checkpointed (reliably, to the shared checkpoint folder) so
    that both uses of the partition ids see the same partitioning.
    """
    counted = long_df.groupBy(*group, value).agg(F.count(F.lit(1)).alias("_c"))
    ordered = counted.orderBy(*group, value).withColumn("_pid", F.spark_partition_id())
    w = Window.partitionBy("_pid", *group).orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    local = checkpointed(ordered.withColumn("_before", F.coalesce(F.sum("_c").over(w), F.lit(0))))
    totals = local.groupBy("_pid", *group).agg(F.sum("_c").alias("_t"))
    wo = Window.partitionBy(*group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.withColumn("_off", F.coalesce(F.sum("_t").over(wo), F.lit(0))).select("_pid", *group, "_off")
    ranked = local.join(measured_side(offsets), ["_pid"] + group, "inner")
    return ranked.select(
        *group,
        value,
        (F.col("_off") + F.col("_before") + (F.col("_c") + 1) / 2.0).alias(rank_name),
    )


def _ranked(df: DataFrame, group: list[str], features: list[str]) -> DataFrame:
    """``df`` with its features replaced by their ranks, in one shuffle.

    Rows go back to their order in ``df``: sums of doubles, and so the last digits
    of r, would otherwise follow the order of the last feature."""
    df = df.withColumn("_place", F.monotonically_increasing_id())
    for f in features:
        df = average_ranks(df, group, f, f"_rank_{f}")
    return df.sortWithinPartitions("_place").select(*group, *[F.col(f"_rank_{f}").alias(f) for f in features])


def _spread_ranked(df: DataFrame, group: list[str], features: list[str]) -> DataFrame:
    """As :func:`_ranked`, for groups of any size."""
    values = F.array(*[F.struct(F.lit(f).alias("_f"), F.col(f).cast("double").alias("_v")) for f in features])
    ranks = checkpointed(spread_ranks(df.select(*group, F.inline(values)), group + ["_f"], "_v", "_rank"))
    # One join per feature keeps a row whole; ranks of few values are broadcast.
    for f in features:
        of_one = ranks.filter(F.col("_f") == f).select(*[F.col(g).alias(f"_g_{g}") for g in group], "_v", F.col("_rank").alias(f"_rank_{f}"))
        same = [F.col(g) == F.col(f"_g_{g}") for g in group]
        df = df.join(measured_side(of_one), [*same, F.col(f).cast("double") == F.col("_v")]).drop("_v", *[f"_g_{g}" for g in group])
    return df.select(*group, *[F.col(f"_rank_{f}").alias(f) for f in features])


def spearman_matrix_long(df: DataFrame, group: list[str], features: list[str]) -> DataFrame:
    """Spearman rank correlation for every ordered pair of features per group.

    Rows with all features and a group count; each feature is replaced by its
    average rank within the group and the Pearson matrix of the ranks is
    returned (same shape and null rules as :func:`corr_matrix_long`).
    """
    # The complete rows are read to find large groups and again to be ranked, so
    # they are checkpointed once (to the shared checkpoint folder): the upstream
    # plan runs once, and a lost executor recomputes from the checkpoint, not
    # from the raw input.
    complete = checkpointed(df.filter(all_present([*group, *features])).select(*group, *features))
    large = complete.groupBy(*group).agg(F.count(F.lit(1)).alias("_rows")).filter(F.col("_rows") > LARGE_GROUP).select(*group)
    if large.isEmpty():
        return corr_matrix_long(_ranked(complete, group, features), group, features)
    large = small_side(large)
    usual, crowded = complete.join(large, group, "left_anti"), complete.join(large, group, "left_semi")
    return corr_matrix_long(_ranked(usual, group, features), group, features).union(corr_matrix_long(_spread_ranked(crowded, group, features), group, features))


def point_biserial(df: DataFrame, group: list[str], feature: str, flags: dict[str, Column], label: str = "party") -> DataFrame:
    """Point-biserial r and two-sided p of ``feature`` against each 0/1 flag.

    Missing feature values are replaced by the group mean. With that fill the
    statistic follows from one aggregate per group (no join back):
      cov = k1 x (mean of x where flag - mean of x), over non-null x
      sxx = (k - 1) x var_samp(x),  syy = s - s^2 / n   (s = flagged rows)
      r = cov / sqrt(sxx x syy)
    where n counts all rows, k the non-null x and k1 those with the flag.
    p is the Student-t p-value of t = r sqrt((n-2)/(1-r^2)), n - 2 degrees
    of freedom, computed on the aggregated rows only.
    """
    x = F.col(feature)
    aggs = [
        F.count(F.lit(1)).alias("n"),
        F.count(x).alias("_k"),
        F.avg(x).alias("_m"),
        F.var_samp(x).alias("_var"),
    ]
    for name, flag in flags.items():
        f = F.coalesce(flag, F.lit(False))
        aggs += [
            F.count_if(f).alias(f"_s__{name}"),
            F.count_if(f & x.isNotNull()).alias(f"_k1__{name}"),
            F.avg(F.when(f, x)).alias(f"_m1__{name}"),
        ]
    agg = df.groupBy(*group).agg(*aggs)
    rows = []
    for name in flags:
        s, k1, m1 = F.col(f"_s__{name}"), F.col(f"_k1__{name}"), F.col(f"_m1__{name}")
        n = F.col("n")
        cov = F.when(k1 > 0, k1 * (m1 - F.col("_m"))).otherwise(F.lit(0.0))
        sxx = (F.col("_k") - 1) * F.col("_var")
        syy = s - s * s / n
        ok = (n > 2) & (F.col("_k") >= 2) & (sxx > 0) & (syy > 0)
        r = F.when(ok, _r(cov / F.sqrt(sxx * syy)))
        rows.append(F.struct(F.lit(name).alias(label), r.alias("r")))
    long_ = agg.select(*group, "n", F.explode(F.array(*rows)).alias("c")).select(*group, f"c.{label}", "n", "c.r")
    r = F.col("r")
    df_ = F.col("n") - 2
    t = r * F.sqrt(F.try_divide(df_, 1 - r * r))
    p = F.when(r.isNull(), F.lit(None).cast("double")).when(F.abs(r) >= 1.0, F.lit(0.0)).otherwise(t_pvalue(t, df_))
    return long_.withColumn("p", p)


def ols_line(df: DataFrame, group: list[str], x: str, y: str) -> DataFrame:
    """Least-squares line y = slope x + intercept per group, with r and x range.

    Rows with both values count (n). slope/intercept are null for n < 2 or a
    constant x; r also for a constant y.
    """
    xs, ys = F.col(x), F.col(y)
    pts = df.filter(xs.isNotNull() & ys.isNotNull())
    agg = pts.groupBy(*group).agg(
        F.count(F.lit(1)).alias("n"),
        F.try_divide(F.covar_samp(xs, ys), F.var_samp(xs)).alias("_slope"),
        F.avg(xs).alias("_mx"),
        F.avg(ys).alias("_my"),
        pearson(xs, ys).alias("_r"),
        F.stddev_samp(xs).alias("_sx"),
        F.stddev_samp(ys).alias("_sy"),
        F.min(xs).alias("x_min"),
        F.max(xs).alias("x_max"),
    )
    okx = (F.col("n") >= 2) & (F.col("_sx") > 0)
    return agg.select(
        *group,
        "n",
        F.when(okx, finite_or_null(F.col("_slope"))).alias("slope"),
        F.when(okx, finite_or_null(F.col("_my") - F.col("_slope") * F.col("_mx"))).alias("intercept"),
        F.when(okx & (F.col("_sy") > 0), _r(F.col("_r"))).alias("r"),
        "x_min",
        "x_max",
    )


def within_group_ols(df: DataFrame, group: list[str], features: list[str], target: str) -> DataFrame:
    """Least-squares coefficients of ``features`` for ``target``, with a constant
    of its own for every group: (feature, coefficient, std_error, n).

    Only rows with all values count. Sums of products around each group's means
    are all that is needed; they are combined map-side, and one row of them is
    solved at the end. If the coefficients are not unique they are null, and so
    is a standard error without degrees of freedom."""
    names = [*features, target]
    pairs = list(itertools.combinations_with_replacement(range(len(names)), 2))
    values = [F.col(c).cast("double") for c in names]
    around = [(F.covar_pop(values[i], values[j]) * F.count(F.lit(1))).alias(f"_{i}_{j}") for i, j in pairs]
    per_group = df.filter(all_present(names)).groupBy(*group).agg(F.count(F.lit(1)).alias("_n"), *around)
    sums = per_group.agg(F.coalesce(F.sum("_n"), F.lit(0)).alias("_n"), F.count(F.lit(1)).alias("_groups"), *[F.coalesce(F.sum(f"_{i}_{j}"), F.lit(0.0)).alias(f"_{i}_{j}") for i, j in pairs])

    def solve(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for row in frame.to_dict("records"):
                square = np.array([[row[f"_{min(i, j)}_{max(i, j)}"] for j in range(len(names))] for i in range(len(names))])
                scale = np.sqrt(np.diag(square)[:-1])
                found, errors = [None] * len(features), [None] * len(features)
                scaled = square[:-1, :-1] / np.outer(scale, scale) if (scale > 0).all() else np.zeros((1, 1))
                if np.linalg.eigvalsh(scaled)[0] > LEAST_EIGENVALUE:
                    inverse = np.linalg.inv(scaled) / np.outer(scale, scale)
                    found = inverse @ square[:-1, -1]
                    free = row["_n"] - row["_groups"] - len(features)
                    if free >= 1:
                        rest = max(0.0, square[-1, -1] - found @ square[:-1, -1])
                        errors = np.sqrt(rest / free * np.diag(inverse))
                yield pd.DataFrame({"feature": features, "coefficient": found, "std_error": errors, "n": int(row["_n"])})

    return sums.mapInPandas(solve, "feature string, coefficient double, std_error double, n long")


def line_grid(lines: DataFrame, group: list[str], points: int = 100) -> DataFrame:
    """Evaluate each fitted line on ``points`` evenly spaced x from x_min to x_max."""
    ok = lines.filter(F.col("slope").isNotNull())
    g = ok.select(*group, "slope", "intercept", "x_min", "x_max", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("i"))
    xv = F.col("x_min") + F.col("i") * (F.col("x_max") - F.col("x_min")) / F.lit(float(points - 1))
    g = g.withColumn("x", xv)
    return g.select(*group, F.col("i").cast("int").alias("i"), "x", (F.col("slope") * F.col("x") + F.col("intercept")).alias("y"))
