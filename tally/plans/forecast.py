"""Forecast of contests between the two main parties from what is known before
the vote, learned from the contests of earlier elections."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.operators.correlation import all_present
from tally.operators.dimension import small_side
from tally.plans.classify import CLASSES
from tally.plans.contests import CONTEST_KEY, load_clean
from tally.session import checkpointed
from tally.sources.tables import read_table

# Contests of elections from this day on are forecast.
DEFAULT_CUTOFF = "2024-01-01"

NUMBERS = ["poverty_rate", "literacy_rate", "total_voters", "male_pct", "female_pct"]
# Places for division names; a name that was not learned from has no weight.
DIVISION_PLACES = 1 << 10
PENALTY = 0.01


def pre_election_forecast(spark: SparkSession, base_dir: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """The probability that the first of the two parties wins, for each contest
    of an election from ``cutoff`` on that one of them won.

    There are no rows if the earlier contests were not won by both parties."""
    contests = load_clean(spark, base_dir, party=False, position=False)
    contests = contests.filter(F.col("winner_party").isin(*CLASSES) & all_present([*NUMBERS, "division"]))
    days = read_table(spark, base_dir, "elections", ["election_id", "polling_day"])
    label = (F.col("winner_party") == CLASSES[0]).cast("double").alias("label")
    past = (F.col("polling_day") < F.lit(cutoff).cast("date")).alias("past")
    rows = checkpointed(contests.join(small_side(days), "election_id").select(*CONTEST_KEY, *NUMBERS, "division", label, past))
    known, later = rows.filter("past"), rows.filter("NOT past")
    if known.select("label").distinct().count() < len(CLASSES):
        return later.select(*CONTEST_KEY, "label", F.lit(0.0).alias("probability"), F.lit(0.0).alias("prediction")).limit(0)
    model = Pipeline(stages=[
        FeatureHasher(inputCols=["division"], outputCol="_place", numFeatures=DIVISION_PLACES),
        VectorAssembler(inputCols=[*NUMBERS, "_place"], outputCol="_facts"),
        LogisticRegression(featuresCol="_facts", regParam=PENALTY),
    ]).fit(known)
    scored = model.transform(later.withColumnRenamed("label", "_label")).select(
        *CONTEST_KEY, F.col("_label").alias("label"), vector_to_array("probability")[1].alias("probability")
    )
    return scored.withColumn("prediction", (F.col("probability") > 0.5).cast("double"))
