"""Telling the two main parties' wins apart: training set, reproducible
split, three classifiers compared on held-out contests, forest importances
and per-contest win probabilities.

The features are standardised with statistics of the training rows only;
the prepared train and test frames are cached once and every model is fitted
once on them. Scoring is a distributed aggregate (confusion counts) plus
Spark's exact ROC area; only the final scalars reach the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier, LogisticRegression, RandomForestClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StringType, StructField, StructType

from tally.operators.correlation import all_present
from tally.operators.split import hash_split
from tally.plans import sqlparts as S
from tally.plans.contests import CONTEST_KEY, load_clean
from tally.session import checkpointed, run_concurrently

FEATURES = ["poverty_rate", "literacy_rate", "turnout_pct", "margin", "total_voters"]
# The two parties told apart; the first is the positive class (label 1.0).
CLASSES = ("UPA", "PLF")
SEED = 42
TRAIN_FRACTION = 0.8


def classifier_training_set(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean contests won by one of the two parties with all features present."""
    c = load_clean(spark, base_dir, party=False, position=False)
    c = c.filter(F.col("winner_party").isin(*CLASSES) & all_present(FEATURES))
    label = F.when(F.col("winner_party") == CLASSES[0], F.lit(1.0)).otherwise(F.lit(0.0))
    return c.select(*CONTEST_KEY, *FEATURES, label.alias("label"))


def train_test_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """train/test side of every training row, by a seeded hash of its key."""
    return hash_split(classifier_training_set(spark, base_dir), CONTEST_KEY, TRAIN_FRACTION, SEED).select(*CONTEST_KEY, "split")


@dataclass
class FittedClassifiers:
    train: DataFrame
    test: DataFrame
    models: dict[str, PipelineModel]

    def release(self) -> None:
        self.train.unpersist()
        self.test.unpersist()


def fit_classifiers(spark: SparkSession, base_dir: str, which: tuple[str, ...] = ("logistic_regression", "random_forest", "decision_tree")) -> FittedClassifiers:
    """Prepare (assemble + scale on train) once and fit each requested model once."""
    # Scaling, training and testing all read the cleaned rows from here.
    data = checkpointed(hash_split(classifier_training_set(spark, base_dir), CONTEST_KEY, TRAIN_FRACTION, SEED))
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="raw_features")
    assembled = assembler.transform(data)
    train_raw = assembled.filter(F.col("split") == "train")
    scaler = StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True).fit(train_raw)
    train = scaler.transform(train_raw).select(*CONTEST_KEY, "features", "label").cache()
    test = scaler.transform(assembled.filter(F.col("split") == "test")).select(*CONTEST_KEY, "features", "label").cache()
    estimators = {
        "logistic_regression": LogisticRegression(maxIter=100, regParam=0.0),
        "random_forest": RandomForestClassifier(numTrees=100, maxDepth=5, seed=SEED),
        "decision_tree": DecisionTreeClassifier(maxDepth=5, seed=SEED),
    }
    fits = {name: (lambda name=name: PipelineModel(stages=[estimators[name].fit(train)])) for name in which}
    models = run_concurrently(fits, len(which))
    return FittedClassifiers(train, test, models)


def _scores(model: PipelineModel, test: DataFrame) -> DataFrame:
    p1 = vector_to_array(F.col("probability"))[1]
    return model.transform(test).select(*CONTEST_KEY, "label", p1.alias("probability"))


def _metrics(scored: DataFrame) -> dict[str, float]:
    pred = F.when(F.col("probability") > 0.5, F.lit(1.0)).otherwise(F.lit(0.0))
    row = scored.select(F.col("label"), pred.alias("pred")).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if((F.col("label") == 1) & (F.col("pred") == 1)).alias("tp"),
        F.count_if((F.col("label") == 0) & (F.col("pred") == 0)).alias("tn"),
        F.count_if((F.col("label") == 0) & (F.col("pred") == 1)).alias("fp"),
        F.count_if((F.col("label") == 1) & (F.col("pred") == 0)).alias("fn"),
    ).first()
    n, tp, tn, fp, fn = (row[k] for k in ("n", "tp", "tn", "fp", "fn"))
    accuracy = (tp + tn) / n if n else float("nan")

    def f1(t, f_pos, f_neg):
        p = t / (t + f_pos) if t + f_pos else 0.0
        r = t / (t + f_neg) if t + f_neg else 0.0
        return 2 * p * r / (p + r) if p + r else 0.0

    pos, neg = tp + fn, tn + fp
    weighted_f1 = (pos * f1(tp, fp, fn) + neg * f1(tn, fn, fp)) / n if n else float("nan")
    auc = BinaryClassificationEvaluator(
        rawPredictionCol="probability", labelCol="label", metricName="areaUnderROC", numBins=0
    ).evaluate(scored)
    return {"accuracy": accuracy, "f1": weighted_f1, "auc": auc}


def classifier_comparison(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accuracy, weighted F1 and ROC area of the three models on test rows."""
    fitted = fit_classifiers(spark, base_dir)
    try:
        rows = []
        for name, model in fitted.models.items():
            for metric, value in _metrics(_scores(model, fitted.test)).items():
                rows.append((name, metric, float(value)))
    finally:
        fitted.release()
    schema = StructType([StructField("model", StringType()), StructField("metric", StringType()), StructField("value", DoubleType())])
    return spark.createDataFrame(rows, schema)


def forest_feature_importance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Impurity-decrease importances of the random forest, ranked ascending."""
    fitted = fit_classifiers(spark, base_dir, ("random_forest",))
    try:
        imp = fitted.models["random_forest"].stages[-1].featureImportances.toArray()
    finally:
        fitted.release()
    pairs = sorted(zip(FEATURES, (float(v) for v in imp)), key=lambda p: (p[1], p[0]))
    rows = [(f, v, i) for i, (f, v) in enumerate(pairs, start=1)]
    schema = StructType([StructField("feature", StringType()), StructField("importance", DoubleType()), StructField("rank", IntegerType())])
    return spark.createDataFrame(rows, schema)


def logistic_win_scores(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Modelled probability that the first party won, for every test contest."""
    fitted = fit_classifiers(spark, base_dir, ("logistic_regression",))
    scored = _scores(fitted.models["logistic_regression"], fitted.test)
    pred = F.when(F.col("probability") > 0.5, F.lit(1.0)).otherwise(F.lit(0.0))
    out = scored.select(*CONTEST_KEY, "label", "probability", pred.alias("prediction"))
    # The scores are materialised before the cached inputs are released.
    out = checkpointed(out)
    fitted.release()
    return out


# reference SQL (DuckDB)

CLASSIFIER_TRAINING_SET_SQL = S.with_clean(
    """
SELECT election_id, constituency_no, poverty_rate, literacy_rate, turnout_pct, margin, total_voters,
  CASE WHEN winner_party = 'UPA' THEN 1.0 ELSE 0.0 END AS label
FROM clean WHERE winner_party IN ('UPA', 'PLF') AND poverty_rate IS NOT NULL AND literacy_rate IS NOT NULL
  AND turnout_pct IS NOT NULL AND margin IS NOT NULL AND total_voters IS NOT NULL
"""
)

TRAIN_TEST_SPLIT_SQL = S.with_clean(
    """
SELECT election_id, constituency_no,
  CASE WHEN CAST('0x' || substr(md5(CAST(election_id AS VARCHAR) || ':' || CAST(constituency_no AS VARCHAR) || ':42'), 1, 7) AS BIGINT) % 10000 < 8000
       THEN 'train' ELSE 'test' END AS split
FROM clean WHERE winner_party IN ('UPA', 'PLF') AND poverty_rate IS NOT NULL AND literacy_rate IS NOT NULL
  AND turnout_pct IS NOT NULL AND margin IS NOT NULL AND total_voters IS NOT NULL
"""
)
