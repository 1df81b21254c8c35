"""Session helpers: a configured local session for tests and tools, and the
shared folder where jobs put intermediate and result tables."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: UTC timestamps (hour windows and years are
# taken in UTC) and adaptive execution (runtime coalescing, skew splitting,
# broadcast conversion measured on real sizes).
REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def local_session(cores: str = "*", shuffle_partitions: int = 8, app: str = "tally") -> SparkSession:
    """A local session with the settings the jobs expect (for tests and tools)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "8g")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
    )
    for key, value in REQUIRED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def apply_required_conf(spark: SparkSession) -> None:
    """Set the session options the jobs depend on (idempotent)."""
    for key, value in REQUIRED_CONF.items():
        spark.conf.set(key, value)


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs keep checkpoints and result tables below it so that every executor
    (and a restarted job) sees them. A session on a cluster without the
    setting is a configuration error. A local session, whose executors share
    the machine, gets a new temporary folder.
    """
    context = spark.sparkContext
    current = context._jsc.sc().getCheckpointDir()
    path = spark.conf.get("spark.checkpoint.dir", None) or (current.get() if current.isDefined() else None)
    if not path:
        if context.master != "local" and not context.master.startswith("local["):
            raise RuntimeError("spark.checkpoint.dir is not set; jobs need a folder that all executors share")
        path = tempfile.mkdtemp(prefix="tally-shared-")
    if not current.isDefined():
        context.setCheckpointDir(path)
    return path.rstrip("/")


def checkpointed(df: DataFrame) -> DataFrame:
    """The computed rows, kept in the shared folder.

    A lost executor costs no recomputation, and later steps read the rows
    instead of repeating the plan. With
    ``spark.cleaner.referenceTracking.cleanCheckpoints`` Spark deletes them
    once the frame is no longer referenced."""
    shared_dir(df.sparkSession)
    return df.checkpoint()


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder below the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def run_concurrently(tasks: dict, parallelism: int = 4) -> dict:
    """Run independent Spark actions from a few driver threads at once.

    Each task is a function of no arguments that triggers its own Spark jobs
    (a model fit, a table write). Jobs that each occupy only part of the
    cluster then share it instead of queueing one after another, the way
    Spark ML's tuning classes fit candidate models in parallel. Returns the
    task results by key; the first failure is raised."""
    from concurrent.futures import ThreadPoolExecutor

    if parallelism <= 1 or len(tasks) <= 1:
        return {k: fn() for k, fn in tasks.items()}
    with ThreadPoolExecutor(max_workers=min(parallelism, len(tasks))) as pool:
        futures = {k: pool.submit(fn) for k, fn in tasks.items()}
        return {k: f.result() for k, f in futures.items()}
