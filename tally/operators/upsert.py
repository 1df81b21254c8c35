"""Tables that are kept current by upserts, the latest version per key winning.

An upsert appends the rows that change what readers see and touches nothing
that is already there. A job that stops while it writes loses nothing, and
writing the same rows again, as a batch does that runs again after a stop, adds
nothing, nor does the order of the batches matter. Readers resolve the
versions: of each key they see the row with the greatest ordering columns. A
removed key stays as a row with a status that readers filter out, so an older
version cannot bring it back.

Tables are bucketed by key. Reading, and finding what an upsert changes, sort
each bucket where it lies, without a shuffle. When upserts have left many files
in each bucket, the current versions are written as a new generation, to which
readers then switch. Older generations stay for readers that still use them; it
is up to the store's retention rules to remove them.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Data files a bucket may have before its table is compacted.
MOST_FILES_PER_BUCKET = 10


def _listing(spark: SparkSession, path: str) -> list[str]:
    """Names in a folder; none if it does not exist."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    store = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [entry.getPath().getName() for entry in store.listStatus(folder)] if store.exists(folder) else []


def latest_per_key(rows: DataFrame, keys: list[str], order_desc: list[str], keep_min: list[str] | None = None) -> DataFrame:
    """One row per key: the one with the greatest ``order_desc`` columns.

    ``keep_min`` names columns replaced by their minimum over the key (e.g.
    the first publication time of a contest)."""
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).desc() for c in order_desc])
    out = rows
    for c in keep_min or []:
        out = out.withColumn(c, F.min(c).over(Window.partitionBy(*keys)))
    return out.withColumn("_up_rn", F.row_number().over(w)).filter(F.col("_up_rn") == 1).drop("_up_rn")


@dataclass(frozen=True)
class VersionedTable:
    """What a maintained table holds and which version of a key counts.

    ``buckets`` is part of the table's format. Choose it so that the current
    versions of one bucket suit one task; it cannot change later. One job at a
    time may write to a table."""

    schema: StructType
    keys: list[str]
    order_desc: list[str]
    keep_min: list[str] = field(default_factory=list)
    buckets: int = 8

    def _generations(self, spark: SparkSession, path: str) -> list[str]:
        return sorted(name for name in _listing(spark, path) if name.isdigit())

    def current(self, spark: SparkSession, path: str) -> str | None:
        """The folder of the latest complete generation; None without a table."""
        for name in reversed(self._generations(spark, path)):
            if "_SUCCESS" in _listing(spark, f"{path}/{name}"):
                return f"{path}/{name}"
        return None

    def _stored(self, spark: SparkSession, folder: str) -> str:
        """Tell the session's catalog how the folder is bucketed."""
        name = f"tally_{hashlib.md5(folder.encode()).hexdigest()}"
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in self.schema)
        keys = ", ".join(f"`{k}`" for k in self.keys)
        spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet CLUSTERED BY ({keys}) INTO {self.buckets} BUCKETS LOCATION '{folder}'")
        spark.catalog.refreshTable(name)
        return name

    def _write(self, rows: DataFrame, folder: str) -> None:
        rows.select(*self.schema.names).repartition(self.buckets, *self.keys).write.insertInto(self._stored(rows.sparkSession, folder))

    def _changes(self, rows: DataFrame, path: str) -> DataFrame:
        """The ``rows`` that are new, later than what the table has, or lower a
        minimum that it keeps. Rows with a null key always count as new."""
        now = self.read(rows.sparkSession, path)
        kept = self.keep_min
        now = now.select(*[F.col(k).alias(f"_k_{k}") for k in self.keys], F.struct(*self.order_desc).alias("_now"), *[F.col(c).alias(f"_m_{c}") for c in kept])
        joined = rows.join(now, [F.col(k) == F.col(f"_k_{k}") for k in self.keys], "left")
        changed = F.col("_now").isNull() | (F.struct(*self.order_desc) > F.col("_now"))
        for c in kept:
            changed |= F.col(c) < F.col(f"_m_{c}")
        return joined.filter(changed)

    def upsert(self, rows: DataFrame, path: str) -> None:
        """Add ``rows`` to the table at ``path``, which is created if absent."""
        spark = rows.sparkSession
        folder = self.current(spark, path)
        self._write(self._changes(rows, path) if folder else rows, folder or f"{path}/000001")
        if folder and len(_listing(spark, folder)) > MOST_FILES_PER_BUCKET * self.buckets:
            self.compact(spark, path)

    def read(self, spark: SparkSession, path: str) -> DataFrame:
        """The latest version of every key; no rows if there is no table yet."""
        folder = self.current(spark, path)
        if folder is None:
            return spark.createDataFrame([], self.schema)
        return latest_per_key(spark.table(self._stored(spark, folder)), self.keys, self.order_desc, self.keep_min)

    def compact(self, spark: SparkSession, path: str) -> None:
        """Write the current versions as a new generation."""
        last = int(self._generations(spark, path)[-1])
        self._write(self.read(spark, path), f"{path}/{last + 1:06}")
