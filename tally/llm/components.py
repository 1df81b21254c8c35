"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tally.session import checkpointed


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b), the component
    being the smallest node that can be reached.

    Each step every node takes the smallest label among its neighbours and
    then the label of that label, so labels travel over ever longer paths.
    The steps end when no label changes. Labels are checkpointed before they
    are joined: a node or label with very many rows is then split over tasks.
    """
    links = checkpointed(links.union(links.select("b", "a")).distinct())
    labels = checkpointed(links.select(F.col("a").alias("node"), F.col("a").alias("component")).distinct())
    while True:
        heard = links.join(labels, F.col("b") == F.col("node")).groupBy("a").agg(F.min("component").alias("_heard"))
        lower = checkpointed(labels.join(heard, F.col("node") == F.col("a")).select("node", "component", F.least("component", "_heard").alias("_lower")))
        onward = lower.select(F.col("node").alias("_at"), F.col("_lower").alias("_next"))
        moved = checkpointed(lower.join(onward, F.col("_lower") == F.col("_at")).select("node", F.col("_next").alias("component"), (F.col("_next") != F.col("component")).alias("_changed")))
        labels = moved.select("node", "component")
        if moved.filter("_changed").isEmpty():
            return labels
