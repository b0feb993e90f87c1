"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendscope.session import shared_dir


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of ``links`` (columns ``a`` and ``b``).

    Each round gives a node the smallest label among its neighbours, then the
    label that the node of that name has, so labels travel twice as far every
    time.  Links and labels stay in tables; only the number of changes reaches
    the driver.
    """
    shared_dir(links.sparkSession)
    both = links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct().checkpoint()
    labels = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("component"))
    labels = labels.select("node", F.least("node", "component").alias("component")).checkpoint()
    while True:
        near = both.join(labels, F.col("b") == F.col("node")).groupBy("a").agg(F.min("component").alias("near"))
        lower = labels.join(near, F.col("node") == F.col("a")).select("node", F.col("component").alias("old"), F.least("component", "near").alias("low"))
        up = labels.select(F.col("node").alias("name"), F.col("component").alias("above"))
        step = lower.join(up, F.col("low") == F.col("name")).select("node", "old", F.least("low", "above").alias("component")).checkpoint()
        labels = step.select("node", "component")
        if step.filter(F.col("component") != F.col("old")).isEmpty():
            return labels
