"""Connected components of a table of links, as repeated joins on the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.sources.tables import ensure_checkpoint_dir


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b); a component's name is its smallest node.

    Each step takes the smallest name among a node's neighbours and then the
    name of that name, so long chains fold up in few steps.  Names only
    shrink; the loop ends when none does.
    """
    ensure_checkpoint_dir(links.sparkSession)
    both = links.select("a", "b").union(links.select("b", "a")).distinct().checkpoint()
    names = both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("component"))
    while True:
        near = (
            both.join(names, both.b == names.node).groupBy("a").agg(F.min("component").alias("near"))
        )
        told = names.join(near, names.node == near.a).select(
            "node", F.col("component").alias("was"), F.least("component", "near").alias("now")
        )
        further = told.select(F.col("node").alias("now"), F.col("now").alias("next"))
        step = told.join(further, "now").select("node", "was", F.least("now", "next").alias("component")).checkpoint()
        names = step.select("node", "component")
        if step.where("component < was").isEmpty():
            return names
