"""Connected components of a graph given as a DataFrame of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import stored


def _lowest(links: DataFrame) -> DataFrame:
    """(node, root) of each node of the links (a, b): the smallest of itself and its neighbours."""
    lowest = F.least("a", "b").alias("root")
    return links.select(F.explode(F.array("a", "b")).alias("node"), lowest).groupBy("node").agg(F.min("root").alias("root"))


def _merged(links: DataFrame, into: DataFrame) -> DataFrame:
    """The links (a, b) that are left, each once, when every node is merged ``into`` its (node, root)."""
    a, b = (into.select(F.col("node").alias(k), F.col("root").alias(f"{k}_root")) for k in ("a", "b"))
    ends = F.least("a_root", "b_root").alias("a"), F.greatest("a_root", "b_root").alias("b")
    return links.join(a, "a").join(b, "b").where("a_root <> b_root").select(*ends).distinct()


def components(links: DataFrame) -> DataFrame:
    """(node, root) of every node of the links (a, b); ``root`` is the smallest node of its component.

    First every node is merged into its smallest neighbour, which leaves few of the
    links within closely linked nodes. Over the links that are left, every node
    takes the smallest label among its neighbours and then that label's own label,
    until nothing changes. Each step is a join and a pre-aggregated minimum,
    written to the shared folder.
    """
    # Read twice, and a second computation may list other links that join the same nodes.
    once = stored(links.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "links")
    first = stored(_lowest(once), "merged")
    left = stored(_merged(once, first), "links")
    both = left.select(F.inline(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))))
    labels = stored(_lowest(left), "labels")
    changed = not labels.isEmpty()
    while changed:
        near = both.join(labels, F.col("b") == F.col("node")).groupBy(F.col("a").alias("node")).agg(F.min("root").alias("near"))
        lower = labels.join(near, "node").select("node", F.col("root").alias("old"), F.least("root", "near").alias("via"))
        further = labels.select(F.col("node").alias("via"), F.col("root").alias("next"))
        step = stored(lower.join(further, "via").select("node", "old", F.least("via", "next").alias("root")), "labels")
        labels = step.select("node", "root")
        changed = not step.where("old <> root").isEmpty()
    final = labels.select(F.col("node").alias("root"), F.col("root").alias("final"))
    return stored(first.join(final, "root", "left").select("node", F.coalesce("final", "root").alias("root")), "labels")
