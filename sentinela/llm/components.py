"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sentinela.llm.batches import staged


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b: long): the smallest node it is connected to.

    Each round points every node at its smallest neighbour, follows the
    pointers a few steps and replaces both ends of each link by where they
    lead, until no link joins two different nodes.  At least half of the nodes
    that still have links disappear in each round.  Nodes with very many links
    only meet sums (minima) and joins whose other side has one row per node,
    which adaptive execution can split.
    """
    labels = None
    links = staged(links.where("a <> b").distinct(), "links")
    while not links.isEmpty():
        both = links.union(links.select("b", "a"))
        lead = both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("root"))
        for _ in range(2):
            further = lead.select(F.col("node").alias("root"), F.col("root").alias("next"))
            lead = staged(lead.join(further, "root").select("node", F.col("next").alias("root")), "leads")
        ends = [lead.select(F.col("node").alias(end), F.col("root").alias(f"{end}_root")) for end in ("a", "b")]
        moved = links.join(ends[0], "a").join(ends[1], "b").select(F.col("a_root").alias("a"), F.col("b_root").alias("b"))
        # Where the pointers lead on, the next round has to follow them.
        onward = lead.select(F.col("root").alias("a")).distinct().join(ends[0], "a").select("a", F.col("a_root").alias("b"))
        links = staged(moved.union(onward).where("a <> b").distinct(), "links")
        if labels is None:
            labels = lead
        else:
            later = lead.select(F.col("node").alias("root"), F.col("root").alias("next"))
            labels = staged(labels.join(later, "root", "left").select(
                "node", F.coalesce("next", "root").alias("root")), "labels")
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")) if labels is None else labels
