"""Connected components of a graph held as Spark rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bizregister.llm.storage import materialise


def components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach.

    ``links`` has columns ``a`` and ``b``; direction, repeats and self links
    don't matter. Returns ``node`` and ``component``, one row per node that is
    not itself the smallest of its component.

    Every pass points each node's larger neighbours, then its smaller ones, at
    the smallest node among them. Links never outnumber the input's, and stars
    around the smallest nodes remain after a number of passes that grows with
    the logarithm of the graph's size. Each pass is written to the shared
    folder, which cuts the lineage.

    The joins are told to sort and merge: links take several times their size on
    disk once they are broadcast, and each pass would send them through the driver.
    """
    down = (links.where("a != b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("component"))
            .distinct())
    down = materialise(down, "links")
    state = _state(down)
    while state[0]:
        both = down.union(down.select("component", "node"))
        smallest = both.groupBy("node").agg(F.min("component").alias("near"))
        larger = (both.join(smallest.hint("merge"), "node").where("component > node")
                  .select(F.col("component").alias("node"), F.least("node", "near").alias("component")).distinct())
        smallest = larger.groupBy("node").agg(F.min("component").alias("near"))
        smaller = (larger.join(smallest.hint("merge"), "node").where("component != near")
                   .select(F.col("component").alias("node"), F.col("near").alias("component")))
        down = materialise(smaller.union(smallest).distinct(), "links")
        before, state = state, _state(down)
        if state == before:
            break
    return down


def _state(links: DataFrame) -> tuple:
    """Row count and an order-free checksum."""
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("node", "component").cast("decimal(20,0)"))).first())
