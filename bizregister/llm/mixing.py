"""Mixing the sources of a corpus to target weights by weighted fair queueing.

Every source sends its documents in shuffled order, over again when it has
sent them all. A document's virtual finish time is the number of words its
source has sent by then, divided by the source's target. The mix takes
documents by finish time until the budget is used up, so at any moment each
source has sent about its share.
"""

from __future__ import annotations

from functools import reduce
from math import isqrt
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bizregister.llm.storage import materialise

SPACE = " \t\n\x0b\f\r"


def word_count(text: str) -> Column:
    """Runs of characters other than ASCII white space; 0 for null."""
    marks = F.regexp_replace(F.ltrim(F.col(text), F.lit(SPACE)), r"[^\x20\x09-\x0D]++[\x20\x09-\x0D]*+", "x")
    return F.coalesce(F.length(marks), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: DataFrame, repeats: int) -> DataFrame:
    """``source, source_size, target``: the words that each source gives to a mix of the corpus's own size.

    Targets are in proportion to the weights, but at most ``repeats`` times the
    source's size; what a source can't give is shared among the others. So every
    target is the smaller of its limit and weight x level, with one level for
    all. Going through the sources by limit / weight, the level that is left for
    the remaining ones rises while limits bind and falls afterwards: the right
    level is the largest. There is one row per source here.
    """
    known = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
             .join(weights.groupBy(F.col("source").alias("_source")).agg(F.max("weight").cast("double").alias("_weight")),
                   F.col("source").eqNullSafe(F.col("_source")), "left"))
    weight = F.when(F.col("_weight") > 0, F.col("_weight")).otherwise(F.lit(0.0))
    known = known.select("source", "source_size", weight.alias("weight"),
                         F.when(weight > 0, repeats * F.col("source_size")).otherwise(0).cast("double").alias("limit"))
    everything = Window.partitionBy()
    order = everything.orderBy(F.try_divide("limit", "weight"), "source")
    before = F.coalesce(F.sum("limit").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    left = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    level = F.try_divide(F.sum("source_size").over(everything) - before, left)
    target = F.least("limit", F.col("weight") * F.max("level").over(everything))
    return known.withColumn("level", level).select("source", "source_size", F.coalesce(target, F.lit(0.0)).alias("target"))


def send_order(sizes: DataFrame, targets: DataFrame, buckets: int) -> DataFrame:
    """Add to each document its source's figures and ``sent``, the words its source has sent once it is through.

    Shuffled documents fall into buckets. A bucket's documents are summed in
    one window and start from the total of the buckets before, so that no task
    holds a whole source.
    """
    bucket = F.pmod("turn", F.lit(buckets)).alias("bucket")
    totals = sizes.groupBy("source", bucket).agg(F.sum("size").alias("_size"))
    before = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select(F.col("source").alias("_source"), F.col("bucket").alias("_bucket"),
                           F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_start"))
    starts = starts.join(targets, F.col("_source").eqNullSafe(F.col("source"))).drop("source")
    inside = (Window.partitionBy("source", "bucket").orderBy("turn", "doc_id", "size")
              .rowsBetween(Window.unboundedPreceding, 0))
    return (sizes.select("*", bucket).withColumn("_sum", F.sum("size").over(inside))
            .join(starts, F.col("source").eqNullSafe(F.col("_source")) & (F.col("bucket") == F.col("_bucket")))
            .select("doc_id", "size", "source_size", "target", (F.col("_start") + F.col("_sum")).alias("sent")))


def mix_sources(docs: DataFrame, weights: DataFrame, repeats: int = 3) -> DataFrame:
    """How often a mix of the corpus's own size takes each document.

    ``docs`` has ``doc_id, source, text``; ``weights`` has ``source, weight``.
    Returns ``doc_id, size`` (words), ``source_size, target`` (words that its
    source has, and should give) and ``taken``: the words that the mix takes
    of the document, 0 to ``repeats`` times its size. The order of documents
    depends on their content alone, so a rerun gives the same mix.

    Null and empty texts have size 0. A null source is a source like others,
    sources without a positive weight give nothing, and repeated rows are
    documents of their own. Other columns are ignored.
    """
    sizes = materialise(docs.select("doc_id", "source", word_count("text").alias("size"),
                                    F.xxhash64("doc_id", "text").alias("turn")), "document-sizes")
    budget, rows = sizes.agg(F.coalesce(F.sum("size"), F.lit(0)), F.count("*")).first()
    buckets = 1 + isqrt(rows)  # as many as documents in each, so both kinds of window stay small
    sent = materialise(send_order(sizes, source_targets(sizes, weights, repeats), buckets), "send-order")
    finishes = [F.try_divide(i * F.col("source_size") + F.col("sent"), "target") for i in range(repeats)]
    slot = lambda finish: F.least(F.floor(finish * buckets), F.lit(2 * buckets))

    # The time at which the budget is used up: first the slot of time, then the moment in it.
    copies = (sent.where("size > 0 and target > 0").select("size", F.explode(F.array(*finishes)).alias("finish"))
              .withColumn("slot", slot(F.col("finish"))))
    in_order = Window.partitionBy().orderBy("slot")
    full = (copies.groupBy("slot").agg(F.sum("size").alias("size")).withColumn("total", F.sum("size").over(in_order))
            .where(F.col("total") > budget).orderBy("slot").select("slot", F.col("total") - F.col("size")).first())
    if full is None:
        taken = [finish.isNotNull() for finish in finishes]
    else:
        moment = (copies.where(F.col("slot") == full[0])
                  .withColumn("total", full[1] + F.sum("size").over(Window.partitionBy("slot").orderBy("finish")))
                  .where(F.col("total") <= budget).agg(F.max("finish")).first()[0])
        taken = [(slot(finish) < full[0]) | (finish <= F.lit(moment).cast("double")) for finish in finishes]
    times = reduce(add, (F.coalesce(t, F.lit(False)).cast("long") for t in taken))
    return sent.select("doc_id", "size", "source_size", "target", (F.col("size") * times).alias("taken"))
