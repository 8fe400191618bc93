"""Trends over many periods from one small summary for each period.

A summary holds two mergeable sketches for each industry division: one tells
different enterprises apart, one keeps the distribution of their employment.
Any span of periods is answered by merging the summaries of its periods; the
register's own tables are not read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bizregister.functions.columns import whole_number
from bizregister.operators.reshape import pivot_cells
from bizregister.operators.statistics import industry_division

#: Sizes of the sketches: errors of about 1% in counts and 0.5 percentiles.
DISTINCT_BITS, QUANTILE_SIZE = 14, 800

SUMMARY = T.StructType([
    T.StructField("period", T.StringType()), T.StructField("division", T.StringType()),
    T.StructField("enterprises", T.BinaryType()), T.StructField("employment", T.BinaryType()),
    T.StructField("sized", T.LongType())])


def period_summary(cells: DataFrame, period: str) -> DataFrame:
    """``division, enterprises, employment, sized`` of one period; ``sized`` counts the records with employment."""
    records = pivot_cells(cells.where(F.col("period") == period), "row_key", {"sic07": None, "employment": None})
    size = whole_number("employment")
    return records.groupBy(industry_division(F.col("sic07")).alias("division")).agg(
        F.hll_sketch_agg("row_key", DISTINCT_BITS).alias("enterprises"),
        F.kll_sketch_agg_bigint(size, QUANTILE_SIZE).alias("employment"), F.count(size).alias("sized"))


def span_trends(summaries: DataFrame) -> DataFrame:
    """Number of enterprises, and median and 90th percentile of employment, for every span of held periods.

    ``summaries`` has the rows of :func:`period_summary` with their ``period``.
    An enterprise counts once for its presence and once a period for its size.
    """
    periods = summaries.select("period").distinct()
    spans = periods.select(F.col("period").alias("from_period")).join(
        periods.select(F.col("period").alias("to_period")), F.col("from_period") <= F.col("to_period"))
    merged = (summaries.join(F.broadcast(spans), F.col("period").between(F.col("from_period"), F.col("to_period")))
              .groupBy("division", "from_period", "to_period")
              .agg(F.hll_union_agg("enterprises").alias("enterprises"),
                   F.kll_merge_agg_bigint(F.when(F.col("sized") > 0, F.col("employment"))).alias("employment"),
                   F.sum("sized").alias("sized")))
    at = lambda rank: F.when(F.col("sized") > 0, F.kll_sketch_get_quantile_bigint("employment", F.lit(rank))).cast("double")
    return merged.select("division", "from_period", "to_period",
                         F.hll_sketch_estimate("enterprises").cast("bigint").alias("enterprises"),
                         at(0.5).alias("median_employment"), at(0.9).alias("p90_employment"))
