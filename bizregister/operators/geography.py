"""Regions from postcodes: exact full-postcode match, else outward-code match.

The two lookups are reduced to one row per code. Spark chooses the join from
their measured size. Where it shuffles, it can split the partition of a very
common postcode, provided that the lookups were written as tables first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bizregister.functions.columns import col_or_name, outward_code

def region_lookup(lookup: DataFrame) -> DataFrame:
    """``code, region`` with one row per code and its smallest non-null region."""
    return lookup.groupBy("code").agg(F.min("region").alias("region"))


def assign_region(df: DataFrame, full: DataFrame, outward: DataFrame,
                  postcode: str = "postcode", out: str = "region") -> DataFrame:
    """Add column ``out``: the region for ``postcode``, or "" when none matches.

    ``full`` and ``outward`` hold one row per code (:func:`region_lookup`).
    Matching is exact; the outward code is the first four characters,
    trimmed.
    """
    f = full.select(F.col("code").alias("_full_code"), F.col("region").alias("_full_region"))
    o = outward.select(F.col("code").alias("_out_code"), F.col("region").alias("_out_region"))
    pc = col_or_name(postcode)
    x = df.withColumn("_outward", outward_code(pc))
    x = x.join(f, pc == F.col("_full_code"), "left")
    x = x.join(o, F.col("_outward") == F.col("_out_code"), "left")
    region = F.coalesce(F.col("_full_region"), F.col("_out_region"), F.lit(""))
    return (x.withColumn(out, region)
             .drop("_outward", "_full_code", "_full_region", "_out_code", "_out_region"))


def region_lookup_conflicts(lookups: DataFrame) -> DataFrame:
    """Codes listed with two or more regions: ``lookup, code, regions, chosen``.

    ``lookups`` has ``lookup, code, region``; ``chosen`` is the smallest
    region, the one :func:`assign_region` uses.
    """
    regions = F.sort_array(F.collect_set("region"))
    return (lookups.groupBy("lookup", "code").agg(regions.alias("regions"))
            .where(F.size("regions") >= 2)
            .withColumn("chosen", F.col("regions")[0]))
