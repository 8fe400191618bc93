"""Statistics and samples taken from the register."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bizregister.operators.reshape import strip_ws


def industry_division(sic07: Column) -> Column:
    """The first two characters of an industry code, "" without one."""
    return F.coalesce(F.substring(strip_ws(sic07), 1, 2), F.lit(""))


def business_demography(refreshed: DataFrame, born: DataFrame, linked_erns: DataFrame) -> DataFrame:
    """Births, deaths and continuing enterprises by region and industry division, with totals.

    A stored enterprise that no unit links to any more (``linked_erns``) is a
    death and adds nothing to employment and turnover. A null region or
    division marks a total over all of them.
    """
    linked = linked_erns.select("ern").distinct().withColumn("_linked", F.lit(True))
    fields = ["region", "sic07", "employment", "ent_turnover"]
    stored = (refreshed.select("ern", *fields).join(linked, "ern", "left")
              .select(*fields, F.when(F.col("_linked"), "continuing").otherwise("death").alias("kind")))
    rows = stored.unionByName(born.select(*fields, F.lit("birth").alias("kind")))
    alive = F.col("kind") != "death"
    count = lambda kind: F.count_if(F.col("kind") == kind)
    total = lambda c: F.sum(F.when(alive, F.coalesce(F.col(c), F.lit(0))).otherwise(0)).cast("bigint")
    return (rows.select(F.coalesce("region", F.lit("")).alias("region"),
                        industry_division(F.col("sic07")).alias("division"), "kind", "employment", "ent_turnover")
            .cube("region", "division")
            .agg(count("birth").alias("births"), count("death").alias("deaths"),
                 count("continuing").alias("continuing"), total("employment").alias("employment"),
                 total("ent_turnover").alias("turnover")))


def survey_frame(enterprises: DataFrame) -> DataFrame:
    """The enterprises that a survey can select, with their industry ``division``: those whose prn is a fraction above zero."""
    return enterprises.where(F.col("prn").rlike(r"^0\.[0-9]*[1-9][0-9]*$")).withColumn(
        "division", industry_division(F.col("sic07")))


def survey_sample(enterprises: DataFrame, size: int = 10, start: str = "0.5") -> DataFrame:
    """``size`` enterprises of each industry division, by permanent random number.

    Enterprises are taken in the order of their ``prn`` from ``start`` on, and
    after the largest from the smallest on; equal numbers in the order of
    their ern. So a larger sample contains the smaller one. ``weight`` is the
    number of enterprises that each selected one stands for. Enterprises whose
    prn is no fraction above zero are left out.

    Fractions without trailing zeros sort as text exactly as they do as
    numbers. Spark keeps the first ``size`` rows of each division before the
    shuffle, so a very large division is never gathered in one task.
    """
    digits = lambda c: F.regexp_replace(c, "0+$", "")
    frame = survey_frame(enterprises).select("ern", "prn", "division")
    order = Window.partitionBy("division").orderBy(
        digits(F.col("prn")) < digits(F.lit(start)), digits(F.col("prn")), "ern")
    chosen = frame.withColumn("position", F.row_number().over(order)).where(F.col("position") <= size)
    sizes = frame.groupBy("division").agg(F.count("*").alias("_frame"))
    return chosen.join(sizes, "division").select(
        "ern", "division", "prn", "position",
        (F.col("_frame") / F.least("_frame", F.lit(size))).alias("weight"))
