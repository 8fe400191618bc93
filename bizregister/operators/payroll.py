"""Enterprise employment from quarterly payroll (PAYE) returns.

A unit's employees are the average of its reported quarters; an
enterprise's are the sum of its units' averages, rounded down once at the
end. Averages are kept exact by summing twelfths: a unit with ``q``
reported quarters contributes ``total * (12 / q)`` twelfths, which is an
integer for q = 1..4.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bizregister.functions.columns import floor_div
from bizregister.operators.units import paye_items
from bizregister.schemas import QUARTERS


def matched_returns(units_with_ern: DataFrame, paye: DataFrame) -> DataFrame:
    """Every (unit reference, payroll return) pair with an exactly equal ``payeref``.

    A reference listed twice, or a return delivered twice, matches again.
    """
    return paye_items(units_with_ern).join(paye, "payeref")


def unit_payroll(matched: DataFrame) -> DataFrame:
    """Per unit: its enterprise, exact twelfths of its average, and December jobs."""
    sums = [F.sum(q).alias(q) for q in QUARTERS]
    per_unit = matched.groupBy("ern", "ubrn").agg(*sums)
    reported = sum(F.col(q).isNotNull().cast("int") for q in QUARTERS)
    total = sum(F.coalesce(F.col(q).cast("bigint"), F.lit(0)) for q in QUARTERS)
    twelfths = F.when(reported > 0, total * (F.lit(12) / reported).cast("bigint"))
    return per_unit.select("ern", "ubrn", twelfths.alias("twelfths"),
                           F.col("dec_jobs").cast("bigint").alias("dec_jobs"))


def paye_summary(matched: DataFrame) -> DataFrame:
    """``ern, paye_empees, paye_jobs`` for every enterprise with a matched return."""
    per_unit = unit_payroll(matched)
    return (per_unit.groupBy("ern")
            .agg(floor_div(F.sum("twelfths"), 12).alias("paye_empees"),
                 F.sum("dec_jobs").cast("bigint").alias("paye_jobs")))


def paye_jobs(matched: DataFrame, quarter: str = "dec_jobs") -> DataFrame:
    """Jobs in one quarter per enterprise, summed over its matched returns."""
    if quarter not in QUARTERS:
        raise ValueError(f"quarter must be one of {QUARTERS}")
    return (matched.groupBy("ern")
            .agg(F.sum(F.col(quarter).cast("bigint")).cast("bigint").alias("paye_jobs")))


def missing_paye_refs(units: DataFrame, paye: DataFrame) -> DataFrame:
    """``ubrn, payeref`` pairs naming a PAYE reference that payroll lacks.

    Matching is exact (case and spaces count); a reference a unit lists
    twice is reported once.
    """
    listed = paye_items(units.withColumn("ern", F.lit(None).cast("string")))
    known = paye.select("payeref")
    return (listed.select("ubrn", "payeref").distinct()
            .join(known, "payeref", "left_anti")
            .select("ubrn", "payeref"))
