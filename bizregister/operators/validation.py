"""Checks a register team runs on its inputs and on the stored register."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bizregister.functions.columns import pad_reference, whole_number
from bizregister.operators.reshape import strip_ws


def orphan_returns(units: DataFrame, paye: DataFrame, vat: DataFrame) -> DataFrame:
    """Payroll and VAT references in the returns that no unit lists.

    ``units`` are clean delivered units; ``paye`` has ``payeref`` as stored,
    ``vat`` its padded ``vatref``. Returns ``kind, ref, rows`` with the
    number of return rows of each orphan. Returns are counted per reference
    before the anti join, so each side is reduced map-side first.
    """
    listed_paye = (units.select(F.explode("PayeRefs").alias("ref"))
                   .where(F.col("ref").isNotNull()).distinct())
    listed_vat = (units.select(F.explode("VatRefs").alias("_v"))
                  .where(F.col("_v").isNotNull())
                  .select(pad_reference("_v").alias("ref")).distinct())
    paye_counts = paye.groupBy(F.col("payeref").alias("ref")).agg(
        F.count(F.lit(1)).alias("rows"))
    vat_counts = vat.groupBy(F.col("vatref").alias("ref")).agg(
        F.count(F.lit(1)).alias("rows"))
    paye_orphans = (paye_counts.join(listed_paye, "ref", "left_anti")
                    .select(F.lit("PAYE").alias("kind"), "ref", "rows"))
    vat_orphans = (vat_counts.join(listed_vat, "ref", "left_anti")
                   .select(F.lit("VAT").alias("kind"), "ref", "rows"))
    return paye_orphans.unionByName(vat_orphans).select(
        "kind", "ref", F.col("rows").cast("bigint"))


def enterprise_period_change(enterprise_cells: DataFrame, before: str,
                             after: str) -> DataFrame:
    """Stored employees and turnover of each enterprise in two periods.

    One aggregate per record reads both periods at once: it resolves the
    latest version of each figure per period and notes whether the record
    exists in each, so only records present in both are compared.
    """
    cells = (enterprise_cells.where(F.col("period").isin(before, after))
             .withColumn("value", strip_ws(F.col("value"))))
    value = F.col("value")
    p = F.col("period")

    def figure(name: str, period: str):
        return F.max_by(value, F.when((F.col("qualifier") == name) & (p == period),
                                      F.col("ts")))

    per_record = cells.groupBy("row_key").agg(
        F.max((p == before).cast("int")).alias("_in_before"),
        F.max((p == after).cast("int")).alias("_in_after"),
        figure("paye_empees", before).alias("_eb"),
        figure("paye_empees", after).alias("_ea"),
        figure("ent_turnover", before).alias("_tb"),
        figure("ent_turnover", after).alias("_ta"),
    ).where((F.col("_in_before") == 1) & (F.col("_in_after") == 1))
    eb, ea = whole_number("_eb"), whole_number("_ea")
    tb, ta = whole_number("_tb"), whole_number("_ta")
    return per_record.select(
        F.reverse("row_key").alias("ern"),
        eb.alias("empees_before"), ea.alias("empees_after"),
        (ea - eb).alias("empees_change"),
        tb.alias("turnover_before"), ta.alias("turnover_after"),
        (ta - tb).alias("turnover_change"))

