"""Correcting a published period when payroll returns arrive late.

A late return changes the employees of the enterprise behind it, and through the
headcount shares the turnover of every enterprise in the same VAT groups. All
others keep their figures. :func:`keep_results` stores what a correction needs of a
period: the returns as last applied, the links from enterprises to references,
payroll and the shared VAT groups' subtotals. :func:`correct_period` starts from
these, recalculates what the late returns touch and publishes the outcome.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bizregister import schemas
from bizregister.functions.columns import employment
from bizregister.operators import payroll, turnover
from bizregister.operators.changes import period_change_set
from bizregister.operators.reshape import unpivot_enterprises
from bizregister.operators.units import paye_items
from bizregister.plans.period import PeriodPlan
from bizregister.session import shared_table
from bizregister.sources.export import publish_period, read_published, sorted_export

POINTER = T.StructType([T.StructField("period", T.StringType()), T.StructField("folder", T.StringType())])
EXPORT = T.StructType([T.StructField(c, T.StringType()) for c in ["period", *schemas.EXPORT_COLUMNS]])


def _store(spark: SparkSession, register_root: str, period: str, tables: dict[str, DataFrame]) -> None:
    """Write the tables to a new folder, then publish its name: they change together."""
    folder = f"{register_root}/results/tables/{period}-{uuid.uuid4().hex[:12]}"
    for name, df in tables.items():
        df.write.mode("errorifexists").parquet(f"{folder}/{name}")
    publish_period(spark, spark.createDataFrame([(period, folder)], POINTER), f"{register_root}/results/current", period)


def keep_results(plan: PeriodPlan, register_root: str) -> None:
    """Store the period's results and subtotals for later corrections."""
    _store(plan.spark, register_root, plan.period, {
        "returns": plan.inputs.paye.select("payeref", *schemas.QUARTERS),
        "references": paye_items(plan.units_with_ern),
        "vat_records": turnover.matched_records(plan.units_with_ern, plan.inputs.vat),
        "payroll": plan.payroll,
        "groups": turnover.shared_groups(plan.group_records),
        "enterprises": plan.enterprises,
    })


def changed_references(before: DataFrame, late: DataFrame) -> DataFrame:
    """``payeref`` of the late returns that differ from the returns applied before, repeats included."""
    row = ["payeref", *schemas.QUARTERS]
    known = before.join(late.select("payeref").distinct(), "payeref", "left_semi")
    both = known.select(*row, F.lit(1).alias("_n")).union(late.select(*row, F.lit(-1)))
    return both.groupBy(*row).agg(F.sum("_n").alias("_n")).where("_n != 0").select("payeref").distinct()


def correct_period(spark: SparkSession, register_root: str, period: str, late: DataFrame) -> DataFrame:
    """Bring a published period up to date with late payroll returns.

    ``late`` has the columns of the payroll returns; its rows replace all returns
    of the same references. Returns the changes to the published enterprise
    records (``key, family, attribute, value, op``). Returns delivered before, or
    without a change, give no rows and publish nothing. The records and then the
    stored results are replaced whole, so a run that stops can be repeated.
    """
    pointer = read_published(spark, f"{register_root}/results/current", POINTER).where(F.col("period") == period).first()
    if pointer is None:
        raise LookupError(f"no results of {period} are kept in {register_root}")
    kept = lambda name: spark.read.parquet(f"{pointer.folder}/{name}")
    only = lambda df, keys: df.join(keys, keys.columns, "left_semi")
    without = lambda df, keys: df.join(keys, keys.columns, "left_anti")

    changed = shared_table(changed_references(kept("returns"), late), "changed-references")
    returns = without(kept("returns"), changed).union(only(late, changed).select("payeref", *schemas.QUARTERS))
    touched = shared_table(only(kept("references"), changed).select("ern").distinct(), "touched-enterprises")
    groups = shared_table(only(kept("vat_records"), touched).select("vat_group").distinct(), "touched-groups")
    members = only(kept("vat_records"), groups).select("ern")
    affected = shared_table(members.union(touched).distinct(), "affected-enterprises")

    summary = payroll.paye_summary(only(kept("references"), touched).join(returns, "payeref"))
    new_payroll = shared_table(without(kept("payroll"), touched).unionByName(summary), "payroll")
    records = shared_table(turnover.group_records(only(kept("vat_records"), affected), only(new_payroll, affected)), "records")
    new_groups = shared_table(
        without(kept("groups"), groups).unionByName(turnover.shared_groups(only(records, groups))), "groups")
    measures = turnover.admin_measures(turnover.enterprise_turnover_parts(records, new_groups))

    before = only(kept("enterprises"), affected)
    after = (before.drop(*schemas.MEASURES).join(measures, "ern", "left")
             .withColumn("employment", employment("paye_empees", "working_props")).select(*schemas.ENTERPRISE_COLUMNS))
    after = shared_table(after, "corrected-enterprises")
    old = unpivot_enterprises(before).withColumnsRenamed({"key": "row_key", "attribute": "qualifier"})
    changes = shared_table(period_change_set(old, unpivot_enterprises(after)), "corrections")
    if changed.isEmpty():
        return changes

    target = f"{register_root}/enterprise_export"
    published = read_published(spark, target, EXPORT).where(F.col("period") == period).drop("period")
    others = without(published, affected.select(F.reverse("ern").alias("key")))
    publish_period(spark, sorted_export(others.unionByName(unpivot_enterprises(after))), target, period)
    _store(spark, register_root, period, {
        "returns": returns, "references": kept("references"), "vat_records": kept("vat_records"), "payroll": new_payroll,
        "groups": new_groups, "enterprises": without(kept("enterprises"), affected).unionByName(after)})
    return changes
