"""Enterprise turnover from VAT records, sharing VAT groups by headcount.

A *line* is a unit's VAT reference that matches a VAT record, kept only when
the unit's enterprise has a payroll row. References sharing their first six
characters form a VAT group. Over a group's lines, ``n`` is the number of
distinct enterprises and ``t`` their total payroll employees:

* a *contained* group (n = 1) gives its enterprise the turnover of its
  representative (type 1) records as contained turnover and of its type 0
  and 2 records as standard turnover;
* a *shared* group (n > 1) has turnover ``G`` from its distinct
  representative records, and each enterprise gets ``round(G * (e / t))``
  as apportioned turnover, ``e`` being its own employees.

Type 3 records only make an enterprise a member of a group. Lines are first
reduced by partial aggregation to one row per group, enterprise and
representative record. Payroll joins those reduced rows. ``n``, ``t`` and
``G`` are aggregated to one row per shared group and joined back to the
members, so no step gathers a group's enterprises.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bizregister.operators.units import vat_items

REPRESENTATIVE = 1
OWN_TURNOVER_TYPES = [0, 2]


def matched_records(units_with_ern: DataFrame, vat: DataFrame) -> DataFrame:
    """Units' VAT references with their VAT records; ``vat`` has padded references."""
    return vat_items(units_with_ern).join(vat.select("vatref", "turnover", "record_type"), "vatref")


def vat_lines(units_with_ern: DataFrame, vat: DataFrame, payroll: DataFrame) -> DataFrame:
    """Lines: ``ern, ubrn, vatref, vat_group, turnover, record_type,
    paye_empees, paye_jobs``.

    ``payroll`` is one row per enterprise (``ern, paye_empees, paye_jobs``).
    References with no VAT record drop out silently, as do enterprises
    without payroll.
    """
    return (matched_records(units_with_ern, vat)
            .join(payroll.select("ern", "paye_empees", "paye_jobs"), "ern")
            .select("ern", "ubrn", "vatref", "vat_group", "turnover",
                    "record_type", "paye_empees", "paye_jobs"))


def group_records(matched: DataFrame, payroll: DataFrame) -> DataFrame:
    """Matched records reduced to one row per group, enterprise and
    representative record, with the enterprise's payroll.

    ``rep_ref`` and ``rep_turnover`` are null on the row of an enterprise's
    other records; ``rep`` and ``own`` sum the turnover of its lines.
    """
    rtype = F.col("record_type")
    reduced = (matched
               .groupBy("vat_group", "ern",
                        F.when(rtype == REPRESENTATIVE, F.col("vatref")).alias("rep_ref"),
                        F.when(rtype == REPRESENTATIVE, F.col("turnover")).alias("rep_turnover"))
               .agg(F.sum(F.when(rtype == REPRESENTATIVE, F.col("turnover"))).alias("rep"),
                    F.sum(F.when(rtype.isin(OWN_TURNOVER_TYPES), F.col("turnover"))).alias("own")))
    return reduced.join(payroll.select("ern", F.col("paye_empees").alias("e"), "paye_jobs"), "ern")


def group_members(records: DataFrame) -> DataFrame:
    """One row per (vat_group, ern) with the enterprise's own sums in the group."""
    return (records.groupBy("vat_group", "ern")
            .agg(F.max("e").alias("e"), F.max("paye_jobs").alias("paye_jobs"),
                 F.sum("rep").alias("rep"), F.sum("own").alias("own")))


def vat_group_stats(records: DataFrame) -> DataFrame:
    """``vat_group, n, t``: distinct enterprises of a group and their employees."""
    return (records.groupBy("vat_group", "ern").agg(F.max("e").alias("e"))
            .groupBy("vat_group")
            .agg(F.count(F.lit(1)).cast("bigint").alias("n"),
                 F.sum("e").cast("bigint").alias("t")))


def shared_groups(records: DataFrame) -> DataFrame:
    """``vat_group, n, t, g`` of the groups with several enterprises.

    ``g`` sums the group's distinct representative records, so one that two
    enterprises list counts once.
    """
    g = (records.where(F.col("rep_ref").isNotNull())
         .select("vat_group", "rep_ref", "rep_turnover").distinct()
         .groupBy("vat_group").agg(F.sum("rep_turnover").cast("bigint").alias("g")))
    return vat_group_stats(records).where(F.col("n") > 1).join(g, "vat_group", "left")


def enterprise_turnover_parts(records: DataFrame, groups: DataFrame) -> DataFrame:
    """Per enterprise with a line: every turnover component, payroll figures,
    and ``in_shared`` (whether it belongs to a shared group).

    ``records`` and ``groups`` come from :func:`group_records` and
    :func:`shared_groups`.
    """
    x = group_members(records).join(groups, "vat_group", "left")
    shared = F.col("n").isNotNull()
    ratio = F.try_divide(F.col("e"), F.col("t"))
    share = F.when(shared, F.round(F.col("g").cast("double") * ratio).cast("bigint"))
    parts = x.groupBy("ern").agg(
        F.max("e").alias("paye_empees"),
        F.max("paye_jobs").alias("paye_jobs"),
        F.sum(F.when(~shared, F.col("rep"))).cast("bigint").alias("cntd_turnover"),
        F.sum(share).cast("bigint").alias("app_turnover"),
        F.sum(F.when(~shared, F.col("own"))).cast("bigint").alias("std_turnover"),
        F.sum(F.when(shared, F.col("g"))).cast("bigint").alias("grp_turnover"),
        F.max(shared).alias("in_shared"),
    )
    total = (F.coalesce(F.col("std_turnover"), F.lit(0))
             + F.coalesce(F.col("cntd_turnover"), F.lit(0))
             + F.coalesce(F.col("app_turnover"), F.lit(0)))
    return parts.withColumn("ent_turnover", total.cast("bigint"))


def enterprise_turnover(parts: DataFrame) -> DataFrame:
    return parts.select("ern", "cntd_turnover", "app_turnover", "std_turnover",
                        "grp_turnover", "ent_turnover")


def contained_turnover(parts: DataFrame) -> DataFrame:
    return parts.select("ern", "cntd_turnover")


def standard_turnover(parts: DataFrame) -> DataFrame:
    return parts.select("ern", "std_turnover")


def apportioned_turnover(parts: DataFrame) -> DataFrame:
    return parts.select("ern", "app_turnover")


def group_turnover(parts: DataFrame) -> DataFrame:
    """Only enterprises belonging to at least one shared group."""
    return parts.where(F.col("in_shared")).select("ern", "grp_turnover")


def admin_measures(parts: DataFrame) -> DataFrame:
    """The seven enterprise measures, one row per enterprise with a line."""
    return parts.select("ern", "paye_empees", "paye_jobs", "cntd_turnover",
                        "app_turnover", "std_turnover", "grp_turnover",
                        "ent_turnover")
