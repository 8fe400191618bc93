"""Enterprise groups: enterprises tied together by shared VAT groups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bizregister.session import shared_table


def tied_enterprises(members: DataFrame) -> DataFrame:
    """``ern, group_ern``: the smallest ern that shared VAT groups lead to, directly or through others.

    ``members`` has ``ern, vat_group``. Each pass gives every enterprise the
    smallest ern known in any of its VAT groups, and then the one known to that
    enterprise, so that long chains shorten by half. A pass joins through the
    VAT groups and never pairs their members. It is written as a table.
    """
    members = shared_table(members.select("ern", "vat_group").distinct(), "vat-members")
    labels = shared_table(members.groupBy("ern").agg(F.min("ern").alias("group_ern")), "group-labels")
    while True:
        smallest = members.join(labels, "ern").groupBy("vat_group").agg(F.min("group_ern").alias("_smallest"))
        reached = (members.join(smallest, "vat_group").groupBy("ern").agg(F.min("_smallest").alias("_reached")))
        ahead = labels.select(F.col("ern").alias("_reached"), F.col("group_ern").alias("_ahead"))
        moved = shared_table(
            labels.join(reached, "ern").join(ahead, "_reached", "left")
            .select("ern", F.least("_reached", "_ahead").alias("group_ern"),
                    (F.least("_reached", "_ahead") != F.col("group_ern")).alias("_moved")), "group-labels")
        labels = moved.drop("_moved")
        if moved.where("_moved").isEmpty():
            return labels


def enterprise_groups(erns: DataFrame, tied: DataFrame, measures: DataFrame) -> DataFrame:
    """One row per ern with its group's smallest ern, number of enterprises, employees and turnover."""
    rows = (erns.select("ern").distinct().join(tied, "ern", "left").join(measures, "ern", "left")
            .select("ern", F.coalesce("group_ern", "ern").alias("group_ern"), "paye_empees", "ent_turnover"))
    rows = shared_table(rows, "grouped-enterprises")
    total = lambda c: F.sum(F.coalesce(F.col(c), F.lit(0))).cast("bigint")
    sizes = rows.groupBy("group_ern").agg(F.count("*").alias("enterprises"), total("paye_empees").alias("employees"),
                                          total("ent_turnover").alias("turnover"))
    return rows.select("ern", "group_ern").join(sizes, "group_ern").select(
        "ern", "group_ern", "enterprises", "employees", "turnover")
