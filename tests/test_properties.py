"""Properties that hold whatever the data: uniqueness, totals, shares, partitioning."""

import pytest
from pyspark.sql import functions as F

from bizregister.operators import turnover
from bizregister.plans import jobs
from bizregister.plans.period import PeriodPlan, RegisterInputs


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def test_each_ern_once_in_the_enterprise_table(spark, folder):
    ents = jobs.all_enterprises(spark, folder)
    assert ents.count() == ents.select("ern").distinct().count()


def test_total_is_the_sum_of_its_parts(spark, folder):
    m = jobs.admin_measures(spark, folder)
    parts = (F.coalesce("std_turnover", F.lit(0)) + F.coalesce("cntd_turnover", F.lit(0))
             + F.coalesce("app_turnover", F.lit(0)))
    assert m.where(F.col("ent_turnover") != parts).count() == 0
    assert m.where(F.col("ent_turnover").isNull()).count() == 0


def test_shares_add_up_to_the_group_turnover(spark, folder):
    plan = PeriodPlan(RegisterInputs(spark, folder), "201809", share=False)
    members = turnover.group_members(plan.group_records).join(
        turnover.shared_groups(plan.group_records), "vat_group")
    share = F.round(F.col("g").cast("double") * F.try_divide(F.col("e"), F.col("t")))
    groups = (members.where((F.col("n") > 1) & F.col("g").isNotNull() & (F.col("t") > 0))
              .groupBy("vat_group")
              .agg(F.sum(share).alias("shared"), F.max("g").alias("g"), F.max("n").alias("n"),
                   F.count(F.when(F.col("e").isNull(), 1)).alias("missing")))
    checked = groups.where(F.col("missing") == 0)
    assert checked.where(F.abs(F.col("shared") - F.col("g")) > F.col("n") / 2).count() == 0


@pytest.mark.parametrize("name", ["admin_measures", "all_enterprises", "period_change_set"])
def test_results_do_not_depend_on_partitioning(spark, data_root, name):
    folder = f"{data_root}/sf0.001"
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = sorted(map(tuple, getattr(jobs, name)(spark, folder).collect()), key=repr)
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = sorted(map(tuple, getattr(jobs, name)(spark, folder).collect()), key=repr)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert one == many
