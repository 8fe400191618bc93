"""Correcting a period gives what a whole new run with the late returns would give."""

import pytest
from pyspark.sql import functions as F

from bizregister.plans.correction import EXPORT, correct_period, keep_results
from bizregister.plans.period import RegisterInputs, run_period
from bizregister.sources.export import read_published


def cells(df):
    return {(r.key, r.attribute): r.value for r in df.collect()}


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_correction_equals_a_new_run(spark, data_root, scratch_dir, dataset):
    folder = f"{data_root}/{dataset}"
    run = lambda inputs, root, **more: run_period(spark, inputs, "201809", root, on_missing_paye="continue", **more)
    before = cells(run(RegisterInputs(spark, folder), f"{scratch_dir}/a", keep=keep_results))
    # Every fifth reference gets a late December figure, and some other returns arrive once more as they were.
    returns = RegisterInputs(spark, folder).paye
    part = F.crc32(F.col("payeref").cast("binary")) % 5
    late = returns.where(part < 2).withColumn("dec_jobs", F.when(part == 0, F.coalesce("dec_jobs", F.lit(0)) + 7)
                                              .otherwise(F.col("dec_jobs")))
    whole = RegisterInputs(spark, folder)
    whole.__dict__["paye"] = returns.where(part >= 2).unionByName(late)
    after = cells(run(whole, f"{scratch_dir}/b"))

    changes = correct_period(spark, f"{scratch_dir}/a", "201809", late).collect()
    want = {(k, a, after.get((k, a)), "put" if (k, a) in after else "delete_attribute")
            for k, a in before.keys() | after.keys() if before.get((k, a)) != after.get((k, a))}
    assert want and len(changes) == len(want)
    assert {(c.key, c.attribute, c.value, c.op) for c in changes} == want and {c.family for c in changes} == {"d"}
    published = read_published(spark, f"{scratch_dir}/a/enterprise_export", EXPORT)
    assert cells(published) == after
    assert correct_period(spark, f"{scratch_dir}/a", "201809", late).isEmpty()  # delivered again

    # The original returns take the period back to where it was.
    correct_period(spark, f"{scratch_dir}/a", "201809", returns.where(part < 2))
    assert cells(read_published(spark, f"{scratch_dir}/a/enterprise_export", EXPORT)) == before


def test_nothing_kept(spark, scratch_dir):
    with pytest.raises(LookupError):
        correct_period(spark, scratch_dir, "201809", spark.createDataFrame([], "payeref string"))
