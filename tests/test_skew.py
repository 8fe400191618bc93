"""Results stay exact when one enterprise and one VAT group hold a third of all rows.

All rows are made up for the test.
"""

import datetime as dt
import random
import time

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from bizregister import schemas
from bizregister.operators import turnover
from bizregister.plans import jobs
from bizregister.plans.reference_sql import BY_QUERY
from compare import compare

UNITS = 900
HOT_ERN = "1100000001"
LOAD = dt.datetime(2018, 8, 1, 2, 0)


@pytest.fixture(scope="module")
def skewed(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("skewed"))
    rng = random.Random(11)
    bi, paye, vat, links, ents = [], [], [], [], []
    for i in range(UNITS):
        ubrn = 100000000000 + i
        hot = i % 3 == 0
        ern = HOT_ERN if hot else f"12{i // 4:08d}"
        prefix = "955555" if hot else f"{300000 + i // 2:06d}"
        vatref = int(f"{prefix}{i % 1000000:06d}")
        payerefs = [f"P{i:05d}", f"P{i:05d}"] if i % 7 == 0 else [f"P{i:05d}"]
        bi.append(Row(id=ubrn, BusinessName=f"UNIT {i}", UPRN=None, Address1=None,
                      Address2=None, Address3=None, Address4=None, Address5=None,
                      PostCode="QE1 4ZZ" if hot else f"Q{i % 9} {i % 5}AA", IndustryCode="12345",
                      LegalStatus=str(1 + i % 4), TradingStatus="A", Turnover="A",
                      EmploymentBands="A", CompanyNo=None, PayeRefs=payerefs, VatRefs=[vatref]))
        quarters = [rng.choice([None, 0, rng.randint(1, 50)]) for _ in range(4)]
        paye.append((f"P{i:05d}", *quarters))
        record_type = 1 if i % 5 == 0 else rng.choice([0, 2, 3])
        vat.append((str(vatref), rng.choice([None, rng.randint(0, 100000)]), record_type))
        if i % 10 != 9:
            links.append(("201808", f"LEU~{ubrn}", "l", "p_ENT", ern, LOAD))
    for ern in sorted({r[4] for r in links}):
        ents.append(("201808", ern[::-1], "d", "ern", ern, LOAD))
        ents.append(("201808", ern[::-1], "d", "postcode", "QE1 4ZZ", LOAD))
    spark.createDataFrame(bi, schemas.BUSINESS_INDEX).write.parquet(f"{folder}/business_index.parquet")
    spark.createDataFrame(paye, schemas.PAYE).write.parquet(f"{folder}/paye_returns.parquet")
    spark.createDataFrame(vat, schemas.VAT).write.parquet(f"{folder}/vat_returns.parquet")
    spark.createDataFrame(links, schemas.CELLS).write.parquet(f"{folder}/link_cells.parquet")
    spark.createDataFrame(ents, schemas.CELLS).write.parquet(f"{folder}/enterprise_cells.parquet")
    for t in ("local_unit_cells", "reporting_unit_cells"):
        spark.createDataFrame([], schemas.CELLS).write.parquet(f"{folder}/{t}.parquet")
    spark.createDataFrame([("QE1 4ZZ", "R01")], schemas.REGION_LOOKUP).write.parquet(
        f"{folder}/postcode_regions.parquet")
    spark.createDataFrame([("Q1", "R02")], schemas.REGION_LOOKUP).write.parquet(
        f"{folder}/outward_regions.parquet")
    spark.createDataFrame([], schemas.CHANGES).write.parquet(f"{folder}/register_changes.parquet")
    return folder


@pytest.mark.parametrize("name", ["paye_summary", "vat_group_stats", "enterprise_turnover",
                                  "admin_measures", "all_enterprises", "hierarchy_counts",
                                  "legal_unit_links", "unpivot_enterprises"])
def test_skewed_inputs_give_exact_results(spark, skewed, name):
    extra, missing = compare(getattr(jobs, name)(spark, skewed), BY_QUERY[name], skewed)
    assert not extra and not missing, (list(extra)[:3], list(missing)[:3])


def test_the_hot_enterprise_is_one_row(spark, skewed):
    rows = jobs.admin_measures(spark, skewed).where(f"ern = '{HOT_ERN}'").collect()
    assert len(rows) == 1 and rows[0]["paye_empees"] is not None


def test_a_group_of_many_enterprises_takes_linear_work(spark):
    n = 20_000
    each = spark.range(n).select(F.col("id").cast("string").alias("ern"))
    matched = each.select(F.lit("955555").alias("vat_group"), "ern", F.concat(F.lit("955555"), F.lpad("ern", 6, "0")).alias("vatref"),
                          F.lit(10).cast("long").alias("turnover"), F.lit(1).alias("record_type"))
    payroll = each.select("ern", F.lit(2).cast("long").alias("paye_empees"), F.lit(3).cast("long").alias("paye_jobs"))
    records = turnover.group_records(matched, payroll)
    started = time.monotonic()
    rows = turnover.enterprise_turnover_parts(records, turnover.shared_groups(records)).groupBy(
        "grp_turnover", "app_turnover").count().collect()
    assert [tuple(r) for r in rows] == [(10 * n, 10, n)]
    assert time.monotonic() - started < 60
