"""Hand-derived results for six legal units, in two register scenarios.

The units, payroll and VAT rows below are made up for the test; the
expected figures were worked out by hand from the measure rules.
"""

import datetime as dt
import hashlib

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from bizregister import schemas
from bizregister.plans import jobs
from bizregister.plans.period import MissingPayeReferences, RegisterInputs, run_period

# name, ubrn, legal status, payroll returns, VAT records (turnover, type)
UNITS = [
    ("p", 300000001001, "2", {"QX101": (10, 12, 14, 16)}, {410000000001: (900, 0)}),
    ("q", 300000001002, "3", {"QX102": (3, None, 5, 4), "QX103": (None, 2, None, None)},
     {420000000007: (1200, 1)}),
    ("r", 300000001003, "1", {"QX104": (20, 22, None, 24)},
     {430000000001: (5000, 1), 430000000002: (70, 0)}),
    ("s", 300000001004, "4", {"QX105": (7, 7, 7, 6)}, {430000000003: (410, 3)}),
    ("t", 300000001005, "2", {"QX106": (1, 2, 2, 2)}, {420000000008: (333, 2)}),
    ("u", 300000001006, "3", {"QX107": (2, 2, 2, 2)}, {440000000001: (650, 2)}),
]
UBRN = {name: str(ubrn) for name, ubrn, *_ in UNITS}
LOAD_TIME = dt.datetime(2018, 8, 1, 2, 0)


def _write_inputs(spark, folder, links):
    bi = [Row(id=ubrn, BusinessName=f"UNIT {name.upper()}", UPRN=None, Address1="1 HIGH ST",
              Address2=None, Address3=None, Address4=None, Address5=None, PostCode="QA1 1AA",
              IndustryCode="12345", LegalStatus=status, TradingStatus="A", Turnover="A",
              EmploymentBands="A", CompanyNo=None, PayeRefs=list(paye), VatRefs=list(vat))
          for name, ubrn, status, paye, vat in UNITS]
    paye_rows = [(ref, *q) for _, _, _, paye, _ in UNITS for ref, q in paye.items()]
    vat_rows = [(str(ref), t, k) for *_, vat in UNITS for ref, (t, k) in vat.items()]
    link_rows = [("201808", f"LEU~{UBRN[u]}", "l", "p_ENT", ern, LOAD_TIME)
                 for u, ern in links.items()]
    spark.createDataFrame(bi, schemas.BUSINESS_INDEX).write.parquet(f"{folder}/business_index.parquet")
    spark.createDataFrame(paye_rows, schemas.PAYE).write.parquet(f"{folder}/paye_returns.parquet")
    spark.createDataFrame(vat_rows, schemas.VAT).write.parquet(f"{folder}/vat_returns.parquet")
    spark.createDataFrame(link_rows, schemas.CELLS).write.parquet(f"{folder}/link_cells.parquet")
    for t in ("enterprise_cells", "local_unit_cells", "reporting_unit_cells"):
        spark.createDataFrame([], schemas.CELLS).write.parquet(f"{folder}/{t}.parquet")
    for t in ("postcode_regions", "outward_regions"):
        spark.createDataFrame([], schemas.REGION_LOOKUP).write.parquet(f"{folder}/{t}.parquet")


def _new_ern(ubrn):
    return "N" + hashlib.md5(f"ern:201809:{ubrn}".encode()).hexdigest()[:17]


def _measures(spark, folder):
    cols = ["paye_empees", "paye_jobs", "cntd_turnover", "app_turnover",
            "std_turnover", "grp_turnover", "ent_turnover"]
    return {r["ern"]: tuple(r[c] for c in cols)
            for r in jobs.admin_measures(spark, folder).collect()}


def test_grouped_units(spark, scratch_dir):
    groups = {"p": "E1", "q": "E2", "t": "E2", "r": "E3", "s": "E4", "u": "E4"}
    _write_inputs(spark, scratch_dir, groups)
    got = _measures(spark, scratch_dir)
    assert got == {
        "E1": (13, 16, None, None, 900, None, 900),
        "E2": (5, 6, 1200, None, 333, None, 1533),
        # 22 and 8 of 30 employees share 5000; the type 0 record of a shared group counts for nobody.
        "E3": (22, 24, None, 3667, None, 5000, 3667),
        "E4": (8, 8, None, 1333, 650, 5000, 1983),
    }


def test_empty_register(spark, scratch_dir):
    _write_inputs(spark, scratch_dir, {})
    expected = {
        "p": (13, 16, None, None, 900, None, 900, 1, 14),
        "q": (3, 4, None, 900, None, 1200, 900, 2, 5),
        "r": (22, 24, None, 3929, None, 5000, 3929, 0, 22),
        "s": (6, 6, None, 1071, None, 5000, 1071, 0, 6),
        "t": (1, 2, None, 300, None, 1200, 300, 1, 2),
        "u": (2, 2, None, None, 650, None, 650, 2, 4),
    }
    cols = ["paye_empees", "paye_jobs", "cntd_turnover", "app_turnover", "std_turnover",
            "grp_turnover", "ent_turnover", "working_props", "employment"]
    rows = {r["ern"]: r for r in jobs.all_enterprises(spark, scratch_dir).collect()}
    assert len(rows) == len(UNITS)
    for unit, figures in expected.items():
        row = rows[_new_ern(UBRN[unit])]
        assert tuple(row[c] for c in cols) == figures, unit
        assert row["region"] == ""
        assert row["prn"].startswith("0.") and len(row["prn"]) == 11


@pytest.mark.parametrize("on_missing", ["fail", "continue"])
def test_run_period_on_unknown_paye(spark, scratch_dir, on_missing):
    _write_inputs(spark, scratch_dir, {})
    # One more payroll reference that no return carries, made up for the test.
    bi = spark.read.parquet(f"{scratch_dir}/business_index.parquet")
    extra = bi.limit(1).withColumn("id", F.lit(100000000001)).withColumn(
        "PayeRefs", F.array(F.lit("0000X")))
    extra.write.mode("append").parquet(f"{scratch_dir}/business_index.parquet")
    inputs = RegisterInputs(spark, scratch_dir)
    root = f"{scratch_dir}/register"
    if on_missing == "fail":
        with pytest.raises(MissingPayeReferences):
            run_period(spark, inputs, "201809", root)
        return
    first = sorted(map(tuple, run_period(spark, inputs, "201809", root,
                                         on_missing_paye="continue").collect()))
    again = sorted(map(tuple, run_period(spark, inputs, "201809", root,
                                         on_missing_paye="continue").collect()))
    assert first == again and len(first) > 0


def test_birth_links_keep_the_enterprise_ids_of_the_next_period(spark, scratch_dir):
    _write_inputs(spark, scratch_dir, {"p": "E1"})
    links = jobs.birth_links(spark, scratch_dir).select(F.lit("201809").alias("period"), "*", F.lit(LOAD_TIME).alias("ts"))
    links.write.mode("append").parquet(f"{scratch_dir}/link_cells.parquet")
    erns = {r["ubrn"]: r["ern"] for r in jobs.link_units(spark, scratch_dir, "201810").collect()}
    assert erns == {UBRN[u]: "E1" if u == "p" else _new_ern(UBRN[u]) for u in UBRN}
