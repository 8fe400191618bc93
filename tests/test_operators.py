"""Rules of the individual operators, on small hand-built rows."""

import os

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from bizregister import schemas
from bizregister.operators import turnover, units
from bizregister.operators.enterprises import assign_prn
from bizregister.sources.export import previous_period
from bizregister.sources.inputs import SchemaMismatch, read_paye, read_vat

LINE = "ern string, ubrn string, vatref string, vat_group string, turnover bigint, " \
       "record_type int, paye_empees bigint, paye_jobs bigint"


def _parts(spark, lines):
    df = spark.createDataFrame(lines, LINE)
    payroll = df.select("ern", "paye_empees", "paye_jobs").distinct()
    records = turnover.group_records(df.drop("paye_empees", "paye_jobs"), payroll)
    parts = turnover.enterprise_turnover_parts(records, turnover.shared_groups(records))
    return {r["ern"]: r.asDict() for r in parts.collect()}


def test_share_is_rounded_in_double_precision(spark):
    # 3036 * (145 / 264) is 1667.4999... in doubles, so the share is 1667.
    parts = _parts(spark, [
        ("E1", "1", "123456000000", "123456", 3036, 1, 145, 1),
        ("E2", "2", "123456000001", "123456", None, 3, 119, 1),
    ])
    assert parts["E1"]["app_turnover"] == 1667
    # 3036 * (119 / 264) is 1368.5000...02 in doubles: half rounds away from zero.
    assert parts["E2"]["app_turnover"] == 1369
    assert parts["E1"]["grp_turnover"] == parts["E2"]["grp_turnover"] == 3036
    assert parts["E1"]["cntd_turnover"] is None and parts["E1"]["std_turnover"] is None


def test_contained_and_standard_turnover(spark):
    parts = _parts(spark, [
        ("E1", "1", "111111000000", "111111", 100, 1, 5, 5),
        ("E1", "1", "111111000001", "111111", 20, 2, 5, 5),
        ("E1", "2", "111111000002", "111111", 7, 0, 5, 5),
        ("E1", "2", "111111000003", "111111", 999, 3, 5, 5),
    ])
    e1 = parts["E1"]
    assert (e1["cntd_turnover"], e1["std_turnover"], e1["app_turnover"]) == (100, 27, None)
    assert e1["ent_turnover"] == 127 and e1["grp_turnover"] is None


def test_shared_group_without_or_with_two_representatives(spark):
    parts = _parts(spark, [
        # No representative: members share nothing, own turnover is discarded.
        ("E1", "1", "222222000000", "222222", 50, 0, 1, 1),
        ("E2", "2", "222222000001", "222222", 60, 3, 1, 1),
        # Two representatives, one listed by both enterprises: G = 300 + 100.
        ("E1", "1", "333333000000", "333333", 300, 1, 1, 1),
        ("E2", "2", "333333000000", "333333", 300, 1, 1, 1),
        ("E2", "2", "333333000001", "333333", 100, 1, 1, 1),
    ])
    assert parts["E1"]["grp_turnover"] == 400 and parts["E2"]["grp_turnover"] == 400
    assert parts["E1"]["app_turnover"] == 200 and parts["E2"]["app_turnover"] == 200
    assert parts["E1"]["std_turnover"] is None
    assert parts["E1"]["ent_turnover"] == 200


def test_group_with_no_employees_shares_nothing(spark):
    parts = _parts(spark, [
        ("E1", "1", "444444000000", "444444", 500, 1, 0, 0),
        ("E2", "2", "444444000001", "444444", None, 3, 0, 0),
    ])
    assert parts["E1"]["app_turnover"] is None and parts["E1"]["ent_turnover"] == 0
    assert parts["E1"]["grp_turnover"] == 500


def test_sequential_ids_cover_the_range_once(spark):
    df = spark.range(1000).select(F.format_string("U%05d", "id").alias("ubrn"))
    out = units.assign_sequential_ids(df, last=41, buckets=7).collect()
    assert sorted(r["seq"] for r in out) == list(range(42, 1042))
    assert len({r["ubrn"] for r in out}) == 1000
    assert all(r["id"] == "11" + str(r["seq"]).zfill(7) for r in out)


def test_sequential_ids_fail_past_the_range(spark):
    df = spark.range(5).select(F.col("id").cast("string").alias("ubrn"))
    with pytest.raises(units.SequenceExhausted):
        units.assign_sequential_ids(df, last=9_999_996)


def test_prn_is_repeatable_and_spread(spark):
    births = spark.range(20000).select(F.col("id").cast("string").alias("ubrn"))
    first = {r["ubrn"]: r["prn"] for r in assign_prn(births).collect()}
    again = {r["ubrn"]: r["prn"] for r in assign_prn(births).collect()}
    assert first == again
    assert all(p.startswith("0.") and len(p) == 11 and p != "0.000000000" for p in first.values())
    below = sum(p < "0.1" for p in first.values()) / len(first)
    assert 0.08 < below < 0.12


def test_quarantine_sets_aside_conflicting_ids(spark):
    base = dict(BusinessName="X", UPRN=None, Address1=None, Address2=None, Address3=None,
                Address4=None, Address5=None, PostCode=None, IndustryCode=None,
                LegalStatus="1", TradingStatus=None, Turnover=None, EmploymentBands=None,
                CompanyNo=None, PayeRefs=["P1"], VatRefs=None)
    rows = [Row(id=1, **base), Row(id=1, **base),
            Row(id=2, **base), Row(id=2, **{**base, "PayeRefs": ["P1", "P2"]}),
            Row(id=2, **base), Row(id=3, **{**base, "LegalStatus": None})]
    bi = spark.createDataFrame(rows, schemas.BUSINESS_INDEX)
    summary = [r.asDict() for r in units.quarantine_summary(bi).collect()]
    assert summary == [{"id": 2, "rows": 3, "variants": 2}]
    assert sorted(r["ubrn"] for r in units.clean_units(bi).collect()) == ["1", "3"]


def test_unit_average_uses_reported_quarters(spark):
    from bizregister.operators.payroll import paye_summary

    matched = spark.createDataFrame(
        [("E", "1", 1, None, 2, None), ("E", "1", 0, None, None, None),
         ("E", "2", None, None, None, None)],
        "ern string, ubrn string, mar_jobs int, june_jobs int, sept_jobs int, dec_jobs int")
    # Unit 1 reports two quarters (1 and 2): average 1.5; unit 2 reports none.
    row = paye_summary(matched).collect()[0]
    assert (row["paye_empees"], row["paye_jobs"]) == (1, None)


def test_previous_period():
    assert previous_period("201809") == "201808"
    assert previous_period("201901") == "201812"
    with pytest.raises(ValueError):
        previous_period("201813")


def test_reader_rejects_wrong_types(spark, scratch_dir):
    path = f"{scratch_dir}/paye.parquet"
    spark.createDataFrame([("P1", "3", 1, 1, 1)],
                          "payeref string, mar_jobs string, june_jobs int, sept_jobs int, "
                          "dec_jobs int").write.parquet(path)
    with pytest.raises(SchemaMismatch):
        read_paye(spark, path)


def test_csv_payroll_binds_by_header_and_rejects_reordered_columns(spark, scratch_dir):
    def write(name, header):
        folder = os.path.join(scratch_dir, name)
        os.makedirs(folder)
        with open(os.path.join(folder, "part.csv"), "w") as f:
            f.write(header + "\n0123A,1,,0,4\n")
        return folder

    good = write("good", "payeref,mar_jobs,june_jobs,sept_jobs,dec_jobs")
    bad = write("bad", "payeref,june_jobs,mar_jobs,sept_jobs,dec_jobs")
    rows = read_paye(spark, good, fmt="csv").collect()
    assert [tuple(r) for r in rows] == [("0123A", 1, None, 0, 4)]
    with pytest.raises(Exception):
        read_paye(spark, bad, fmt="csv").collect()


def test_csv_vat_keeps_leading_zeros(spark, scratch_dir):
    path = f"{scratch_dir}/vat.csv"
    with open(path, "w") as f:
        f.write("vatref,turnover,record_type\n12345000000,10,1\n")
    row = read_vat(spark, path, fmt="csv").collect()[0]
    assert (row["vatref"], row["vat_group"]) == ("012345000000", "012345")


def test_measure_cells_can_name_employees_as_units_do(spark):
    from bizregister.operators.reshape import unpivot_measures

    m = spark.createDataFrame([("123", 7, None, 1, None, None, None, 1)],
                              "ern string, paye_empees bigint, paye_jobs bigint, "
                              "cntd_turnover bigint, app_turnover bigint, std_turnover bigint, "
                              "grp_turnover bigint, ent_turnover bigint")
    plain = {(r["key"], r["attribute"], r["value"]) for r in unpivot_measures(m).collect()}
    named = {(r["key"], r["attribute"], r["value"])
             for r in unpivot_measures(m, employees_attribute=True).collect()}
    assert plain == {("321", "paye_empees", "7"), ("321", "cntd_turnover", "1"),
                     ("321", "ent_turnover", "1")}
    assert named == {("321", "employees", "7"), ("321", "cntd_turnover", "1"),
                     ("321", "ent_turnover", "1")}


def test_units_link_only_by_exact_ubrn(spark):
    unit_rows = spark.createDataFrame([(123, "123"), (456, "456")], "id bigint, ubrn string")
    links = spark.createDataFrame([("0123", "E1"), ("456", "E2"), ("ABC", "E3")],
                                  "ubrn string, ern string")
    got = {r["ubrn"]: (r["ern"], r["linked"])
           for r in units.attach_enterprises(unit_rows, links, "201809").collect()}
    assert got["456"] == ("E2", True)
    assert got["123"][1] is False and got["123"][0].startswith("N")
