"""The register's other tables, statistics and samples: small worked cases and laws."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from bizregister.operators import changes, links
from bizregister.operators.statistics import business_demography, survey_sample
from bizregister.operators.sub_units import new_sub_units, refresh_local_units
from bizregister.plans import jobs
from bizregister.plans.period import PeriodPlan, RegisterInputs, publish_register
from bizregister.sources import cells as cell_source


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(data_root, request):
    return f"{data_root}/{request.param}"


def _rows(df):
    return sorted(tuple(map(str, r)) for r in df.collect())


def test_next_period_reads_the_published_register(spark, folder, scratch_dir):
    first = publish_register(spark, RegisterInputs(spark, folder), "201809", scratch_dir, "continue")
    cells = _rows(first)
    assert {c[0] for c in cells} == {"enterprise", "legal_unit", "local_unit", "reporting_unit", "links"}
    assert len({c[:4] for c in cells}) == len(cells)

    before = PeriodPlan(RegisterInputs(spark, folder), "201809", share=False)
    after = PeriodPlan(RegisterInputs(spark, folder, register=f"{scratch_dir}/register"), "201810", share=False)
    assert _rows(after.units_with_ern.select("ubrn", "ern")) == _rows(before.units_with_ern.select("ubrn", "ern"))
    assert after.birth_units.count() == 0 < before.birth_units.count()
    prns = lambda plan: _rows(plan.legal_units.select("ubrn", "prn"))
    assert prns(after) == prns(before)

    again = publish_register(spark, RegisterInputs(spark, folder), "201809", scratch_dir, "continue")
    assert _rows(again) == cells


def test_register_tables_share_the_written_enterprises(spark, data_root):
    plan = PeriodPlan(RegisterInputs(spark, f"{data_root}/sf0.001"), "201809")
    assert plan.register.columns[0] == "register_table"
    for frame, table in ((plan.enterprises, "/enterprises-"), (plan.born, "/born-")):
        assert frame.inputFiles() and all(table in file for file in frame.inputFiles())


def test_link_change_set_gives_the_new_links(spark, folder):
    plan = PeriodPlan(RegisterInputs(spark, folder), "201809")
    old = cell_source.current_cells(plan.inputs.link_cells, "201808")
    new = (links.legal_unit_links(plan.units_with_ern).groupBy("row_key", "family", "qualifier")
           .agg(F.min("value").alias("value")))
    change_set = plan.link_changes
    deleted = change_set.where("op = 'delete_record'")
    assert deleted.count() == deleted.distinct().count() > 0
    events = change_set.select(F.col("key").alias("row_key"), "family", F.col("attribute").alias("qualifier"),
                               "value", "op", F.lit(dt.datetime(2018, 9, 1)).alias("ts"))
    other = old.where("not (row_key rlike '^(LEU|CH|VAT|PAYE)~' or (row_key like 'ENT~%' and value = 'LEU'))")
    assert _rows(changes.apply_changes(old, events)) == _rows(new.unionByName(other.drop("ts")))


def test_every_clean_unit_is_a_legal_unit(spark, folder):
    units = {r.ubrn: r for r in jobs.all_legal_units(spark, folder).collect()}
    clean = PeriodPlan(RegisterInputs(spark, folder), "201809", share=False).units
    assert sorted(units) == sorted(r.ubrn for r in clean.select("ubrn").collect())
    born = jobs.new_legal_units(spark, folder).drop("prn", "trading_style", "birth_date", "death_date", "death_code")
    for row in born.collect():
        assert row.asDict().items() <= units[row.ubrn].asDict().items()
    assert all(r.prn and r.birth_date is not None for r in units.values())


def test_demography_totals_are_the_sums_of_their_parts(spark, folder):
    rows = jobs.business_demography(spark, folder).collect()
    figures = lambda rs: [sum(r[i] for r in rs) for i in range(2, 7)]
    whole = [r for r in rows if r.region is None and r.division is None]
    assert len(whole) == 1 and len({(r.region, r.division) for r in rows}) == len(rows)
    for part in ([r for r in rows if r.region is None and r.division is not None],
                 [r for r in rows if r.region is not None and r.division is None],
                 [r for r in rows if r.region is not None and r.division is not None]):
        assert figures(part) == figures(whole)
    assert sum(figures(whole)[:3]) == jobs.all_enterprises(spark, folder).count()
    assert whole[0].deaths == jobs.retract_records(spark, folder).count()


def test_demography_of_five_enterprises(spark):
    schema = "ern string, region string, sic07 string, employment long, ent_turnover long"
    stored = spark.createDataFrame(
        [("a", "N", " 4711", 5, 100), ("b", "N", "4712", None, None), ("c", None, None, 7, 70), ("d", "N", "47", 9, 90)], schema)
    born = spark.createDataFrame([("e", "S", "01", 1, 10)], schema)
    linked = spark.createDataFrame([("a",), ("a",), ("b",), ("c",), ("e",)], "ern string")
    got = {tuple(r)[:2]: tuple(r)[2:] for r in business_demography(stored, born, linked).collect()}
    assert got == {
        ("N", "47"): (0, 1, 2, 5, 100), ("", ""): (0, 0, 1, 7, 70), ("S", "01"): (1, 0, 0, 1, 10),
        ("N", None): (0, 1, 2, 5, 100), ("", None): (0, 0, 1, 7, 70), ("S", None): (1, 0, 0, 1, 10),
        (None, "47"): (0, 1, 2, 5, 100), (None, ""): (0, 0, 1, 7, 70), (None, "01"): (1, 0, 0, 1, 10),
        (None, None): (1, 1, 3, 13, 180)}


def test_sample_starts_at_the_given_number_and_wraps(spark):
    rows = [("a", "0.7", "47110"), ("b", "0.50", "47"), ("c", "0.5", " 47"), ("d", "0.499", "47"), ("e", "0.1", "47"),
            ("f", "0", "47"), ("g", "0.000", "47"), ("h", "1.5", "47"), ("i", None, "47"), ("j", "0.9", None)]
    frame = spark.createDataFrame(rows, "ern string, prn string, sic07 string")
    got = {r.ern: (r.division, r.position, r.weight) for r in survey_sample(frame, 4).collect()}
    assert got == {"b": ("47", 1, 1.25), "c": ("47", 2, 1.25), "a": ("47", 3, 1.25), "e": ("47", 4, 1.25), "j": ("", 1, 1.0)}
    smaller = {r.ern for r in survey_sample(frame, 2).collect()}
    assert smaller == {"b", "c", "j"}


def test_local_units_take_figures_and_region_anew(spark):
    names = ["row_key", "luref", "prn", "rurn", "ruref", "name", "entref", "trading_style", *(f"address{i}" for i in range(1, 6)),
             "postcode", "sic07", "region", "employees", "employment", "ern", "lurn"]
    row = lambda key, postcode: (key, *[None] * 12, postcode, None, "OLD", "1", "2", "x", "y")
    stored = spark.createDataFrame([row("21~L1", "AB1 2CD"), row("21~L2", "AB1 9ZZ"), row("99~L3", None)],
                                   ", ".join(f"{n} string" for n in names))
    sizes = spark.createDataFrame([("12", 30, None)], "ern string, paye_empees long, employment long")
    lookup = lambda *rows: spark.createDataFrame(list(rows), "code string, region string")
    got = refresh_local_units(stored, sizes, lookup(("AB1 2CD", "FULL")), lookup(("AB1", "OUTWARD"))).collect()
    assert {(r.ern, r.lurn, r.region, r.employees, r.employment) for r in got} == {
        ("12", "L1", "FULL", "30", None), ("12", "L2", "OUTWARD", "30", None), ("99", "L3", "", None, None)}


def test_new_enterprises_get_two_units(spark, folder):
    plan = PeriodPlan(RegisterInputs(spark, folder), "201809")
    units = new_sub_units(plan.born, "201809").collect()
    by_type = {t: {r.ern: r for r in units if r.unit_type == t} for t in ("REU", "LOU")}
    assert by_type["REU"].keys() == by_type["LOU"].keys() and len(units) == plan.born.count() * 2
    for ern, unit in by_type["REU"].items():
        local = by_type["LOU"][ern]
        assert unit.lurn is None and unit.rurn == local.rurn != local.lurn and unit.prn != local.prn
        assert local.legal_status is None and local.turnover is None
