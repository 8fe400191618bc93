"""Small cases worked out by hand for operators that the other tests only compare with SQL."""

import datetime as dt

import pytest

from bizregister import schemas
from bizregister.operators import changes, enterprises, links, payroll, reshape, units
from bizregister.operators.geography import region_lookup_conflicts
from bizregister.sources import cells as cell_source
from bizregister.sources import inputs

CELL = "row_key string, family string, qualifier string, value string"
OLD, NEW = dt.datetime(2018, 8, 1), dt.datetime(2018, 8, 2)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def stored(spark, records, period="201808"):
    """Versioned cells from {row key: {qualifier: value}}."""
    return spark.createDataFrame([(period, key, "d", q, v, OLD) for key, record in records.items() for q, v in record.items()],
                                 schemas.CELLS)


def link_cells(spark, *cells):
    return spark.createDataFrame([(k, "l", q, v) for k, q, v in cells], CELL)


@pytest.fixture()
def unit(spark):
    values = dict(id=7, BusinessName="ACME", UPRN=5, Address1=None, Address2="A2", Address3=None, Address4=None, Address5=None,
                  PostCode=None, IndustryCode=" ", LegalStatus="2", TradingStatus="A", Turnover="B", EmploymentBands="C",
                  CompanyNo="00000001", PayeRefs=["P1", "", None, "P1"], VatRefs=[12345, None])
    return spark.createDataFrame([tuple(values[f] for f in schemas.BUSINESS_INDEX.fieldNames())], schemas.BUSINESS_INDEX)


def test_links_of_departed_units_are_retracted(spark):
    # Unit 1 is still delivered, unit 2 has left.
    current = link_cells(
        spark, ("LEU~1", "p_ENT", "E1"), ("LEU~1", "c_V1", "VAT"), ("VAT~V1", "p_LEU", "1"),
        ("LEU~2", "p_ENT", "E1"), ("LEU~2", "c_V2", "VAT"), ("LEU~2", "c_P2", "PAYE"), ("LEU~2", "c_9", "CH"),
        ("VAT~V2", "p_LEU", "2"), ("PAYE~P2", "p_LEU", "2"), ("CH~9", "p_LEU", "2"),
        ("ENT~E1", "c_1", "LEU"), ("ENT~E1", "c_2", "LEU"), ("LOU~2", "p_ENT", "E1"))
    departed = changes.departed_units(current, spark.createDataFrame([("1",), ("1",), ("3",)], "ubrn string"))
    assert rows(departed) == [("2",)]
    assert rows(changes.retract_links(current, departed)) == sorted([
        ("LEU~2", "l", "c_V2", "delete_attribute"), ("LEU~2", "l", "c_P2", "delete_attribute"),
        ("LEU~2", "l", "c_9", "delete_attribute"), ("VAT~V2", "l", None, "delete_record"),
        ("PAYE~P2", "l", None, "delete_record"), ("CH~9", "l", None, "delete_record")], key=str)


def test_links_without_their_reverse_are_found(spark):
    whole = [("LEU~1", "p_ENT", "E1"), ("ENT~E1", "c_1", "LEU"), ("LEU~1", "c_V1", "VAT"), ("VAT~V1", "p_LEU", "1")]
    assert rows(links.link_consistency(link_cells(spark, *whole))) == []
    for i, gone in enumerate(whole):
        left = [c for j, c in enumerate(whole) if j != i]
        partner = whole[i ^ 1]
        assert rows(links.link_consistency(link_cells(spark, *left))) == [partner], gone
    wrong = [("LEU~1", "p_ENT", "E2"), ("ENT~E1", "c_1", "LEU")]
    assert rows(links.link_consistency(link_cells(spark, *wrong))) == sorted(wrong)


def test_index_rows_become_register_units(unit):
    text = inputs.stringify_table(unit).first()
    assert (text.id, text.UPRN, text.Address1, text.VatRefs) == ("7", "5", None, ["12345", None])
    loaded = inputs.read_business_index(unit)
    first = loaded.first()
    assert (first.ern, first.ubrn, first.address1, first.postcode, first.uprn) == (None, "7", "", "XZ9 9XX", "5")
    assert first.industry_code == " " and first.payerefs == ["P1", "", None, "P1"]
    fitted = inputs.conform_table(loaded).first()
    assert (fitted.industry_code, fitted.payerefs, fitted.vatrefs) == (None, ["P1", "P1"], ["12345"])


def test_references_are_listed_with_their_place(unit):
    assert rows(units.explode_references(units.clean_units(unit))) == [
        ("7", "PAYE", 1, "P1", None), ("7", "PAYE", 4, "P1", None), ("7", "VAT", 1, "000000012345", "000000")]
    bare = unit.withColumn("PayeRefs", units.F.lit(None).cast("array<string>"))
    assert ("7", "PAYE", None, None, None) in rows(units.explode_references(units.clean_units(bare)))


def test_region_lookups_from_csv_and_tables(spark, scratch_dir):
    for name, line in (("full", "QA1 1AA,R01"), ("outward", "QA1,")):
        with open(f"{scratch_dir}/{name}.csv", "w") as f:
            f.write(f"pcds,rgn\n{line}\n")
    want = [("full", "QA1 1AA", "R01"), ("outward", "QA1", None)]
    assert rows(inputs.read_region_lookups_csv(spark, f"{scratch_dir}/full.csv", f"{scratch_dir}/outward.csv")) == want
    spark.createDataFrame([("QA1 1AA", "R01")], "postcode string, gor string").createOrReplaceTempView("full_codes")
    spark.createDataFrame([("QA1", None)], "postcodeout string, gor string").createOrReplaceTempView("outward_codes")
    assert rows(inputs.read_region_lookups_table(spark, "full_codes", "outward_codes")) == want
    conflicts = spark.createDataFrame([("full", "A", "R2"), ("full", "A", "R1"), ("full", "B", "R1"), ("full", "B", "R1")],
                                      "lookup string, code string, region string")
    assert rows(region_lookup_conflicts(conflicts)) == [("full", "A", ["R1", "R2"], "R1")]


def test_latest_versions_and_key_scans(spark):
    versions = spark.createDataFrame([
        ("201808", "VAT~1", "l", "p_LEU", "old", OLD), ("201808", "VAT~1", "l", "p_LEU", "new", NEW),
        ("201808", "VAT~1", "l", "p_LEU", "new", NEW), ("201807", "VAT~1", "l", "p_LEU", "before", NEW),
        ("201808", "LEU~1", "l", "p_ENT", "E", OLD)], schemas.CELLS)
    current = cell_source.current_cells(versions, "201808")
    assert rows(current) == [("LEU~1", "l", "p_ENT", "E", OLD), ("VAT~1", "l", "p_LEU", "new", NEW)]
    assert rows(cell_source.scan_key_prefix(current, "LEU~")) == [("LEU~1", "l", "p_ENT", "E")]
    assert rows(cell_source.scan_key_regex(current, "^(VAT|CH)~[0-9]+$")) == [("VAT~1", "l", "p_LEU", "new")]


def test_stored_employment(spark):
    cells = stored(spark, {"1": {"paye_empees": " 5 ", "working_props": "2"}, "2": {"paye_empees": "x", "working_props": "1"},
                           "3": {"name": "N"}, "4": {"paye_empees": "3", "working_props": "?"}})
    assert rows(enterprises.stored_employment(cells, "201808")) == [("1", 7), ("2", 1), ("3", 0), ("4", None)]


def test_jobs_of_one_quarter(spark):
    returns = spark.createDataFrame([("E", 1, 2), ("E", None, 5), ("F", None, None)], "ern string, mar_jobs int, dec_jobs int")
    assert dict(rows(payroll.paye_jobs(returns, "dec_jobs"))).get("E") == 7
    assert dict(rows(payroll.paye_jobs(returns, "mar_jobs"))).get("E") == 1


def test_enterprise_records_and_their_refresh(spark):
    cells = stored(spark, {"21": {"name": " ACME ", "postcode": "QA1 1AA", "working_props": "1", "paye_empees": "99"}})
    kept = reshape.pivot_enterprises(cells, "201808")
    first = kept.first()
    assert (first.ern, first.prn, first["name"], first.address1, first.entref) == ("12", "0", "ACME", "", None)
    measures = spark.createDataFrame([("12", *range(4, 11))], "ern string, " + ", ".join(f"{m} long" for m in schemas.MEASURES))
    full = spark.createDataFrame([("QA1 1AA", "R01")], "code string, region string")
    new = enterprises.refresh_enterprises(kept, measures, full, full.limit(0)).first()
    assert (new.region, new.paye_empees, new.ent_turnover, new.employment) == ("R01", 4, 10, 5)
    gone = enterprises.refresh_enterprises(kept, measures.limit(0), full, full.limit(0)).first()
    assert (gone.paye_empees, gone.employment) == (None, 1)  # stored measures never survive


def test_enterprise_cells_have_defaults(spark):
    wide = {c: None for c in schemas.ENTERPRISE_COLUMNS} | {"ern": "12", "name": " "}
    frame = spark.createDataFrame([tuple(wide.values())], schemas.ENTERPRISE)
    assert rows(reshape.unpivot_enterprises(frame)) == sorted([
        ("21", "d", "ern", "12"), ("21", "d", "prn", ""), ("21", "d", "name", " "), ("21", "d", "region", "0"),
        ("21", "d", "sic07", ""), ("21", "d", "working_props", "0"), ("21", "d", "employment", "0")], key=str)


def test_new_legal_units_survive_their_cells(spark, unit):
    births = units.clean_units(unit).withColumn("ern", units.F.lit("12"))
    created = enterprises.new_legal_units(births, spark.createDataFrame([("12", 3)], "ern string, paye_jobs long"))
    first = created.first()
    assert (first.crn, first["name"], first.postcode, first.paye_jobs, first.birth_date) == ("00000001", "ACME", "XZ9 9XX", "3", "")
    cells = reshape.unpivot_legal_units(created)
    attributes = {r.attribute: r.value for r in cells.collect()}
    assert {r.key for r in cells.collect()} == {"21~7"} and "ern" not in attributes and attributes["sic07"] == " "
    assert reshape.pivot_legal_units(cells).first().asDict() == first.asDict() | {"sic07": ""}  # read back trimmed


@pytest.mark.parametrize("kind", ["local", "reporting"])
def test_sub_units_and_their_links(spark, kind):
    cells = stored(spark, {"21~U1": {"lurn": " U1", "rurn": "U1", "ern": "12", "name": "N"}, "21~U2": {"ern": "12"}})
    if kind == "local":
        wide = reshape.read_wide_units(cells, "201808", schemas.LOCAL_UNIT_COLUMNS).where("lurn is not null")
        written = {r.attribute: r.value for r in reshape.unpivot_local_units(wide).collect()}
        assert written == {"lurn": "U1", "rurn": "U1", "ern": "12", "name": "N", "prn": "", "address1": "", "postcode": "",
                           "region": "", "sic07": "", "employees": "", "employment": ""}
        assert rows(links.local_unit_links(cells, "201808")) == sorted([
            ("LOU~U1", "l", "p_ENT", "12"), ("LOU~U1", "l", "p_REU", "U1"), ("ENT~12", "l", "c_U1", "LOU"), ("REU~U1", "l", "c_U1", "LOU")])
    else:
        first = next(r for r in reshape.pivot_reporting_units(cells, "201808").collect() if r.rurn == "U1")
        assert (first.ern, first["name"], first.employment, first.entref) == ("12", "N", "0", None)
        wide = reshape.read_wide_units(cells, "201808", schemas.REPORTING_UNIT_COLUMNS).where("rurn is not null")
        written = {r.attribute: r.value for r in reshape.unpivot_reporting_units(wide).collect()}
        assert written["turnover"] == written["legal_status"] == "" and "entref" not in written
        assert rows(links.reporting_unit_links(cells, "201808")) == [("ENT~12", "l", "c_U1", "REU"), ("REU~U1", "l", "p_ENT", "12")]


def test_markers_and_attributes_to_drop(spark):
    cells = stored(spark, {"21": {"name": "N", "paye_jobs": "3", "prn": "0.1"}})
    assert rows(links.enterprise_link_markers(cells, "201808")) == [("21", "l", "ern", "ENT")]
    current = cell_source.current_cells(cells, "201808")
    assert rows(changes.retract_attributes_except(current)) == [("21", "d", "paye_jobs", "delete_attribute")]
