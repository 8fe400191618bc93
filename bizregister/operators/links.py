"""Hierarchy links between enterprises, units and tax references.

Links are stored both ways in family "l". A child record ``CHILD~id`` holds
``p_<PARENT TYPE>`` = parent id; a parent record ``PARENT~id`` holds
``c_<child id>`` = child type. Legal units (LEU) link to their enterprise
(ENT), company number (CH), VAT and PAYE references; local units (LOU) to
their enterprise and reporting unit (REU); reporting units to their
enterprise. The hierarchy has fixed depth, so plain joins and aggregates
cover it; no graph traversal is needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bizregister.functions.columns import pad_reference, present
from bizregister.operators.reshape import key_head, strip_ws
from bizregister.sources.cells import current_cells, latest_value, record_keys

LINK_FAMILY = "l"
TAX_TYPES = ["CH", "VAT", "PAYE"]
_LINK_ARRAY = "array<struct<row_key:string,qualifier:string,value:string>>"


def _link(row_key: Column, qualifier: Column, value: Column) -> Column:
    return F.struct(row_key.alias("row_key"), qualifier.alias("qualifier"),
                    value.alias("value"))


def _links_frame(df: DataFrame, links: Column) -> DataFrame:
    return df.select(F.inline(links)).select(
        "row_key", F.lit(LINK_FAMILY).alias("family"), "qualifier", "value")


def legal_unit_links(units_with_ern: DataFrame) -> DataFrame:
    """Two-way links of each legal unit to its enterprise and tax references.

    Built per unit with array functions, so no shuffle: a reference listed
    twice by one unit links once, while two units listing the same
    reference both keep their links.
    """
    u = F.col("ubrn")
    e = F.col("ern")
    leu = F.concat(F.lit("LEU~"), u)
    base = F.array(
        _link(leu, F.lit("p_ENT"), e),
        _link(F.concat(F.lit("ENT~"), e), F.concat(F.lit("c_"), u), F.lit("LEU")))
    crn = F.col("CompanyNo")
    company = F.when(present(crn), F.array(
        _link(leu, F.concat(F.lit("c_"), crn), F.lit("CH")),
        _link(F.concat(F.lit("CH~"), crn), F.lit("p_LEU"), u),
    )).otherwise(F.array().cast(_LINK_ARRAY))

    def both_ways(refs: Column, kind: str) -> Column:
        pairs = F.transform(refs, lambda r: F.array(
            _link(leu, F.concat(F.lit("c_"), r), F.lit(kind)),
            _link(F.concat(F.lit(kind + "~"), r), F.lit("p_LEU"), u)))
        return F.coalesce(F.flatten(pairs), F.array().cast(_LINK_ARRAY))

    paye = F.array_distinct(F.filter("PayeRefs", lambda x: present(x)))
    vat = F.array_distinct(F.transform(F.filter("VatRefs", lambda x: x.isNotNull()),
                                       lambda x: pad_reference(x)))
    links = F.concat(base, company, both_ways(paye, "PAYE"), both_ways(vat, "VAT"))
    return _links_frame(units_with_ern, links)


def birth_links(births: DataFrame) -> DataFrame:
    """:func:`legal_unit_links` of birth units, and one marker per new enterprise."""
    return legal_unit_links(births).unionByName(markers_of(births.select("ern").distinct()))


def markers_of(enterprises: DataFrame) -> DataFrame:
    """The marker link of each row's ``ern``."""
    return enterprises.select(
        F.reverse("ern").alias("row_key"), F.lit(LINK_FAMILY).alias("family"),
        F.lit("ern").alias("qualifier"), F.lit("ENT").alias("value"))


def _unit_ids(cells: DataFrame, period: str, names: list[str]) -> DataFrame:
    """Per stored unit record, the trimmed values of a few id attributes."""
    current = (cells.where(F.col("period") == F.lit(period))
               .withColumn("value", strip_ws(F.col("value"))))
    return current.groupBy("row_key").agg(*[latest_value(n).alias(n) for n in names])


def local_unit_links(local_cells: DataFrame, period: str) -> DataFrame:
    """Four links per stored local unit: to its enterprise and reporting unit, both ways."""
    return links_of_local_units(_unit_ids(local_cells, period, ["lurn", "ern", "rurn"]))


def links_of_local_units(units: DataFrame) -> DataFrame:
    """The four links of each local unit with all of ``lurn, ern, rurn``."""
    ids = units.dropna(subset=["lurn", "ern", "rurn"])
    lou = F.concat(F.lit("LOU~"), F.col("lurn"))
    child = F.concat(F.lit("c_"), F.col("lurn"))
    links = F.array(
        _link(lou, F.lit("p_ENT"), F.col("ern")),
        _link(lou, F.lit("p_REU"), F.col("rurn")),
        _link(F.concat(F.lit("ENT~"), F.col("ern")), child, F.lit("LOU")),
        _link(F.concat(F.lit("REU~"), F.col("rurn")), child, F.lit("LOU")))
    return _links_frame(ids, links)


def reporting_unit_links(reporting_cells: DataFrame, period: str) -> DataFrame:
    """Two links per stored reporting unit: to its enterprise, both ways."""
    return links_of_reporting_units(_unit_ids(reporting_cells, period, ["rurn", "ern"]))


def links_of_reporting_units(units: DataFrame) -> DataFrame:
    """The two links of each reporting unit with both ``rurn`` and ``ern``."""
    ids = units.dropna(subset=["rurn", "ern"])
    links = F.array(
        _link(F.concat(F.lit("REU~"), F.col("rurn")), F.lit("p_ENT"), F.col("ern")),
        _link(F.concat(F.lit("ENT~"), F.col("ern")),
              F.concat(F.lit("c_"), F.col("rurn")), F.lit("REU")))
    return _links_frame(ids, links)


def enterprise_link_markers(enterprise_cells: DataFrame, period: str) -> DataFrame:
    """One ``(reversed ern, "l", "ern", "ENT")`` marker per stored enterprise."""
    return record_keys(enterprise_cells, period).select(
        "row_key", F.lit(LINK_FAMILY).alias("family"),
        F.lit("ern").alias("qualifier"), F.lit("ENT").alias("value"))


def units_from_links(link_cells: DataFrame, period: str) -> DataFrame:
    """Decode legal-unit link records: ``ubrn, ern, crn, payerefs, vatrefs``.

    Only ``LEU~`` keys are read (the prefix filter reaches Parquet). Their
    cells are shuffled once on the key: version resolution and the
    per-unit aggregate share that partitioning.
    """
    leu = link_cells.where(F.col("row_key").startswith("LEU~"))
    current = current_cells(leu, period, cluster_by_record=True)
    q = F.col("qualifier")
    v = F.col("value")
    child = F.when(q.startswith("c_"), F.substring(q, 3, 1 << 30))
    ids = lambda kind: F.sort_array(F.collect_list(F.when(v == kind, child)))
    return (current.groupBy("row_key")
            .agg(F.max(F.when(q == "p_ENT", v)).alias("ern"),
                 F.min(F.when(v == "CH", child)).alias("crn"),
                 ids("PAYE").alias("payerefs"),
                 ids("VAT").alias("vatrefs"))
            .select(F.substring("row_key", 5, 1 << 30).alias("ubrn"),
                    "ern", "crn", "payerefs", "vatrefs"))


def link_consistency(current_links: DataFrame) -> DataFrame:
    """Stored links whose reverse link is missing: ``row_key, qualifier, value``.

    Each checked cell computes the cell its reverse must be; one anti join
    on (row_key, qualifier, value) finds those that are absent.
    """
    rk = F.col("row_key")
    q = F.col("qualifier")
    v = F.col("value")
    tail = F.substring(rk, 5, 1 << 30)
    tax_kind = F.regexp_extract(rk, r"^(CH|VAT|PAYE)~", 1)
    tax_id = F.regexp_extract(rk, r"^(?:CH|VAT|PAYE)~(.*)$", 1)
    child = F.substring(q, 3, 1 << 30)
    is_leu = rk.startswith("LEU~")
    is_child = q.startswith("c_")

    leu_to_ent = is_leu & (q == "p_ENT")
    ent_to_leu = rk.startswith("ENT~") & is_child & (v == "LEU")
    leu_to_tax = is_leu & is_child & v.isin(TAX_TYPES)
    tax_to_leu = (tax_kind != "") & (q == "p_LEU")

    def pick(a, b, c, d):
        return (F.when(leu_to_ent, a).when(ent_to_leu, b)
                 .when(leu_to_tax, c).when(tax_to_leu, d))

    expected = current_links.select(
        "row_key", "qualifier", "value",
        pick(F.concat(F.lit("ENT~"), v), F.concat(F.lit("LEU~"), child),
             F.concat(v, F.lit("~"), child), F.concat(F.lit("LEU~"), v)).alias("_rk"),
        pick(F.concat(F.lit("c_"), tail), F.lit("p_ENT"),
             F.lit("p_LEU"), F.concat(F.lit("c_"), tax_id)).alias("_q"),
        pick(F.lit("LEU"), tail, tail, tax_kind).alias("_v"),
    ).where(F.col("_rk").isNotNull())
    present_cells = current_links.select(
        F.col("row_key").alias("_rk"), F.col("qualifier").alias("_q"),
        F.col("value").alias("_v"))
    return (expected.join(present_cells, ["_rk", "_q", "_v"], "left_anti")
            .select("row_key", "qualifier", "value"))


def hierarchy_counts(enterprise_cells: DataFrame, link_cells: DataFrame,
                     local_cells: DataFrame, reporting_cells: DataFrame,
                     period: str) -> DataFrame:
    """Per stored enterprise: its legal, local and reporting unit counts.

    Counts are partial aggregates on ``ern``, so an enterprise with a very
    large number of units is combined map-side, never gathered in one task.
    """
    ents = record_keys(enterprise_cells, period).select(F.reverse("row_key").alias("ern"))
    leu = link_cells.where(F.col("row_key").startswith("LEU~")
                           & (F.col("qualifier") == "p_ENT"))
    legal = (current_cells(leu, period)
             .groupBy(F.col("value").alias("ern"))
             .agg(F.count(F.lit(1)).alias("legal_units")))

    def per_enterprise(cells: DataFrame, name: str) -> DataFrame:
        return (record_keys(cells, period)
                .groupBy(F.reverse(key_head()).alias("ern"))
                .agg(F.count(F.lit(1)).alias(name)))

    local = per_enterprise(local_cells, "local_units")
    reporting = per_enterprise(reporting_cells, "reporting_units")
    out = (ents.join(legal, "ern", "left").join(local, "ern", "left")
               .join(reporting, "ern", "left"))
    return out.select("ern", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                               for c in ("legal_units", "local_units", "reporting_units")])
