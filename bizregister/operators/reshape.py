"""Wide register records to key/attribute cells and back.

A register table is stored as cells: one ``(key, family, attribute, value)``
per written attribute. Writing follows a per-table rule for each column:
always written, written with a default when null, or omitted when absent.
Reading back pivots cells with one conditional aggregate per column, which
Spark combines map-side before the shuffle on the key.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bizregister import schemas
from bizregister.functions.columns import present
from bizregister.sources.cells import latest_value


@dataclass(frozen=True)
class Rule:
    """How one column becomes a cell.

    ``default`` replaces a null value (None: no default). ``keep_blank``
    decides whether a blank value is written or omitted.
    """
    default: str | None = None
    keep_blank: bool = True


ALWAYS = Rule(default="")          # required: written even when null, as ""
NON_NULL = Rule()                  # omitted only when null
PRESENT = Rule(keep_blank=False)   # omitted when null or blank


def default(value: str) -> Rule:
    return Rule(default=value)


def to_cells(wide: DataFrame, key: Column, family: str,
             rules: list[tuple[str, Rule]]) -> DataFrame:
    """``key, family, attribute, value`` rows for the written attributes.

    One narrow ``inline`` over an array of structs: no shuffle, and the
    columns not named in ``rules`` are pruned from the scan.
    """
    entries = []
    for name, rule in rules:
        v = F.col(name).cast("string")
        if rule.default is not None:
            v = F.coalesce(v, F.lit(rule.default))
        elif not rule.keep_blank:
            v = F.when(present(v), v)
        entries.append(F.struct(F.lit(name).alias("attribute"), v.alias("value")))
    written = F.filter(F.array(*entries), lambda e: e["value"].isNotNull())
    return wide.select(key.alias("key"), F.lit(family).alias("family"),
                       F.inline(written))


def strip_ws(c: Column) -> Column:
    """Remove leading and trailing white space."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def pivot_cells(cells: DataFrame, key: str, defaults: dict[str, str | None],
                attribute: str = "qualifier", ts: str | None = "ts",
                trim: bool = True) -> DataFrame:
    """One row per ``key`` with a column per entry of ``defaults``.

    With ``ts``, each column takes the value of the latest version, so
    version resolution and pivoting share one aggregate. Values are
    trimmed once, in a projection before the aggregate. An absent
    attribute gets its default (None leaves it null).
    """
    if trim:
        cells = cells.withColumn("value", strip_ws(F.col("value")))
    value = F.col("value")
    aggs = []
    for name in defaults:
        if ts is None:
            agg = F.max(F.when(F.col(attribute) == name, value))
        elif attribute == "qualifier":
            agg = latest_value(name, value, ts)
        else:
            agg = F.max_by(value, F.when(F.col(attribute) == name, F.col(ts)))
        aggs.append(agg.alias(name))
    pivoted = cells.groupBy(key).agg(*aggs)
    filled = [F.col(key)] + [
        (F.coalesce(F.col(n), F.lit(d)) if d is not None else F.col(n)).alias(n)
        for n, d in defaults.items()]
    return pivoted.select(*filled)


def collect_records(current: DataFrame) -> DataFrame:
    """``row_key, attrs``: each record's cells as a qualifier → value map."""
    entries = F.collect_list(F.struct("qualifier", "value"))
    return current.groupBy("row_key").agg(F.map_from_entries(entries).alias("attrs"))


def key_head(key: str = "row_key") -> Column:
    """The part of a compound key before the first "~"."""
    return F.substring_index(F.col(key), "~", 1)


def key_tail(key: str = "row_key") -> Column:
    """The part of a compound key after the first "~"."""
    return F.regexp_extract(F.col(key), r"^[^~]*~(.*)$", 1)


# Enterprise cells: ern and prn always written; working_props, employment and
# region default to "0", sic07 to ""; everything else only when not null.
ENTERPRISE_RULES = [
    (c, ALWAYS if c in ("ern", "prn")
     else default("0") if c in ("working_props", "employment", "region")
     else default("") if c == "sic07"
     else NON_NULL)
    for c in schemas.ENTERPRISE_COLUMNS
]

MEASURE_RULES = [(c, NON_NULL) for c in schemas.MEASURES]

# Legal-unit cells: the ern lives only in the key.
LEGAL_UNIT_RULES = [
    (c, ALWAYS if c in ("ubrn", "prn")
     else default("") if c in ("name", "address1", "postcode", "sic07",
                                "legal_status", "birth_date")
     else PRESENT)
    for c in schemas.LEGAL_UNIT_COLUMNS if c != "ern"
]

LOCAL_UNIT_RULES = [
    (c, ALWAYS if c in ("lurn", "ern", "prn", "rurn")
     else default("") if c in ("name", "address1", "postcode", "region", "sic07",
                                "employees", "employment")
     else PRESENT)
    for c in schemas.LOCAL_UNIT_COLUMNS
]

REPORTING_UNIT_RULES = [
    (c, ALWAYS if c in ("rurn", "ern")
     else default("") if c in ("name", "address1", "postcode", "region", "sic07",
                                "employees", "employment", "turnover",
                                "legal_status", "prn")
     else PRESENT)
    for c in schemas.REPORTING_UNIT_COLUMNS
]


def unpivot_enterprises(enterprises: DataFrame, *, cluster_by_record: bool = False) -> DataFrame:
    """Enterprise cells under the reversed ern.

    ``cluster_by_record`` shuffles the enterprises on that key first, for a
    following per-record step: one wide row moves far less than its cells.
    """
    key = F.reverse("ern")
    if cluster_by_record:
        enterprises, key = enterprises.withColumn("key", key).repartition("key"), F.col("key")
    return to_cells(enterprises, key, "d", ENTERPRISE_RULES)


def unpivot_measures(measures: DataFrame, employees_attribute: bool = False) -> DataFrame:
    """Non-null measures as cells under the reversed ern.

    With ``employees_attribute`` the payroll employees are written under
    ``employees``, the attribute unit records carry, instead of
    ``paye_empees``.
    """
    rules = MEASURE_RULES
    if employees_attribute:
        measures = measures.withColumnRenamed("paye_empees", "employees")
        rules = [("employees" if c == "paye_empees" else c, r) for c, r in MEASURE_RULES]
    return to_cells(measures, F.reverse("ern"), "d", rules)


def unpivot_legal_units(units: DataFrame) -> DataFrame:
    key = F.concat(F.reverse("ern"), F.lit("~"), F.col("ubrn"))
    return to_cells(units, key, "d", LEGAL_UNIT_RULES)


def unpivot_local_units(units: DataFrame) -> DataFrame:
    key = F.concat(F.reverse("ern"), F.lit("~"), F.col("lurn"))
    return to_cells(units, key, "d", LOCAL_UNIT_RULES)


def unpivot_reporting_units(units: DataFrame) -> DataFrame:
    key = F.concat(F.reverse("ern"), F.lit("~"), F.col("rurn"))
    return to_cells(units, key, "d", REPORTING_UNIT_RULES)


# Stored enterprise fields and what an absent one reads as.
ENTERPRISE_READ_DEFAULTS = {
    "prn": "0", "entref": None, "name": "", "trading_style": None,
    "address1": "", "address2": None, "address3": None, "address4": None,
    "address5": None, "postcode": "", "sic07": "", "legal_status": "",
    "working_props": "0",
}

REPORTING_UNIT_READ_DEFAULTS = {
    "name": "", "entref": None, "ruref": None, "trading_style": None,
    "legal_status": "", "address1": "", "address2": None, "address3": None,
    "address4": None, "address5": None, "postcode": "", "sic07": "",
    "employees": "", "turnover": "", "prn": "", "region": "", "employment": "0",
}

LEGAL_UNIT_READ_DEFAULTS = {
    c: ("" if c in ("ubrn", "prn", "name", "address1", "postcode", "sic07",
                    "legal_status", "birth_date") else None)
    for c in schemas.LEGAL_UNIT_COLUMNS if c != "ern"
}


def pivot_enterprises(cells: DataFrame, period: str, key: str = "ern") -> DataFrame:
    """Stored enterprise records of one period, 14 columns, values trimmed.

    Cells are gathered by ern, not by its reverse, so that a following join on
    ern doesn't shuffle the wide records again. ``key="row_key"`` gathers them
    by the stored key, for results that depend on the order of its records.
    """
    ern = F.reverse("row_key")
    current = cells.where(F.col("period") == F.lit(period))
    if key == "ern":
        current, ern = current.withColumn("ern", ern), F.col("ern")
    wide = pivot_cells(current, key, ENTERPRISE_READ_DEFAULTS)
    return wide.select(ern.alias("ern"), *schemas.ENTERPRISE_STORED[1:])


def pivot_reporting_units(cells: DataFrame, period: str) -> DataFrame:
    """Stored reporting units of one period, 19 columns, ids from the key."""
    current = cells.where(F.col("period") == F.lit(period))
    wide = pivot_cells(current, "row_key", REPORTING_UNIT_READ_DEFAULTS)
    return wide.select(key_tail().alias("rurn"),
                       F.reverse(key_head()).alias("ern"),
                       *schemas.REPORTING_UNIT_COLUMNS[2:])


def pivot_legal_units(cells: DataFrame) -> DataFrame:
    """Legal units from ``key, family, attribute, value`` cells (21 columns)."""
    wide = pivot_cells(cells, "key", LEGAL_UNIT_READ_DEFAULTS,
                       attribute="attribute", ts=None)
    return wide.select(
        *[(F.reverse(key_head("key")).alias("ern") if c == "ern" else F.col(c))
          for c in schemas.LEGAL_UNIT_COLUMNS])


def read_wide_units(cells: DataFrame, period: str, columns: list[str]) -> DataFrame:
    """Stored unit records as wide rows, values trimmed, absent attributes null."""
    current = cells.where(F.col("period") == F.lit(period))
    return pivot_cells(current, "row_key", {c: None for c in columns})
