"""Enterprises of a period: refresh the stored ones, create the newly born.

An existing enterprise keeps its stored identity (name, address, ``prn``,
working proprietors) and gets this period's measures, region and
employment; old measures never survive. A *birth* is a unit whose ern has
no stored enterprise record: either an unlinked unit with a generated id,
or a linked unit whose enterprise record is gone. Each birth ern becomes
one enterprise, described by its lowest-numbered unit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bizregister import schemas
from bizregister.functions.columns import (
    DEFAULT_ADDRESS1, DEFAULT_POSTCODE, blank_to_null, employment, sampling_prn, whole_int,
    whole_number, working_props,
)
from bizregister.operators.geography import assign_region
from bizregister.operators.reshape import strip_ws
from bizregister.sources.cells import latest_value, record_keys

# Salt of the sampling fraction given to newly born units.
PRN_SALT = "prn"

# Legal-unit fields that no delivery holds; the register keeps them.
LEGAL_UNIT_KEPT = ["prn", "trading_style", "birth_date", "death_date", "death_code"]

# Delivered unit fields that describe a newly born enterprise.
BIRTH_FIELDS = ["ubrn", "BusinessName", *(f"Address{i}" for i in range(1, 6)), "PostCode",
                "IndustryCode", "LegalStatus"]


def existing_erns(enterprise_cells: DataFrame, period: str) -> DataFrame:
    """``ern`` of every enterprise record stored for the period."""
    return record_keys(enterprise_cells, period).select(F.reverse("row_key").alias("ern"))


def _with_measures(df: DataFrame, measures: DataFrame) -> DataFrame:
    return df.join(measures.select("ern", *schemas.MEASURES), "ern", "left")


def refresh_enterprises(stored: DataFrame, measures: DataFrame,
                        full: DataFrame, outward: DataFrame) -> DataFrame:
    """Stored enterprises (14 columns) with this period's measures and region."""
    x = _with_measures(stored, measures)
    x = assign_region(x, full, outward, postcode="postcode")
    x = x.withColumn("working_props", whole_int("working_props"))
    x = x.withColumn("employment", employment("paye_empees", "working_props"))
    return x.select(*schemas.ENTERPRISE_COLUMNS)


def birth_units(units_with_ern: DataFrame, existing: DataFrame) -> DataFrame:
    """Units, with all columns, whose enterprise has no stored record."""
    return units_with_ern.join(existing, "ern", "left_anti")


def detect_births(births: DataFrame, measures: DataFrame) -> DataFrame:
    """Birth units with their ern's seven measures (null when it has none)."""
    return _with_measures(births.select("ubrn", "ern"), measures).select(
        "ubrn", "ern", *schemas.MEASURES)


def assign_prn(births: DataFrame, salt: str = PRN_SALT) -> DataFrame:
    """``ubrn, prn`` for birth units: a repeatable, evenly spread fraction."""
    return births.select("ubrn", sampling_prn("ubrn", salt).alias("prn"))


def first_units(units_with_ern: DataFrame, existing: DataFrame) -> DataFrame:
    """For each birth ern, :data:`BIRTH_FIELDS` of its clean unit with the lowest id.

    The units of each ern are reduced to one by a partial aggregate before
    the stored enterprises are taken out, so a very large enterprise enters
    the join as a single row.
    """
    first = F.min(F.struct("id", *BIRTH_FIELDS)).alias("_first")
    return (units_with_ern.groupBy("ern").agg(first)
            .join(existing, "ern", "left_anti")
            .select("ern", "_first.id", *[f"_first.{c}" for c in BIRTH_FIELDS]))


def new_enterprises(first: DataFrame, measures: DataFrame, full: DataFrame,
                    outward: DataFrame, salt: str = PRN_SALT) -> DataFrame:
    """One 23-column enterprise per birth ern, from its lowest-numbered unit."""
    x = first.select(
        "ern",
        sampling_prn("ubrn", salt).alias("prn"),
        F.lit(None).cast("string").alias("entref"),
        F.coalesce(F.col("BusinessName"), F.lit("")).alias("name"),
        F.lit(None).cast("string").alias("trading_style"),
        F.coalesce(F.col("Address1"), F.lit(DEFAULT_ADDRESS1)).alias("address1"),
        F.col("Address2").alias("address2"),
        F.col("Address3").alias("address3"),
        F.col("Address4").alias("address4"),
        F.col("Address5").alias("address5"),
        F.coalesce(F.col("PostCode"), F.lit(DEFAULT_POSTCODE)).alias("postcode"),
        F.col("PostCode").alias("_delivered_postcode"),
        F.col("IndustryCode").alias("sic07"),
        F.col("LegalStatus").alias("legal_status"),
        working_props("LegalStatus").alias("working_props"),
    )
    x = assign_region(x, full, outward, postcode="_delivered_postcode")
    x = _with_measures(x, measures)
    x = x.withColumn("employment", employment("paye_empees", "working_props"))
    return x.select(*schemas.ENTERPRISE_COLUMNS)


def new_legal_units(births: DataFrame, measures: DataFrame,
                    salt: str = PRN_SALT) -> DataFrame:
    """21-column legal-unit records for birth units."""
    x = births.join(measures.select("ern", "paye_jobs"), "ern", "left")
    null = F.lit(None).cast("string")
    return x.select(
        "ubrn", "ern",
        sampling_prn("ubrn", salt).alias("prn"),
        F.col("CompanyNo").alias("crn"),
        F.coalesce(F.col("BusinessName"), F.lit("")).alias("name"),
        null.alias("trading_style"),
        F.coalesce(F.col("Address1"), F.lit(DEFAULT_ADDRESS1)).alias("address1"),
        F.col("Address2").alias("address2"),
        F.col("Address3").alias("address3"),
        F.col("Address4").alias("address4"),
        F.col("Address5").alias("address5"),
        F.coalesce(F.col("PostCode"), F.lit(DEFAULT_POSTCODE)).alias("postcode"),
        F.coalesce(F.col("IndustryCode"), F.lit("")).alias("sic07"),
        F.col("paye_jobs").cast("string").alias("paye_jobs"),
        F.col("Turnover").alias("turnover"),
        F.coalesce(F.col("LegalStatus"), F.lit("")).alias("legal_status"),
        F.col("TradingStatus").alias("trading_status"),
        F.lit("").alias("birth_date"),
        null.alias("death_date"),
        null.alias("death_code"),
        F.col("UPRN").cast("string").alias("uprn"),
    )


def all_legal_units(units_with_ern: DataFrame, measures: DataFrame, stored: DataFrame) -> DataFrame:
    """Every unit of the index as a legal-unit record, with what only the register knows.

    ``stored`` has one row per ``row_key`` with the fields of
    :data:`LEGAL_UNIT_KEPT`. A unit without a stored sampling fraction gets a
    repeatable new one.
    """
    kept = stored.select(F.col("row_key").alias("_key"), *(
        F.col(c).alias(f"_{c}") for c in LEGAL_UNIT_KEPT))
    x = (new_legal_units(units_with_ern, measures)
         .withColumn("_key", F.concat(F.reverse("ern"), F.lit("~"), F.col("ubrn")))
         .join(kept, "_key", "left"))
    for c in ("trading_style", "death_date", "death_code"):
        x = x.withColumn(c, blank_to_null(f"_{c}"))
    return (x.withColumn("birth_date", F.coalesce("_birth_date", F.lit("")))
            .withColumn("prn", F.coalesce(blank_to_null("_prn"), "prn"))
            .select(*schemas.LEGAL_UNIT_COLUMNS))


def all_enterprises(refreshed: DataFrame, born: DataFrame) -> DataFrame:
    return refreshed.unionByName(born)


def stored_employment(enterprise_cells: DataFrame, period: str) -> DataFrame:
    """Employment of stored enterprises: payroll employees plus proprietors.

    Employees that are absent or not whole numbers count 0; an absent
    proprietor count is 0, but one that is present and not a whole number
    makes employment null.
    """
    wanted = F.col("qualifier").isin("paye_empees", "working_props")
    current = (enterprise_cells.where(F.col("period") == F.lit(period))
               .withColumn("value", F.when(wanted, strip_ws(F.col("value")))))
    per_record = current.groupBy("row_key").agg(
        latest_value("paye_empees").alias("e"),
        latest_value("working_props").alias("w"))
    e = F.coalesce(whole_number("e"), F.lit(0))
    w = F.when(F.col("w").isNull(), F.lit(0)).otherwise(whole_number("w"))
    return per_record.select(F.reverse("row_key").alias("ern"),
                             (e + w).cast("bigint").alias("employment"))
