"""Local and reporting units: refresh the stored ones, create those of new enterprises."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bizregister import schemas
from bizregister.functions.columns import sampling_prn
from bizregister.operators.enterprises import PRN_SALT
from bizregister.operators.geography import assign_region
from bizregister.operators.reshape import key_head, key_tail

SUB_UNIT_COLUMNS = [
    "unit_type", "rurn", "lurn", "ern", "prn", "name", "address1", "address2", "address3",
    "address4", "address5", "postcode", "region", "sic07", "legal_status", "employees",
    "employment", "turnover",
]


def refresh_local_units(stored: DataFrame, sizes: DataFrame, full: DataFrame,
                        outward: DataFrame) -> DataFrame:
    """Stored local units with this period's region and their enterprise's size.

    ``stored`` has one row per ``row_key`` and a column per attribute; ``sizes``
    has ``ern, paye_empees, employment``. Each local unit gets the whole figure
    of its enterprise, or null without one. Old figures are never kept.
    """
    ids = (stored.drop("employees", "employment", "region")
           .withColumn("ern", F.reverse(key_head())).withColumn("lurn", key_tail()))
    sizes = sizes.select("ern", F.col("paye_empees").cast("string").alias("employees"),
                         F.col("employment").cast("string").alias("employment"))
    return (assign_region(ids.join(sizes, "ern", "left"), full, outward)
            .select(*schemas.LOCAL_UNIT_COLUMNS))


def _new_id(kind: str, period: str) -> Column:
    """Repeatable unit id: ``N`` and 17 hex digits."""
    return F.concat(F.lit("N"), F.substring(
        F.md5(F.concat(F.lit(f"{kind}:{period}:"), F.col("ern"))), 1, 17))


def new_sub_units(born: DataFrame, period: str) -> DataFrame:
    """The first reporting unit (REU) and local unit (LOU) of each new enterprise."""
    both = born.select(
        F.explode(F.array(F.lit("REU"), F.lit("LOU"))).alias("unit_type"), "*")
    reporting = F.col("unit_type") == "REU"
    return (both.withColumn("rurn", _new_id("rurn", period))
            .withColumn("lurn", F.when(~reporting, _new_id("lurn", period)))
            .withColumn("prn", sampling_prn(F.coalesce("lurn", "rurn"), PRN_SALT))
            .withColumn("employees", F.col("paye_empees").cast("string"))
            .withColumn("employment", F.col("employment").cast("string"))
            .withColumn("legal_status", F.when(reporting, F.col("legal_status")))
            .withColumn("turnover", F.when(reporting, F.col("ent_turnover").cast("string")))
            .select(*SUB_UNIT_COLUMNS))
