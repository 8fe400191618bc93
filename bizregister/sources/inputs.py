"""Readers for the delivered inputs: business index, payroll, VAT and regions.

Each reader checks the columns it depends on before reading, so that a
renamed or retyped column fails at once rather than deep inside the job.
Only the needed columns are selected, which lets Parquet prune the rest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bizregister import schemas
from bizregister.functions.columns import (
    DEFAULT_ADDRESS1, DEFAULT_POSTCODE, blank_to_null, pad_reference, present,
    vat_group,
)


class SchemaMismatch(ValueError):
    """An input lacks a column the job needs, or holds it with another type."""


def check_columns(df: DataFrame, expected: T.StructType, what: str) -> None:
    actual = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in expected.fields:
        if field.name not in actual:
            problems.append(f"missing column {field.name}")
        elif actual[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {actual[field.name].simpleString()}, "
                f"expected {field.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{what}: " + "; ".join(problems))


def _read(spark: SparkSession, path: str, expected: T.StructType, what: str,
          fmt: str) -> DataFrame:
    if fmt == "parquet":
        df = spark.read.parquet(path)
        check_columns(df, expected, what)
        return df.select(*expected.fieldNames())
    if fmt == "csv":
        # enforceSchema=False makes Spark compare the header with the schema,
        # so reordered or renamed columns fail instead of binding by position.
        return (spark.read.schema(expected)
                .option("header", True)
                .option("enforceSchema", False)
                .option("mode", "FAILFAST")
                .csv(path))
    raise ValueError(f"unsupported format {fmt}")


def read_paye(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Payroll returns: ``payeref`` as stored and four nullable quarterly counts."""
    return _read(spark, path, schemas.PAYE, "payroll returns", fmt)


def read_vat(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """VAT records with references padded to 12 characters and their group."""
    df = _read(spark, path, schemas.VAT, "VAT records", fmt)
    return (df.withColumn("vatref", pad_reference("vatref"))
              .withColumn("vat_group", vat_group("vatref")))


def read_business_index_raw(spark: SparkSession, path: str) -> DataFrame:
    """The business index as delivered, after checking its columns."""
    df = spark.read.parquet(path)
    check_columns(df, schemas.BUSINESS_INDEX, "business index")
    return df.select(*schemas.BUSINESS_INDEX.fieldNames())


def stringify_table(df: DataFrame) -> DataFrame:
    """Every column as a string; lists become lists of strings.

    Integers print as plain decimal digits and nulls stay null, inside lists too.
    """
    out = []
    for field in df.schema.fields:
        c = F.col(field.name)
        if isinstance(field.dataType, T.ArrayType):
            c = F.transform(c, lambda x: x.cast("string"))
        else:
            c = c.cast("string")
        out.append(c.alias(field.name))
    return df.select(*out)


def unit_fields(bi: DataFrame) -> list[Column]:
    """Register unit fields from business-index columns (before defaults)."""
    return [
        F.lit(None).cast("string").alias("ern"),
        F.col("id").cast("string").alias("ubrn"),
        F.col("BusinessName").alias("name"),
        F.col("IndustryCode").alias("industry_code"),
        F.col("LegalStatus").alias("legal_status"),
        F.coalesce(F.col("Address1"), F.lit(DEFAULT_ADDRESS1)).alias("address1"),
        F.col("Address2").alias("address2"),
        F.col("Address3").alias("address3"),
        F.col("Address4").alias("address4"),
        F.col("Address5").alias("address5"),
        F.coalesce(F.col("PostCode"), F.lit(DEFAULT_POSTCODE)).alias("postcode"),
        F.col("TradingStatus").alias("trading_status"),
        F.col("Turnover").alias("turnover"),
        F.col("UPRN").cast("string").alias("uprn"),
        F.col("CompanyNo").alias("crn"),
        F.col("PayeRefs").alias("payerefs"),
        F.transform("VatRefs", lambda x: x.cast("string")).alias("vatrefs"),
    ]


def read_business_index(bi: DataFrame) -> DataFrame:
    """Rename and stringify delivered units into the register's unit layout.

    ``EmploymentBands`` is dropped, a null first address line becomes "" and
    a null postcode the placeholder postcode; nothing is trimmed.
    """
    return bi.select(*unit_fields(bi))


def conform_table(units: DataFrame) -> DataFrame:
    """Fit loaded units to the register schema.

    Blank strings become null except the first address line ("") and the
    postcode (the placeholder); lists lose null and blank items but keep
    their order and repeats. Non-blank values are kept untrimmed.
    """
    out = []
    for field in units.schema.fields:
        name = field.name
        c = F.col(name)
        if isinstance(field.dataType, T.ArrayType):
            c = F.filter(c, lambda x: present(x))
        elif name == "address1":
            c = F.coalesce(blank_to_null(c), F.lit(DEFAULT_ADDRESS1))
        elif name == "postcode":
            c = F.coalesce(blank_to_null(c), F.lit(DEFAULT_POSTCODE))
        else:
            c = blank_to_null(c)
        out.append(c.alias(name))
    return units.select(*out)


def read_region_lookups_csv(spark: SparkSession, full_path: str,
                            outward_path: str) -> DataFrame:
    """Both region lookups from CSV files with a ``pcds,rgn`` header.

    Returns ``lookup`` ("full" or "outward"), ``code`` and ``region``;
    values are not trimmed and an empty field reads as null.
    """
    def one(path: str, kind: str) -> DataFrame:
        df = _read(spark, path, schemas.REGION_LOOKUP, f"{kind} region lookup", "csv")
        return df.select(F.lit(kind).alias("lookup"),
                         F.col("pcds").alias("code"), F.col("rgn").alias("region"))

    return one(full_path, "full").unionByName(one(outward_path, "outward"))


def read_region_lookups_table(spark: SparkSession, full_table: str,
                              outward_table: str) -> DataFrame:
    """Both region lookups from catalog tables whose region column is ``gor``."""
    full = spark.table(full_table).select(
        F.lit("full").alias("lookup"), F.col("postcode").alias("code"),
        F.col("gor").alias("region"))
    outward = spark.table(outward_table).select(
        F.lit("outward").alias("lookup"), F.col("postcodeout").alias("code"),
        F.col("gor").alias("region"))
    return full.unionByName(outward)


def read_region_lookup(spark: SparkSession, path: str) -> DataFrame:
    """One region lookup from Parquet as ``code, region``."""
    df = spark.read.parquet(path)
    check_columns(df, schemas.REGION_LOOKUP, "region lookup")
    return df.select(F.col("pcds").alias("code"), F.col("rgn").alias("region"))
