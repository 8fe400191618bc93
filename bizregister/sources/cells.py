"""Register cells: one versioned value per (period, row_key, family, qualifier).

A register table holds every version ever written. The *current* cell of a
coordinate in a period is the version with the latest ``ts``; identical
copies of a cell count once. Everything else in the library reads current
cells, never raw versions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bizregister import schemas
from bizregister.sources.inputs import check_columns

CELL_COORDINATES = ["row_key", "family", "qualifier"]


def read_cells(spark: SparkSession, path: str) -> DataFrame:
    """A register cell table (Parquet), after checking its columns."""
    df = spark.read.parquet(path)
    check_columns(df, schemas.CELLS, f"register cells at {path}")
    return df.select(*schemas.CELLS.fieldNames())


def current_cells(cells: DataFrame, period: str, *,
                  cluster_by_record: bool = False) -> DataFrame:
    """Current cells of one period: ``row_key, family, qualifier, value, ts``.

    The period filter reaches the Parquet scan. Versions are resolved with
    one aggregate on the cell coordinates, which spreads even a very
    large record over many tasks. ``cluster_by_record`` instead shuffles on
    ``row_key`` alone, so that a following per-record aggregate reuses the
    same partitioning; use it only where records are known to be small.
    """
    df = cells.where(F.col("period") == F.lit(period))
    if cluster_by_record:
        df = df.repartition("row_key")
    latest = F.max(F.struct("ts", "value")).alias("_latest")
    return (df.groupBy(*CELL_COORDINATES).agg(latest)
              .select(*CELL_COORDINATES,
                      F.col("_latest.value").alias("value"),
                      F.col("_latest.ts").alias("ts")))


def record_keys(cells: DataFrame, period: str) -> DataFrame:
    """Distinct row keys with at least one cell in the period.

    Any stored version makes a current cell, so this needs no version
    resolution; only ``period`` and ``row_key`` are read.
    """
    return (cells.where(F.col("period") == F.lit(period))
                 .select("row_key").distinct())


def latest_value(qualifier: str, value: Column | str = "value",
                 ts: str = "ts") -> Column:
    """Aggregate: the latest value of one qualifier within a group of cells.

    Used to pivot a record's cells and resolve versions in the same
    aggregate; rows of other qualifiers have a null ordering and are skipped.
    """
    value = F.col(value) if isinstance(value, str) else value
    return F.max_by(value, F.when(F.col("qualifier") == qualifier, F.col(ts)))


def scan_key_prefix(current: DataFrame, prefix: str) -> DataFrame:
    """Current cells whose row key starts with ``prefix`` (case-sensitive).

    ``startswith`` on a grouping column is pushed below the version
    aggregate and into the Parquet reader.
    """
    return (current.where(F.col("row_key").startswith(prefix))
                   .select("row_key", "family", "qualifier", "value"))


def scan_key_regex(current: DataFrame, pattern: str) -> DataFrame:
    """Current cells whose row key matches a Java regular expression."""
    return (current.where(F.col("row_key").rlike(pattern))
                   .select("row_key", "family", "qualifier", "value"))
