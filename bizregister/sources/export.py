"""Writing the register: sorted exports, period publishing and archives.

A register table keeps each version of a period in a folder of its own,
``period=yyyyMM/version=…``. A version is published by one last step: an
empty marker file, whose name gives the version's number, is created under
``_versions``. Readers take the highest-numbered version of each period, so
they see the old period or the new one, never a half-written one or none,
and a job stopped at any point leaves the published period as it was.
Earlier versions stay, for rollback and for readers that still hold them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bizregister import schemas
from bizregister.sources.cells import current_cells


def previous_period(period: str) -> str:
    """The calendar month before ``yyyyMM`` (January goes to December)."""
    year, month = int(period[:4]), int(period[4:6])
    if not 1 <= month <= 12 or len(period) != 6:
        raise ValueError(f"period must be yyyyMM, got {period!r}")
    return f"{year - 1}12" if month == 1 else f"{year}{month - 1:02d}"


def sorted_export(cells: DataFrame) -> DataFrame:
    """``key, family, attribute, value`` without null values, globally sorted.

    ``orderBy`` range-partitions on (key, attribute) from a sample, so even
    a record with very many cells is split across partitions; the part
    files, read in name order, are sorted by key and then attribute.
    """
    return (cells.where(F.col("value").isNotNull())
            .select(*schemas.EXPORT_COLUMNS)
            .orderBy("key", "attribute"))


def write_sorted_export(cells: DataFrame, path: str) -> str:
    """Write :func:`sorted_export` of ``cells`` to a new folder ``path``."""
    sorted_export(cells).write.mode("errorifexists").parquet(path)
    return path


def _hadoop(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _markers(spark: SparkSession, folder: str) -> list[str]:
    """Names in a folder in order; none if it doesn't exist."""
    path, fs = _hadoop(spark, folder)
    return sorted(s.getPath().getName() for s in fs.listStatus(path)) if fs.exists(path) else []


def publish_period(spark: SparkSession, content: DataFrame, target: str, period: str,
                   partition: str = "period", folders_by: tuple[str, ...] = ()) -> str:
    """Replace one period of the table at ``target`` with ``content``.

    Other periods are not touched. A DataFrame read from the target before
    keeps the version it was read from; read the target again afterwards.
    ``folders_by`` names columns that get a folder for each of their values.
    Returns the folder of the published version.
    """
    folder = f"{partition}={period}"
    versions = _markers(spark, f"{target}/_versions/{folder}")
    number = int(versions[-1].split("-")[0]) + 1 if versions else 1
    version = f"{number:08d}-{uuid.uuid4().hex[:12]}"
    path = f"{target}/{folder}/version={version}"
    (content.drop(partition).write.partitionBy(*folders_by).mode("errorifexists")
     .parquet(path, compression="zstd"))

    marker, fs = _hadoop(spark, f"{target}/_versions/{folder}/{version}")
    fs.create(marker, False).close()
    return path


def read_published(spark: SparkSession, target: str, schema: T.StructType) -> DataFrame:
    """The current version of every period of a register table, in the schema's column order."""
    current = [f"{target}/{folder}/version={_markers(spark, f'{target}/_versions/{folder}')[-1]}"
               for folder in _markers(spark, f"{target}/_versions")]
    if not current:
        return spark.createDataFrame([], schema)
    return (spark.read.schema(schema).option("basePath", target).parquet(*current)
            .select(*schema.fieldNames()))


def archive_previous_period(spark: SparkSession, tables: dict[str, DataFrame],
                            run_period: str, archive: str) -> DataFrame:
    """Copy last month's current cells of each table into ``archive``.

    ``tables`` maps a source name to its raw cell table. Each is written to
    ``archive/<previous period>/<source>``, sorted by key and qualifier.
    Returns the archived cells with their ``source``.
    """
    prev = previous_period(run_period)
    written = []
    for source, cells in tables.items():
        path = f"{archive}/{prev}/{source}"
        (current_cells(cells, prev)
         .select("row_key", "family", "qualifier", "value")
         .orderBy("row_key", "qualifier")
         .write.mode("errorifexists").parquet(path))
        written.append(spark.read.parquet(path).select(F.lit(source).alias("source"), "*"))
    out = written[0]
    for df in written[1:]:
        out = out.unionByName(df)
    return out
