"""Intermediate tables of one run, in the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bizregister.session import run_folder


def temporary_folder(spark: SparkSession, name: str) -> str:
    """A new shared folder that Hadoop deletes when this application's JVM ends."""
    folder = run_folder(spark, name)
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(path)
    return folder


def materialise(df: DataFrame, name: str) -> DataFrame:
    """Write a frame that several steps read, so that lost executors never recompute it."""
    folder = temporary_folder(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
