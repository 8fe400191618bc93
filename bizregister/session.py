"""Where the library writes its own tables.

Intermediate and published tables go under the shared folder the cluster
names in ``spark.checkpoint.dir``, so that every executor can read them and
a lost executor never takes a table with it. A machine-local folder is only
taken when Spark runs in local mode and no folder is configured.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables."""
    sc = spark.sparkContext
    folder = sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir must name a folder shared by all executors")
        folder = tempfile.mkdtemp(prefix="bizregister-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir().rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A folder no other run uses, for outputs that must not collide."""
    return f"{work_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def temporary_folder(spark: SparkSession, name: str) -> str:
    """A new shared folder that Hadoop deletes when this application's JVM ends."""
    folder = run_folder(spark, name)
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).deleteOnExit(path)
    return folder


def fixed_folder(spark: SparkSession, name: str) -> str:
    """A folder for lasting tables and stream progress, the same in every session.

    It lies under ``spark.bizregister.dir``, or else directly under the folder
    that ``spark.checkpoint.dir`` names (Spark's own checkpoints go to a new
    subfolder of it in each session).
    """
    root = spark.conf.get("spark.bizregister.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    return f"{(root or work_dir(spark)).rstrip('/')}/{name}"


def shared_table(df: DataFrame, name: str) -> DataFrame:
    """Write a frame that several steps read to a temporary folder of its own, and read it back."""
    folder = temporary_folder(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
