"""Apply the register change feed as a Structured Streaming job.

Events are puts and deletes with an event time ``ts``; they can arrive days
late and more than once, in any order. The outcome must not depend on
arrival order, so each cell keeps only order-free summaries:

* the latest put, as ``max(struct(ts, value))``;
* the latest ``delete_attribute`` time of the cell;
* the latest ``delete_record`` time of its record.

A value survives when its time is after every delete that covers it (a
delete wins a tie), and the cell's final value is its latest survivor.
These maxima are idempotent and commutative, so repeated events and late
events change nothing beyond what they must, and no watermark is needed to
drop late data.

The stream keeps no state: each micro-batch writes the summaries of its own
events to a new folder. A restart resumes from the checkpoint,
and a batch written twice is harmless because the final merge takes maxima
again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql import functions as F

from bizregister import schemas
from bizregister.operators.changes import addressable

CELL = ["row_key", "family", "qualifier"]


def change_summaries(events: DataFrame) -> DataFrame:
    """Order-free summary per (row_key, family, qualifier) of a change feed.

    Record deletes have a null qualifier and so form their own group.
    """
    op = F.col("op")
    return events.groupBy(*CELL).agg(
        F.max(F.when(op == "put", F.struct("ts", "value"))).alias("last_put"),
        F.max(F.when(op == "delete_attribute", F.col("ts"))).alias("cell_deleted"),
        F.max(F.when(op == "delete_record", F.col("ts"))).alias("record_deleted"),
    )


def merge_summaries(snapshot: DataFrame, summaries: DataFrame) -> DataFrame:
    """Apply change summaries to current cells ``row_key, family, qualifier, value, ts``."""
    s = summaries.groupBy(*CELL).agg(
        F.max("last_put").alias("last_put"),
        F.max("cell_deleted").alias("cell_deleted"),
        F.max("record_deleted").alias("record_deleted"))
    record_deletes = (s.where(F.col("record_deleted").isNotNull())
                      .groupBy("row_key").agg(F.max("record_deleted").alias("_record_deleted")))
    cells = s.where(F.col("qualifier").isNotNull()).drop("record_deleted")
    stored = snapshot.select(*CELL, F.struct("ts", "value").alias("_stored"))
    merged = (stored.join(cells, CELL, "full_outer")
              .join(record_deletes, "row_key", "left"))
    horizon = F.greatest(F.col("cell_deleted"), F.col("_record_deleted"))

    def survives(version):
        return F.when(horizon.isNull() | (version["ts"] > horizon), version)

    final = F.greatest(survives(F.col("_stored")), survives(F.col("last_put")))
    return (merged.select(*CELL, final.alias("_final"))
            .where(F.col("_final").isNotNull())
            .select(*CELL, F.col("_final.value").alias("value"),
                    F.col("_final.ts").alias("ts")))


def start_change_stream(spark: SparkSession, source_dir: str, period: str, state_dir: str,
                        file_glob: str | None = None, max_files_per_trigger: int | None = None,
                        every: str | None = None) -> StreamingQuery:
    """Start the change stream and return the running query.

    With ``every`` (such as "5 minutes") the query keeps running and picks
    up new change files on that schedule; without it, it consumes what is
    available and stops. Progress is kept in ``state_dir/_checkpoint``: a
    restart reads only files it has not committed, so nothing is lost or
    applied twice.
    """
    reader = spark.readStream.schema(schemas.CHANGES)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    events = reader.parquet(source_dir).where(F.col("period") == F.lit(period))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        folder = f"{state_dir}/summaries/batch-{batch_id:08d}-{uuid.uuid4().hex[:8]}"
        # No dropDuplicates: repeated events cannot change a maximum.
        change_summaries(addressable(batch)).write.mode("errorifexists").parquet(folder)

    writer = (events.writeStream
              .option("checkpointLocation", f"{state_dir}/_checkpoint")
              .foreachBatch(write_batch))
    writer = writer.trigger(processingTime=every) if every else writer.trigger(availableNow=True)
    return writer.start()


def run_change_stream(spark: SparkSession, source_dir: str, period: str,
                      state_dir: str, file_glob: str | None = None,
                      max_files_per_trigger: int | None = None) -> None:
    """Consume every change file available under ``source_dir`` and stop."""
    start_change_stream(spark, source_dir, period, state_dir, file_glob,
                        max_files_per_trigger).awaitTermination()


def read_summaries(spark: SparkSession, state_dir: str) -> DataFrame | None:
    jvm = spark.sparkContext._jvm
    pattern = jvm.org.apache.hadoop.fs.Path(f"{state_dir}/summaries/batch-*")
    fs = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = fs.globStatus(pattern)
    if found is None or len(found) == 0:
        return None
    return spark.read.parquet(f"{state_dir}/summaries/batch-*")


def stream_register_changes(spark: SparkSession, snapshot: DataFrame, source_dir: str,
                            period: str, state_dir: str,
                            file_glob: str | None = None) -> DataFrame:
    """Run the change stream to the end of its input, then the resulting cells.

    ``snapshot`` holds the current cells the feed applies to. The same
    state folder serves a long-running :func:`start_change_stream`; the
    cells can be read at any time with :func:`merge_summaries`.
    """
    run_change_stream(spark, source_dir, period, state_dir, file_glob)
    summaries = read_summaries(spark, state_dir)
    if summaries is None:
        return snapshot.select(*CELL, "value", "ts")
    return merge_summaries(snapshot, summaries)
