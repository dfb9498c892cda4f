"""Idempotent micro-batch sinks and a runner for streams that catch up and stop.

A ``BatchFolderSink`` stores each micro-batch attempt in its own new folder
``batch_id=<n>/attempt=<token>`` and then records it in ``_commits``.  Spark replays a
micro-batch after a failure with the same id; readers take one recorded attempt per
batch id (the last), so a replay never counts twice and nothing is overwritten or
deleted.  Together with the stream checkpoint this gives exactly-once results.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType
from pyspark.sql.utils import AnalysisException

BATCH = "batch_id"
ATTEMPT = "attempt"
COMMITS_SCHEMA = "batch_id bigint, attempt string, committed_at timestamp"


class BatchFolderSink:
    """A table made of one recorded folder per micro-batch."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType | str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = spark.createDataFrame([], schema).schema if isinstance(schema, str) else schema

    def write(self, batch_id: int, rows: DataFrame) -> None:
        attempt = uuid.uuid4().hex
        (rows.select(*self.schema.fieldNames()).write.mode("errorifexists")
         .parquet(f"{self.path}/{BATCH}={batch_id}/{ATTEMPT}={attempt}"))
        entry = [(batch_id, attempt, dt.datetime.now(dt.timezone.utc))]
        self.spark.createDataFrame(entry, COMMITS_SCHEMA).coalesce(1).write.mode("append").parquet(
            f"{self.path}/_commits")

    def _attempts(self) -> DataFrame | None:
        """The last recorded attempt of every batch; none before the first write."""
        try:
            commits = self.spark.read.schema(COMMITS_SCHEMA).parquet(f"{self.path}/_commits")
        except AnalysisException:
            return None
        return commits.groupBy(BATCH).agg(F.max_by(ATTEMPT, "committed_at").alias(ATTEMPT))

    def last_batch(self) -> int | None:
        """The greatest recorded batch id."""
        attempts = self._attempts()
        return None if attempts is None else attempts.agg(F.max(BATCH)).first()[0]

    def read(self, before: int | None = None, with_batch: bool = False) -> DataFrame:
        """All recorded rows, or those of batches other than ``before`` (the batch being
        written, which may have left an unrecorded attempt)."""
        full = StructType([*self.schema.fields, StructField(BATCH, LongType(), True),
                           StructField(ATTEMPT, StringType(), True)])
        attempts = self._attempts()
        if attempts is None:
            df = self.spark.createDataFrame([], full)
        else:
            df = (self.spark.read.schema(full).option("basePath", self.path).parquet(self.path)
                  .join(attempts, [BATCH, ATTEMPT], "left_semi").select(*full.fieldNames()))
        if before is not None:
            df = df.where(F.col(BATCH) != F.lit(before))
        df = df.drop(ATTEMPT)
        return df if with_batch else df.drop(BATCH)

    def read_batch(self, batch_id: int) -> DataFrame:
        """The recorded rows of one batch; no other batch's files are read."""
        return self.read(with_batch=True).where(F.col(BATCH) == F.lit(batch_id)).drop(BATCH)


def run_until_caught_up(stream: DataFrame, handle: Callable[[DataFrame, int], None], checkpoint: str,
                        output_mode: str = "append") -> None:
    """Process everything available now, micro-batch by micro-batch, then stop.  The
    checkpoint keeps source offsets (and any aggregation state), so a later run resumes
    where this one ended."""
    query = (stream.writeStream.outputMode(output_mode).foreachBatch(handle)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


#: Input of one micro-batch: after a stop, no more than this is read again.
BYTES_PER_TRIGGER = 64 << 30


def stream_table(spark: SparkSession, path: str, max_files_per_trigger: int | None = None,
                 schema: StructType | None = None) -> DataFrame:
    """A file stream over a Parquet dataset (a folder of files, or a single file).  Pass
    ``schema`` for a folder that may still be empty; otherwise it is read from the files."""
    path = path.rstrip("/")
    schema = schema or spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    else:
        reader = reader.option("maxBytesPerTrigger", BYTES_PER_TRIGGER)
    # A trailing one-character class turns a single-file path into a glob, which the file
    # stream source accepts for plain files as well as folders.
    return reader.parquet(f"{path[:-1]}[{path[-1]}]")
