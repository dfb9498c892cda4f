"""A warehouse kept as Parquet folders, one per table, appended batch by batch.

Layout: ``<root>/<table>/load_batch=<batch id>/attempt=<token>/part-*.parquet``.  Every
write goes to a new attempt folder and is then recorded in ``<root>/_load_log``; readers
see only recorded attempts (one per table and batch), through partition pruning.  A
stopped run leaves at most an unrecorded attempt behind, which nothing reads, and the
rerun writes a fresh attempt: nothing is ever overwritten or deleted.

A table can also be rewritten whole: the new version is one more batch, and from its
record on readers leave out everything recorded before.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType
from pyspark.sql.utils import AnalysisException

from reelhouse.operators.rules import conform, union_all
from reelhouse.plans.star_model import TABLES

BATCH = "load_batch"
ATTEMPT = "attempt"
#: Batch of the tables that were stored before the warehouse; their log rows name where they lie.
STORED = "stored"
#: Batches with this beginning hold a table's whole contents and replace all earlier ones.
REWRITTEN = "rewritten-"
#: Folder of attempts that hold several batches; their rows say to which batch they belong.
SEVERAL, OF_BATCH = "several", "of_batch"
LOG_SCHEMA = ("table_name string, load_batch string, attempt string, inserted bigint, rejected bigint, "
              "committed_at timestamp")
REJECTED_SCHEMA = "table_name string, rule string, movie_id bigint, key_value string"


def new_attempt() -> str:
    return uuid.uuid4().hex


def write_counted(rows: DataFrame, path: str) -> int:
    """Write rows as Parquet into a new folder and return how many were written, observed
    during the write itself."""
    seen = Observation(f"rows_{uuid.uuid4().hex}")
    rows.observe(seen, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists").parquet(path)
    return int(seen.get.get("rows", 0))


class ParquetWarehouse:
    """Insert-only tables in a folder every executor can reach."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._pending: dict[tuple[str, str], str] = {}
        self._attempts: dict[str, dict[str, str]] = {}

    def initialise(self) -> "ParquetWarehouse":
        """Create the (empty) load log of a fresh warehouse.  Tables need no folder until
        their first batch: a table without committed batches reads as empty and typed."""
        self.spark.createDataFrame([], LOG_SCHEMA).write.mode("errorifexists").parquet(f"{self.root}/_load_log")
        return self

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def log(self) -> DataFrame:
        try:
            return self.spark.read.schema(LOG_SCHEMA).parquet(f"{self.root}/_load_log")
        except AnalysisException:
            return self.spark.createDataFrame([], LOG_SCHEMA)

    def _committed_attempts(self, table: str) -> dict[str, str]:
        """The recorded attempt of every batch that added rows to a table (the last, if a
        batch was ever recorded twice), oldest first.  One row per batch reaches the driver
        once; this object's own commits then keep the list current."""
        if table not in self._attempts:
            latest = (self.log().where(F.col("table_name") == table).groupBy(BATCH)
                      .agg(F.max_by(F.struct(ATTEMPT, "inserted", "committed_at"), "committed_at").alias("last"))
                      .where("last.inserted > 0").select(BATCH, "last.*").orderBy("committed_at").collect())
            self._attempts[table] = {r[BATCH]: r[ATTEMPT] for r in latest}
        return dict(self._attempts[table])

    def _current_attempts(self, table: str) -> dict[str, str]:
        """The committed attempts since the table was last rewritten, which hold all its rows."""
        attempts = self._committed_attempts(table)
        for batch in reversed(attempts):
            if batch.startswith(REWRITTEN):
                order = list(attempts)
                return {b: attempts[b] for b in order[order.index(batch):]}
        return attempts

    def read_by_attempt(self, table: str) -> dict[str, DataFrame]:
        """The rows of a table by the attempt that wrote them; together they are what ``read`` returns."""
        schema = TABLES[table].schema
        return {attempt: conform(self.spark.read.parquet(attempt), schema) if batch == STORED
                else self._all_rows(table).where(F.col(ATTEMPT) == attempt).drop(OF_BATCH, BATCH, ATTEMPT)
                for batch, attempt in self._current_attempts(table).items()}

    def _all_rows(self, table: str) -> DataFrame:
        """The table's folder with its batch and attempt columns, recorded or not."""
        full = StructType([*TABLES[table].schema.fields, *[StructField(c, StringType(), True) for c in (OF_BATCH, BATCH, ATTEMPT)]])
        rows = self.spark.read.schema(full).option("basePath", self.path(table)).parquet(self.path(table))
        return rows.withColumn(OF_BATCH, F.coalesce(OF_BATCH, BATCH))

    def read(self, table: str, before_batch: str | None = None) -> DataFrame:
        """All committed rows of a table, or all but those of ``before_batch``."""
        schema = TABLES[table].schema
        attempts = self._current_attempts(table)
        source = attempts.pop(STORED, None)
        stored = conform(self.spark.read.parquet(source), schema) if source and before_batch != STORED else None
        attempts.pop(before_batch, None)
        if not attempts:
            return self.spark.createDataFrame([], schema) if stored is None else stored
        df = self._all_rows(table).where(F.col(ATTEMPT).isin(sorted(set(attempts.values()))))
        if before_batch is not None:
            df = df.where(F.col(OF_BATCH) != F.lit(before_batch))
        df = df.drop(OF_BATCH, BATCH, ATTEMPT)
        return df if stored is None else stored.unionByName(df)

    def read_batch(self, table: str, batch_id: str) -> DataFrame:
        """The rows that one committed batch added to a table."""
        attempt = self._committed_attempts(table).get(batch_id)
        if attempt is None:
            return self.spark.createDataFrame([], TABLES[table].schema)
        return (self._all_rows(table).where((F.col(ATTEMPT) == attempt) & (F.col(OF_BATCH) == batch_id))
                .drop(OF_BATCH, BATCH, ATTEMPT))

    def read_rejected(self, batch_id: str) -> DataFrame:
        """What the loads of one committed batch refused: table, rule, movie and key."""
        entries = (self.log().where((F.col(BATCH) == batch_id) & (F.col("rejected") > 0)).groupBy("table_name")
                   .agg(F.max_by(ATTEMPT, "committed_at").alias(ATTEMPT)).collect())
        empty = self.spark.createDataFrame([], REJECTED_SCHEMA)
        return union_all([empty, *[self._rejected_rows(r["table_name"]).where((F.col(ATTEMPT) == r[ATTEMPT]) & (F.col(OF_BATCH) == batch_id))
                                   .select(*empty.columns) for r in entries]])

    def _rejected_rows(self, table: str) -> DataFrame:
        """All refused elements of a table with their batch and attempt, recorded or not."""
        schema = f"{REJECTED_SCHEMA}, {OF_BATCH} string, {BATCH} string, {ATTEMPT} string"
        root = f"{self.root}/_rejected/{table}"
        rows = self.spark.read.schema(schema).option("basePath", root).parquet(root)
        return rows.withColumn(OF_BATCH, F.coalesce(OF_BATCH, BATCH))

    def write_batches(self, table: str, rows: DataFrame, rejected: DataFrame) -> str:
        """Write the rows of many batches together and return their attempt.

        Both frames say in ``of_batch`` which batch a row belongs to."""
        attempt = new_attempt()
        schema = StructType([*TABLES[table].schema.fields, StructField(OF_BATCH, StringType())])
        conform(rows, schema).write.parquet(f"{self.path(table)}/{BATCH}={SEVERAL}/{ATTEMPT}={attempt}")
        rejected.distinct().write.parquet(f"{self.root}/_rejected/{table}/{BATCH}={SEVERAL}/{ATTEMPT}={attempt}")
        return attempt

    def read_attempt(self, table: str, attempt: str) -> DataFrame:
        """The rows of all batches of an attempt, recorded or not, with their ``of_batch``."""
        return self._all_rows(table).where(F.col(ATTEMPT) == attempt).drop(BATCH, ATTEMPT)

    def commit_batches(self, batches: DataFrame, attempts: dict[str, str]) -> None:
        """Record every batch of ``batches (of_batch)`` for all tables in one append to the
        log, with the rows that ``write_batches`` wrote; none counts as an empty batch."""
        counts = []
        for table, attempt in attempts.items():
            for frame, column in ((self._all_rows(table), "inserted"), (self._rejected_rows(table), "rejected")):
                counts.append(frame.where(F.col(ATTEMPT) == attempt).select(F.lit(table).alias("table_name"), OF_BATCH, *[
                    F.lit(int(column == c)).alias(c) for c in ("inserted", "rejected")]))
        names = self.spark.createDataFrame(list(attempts.items()), f"table_name string, {ATTEMPT} string")
        every = batches.crossJoin(F.broadcast(names))  # twelve rows a batch
        totals = union_all(counts).groupBy("table_name", OF_BATCH).agg(F.sum("inserted").alias("inserted"), F.sum("rejected").alias("rejected"))
        (every.join(totals, ["table_name", OF_BATCH], "left")
         .select("table_name", F.col(OF_BATCH).alias(BATCH), ATTEMPT, *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("inserted", "rejected")],
                 F.current_timestamp().alias("committed_at"))
         .coalesce(1).write.mode("append").parquet(f"{self.root}/_load_log"))
        self._attempts.clear()

    def rewrite(self, tables: dict[str, DataFrame]) -> None:
        """Replace the contents of tables; readers switch to all of them with one record."""
        batch = f"{REWRITTEN}{new_attempt()}"
        self.commit_many([(table, batch, self.write_batch(table, batch, rows), 0) for table, rows in tables.items()])

    def register_stored(self, sources: dict[str, str]) -> None:
        """Take over tables that are already stored: they are read where they lie."""
        for table, path in sources.items():
            self._pending[(table, STORED)] = path
        self.commit_many([(table, STORED, self.spark.read.parquet(path).count(), 0) for table, path in sources.items()])

    def write_batch(self, table: str, batch_id: str, rows: DataFrame) -> int:
        """Write one batch of a table as a new attempt; it counts once committed."""
        attempt = new_attempt()
        self._pending[(table, batch_id)] = attempt
        path = f"{self.path(table)}/{BATCH}={batch_id}/{ATTEMPT}={attempt}"
        return write_counted(conform(rows, TABLES[table].schema), path)

    def write_rejected(self, table: str, batch_id: str, rejected: DataFrame) -> int:
        """Write the distinct refused keys of a batch; their number is what reports count."""
        attempt = self._pending.get((table, batch_id), new_attempt())
        return write_counted(rejected.distinct(), f"{self.root}/_rejected/{table}/{BATCH}={batch_id}/{ATTEMPT}={attempt}")

    def committed_tables(self, batch_id: str) -> set[str]:
        """Tables whose part of ``batch_id`` is committed (one small read of the log)."""
        done = self.log().where(F.col(BATCH) == batch_id).select("table_name").distinct().collect()
        return {r["table_name"] for r in done}

    def committed(self, table: str, batch_id: str) -> bool:
        return table in self.committed_tables(batch_id)

    def commit(self, table: str, batch_id: str, inserted: int, rejected: int) -> None:
        """Record the last written attempt of a table's batch; from now on it is read."""
        self.commit_many([(table, batch_id, inserted, rejected)])

    def commit_many(self, entries: list[tuple[str, str, int, int]]) -> None:
        """Record several written batches in one append to the log."""
        now = dt.datetime.now(dt.timezone.utc)
        rows = [(table, batch_id, self._pending.pop((table, batch_id), ""), inserted, rejected, now)
                for table, batch_id, inserted, rejected in entries]
        self.spark.createDataFrame(rows, LOG_SCHEMA).coalesce(1).write.mode("append").parquet(
            f"{self.root}/_load_log")
        for table, *_ in rows:
            self._attempts.pop(table, None)

    def row_count(self, table: str) -> int:
        return self.read(table).count()

    def row_counts(self) -> DataFrame:
        """``(table_name, total_rows)`` of all tables."""
        return union_all([self.read(table).agg(F.count("*").alias("total_rows")).select(F.lit(table).alias("table_name"), "total_rows")
                          for table in TABLES])
