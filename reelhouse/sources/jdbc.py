"""Relational database targets through Spark's JDBC source and sink.

``JdbcWarehouse`` offers the methods ``run_star_schema`` uses, so a batch can be
appended to tables of an external database instead of a folder.  Reads can be split
into parallel range scans; appends go through a bounded number of writers in batches.
The load log lives in a folder (reachable by every executor), next to the rejected
rows, so a rerun knows which tables of a batch were committed.

Idempotency comes from the loads themselves: every load drops keys already stored,
so rows a stopped run managed to append are treated as stored on rerun and keep their
surrogate ids.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from reelhouse.operators.rules import conform
from reelhouse.plans.star_model import TABLES
from reelhouse.session import checkpoint_dir
from reelhouse.sources.warehouse import ParquetWarehouse


@dataclass
class JdbcOptions:
    url: str
    user: str | None = None
    password: str | None = None
    driver: str | None = None
    batch_size: int = 1000
    max_writers: int | None = 8
    isolation_level: str = "READ_COMMITTED"
    # per table: (partition column, lower bound, upper bound, partitions) for split reads
    read_splits: dict[str, tuple[str, int, int, int]] = field(default_factory=dict)

    def properties(self) -> dict[str, str]:
        props = {}
        if self.user is not None:
            props["user"] = self.user
        if self.password is not None:
            props["password"] = self.password
        if self.driver is not None:
            props["driver"] = self.driver
        return props


def read_jdbc_table(spark: SparkSession, options: JdbcOptions, table: str) -> DataFrame:
    """A stored table, read in parallel ranges when a split is configured for it."""
    reader = spark.read.format("jdbc").option("url", options.url).option("dbtable", table)
    for key, value in options.properties().items():
        reader = reader.option(key, value)
    split = options.read_splits.get(table)
    if split:
        column, lower, upper, parts = split
        reader = (reader.option("partitionColumn", column).option("lowerBound", lower)
                  .option("upperBound", upper).option("numPartitions", parts))
    return reader.load()


def append_jdbc(rows: DataFrame, options: JdbcOptions, table: str) -> int:
    """Append rows in batches through at most ``max_writers`` connections; returns the
    number of rows written, observed during the write itself."""
    seen = Observation(f"append_{table}")
    counted = rows.observe(seen, F.count(F.lit(1)).alias("rows"))
    if options.max_writers:
        counted = counted.coalesce(options.max_writers)
    writer = (counted.write.format("jdbc").mode("append").option("url", options.url)
              .option("dbtable", table).option("batchsize", options.batch_size)
              .option("isolationLevel", options.isolation_level))
    for key, value in options.properties().items():
        writer = writer.option(key, value)
    writer.save()
    return int(seen.get.get("rows", 0))


class JdbcWarehouse(ParquetWarehouse):
    """Warehouse tables in a relational database; log and rejected rows in ``root``."""

    def __init__(self, spark: SparkSession, options: JdbcOptions, root: str):
        super().__init__(spark, root)
        self.options = options

    def read(self, table: str, before_batch: str | None = None) -> DataFrame:
        return conform(read_jdbc_table(self.spark, self.options, table), TABLES[table].schema)

    def write_batch(self, table: str, batch_id: str, rows: DataFrame) -> int:
        """Append the batch's rows, numbered surrogate ids included.  The rows are pinned
        first: they were computed against the same table, which the append changes."""
        checkpoint_dir(self.spark)
        pinned = conform(rows, TABLES[table].schema).checkpoint(eager=True)
        return append_jdbc(pinned, self.options, table)
