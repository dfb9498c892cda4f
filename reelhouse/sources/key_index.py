"""An index of the keys that a warehouse holds, laid out by key hash.

A batch finds out which of its keys are stored by reading the parts of the index that its
keys fall into, and no table.  The index has a part folder per hash value for every write to
the warehouse; ``refresh`` adds the writes it lacks.  Writes that the warehouse no longer
reads are left out, so answers are those of the tables also after one was rewritten.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from reelhouse.operators.rules import union_all
from reelhouse.sources.warehouse import ParquetWarehouse, new_attempt

#: The key of each indexed table: the movie, the rest of the key, and the id of dimension rows.
KEYS: dict[str, tuple[str | None, str | None, str | None]] = {
    "fact_movies": ("movie_id", None, None), "fact_movie_genre": ("movie_id", "genre_id", None), "dim_genre": (None, "id", "id"),
    "dim_language": (None, "iso_639_1", "id"), "dim_production_companies": (None, "name", "id")}
KEY = ["table_name", "movie_id", "key_value"]
ENTRY_SCHEMA = "movie_id bigint, key_value string, stored_id bigint, table_name string, source string, part int"
LOG_SCHEMA = "table_name string, source string, written string"


class KeyIndex:
    """The key index beside a warehouse.  ``parts`` must stay the same for one warehouse."""

    def __init__(self, warehouse: ParquetWarehouse, parts: int = 256):
        self.warehouse, self.spark, self.parts = warehouse, warehouse.spark, parts
        self.root = f"{warehouse.root}/_key_index"

    def _part(self) -> Column:
        return F.pmod(F.xxhash64("movie_id", "key_value"), F.lit(self.parts)).cast("int")

    def _written(self) -> dict[tuple[str, str], str]:
        """The folder with the keys of each indexed write (one row per table and write)."""
        try:
            log = self.spark.read.schema(LOG_SCHEMA).parquet(f"{self.root}/log")
        except AnalysisException:
            return {}
        return {(r["table_name"], r["source"]): r["written"] for r in log.collect()}

    def refresh(self) -> int:
        """Index what was written to the warehouse since the last refresh; return how many writes that were.

        The keys count once they are in the index's log, so a stopped refresh leaves nothing behind that is read."""
        known, missing, entries = self._written(), [], []
        for table, (movie, value, stored_id) in KEYS.items():
            for attempt, rows in self.warehouse.read_by_attempt(table).items():
                source = hashlib.md5(attempt.encode()).hexdigest()
                if (table, source) in known:
                    continue
                missing.append((table, source))
                columns = [F.col(c) if c else F.lit(None) for c in (movie, value, stored_id)]
                entries.append(rows.select(columns[0].cast("bigint").alias("movie_id"), columns[1].cast("string").alias("key_value"),
                                           columns[2].cast("bigint").alias("stored_id"), F.lit(table).alias("table_name"),
                                           F.lit(source).alias("source")))
        if missing:
            written = new_attempt()
            # Files of an even size: large parts are split, small ones share a task.
            (union_all(entries).withColumn("part", self._part()).hint("rebalance", "table_name", "part")
             .write.partitionBy("table_name", "source", "part").parquet(f"{self.root}/written={written}"))
            self.spark.createDataFrame([(*m, written) for m in missing], LOG_SCHEMA).coalesce(1).write.mode("append").parquet(f"{self.root}/log")
        return len(missing)

    def entries(self, keys: DataFrame) -> DataFrame:
        """The index entries of the parts that ``keys`` fall into, read by partition pruning."""
        wanted: dict[str, list[int]] = {}
        for r in keys.select("table_name", self._part().alias("part")).distinct().collect():  # at most all parts of each table
            wanted.setdefault(r["table_name"], []).append(r["part"])
        known, found = self._written(), [self.spark.createDataFrame([], ENTRY_SCHEMA)]
        for table, parts in sorted(wanted.items()):
            sources = [hashlib.md5(a.encode()).hexdigest() for a in self.warehouse.read_by_attempt(table)]
            folders = sorted({f"{self.root}/written={known[table, s]}" for s in sources})
            for folder in folders:
                found.append(self.spark.read.schema(ENTRY_SCHEMA).parquet(folder).where(
                    F.col("part").isin(sorted(parts)) & (F.col("table_name") == table) & F.col("source").isin(sources)))
        return union_all(found)

    def look_up(self, keys: DataFrame) -> DataFrame:
        """``keys (table_name, movie_id, key_value)`` with whether each is stored, and the smallest id it is stored under."""
        held = self.entries(keys).groupBy(*KEY).agg(F.min("stored_id").alias("stored_id")).withColumn("stored", F.lit(True))
        same = [keys[c].eqNullSafe(held[c]) for c in KEY]
        return (keys.join(held, same, "left")
                .select(*[keys[c] for c in KEY], F.coalesce("stored", F.lit(False)).alias("stored"), "stored_id"))
