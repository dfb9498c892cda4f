"""Key handling for insert-only loads: new keys, scalar bounds and surrogate ids.

Large tables get unique ids with gaps, assigned while their rows are written
(``unique_ids``).  The ids of small dimensions (``assign_surrogate_ids``) are dense and follow natural-key order without a global sort in one
task: rows are range-partitioned and sorted by the natural key, pinned with a reliable
checkpoint, counted per partition (one row per partition), and numbered as the
partition's starting offset plus the row's position inside it.  The ids therefore
depend only on the set of new keys and the stored maximum, so a rerun of a stopped
load reproduces the ids it had already written.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.session import checkpoint_dir

PART, ROW, OFFSET = "_part", "_row", "_offset"


def new_keys(batch: DataFrame, stored: DataFrame, keys: Sequence[str],
             stored_keys: Sequence[str] | None = None) -> DataFrame:
    """Rows of ``batch`` whose key is not stored (plain SQL equality: null keys never
    match, so callers reject them beforehand).  Only the key columns of the stored
    table are read."""
    keys = list(keys)
    stored_keys = list(stored_keys or keys)
    stored_view = stored.select(*[F.col(s).alias(k) for s, k in zip(stored_keys, keys)])
    return batch.join(stored_view, keys, "left_anti")


def max_value(df: DataFrame, column: str, default: int = 0) -> int:
    """Largest value of an integer column (``default`` for an empty table).  One scalar
    reaches the driver."""
    value = df.agg(F.max(column)).first()[0]
    return int(value) if value is not None else default


def unique_ids(df: DataFrame, id_col: str = "id", start_after: int = 0) -> DataFrame:
    """Give every row a unique id above ``start_after``, without moving or storing rows.

    The ids have gaps and are fixed only once written: write the result in one go."""
    return df.withColumn(id_col, F.monotonically_increasing_id() + F.lit(start_after + 1).cast("bigint"))


def assign_surrogate_ids(df: DataFrame, order: Sequence[str | Column], id_col: str = "id",
                         start_after: int = 0) -> DataFrame:
    """Number the rows ``start_after + 1, start_after + 2, ...`` in ascending ``order``
    (which must be unique per row), as a distributed computation."""
    order = list(order)
    checkpoint_dir(df.sparkSession)
    # Computed once here: the range partitioner samples its input before shuffling it.
    base = df.checkpoint(eager=True)
    ranged = base.repartitionByRange(*order).sortWithinPartitions(*order)
    tagged = (ranged.withColumn(PART, F.spark_partition_id())
              .withColumn(ROW, F.monotonically_increasing_id()))
    pinned = tagged.checkpoint(eager=True)
    sizes = pinned.groupBy(PART).agg(F.count("*").alias("_n"))
    # one row per partition: a bounded table, safe to order in one task and broadcast
    before = Window.orderBy(PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(PART, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias(OFFSET))
    position = F.col(ROW) - F.shiftleft(F.col(PART).cast("bigint"), 33)
    numbered = pinned.join(F.broadcast(offsets), PART)
    new_id = (F.lit(start_after).cast("bigint") + F.col(OFFSET) + position + F.lit(1)).cast("bigint")
    return numbered.withColumn(id_col, new_id).drop(PART, ROW, OFFSET)
