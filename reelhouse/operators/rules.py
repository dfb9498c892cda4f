"""Table rules as DataFrame checks: conformance, not-null, unique, foreign keys, lengths.

Every check returns rows ``(table_name, rule, column_name, violations)`` and only for
counts above zero, so a table that keeps its rules yields an empty result.  Not-null
and length checks of one table are computed in a single aggregate pass.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

VIOLATION_COLUMNS = ["table_name", "rule", "column_name", "violations"]


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Rows in the declared column order and types; absent columns become typed nulls."""
    present = set(df.columns)
    return df.select(*[(F.col(f.name) if f.name in present else F.lit(None))
                       .cast(f.dataType).alias(f.name) for f in schema.fields])


def _empty(spark) -> DataFrame:
    return spark.createDataFrame([], "table_name string, rule string, column_name string, violations bigint")


def _stacked(df: DataFrame, table: str, rule: str, counts: dict[str, F.Column]) -> DataFrame:
    if not counts:
        return _empty(df.sparkSession)
    agg = df.agg(*[c.alias(f"c{i}") for i, c in enumerate(counts.values())])
    rows = F.explode(F.array(*[F.struct(F.lit(name).alias("column_name"),
                                        F.col(f"c{i}").cast("bigint").alias("violations"))
                               for i, name in enumerate(counts)]))
    return (agg.select(rows.alias("v"))
            .select(F.lit(table).alias("table_name"), F.lit(rule).alias("rule"), "v.*")
            .where(F.col("violations") > 0))


def check_not_null(df: DataFrame, table: str, columns: Sequence[str]) -> DataFrame:
    return _stacked(df, table, "not_null", {c: F.count(F.when(F.col(c).isNull(), 1)) for c in columns})


def check_max_length(df: DataFrame, table: str, limits: dict[str, int]) -> DataFrame:
    return _stacked(df, table, "max_length",
                    {c: F.count(F.when(F.length(c) > n, 1)) for c, n in limits.items()})


def check_unique(df: DataFrame, table: str, keys: Sequence[str], rule: str = "unique") -> DataFrame:
    """Rows sharing a non-null key with another row (nulls never collide)."""
    keys = list(keys)
    groups = (df.where(reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys]))
              .groupBy(*keys).agg(F.count("*").alias("n")).where(F.col("n") > 1))
    total = groups.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("violations"))
    return (total.select(F.lit(table).alias("table_name"), F.lit(rule).alias("rule"),
                         F.lit(",".join(keys)).alias("column_name"), "violations")
            .where(F.col("violations") > 0))


def check_foreign_key(child: DataFrame, table: str, columns: Sequence[str], parent: DataFrame,
                      parent_columns: Sequence[str]) -> DataFrame:
    """Child rows with a non-null reference that no parent row carries."""
    columns = list(columns)
    refs = child.select(*columns).dropna(subset=columns)
    keys = parent.select(*[F.col(p).alias(c) for p, c in zip(parent_columns, columns)])
    missing = refs.join(keys, columns, "left_anti")
    total = missing.agg(F.count("*").cast("bigint").alias("violations"))
    return (total.select(F.lit(table).alias("table_name"), F.lit("foreign_key").alias("rule"),
                         F.lit(",".join(columns)).alias("column_name"), "violations")
            .where(F.col("violations") > 0))


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)
