"""Keeping one row per key, chosen by a declared ordering.

``first_by_order`` picks, for every key, the row first in ascending order of the given
columns with nulls last, breaking remaining ties on the other columns so the choice is
deterministic.  It is a grouped ``min`` over a struct, which Spark aggregates
partially before the shuffle, so hot keys stay cheap.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FIRST = "_first"


def nulls_last_key(columns: Sequence[str]) -> list:
    """Struct fields ordering ``columns`` ascending with nulls last."""
    fields = []
    for i, c in enumerate(columns):
        fields.append(F.col(c).isNull().alias(f"_n{i}"))
        fields.append(F.col(c).alias(f"_v{i}"))
    return fields


def first_by_order(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                   columns: Sequence[str] | None = None) -> DataFrame:
    """One row per ``keys``: the row first in ascending ``order`` (nulls last).

    ``columns`` are the non-key columns to return (default: all of them); those not in
    ``order`` break ties, also ascending with nulls last.
    """
    keys = list(keys)
    columns = list(columns) if columns is not None else [c for c in df.columns if c not in keys]
    tie_break = [c for c in columns if c not in order]
    sort_cols = [*order, *tie_break]
    picked = df.groupBy(*keys).agg(F.min(F.struct(*nulls_last_key(sort_cols))).alias(FIRST))
    return picked.select(*keys, *[F.col(f"{FIRST}._v{sort_cols.index(c)}").alias(c) for c in columns])
