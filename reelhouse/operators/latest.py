"""Latest version of each key, chosen by an ordering column.

Implemented as a grouped ``max_by`` rather than a ranking window: the aggregate is
computed partially on the map side, so a key holding a large share of all rows
(a trending movie fetched over and over) is reduced in every input task before the
shuffle, instead of being sorted in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LATEST = "_latest"


def latest_by(df: DataFrame, keys: Sequence[str], order_col: str,
              columns: Sequence[str], named: dict[str, Column] | None = None) -> DataFrame:
    """One row per key: ``columns`` of the row with the greatest ``order_col``.

    Rows tied on the ordering value must be identical in ``columns``; which tied row is
    kept is then immaterial.  ``named`` adds expressions under new names, typically
    arrays narrowed to a few element fields.  Pass only what the caller needs so that
    the scan below reads nothing else.
    """
    keys = list(keys)
    named = named or {}
    payload = [F.col(c) for c in dict.fromkeys(columns) if c not in keys]
    payload += [expr.alias(name) for name, expr in named.items()]
    names = [c for c in dict.fromkeys(columns) if c not in keys] + list(named)
    if not payload:
        return df.select(*keys).distinct()
    picked = (df.groupBy(*keys)
              .agg(F.max_by(F.struct(*payload), F.col(order_col)).alias(LATEST)))
    return picked.select(*keys, *[F.col(f"{LATEST}.{c}").alias(c) for c in names])


def current_movies(docs: DataFrame, *columns: str, **named: Column) -> DataFrame:
    """Current row of every movie: for each non-null ``id``, the requested columns (and
    named expressions) of its document with the latest ``fetched_at``."""
    return latest_by(docs.where(F.col("id").isNotNull()), ["id"], "fetched_at", columns, named)
