"""Joining rows to per-key values when a few keys may hold a large share of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A key is hot if it holds more than this part of all rows, so there are at most as many hot keys.
HOT_KEYS = 2000


def join_counted(rows: DataFrame, values: DataFrame, key: str, count: str) -> DataFrame:
    """Inner join of ``rows`` with ``values``, which holds one row per ``key``.

    The column ``count`` of ``values`` says how many rows the key has.  Keys above one part
    in ``HOT_KEYS`` of their sum are broadcast; all others are spread by key.  Both frames
    are read twice: pass stored ones."""
    total = values.agg(F.sum(count)).first()[0] or 0
    hot = F.col(count) * HOT_KEYS > F.lit(total)
    few = F.broadcast(values.where(hot))
    rest = rows.join(F.broadcast(values.where(hot).select(key)), key, "left_anti")
    return rows.join(few, key).unionByName(rest.join(values.where(~hot), key))
