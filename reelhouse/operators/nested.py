"""Flattening nested document arrays.

Null or empty arrays produce no rows; a null element produces a row of nulls, which
the callers' key filters then reject.  Arrays are narrowed to the element fields a job
uses with ``arrays_zip`` of the per-field arrays (``credits.cast.name`` and so on)
before anything else touches them: Parquet scans then read only those leaf columns of
the nested documents, which matters most for wide arrays such as cast, crew and
review texts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def pruned_array(array_path: str, fields: Sequence[str]) -> Column:
    """The array at ``array_path`` with only ``fields`` kept in each element (null for a
    null array)."""
    return F.arrays_zip(*[F.col(f"{array_path}.{f}") for f in fields])


def explode_fields(df: DataFrame, parent: Sequence[str | Column], array_path: str,
                   fields: Sequence[str], prefix: str = "",
                   position: str | None = None) -> DataFrame:
    """One row per element of ``array_path`` carrying the ``parent`` columns and the
    element ``fields`` (renamed ``prefix + field``).  With ``position`` the 0-based
    index of the element is kept too."""
    elem = "_elem"
    narrowed = pruned_array(array_path, fields)
    if position:
        exploded = df.select(*parent, F.posexplode(narrowed).alias(position, elem))
    else:
        exploded = df.select(*parent, F.explode(narrowed).alias(elem))
    return exploded.select(*[F.col(c) for c in exploded.columns if c != elem],
                           *[F.col(f"{elem}.{f}").alias(prefix + f) for f in fields])


def distinct_keys(array_path: str, field: str) -> Column:
    """Distinct non-null values of one field over the elements of an array (empty for a
    null array)."""
    values = F.col(f"{array_path}.{field}")
    return F.coalesce(F.array_distinct(F.filter(values, lambda x: x.isNotNull())),
                      F.array())


def count_distinct_keys(array_path: str, field: str) -> Column:
    """Number of distinct non-null values of one field in an array; 0 for null arrays."""
    return F.size(distinct_keys(array_path, field)).cast("int")
