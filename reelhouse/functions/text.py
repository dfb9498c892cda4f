"""Text rules of the warehouse: length limits in characters and name normalisation."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def too_long(c: Column | str, limit: int) -> Column:
    """True when a text has more than ``limit`` characters (not bytes); null-safe false."""
    return F.coalesce(F.length(_col(c)) > F.lit(limit), F.lit(False))


def null_if_too_long(c: Column | str, limit: int) -> Column:
    """The text unchanged when it fits ``limit`` characters, else null (never truncated)."""
    col = _col(c)
    return F.when(F.length(col) <= F.lit(limit), col)


def normal_form(name: str | None) -> str | None:
    """NFC form with surrounding white space removed, lower-cased."""
    if name is None:
        return None
    return unicodedata.normalize("NFC", name).strip().lower()


@pandas_udf(StringType())
def _normal_names(names: pd.Series) -> pd.Series:
    return names.map(normal_form)


def normal_name(c: Column | str) -> Column:
    """The form under which names that differ only by case, accent composition or
    padding collide.

    Spark has no built-in Unicode normalisation, so this one step is an Arrow-batched
    pandas UDF applied to each name.
    """
    return _normal_names(_col(c))
