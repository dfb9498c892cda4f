"""Shape guards: whether a DataFrame's schema lets a load explode a nested array.

With a declared schema every path has its type.  With an inferred schema (documents
read without one) the type depends on the batch: an always-empty array becomes
``array<string>``, an always-null field ``string``, one document holding a scalar in
place of an array turns the whole column into ``string``.  A load whose array is not
an array of structs in the batch's schema is skipped rather than failing analysis.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, DataType, StructType


def type_at(schema: StructType, path: str) -> DataType | None:
    """The type at a dotted path, or None when a step is missing or not a struct."""
    current: DataType = schema
    for part in path.split("."):
        if not isinstance(current, StructType) or part not in current.fieldNames():
            return None
        current = current[part].dataType
    return current


def is_array_of_structs(df: DataFrame, path: str) -> bool:
    data_type = type_at(df.schema, path)
    return isinstance(data_type, ArrayType) and isinstance(data_type.elementType, StructType)
