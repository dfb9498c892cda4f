"""Intermediate tables in the shared checkpoint folder."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from reelhouse.session import scratch_path

#: Spark setting that deletes the shuffle files of a query when it has ended, not when the driver next collects garbage.
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_listeners: list[list[str]] = []


def stage(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once to the shared folder and read it back.

    This cuts the lineage: later steps read finished files, so a lost executor never
    replays the work before them, and values that depend on row order are fixed.  From then
    on the session frees the disk space of shuffles as soon as their query has ended."""
    df.sparkSession.conf.set(FREE_SHUFFLES, "true")
    path = scratch_path(df.sparkSession, label)
    for paths in _listeners:
        paths.append(path)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def staged_paths() -> Iterator[list[str]]:
    """The folders that ``stage`` makes inside the ``with`` block."""
    paths: list[str] = []
    _listeners.append(paths)
    try:
        yield paths
    finally:
        _listeners[:] = [other for other in _listeners if other is not paths]


def delete_staged(spark: SparkSession, paths: Iterable[str]) -> None:
    """Delete folders that ``stage`` made in this process, once nothing reads them any more."""
    jvm, conf = spark._jvm, spark._jsc.hadoopConfiguration()
    for path in paths:
        folder = jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(conf).delete(folder, True)
