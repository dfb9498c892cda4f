"""Every job by name, for the command line and for schedulers.

Each job takes ``(spark, tables_dir)``, reads the landed tables of that folder and
returns a DataFrame.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from reelhouse.plans import (batch_checks, catalog_reports, collaboration_graph, company_merge, crawl, daily_loads, discovery,
                             estimates, fetch_history, listing_history, movie_documents, people, raw_intake, rating_model, search_index, star_schema,
                             stored_keys, warehouse_cube)
from reelhouse.streaming import jobs as streaming_jobs
from reelhouse.streaming import warehouse as streamed_warehouse

Job = Callable[[SparkSession, str], DataFrame]

_MODULES = [catalog_reports, fetch_history, batch_checks, star_schema, raw_intake, discovery, estimates,
            collaboration_graph, rating_model, daily_loads, company_merge, crawl, movie_documents, search_index,
            listing_history, people, stored_keys, warehouse_cube, streaming_jobs, streamed_warehouse]


def _is_job(fn) -> bool:
    code = getattr(fn, "__code__", None)
    if not callable(fn) or code is None or getattr(fn, "__name__", "_").startswith("_"):
        return False
    required = code.co_argcount - len(fn.__defaults__ or ())
    returns = str(getattr(fn, "__annotations__", {}).get("return", ""))
    return required == 2 and code.co_varnames[:2] == ("spark", "tables_dir") and returns == "DataFrame"


def all_jobs() -> dict[str, Job]:
    """Name → job for every ``(spark, tables_dir)`` function of the job modules."""
    found: dict[str, Job] = {}
    for module in _MODULES:
        for name, fn in vars(module).items():
            if _is_job(fn) and getattr(fn, "__module__", None) == module.__name__:
                found[name] = fn
    return dict(sorted(found.items()))
