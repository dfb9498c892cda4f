"""reelhouse: a PySpark engine that turns nested movie documents into a star schema.

Sub-packages:

* ``sources``   – reading the landed tables, raw JSON files, Parquet and JDBC targets.
* ``functions`` – column expressions: date parsing, text limits, name normalisation.
* ``operators`` – reusable DataFrame operators: latest row per key, ordered de-duplication,
  nested explodes, anti-joins, surrogate keys, table rules, graph iterations.
* ``plans``     – the jobs: warehouse loads, analytic reports, data checks, discovery.
* ``streaming`` – Structured Streaming versions of the incremental jobs.
* ``session``   – recommended session settings and the shared checkpoint folder.
* ``jobs``      – every ``(spark, tables_dir)`` job by name (``python -m reelhouse``).
"""

__all__ = ["session"]
