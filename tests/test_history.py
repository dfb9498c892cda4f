"""Version history across fetch buckets against a plain-Python reading."""

from __future__ import annotations

import datetime as dt
import random

from reelhouse.plans import fetch_history as fh

SCHEMA = ("id bigint, title string, runtime bigint, release_date string, budget bigint, revenue bigint, "
          "source_file string, fetched_at timestamp")


def brute_force(rows):
    by_id = {}
    for r in rows:
        if r[0] is None:
            continue
        by_id.setdefault(r[0], {})[r[7]] = r[1:6]
    out = []
    for movie, fetches in by_id.items():
        versions = []
        prev = object()
        for at in sorted(fetches):
            if fetches[at] != prev:
                versions.append((at, fetches[at]))
            prev = fetches[at]
        for i, (at, attrs) in enumerate(versions):
            valid_to = versions[i + 1][0] if i + 1 < len(versions) else None
            out.append((movie, i + 1, *attrs, at, valid_to, valid_to is None))
    return sorted(out, key=repr)


def test_versions_within_and_across_minutes(spark):
    base = dt.datetime(2024, 3, 1, 12, 0, 0)
    rng = random.Random(5)
    rows = []
    # made-up fetches: several per minute for a busy movie, sparse ones for others
    busy_seconds = rng.sample(range(600), 60)
    for movie in (1, 2, 3):
        title = "A"
        for k in range(60 if movie == 1 else 8):
            at = base + dt.timedelta(seconds=busy_seconds[k] if movie == 1 else k * 3600)
            if rng.random() < 0.3:
                title = rng.choice(["A", "B", None])
            runtime = rng.choice([90, None]) if movie == 3 else 90
            rows.append((movie, title, runtime, "2020-01-01", 0, None, f"f{movie}-{k}", at))
    rows.append((None, None, None, None, None, None, "err", base))
    df = spark.createDataFrame(rows, SCHEMA)
    got = sorted((tuple(r) for r in fh.movie_history_scd2_of(df).collect()), key=repr)
    assert got == brute_force(rows)


def test_incremental_history_equals_full_history(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    from tests.conftest import data_dir

    docs = spark.read.parquet(f"{data_dir('odd')}/movie_docs.parquet")
    # three arrival batches by landing time, so late fetches arrive after newer ones
    bucket = F.ntile(3).over(Window.orderBy("landed_at", "source_file"))
    parts = docs.withColumn("_b", bucket)
    history = fh.movie_history_scd2_of(docs.limit(0))
    log = fh.fetch_log_of(docs.limit(0))
    for b in (1, 2, 3):
        history, log = fh.update_history(history, log, parts.where(F.col("_b") == b).drop("_b"))
        history, log = history.checkpoint(), log.checkpoint()
    full = fh.movie_history_scd2_of(docs)
    assert sorted(map(tuple, history.collect()), key=repr) == sorted(map(tuple, full.collect()), key=repr)
