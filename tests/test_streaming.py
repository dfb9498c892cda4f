"""Streaming jobs: split input, arrival order, restarts, against DuckDB statements."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from reelhouse.plans import raw_intake
from reelhouse.sources.warehouse import ParquetWarehouse
from reelhouse.streaming import jobs
from reelhouse.streaming import warehouse as streamed
from reelhouse.streaming.sinks import stream_table
from tests.compare import assert_same
from tests.conftest import data_dir, duck


def _split(spark, tables, name, order_col, parts, folder):
    """Write a table as ``parts`` files in ``order_col`` order, for a stream to pick up
    one file per micro-batch."""
    df = spark.read.parquet(f"{tables}/{name}.parquet")
    ranked = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(order_col)))
    for i in range(1, parts + 1):
        ranked.where(F.col("_part") == i).drop("_part").coalesce(1).write.mode("append").parquet(folder)
    return folder


CASES = [
    ("movie_docs", "landed_at", jobs.stream_load_movies_to, jobs.STREAM_LOAD_MOVIES_SQL),
    ("movie_docs", "fetched_at", jobs.stream_latest_popularity_to, jobs.STREAM_LATEST_POPULARITY_SQL),
    ("movie_docs", "landed_at", jobs.stream_review_arrivals_to, jobs.STREAM_REVIEW_ARRIVALS_SQL),
    ("movie_docs", "landed_at", jobs.stream_daily_fetch_counts_to, jobs.STREAM_DAILY_FETCH_COUNTS_SQL),
    ("discover_pages", "fetched_at", jobs.stream_discovered_ids_to, jobs.STREAM_DISCOVERED_IDS_SQL),
]


@pytest.mark.parametrize("table,order,job,statement", CASES, ids=[c[2].__name__ for c in CASES])
def test_split_stream_matches_sql(spark, tmp_path, table, order, job, statement):
    tables = data_dir("odd")
    folder = _split(spark, tables, table, order, 4, str(tmp_path / "input"))
    result = job(stream_table(spark, folder, max_files_per_trigger=1), str(tmp_path / "work"))
    assert_same(result, duck(tables).execute(statement).fetchall())


def test_restart_resumes_without_duplicates(spark, tmp_path):
    tables = data_dir("sf0.001")
    docs = spark.read.parquet(f"{tables}/movie_docs.parquet")
    inbox = str(tmp_path / "inbox")
    work = str(tmp_path / "work")
    halves = docs.randomSplit([0.5, 0.5], seed=3)
    halves[0].coalesce(1).write.parquet(inbox)
    jobs.stream_latest_popularity_to(stream_table(spark, inbox), work)
    halves[1].coalesce(1).write.mode("append").parquet(inbox)
    resumed = jobs.stream_latest_popularity_to(stream_table(spark, inbox), work)
    assert_same(resumed, duck(tables).execute(jobs.STREAM_LATEST_POPULARITY_SQL).fetchall())


def test_raw_intake_stream_equals_batch_parse(spark, tmp_path):
    tables = data_dir("sf0.01")
    folder = _split(spark, tables, "raw_files", "modified_at", 3, str(tmp_path / "input"))
    parsed, quarantined = jobs.stream_raw_file_intake_to(
        stream_table(spark, folder, max_files_per_trigger=1), str(tmp_path / "work"))
    want = raw_intake.parse_raw_files(spark, tables)
    assert sorted(map(tuple, parsed.collect())) == sorted(map(tuple, want.collect()))
    want_q = raw_intake.quarantine_raw_files(spark, tables)
    assert sorted(map(tuple, quarantined.collect())) == sorted(map(tuple, want_q.collect()))


def test_sink_reads_only_recorded_attempts_once(spark, tmp_path):
    from reelhouse.streaming.sinks import BatchFolderSink
    sink = BatchFolderSink(spark, str(tmp_path / "sink"), "k bigint")
    rows = spark.createDataFrame([(1,), (2,)], "k bigint")
    # an attempt that stopped before being recorded: written, never read
    rows.write.parquet(str(tmp_path / "sink" / "batch_id=0" / "attempt=stopped"))
    assert sink.read().count() == 0
    sink.write(0, rows)
    sink.write(0, rows)  # a replay of the same micro-batch
    sink.write(1, spark.createDataFrame([(3,)], "k bigint"))
    assert sorted(r.k for r in sink.read().collect()) == [1, 2, 3]
    assert sorted(r.k for r in sink.read(before=1).collect()) == [1, 2]


def test_a_batch_of_the_warehouse_stream_finds_its_movies_once(spark, tmp_path, monkeypatch):
    """The documents that all table loads read carry no unfinished grouping or join of other documents."""
    plans = []

    def keep_plan(warehouse, docs, batch_id, movies):
        docs.createOrReplaceTempView("batch_documents")
        plans.append(docs.sparkSession.sql("EXPLAIN FORMATTED SELECT id FROM batch_documents").first()[0])

    monkeypatch.setattr(streamed, "run_star_schema", keep_plan)
    texts = ", ".join(f"cast(null as string) {c}" for c in ("tagline", "overview", "release_date", "homepage", "imdb_id", "original_language",
                                                             "poster_path", "backdrop_path"))
    numbers = ", ".join(f"cast(1 as bigint) {c}" for c in ("runtime", "budget", "revenue", "vote_average", "vote_count", "popularity"))
    spark.sql(f"""SELECT id, 'Film' title, {texts}, {numbers}, 'a.json' source_file, timestamp'2024-01-01' fetched_at,
                  timestamp'2024-01-02' landed_at FROM range(3)""").write.parquet(str(tmp_path / "docs"))
    warehouse = ParquetWarehouse(spark, str(tmp_path / "warehouse")).initialise()
    streamed.stream_into_warehouse(stream_table(spark, str(tmp_path / "docs")), warehouse)
    assert len(plans) == 1 and "Aggregate" not in plans[0] and "Join" not in plans[0]
