"""Jobs that keep tables between runs: a second run on the same input adds nothing."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from reelhouse.plans import fetch_history as fh
from reelhouse.plans import star_schema as ss
from reelhouse.plans import star_schema_sql as sql
from reelhouse.sources.tables import movie_docs, read_table
from reelhouse.streaming import jobs
from tests.compare import assert_same, rows_of
from tests.conftest import data_dir, duck


@pytest.fixture
def state(spark, tmp_path):
    spark.conf.set("spark.reelhouse.stateDir", str(tmp_path / "state"))
    yield tmp_path
    spark.conf.unset("spark.reelhouse.stateDir")


@pytest.mark.parametrize("job,statement", [
    (fh.movie_history_scd2, fh.MOVIE_HISTORY_SCD2_SQL),
    (ss.upsert_movies_latest, sql.UPSERT_MOVIES_LATEST_SQL),
    (ss.quarantine_bad_documents, sql.QUARANTINE_BAD_DOCUMENTS_SQL),
    (jobs.stream_load_movies, jobs.STREAM_LOAD_MOVIES_SQL),
    (jobs.stream_discovered_ids, jobs.STREAM_DISCOVERED_IDS_SQL),
    (jobs.stream_latest_popularity, jobs.STREAM_LATEST_POPULARITY_SQL),
    (jobs.stream_daily_fetch_counts, jobs.STREAM_DAILY_FETCH_COUNTS_SQL),
], ids=lambda x: getattr(x, "__name__", ""))
def test_second_run_changes_nothing(spark, state, job, statement):
    tables = data_dir("odd")
    want = duck(tables).execute(statement).fetchall()
    assert_same(job(spark, tables), want)
    assert_same(job(spark, tables), want)


def test_history_grows_with_each_input(spark, state):
    docs = movie_docs(spark, data_dir("sf0.001"))
    late = F.hash("source_file", "fetched_at") % 3 == 0
    for name, part in (("first", docs.where(~late)), ("second", docs.where(late))):
        part.write.parquet(str(state / name / "movie_docs.parquet"))
        history = fh.movie_history_scd2(spark, str(state / name))
    assert sorted(rows_of(history), key=repr) == sorted(rows_of(fh.movie_history_scd2_of(docs)), key=repr)


def test_history_keeps_fetches_that_left_the_folder(spark, state, monkeypatch):
    docs = movie_docs(spark, data_dir("sf0.001"))
    late = F.hash("source_file", "fetched_at") % 3 == 0
    for part in (docs.where(~late), docs.where(late)):
        monkeypatch.setattr(fh, "movie_docs", lambda *_, part=part: part)
        history = fh.movie_history_scd2(spark, str(state / "landing"))
    assert sorted(rows_of(history), key=repr) == sorted(rows_of(fh.movie_history_scd2_of(docs)), key=repr)


def test_documents_that_arrive_later_are_loaded(spark, state):
    docs = movie_docs(spark, data_dir("sf0.001"))
    for source in ss.STORED_SOURCES.values():
        read_table(spark, data_dir("sf0.001"), source).limit(0).write.parquet(str(state / "landing" / f"{source}.parquet"))
    late = F.col("id") % 2 == 0
    loaded = []
    for part in (docs.where(~late), docs.where(late), None):
        if part is not None:
            part.write.mode("append").parquet(str(state / "landing" / "movie_docs.parquet"))
        loaded.append({r["movie_id"] for r in ss.load_fact_movies(spark, str(state / "landing")).collect()})
    assert loaded[0] and loaded[1] and not loaded[0] & loaded[1]
    stored = ss.job_warehouse(spark, str(state / "landing")).read("fact_movies")
    assert stored.count() == len(loaded[0] | loaded[1]) and loaded[2] == loaded[1]


def test_stopped_stream_resumes_where_it_was(spark, state, monkeypatch):
    docs = movie_docs(spark, data_dir("sf0.001"))
    folder = str(state / "input")
    docs.repartition(4).write.parquet(folder)
    write = jobs.BatchFolderSink.write

    def stop_in_third_batch(sink, batch_id, rows):
        if batch_id == 2:
            raise RuntimeError("stopped for the test")
        write(sink, batch_id, rows)

    def run():
        return jobs.stream_latest_popularity_to(jobs.stream_table(spark, folder, max_files_per_trigger=1), str(state / "work"))

    monkeypatch.setattr(jobs.BatchFolderSink, "write", stop_in_third_batch)
    with pytest.raises(Exception, match="stopped for the test"):
        run()
    monkeypatch.undo()
    assert_same(run(), duck(data_dir("sf0.001")).execute(jobs.STREAM_LATEST_POPULARITY_SQL).fetchall())
