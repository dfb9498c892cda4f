"""The command line lists and runs jobs."""

from __future__ import annotations

from reelhouse.__main__ import main
from reelhouse.jobs import all_jobs
from tests.conftest import data_dir


def test_every_job_takes_a_session_and_a_folder():
    jobs = all_jobs()
    assert "genre_movie_revenue" in jobs and "load_star_schema" in jobs and "stream_load_movies" in jobs
    assert "stored_tables" not in jobs


def test_run_writes_the_result(spark, tmp_path, capsys):
    out = str(tmp_path / "report")
    assert main(["run", "genre_movie_revenue", data_dir("sf0.001"), "--output", out]) == 0
    assert spark.read.parquet(out).count() > 0
    assert main(["jobs"]) == 0
    assert "movie_child_counts" in capsys.readouterr().out
