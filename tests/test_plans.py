"""Physical plans of the reports: no Python in the hot path, no cartesian products,
filters and column pruning at the scan, and single-partition steps only over
bounded, already aggregated rows."""

from __future__ import annotations

import itertools

import pytest

from reelhouse.plans import catalog_reports as cr
from reelhouse.plans import estimates, fetch_history
from tests.conftest import data_dir

_view_names = (f"plan_view_{i}" for i in itertools.count())

REPORTS = [
    cr.genre_movie_revenue, cr.genre_year_trend, cr.genre_pair_cooccurrence, cr.popularity_rank_within_genre,
    cr.language_movie_counts, cr.original_language_summary, cr.company_filmography, cr.company_genre_mix,
    cr.company_country_summary, cr.yearly_release_summary, cr.cumulative_revenue_by_year,
    cr.official_trailer_coverage, cr.movie_roi_ranking, cr.top_by_popularity, cr.top_cast_by_movies,
    cr.director_summary, cr.crew_department_counts, cr.crew_gender_by_department, cr.cast_size_distribution,
    cr.people_in_cast_and_crew, cr.review_monthly_activity, cr.most_reviewed_movies, cr.review_length_by_genre,
    cr.video_site_type_summary, cr.movie_child_counts, fetch_history.current_movie_snapshot,
    fetch_history.popularity_drift, fetch_history.duplicate_document_report, fetch_history.movie_history_scd2,
    estimates.approx_distinct_people_by_genre, estimates.approx_runtime_quantiles_by_genre,
]

# Reports whose single-partition step runs over a bounded set of rows: the kept rows of
# a top-k, or one row per calendar year.
BOUNDED_SINGLE_PARTITION = {"cumulative_revenue_by_year", "movie_roi_ranking", "top_by_popularity",
                            "top_cast_by_movies", "most_reviewed_movies"}


def plan_of(spark, df) -> str:
    name = next(_view_names)
    df.createOrReplaceTempView(name)
    return spark.sql(f"EXPLAIN FORMATTED SELECT * FROM {name}").collect()[0][0]


@pytest.mark.parametrize("report", REPORTS, ids=[r.__name__ for r in REPORTS])
def test_report_plan_shape(spark, report):
    plan = plan_of(spark, report(spark, data_dir("sf0.001")))
    for forbidden in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert forbidden not in plan
    if report.__name__ not in BOUNDED_SINGLE_PARTITION:
        assert "SinglePartition" not in plan
    for line in plan.splitlines():
        if line.startswith("ReadSchema:") and "movie_docs" in plan:
            # never the whole nested document: cast, crew and review texts stay unread
            # unless the report names them
            assert "character:" not in line and "profile_path:" not in line


def test_latest_rows_reduce_before_the_shuffle(spark):
    plan = plan_of(spark, cr.genre_movie_revenue(spark, data_dir("sf0.001")))
    assert "partial_max_by" in plan
    assert "PushedFilters: [IsNotNull(id)]" in plan


def test_top_n_per_genre_is_limited_before_the_shuffle(spark):
    plan = plan_of(spark, cr.popularity_rank_within_genre(spark, data_dir("sf0.001")))
    assert "WindowGroupLimit" in plan


LOADS = ["load_fact_movies", "load_dim_genre", "load_fact_movie_genre", "load_fact_reviews",
         "load_fact_videos", "load_fact_credits_crew", "quarantine_bad_documents", "upsert_movies_latest"]


@pytest.mark.parametrize("name", LOADS)
def test_load_plans_stay_in_the_jvm(spark, name):
    from reelhouse.plans import star_schema
    plan = plan_of(spark, getattr(star_schema, name)(spark, data_dir("sf0.001")))
    for forbidden in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert forbidden not in plan
    if name != "load_fact_credits_crew":
        # numbering surrogate ids orders one row per partition in a single task; no other
        # load has a single-partition step
        assert "SinglePartition" not in plan
