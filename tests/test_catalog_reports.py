"""Catalogue reports against their DuckDB statements on the small and odd tables."""

from __future__ import annotations

import pytest

from reelhouse.plans import catalog_reports as cr
from tests.compare import assert_same
from tests.conftest import duck

CASES = [
    (cr.genre_movie_revenue, cr.GENRE_MOVIE_REVENUE_SQL),
    (cr.genre_year_trend, cr.GENRE_YEAR_TREND_SQL),
    (cr.genre_pair_cooccurrence, cr.GENRE_PAIR_COOCCURRENCE_SQL),
    (cr.popularity_rank_within_genre, cr.POPULARITY_RANK_WITHIN_GENRE_SQL),
    (cr.language_movie_counts, cr.LANGUAGE_MOVIE_COUNTS_SQL),
    (cr.original_language_summary, cr.ORIGINAL_LANGUAGE_SUMMARY_SQL),
    (cr.company_filmography, cr.COMPANY_FILMOGRAPHY_SQL),
    (cr.company_genre_mix, cr.COMPANY_GENRE_MIX_SQL),
    (cr.company_country_summary, cr.COMPANY_COUNTRY_SUMMARY_SQL),
    (cr.yearly_release_summary, cr.YEARLY_RELEASE_SUMMARY_SQL),
    (cr.cumulative_revenue_by_year, cr.CUMULATIVE_REVENUE_BY_YEAR_SQL),
    (cr.official_trailer_coverage, cr.OFFICIAL_TRAILER_COVERAGE_SQL),
    (cr.movie_roi_ranking, cr.MOVIE_ROI_RANKING_SQL),
    (cr.top_by_popularity, cr.TOP_BY_POPULARITY_SQL),
    (cr.top_cast_by_movies, cr.TOP_CAST_BY_MOVIES_SQL),
    (cr.director_summary, cr.DIRECTOR_SUMMARY_SQL),
    (cr.crew_department_counts, cr.CREW_DEPARTMENT_COUNTS_SQL),
    (cr.crew_gender_by_department, cr.CREW_GENDER_BY_DEPARTMENT_SQL),
    (cr.cast_size_distribution, cr.CAST_SIZE_DISTRIBUTION_SQL),
    (cr.people_in_cast_and_crew, cr.PEOPLE_IN_CAST_AND_CREW_SQL),
    (cr.review_monthly_activity, cr.REVIEW_MONTHLY_ACTIVITY_SQL),
    (cr.most_reviewed_movies, cr.MOST_REVIEWED_MOVIES_SQL),
    (cr.review_length_by_genre, cr.REVIEW_LENGTH_BY_GENRE_SQL),
    (cr.video_site_type_summary, cr.VIDEO_SITE_TYPE_SUMMARY_SQL),
    (cr.movie_child_counts, cr.MOVIE_CHILD_COUNTS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_report_matches_sql(spark, query, sql, scale):
    from tests.conftest import data_dir
    tables = data_dir(scale)
    assert_same(query(spark, tables), duck(tables).execute(sql).fetchall())
