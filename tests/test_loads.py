"""Single-table loads and batch checks against their DuckDB statements."""

from __future__ import annotations

import pytest

from reelhouse.plans import batch_checks as bc
from reelhouse.plans import fetch_history as fh
from reelhouse.plans import star_schema as ss
from reelhouse.plans import star_schema_sql as sql
from tests.compare import assert_same
from tests.conftest import data_dir, duck

CASES = [
    (ss.load_fact_movies, sql.LOAD_FACT_MOVIES_SQL),
    (ss.load_dim_language, sql.LOAD_DIM_LANGUAGE_SQL),
    (ss.load_dim_genre, sql.LOAD_DIM_GENRE_SQL),
    (ss.load_dim_production_companies, sql.LOAD_DIM_PRODUCTION_COMPANIES_SQL),
    (ss.load_fact_movie_language, sql.LOAD_FACT_MOVIE_LANGUAGE_SQL),
    (ss.load_fact_movie_genre, sql.LOAD_FACT_MOVIE_GENRE_SQL),
    (ss.load_fact_reviews, sql.LOAD_FACT_REVIEWS_SQL),
    (ss.load_fact_production_companies, sql.LOAD_FACT_PRODUCTION_COMPANIES_SQL),
    (ss.load_fact_videos, sql.LOAD_FACT_VIDEOS_SQL),
    (ss.quarantine_bad_documents, sql.QUARANTINE_BAD_DOCUMENTS_SQL),
    (ss.upsert_movies_latest, sql.UPSERT_MOVIES_LATEST_SQL),
    (bc.check_orphan_credits, sql.CHECK_ORPHAN_CREDITS_SQL),
    (bc.invalid_release_dates, bc.INVALID_RELEASE_DATES_SQL),
    (bc.shared_video_conflicts, bc.SHARED_VIDEO_CONFLICTS_SQL),
    (bc.genre_name_conflicts, bc.GENRE_NAME_CONFLICTS_SQL),
    (bc.company_name_variants, bc.COMPANY_NAME_VARIANTS_SQL),
    (bc.check_repeated_keys_in_document, bc.CHECK_REPEATED_KEYS_IN_DOCUMENT_SQL),
    (bc.check_max_length_violations, bc.CHECK_MAX_LENGTH_VIOLATIONS_SQL),
    (fh.current_movie_snapshot, fh.CURRENT_MOVIE_SNAPSHOT_SQL),
    (fh.popularity_drift, fh.POPULARITY_DRIFT_SQL),
    (fh.title_changes, fh.TITLE_CHANGES_SQL),
    (fh.stored_title_mismatch, fh.STORED_TITLE_MISMATCH_SQL),
    (fh.duplicate_document_report, fh.DUPLICATE_DOCUMENT_REPORT_SQL),
    (fh.late_landing_report, fh.LATE_LANDING_REPORT_SQL),
    (fh.movie_history_scd2, fh.MOVIE_HISTORY_SCD2_SQL),
]


@pytest.mark.parametrize("query,statement", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_load_matches_sql(spark, query, statement, scale):
    tables = data_dir(scale)
    assert_same(query(spark, tables), duck(tables).execute(statement).fetchall())


@pytest.mark.parametrize("query,statement", [
    (ss.load_dim_reviews, sql.LOAD_DIM_REVIEWS_SQL),
    (ss.load_fact_credits_cast, sql.LOAD_FACT_CREDITS_CAST_SQL),
    (ss.load_fact_credits_crew, sql.LOAD_FACT_CREDITS_CREW_SQL),
], ids=["reviews", "cast", "crew"])
@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_load_with_unique_ids(spark, query, statement, scale):
    tables = data_dir(scale)
    rows = query(spark, tables)
    assert_same(rows.drop("id"), duck(tables).execute(statement).fetchall())
    ids = [r["id"] for r in rows.select("id").collect()]
    assert len(set(ids)) == len(ids) and min(ids, default=1) > 0
