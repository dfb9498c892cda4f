"""Load rules on a handful of hand-made documents with known outcomes."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampType

from reelhouse.plans import star_loads as loads
from reelhouse.sources.raw_zone import DOCUMENT_SCHEMA

SCHEMA = StructType([*DOCUMENT_SCHEMA.fields, StructField("source_file", StringType()),
                     StructField("fetched_at", TimestampType()), StructField("landed_at", TimestampType())])
T1, T2 = dt.datetime(2024, 5, 1, 10), dt.datetime(2024, 5, 2, 10)


def doc(movie_id, title, fetched, **fields):
    base = {f.name: None for f in SCHEMA.fields}
    base.update(id=movie_id, title=title, runtime=100, source_file=f"raw/movie_{movie_id}_{fetched:%d}.json",
                fetched_at=fetched, landed_at=fetched)
    base.update(fields)
    return base


def cast(credit_id, name, character="Hero"):
    return {"credit_id": credit_id, "cast_id": 1, "character": character, "name": name, "original_name": name,
            "known_for_department": "Acting", "popularity": 1.5, "profile_path": None}


def crew(credit_id, name, department="Directing", job="Director"):
    return {"credit_id": credit_id, "gender": 2, "known_for_department": department, "name": name,
            "original_name": name, "popularity": 0.5, "profile_path": None, "department": department, "job": job}


def video(video_id, name="Teaser", type_="Trailer"):
    return {"id": video_id, "name": name, "site": "YouTube", "size": 1080, "type": type_, "official": True,
            "published_at": "2021-06-23T23:58:32-05:00", "key": "k", "iso_639_1": "en"}


@pytest.fixture(scope="module")
def docs(spark):
    # made-up documents exercising each rule once
    rows = [
        doc(1, "Alpha", T1,
            genres=[{"id": 1, "name": "drama"}, {"id": 1, "name": "Drama"}, {"id": None, "name": "x"}],
            spoken_languages=[{"iso_639_1": "en", "english_name": "English"},
                              {"iso_639_1": None, "english_name": "?"}],
            production_companies=[{"logo_path": "/b.png", "name": "Studio", "origin_country": "US"},
                                  {"logo_path": "/a.png", "name": "Studio", "origin_country": "GB"},
                                  {"logo_path": None, "name": "studio", "origin_country": "US"},
                                  {"logo_path": None, "name": None, "origin_country": "FR"}],
            reviews={"results": [{"id": "r1", "content": "good", "created_at": "2021-06-23T23:58:32-05:00",
                                  "url": "u"}]},
            videos={"results": [video("v1"), video(None)]},
            credits={"cast": [cast("c1", "N" * 300), cast("c1", "N" * 300), cast(None, "nobody")],
                     "crew": [crew("k1", "Ann"), crew("k2", "Bob", department="D" * 101)]}),
        doc(1, "Alpha 2", T2),
        doc(2, None, T1, credits={"cast": [cast("c2", "Orphan")], "crew": []}),
        doc(3, "Gamma", T1, videos={"results": [video("v1", name="Other cut")]}),
        doc(None, None, T1, status_code=34, success=False, runtime=None),
    ]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    from reelhouse.plans import star_model as m
    return {t.name: spark.createDataFrame([], t.schema) for t in m.LOAD_ORDER}


def rules(out):
    return sorted((r["rule"], r["movie_id"], r["key_value"]) for r in out.rejected.collect())


def test_movies_take_latest_valid_document(docs, empty):
    out = loads.fact_movies(docs, empty["fact_movies"])
    assert sorted((r["movie_id"], r["title"]) for r in out.rows.collect()) == [(1, "Alpha 2"), (3, "Gamma")]
    assert rules(out) == [("null_title", 2, "2")]


def test_dimensions(docs, empty):
    genres = loads.dim_genre(docs, empty["dim_genre"])
    assert [tuple(r) for r in genres.rows.collect()] == [(1, "Drama")]
    assert [r for r, *_ in rules(genres)] == ["null_key"]
    languages = loads.dim_language(docs, empty["dim_language"])
    assert [tuple(r) for r in languages.rows.collect()] == [(1, "en", "English")]
    companies = loads.dim_production_companies(docs, empty["dim_production_companies"])
    assert sorted(tuple(r) for r in companies.rows.collect()) == [
        (1, "/a.png", "Studio", "GB"), (2, None, "studio", "US")]
    reviews = loads.dim_reviews(docs, empty["dim_reviews"])
    assert [tuple(r) for r in reviews.rows.collect()] == [(1, "r1", "good", dt.date(2021, 6, 23), "u")]


def test_children(docs, empty):
    scope = loads.movie_scope(empty["fact_movies"], loads.fact_movies(docs, empty["fact_movies"]).rows)
    videos = loads.fact_videos(docs, scope, empty["fact_videos"])
    assert [(r["video_id"], r["movie_id"], r["published_at"]) for r in videos.rows.collect()] == [
        ("v1", 1, dt.date(2021, 6, 23))]
    assert rules(videos) == [("null_key", 1, None), ("video_conflict", 3, "v1")]
    cast_out = loads.fact_credits_cast(docs, scope, empty["fact_credits_cast"])
    assert [(r["credit_id"], r["movie_id"], r["name"], r["character_name"]) for r in cast_out.rows.collect()] == [
        ("c1", 1, None, "Hero")]
    assert rules(cast_out) == [("null_key", 1, None), ("orphan_movie", 2, "c2")]
    crew_out = loads.fact_credits_crew(docs, scope, empty["fact_credits_crew"])
    assert [(r["credit_id"], r["name"]) for r in crew_out.rows.collect()] == [("k1", "Ann")]
    assert rules(crew_out) == [("too_long", 1, "k2")]


def test_review_dates_that_are_not_dates_fail_the_load(spark, docs, empty):
    review = F.struct(F.lit("r9").alias("id"), F.lit("text").alias("content"),
                      F.lit("yesterday").alias("created_at"), F.lit("u").alias("url"))
    bad = docs.limit(1).withColumn("reviews", F.struct(F.array(review).alias("results")))
    with pytest.raises(Exception, match="not a date"):
        loads.dim_reviews(bad, empty["dim_reviews"]).rows.collect()
