"""The movie warehouse: twelve tables, their columns, types and rules.

The declarations below are the warehouse definition the loads write to and the audit
checks against: column order and Spark types, not-null columns, primary and unique
keys, foreign keys, and text limits in characters (``VARCHAR(n)``).
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql.types import (BooleanType, DataType, DateType, FloatType, IntegerType,
                               LongType, StringType, StructField, StructType)

INT, BIGINT, FLOAT, TEXT, DATE, BOOL = (IntegerType(), LongType(), FloatType(), StringType(),
                                        DateType(), BooleanType())


@dataclass(frozen=True)
class ForeignKey:
    columns: tuple[str, ...]
    parent: str
    parent_columns: tuple[str, ...]


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: tuple[tuple[str, DataType], ...]
    primary_key: tuple[str, ...]
    not_null: tuple[str, ...] = ()
    unique: tuple[tuple[str, ...], ...] = ()
    foreign_keys: tuple[ForeignKey, ...] = ()
    max_length: dict[str, int] = field(default_factory=dict)
    natural_key: tuple[str, ...] = ()
    surrogate_id: str | None = None

    @property
    def schema(self) -> StructType:
        return StructType([StructField(n, t, True) for n, t in self.columns])

    @property
    def column_names(self) -> list[str]:
        return [n for n, _ in self.columns]

    @property
    def match_key(self) -> tuple[str, ...]:
        return self.natural_key or self.primary_key


def _fk_movie(col: str = "movie_id") -> ForeignKey:
    return ForeignKey((col,), "fact_movies", ("movie_id",))


FACT_MOVIES = TableSpec(
    "fact_movies",
    (("movie_id", INT), ("title", TEXT), ("tagline", TEXT), ("overview", TEXT), ("runtime", INT),
     ("budget", BIGINT), ("revenue", BIGINT), ("release_date", DATE), ("launched", BOOL),
     ("vote_average", FLOAT), ("vote_count", INT), ("homepage", TEXT), ("imdb_id", TEXT),
     ("original_language", TEXT), ("popularity", FLOAT), ("poster_path", TEXT), ("backdrop_path", TEXT)),
    primary_key=("movie_id",), not_null=("movie_id", "title", "runtime"),
    # VARCHAR limits of the movie table.
    max_length={"title": 255, "homepage": 255, "imdb_id": 20, "original_language": 10,
                "poster_path": 255, "backdrop_path": 255})

FACT_VIDEOS = TableSpec(
    "fact_videos",
    (("video_id", TEXT), ("movie_id", INT), ("name", TEXT), ("site", TEXT), ("size", INT),
     ("type", TEXT), ("official", BOOL), ("published_at", DATE), ("key", TEXT), ("iso_639_1", TEXT)),
    primary_key=("video_id",), not_null=("video_id", "movie_id"),
    foreign_keys=(_fk_movie(),),
    # VARCHAR limits of the video table.
    max_length={"video_id": 255, "name": 255, "site": 100, "type": 100, "key": 100, "iso_639_1": 10},
    natural_key=("video_id",))

FACT_CREDITS_CAST = TableSpec(
    "fact_credits_cast",
    (("id", BIGINT), ("credit_id", TEXT), ("movie_id", INT), ("cast_id", INT), ("character_name", TEXT),
     ("name", TEXT), ("original_name", TEXT), ("known_for_department", TEXT), ("popularity", FLOAT),
     ("profile_path", TEXT)),
    primary_key=("id",), not_null=("id", "movie_id"), foreign_keys=(_fk_movie(),),
    # VARCHAR limits of the cast table.
    max_length={"credit_id": 100, "character_name": 255, "name": 255, "original_name": 255,
                "known_for_department": 100, "profile_path": 255},
    natural_key=("movie_id", "credit_id"), surrogate_id="id")

FACT_CREDITS_CREW = TableSpec(
    "fact_credits_crew",
    (("id", BIGINT), ("credit_id", TEXT), ("movie_id", INT), ("gender", INT),
     ("known_for_department", TEXT), ("name", TEXT), ("original_name", TEXT), ("popularity", FLOAT),
     ("profile_path", TEXT), ("department", TEXT), ("job", TEXT)),
    primary_key=("id",), not_null=("id", "movie_id"), foreign_keys=(_fk_movie(),),
    # VARCHAR limits of the crew table.
    max_length={"credit_id": 100, "known_for_department": 100, "name": 255, "original_name": 255,
                "profile_path": 255, "department": 100, "job": 100},
    natural_key=("movie_id", "credit_id"), surrogate_id="id")

DIM_LANGUAGE = TableSpec(
    "dim_language", (("id", BIGINT), ("iso_639_1", TEXT), ("english_name", TEXT)),
    primary_key=("id",), not_null=("id",), unique=(("iso_639_1",),),
    max_length={"iso_639_1": 10, "english_name": 100},
    natural_key=("iso_639_1",), surrogate_id="id")

FACT_MOVIE_LANGUAGE = TableSpec(
    "fact_movie_language", (("movie_id", INT), ("language_id", BIGINT)),
    primary_key=("movie_id", "language_id"), not_null=("movie_id", "language_id"),
    foreign_keys=(_fk_movie(), ForeignKey(("language_id",), "dim_language", ("id",))))

DIM_GENRE = TableSpec(
    "dim_genre", (("id", BIGINT), ("name", TEXT)),
    primary_key=("id",), not_null=("id",), max_length={"name": 100})

FACT_MOVIE_GENRE = TableSpec(
    "fact_movie_genre", (("movie_id", INT), ("genre_id", INT)),
    primary_key=("movie_id", "genre_id"), not_null=("movie_id", "genre_id"),
    foreign_keys=(_fk_movie(), ForeignKey(("genre_id",), "dim_genre", ("id",))))

DIM_REVIEWS = TableSpec(
    "dim_reviews", (("id", BIGINT), ("review_id", TEXT), ("content", TEXT), ("created_at", DATE),
                    ("url", TEXT)),
    primary_key=("id",), not_null=("id",), unique=(("review_id",),),
    max_length={"review_id": 100, "url": 255},
    natural_key=("review_id",), surrogate_id="id")

FACT_REVIEWS = TableSpec(
    "fact_reviews", (("movie_id", INT), ("review_id", TEXT)),
    primary_key=("movie_id", "review_id"), not_null=("movie_id", "review_id"),
    foreign_keys=(_fk_movie(), ForeignKey(("review_id",), "dim_reviews", ("review_id",))),
    max_length={"review_id": 255})

DIM_PRODUCTION_COMPANIES = TableSpec(
    "dim_production_companies", (("id", BIGINT), ("logo_path", TEXT), ("name", TEXT),
                                 ("origin_country", TEXT)),
    primary_key=("id",), not_null=("id",),
    max_length={"logo_path": 255, "name": 255, "origin_country": 10},
    natural_key=("name",), surrogate_id="id")

FACT_PRODUCTION_COMPANIES = TableSpec(
    "fact_production_companies", (("movie_id", INT), ("company_id", BIGINT)),
    primary_key=("movie_id", "company_id"), not_null=("movie_id", "company_id"),
    foreign_keys=(_fk_movie(), ForeignKey(("company_id",), "dim_production_companies", ("id",))))

# Load order: dimensions, then movies, then bridges and child facts.
LOAD_ORDER = (DIM_LANGUAGE, DIM_GENRE, DIM_REVIEWS, DIM_PRODUCTION_COMPANIES, FACT_MOVIES,
              FACT_MOVIE_LANGUAGE, FACT_MOVIE_GENRE, FACT_REVIEWS, FACT_PRODUCTION_COMPANIES,
              FACT_VIDEOS, FACT_CREDITS_CAST, FACT_CREDITS_CREW)

TABLES = {t.name: t for t in LOAD_ORDER}
