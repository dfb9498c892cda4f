"""The loaded warehouse as one complete document per movie, ready to be served."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.plans.star_schema import loaded_warehouse
from reelhouse.sources.warehouse import ParquetWarehouse

#: Columns of each list of elements; sorted by the columns before the first one named here.
CAST, CREW = ["credit_id", "name", "character_name"], ["credit_id", "name", "department", "job"]
VIDEOS, REVIEWS = ["video_id", "name", "site", "type", "key"], ["review_id", "content", "created_at", "url"]


def _listed(children: DataFrame, name: str, fields: list[str], first: list[Column] = []) -> DataFrame:
    """``(movie_id, name)``: each movie's children as an array ordered by ``first``, then the fields."""
    order = [c.alias(f"_{i}") for i, c in enumerate(first)]
    elements = F.array_sort(F.collect_list(F.struct(*order, *fields)))
    return children.groupBy("movie_id").agg(F.transform(elements, lambda e: F.struct(*[e[f].alias(f) for f in fields])).alias(name))


def _names(links: DataFrame, dimension: DataFrame, link: str, key: str, name: str) -> DataFrame:
    """``(movie_id, name)``: the distinct keys of the linked dimension rows in code-point order."""
    keys = dimension.select(F.col("id").alias(link), key)
    return links.join(keys, link).groupBy("movie_id").agg(F.sort_array(F.collect_set(key)).alias(name))


def movie_documents(warehouse: ParquetWarehouse) -> DataFrame:
    """One row per stored movie with its genres, languages, companies, credits, videos and reviews.

    Every child table is grouped by movie on its own before it meets the movie, so children
    never multiply each other.  Movies without children of a kind have an empty array."""
    read = warehouse.read
    genres = (read("fact_movie_genre").select("movie_id", F.col("genre_id").cast("bigint").alias("genre_id"))
              .join(read("dim_genre").select(F.col("id").alias("genre_id"), "name"), "genre_id", "left"))
    reviews = read("fact_reviews").join(read("dim_reviews").select(*REVIEWS), "review_id", "left")
    parts = [
        _listed(genres, "genres", ["genre_id", "name"]),
        _names(read("fact_movie_language"), read("dim_language"), "language_id", "iso_639_1", "languages"),
        _names(read("fact_production_companies"), read("dim_production_companies"), "company_id", "name", "companies"),
        _listed(read("fact_credits_cast"), "cast", CAST, [F.col("cast_id").isNull(), F.col("cast_id")]),
        _listed(read("fact_credits_crew"), "crew", CREW), _listed(read("fact_videos"), "videos", VIDEOS),
        _listed(reviews, "reviews", REVIEWS)]
    movies = read("fact_movies").select("movie_id", "title", "overview", "release_date", "runtime", "vote_average")
    for part in parts:
        movies = movies.join(part, "movie_id", "left")

    def whole(array: str) -> Column:
        return F.coalesce(array, F.array()).alias(array)

    return movies.select("movie_id", "title", "overview", "release_date", "runtime", "vote_average",
                         F.coalesce("genres.genre_id", F.array()).alias("genre_ids"), F.coalesce("genres.name", F.array()).alias("genre_names"),
                         *map(whole, ["languages", "companies", "cast", "crew", "videos", "reviews"]))


def movie_detail_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the documents, then put the warehouse back together as one document per movie."""
    return movie_documents(loaded_warehouse(spark, tables_dir))
