"""Totals of the loaded warehouse by genre, original language and release year."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.plans.star_schema import loaded_warehouse
from reelhouse.plans.star_schema_sql import MOVIE_BASE, MOVIE_COLUMNS
from reelhouse.sources.warehouse import ParquetWarehouse

WAREHOUSE_CUBE_SQL = f"""{MOVIE_BASE},
movies AS (SELECT movie_id, original_language, CAST(year(release_date) AS INTEGER) AS release_year, revenue, vote_average, vote_count
  FROM (SELECT {MOVIE_COLUMNS} FROM wh_movies UNION ALL BY NAME SELECT * FROM new_movies)),
links AS (SELECT movie_id, genre_id FROM wh_movie_genre
  UNION SELECT id, e.id FROM (SELECT id, unnest(genres) AS e FROM v) WHERE e.id IS NOT NULL AND id IN (SELECT movie_id FROM scope)),
rows AS (SELECT grouping(genre_id) = 0 AS by_genre, grouping(original_language) = 0 AS by_language, grouping(release_year) = 0 AS by_year,
    genre_id, original_language, release_year, list(DISTINCT movie_id) AS ids
  FROM movies LEFT JOIN links USING (movie_id) GROUP BY CUBE (genre_id, original_language, release_year))
SELECT by_genre, by_language, by_year, CAST(genre_id AS BIGINT) AS genre_id, r.original_language, r.release_year, count(*) AS movies,
  CAST(coalesce(sum(revenue), 0) AS BIGINT) AS total_revenue, avg(CAST(vote_average AS DOUBLE)) FILTER (vote_count > 0) AS avg_vote
FROM (SELECT * EXCLUDE ids, unnest(ids) AS movie_id FROM rows) r JOIN movies USING (movie_id)
GROUP BY by_genre, by_language, by_year, genre_id, r.original_language, r.release_year"""


def cube_of(warehouse: ParquetWarehouse) -> DataFrame:
    """Movies, revenue and mean vote for every combination of the three attributes and every subset of them.

    Rows that are split by genre come from the links, all others from the movies alone: no
    movie is ever counted twice in a row.  Tables stored earlier may repeat a link."""
    movies = warehouse.read("fact_movies").select(
        "movie_id", "original_language", F.year("release_date").alias("release_year"), "revenue",
        F.when(F.col("vote_count") > 0, F.col("vote_average").cast("double")).alias("vote"))
    links = warehouse.read("fact_movie_genre").select("movie_id", F.col("genre_id").cast("bigint").alias("genre_id")).distinct()

    def split(rows: DataFrame, by_genre: bool) -> DataFrame:
        attributes = ["genre_id", "original_language", "release_year"]
        always = attributes[:1] if by_genre else []
        sets = [[*always, *rest] for rest in ([], ["original_language"], ["release_year"], attributes[1:])]
        return rows.groupingSets([[F.col(c) for c in s] for s in sets], *[F.col(c) for c in always + attributes[1:]]).agg(
            F.lit(by_genre).alias("by_genre"), (F.grouping("original_language") == 0).alias("by_language"),
            (F.grouping("release_year") == 0).alias("by_year"), F.count("*").alias("movies"),
            F.coalesce(F.sum("revenue"), F.lit(0)).alias("total_revenue"), F.avg("vote").alias("avg_vote"))

    whole = split(movies, False).withColumn("genre_id", F.lit(None).cast("bigint"))
    return split(movies.join(links, "movie_id", "left"), True).unionByName(whole).select(
        "by_genre", "by_language", "by_year", "genre_id", "original_language", "release_year", "movies", "total_revenue", "avg_vote")


def warehouse_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the documents, then summarise the stored movies in every combination."""
    return cube_of(loaded_warehouse(spark, tables_dir))
