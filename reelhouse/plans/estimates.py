"""Approximate answers with bounded error, computed from mergeable per-task summaries.

``approx_count_distinct`` (HyperLogLog++) and ``percentile_approx`` (Greenwald–Khanna
quantile summaries) are partial aggregates: every task builds a small sketch per group
and only sketches cross the shuffle, so a genre holding most movies costs no more
than any other.  Heavy hitters are few enough to be counted exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.operators.latest import current_movies
from reelhouse.operators.nested import distinct_keys, pruned_array
from reelhouse.sources.tables import movie_docs


def _people() -> F.Column:
    """Distinct non-null names credited in cast or crew of a movie."""
    return F.array_distinct(F.concat(distinct_keys("cast", "name"), distinct_keys("crew", "name")))


def distinct_people_by_genre(docs: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Per genre: exact movie count and an estimate of distinct people (cast or crew).

    The standard error of the estimate is ``relative_error``; 0.01 keeps it well inside
    a 5% bound."""
    movies = current_movies(docs, genres=pruned_array("genres", ["id"]),
                            cast=pruned_array("credits.cast", ["name"]),
                            crew=pruned_array("credits.crew", ["name"])).select(
        "id", distinct_keys("genres", "id").alias("genre_ids"), _people().alias("people"))
    per_genre = movies.select(F.explode("genre_ids").alias("genre_id"), "people")
    counts = per_genre.groupBy("genre_id").agg(F.count("*").alias("movies"))
    people = (per_genre.select("genre_id", F.explode("people").alias("name"))
              .groupBy("genre_id").agg(F.approx_count_distinct("name", relative_error).alias("people_estimate")))
    return (counts.join(people, "genre_id", "left")
            .select("genre_id", "movies",
                    F.coalesce("people_estimate", F.lit(0)).cast("double").alias("people_estimate")))


def approx_distinct_people_by_genre(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate how many distinct people worked on each genre's movies."""
    return distinct_people_by_genre(movie_docs(spark, tables_dir))


def runtime_quantiles_by_genre(docs: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per genre: runtimes above 0 counted exactly, and approximate median and 90th
    percentile runtimes taken from the data (rank error at most n / accuracy)."""
    movies = (current_movies(docs, "runtime", genres=pruned_array("genres", ["id"])).where(F.col("runtime") > 0)
              .select("runtime", F.explode(distinct_keys("genres", "id")).alias("genre_id")))
    summary = movies.groupBy("genre_id").agg(
        F.count("*").alias("movies"),
        F.percentile_approx("runtime", [0.5, 0.9], accuracy).alias("q"))
    return summary.select("genre_id", "movies", F.col("q")[0].cast("bigint").alias("median_runtime"),
                          F.col("q")[1].cast("bigint").alias("p90_runtime"))


def approx_runtime_quantiles_by_genre(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 90th-percentile runtime per genre."""
    return runtime_quantiles_by_genre(movie_docs(spark, tables_dir))


def heavy_hitter_cast(docs: DataFrame, report_share: float = 0.002) -> DataFrame:
    """Cast names holding at least ``report_share`` of all (movie, name) credits.

    Names are counted before the shuffle and added up after it, so the counts are exact
    and a name in most credits costs no more than a rare one."""
    credits = (current_movies(docs, cast=pruned_array("credits.cast", ["name"]))
               .select(F.explode(distinct_keys("cast", "name")).alias("name")))
    counts = credits.groupBy("name").agg(F.count("*").alias("credits")).checkpoint(eager=True)
    total = counts.agg(F.sum("credits")).first()[0] or 0
    return (counts.where(F.col("credits") >= F.lit(total * report_share))
            .select("name", F.col("credits").cast("double").alias("estimated_credits")))


def approx_heavy_hitter_cast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cast names that hold a large share of all cast credits, with their counts."""
    return heavy_hitter_cast(movie_docs(spark, tables_dir))
