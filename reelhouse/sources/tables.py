"""Reading the landed input tables.

Every input is one Parquet dataset named ``<name>.parquet`` inside a folder the
caller passes.  Reads are lazy, so Catalyst prunes columns and pushes filters
into the scan of each job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

MOVIE_DOCS = "movie_docs"
DISCOVER_PAGES = "discover_pages"
RAW_FILES = "raw_files"
WH_MOVIES = "wh_movies"
WH_MOVIE_GENRE = "wh_movie_genre"
WH_LANGUAGES = "wh_languages"
WH_GENRES = "wh_genres"
WH_COMPANIES = "wh_companies"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Open one landed table of the folder."""
    return spark.read.parquet(table_path(tables_dir, name))


def movie_docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, MOVIE_DOCS)


def discover_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, DISCOVER_PAGES)


def raw_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, RAW_FILES)
