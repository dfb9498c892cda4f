"""Which keys of a batch the warehouse already holds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.operators.nested import distinct_keys
from reelhouse.plans.star_schema import job_warehouse
from reelhouse.sources.key_index import KeyIndex
from reelhouse.sources.tables import movie_docs

LOOK_UP_STORED_KEYS_SQL = """WITH v AS (SELECT * FROM movie_docs WHERE id IS NOT NULL),
keys AS (SELECT 'fact_movies' AS table_name, id AS movie_id, NULL AS key_value FROM v
  UNION SELECT 'fact_movie_genre', id, CAST(e.id AS VARCHAR) FROM (SELECT id, unnest(genres) AS e FROM v) WHERE e.id IS NOT NULL
  UNION SELECT 'dim_genre', NULL, CAST(e.id AS VARCHAR) FROM (SELECT unnest(genres) AS e FROM v) WHERE e.id IS NOT NULL
  UNION SELECT 'dim_language', NULL, e.iso_639_1 FROM (SELECT unnest(spoken_languages) AS e FROM v) WHERE e.iso_639_1 IS NOT NULL
  UNION SELECT 'dim_production_companies', NULL, e.name FROM (SELECT unnest(production_companies) AS e FROM v) WHERE e.name IS NOT NULL),
held AS (SELECT 'fact_movies' AS table_name, movie_id, NULL AS key_value, NULL AS id FROM wh_movies
  UNION ALL SELECT 'fact_movie_genre', movie_id, CAST(genre_id AS VARCHAR), NULL FROM wh_movie_genre
  UNION ALL SELECT 'dim_genre', NULL, CAST(id AS VARCHAR), id FROM wh_genres
  UNION ALL SELECT 'dim_language', NULL, iso_639_1, id FROM wh_languages
  UNION ALL SELECT 'dim_production_companies', NULL, name, id FROM wh_companies)
SELECT k.table_name, k.movie_id, k.key_value, count(h.table_name) > 0 AS stored, min(h.id) AS stored_id
FROM keys k LEFT JOIN held h ON h.table_name = k.table_name AND h.movie_id IS NOT DISTINCT FROM k.movie_id
  AND h.key_value IS NOT DISTINCT FROM k.key_value
GROUP BY ALL"""


def batch_keys(docs: DataFrame) -> DataFrame:
    """``(table_name, movie_id, key_value)``: the distinct keys that documents bring, in one pass over them."""
    def keys(table: str, values: Column, of_movie: bool = False) -> Column:
        return F.transform(values, lambda v: F.struct(F.lit(table).alias("table_name"), (F.col("id") if of_movie else F.lit(None)).cast("bigint").alias("movie_id"),
                                                      v.cast("string").alias("key_value")))

    genres = distinct_keys("genres", "id")
    every = F.concat(keys("fact_movies", F.array(F.lit(None).cast("string")), True), keys("fact_movie_genre", genres, True), keys("dim_genre", genres),
                     keys("dim_language", distinct_keys("spoken_languages", "iso_639_1")),
                     keys("dim_production_companies", distinct_keys("production_companies", "name")))
    return docs.where(F.col("id").isNotNull()).select(F.explode(every).alias("key")).select("key.*").distinct()


def look_up_stored_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every key of the documents, and whether and under which id the stored tables hold it."""
    index = KeyIndex(job_warehouse(spark, tables_dir, "indexed-warehouse"))
    index.refresh()
    return index.look_up(batch_keys(movie_docs(spark, tables_dir)))
