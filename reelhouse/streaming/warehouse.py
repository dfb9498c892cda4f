"""Keeping the whole warehouse up to date while documents arrive.

Each micro-batch is one load of the warehouse.  Links, videos and credits may arrive before
a document that makes their movie acceptable.  Documents of movies that are not stored yet
are therefore parked, and loaded again together with the batch that brings their movie.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.plans import star_loads as loads
from reelhouse.plans.star_schema import job_warehouse, run_star_schema
from reelhouse.session import scratch_path
from reelhouse.sources.tables import MOVIE_DOCS, table_path
from reelhouse.sources.warehouse import ParquetWarehouse
from reelhouse.streaming.sinks import BatchFolderSink, run_until_caught_up, stream_table


STREAM_LOAD_WAREHOUSE_SQL = """WITH d AS (SELECT * FROM movie_docs WHERE id IS NOT NULL),
m AS (SELECT movie_id AS id FROM wh_movies UNION SELECT id FROM d WHERE title IS NOT NULL AND runtime IS NOT NULL
  AND NOT coalesce(length(title) > 255 OR length(homepage) > 255 OR length(poster_path) > 255 OR length(backdrop_path) > 255
                   OR length(imdb_id) > 20 OR length(original_language) > 10, false)),
l AS (SELECT id, unnest(spoken_languages).iso_639_1 AS k FROM d), g AS (SELECT id, unnest(genres).id AS k FROM d),
c AS (SELECT id, unnest(production_companies).name AS k FROM d), r AS (SELECT id, unnest(reviews.results).id AS k FROM d),
v AS (SELECT id, unnest(videos.results) AS e FROM d), a AS (SELECT id, unnest(credits."cast").credit_id AS k FROM d),
w AS (SELECT id, unnest(credits.crew) AS e FROM d),
companies AS (SELECT name FROM wh_companies UNION ALL SELECT DISTINCT k FROM c WHERE k IS NOT NULL AND k NOT IN (SELECT name FROM wh_companies))
SELECT 'dim_language' AS table_name, (SELECT count(*) FROM (SELECT iso_639_1 FROM wh_languages UNION SELECT k FROM l WHERE k IS NOT NULL)) AS total_rows
UNION ALL SELECT 'dim_genre', (SELECT count(*) FROM (SELECT id FROM wh_genres UNION SELECT k FROM g WHERE k IS NOT NULL))
UNION ALL SELECT 'dim_reviews', (SELECT count(DISTINCT k) FROM r)
UNION ALL SELECT 'dim_production_companies', (SELECT count(*) FROM companies)
UNION ALL SELECT 'fact_movies', (SELECT count(*) FROM m)
UNION ALL SELECT 'fact_movie_language', (SELECT count(*) FROM (SELECT DISTINCT id, k FROM l SEMI JOIN m USING (id) WHERE k IS NOT NULL))
UNION ALL SELECT 'fact_movie_genre', (SELECT count(*) FROM wh_movie_genre) + (SELECT count(*) FROM (
  SELECT id, k FROM g SEMI JOIN m USING (id) WHERE k IS NOT NULL EXCEPT SELECT movie_id, genre_id FROM wh_movie_genre))
UNION ALL SELECT 'fact_reviews', (SELECT count(*) FROM (SELECT DISTINCT id, k FROM r SEMI JOIN m USING (id) WHERE k IS NOT NULL))
UNION ALL SELECT 'fact_production_companies', (SELECT count(*) FROM (SELECT DISTINCT id, k FROM c SEMI JOIN m USING (id)) JOIN companies ON k = name)
UNION ALL SELECT 'fact_videos', (SELECT count(DISTINCT e.id) FROM v SEMI JOIN m USING (id) WHERE NOT coalesce(length(e.id) > 255
  OR length(e.name) > 255 OR length(e.site) > 100 OR length(e.type) > 100 OR length(e.key) > 100 OR length(e.iso_639_1) > 10, false))
UNION ALL SELECT 'fact_credits_cast', (SELECT count(*) FROM (SELECT DISTINCT id, k FROM a SEMI JOIN m USING (id) WHERE k IS NOT NULL))
UNION ALL SELECT 'fact_credits_crew', (SELECT count(*) FROM (SELECT DISTINCT id, e.credit_id FROM w SEMI JOIN m USING (id) WHERE e.credit_id IS NOT NULL
  AND NOT coalesce(length(e.credit_id) > 100 OR length(e.known_for_department) > 100 OR length(e.name) > 255 OR length(e.original_name) > 255
                   OR length(e.profile_path) > 255 OR length(e.department) > 100 OR length(e.job) > 100, false)))"""


def first_acceptable(docs: DataFrame) -> DataFrame:
    """Each movie's first arriving document that keeps the movie rules; the latest fetched one among equals."""
    columns = [*loads.MOVIE_SOURCE_COLUMNS, "source_file", "fetched_at"]
    arrival = F.struct("landed_at", -F.unix_micros("fetched_at"))
    ok = docs.where(F.col("id").isNotNull() & loads.movie_rule().isNull())
    return ok.groupBy("id").agg(F.min_by(F.struct(*columns), arrival).alias("first")).select("id", "first.*")


def worked_out(rows: DataFrame, label: str) -> DataFrame:
    """``rows`` written to the shared folder and read back, of which each reader takes only the columns it needs."""
    path = scratch_path(rows.sparkSession, label)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def stream_into_warehouse(docs: DataFrame, warehouse: ParquetWarehouse) -> None:
    """Load everything that the stream of documents has now, micro-batch by micro-batch.

    Progress and parked documents lie beside the warehouse.  A batch that was stopped
    part-way is loaded again: tables that have it are skipped, the others take it whole."""
    spark = warehouse.spark
    parked = BatchFolderSink(spark, f"{warehouse.root}/_parked", docs.schema)

    def handle(batch: DataFrame, batch_id: int) -> None:
        name = f"stream-{batch_id}"
        arrived = batch.where(F.col("id").isNotNull())
        movies = first_acceptable(arrived)
        stored = warehouse.read("fact_movies", name).select(F.col("movie_id").cast("bigint").alias("id"))
        # Every table's load reads these again, so they are worked out once.
        accepted = worked_out(movies.select("id"), "accepted-movies")
        parked.write(batch_id, arrived.join(stored.unionByName(accepted), "id", "left_anti"))
        released = worked_out(parked.read(before=batch_id).join(accepted, "id", "left_semi"), "released-documents")
        run_star_schema(warehouse, arrived.unionByName(released), name, movies=movies)

    run_until_caught_up(docs, handle, f"{warehouse.root}/_progress")


def stream_load_warehouse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keep all twelve warehouse tables up to date while documents arrive; tell how many rows each has."""
    warehouse = job_warehouse(spark, tables_dir, "streamed-warehouse")
    stream_into_warehouse(stream_table(spark, table_path(tables_dir, MOVIE_DOCS)), warehouse)
    return warehouse.row_counts()
