"""Structured Streaming jobs over landed documents, discovery pages and raw files.

Each job reads its table as a file stream, keeps its progress in a checkpoint under
``work_dir`` and writes micro-batches idempotently, so it can stop at any point and
resume from saved progress without duplicates or loss.  ``*_to`` functions take the
stream and a work folder; the ``(spark, tables_dir)`` functions run the stream over
the landed table until it has caught up and return the final result.  They keep their
work in the state folder, where the next run goes on.

Two state strategies are used:

* Spark's own state store, through a streaming aggregation in update mode, where the
  state is one small row per key (latest popularity, first sighting of an id, first
  arrival of a review).  Each micro-batch appends the keys it changed to a changelog;
  the result is the last change of every key.
* Insert-only key tables for exact distinct counts over unbounded windows (daily
  fetch counts): each micro-batch anti-joins its keys against the keys already seen,
  records the new ones, and appends per-window increments.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.functions.dates import MICROS_PER_DAY, utc_day
from reelhouse.plans import star_loads as loads
from reelhouse.plans.raw_intake import parsed_summary
from reelhouse.session import state_path
from reelhouse.sources import raw_zone
from reelhouse.sources.tables import DISCOVER_PAGES, MOVIE_DOCS, RAW_FILES, table_path
from reelhouse.streaming.sinks import BATCH, BatchFolderSink, run_until_caught_up, stream_table


def _latest_change(changelog: DataFrame, keys: list[str]) -> DataFrame:
    """The last emitted version of every key of an update-mode changelog."""
    values = [c for c in changelog.columns if c not in keys and c != BATCH]
    latest = changelog.groupBy(*keys).agg(F.max_by(F.struct(*values), BATCH).alias("v"))
    return latest.select(*keys, *[F.col(f"v.{c}").alias(c) for c in values])


# ---------------------------------------------------------------- movies, insert-once

LOADED_MOVIE_SCHEMA = "movie_id int, title string, popularity float, fetched_at timestamp, landed_at timestamp"


STREAM_LOAD_MOVIES_SQL = """WITH ok AS (SELECT * FROM movie_docs WHERE id IS NOT NULL AND title IS NOT NULL
  AND runtime IS NOT NULL AND NOT coalesce(length(title) > 255 OR length(homepage) > 255 OR length(poster_path) > 255
  OR length(backdrop_path) > 255 OR length(imdb_id) > 20 OR length(original_language) > 10, false)),
f AS (SELECT * FROM ok QUALIFY row_number() OVER (PARTITION BY id ORDER BY landed_at, fetched_at DESC) = 1)
SELECT CAST(id AS INTEGER) AS movie_id, title, CAST(popularity AS FLOAT) AS popularity, fetched_at, landed_at FROM f"""


def stream_load_movies_to(docs: DataFrame, work_dir: str) -> DataFrame:
    """Insert each movie once, from its first arriving document that keeps the movie
    rules (least landed_at, then latest fetched_at); later documents are ignored."""
    spark = docs.sparkSession
    target = BatchFolderSink(spark, f"{work_dir}/fact_movies", LOADED_MOVIE_SCHEMA)

    def handle(batch: DataFrame, batch_id: int) -> None:
        ok = batch.where(F.col("id").isNotNull() & loads.movie_rule().isNull())
        arrival = F.struct(F.col("landed_at"), (-F.unix_micros("fetched_at")).alias("later_first"))
        first = (ok.groupBy("id")
                 .agg(F.min_by(F.struct("title", "popularity", "fetched_at", "landed_at"), arrival).alias("d"))
                 .select(F.col("id").cast("int").alias("movie_id"), "d.title",
                         F.col("d.popularity").cast("float").alias("popularity"), "d.fetched_at", "d.landed_at"))
        stored = target.read(before=batch_id).select("movie_id")
        target.write(batch_id, first.join(stored, "movie_id", "left_anti"))

    run_until_caught_up(docs, handle, f"{work_dir}/checkpoint")
    return target.read()


def stream_load_movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Continuously insert movies as documents arrive, each movie once."""
    return stream_load_movies_to(stream_table(spark, table_path(tables_dir, MOVIE_DOCS)),
                                 state_path(spark, "stream-load-movies"))


# ---------------------------------------------------------------- per-key state

def _stateful(agg: DataFrame, keys: list[str], work_dir: str, schema: str) -> DataFrame:
    spark = agg.sparkSession
    changelog = BatchFolderSink(spark, f"{work_dir}/changelog", schema)
    run_until_caught_up(agg, lambda df, batch_id: changelog.write(batch_id, df), f"{work_dir}/checkpoint",
                        output_mode="update")
    return _latest_change(changelog.read(with_batch=True), keys)


STREAM_DISCOVERED_IDS_SQL = """WITH e AS (SELECT crawl_id, page, fetched_at, x.id AS id
  FROM (SELECT crawl_id, page, fetched_at, unnest(results) AS x FROM discover_pages) WHERE x.id IS NOT NULL),
f AS (SELECT id, fetched_at AS first_fetched_at, crawl_id AS first_crawl_id, page AS first_page FROM e
      QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at, crawl_id, page) = 1),
c AS (SELECT id, count(*) AS listings FROM e GROUP BY id)
SELECT * FROM f JOIN c USING (id)"""


def stream_discovered_ids_to(pages: DataFrame, work_dir: str) -> DataFrame:
    """Running list of listed ids: first sighting (least fetched_at, then smallest crawl
    and page) and the number of listings, updated as pages stream in."""
    entries = (pages.select("crawl_id", "page", "fetched_at", F.explode("results.id").alias("id"))
               .where(F.col("id").isNotNull()))
    agg = entries.groupBy("id").agg(F.min(F.struct("fetched_at", "crawl_id", "page")).alias("first"),
                                    F.count("*").alias("listings"))
    flat = agg.select("id", F.col("first.fetched_at").alias("first_fetched_at"),
                      F.col("first.crawl_id").alias("first_crawl_id"), F.col("first.page").alias("first_page"),
                      "listings")
    return _stateful(flat, ["id"], work_dir, "id bigint, first_fetched_at timestamp, first_crawl_id bigint, "
                                            "first_page int, listings bigint")


def stream_discovered_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keep a running list of every movie id ever listed by discovery."""
    return stream_discovered_ids_to(stream_table(spark, table_path(tables_dir, DISCOVER_PAGES)),
                                    state_path(spark, "stream-discovered-ids"))


STREAM_LATEST_POPULARITY_SQL = """SELECT id, popularity, fetched_at FROM movie_docs WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) = 1"""


def stream_latest_popularity_to(docs: DataFrame, work_dir: str) -> DataFrame:
    """Each movie's popularity at its greatest fetched_at; rows arriving late with an
    older fetched_at never replace a newer one."""
    agg = (docs.where(F.col("id").isNotNull()).groupBy("id")
           .agg(F.max(F.struct("fetched_at", "popularity")).alias("m"))
           .select("id", F.col("m.popularity").alias("popularity"), F.col("m.fetched_at").alias("fetched_at")))
    return _stateful(agg, ["id"], work_dir, "id bigint, popularity double, fetched_at timestamp")


def stream_latest_popularity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Maintain each movie's latest popularity as documents stream in, out of order."""
    return stream_latest_popularity_to(stream_table(spark, table_path(tables_dir, MOVIE_DOCS)),
                                       state_path(spark, "stream-latest-popularity"))


STREAM_REVIEW_ARRIVALS_SQL = """WITH r AS (SELECT id, landed_at, x.id AS review_id
  FROM (SELECT id, landed_at, unnest(reviews.results) AS x FROM movie_docs WHERE id IS NOT NULL) WHERE x.id IS NOT NULL),
f AS (SELECT review_id, min(landed_at) AS first_at FROM r GROUP BY review_id),
m AS (SELECT DISTINCT r.review_id, r.id, f.first_at FROM r JOIN f ON r.review_id = f.review_id AND r.landed_at = f.first_at)
SELECT CAST(first_at AT TIME ZONE 'UTC' AS DATE) AS arrival_day, count(DISTINCT review_id) AS new_reviews,
       count(DISTINCT id) AS movies
FROM m GROUP BY 1"""


def stream_review_arrivals_to(docs: DataFrame, work_dir: str) -> DataFrame:
    """Reviews per UTC day of first arrival (least landed_at of a row holding them) and
    the movies of those first-arriving rows."""
    reviews = (docs.where(F.col("id").isNotNull())
               .select("id", "landed_at", F.explode("reviews.results.id").alias("review_id"))
               .where(F.col("review_id").isNotNull()))
    agg = reviews.groupBy("review_id", "id").agg(F.min("landed_at").alias("landed_at"))
    pairs = _stateful(agg, ["review_id", "id"], work_dir, "review_id string, id bigint, landed_at timestamp")
    first = pairs.groupBy("review_id").agg(F.min("landed_at").alias("first_at"))
    firsts = pairs.join(first, "review_id").where(F.col("landed_at") == F.col("first_at"))
    return (firsts.groupBy(utc_day("first_at").alias("arrival_day"))
            .agg(F.countDistinct("review_id").alias("new_reviews"), F.countDistinct("id").alias("movies")))


def stream_review_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count reviews per day on which they first reached the raw zone."""
    return stream_review_arrivals_to(stream_table(spark, table_path(tables_dir, MOVIE_DOCS)),
                                     state_path(spark, "stream-review-arrivals"))


# ---------------------------------------------------------------- exact windowed distincts

STREAM_DAILY_FETCH_COUNTS_SQL = """WITH d AS (SELECT DISTINCT source_file, fetched_at, id FROM movie_docs),
w AS (SELECT CAST(CAST(fetched_at AT TIME ZONE 'UTC' AS DATE) AS TIMESTAMP) AS window_start, id FROM d)
SELECT window_start, window_start + INTERVAL 1 DAY AS window_end, count(*) AS fetches, count(DISTINCT id) AS movies,
       count(*) FILTER (WHERE id IS NULL) AS errors
FROM w GROUP BY window_start"""


def stream_daily_fetch_counts_to(docs: DataFrame, work_dir: str) -> DataFrame:
    """Per UTC day of fetched_at: distinct fetched rows, distinct movies and error rows,
    counting late rows whenever they arrive (no watermark drops them)."""
    spark = docs.sparkSession
    seen_rows = BatchFolderSink(spark, f"{work_dir}/seen_rows", "source_file string, fetched_at timestamp")
    seen_movies = BatchFolderSink(spark, f"{work_dir}/seen_movies", "day date, id bigint")
    increments = BatchFolderSink(spark, f"{work_dir}/increments",
                                 "day date, fetches bigint, movies bigint, errors bigint")

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = (batch.select("source_file", "fetched_at", "id").dropDuplicates(["source_file", "fetched_at"])
                .persist())
        span = rows.agg(F.min(F.unix_micros("fetched_at")), F.max(F.unix_micros("fetched_at")),
                        F.min(utc_day("fetched_at")), F.max(utc_day("fetched_at"))).first()
        if span[0] is None:
            rows.unpersist()
            return
        # Only keys in the micro-batch's time span can match: the range filter reaches
        # the Parquet scan of the key tables and skips the rest of their history.
        lower, upper = F.timestamp_micros(F.lit(span[0])), F.timestamp_micros(F.lit(span[1]))
        earlier = seen_rows.read(before=batch_id).where(F.col("fetched_at").between(lower, upper))
        fresh = (rows.join(earlier, ["source_file", "fetched_at"], "left_anti")
                 .withColumn("day", utc_day("fetched_at")).persist())
        try:
            seen_rows.write(batch_id, fresh)
            days = seen_movies.read(before=batch_id).where(F.col("day").between(span[2], span[3]))
            movies = (fresh.where(F.col("id").isNotNull()).select("day", "id").distinct()
                      .join(days, ["day", "id"], "left_anti"))
            seen_movies.write(batch_id, movies)
            per_day = fresh.groupBy("day").agg(F.count("*").alias("fetches"),
                                               F.count(F.when(F.col("id").isNull(), 1)).alias("errors"))
            new_movies = movies.groupBy("day").agg(F.count("*").alias("movies"))
            step = (per_day.join(new_movies, "day", "left")
                    .select("day", "fetches", F.coalesce("movies", F.lit(0)).alias("movies"), "errors"))
            increments.write(batch_id, step)
        finally:
            fresh.unpersist()
            rows.unpersist()

    run_until_caught_up(docs, handle, f"{work_dir}/checkpoint")
    totals = increments.read().groupBy("day").agg(
        F.sum("fetches").cast("bigint").alias("fetches"), F.sum("movies").cast("bigint").alias("movies"),
        F.sum("errors").cast("bigint").alias("errors"))
    start_seconds = F.unix_date("day").cast("bigint") * F.lit(MICROS_PER_DAY // 1_000_000)
    return totals.select(F.timestamp_seconds(start_seconds).alias("window_start"),
                         F.timestamp_seconds(start_seconds + F.lit(86_400)).alias("window_end"),
                         "fetches", "movies", "errors")


def stream_daily_fetch_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count fetched documents and movies in daily event-time windows, late rows included."""
    return stream_daily_fetch_counts_to(stream_table(spark, table_path(tables_dir, MOVIE_DOCS)),
                                        state_path(spark, "stream-daily-fetch-counts"))


# ---------------------------------------------------------------- raw files

PARSED_SCHEMA = ("path string, line int, id bigint, title string, runtime bigint, release_date string, "
                 "genre_ids array<bigint>, cast_count int")
QUARANTINE_SCHEMA = "path string, line int, reason string"


def stream_raw_file_intake_to(files: DataFrame, work_dir: str) -> tuple[DataFrame, DataFrame]:
    """Parse raw files as they land; each file is handled once, accepted documents go to
    the parsed output and rejected units to quarantine."""
    spark = files.sparkSession
    parsed = BatchFolderSink(spark, f"{work_dir}/parsed", PARSED_SCHEMA)
    quarantine = BatchFolderSink(spark, f"{work_dir}/quarantine", QUARANTINE_SCHEMA)

    def handle(batch: DataFrame, batch_id: int) -> None:
        parsed.write(batch_id, parsed_summary(batch))
        quarantine.write(batch_id, raw_zone.quarantined_units(batch))

    run_until_caught_up(files, handle, f"{work_dir}/checkpoint")
    return parsed.read(), quarantine.read()


def stream_raw_file_intake(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse raw files as they land, routing unreadable ones to quarantine."""
    parsed, _ = stream_raw_file_intake_to(stream_table(spark, table_path(tables_dir, RAW_FILES)),
                                          state_path(spark, "stream-raw-intake"))
    return parsed
