"""Reports on how documents were fetched and landed: snapshots, drift, repeats, lateness.

A movie is fetched many times; these jobs describe those fetches.  Two-step
aggregations (first per (id, fetched_at), then per id) keep every shuffle partial:
a movie fetched far more often than the others is spread by its fetch times in the
first step and reduced to one row per task before the second.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelhouse.functions.dates import seconds_between, utc_day, MICROS_PER_DAY
from reelhouse.operators.latest import current_movies
from reelhouse.session import state_path
from reelhouse.sources.tables import WH_MOVIES, movie_docs, read_table
from reelhouse.streaming.sinks import BATCH, BatchFolderSink

CURRENT_MOVIE_SNAPSHOT_SQL = """WITH f AS (SELECT id, count(DISTINCT fetched_at) AS fetches FROM movie_docs
  WHERE id IS NOT NULL GROUP BY id),
cur AS (SELECT * FROM movie_docs WHERE id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) = 1)
SELECT id, title, popularity, vote_count, vote_average, release_date, fetched_at, landed_at,
       source_file, fetches FROM cur JOIN f USING (id)"""


def current_movie_snapshot_of(docs: DataFrame) -> DataFrame:
    """The latest fetched version of every movie with its number of distinct fetches."""
    per_fetch = (docs.where(F.col("id").isNotNull())
                 .groupBy("id", "fetched_at")
                 .agg(F.max_by(F.struct("title", "popularity", "vote_count", "vote_average",
                                        "release_date", "landed_at", "source_file"),
                               F.col("source_file")).alias("r")))
    per_movie = per_fetch.groupBy("id").agg(
        F.max_by(F.struct(F.col("r.*"), F.col("fetched_at")), F.col("fetched_at")).alias("r"),
        F.count("*").alias("fetches"))
    return per_movie.select("id", "r.title", "r.popularity", "r.vote_count", "r.vote_average",
                            "r.release_date", "r.fetched_at", "r.landed_at", "r.source_file",
                            "fetches")


def current_movie_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest fetched version of every movie, one row each."""
    return current_movie_snapshot_of(movie_docs(spark, tables_dir))


POPULARITY_DRIFT_SQL = """WITH f AS (SELECT DISTINCT id, fetched_at, popularity FROM movie_docs WHERE id IS NOT NULL)
SELECT id, count(*) AS fetches, arg_min_null(popularity, fetched_at) AS first_popularity,
       arg_max_null(popularity, fetched_at) AS last_popularity, max(popularity) AS max_popularity,
       arg_max_null(popularity, fetched_at) - arg_min_null(popularity, fetched_at) AS popularity_change
FROM f GROUP BY id HAVING count(*) >= 2"""


def popularity_drift_of(docs: DataFrame) -> DataFrame:
    """Per movie fetched at two or more times: popularity at the first and latest fetch,
    the greatest popularity and the change."""
    fetches = (docs.where(F.col("id").isNotNull()).groupBy("id", "fetched_at")
               .agg(F.max("popularity").alias("popularity")))
    per_movie = fetches.groupBy("id").agg(
        F.count("*").alias("fetches"),
        F.min_by(F.struct("popularity"), "fetched_at").alias("first"),
        F.max_by(F.struct("popularity"), "fetched_at").alias("last"),
        F.max("popularity").alias("max_popularity"))
    return (per_movie.where(F.col("fetches") >= 2)
            .select("id", "fetches", F.col("first.popularity").alias("first_popularity"),
                    F.col("last.popularity").alias("last_popularity"), "max_popularity",
                    (F.col("last.popularity") - F.col("first.popularity")).alias("popularity_change")))


def popularity_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For movies fetched more than once, how popularity moved between first and latest."""
    return popularity_drift_of(movie_docs(spark, tables_dir))


TITLE_CHANGES_SQL = """WITH t AS (SELECT id, title, fetched_at FROM movie_docs WHERE id IS NOT NULL AND title IS NOT NULL)
SELECT id, count(DISTINCT title) AS versions, arg_min(title, fetched_at) AS first_title,
       arg_max(title, fetched_at) AS latest_title
FROM t GROUP BY id HAVING count(DISTINCT title) >= 2"""


def title_changes_of(docs: DataFrame) -> DataFrame:
    """Movies carrying two or more distinct titles, with the earliest and latest one."""
    titled = docs.where(F.col("id").isNotNull() & F.col("title").isNotNull())
    per_title = titled.groupBy("id", "title").agg(F.min("fetched_at").alias("first_at"),
                                                   F.max("fetched_at").alias("last_at"))
    per_movie = per_title.groupBy("id").agg(
        F.count("*").alias("versions"),
        F.min_by("title", "first_at").alias("first_title"),
        F.max_by("title", "last_at").alias("latest_title"))
    return per_movie.where(F.col("versions") >= 2)


def title_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Movies whose title changed between fetches, with the earliest and latest title."""
    return title_changes_of(movie_docs(spark, tables_dir))


STORED_TITLE_MISMATCH_SQL = """WITH cur AS (SELECT * FROM movie_docs WHERE id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) = 1)
SELECT w.movie_id, w.title AS stored_title, cur.title AS current_title
FROM wh_movies w JOIN cur ON cur.id = w.movie_id
WHERE cur.title IS DISTINCT FROM w.title"""


def stored_title_mismatch_of(docs: DataFrame, stored_movies: DataFrame) -> DataFrame:
    """Stored movies whose stored title differs from the title of their latest document."""
    current = current_movies(docs, "title").select(F.col("id").alias("movie_id"),
                                                   F.col("title").alias("current_title"))
    stored = stored_movies.select("movie_id", F.col("title").alias("stored_title"))
    return (stored.join(current, "movie_id")
            .where(~F.col("stored_title").eqNullSafe(F.col("current_title")))
            .select("movie_id", "stored_title", "current_title"))


def stored_title_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored movies whose title differs from the title in their latest document."""
    return stored_title_mismatch_of(movie_docs(spark, tables_dir),
                                    read_table(spark, tables_dir, WH_MOVIES))


DUPLICATE_DOCUMENT_REPORT_SQL = """SELECT id, count(*) AS row_count, count(DISTINCT fetched_at) AS distinct_fetches,
  count(*) - count(DISTINCT (source_file, fetched_at)) AS exact_repeats,
  min(fetched_at) AS first_fetched_at, max(fetched_at) AS last_fetched_at,
  count(DISTINCT title) AS title_versions
FROM movie_docs WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1"""


def duplicate_document_report_of(docs: DataFrame) -> DataFrame:
    """Per movie with more than one row: rows, distinct fetches, exact repeats, first and
    last fetch and distinct titles.

    Rows equal in (source_file, fetched_at) are copies of one landed file, so distinct
    whole rows are counted as distinct (source_file, fetched_at) pairs, without
    comparing whole nested documents."""
    files = (docs.where(F.col("id").isNotNull())
             .groupBy("id", "source_file", "fetched_at")
             .agg(F.count("*").alias("copies"), F.max("title").alias("title")))
    per_movie = files.groupBy("id").agg(
        F.sum("copies").alias("row_count"),
        F.countDistinct("fetched_at").alias("distinct_fetches"),
        F.count("*").alias("distinct_rows"),
        F.min("fetched_at").alias("first_fetched_at"),
        F.max("fetched_at").alias("last_fetched_at"),
        F.countDistinct("title").alias("title_versions"))
    return (per_movie.where(F.col("row_count") > 1)
            .select("id", F.col("row_count").cast("bigint"), "distinct_fetches",
                    (F.col("row_count") - F.col("distinct_rows")).cast("bigint").alias("exact_repeats"),
                    "first_fetched_at", "last_fetched_at", "title_versions"))


def duplicate_document_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report landed files seen more than once and movies fetched more than once."""
    return duplicate_document_report_of(movie_docs(spark, tables_dir))


LATE_LANDING_REPORT_SQL = """SELECT CAST(fetched_at AT TIME ZONE 'UTC' AS DATE) AS fetch_day, count(*) AS documents,
  count(*) FILTER (WHERE epoch_us(landed_at) - epoch_us(fetched_at) > 86400000000) AS late,
  max(floor((epoch_us(landed_at) - epoch_us(fetched_at)) / 1000000))::BIGINT AS max_delay_seconds
FROM movie_docs GROUP BY 1"""


def late_landing_report_of(docs: DataFrame) -> DataFrame:
    """Per UTC fetch day: documents, those landing over 24 hours late, the longest delay."""
    delay_micros = F.unix_micros("landed_at") - F.unix_micros("fetched_at")
    rows = docs.select(utc_day("fetched_at").alias("fetch_day"), delay_micros.alias("delay"),
                       seconds_between("fetched_at", "landed_at").alias("delay_seconds"))
    return (rows.groupBy("fetch_day")
            .agg(F.count("*").alias("documents"),
                 F.count(F.when(F.col("delay") > F.lit(MICROS_PER_DAY), 1)).alias("late"),
                 F.max("delay_seconds").alias("max_delay_seconds")))


def late_landing_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How late documents reach the raw zone after they were fetched, per fetch day."""
    return late_landing_report_of(movie_docs(spark, tables_dir))


MOVIE_HISTORY_SCD2_SQL = """WITH f AS (SELECT DISTINCT id, fetched_at, title, runtime, release_date, budget, revenue
  FROM movie_docs WHERE id IS NOT NULL),
c AS (SELECT *, CASE WHEN lag(fetched_at) OVER w IS NULL THEN 1
        WHEN (title, runtime, release_date, budget, revenue) IS NOT DISTINCT FROM
             (lag(title) OVER w, lag(runtime) OVER w, lag(release_date) OVER w, lag(budget) OVER w, lag(revenue) OVER w)
        THEN 0 ELSE 1 END AS starts
      FROM f WINDOW w AS (PARTITION BY id ORDER BY fetched_at)),
v AS (SELECT * FROM c WHERE starts = 1)
SELECT id, CAST(row_number() OVER (PARTITION BY id ORDER BY fetched_at) AS INTEGER) AS version,
       title, runtime, release_date, budget, revenue, fetched_at AS valid_from,
       lead(fetched_at) OVER (PARTITION BY id ORDER BY fetched_at) AS valid_to,
       lead(fetched_at) OVER (PARTITION BY id ORDER BY fetched_at) IS NULL AS is_current
FROM v"""

TRACKED = ["title", "runtime", "release_date", "budget", "revenue"]

# Fetches are ordered inside (movie, minute) buckets; buckets are chained by small
# per-bucket summary rows.  A movie fetched far more often than the others is thus
# spread over as many tasks as it has busy minutes.
BUCKET_MICROS = 60 * 1_000_000


def movie_history_scd2_of(docs: DataFrame) -> DataFrame:
    """Dated version history (type-2 slowly changing dimension) of each movie's title,
    runtime, release date text, budget and revenue.

    A version starts at the first fetch and at every fetch whose tracked attributes
    differ from the previous fetch (nulls compare equal).  Fetch order is fetched_at,
    never arrival order.

    Ordering all fetches of one movie in one window would put a heavily refetched movie
    in a single task.  Instead each fetch is compared with its predecessor inside its
    (movie, minute) bucket, the first fetch of a bucket with the last fetch of the
    previous busy bucket, and version numbers and end times are carried across buckets
    by windows over the per-bucket summaries, whose size is bounded by the time span.
    """
    attrs = F.struct(*TRACKED)
    fetches = (docs.where(F.col("id").isNotNull()).groupBy("id", "fetched_at")
               .agg(F.max_by(attrs, "source_file").alias("a"))
               .withColumn("bucket", F.floor(F.unix_micros("fetched_at") / F.lit(BUCKET_MICROS))))
    in_bucket = Window.partitionBy("id", "bucket").orderBy("fetched_at")
    buckets = Window.partitionBy("id").orderBy("bucket")

    last_per_bucket = (fetches.groupBy("id", "bucket")
                       .agg(F.max_by("a", "fetched_at").alias("last_a"))
                       .withColumn("prev_bucket_a", F.lag("last_a").over(buckets))
                       .withColumn("has_prev_bucket", F.lag("bucket").over(buckets).isNotNull())
                       .select("id", "bucket", "prev_bucket_a", "has_prev_bucket"))
    compared = (fetches.withColumn("prev_a", F.lag("a").over(in_bucket))
                .withColumn("first_in_bucket", F.lag("fetched_at").over(in_bucket).isNull())
                .join(last_per_bucket, ["id", "bucket"]))
    previous = F.when(F.col("first_in_bucket"), F.col("prev_bucket_a")).otherwise(F.col("prev_a"))
    has_previous = ~F.col("first_in_bucket") | F.col("has_prev_bucket")
    starts = compared.where(~has_previous | ~F.col("a").eqNullSafe(previous)).select("id", "bucket", "fetched_at", "a")

    per_bucket = (starts.groupBy("id", "bucket")
                  .agg(F.count("*").alias("n"), F.min("fetched_at").alias("first_start"))
                  .withColumn("offset", F.coalesce(F.sum("n").over(
                      buckets.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
                  .withColumn("next_bucket_start", F.lead("first_start").over(buckets))
                  .select("id", "bucket", "offset", "next_bucket_start"))
    numbered = (starts.join(per_bucket, ["id", "bucket"])
                .withColumn("version", (F.col("offset") + F.row_number().over(in_bucket)).cast("int"))
                .withColumn("valid_to", F.coalesce(F.lead("fetched_at").over(in_bucket),
                                                   F.col("next_bucket_start"))))
    return numbered.select("id", "version", *[F.col(f"a.{c}").alias(c) for c in TRACKED],
                           F.col("fetched_at").alias("valid_from"), "valid_to",
                           F.col("valid_to").isNull().alias("is_current"))


HISTORY_SCHEMA = ("id bigint, version int, title string, runtime bigint, release_date string, budget bigint, "
                  "revenue bigint, valid_from timestamp, valid_to timestamp, is_current boolean")
#: What tells logged fetches apart.
FETCH_KEY = ["id", "fetched_at", "source_file"]
FETCH_LOG_COLUMNS = [*FETCH_KEY, *TRACKED]


def fetch_log_of(docs: DataFrame) -> DataFrame:
    """The part of documents the history needs: one row per fetch of a movie."""
    return docs.where(F.col("id").isNotNull()).select(*FETCH_LOG_COLUMNS)


def update_history(history: DataFrame, fetch_log: DataFrame, batch: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Bring a history table up to date with a new batch of documents.

    Only movies fetched in the batch are recomputed, from their logged fetches plus the
    new ones, so rows arriving late (with an older fetched_at) slot into the right
    place; every other movie keeps its history rows as they are.  Returns the new
    history and the new fetch log; the caller stores both (for example as new table
    versions) before the next batch."""
    fresh = fetch_log_of(batch)
    log = fetch_log.unionByName(fresh)
    touched = fresh.select("id").distinct()
    recomputed = movie_history_scd2_of(log.join(touched, "id", "left_semi"))
    untouched = history.join(touched, "id", "left_anti")
    return untouched.unionByName(recomputed), log


def movie_history_scd2(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keep a dated version history of each movie's core attributes across fetches.

    The history and the fetches behind it are stored.  Each run logs the fetches of its
    input that are not logged yet, as a new batch, and writes a new version of the history
    under the batch's number.  Fetches logged by a run that stopped before its version was
    written are taken up by the next run."""
    folder = state_path(spark, "movie-history")
    found = fetch_log_of(movie_docs(spark, tables_dir))
    fetches = BatchFolderSink(spark, f"{folder}/fetches", found.schema)
    versions = BatchFolderSink(spark, f"{folder}/versions", HISTORY_SCHEMA)
    last, logged = versions.last_batch(), fetches.last_batch()
    batch = 0 if logged is None else logged + 1
    known = fetches.read().select(*[F.col(c).alias(f"known_{c}") for c in FETCH_KEY])
    same = reduce(and_, [F.col(c).eqNullSafe(F.col(f"known_{c}")) for c in FETCH_KEY])
    fetches.write(batch, found.join(known, same, "left_anti"))
    log = fetches.read(with_batch=True)
    if last is None:
        history = movie_history_scd2_of(log)
    else:
        history, _ = update_history(versions.read_batch(last), log.where(F.col(BATCH) <= last).drop(BATCH),
                                    log.where(F.col(BATCH) > last))
    versions.write(batch, history)
    return versions.read_batch(batch)
