"""Daily insert-only loads by landing day, computed for all days in one pass.

Loading day after day, each day insert-only on top of what earlier days stored, has a
closed form: a key is inserted on the first day it is eligible, with the values that
day's documents give it.  So instead of looping over days (one round of Spark jobs per
day and table), every table is computed once with the landing day as an extra leading
sort key:

* dimensions: the first landing day of each key, and that day's preferred element;
* movies: each day's latest valid document per id, the first such day winning;
* bridges and child facts: a link is eligible from the day its movie is stored, and
  is inserted on its first eligible day with that day's preferred element;
* surrogate ids follow (landing day, natural key), the numbering a day-by-day run
  gives.

The result equals running ``run_star_schema`` once per landing day in day order.  The
rows are appended to the warehouse as one batch per day, and its load log tells how it
grew.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelhouse.functions.dates import leading_date, release_date, utc_day
from reelhouse.operators.dedup import first_by_order
from reelhouse.operators.keys import assign_surrogate_ids, max_value, new_keys, unique_ids
from reelhouse.operators.latest import latest_by
from reelhouse.operators.nested import explode_fields
from reelhouse.operators.rules import conform
from reelhouse.plans import star_loads as loads
from reelhouse.plans import star_model as m
from reelhouse.plans.star_schema import job_warehouse
from reelhouse.sources.tables import movie_docs
from reelhouse.sources.warehouse import BATCH, OF_BATCH, STORED, ParquetWarehouse

DAY = "load_day"
#: Load batches of single days are named by this and the day.
DAY_BATCH = "day-"


@dataclass
class DailyRows:
    """What the days bring to one table: new rows and refused elements, each with its ``load_day``.

    Both are read from ``staged``."""
    rows: DataFrame
    rejected: DataFrame
    staged: DataFrame


def with_landing_day(docs: DataFrame) -> DataFrame:
    """Valid documents tagged with the UTC day they landed, their daily batch."""
    return loads.valid_documents(docs).withColumn(DAY, utc_day("landed_at"))


def _numbered(rows: DataFrame, key: list[str], stored: DataFrame) -> DataFrame:
    """Surrogate ids above the stored maximum, in (day, key) order."""
    return assign_surrogate_ids(rows, [DAY, *key], "id", max_value(stored, "id"))


def _elements(docs: DataFrame, array_path: str, fields: Sequence[str], table: str,
              key: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Elements with a key, refused elements without one, and the elements that both come from."""
    elems = explode_fields(docs, ["id", DAY], array_path, fields, prefix="e_")
    missing = loads.rejects(elems.where(F.col(f"e_{key}").isNull()), table, "null_key", carry=[DAY])
    return elems.where(F.col(f"e_{key}").isNotNull()), missing, elems


def daily_dim_language(docs: DataFrame, stored: DataFrame) -> DailyRows:
    elems, missing, staged = _elements(docs, "spoken_languages", ["iso_639_1", "english_name"], "dim_language", "iso_639_1")
    per_day = elems.groupBy(F.col("e_iso_639_1").alias("iso_639_1"), DAY).agg(F.min("e_english_name").alias("english_name"))
    first = first_by_order(per_day, ["iso_639_1"], [DAY], columns=[DAY, "english_name"])
    return DailyRows(_numbered(new_keys(first, stored, ["iso_639_1"]), ["iso_639_1"], stored), missing, staged)


def daily_dim_genre(docs: DataFrame, stored: DataFrame) -> DailyRows:
    elems, missing, staged = _elements(docs, "genres", ["id", "name"], "dim_genre", "id")
    per_day = elems.groupBy(F.col("e_id").alias("genre"), DAY).agg(F.min("e_name").alias("name"))
    first = first_by_order(per_day, ["genre"], [DAY], columns=[DAY, "name"]).withColumnRenamed("genre", "id")
    return DailyRows(new_keys(first, stored, ["id"]), missing, staged)


def daily_dim_reviews(docs: DataFrame, stored: DataFrame) -> DailyRows:
    elems, missing, staged = _elements(docs, "reviews.results", ["id", "content", "created_at", "url"], "dim_reviews", "id")
    typed = elems.select(DAY, F.col("e_id").alias("review_id"), F.col("e_content").alias("content"),
                         leading_date("e_created_at", "review created_at").alias("created_at"), F.col("e_url").alias("url"))
    first = first_by_order(typed, ["review_id"], [DAY, "content", "created_at", "url"])
    return DailyRows(unique_ids(new_keys(first, stored, ["review_id"]), "id", max_value(stored, "id")), missing, staged)


def daily_dim_production_companies(docs: DataFrame, stored: DataFrame) -> DailyRows:
    elems, missing, staged = _elements(docs, "production_companies", ["logo_path", "name", "origin_country"],
                                       "dim_production_companies", "name")
    named = elems.select(DAY, *[F.col(f"e_{c}").alias(c) for c in ["logo_path", "name", "origin_country"]])
    first = first_by_order(named, ["name"], [DAY, "logo_path", "origin_country"])
    return DailyRows(_numbered(new_keys(first, stored, ["name"]), ["name"], stored), missing, staged)


def daily_fact_movies(docs: DataFrame, stored: DataFrame) -> DailyRows:
    """Each day's latest document per id; an id is inserted on its first day with a
    document that keeps the movie rules."""
    daily = latest_by(docs, ["id", DAY], "fetched_at", loads.MOVIE_SOURCE_COLUMNS)
    ruled = daily.withColumn("rule", loads.movie_rule())
    first = first_by_order(ruled.where(F.col("rule").isNull()), ["id"], [DAY], columns=[DAY, *loads.MOVIE_SOURCE_COLUMNS])
    typed = first.select(
        DAY, F.col("id").cast("int").alias("movie_id"), "title", "tagline", "overview",
        F.col("runtime").cast("int").alias("runtime"), "budget", "revenue",
        release_date("release_date").alias("release_date"), F.lit(None).cast("boolean").alias("launched"),
        F.col("vote_average").cast("float").alias("vote_average"),
        F.col("vote_count").cast("int").alias("vote_count"), "homepage", "imdb_id", "original_language",
        F.col("popularity").cast("float").alias("popularity"), "poster_path", "backdrop_path")
    refused = loads.rejects(ruled.where(F.col("rule").isNotNull()), "fact_movies", F.col("rule"), "id", "id", [DAY])
    return DailyRows(new_keys(typed, stored, ["movie_id"]), refused, ruled)


def _movie_days(stored_movies: DataFrame, new_movies: DataFrame) -> DataFrame:
    """``(id, since)``: the day a movie is stored from; null for those stored before all days."""
    stored = stored_movies.select(F.col("movie_id").cast("bigint").alias("id"),
                                  F.lit(None).cast("date").alias("since"))
    fresh = new_movies.select(F.col("movie_id").cast("bigint").alias("id"), F.col(DAY).alias("since"))
    return stored.unionByName(fresh)


def _by_eligibility(rows: DataFrame, movie_days: DataFrame, table: str, key: str) -> tuple[DataFrame, DataFrame]:
    """Rows whose movie is stored by the row's day, and the others as refused orphans."""
    dated = rows.join(movie_days.withColumn("_known", F.lit(True)), "id", "left")
    eligible = F.coalesce("_known", F.lit(False)) & (F.col("since").isNull() | (F.col("since") <= F.col(DAY)))
    return (dated.where(eligible).drop("since", "_known"),
            loads.rejects(dated.where(~eligible), table, "orphan_movie", "id", key, [DAY]))


def _daily_pairs(docs: DataFrame, array_path: str, field: str, table: str, movie_days: DataFrame) -> DailyRows:
    """Each movie's distinct keys of an array with their first eligible day."""
    elems, missing, staged = _elements(docs, array_path, [field], table, field)
    pairs, orphans = _by_eligibility(elems.select("id", DAY, F.col(f"e_{field}").alias("key")).distinct(), movie_days, table, "key")
    first = pairs.groupBy(F.col("id").cast("int").alias("movie_id"), "key").agg(F.min(DAY).alias(DAY))
    return DailyRows(first, missing.unionByName(orphans), staged)


def _linked(pairs: DailyRows, dimension: DataFrame, key: str, link: str, stored: DataFrame) -> DailyRows:
    """``pairs`` with the dimension's ids in place of keys."""
    ids = dimension.select(F.col(key).alias("key"), F.col("id").alias(link))
    rows = pairs.rows.join(ids, "key").groupBy("movie_id", link).agg(F.min(DAY).alias(DAY))
    return DailyRows(new_keys(rows, stored, ["movie_id", link]), pairs.rejected, pairs.staged)


def _ruled_elements(ruled: DataFrame, movie_days: DataFrame, table: str, key: str) -> DataFrame:
    """Refused elements that break a rule of their own, or whose movie is not stored if they are only too long."""
    missing = loads.rejects(ruled.where(F.col("rule") == "null_key"), table, "null_key", "id", key, [DAY])
    long_ones = ruled.where(F.col("rule") == "too_long").select("id", DAY, key).distinct()
    kept, orphans = _by_eligibility(long_ones, movie_days, table, key)
    return missing.unionByName(loads.rejects(kept, table, "too_long", "id", key, [DAY])).unionByName(orphans)


def _daily_videos(docs: DataFrame, movie_days: DataFrame, stored: DataFrame) -> DailyRows:
    """Each video on its first eligible day under the lowest movie; later claims of other movies are conflicts."""
    table, parent = "fact_videos", ["id", DAY]
    ruled = loads.ruled_videos(docs, parent)
    per_day = first_by_order(loads.typed_videos(ruled, parent), ["id", "video_id", DAY], loads.VIDEO_ORDER)
    eligible, orphans = _by_eligibility(per_day, movie_days, table, "video_id")
    fresh = new_keys(eligible, stored, ["video_id"])
    chosen = first_by_order(fresh, ["video_id"], [DAY, "id", *loads.VIDEO_ORDER])
    held = chosen.select("video_id", F.col("id").alias("holder")).unionByName(
        stored.select("video_id", F.col("movie_id").cast("bigint").alias("holder")))
    conflicts = loads.rejects(eligible.join(held, "video_id").where(F.col("id") != F.col("holder")), table,
                              "video_conflict", "id", "video_id", [DAY])
    refused = _ruled_elements(ruled, movie_days, table, "v_id").unionByName(orphans).unionByName(conflicts)
    return DailyRows(chosen.withColumn("movie_id", F.col("id").cast("int")), refused, ruled)


def _daily_credits(typed: DataFrame, order: list[str], refused: DataFrame, staged: DataFrame, movie_days: DataFrame,
                   stored: DataFrame, table: str) -> DailyRows:
    per_day = first_by_order(typed, ["id", "credit_id", DAY], order)
    eligible, orphans = _by_eligibility(per_day, movie_days, table, "credit_id")
    chosen = first_by_order(eligible, ["id", "credit_id"], [DAY, *order])
    fresh = new_keys(chosen.withColumn("movie_id", F.col("id").cast("int")).drop("id"), stored, ["movie_id", "credit_id"])
    return DailyRows(unique_ids(fresh, "id", max_value(stored, "id")), refused.unionByName(orphans), staged)


def daily_star_schema(docs: DataFrame, stored: dict[str, DataFrame],
                      keep: Callable[[str, DailyRows], DailyRows] = lambda table, part: part) -> dict[str, DailyRows]:
    """What each daily batch appends and refuses, per table.

    ``keep`` gets each table's part as soon as it is known and returns what later tables use
    of it, such as the same rows read back from where they were written."""
    docs, parent = with_landing_day(docs), ["id", DAY]
    out: dict[str, DailyRows] = {}
    for table, load in [("dim_language", daily_dim_language), ("dim_genre", daily_dim_genre), ("dim_reviews", daily_dim_reviews),
                        ("dim_production_companies", daily_dim_production_companies), ("fact_movies", daily_fact_movies)]:
        out[table] = keep(table, load(docs, stored[table]))
    movie_days = _movie_days(stored["fact_movies"], out["fact_movies"].rows)

    for table, array_path, key, dimension, link in [
            ("fact_movie_language", "spoken_languages", "iso_639_1", "dim_language", "language_id"),
            ("fact_production_companies", "production_companies", "name", "dim_production_companies", "company_id")]:
        entries = stored[dimension].unionByName(conform(out[dimension].rows, m.TABLES[dimension].schema))
        out[table] = keep(table, _linked(_daily_pairs(docs, array_path, key, table, movie_days), entries, key, link, stored[table]))
    for table, array_path, key in [("fact_movie_genre", "genres", "genre_id"), ("fact_reviews", "reviews.results", "review_id")]:
        found = _daily_pairs(docs, array_path, "id", table, movie_days)
        out[table] = keep(table, DailyRows(new_keys(found.rows.withColumnRenamed("key", key), stored[table], ["movie_id", key]),
                                           found.rejected, found.staged))
    out["fact_videos"] = keep("fact_videos", _daily_videos(docs, movie_days, stored["fact_videos"]))
    cast = explode_fields(docs, parent, "credits.cast", loads.CAST_FIELDS)
    no_key = loads.rejects(cast.where(F.col("credit_id").isNull()), "fact_credits_cast", "null_key", carry=[DAY])
    out["fact_credits_cast"] = keep("fact_credits_cast", _daily_credits(
        loads.typed_cast(cast, parent), loads.CAST_ORDER, no_key, cast, movie_days, stored["fact_credits_cast"], "fact_credits_cast"))
    crew = loads.ruled_crew(docs, parent)
    refused = _ruled_elements(crew, movie_days, "fact_credits_crew", "credit_id")
    out["fact_credits_crew"] = keep("fact_credits_crew", _daily_credits(
        loads.typed_crew(crew, parent), loads.CREW_ORDER, refused, crew, movie_days, stored["fact_credits_crew"], "fact_credits_crew"))
    return out


def append_daily_loads(warehouse: ParquetWarehouse, docs: DataFrame) -> None:
    """Load every landing day that the warehouse does not have yet, as a batch of its own.

    Each table's rows of all new days are written in one go.  The load log then records all tables and days at once: a load stopped before that leaves nothing
    behind that readers see, and starts anew.  A day with documents counts as loaded even if
    it added nothing."""
    spark = docs.sparkSession
    dated = docs.withColumn(OF_BATCH, _day_batch(utc_day("landed_at")))
    loaded = warehouse.log().select(F.col(BATCH).alias(OF_BATCH))
    pending = spark.createDataFrame(dated.select(OF_BATCH).distinct().join(loaded, OF_BATCH, "left_anti").collect(), f"{OF_BATCH} string")
    if pending.isEmpty():  # one row a day
        return
    attempts: dict[str, str] = {}

    def keep(table: str, part: DailyRows) -> DailyRows:
        part.staged.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            attempts[table] = warehouse.write_batches(table, *[
                frame.withColumn(OF_BATCH, _day_batch(F.col(DAY))).drop(DAY) for frame in (part.rows, part.rejected)])
        finally:
            part.staged.unpersist()
        written = warehouse.read_attempt(table, attempts[table])
        return DailyRows(written.withColumn(DAY, _batch_day(OF_BATCH)), part.rejected, part.staged)

    new = dated.join(F.broadcast(pending), OF_BATCH, "left_semi").drop(OF_BATCH)
    daily_star_schema(new, {spec.name: warehouse.read(spec.name) for spec in m.LOAD_ORDER}, keep)
    warehouse.commit_batches(pending, attempts)


def _day_batch(day: Column) -> Column:
    return F.concat(F.lit(DAY_BATCH), day.cast("string"))


def _batch_day(batch: str) -> Column:
    return F.substring(batch, len(DAY_BATCH) + 1, 10).cast("date")


def load_history(warehouse: ParquetWarehouse) -> DataFrame:
    """``(landing_day, table_name, inserted, rejected, total_rows)`` of every daily batch, read from the load log.

    ``total_rows`` counts what the table held after the day, rows stored before all days included."""
    log = warehouse.log().where((F.col(BATCH) == STORED) | F.col(BATCH).startswith(DAY_BATCH))
    # The log has one row per table and day.
    so_far = Window.partitionBy("table_name").orderBy(F.col(BATCH) != STORED, BATCH)
    return (log.withColumn("total_rows", F.sum("inserted").over(so_far)).where(F.col(BATCH) != STORED)
            .select(_batch_day(BATCH).alias("landing_day"),
                    "table_name", "inserted", "rejected", "total_rows"))


def daily_warehouse(spark: SparkSession, tables_dir: str) -> ParquetWarehouse:
    """The warehouse that grows by days, with every day of the documents loaded."""
    warehouse = job_warehouse(spark, tables_dir, "daily-warehouse")
    append_daily_loads(warehouse, movie_docs(spark, tables_dir))
    return warehouse


def warehouse_load_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the documents day by day, and tell what each day added to and was refused by every table."""
    return load_history(daily_warehouse(spark, tables_dir))


def incremental_daily_loads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the documents in daily batches by landing day, each insert-only on top of
    what earlier days stored; report rows gained per day and table."""
    gained = warehouse_load_history(spark, tables_dir).where(F.col("inserted") > 0)
    return gained.select(F.col("landing_day").alias(DAY), "table_name", "inserted")
