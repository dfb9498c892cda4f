"""Running the twelve loads: one table at a time, or a whole batch into a warehouse.

Two entry styles:

* ``load_<table>(spark, tables_dir)`` appends the batch to one table of the warehouse in
  the state folder, and returns the rows it added; running it again adds nothing.
* ``run_star_schema(warehouse, docs, batch_id)`` appends a batch to all twelve tables
  of a ``ParquetWarehouse`` (or any target with the same methods), dimensions first,
  then movies, then bridges and child facts.  Each table's batch is written whole and
  then committed in the load log; a rerun of the same batch skips committed tables and
  rewrites the rest, so a load stopped at any point completes without duplicates and
  with the surrogate ids it had already written.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.util import inheritable_thread_target

from reelhouse.operators.guards import is_array_of_structs
from reelhouse.operators.rules import (check_foreign_key, check_max_length, check_not_null,
                                       check_unique, conform, union_all)
from reelhouse.plans import star_loads as loads
from reelhouse.plans import star_model as m
from reelhouse.session import scratch_path, state_path
from reelhouse.sources.tables import (MOVIE_DOCS, WH_COMPANIES, WH_GENRES, WH_LANGUAGES, WH_MOVIE_GENRE, WH_MOVIES,
                                      movie_docs, read_table, table_path)
from reelhouse.sources.warehouse import ParquetWarehouse
from reelhouse.streaming.sinks import BatchFolderSink

REPORT_SCHEMA = "table_name string, status string, inserted bigint, rejected bigint"

# Stored tables of the landed folder and the warehouse tables they seed.
STORED_SOURCES = {"fact_movies": WH_MOVIES, "fact_movie_genre": WH_MOVIE_GENRE,
                  "dim_language": WH_LANGUAGES, "dim_genre": WH_GENRES,
                  "dim_production_companies": WH_COMPANIES}


def stored_tables(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    """The warehouse as it stood before the batch: ``wh_*`` tables conformed to the
    warehouse types, and empty tables where nothing is stored."""
    out = {}
    for spec in m.LOAD_ORDER:
        source = STORED_SOURCES.get(spec.name)
        if source:
            out[spec.name] = conform(read_table(spark, tables_dir, source), spec.schema)
        else:
            out[spec.name] = spark.createDataFrame([], spec.schema)
    return out


@dataclass
class _Batch:
    """The state one table load sees: the documents, those that movies are taken from, and a
    reader of the current tables that either includes the batch being loaded or leaves it out."""
    docs: DataFrame
    movies: DataFrame
    read: Callable[[str, bool], DataFrame]


def build_load(table: str, batch: _Batch) -> loads.LoadOutput:
    """The rows one table gains from the batch, given the current warehouse state."""
    docs = batch.docs

    def before(name: str) -> DataFrame:
        return batch.read(name, True)

    def current(name: str) -> DataFrame:
        return batch.read(name, False)

    if table == "dim_language":
        return loads.dim_language(docs, before(table))
    if table == "dim_genre":
        return loads.dim_genre(docs, before(table))
    if table == "dim_reviews":
        return loads.dim_reviews(docs, before(table))
    if table == "dim_production_companies":
        return loads.dim_production_companies(docs, before(table))
    if table == "fact_movies":
        return loads.fact_movies(batch.movies, before(table))
    scope = loads.movie_scope(current("fact_movies"))
    if table == "fact_movie_language":
        return loads.fact_movie_language(docs, scope, current("dim_language"), before(table))
    if table == "fact_movie_genre":
        return loads.fact_movie_genre(docs, scope, before(table))
    if table == "fact_reviews":
        return loads.fact_reviews(docs, scope, before(table))
    if table == "fact_production_companies":
        return loads.fact_production_companies(docs, scope, current("dim_production_companies"),
                                                before(table))
    if table == "fact_videos":
        return loads.fact_videos(docs, scope, before(table))
    if table == "fact_credits_cast":
        return loads.fact_credits_cast(docs, scope, before(table))
    if table == "fact_credits_crew":
        return loads.fact_credits_crew(docs, scope, before(table))
    raise KeyError(table)


# The nested array each load explodes (the movie load reads root fields only).
EXPLODED_PATH = {
    "dim_language": "spoken_languages", "dim_genre": "genres", "dim_reviews": "reviews.results",
    "dim_production_companies": "production_companies", "fact_movie_language": "spoken_languages",
    "fact_movie_genre": "genres", "fact_reviews": "reviews.results",
    "fact_production_companies": "production_companies", "fact_videos": "videos.results",
    "fact_credits_cast": "credits.cast", "fact_credits_crew": "credits.crew",
}


# Tables that a load looks keys up in; they take the batch first.
LOADED_BEFORE = {"fact_movie_language": {"dim_language", "fact_movies"},
                 "fact_production_companies": {"dim_production_companies", "fact_movies"},
                 **dict.fromkeys(["fact_movie_genre", "fact_reviews", "fact_videos", "fact_credits_cast", "fact_credits_crew"],
                                 {"fact_movies"})}

#: Tables of a batch that are written at the same time, so that the end of one does not leave executors idle.
TABLES_AT_ONCE = 4


class LoadStopped(RuntimeError):
    """Raised when a load is asked to stop part-way (used to rehearse recovery)."""


def run_star_schema(warehouse: ParquetWarehouse, docs: DataFrame, batch_id: str,
                    stop_before_commit: str | None = None,
                    skip_paths: frozenset[str] = frozenset(),
                    only: frozenset[str] | None = None,
                    movies: DataFrame | None = None) -> list[tuple[str, str, int, int]]:
    """Append one batch of documents to all twelve tables and report per table.

    A load whose nested array is missing or mistyped in the batch's schema, or listed
    in ``skip_paths`` (for example by the raw-zone shape guard), is reported as
    ``skipped``.  ``stop_before_commit`` names a table whose batch is written but not
    committed, after which the run stops, as a crash between the two steps would.
    ``only`` restricts the run to some tables.  ``movies`` are the documents that movies are
    taken from, where not every document may bring one.
    """
    batch = _Batch(docs, docs if movies is None else movies, lambda name, before: warehouse.read(name, batch_id if before else None))
    done = warehouse.committed_tables(batch_id)
    names = [spec.name for spec in m.LOAD_ORDER if only is None or spec.name in only]
    skipped = {name for name in names if name not in done and (path := EXPLODED_PATH.get(name))
               and (path in skip_paths or not is_array_of_structs(docs, path))}
    waiting = [name for name in names if name not in done | skipped]
    if stop_before_commit in waiting:
        names = names[:names.index(stop_before_commit) + 1]

    def load(table: str) -> tuple[int, int]:
        out = build_load(table, batch)
        for frame in out.staged:
            frame.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            return warehouse.write_batch(table, batch_id, out.rows), warehouse.write_rejected(table, batch_id, out.rejected)
        finally:
            for frame in out.staged:
                frame.unpersist()

    counts = {}
    for looks_up in (False, True):  # tables in which others look keys up come first
        tables = [name for name in names if name in waiting and (name in LOADED_BEFORE) == looks_up]
        with ThreadPoolExecutor(TABLES_AT_ONCE) as pool:
            written = [(name, pool.submit(inheritable_thread_target(warehouse.spark)(load), name)) for name in tables]
            for name, result in written:
                counts[name] = result.result()
                if name == stop_before_commit:
                    raise LoadStopped(f"stopped after writing {name}")
                warehouse.commit(name, batch_id, *counts[name])
    return [(name, "skipped" if name in skipped else "loaded", *counts.get(name, (0, 0))) for name in names]


def seeded_warehouse(spark: SparkSession, tables_dir: str, root: str | None = None) -> ParquetWarehouse:
    """A new warehouse folder on top of the stored ``wh_*`` tables, which stay where they are."""
    warehouse = ParquetWarehouse(spark, root or scratch_path(spark, "warehouse")).initialise()
    warehouse.register_stored({name: table_path(tables_dir, source) for name, source in STORED_SOURCES.items()})
    return warehouse


def job_warehouse(spark: SparkSession, tables_dir: str, name: str = "warehouse") -> ParquetWarehouse:
    """The warehouse that jobs append to, kept in the state folder between runs."""
    warehouse = ParquetWarehouse(spark, state_path(spark, name))
    return seeded_warehouse(spark, tables_dir, warehouse.root) if warehouse.log().isEmpty() else warehouse


def batch_number(tables_dir: str) -> int:
    """The number of an input folder's batch, the same in every run."""
    return zlib.crc32(tables_dir.rstrip("/").encode())


def batch_name(spark: SparkSession, tables_dir: str) -> str:
    """The load batch of the document files that a folder holds now, by their paths, sizes and times.

    Loading the same files again adds nothing; files that arrive later make a new batch."""
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", True).load(table_path(tables_dir, MOVIE_DOCS))
             .select(F.xxhash64("path", "length", F.unix_micros("modificationTime")).alias("file")))
    return f"batch-{files.agg(F.coalesce(F.bit_xor('file'), F.lit(0))).first()[0] % (1 << 64):016x}"


def loaded_warehouse(spark: SparkSession, tables_dir: str, name: str = "warehouse") -> ParquetWarehouse:
    """The job warehouse with the input's documents loaded."""
    warehouse = job_warehouse(spark, tables_dir, name)
    run_star_schema(warehouse, movie_docs(spark, tables_dir), batch_name(spark, tables_dir))
    return warehouse


def _report_frame(spark: SparkSession, report) -> DataFrame:
    return spark.createDataFrame(report, REPORT_SCHEMA)


def load_star_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load one batch of movie documents into all twelve warehouse tables, insert-only,
    and report how many rows each table gained and how many keys were refused."""
    warehouse = job_warehouse(spark, tables_dir)
    report = run_star_schema(warehouse, movie_docs(spark, tables_dir), batch_name(spark, tables_dir))
    return _report_frame(spark, report)


#: Names under which refused keys are reported: the table rule that they break.
BROKEN_RULES = {"null_key": "not_null", "null_title": "not_null", "null_runtime": "not_null",
                "too_long": "max_length", "orphan_movie": "foreign_key", "video_conflict": "primary_key"}


def load_star_schema_rejections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every key that the batch load refused, with its table, movie and the broken table rule."""
    warehouse, batch = job_warehouse(spark, tables_dir), batch_name(spark, tables_dir)
    run_star_schema(warehouse, movie_docs(spark, tables_dir), batch)
    names = F.create_map(*[F.lit(x) for pair in BROKEN_RULES.items() for x in pair])
    key = F.when(F.col("table_name") != "fact_movies", F.col("key_value"))
    return (warehouse.read_rejected(batch)
            .select("table_name", F.coalesce(names[F.col("rule")], F.col("rule")).alias("rule"), "movie_id", key.alias("key_value"))
            .distinct())


def resume_interrupted_load(spark: SparkSession, tables_dir: str,
                            stop_at: str = "fact_movie_genre") -> DataFrame:
    """Stop a batch load after writing ``stop_at`` but before committing it, run the load
    again, and report each table's row count: the same as after one clean load."""
    warehouse = seeded_warehouse(spark, tables_dir)
    docs = movie_docs(spark, tables_dir)
    try:
        run_star_schema(warehouse, docs, "batch-1", stop_before_commit=stop_at)
    except LoadStopped:
        pass
    run_star_schema(warehouse, docs, "batch-1")
    counts = [(spec.name, warehouse.row_count(spec.name)) for spec in m.LOAD_ORDER]
    return spark.createDataFrame(counts, "table_name string, total_rows bigint")


def audit_tables(tables: dict[str, DataFrame]) -> DataFrame:
    """Rule violations of the twelve tables: not-null, primary key, unique, foreign key
    and text length.  Empty when every rule holds."""
    checks = []
    for spec in m.LOAD_ORDER:
        df = tables[spec.name]
        checks.append(check_not_null(df, spec.name, spec.not_null))
        checks.append(check_unique(df, spec.name, spec.primary_key, "primary_key"))
        for key in spec.unique:
            checks.append(check_unique(df, spec.name, key))
        for fk in spec.foreign_keys:
            checks.append(check_foreign_key(df, spec.name, fk.columns, tables[fk.parent], fk.parent_columns))
        checks.append(check_max_length(df, spec.name, spec.max_length))
    return union_all(checks)


def audit_loaded_warehouse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """After a load, check the twelve tables against their declared rules."""
    warehouse = seeded_warehouse(spark, tables_dir)
    run_star_schema(warehouse, movie_docs(spark, tables_dir), "batch-1")
    return audit_tables({spec.name: warehouse.read(spec.name) for spec in m.LOAD_ORDER})


# ---------------------------------------------------------------- single loads

#: Links to dimensions: the dimension, the column that holds its id, and the key that documents have for it.
LINKED_KEYS = {"fact_movie_language": ("dim_language", "language_id", "iso_639_1"),
               "fact_production_companies": ("dim_production_companies", "company_id", "name")}


def load_table(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    """Append the batch to one table of the warehouse, after the tables it refers to, and
    return the rows that the batch added; links also show the key of their dimension, which
    is not stored with them.  What was refused is kept beside the warehouse."""
    warehouse, batch = job_warehouse(spark, tables_dir), batch_name(spark, tables_dir)
    only = frozenset({table} | LOADED_BEFORE.get(table, set()))
    run_star_schema(warehouse, movie_docs(spark, tables_dir), batch, only=only)
    rows = warehouse.read_batch(table, batch)
    if table not in LINKED_KEYS:
        return rows
    dimension, link, key = LINKED_KEYS[table]
    return rows.join(warehouse.read(dimension).select(F.col("id").alias(link), key), link).select(*rows.columns, key)


def load_fact_movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New movies of the batch: latest valid document per id not yet stored."""
    return load_table(spark, tables_dir, "fact_movies")


def load_dim_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spoken-language codes not yet stored, with new surrogate ids."""
    return load_table(spark, tables_dir, "dim_language")


def load_dim_genre(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Genres not yet stored, keeping the catalogue's id."""
    return load_table(spark, tables_dir, "dim_genre")


def load_dim_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per review id found in the documents."""
    return load_table(spark, tables_dir, "dim_reviews")


def load_dim_production_companies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Companies not yet stored, by exact name, with new ids."""
    return load_table(spark, tables_dir, "dim_production_companies")


def load_fact_movie_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Movie–language links to stored or newly numbered language ids."""
    return load_table(spark, tables_dir, "fact_movie_language")


def load_fact_movie_genre(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Movie–genre links not stored yet."""
    return load_table(spark, tables_dir, "fact_movie_genre")


def load_fact_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Movie–review links by review string id."""
    return load_table(spark, tables_dir, "fact_reviews")


def load_fact_production_companies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Movie–company links to every id stored under the exact name."""
    return load_table(spark, tables_dir, "fact_production_companies")


def load_fact_videos(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per video id of stored or new movies."""
    return load_table(spark, tables_dir, "fact_videos")


def load_fact_credits_cast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per cast credit of stored or new movies."""
    return load_table(spark, tables_dir, "fact_credits_cast")


def load_fact_credits_crew(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per crew credit of stored or new movies."""
    return load_table(spark, tables_dir, "fact_credits_crew")


QUARANTINE_SCHEMA = "source_file string, fetched_at timestamp, id bigint, reason string"


def quarantined_documents(docs: DataFrame) -> DataFrame:
    """Documents set aside before any load: every id-less row (error body or missing
    id) and each movie whose current document breaks a movie rule."""
    idless = docs.where(F.col("id").isNull()).select(
        "source_file", "fetched_at", "id",
        F.when(F.col("status_code").isNotNull() | (F.col("success") == F.lit(False)), F.lit("error_body"))
        .otherwise(F.lit("missing_id")).alias("reason"))
    candidates = loads.movie_candidates(docs).where(F.col("rule").isNotNull())
    broken = candidates.select("source_file", "fetched_at", F.col("doc_id").alias("id"),
                               F.col("rule").alias("reason"))
    return idless.unionByName(broken)


def quarantine_bad_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Set aside documents that cannot become movies, with the reason.

    They are stored in the quarantine table, one part per input folder; a rerun replaces
    its part.  Returns the part of this input."""
    quarantine = BatchFolderSink(spark, state_path(spark, "quarantined-documents"), QUARANTINE_SCHEMA)
    quarantine.write(batch_number(tables_dir), quarantined_documents(movie_docs(spark, tables_dir)))
    return quarantine.read_batch(batch_number(tables_dir))


def merged_movies(docs: DataFrame, stored_movies: DataFrame) -> DataFrame:
    """The movie table after merging the batch: a movie with a loadable current document
    takes that document's values, other stored movies stay as they are, new ids are
    added and nothing is deleted.  Merging the same batch again gives the same table."""
    columns = m.FACT_MOVIES.column_names
    candidates = loads.movie_candidates(docs).where(F.col("rule").isNull()).select(*columns)
    untouched = conform(stored_movies, m.FACT_MOVIES.schema).join(
        candidates.select("movie_id"), "movie_id", "left_anti")
    return candidates.unionByName(untouched)


def upsert_movies_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the batch into the stored movie table so each movie holds its latest values.

    Each run writes the merged table as a new version, which the next run starts from."""
    versions = BatchFolderSink(spark, state_path(spark, "latest-movies"), m.FACT_MOVIES.schema)
    last = versions.last_batch()
    stored = read_table(spark, tables_dir, WH_MOVIES) if last is None else versions.read_batch(last)
    version = 0 if last is None else last + 1
    versions.write(version, merged_movies(movie_docs(spark, tables_dir), stored))
    return versions.read_batch(version)


def rejections_by_rule(docs: DataFrame, stored: dict[str, DataFrame]) -> DataFrame:
    """How many distinct keys of the batch each load refuses, per table and rule, computed against the
    stored tables without writing anything (dimension ids are not needed for it)."""
    new_movies = loads.fact_movies(docs, stored["fact_movies"])
    scope = loads.movie_scope(stored["fact_movies"], new_movies.new_rows)
    languages = stored["dim_language"].select("id", "iso_639_1")
    companies = stored["dim_production_companies"].select("id", "name")
    outputs = [
        loads.dim_language(docs, stored["dim_language"]), loads.dim_genre(docs, stored["dim_genre"]),
        loads.dim_reviews(docs, stored["dim_reviews"]),
        loads.dim_production_companies(docs, stored["dim_production_companies"]), new_movies,
        loads.fact_movie_language(docs, scope, languages, stored["fact_movie_language"]),
        loads.fact_movie_genre(docs, scope, stored["fact_movie_genre"]),
        loads.fact_reviews(docs, scope, stored["fact_reviews"]),
        loads.fact_production_companies(docs, scope, companies, stored["fact_production_companies"]),
        loads.fact_videos(docs, scope, stored["fact_videos"]),
        loads.fact_credits_cast(docs, scope, stored["fact_credits_cast"]),
        loads.fact_credits_crew(docs, scope, stored["fact_credits_crew"]),
    ]
    rejected = union_all([out.rejected for out in outputs]).distinct()
    return rejected.groupBy("table_name", "rule").agg(F.count("*").alias("rows"),
                                                       F.countDistinct("movie_id").alias("movies"))


def load_rejections_by_rule(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per warehouse table and rule, how many rows of the batch the loads refuse and how
    many movies they come from: the data-quality side of a load, before running it."""
    return rejections_by_rule(movie_docs(spark, tables_dir), stored_tables(spark, tables_dir))
