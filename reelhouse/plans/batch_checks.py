"""Checks of a batch of documents before it is loaded.

Each check finds rows that would break a warehouse rule or that the loader would treat
in a surprising way: over-long text, orphan credits, keys repeated inside a document,
unreadable release dates, videos shared by movies, genres named inconsistently and
company names that differ only in form.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.functions.dates import YEAR_MONTH_PATTERN, YEAR_PATTERN, full_date
from reelhouse.functions.text import normal_name
from reelhouse.operators.latest import current_movies
from reelhouse.operators.nested import explode_fields
from reelhouse.plans import star_loads as loads
from reelhouse.plans import star_model as m
from reelhouse.sources.tables import WH_COMPANIES, WH_GENRES, WH_MOVIES, movie_docs, read_table

INVALID_RELEASE_DATES_SQL = """WITH cur AS (SELECT * FROM movie_docs WHERE id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) = 1)
SELECT id, release_date,
  CASE WHEN release_date = '' THEN 'empty'
       WHEN regexp_full_match(release_date, '[0-9]{4}') OR regexp_full_match(release_date, '[0-9]{4}-(0[1-9]|1[0-2])')
         THEN 'partial'
       ELSE 'invalid' END AS kind
FROM cur
WHERE release_date IS NOT NULL
  AND NOT (regexp_full_match(release_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
           AND try_strptime(release_date, '%Y-%m-%d') IS NOT NULL)"""


def invalid_release_dates_of(docs: DataFrame) -> DataFrame:
    """Current release dates that are not a full calendar date: empty, partial (year or
    year-month) or invalid (impossible days, stray spaces, other text)."""
    current = current_movies(docs, "release_date").where(F.col("release_date").isNotNull())
    text = F.col("release_date")
    kind = (F.when(text == F.lit(""), F.lit("empty"))
            .when(text.rlike(YEAR_PATTERN) | text.rlike(YEAR_MONTH_PATTERN), F.lit("partial"))
            .otherwise(F.lit("invalid")))
    return current.where(full_date(text).isNull()).select("id", "release_date", kind.alias("kind"))


def invalid_release_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Movies whose current release date text is not a full calendar date."""
    return invalid_release_dates_of(movie_docs(spark, tables_dir))


SHARED_VIDEO_CONFLICTS_SQL = """WITH p AS (SELECT DISTINCT e.id AS video_id, id AS movie_id
  FROM (SELECT id, unnest(videos.results) AS e FROM movie_docs WHERE id IS NOT NULL) WHERE e.id IS NOT NULL)
SELECT video_id, list_sort(list(movie_id)) AS movie_ids, min(movie_id) AS kept_movie_id
FROM p GROUP BY video_id HAVING count(*) >= 2"""


def shared_video_conflicts_of(docs: DataFrame) -> DataFrame:
    """Video ids carried by two or more movies, with the movie the video load keeps."""
    pairs = (explode_fields(docs.where(F.col("id").isNotNull()), ["id"], "videos.results", ["id"], prefix="v_")
             .where(F.col("v_id").isNotNull()).select(F.col("v_id").alias("video_id"), "id").distinct())
    per_video = pairs.groupBy("video_id").agg(F.count("*").alias("n"),
                                              F.array_sort(F.collect_list("id")).alias("movie_ids"))
    return (per_video.where(F.col("n") >= 2)
            .select("video_id", "movie_ids", F.array_min("movie_ids").alias("kept_movie_id")))


def shared_video_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Video ids that appear under more than one movie."""
    return shared_video_conflicts_of(movie_docs(spark, tables_dir))


GENRE_NAME_CONFLICTS_SQL = """WITH e AS (SELECT g.id AS genre_id, g.name AS name
  FROM (SELECT unnest(genres) AS g FROM movie_docs WHERE id IS NOT NULL) WHERE g.id IS NOT NULL),
n AS (SELECT genre_id, name FROM e WHERE name IS NOT NULL UNION SELECT id, name FROM wh_genres),
c AS (SELECT genre_id, list_sort(list(name)) AS names FROM n GROUP BY genre_id HAVING count(*) >= 2)
SELECT c.genre_id, c.names, w.name AS stored_name,
       (SELECT count(*) FROM e WHERE e.genre_id = c.genre_id) AS elements
FROM c LEFT JOIN wh_genres w ON w.id = c.genre_id"""


def genre_name_conflicts_of(docs: DataFrame, stored_genres: DataFrame) -> DataFrame:
    """Genre ids named in more than one way by the documents or the stored dimension."""
    elems = (explode_fields(docs.where(F.col("id").isNotNull()), [], "genres", ["id", "name"])
             .where(F.col("id").isNotNull()))
    elements = elems.groupBy(F.col("id").alias("genre_id")).agg(F.count("*").alias("elements"))
    names = (elems.where(F.col("name").isNotNull()).select(F.col("id").alias("genre_id"), "name")
             .unionByName(stored_genres.select(F.col("id").alias("genre_id"), "name")).distinct())
    conflicts = (names.groupBy("genre_id").agg(F.count("*").alias("n"),
                                               F.array_sort(F.collect_list("name")).alias("names"))
                 .where(F.col("n") >= 2))
    stored = stored_genres.select(F.col("id").alias("genre_id"), F.col("name").alias("stored_name"))
    return (conflicts.join(stored, "genre_id", "left").join(elements, "genre_id", "left")
            .select("genre_id", "names", "stored_name",
                    F.coalesce("elements", F.lit(0)).cast("bigint").alias("elements")))


def genre_name_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Genre ids that documents or the stored dimension name in more than one way."""
    return genre_name_conflicts_of(movie_docs(spark, tables_dir), read_table(spark, tables_dir, WH_GENRES))


COMPANY_NAME_VARIANTS_SQL = """WITH used AS (SELECT DISTINCT e.name AS name, id
  FROM (SELECT id, unnest(production_companies) AS e FROM movie_docs WHERE id IS NOT NULL) WHERE e.name IS NOT NULL),
names AS (SELECT name FROM used UNION SELECT name FROM wh_companies),
n AS (SELECT name, lower(trim(nfc_normalize(name))) AS normal_name FROM names),
g AS (SELECT normal_name, list_sort(list(name)) AS variants FROM n GROUP BY normal_name HAVING count(*) >= 2)
SELECT g.normal_name, g.variants,
  (SELECT count(DISTINCT u.id) FROM used u JOIN n ON n.name = u.name WHERE n.normal_name = g.normal_name) AS movies
FROM g"""


def company_name_variants_of(docs: DataFrame, stored_companies: DataFrame) -> DataFrame:
    """Company names the loader keeps apart that differ only by case, accent form or
    surrounding white space, grouped by their normal form.

    The normal form is computed once per distinct exact name, not per element."""
    used = (explode_fields(docs.where(F.col("id").isNotNull()), ["id"], "production_companies", ["name"],
                           prefix="c_")
            .where(F.col("c_name").isNotNull()).select(F.col("c_name").alias("name"), "id").distinct())
    names = used.select("name").unionByName(stored_companies.select("name")).distinct()
    normal = names.select("name", normal_name("name").alias("normal_name"))
    groups = (normal.groupBy("normal_name").agg(F.count("*").alias("n"),
                                                F.array_sort(F.collect_list("name")).alias("variants"))
              .where(F.col("n") >= 2))
    members = normal.join(groups.select("normal_name"), "normal_name", "left_semi")
    movies = (used.join(members, "name").groupBy("normal_name")
              .agg(F.countDistinct("id").alias("movies")))
    return (groups.join(movies, "normal_name", "left")
            .select("normal_name", "variants", F.coalesce("movies", F.lit(0)).cast("bigint").alias("movies")))


def company_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group company names that differ only by case, accent form or surrounding spaces."""
    return company_name_variants_of(movie_docs(spark, tables_dir), read_table(spark, tables_dir, WH_COMPANIES))


REPEATED_KEY_SOURCES = [
    ("cast", "credits.cast", "credit_id"),
    ("crew", "credits.crew", "credit_id"),
    ("video", "videos.results", "id"),
    ("review", "reviews.results", "id"),
    ("genre", "genres", "id"),
    ("language", "spoken_languages", "iso_639_1"),
]

CHECK_REPEATED_KEYS_IN_DOCUMENT_SQL = """WITH d AS (SELECT DISTINCT ON (source_file, fetched_at) * FROM movie_docs
  WHERE id IS NOT NULL),
k AS (SELECT source_file, fetched_at, id, 'cast' AS kind, x.credit_id AS key_value FROM (SELECT *, unnest(credits."cast") AS x FROM d)
      UNION ALL SELECT source_file, fetched_at, id, 'crew', x.credit_id FROM (SELECT *, unnest(credits.crew) AS x FROM d)
      UNION ALL SELECT source_file, fetched_at, id, 'video', x.id FROM (SELECT *, unnest(videos.results) AS x FROM d)
      UNION ALL SELECT source_file, fetched_at, id, 'review', x.id FROM (SELECT *, unnest(reviews.results) AS x FROM d)
      UNION ALL SELECT source_file, fetched_at, id, 'genre', CAST(x.id AS VARCHAR) FROM (SELECT *, unnest(genres) AS x FROM d)
      UNION ALL SELECT source_file, fetched_at, id, 'language', x.iso_639_1 FROM (SELECT *, unnest(spoken_languages) AS x FROM d))
SELECT source_file, fetched_at, id AS movie_id, kind, key_value, CAST(count(*) AS INTEGER) AS occurrences
FROM k WHERE key_value IS NOT NULL GROUP BY source_file, fetched_at, id, kind, key_value HAVING count(*) > 1"""


def repeated_keys_in_document_of(docs: DataFrame) -> DataFrame:
    """Keys occurring more than once inside one array of one document.

    Exact repeat rows of a landed file are identical, so the occurrences of a key are
    its distinct array positions: no de-duplication of whole documents is needed."""
    valid = docs.where(F.col("id").isNotNull())
    parts = []
    for kind, path, field in REPEATED_KEY_SOURCES:
        exploded = explode_fields(valid, ["source_file", "fetched_at", "id"], path, [field],
                                  prefix="k_", position="pos")
        parts.append(exploded.select("source_file", "fetched_at", F.col("id").alias("movie_id"),
                                     F.lit(kind).alias("kind"),
                                     F.col(f"k_{field}").cast("string").alias("key_value"), "pos"))
    keys = reduce(lambda a, b: a.unionByName(b), parts).where(F.col("key_value").isNotNull())
    counted = (keys.groupBy("source_file", "fetched_at", "movie_id", "kind", "key_value")
               .agg(F.countDistinct("pos").cast("int").alias("occurrences")))
    return counted.where(F.col("occurrences") > 1)


def check_repeated_keys_in_document(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys repeated inside one document: credit, video, review, genre ids, language codes."""
    return repeated_keys_in_document_of(movie_docs(spark, tables_dir))


# (table, column, array path or None for the document root, source field)
LENGTH_CHECKS = [
    ("fact_movies", "title", None, "title"), ("fact_movies", "homepage", None, "homepage"),
    ("fact_movies", "poster_path", None, "poster_path"), ("fact_movies", "backdrop_path", None, "backdrop_path"),
    ("fact_movies", "imdb_id", None, "imdb_id"), ("fact_movies", "original_language", None, "original_language"),
    ("dim_language", "iso_639_1", "spoken_languages", "iso_639_1"),
    ("dim_language", "english_name", "spoken_languages", "english_name"),
    ("dim_genre", "name", "genres", "name"),
    ("dim_production_companies", "logo_path", "production_companies", "logo_path"),
    ("dim_production_companies", "name", "production_companies", "name"),
    ("dim_production_companies", "origin_country", "production_companies", "origin_country"),
    ("dim_reviews", "review_id", "reviews.results", "id"), ("dim_reviews", "url", "reviews.results", "url"),
    ("fact_videos", "video_id", "videos.results", "id"), ("fact_videos", "name", "videos.results", "name"),
    ("fact_videos", "site", "videos.results", "site"), ("fact_videos", "type", "videos.results", "type"),
    ("fact_videos", "key", "videos.results", "key"), ("fact_videos", "iso_639_1", "videos.results", "iso_639_1"),
    ("fact_credits_cast", "credit_id", "credits.cast", "credit_id"),
    ("fact_credits_cast", "character_name", "credits.cast", "character"),
    ("fact_credits_cast", "name", "credits.cast", "name"),
    ("fact_credits_cast", "original_name", "credits.cast", "original_name"),
    ("fact_credits_cast", "known_for_department", "credits.cast", "known_for_department"),
    ("fact_credits_cast", "profile_path", "credits.cast", "profile_path"),
    ("fact_credits_crew", "credit_id", "credits.crew", "credit_id"),
    ("fact_credits_crew", "name", "credits.crew", "name"),
    ("fact_credits_crew", "original_name", "credits.crew", "original_name"),
    ("fact_credits_crew", "known_for_department", "credits.crew", "known_for_department"),
    ("fact_credits_crew", "profile_path", "credits.crew", "profile_path"),
    ("fact_credits_crew", "department", "credits.crew", "department"),
    ("fact_credits_crew", "job", "credits.crew", "job"),
]


def max_length_violations_of(docs: DataFrame) -> DataFrame:
    """Per warehouse (table, column): values over the declared length, and the longest.

    One aggregate per source array computes every column of that array at once."""
    valid = docs.where(F.col("id").isNotNull())
    by_source: dict[str | None, list[tuple[str, str, str]]] = {}
    for table, column, path, field in LENGTH_CHECKS:
        by_source.setdefault(path, []).append((table, column, field))
    parts = []
    for path, checks in by_source.items():
        fields = sorted({f for _, _, f in checks})
        rows = valid if path is None else explode_fields(valid, [], path, fields)
        aggs, labels = [], []
        for i, (table, column, field) in enumerate(checks):
            limit = m.TABLES[table].max_length[column]
            length = F.length(F.col(field))
            over = length > F.lit(limit)
            aggs += [F.count(F.when(over, 1)).alias(f"n{i}"), F.max(F.when(over, length)).alias(f"x{i}")]
            labels.append((table, column))
        summary = rows.agg(*aggs)
        stacked = F.explode(F.array(*[
            F.struct(F.lit(t).alias("table_name"), F.lit(c).alias("column_name"),
                     F.col(f"n{i}").cast("bigint").alias("violations"), F.col(f"x{i}").cast("int").alias("max_length"))
            for i, (t, c) in enumerate(labels)]))
        parts.append(summary.select(stacked.alias("s")).select("s.*"))
    return reduce(lambda a, b: a.unionByName(b), parts).where(F.col("violations") > 0)


def check_max_length_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Values in the batch exceeding the warehouse's declared text lengths."""
    return max_length_violations_of(movie_docs(spark, tables_dir))


def orphan_credits_of(docs: DataFrame, stored_movies: DataFrame) -> DataFrame:
    """Cast and crew credits whose movie is neither stored nor loaded from this batch."""
    scope = loads.movie_scope(stored_movies, loads.fact_movies(docs, stored_movies).rows)
    valid = docs.where(F.col("id").isNotNull())
    credits = [explode_fields(valid, ["id"], f"credits.{kind}", ["credit_id"])
               .select("id", F.lit(kind).alias("kind"), "credit_id") for kind in ("cast", "crew")]
    keyed = credits[0].unionByName(credits[1]).where(F.col("credit_id").isNotNull()).distinct()
    orphans = keyed.join(scope, "id", "left_anti")
    return (orphans.groupBy(F.col("id").alias("movie_id"), "kind")
            .agg(F.count("*").alias("credits")))


def check_orphan_credits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credits whose movie will not be stored, breaking the movie foreign key."""
    stored = read_table(spark, tables_dir, WH_MOVIES).select("movie_id")
    return orphan_credits_of(movie_docs(spark, tables_dir), stored)



def _length_sql() -> str:
    parts = []
    for table, column, path, field in LENGTH_CHECKS:
        limit = m.TABLES[table].max_length[column]
        if path is None:
            source, value = "v", f'"{field}"'
        else:
            duck_path = ".".join(f'"{p}"' for p in path.split("."))
            source, value = f"(SELECT unnest({duck_path}) AS e FROM v)", f'e."{field}"'
        parts.append(f"SELECT '{table}' AS table_name, '{column}' AS column_name, length({value}) AS len "
                     f"FROM {source} WHERE length({value}) > {limit}")
    union = "\n  UNION ALL ".join(parts)
    return (f"WITH v AS (SELECT * FROM movie_docs WHERE id IS NOT NULL),\nl AS ({union})\n"
            "SELECT table_name, column_name, count(*) AS violations, CAST(max(len) AS INTEGER) AS max_length "
            "FROM l GROUP BY table_name, column_name")


CHECK_MAX_LENGTH_VIOLATIONS_SQL = _length_sql()
