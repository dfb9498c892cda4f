"""Reports over the current catalogue: genres, languages, companies, years, cast and crew.

Every report starts from the *current row* of each movie (its latest fetch, see
``operators.latest``) and reads only the document fields it needs.  Arrays are
reduced to distinct keys inside each row (``array_distinct``) before they are
exploded, so a key repeated in one document counts once without an extra shuffle.
Top-k reports sort only after aggregation and rank the few kept rows.

Each ``*_SQL`` constant states the same report in DuckDB SQL over the raw tables; the
tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelhouse.functions.dates import leading_date, release_year
from reelhouse.operators.dedup import first_by_order
from reelhouse.operators.latest import current_movies
from reelhouse.operators.nested import count_distinct_keys, distinct_keys, explode_fields, pruned_array
from reelhouse.sources.tables import movie_docs

# DuckDB: the current row of every movie.
CURRENT_ROWS_SQL = """cur AS (
  SELECT * FROM movie_docs WHERE id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) = 1)"""

# DuckDB: year of a valid yyyy-MM-dd, yyyy-MM or yyyy release date text.
RELEASE_YEAR_SQL = """(CASE
  WHEN regexp_full_match(release_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
    THEN year(try_strptime(release_date, '%Y-%m-%d'))
  WHEN regexp_full_match(release_date, '[0-9]{4}-(0[1-9]|1[0-2])')
    THEN CAST(substr(release_date, 1, 4) AS INTEGER)
  WHEN regexp_full_match(release_date, '[0-9]{4}') THEN CAST(release_date AS INTEGER)
END)"""


def _ranked(df: DataFrame, order: list, n: int) -> DataFrame:
    """The first ``n`` rows in ``order`` with a 1-based ``rank``; only the kept rows are
    ranked, so the window runs over at most ``n`` rows."""
    top = df.orderBy(*order).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def _genres() -> F.Column:
    """Genre elements narrowed to their id."""
    return pruned_array("genres", ["id"])


def _genre_ids(df: DataFrame, *carry: str) -> DataFrame:
    """One row per (movie, distinct non-null genre id)."""
    return df.select("id", *carry, F.explode(distinct_keys("genres", "id")).alias("genre_id"))


# ---------------------------------------------------------------- genres

GENRE_MOVIE_REVENUE_SQL = f"""WITH {CURRENT_ROWS_SQL},
g AS (SELECT DISTINCT id, revenue, e.id AS genre_id
      FROM (SELECT id, revenue, unnest(genres) AS e FROM cur) WHERE e.id IS NOT NULL)
SELECT genre_id, count(*) AS movies, CAST(sum(coalesce(revenue, 0)) AS BIGINT) AS total_revenue
FROM g GROUP BY genre_id"""


def genre_movie_revenue_of(docs: DataFrame) -> DataFrame:
    """Movies and revenue per genre id (revenue null counted as 0)."""
    movies = _genre_ids(current_movies(docs, "revenue", genres=_genres()), "revenue")
    return (movies.groupBy("genre_id")
            .agg(F.count("*").alias("movies"),
                 F.sum(F.coalesce("revenue", F.lit(0))).cast("bigint").alias("total_revenue")))


def genre_movie_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many movies, and how much revenue, each genre has."""
    return genre_movie_revenue_of(movie_docs(spark, tables_dir))


GENRE_YEAR_TREND_SQL = f"""WITH {CURRENT_ROWS_SQL},
y AS (SELECT id, genres, {RELEASE_YEAR_SQL} AS release_year FROM cur),
y2 AS (SELECT * FROM y WHERE release_year IS NOT NULL),
tot AS (SELECT release_year, count(*) AS n FROM y2 GROUP BY release_year),
g AS (SELECT DISTINCT id, release_year, e.id AS genre_id
      FROM (SELECT id, release_year, unnest(genres) AS e FROM y2) WHERE e.id IS NOT NULL)
SELECT g.genre_id, g.release_year, count(*) AS movies, count(*) / max(tot.n) AS share
FROM g JOIN tot USING (release_year) GROUP BY g.genre_id, g.release_year"""


def genre_year_trend_of(docs: DataFrame) -> DataFrame:
    """Movies per (genre, release year) and the genre's share of that year's movies."""
    movies = (current_movies(docs, "release_date", genres=_genres())
              .select("id", "genres", release_year("release_date").alias("release_year"))
              .where(F.col("release_year").isNotNull()))
    per_year = movies.groupBy("release_year").agg(F.count("*").alias("year_movies"))
    per_genre = (_genre_ids(movies, "release_year")
                 .groupBy("genre_id", "release_year").agg(F.count("*").alias("movies")))
    return (per_genre.join(per_year, "release_year")
            .select("genre_id", F.col("release_year").cast("int").alias("release_year"), "movies",
                    (F.col("movies") / F.col("year_movies")).alias("share")))


def genre_year_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per genre and release year, movies and the genre's share of the year."""
    return genre_year_trend_of(movie_docs(spark, tables_dir))


GENRE_PAIR_COOCCURRENCE_SQL = f"""WITH {CURRENT_ROWS_SQL},
g AS (SELECT DISTINCT id, e.id AS genre_id
      FROM (SELECT id, unnest(genres) AS e FROM cur) WHERE e.id IS NOT NULL)
SELECT a.genre_id AS genre_a, b.genre_id AS genre_b, count(*) AS movies
FROM g a JOIN g b ON a.id = b.id AND a.genre_id < b.genre_id
GROUP BY a.genre_id, b.genre_id"""


def genre_pair_cooccurrence_of(docs: DataFrame) -> DataFrame:
    """Movies per unordered pair of genres given together.

    The pairs are built inside each movie from its sorted set of genre ids, so their
    number per movie is bounded by the size of the genre vocabulary, not by the data.
    """
    sets = current_movies(docs, genres=_genres()).select(
        "id", F.array_sort(distinct_keys("genres", "id")).alias("g"))
    pairs = sets.select(F.explode(F.flatten(F.transform(
        "g", lambda a, i: F.transform(F.slice("g", i + 2, F.size("g")),
                                      lambda b: F.struct(a.alias("genre_a"), b.alias("genre_b")))
    ))).alias("p"))
    return (pairs.groupBy(F.col("p.genre_a").alias("genre_a"), F.col("p.genre_b").alias("genre_b"))
            .agg(F.count("*").alias("movies")))


def genre_pair_cooccurrence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often two genres are given to the same movie."""
    return genre_pair_cooccurrence_of(movie_docs(spark, tables_dir))


POPULARITY_RANK_WITHIN_GENRE_SQL = f"""WITH {CURRENT_ROWS_SQL},
g AS (SELECT DISTINCT id, popularity, e.id AS genre_id
      FROM (SELECT id, popularity, unnest(genres) AS e FROM cur WHERE popularity IS NOT NULL)
      WHERE e.id IS NOT NULL),
r AS (SELECT genre_id, CAST(row_number() OVER (PARTITION BY genre_id ORDER BY popularity DESC, id) AS INTEGER) AS rank,
             id, popularity FROM g)
SELECT * FROM r WHERE rank <= 10"""


def popularity_rank_within_genre_of(docs: DataFrame, per_genre: int = 10) -> DataFrame:
    """The ``per_genre`` most popular movies of each genre.

    ``row_number() <= n`` lets Spark insert a partial top-n per input task before the
    shuffle, so a genre holding most movies still sends only n rows per task.
    """
    movies = _genre_ids(current_movies(docs, "popularity", genres=_genres())
                        .where(F.col("popularity").isNotNull()), "popularity")
    w = Window.partitionBy("genre_id").orderBy(F.desc("popularity"), F.asc("id"))
    return (movies.withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= per_genre)
            .select("genre_id", F.col("rank").cast("int").alias("rank"), "id", "popularity"))


def popularity_rank_within_genre(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most popular movies of each genre."""
    return popularity_rank_within_genre_of(movie_docs(spark, tables_dir))


# ---------------------------------------------------------------- languages

LANGUAGE_MOVIE_COUNTS_SQL = f"""WITH {CURRENT_ROWS_SQL},
l AS (SELECT DISTINCT id, original_language, e.iso_639_1 AS code
      FROM (SELECT id, original_language, unnest(spoken_languages) AS e FROM cur)
      WHERE e.iso_639_1 IS NOT NULL)
SELECT code AS iso_639_1, count(*) AS movies,
       count(*) FILTER (WHERE original_language = code) AS original_movies
FROM l GROUP BY code"""


def language_movie_counts_of(docs: DataFrame) -> DataFrame:
    """Movies per spoken language code, and how many were originally made in it."""
    movies = current_movies(docs, "original_language",
                            spoken_languages=pruned_array("spoken_languages", ["iso_639_1"]))
    codes = movies.select("id", "original_language",
                          F.explode(distinct_keys("spoken_languages", "iso_639_1")).alias("iso_639_1"))
    return (codes.groupBy("iso_639_1")
            .agg(F.count("*").alias("movies"),
                 F.count(F.when(F.col("original_language") == F.col("iso_639_1"), 1))
                 .alias("original_movies")))


def language_movie_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count movies per spoken language and how many were made in it originally."""
    return language_movie_counts_of(movie_docs(spark, tables_dir))


ORIGINAL_LANGUAGE_SUMMARY_SQL = f"""WITH {CURRENT_ROWS_SQL}
SELECT original_language, count(*) AS movies,
       avg(vote_average) FILTER (WHERE vote_count > 0 AND vote_average IS NOT NULL) AS avg_vote,
       avg(runtime) FILTER (WHERE runtime > 0) AS avg_runtime
FROM cur GROUP BY original_language"""


def _avg_vote() -> F.Column:
    return F.avg(F.when(F.col("vote_count") > 0, F.col("vote_average")))


def _avg_runtime() -> F.Column:
    return F.avg(F.when(F.col("runtime") > 0, F.col("runtime").cast("double")))


def original_language_summary_of(docs: DataFrame) -> DataFrame:
    """Movies, mean rating (voted movies only) and mean runtime (known runtimes only)
    per original language; null is its own group."""
    movies = current_movies(docs, "original_language", "vote_average", "vote_count", "runtime")
    return (movies.groupBy("original_language")
            .agg(F.count("*").alias("movies"), _avg_vote().alias("avg_vote"),
                 _avg_runtime().alias("avg_runtime")))


def original_language_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summarise movies by original language."""
    return original_language_summary_of(movie_docs(spark, tables_dir))


# ---------------------------------------------------------------- companies

COMPANY_FILMOGRAPHY_SQL = f"""WITH {CURRENT_ROWS_SQL},
c AS (SELECT DISTINCT id, budget, revenue, release_year, e.name AS name
      FROM (SELECT id, budget, revenue, {RELEASE_YEAR_SQL} AS release_year,
                   unnest(production_companies) AS e FROM cur)
      WHERE e.name IS NOT NULL)
SELECT name, count(*) AS movies, CAST(sum(coalesce(budget, 0)) AS BIGINT) AS total_budget,
       CAST(sum(coalesce(revenue, 0)) AS BIGINT) AS total_revenue,
       min(release_year) AS first_year, max(release_year) AS last_year
FROM c GROUP BY name"""


def company_filmography_of(docs: DataFrame) -> DataFrame:
    """Per company name: movies, summed budget and revenue, first and last release year."""
    movies = current_movies(docs, "budget", "revenue", "release_date",
                            production_companies=pruned_array("production_companies", ["name"]))
    rows = movies.select("id", "budget", "revenue",
                         release_year("release_date").alias("release_year"),
                         F.explode(distinct_keys("production_companies", "name")).alias("name"))
    return (rows.groupBy("name")
            .agg(F.count("*").alias("movies"),
                 F.sum(F.coalesce("budget", F.lit(0))).cast("bigint").alias("total_budget"),
                 F.sum(F.coalesce("revenue", F.lit(0))).cast("bigint").alias("total_revenue"),
                 F.min("release_year").cast("int").alias("first_year"),
                 F.max("release_year").cast("int").alias("last_year")))


def company_filmography(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per production company: movies, budget, revenue and span of release years."""
    return company_filmography_of(movie_docs(spark, tables_dir))


COMPANY_GENRE_MIX_SQL = f"""WITH {CURRENT_ROWS_SQL},
c AS (SELECT DISTINCT id, e.name AS name
      FROM (SELECT id, unnest(production_companies) AS e FROM cur) WHERE e.name IS NOT NULL),
g AS (SELECT DISTINCT id, e.id AS genre_id
      FROM (SELECT id, unnest(genres) AS e FROM cur) WHERE e.id IS NOT NULL),
n AS (SELECT name, count(*) AS company_movies FROM c GROUP BY name)
SELECT c.name, g.genre_id, count(*) AS movies, count(*) / max(n.company_movies) AS share
FROM c JOIN g USING (id) JOIN n USING (name) GROUP BY c.name, g.genre_id"""


def company_genre_mix_of(docs: DataFrame) -> DataFrame:
    """Per (company, genre): the company's movies with that genre and their share of all
    the company's movies.  Pairs are formed inside each movie from its two small sets."""
    movies = current_movies(docs, production_companies=pruned_array("production_companies", ["name"]),
                            genres=_genres()).select(
        "id", distinct_keys("production_companies", "name").alias("names"),
        distinct_keys("genres", "id").alias("genre_ids"))
    per_company = (movies.select(F.explode("names").alias("name"))
                   .groupBy("name").agg(F.count("*").alias("company_movies")))
    pairs = (movies.select(F.explode("names").alias("name"), "genre_ids")
             .select("name", F.explode("genre_ids").alias("genre_id"))
             .groupBy("name", "genre_id").agg(F.count("*").alias("movies")))
    return (pairs.join(per_company, "name")
            .select("name", "genre_id", "movies",
                    (F.col("movies") / F.col("company_movies")).alias("share")))


def company_genre_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per production company and genre, how many of the company's movies have it."""
    return company_genre_mix_of(movie_docs(spark, tables_dir))


COMPANY_COUNTRY_SUMMARY_SQL = f"""WITH {CURRENT_ROWS_SQL},
c AS (SELECT id, e.name AS name, e.origin_country AS origin_country
      FROM (SELECT id, unnest(production_companies) AS e FROM cur) WHERE e.name IS NOT NULL)
SELECT origin_country, count(DISTINCT name) AS companies, count(DISTINCT id) AS movies
FROM c GROUP BY origin_country"""


def company_country_summary_of(docs: DataFrame) -> DataFrame:
    """Per origin country as given: distinct company names and distinct movies."""
    elems = explode_fields(current_movies(docs, production_companies=pruned_array(
        "production_companies", ["name", "origin_country"])), ["id"],
                           "production_companies", ["name", "origin_country"])
    elems = elems.where(F.col("name").isNotNull())
    return (elems.groupBy("origin_country")
            .agg(F.countDistinct("name").alias("companies"), F.countDistinct("id").alias("movies")))


def company_country_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per company origin country: distinct companies and movies."""
    return company_country_summary_of(movie_docs(spark, tables_dir))


# ---------------------------------------------------------------- years

YEARLY_RELEASE_SUMMARY_SQL = f"""WITH {CURRENT_ROWS_SQL},
y AS (SELECT *, {RELEASE_YEAR_SQL} AS release_year FROM cur)
SELECT release_year, count(*) AS movies,
       avg(runtime) FILTER (WHERE runtime > 0) AS avg_runtime,
       avg(vote_average) FILTER (WHERE vote_count > 0) AS avg_vote,
       CAST(sum(coalesce(revenue, 0)) AS BIGINT) AS total_revenue
FROM y WHERE release_year IS NOT NULL GROUP BY release_year"""


def yearly_release_summary_of(docs: DataFrame) -> DataFrame:
    """Per release year: movies, mean runtime and rating, total revenue."""
    movies = (current_movies(docs, "release_date", "runtime", "vote_average", "vote_count", "revenue")
              .withColumn("release_year", release_year("release_date"))
              .where(F.col("release_year").isNotNull()))
    return (movies.groupBy(F.col("release_year").cast("int").alias("release_year"))
            .agg(F.count("*").alias("movies"), _avg_runtime().alias("avg_runtime"),
                 _avg_vote().alias("avg_vote"),
                 F.sum(F.coalesce("revenue", F.lit(0))).cast("bigint").alias("total_revenue")))


def yearly_release_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per release year: movies, average runtime and rating, total revenue."""
    return yearly_release_summary_of(movie_docs(spark, tables_dir))


CUMULATIVE_REVENUE_BY_YEAR_SQL = f"""WITH {CURRENT_ROWS_SQL},
y AS (SELECT {RELEASE_YEAR_SQL} AS release_year, revenue FROM cur),
s AS (SELECT release_year, CAST(sum(coalesce(revenue, 0)) AS BIGINT) AS revenue
      FROM y WHERE release_year IS NOT NULL GROUP BY release_year)
SELECT release_year, revenue,
       CAST(sum(revenue) OVER (ORDER BY release_year) AS BIGINT) AS cumulative_revenue
FROM s"""


def cumulative_revenue_by_year_of(docs: DataFrame) -> DataFrame:
    """Revenue per release year and the running total.  The running sum is taken over
    the per-year totals, a table with one row per calendar year."""
    movies = (current_movies(docs, "release_date", "revenue")
              .select(release_year("release_date").cast("int").alias("release_year"), "revenue")
              .where(F.col("release_year").isNotNull()))
    yearly = movies.groupBy("release_year").agg(
        F.sum(F.coalesce("revenue", F.lit(0))).cast("bigint").alias("revenue"))
    running = Window.orderBy("release_year").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return yearly.withColumn("cumulative_revenue", F.sum("revenue").over(running).cast("bigint"))


def cumulative_revenue_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue per release year and the running total up to each year."""
    return cumulative_revenue_by_year_of(movie_docs(spark, tables_dir))


OFFICIAL_TRAILER_COVERAGE_SQL = f"""WITH {CURRENT_ROWS_SQL},
y AS (SELECT id, {RELEASE_YEAR_SQL} AS release_year,
             coalesce(len(list_filter(videos.results, lambda v: v.type = 'Trailer' AND v.official)) > 0, false) AS has_trailer
      FROM cur)
SELECT release_year, count(*) AS movies, count(*) FILTER (WHERE has_trailer) AS with_trailer,
       count(*) FILTER (WHERE has_trailer) / count(*) AS share
FROM y WHERE release_year IS NOT NULL GROUP BY release_year"""


def official_trailer_coverage_of(docs: DataFrame) -> DataFrame:
    """Per release year, the share of movies whose current videos hold an official
    trailer."""
    movies = current_movies(docs, "release_date",
                            videos=pruned_array("videos.results", ["type", "official"])).select(
        release_year("release_date").cast("int").alias("release_year"),
        F.coalesce(F.exists("videos",
                            lambda v: (v["type"] == F.lit("Trailer")) & (v["official"] == F.lit(True))),
                   F.lit(False)).alias("has_trailer"))
    return (movies.where(F.col("release_year").isNotNull()).groupBy("release_year")
            .agg(F.count("*").alias("movies"),
                 F.count(F.when(F.col("has_trailer"), 1)).alias("with_trailer"))
            .withColumn("share", F.col("with_trailer") / F.col("movies")))


def official_trailer_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per release year, the share of movies that have an official trailer."""
    return official_trailer_coverage_of(movie_docs(spark, tables_dir))


# ---------------------------------------------------------------- rankings

MOVIE_ROI_RANKING_SQL = f"""WITH {CURRENT_ROWS_SQL}
SELECT CAST(row_number() OVER (ORDER BY revenue / budget DESC, id) AS INTEGER) AS rank,
       id, title, budget, revenue, revenue / budget AS roi
FROM cur WHERE budget > 0 AND revenue > 0
ORDER BY rank LIMIT 100"""


def movie_roi_ranking_of(docs: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` movies with the highest revenue-to-budget ratio (both known)."""
    movies = (current_movies(docs, "title", "budget", "revenue")
              .where((F.col("budget") > 0) & (F.col("revenue") > 0))
              .withColumn("roi", F.col("revenue").cast("double") / F.col("budget").cast("double")))
    ranked = _ranked(movies, [F.desc("roi"), F.asc("id")], n)
    return ranked.select("rank", "id", "title", "budget", "revenue", "roi")


def movie_roi_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hundred movies with the highest revenue-to-budget ratio."""
    return movie_roi_ranking_of(movie_docs(spark, tables_dir))


TOP_BY_POPULARITY_SQL = f"""WITH {CURRENT_ROWS_SQL}
SELECT CAST(row_number() OVER (ORDER BY popularity DESC, id) AS INTEGER) AS rank, id, title, popularity
FROM cur WHERE popularity IS NOT NULL ORDER BY rank LIMIT 1000"""


def top_by_popularity_of(docs: DataFrame, pages: int = 50, page_size: int = 20) -> DataFrame:
    """The movies the first ``pages`` discovery pages of ``page_size`` would list: by
    popularity descending, ties by id."""
    movies = current_movies(docs, "title", "popularity").where(F.col("popularity").isNotNull())
    ranked = _ranked(movies, [F.desc("popularity"), F.asc("id")], pages * page_size)
    return ranked.select("rank", "id", "title", "popularity")


def top_by_popularity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pick the most popular movies, as fifty discovery pages of twenty would list them."""
    return top_by_popularity_of(movie_docs(spark, tables_dir))


# ---------------------------------------------------------------- cast and crew

TOP_CAST_BY_MOVIES_SQL = f"""WITH {CURRENT_ROWS_SQL},
c AS (SELECT DISTINCT id, e.name AS name
      FROM (SELECT id, unnest(credits."cast") AS e FROM cur) WHERE e.name IS NOT NULL),
n AS (SELECT name, count(*) AS movies FROM c GROUP BY name)
SELECT CAST(row_number() OVER (ORDER BY movies DESC, name) AS INTEGER) AS rank, name, movies
FROM n ORDER BY rank LIMIT 100"""


def cast_movie_counts(docs: DataFrame) -> DataFrame:
    """Distinct current movies per non-null cast name."""
    names = current_movies(docs, cast=pruned_array("credits.cast", ["name"])).select(
        "id", F.explode(distinct_keys("cast", "name")).alias("name"))
    return names.groupBy("name").agg(F.count("*").alias("movies"))


def top_cast_by_movies_of(docs: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` cast names in the most movies, ties by name."""
    ranked = _ranked(cast_movie_counts(docs), [F.desc("movies"), F.asc("name")], n)
    return ranked.select("rank", "name", "movies")


def top_cast_by_movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hundred cast members who appear in the most movies."""
    return top_cast_by_movies_of(movie_docs(spark, tables_dir))


DIRECTOR_SUMMARY_SQL = f"""WITH {CURRENT_ROWS_SQL},
d AS (SELECT DISTINCT id, vote_average, vote_count, revenue, e.name AS name
      FROM (SELECT id, vote_average, vote_count, revenue, unnest(credits.crew) AS e FROM cur)
      WHERE e.job = 'Director' AND e.name IS NOT NULL)
SELECT name, count(*) AS movies, avg(vote_average) FILTER (WHERE vote_count > 0) AS avg_vote,
       CAST(sum(coalesce(revenue, 0)) AS BIGINT) AS total_revenue
FROM d GROUP BY name"""


def director_summary_of(docs: DataFrame) -> DataFrame:
    """Per director name (crew job exactly 'Director'): movies, mean rating of voted
    movies, total revenue with each movie once."""
    movies = current_movies(docs, "vote_average", "vote_count", "revenue",
                            crew=pruned_array("credits.crew", ["job", "name"]))
    directors = movies.select(
        "id", "vote_average", "vote_count", "revenue",
        F.explode(F.array_distinct(F.transform(
            F.filter("crew", lambda e: (e["job"] == F.lit("Director")) & e["name"].isNotNull()),
            lambda e: e["name"]))).alias("name"))
    return (directors.groupBy("name")
            .agg(F.count("*").alias("movies"), _avg_vote().alias("avg_vote"),
                 F.sum(F.coalesce("revenue", F.lit(0))).cast("bigint").alias("total_revenue")))


def director_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per director: movies directed, average rating and total revenue."""
    return director_summary_of(movie_docs(spark, tables_dir))


def _crew_credits(docs: DataFrame, order: list[str]) -> DataFrame:
    """Current crew credits with a credit id, one per (movie, credit_id), the element
    first in ``order`` (nulls last)."""
    fields = ["credit_id", "department", "job", "name", "gender"]
    crew = explode_fields(current_movies(docs, crew=pruned_array("credits.crew", fields)), ["id"], "crew", fields)
    crew = crew.where(F.col("credit_id").isNotNull())
    return first_by_order(crew, ["id", "credit_id"], order, columns=order)


CREW_DEPARTMENT_COUNTS_SQL = f"""WITH {CURRENT_ROWS_SQL},
e AS (SELECT id, x.credit_id, x.department, x.job, x.name
      FROM (SELECT id, unnest(credits.crew) AS x FROM cur) WHERE x.credit_id IS NOT NULL),
k AS (SELECT * FROM e QUALIFY row_number() OVER (PARTITION BY id, credit_id
      ORDER BY department ASC NULLS LAST, job ASC NULLS LAST, name ASC NULLS LAST) = 1)
SELECT department, job, count(*) AS credits, count(DISTINCT name) AS people, count(DISTINCT id) AS movies
FROM k GROUP BY department, job"""


def crew_department_counts_of(docs: DataFrame) -> DataFrame:
    """Per (department, job): credits, distinct people, distinct movies."""
    credits = _crew_credits(docs, ["department", "job", "name"])
    return (credits.groupBy("department", "job")
            .agg(F.count("*").alias("credits"), F.countDistinct("name").alias("people"),
                 F.countDistinct("id").alias("movies")))


def crew_department_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per crew department and job: credits, distinct people and movies."""
    return crew_department_counts_of(movie_docs(spark, tables_dir))


CREW_GENDER_BY_DEPARTMENT_SQL = f"""WITH {CURRENT_ROWS_SQL},
e AS (SELECT id, x.credit_id, x.department, x.gender
      FROM (SELECT id, unnest(credits.crew) AS x FROM cur) WHERE x.credit_id IS NOT NULL),
k AS (SELECT * FROM e QUALIFY row_number() OVER (PARTITION BY id, credit_id
      ORDER BY department ASC NULLS LAST, gender ASC NULLS LAST) = 1),
c AS (SELECT department, gender, count(*) AS credits FROM k GROUP BY department, gender)
SELECT department, gender, credits,
       credits / sum(credits) OVER (PARTITION BY department) AS share FROM c"""


def crew_gender_by_department_of(docs: DataFrame) -> DataFrame:
    """Crew credits per (department, gender) and their share of the department.  The
    share's window runs over the aggregated (department, gender) rows only."""
    credits = _crew_credits(docs, ["department", "gender"])
    counts = credits.groupBy("department", "gender").agg(F.count("*").alias("credits"))
    dept = Window.partitionBy("department")
    return counts.withColumn("share", F.col("credits") / F.sum("credits").over(dept))


def crew_gender_by_department(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gender mix of crew credits per department."""
    return crew_gender_by_department_of(movie_docs(spark, tables_dir))


CAST_SIZE_DISTRIBUTION_SQL = f"""WITH {CURRENT_ROWS_SQL},
s AS (SELECT id, CAST(coalesce(len(list_distinct(list_filter(
        list_transform(credits."cast", lambda x: x.credit_id), lambda x: x IS NOT NULL))), 0) AS INTEGER) AS cast_size
      FROM cur)
SELECT cast_size, count(*) AS movies FROM s GROUP BY cast_size"""


def cast_size_distribution_of(docs: DataFrame) -> DataFrame:
    """Movies per cast size (distinct non-null cast credit ids)."""
    sizes = current_movies(docs, cast=pruned_array("credits.cast", ["credit_id"])).select(
        count_distinct_keys("cast", "credit_id").alias("cast_size"))
    return sizes.groupBy("cast_size").agg(F.count("*").alias("movies"))


def cast_size_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many movies have casts of each size."""
    return cast_size_distribution_of(movie_docs(spark, tables_dir))


PEOPLE_IN_CAST_AND_CREW_SQL = f"""WITH {CURRENT_ROWS_SQL},
c AS (SELECT DISTINCT id, e.name AS name FROM (SELECT id, unnest(credits."cast") AS e FROM cur) WHERE e.name IS NOT NULL),
w AS (SELECT DISTINCT id, e.name AS name FROM (SELECT id, unnest(credits.crew) AS e FROM cur) WHERE e.name IS NOT NULL),
cc AS (SELECT name, count(*) AS cast_movies FROM c GROUP BY name),
wc AS (SELECT name, count(*) AS crew_movies FROM w GROUP BY name),
b AS (SELECT name, count(*) AS both_movies FROM c JOIN w USING (id, name) GROUP BY name)
SELECT name, cast_movies, crew_movies, coalesce(both_movies, 0) AS both_movies
FROM cc JOIN wc USING (name) LEFT JOIN b USING (name)"""


def people_in_cast_and_crew_of(docs: DataFrame) -> DataFrame:
    """Names credited in both cast and crew: movies on each side and on both.

    One pass: per (movie, name) a pair of flags, then one aggregate per name."""
    movies = current_movies(docs, cast=pruned_array("credits.cast", ["name"]),
                            crew=pruned_array("credits.crew", ["name"]))
    cast = movies.select("id", F.explode(distinct_keys("cast", "name")).alias("name"),
                         F.lit(1).alias("in_cast"), F.lit(0).alias("in_crew"))
    crew = movies.select("id", F.explode(distinct_keys("crew", "name")).alias("name"),
                         F.lit(0).alias("in_cast"), F.lit(1).alias("in_crew"))
    per_movie = (cast.unionByName(crew).groupBy("name", "id")
                 .agg(F.max("in_cast").alias("c"), F.max("in_crew").alias("w")))
    per_name = per_movie.groupBy("name").agg(
        F.sum("c").alias("cast_movies"), F.sum("w").alias("crew_movies"),
        F.count(F.when((F.col("c") == 1) & (F.col("w") == 1), 1)).alias("both_movies"))
    return (per_name.where((F.col("cast_movies") > 0) & (F.col("crew_movies") > 0))
            .select("name", F.col("cast_movies").cast("bigint"), F.col("crew_movies").cast("bigint"),
                    "both_movies"))


def people_in_cast_and_crew(spark: SparkSession, tables_dir: str) -> DataFrame:
    """People credited both in front of and behind the camera."""
    return people_in_cast_and_crew_of(movie_docs(spark, tables_dir))


# ---------------------------------------------------------------- reviews and videos

def _review_date_month(col: str) -> F.Column:
    return F.date_format(leading_date(col, "review created_at"), "yyyy-MM")


REVIEW_MONTHLY_ACTIVITY_SQL = """WITH r AS (
  SELECT DISTINCT id, e.id AS review_id, strftime(CAST(substr(e.created_at, 1, 10) AS DATE), '%Y-%m') AS review_month
  FROM (SELECT id, unnest(reviews.results) AS e FROM movie_docs WHERE id IS NOT NULL)
  WHERE e.id IS NOT NULL AND e.created_at IS NOT NULL)
SELECT review_month, count(DISTINCT review_id) AS reviews, count(DISTINCT id) AS movies
FROM r GROUP BY review_month"""


def review_monthly_activity_of(docs: DataFrame) -> DataFrame:
    """Reviews written per calendar month (date written in created_at) and the movies
    they cover, over every fetch, one per (movie, review id)."""
    reviews = explode_fields(docs.where(F.col("id").isNotNull()), ["id"], "reviews.results",
                             ["id", "created_at"], prefix="review_")
    reviews = (reviews.where(F.col("review_id").isNotNull() & F.col("review_created_at").isNotNull())
               .select("id", "review_id", _review_date_month("review_created_at").alias("review_month"))
               .groupBy("id", "review_id").agg(F.min("review_month").alias("review_month")))
    return (reviews.groupBy("review_month")
            .agg(F.countDistinct("review_id").alias("reviews"), F.countDistinct("id").alias("movies")))


def review_monthly_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reviews written per calendar month, and how many movies they cover."""
    return review_monthly_activity_of(movie_docs(spark, tables_dir))


MOST_REVIEWED_MOVIES_SQL = f"""WITH {CURRENT_ROWS_SQL},
r AS (SELECT id, count(DISTINCT e.id) AS n
      FROM (SELECT id, unnest(reviews.results) AS e FROM movie_docs WHERE id IS NOT NULL)
      WHERE e.id IS NOT NULL GROUP BY id)
SELECT CAST(row_number() OVER (ORDER BY r.n DESC, id) AS INTEGER) AS rank, id, cur.title, r.n AS reviews
FROM r JOIN cur USING (id) ORDER BY rank LIMIT 50"""


def most_reviewed_movies_of(docs: DataFrame, n: int = 50) -> DataFrame:
    """The ``n`` movies with the most distinct review ids over all fetches, titled by
    their current row.  Titles are joined to the ``n`` kept movies only."""
    reviews = explode_fields(docs.where(F.col("id").isNotNull()), ["id"], "reviews.results",
                             ["id"], prefix="review_")
    counts = (reviews.where(F.col("review_id").isNotNull()).groupBy("id")
              .agg(F.countDistinct("review_id").alias("reviews")))
    top = _ranked(counts, [F.desc("reviews"), F.asc("id")], n)
    titles = current_movies(docs, "title")
    return (top.join(F.broadcast(titles.join(F.broadcast(top.select("id")), "id", "left_semi")), "id")
            .select("rank", "id", "title", "reviews"))


def most_reviewed_movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fifty movies with the most reviews."""
    return most_reviewed_movies_of(movie_docs(spark, tables_dir))


REVIEW_LENGTH_BY_GENRE_SQL = f"""WITH {CURRENT_ROWS_SQL},
r AS (SELECT id, e.id AS review_id, e.content AS content
      FROM (SELECT id, unnest(reviews.results) AS e FROM cur) WHERE e.id IS NOT NULL),
k AS (SELECT * FROM r QUALIFY row_number() OVER (PARTITION BY id, review_id ORDER BY content ASC NULLS LAST) = 1),
g AS (SELECT DISTINCT id, e.id AS genre_id FROM (SELECT id, unnest(genres) AS e FROM cur) WHERE e.id IS NOT NULL)
SELECT genre_id, count(*) AS reviews, avg(length(content)) AS avg_chars,
       CAST(max(length(content)) AS INTEGER) AS max_chars
FROM k JOIN g USING (id) WHERE content IS NOT NULL GROUP BY genre_id"""


def review_length_by_genre_of(docs: DataFrame) -> DataFrame:
    """Review length in characters per genre of the reviewed movie (current rows)."""
    movies = current_movies(docs, genres=_genres(), reviews=pruned_array("reviews.results", ["id", "content"]))
    reviews = explode_fields(movies.select("id", distinct_keys("genres", "id").alias("genre_ids"), "reviews"),
                             ["id", "genre_ids"], "reviews", ["id", "content"], prefix="review_")
    reviews = reviews.where(F.col("review_id").isNotNull())
    kept = first_by_order(reviews, ["id", "review_id"], ["review_content"],
                          columns=["review_content", "genre_ids"])
    lengths = (kept.where(F.col("review_content").isNotNull())
               .select(F.length("review_content").alias("chars"), F.explode("genre_ids").alias("genre_id")))
    return (lengths.groupBy("genre_id")
            .agg(F.count("*").alias("reviews"), F.avg("chars").alias("avg_chars"),
                 F.max("chars").cast("int").alias("max_chars")))


def review_length_by_genre(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long reviews are, per genre of the reviewed movie."""
    return review_length_by_genre_of(movie_docs(spark, tables_dir))


VIDEO_SITE_TYPE_SUMMARY_SQL = """WITH v AS (
  SELECT id, e.id AS video_id, e.site AS site, e."type" AS type, e.official AS official
  FROM (SELECT id, unnest(videos.results) AS e FROM movie_docs WHERE id IS NOT NULL)
  WHERE e.id IS NOT NULL),
k AS (SELECT * FROM v QUALIFY row_number() OVER (PARTITION BY video_id
      ORDER BY id ASC NULLS LAST, site ASC NULLS LAST, type ASC NULLS LAST, official ASC NULLS LAST) = 1)
SELECT site, type, count(*) AS videos, count(*) FILTER (WHERE official) AS official,
       count(DISTINCT id) AS movies
FROM k GROUP BY site, type"""


def video_site_type_summary_of(docs: DataFrame) -> DataFrame:
    """Videos per (site, type), official ones, and movies, one element per video id."""
    videos = explode_fields(docs.where(F.col("id").isNotNull()), ["id"], "videos.results",
                            ["id", "site", "type", "official"], prefix="video_")
    videos = videos.where(F.col("video_id").isNotNull()).select(
        "id", "video_id", F.col("video_site").alias("site"), F.col("video_type").alias("type"),
        F.col("video_official").alias("official"))
    kept = first_by_order(videos, ["video_id"], ["id", "site", "type", "official"])
    return (kept.groupBy("site", "type")
            .agg(F.count("*").alias("videos"), F.count(F.when(F.col("official"), 1)).alias("official"),
                 F.countDistinct("id").alias("movies")))


def video_site_type_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Videos per hosting site and type, with how many are official."""
    return video_site_type_summary_of(movie_docs(spark, tables_dir))


# ---------------------------------------------------------------- per movie

MOVIE_CHILD_COUNTS_SQL = f"""WITH {CURRENT_ROWS_SQL}
SELECT id, title,
  CAST(coalesce(len(list_distinct(list_filter(list_transform(genres, lambda x: x.id), lambda x: x IS NOT NULL))), 0) AS INTEGER) AS genres,
  CAST(coalesce(len(list_distinct(list_filter(list_transform(spoken_languages, lambda x: x.iso_639_1), lambda x: x IS NOT NULL))), 0) AS INTEGER) AS languages,
  CAST(coalesce(len(list_distinct(list_filter(list_transform(production_companies, lambda x: x.name), lambda x: x IS NOT NULL))), 0) AS INTEGER) AS companies,
  CAST(coalesce(len(list_distinct(list_filter(list_transform(reviews.results, lambda x: x.id), lambda x: x IS NOT NULL))), 0) AS INTEGER) AS reviews,
  CAST(coalesce(len(list_distinct(list_filter(list_transform(videos.results, lambda x: x.id), lambda x: x IS NOT NULL))), 0) AS INTEGER) AS videos,
  CAST(coalesce(len(list_distinct(list_filter(list_transform(credits."cast", lambda x: x.credit_id), lambda x: x IS NOT NULL))), 0) AS INTEGER) AS cast_members,
  CAST(coalesce(len(list_distinct(list_filter(list_transform(credits.crew, lambda x: x.credit_id), lambda x: x IS NOT NULL))), 0) AS INTEGER) AS crew_members
FROM cur"""


def movie_child_counts_of(docs: DataFrame) -> DataFrame:
    """One row per movie counting the distinct keys of each nested array of its current
    row; all counting happens inside the row."""
    keys = {"genres": ("genres", "id"), "languages": ("spoken_languages", "iso_639_1"),
            "companies": ("production_companies", "name"), "reviews": ("reviews.results", "id"),
            "videos": ("videos.results", "id"), "cast_members": ("credits.cast", "credit_id"),
            "crew_members": ("credits.crew", "credit_id")}
    movies = current_movies(docs, "title", **{f"k_{name}": F.col(f"{path}.{field}")
                                              for name, (path, field) in keys.items()})
    return movies.select("id", "title", *[
        F.size(F.coalesce(F.array_distinct(F.filter(f"k_{name}", lambda x: x.isNotNull())), F.array()))
        .cast("int").alias(name) for name in keys])


def movie_child_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One wide row per movie counting its genres, languages, companies, reviews,
    videos, cast and crew."""
    return movie_child_counts_of(movie_docs(spark, tables_dir))
