"""DuckDB statements of the single-table loads over the raw tables.

They restate, independently of the Spark code, which rows each load appends on top of
the stored ``wh_*`` tables.  Surrogate ids of dimensions are numbered from the stored
maximum in natural-key order, the numbering ``operators.keys.assign_surrogate_ids``
produces; those of reviews and credits are left out, as any unique ids will do.
"""

from __future__ import annotations

VALID = "v AS (SELECT * FROM movie_docs WHERE id IS NOT NULL)"
CURRENT = """cur AS (SELECT * FROM v
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) = 1)"""

RELEASE_DATE = """CASE
  WHEN regexp_full_match(release_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(release_date, '%Y-%m-%d') AS DATE)
  WHEN regexp_full_match(release_date, '[0-9]{4}-(0[1-9]|1[0-2])') THEN CAST(try_strptime(release_date || '-01', '%Y-%m-%d') AS DATE)
  WHEN regexp_full_match(release_date, '[0-9]{4}') THEN CAST(try_strptime(release_date || '-01-01', '%Y-%m-%d') AS DATE)
END"""

CANDIDATES = f"""cand AS (SELECT CAST(id AS INTEGER) AS movie_id, title, tagline, overview,
  CAST(runtime AS INTEGER) AS runtime, budget, revenue, {RELEASE_DATE} AS release_date,
  CAST(NULL AS BOOLEAN) AS launched, CAST(vote_average AS FLOAT) AS vote_average,
  CAST(vote_count AS INTEGER) AS vote_count, homepage, imdb_id, original_language,
  CAST(popularity AS FLOAT) AS popularity, poster_path, backdrop_path, source_file, fetched_at, id AS doc_id,
  CASE WHEN title IS NULL THEN 'null_title' WHEN runtime IS NULL THEN 'null_runtime'
       WHEN length(title) > 255 OR length(homepage) > 255 OR length(poster_path) > 255
         OR length(backdrop_path) > 255 OR length(imdb_id) > 20 OR length(original_language) > 10
       THEN 'too_long' END AS rule
  FROM cur)"""

MOVIE_COLUMNS = ("movie_id, title, tagline, overview, runtime, budget, revenue, release_date, launched, "
                 "vote_average, vote_count, homepage, imdb_id, original_language, popularity, "
                 "poster_path, backdrop_path")

NEW_MOVIES = f"""new_movies AS (SELECT {MOVIE_COLUMNS} FROM cand
  WHERE rule IS NULL AND movie_id NOT IN (SELECT movie_id FROM wh_movies))"""

SCOPE = "scope AS (SELECT movie_id FROM wh_movies UNION SELECT movie_id FROM new_movies)"

MOVIE_BASE = f"WITH {VALID}, {CURRENT}, {CANDIDATES}, {NEW_MOVIES}, {SCOPE}"

LOAD_FACT_MOVIES_SQL = f"{MOVIE_BASE} SELECT * FROM new_movies"

NEW_LANGUAGES = """codes AS (SELECT e.iso_639_1 AS iso_639_1, min(e.english_name) AS english_name
  FROM (SELECT unnest(spoken_languages) AS e FROM v) WHERE e.iso_639_1 IS NOT NULL GROUP BY 1),
new_languages AS (SELECT (SELECT coalesce(max(id), 0) FROM wh_languages)
    + row_number() OVER (ORDER BY iso_639_1) AS id, iso_639_1, english_name
  FROM codes WHERE iso_639_1 NOT IN (SELECT iso_639_1 FROM wh_languages))"""

LOAD_DIM_LANGUAGE_SQL = f"WITH {VALID}, {NEW_LANGUAGES} SELECT * FROM new_languages"

LOAD_DIM_GENRE_SQL = f"""WITH {VALID}
SELECT e.id AS id, min(e.name) AS name FROM (SELECT unnest(genres) AS e FROM v)
WHERE e.id IS NOT NULL AND e.id NOT IN (SELECT id FROM wh_genres) GROUP BY 1"""

LOAD_DIM_REVIEWS_SQL = f"""WITH {VALID},
r AS (SELECT e.id AS review_id, e.content AS content, CAST(substr(e.created_at, 1, 10) AS DATE) AS created_at,
        e.url AS url, e.created_at AS created_text
      FROM (SELECT unnest(reviews.results) AS e FROM v) WHERE e.id IS NOT NULL),
k AS (SELECT * FROM r QUALIFY row_number() OVER (PARTITION BY review_id
        ORDER BY content ASC NULLS LAST, created_text ASC NULLS LAST, url ASC NULLS LAST) = 1)
SELECT review_id, content, created_at, url FROM k"""

NEW_COMPANIES = """c AS (SELECT e.logo_path AS logo_path, e.name AS name, e.origin_country AS origin_country
  FROM (SELECT unnest(production_companies) AS e FROM v) WHERE e.name IS NOT NULL),
k AS (SELECT * FROM c QUALIFY row_number() OVER (PARTITION BY name
  ORDER BY logo_path ASC NULLS LAST, origin_country ASC NULLS LAST) = 1),
new_companies AS (SELECT (SELECT coalesce(max(id), 0) FROM wh_companies)
    + row_number() OVER (ORDER BY name) AS id, logo_path, name, origin_country
  FROM k WHERE name NOT IN (SELECT name FROM wh_companies))"""

LOAD_DIM_PRODUCTION_COMPANIES_SQL = f"WITH {VALID}, {NEW_COMPANIES} SELECT * FROM new_companies"

LOAD_FACT_MOVIE_LANGUAGE_SQL = f"""{MOVIE_BASE}, {NEW_LANGUAGES},
langs AS (SELECT id, iso_639_1 FROM wh_languages UNION ALL SELECT id, iso_639_1 FROM new_languages),
p AS (SELECT DISTINCT id AS movie_id, e.iso_639_1 AS iso
      FROM (SELECT id, unnest(spoken_languages) AS e FROM v) WHERE e.iso_639_1 IS NOT NULL)
SELECT DISTINCT CAST(p.movie_id AS INTEGER) AS movie_id, l.id AS language_id, p.iso AS iso_639_1
FROM p JOIN langs l ON l.iso_639_1 = p.iso WHERE p.movie_id IN (SELECT movie_id FROM scope)"""

LOAD_FACT_MOVIE_GENRE_SQL = f"""{MOVIE_BASE},
p AS (SELECT DISTINCT id AS movie_id, e.id AS genre_id
      FROM (SELECT id, unnest(genres) AS e FROM v) WHERE e.id IS NOT NULL)
SELECT CAST(movie_id AS INTEGER) AS movie_id, CAST(genre_id AS INTEGER) AS genre_id FROM p
WHERE movie_id IN (SELECT movie_id FROM scope)
  AND NOT EXISTS (SELECT 1 FROM wh_movie_genre w WHERE w.movie_id = p.movie_id AND w.genre_id = p.genre_id)"""

LOAD_FACT_REVIEWS_SQL = f"""{MOVIE_BASE},
p AS (SELECT DISTINCT id AS movie_id, e.id AS review_id
      FROM (SELECT id, unnest(reviews.results) AS e FROM v) WHERE e.id IS NOT NULL)
SELECT CAST(movie_id AS INTEGER) AS movie_id, review_id FROM p WHERE movie_id IN (SELECT movie_id FROM scope)"""

LOAD_FACT_PRODUCTION_COMPANIES_SQL = f"""{MOVIE_BASE}, {NEW_COMPANIES},
comps AS (SELECT id, name FROM wh_companies UNION ALL SELECT id, name FROM new_companies),
p AS (SELECT DISTINCT id AS movie_id, e.name AS name
      FROM (SELECT id, unnest(production_companies) AS e FROM v) WHERE e.name IS NOT NULL)
SELECT DISTINCT CAST(p.movie_id AS INTEGER) AS movie_id, c.id AS company_id, p.name
FROM p JOIN comps c ON c.name = p.name WHERE p.movie_id IN (SELECT movie_id FROM scope)"""

LOAD_FACT_VIDEOS_SQL = f"""{MOVIE_BASE},
e AS (SELECT id, x.id AS video_id, x.name AS name, x.site AS site, CAST(x.size AS INTEGER) AS size,
        x."type" AS type, x.official AS official, CAST(substr(x.published_at, 1, 10) AS DATE) AS published_at,
        x."key" AS key, x.iso_639_1 AS iso_639_1
      FROM (SELECT id, unnest(videos.results) AS x FROM v)
      WHERE x.id IS NOT NULL AND coalesce(length(x.id), 0) <= 255 AND coalesce(length(x.name), 0) <= 255
        AND coalesce(length(x.site), 0) <= 100 AND coalesce(length(x."type"), 0) <= 100
        AND coalesce(length(x."key"), 0) <= 100 AND coalesce(length(x.iso_639_1), 0) <= 10),
s AS (SELECT * FROM e WHERE id IN (SELECT movie_id FROM scope)),
k AS (SELECT * FROM s QUALIFY row_number() OVER (PARTITION BY video_id ORDER BY id, name ASC NULLS LAST,
        site ASC NULLS LAST, size ASC NULLS LAST, type ASC NULLS LAST, official ASC NULLS LAST,
        published_at ASC NULLS LAST, key ASC NULLS LAST, iso_639_1 ASC NULLS LAST) = 1)
SELECT video_id, CAST(id AS INTEGER) AS movie_id, name, site, size, type, official, published_at, key, iso_639_1
FROM k"""

LOAD_FACT_CREDITS_CAST_SQL = f"""{MOVIE_BASE},
e AS (SELECT id, x.credit_id AS credit_id, CAST(x.cast_id AS INTEGER) AS cast_id,
        CASE WHEN length(x."character") <= 255 THEN x."character" END AS character_name,
        CASE WHEN length(x.name) <= 255 THEN x.name END AS name,
        CASE WHEN length(x.original_name) <= 255 THEN x.original_name END AS original_name,
        x.known_for_department AS known_for_department, CAST(x.popularity AS FLOAT) AS popularity,
        x.profile_path AS profile_path
      FROM (SELECT id, unnest(credits."cast") AS x FROM v) WHERE x.credit_id IS NOT NULL),
s AS (SELECT * FROM e WHERE id IN (SELECT movie_id FROM scope)),
k AS (SELECT * FROM s QUALIFY row_number() OVER (PARTITION BY id, credit_id ORDER BY cast_id ASC NULLS LAST,
        character_name ASC NULLS LAST, name ASC NULLS LAST, original_name ASC NULLS LAST,
        known_for_department ASC NULLS LAST, popularity ASC NULLS LAST, profile_path ASC NULLS LAST) = 1)
SELECT credit_id, CAST(id AS INTEGER) AS movie_id, cast_id,
       character_name, name, original_name, known_for_department, popularity, profile_path
FROM k"""

LOAD_FACT_CREDITS_CREW_SQL = f"""{MOVIE_BASE},
e AS (SELECT id, x.credit_id AS credit_id, CAST(x.gender AS INTEGER) AS gender,
        x.known_for_department AS known_for_department, x.name AS name, x.original_name AS original_name,
        CAST(x.popularity AS FLOAT) AS popularity, x.profile_path AS profile_path, x.department AS department,
        x.job AS job
      FROM (SELECT id, unnest(credits.crew) AS x FROM v)
      WHERE x.credit_id IS NOT NULL AND length(x.credit_id) <= 100
        AND coalesce(length(x.name), 0) <= 255 AND coalesce(length(x.original_name), 0) <= 255
        AND coalesce(length(x.profile_path), 0) <= 255 AND coalesce(length(x.known_for_department), 0) <= 100
        AND coalesce(length(x.department), 0) <= 100 AND coalesce(length(x.job), 0) <= 100),
s AS (SELECT * FROM e WHERE id IN (SELECT movie_id FROM scope)),
k AS (SELECT * FROM s QUALIFY row_number() OVER (PARTITION BY id, credit_id ORDER BY gender ASC NULLS LAST,
        known_for_department ASC NULLS LAST, name ASC NULLS LAST, original_name ASC NULLS LAST,
        popularity ASC NULLS LAST, profile_path ASC NULLS LAST, department ASC NULLS LAST, job ASC NULLS LAST) = 1)
SELECT credit_id, CAST(id AS INTEGER) AS movie_id, gender,
       known_for_department, name, original_name, popularity, profile_path, department, job
FROM k"""

QUARANTINE_BAD_DOCUMENTS_SQL = f"""WITH {VALID}, {CURRENT}, {CANDIDATES}
SELECT source_file, fetched_at, id,
       CASE WHEN status_code IS NOT NULL OR success = false THEN 'error_body' ELSE 'missing_id' END AS reason
FROM movie_docs WHERE id IS NULL
UNION ALL
SELECT source_file, fetched_at, doc_id AS id, rule AS reason FROM cand WHERE rule IS NOT NULL"""

UPSERT_MOVIES_LATEST_SQL = f"""{MOVIE_BASE},
ok AS (SELECT {MOVIE_COLUMNS} FROM cand WHERE rule IS NULL)
SELECT * FROM ok
UNION ALL
SELECT CAST(movie_id AS INTEGER) AS movie_id, title, tagline, overview, runtime, budget, revenue, release_date,
       launched, vote_average, vote_count, homepage, imdb_id, original_language, popularity, poster_path,
       backdrop_path
FROM wh_movies WHERE movie_id NOT IN (SELECT movie_id FROM ok)"""

CHECK_ORPHAN_CREDITS_SQL = f"""{MOVIE_BASE},
c AS (SELECT id AS movie_id, 'cast' AS kind, x.credit_id AS credit_id
      FROM (SELECT id, unnest(credits."cast") AS x FROM v) WHERE x.credit_id IS NOT NULL
      UNION ALL
      SELECT id, 'crew', x.credit_id FROM (SELECT id, unnest(credits.crew) AS x FROM v) WHERE x.credit_id IS NOT NULL)
SELECT movie_id, kind, count(DISTINCT credit_id) AS credits FROM c
WHERE movie_id NOT IN (SELECT movie_id FROM scope) GROUP BY movie_id, kind"""
