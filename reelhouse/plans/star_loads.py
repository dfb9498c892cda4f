"""The twelve insert-only loads of the movie warehouse.

Every load follows one pattern: flatten the documents, reject rows that break a rule
(null key, text limit, orphan movie, conflicting key), de-duplicate on the match key
with a declared tie-break, drop keys already stored, and number new surrogate ids.
The functions here are lazy: they take the batch of documents and the current state of
the tables they depend on and return the rows to append plus the rejected rows.
``star_schema`` runs them in order against a warehouse folder.

De-duplication happens before any join with the movie table, so a movie fetched far
more often than the others collapses to its distinct elements inside each input task
and never dominates a join partition.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.functions.dates import leading_date, release_date
from reelhouse.functions.text import null_if_too_long, too_long
from reelhouse.operators.dedup import first_by_order
from reelhouse.operators.keys import assign_surrogate_ids, max_value, new_keys, unique_ids
from reelhouse.operators.latest import current_movies
from reelhouse.operators.nested import explode_fields
from reelhouse.operators.rules import conform
from reelhouse.plans import star_model as m

REJECT_SCHEMA = "table_name string, rule string, movie_id bigint, key_value string"


@dataclass
class LoadOutput:
    """What one load appends and what it refuses.

    ``new_rows`` are the rows to append before they get surrogate ids above ``id_start``;
    ``rows`` adds these (dense in ``id_order`` where it is given, else with gaps) and
    conforms the rows to the table.
    ``staged`` names the intermediate both outputs derive from, which a runner may keep
    (``persist``) while it writes the two, so the documents are scanned once per table.
    """
    table: str
    new_rows: DataFrame
    rejected: DataFrame
    staged: tuple[DataFrame, ...] = ()
    id_order: tuple[str, ...] = ()
    id_start: int | None = None
    conformed: bool = True

    @property
    def rows(self) -> DataFrame:
        spec = m.TABLES[self.table]
        rows = self.new_rows
        if self.id_order:
            rows = assign_surrogate_ids(rows, list(self.id_order), spec.surrogate_id, self.id_start or 0)
        elif self.id_start is not None:
            rows = unique_ids(rows, spec.surrogate_id, self.id_start)
        return conform(rows, spec.schema) if self.conformed else rows


def rejects(df: DataFrame, table: str, rule: Column | str, movie: str = "id",
            key: Column | str | None = None, carry: Sequence[str] = ()) -> DataFrame:
    """Refused elements as rows of ``REJECT_SCHEMA``, followed by the columns ``carry``."""
    rule_col = F.lit(rule) if isinstance(rule, str) else rule
    key_col = F.lit(None) if key is None else (F.col(key) if isinstance(key, str) else key)
    return df.select(F.lit(table).alias("table_name"), rule_col.alias("rule"),
                     F.col(movie).cast("bigint").alias("movie_id"), key_col.cast("string").alias("key_value"), *carry)


def valid_documents(docs: DataFrame) -> DataFrame:
    """Documents that can feed a load: error bodies and id-less rows carry no id."""
    return docs.where(F.col("id").isNotNull())


def _first_rule(checks: list[tuple[Column, str]]) -> Column:
    expr = None
    for cond, name in checks:
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


# ---------------------------------------------------------------- movies

MOVIE_SOURCE_COLUMNS = ["title", "tagline", "overview", "runtime", "budget", "revenue", "release_date",
                        "vote_average", "vote_count", "homepage", "imdb_id", "original_language",
                        "popularity", "poster_path", "backdrop_path"]


def movie_rule(prefix: str = "") -> Column:
    """First movie rule a converted row breaks, null when it breaks none."""
    def c(name: str) -> Column:
        return F.col(prefix + name)

    long_text = None
    for name, limit in m.FACT_MOVIES.max_length.items():
        cond = too_long(c(name), limit)
        long_text = cond if long_text is None else long_text | cond
    return _first_rule([(c("title").isNull(), "null_title"), (c("runtime").isNull(), "null_runtime"),
                        (long_text, "too_long")])


def movie_candidates(docs: DataFrame) -> DataFrame:
    """Each movie's current document converted to the movie table, with ``rule`` set to
    the first movie rule it breaks (null when it loads)."""
    current = current_movies(valid_documents(docs), *MOVIE_SOURCE_COLUMNS, "source_file", "fetched_at")
    converted = current.select(
        F.col("id").cast("int").alias("movie_id"), "title", "tagline", "overview",
        F.col("runtime").cast("int").alias("runtime"), F.col("budget").cast("bigint").alias("budget"),
        F.col("revenue").cast("bigint").alias("revenue"), release_date("release_date").alias("release_date"),
        F.lit(None).cast("boolean").alias("launched"),
        F.col("vote_average").cast("float").alias("vote_average"),
        F.col("vote_count").cast("int").alias("vote_count"), "homepage", "imdb_id", "original_language",
        F.col("popularity").cast("float").alias("popularity"), "poster_path", "backdrop_path",
        F.col("id").alias("doc_id"), "source_file", "fetched_at")
    return converted.withColumn("rule", movie_rule())


def fact_movies(docs: DataFrame, stored_movies: DataFrame) -> LoadOutput:
    """New movies: current documents keeping the movie rules whose id is not stored."""
    candidates = movie_candidates(docs)
    accepted = new_keys(candidates.where(F.col("rule").isNull()), stored_movies, ["movie_id"])
    rejected = rejects(candidates.where(F.col("rule").isNotNull()), "fact_movies", F.col("rule"),
                        "doc_id", "doc_id")
    return LoadOutput("fact_movies", accepted, rejected, staged=(candidates,))


def movie_scope(stored_movies: DataFrame, new_movies: DataFrame | None = None) -> DataFrame:
    """Ids of movies that are or will be stored: children may only point at these."""
    ids = stored_movies.select(F.col("movie_id").cast("bigint").alias("id"))
    if new_movies is not None:
        ids = ids.unionByName(new_movies.select(F.col("movie_id").cast("bigint").alias("id")))
    return ids.distinct()


def _in_scope(df: DataFrame, scope: DataFrame, table: str, key: str | None = None):
    kept = df.join(scope, "id", "left_semi")
    orphans = rejects(df.join(scope, "id", "left_anti"), table, "orphan_movie", "id", key)
    return kept, orphans


def _refused_elements(ruled: DataFrame, scope: DataFrame, table: str, key: str) -> DataFrame:
    """Elements that break a rule of their own.  One that is too long counts as an orphan if its movie is not stored."""
    missing = rejects(ruled.where(F.col("rule") == "null_key"), table, "null_key", "id", key)
    long_ones = ruled.where(F.col("rule") == "too_long").select("id", key).distinct()
    kept, orphans = _in_scope(long_ones, scope, table, key)
    return missing.unionByName(rejects(kept, table, "too_long", "id", key)).unionByName(orphans)


# ---------------------------------------------------------------- dimensions

def dim_language(docs: DataFrame, stored: DataFrame) -> LoadOutput:
    """Spoken-language codes not yet stored, compared exactly, with new ids above the
    stored maximum.  Every fetch counts; ``original_language`` does not."""
    elems = explode_fields(valid_documents(docs), ["id"], "spoken_languages", ["iso_639_1", "english_name"])
    rejected = rejects(elems.where(F.col("iso_639_1").isNull()), "dim_language", "null_key")
    per_code = (elems.where(F.col("iso_639_1").isNotNull()).groupBy("iso_639_1")
                .agg(F.min("english_name").alias("english_name")))
    fresh = new_keys(per_code, stored, ["iso_639_1"])
    return LoadOutput("dim_language", fresh, rejected, staged=(elems,), id_order=("iso_639_1",),
                      id_start=max_value(stored, "id"))


def dim_genre(docs: DataFrame, stored: DataFrame) -> LoadOutput:
    """Genres not yet stored, keeping the catalogue's genre id; stored names never
    change."""
    elems = explode_fields(valid_documents(docs), ["id"], "genres", ["id", "name"], prefix="genre_")
    rejected = rejects(elems.where(F.col("genre_id").isNull()), "dim_genre", "null_key")
    per_id = (elems.where(F.col("genre_id").isNotNull()).groupBy(F.col("genre_id").alias("gid"))
              .agg(F.min("genre_name").alias("name")))
    fresh = new_keys(per_id, stored, ["gid"], ["id"]).withColumnRenamed("gid", "id")
    return LoadOutput("dim_genre", fresh, rejected, staged=(elems,))


def dim_reviews(docs: DataFrame, stored: DataFrame) -> LoadOutput:
    """One row per review id: content and url as given, created_at the date written at
    the start of its text (anything else fails the job)."""
    elems = explode_fields(valid_documents(docs), ["id"], "reviews.results",
                           ["id", "content", "created_at", "url"], prefix="r_")
    rejected = rejects(elems.where(F.col("r_id").isNull()), "dim_reviews", "null_key")
    typed = elems.where(F.col("r_id").isNotNull()).select(
        F.col("r_id").alias("review_id"), F.col("r_content").alias("content"),
        leading_date("r_created_at", "review created_at").alias("created_at"), F.col("r_url").alias("url"),
        F.col("r_created_at").alias("created_text"))
    per_review = first_by_order(typed, ["review_id"], ["content", "created_text", "url"],
                                columns=["content", "created_at", "url"])
    fresh = new_keys(per_review, stored, ["review_id"])
    return LoadOutput("dim_reviews", fresh, rejected, staged=(elems,), id_start=max_value(stored, "id"))


def dim_production_companies(docs: DataFrame, stored: DataFrame) -> LoadOutput:
    """Companies not yet stored, identified by exact name, with new ids above the stored
    maximum; logo and country from the element first in (logo_path, origin_country)."""
    elems = explode_fields(valid_documents(docs), ["id"], "production_companies",
                           ["logo_path", "name", "origin_country"])
    rejected = rejects(elems.where(F.col("name").isNull()), "dim_production_companies", "null_key")
    per_name = first_by_order(elems.where(F.col("name").isNotNull()), ["name"],
                              ["logo_path", "origin_country"], columns=["logo_path", "origin_country"])
    fresh = new_keys(per_name, stored, ["name"])
    return LoadOutput("dim_production_companies", fresh, rejected, staged=(elems,), id_order=("name",),
                      id_start=max_value(stored, "id"))


# ---------------------------------------------------------------- bridges

def _pairs(docs: DataFrame, array_path: str, field: str, table: str):
    """Distinct (movie id, key) pairs of an array over all fetches, the null keys, and
    the exploded elements both come from."""
    elems = explode_fields(valid_documents(docs), ["id"], array_path, [field], prefix="k_")
    key = F.col(f"k_{field}")
    rejected = rejects(elems.where(key.isNull()), table, "null_key")
    return elems.where(key.isNotNull()).select("id", key.alias("key")).distinct(), rejected, elems


def fact_movie_language(docs: DataFrame, scope: DataFrame, languages: DataFrame,
                        stored: DataFrame) -> LoadOutput:
    """Movie–language links to language ids, looked up by exact code."""
    pairs, nulls, elems = _pairs(docs, "spoken_languages", "iso_639_1", "fact_movie_language")
    kept, orphans = _in_scope(pairs, scope, "fact_movie_language", "key")
    linked = kept.join(languages.select(F.col("iso_639_1").alias("key"), F.col("id").alias("language_id")),
                       "key")
    rows = linked.select(F.col("id").cast("int").alias("movie_id"), "language_id",
                         F.col("key").alias("iso_639_1")).distinct()
    rows = new_keys(rows, stored, ["movie_id", "language_id"])
    return LoadOutput("fact_movie_language", rows, nulls.unionByName(orphans), staged=(elems,), conformed=False)


def fact_movie_genre(docs: DataFrame, scope: DataFrame, stored: DataFrame) -> LoadOutput:
    """Movie–genre links not stored yet; stored links stay."""
    pairs, nulls, elems = _pairs(docs, "genres", "id", "fact_movie_genre")
    kept, orphans = _in_scope(pairs, scope, "fact_movie_genre", "key")
    rows = kept.select(F.col("id").cast("int").alias("movie_id"), F.col("key").cast("int").alias("genre_id"))
    rows = new_keys(rows, stored, ["movie_id", "genre_id"])
    return LoadOutput("fact_movie_genre", rows, nulls.unionByName(orphans), staged=(elems,))


def fact_reviews(docs: DataFrame, scope: DataFrame, stored: DataFrame) -> LoadOutput:
    """Movie–review links by the review's string id."""
    pairs, nulls, elems = _pairs(docs, "reviews.results", "id", "fact_reviews")
    kept, orphans = _in_scope(pairs, scope, "fact_reviews", "key")
    rows = kept.select(F.col("id").cast("int").alias("movie_id"), F.col("key").alias("review_id"))
    rows = new_keys(rows, stored, ["movie_id", "review_id"])
    return LoadOutput("fact_reviews", rows, nulls.unionByName(orphans), staged=(elems,))


def fact_production_companies(docs: DataFrame, scope: DataFrame, companies: DataFrame,
                              stored: DataFrame) -> LoadOutput:
    """Movie–company links to every company id stored under the exact name."""
    pairs, nulls, elems = _pairs(docs, "production_companies", "name", "fact_production_companies")
    kept, orphans = _in_scope(pairs, scope, "fact_production_companies", "key")
    linked = kept.join(companies.select(F.col("name").alias("key"), F.col("id").alias("company_id")), "key")
    rows = linked.select(F.col("id").cast("int").alias("movie_id"), "company_id",
                         F.col("key").alias("name")).distinct()
    rows = new_keys(rows, stored, ["movie_id", "company_id"])
    return LoadOutput("fact_production_companies", rows, nulls.unionByName(orphans), staged=(elems,),
                      conformed=False)


# ---------------------------------------------------------------- child facts

VIDEO_FIELDS = ["id", "name", "site", "size", "type", "official", "published_at", "key", "iso_639_1"]


#: The order in which the elements of a repeated key are preferred.
VIDEO_ORDER = ["name", "site", "size", "type", "official", "published_at", "key", "iso_639_1"]


def ruled_videos(docs: DataFrame, parent: Sequence[str] = ("id",)) -> DataFrame:
    """Video elements of valid documents with the first rule of their own that they break."""
    elems = explode_fields(docs, parent, "videos.results", VIDEO_FIELDS, prefix="v_")
    limits = m.FACT_VIDEOS.max_length
    long_text = reduce(or_, [too_long("v_id" if name == "video_id" else f"v_{name}", limit) for name, limit in limits.items()])
    return elems.withColumn("rule", _first_rule([(F.col("v_id").isNull(), "null_key"), (long_text, "too_long")]))


def typed_videos(ruled: DataFrame, parent: Sequence[str] = ("id",)) -> DataFrame:
    """The video elements that keep their rules, with the columns of the video table."""
    return ruled.where(F.col("rule").isNull()).select(
        *parent, F.col("v_id").alias("video_id"), F.col("v_name").alias("name"), F.col("v_site").alias("site"),
        F.col("v_size").cast("int").alias("size"), F.col("v_type").alias("type"),
        F.col("v_official").alias("official"),
        leading_date("v_published_at", "video published_at").alias("published_at"),
        F.col("v_key").alias("key"), F.col("v_iso_639_1").alias("iso_639_1"))


def fact_videos(docs: DataFrame, scope: DataFrame, stored: DataFrame) -> LoadOutput:
    """One row per video id: the video's lowest movie wins, other movies' pairs are
    rejected as conflicts, also if the video is already stored under another one."""
    table = "fact_videos"
    ruled = ruled_videos(valid_documents(docs))
    bad = _refused_elements(ruled, scope, table, "v_id")
    per_pair = first_by_order(typed_videos(ruled), ["id", "video_id"], VIDEO_ORDER)
    kept, orphans = _in_scope(per_pair, scope, table, "video_id")
    holders = stored.select("video_id", F.col("movie_id").alias("holder"))
    elsewhere = kept.join(holders, "video_id").where(F.col("id") != F.col("holder"))
    kept = new_keys(kept, stored, ["video_id"])
    chosen = first_by_order(kept, ["video_id"], ["id"])
    # Matching on the pair spreads a video that very many movies claim.
    unchosen = kept.join(chosen.select("video_id", "id"), ["video_id", "id"], "left_anti")
    conflicts = rejects(unchosen.select("id", "video_id").unionAll(elsewhere.select("id", "video_id")),
                         table, "video_conflict", "id", "video_id")
    rows = chosen.withColumn("movie_id", F.col("id").cast("int"))
    return LoadOutput(table, rows, bad.unionByName(orphans).unionByName(conflicts), staged=(ruled,))


CAST_FIELDS = ["credit_id", "cast_id", "character", "name", "original_name", "known_for_department",
               "popularity", "profile_path"]
CREW_FIELDS = ["credit_id", "gender", "known_for_department", "name", "original_name", "popularity",
               "profile_path", "department", "job"]


CAST_ORDER = ["cast_id", "character_name", "name", "original_name", "known_for_department", "popularity", "profile_path"]
CREW_ORDER = ["gender", "known_for_department", "name", "original_name", "popularity", "profile_path", "department", "job"]


def typed_cast(elems: DataFrame, parent: Sequence[str] = ("id",)) -> DataFrame:
    """Cast elements with a key, with the columns of the cast table; over-long names and characters become null."""
    limit = m.FACT_CREDITS_CAST.max_length["name"]
    return elems.where(F.col("credit_id").isNotNull()).select(
        *parent, "credit_id", F.col("cast_id").cast("int").alias("cast_id"),
        null_if_too_long("character", limit).alias("character_name"),
        null_if_too_long("name", limit).alias("name"),
        null_if_too_long("original_name", limit).alias("original_name"),
        "known_for_department", F.col("popularity").cast("float").alias("popularity"), "profile_path")


def ruled_crew(docs: DataFrame, parent: Sequence[str] = ("id",)) -> DataFrame:
    """Crew elements of valid documents with the first rule of their own that they break."""
    elems = explode_fields(docs, parent, "credits.crew", CREW_FIELDS)
    long_text = reduce(or_, [too_long(name, limit) for name, limit in m.FACT_CREDITS_CREW.max_length.items()])
    return elems.withColumn("rule", _first_rule([(F.col("credit_id").isNull(), "null_key"), (long_text, "too_long")]))


def typed_crew(ruled: DataFrame, parent: Sequence[str] = ("id",)) -> DataFrame:
    """The crew elements that keep their rules, with the columns of the crew table."""
    return ruled.where(F.col("rule").isNull()).select(
        *parent, "credit_id", F.col("gender").cast("int").alias("gender"), "known_for_department", "name",
        "original_name", F.col("popularity").cast("float").alias("popularity"), "profile_path",
        "department", "job")


def _credits(table: str, typed: DataFrame, order: list[str], refused: DataFrame, staged: DataFrame, scope: DataFrame,
             stored: DataFrame) -> LoadOutput:
    """One row per (movie, credit id) not stored yet; new ids above the stored maximum."""
    kept, orphans = _in_scope(first_by_order(typed, ["id", "credit_id"], order), scope, table, "credit_id")
    kept = kept.withColumn("movie_id", F.col("id").cast("int")).drop("id")
    fresh = new_keys(kept, stored, ["movie_id", "credit_id"])
    return LoadOutput(table, fresh, refused.unionByName(orphans), staged=(staged,), id_start=max_value(stored, "id"))


def fact_credits_cast(docs: DataFrame, scope: DataFrame, stored: DataFrame) -> LoadOutput:
    """One row per (movie, credit id) of cast; over-long names and characters become
    null (never truncated)."""
    elems = explode_fields(valid_documents(docs), ["id"], "credits.cast", CAST_FIELDS)
    nulls = rejects(elems.where(F.col("credit_id").isNull()), "fact_credits_cast", "null_key")
    return _credits("fact_credits_cast", typed_cast(elems), CAST_ORDER, nulls, elems, scope, stored)


def fact_credits_crew(docs: DataFrame, scope: DataFrame, stored: DataFrame) -> LoadOutput:
    """One row per (movie, credit id) of crew; rows with over-long values are rejected,
    never altered."""
    ruled = ruled_crew(valid_documents(docs))
    bad = _refused_elements(ruled, scope, "fact_credits_crew", "credit_id")
    return _credits("fact_credits_crew", typed_crew(ruled), CREW_ORDER, bad, ruled, scope, stored)
