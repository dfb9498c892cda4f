"""A ranked full-text index over titles, taglines and overviews.

The index has one row per word and movie with a BM25 score, so a search is a filter on its
words and a sum over movies.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

from reelhouse.operators.hot_keys import join_counted
from reelhouse.operators.latest import current_movies
from reelhouse.session import checkpoint_dir
from reelhouse.sources.tables import movie_docs

FIELDS = ("title", "tagline", "overview")
#: Letters, digits and combining marks, from a letter or digit on.
TERM = r"[\p{L}\p{Nd}][\p{L}\p{Nd}\p{M}]*"
#: How soon more occurrences stop counting, and how much long texts are discounted.
SATURATION, LENGTH_SHARE = 1.2, 0.75


def index_form(text: str) -> str:
    """The form in which words are indexed and searched: lower case, composed accents."""
    return unicodedata.normalize("NFC", text.lower())


@pandas_udf(StringType())
def _index_forms(texts: pd.Series) -> pd.Series:
    return texts.map(index_form)


def movie_terms(movies: DataFrame) -> DataFrame:
    """``(id, terms)``: all words of a movie's texts, repeats included; movies without words are left out."""
    found = F.concat(*[F.coalesce(F.regexp_extract_all(F.col(f), F.lit(TERM), F.lit(0)), F.array()) for f in FIELDS])
    # Words never hold line breaks: one call per movie brings all of them into their form.
    texts = movies.select("id", F.array_join(found, "\n").alias("text")).where("text != ''")
    return texts.select("id", F.split(_index_forms("text"), "\n").alias("terms"))


def search_index(movies: DataFrame) -> DataFrame:
    """``(term, id, occurrences, score)`` for every word of every movie of ``movies (id, title, tagline, overview)``."""
    checkpoint_dir(movies.sparkSession)
    terms = movie_terms(movies).withColumn("length", F.size("terms")).checkpoint()
    count, mean = terms.agg(F.count("*"), F.mean("length")).first()
    postings = (terms.select("id", "length", F.explode("terms").alias("term")).groupBy("term", "id", "length")
                .agg(F.count("*").alias("occurrences"))).checkpoint()
    # The commonest words occur in most movies; few words do.
    known = join_counted(postings, postings.groupBy("term").agg(F.count("*").alias("movies")), "term", "movies")
    rarity = F.log(1 + (count - F.col("movies") + 0.5) / (F.col("movies") + 0.5))
    damping = SATURATION * (1 - LENGTH_SHARE + LENGTH_SHARE * F.col("length") / F.lit(mean or 1.0))
    score = rarity * F.col("occurrences") * (1 + SATURATION) / (F.col("occurrences") + damping)
    return known.select("term", "id", "occurrences", score.alias("score"))


def write_index(index: DataFrame, path: str) -> None:
    """Store an index so that a search reads only the files and row groups that may hold its words."""
    index.repartitionByRange("term", "id").sortWithinPartitions("term", "id").write.parquet(path)


def search(index: DataFrame, words: str, most: int = 20) -> DataFrame:
    """``(id, score)`` of the ``most`` movies that match the words best; ties go to the smaller id."""
    terms = movie_terms(index.sparkSession.createDataFrame([(0, words, None, None)], "id int, title string, tagline string, overview string"))
    wanted = [r[0] for r in terms.select(F.explode(F.array_distinct("terms"))).collect()]
    matches = index.where(F.col("term").isin(wanted)).groupBy("id").agg(F.sum("score").alias("score"))
    return matches.orderBy(F.desc("score"), "id").limit(most)


def movie_search_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Index the current title, tagline and overview of every movie."""
    return search_index(current_movies(movie_docs(spark, tables_dir), *FIELDS))
