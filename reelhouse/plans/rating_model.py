"""Predicting a movie's average rating from runtime, languages, genres and money figures.

A Spark ML pipeline: unknown values become explicit indicators (a runtime, budget or
revenue of 0 or null means "unknown"), languages and genres become sparse one-hot
and multi-hot vectors, and a ridge-regularised linear regression learns the rating
(it held out better than tree ensembles on this catalogue: the rating rises steadily
with runtime and shifts by original language).  Training and scoring run as
distributed Spark jobs.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import CountVectorizer, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.operators.latest import current_movies
from reelhouse.operators.nested import distinct_keys, pruned_array
from reelhouse.sources.tables import movie_docs

MIN_VOTES = 10


def rated_movies(docs: DataFrame) -> DataFrame:
    """Current movies with a rating worth learning from, and their model inputs."""
    movies = current_movies(docs, "runtime", "original_language", "budget", "revenue", "vote_average",
                            "vote_count", spoken_languages=pruned_array("spoken_languages", ["iso_639_1"]),
                            genres=pruned_array("genres", ["id"]))
    movies = movies.where((F.col("vote_count") >= MIN_VOTES) & F.col("vote_average").isNotNull())

    def known(c: str) -> F.Column:
        return F.coalesce(F.col(c) > 0, F.lit(False))

    def log_amount(c: str) -> F.Column:
        return F.when(known(c), F.log1p(F.col(c).cast("double"))).otherwise(F.lit(0.0))

    return movies.select(
        "id", "vote_average",
        F.when(known("runtime"), F.col("runtime").cast("double")).otherwise(F.lit(0.0)).alias("runtime_minutes"),
        known("runtime").cast("double").alias("runtime_known"),
        log_amount("budget").alias("log_budget"), known("budget").cast("double").alias("budget_known"),
        log_amount("revenue").alias("log_revenue"), known("revenue").cast("double").alias("revenue_known"),
        F.coalesce("original_language", F.lit("unknown")).alias("original_language"),
        F.transform(distinct_keys("genres", "id"), lambda g: g.cast("string")).alias("genre_tokens"),
        distinct_keys("spoken_languages", "iso_639_1").alias("language_tokens"))


#: No genre or language is left out for being rare.
ALL_TOKENS = 2**31 - 1


def rating_pipeline() -> Pipeline:
    """Feature encoding (language one-hot, genre and spoken-language multi-hot, numeric
    inputs with known-value indicators) followed by a ridge linear regression."""
    stages = [
        StringIndexer(inputCol="original_language", outputCol="language_index", handleInvalid="keep",
                      stringOrderType="frequencyDesc"),
        OneHotEncoder(inputCols=["language_index"], outputCols=["language_vector"], handleInvalid="keep"),
        CountVectorizer(inputCol="genre_tokens", outputCol="genre_vector", binary=True, minDF=1.0, vocabSize=ALL_TOKENS),
        CountVectorizer(inputCol="language_tokens", outputCol="spoken_vector", binary=True, minDF=1.0, vocabSize=ALL_TOKENS),
        VectorAssembler(inputCols=["runtime_minutes", "runtime_known", "log_budget", "budget_known",
                                   "log_revenue", "revenue_known", "language_vector", "genre_vector",
                                   "spoken_vector"], outputCol="features"),
        LinearRegression(featuresCol="features", labelCol="vote_average", predictionCol="predicted",
                         regParam=0.01, elasticNetParam=0.0),
    ]
    return Pipeline(stages=stages)


def predict_vote_average_of(docs: DataFrame) -> DataFrame:
    """Train on movies whose id is not divisible by 5 and score the others."""
    movies = rated_movies(docs).checkpoint(eager=True)
    held_out = (F.col("id") % 5) == 0
    model = rating_pipeline().fit(movies.where(~held_out))
    scored = model.transform(movies.where(held_out))
    return scored.select("id", "vote_average", F.col("predicted").cast("double").alias("predicted"))


def predict_vote_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Learn a movie's average rating and score held-out movies."""
    return predict_vote_average_of(movie_docs(spark, tables_dir))
