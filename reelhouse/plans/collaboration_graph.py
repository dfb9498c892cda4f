"""The who-worked-with-whom graph of the current catalogue.

Two people are linked when they are credited (cast or crew) in the same movie.  The
jobs never materialise those person–person links: a movie with n people would give
n² of them.  They iterate on the person–movie incidence instead, whose size is the
number of credits: one hop from a person to a movie and on to its people is one link.

Each iteration is a pair of joins and grouped minimums (both partial aggregates) and
ends with a reliable checkpoint in the shared checkpoint folder, so lineage stays short
and a lost executor does not replay earlier iterations.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.operators.components import connected_components
from reelhouse.operators.latest import current_movies
from reelhouse.operators.nested import distinct_keys, pruned_array
from reelhouse.plans.catalog_reports import cast_movie_counts
from reelhouse.session import checkpoint_dir
from reelhouse.sources.tables import movie_docs


#: A component is large if it holds at least one in so many people.
LARGE = 1000


def credit_incidence(docs: DataFrame) -> DataFrame:
    """Distinct (person name, movie id) pairs of current cast and crew credits."""
    movies = current_movies(docs, cast=pruned_array("credits.cast", ["name"]),
                            crew=pruned_array("credits.crew", ["name"]))
    people = F.array_distinct(F.concat(distinct_keys("cast", "name"), distinct_keys("crew", "name")))
    return movies.select("id", F.explode(people).alias("name")).distinct()


def collaboration_components_of(docs: DataFrame) -> DataFrame:
    """Every person with the smallest name of their component and the component size."""
    components = connected_components(credit_incidence(docs))
    sizes = components.groupBy("component").agg(F.count("*").alias("size"))
    # Nearly everyone can share one component.  At most LARGE components can hold a
    # LARGE-th of the people each; their sizes are broadcast, so no task gathers them.
    least = components.count() / LARGE
    sizes = sizes.checkpoint(eager=True)
    large = F.broadcast(sizes.where(F.col("size") >= least).withColumnRenamed("size", "large_size"))
    marked = components.join(large, "component", "left")
    rest = marked.where("large_size is null").drop("large_size").join(sizes, "component")
    return (marked.where("large_size is not null").withColumnRenamed("large_size", "size").select("name", "component", "size")
            .unionAll(rest.select("name", "component", "size")))


def collaboration_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group people into connected components of the who-worked-with-whom graph."""
    return collaboration_components_of(movie_docs(spark, tables_dir))


def distances_from(incidence: DataFrame, source: str) -> DataFrame:
    """``(name, distance)`` for everyone reachable from ``source``: breadth-first search
    that alternates person → movies → people, visiting each movie once."""
    spark = incidence.sparkSession
    checkpoint_dir(spark)
    edges = incidence.checkpoint(eager=True)
    reached = (edges.where(F.col("name") == F.lit(source)).select("name").distinct()
               .withColumn("distance", F.lit(0))).checkpoint(eager=True)
    frontier = reached.select("name")
    seen_movies = spark.createDataFrame([], "id bigint")
    for step in count(1):  # ends when no one new is reached
        movies = edges.join(frontier, "name").select("id").distinct().join(seen_movies, "id", "left_anti")
        movies = movies.checkpoint(eager=True)
        people = (edges.join(movies, "id").select("name").distinct()
                  .join(reached.select("name"), "name", "left_anti")).checkpoint(eager=True)
        if people.limit(1).count() == 0:
            return reached
        seen_movies = seen_movies.unionByName(movies).checkpoint(eager=True)
        reached = reached.unionByName(people.withColumn("distance", F.lit(step))).checkpoint(eager=True)
        frontier = people


def most_prolific_cast_member(docs: DataFrame) -> str | None:
    """The cast name in the most distinct current movies, ties by smallest name."""
    top = cast_movie_counts(docs).orderBy(F.desc("movies"), F.asc("name")).limit(1).collect()
    return top[0]["name"] if top else None


def degrees_from_top_actor_of(docs: DataFrame) -> DataFrame:
    """Degrees of separation from the most prolific cast member."""
    source = most_prolific_cast_member(docs)
    incidence = credit_incidence(docs)
    if source is None:
        return incidence.sparkSession.createDataFrame([], "name string, distance int")
    return distances_from(incidence, source).select("name", F.col("distance").cast("int"))


def degrees_from_top_actor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Degrees of separation from the most prolific cast member to everyone reachable."""
    return degrees_from_top_actor_of(movie_docs(spark, tables_dir))
