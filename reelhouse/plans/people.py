"""The people behind the cast and crew credits, as a dimension of the warehouse.

Documents name people but carry no id for them, so a person is a name, compared exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.operators.hot_keys import join_counted
from reelhouse.operators.keys import max_value, unique_ids
from reelhouse.plans.star_schema import loaded_warehouse
from reelhouse.session import checkpoint_dir
from reelhouse.sources.warehouse import ParquetWarehouse
from reelhouse.streaming.sinks import BatchFolderSink

CREDITS = {"cast": "fact_credits_cast", "crew": "fact_credits_crew"}
TEXTS = ["original_name", "known_for_department", "profile_path"]
PERSON_SCHEMA = ("person_id bigint, name string, original_name string, known_for_department string, profile_path string, "
                 "gender int, cast_credits bigint, crew_credits bigint, movies bigint")
CREDIT_SCHEMA = "table_name string, credit_row bigint, person_id bigint"


def named_credits(warehouse: ParquetWarehouse) -> DataFrame:
    """All cast and crew credits that have a name; only those of the crew tell a gender."""
    sides = [warehouse.read(table).where(F.col("name").isNotNull()).select(
        F.lit(table).alias("table_name"), F.col("id").alias("credit_row"), "movie_id", "name", *TEXTS,
        (F.col("gender") if side == "crew" else F.lit(None).cast("int")).alias("gender")) for side, table in CREDITS.items()]
    return sides[0].unionByName(sides[1])


def describe_people(credits: DataFrame) -> DataFrame:
    """One row per name: its most frequent attributes (ties: the least value), credits and movies.

    Every step counts before it shuffles, so a name with very many credits is no burden."""
    attributes = F.array(*[F.struct(F.lit(c).alias("attribute"), F.col(c).alias("text"), F.lit(None).cast("int").alias("number")) for c in TEXTS],
                         F.struct(F.lit("gender").alias("attribute"), F.lit(None).cast("string").alias("text"), F.col("gender").alias("number")))
    counted = (credits.select("name", F.explode(attributes).alias("a")).where("a.text is not null or a.number is not null")
               .groupBy("name", "a").agg(F.count("*").alias("n")))
    best = F.struct(-F.col("n"), F.col("a.text").alias("text"), F.col("a.number").alias("number"))
    usual = counted.groupBy("name").agg(
        *[F.min(F.when(F.col("a.attribute") == c, best))["text"].alias(c) for c in TEXTS],
        F.min(F.when(F.col("a.attribute") == "gender", best))["number"].alias("gender"))
    on_side = {side: F.count(F.when(F.col("table_name") == table, 1)).alias(f"{side}_credits") for side, table in CREDITS.items()}
    totals = (credits.groupBy("name", "movie_id").agg(*on_side.values())
              .groupBy("name").agg(*[F.sum(f"{side}_credits").alias(f"{side}_credits") for side in CREDITS], F.count("*").alias("movies")))
    return totals.join(usual, "name", "left")


def update_people(warehouse: ParquetWarehouse) -> DataFrame:
    """Write the person dimension and the person of every credit beside the warehouse, and return the dimension.

    Each run writes new versions of both.  People keep the ids of the version before."""
    checkpoint_dir(warehouse.spark)
    people = BatchFolderSink(warehouse.spark, f"{warehouse.root}/_people", PERSON_SCHEMA)
    links = BatchFolderSink(warehouse.spark, f"{warehouse.root}/_credit_people", CREDIT_SCHEMA)
    last = people.last_batch()
    version = 0 if last is None else last + 1
    known = warehouse.spark.createDataFrame([], PERSON_SCHEMA) if last is None else people.read_batch(last)
    described = describe_people(named_credits(warehouse)).join(known.select("name", "person_id"), "name", "left").checkpoint()
    new = unique_ids(described.where("person_id is null").drop("person_id"), "person_id", max_value(known, "person_id"))
    people.write(version, described.where("person_id is not null").unionByName(new))

    written = people.read_batch(version)
    credits = named_credits(warehouse).select("table_name", "credit_row", "name")
    counted = written.select("name", "person_id", (F.col("cast_credits") + F.col("crew_credits")).alias("credits"))
    links.write(version, join_counted(credits, counted, "name", "credits"))
    return written


def build_person_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the documents, then give the warehouse one row per credited person."""
    return update_people(loaded_warehouse(spark, tables_dir))
