"""Merging companies that are stored under several ids or spellings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.functions.text import normal_name
from reelhouse.operators.keys import new_keys
from reelhouse.plans.star_schema import loaded_warehouse
from reelhouse.session import checkpoint_dir
from reelhouse.sources.tables import WH_COMPANIES, read_table
from reelhouse.sources.warehouse import ParquetWarehouse

DIMENSION, LINKS = "dim_production_companies", "fact_production_companies"


def company_redirects(companies: DataFrame, preferred: DataFrame) -> DataFrame:
    """``(id, company_id, name)``: for every company the one that it is merged into.

    Names that differ only by case, accent form or white space around them belong together.
    The group keeps its smallest id among ``preferred (id)``, or else the company whose name
    comes first.  Companies without a name stay as they are."""
    first = preferred.select("id", F.lit(True).alias("preferred"))
    known = companies.select("id", "name").join(first, "id", "left").withColumn("preferred", F.coalesce("preferred", F.lit(False)))
    formed = known.withColumn("form", F.coalesce(normal_name("name"), F.concat(F.lit("\n"), F.col("id").cast("string"))))
    choice = F.struct((~F.col("preferred")).alias("later"), F.when(F.col("preferred"), F.col("id")).alias("old_id"), "name", "id")
    kept = formed.groupBy("form").agg(F.min(choice).alias("kept"))
    return formed.join(kept, "form").select("id", F.col("kept.id").alias("company_id"), F.col("kept.name").alias("name"))


def merge_companies(warehouse: ParquetWarehouse, preferred: DataFrame) -> DataFrame:
    """Merge duplicate companies in the warehouse and point every link at the one kept.

    The company table and its links are rewritten together.  Which id went where is kept
    beside the warehouse, one part per merge.  Returns ``(movie_id, company_id, name,
    links)``: the new links with the number of old ones that each replaces."""
    checkpoint_dir(warehouse.spark)
    companies = warehouse.read(DIMENSION)
    redirects = company_redirects(companies, preferred).checkpoint()
    moved = redirects.withColumnRenamed("company_id", "kept_id")
    links = (warehouse.read(LINKS).join(moved, F.col("company_id") == F.col("id")).groupBy("movie_id", "kept_id", "name")
             .agg(F.count("*").alias("links")).withColumnRenamed("kept_id", "company_id")).checkpoint()
    gone = redirects.where("id != company_id")
    if not gone.isEmpty():
        gone.select("id", "company_id").write.mode("append").parquet(f"{warehouse.root}/_merged_companies")
        warehouse.rewrite({DIMENSION: new_keys(companies, gone, ["id"]), LINKS: links})
    return links.select("movie_id", "company_id", "name", "links")


def merge_duplicate_companies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the documents, then merge companies stored under several ids or spellings."""
    warehouse = loaded_warehouse(spark, tables_dir, "merged-warehouse")
    return merge_companies(warehouse, read_table(spark, tables_dir, WH_COMPANIES).select("id"))
