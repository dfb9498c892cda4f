"""Discovery: which movies the catalogue lists, and which of them still need fetching.

Discovery pages list movie ids by descending popularity.  These jobs flatten the
pages, find listed ids with no document yet, and estimate how many distinct movies
each crawl listed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.sources import raw_zone
from reelhouse.sources.tables import discover_pages, movie_docs, raw_files

FLATTEN_DISCOVERY_PAGES_SQL = """SELECT crawl_id, page, fetched_at, CAST(pos - 1 AS INTEGER) AS page_position,
  e.id AS id, e.title AS title, e.popularity AS popularity, e.original_language AS original_language
FROM (SELECT crawl_id, page, fetched_at, unnest(results) AS e, generate_subscripts(results, 1) AS pos
      FROM discover_pages)"""


def flatten_pages(pages: DataFrame) -> DataFrame:
    """One row per listed entry, in page order then array order; repeats are kept."""
    entries = pages.select("crawl_id", "page", "fetched_at",
                           F.posexplode("results").alias("page_position", "e"))
    return entries.select("crawl_id", "page", "fetched_at", F.col("page_position").cast("int"),
                          "e.id", "e.title", "e.popularity", "e.original_language")


def flatten_discovery_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Turn discovery pages into one row per listed movie, in page and array order."""
    return flatten_pages(discover_pages(spark, tables_dir))


DISCOVER_PENDING_IDS_SQL = """WITH l AS (SELECT e.id AS id, fetched_at
  FROM (SELECT fetched_at, unnest(results) AS e FROM discover_pages) WHERE e.id IS NOT NULL)
SELECT id, count(*) AS listings, min(fetched_at) AS first_fetched_at FROM l
WHERE id NOT IN (SELECT id FROM movie_docs WHERE id IS NOT NULL)
GROUP BY id"""


def pending_ids(pages: DataFrame, fetched_ids: DataFrame) -> DataFrame:
    """Listed ids with no document: listings and the earliest page fetch listing them.

    Listings are aggregated per id first (partially, before the shuffle), so the anti
    join against fetched ids sees one row per listed id."""
    listed = (flatten_pages(pages).where(F.col("id").isNotNull()).groupBy("id")
              .agg(F.count("*").alias("listings"), F.min("fetched_at").alias("first_fetched_at")))
    return listed.join(fetched_ids.select("id").where(F.col("id").isNotNull()), "id", "left_anti")


def discover_pending_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Movie ids listed on discovery pages that have no document yet."""
    fetched = (movie_docs(spark, tables_dir).select("id")
               .unionByName(raw_zone.parsed_documents(raw_files(spark, tables_dir)).select("id")))
    return pending_ids(discover_pages(spark, tables_dir), fetched)


def listed_ids_per_crawl(pages: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Per crawl: pages, entries, and a HyperLogLog++ estimate of distinct listed ids.

    With ``relative_error`` 0.01 the estimate's standard error is 1%, so a 5% bound
    holds with a wide margin; each task keeps one small sketch per crawl."""
    per_page = pages.select("crawl_id", F.size(F.filter(F.coalesce("results.id", F.array()),
                                                        lambda x: x.isNotNull())).alias("n"))
    totals = per_page.groupBy("crawl_id").agg(F.count("*").alias("pages"),
                                              F.sum("n").cast("bigint").alias("entries"))
    ids = (pages.select("crawl_id", F.explode("results.id").alias("id")).where(F.col("id").isNotNull())
           .groupBy("crawl_id").agg(F.approx_count_distinct("id", relative_error).alias("distinct_estimate")))
    return (totals.join(ids, "crawl_id", "left")
            .select("crawl_id", "pages", "entries",
                    F.coalesce(F.col("distinct_estimate"), F.lit(0)).cast("double").alias("distinct_estimate")))


def approx_distinct_listed_ids_per_crawl(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate how many distinct movies each discovery crawl listed."""
    return listed_ids_per_crawl(discover_pages(spark, tables_dir))
