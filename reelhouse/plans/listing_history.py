"""What was known of a movie at a given time: when it was listed, and at the end of each day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelhouse.functions.dates import seconds_between, utc_day
from reelhouse.plans.discovery import flatten_pages
from reelhouse.sources.tables import discover_pages, movie_docs

COPY_AGE_WHEN_LISTED_SQL = """WITH l AS (SELECT crawl_id, page, fetched_at, CAST(pos - 1 AS INTEGER) AS page_position, e
  FROM (SELECT crawl_id, page, fetched_at, unnest(results) AS e, generate_subscripts(results, 1) AS pos FROM discover_pages)
  WHERE e.id IS NOT NULL),
held AS (SELECT crawl_id, page, l.fetched_at, page_position, max(d.fetched_at) AS copy_fetched_at, arg_max_null(d.popularity, d.fetched_at) AS copy_popularity
  FROM l JOIN movie_docs d ON d.id = e.id AND d.landed_at <= l.fetched_at GROUP BY ALL)
SELECT crawl_id, page, fetched_at, page_position, e.id AS id, copy_fetched_at,
  CAST(floor((epoch_us(fetched_at) - epoch_us(copy_fetched_at)) / 1000000) AS BIGINT) AS age_seconds,
  e.popularity AS listed_popularity, copy_popularity
FROM l LEFT JOIN held USING (crawl_id, page, fetched_at, page_position)"""

#: Length of the stretches of time in which one task orders a movie's listings and documents.
MICROS_PER_HOUR = 3_600_000_000


def copies_when_listed(pages: DataFrame, docs: DataFrame) -> DataFrame:
    """Every listing of a movie with the latest fetched document that had landed by then.

    Listings and documents of a movie are ordered hour by hour, and each hour takes over the
    latest document of the hours before it, so a movie that is listed all the time spreads
    over many tasks."""
    kept = ["crawl_id", "page", "fetched_at", "page_position", "popularity"]
    listings = flatten_pages(pages).where(F.col("id").isNotNull()).select(
        "id", F.col("fetched_at").alias("at"), F.struct(*kept).alias("listing"))
    copies = docs.where(F.col("id").isNotNull()).select(
        "id", F.col("landed_at").alias("at"), F.struct("fetched_at", "popularity").alias("copy"))
    events = (listings.unionByName(copies, allowMissingColumns=True)
              .withColumn("hour", F.floor(F.unix_micros("at") / MICROS_PER_HOUR)))
    until_now = (Window.partitionBy("id", "hour").orderBy("at", F.col("listing").isNotNull())
                 .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    hours_before = Window.partitionBy("id").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    earlier = (events.groupBy("id", "hour").agg(F.max("copy").alias("last"))
               .select("id", "hour", F.max("last").over(hours_before).alias("earlier")))
    held = (events.withColumn("held", F.max("copy").over(until_now)).where(F.col("listing").isNotNull())
            .join(earlier, ["id", "hour"]).withColumn("held", F.greatest("held", "earlier")))
    return held.select("listing.crawl_id", "listing.page", "listing.fetched_at", "listing.page_position", "id",
                       F.col("held.fetched_at").alias("copy_fetched_at"),
                       seconds_between("held.fetched_at", "listing.fetched_at").alias("age_seconds"),
                       F.col("listing.popularity").alias("listed_popularity"), F.col("held.popularity").alias("copy_popularity"))


def copy_age_when_listed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How old the stored copy of a movie was each time that discovery listed it."""
    return copies_when_listed(discover_pages(spark, tables_dir), movie_docs(spark, tables_dir))


DAILY_POPULARITY_CHART_SQL = """WITH d AS (SELECT DISTINCT id, fetched_at, CAST(fetched_at AT TIME ZONE 'UTC' AS DATE) AS day, title, popularity
  FROM movie_docs WHERE id IS NOT NULL),
days AS (SELECT day AS chart_day, lag(day) OVER (ORDER BY day) AS day_before FROM (SELECT DISTINCT day FROM d)),
known AS (SELECT chart_day, day_before, id, title, popularity FROM days JOIN d ON day <= chart_day
  QUALIFY row_number() OVER (PARTITION BY chart_day, id ORDER BY fetched_at DESC) = 1),
chart AS (SELECT *, CAST(row_number() OVER (PARTITION BY chart_day ORDER BY popularity DESC, id) AS INTEGER) AS rank
  FROM known WHERE popularity IS NOT NULL QUALIFY rank <= 20)
SELECT c.chart_day, c.rank, c.id, c.title, c.popularity, p.rank AS previous_rank
FROM chart c LEFT JOIN chart p ON p.chart_day = c.day_before AND p.id = c.id"""

#: Spans of days that charts are put together from last 1, 2, 4, ... up to 2 to this power.
LONGEST_SPAN = 16


def popularity_charts(docs: DataFrame, places: int = 20) -> DataFrame:
    """The most popular movies at the end of every day on which documents were fetched.

    What is known of a movie holds from one fetch to the next.  That time is cut into at most
    two spans of each length 1, 2, 4, ... days, and the best of every span are found once.  A
    chart is the best of the few spans that its day lies in, so no movie is repeated for every day."""
    known = (docs.where(F.col("id").isNotNull()).groupBy("id", F.unix_date(utc_day("fetched_at")).alias("day"))
             .agg(F.max_by(F.struct("title", "popularity"), "fetched_at").alias("state")))
    days = known.select("day").distinct()
    last = days.agg((F.max("day") + 1).alias("end"))  # one row
    until = F.lead("day").over(Window.partitionBy("id").orderBy("day"))
    spells = (known.withColumn("until", until).join(F.broadcast(last)).withColumn("until", F.coalesce("until", "end"))
              .where(F.col("state.popularity").isNotNull()))
    spans = spells.select("id", "state.*", F.explode(F.expr(f"""flatten(transform(sequence(0, {LONGEST_SPAN}), k -> transform(
        filter(array(named_struct('take', ceil(day / (1 << k)) % 2 != 0, 'n', ceil(day / (1 << k))),
                     named_struct('take', floor(until / (1 << k)) % 2 != 0 or k = {LONGEST_SPAN}, 'n', floor(until / (1 << k)) - 1)),
               s -> s.take and ceil(day / (1 << k)) < floor(until / (1 << k))), s -> named_struct('k', k, 'n', s.n))))""")).alias("span"))

    def best(*groups: str) -> Window:
        return Window.partitionBy(*groups).orderBy(F.desc("popularity"), "id")

    tops = spans.withColumn("rank", F.row_number().over(best("span"))).where(F.col("rank") <= places).drop("rank")
    covering = days.select("day", F.explode(F.expr(
        f"transform(sequence(0, {LONGEST_SPAN}), k -> named_struct('k', k, 'n', floor(day / (1 << k))))")).alias("span"))
    charts = (covering.join(tops, "span").withColumn("rank", F.row_number().over(best("day")))
              .where(F.col("rank") <= places).select("day", "rank", "id", "title", "popularity"))
    before = days.select("day", F.lag("day").over(Window.orderBy("day")).alias("day_before"))  # one row a day
    previous = charts.select(F.col("day").alias("day_before"), "id", F.col("rank").alias("previous_rank"))
    return (charts.join(before, "day").join(previous, ["day_before", "id"], "left")
            .select(F.date_from_unix_date("day").alias("chart_day"), "rank", "id", "title", "popularity", "previous_rank"))


def daily_popularity_chart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty most popular movies of every day, with their rank on the chart before."""
    return popularity_charts(movie_docs(spark, tables_dir))
