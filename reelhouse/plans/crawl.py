"""The whole flow in one job: find listed movies, land their documents, load the landing folder.

A run has two steps, and each is recorded beside the warehouse when it is done.  A run that
was stopped after landing goes on with loading.  The steps themselves can be repeated at any
point: no id is landed twice, and no load batch is appended twice.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from reelhouse.plans.discovery import pending_ids
from reelhouse.plans.raw_intake import files_batch, land_documents, landed_ids, load_raw_zone
from reelhouse.plans.star_schema import LoadStopped, job_warehouse
from reelhouse.sources.raw_zone import read_landing_folder
from reelhouse.sources.tables import discover_pages, movie_docs, raw_files
from reelhouse.sources.warehouse import ParquetWarehouse, new_attempt

STEPS_SCHEMA = "run string, step string, documents bigint, finished_at timestamp"


class Crawl:
    """A landing folder, the warehouse it is loaded into, and the record of the steps done."""

    def __init__(self, warehouse: ParquetWarehouse):
        self.warehouse, self.spark = warehouse, warehouse.spark
        self.landing = f"{warehouse.root}/_landing"

    def steps(self) -> DataFrame:
        """``(run, step, documents, finished_at)`` of all steps done."""
        try:
            return self.spark.read.schema(STEPS_SCHEMA).parquet(f"{self.warehouse.root}/_steps")
        except AnalysisException:
            return self.spark.createDataFrame([], STEPS_SCHEMA)

    def _record(self, run: str, step: str, documents: int) -> None:
        row = [(run, step, documents, dt.datetime.now(dt.timezone.utc))]
        self.spark.createDataFrame(row, STEPS_SCHEMA).coalesce(1).write.mode("append").parquet(f"{self.warehouse.root}/_steps")

    def _landed_run(self) -> str | None:
        """A run whose documents are landed but not loaded."""
        open_runs = self.steps().groupBy("run").agg(F.max(F.col("step") == "loaded").alias("loaded")).where(~F.col("loaded")).first()
        return open_runs["run"] if open_runs else None

    def files(self, given: DataFrame) -> DataFrame:
        """The landing folder: the files given at the start and those that crawls added."""
        try:
            return given.select("path", "modified_at", "body").unionByName(read_landing_folder(self.spark, self.landing))
        except AnalysisException:
            return given

    def land(self, run: str, pages: DataFrame, docs: DataFrame, given: DataFrame) -> None:
        """Land the latest document of every listed id that has none, and write down which ids stay without."""
        listed = pages.select(F.explode("results.id").alias("id")).where("id is not null").distinct()
        landed = land_documents(self.spark, docs.join(listed, "id", "left_semi"), given, self.landing)
        pending = pending_ids(pages, landed_ids(self.spark, given, self.landing))
        pending.write.parquet(f"{self.warehouse.root}/_pending/{run}-{new_attempt()}")
        self._record(run, "landed", landed.count())

    def run(self, pages: DataFrame, docs: DataFrame, given: DataFrame, stop_after_landing: bool = False) -> DataFrame:
        """Do all steps that are due; returns ``(table_name, inserted, total_rows)``.

        ``stop_after_landing`` ends the run there, as a crash would."""
        run = self._landed_run()
        if run is None:
            run = new_attempt()
            self.land(run, pages, docs, given)
        if stop_after_landing:
            raise LoadStopped("stopped after landing")
        files = self.files(given)
        report = load_raw_zone(self.spark, files, self.warehouse, files_batch(files)).select("table_name", "inserted")
        self._record(run, "loaded", files.count())
        return report.join(self.warehouse.row_counts(), "table_name")


def crawl_to_warehouse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find listed movies that are not landed yet, land their documents, and load the landing folder."""
    crawl = Crawl(job_warehouse(spark, tables_dir, "crawled-warehouse"))
    return crawl.run(discover_pages(spark, tables_dir), movie_docs(spark, tables_dir), raw_files(spark, tables_dir))
