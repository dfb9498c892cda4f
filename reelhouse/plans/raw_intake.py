"""Jobs over the raw landing zone: parse, quarantine, shape guard, landing and loading.

The raw zone holds what the fetcher wrote: indented ``.json`` documents, ``.jsonl``
batches, partial ``.tmp`` files, empty files and error bodies.  These jobs turn it
into typed documents once, keep unreadable units out of every load with a reason, and
land newly fetched documents as JSON Lines without rewriting an id already landed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from reelhouse.operators.latest import current_movies
from reelhouse.plans import star_model as m
from reelhouse.plans import star_schema as ss
from reelhouse.session import state_path
from reelhouse.sources import raw_zone
from reelhouse.sources.tables import movie_docs, raw_files
from reelhouse.sources.warehouse import new_attempt


#: Landed documents in one file, which is later read whole.
DOCUMENTS_PER_FILE = 2000


def parsed_summary(files: DataFrame) -> DataFrame:
    """Accepted documents: path, line, id, title, runtime, release date text, genre ids in
    array order and the number of cast elements."""
    docs = raw_zone.parsed_documents(files)
    return docs.select(
        "path", "line", "id", "title", "runtime", "release_date",
        F.coalesce(F.transform("genres", lambda g: g["id"]), F.array().cast("array<bigint>")).alias("genre_ids"),
        F.coalesce(F.size("credits.cast"), F.lit(0)).cast("int").alias("cast_count"))


def parse_raw_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read landed raw files, one document per .json file or per .jsonl line."""
    return parsed_summary(raw_files(spark, tables_dir))


def quarantine_raw_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed raw files or lines that cannot be read as movie documents, with the reason."""
    return raw_zone.quarantined_units(raw_files(spark, tables_dir))


def schema_shape_guard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per exploded array, whether the batch's shape lets that load proceed."""
    return raw_zone.shape_guard(raw_files(spark, tables_dir))


def landed_ids(spark: SparkSession, files: DataFrame, landing_dir: str | None = None) -> DataFrame:
    """Ids already in the raw zone: accepted documents of the listed files plus any JSON
    Lines documents this job wrote to ``landing_dir`` before."""
    ids = raw_zone.parsed_documents(files).select("id")
    if landing_dir:
        try:
            written = spark.read.schema("id bigint").json(landing_dir).select("id")
            ids = ids.unionByName(written)
        except AnalysisException:
            pass
    return ids.where(F.col("id").isNotNull()).distinct()


def land_documents(spark: SparkSession, docs: DataFrame, files: DataFrame, landing_dir: str) -> DataFrame:
    """Write the latest fetched document of every id not yet landed to ``landing_dir`` as
    UTF-8 JSON Lines, keeping every field, nulls included; return ``(id, source_file,
    fetched_at)`` of the documents written.  A second run with the same input writes
    nothing."""
    columns = [c for c in docs.columns if c != "id"]
    latest = current_movies(docs, *columns)
    pending = latest.join(landed_ids(spark, files, landing_dir), "id", "left_anti")
    staged = pending.checkpoint(eager=True)
    (staged.write.mode("append").option("ignoreNullFields", "false").option("maxRecordsPerFile", DOCUMENTS_PER_FILE)
     .json(landing_dir))
    return staged.select("id", "source_file", "fetched_at")


def land_raw_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land each fetched movie's document once in the raw zone as JSON Lines."""
    landing = state_path(spark, "landing")
    return land_documents(spark, movie_docs(spark, tables_dir), raw_files(spark, tables_dir), landing)


def files_batch(files: DataFrame) -> str:
    """The load batch of a listing of raw files: the same for the same files, whatever their order."""
    digest = files.agg(F.coalesce(F.bit_xor(F.xxhash64("path", F.unix_micros("modified_at"), F.length("body"))), F.lit(0))).first()[0]
    return f"raw-{digest % (1 << 64):016x}"


def load_raw_zone(spark: SparkSession, files: DataFrame, warehouse, batch_id: str,
                  guard: bool = False) -> DataFrame:
    """Run the twelve loads on the accepted documents of the raw zone.

    Files are parsed once; the parsed units are kept beside the warehouse, refused ones with
    the reason, so that they can be looked into.  A batch that all tables have already is
    not parsed again.  With ``guard`` the shape guard over every readable document (rejected
    ones included) decides which loads to skip; without it each load runs on the accepted
    documents, whose declared schema always has the right shape."""
    if len(warehouse.committed_tables(batch_id)) == len(m.LOAD_ORDER):
        return spark.createDataFrame([(spec.name, "loaded", 0) for spec in m.LOAD_ORDER], RAW_REPORT_SCHEMA)
    skip = frozenset()
    if guard:
        skip = frozenset(r["field"] for r in raw_zone.shape_guard(files).collect() if r["status"] == "skip")
    units = f"{warehouse.root}/_raw/{batch_id}/{new_attempt()}"
    raw_zone.classified_units(files).select("path", "line", "modified_at", "reason", "doc").write.mode("errorifexists").parquet(units)
    report = ss.run_star_schema(warehouse, raw_zone.documents_as_batch(spark.read.parquet(units)), batch_id, skip_paths=skip)
    return spark.createDataFrame([(t, s, n) for t, s, n, _ in report], RAW_REPORT_SCHEMA)


RAW_REPORT_SCHEMA = "table_name string, status string, inserted bigint"


def load_raw_zone_to_warehouse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the whole load from the raw landing zone into the stored warehouse."""
    files = raw_files(spark, tables_dir)
    return load_raw_zone(spark, files, ss.job_warehouse(spark, tables_dir, "raw-warehouse"), files_batch(files))
