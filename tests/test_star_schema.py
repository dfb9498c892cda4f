"""Whole-batch loads into a warehouse folder: reruns, recovery and table rules."""

from __future__ import annotations

from threading import Barrier

import pytest

from pyspark.sql import functions as F

from reelhouse.plans import star_model as m
from reelhouse.plans import star_schema as ss
from reelhouse.sources.tables import movie_docs
from reelhouse.sources.warehouse import ParquetWarehouse
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def loaded(spark):
    tables = data_dir("odd")
    warehouse = ss.seeded_warehouse(spark, tables)
    first = ss.run_star_schema(warehouse, movie_docs(spark, tables), "b1")
    return tables, warehouse, first


def test_batch_report_matches_single_loads(spark, loaded):
    tables, _, first = loaded
    singles = {"dim_language": ss.load_dim_language, "dim_genre": ss.load_dim_genre,
               "dim_reviews": ss.load_dim_reviews,
               "dim_production_companies": ss.load_dim_production_companies,
               "fact_movies": ss.load_fact_movies, "fact_movie_language": ss.load_fact_movie_language,
               "fact_movie_genre": ss.load_fact_movie_genre, "fact_reviews": ss.load_fact_reviews,
               "fact_production_companies": ss.load_fact_production_companies,
               "fact_videos": ss.load_fact_videos, "fact_credits_cast": ss.load_fact_credits_cast,
               "fact_credits_crew": ss.load_fact_credits_crew}
    inserted = {name: n for name, _, n, _ in first}
    assert [name for name, *_ in first] == [t.name for t in m.LOAD_ORDER]
    for name, job in singles.items():
        assert inserted[name] == job(spark, tables).count(), name


def test_rerun_same_batch_inserts_nothing(spark, loaded):
    tables, warehouse, _ = loaded
    again = ss.run_star_schema(warehouse, movie_docs(spark, tables), "b1")
    assert all(n == 0 for _, _, n, _ in again)
    fresh_batch = ss.run_star_schema(warehouse, movie_docs(spark, tables), "b2")
    assert all(n == 0 for _, _, n, _ in fresh_batch)


def _audit(warehouse):
    rows = ss.audit_tables({t.name: warehouse.read(t.name) for t in m.LOAD_ORDER}).collect()
    return sorted(tuple(r) for r in rows)


def test_loaded_tables_keep_their_rules(spark):
    tables = data_dir("sf0.001")
    warehouse = ss.seeded_warehouse(spark, tables)
    ss.run_star_schema(warehouse, movie_docs(spark, tables), "b1")
    assert _audit(warehouse) == []


def test_load_adds_no_violations_to_dirty_stored_tables(spark, loaded):
    tables, warehouse, _ = loaded
    stored_only = ss.seeded_warehouse(spark, tables)
    assert _audit(warehouse) == _audit(stored_only)


@pytest.mark.parametrize("stop_at", ["dim_reviews", "fact_movies", "fact_credits_cast"])
def test_resume_equals_clean_load(spark, loaded, stop_at):
    tables, warehouse, _ = loaded
    clean = {t.name: warehouse.row_count(t.name) for t in m.LOAD_ORDER}
    resumed = dict(ss.resume_interrupted_load(spark, tables, stop_at=stop_at).collect())
    assert resumed == clean


def test_resume_keeps_written_ids(spark):
    tables = data_dir("sf0.001")
    docs = movie_docs(spark, tables)
    warehouse = ss.seeded_warehouse(spark, tables)
    with pytest.raises(ss.LoadStopped):
        ss.run_star_schema(warehouse, docs, "b1", stop_before_commit="dim_production_companies")
    stopped_attempt = spark.read.parquet(f"{warehouse.path('dim_production_companies')}/load_batch=b1")
    partial = {r["name"]: r["id"] for r in stopped_attempt.collect()}
    assert partial
    stored = spark.read.parquet(f"{tables}/wh_companies.parquet").count()
    assert warehouse.read("dim_production_companies").count() == stored
    ss.run_star_schema(warehouse, docs, "b1")
    final = {r["name"]: r["id"] for r in warehouse.read("dim_production_companies").collect()}
    assert {name: final[name] for name in partial} == partial


def test_rejection_report_matches_the_load(spark, loaded):
    tables, _, first = loaded
    by_rule = ss.load_rejections_by_rule(spark, tables).groupBy("table_name").sum("rows").collect()
    totals = {r[0]: r[1] for r in by_rule}
    assert {name: n for name, _, _, n in first if n} == totals


def _keys(warehouse, spec):
    """Natural keys of a table; bridges to generated ids are read through their dimension."""
    df = warehouse.read(spec.name)
    if spec.name == "fact_production_companies":
        names = warehouse.read("dim_production_companies").withColumnRenamed("id", "company_id")
        df = df.join(names, "company_id").select("movie_id", "name")
    elif spec.name == "fact_movie_language":
        codes = warehouse.read("dim_language").withColumnRenamed("id", "language_id")
        df = df.join(codes, "language_id").select("movie_id", "iso_639_1")
    else:
        df = df.select(*spec.match_key)
    return sorted(tuple(r) for r in df.collect())


def test_overlapping_batches_equal_their_union(spark, tmp_path):
    tables = data_dir("sf0.001")
    docs = movie_docs(spark, tables)
    first = docs.where("hash(source_file) % 5 != 0")
    second = docs.where("hash(source_file) % 5 != 1")
    stepwise = ss.seeded_warehouse(spark, tables, root=str(tmp_path / "a"))
    ss.run_star_schema(stepwise, first, "b1")
    ss.run_star_schema(stepwise, second, "b2")
    once = ss.seeded_warehouse(spark, tables, root=str(tmp_path / "b"))
    ss.run_star_schema(once, docs, "b1")
    for spec in m.LOAD_ORDER:
        if spec.name != "fact_movies":
            assert _keys(stepwise, spec) == _keys(once, spec), spec.name
    stored = sorted(tuple(r) for r in ss.stored_tables(spark, tables)["dim_production_companies"].collect())
    after = sorted(tuple(r) for r in stepwise.read("dim_production_companies").collect())
    assert set(stored) <= set(after)


def test_partitioning_does_not_change_the_rows(spark):
    from reelhouse.plans import star_loads as loads
    tables = data_dir("odd")
    docs = movie_docs(spark, tables)
    stored = ss.stored_tables(spark, tables)
    results = []
    for parts in (1, 7):
        shuffled = docs.repartition(parts)
        companies = loads.dim_production_companies(shuffled, stored["dim_production_companies"]).rows
        scope = loads.movie_scope(stored["fact_movies"], loads.fact_movies(shuffled, stored["fact_movies"]).rows)
        cast = loads.fact_credits_cast(shuffled, scope, stored["fact_credits_cast"]).rows.drop("id")
        results.append((sorted(map(tuple, companies.collect()), key=repr), sorted(map(tuple, cast.collect()), key=repr)))
    assert results[0] == results[1]


def test_jobs_append_once_to_a_lasting_warehouse(spark, tmp_path):
    tables = data_dir("sf0.001")
    spark.conf.set("spark.reelhouse.stateDir", str(tmp_path))
    try:
        first = ss.load_fact_videos(spark, tables).count()
        warehouse = ss.job_warehouse(spark, tables)
        assert first == warehouse.row_count("fact_videos") > 0
        assert ss.load_fact_videos(spark, tables).count() == first == warehouse.row_count("fact_videos")
        assert not list(tmp_path.glob("warehouse/fact_movies/load_batch=stored"))  # stored tables stay where they are
        report = {r["table_name"]: r["inserted"] for r in ss.load_star_schema(spark, tables).collect()}
        assert report["fact_videos"] == 0 < report["fact_credits_cast"]
    finally:
        spark.conf.unset("spark.reelhouse.stateDir")


def test_a_video_stored_under_another_movie_is_refused_by_name(spark, tmp_path):
    warehouse = ss.seeded_warehouse(spark, data_dir("sf0.001"), str(tmp_path / "warehouse"))
    docs = movie_docs(spark, data_dir("sf0.001"))
    ss.run_star_schema(warehouse, docs, "b1")
    video = warehouse.read("fact_videos").orderBy("video_id").first()
    other = warehouse.read("fact_movies").where(F.col("movie_id") != video["movie_id"]).orderBy("movie_id").first()["movie_id"]
    again = docs.where(F.exists("videos.results", lambda v: v["id"] == video["video_id"])).withColumn(
        "id", F.lit(other).cast("bigint")).withColumn("videos", F.struct(F.filter(
            "videos.results", lambda v: v["id"] == video["video_id"]).alias("results"))).limit(1)
    ss.run_star_schema(warehouse, again, "b2", only=frozenset({"fact_videos"}))
    refused = [tuple(r) for r in warehouse.read_rejected("b2").collect()]
    assert refused == [("fact_videos", "video_conflict", other, video["video_id"])]


def test_tables_that_do_not_need_each_other_load_at_the_same_time(spark, tmp_path):
    both = Barrier(2, timeout=60)

    class MeetingWarehouse(ParquetWarehouse):
        def write_batch(self, table, batch_id, rows):
            both.wait()
            return super().write_batch(table, batch_id, rows)

    docs = spark.createDataFrame([(1, [(5, "Drama")], [("de", "German"), ("fr", "French")])],
                                 "id bigint, genres array<struct<id: bigint, name: string>>, "
                                 "spoken_languages array<struct<iso_639_1: string, english_name: string>>")
    warehouse = MeetingWarehouse(spark, str(tmp_path / "warehouse")).initialise()
    report = ss.run_star_schema(warehouse, docs, "batch-1", only=frozenset({"dim_genre", "dim_language"}))
    assert sorted(report) == [("dim_genre", "loaded", 1, 0), ("dim_language", "loaded", 2, 0)]
    assert warehouse.row_count("dim_language") == 2
