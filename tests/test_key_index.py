"""The key index of a warehouse against the tables themselves."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from reelhouse.plans import star_schema as ss
from reelhouse.plans.stored_keys import LOOK_UP_STORED_KEYS_SQL, batch_keys, look_up_stored_keys
from reelhouse.sources.key_index import KEYS, KeyIndex
from reelhouse.sources.tables import movie_docs
from tests.compare import assert_same
from tests.conftest import data_dir, duck


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_matches_sql(spark, scale):
    assert_same(look_up_stored_keys(spark, data_dir(scale)), duck(data_dir(scale)).execute(LOOK_UP_STORED_KEYS_SQL).fetchall())


def test_follows_the_warehouse_and_reads_only_the_parts_needed(spark, tmp_path, capsys):
    tables = data_dir("sf0.001")
    docs = movie_docs(spark, tables)
    warehouse = ss.seeded_warehouse(spark, tables, str(tmp_path / "warehouse"))
    index = KeyIndex(warehouse, parts=16)
    assert index.refresh() == len(KEYS) and index.refresh() == 0
    ss.run_star_schema(warehouse, docs, "first", only=frozenset(KEYS))
    assert index.refresh() > 0 and index.refresh() == 0
    found = index.look_up(batch_keys(docs)).collect()
    genres = {str(r["id"]) for r in warehouse.read("dim_genre").collect()}
    assert {r["key_value"] for r in found if r["table_name"] == "dim_genre" and r["stored"]} == genres & {
        r["key_value"] for r in found if r["table_name"] == "dim_genre"}
    movies = {r["movie_id"] for r in warehouse.read("fact_movies").collect()}
    assert all(r["stored"] == (r["movie_id"] in movies) for r in found if r["table_name"] == "fact_movies")

    one = batch_keys(docs).where("table_name = 'fact_movies'").orderBy("movie_id").limit(1)
    entries = index.entries(one)
    assert entries.select("part").distinct().count() == 1 and {r["table_name"] for r in entries.collect()} == {"fact_movies"}
    capsys.readouterr()
    entries.explain("formatted")
    assert re.search(r"PartitionFilters: \[.*part#", capsys.readouterr().out)  # files of other parts are not read

    # A rewritten table has only its new keys.
    warehouse.rewrite({"dim_genre": warehouse.read("dim_genre").where(F.lit(False)), "fact_movies": warehouse.read("fact_movies").limit(1)})
    index.refresh()
    again = index.look_up(batch_keys(docs).unionByName(warehouse.read("fact_movies").select(
        F.lit("fact_movies").alias("table_name"), F.col("movie_id").cast("bigint"), F.lit(None).cast("string").alias("key_value"))).distinct())
    assert again.where("table_name = 'fact_movies' and stored").count() == 1
