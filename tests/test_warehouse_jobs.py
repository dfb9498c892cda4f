"""Jobs over a loaded warehouse: documents, company merge, search, crawl and stream."""

from __future__ import annotations

import math
import unicodedata
from collections import Counter, defaultdict

import pytest
import regex
from pyspark.sql import functions as F

from reelhouse.plans import search_index as si
from reelhouse.plans import star_model as m
from reelhouse.plans import star_schema as ss
from reelhouse.plans.company_merge import merge_companies
from reelhouse.plans.crawl import Crawl
from reelhouse.plans.movie_documents import movie_documents
from reelhouse.sources.tables import discover_pages, movie_docs, raw_files, read_table
from reelhouse.streaming.sinks import stream_table
from reelhouse.streaming.warehouse import STREAM_LOAD_WAREHOUSE_SQL, stream_into_warehouse
from tests.conftest import data_dir, duck


@pytest.fixture(scope="module")
def loaded(spark, tmp_path_factory):
    tables = data_dir("odd")
    warehouse = ss.seeded_warehouse(spark, tables, str(tmp_path_factory.mktemp("loaded") / "warehouse"))
    ss.run_star_schema(warehouse, movie_docs(spark, tables), "first")
    return warehouse, {spec.name: warehouse.read(spec.name).collect() for spec in m.LOAD_ORDER}


def test_movie_documents_hold_every_stored_link_once(loaded):
    warehouse, tables = loaded
    expected = {r["movie_id"]: defaultdict(list) for r in tables["fact_movies"]}

    def by_id(table):
        return {r["id"]: r for r in tables[table]}

    genres, languages, companies = by_id("dim_genre"), by_id("dim_language"), by_id("dim_production_companies")
    reviews = {r["review_id"]: r for r in tables["dim_reviews"]}
    for r in tables["fact_movie_genre"]:
        expected[r["movie_id"]]["genres"].append((r["genre_id"], genres[r["genre_id"]]["name"]))
    for r in tables["fact_movie_language"]:
        expected[r["movie_id"]]["languages"].append(languages[r["language_id"]]["iso_639_1"])
    for r in tables["fact_production_companies"]:
        expected[r["movie_id"]]["companies"].append(companies[r["company_id"]]["name"])
    for r in tables["fact_credits_cast"]:
        order = (r["cast_id"] is None, r["cast_id"] or 0, r["credit_id"])
        expected[r["movie_id"]]["cast"].append((order, (r["credit_id"], r["name"], r["character_name"])))
    for r in tables["fact_credits_crew"]:
        expected[r["movie_id"]]["crew"].append((r["credit_id"], r["name"], r["department"], r["job"]))
    for r in tables["fact_videos"]:
        expected[r["movie_id"]]["videos"].append((r["video_id"], r["name"], r["site"], r["type"], r["key"]))
    for r in tables["fact_reviews"]:
        expected[r["movie_id"]]["reviews"].append(tuple(reviews[r["review_id"]][c] for c in ("review_id", "content", "created_at", "url")))

    found = movie_documents(warehouse).collect()
    assert len(found) == len(expected)
    for r in found:
        of_movie = expected[r["movie_id"]]
        assert list(zip(r["genre_ids"], r["genre_names"])) == sorted(of_movie["genres"])
        assert r["languages"] == sorted(of_movie["languages"]) and r["companies"] == sorted(set(of_movie["companies"]))
        assert [tuple(e) for e in r["cast"]] == [e for _, e in sorted(of_movie["cast"], key=lambda e: e[0])]
        for name in ("crew", "videos", "reviews"):
            assert [tuple(e) for e in r[name]] == sorted(of_movie[name], key=lambda e: e[0]), name


def test_merged_companies_take_over_all_links(spark, loaded, tmp_path):
    _, before = loaded
    tables = data_dir("odd")
    warehouse = ss.seeded_warehouse(spark, tables, str(tmp_path / "warehouse"))
    ss.run_star_schema(warehouse, movie_docs(spark, tables), "first")
    preferred = {r["id"] for r in read_table(spark, tables, "wh_companies").select("id").collect()}
    groups = defaultdict(list)
    for r in before["dim_production_companies"]:
        groups[unicodedata.normalize("NFC", r["name"]).strip().lower()].append(r)
    kept = {}
    for rows in groups.values():
        old = [r for r in rows if r["id"] in preferred]
        best = min(old, key=lambda r: r["id"]) if old else min(rows, key=lambda r: r["name"])
        kept.update({r["id"]: (best["id"], best["name"]) for r in rows})
    links = Counter((r["movie_id"], *kept[r["company_id"]]) for r in before["fact_production_companies"])

    ids = spark.createDataFrame([(i,) for i in preferred], "id bigint")
    merged = merge_companies(warehouse, ids).collect()
    assert {(r["movie_id"], r["company_id"], r["name"]): r["links"] for r in merged} == links
    assert {r["id"] for r in warehouse.read("dim_production_companies").collect()} == {i for i, _ in kept.values()}
    assert len(kept) > len(groups)  # some were merged
    again = merge_companies(warehouse, ids).collect()
    assert {tuple(r)[:3] for r in again} == set(links) and {r["links"] for r in again} == {1}
    broken = ss.audit_tables({spec.name: warehouse.read(spec.name) for spec in m.LOAD_ORDER})
    assert broken.where(F.col("table_name").endswith("production_companies")).isEmpty()


def test_search_index_scores(spark, tmp_path):
    # Made-up movies; "the" is in most of them, and an accent is written in two ways.
    rows = [(1, "The café", "the 2nd café", None), (2, "THE end", None, "the end of the end"), (3, None, "", "— …"),
            (4, "La fin", None, None), (5, "the", "The", "tHe")]
    found = si.search_index(spark.createDataFrame(rows, "id bigint, title string, tagline string, overview string"))
    words = {i: Counter(unicodedata.normalize("NFC", w.lower()) for t in texts if t
                        for w in regex.findall(r"[\p{L}\p{Nd}][\p{L}\p{Nd}\p{M}]*", t)) for i, *texts in rows}
    words = {i: c for i, c in words.items() if c}
    mean = sum(c.total() for c in words.values()) / len(words)
    expected = {}
    for i, counts in words.items():
        for term, n in counts.items():
            df = sum(term in c for c in words.values())
            expected[term, i] = (n, math.log(1 + (len(words) - df + 0.5) / (df + 0.5)) * n * 2.2 / (
                n + 1.2 * (0.25 + 0.75 * counts.total() / mean)))
    result = {(r["term"], r["id"]): (r["occurrences"], r["score"]) for r in found.collect()}
    assert result.keys() == expected.keys() and result["café", 1][0] == 2
    assert all(n == expected[k][0] and math.isclose(score, expected[k][1]) for k, (n, score) in result.items())
    si.write_index(found, str(tmp_path / "index"))
    best = si.search(spark.read.parquet(str(tmp_path / "index")), "END of the film")
    assert [r["id"] for r in best.collect()][0] == 2


def test_crawl_resumes_after_landing_and_loses_nothing(spark, tmp_path):
    tables = data_dir("sf0.001")
    crawl = Crawl(ss.seeded_warehouse(spark, tables, str(tmp_path / "warehouse")))
    inputs = discover_pages(spark, tables), movie_docs(spark, tables), raw_files(spark, tables)
    with pytest.raises(ss.LoadStopped):
        crawl.run(*inputs, stop_after_landing=True)
    landed = spark.read.json(crawl.landing).select("id")
    report = {r["table_name"]: r for r in crawl.run(*inputs).collect()}
    con = duck(tables)
    listed = "SELECT unnest(results).id AS id FROM discover_pages"
    wanted = {r[0] for r in con.execute(f"SELECT DISTINCT id FROM movie_docs WHERE id IN ({listed})").fetchall()}
    assert sorted(r["id"] for r in landed.collect()) == sorted(wanted)
    new = {r[0] for r in con.execute(f"""SELECT id FROM (SELECT * FROM movie_docs WHERE id IN ({listed})
        QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) = 1)
        WHERE title IS NOT NULL AND runtime IS NOT NULL AND length(title) <= 255 AND id NOT IN (SELECT movie_id FROM wh_movies)""").fetchall()}
    stored = {r["movie_id"] for r in crawl.warehouse.read("fact_movies").collect()}
    assert new <= stored and report["fact_movies"]["total_rows"] == len(stored)
    assert [r["step"] for r in crawl.steps().orderBy("finished_at").collect()] == ["landed", "loaded"]
    again = crawl.run(*inputs).collect()
    assert {r["inserted"] for r in again} == {0} and {r["table_name"]: r["total_rows"] for r in again} == {
        name: r["total_rows"] for name, r in report.items()}
    assert spark.read.json(crawl.landing).count() == len(wanted)


def test_streamed_warehouse_does_not_depend_on_batches(spark, tmp_path):
    tables = data_dir("odd")
    part = F.pmod(F.xxhash64("source_file", "fetched_at"), F.lit(3))
    docs = movie_docs(spark, tables)
    for i in range(3):  # each file is a micro-batch of its own
        docs.where(part == i).coalesce(1).write.mode("append").parquet(str(tmp_path / "docs"))
    warehouse = ss.seeded_warehouse(spark, tables, str(tmp_path / "warehouse"))
    stream_into_warehouse(stream_table(spark, str(tmp_path / "docs"), 1), warehouse)
    expected = dict(duck(tables).execute(STREAM_LOAD_WAREHOUSE_SQL).fetchall())
    assert {r["table_name"]: r["total_rows"] for r in warehouse.row_counts().collect()} == expected
