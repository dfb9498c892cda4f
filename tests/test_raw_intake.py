"""Raw-zone parsing, quarantine and shape guard against a plain-Python reading of the
same files."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from reelhouse.plans import discovery, raw_intake
from reelhouse.sources import raw_zone
from reelhouse.sources.tables import movie_docs, raw_files
from tests.conftest import data_dir

STRING, NUMBER, BOOL, ARRAY, OBJECT = "string", "number", "bool", "array", "object"
TOP = {"id": NUMBER, "title": STRING, "tagline": STRING, "overview": STRING, "runtime": NUMBER,
       "budget": NUMBER, "revenue": NUMBER, "release_date": STRING, "vote_average": NUMBER,
       "vote_count": NUMBER, "homepage": STRING, "imdb_id": STRING, "original_language": STRING,
       "popularity": NUMBER, "poster_path": STRING, "backdrop_path": STRING, "genres": ARRAY,
       "spoken_languages": ARRAY, "production_companies": ARRAY, "reviews": OBJECT, "videos": OBJECT,
       "credits": OBJECT, "success": BOOL, "status_code": NUMBER, "status_message": STRING}
NESTED = {"reviews": {"results": ARRAY}, "videos": {"results": ARRAY}, "credits": {"cast": ARRAY, "crew": ARRAY}}
ELEMENTS = {
    "genres": {"id": NUMBER, "name": STRING},
    "spoken_languages": {"iso_639_1": STRING, "english_name": STRING},
    "production_companies": {"logo_path": STRING, "name": STRING, "origin_country": STRING},
    "reviews.results": {"id": STRING, "content": STRING, "created_at": STRING, "url": STRING},
    "videos.results": {"id": STRING, "name": STRING, "site": STRING, "size": NUMBER, "type": STRING,
                       "official": BOOL, "published_at": STRING, "key": STRING, "iso_639_1": STRING},
    "credits.cast": {"credit_id": STRING, "cast_id": NUMBER, "character": STRING, "name": STRING,
                     "original_name": STRING, "known_for_department": STRING, "popularity": NUMBER,
                     "profile_path": STRING},
    "credits.crew": {"credit_id": STRING, "gender": NUMBER, "known_for_department": STRING, "name": STRING,
                     "original_name": STRING, "popularity": NUMBER, "profile_path": STRING,
                     "department": STRING, "job": STRING},
}


def kind_ok(value, kind) -> bool:
    if value is None:
        return True
    if kind == STRING:
        return isinstance(value, str)
    if kind == BOOL:
        return isinstance(value, bool)
    if kind == NUMBER:
        return isinstance(value, (int, float)) and not isinstance(value, bool)
    if kind == ARRAY:
        return isinstance(value, list)
    return isinstance(value, dict)


def at(doc, path):
    value = doc
    for part in path.split("."):
        if not isinstance(value, dict):
            return None
        value = value.get(part)
    return value


def well_typed(doc) -> bool:
    if not all(kind_ok(doc.get(k), kind) for k, kind in TOP.items()):
        return False
    for parent, fields in NESTED.items():
        if isinstance(doc.get(parent), dict):
            if not all(kind_ok(doc[parent].get(k), kind) for k, kind in fields.items()):
                return False
    for path, fields in ELEMENTS.items():
        for elem in at(doc, path) or []:
            if elem is None:
                continue
            if not isinstance(elem, dict):
                return False
            if not all(kind_ok(elem.get(k), kind) for k, kind in fields.items()):
                return False
    return isinstance(doc["id"], int)


def units(path, body):
    if not (path.endswith(".json") or path.endswith(".jsonl")):
        return [(0, None, "not_document_file")]
    if len(body) == 0:
        return [(0, None, "empty")]
    if path.endswith(".json"):
        return [(0, body, None)]
    return [(i + 1, line.rstrip("\r"), None) for i, line in enumerate(body.split("\n")) if line.strip()]


def classify(path, body):
    out = []
    for line, text, reason in units(path, body):
        doc = None
        if reason is None:
            try:
                doc = json.loads(text)
            except ValueError:
                doc = None
            if not isinstance(doc, dict):
                reason = "corrupt"
            elif doc.get("id") is None:
                reason = "error_body" if ("status_code" in doc or "success" in doc) else "missing_id"
            elif not well_typed(doc):
                reason = "wrong_type"
        out.append((line, reason, doc))
    return out


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def raw(request, spark):
    tables = data_dir(request.param)
    rows = spark.read.parquet(f"{tables}/raw_files.parquet").collect()
    expected = [(r["path"], line, reason, doc) for r in rows for line, reason, doc in classify(r["path"], r["body"])]
    return tables, expected


def test_quarantine_matches_plain_reading(spark, raw):
    tables, expected = raw
    got = sorted(tuple(r) for r in raw_intake.quarantine_raw_files(spark, tables).collect())
    want = sorted((p, line, reason) for p, line, reason, _ in expected if reason)
    assert got == want


def test_parsed_documents_match_plain_reading(spark, raw):
    tables, expected = raw
    got = sorted((r["path"], r["line"], r["id"], r["title"], r["runtime"], r["release_date"],
                  tuple(r["genre_ids"]), r["cast_count"])
                 for r in raw_intake.parse_raw_files(spark, tables).collect())
    want = sorted((p, max(line, 1), d["id"], d.get("title"), d.get("runtime"), d.get("release_date"),
                   tuple(g.get("id") if g else None for g in (d.get("genres") or [])),
                   len(at(d, "credits.cast") or []))
                  for p, line, reason, d in expected if reason is None)
    assert got == want


def test_every_unit_lands_in_exactly_one_output(spark, raw):
    tables, expected = raw
    accepted = raw_intake.parse_raw_files(spark, tables).count()
    rejected = raw_intake.quarantine_raw_files(spark, tables).count()
    assert accepted + rejected == len(expected)


def test_shape_guard_matches_plain_reading(spark, raw):
    tables, expected = raw
    docs = [d for _, _, reason, d in expected if isinstance(d, dict)]
    want = {}
    for path in raw_zone.EXPLODED_PATHS:
        ok, elements = True, 0
        for d in docs:
            if "." in path and at(d, path.split(".")[0]) is not None and not isinstance(at(d, path.split(".")[0]), dict):
                ok = False
            value = at(d, path)
            if value is None:
                continue
            if not isinstance(value, list) or not all(isinstance(e, dict) for e in value):
                ok = False
                continue
            elements += len(value)
        want[path] = "proceed" if ok and elements > 0 else "skip"
    got = dict(raw_intake.schema_shape_guard(spark, tables).collect())
    assert got == want


def test_pending_ids_are_listed_and_unfetched(spark):
    tables = data_dir("sf0.01")
    pages = spark.read.parquet(f"{tables}/discover_pages.parquet").collect()
    fetched = {r["id"] for r in spark.read.parquet(f"{tables}/movie_docs.parquet").select("id").collect()}
    fetched |= {r["id"] for r in raw_intake.parse_raw_files(spark, tables).select("id").collect()}
    listings, first = {}, {}
    for p in pages:
        for e in p["results"] or []:
            if e["id"] is None or e["id"] in fetched:
                continue
            listings[e["id"]] = listings.get(e["id"], 0) + 1
            first[e["id"]] = min(first.get(e["id"], p["fetched_at"]), p["fetched_at"])
    got = {r["id"]: (r["listings"], r["first_fetched_at"]) for r in
           discovery.discover_pending_ids(spark, tables).collect()}
    assert got == {k: (listings[k], first[k]) for k in listings}


def test_landing_twice_lands_nothing_new(spark, tmp_path):
    tables = data_dir("sf0.001")
    docs = spark.read.parquet(f"{tables}/movie_docs.parquet")
    files = spark.read.parquet(f"{tables}/raw_files.parquet")
    landing = str(tmp_path / "landing")
    first = raw_intake.land_documents(spark, docs, files, landing)
    n_first = first.count()
    expected = docs.where(F.col("id").isNotNull()).select("id").distinct().count()
    assert n_first == expected
    assert raw_intake.land_documents(spark, docs, files, landing).count() == 0
    written = spark.read.json(landing)
    assert written.count() == n_first
    assert "tagline" in written.columns


def test_flatten_matches_sql(spark):
    from tests.compare import assert_same
    from tests.conftest import duck
    for scale in ("sf0.001", "odd"):
        tables = data_dir(scale)
        assert_same(discovery.flatten_discovery_pages(spark, tables),
                    duck(tables).execute(discovery.FLATTEN_DISCOVERY_PAGES_SQL).fetchall())


def test_landed_documents_read_back_exactly(spark, tmp_path):
    from reelhouse.operators.latest import current_movies
    tables = data_dir("sf0.001")
    docs = spark.read.parquet(f"{tables}/movie_docs.parquet")
    files = spark.read.parquet(f"{tables}/raw_files.parquet")
    landing = str(tmp_path / "landing")
    raw_intake.land_documents(spark, docs, files, landing)
    back = raw_zone.read_json_documents(spark, landing, layout="lines")
    assert back.select("id", raw_zone.CORRUPT).where(F.col(raw_zone.CORRUPT).isNotNull()).collect() == []
    fields = [f.name for f in raw_zone.DOCUMENT_SCHEMA.fields]
    latest = current_movies(docs, *[c for c in fields if c != "id"])
    assert sorted(map(tuple, back.select(*fields).collect()), key=repr) == \
        sorted(map(tuple, latest.select(*fields).collect()), key=repr)


def test_star_load_skips_arrays_missing_from_the_batch(spark, tmp_path):
    from reelhouse.plans import star_schema as ss
    tables = data_dir("sf0.001")
    docs = spark.read.parquet(f"{tables}/movie_docs.parquet").drop("videos")
    warehouse = ss.seeded_warehouse(spark, tables, root=str(tmp_path / "wh"))
    report = {t: (status, n) for t, status, n, _ in ss.run_star_schema(warehouse, docs, "b1")}
    assert report["fact_videos"] == ("skipped", 0)
    assert report["fact_movies"][0] == "loaded"


def test_landing_folder_reads_like_the_listing(spark, tmp_path):
    tables = data_dir("sf0.01")
    files = spark.read.parquet(f"{tables}/raw_files.parquet").collect()
    folder = tmp_path / "zone"
    for row in files:
        target = folder / row["path"]
        target.parent.mkdir(parents=True, exist_ok=True)
        target.write_bytes(row["body"].encode("utf-8"))
    listed = raw_zone.read_landing_folder(spark, str(folder))
    relative = listed.withColumn("path", F.regexp_replace("path", f"^file:{folder}/", ""))
    got = sorted(map(tuple, raw_intake.parsed_summary(relative).collect()), key=repr)
    want = sorted(map(tuple, raw_intake.parse_raw_files(spark, tables).collect()), key=repr)
    assert got == want
    # indented one-document files read directly with the multi-line layout
    direct = raw_zone.read_json_documents(spark, str(folder / "raw"), layout="multiline")
    ids = {r["id"] for r in direct.select("id", raw_zone.CORRUPT).where(F.col("id").isNotNull()).collect()}
    single = {r[2] for r in got if r[0].endswith(".json")}
    assert single <= ids


def test_guarded_raw_load_skips_unusable_arrays(spark, tmp_path):
    from reelhouse.plans import star_schema as ss
    tables = data_dir("sf0.01")
    files = spark.read.parquet(f"{tables}/raw_files.parquet")
    guard = dict(raw_intake.schema_shape_guard(spark, tables).collect())
    warehouse = ss.seeded_warehouse(spark, tables, root=str(tmp_path / "wh"))
    report = {r["table_name"]: r["status"] for r in
              raw_intake.load_raw_zone(spark, files, warehouse, "raw-1", guard=True).collect()}
    for table, path in ss.EXPLODED_PATH.items():
        assert report[table] == ("skipped" if guard[path] == "skip" else "loaded"), table
    assert report["fact_movies"] == "loaded"


def test_odd_bodies_are_judged_by_their_whole_text(spark):
    # Bodies made up for this test.
    bodies = {"one.json": '{"id": 1, "runtime": 95.0, "revenue": 1e9}', "trailing.json": '{"id": 2} x',
              "two.json": '{"id": 3}{"id": 4}', "name.json": '{"id": 5, "credits": {"cast": [{"name": 7}]}}',
              "comma.json": '{"id": 6}, {"id": 7}'}
    files = spark.createDataFrame([(p, b) for p, b in bodies.items()], "path string, body string").withColumn(
        "modified_at", F.timestamp_micros(F.lit(0)))
    accepted = [(r["id"], r["runtime"], r["revenue"]) for r in raw_zone.parsed_documents(files).collect()]
    assert accepted == [(1, 95, 10**9)]
    reasons = {r["path"]: r["reason"] for r in raw_zone.quarantined_units(files).collect()}
    assert reasons == {"trailing.json": "corrupt", "two.json": "corrupt", "comma.json": "corrupt", "name.json": "wrong_type"}


def test_landed_documents_read_back_whole(spark, small_dir, tmp_path):
    landing = str(tmp_path / "landing")
    docs, files = movie_docs(spark, small_dir), raw_files(spark, small_dir)
    landed = raw_intake.land_documents(spark, docs, files, landing)
    back = raw_zone.parsed_documents(raw_zone.read_landing_folder(spark, landing))
    assert sorted(r["id"] for r in back.collect()) == sorted(r["id"] for r in landed.collect())
    assert raw_intake.land_documents(spark, docs, files, landing).count() == 0
