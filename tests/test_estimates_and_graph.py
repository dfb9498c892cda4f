"""Estimates, graph searches and the rating model against exact brute-force answers."""

from __future__ import annotations

import math
from collections import defaultdict, deque

import pytest

from reelhouse.operators.components import connected_components
from reelhouse.plans import collaboration_graph as cg
from reelhouse.plans import discovery, estimates, rating_model
from tests.conftest import data_dir, duck

CURRENT = """SELECT * FROM movie_docs WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) = 1"""


def current_rows(tables):
    con = duck(tables)
    cols = ["id", "genres", "credits", "runtime"]
    return [dict(zip(cols, r)) for r in con.execute(f"SELECT {', '.join(cols)} FROM ({CURRENT})").fetchall()]


def genre_ids(row):
    return {g["id"] for g in row["genres"] or [] if g and g["id"] is not None}


def names(row, side):
    credits = row["credits"] or {}
    return {e["name"] for e in credits.get(side) or [] if e and e["name"] is not None}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def scale(request):
    return data_dir(request.param)


def test_distinct_people_within_five_percent(spark, scale):
    exact = defaultdict(set)
    movies = defaultdict(int)
    for row in current_rows(scale):
        for g in genre_ids(row):
            movies[g] += 1
            exact[g] |= names(row, "cast") | names(row, "crew")
    got = {r["genre_id"]: (r["movies"], r["people_estimate"])
           for r in estimates.approx_distinct_people_by_genre(spark, scale).collect()}
    assert set(got) == set(movies)
    for g, (n, est) in got.items():
        assert n == movies[g]
        assert abs(est - len(exact[g])) <= 0.05 * len(exact[g])


def test_runtime_quantiles_within_rank_error(spark, scale):
    runtimes = defaultdict(list)
    for row in current_rows(scale):
        if row["runtime"] is not None and row["runtime"] > 0:
            for g in genre_ids(row):
                runtimes[g].append(row["runtime"])
    got = {r["genre_id"]: r for r in estimates.approx_runtime_quantiles_by_genre(spark, scale).collect()}
    assert set(got) == set(runtimes)
    for g, values in runtimes.items():
        values.sort()
        n = len(values)
        slack = max(1, math.ceil(0.01 * n))
        for q, col in ((0.5, "median_runtime"), (0.9, "p90_runtime")):
            target = math.ceil(q * n)
            positions = [i + 1 for i, v in enumerate(values) if v == got[g][col]]
            assert positions and min(abs(p - target) for p in positions) <= slack
        assert got[g]["movies"] == n


def test_heavy_hitters_bounds(spark, scale):
    counts = defaultdict(int)
    for row in current_rows(scale):
        for name in names(row, "cast"):
            counts[name] += 1
    total = sum(counts.values())
    got = {r["name"]: r["estimated_credits"] for r in estimates.approx_heavy_hitter_cast(spark, scale).collect()}
    for name, c in counts.items():
        if c >= 0.002 * total:
            assert name in got
        if c < 0.001 * total:
            assert name not in got
    for name, est in got.items():
        assert abs(est - counts[name]) <= 0.001 * total


def test_listed_ids_per_crawl(spark, scale):
    rows = duck(scale).execute("SELECT crawl_id, results FROM discover_pages").fetchall()
    pages, entries, ids = defaultdict(int), defaultdict(int), defaultdict(set)
    for crawl, results in rows:
        pages[crawl] += 1
        for e in results or []:
            if e and e["id"] is not None:
                entries[crawl] += 1
                ids[crawl].add(e["id"])
    got = {r["crawl_id"]: r for r in discovery.approx_distinct_listed_ids_per_crawl(spark, scale).collect()}
    assert set(got) == set(pages)
    for crawl, r in got.items():
        assert r["pages"] == pages[crawl] and r["entries"] == entries[crawl]
        assert abs(r["distinct_estimate"] - len(ids[crawl])) <= 0.05 * len(ids[crawl])


def incidence(tables):
    people = defaultdict(set)
    for row in current_rows(tables):
        for name in names(row, "cast") | names(row, "crew"):
            people[row["id"]].add(name)
    return people


def test_components_match_union_find(spark):
    tables = data_dir("sf0.001")
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for members in incidence(tables).values():
        members = sorted(members)
        for m in members:
            parent.setdefault(m, m)
        for m in members[1:]:
            a, b = find(members[0]), find(m)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = defaultdict(list)
    for name in parent:
        groups[find(name)].append(name)
    want = {name: (min(g), len(g)) for g in groups.values() for name in g}
    got = {r["name"]: (r["component"], r["size"]) for r in cg.collaboration_components(spark, tables).collect()}
    assert got == want


def test_degrees_match_breadth_first_search(spark):
    tables = data_dir("sf0.001")
    people = incidence(tables)
    cast_movies = defaultdict(int)
    for row in current_rows(tables):
        for name in names(row, "cast"):
            cast_movies[name] += 1
    source = sorted(cast_movies, key=lambda n: (-cast_movies[n], n))[0]
    movies_of = defaultdict(set)
    for movie, members in people.items():
        for name in members:
            movies_of[name].add(movie)
    dist = {source: 0}
    queue = deque([source])
    while queue:
        cur = queue.popleft()
        for movie in movies_of[cur]:
            for other in people[movie]:
                if other not in dist:
                    dist[other] = dist[cur] + 1
                    queue.append(other)
    got = {r["name"]: r["distance"] for r in cg.degrees_from_top_actor(spark, tables).collect()}
    assert got == dist


def test_rating_model_beats_the_mean(spark):
    tables = data_dir("sf0.1")
    scored = rating_model.predict_vote_average(spark, tables).collect()
    assert len(scored) >= 500
    assert all(r["id"] % 5 == 0 for r in scored)
    train_mean = (rating_model.rated_movies(spark.read.parquet(f"{tables}/movie_docs.parquet"))
                  .where("id % 5 != 0").agg({"vote_average": "avg"}).first()[0])
    rmse = math.sqrt(sum((r["vote_average"] - r["predicted"]) ** 2 for r in scored) / len(scored))
    base = math.sqrt(sum((r["vote_average"] - train_mean) ** 2 for r in scored) / len(scored))
    assert rmse <= 0.9 * base


def test_components_of_a_long_chain(spark):
    # made-up incidence: a chain of 40 movies, each linking two neighbouring people,
    # numbered so that the smallest name sits in the middle of the chain
    people = [f"p{(i * 7) % 41:02d}" for i in range(41)]
    rows = [(m, people[m]) for m in range(40)] + [(m, people[m + 1]) for m in range(40)]
    rows += [(100, "solo"), (101, "pair_a"), (101, "pair_b")]
    incidence = spark.createDataFrame(rows, "id bigint, name string")
    got = dict(connected_components(incidence).collect())
    assert {got[p] for p in people} == {min(people)}
    assert got["solo"] == "solo" and got["pair_b"] == "pair_a"
