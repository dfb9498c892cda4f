"""The person dimension against a count in plain Python."""

from __future__ import annotations

from collections import Counter, defaultdict

from pyspark.sql import functions as F

from reelhouse.plans import people
from reelhouse.plans import star_schema as ss
from reelhouse.sources.tables import movie_docs
from reelhouse.streaming.sinks import BatchFolderSink
from tests.conftest import data_dir


def test_people_match_their_credits_and_keep_their_ids(spark, tmp_path):
    tables = data_dir("odd")
    docs = movie_docs(spark, tables)
    warehouse = ss.seeded_warehouse(spark, tables, str(tmp_path / "warehouse"))
    needed = frozenset({"fact_movies", *people.CREDITS.values()})
    ss.run_star_schema(warehouse, docs.where(F.col("id") % 2 == 0), "first", only=needed)
    before = {r["name"]: r["person_id"] for r in people.update_people(warehouse).collect()}
    ss.run_star_schema(warehouse, docs, "second", only=needed)
    found = {r["name"]: r for r in people.update_people(warehouse).collect()}

    credits = defaultdict(list)
    for table in people.CREDITS.values():
        for r in warehouse.read(table).collect():
            if r["name"] is not None:
                credits[r["name"]].append((table, r.asDict()))
    assert found.keys() == credits.keys() and len({r["person_id"] for r in found.values()}) == len(found) > len(before) > 0
    assert all(found[name]["person_id"] == i for name, i in before.items())
    for name, rows in credits.items():
        for attribute in [*people.TEXTS, "gender"]:
            values = Counter(r[attribute] for _, r in rows if r.get(attribute) is not None)
            assert found[name][attribute] == min(values, key=lambda v: (-values[v], v), default=None)
        sides = Counter(table for table, _ in rows)
        assert [found[name][f"{side}_credits"] for side in people.CREDITS] == [sides[t] for t in people.CREDITS.values()]
        assert found[name]["movies"] == len({r["movie_id"] for _, r in rows})
    links = BatchFolderSink(spark, f"{warehouse.root}/_credit_people", people.CREDIT_SCHEMA).read_batch(1).collect()
    assert sorted((r["table_name"], r["credit_row"], r["person_id"]) for r in links) == sorted(
        (table, r["id"], found[name]["person_id"]) for name, rows in credits.items() for table, r in rows)
