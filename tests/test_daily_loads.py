"""Daily loads computed in one pass equal loading the days one after another."""

from __future__ import annotations

from pyspark.sql import functions as F

from reelhouse.plans import daily_loads
from reelhouse.plans import star_model as m
from reelhouse.plans import star_schema as ss
from reelhouse.functions.dates import utc_day
from tests.conftest import data_dir


def test_one_pass_equals_day_by_day(spark, tmp_path):
    tables = data_dir("odd")
    docs = spark.read.parquet(f"{tables}/movie_docs.parquet")
    # Spread the documents over three landing days, keeping copies of a file together.
    day = F.pmod(F.xxhash64("source_file"), F.lit(3))
    spread = docs.withColumn("landed_at", F.timestamp_seconds(F.lit(1717200000) + day * F.lit(86400)))
    path = str(tmp_path / "docs")
    spread.write.parquet(path)
    batch = spark.read.parquet(path)

    warehouse = ss.seeded_warehouse(spark, tables, root=str(tmp_path / "warehouse"))
    days = sorted(r[0] for r in batch.select(utc_day("landed_at")).distinct().collect())
    for d in days:
        ss.run_star_schema(warehouse, batch.where(utc_day("landed_at") == F.lit(d)), str(d))

    daily = ss.seeded_warehouse(spark, tables, root=str(tmp_path / "daily"))
    daily_loads.append_daily_loads(daily, batch.where(utc_day("landed_at") == F.lit(days[0])))
    daily_loads.append_daily_loads(daily, batch)
    for spec in m.LOAD_ORDER:
        one_pass, stepwise = daily.read(spec.name), warehouse.read(spec.name)
        if spec.name in ("dim_reviews", "fact_credits_cast", "fact_credits_crew"):  # any unique ids will do
            one_pass, stepwise = one_pass.drop("id"), stepwise.drop("id")
        assert sorted(map(tuple, one_pass.collect()), key=repr) == \
            sorted(map(tuple, stepwise.collect()), key=repr), spec.name

    history = {(str(r["landing_day"]), r["table_name"]): (r["inserted"], r["rejected"], r["total_rows"])
               for r in daily_loads.load_history(daily).collect()}
    log = warehouse.log().collect()
    total = {r["table_name"]: r["inserted"] for r in log if r["load_batch"] == "stored"}
    expected = {}
    for r in sorted((r for r in log if r["load_batch"] != "stored"), key=lambda r: r["load_batch"]):
        total[r["table_name"]] = total.get(r["table_name"], 0) + r["inserted"]
        expected[r["load_batch"], r["table_name"]] = (r["inserted"], r["rejected"], total[r["table_name"]])
    assert history == expected
    size = daily.log().count()
    daily_loads.append_daily_loads(daily, batch)
    assert daily.log().count() == size
