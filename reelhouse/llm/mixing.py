"""Ordering documents so that every prefix holds the sources in target proportions.

Each source is a task of a Pfair schedule: its j-th document may start once its share has
earned j places and is due when it has earned j + 1.  Filling each place with the released
document that is due first keeps every source within less than one document of its exact
share at every place, however many there are.

The schedule depends on counts alone, and stretches of it are computed independently of
each other.  All documents that compete for a place became due or free within the last
``warm_up`` places, the longest time between two documents of a source.  So a schedule that
begins that much earlier, in any state that keeps the bound, has arrived at the same state.

When a source runs out, the others share its places in proportion: a new phase.
Documents are never dropped or repeated.
"""

from __future__ import annotations

import json

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelhouse.sources.tables import read_table

#: Weights are whole numbers that add up to about this; the smallest is a millionth of it.
PRECISION, SMALLEST = 2**50, 1e-6
#: Places that are scheduled in one go, and at least between two warm-ups.
STRETCH, SPAN = 500, 10_000
#: Rows that one task numbers at a time.
ROWS_PER_GROUP = 20_000
#: With no weights given, a source's share follows its size to this power.
DAMPING = 0.5


def whole_weights(weights: list[float]) -> np.ndarray:
    """Weights as whole numbers in the same proportion; one below a millionth of their sum is raised to it."""
    total = sum(weights)
    return np.array([round(max(w / total, SMALLEST) * PRECISION) for w in weights])


def warm_up(weights: np.ndarray) -> int:
    """The places after which a schedule no longer depends on the state it began in."""
    return int(weights.sum() // weights.min()) + 2


def next_place(lags: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Fill one place.

    ``lags`` tells how far each source is behind its exact share, in parts of a document
    whose whole is the sum of the weights."""
    whole = weights.sum()
    due = np.where(lags + weights > 0, (whole - lags + weights - 1) // weights, np.iinfo(np.int64).max)
    lags = lags + weights
    lags[due.argmin()] -= whole
    return lags


def lags_at(place: int, weights: np.ndarray) -> np.ndarray:
    """How far each source is behind before ``place`` is filled."""
    begin, whole = max(0, place - warm_up(weights)), int(weights.sum())
    lags = np.array([int(w) * begin % whole for w in weights])
    ahead = np.flatnonzero(lags)[:int(lags.sum()) // whole]
    lags[ahead] -= whole
    for _ in range(begin, place):
        lags = next_place(lags, weights)
    return lags


def mixing_phases(counts: dict[str, int], weights: dict[str, float]) -> list[dict]:
    """One record per phase: its sources and weights, where it begins, and how many documents each had used before."""
    used, base, phases = dict.fromkeys(counts, 0), 0, []
    while left := {s: n - used[s] for s, n in sorted(counts.items()) if n > used[s]}:
        parts = whole_weights([weights[s] for s in left])
        whole = int(parts.sum())
        # The first source to run out ends the phase; none can before its last document is released.
        length = min((n - 1) * whole // int(w) for n, w in zip(left.values(), parts))
        lags = lags_at(length, parts)
        while True:
            taken = [(int(w) * length - int(lag)) // whole for w, lag in zip(parts, lags)]
            if any(t == n for t, n in zip(taken, left.values())):
                break
            lags, length = next_place(lags, parts), length + 1
        phases.append({"sources": list(left), "weights": parts.tolist(), "whole": whole, "used": [used[s] for s in left],
                       "base": base, "length": length, "warm_up": warm_up(parts)})
        for source, n in zip(left, taken):
            used[source] += n
        base += length
    return phases


def _with_due(lags: Column) -> Column:
    """A state of the schedule in Spark: the lags, and the released document that is due first."""
    def due(lag: Column, i: Column) -> Column:
        weight = F.get("weights", i)
        place = F.call_function("div", F.col("whole") - lag + weight - 1, weight)
        return F.struct((lag + weight <= 0).alias("early"), place.alias("place"), i.alias("i"), lag.alias("lag"))

    return F.struct(lags.alias("lags"), F.array_min(F.transform(lags, due)).alias("due"))


def _fill(state: Column) -> Column:
    """``next_place`` on such a state."""
    return _with_due(F.transform(state["lags"], lambda lag, i: (
        lag + F.get("weights", i) - F.when(i == state["due"]["i"], F.col("whole")).otherwise(0))))


def _fill_many(state: Column, places: Column) -> Column:
    return F.aggregate(F.array_repeat(F.lit(0), places.cast("int")), state, lambda s, _: _fill(s))


def scheduled_places(spark: SparkSession, phases: list[dict]) -> DataFrame:
    """``(of, number, position)``: the place of every source's documents, computed in parallel spans."""
    schema = ("array<struct<sources: array<string>, weights: array<bigint>, whole: bigint, used: array<bigint>, "
              "base: bigint, length: bigint, warm_up: bigint>>")
    table = spark.range(1).select(F.inline(F.from_json(F.lit(json.dumps(phases)), schema)))
    spans = (table.withColumn("span", (F.ceil(F.greatest("warm_up", F.lit(SPAN)) / STRETCH) * STRETCH).cast("bigint"))
             .withColumn("start", F.explode(F.expr("sequence(0L, length - 1, span)")))
             .repartition(1 + sum(p["length"] for p in phases) // SPAN, "base", "start")
             .withColumn("begin", F.greatest(F.col("start") - F.col("warm_up"), F.lit(0))))

    # As in lags_at: a state that keeps the bound, then the warm-up.
    earned = F.transform("weights", lambda w: (w.cast("decimal(18,0)") * F.col("begin").cast("decimal(18,0)") % F.col("whole")).cast("bigint"))
    ahead = F.call_function("div", F.aggregate(earned, F.lit(0).cast("bigint"), lambda a, b: a + b), F.col("whole"))
    none = F.array().cast("array<bigint>")
    first = F.aggregate(earned, F.struct(ahead.alias("ahead"), none.alias("lags")), lambda s, lag: F.struct(
        (s["ahead"] - (lag > 0).cast("int")).alias("ahead"),
        F.array_append(s["lags"], lag - F.when((lag > 0) & (s["ahead"] > 0), F.col("whole")).otherwise(0)).alias("lags")))["lags"]
    state = _fill_many(_with_due(first), F.col("start") - F.col("begin"))

    # The states at the beginning of every stretch, then the places of each stretch.
    empty = F.array().cast("array<struct<lags: array<bigint>, due: struct<early: boolean, place: bigint, i: int, lag: bigint>>>")
    stretches = F.array_repeat(F.lit(0), F.ceil(F.least("span", F.col("length") - F.col("start")) / STRETCH).cast("int"))
    states = F.aggregate(stretches, F.struct(state.alias("state"), empty.alias("seen")), lambda s, _: F.struct(
        _fill_many(s["state"], F.lit(STRETCH)).alias("state"), F.array_append(s["seen"], s["state"]).alias("seen")))["seen"]
    begun = (spans.select("sources", "weights", "whole", "used", "base", "length", "start", F.posexplode(states).alias("stretch", "state"))
             .withColumn("start", F.col("start") + F.col("stretch") * STRETCH))
    taken = F.array().cast("array<struct<early: boolean, place: bigint, i: int, lag: bigint>>")
    places = F.array_repeat(F.lit(0), F.least(F.lit(STRETCH), F.col("length") - F.col("start")).cast("int"))
    filled = F.aggregate(places, F.struct(F.col("state"), taken.alias("taken")), lambda s, _: F.struct(
        _fill(s["state"]).alias("state"), F.array_append(s["taken"], s["state"]["due"]).alias("taken")))["taken"]
    each = (begun.select("sources", "weights", "whole", "used", "base", "start", F.posexplode(filled).alias("place", "due"))
            .withColumn("place", F.col("start") + F.col("place")))
    earned = F.get("weights", F.col("due.i")).cast("decimal(18,0)") * F.col("place").cast("decimal(18,0)")
    number = F.call_function("div", earned - F.col("due.lag"), F.col("whole").cast("decimal(18,0)"))
    return each.select(F.get("sources", F.col("due.i")).alias("of"), (F.get("used", F.col("due.i")) + number).alias("number"),
                       (F.col("base") + F.col("place")).alias("position"))


def mix_sources(docs: DataFrame, weights: dict[str, float] | None = None, seed: int = 0) -> DataFrame:
    """``docs`` with ``position``, dense from 0, in the order of a mix by target weight.

    ``weights`` maps sources to positive weights; a source that it lacks is an error.
    Without it, weights follow the square root of the number of documents.  Within a
    source the order is a shuffle by ``seed``.  A null source counts as one named "",
    together with empty names.  A column named position is replaced, all others stay; an
    empty table gives an empty result."""
    docs = docs.drop("position")
    spark, columns = docs.sparkSession, docs.columns
    source = F.coalesce(F.col("source").cast("string"), F.lit(""))
    packed = docs.select(F.struct(*[docs[f"`{c}`"] for c in columns]).alias("row"), source.alias("source"),
                         F.xxhash64("doc_id", F.lit(seed)).alias("draw"))
    counts = {r["source"]: r["n"] for r in packed.groupBy("source").agg(F.count("*").alias("n")).collect()}
    if weights is None:
        weights = {s: n ** DAMPING for s, n in counts.items()}
    if missing := counts.keys() - {s for s, w in weights.items() if w > 0}:
        raise ValueError(f"no positive weight for sources {sorted(missing)}")
    phases = mixing_phases(counts, weights)

    # Number each source's documents in groups that one task can sort, whatever the source's size.
    groups = 1 + sum(counts.values()) // ROWS_PER_GROUP
    grouped = packed.withColumn("group", F.pmod("draw", F.lit(groups)))
    sizes = grouped.groupBy("source", "group").agg(F.count("*").alias("size"))
    before = Window.partitionBy("source").orderBy("group").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("source", "group", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("start"))
    in_group = F.row_number().over(Window.partitionBy("source", "group").orderBy("draw", "row.doc_id")) - 1
    numbered = (grouped.withColumn("in_group", in_group).join(starts, ["source", "group"])
                .withColumn("number", F.col("start") + F.col("in_group")))

    places = scheduled_places(spark, phases).withColumnRenamed("number", "of_number")
    return (numbered.join(places, (F.col("of") == F.col("source")) & (F.col("of_number") == F.col("number")))
            .select("row.*", "position"))


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place in a mix of all sources by the square root of their sizes."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "source")
    return mix_sources(docs)
