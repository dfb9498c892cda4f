"""Quality scores from document statistics.

Each text is reduced to a dozen statistics of its characters and words.  Random Fourier
features of them approximate a Gaussian kernel, so a linear ridge regression on those
features draws curved boundaries.  Its normal equations are sums over documents: every
partition adds up its own, and only the sums, of a fixed size, meet.  Isotonic regression
then turns the raw scores into shares of good documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm.labelled import held_out
from reelhouse.llm.staging import stage
from reelhouse.llm.tokenizing import slices
from reelhouse.llm.words import Words
from reelhouse.sources.tables import read_table

#: Random Fourier features, the kernel's width in standard deviations, and the ridge penalty per row.
FEATURES, WIDTH, PENALTY = 256, 3.0, 1e-4
#: Raw scores are calibrated in this many steps.
STEPS = 1000
GOOD = 0.7

_UPPER, _SYMBOL, _STOP, _DIGIT, _LINE = (np.zeros(256, np.uint8) for _ in range(5))
_UPPER[65:91] = _DIGIT[48:58] = _LINE[10] = 1
_SYMBOL[[ord(c) for c in "#$%&*+/<=>@[\\]^_`{|}~!"]] = 1
_STOP[[ord(c) for c in ".,;:?'\"-()"]] = 1
STATISTICS = 10


def text_statistics(texts: pa.Array) -> np.ndarray:
    """One row of statistics per text; a null or empty text has zeros throughout."""
    words = Words(texts)
    if not len(words.data):
        return np.zeros((len(texts), STATISTICS))

    def per_text(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        return np.diff(np.append(0, np.cumsum(values, dtype=np.int64))[bounds])

    size = np.maximum(np.diff(words.offsets), 1)
    count = np.diff(words.first)
    some = np.maximum(count, 1)
    code = words.coded.indices.to_numpy().astype(np.int64)
    text = np.repeat(np.arange(len(texts)), count)
    again = np.append(False, (code[1:] == code[:-1]) & (text[1:] == text[:-1]))
    distinct = np.bincount(np.unique(text << 32 | code) >> 32, minlength=len(texts))
    shares = [per_text(kind[words.data], words.offsets) / size for kind in (_UPPER, _SYMBOL, _STOP, _DIGIT, _LINE)]
    return np.column_stack([np.log1p(count), np.minimum(np.diff(words.offsets) / some, 50), *(np.sqrt(s) for s in shares),
                            per_text(again, words.first) / some, distinct / some,
                            np.log1p(count) * distinct / some])


def document_statistics(docs: DataFrame) -> DataFrame:
    """``(doc_id, stats)`` of every document, from its whole text."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in slices(batch.column("text")):
                stats = text_statistics(batch.column("text")[start:stop])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id")[start:stop], pa.array(list(stats), pa.list_(pa.float64()))], ["doc_id", "stats"])

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(measure, "doc_id bigint, stats array<double>")


@dataclass
class QualityModel:
    """Scales the statistics, projects them, and maps raw scores to calibrated ones."""

    mean: np.ndarray
    scale: np.ndarray
    directions: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    steps: np.ndarray | None = None

    def features(self, stats: np.ndarray) -> np.ndarray:
        scaled = np.clip((stats - self.mean) / self.scale, -5, 5)
        waves = np.cos(scaled @ self.directions + self.phases) * np.sqrt(2 / FEATURES)
        return np.column_stack([np.ones(len(stats)), scaled, waves])

    def raw(self, stats: np.ndarray) -> np.ndarray:
        return self.features(stats) @ self.weights

    def score(self, stats: np.ndarray) -> np.ndarray:
        return self.steps[to_step(self.raw(stats))]


def to_step(raw: np.ndarray) -> np.ndarray:
    """The calibration step of a raw score; labels are 0 and 1, so scores gather there."""
    return np.clip((raw + 0.5) / 2 * STEPS, 0, STEPS - 1).astype(int)


def isotonic(good: np.ndarray, count: np.ndarray) -> np.ndarray:
    """The non-decreasing shares that fit ``good`` out of ``count`` best, one per step."""
    blocks: list[list[float]] = []
    for g, n in zip(good, count):
        blocks.append([g, n, 1])
        while len(blocks) > 1 and blocks[-2][0] * blocks[-1][1] >= blocks[-1][0] * blocks[-2][1]:
            g, n, width = blocks.pop()
            blocks[-1] = [blocks[-1][0] + g, blocks[-1][1] + n, blocks[-1][2] + width]
    return np.concatenate([np.full(int(w), g / n if n else 0.0) for g, n, w in blocks])


def fit_quality(examples: DataFrame, seed: int = 0) -> QualityModel:
    """Fit on ``(stats, label)`` rows; rows with a null label are left out.

    Without any labelled row every document scores 0.5."""
    rng = np.random.default_rng(seed)
    examples = examples.where("label is not null").select("stats", F.col("label").cast("double").alias("label"))
    moments = [f(F.element_at("stats", i + 1)) for i in range(STATISTICS) for f in (F.avg, F.stddev_pop)]
    summary = examples.agg(F.count("*"), *moments).first()
    found = np.array([x or 0.0 for x in summary[1:]])
    model = QualityModel(found[::2], np.maximum(found[1::2], 1e-6), rng.normal(size=(STATISTICS, FEATURES)) / WIDTH,
                         rng.uniform(0, 2 * np.pi, FEATURES), np.zeros(1 + STATISTICS + FEATURES))
    if not summary[0]:
        model.steps = np.full(STEPS, 0.5)
        return model

    def partition_sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        size = len(model.weights)
        total = np.zeros((size, size + 1))
        for batch in batches:
            if len(batch):
                x = model.features(np.stack(batch["stats"].to_numpy()))
                total += x.T @ np.column_stack([x, batch["label"]])
        yield pd.DataFrame({"row": np.arange(size), "sums": list(total)})

    def add(parts: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"row": parts["row"][:1], "sums": [np.sum(np.stack(parts["sums"].to_numpy()), axis=0)]})

    schema = "row int, sums array<double>"
    sums = examples.mapInPandas(partition_sums, schema).groupBy("row").applyInPandas(add, schema).toPandas()
    equations = np.stack(sums.sort_values("row")["sums"].to_numpy())
    penalty = PENALTY * summary[0] * np.eye(len(equations))
    penalty[0, 0] = 0
    model.weights = np.linalg.solve(equations[:, :-1] + penalty + 1e-9 * np.eye(len(equations)), equations[:, -1])

    def steps(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                yield pd.DataFrame({"step": to_step(model.raw(np.stack(batch["stats"].to_numpy()))), "label": batch["label"]})

    binned = examples.mapInPandas(steps, "step int, label double").groupBy("step").agg(F.sum("label"), F.count("*")).collect()
    good, count = np.zeros(STEPS), np.zeros(STEPS)
    for step, g, n in binned:
        good[step], count[step] = g, n
    used = np.flatnonzero(count)
    model.steps = np.interp(np.arange(STEPS), used, isotonic(good[used], count[used]))
    return model


def labelled_statistics(stats: DataFrame, labels: DataFrame) -> DataFrame:
    """``(stats, label)`` of the documents to learn from; ``labels`` holds ``(doc_id, quality)``."""
    known = labels.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("quality").alias("label"))
    return stats.where(~held_out()).join(known, "doc_id")


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose text is likely to be good."""
    model = fit_quality(labelled_statistics(stage(document_statistics(docs), "text-statistics"), labels))

    @F.arrow_udf("double")
    def score(text: pa.Array) -> pa.Array:
        return pa.array(np.concatenate([model.score(text_statistics(text[i:j])) for i, j in slices(text)] or [np.zeros(0)]))

    return docs.where(score("text") >= GOOD)


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``(doc_id, held_out, score, predicted)`` for every document.

    ``labels`` holds ``(doc_id, quality)``; held-out documents teach nothing.  Null and
    empty texts are scored like any other."""
    stats = stage(document_statistics(docs), "text-statistics")
    model = fit_quality(labelled_statistics(stats, labels))

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64"), "score": model.score(np.stack(batch["stats"].to_numpy()))})

    return (stats.mapInPandas(score, "doc_id bigint, score double")
            .select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted")))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is to be of good quality."""
    return score_quality(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
