"""Stretches of words that repeat with a period, found by string synchronising sets.

A run is a stretch of words with smallest period q, at least twice as long as q, that
cannot be extended.  Comparing every distance would take quadratic time, so for each scale
(4, 8, 16, ... words) only some positions are looked at: those where the smallest of random
values, one per different window of words, lies at an end of the neighbourhood.  Whether a
position is chosen depends only on the words right after it, so a repeated stretch has its
chosen positions at the same places in both copies.  Two chosen positions with equal
contexts propose their distance as a period, and the proposal is extended both ways.

Inside a stretch of much smaller period no position is chosen.  Those stretches are known
from smaller scales, or for the smallest periods from direct comparison, and supply the
periods that are missing: where two of them meet, repeats of longer words may centre.

Texts are handled many at a time: equal words of different texts count as different.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm.tokenizing import slices
from reelhouse.sources.tables import read_table

#: The shortest run, in words.
LEAST_LENGTH = 12
#: Periods up to this one are found by direct comparison.
DIRECT = 10
#: log2 of the smallest scale: it finds periods from 3 * 4 - 1 = DIRECT + 1.
FIRST_SCALE = 2
_NONE = np.iinfo(np.uint64).max


def _mixed(values: np.ndarray) -> np.ndarray:
    """Random-looking 64-bit values, the same for equal ones."""
    values = (values.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    values = (values ^ (values >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(32))


def _shifted(values: np.ndarray, by: int, fill) -> np.ndarray:
    return np.concatenate([values[by:], np.full(min(by, len(values)), fill, values.dtype)])


def direct_runs(words: np.ndarray) -> np.ndarray:
    """``(start, end, period)`` of all stretches with a period up to ``DIRECT``."""
    found = []
    for period in range(1, DIRECT + 1):
        same = np.flatnonzero(words[period:] == words[:-period])
        if len(same):
            breaks = np.flatnonzero(np.diff(same) > 1)
            start, end = same[np.append(0, breaks + 1)], same[np.append(breaks, len(same) - 1)] + period + 1
            long = end - start >= max(2 * period, 4)
            found.append(np.stack([start[long], end[long], np.full(long.sum(), period)], axis=1))
    return np.concatenate(found or [np.zeros((0, 3), np.int64)])


def window_ranks(words: np.ndarray) -> list[np.ndarray]:
    """For windows of 1, 2, 4, ... words one number per position, equal for equal windows.

    Ends when all windows are different.  Windows beyond the end have numbers of their own."""
    count = len(words)
    levels = [words.astype(np.int64)]
    width = 1
    while 2 * width <= count:
        last, inner = levels[-1], count - 2 * width + 1
        ranks = -np.arange(1, count + 1)
        codes, different = pd.factorize(last[:inner] * (count + 1) + last[width:width + inner])
        ranks[:inner] = codes
        levels.append(ranks)
        if len(different) == inner:
            break
        width *= 2
    return levels


def extended(levels: list[np.ndarray], a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How many words are equal before and from the positions ``a`` and ``b``."""
    count = len(levels[0])
    before, after = np.zeros(len(a), np.int64), np.zeros(len(a), np.int64)
    for level in reversed(range(len(levels))):
        ranks, width = levels[level], 1 << level
        x, y = a + after, b + after
        inside = np.maximum(x, y) < count
        after += width * (inside & (ranks[np.minimum(x, count - 1)] == ranks[np.minimum(y, count - 1)]))
        x, y = a - before - width, b - before - width
        inside = np.minimum(x, y) >= 0
        before += width * (inside & (ranks[np.maximum(x, 0)] == ranks[np.maximum(y, 0)]))
    return before, after


def runs_through(levels: list[np.ndarray], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The runs in which ``a`` and the later ``b`` are one period apart."""
    before, after = extended(levels, a, b)
    period = b - a
    runs = np.stack([a - before, b + after, period], axis=1)
    return runs[before + after >= period]


def smallest_periods(runs: np.ndarray) -> np.ndarray:
    """Different runs in order; a stretch that has several periods keeps the smallest."""
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    new = np.append(True, (runs[1:, :2] != runs[:-1, :2]).any(axis=1))[:len(runs)]
    return runs[new]


def synchronising_positions(ranks: np.ndarray, scale: int, runs: np.ndarray) -> np.ndarray:
    """Positions with the smallest value of their neighbourhood at one of its ends.

    Windows within ``runs`` of at most a third of the scale as period take no part."""
    values = _mixed(ranks)
    small = runs[(runs[:, 2] <= scale // 3) & (runs[:, 1] - runs[:, 0] >= scale)]
    edges = np.zeros(len(values) + 1, np.int64)
    np.add.at(edges, small[:, 0], 1)
    np.add.at(edges, small[:, 1] - scale + 1, -1)
    values[np.cumsum(edges[:-1]) > 0] = _NONE
    least, width = values, 1
    while width < scale:
        least = np.minimum(least, _shifted(least, width, _NONE))
        width *= 2
    far = _shifted(values, scale, _NONE)
    least = np.minimum(least, far)
    return np.flatnonzero((least != _NONE) & ((least == values) | (least == far)))


def proposed_runs(levels: list[np.ndarray], level: int, runs: np.ndarray) -> np.ndarray:
    """Runs with periods from ``3 * scale - 1`` to twice that, by equal contexts of chosen positions."""
    scale = 1 << level
    chosen = synchronising_positions(levels[level], scale, runs)
    context = levels[level + 1][chosen]
    order = np.argsort(context, kind="stable")
    position, context = chosen[order], context[order]
    pairs, lag = [], 1
    while lag < len(position):
        distance = position[lag:] - position[:-lag]
        near = (context[lag:] == context[:-lag]) & (distance < 6 * scale)
        if not near.any():
            break
        near &= distance >= 3 * scale - 1
        pairs.append(np.stack([position[:-lag][near], position[lag:][near]]))
        lag += 1
    a, b = np.concatenate(pairs or [np.zeros((2, 0), np.int64)], axis=1)
    return runs_through(levels, a, b)


def meeting_runs(levels: list[np.ndarray], runs: np.ndarray) -> np.ndarray:
    """Runs whose two halves lie in two stretches of one smaller period that meet."""
    runs = runs[runs[:, 1] - runs[:, 0] > DIRECT]
    runs = runs[np.lexsort((runs[:, 0], runs[:, 2]))]
    first, second = runs[:-1], runs[1:]
    meet = (first[:, 2] == second[:, 2]) & (first[:, 1] >= second[:, 0])
    first, second = first[meet], second[meet]
    longest = np.minimum(first[:, 1] - first[:, 0], second[:, 1] - second[:, 0])
    counts = np.maximum(longest - DIRECT, 0)
    period = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts) + DIRECT + 1
    b = np.repeat(first[:, 1], counts)
    same = levels[0][b - period] == levels[0][np.minimum(b, len(levels[0]) - 1)] if len(b) else np.zeros(0, bool)
    return runs_through(levels, (b - period)[same], b[same])


def all_runs(words: np.ndarray) -> np.ndarray:
    """``(start, end, period)`` of every run of a sequence of numbered words, by start, then period."""
    runs = smallest_periods(direct_runs(words))
    levels = window_ranks(words)
    for level in range(FIRST_SCALE, len(levels) - 1):
        runs = smallest_periods(np.concatenate([runs, proposed_runs(levels, level, runs)]))
    runs = smallest_periods(np.concatenate([runs, meeting_runs(levels, runs)]))
    runs = runs[runs[:, 1] - runs[:, 0] >= np.maximum(LEAST_LENGTH, 2 * runs[:, 2])]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def text_runs(words: np.ndarray, first: np.ndarray) -> np.ndarray:
    """``all_runs`` of texts that lie one after the other; ``first`` is where each starts, and the end."""
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    words = pd.factorize(text * (int(words.max(initial=0)) + 1) + words)[0]
    # Only texts that repeat a window can have a run beyond the directly found periods.
    windows = _mixed(words)
    for width in (1, 2, 4):
        windows = _mixed(windows + np.uint64(3) * _shifted(windows, width, 0))
    repeats = np.zeros(len(first) - 1, bool)
    repeats[text[pd.Series(windows).duplicated().to_numpy()]] = True
    kept = repeats[text]
    plain = np.flatnonzero(~kept)
    if len(plain):
        found = smallest_periods(direct_runs(words[plain]))
        found = found[found[:, 1] - found[:, 0] >= np.maximum(LEAST_LENGTH, 2 * found[:, 2])]
        found[:, 1] = plain[found[:, 1] - 1] + 1
        found[:, 0] = plain[found[:, 0]]
    else:
        found = np.zeros((0, 3), np.int64)
    at = np.flatnonzero(kept)
    if len(at):
        more = all_runs(pd.factorize(words[at])[0])
        more[:, 1] = at[more[:, 1] - 1] + 1
        more[:, 0] = at[more[:, 0]]
        found = np.concatenate([found, more])
    return found[np.lexsort((found[:, 2], found[:, 0]))]


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The words of all texts between ASCII white space, and where those of each text start, and the end."""
    lists = pc.ascii_split_whitespace(pc.fill_null(texts.cast(pa.large_string()), ""))
    words = lists.flatten()
    kept = pc.greater(pc.binary_length(words), 0)
    counts = np.append(0, np.cumsum(kept.to_numpy(zero_copy_only=False)))
    offsets = lists.offsets.to_numpy()
    return words.filter(kept), counts[offsets - offsets[0]]


SCHEMA = "doc_id bigint, runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string"


def collapse_runs(docs: DataFrame) -> DataFrame:
    """``(doc_id, runs, collapsed)`` for every row of ``docs``.

    ``runs`` are the periodic runs of the text by start, then period, in words.
    ``collapsed`` is the text with only the first period of each run left, its words joined
    by single spaces.  A null or empty text has no runs and collapses to nothing.  Rows may
    share a doc_id.  Other columns are ignored."""

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of_run = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
        for batch in batches:
            for start, stop in slices(batch.column("text")):
                part = batch.slice(start, stop - start)
                words, first = split_words(part.column("text"))
                runs = text_runs(words.dictionary_encode().indices.to_numpy().astype(np.int64), first)
                edges = np.zeros(len(words) + 1, np.int64)
                np.add.at(edges, runs[:, 0] + runs[:, 2], 1)
                np.add.at(edges, runs[:, 1], -1)
                kept = np.cumsum(edges[:-1]) == 0
                joined = pc.binary_join(pa.LargeListArray.from_arrays(
                    np.append(0, np.cumsum(kept))[first], words.filter(pa.array(kept))), pa.scalar(" ", pa.large_string()))
                text = np.searchsorted(first, runs[:, 0], "right") - 1
                columns = [runs[:, 0] - first[text], runs[:, 1] - runs[:, 0], runs[:, 2]]
                lists = pa.ListArray.from_arrays(np.searchsorted(text, np.arange(len(first))).astype(np.int32),
                                                 pa.StructArray.from_arrays(map(pa.array, columns), fields=list(of_run)))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), lists, joined.cast(pa.string())],
                                                 ["doc_id", "runs", "collapsed"])

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(collapse, SCHEMA)


def run_digest(collapsed: DataFrame) -> DataFrame:
    """The number of runs, the longest one, and digests of all runs and of the collapsed text."""
    longest = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("before"), (-r["period"]).alias("below"))))
    lines = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
    return (collapsed.withColumn("longest", longest)
            .select("doc_id", F.size("runs").cast("bigint").alias("n_runs"), (-F.col("longest.before")).alias("start"),
                    "longest.length", (-F.col("longest.below")).alias("period"),
                    F.expr("1000 * longest.length div -longest.below").alias("exponent_milli"),
                    F.sha2(lines, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256")))


def document_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The periodic runs of every document."""
    return run_digest(collapse_runs(read_table(spark, tables_dir, "documents")))
