"""Periodic runs against a comparison of every distance."""

import random

import numpy as np
import pytest

from reelhouse.llm.periodic_runs import collapse_runs, text_runs


def runs_by_comparison(words):
    """Every maximal stretch that repeats with some period, with the smallest one."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = None
        for i in range(len(words) - period + 1):
            same = i + period < len(words) and words[i] == words[i + period]
            if same and start is None:
                start = i
            elif not same and start is not None:
                if i - start >= period and i - start + period >= 12:
                    found.setdefault((start, i + period), period)
                start = None
    return sorted(((start, end, period) for (start, end), period in found.items()), key=lambda r: (r[0], r[2]))


def repetitive_words(rng):
    """Made-up word numbers with repeats, and repeats within repeats."""
    words = [rng.randrange(rng.choice([1, 2, 3, 5, 50])) for _ in range(rng.choice([0, 1, 30, 80, 200]))]
    for _ in range(rng.randrange(4) if len(words) > 3 else 0):
        start, period = rng.randrange(len(words)), rng.randrange(1, len(words) // 2 + 1)
        inner = rng.randrange(1, 4)
        for i in range(start + inner, min(len(words), start + period) if rng.random() < 0.5 else 0):
            words[i] = words[i - inner]
        for i in range(start + period, min(len(words), start + period * rng.choice([2, 3, 4]) + rng.randrange(3))):
            words[i] = words[i - period]
    return words


@pytest.mark.parametrize("seed", range(5))
def test_runs_equal_those_of_comparing_every_distance(seed):
    rng = random.Random(seed)
    for _ in range(60):
        texts = [repetitive_words(rng) for _ in range(rng.randrange(1, 5))]
        first = np.append(0, np.cumsum([len(t) for t in texts])).astype(np.int64)
        found = text_runs(np.array([w for t in texts for w in t], np.int64), first)
        assert [tuple(map(int, r)) for r in found] == [
            (start + first[i], end + first[i], period) for i, t in enumerate(texts) for start, end, period in runs_by_comparison(t)]


def test_only_the_first_period_is_kept(spark):
    line = "one two three four five six"
    rows = [(1, f"start {line} {line} {line} end", "x"), (2, "  \t", "x"), (3, None, "x"), (None, "no break here", None), (1, "a " * 50000, "x")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, runs string")
    found = {(r["doc_id"], r["collapsed"]): [tuple(x) for x in r["runs"]] for r in collapse_runs(docs).collect()}
    assert found == {(1, f"start {line} end"): [(1, 18, 6)], (2, ""): [], (3, ""): [], (None, "no break here"): [],
                     (1, "a"): [(0, 50000, 1)]}


def test_empty_table(spark):
    assert collapse_runs(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0
