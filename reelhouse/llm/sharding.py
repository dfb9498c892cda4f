"""Uniform random shards of exactly equal size.

A uniform shuffle sends a hypergeometric number of rows from each source partition to
each target block.  Drawing those numbers first - the communication matrix - makes every
block exactly as large as planned.  Each task then permutes its own rows to decide which
go where, the rows are exchanged once, and each block is permuted again.

The matrix is never built as a whole.  The row of a partition follows from splitting the
target sizes between halves of the partitions again and again; the random numbers of each
split depend only on the seed and the split, so all tasks agree on them.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelhouse.llm.staging import stage
from reelhouse.sources.tables import read_table

SHARDS = 8
#: Rows of a block, which one task permutes.
BLOCK_ROWS = 20_000


def draw(rng: np.random.Generator, marked: int, others: int, taken: int) -> int:
    """How many of ``taken`` rows are marked ones, drawn without replacement."""
    if marked + others < 10**9:
        return int(rng.hypergeometric(marked, others, taken))
    # Beyond numpy's range: invert the distribution around its mean; the rest is below 1e-30.
    total = marked + others
    mean = taken * marked / total
    reach = 12 * (mean * others / total * (total - taken) / total) ** 0.5 + 12
    k = np.arange(max(0, taken - others, int(mean - reach)), min(marked, taken, int(mean + reach)) + 1, dtype=float)
    ratio = np.log(marked - k[:-1]) + np.log(taken - k[:-1]) - np.log(k[1:]) - np.log(others - taken + k[1:])
    chance = np.append(0, np.cumsum(ratio))
    chance = np.cumsum(np.exp(chance - chance.max()))
    return int(k[np.searchsorted(chance, rng.random() * chance[-1])])


def split_sizes(rng: np.random.Generator, sizes: np.ndarray, taken: int) -> np.ndarray:
    """Draw ``taken`` rows from blocks of the given sizes: how many come from each."""
    result, rest = np.zeros_like(sizes), int(sizes.sum())
    for i, size in enumerate(sizes.tolist()):
        rest -= size
        result[i] = got = draw(rng, size, rest, taken)
        taken -= got
    return result


def matrix_row(rows: np.ndarray, sizes: np.ndarray, partition: int, seed: int) -> np.ndarray:
    """How many rows ``partition`` sends to each block, given all partitions' row counts."""
    low, high = 0, len(rows)
    while high - low > 1:
        middle = (low + high) // 2
        left = split_sizes(np.random.default_rng([seed, low, high]), sizes, int(rows[low:middle].sum()))
        low, high, sizes = (low, middle, left) if partition < middle else (middle, high, sizes - left)
    return sizes


def bounds(total: int, parts: int) -> np.ndarray:
    """Where each of ``parts`` parts begins, and the end: sizes differ by one at most."""
    return np.array([total * i // parts for i in range(parts + 1)], np.int64)


def shuffle_into_shards(docs: DataFrame, shards: int = SHARDS, seed: int = 0) -> DataFrame:
    """``docs`` with ``shard`` (from 0) and ``slot``, its place there, gapless from 0.

    Every order of the rows is equally likely, whatever they hold; repeated rows and nulls
    are rows like any other.  Shards differ by one row at most.  Columns named shard or
    slot are replaced.  An empty table gives an empty result."""
    docs = docs.drop("shard", "slot")
    number = F.monotonically_increasing_id()
    rows = docs.select(F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("row"),
                       F.shiftright(number, 33).cast("int").alias("part"),
                       number.bitwiseAND((1 << 33) - 1).alias("in_part"))
    rows = stage(rows, "shard-input")  # fixes which partition each row is in
    counts = rows.groupBy("part").agg(F.count("*").alias("n")).orderBy("part").toPandas()
    parts, sizes = counts["part"].to_numpy(), counts["n"].to_numpy().astype(np.int64)
    of_shard = bounds(int(sizes.sum()), shards)
    blocks = max(1, -(-int(np.diff(of_shard).max()) // BLOCK_ROWS))  # in each shard
    starts = np.concatenate([bounds(int(n), blocks) for n in np.diff(of_shard)])
    targets = np.concatenate([np.diff(bounds(int(n), blocks)) for n in np.diff(of_shard)])
    starts = np.delete(starts, np.arange(blocks, len(starts), blocks + 1))

    latest: dict[int, np.ndarray] = {}  # a task's rows come from few partitions, one after the other

    def destinations(part: int) -> np.ndarray:
        if part not in latest:
            latest.clear()
            at = int(np.searchsorted(parts, part))
            sent = matrix_row(sizes, targets, at, seed)
            latest[part] = np.random.default_rng([seed, at]).permutation(np.repeat(np.arange(len(targets)), sent))
        return latest[part]

    @F.pandas_udf("int")
    def block_of(part: pd.Series, in_part: pd.Series) -> pd.Series:
        result = np.zeros(len(part), np.int32)
        for value in part.unique():
            here = (part == value).to_numpy()
            result[here] = destinations(int(value))[in_part.to_numpy()[here]]
        return pd.Series(result)

    @F.pandas_udf("bigint")
    def start_of(block: pd.Series) -> pd.Series:
        return pd.Series(starts[block.to_numpy()])

    again = Window.partitionBy("block").orderBy(F.xxhash64("part", "in_part", F.lit(seed)), "part", "in_part")
    return (rows.withColumn("block", block_of("part", "in_part")).withColumn("start", start_of("block"))
            .withColumn("slot", F.col("start") + F.row_number().over(again) - 1)
            .select("row.*", F.floor(F.col("block") / blocks).cast("int").alias("shard"), "slot"))


def sharded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard and slot of every document, with its size and digest."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    text = F.coalesce("text", F.lit(""))
    return shuffle_into_shards(docs).select(
        "doc_id", (F.octet_length(text) + 1).cast("bigint").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
