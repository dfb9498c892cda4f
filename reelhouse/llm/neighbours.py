"""Nearest neighbours by inner product with multiprobe p-stable hashing.

Several tables hash every vector by a few random projections, cut into cells of equal
width.  One more coordinate makes all vectors equally long, so that the largest inner
product belongs to the nearest vector.  A query visits the bucket it falls into and then
perturbed ones, in the order in which they are likely to hold neighbours: by how far the
query's projections lie from the bucket's cells.  All vectors of the visited buckets are
compared exactly, in blocks, and the results of all tables are merged.

How many buckets to visit is measured on a bounded sample of the vectors, by comparing
with an exhaustive search there.  Vectors spread evenly over many dimensions have no
neighbourhoods to speak of and need many buckets; clustered ones need few.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelhouse.llm.staging import stage
from reelhouse.sources.tables import read_table

NEIGHBOURS = 20
TABLES, PROJECTIONS, CELL = 4, 6, 3.0
#: Vectors sampled to choose how much of each table to visit, and the share of neighbours to find there.
SAMPLE_ROWS, SAMPLE_QUERIES, RECALL = 10_000, 400, 0.96
#: Vectors and queries that one task compares at a time.
BLOCK_ROWS, BLOCK_QUERIES = 4096, 16_384


@dataclass
class Hashes:
    """Projections and cell offsets of all tables, and the length all vectors are brought to."""

    directions: np.ndarray
    offsets: np.ndarray
    length: float

    @classmethod
    def draw(cls, dimensions: int, length: float, seed: int = 0) -> Hashes:
        rng = np.random.default_rng(seed)
        return cls(rng.normal(size=(TABLES, dimensions + 1, PROJECTIONS)), rng.uniform(0, 1, (TABLES, 1, PROJECTIONS)), length)

    def places(self, vectors: np.ndarray, queries: bool = False) -> np.ndarray:
        """Projections in units of cells, by table, vector and projection."""
        squares = np.einsum("ij,ij->i", vectors, vectors)
        if queries:
            scaled, extra = vectors / np.sqrt(squares)[:, None], np.zeros(len(vectors))
        else:
            scaled, extra = vectors / self.length, np.sqrt(np.maximum(0, 1 - squares / self.length ** 2))
        return np.column_stack([scaled, extra]) @ self.directions / CELL + self.offsets


def bucket_codes(places: np.ndarray) -> np.ndarray:
    """One number per vector for its cells."""
    cells = np.clip(np.floor(places), -16, 15).astype(np.int64) + 16
    return (cells << 5 * np.arange(PROJECTIONS)).sum(-1)


def visits(places: np.ndarray, codes: np.ndarray, sizes: np.ndarray, share: float) -> np.ndarray:
    """Which buckets of one table each query visits: the likeliest ones that hold ``share`` of all vectors."""
    cells = (codes[:, None] >> 5 * np.arange(PROJECTIONS) & 31) - 16
    distance = np.zeros((len(places), len(codes)))
    for i in range(PROJECTIONS):
        below = cells[:, i] - places[:, i, None]
        distance += np.maximum(0, np.maximum(below, -below - 1)) ** 2
    order = np.argsort(distance, axis=1, kind="stable")
    before = np.cumsum(sizes[order], axis=1) - sizes[order]
    visited = np.zeros(distance.shape, bool)
    np.put_along_axis(visited, order, before < share * sizes.sum(), axis=1)
    return visited


def share_to_visit(sample: np.ndarray, hashes: Hashes) -> float:
    """The smallest share of each table that finds ``RECALL`` of the neighbours within the sample."""
    asked = np.arange(min(SAMPLE_QUERIES, len(sample)))
    products = sample[asked] @ sample.T
    products[asked, asked] = -np.inf
    nearest = np.argsort(-products, axis=1)[:, :min(NEIGHBOURS, len(sample) - 1)]
    codes = bucket_codes(hashes.places(sample))
    probes = hashes.places(sample[asked], queries=True)
    for share in np.arange(0.02, 1, 0.02):
        found = np.zeros(nearest.shape, bool)
        for table in range(TABLES):
            buckets, bucket, sizes = np.unique(codes[table], return_inverse=True, return_counts=True)
            visited = visits(probes[table], buckets, sizes, share)
            found |= np.take_along_axis(visited, bucket[nearest], axis=1)
        if found.mean() >= RECALL:
            return float(share)
    return 1.0


def _vectors(column: pd.Series) -> np.ndarray:
    return np.stack(column.to_numpy()).astype(np.float64)


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, neighbours: int = NEIGHBOURS) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: for each query the vectors with the largest inner products.

    Both tables hold ``(vec_id, embedding)``; a query is no neighbour of its own vec_id.
    Ties go to the smaller vec_id.  Vectors that are null, zero, of another length than
    most, or hold a null or a value that is not finite take no part.  Of equal vectors
    only as many are compared as can appear in a result."""
    spark = vectors.sparkSession
    usable = (F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
              & F.exists("embedding", lambda x: x != 0))
    vectors, queries = (df.select(F.col("vec_id").cast("bigint").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))
                        .where(usable) for df in (vectors, queries))
    lengths = vectors.groupBy(F.size("embedding").alias("n")).agg(
        F.count("*").alias("rows"), F.max(F.aggregate("embedding", F.lit(0.0), lambda s, x: s + x * x)).alias("square"))
    usual = lengths.orderBy(F.desc("rows"), "n").first()
    if usual is None:
        return spark.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    copy = F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))
    vectors = (vectors.where(F.size("embedding") == usual["n"]).withColumn("copy", copy)
               .where(F.col("copy") <= neighbours + 1).drop("copy"))
    asked = queries.where(F.size("embedding") == usual["n"])
    queries = asked.groupBy("embedding").agg(F.min("vec_id").alias("asker"))

    hashes = Hashes.draw(usual["n"], float(np.sqrt(usual["square"])))
    sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_ROWS).toPandas()
    share = share_to_visit(_vectors(sample["embedding"]), hashes)

    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                codes = bucket_codes(hashes.places(_vectors(batch["embedding"])))
                for table in range(TABLES):
                    yield batch.assign(table=table, bucket=codes[table])

    index = stage(vectors.mapInPandas(hashed, "vec_id bigint, embedding array<double>, table int, bucket bigint"), "vector-buckets")
    # The directory has one row per occupied bucket: their number depends on the projections, not on the vectors.
    directory = index.groupBy("table", "bucket").agg(F.count("*").alias("size")).orderBy("table", "bucket").toPandas()
    directory["blocks"] = -(-directory["size"] // BLOCK_ROWS)
    rounds = max(1, -(-queries.count() // BLOCK_QUERIES))

    def probed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for whole in batches:
            for start in range(0, len(whole), 256):
                batch = whole.iloc[start:start + 256]
                places = hashes.places(_vectors(batch["embedding"]), queries=True)
                for table, buckets in directory.groupby("table"):
                    visited = visits(places[table], buckets["bucket"].to_numpy(), buckets["size"].to_numpy(), share)
                    query, bucket = np.nonzero(visited)
                    blocks = buckets["blocks"].to_numpy()[bucket]
                    found = batch.iloc[np.repeat(query, blocks)]
                    yield found.assign(table=table, bucket=buckets["bucket"].to_numpy()[np.repeat(bucket, blocks)],
                                       block=np.arange(blocks.sum()) - np.repeat(np.cumsum(blocks) - blocks, blocks),
                                       turn=found["asker"] % rounds)

    def best(block: pd.DataFrame, asking: pd.DataFrame) -> pd.DataFrame:
        if not len(block) or not len(asking):
            return pd.DataFrame({"asker": [], "ids": [], "scores": []}, dtype=object)
        block = block.sort_values("vec_id")
        ids, rows = block["vec_id"].to_numpy(), _vectors(block["embedding"])
        scores = np.concatenate([_vectors(asking["embedding"][i:i + 1024]) @ rows.T for i in range(0, len(asking), 1024)])
        first = np.argsort(-scores, axis=1, kind="stable")[:, :neighbours + 1]
        return pd.DataFrame({"asker": asking["asker"].to_numpy(), "ids": list(ids[first]),
                             "scores": list(np.take_along_axis(scores, first, axis=1))})

    keys = ["table", "bucket", "block", "turn"]
    blocks = (index.join(F.broadcast(spark.createDataFrame(directory[["table", "bucket", "blocks"]])), ["table", "bucket"])
              .withColumn("block", F.pmod(F.xxhash64("vec_id"), F.col("blocks"))).drop("blocks")
              .withColumn("turn", F.explode(F.sequence(F.lit(0), F.lit(rounds - 1)))))
    probes = queries.mapInPandas(probed, "embedding array<double>, asker bigint, table int, bucket bigint, block bigint, turn int")
    results = (blocks.groupBy(*keys).cogroup(probes.groupBy(*keys))
               .applyInPandas(best, "asker bigint, ids array<bigint>, scores array<double>"))
    merged = (results.select("asker", F.explode(F.arrays_zip("ids", "scores")).alias("hit"))
              .groupBy("asker", F.col("hit.ids").alias("vec_id")).agg(F.max("hit.scores").alias("score")))
    order = [F.desc("score"), F.asc("vec_id")]
    closest = merged.withColumn("place", F.row_number().over(Window.partitionBy("asker").orderBy(*order))).where(F.col("place") <= neighbours + 1)
    askers = asked.join(queries, "embedding").select(F.col("vec_id").alias("query_id"), "asker")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(*order))
    return (askers.join(closest, "asker").where("query_id != vec_id").withColumn("rank", rank)
            .where(F.col("rank") <= neighbours).select("query_id", "rank", "vec_id", "score"))


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty nearest embeddings of every embedding whose id is divisible by twenty."""
    vectors = read_table(spark, tables_dir, "embeddings").select("vec_id", "embedding")
    return nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"))
