"""Corpora as files of token ids.

A file is a Parquet dataset with one row per block of documents, in ascending document
order over (part, block).  Within a block ids are replaced by their frequency rank, so
that common ids are small, and each rank takes one to four bytes.  The number of bytes
goes to separate control bytes, two bits per id, so a block is decoded by looking up all
control bytes in one table and gathering the data bytes, without a loop over ids.

Every block brings its own ranking: it is written in one pass with bounded memory, and
can be read alone.

Columns: part int, block int, doc_ids array<bigint>, counts array<bigint> (ids per
document), ranking binary (little-endian uint32: the id of each rank), control binary,
data binary.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelhouse.llm.tokenizing import encoder, slices, with_end_ids
from reelhouse.session import scratch_path
from reelhouse.sources.tables import read_table

FILE_SCHEMA = ("part int, block int, doc_ids array<bigint>, counts array<bigint>, "
               "ranking binary, control binary, data binary")

#: Byte lengths of the four ids that each control byte describes.
_LENGTHS = ((np.arange(256)[:, None] >> np.array([0, 2, 4, 6])) & 3) + 1


def pack_ids(ids: np.ndarray) -> tuple[bytes, bytes, bytes]:
    """(ranking, control, data) of a block of ids."""
    counts = np.bincount(ids)
    present = np.flatnonzero(counts)
    ranking = present[np.argsort(-counts[present], kind="stable")].astype("<u4")
    rank_of = np.zeros(len(counts), np.uint32)
    rank_of[ranking] = np.arange(len(ranking))
    ranks = rank_of[ids]
    size = 1 + (ranks > 0xFF) + (ranks > 0xFFFF).astype(np.int64) + (ranks > 0xFFFFFF)
    codes = np.zeros(-(-len(ids) // 4) * 4, np.uint8)
    codes[:len(ids)] = size - 1
    control = (codes.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8)).sum(1).astype(np.uint8)
    spread = ranks.astype("<u4").view(np.uint8).reshape(-1, 4)
    return ranking.tobytes(), control.tobytes(), spread[np.arange(4) < size[:, None]].tobytes()


def unpack_ids(ranking: bytes, control: bytes, data: bytes, n: int) -> np.ndarray:
    """The ``n`` ids of a block as little-endian uint32."""
    size = _LENGTHS[np.frombuffer(control, np.uint8)].ravel()[:n]
    spread = np.zeros((n, 4), np.uint8)
    spread[np.arange(4) < size[:, None]] = np.frombuffer(data, np.uint8)
    return np.frombuffer(ranking, "<u4")[spread.view("<u4").ravel()]


def write_token_file(docs: DataFrame, path: str, vocabulary: str, end_id: int) -> None:
    """Encode ``text`` of every row and write the ids in ascending ``doc_id`` order.

    Null texts count as empty; every document ends with ``end_id``, so none is lost.
    Rows that share a doc_id stay next to each other, null doc_ids come first; other
    columns are ignored.  An empty table gives an empty file."""

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, block = TaskContext.get().partitionId(), 0
        encode = encoder(vocabulary).encode
        for batch in batches:
            texts, doc_ids = batch.column("text"), batch.column("doc_id")
            for start, stop in slices(texts):
                ids, counts = with_end_ids(*encode(texts[start:stop]), end_id)
                ranking, control, data = pack_ids(ids)
                yield pa.RecordBatch.from_pydict({
                    "part": pa.array([part], pa.int32()), "block": pa.array([block], pa.int32()),
                    "doc_ids": pa.array([doc_ids[start:stop].to_pylist()], pa.list_(pa.int64())),
                    "counts": pa.array([counts], pa.list_(pa.int64())),
                    "ranking": pa.array([ranking]), "control": pa.array([control]), "data": pa.array([data])})
                block += 1

    ordered = (docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id"))
    ordered.mapInArrow(blocks, FILE_SCHEMA).write.option("compression", "zstd").parquet(path)


def read_token_file(spark: SparkSession, path: str) -> DataFrame:
    """``(doc_id, start, n_tokens, ids)`` per document: ``start`` counts the ids of all
    documents before it, ``ids`` is binary, little-endian uint32."""
    stored = spark.read.schema(FILE_SCHEMA).parquet(path)
    size = F.aggregate("counts", F.lit(0).cast("bigint"), lambda total, n: total + n)
    sizes = stored.select("part", "block", size.alias("size"))
    parts = sizes.groupBy("part").agg(F.sum("size").alias("size"))  # a row per written file
    earlier = Window.rowsBetween(Window.unboundedPreceding, -1)
    part_start = parts.select("part", F.coalesce(F.sum("size").over(earlier.orderBy("part")), F.lit(0)).alias("base"))
    block_start = F.coalesce(F.sum("size").over(earlier.partitionBy("part").orderBy("block")), F.lit(0))
    starts = (sizes.select("part", "block", block_start.alias("inner")).join(part_start, "part")
              .select("part", "block", (F.col("base") + F.col("inner")).alias("start")))

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in (batch.slice(i, 1).to_pylist()[0] for i in range(batch.num_rows)):
                counts = np.array(row["counts"], np.int64)
                ends = np.cumsum(counts)
                ids = unpack_ids(row["ranking"], row["control"], row["data"], int(ends[-1])).tobytes()
                yield pa.RecordBatch.from_pydict({
                    "doc_id": pa.array(row["doc_ids"], pa.int64()), "start": pa.array(row["start"] + ends - counts),
                    "n_tokens": pa.array(counts),
                    "ids": pa.array([ids[4 * (e - n):4 * e] for e, n in zip(ends, counts)], pa.binary())})

    return (stored.join(starts, ["part", "block"])
            .mapInArrow(documents, "doc_id bigint, start bigint, n_tokens bigint, ids binary"))


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the documents as a token file, read it back and return a digest per document."""
    path = scratch_path(spark, "token-file")
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    write_token_file(read_table(spark, tables_dir, "documents"), path, vocabulary, end_id=0)
    return read_token_file(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
