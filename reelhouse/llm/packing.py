"""Packing documents into fixed-length training sequences by harmonic classes.

A document is cut into whole sequences, then into pieces of half, a quarter and an eighth
of a sequence, and a shorter tail.  A piece belongs to the class of the largest k for
which k such pieces fit into one sequence, and every sequence of that class takes exactly
k pieces.  A piece's sequence therefore follows from its number within its class alone:
tasks count their own pieces, and the counts of earlier tasks give the rest.

Pieces of the first three classes fill their sequences completely; a class of tails
leaves a few percent of itself.  What remains over in each class is less than one
sequence, so these leftovers number at most a few thousand pieces for any corpus; they
are packed together, longest first.

Sequences of all classes are numbered together, by where their first pieces stand in the
order of the documents, so that every stretch of sequences has the mix of its documents.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelhouse.llm.staging import stage
from reelhouse.llm.tokenizing import encoder, slices, with_end_ids
from reelhouse.sources.tables import read_table

CAPACITY = 2048
#: Remainders are cut at these lengths, longest first.
CUTS = (CAPACITY // 2, CAPACITY // 4, CAPACITY // 8)


def piece_lengths(tokens: int) -> list[int]:
    """How a document of ``tokens`` ids is cut."""
    lengths = [CAPACITY] * (tokens // CAPACITY)
    rest = tokens % CAPACITY
    for cut in CUTS:
        if rest >= cut:
            lengths.append(cut)
            rest -= cut
    return lengths + [rest] * (rest > 0)


def token_pieces(docs: DataFrame, vocabulary: str, end_id: int) -> DataFrame:
    """Encode and cut every document; one row per piece, written to the shared folder.

    Returns doc_id, start, length, doc_tokens, ids (binary, little-endian uint32), the number
    ``fits`` of such pieces in a sequence, and the piece's ``place`` in the ``part`` that a task
    reads, with the document's ``position`` if ``docs`` has one.  Null texts count as empty:
    they consist of ``end_id`` alone.  Rows that share a doc_id, or have none, are separate
    documents.  Other columns are ignored."""
    schema = "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary, fits int, part int, place bigint, position bigint"

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part, place = encoder(vocabulary).encode, TaskContext.get().partitionId(), 0
        for batch in batches:
            for first, stop in slices(batch.column("text")):
                ids, counts = with_end_ids(*encode(batch.column("text")[first:stop]), end_id)
                raw, at, rows = ids.astype("<u4").tobytes(), 0, []
                for doc_id, position, tokens in zip(batch.column("doc_id")[first:stop].to_pylist(),
                                                    batch.column("position")[first:stop].to_pylist(), counts.tolist()):
                    start = 0
                    for length in piece_lengths(tokens):
                        rows.append((doc_id, start, length, tokens, raw[4 * at:4 * (at + length)], CAPACITY // length, part, place, position))
                        place += 1
                        start, at = start + length, at + length
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    names = [c.split()[0] for c in schema.split(", ")]
    types = [{"bigint": pa.int64(), "int": pa.int32(), "binary": pa.binary()}[c.split()[1]] for c in schema.split(", ")]
    position = F.col("position") if "position" in docs.columns else F.lit(None)
    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text", position.cast("bigint").alias("position"))
    return stage(rows.mapInArrow(pieces, schema), "token-pieces")


def pack_leftovers(lengths: list[int]) -> list[tuple[int, int]]:
    """(sequence, offset) of each piece: longest first, each into the first with room."""
    room: list[int] = []
    placed = [(0, 0)] * len(lengths)
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        at = next((s for s, free in enumerate(room) if free >= lengths[i]), len(room))
        if at == len(room):
            room.append(CAPACITY)
        placed[i] = (at, CAPACITY - room[at])
        room[at] -= lengths[i]
    return placed


def place_pieces(pieces: DataFrame) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset`` in place of the columns that say where they come from.

    Sequences are filled without gaps from offset 0.  The number of ids in a sequence is
    at most ``CAPACITY``.  Sequences follow the documents' positions, or the order in which
    they were read.  The ids themselves are moved once, when all places are known."""
    key = ["part", "place"]
    places = placed_pieces(in_order(pieces.select(*key, "position", "start", "length", "fits")))
    columns = [c for c in pieces.columns if c not in ("fits", "part", "place", "position")]
    return pieces.select(*key, *columns).join(places, key).select(*columns, "sequence_id", "offset")


def in_order(pieces: DataFrame) -> DataFrame:
    """``(part, place, length, fits, range, in_range, in_part)``: pieces numbered along the order of their documents.

    ``range`` counts stretches of that order, ``in_range`` the pieces of each, ``in_part``
    those of the same class there."""
    ranged = (pieces.repartitionByRange("position", "part", "place")
              .select("part", "place", "length", "fits", "position", F.spark_partition_id().alias("range")))
    ordered = Window.partitionBy("range").orderBy("position", "part", "place")
    of_class = Window.partitionBy("range", "fits").orderBy("in_range")
    return stage(stage(ranged, "piece-ranges").withColumn("in_range", F.row_number().over(ordered) - 1)
                 .withColumn("in_part", F.row_number().over(of_class) - 1).drop("position"), "ordered-pieces")


def placed_pieces(pieces: DataFrame) -> DataFrame:
    """``(part, place, sequence_id, offset)`` of pieces that ``in_order`` has numbered."""
    pieces = pieces.select(F.struct("part", "place").alias("key"), "length", "fits", F.col("range").alias("part"),
                           F.col("in_range").alias("place"), "in_part")
    spark = pieces.sparkSession
    counts = pieces.groupBy("fits", "part").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("fits").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("fits", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    classes = {r["fits"]: r["n"] for r in counts.groupBy("fits").agg(F.sum("n").alias("n")).orderBy("fits").collect()}
    sizes = spark.createDataFrame([(fits, n // fits) for fits, n in classes.items()], "fits int, full bigint")
    numbered = (pieces.join(starts, ["fits", "part"]).withColumn("number", F.col("before") + F.col("in_part"))
                .join(F.broadcast(sizes), "fits").withColumn("bin", F.floor(F.col("number") / F.col("fits"))))
    # Fewer than `fits` pieces of each class remain: a bounded number of short records, packed as class 0.
    over = numbered.where("bin >= full").select("fits", "number", "length", "part", "place").orderBy("fits", "number").collect()
    placed = [(r["fits"], r["number"], s, o) for r, (s, o) in zip(over, pack_leftovers([r["length"] for r in over]))]
    first: dict[int, tuple[int, int]] = {}
    for r, (_, _, s, _) in zip(over, placed):
        first[s] = min(first.get(s, (r["part"], r["place"])), (r["part"], r["place"]))
    heads = (numbered.where("bin < full and number = bin * fits").select("fits", "bin", "part", "place")
             .unionAll(spark.createDataFrame([(0, s, *at) for s, at in first.items()], "fits int, bin bigint, part int, place bigint")))
    ids = sequence_ids(heads)
    within = Window.partitionBy("fits", "bin").orderBy("number").rowsBetween(Window.unboundedPreceding, -1)
    full = (numbered.where("bin < full").withColumn("offset", F.coalesce(F.sum("length").over(within), F.lit(0)))
            .join(ids, ["fits", "bin"]).select("key.*", "sequence_id", "offset"))
    places = (spark.createDataFrame(placed, "fits int, number bigint, bin bigint, offset bigint")
              .join(ids.where("fits = 0").drop("fits"), "bin").drop("bin"))
    rest = numbered.where("bin >= full").join(F.broadcast(places), ["fits", "number"]).select("key.*", "sequence_id", "offset")
    return full.unionAll(rest)


def sequence_ids(heads: DataFrame) -> DataFrame:
    """``(fits, bin, sequence_id)``: sequences numbered without gaps by the ``part`` and ``place`` of their first pieces."""
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (heads.groupBy("part").agg(F.count("*").alias("n"))
              .select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("start")))
    in_part = F.row_number().over(Window.partitionBy("part").orderBy("place")) - 1
    return (heads.withColumn("in_part", in_part).join(F.broadcast(starts), "part")
            .select("fits", "bin", (F.col("start") + F.col("in_part")).alias("sequence_id")))


def packed_sequences(placed: DataFrame) -> DataFrame:
    """``(sequence_id, ids, length)``: the ids of each sequence in order, without padding."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    ids = F.aggregate(parts, F.lit(b""), lambda all_ids, part: F.concat(all_ids, part["ids"]))
    return placed.groupBy("sequence_id").agg(ids.alias("ids"), F.sum("length").alias("length"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in the packed sequences, with its digest."""
    return pack_digest(read_table(spark, tables_dir, "documents"))


def pack_digest(docs: DataFrame) -> DataFrame:
    """``packed_documents`` for any table of documents."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = token_pieces(docs, vocabulary, end_id=1)
    return place_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))
