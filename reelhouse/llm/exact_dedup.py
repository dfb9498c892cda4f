"""Exact duplicates by radix partitioning on successive bytes.

All documents start in one group.  Each round splits every group by the next bytes of
its texts.  A document alone in its group is unique and leaves; a group whose texts have
ended holds equal texts and leaves too; only the rest goes to the next round, with a
longer slice, so the number of rounds grows with the logarithm of the longest text.
Texts are compared by their bytes, never by a digest.
"""

from __future__ import annotations

import string
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelhouse.llm.staging import stage
from reelhouse.sources.tables import read_table

#: Bytes compared in the first round, and how much longer each next slice is.
FIRST_SLICE = 64
SLICE_GROWTH = 8


def lower_ascii(text):
    """``text`` with A-Z lower-cased and nothing else changed; null becomes empty."""
    return F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)


def _slice(text, start: int, length: int):
    """Bytes ``start`` to ``start + length`` of the text, A-Z lower-cased, one character per byte."""
    part = F.substring(F.coalesce(text, F.lit("")).cast("binary"), start + 1, length)
    return lower_ascii(F.decode(part, "ISO-8859-1"))


def mark_equal_texts(docs: DataFrame, keep_text: bool = True) -> DataFrame:
    """``docs`` with ``keep_id``, ``group_size`` and ``kept`` for its group of equal texts.

    Texts are equal when they are identical after lower-casing A-Z only; null equals
    empty.  ``keep_id`` is the largest doc_id of the group, and exactly one row of each
    group is ``kept``, also when rows repeat that doc_id or all doc_ids are null.
    Columns of these names in ``docs`` are replaced; all others stay, but ``text`` is
    left out if ``keep_text`` is false.  An empty table gives an empty result."""
    docs = docs.drop("keep_id", "group_size", "kept")
    spark = docs.sparkSession
    row = F.struct(*[docs[f"`{c}`"] for c in docs.columns])
    rest = docs.select(row.alias("row"), F.lit(0).cast("bigint").alias("group"))
    start, length, left = 0, FIRST_SLICE, []
    while True:
        keyed = rest.withColumn("slice", _slice(F.col("row.text"), start, length))
        shared = (keyed.groupBy("group", "slice").agg(F.count("*").alias("size"), F.max("row.doc_id").alias("largest"))
                  .where("size > 1").withColumn("next_group", F.monotonically_increasing_id()))
        # A merge join at any size: whether the shared slices would fit into a broadcast depends on the texts.
        split = keyed.join(stage(shared, "shared-slices").hint("merge"), ["group", "slice"], "left")
        ended = F.length("slice") < length
        done = F.col("size").isNull() | ended
        out = F.col("row") if keep_text else F.when(done, F.col("row").dropFields("text"))
        split = stage(split.select(
            out.alias("out"), F.when(~done, F.col("row")).alias("row"), F.col("next_group").alias("group"), done.alias("done"),
            F.coalesce("size", F.lit(1)).cast("bigint").alias("group_size"),
            F.when(F.col("size").isNull(), F.col("row.doc_id")).otherwise(F.col("largest")).alias("keep_id")),
            "radix-round")
        left.append(split.where("done"))
        rest = split.where("not done").select("row", "group")
        if rest.isEmpty():
            break
        start, length = start + length, length * SLICE_GROWTH
    results = [_with_kept(part) for part in left]
    return reduce(DataFrame.unionAll, results).select("out.*", "keep_id", "group_size", "kept")


def _with_kept(done: DataFrame) -> DataFrame:
    """Mark one row of each group: of the rows that carry ``keep_id``, the first."""
    holds = F.col("out.doc_id").eqNullSafe(F.col("keep_id"))
    repeated = (F.col("group_size") > 1) & holds
    first = F.row_number().over(Window.partitionBy("group").orderBy("keep_id")) == 1
    columns = ["out", "keep_id", "group_size"]
    return (done.where(~repeated).select(*columns, (F.col("group_size") == 1).alias("kept"))
            .unionAll(done.where(repeated).withColumn("kept", first).select(*columns, "kept")))


def equal_text_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the copy that stays for it, and the digest of its lower-cased text."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    digest = F.sha2(lower_ascii(F.col("text")).cast("binary"), 256)
    return (mark_equal_texts(docs.withColumn("text_sha256", digest), keep_text=False)
            .select("doc_id", "keep_id", "group_size", "kept", "text_sha256"))
