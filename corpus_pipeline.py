"""From raw documents to packed training sequences.

Each stage takes the session, the documents that the stage before it kept, and the folder
of input tables, and returns what it keeps with the columns of documents; the last one
returns the packed pieces.  Mixing adds a column position, whose order packing follows.
Between stages the documents are written to the shared folder and read back, so a lost
executor repeats no earlier stage.  Once a stage begins, what the one before it kept is
written, and the other tables which that stage made on its way are deleted.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from reelhouse.llm.exact_dedup import mark_equal_texts
from reelhouse.llm.mixing import mix_sources
from reelhouse.llm.near_dedup import mark_near_duplicates
from reelhouse.llm.packing import place_pieces, token_pieces
from reelhouse.llm.quality import keep_good
from reelhouse.llm.staging import delete_staged, stage, staged_paths
from reelhouse.sources.tables import read_table


#: Tables that the last stage made on its way.
_left_over: list[str] = []

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def tidy(apply: Stage) -> Stage:
    """A stage that first deletes what the stage before it left over."""

    @wraps(apply)
    def tidied(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
        delete_staged(spark, _left_over)
        with staged_paths() as made:
            kept = apply(spark, docs, tables_dir)
        _left_over[:] = made
        return kept

    return tidied


@tidy
def keep_good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that are unlikely to be of good quality."""
    return keep_good(docs, read_table(spark, tables_dir, "labels"))


@tidy
def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return mark_equal_texts(docs).where("kept").select(*docs.columns)


@tidy
def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return mark_near_duplicates(docs).where("kept").select(*docs.columns)


@tidy
def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Put the documents into an order in which every stretch holds all sources in proportion."""
    return mix_sources(docs)


@tidy
def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Encode the documents and pack them into training sequences; one row per piece, with its ids."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return place_pieces(token_pieces(docs, vocabulary, end_id=1))


STAGES = [
    ("quality", keep_good_documents),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = read_table(spark, tables_dir, "documents")
    for name, apply in STAGES[:-1]:
        docs = stage(apply(spark, docs, tables_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, tables_dir)
