"""Toxic documents and the sentences that make them so, learned from document labels.

Labels say that a document is toxic, not where.  Multiple-instance learning closes the
gap: a document is toxic if any of its sentences is, so its probability is the noisy-or
of its sentences' probabilities.  Raising it for toxic documents credits the sentences
that explain the label; lowering it for clean ones holds every sentence down.

A sentence's score adds up weights of its words and of their first letters, which also
recognises inflected forms.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm.labelled import held_out
from reelhouse.llm.tokenizing import slices
from reelhouse.llm.words import Words, plain_words
from reelhouse.sources.tables import read_table

#: Clean and toxic documents to learn from at most.  They are fitted in memory.
SAMPLE = (6000, 2000)
#: First letters that count as features of a word, besides the word itself.
PREFIXES = (4, 5, 6)
#: How much likelier, in nats, a feature's documents are if it marks toxic ones; others are not learnt.
LEAST_EVIDENCE = 7.0
ROUNDS, RATE, PENALTY = 300, 0.3, 1e-6
TOXIC = 0.3


def word_features(pieces: pa.Array) -> list[pa.Array]:
    """The lower-cased word of each piece, and its beginnings where it is longer than they are."""
    words = plain_words(pieces)
    length = pc.utf8_length(words)
    star, joint = pa.scalar("*", words.type), pa.scalar("", words.type)
    starts = [pc.if_else(pc.greater(length, n), pc.binary_join_element_wise(pc.utf8_slice_codeunits(words, 0, n), star, joint),
                         pa.scalar(None, words.type)) for n in PREFIXES]
    return [words, *starts]


def sentence_starts(words: Words) -> np.ndarray:
    """Numbers of the pieces that begin a sentence or a line."""
    if not len(words.data):
        return np.zeros(0, np.int64)
    starts = np.zeros(len(words.bounds) - 1, bool)
    starts[1:] = np.isin(words.data[words.bounds[1:-1] - 1], [ord(c) for c in ".!?"])
    starts |= words.data[words.bounds[:-1]] == ord("\n")
    starts[words.first[:-1][np.diff(words.first) > 0]] = True
    return np.flatnonzero(starts)


class ToxicityModel:
    """Weights of word features; ``bias`` is the score of a sentence without any."""

    def __init__(self, features: pa.Array, weights: np.ndarray, bias: float):
        self.features, self.weights, self.bias = features, np.append(weights, 0.0), bias

    def sentences(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """First piece and log-odds of each sentence."""
        starts = sentence_starts(words)
        if not len(starts):
            return starts, np.zeros(0)
        of_word = np.zeros(len(words.coded.dictionary))
        for feature in word_features(words.coded.dictionary):
            found = pc.index_in(feature, value_set=self.features).fill_null(len(self.features))
            of_word += self.weights[found.to_numpy()]
        return starts, self.bias + np.add.reduceat(of_word[words.coded.indices.to_numpy()], starts)


def none_toxic(log_odds: np.ndarray, document: np.ndarray, documents: int) -> np.ndarray:
    """Log-probability that no sentence of each document is toxic."""
    return -np.bincount(document, np.logaddexp(0, log_odds), minlength=documents)


def fit_toxicity(texts: pa.Array, toxic: np.ndarray, importance: np.ndarray) -> ToxicityModel:
    """Fit on whole texts, their labels and how many documents each one stands for.

    Without a toxic or without a clean text, every text scores the same."""
    words = Words(texts)
    starts = sentence_starts(words)
    pieces = words.coded.indices.to_numpy().astype(np.int64)
    sentence = np.searchsorted(starts, np.arange(len(pieces)), "right") - 1
    document = np.searchsorted(words.first, starts, "right") - 1
    documents = len(texts)
    pair = np.unique(sentence << 32 | pieces)
    sentence, piece = pair >> 32, pair & 0xFFFFFFFF
    coded = pa.concat_arrays([f.cast(pa.large_string()) for f in word_features(words.coded.dictionary)]).dictionary_encode()
    codes = coded.indices.fill_null(len(coded.dictionary)).to_numpy().astype(np.int64).reshape(1 + len(PREFIXES), -1)
    kept = _toxic_features(codes, document[sentence], piece, toxic, len(coded.dictionary))
    number = np.full(len(coded.dictionary) + 1, len(kept))  # the last number stands for no feature
    number[kept] = np.arange(len(kept))
    codes = number[codes]
    telling = (codes < len(kept)).any(0)[piece]
    sentence, piece = sentence[telling], piece[telling]

    share = float(np.clip(np.average(toxic, weights=importance), 1e-4, 1 - 1e-4)) if documents else 1e-4
    weights = np.zeros(len(kept) + 1)
    bias = np.log(share / max(1.0, len(starts) / max(documents, 1)))
    if len(kept):
        importance = importance / importance.sum()
        square, square_bias = np.full(len(weights), 1e-12), 1e-12
        for _ in range(ROUNDS):
            odds = bias + np.bincount(sentence, weights[codes].sum(0)[piece], minlength=len(starts))
            clean = none_toxic(odds, document, documents)
            pull = np.where(toxic, -1 / np.expm1(np.clip(-clean, 1e-9, 500)), 1.0) * importance
            slope = pull[document] / (1 + np.exp(-odds))
            per_word = np.bincount(piece, slope[sentence], minlength=codes.shape[1])
            gradient = sum(np.bincount(c, per_word, minlength=len(weights)) for c in codes)
            square += gradient ** 2
            weights = np.maximum(weights - RATE / np.sqrt(square) * (gradient + PENALTY), 0)  # features speak for toxicity only
            weights[-1] = 0
            square_bias += slope.sum() ** 2
            bias -= RATE * slope.sum() / np.sqrt(square_bias)
    used = np.flatnonzero(weights[:-1])
    return ToxicityModel(coded.dictionary.take(pa.array(kept[used])), weights[used], float(bias))


def _toxic_features(codes: np.ndarray, document: np.ndarray, piece: np.ndarray, toxic: np.ndarray, size: int) -> np.ndarray:
    """Numbers of the features that occur in toxic documents more than chance explains."""
    if not 0 < toxic.sum() < len(toxic):
        return np.zeros(0, np.int64)
    found = np.zeros((2, size + 1))
    for code in codes:
        seen = np.unique(document << 32 | code[piece])
        for label in (0, 1):
            found[label] += np.bincount(seen[toxic[seen >> 32] == label] & 0xFFFFFFFF, minlength=size + 1)
    clean_docs, toxic_docs = found[:, :size]
    share, total = toxic.mean(), np.maximum(clean_docs + toxic_docs, 1)
    evidence = (toxic_docs * np.log(np.maximum(toxic_docs, 1e-9) / total / share)
                + clean_docs * np.log(np.maximum(clean_docs, 1e-9) / total / (1 - share)))
    return np.flatnonzero((toxic_docs / total > share) & (evidence >= LEAST_EVIDENCE))


def labelled_sample(docs: DataFrame, labels: DataFrame) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """At most ``SAMPLE`` texts of each label, drawn by a digest of the id."""
    known = (labels.where(F.col("toxic").isin(0, 1) & ~held_out())
             .select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("toxic").cast("int").alias("toxic")))
    size = {r["toxic"]: r["n"] for r in known.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    drawn = [known.where(F.col("toxic") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE[label]) for label in size]
    if not drawn:
        return pa.array([], pa.large_string()), np.zeros(0, bool), np.zeros(0)
    chosen = drawn[0] if len(drawn) == 1 else drawn[0].unionAll(drawn[1])
    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").join(F.broadcast(chosen), "doc_id").toArrow()
    toxic = rows.column("toxic").to_numpy() == 1
    stands_for = np.where(toxic, size.get(1, 0) / max(toxic.sum(), 1), size.get(0, 0) / max((~toxic).sum(), 1))
    texts = rows.column("text").cast(pa.large_string())
    return pa.concat_arrays(texts.chunks) if texts.num_chunks else pa.array([], pa.large_string()), toxic, stands_for


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``(doc_id, score, sentences)`` for every document.

    ``sentences`` lists the offending ones: where each starts and ends in the text, in
    characters, and its own score.  Null and empty texts have no sentence and score 0."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in slices(batch.column("text")):
                words = Words(batch.column("text")[start:stop])
                starts, odds = model.sentences(words)
                document = np.searchsorted(words.first, starts, "right") - 1
                scores = -np.expm1(none_toxic(odds, document, stop - start))
                found: list[list[dict]] = [[] for _ in range(stop - start)]
                ends = words.bounds[np.append(starts[1:], len(words.bounds) - 1)]
                for i in np.flatnonzero(odds >= np.log(TOXIC / (1 - TOXIC))):
                    begin, first, last = words.offsets[document[i]], words.bounds[starts[i]], ends[i]
                    before = int((words.data[begin:first] & 0xC0 != 0x80).sum())
                    length = int((words.data[first:last] & 0xC0 != 0x80).sum())
                    found[document[i]].append({"start": before, "stop": before + length, "score": float(1 / (1 + np.exp(-odds[i])))})
                yield pa.RecordBatch.from_arrays([batch.column("doc_id")[start:stop], pa.array(scores), pa.array(found, sentence_type)],
                                                 ["doc_id", "score", "sentences"])

    sentence_type = pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32()), ("score", pa.float64())]))
    return (docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
            .mapInArrow(score, "doc_id bigint, score double, sentences array<struct<start: int, stop: int, score: double>>"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is to be toxic, and its offending sentences."""
    docs = read_table(spark, tables_dir, "documents")
    model = fit_toxicity(*labelled_sample(docs, read_table(spark, tables_dir, "labels")))
    return score_toxicity(docs, model).select("doc_id", held_out().alias("held_out"), "score",
                                              (F.col("score") >= TOXIC).cast("int").alias("predicted"), "sentences")
