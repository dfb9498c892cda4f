"""Near duplicates by order MinHash.

A text is a sequence of words and of the overlapping three-word shingles in it; repeated
shingles are numbered.  For each of several random orders, the sketch takes the few smallest
shingles and keeps them as they follow each other in the text.  Two texts share such a piece
of their sketches only if they have those shingles in common and in the same order, so the
sketch responds to edits and moves, not just to the choice of words.

Texts that share a piece become candidates and are verified: a banded alignment counts
the words that both have in the same order, so a changed word costs one word.  Candidates
are first compared with one leader of their bucket, and those unlike it with a few more, not
with each other.  This connects most of each group.  What is left are buckets that hold
several groups: there, texts of different groups are compared with each other, so that no
link between groups is missed and none is looked for within a group.
Short texts have too few shingles for all this to find every pair, and their sketches have
shorter pieces.  Up to 17 words, similar texts mostly differ in one word; such pairs are
found exactly, by what remains of both without it.

Two fingerprints first rule out pairs that are not similar, so that neither passages which
many texts quote nor large families of looser variants cause alignments.  One estimates how
many shingles texts of any length share.  The other notes for each of 1024 bins whether an
odd number of words falls into it: two texts differ in at least as many words as bins, which
rules out pairs of short texts just below the threshold without error.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelhouse.llm.staging import stage
from reelhouse.llm.tokenizing import slices
from reelhouse.llm.words import Words, plain_words
from reelhouse.operators.components import connected_components
from reelhouse.sources.tables import read_table

SHINGLE_WORDS = 3
#: The least share of words in common and in order.
SIMILARITY = 0.8
#: Pieces of a sketch, and shingles in each.  Texts of 100 words that differ in six share a piece in 99 cases of 100.
PIECES, PIECE_SHINGLES = 20, 4
#: Texts of at most so many shingles have sketches of more and shorter pieces.
SHORT, SHORT_PIECES, SHORT_PIECE_SHINGLES = 62, 24, 3
#: From this size on they also have those of longer texts, which may be a quarter longer.
ALSO_LONG = int(SIMILARITY * SHORT) - SHINGLE_WORDS
#: Texts of at most so many words are looked up by all their words but one.
LOOKED_UP = 17
#: Leaders of a bucket in each round of comparisons.
LEADERS = (1, 8)
#: Members of a bucket's largest group that its other groups meet before all the rest.
SCOUTS = 16
#: Fingerprints of texts that share half of their shingles differ in 69 of 256 bits on average; this is 4.5 deviations more.
MOST_BITS = 101
#: Texts of the least similarity differ in this share of their words, both texts' counted.
DIFFERING = (1 - SIMILARITY) / (1 + SIMILARITY)
BINS = 1024

_ODD = np.random.default_rng(5).integers(1 << 62, size=SHORT_PIECES + SHINGLE_WORDS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that all bits depend on all others."""
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    values = (values ^ (values >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(32))


def word_values(texts: pa.Array) -> list[np.ndarray]:
    """The words of each text in order, as 64-bit values.

    Words are lower-cased and stripped of punctuation; in scripts without spaces each
    character is a word."""
    words = Words(texts)
    if not len(words.data):
        return [np.zeros(0, np.uint64)] * len(texts)
    plain = pc.replace_substring(plain_words(words.coded.dictionary, "<>|"), "’", "'")
    # Equal words may come from different pieces; empty ones are left out.
    value = pd.util.hash_array(plain.to_numpy(zero_copy_only=False), categorize=False)
    value[pc.equal(plain, "").to_numpy(zero_copy_only=False)] = 0
    sequence = value[words.coded.indices.to_numpy()]
    return [(of_text := sequence[first:last])[of_text != 0] for first, last in zip(words.first[:-1], words.first[1:])]


def shingles(words: np.ndarray, width: int = SHINGLE_WORDS) -> np.ndarray:
    """The numbered shingles of a sequence of words; fewer than three words are one shingle, none have none."""
    words, width = words.astype(np.uint64, copy=False), min(width, len(words))
    count = len(words) - width + 1 if width else 0
    found = np.zeros(count, np.uint64)
    for i in range(width):
        found += mix(words[i:i + count]) * _ODD[i]
    order = np.argsort(found, kind="stable")
    ordered = found[order]
    new = np.append(True, ordered[1:] != ordered[:-1])[:count]
    if not new.all():  # number the repeats of each shingle
        at = np.arange(count)
        found[order] += (at - np.maximum.accumulate(np.where(new, at, 0))).astype(np.uint64) * _ODD[-1]
    return mix(found)


def pieces(found: np.ndarray, count: int, size: int) -> np.ndarray:
    """One value for each of ``count`` random orders: its ``size`` smallest shingles in text order."""
    ranks = found * _ODD[:count, None]
    if len(found) > size:
        chosen = np.sort(np.argpartition(ranks, size, axis=1)[:, :size], axis=1)
    else:
        chosen = np.broadcast_to(np.arange(len(found)), ranks.shape)
    value = np.arange(count, dtype=np.uint64) + np.uint64(size << 8)
    for i in range(chosen.shape[1]):
        value = mix(value * _ODD[i] + found[chosen[:, i]])
    return value


def all_but_one(words: np.ndarray) -> np.ndarray:
    """One value for the words in order, and one for what remains without each of them."""
    value = np.zeros(len(words) + 1, np.uint64)
    for i, word in enumerate(mix(words)):
        value = np.where(np.arange(len(words) + 1) == i, value, mix(value * _ODD[0] + word))
    return value


def sketch(words: np.ndarray, found: np.ndarray) -> np.ndarray:
    """The values by which a text meets similar ones."""
    parts = [np.zeros(0, np.uint64)]
    if 0 < len(words) <= LOOKED_UP:
        parts.append(all_but_one(words))
    if 0 < len(found) <= SHORT:
        parts.append(pieces(found, SHORT_PIECES, SHORT_PIECE_SHINGLES))
    if len(found) >= ALSO_LONG:
        parts.append(pieces(found, PIECES, PIECE_SHINGLES))
    return np.unique(np.concatenate(parts))


def similarity(a: np.ndarray, b: np.ndarray, least: float = SIMILARITY) -> float:
    """Words in common and in the same order, as a share of all in either text.

    Lower similarities than ``least`` may come out as zero.  Shingles that both texts have
    are aligned, unless their positions differ by more than such a similarity allows; words
    between them count where they stand at the same distance."""
    total = len(a) + len(b)
    if min(len(a), len(b)) < least * max(len(a), len(b)) or not total:
        return 0.0
    if len(a) == len(b) and (same := int((a == b).sum())) >= least * (total - same):
        return same / (total - same)
    # Words that both have in any order are the most that can be aligned.
    different, number = np.unique(np.concatenate([a, b]), return_inverse=True)
    counts = [np.bincount(of_text, minlength=len(different)) for of_text in (number[:len(a)], number[len(a):])]
    if np.minimum(*counts).sum() < least * total / (1 + least) - 1e-9:
        return 0.0
    band = int(total - 2 * least * total / (1 + least)) + 1
    _, at_a, at_b = np.intersect1d(shingles(a), shingles(b), assume_unique=True, return_indices=True)
    near = np.abs(at_a - at_b) <= band
    at_a, at_b = at_a[near], at_b[near]
    order = np.argsort(at_a)
    at_a, at_b = at_a[order], at_b[order]
    # Numbered shingles are unique, so the longest common sequence is the longest run of rising positions.
    ends: list[int] = []
    last: list[int] = []
    before: list[int] = []
    for i, position in enumerate(at_b.tolist()):
        place = bisect_left(ends, position)
        before.append(last[place - 1] if place else -1)
        ends[place:place + 1], last[place:place + 1] = [position], [i]
    chain, i = [], last[-1] if last else -1
    while i >= 0:
        chain.append(i)
        i = before[i]
    at_a, at_b = at_a[chain[::-1]], at_b[chain[::-1]]
    # Stretches at one distance between the texts; the first and last go on to the ends.
    starts = np.append(0, np.flatnonzero(np.diff(at_b - at_a)) + 1) if chain else np.zeros(0, int)
    same, done_a, done_b = 0, 0, 0
    for start, stop in zip(starts, [*starts[1:], len(chain)]):
        shift = int(at_b[start] - at_a[start])
        begin = max(int(at_a[start]) if start else 0, done_a, done_b - shift)
        end = min(len(a), len(b) - shift) if stop == len(chain) else int(at_a[stop - 1]) + SHINGLE_WORDS
        same += int((a[begin:end] == b[begin + shift:end + shift]).sum()) if end > begin else 0
        done_a, done_b = max(done_a, end), max(done_b, end + shift)
    return same / (total - same)


def fingerprint(found: np.ndarray) -> np.ndarray:
    """Four 64-bit values whose bits are the majority of the shingles' random bits."""
    votes = np.zeros(256, np.int64)
    for start in range(0, len(found), 4096):
        random = mix(found[start:start + 4096, None] + _ODD[:4])
        votes += np.unpackbits(random.view(np.uint8), axis=1).sum(0, dtype=np.int64)
    return np.packbits(2 * votes > len(found)).view(np.int64)


def odd_bins(words: np.ndarray) -> np.ndarray:
    """One bit per bin: whether an odd number of the numbered words falls into it, as 64-bit values."""
    counts = np.bincount((words % np.uint64(BINS)).astype(np.int64), minlength=BINS)
    return np.packbits(counts & 1).view(np.int64)


def sketch_documents(docs: DataFrame) -> DataFrame:
    """``(row, doc, digest, size, words, bits, odd, pieces)``: each row of ``docs`` numbered, with the sketch of its text.

    ``words`` has two bytes of each word's value, enough to align texts."""
    packed = docs.select(F.monotonically_increasing_id().alias("row"), F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("doc"),
                         F.coalesce("text", F.lit("")).alias("text"))
    longs = T.ArrayType(T.LongType())
    schema = (packed.drop("text").schema.add("digest", T.BinaryType()).add("size", T.IntegerType()).add("words", T.BinaryType())
              .add("bits", longs).add("odd", longs).add("pieces", longs))

    def sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in slices(batch.column("text")):
                part = batch.slice(start, stop - start)
                words = word_values(part.column("text"))
                found = [shingles(x) for x in words]
                digests = [mix(np.array([len(x), np.bitwise_xor.reduce(mix(x + np.arange(len(x), dtype=np.uint64))),
                                         np.add.reduce(mix(x * _ODD[0] + np.arange(len(x), dtype=np.uint64)))], np.uint64)).tobytes()
                           if len(x) else text.encode() for x, text in zip(words, part.column("text").to_pylist())]
                yield pa.RecordBatch.from_arrays(
                    [part.column("row"), part.column("doc"), pa.array(digests, pa.binary()), pa.array(map(len, words), pa.int32()),
                     pa.array([x.astype("<u2").tobytes() for x in words], pa.binary()),
                     pa.array([fingerprint(x) for x in found], pa.list_(pa.int64())),
                     pa.array([odd_bins(shingles(x, 1)) for x in words], pa.list_(pa.int64())),
                     pa.array([sketch(*x).view(np.int64) for x in zip(words, found)], pa.list_(pa.int64()))], schema.names)

    return packed.mapInArrow(sketches, schema)


def similar_pairs(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The ``(row, leader)`` pairs whose texts reach ``SIMILARITY``; ``texts`` holds ``(row, words)``."""

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            both = zip(batch.column("words"), batch.column("leader_words"))
            similar = [similarity(*(np.frombuffer(x.as_buffer(), "<u2").astype(np.uint64) for x in pair)) >= SIMILARITY for pair in both]
            yield batch.select(["row", "leader"]).filter(pa.array(similar, pa.bool_()))

    of_leader = texts.select(F.col("row").alias("leader"), F.col("words").alias("leader_words"))
    return pairs.join(texts, "row").join(of_leader, "leader").select("row", "leader", "words", "leader_words").mapInArrow(
        align, "row bigint, leader bigint")


def may_be_similar() -> Column:
    """Whether sizes and fingerprints of a row and its ``leader`` allow them to be similar."""

    def unlike(bits: str, words: int) -> Column:
        return sum((F.bit_count(F.col(bits)[i].bitwiseXOR(F.col(f"leader.{bits}")[i])) for i in range(words)), F.lit(0))

    # Differences are whole numbers, so half a word more only makes up for rounding.
    return ((F.least("size", "leader.size") >= SIMILARITY * F.greatest("size", "leader.size"))
            & (unlike("bits", 4) <= MOST_BITS)
            & (unlike("odd", BINS // 64) <= DIFFERING * (F.col("size") + F.col("leader.size")) + 0.5))


def bucket_pairs(members: DataFrame, leaders: DataFrame, wanted: Column) -> DataFrame:
    """The ``(piece, row, leader)`` of each bucket that are ``wanted`` and may be similar."""
    return stage(members.join(leaders, "piece").where(wanted & may_be_similar())
                 .select("piece", "row", F.col("leader.row").alias("leader")), "near-pairs")


def first_rows(members: DataFrame, count: int) -> DataFrame:
    """``(piece, leader)``: the first ``count`` rows of each bucket."""
    rank = F.row_number().over(Window.partitionBy("piece").orderBy("row"))
    return (members.withColumn("rank", rank).where(F.col("rank") <= count)
            .select("piece", F.struct("row", "size", "bits", "odd").alias("leader")))


def linked_groups(links: DataFrame) -> DataFrame:
    """``(row, component)`` for all linked rows; ``component`` is the first row of the group."""
    leader = F.col("leader")
    members = links.select(F.col("row").alias("name"), leader.alias("id")).unionAll(
        links.select(leader.alias("name"), leader.alias("id")).distinct())
    return connected_components(members).withColumnRenamed("name", "row")


def similar_groups(sketched: DataFrame) -> DataFrame:
    """``(row, component)`` for all rows with similar ones; ``sketched`` has a row per different text."""
    pieces = sketched.select("row", F.explode("pieces").alias("piece"))
    shared = pieces.groupBy("piece").agg(F.count("*").alias("n")).where("n > 1")
    # Only texts that share a piece take their fingerprints along.
    buckets = stage(pieces.join(shared, "piece", "left_semi").join(sketched.select("row", "size", "bits", "odd"), "row"), "near-buckets")
    texts = stage(sketched.select("row", "words").join(buckets.select("row").distinct(), "row", "left_semi"), "near-texts")
    later = F.col("row") > F.col("leader.row")
    links, left = sketched.sparkSession.createDataFrame([], "row bigint, leader bigint"), buckets
    for count in LEADERS:
        if count == 1:
            leaders = left.groupBy("piece").agg(F.min(F.struct("row", "size", "bits", "odd")).alias("leader"))
        else:
            leaders = first_rows(left, count)
        met = bucket_pairs(left, leaders, later)
        found = stage(similar_pairs(met.select("row", "leader").distinct(), texts), "near-links")
        links = links.unionAll(found)
        # Those that a leader of their bucket matched are done, and so are the leaders, which have met each other.
        matched = met.join(found, ["row", "leader"], "left_semi").select("piece", "row")
        led = leaders.select("piece", F.col("leader.row").alias("row"))
        left = stage(left.join(matched.unionAll(led), ["piece", "row"], "left_anti"), "near-left")

    grouped = stage(buckets.join(linked_groups(links), "row", "left")
                    .withColumn("component", F.coalesce("component", "row")), "near-grouped")
    # The largest group of a bucket needs no comparisons of its own: all others are compared with it.
    largest = (grouped.groupBy("piece", "component").agg(F.count("*").alias("n"))
               .groupBy("piece").agg(F.max_by("component", F.struct("n", "component")).alias("largest"), F.count("*").alias("groups"))
               .where("groups > 1").drop("groups"))
    mixed = stage(grouped.join(largest, "piece"), "near-mixed")
    smaller = mixed.where("component != largest")
    met = bucket_pairs(smaller, first_rows(mixed.where("component = largest"), SCOUTS), F.lit(True))
    found = stage(similar_pairs(met.select("row", "leader").distinct(), texts), "near-links")
    links = links.unionAll(found)
    # One link joins two groups, so their other members need not meet.
    joined = (met.join(found, ["row", "leader"], "left_semi").join(smaller.select("piece", "row", "component", "largest"), ["piece", "row"])
              .select("component", "largest").distinct().withColumn("joined", F.lit(True)))
    smaller = smaller.join(joined, ["component", "largest"], "left")
    others = mixed.select("piece", F.struct("row", "size", "bits", "odd", "component").alias("leader"))
    apart = ((F.col("component") != F.col("leader.component"))
             & F.when(F.col("leader.component") == F.col("largest"), F.col("joined").isNull()).otherwise(later))
    met = bucket_pairs(smaller, others, apart)
    found = stage(similar_pairs(met.select("row", "leader").distinct(), texts), "near-links")
    return linked_groups(links.unionAll(found))


def mark_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with ``group_id`` and ``kept`` for its group of near duplicates.

    Texts are near duplicates if they share 80 % of their words in the same order, directly
    or through others.  ``group_id`` is the doc_id of the one row of the
    group that is ``kept``, the first of the table; a text without duplicates is its own
    group.  Texts without words match only identical ones; null counts as empty.  Columns
    named group_id or kept are replaced, all others stay."""
    docs = docs.drop("group_id", "kept")
    sketched = stage(sketch_documents(docs), "sketches")
    # Equal texts collapse first: one row stands for all copies.
    copies = stage(sketched.groupBy("digest").agg(
        F.min(F.struct("row", "doc.doc_id", "size", "words", "bits", "odd", "pieces")).alias("one")), "different-texts")
    groups = similar_groups(copies.select("one.*"))
    first = copies.select(F.col("one.row").alias("component"), F.col("one.doc_id").alias("group_id"))
    moved = groups.join(first, "component").select(F.col("row").alias("one_row"), "component", "group_id")
    heads = stage(copies.select("digest", F.col("one.row").alias("one_row"), F.col("one.doc_id").alias("own_id"))
                  .join(moved, "one_row", "left")
                  .select("digest", F.coalesce("component", "one_row").alias("head"),
                          F.when(F.col("component").isNull(), F.col("own_id")).otherwise(F.col("group_id")).alias("group_id")), "near-heads")
    return (sketched.select("row", "doc", "digest").join(heads, "digest")
            .select("doc.*", "group_id", (F.col("row") == F.col("head")).alias("kept")))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the group of near duplicates that it belongs to."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return mark_near_duplicates(docs).select("doc_id", "group_id", "kept")
