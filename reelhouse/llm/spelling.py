"""Grouping words with their spelling variants by walking a trie that is kept as a table.

The trie of all words is a table of edges (node, letter, child).  A walk is a row: a word, a
position in it, and a node.  Joined with the edges level by level, all words walk at once.
Each takes one wrong letter or one letter too many on its way; walks that come to the end of
another word have found a neighbour.

Two words that differ by one edit share the half before it or the half after it.  So every
word walks through the trie of words and through that of reversed words, and strays only in
the second half: there the trie has few branches.  Missing letters need no walks of their
own, since the other word then has one too many.

An edge also says which endings may follow it, as a set of 64 signs, so that walks end
where the rest of their word does not exist.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm.staging import stage
from reelhouse.llm.tokenizing import slices, text_bytes
from reelhouse.sources.tables import read_table

#: Shorter and rarer words take no part.
LEAST_LETTERS, LEAST_COUNT = 7, 2
#: A word is a variant of a neighbour that is so many times as frequent.
MORE_FREQUENT = 10
#: Letters that a walk takes one by one after its edit; the few that get so far take the rest in one step.
STEPS = 8
#: So many walks at most are sent to all edges; more are sorted by node, as the edges are.
FEW_WALKS = 100_000
#: Endings are marked by 64 characters from this one on.
FIRST_MARK = 48

#: Nodes are numbered by their letters: a polynomial modulo a prime, from one root for each direction.
_PRIME, _BASE, _ROOTS = (1 << 61) - 1, 0x1F3D5B79A8C6E4D3 % ((1 << 61) - 1), (1, 2)


def letter_runs(texts: pa.Array) -> pa.Array:
    """The longest runs of the letters A-Z, a-z and U+00C0 to U+00FF of all texts, with A-Z in lower case."""
    data, offsets = text_bytes(texts)
    upper = (data >= 65) & (data <= 90)
    lead = data == 0xC3  # first byte of the two that make up each letter above U+00BF
    letter = upper | (data >= 97) & (data <= 122) | lead
    letter[1:] |= lead[:-1]
    begins = letter.copy()
    begins[1:] &= ~letter[:-1]
    starts = offsets[:-1][offsets[:-1] < len(data)]
    begins[starts] = letter[starts]
    bounds = np.append(np.flatnonzero(begins[letter]), letter.sum())
    return pa.Array.from_buffers(pa.large_string(), len(bounds) - 1,
                                 [None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer((data + 32 * upper.astype(np.uint8))[letter])])


def word_counts(docs: DataFrame) -> DataFrame:
    """``(word, n)``: how often each long enough word occurs in the texts; rare ones are left out."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in slices(batch.column("text")):
                counted = pc.value_counts(letter_runs(batch.column("text")[start:stop]))
                words = counted.field("values")
                long = pc.greater_equal(pc.utf8_length(words), LEAST_LETTERS)
                yield pa.RecordBatch.from_arrays([words.filter(long).cast(pa.string()), counted.field("counts").filter(long)], ["word", "n"])

    return (docs.select("text").mapInArrow(count, "word string, n bigint")
            .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= LEAST_COUNT))


def paths(word: str) -> Iterator[tuple[int, str, list[int], list[int]]]:
    """For both directions: where the word may stray first, its letters, the nodes on its way, and the sign of its ending from each."""
    for root, letters, first in zip(_ROOTS, (word, word[::-1]), (len(word) // 2, len(word) - len(word) // 2)):
        nodes, signs = [root], [0]
        codes = list(map(ord, letters))
        for code in codes:
            nodes.append((nodes[-1] * _BASE + code) % _PRIME)
        for code in reversed(codes):
            signs.append((37 * signs[-1] + code) % 64)
        yield first, letters, nodes, signs[::-1]


def trie_edges(words: DataFrame) -> DataFrame:
    """``(node, letter, child, signs)``: the tries of all words and of all reversed words, from where words may stray.

    ``signs`` has the bits of all endings that follow the child."""

    def edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        least = LEAST_LETTERS // 2
        for batch in batches:
            found: dict[tuple[int, str, int], int] = {}
            for word in batch.column("word").to_pylist():
                for _, letters, nodes, signs in paths(word):
                    for edge, sign in zip(zip(nodes[least:], letters[least:], nodes[least + 1:]), signs[least + 1:]):
                        found[edge] = found.get(edge, 0) | 1 << sign
            columns = list(zip(*found)) or [()] * 3
            yield pa.RecordBatch.from_arrays([pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.string()), pa.array(columns[2], pa.int64()),
                                              pa.array(found.values(), pa.uint64()).view(pa.int64())], ["node", "letter", "child", "signs"])

    return (words.select("word").mapInArrow(edges, "node bigint, letter string, child bigint, signs bigint")
            .groupBy("node", "letter", "child").agg(F.bit_or("signs").alias("signs")))


WALK = "id bigint, node bigint, letter string, ahead string, marks string, tail bigint, power bigint"


def walks(words: DataFrame) -> DataFrame:
    """Every word at every node where it may stray.

    ``letter`` is the letter that comes next, ``ahead`` those after it, ``STEPS`` at most;
    ``tail`` and ``power`` lead over all letters after these at once.  ``marks`` has a
    character for the ending from each of these letters on, and for what follows them."""

    def start(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                rows = []
                part = batch.slice(at, 1000)
                for number, word in zip(part.column("id").to_pylist(), part.column("word").to_pylist()):
                    for first, letters, nodes, signs in paths(word):
                        marks = "".join([chr(FIRST_MARK + sign) for sign in signs])
                        for i in range(first, len(letters) + 1):
                            after = min(i + 1 + STEPS, len(letters))
                            power = pow(_BASE, len(letters) - after, _PRIME) if after < len(letters) else 1
                            tail = (nodes[-1] - nodes[after] * power) % _PRIME if after < len(letters) else 0
                            rows.append((number, nodes[i], letters[i:i + 1], letters[i + 1:after], marks[i:after + 1], tail, power))
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    names = [field.split()[0] for field in WALK.split(", ")]
    types = [pa.string() if field.endswith("string") else pa.int64() for field in WALK.split(", ")]
    return words.select("id", "word").mapInArrow(start, WALK)


def may_end(marks: str) -> Column:
    """Whether an ending with the first of ``marks`` may follow the edge."""
    return F.expr(f"shiftright(signs, ascii({marks}) - {FIRST_MARK}) & 1 = 1")


def taken_at_once(states: DataFrame) -> DataFrame:
    """``states`` at the node to which all letters after ``ahead`` lead."""

    def leap(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            node, tail, power = (batch.column(name).to_pylist() for name in ("node", "tail", "power"))
            ends = [(n * p + t) % _PRIME for n, t, p in zip(node, tail, power)]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(ends, pa.int64())], ["id", "node"])

    return states.mapInArrow(leap, "id bigint, node bigint")


def ends(words: DataFrame) -> DataFrame:
    """``(near, node)``: the two nodes at which each word ends."""

    def last(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes = []
            for word in batch.column("word").to_pylist():
                for node, letters in zip(_ROOTS, (word, word[::-1])):
                    for letter in letters:
                        node = (node * _BASE + ord(letter)) % _PRIME
                    nodes.append(node)
            yield pa.RecordBatch.from_arrays([pa.array(np.repeat(batch.column("id").to_numpy(), 2)), pa.array(nodes, pa.int64())], ["near", "node"])

    return words.select("id", "word").mapInArrow(last, "near bigint, node bigint")


def sorted_by_key(table: DataFrame) -> DataFrame:
    """``table`` for a join that shuffles and sorts both sides.

    Left to itself, Spark goes by the size of compressed files and overlooks that a word has
    many walks: it would gather hundreds of megabytes in the driver and send them to all executors."""
    return table.hint("merge")


def first_steps(words: DataFrame, edges: DataFrame) -> DataFrame:
    """The walks of all words with every edge that leads away from the word."""
    return walks(words).join(sorted_by_key(edges.withColumnRenamed("letter", "taken")), "node").where("taken != letter")


def one_edit_pairs(words: DataFrame) -> DataFrame:
    """``(id, near)`` for all ``words (id, word)`` that may differ by one inserted, deleted or replaced letter, in both orders.

    Nodes with the same number by accident give pairs that differ by more."""
    edges = stage(trie_edges(words), "trie-edges")
    strayed = first_steps(words, edges)
    # The letter taken comes before the word's next one, or stands for it.
    before, instead = may_end("marks"), may_end("substring(marks, 2)") & (F.col("letter") != "")
    ways = F.explode(F.array_compact(F.array(
        F.when(before, F.struct(F.concat("letter", "ahead").alias("left"), F.expr("substring(marks, 2)").alias("marks"))),
        F.when(instead, F.struct(F.col("ahead").alias("left"), F.expr("substring(marks, 3)").alias("marks"))))))
    moving = strayed.where(before | instead).select("id", F.col("child").alias("node"), ways.alias("way"), "tail", "power")
    moving, arrived = stage(moving.select("id", "node", "way.left", "way.marks", "tail", "power"), "walks"), []
    while True:
        arrived.append(moving.where("left = ''").select("id", "node", "tail", "power"))
        moving = moving.where("left != ''")
        left = moving.count()
        if not left:
            break
        ahead = moving.withColumn("letter", F.substring("left", 1, 1))
        steps = (F.broadcast(ahead) if left <= FEW_WALKS else sorted_by_key(ahead)).join(edges, ["node", "letter"]).where(may_end("marks"))
        moving = stage(steps.select("id", F.col("child").alias("node"), F.expr("substring(left, 2)").alias("left"),
                                    F.expr("substring(marks, 2)").alias("marks"), "tail", "power"), "walks")
    met = taken_at_once(reduce(DataFrame.unionAll, arrived)).join(sorted_by_key(ends(words)), "node").where("id != near")
    return stage(met.select("id", "near").unionAll(met.select("near", "id")).distinct(), "one-edit-pairs")


def last_forms(forms: DataFrame) -> DataFrame:
    """``(id, root)``: where each word of ``forms (id, form)`` leads, form after form.

    Each round doubles the steps taken.  Frequencies grow tenfold with each step, so there are few."""
    found = stage(forms.select("id", F.col("form").alias("root")), "roots")
    while True:
        onward = found.select(F.col("id").alias("root"), F.col("root").alias("next"))
        moved = stage(found.join(sorted_by_key(onward), "root", "left").select("id", F.coalesce("next", "root").alias("root"), "next"), "roots")
        found = moved.select("id", "root")
        if moved.where("next is not null").isEmpty():
            return found


def spelling_variants(docs: DataFrame) -> DataFrame:
    """``(word, form, root, n, n_near, form_n)`` for every word of the texts of at least seven letters that occurs twice.

    ``n_near`` words differ from it by one letter.  Its ``form`` is the most frequent of
    them, the first in code-point order among equals, if it is at least ten times as
    frequent as the word; ``root`` is where forms lead in the end, the word itself if it has
    none.  Words are runs of Latin letters with A-Z in lower case.  Null and empty texts
    have no words; repeated rows count each time.  Columns other than text are ignored."""
    words = stage(stage(word_counts(docs), "word-counts").withColumn("id", F.monotonically_increasing_id()), "words")
    near = words.select(F.col("id").alias("near"), F.col("word").alias("near_word"), F.col("n").alias("near_n"))
    pairs = (one_edit_pairs(words).join(sorted_by_key(words.select("id", "word")), "id").join(sorted_by_key(near), "near")
             .where(F.levenshtein("word", "near_word", 1) == 1))
    best = pairs.groupBy("id").agg(F.count("*").alias("n_near"),
                                   F.min(F.struct((-F.col("near_n")).alias("less"), "near_word", "near")).alias("best"))
    frequent = -F.col("best.less") >= MORE_FREQUENT * F.col("n")
    judged = stage(words.join(best, "id", "left").select(
        "id", "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(frequent, F.col("best.near")).alias("form"),
        F.when(frequent, F.col("best.near_word")).alias("form_word"), F.when(frequent, -F.col("best.less")).alias("form_n")), "forms")
    root_words = words.select(F.col("id").alias("root"), F.col("word").alias("root_word"))
    roots = last_forms(judged.where("form is not null")).join(sorted_by_key(root_words), "root").select("id", "root_word")
    return (judged.join(sorted_by_key(roots), "id", "left")
            .select("word", F.col("form_word").alias("form"), F.coalesce("root_word", "word").alias("root"), "n", "n_near", "form_n"))


def document_spelling(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The spelling variants in the documents."""
    return spelling_variants(read_table(spark, tables_dir, "documents"))
