"""Operators on small tables with nulls, repeated rows and clashing column names."""

from __future__ import annotations

import os
import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from reelhouse.llm import near_dedup, packing, quality, token_files, toxicity
from reelhouse.llm.exact_dedup import lower_ascii, mark_equal_texts
from reelhouse.llm.mixing import mix_sources
from reelhouse.llm.near_dedup import mark_near_duplicates, similarity, word_values
from reelhouse.llm.neighbours import nearest_neighbours
from reelhouse.llm.sharding import shuffle_into_shards
from reelhouse.sources.tables import read_table

LONG = " ".join(f"word{i}" for i in range(400))
# Documents made up for these tests.
ROWS = [(1, "Same TEXT é", "a"), (2, "same text é", "a"), (3, "same text É", None), (4, None, "b"), (5, "", "b"),
        (6, LONG, "a"), (6, LONG, "a"), (7, LONG.replace("word200", "other"), "a"), (8, LONG + " end", ""), (9, LONG[:1500], "b"),
        (None, "no id", "c")]


@pytest.fixture(scope="module")
def docs(spark):
    rows = spark.createDataFrame(ROWS, "doc_id bigint, text string, source string")
    return rows.select("*", F.lit(0).alias("row"), F.lit("x").alias("kept"), F.lit(1).alias("group")).repartition(3)


def test_equal_texts_keep_their_largest_id(docs):
    groups = defaultdict(list)
    for doc_id, text, _ in ROWS:
        groups["".join(c.lower() if c.isascii() else c for c in text or "")].append(doc_id)
    marked = mark_equal_texts(docs).withColumn("plain", lower_ascii(F.col("text"))).collect()
    assert len(marked) == len(ROWS)
    for row in marked:
        ids = groups[row["plain"]]
        assert (row["keep_id"], row["group_size"]) == (max(ids) if ids != [None] else None, len(ids))
    assert Counter(r["plain"] for r in marked if r["kept"]) == dict.fromkeys(groups, 1)
    assert mark_equal_texts(docs.limit(0)).count() == 0


def test_near_duplicates_form_one_group(docs):
    marked = mark_near_duplicates(docs).select("doc_id", "group_id", "kept", "text").collect()
    long = [r for r in marked if r["doc_id"] in (6, 7, 8)]
    assert len({r["group_id"] for r in long}) == 1 and sum(r["kept"] for r in long) == 1
    nine = next(r for r in marked if r["doc_id"] == 9)  # a third of the long text is no near duplicate
    assert nine["kept"] and nine["group_id"] == 9
    assert len(marked) == len(ROWS)


def test_variants_of_a_text_group_as_if_all_were_compared(spark):
    draw = random.Random(3)
    texts = []
    for _ in range(150):  # made-up variants of one text: few are similar to all others
        words = [f"word{i}" for i in range(150)]
        for _ in range(draw.choice([2, 5, 8, 11, 40])):
            words[draw.randrange(150)] = f"other{draw.random()}"
        texts.append(" ".join(words))
    found = word_values(pa.array(texts))
    head = list(range(len(texts)))
    for i, j in combinations(range(len(texts)), 2):
        if head[i] != head[j] and similarity(found[i], found[j]) >= 0.8:
            old, new = max(head[i], head[j]), min(head[i], head[j])
            head = [new if h == old else h for h in head]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").coalesce(1)
    marked = mark_near_duplicates(table).collect()
    assert 1 < len(set(head)) < 100
    assert {r["doc_id"]: r["group_id"] for r in marked} == dict(enumerate(head))


def test_one_link_to_a_large_group_spares_its_other_members(spark, monkeypatch):
    draw, texts = random.Random(3), []
    for i in range(600):  # made-up variants of one text; every tenth is similar to few others
        words = [f"word{n}" for n in range(100)]
        for place in draw.sample(range(100), 8 if i % 10 == 9 else 2 if i % 10 == 4 and i > 40 else 5):
            words[place] = f"other{i}x{place}"
        texts.append(" ".join(words))
    compared, bucket_pairs = [], near_dedup.bucket_pairs

    def counted(*args):
        pairs = bucket_pairs(*args)
        compared.append(pairs.count())
        return pairs

    monkeypatch.setattr(near_dedup, "bucket_pairs", counted)
    marked = mark_near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").coalesce(1)).collect()
    assert len(marked) == 600 and {r["group_id"] for r in marked} == {0}
    assert compared[-1] < len(texts)  # after the first members of the group


def test_changed_words_leave_a_text_in_its_group(spark):
    draw, texts = random.Random(6), []
    for i in range(60):  # made-up texts, each with a copy of which up to six words are replaced
        words = [f"word{draw.randrange(5000)}" for _ in range(100)]
        texts.append(" ".join(words))
        for place in draw.sample(range(100), i % 6 + 1):
            words[place] = f"other{place}"
        texts.append(" ".join(words))
    marked = mark_near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").coalesce(1)).collect()
    groups = {r["doc_id"]: r["group_id"] for r in marked}
    assert all(groups[i] == i for i in range(0, 120, 2)) and sum(groups[i] == i - 1 for i in range(1, 120, 2)) >= 57


def test_short_texts_match_copies_without_a_word(spark):
    texts = []
    for n in range(5, 10):  # as many shingles, of made-up words
        words = [f"word{n}x{i}" for i in range(n + 4)]
        texts += [" ".join(words), " ".join(words[:-1] if n % 2 else words[1:])]
    marked = mark_near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").coalesce(1)).collect()
    assert {r["doc_id"]: r["group_id"] for r in marked} == {i: i // 2 * 2 for i in range(len(texts))}


def test_mixing_and_sharding_keep_every_row(docs):
    mixed = mix_sources(docs, {"a": 2.0, "b": 1.0, "": 1.0, "c": 1.0}).collect()
    assert sorted(r["position"] for r in mixed) == list(range(len(ROWS)))
    shards = shuffle_into_shards(docs, shards=4).collect()
    assert Counter(r["doc_id"] for r in shards) == Counter(r[0] for r in ROWS)
    sizes = Counter(r["shard"] for r in shards)
    assert sorted(sizes.values()) == [2, 3, 3, 3]
    assert {(r["shard"], r["slot"]) for r in shards} == {(s, i) for s, n in sizes.items() for i in range(n)}
    with pytest.raises(ValueError):
        mix_sources(docs, {"a": 1.0})


def test_tokens_survive_files_and_packing(spark, docs, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    expected = Counter((i, tuple(tokenizer.encode(t or "").ids + [0])) for i, t, _ in ROWS)
    token_files.write_token_file(docs, str(tmp_path / "tokens"), path, end_id=0)
    read = token_files.read_token_file(spark, str(tmp_path / "tokens")).orderBy("start").collect()
    assert Counter((r["doc_id"], tuple(np.frombuffer(r["ids"], "<u4").tolist())) for r in read) == expected
    assert [r["start"] for r in read] == [0, *np.cumsum([r["n_tokens"] for r in read])[:-1].tolist()]
    placed = packing.place_pieces(packing.token_pieces(docs, path, end_id=0))
    sequences = {r["sequence_id"]: np.frombuffer(r["ids"], "<u4") for r in packing.packed_sequences(placed).collect()}
    assert sum(map(len, sequences.values())) == sum(len(ids) for _, ids in expected.elements())
    for r in placed.collect():
        assert sequences[r["sequence_id"]][r["offset"]:r["offset"] + r["length"]].tobytes() == r["ids"]


def test_sequences_follow_the_order_of_documents(spark):
    # Made-up texts of very different lengths, stored in another order than their positions.
    rows = [(i, "word " * (3000 if i % 2 else 300), i) for i in range(60)]
    random.Random(5).shuffle(rows)
    table = spark.createDataFrame(rows, "doc_id bigint, text string, position bigint").repartition(4)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    placed = packing.place_pieces(packing.token_pieces(table, path, end_id=0)).collect()
    first = {}
    for r in placed:
        first[r["sequence_id"]] = min(first.get(r["sequence_id"], (60, 0)), (r["doc_id"], r["start"]))
    assert sorted(first) == list(range(len(first)))
    assert [first[s] for s in sorted(first)] == sorted(first.values())


def test_neighbours_match_an_exhaustive_search(spark):
    rng = np.random.default_rng(0)
    vectors = np.concatenate([rng.normal(size=(20, 16)).repeat(20, axis=0) + 0.3 * rng.normal(size=(400, 16))])
    vectors[40:80] = vectors[40]  # copies
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(1000, None), (1001, [0.0] * 16), (1002, [float("nan")] * 16), (1003, [None] * 16), (1004, [1.0])]
    table = spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<float>")
    found = nearest_neighbours(table, table.where("vec_id % 20 = 0"), 5).collect()
    exact = vectors.astype(np.float32).astype(float)
    hits = 0
    for query in range(0, 400, 20):
        scores = exact @ exact[query]
        best = [i for i in np.lexsort((np.arange(400), -scores.round(9))) if i != query][:5]
        got = [r["vec_id"] for r in sorted((r for r in found if r["query_id"] == query), key=lambda r: r["rank"])]
        hits += len(set(best) & set(got))
    assert len(found) == 100 and hits >= 90


def test_classifiers_hold_on_documents_they_have_not_seen(spark, mid_dir):
    documents, labels = read_table(spark, mid_dir, "documents"), read_table(spark, mid_dir, "labels")
    scored = quality.score_quality(documents, labels).join(labels, "doc_id").where("held_out")
    assert scored.agg(F.avg((F.col("predicted") == F.col("quality")).cast("int"))).first()[0] > 0.95
    model = toxicity.fit_toxicity(*toxicity.labelled_sample(documents, labels))
    toxic = toxicity.score_toxicity(documents, model).join(labels, "doc_id").where(quality.held_out())
    right = (F.col("score") >= 0.3).cast("int") == F.col("toxic")
    assert toxic.agg(F.avg(right.cast("int"))).first()[0] > 0.9
