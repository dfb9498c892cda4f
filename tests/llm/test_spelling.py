"""Spelling variants against a comparison of all words."""

import random
from collections import Counter

from reelhouse.llm.spelling import ends, first_steps, sorted_by_key, spelling_variants, trie_edges
from reelhouse.llm.staging import stage


def one_edit_apart(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[same + (len(a) >= len(b)):] == b[same + (len(b) >= len(a)):]


def variants_by_comparison(counts):
    words = {w: n for w, n in counts.items() if len(w) >= 7 and n >= 2}
    near = {w: [x for x in words if one_edit_apart(w, x)] for w in words}
    best = {w: min(found, key=lambda x: (-words[x], x)) for w, found in near.items() if found}
    form = {w: b for w, b in best.items() if words[b] >= 10 * words[w]}
    result = set()
    for w, n in words.items():
        root = w
        while root in form:
            root = form[root]
        result.add((w, form.get(w), root, n, len(near[w]), words.get(form.get(w))))
    return result


def test_variants_equal_those_of_comparing_all_words(spark):
    rng = random.Random(3)
    letters = "abcé"
    counts = Counter()
    for _ in range(40):  # made-up words and misspellings of them, each rarer than the last
        word, n = "".join(rng.choice(letters) for _ in range(rng.choice([7, 8, 9, 12, 30]))), rng.choice([2, 30, 400])
        counts[word] += n
        for _ in range(6):
            i = rng.randrange(len(word) + 1)
            word = rng.choice([word[:i] + word[i + 1:], word[:i] + rng.choice(letters) + word[i:],
                               word[:i] + rng.choice(letters) + word[i + 1:]])
            n = max(1, n // 12)
            counts[word] += n
    long = "abcdefgh" * 400
    counts[long] += 40
    counts[long[:3000] + "z" + long[3000:]] += 3
    texts = [(" ".join([word] * n), 1) for word, n in counts.items()]
    found = {tuple(r) for r in spelling_variants(spark.createDataFrame(texts, "text string, word int")).collect()}
    assert found == variants_by_comparison(counts)


def test_words_are_latin_letters_with_only_ascii_lowered(spark):
    rows = [("Überall ÜBERALL überall2überall",), (None,), ("",), ("kurz kurz Straße-Straßenbahn Straßenbahn",)]
    found = spelling_variants(spark.createDataFrame(rows, "text string"))
    assert {(r["word"], r["n"], r["n_near"]) for r in found.collect()} == {("überall", 2, 1), ("straßenbahn", 2, 0)} | {
        (w, n, 1) for w, n in [("Überall", 2)]}


def test_no_words(spark):
    assert spelling_variants(spark.createDataFrame([], "text string")).count() == 0


def test_walks_are_never_gathered_in_the_driver(spark):
    """The files of a few words are small, but their walks are not: the join sorts them."""
    words = stage(spark.createDataFrame([(1, "beispiel"), (2, "beispeil")], "id bigint, word string"), "words")
    edges = stage(trie_edges(words), "trie-edges")
    for joined in (first_steps(words, edges), edges.join(sorted_by_key(ends(words)), "node")):
        joined.createOrReplaceTempView("joined_walks")
        plan = spark.sql("EXPLAIN FORMATTED SELECT * FROM joined_walks").first()[0]
        assert "SortMergeJoin" in plan and "Broadcast" not in plan
