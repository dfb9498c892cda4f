"""Functions that run inside tasks, against direct computation."""

from __future__ import annotations

import os
import random
import re
from difflib import SequenceMatcher

import numpy as np
import pyarrow as pa
import pytest

from reelhouse.llm import html_text, mixing, near_dedup, packing, quality, sharding, toxicity
from reelhouse.llm.token_files import pack_ids, unpack_ids
from reelhouse.llm.tokenizing import TextEncoder
from reelhouse.llm.words import Words, plain_words

# Texts made up for these tests: white space of all kinds, joined marks, special-token strings.
ODD = ["", None, "a  b", " x", "x  ", "a\n  x", "　 日本 語", "a ́b", "<|endoftext|> hi", "a\x00 b", "don't stop.", "A.B,c!"]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_pieces_encode_like_whole_texts(name):
    draw = random.Random(1)
    texts = ODD + ["".join(draw.choice(" \n\t ab.,é1́'s\x1cΣ") for _ in range(draw.randrange(30))) for _ in range(2000)]
    encoder = TextEncoder(os.path.join(os.environ["TOKENIZER_DIR"], name))
    ids, counts = encoder.encode(pa.array(texts))
    whole = encoder.tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)
    assert [x.tolist() for x in np.split(ids, np.cumsum(counts)[:-1])] == [x.ids for x in whole]


@pytest.mark.parametrize("top", [1, 300, 70_000, 20_000_000])
def test_ids_survive_their_file_format(top):
    ids = np.random.default_rng(0).integers(0, top, 10_001).astype(np.uint32)
    assert (unpack_ids(*pack_ids(ids), len(ids)) == ids).all()


def test_documents_are_cut_without_gaps():
    for tokens in [1, 255, 256, 2047, 2048, 5000]:
        assert sum(packing.piece_lengths(tokens)) == tokens
    placed = packing.pack_leftovers([700, 700, 700, 48, 1])
    assert len({s for s, _ in placed}) == 2 and len(set(placed)) == 5


@pytest.mark.parametrize("sources", [3, 8, 20])
def test_no_source_is_ever_a_document_away_from_its_share(spark, sources):
    draw = np.random.default_rng(sources)
    counts = {f"s{i}": int(n) for i, n in enumerate(300 + 900 * draw.pareto(1, sources))}
    weights = {s: n ** mixing.DAMPING for s, n in counts.items()}
    phases = mixing.mixing_phases(counts, weights)
    rows = sorted((r["position"], r["of"], r["number"]) for r in mixing.scheduled_places(spark, phases).collect())
    assert [r[0] for r in rows] == list(range(sum(counts.values())))
    order = np.array([r[1] for r in rows])
    places, total = np.arange(1, phases[0]["length"] + 1), sum(weights.values())
    assert len(places) > mixing.STRETCH
    for source, n in counts.items():
        assert [r[2] for r in rows if r[1] == source] == list(range(n))
        held = np.cumsum(order[:len(places)] == source)  # until the first source runs out
        assert np.abs(held - places * weights[source] / total).max() < 1


def test_a_schedule_may_begin_anywhere():
    weights = mixing.whole_weights([5.0, 3.0, 1.0, 0.011, 2 ** 0.5])
    lags = mixing.lags_at(0, weights)
    for place in range(5000):
        if place % 97 == 0:
            assert (mixing.lags_at(place, weights) == lags).all()
        lags = mixing.next_place(lags, weights)
        assert np.abs(lags).max() < weights.sum()


def test_matrix_rows_add_up_to_the_plan():
    rows, sizes = np.array([5, 0, 17, 3]), np.array([9, 8, 8])
    matrix = np.array([sharding.matrix_row(rows, sizes, i, seed=3) for i in range(4)])
    assert (matrix.sum(1) == rows).all() and (matrix.sum(0) == sizes).all()
    rng = np.random.default_rng(0)
    large = [sharding.draw(rng, 10**9, 3 * 10**9, 10**6) for _ in range(200)]  # beyond numpy's own range
    assert abs(np.mean(large) - 250_000) < 200 and 300 < np.std(large) < 600


def test_alignment_counts_common_words_in_order():
    draw = random.Random(2)
    for _ in range(100):
        a = draw.sample(range(1000), 60)
        b = list(a)
        for _ in range(draw.randrange(8)):
            b[draw.randrange(len(b))] = 1000 + draw.randrange(10**6)
        same = sum(m.size for m in SequenceMatcher(None, a, b, False).get_matching_blocks())
        expected = same / (120 - same)
        got = near_dedup.similarity(np.array(a, np.uint64), np.array(b, np.uint64))
        assert got == pytest.approx(expected) or (got < 0.8 and expected < 0.8)
    assert near_dedup.similarity(np.arange(10), np.arange(10)[::-1]) < 0.8


def test_main_text_leaves_out_everything_around_it():
    page = ("<html><head><title>T</title><style>p{}</style></head><body><nav><ul><li><a href='/'>Home</a></ul></nav>"
            "<div class='ad'>Buy now</div><article><h1>News &amp; more</h1><p>One <b>bold</b>\n word.<br><p>Two words.</p>"
            "<aside>See also</aside></article><section class='comments'><p>First!</p></section><footer>&copy; us</footer>")
    scores = html_text.fit_scores([page] * 3)
    assert html_text.main_text(page, scores) == "News & more\nOne bold word.\nTwo words."
    assert html_text.main_text(page.replace("article", "div"), scores) == "News & more\nOne bold word.\nTwo words."
    assert html_text.main_text(None, scores) == html_text.main_text("", {}) == html_text.main_text("<p", {}) == ""


@pytest.mark.parametrize("wrapper", ["<body class='no-sidebar'>{}</body>", "<body><div class='has-comments'>{}</div></body>",
                                     "<body><form action='/'>{}</form></body>"])
@pytest.mark.parametrize("mark", ["article", "main", "div"])
def test_main_text_is_found_inside_any_wrapper(wrapper, mark):
    page = ("<html><head><title>T</title></head>" + wrapper.format(
        f"<nav><a href='/'>Home</a></nav><{mark}><h1>News</h1><p>One long paragraph of text.</p><p>And more.</p></{mark}>"
        "<div class='comments'><p>First!</p></div><footer>us</footer>") + "</html>")
    scores = html_text.fit_scores([page.replace(f"{mark}>", "article>")] * 3)
    assert html_text.main_text(page, scores) == "News\nOne long paragraph of text.\nAnd more."


BOXES = ["<div class='share'><a href='/x'>Share this with all of your friends</a></div>", "<aside><p>See also this other story of the day</p></aside>",
         "<div class='advert'><p>Buy the best shoes of the whole year</p></div>"]


@pytest.mark.parametrize("box", BOXES)
def test_boxes_inside_the_article_change_nothing(box):
    parts = ["<header class='entry-header'><h1>News</h1></header>", "<p>Short.</p>", "<p>One long paragraph of text.</p>", "<p>And more.</p>"]
    page = "<body><nav><a href='/'>Home</a></nav><header><h1>The Daily</h1></header><article>{}</article><footer>us</footer></body>"
    scores = html_text.fit_scores([page.format("".join(parts))] * 3)
    for place in range(len(parts) + 1):
        text = html_text.main_text(page.format("".join([*parts[:place], box, *parts[place:]])), scores)
        assert text == "News\nShort.\nOne long paragraph of text.\nAnd more."


def test_the_scan_finds_the_best_of_all_regions():
    draw = random.Random(7)
    for _ in range(40):  # made-up pages of single-word blocks, with a score for each kind of block
        kinds = [draw.choice(["p", "li", "td", "h2"]) for _ in range(12)]
        page = "".join(f"<{k}>w{i}</{k}>" for i, k in enumerate(kinds))
        scores = {f"in {k}": draw.uniform(-3, 3) for k in ("p", "li", "td", "h2")} | {f"<{s}{k}>": -0.1 for k in ("p", "li", "td", "h2") for s in ("", "/")}
        value = [scores[f"in {k}"] for k in kinds]
        totals = {(i, j): sum(value[i:j]) - 0.2 * (j - i - 1) for i in range(12) for j in range(i + 1, 13)}
        best = max(totals, key=totals.get)
        expected = [f"w{i}" for i in range(*best)] if totals[best] > 0 else []
        assert html_text.main_text(page, scores).split() == expected


def test_words_end_at_every_white_space():
    texts = ["a “b” – c’s\u00a0d\u2003 e ", "", " ქართული ენა აქ", "አማርኛ ቋንቋ", "日本 go。ไทย", "\u3000x\u3000", "y é\n z"]
    words = Words(pa.array(texts))
    plain = plain_words(words.coded.dictionary).take(words.coded.indices).to_pylist()
    found = [[w for w in plain[i:j] if w] for i, j in zip(words.first[:-1], words.first[1:])]
    assert found == [["a", "b", "c’s", "d", "e"], [], ["ქართული", "ენა", "აქ"], ["አማርኛ", "ቋንቋ"], [*"日本", "go", *"ไทย"], ["x"], ["y", "é", "z"]]
    assert "".join(words.coded.to_pylist()) == "".join(texts)


@pytest.mark.parametrize("letters,space", [("აბგდევზ", " "), ("አበገደሀለ", " "), ("ကခဂဃငစ", ""), ("កខគឃងច", ""), ("一二三四五六", "")])
def test_near_copies_are_similar_in_any_script(letters, space):
    draw = random.Random(4)
    words = ["".join(draw.choices(letters, k=5)) for _ in range(100)]  # made-up words
    a, b = near_dedup.word_values(pa.array([space.join(words), space.join(words[:-3])]))
    assert len(a) > 90 and near_dedup.similarity(a, b) > 0.9
    quoted = " ".join(f'"{w}"' if i % 5 == 0 else w for i, w in enumerate(words))
    a, b = near_dedup.word_values(pa.array([quoted, re.sub(r'"(\w+)"', r"“\1”", quoted)]))
    assert near_dedup.similarity(a, b) == 1


def test_toxic_sentences_are_found_from_document_labels():
    # Sentences made up for this test; "vile" marks the toxic ones.
    draw = random.Random(3)
    words = [f"w{i}" for i in range(200)]
    texts, labels = [], []
    for i in range(400):
        sentences = [" ".join(draw.choices(words, k=8)) for _ in range(6)]
        labels.append(i % 4 == 0)
        if labels[-1]:
            sentences[draw.randrange(6)] += " vile"
        texts.append(". ".join(sentences) + ".")
    model = toxicity.fit_toxicity(pa.array(texts), np.array(labels), np.ones(400))
    _, odds = model.sentences(toxicity.Words(pa.array(["w1 w2 w3. You vile w4. w5 w6."])))
    assert (odds > 0).tolist() == [False, True, False]


def test_statistics_of_odd_texts_are_finite():
    stats = quality.text_statistics(pa.array(ODD + ["word " * 100_000]))
    assert np.isfinite(stats).all() and not stats[:2].any()
    assert quality.isotonic(np.array([1, 0, 2.0]), np.array([1, 1, 2.0])).tolist() == [0.5, 0.5, 1.0]
