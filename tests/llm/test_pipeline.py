"""The pipeline from raw documents to packed sequences, on a small table made up for the test."""

import os
import random
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline


def test_good_documents_are_packed_once(spark, tmp_path):
    draw = random.Random(8)

    def text(words, vocabulary):
        return " ".join(draw.choice(vocabulary) for _ in range(words)) + "."

    prose = [f"{a}{b}" for a in ("ka", "lo", "mi", "ter", "san") for b in ("ra", "den", "vo", "lis", "po", "mar")]
    junk = ["$$$", "%%%", "###", "1234", "!!!"]
    good = {i: text(draw.choice([30, 100, 2500 if i % 9 == 0 else 60]), [*prose, f"name{i}"]) for i in range(120)}
    rows = [(i, t, "src%d" % (i % 3), 1) for i, t in good.items()]
    rows += [(1000 + i, text(40, junk), None if i % 2 else "src0", 0) for i in range(80)]
    rows += [(2000 + i, good[i], "src1", 1) for i in range(10)]  # exact copies
    rows += [(3000 + i, good[i].replace(" ", " extra ", 1), "src2", 1) for i in range(10)]  # near copies
    rows += [(4000, None, "src0", 0), (4001, "", "src0", 0)]
    folder = str(tmp_path)
    spark.createDataFrame([(i, t, "en", s, len(t or "")) for i, t, s, _ in rows],
                          "doc_id bigint, text string, lang string, source string, n_chars bigint").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, q, 0) for i, _, _, q in rows], "doc_id bigint, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")

    pieces = corpus_pipeline.run(spark, folder).collect()
    kept = defaultdict(list)
    sequences = defaultdict(list)
    for r in pieces:
        kept[r["doc_id"]].append((r["start"], bytes(r["ids"])))
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    assert {i % 1000 for i in kept} == set(good) and len(kept) == len(good)  # one of each group of copies
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    texts = {i: t for i, t, _, _ in rows}
    for i, parts in kept.items():
        ids = np.frombuffer(b"".join(ids for _, ids in sorted(parts)), "<u4").tolist()
        assert ids == tokenizer.encode(texts[i], add_special_tokens=False).ids + [1]
    assert sorted(sequences) == list(range(len(sequences)))
    for parts in sequences.values():
        ends = np.cumsum([length for _, length in sorted(parts)])
        assert [offset for offset, _ in sorted(parts)] == [0, *ends[:-1]] and ends[-1] <= 2048
    assert sum(length for parts in sequences.values() for _, length in parts) > 0.8 * 2048 * (len(sequences) - 1)
