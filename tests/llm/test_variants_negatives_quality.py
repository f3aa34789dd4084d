"""Spelling variants, hard negatives and text quality against brute force and held-out labels, on made-up rows."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlens.llm import hard_negatives, quality, spelling_variants


def edits(word: str, alphabet: str) -> set[str]:
    """Every text that one inserted, deleted or replaced letter makes of ``word``."""
    cuts = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    return ({a + b[1:] for a, b in cuts if b} | {a + c + b[1:] for a, b in cuts if b for c in alphabet}
            | {a + c + b for a, b in cuts for c in alphabet}) - {word}


def expected_variants(texts: dict, lose_every: int) -> dict:
    counts = Counter()
    for doc_id, text in texts.items():
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            word = "".join(c.lower() if "A" <= c <= "Z" else c for c in run)
            code = zlib.crc32(f"{doc_id}:{word}".encode())
            if lose_every and code % lose_every == 0:
                word = word[:code % len(word)] + word[code % len(word) + 1:]
            counts[word] += 1
    counts = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    alphabet, rows, form = "".join({c for w in counts for c in w}), {}, {}
    for word, n in counts.items():
        near = sorted(edits(word, alphabet) & counts.keys(), key=lambda w: (-counts[w], w))
        form[word] = near[0] if near and counts[near[0]] >= 5 * n else None
        rows[word] = n, len(near)
    for word in counts:
        root = word
        while form[root]:
            root = form[root]
        rows[word] = (form[word], root, *rows[word], counts.get(form[word]))
    return rows


def made_up_misspellings() -> dict:
    """Texts with words in many spellings, made up for the test; letters beyond A-Z and odd texts included."""
    rng = random.Random(11)
    texts = {0: None, 1: "", 2: "12 漢字 ×", 3: "a" * 300 + " " + "a" * 301, 4: " ".join(["Étérnel"] * 40 + ["étérnel"] * 6)}
    for i in range(5, 12):
        texts[i] = texts[3]
    stems = ["".join(rng.choice("abcdeséü") for _ in range(rng.randint(5, 9))) for _ in range(60)]
    for i in range(12, 40):
        words = []
        for stem in stems:
            words += [stem] * rng.choice([0, 1, 30]) + [stem.capitalize()]
            for _ in range(6):
                place = rng.randrange(len(stem))
                words += [stem[:place] + rng.choice(["", "x", "ab"]) + stem[place + rng.randint(0, 1):]] * 2
        texts[i] = ", ".join(words)
    return texts


@pytest.mark.parametrize("lose_every, cell_size", [(7, 10_000), (0, 40)])
def test_spelling_variants_equal_brute_force(spark, lose_every, cell_size):
    texts = made_up_misspellings()
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in texts.items()], "doc_id long, text string, word string, n int").repartition(3)
    got = {r[0]: tuple(r[1:]) for r in spelling_variants.spelling_variants(docs, lose_every=lose_every, cell_size=cell_size).collect()}
    want = expected_variants(texts, lose_every)
    assert got == want
    assert sum(form is not None for form, *_ in want.values()) > 50


def test_spelling_variants_follow_chains_and_take_empty_tables(spark):
    chain = [("cabined", 2000), ("cabines", 300), ("cabinea", 50), ("cobinea", 9)]  # made up: each a misspelling of the one before
    long = " ".join(["a" * 70_000] * 30 + ["a" * 70_001] * 5)
    docs = spark.createDataFrame([(1, " ".join(w for w, n in chain for _ in range(n))), (2, long)], "doc_id long, text string")
    got = {r.word: (r.form, r.root) for r in spelling_variants.spelling_variants(docs).collect()}
    assert got["a" * 70_001] == ("a" * 70_000, "a" * 70_000)
    assert got["cobinea"] == ("cabinea", "cabined") and got["cabined"] == (None, "cabined")
    assert spelling_variants.spelling_variants(docs.limit(0)).collect() == []


def expected_negatives(rows: list, anchor_every: int) -> set:
    rows = [(i, label, np.floor(256 * np.array(v, float)).astype(int)) for i, v, label in rows
            if None not in (i, v, label) and len(v) == 8 and None not in v and np.isfinite(v).all()]
    out = set()
    for anchor, label, vector in rows:
        if anchor % anchor_every:
            continue
        others = sorted(((-int(vector @ v), i, lab) for i, lab, v in rows if i != anchor))
        for minus, positive, _ in [x for x in others if x[2] == label][:5]:
            fit = [(i, -m) for m, i, lab in others if lab != label and 80 * -minus <= 100 * -m <= 100 * -minus][:5]
            out |= {(anchor, positive, rank, i, -minus, score) for rank, (i, score) in enumerate(fit, 1)}
    return out


def test_hard_negatives_equal_brute_force(spark):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(6, 8))
    rows = [(i, [float(x) for x in centres[rng.integers(6)] + 0.3 * rng.normal(size=8)], int(rng.integers(3))) for i in range(900)]
    rows += [(i, rows[5][1], i % 3) for i in range(900, 1300)]  # many equal vectors: ties go by id
    rows += [(1300, None, 1), (1310, rows[0][1], None), (1320, [float("nan")] + rows[0][1][1:], 1), (1330, [None] * 8, 1),
             (1340, [1.0, 2.0], 1), (1350, [0.0] * 8, 1), (1360, [], 2), (None, rows[0][1], 1), (1370, [-x for x in rows[0][1]], 1)]
    table = spark.createDataFrame([(*r, "x", 2.0) for r in rows], "vec_id long, embedding array<float>, label int, rank string, score double").repartition(4)
    single = [(i, None if v is None else [None if x is None else float(np.float32(x)) for x in v], label) for i, v, label in rows]
    for block in (10_000, 30):
        got = hard_negatives.hard_negatives(table, F.col("vec_id") % 10 == 0, block=block).collect()
        assert len(got) == len(set(got)) > 1000
        assert {tuple(r) for r in got} == expected_negatives(single, 10)
    assert hard_negatives.hard_negatives(table.limit(0), F.col("vec_id") % 10 == 0).collect() == []
    assert hard_negatives.hard_negatives(table.filter("vec_id = 3"), F.col("vec_id") % 10 == 0).collect() == []


def test_score_bounds_hold_for_every_row():
    rng = np.random.default_rng(2)
    anchors, tile = rng.integers(-300, 300, (50, 6)).astype(float), rng.integers(-300, 300, (40, 6)).astype(float) * 0.1 // 1
    axes = hard_negatives.directions(tile, 4)
    measured = [(np.linalg.norm(v, axis=1), hard_negatives.angles_to(v, np.linalg.norm(v, axis=1), axes)) for v in (anchors, tile)]
    least, most = hard_negatives.score_bounds(*measured[0], *measured[1])
    scores = anchors @ tile.T
    assert (least[:, None] <= scores).all() and (scores <= most[:, None]).all()


def made_up_prose(rng: random.Random, good: bool) -> str:
    """Sentences, or clutter as found on bad pages; made up for the test."""
    words = ["".join(rng.choice("aeinorst") for _ in range(rng.randint(2, 9))) for _ in range(rng.randint(30, 200))]
    if good:
        return ". ".join(" ".join(words[i:i + 9]).capitalize() for i in range(0, len(words), 9)) + "."
    return rng.choice([" | ".join(words), "!! ".join(words).upper(), " ".join(words[:5] * 20), "$$$ ".join(words)])


def test_quality_on_held_out_documents(spark):
    rng = random.Random(8)
    rows = [(i, made_up_prose(rng, i % 4 > 0), int(i % 4 > 0)) for i in range(600)]
    odd = [(1000, None, None), (1001, "", 1), (1002, "word " * 300_000, None), (None, rows[0][1], 1)]
    docs = spark.createDataFrame([(i, t, "x", 0.5) for i, t, _ in rows + odd], "doc_id long, text string, label string, score double").repartition(3)
    labels = spark.createDataFrame([(i, q, 7) for i, _, q in rows + odd if i is None or i < 400 or i > 999], "doc_id long, quality int, text int")
    model = quality.fit_quality(docs, labels)
    score = {r.doc_id: r.score for r in quality.score_quality(docs, model).collect()}
    assert len(score) == len(rows + odd) and all(0 <= s <= 1 for s in score.values())
    assert np.mean([(score[i] >= 0.5) == q for i, _, q in rows[400:]]) > 0.97
    assert score[1000] == score[1001]


def test_quality_without_two_classes(spark):
    docs = spark.createDataFrame([(1, "one text"), (2, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1)], "doc_id long, quality int")
    for given, good in ((labels, True), (labels.withColumn("quality", F.lit(0)), False)):
        scores = [r.score for r in quality.score_quality(docs, quality.fit_quality(docs, given)).collect()]
        assert len(set(scores)) == 1 and (scores[0] > 0.5) == good
    unlabelled = quality.fit_quality(docs, labels.limit(0))
    assert {r.score for r in quality.score_quality(docs, unlabelled).collect()} == {0.5}
    assert quality.score_quality(docs.limit(0), unlabelled).collect() == []
