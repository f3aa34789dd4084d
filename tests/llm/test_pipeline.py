"""The whole pipeline on made-up documents: what each stage is there to remove goes, everything else is packed."""

from __future__ import annotations

import random
from collections import Counter

import corpus_pipeline
from ledgerlens.llm import toxicity


def prose(rng: random.Random, words: int) -> list[str]:
    return ["".join(rng.choice("aeiounrst") for _ in range(rng.randint(3, 9))) for _ in range(words)]


def test_pipeline_keeps_clean_documents_whole(spark, tmp_path):
    rng = random.Random(21)
    texts, labels, gone = {}, [], set()
    for i in range(400):
        words = prose(rng, 80)
        toxic = i % 10 == 0
        if toxic:  # made-up slurs
            for _ in range(12):
                words[rng.randrange(80)] = rng.choice(["vilekron", "scumbrax", "filthorn"])
            gone.add(i)
        texts[i] = " ".join(words)
        labels.append((i, int(toxic), 1))
    passage = " ".join(prose(rng, 30))
    texts[500] = texts[1] + "  "  # equal but for blanks, and longer: it stays and document 1 goes
    gone.add(1)
    near = texts[2].split()
    near[40] = "changed"
    texts[501] = " ".join(near + prose(rng, 3))
    gone.add(501)
    texts[502] = f"{' '.join(prose(rng, 40))} {passage} {' '.join(prose(rng, 40))}"
    gone.add(502)
    texts |= {503: None, 504: "short"}
    columns = "doc_id long, text string, lang string, source string, n_chars long"
    tables = {"documents": ([(i, t, "en", "s", len(t or "")) for i, t in texts.items()], columns),
              "labels": (labels, "doc_id long, toxic int, quality int"), "benchmark": ([(1, passage)], "item_id long, text string")}
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).repartition(3).write.parquet(f"{tmp_path}/{name}.parquet")

    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {p.doc_id for p in pieces} == texts.keys() - gone
    placed = Counter()
    for p in pieces:
        placed[p.doc_id] += p.length
    assert all(placed[p.doc_id] == p.doc_tokens for p in pieces)
    room = Counter()
    for p in pieces:
        room[p.sequence_id] += p.length
    assert max(room.values()) <= 1024


def test_equal_texts_with_different_labels_give_one_model(spark):
    rng = random.Random(5)
    rows = [(i, " ".join(prose(rng, 20) + ["vilekron"] * (i % 4 == 0)), int(i % 4 == 0)) for i in range(200)]  # a made-up slur
    rows += [(1000 + i, text, 1 - toxic) for i, text, toxic in rows[:40]]
    models = []
    for order in (rows, rows[::-1]):
        docs = spark.createDataFrame([r[:2] for r in order], "doc_id long, text string").repartition(5)
        models.append(toxicity.fit_severity(docs, spark.createDataFrame([(r[0], r[2]) for r in order], "doc_id long, toxic int")))
    assert models[0].weights.keys() == models[1].weights.keys()
    assert toxicity.score_severity(docs.limit(0), models[0]).count() == 0
