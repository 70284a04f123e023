"""Toxicity, quality, mixing and packing.  The insults are made up for the tests."""

from __future__ import annotations

import itertools
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import functions as F

from tessera.llm.mixing import fly, land, mix, mix_shares
from tessera.llm.packing import best_boundaries, pack
from tessera.llm.quality import resample
from tessera.llm.token_counts import read_model
from tessera.llm.toxicity import drop_toxic, scorer, train
from tests.llm.conftest import SCHEMA, prose


def _labelled(spark):
    pick, rows, labels = random.Random(1), [], []
    for i in range(600):
        sentences = [prose(1000 * i + k, 8) for k in range(pick.randint(1, 12))]
        if i % 4 == 0:
            sentences.insert(pick.randrange(len(sentences) + 1), f"you {pick.choice(['zorkface', 'zorkhead', 'blimpo'])} there")
        rows.append((i, ". ".join(sentences) + ".", "en", "a", 1, "", "", 0.0))
        labels.append((i, int(i % 4 == 0)))
    return spark.createDataFrame(rows, SCHEMA), spark.createDataFrame(labels, "doc_id bigint, toxic int")


def test_toxicity_learns_sentences_from_document_labels(spark, odd_docs, odd_rows):
    docs, labels = _labelled(spark)
    model = train(docs, labels.where("doc_id < 400"))
    scored = docs.where("doc_id >= 400").select("doc_id", "text", scorer(model)("text").alias("s")).collect()
    right = [(r.s.score >= 0.5) == (r.doc_id % 4 == 0) for r in scored]
    assert sum(right) >= 0.97 * len(right)
    for r in scored:
        if r.s.score >= 0.5 and r.doc_id % 4 == 0:
            assert "you" in r.text.split(".")[r.s.worst_sentence]
    clean = drop_toxic(odd_docs, model)
    assert clean.columns == odd_docs.columns and clean.count() == len(odd_rows)


def test_length_alone_is_not_toxic(spark):
    docs, labels = _labelled(spark)
    # a few toxic documents without any toxic word
    model = train(docs, labels.withColumn("toxic", F.when(F.col("doc_id") % 40 == 1, 1).otherwise(F.col("toxic"))))
    texts = [prose(7, 8) + ".", " ".join(f"{prose(k % 500, 8)}." for k in range(100_000))]
    long = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id int, text string")
    short, long = (r.score for r in long.select("doc_id", scorer(model)("text")["score"].alias("score")).orderBy("doc_id").collect())
    assert 0 < short == long < 0.5


def test_toxicity_without_examples(no_docs, odd_docs, odd_rows, spark):
    labels = spark.createDataFrame([], "doc_id bigint, toxic int")
    assert drop_toxic(odd_docs, train(no_docs, labels)).count() == len(odd_rows)


def test_quality_draws_what_resembles_the_good_texts(spark, odd_docs, odd_rows, no_docs):
    rows = [(i, prose(i, 80) if i % 3 else "$$$ " * 60 + prose(i, 20), "en", "a", 1, "", "", 0.0) for i in range(300)]
    good = spark.createDataFrame([(i,) for i in range(100) if i % 3], "doc_id bigint")
    got = resample(spark.createDataFrame(rows, SCHEMA), good, 2 / 3).collect()
    assert len(got) == 300 and sum(r.kept for r in got) == 200
    assert sum(r.kept and r.doc_id % 3 > 0 for r in got) >= 195
    assert resample(odd_docs, good, 1.0).where("kept").count() == len(odd_rows)
    assert resample(no_docs, good, 0.5).count() == 0


def test_quality_weights_equal_plain_counts(spark):
    from tessera.llm import quality

    rows = [(i, prose(i % 40, 12)) for i in range(60)] + [(60, None), (None, "lost id")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(3)
    got = quality.log_ratios(docs, spark.createDataFrame([(i,) for i in range(0, 60, 4)], "doc_id bigint"))
    raw, good = np.ones(quality.BUCKETS), np.ones(quality.BUCKETS)
    for doc_id, text in rows:
        buckets, _ = quality.ngram_buckets(pa.array([text or ""]))
        np.add.at(raw, buckets, 1)
        if doc_id is not None and doc_id < 60 and doc_id % 4 == 0:
            np.add.at(good, buckets, 1)
    assert np.allclose(got, np.log(good / good.sum()) - np.log(raw / raw.sum()))


def test_cube_steps_keep_both_totals():
    rng = np.random.default_rng(2)
    size, chance = rng.integers(1, 500, 1000).astype(float), rng.random(1000)
    moved = fly(chance, size)
    assert ((moved > 0) & (moved < 1)).sum() <= 2
    assert np.isclose(moved.sum(), chance.sum()) and np.isclose(moved @ size, chance @ size)
    landed = land(moved, size)
    assert set(landed) <= {0.0, 1.0} and abs(landed @ size - chance @ size) <= 5


def test_mix_meets_targets(spark, odd_docs, odd_rows, no_docs, monkeypatch):
    sizes = {"a": 400, "b": 100, "c": 30, None: 50}
    rows = [(i, prose(i, 5 + i % 40), "en", s, 1, "", "", 0.0) for i, s in enumerate(itertools.chain(*([s] * n for s, n in sizes.items())))]
    docs = spark.createDataFrame(rows, SCHEMA)
    monkeypatch.setattr("tessera.llm.mixing.BLOCK_ROWS", 60)  # several blocks and rounds
    got = mix_shares(docs).collect()
    source = {r[0]: r[3] for r in rows}
    words = {s: sum(r.size for r in got if source[r.doc_id] == s) for s in sizes}
    total, weights, level, capped = sum(words.values()), dict(zip(("a", "b", "c", None), (5, 2, 1, 5), strict=True)), 0.0, set()
    while True:
        level = (total - sum(3 * words[s] for s in capped)) / sum(w for s, w in weights.items() if s not in capped)
        over = {s for s in sizes if s not in capped and weights[s] * level > 3 * words[s]}
        if not over:
            break
        capped |= over
    for s in sizes:
        target = 3 * words[s] if s in capped else weights[s] * level
        mine = [r for r in got if source[r.doc_id] == s]
        assert all(np.isclose(r.target, target) and r.taken <= 3 * r.size for r in mine)
        assert abs(sum(r.taken for r in mine) - target) < 44  # less than the longest document
    assert sorted(map(tuple, mix_shares(docs).collect())) == sorted(map(tuple, got))
    assert mix_shares(odd_docs).count() == len(odd_rows) and mix(odd_docs).columns == odd_docs.columns
    assert mix_shares(no_docs).count() == 0 and mix(no_docs).count() == 0


def test_boundaries_waste_the_least():
    lengths, counts = np.array([1, 2, 5, 9, 10, 17, 30]), np.array([5, 1, 8, 2, 4, 1, 3])

    def padded(bounds):
        return sum(n * min(b for b in bounds if b >= length) for length, n in zip(lengths, counts, strict=True))

    best = min(padded((*pick, 30)) for pick in itertools.combinations(lengths[:-1].tolist(), 2))
    assert padded(best_boundaries(lengths, counts, 3)) == best
    assert best_boundaries(lengths, counts, 50) == lengths.tolist()


def test_packing_places_every_token_once(spark, odd_docs, odd_rows, no_docs):
    library = sentencepiece.SentencePieceProcessor(model_proto=read_model())
    unbroken = "漢字かな" * 200  # one word, many tokens
    rows = [*odd_rows, (50, unbroken, "ja", "a", 1, "clash", "clash", 0.5)]
    got = pack(odd_docs.union(spark.createDataFrame(rows[-1:], SCHEMA)), context=100, buckets=4, budget=1000).collect()
    pieces = Counter((r.doc_id, r.piece, r.start, r.length) for r in got)
    wanted = Counter()
    for doc_id, text, *_ in rows:
        tokens = len(library.encode(text or ""))
        wanted.update((doc_id, k, 100 * k, min(100, tokens - 100 * k)) for k in range(max(1, -(-tokens // 100))))
    assert pieces == wanted and pieces[50, 1, 100, 100] == 1
    assert all(r.length <= r.bucket or r.length == r.bucket == 0 for r in got)
    assert len({(r.bucket, r.batch, r.slot) for r in got}) == len(got)
    assert all(r.bucket * (r.slot + 1) <= 1000 for r in got)
    assert pack(no_docs).count() == 0
