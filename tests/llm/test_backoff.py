"""Language model scores against a plain model kept in dictionaries."""

from __future__ import annotations

import math
import random
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tessera.llm import backoff
from tests.llm.conftest import SCHEMA


def _words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) + ["</s>"]


class Plain:
    """Katz backoff, one probability at a time."""

    def __init__(self, texts, order):
        self.order, self.counts = order, [Counter() for _ in range(order + 1)]
        for text in texts:
            words = ["<s>", *_words(text)]
            for n in range(1, order + 1):
                self.counts[n].update(tuple(words[i - n + 1 : i + 1]) for i in range(max(1, n - 1), len(words)))
        self.tokens = sum(self.counts[1].values())
        self.histories = [Counter() for _ in range(order + 1)]
        for n in range(1, order + 1):
            for gram, count in self.counts[n].items():
                self.histories[n][gram[:-1]] += count
        self.weights = {}

    def kept(self, n, count):
        tally = Counter(self.counts[n].values())
        rest = 6 * tally[6] / tally[1] if tally[1] else 1
        if count <= 5 and tally[count] and rest < 1:
            share = ((count + 1) * tally[count + 1] / tally[count] / count - rest) / (1 - rest)
            if 0 < share < 1:
                return count * share
        return count - 0.5

    def chance(self, history, word):
        n = len(history) + 1
        count = self.counts[n][(*history, word)]
        if count:
            return self.kept(n, count) / self.histories[n][history]
        if n == 1:
            return 1 - sum(self.kept(1, c) for c in self.counts[1].values()) / self.tokens if self.tokens else 1.0
        return self.weight(history) * self.chance(history[1:], word)

    def weight(self, history):
        if history not in self.weights:
            n = len(history) + 1
            seen = [gram[-1] for gram in self.counts[n] if gram[:-1] == history]
            left = 1 - sum(self.chance(history, w) for w in seen)
            self.weights[history] = left / (1 - sum(self.chance(history[1:], w) for w in seen)) if seen else 1.0
        return self.weights[history]

    def score(self, text):
        words = ["<s>", *_words(text)]
        return sum(math.log10(self.chance(tuple(words[max(0, i - self.order + 1) : i]), words[i])) for i in range(1, len(words)))


def _documents():
    """Made-up sentences in which words depend on the word before."""
    pick = random.Random(3)
    rows = []
    for i in range(150):
        word, words = pick.randrange(12), []
        for _ in range(pick.randrange(0, 25)):
            word = (word * 3 + pick.choice((0, 0, 0, 1, 5))) % 12 if pick.random() < 0.95 else pick.randrange(400)
            words.append(f"{'W' if pick.random() < 0.1 else 'w'}{word}")
        rows.append((i, pick.choice(" \t\n").join(words)))
    return rows + [(i + 500, rows[3][1]) for i in range(9)] + [(700, None), (701, ""), (702, " \n "), (None, "w1 w2"), (None, None), (3, rows[3][1]), (703, "never seen 漢字 🙂")]


@pytest.mark.parametrize("order", [1, 2, 3])
def test_scores_equal_a_plain_model(spark, monkeypatch, order):
    monkeypatch.setattr(backoff, "PART_WORDS", 500)
    rows = _documents()
    learned = [t for i, t in rows if i is not None and i % 4]
    plain = Plain(learned, order)
    vocabulary = [w for (w,) in plain.counts[1]] + ["an unknown word"]
    for history in [(), ("w3",), ("<s>",), ("w5", "w4"), ("w1", "w1"), ("an unknown word",)]:
        if len(history) < order:
            assert abs(sum(plain.chance(history, w) for w in vocabulary) - 1) < 1e-9
    docs = spark.createDataFrame([(i, t, None, None, None, "clash", "clash", 0.5) for i, t in rows], SCHEMA).repartition(4)
    scored, model = backoff.score_texts(docs, F.col("doc_id") % 4 > 0, order)
    assert model.tokens == plain.tokens and model.words == len(plain.counts[1])
    wanted = []
    for i, text in rows:
        counts = [plain.counts[1][(w,)] for w in _words(text)]
        base = sum(math.log10((c + 0.5) / (plain.tokens + 0.5 * (model.words + 1))) for c in counts)
        wanted.append((str(i), i is not None and i % 4 > 0, len(counts), sum(c > 0 for c in counts), base, plain.score(text)))
    got = [(str(r[0]), *r[1:]) for r in scored.collect()]
    for a, b in zip(sorted(got), sorted(wanted), strict=True):
        assert a[:4] == b[:4] and a[4:] == pytest.approx(b[4:], rel=1e-9)


def test_held_out_texts_gain_from_context(spark, tmp_path):
    rows = [(i, t) for i, t in _documents() if i is not None]
    spark.createDataFrame([(i, t, None, None, None, "", "", 0.0) for i, t in rows], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    got = backoff.score_documents(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in got if r.held_out} == {i for i, _ in rows if zlib.crc32(str(i).encode()) % 5 == 1}
    held = [r for r in got if r.held_out]
    assert sum(r.score for r in held) > 0.8 * sum(r.base_score for r in held)


def test_nothing_to_learn_from(spark, no_docs, odd_docs):
    assert backoff.score_texts(no_docs, F.lit(True))[0].count() == 0
    got = backoff.score_texts(odd_docs, F.lit(False))[0].collect()
    assert len(got) == odd_docs.count() and all(r.n_known == 0 and r.score == 0 and r.base_score == 0 for r in got)


def test_arrays_survive_packing():
    import numpy as np

    for values in (np.arange(300, dtype=np.uint64) ** 7, np.empty(0, np.float64), np.array([1.5, -2.0]), np.array([1], np.uint8)):
        assert np.array_equal(backoff.unpack(backoff.pack(values), values.dtype), values)
