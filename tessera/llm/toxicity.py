"""Toxicity by multiple-instance learning.

Only whole documents are labelled, but what makes one toxic is a sentence or
two.  So each sentence gets a probability of its own, and a document is toxic
when at least one sentence is (noisy-or):

    p(document) = 1 - (1 - rest) * product over its sentences of (1 - p(sentence)).

A sentence without any known feature has probability 0, so length alone never
makes a document toxic.  What no feature explains is one constant per
document, the rest.

Training fits the sentence model through that product from document labels
alone.  A sentence is described by its words and their beginnings, which carry
over to inflected forms.  The trained model scores every document and points
at the sentences that are to blame.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.common import documents, slices, staged
from tessera.tables import read_table

SAMPLE_PER_LABEL = 4000
MOST_FEATURES = 2000
LEAST_EVIDENCE = 18.0
BEGINNINGS = (4, 5, 6)
_EDGES = r"^[^\pL\pN]+|[^\pL\pN]+$"
_BREAK = "\x1e"


@dataclass(frozen=True)
class ToxicityModel:
    """Weights of words (``=word``) and word beginnings, the bias of a sentence that has any, and the rest."""

    weights: dict[str, float]
    bias: float
    rest: float


def _tokens(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """All white-space separated pieces of a batch, lower case, and each text's first one (plus the end)."""
    lines = pc.replace_substring(pc.utf8_lower(texts), "\n", f" {_BREAK} ")
    lists = pc.ascii_split_whitespace(lines)
    return lists.flatten().dictionary_encode(), lists.offsets.to_numpy().astype(np.int64) - lists.offsets[0].as_py()


def _features(tokens: pa.Array) -> list[pa.Array]:
    """The features of each distinct token: the whole word and its beginnings (null where too short)."""
    words = pc.replace_substring_regex(tokens, _EDGES, "")
    length = pc.utf8_length(words)
    whole = pc.if_else(pc.greater(length, 0), pc.binary_join_element_wise("=", words, ""), None)
    return [whole, *(pc.if_else(pc.greater_equal(length, n), pc.utf8_slice_codeunits(words, 0, n), None) for n in BEGINNINGS)]


def _sentences(coded: pa.DictionaryArray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First token of every sentence of a batch, and each text's first sentence (plus the end)."""
    ends = pc.match_substring_regex(coded.dictionary, rf"[.!?][^\pL\pN]*$|^{_BREAK}$").to_numpy(zero_copy_only=False)
    after = np.flatnonzero(ends[coded.indices.to_numpy()]) + 1
    firsts = np.union1d(after, starts)
    firsts = firsts[firsts < starts[-1]]
    return firsts, np.searchsorted(firsts, starts)


def sentence_chances(texts: pa.Array, model: ToxicityModel) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Probability of every sentence of a batch, its first token, and each text's first sentence (plus the end)."""
    coded, starts = _tokens(texts)
    names, weights = pa.array(model.weights.keys(), pa.string()), np.array([*model.weights.values(), 0.0])
    value, known = np.zeros(len(coded.dictionary)), np.zeros(len(coded.dictionary), bool)
    for feature in _features(coded.dictionary):
        ids = pc.fill_null(pc.index_in(feature, names), len(names)).to_numpy()
        value += weights[ids]
        known |= ids < len(names)
    firsts, bounds = _sentences(coded, starts)
    if not len(firsts):
        return np.empty(0), firsts, bounds
    codes = coded.indices.to_numpy()
    logit = model.bias + np.add.reduceat(value[codes], firsts)
    chances = 1 / (1 + np.exp(-np.clip(logit, -50, 50)))
    return np.where(np.logical_or.reduceat(known[codes], firsts), chances, 0.0), firsts, bounds


def document_chances(chances: np.ndarray, bounds: np.ndarray, rest: float) -> np.ndarray:
    """Noisy-or of each document's sentences and the rest; 0 for a document without sentences."""
    none = np.concatenate([[0.0], np.cumsum(np.log1p(-np.clip(chances, 0, 1 - 1e-12)))])
    unexplained = np.where(np.diff(bounds) > 0, math.log1p(-rest), 0.0)
    return np.clip(-np.expm1(none[bounds[1:]] - none[bounds[:-1]] + unexplained), 0.0, 1.0)


def _evidence(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(feature, toxic and clean documents that hold it), summed within each batch."""
    for batch in slices(batches):
        coded, starts = _tokens(batch.column("text"))
        texts = np.repeat(np.arange(batch.num_rows), np.diff(starts))
        toxic = batch.column("toxic").to_numpy(zero_copy_only=False).astype(bool)
        for feature in _features(coded.dictionary):
            names = feature.dictionary_encode()
            ids = pc.fill_null(names.indices, -1).to_numpy()[coded.indices.to_numpy()]
            held = np.unique(np.stack([ids, texts])[:, ids >= 0], axis=1)
            counts = [np.bincount(held[0, toxic[held[1]] == kind], minlength=len(names.dictionary)) for kind in (True, False)]
            yield pa.RecordBatch.from_arrays([names.dictionary, *(pa.array(c, pa.int64()) for c in counts)], ["feature", "toxic", "clean"])


def _instances(names: list[str]):
    """Each document's sentences as lists of the chosen features, and how many sentences it has."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chosen = pa.array(names, pa.string())
        for batch in slices(batches):
            coded, starts = _tokens(batch.column("text"))
            firsts, bounds = _sentences(coded, starts)
            codes, out = coded.indices.to_numpy(), []
            for feature in _features(coded.dictionary):
                ids = pc.fill_null(pc.index_in(feature, chosen), -1).to_numpy()[codes]
                at = np.flatnonzero(ids >= 0)
                out.append(np.stack([np.searchsorted(firsts, at, "right") - 1, ids[at]]))
            sentence, feature = np.concatenate(out, axis=1)
            text = np.searchsorted(bounds, sentence, "right") - 1
            rows = [[] for _ in range(batch.num_rows)]
            for t, s, f in zip(text.tolist(), sentence.tolist(), feature.tolist(), strict=True):
                rows[t].append({"sentence": s, "feature": f})
            kind = pa.list_(pa.struct([("sentence", pa.int64()), ("feature", pa.int64())]))
            yield pa.RecordBatch.from_arrays(
                [batch.column("toxic"), pa.array(np.diff(bounds), pa.int64()), pa.array(rows, kind)], ["toxic", "sentences", "hits"]
            )

    return run


def fit_noisy_or(examples: list, names: list[str], weight: tuple[float, float], steps: int = 400) -> ToxicityModel:
    """Maximise the document likelihood by gradient ascent (Adam) with a small L2 penalty.

    ``examples`` holds (toxic, number of sentences, hits) per document and
    ``weight`` the weight of clean and toxic ones.  Sentences without a chosen
    feature add nothing; the rest counts once for every document with sentences.
    """
    label = np.array([e[0] for e in examples], float)
    importance = np.where(label > 0, weight[1], weight[0]) / len(examples)
    hits = np.array([(d, h[0], h[1]) for d, e in enumerate(examples) for h in e[2]], np.int64).reshape(-1, 3)
    found, row = np.unique(hits[:, :2], axis=0, return_inverse=True)
    row, doc = row.ravel(), found[:, 0]
    filled = np.array([e[1] > 0 for e in examples], float)
    value = np.append(np.zeros(len(names)), [-6.0, -6.0])
    speed, force = np.zeros_like(value), np.zeros_like(value)
    for step in range(1, steps + 1):
        chance = 1 / (1 + np.exp(-(value[-2] + np.bincount(row, value[hits[:, 2]], len(found)))))
        rest = 1 / (1 + math.exp(-value[-1]))
        none = np.bincount(doc, np.log1p(-np.minimum(chance, 1 - 1e-12)), len(label)) + filled * math.log1p(-rest)
        some = np.maximum(-np.expm1(none), 1e-12)
        pull = importance * np.where(label > 0, (1 - some) / some, -1.0)  # d likelihood / d(-none)
        slope = np.append(np.bincount(hits[:, 2], (pull[doc] * chance)[row], len(names)), [pull[doc] @ chance, pull @ filled * rest])
        slope[:-2] -= 1e-5 * value[:-2]
        speed, force = 0.9 * speed + 0.1 * slope, 0.99 * force + 0.01 * slope**2
        value += 0.1 * (speed / (1 - 0.9**step)) / (np.sqrt(force / (1 - 0.99**step)) + 1e-10)
    return ToxicityModel({n: float(v) for n, v in zip(names, value[:-2], strict=True)}, float(value[-2]), 1 / (1 + math.exp(-value[-1])))


def train(docs: DataFrame, labels: DataFrame, per_label: int = SAMPLE_PER_LABEL) -> ToxicityModel:
    """Fit the sentence model to ``labels`` (doc_id, toxic) on a bounded sample.

    The sample holds the ``per_label`` toxic and as many clean documents whose
    hashed ids come first.  Rows without id or label are ignored; a document
    labelled more than once is toxic if any label says so.  Without toxic or
    without clean examples the model gives every document the same low score.
    """
    labels = labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").groupBy("doc_id").agg((F.max("toxic") > 0).alias("toxic"))
    order = [F.xxhash64("doc_id"), F.col("doc_id")]
    chosen = labels.where("toxic").orderBy(*order).limit(per_label).union(labels.where("NOT toxic").orderBy(*order).limit(per_label))
    texts = docs.where("text IS NOT NULL").select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic")
    texts = staged(texts, "toxicity-sample")
    numbers = {r["toxic"]: r["count"] for r in texts.groupBy("toxic").count().collect()}
    everywhere = {r["toxic"]: r["count"] for r in labels.groupBy("toxic").count().collect()}
    if len(numbers) < 2:
        return ToxicityModel({}, -12.0, 0.0)
    share = numbers[True] / (numbers[True] + numbers[False])
    seen = texts.mapInArrow(_evidence, "feature string, toxic bigint, clean bigint").groupBy("feature").agg(F.sum("toxic").alias("t"), F.sum("clean").alias("c"))
    part = F.col("t") / (F.col("t") + F.col("c"))
    gain = 2 * (F.when(F.col("t") > 0, F.col("t") * F.log(part / share)).otherwise(0.0) + F.when(F.col("c") > 0, F.col("c") * F.log((1 - part) / (1 - share))).otherwise(0.0))
    names = [r[0] for r in seen.select("feature", gain.alias("gain"), part.alias("part")).where((F.col("gain") >= LEAST_EVIDENCE) & (F.col("part") > share)).orderBy(F.desc("gain"), "feature").limit(MOST_FEATURES).collect()]
    examples = texts.mapInArrow(_instances(names), "toxic boolean, sentences bigint, hits array<struct<sentence: bigint, feature: bigint>>").collect()
    weight = tuple(everywhere[kind] / numbers[kind] / sum(everywhere.values()) * len(examples) for kind in (False, True))
    return fit_noisy_or(examples, names, weight)


def scorer(model: ToxicityModel) -> Callable[[Column], Column]:
    """A function of a text column that gives ``score`` and ``worst_sentence`` as a struct.

    ``worst_sentence`` is the place (from 0) of the likeliest sentence, null
    where none reaches 0.5.  Null and empty texts have no sentences and score 0.
    """

    @F.arrow_udf("struct<score: double, worst_sentence: bigint>")
    def run(texts: pa.Array) -> pa.Array:
        out = [(np.empty(0), np.empty(0, object))]
        for part in slices([pa.RecordBatch.from_arrays([pc.fill_null(texts, "")], ["text"])]):
            chances, _, bounds = sentence_chances(part.column("text"), model)
            edges = zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)
            worst = [int(np.argmax(chances[a:b])) if b > a and chances[a:b].max() >= 0.5 else None for a, b in edges]
            out.append((document_chances(chances, bounds, model.rest), np.array(worst, object)))
        scores, worst = (np.concatenate(c) for c in zip(*out, strict=True))
        return pa.StructArray.from_arrays([pa.array(scores, pa.float64()), pa.array(worst, pa.int64())], ["score", "worst_sentence"])

    return run


def held_out(doc_id: Column) -> Column:
    """A fixed fifth of all ids, never used for training."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def train_on(spark: SparkSession, folder: str) -> ToxicityModel:
    """A model from the labelled ``documents`` outside the held-out fifth."""
    labels = read_table(spark, folder, "labels", ["doc_id", "toxic"]).where(~held_out(F.col("doc_id")))
    return train(documents(spark, folder, "doc_id", "text"), labels)


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of all ``documents``: doc_id, held_out, score, predicted (0 or 1) and worst_sentence."""
    docs = documents(spark, folder, "doc_id", "text").withColumn("found", scorer(train_on(spark, folder))(F.col("text")))
    # the null id of a damaged row is outside every fold
    return docs.select(
        "doc_id",
        F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"),
        "found.score",
        (F.col("found.score") >= 0.5).cast("int").alias("predicted"),
        "found.worst_sentence",
    )


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """The rows of ``docs`` whose text scores below 0.5, with their columns as they were."""
    return docs.where(scorer(model)(F.col("text"))["score"] < 0.5)
