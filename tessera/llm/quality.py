"""Quality selection by importance resampling.

Two generative models, one of texts judged good and one of all raw texts, are
bags of hashed word n-grams.  The ratio of a document's probabilities under
them is its importance weight: how much oftener a corpus like the good texts
would hold it.  Adding Gumbel noise to the log weights and keeping the top k
draws k documents without replacement in proportion to their weights.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.numbering import number_rows
from tessera.llm.common import documents, slices, staged
from tessera.llm.shingles import mix64, word_hashes
from tessera.tables import read_table

BUCKETS = 1 << 14
GOOD_TEXTS = 200_000


def ngram_buckets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the words and word pairs of a batch, and the text each belongs to."""
    words, starts = word_hashes(texts)
    text = np.repeat(np.arange(len(texts)), np.diff(starts))
    pairs = mix64(words[:-1] + np.uint64(1)) + words[1:]
    inside = text[:-1] == text[1:]
    grams = np.concatenate([mix64(words), mix64(pairs[inside])])
    return (grams % np.uint64(BUCKETS)).astype(np.int64), np.concatenate([text, text[:-1][inside]])


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per bucket and task: occurrences in all texts and in the good ones."""
    totals = np.zeros((2, BUCKETS), np.int64)
    for batch in slices(batches):
        buckets, text = ngram_buckets(batch.column("text"))
        good = batch.column("good").to_numpy(zero_copy_only=False).astype(bool)
        totals[0] += np.bincount(buckets, minlength=BUCKETS)
        totals[1] += np.bincount(buckets[good[text]], minlength=BUCKETS)
    used = np.flatnonzero(totals[0])
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(totals[0, used]), pa.array(totals[1, used])], ["bucket", "n_raw", "n_good"])


def log_ratios(docs: DataFrame, good: DataFrame) -> np.ndarray:
    """log p(bucket | good texts) - log p(bucket | all texts).

    Every text counts for the second.  The first is fitted to about
    ``GOOD_TEXTS`` of the good documents at most, chosen by a hash of their ids,
    so that their ids can go to the texts and no text moves.
    """
    share = int(min(1.0, GOOD_TEXTS / max(1, good.count())) * 2**30)
    chosen = good.where(F.pmod(F.xxhash64("doc_id"), F.lit(2**30)) < share).select("doc_id", F.lit(True).alias("good"))
    marked = docs.join(F.broadcast(chosen), "doc_id", "left").select(F.coalesce("text", F.lit("")).alias("text"), F.coalesce("good", F.lit(False)).alias("good"))
    summed = marked.mapInArrow(_counts, "bucket bigint, n_raw bigint, n_good bigint").groupBy("bucket").agg(F.sum("n_raw"), F.sum("n_good"))
    counts = np.ones((2, BUCKETS))
    for bucket, raw, chosen in summed.collect():  # at most BUCKETS rows
        counts[:, bucket] += raw, chosen
    shares = np.log(counts / counts.sum(axis=1, keepdims=True))
    return shares[1] - shares[0]


def resample(docs: DataFrame, good: DataFrame, share: float) -> DataFrame:
    """Draw ``share`` of the rows of ``docs`` to resemble the documents named by ``good`` (doc_id).

    ``docs`` needs ``doc_id`` and ``text``.  Returns ``doc_id``, ``log_weight``
    (per document), ``rank`` and ``kept`` (whether the row is drawn).  The noise
    depends on the doc_id and text alone, so reruns agree.  Null and empty texts have
    weight 1, repeated rows compete each for themselves, and an empty table gives an empty
    result.  Without good texts all weights are nearly equal.
    """
    good = good.where("doc_id IS NOT NULL").select("doc_id").distinct()
    ratios = docs.sparkSession.sparkContext.broadcast(log_ratios(docs, good))

    def weigh(texts: pa.Array) -> pa.Array:
        out = [np.empty(0)]
        for part in slices([pa.RecordBatch.from_arrays([texts], ["text"])]):
            buckets, text = ngram_buckets(part.column("text"))
            out.append(np.bincount(text, ratios.value[buckets], part.num_rows))
        return pa.array(np.concatenate(out), pa.float64())

    text = F.coalesce("text", F.lit(""))
    even = (F.pmod(F.xxhash64("doc_id", text), F.lit(2**40)) + 0.5) / 2**40
    weighed = docs.select("doc_id", F.arrow_udf(weigh, "double")(text).alias("log_weight"), even.alias("even"))
    weighed = staged(weighed.withColumn("key", F.col("log_weight") - F.log(-F.log("even"))), "weights")
    ranked = number_rows(weighed, [F.desc("key"), F.col("doc_id")], "rank")
    return ranked.select("doc_id", "log_weight", "rank", (F.col("rank") <= F.lit(round(share * weighed.count()))).alias("kept"))


def select_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Resample ``documents`` towards those labelled good, as many as the labels' share of good ones."""
    labels = read_table(spark, folder, "labels", ["doc_id", "quality"]).where("quality IS NOT NULL")
    share = labels.agg(F.avg((F.col("quality") > 0).cast("int"))).first()[0] or 0.0
    return resample(documents(spark, folder, "doc_id", "text"), labels.where("quality > 0"), share)
