"""Packing documents into batches of similar length.

All lengths are exact token counts.  The tokens of a text longer than the
context are cut into pieces of at most that many; nothing is dropped.  One global histogram of piece lengths then gives the
bucket boundaries that waste the fewest padding positions, found by dynamic
programming.  Inside each bucket, pieces in a reproducible random order fill
batches whose padded size stays within the token budget.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.numbering import number_rows
from tessera.llm.common import documents, staged
from tessera.llm.token_counts import read_model

CONTEXT = 4096
BUCKETS = 16
BATCH_BUDGET = 65_536


@lru_cache(maxsize=2)
def _tokenizer(model: bytes) -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(model_proto=model)


def token_sizes(docs: DataFrame, model: bytes) -> DataFrame:
    """``doc_id`` and ``n_tokens`` of every row of ``docs``; whole texts need no prefix counts."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("bigint")
    def count(texts: pa.Array) -> pa.Array:
        encode = _tokenizer(shared.value).encode
        return pa.array([len(encode(text.as_py() or "")) for text in texts], pa.int64())

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), count(F.col("text")).alias("n_tokens"))


def best_boundaries(lengths: np.ndarray, counts: np.ndarray, buckets: int) -> list[int]:
    """Upper bucket bounds, all of them occurring lengths, with the least total padding.

    ``lengths`` are distinct and rising.  cost[k][j] is the least padded total
    of the first j lengths in k buckets; the last bucket pads to length j.
    """
    n, below = len(lengths), np.concatenate([[0], np.cumsum(counts)]).astype(np.float64)
    cost = np.full(n + 1, np.inf)
    cost[0] = 0.0
    cuts = []
    for _ in range(min(buckets, n)):
        after, cut = cost.copy(), np.full(n + 1, -1)
        for j in range(1, n + 1):
            total = cost[:j] + (below[j] - below[:j]) * float(lengths[j - 1])
            i = int(np.argmin(total))
            if total[i] < after[j]:
                after[j], cut[j] = total[i], i
        cost = after
        cuts.append(cut)
    bounds, j = [], n
    for cut in reversed(cuts):
        if j and cut[j] >= 0:
            bounds.append(int(lengths[j - 1]))
            j = int(cut[j])
    return bounds[::-1]


def pack(docs: DataFrame, context: int = CONTEXT, buckets: int = BUCKETS, budget: int = BATCH_BUDGET, model: bytes | None = None) -> DataFrame:
    """One row per piece of a document, with its place in a batch.

    ``docs`` needs ``doc_id`` (whole number) and ``text``; other columns are ignored.
    ``model`` is a tokenizer model, by default that of ``read_model``.
    Returns ``doc_id``, ``piece`` (from 0), ``start`` and ``length`` (its place
    among the tokens of the whole text), ``bucket`` (the length its batch is
    padded to), ``batch`` (number within the bucket) and ``slot`` (row of the
    batch).  Null and empty texts are one piece of length 0 in bucket 0.  Repeated rows are packed as
    often as they occur; an empty table gives an empty result.
    """
    if budget < context:
        raise ValueError("the batch budget must hold at least one full context")
    sizes = token_sizes(docs, model or read_model())
    last = F.greatest(F.ceil(F.col("n_tokens") / context) - 1, F.lit(0))
    pieces = sizes.withColumn("piece", F.explode(F.sequence(F.lit(0).cast("bigint"), last)))
    pieces = pieces.select(
        "doc_id", "piece", (F.col("piece") * context).alias("start"), F.least(F.lit(context), F.col("n_tokens") - F.col("piece") * context).alias("length")
    )
    pieces = staged(pieces, "pieces")
    histogram = sorted(pieces.groupBy("length").count().collect())  # at most context + 1 rows
    filled = [(length, n) for length, n in histogram if length]
    bounds = [0, *best_boundaries(*np.array(filled).T, buckets)] if filled else [0]
    before = [sum(n for length, n in histogram if length <= low) for low in [-1, *bounds[:-1]]]
    rows = [budget // bound if bound else budget for bound in bounds]

    at = F.size(F.filter(F.array(*map(F.lit, bounds)), lambda bound: bound < F.col("length")))

    def pick(values: list[int]) -> Column:
        return F.element_at(F.array(*(F.lit(v).cast("bigint") for v in values)), F.col("at") + 1)

    placed = number_rows(pieces.withColumn("at", at), ["at", F.xxhash64("doc_id", "piece"), "doc_id", "piece", "length"], "place", start=0)
    place = F.col("place") - pick(before)
    return placed.select(
        "doc_id", "piece", "start", "length", pick(bounds).alias("bucket"), F.floor(place / pick(rows)).alias("batch"), (place % pick(rows)).alias("slot")
    )


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all ``documents``."""
    return pack(documents(spark, folder, "doc_id", "text"))
