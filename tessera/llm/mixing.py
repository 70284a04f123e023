"""Mixing sources to target weights by cube-method balanced sampling.

A source that should contribute r times its own size takes every document
floor(r) times, and once more with probability r - floor(r).  The cube method
makes those last choices together instead of one by one: the vector of
probabilities moves along directions that change neither the expected number
of documents nor the expected number of words, until nearly every entry is 0
or 1.  Each source therefore lands on its totals, not merely near them on
average.

Blocks of documents move in parallel and leave at most two open entries each;
the open entries of all blocks meet again in fewer blocks, until one block per
source is left, where the last entries are rounded.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.numbering import number_rows
from tessera.llm.common import documents, staged, staged_rows

WEIGHTS = (5, 2, 1)
MOST_COPIES = 3
BLOCK_ROWS = 5_000
_SETTLED = 1e-9


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: float = MOST_COPIES) -> DataFrame:
    """``sizes`` (source, source_size and any others) with each source's ``target``.

    Sources in code point order, null last, take the weights in turn and share
    the total size by them.  No target exceeds ``most`` times the source's
    size; what is cut there is shared among the others by weight, again and
    again until none is above.  Each pass is one aggregate over the sources.
    """
    ranked = number_rows(sizes, [F.col("source").isNull(), F.col("source")], "place", start=0)
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("place") % len(weights) + 1).cast("int"))
    ranked = staged(ranked.withColumn("weight", weight.cast("double")), "sources")
    cap = F.col("source_size") * float(most)
    level = 0.0
    while True:
        capped = F.col("weight") * level >= cap
        rest, share = ranked.agg(
            F.sum("source_size") - F.sum(F.when(capped, cap).otherwise(0.0)), F.sum(F.when(capped, 0.0).otherwise(F.col("weight")))
        ).first()
        if not share or rest / share <= level:
            break
        level = rest / share
    return ranked.withColumn("target", F.least(cap, F.col("weight") * F.lit(level))).drop("place", "weight")


def fly(chance: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Move probabilities to 0 or 1, keeping their sum and their size-weighted sum.

    Takes three open entries at a time: two constraints leave one direction in
    which they can move until one of them settles.  Stops with at most two
    entries open.  A fixed seed makes reruns agree.
    """
    chance, coin = chance.copy(), np.random.default_rng(0)
    steps = coin.random(len(chance) + 1)
    open_now: list[int] = []
    for i, step in zip(range(len(chance)), steps, strict=False):
        if not _SETTLED < chance[i] < 1 - _SETTLED:
            chance[i] = round(chance[i])
            continue
        open_now.append(i)
        if len(open_now) < 3:
            continue
        a, b, c = open_now
        move = (size[b] - size[c], size[c] - size[a], size[a] - size[b])  # sums to 0, also weighted by size
        if not any(move):
            move = (1.0, -1.0, 0.0)
        ahead = min((1 - chance[k]) / m if m > 0 else -chance[k] / m for k, m in zip(open_now, move, strict=True) if m)
        back = min(chance[k] / m if m > 0 else (chance[k] - 1) / m for k, m in zip(open_now, move, strict=True) if m)
        by = ahead if step * (ahead + back) < back else -back
        for k, m in zip(open_now, move, strict=True):
            chance[k] += by * m
            if not _SETTLED < chance[k] < 1 - _SETTLED:
                chance[k] = round(chance[k])
        open_now = [k for k in open_now if 0 < chance[k] < 1]
    return chance


def land(chance: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Round the last open entries, then close the gap this leaves in the size total.

    A long document may be among the open ones.  What its rounding adds or
    lacks is made up by the longest documents that fit into the gap, one after
    the other, which takes a handful of them.
    """
    rest = np.flatnonzero((chance > 0) & (chance < 1))
    gap = float(chance[rest] @ size[rest])
    choices = itertools.product((0.0, 1.0), repeat=len(rest))
    chance = chance.copy()
    chance[rest] = min(choices, key=lambda pick: abs(float(np.dot(pick, size[rest])) - gap))
    gap -= float(chance[rest] @ size[rest])
    settled = np.setdiff1d(np.arange(len(size)), rest)
    for i in settled[np.argsort(-size[settled], kind="stable")].tolist():
        if 0 < size[i] <= abs(gap) and chance[i] == (gap < 0):
            gap += size[i] if chance[i] else -size[i]
            chance[i] = 1 - chance[i]
    return chance


def _settle(block: pd.DataFrame) -> pd.DataFrame:
    """Settle one block; long documents go first, so that only short ones are left open."""
    block = block.sort_values(["size", "key"], ascending=[False, True], kind="stable")
    size = block["size"].to_numpy(np.float64)
    chance = fly(block["chance"].to_numpy(np.float64), size)
    return block.assign(chance=land(chance, size) if block["n_blocks"].iloc[0] == 1 else chance)


def decide_copies(sized: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """``sized`` (row, doc_id, source, size) with ``source_size``, ``target`` and ``copies`` per row."""
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("n"))
    totals = staged(totals, "totals")
    targets = source_targets(totals, weights, most)
    plan = targets.select(F.col("source").alias("of"), "source_size", "target", F.ceil(F.col("n") / BLOCK_ROWS).alias("n_blocks"))
    share = F.when(F.col("size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    rows = (
        sized.join(plan, sized["source"].eqNullSafe(plan["of"]))
        .drop("of")
        .withColumn("key", F.xxhash64(F.coalesce("doc_id", "row")))
        .withColumn("whole", F.floor(share + 1e-9))
        .withColumn("chance", F.greatest(share - F.col("whole"), F.lit(0.0)))
    )
    done, blocks = None, plan.agg(F.max("n_blocks")).first()[0] or 1
    while True:
        block = F.pmod(F.xxhash64("key"), F.col("n_blocks"))
        settled = rows.groupBy("source", block.alias("block")).applyInPandas(_settle, rows.schema)
        if blocks == 1:
            done = settled if done is None else done.union(settled)
            return done.select("row", "doc_id", "size", "source_size", "target", (F.col("whole") + F.col("chance")).cast("bigint").alias("copies"))
        settled = staged(settled, "settled")
        is_open = (F.col("chance") > 0) & (F.col("chance") < 1)
        done = settled.where(~is_open) if done is None else done.union(settled.where(~is_open))
        rows = settled.where(is_open).withColumn("n_blocks", F.ceil(F.col("n_blocks") * 2 / BLOCK_ROWS))
        blocks = -(-blocks * 2 // BLOCK_ROWS)


def _sized(rows: DataFrame) -> DataFrame:
    return rows.select("row", F.col("doc.doc_id").cast("bigint").alias("doc_id"), F.col("doc.source").alias("source"), word_count(F.col("doc.text")).alias("size"))


def _numbered(docs: DataFrame) -> DataFrame:
    return docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc"))


def mix_shares(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """How many words of each row of ``docs`` the mix takes, and its source's target.

    ``docs`` needs ``doc_id`` (whole number), ``text`` and ``source``; other
    columns are ignored.  Returns ``doc_id``, ``size`` (words), ``source_size``,
    ``target`` and ``taken``.  A null source is a source of its own, null texts
    have no words, repeated rows are documents of their own, and an empty
    table gives an empty result.
    """
    sized = staged(_sized(_numbered(docs.select("doc_id", "text", "source"))), "sizes")
    return decide_copies(sized, weights, most).select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def mix(
    docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_COPIES, number: Callable[[DataFrame], DataFrame] = staged_rows
) -> DataFrame:
    """The mixed corpus: each row of ``docs`` as often as the mix takes it, with its columns as they were.

    ``number=scanned_rows`` saves the copy of a table read straight from Parquet.
    """
    rows = number(docs)
    copies = decide_copies(staged(_sized(rows), "sizes"), weights, most).where("copies > 0").select("row", "copies")
    repeated = rows.join(copies, "row").withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
    return repeated.select("doc.*")


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Mix all ``documents`` by source."""
    return mix_shares(documents(spark, folder, "doc_id", "text", "source"))
