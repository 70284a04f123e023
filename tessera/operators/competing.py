"""Batches that compete for keys: each is accepted whole or not at all, in order."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.graph import connected_components
from tessera.tables import staged

# Claims that one task decides in order; it keeps the keys taken so far in memory.
TASK_CLAIMS = 2_000_000


def losers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The refused batches, given claims (``part, batch, key``) sorted by part and batch."""
    at, taken, mine, refused = (None, None), set(), [], []

    def settle() -> None:
        if taken.isdisjoint(mine):
            taken.update(mine)
        else:
            refused.append(at[1])

    for rows in batches:
        for part, batch, key in zip(*(rows.column(c).to_pylist() for c in ("part", "batch", "key")), strict=True):
            if (part, batch) != at:
                settle()
                if part != at[0]:
                    taken.clear()
                at, mine = (part, batch), []
            mine.append(key)
        yield pa.RecordBatch.from_arrays([pa.array(refused, pa.string())], ["batch"])
        refused.clear()
    settle()
    yield pa.RecordBatch.from_arrays([pa.array(refused, pa.string())], ["batch"])


def refused_batches(claims: DataFrame) -> DataFrame:
    """``batch`` names refused because an earlier accepted batch, by name, has one of their keys.

    ``claims`` has the distinct ``batch, key`` pairs of keys that several batches
    want.  Up to ``TASK_CLAIMS`` of them are decided in one pass in order of the names.  More
    are first divided into groups of batches that are tied by shared keys,
    directly or through others, and each group is decided in a task of its own.  A
    group that is itself too large for one task is settled in rounds across the
    cluster.
    """
    claims = staged(claims, "claims")
    size = claims.count()
    if size <= TASK_CLAIMS:
        return _in_order(claims.withColumn("part", F.lit("")))
    firsts = claims.groupBy("key").agg(F.min("batch").alias("_first"))
    ties = claims.join(firsts, "key").select(F.col("batch").alias("a"), F.col("_first").alias("b"))
    groups = connected_components(ties).select(F.col("node").alias("batch"), F.col("component").alias("part"))
    placed = staged(claims.join(groups, "batch"), "claims")
    large = staged(placed.groupBy("part").count().where(F.col("count") > TASK_CLAIMS).select("part"), "large-groups")
    small = _in_order(placed.join(large, "part", "left_anti"))
    return small if large.isEmpty() else small.union(_in_rounds(placed.join(large, "part", "left_semi").select("batch", "key")))


def _in_order(claims: DataFrame) -> DataFrame:
    ordered = claims.select("part", "batch", "key").repartition("part").sortWithinPartitions("part", "batch")
    return staged(ordered.mapInArrow(losers, "batch string"), "refused")


def _in_rounds(claims: DataFrame) -> DataFrame:
    """A batch that comes first for all its keys is accepted, and those that want the same keys are refused; then again."""
    refused = claims.select("batch").limit(0)
    claims = staged(claims, "claims")
    while not claims.isEmpty():
        firsts = claims.groupBy("key").agg(F.min("batch").alias("_first"))
        accepted = claims.join(firsts, "key").groupBy("batch").agg(F.min(F.col("batch") == F.col("_first")).alias("_all")).where("_all")
        accepted = staged(accepted.select("batch"), "accepted")
        taken = claims.join(accepted, "batch", "left_semi").select("key")
        late = claims.join(taken, "key", "left_semi").select("batch").distinct().join(accepted, "batch", "left_anti")
        late = staged(late, "refused")
        refused = refused.union(late)
        claims = staged(claims.join(accepted.union(late), "batch", "left_anti"), "claims")
    return refused
