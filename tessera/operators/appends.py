"""Appending batches to keyed tables without breaking the key.

``append_ignore`` keeps existing rows and, for a key that is new, the first
row of the batch; ``append_strict`` refuses a batch that repeats a key or
collides with the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def first_per_key(rows: DataFrame, keys: list[str], order: list[str], columns: list[str]) -> DataFrame:
    """The first row per key in ``order`` (a total order), as an algebraic ``min``.

    ``min(struct(order..., columns...))`` combines partially on the map side,
    so a key held by a large share of the rows does not land in one task whole.
    """
    packed = F.min(F.struct(*[F.col(c) for c in order], *[F.col(c).alias(f"_v_{c}") for c in columns])).alias("_first")
    return rows.groupBy(*keys).agg(packed).select(*keys, *[F.col(f"_first._v_{c}").alias(c) for c in columns])


def append_ignore(target: DataFrame, rows: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """Add rows whose key is not in ``target``; among new rows sharing a key, the first wins."""
    value_cols = [c for c in target.columns if c not in keys]
    new = rows.join(target.select(*keys), keys, "left_anti")
    firsts = first_per_key(new, keys, order, [c for c in value_cols if c in rows.columns])
    for c in value_cols:
        if c not in firsts.columns:
            firsts = firsts.withColumn(c, F.lit(None).cast(target.schema[c].dataType))
    return target.unionByName(firsts.select(*target.columns))


def key_collisions(target: DataFrame, rows: DataFrame, keys: list[str]) -> DataFrame:
    """Keys that repeat within ``rows`` or already exist in ``target``: ``keys..., reason``."""
    repeated = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1).select(
        *keys, F.lit("repeated_key").alias("reason")
    )
    existing = rows.select(*keys).distinct().join(target.select(*keys), keys, "left_semi").select(
        *keys, F.lit("existing_key").alias("reason")
    )
    return repeated.unionByName(existing)


def append_strict(target: DataFrame, rows: DataFrame, keys: list[str]) -> tuple[DataFrame, bool]:
    """Append the whole batch, or nothing when any key collides.

    Returns the resulting table and whether the batch was accepted.
    """
    if key_collisions(target, rows, keys).limit(1).count():
        return target, False
    extra = rows
    for c in target.columns:
        if c not in rows.columns:
            extra = extra.withColumn(c, F.lit(None).cast(target.schema[c].dataType))
    return target.unionByName(extra.select(*target.columns)), True
