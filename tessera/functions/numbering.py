"""Cluster-wide row numbering and size-checked broadcasts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.tables import staged

_PARTITION_SHIFT = 33  # monotonically_increasing_id keeps the partition index above bit 33


# Inputs proven to hold at most this many rows are numbered by one window task.
SMALL_NUMBERING = 100_000


def number_rows(df: DataFrame, order: list[Column | str], name: str = "position", start: int = 1) -> DataFrame:
    """Add ``name`` = start, start+1, ... in the total order ``order``.

    A global ``row_number()`` window moves every row into one task, so it is
    used only once a count proves the input small.  Otherwise the rows
    are range-sorted across the cluster and written to the shared folder
    (so the order cannot change between the two passes below); each partition
    is counted, and a broadcast of the running counts (one row per partition)
    turns the position inside a partition into a global number.  ``order``
    must be a total order (end it with a unique key) for the result to be
    reproducible.
    """
    if df.count() <= SMALL_NUMBERING:
        numbered = F.row_number().over(Window.orderBy(*order)) + F.lit(start - 1)
        return df.withColumn(name, numbered.cast("bigint"))
    ordered = staged(df.orderBy(*order).withColumn("_rowid", F.monotonically_increasing_id()), "numbered")
    part = F.shiftright(F.col("_rowid"), _PARTITION_SHIFT).alias("_part")
    counts = ordered.groupBy(part).agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_before"),
    ).fillna(0, ["_before"])
    return (
        ordered.withColumn("_part", F.shiftright(F.col("_rowid"), _PARTITION_SHIFT))
        .join(F.broadcast(offsets), "_part")
        .withColumn(
            name,
            F.col("_before") + (F.col("_rowid") - F.shiftleft(F.col("_part"), _PARTITION_SHIFT)) + F.lit(start),
        )
        .drop("_rowid", "_part", "_before")
    )


def running_total(df: DataFrame, order: list[Column | str], amount: str, name: str) -> DataFrame:
    """Add ``name``: the sum of ``amount`` over all rows before this one in the total order ``order``.

    Works like :func:`number_rows`: a large input is range-sorted across the
    cluster, totalled by partition, and each partition starts from what the
    ones before it hold.
    """
    before = (Window.unboundedPreceding, -1)
    if df.count() <= SMALL_NUMBERING:
        total = F.sum(amount).over(Window.orderBy(*order).rowsBetween(*before))
        return df.withColumn(name, F.coalesce(total, F.lit(0)))
    ordered = staged(df.orderBy(*order).withColumn("_part", F.spark_partition_id()), "totalled")
    totals = ordered.groupBy("_part").agg(F.sum(amount).alias("_total"))
    offsets = totals.select("_part", F.sum("_total").over(Window.orderBy("_part").rowsBetween(*before)).alias("_before"))
    own = F.sum(amount).over(Window.partitionBy("_part").orderBy(*order).rowsBetween(*before))
    return (
        ordered.withColumn("_own", own)
        .join(F.broadcast(offsets), "_part")
        .withColumn(name, F.coalesce("_own", F.lit(0)) + F.coalesce("_before", F.lit(0)))
        .drop("_part", "_own", "_before")
    )


def bounded_broadcast(df: DataFrame, max_rows: int, what: str = "table") -> DataFrame:
    """Mark ``df`` for broadcast after proving it has at most ``max_rows`` rows.

    The check sends one number per partition.  A larger input is returned
    unmarked, so the planner falls back to a shuffle join instead of sending an
    unbounded table to every executor.
    """
    if df.count() <= max_rows:
        return F.broadcast(df)
    return df


def spread(df: DataFrame) -> DataFrame:
    """Spread rows over the cluster's cores before CPU-heavy per-row work.

    A large input already has many splits and is returned as is; a small one
    (a single file read as one task) is redistributed round-robin so that
    parsing uses every core.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores)
