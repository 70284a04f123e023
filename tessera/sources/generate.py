"""Demo candidates for trying out draws."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def generate_candidates(spark: SparkSession, num: int) -> DataFrame:
    """``abc1`` ... ``abc<num>`` as both id and name, holding no prize; empty when num <= 0.

    Numbering always restarts at 1, so appending the output twice breaks the
    candidate key; use ``append_strict`` to refuse the second batch.
    """
    return spark.range(1, max(num, 0) + 1).select(
        F.concat(F.lit("abc"), F.col("id").cast("string")).alias("id"),
        F.concat(F.lit("abc"), F.col("id").cast("string")).alias("name"),
        F.lit(None).cast("bigint").alias("prize_id"),
    )
