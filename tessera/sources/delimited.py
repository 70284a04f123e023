"""Tab-separated load files (``name<TAB>id`` lines, no header).

The CSV reader lets a leading ``"`` swallow the separator and turns empty
fields into nulls, so lines are split on every tab instead, and MySQL-style
escapes are decoded per field: ``\\N`` alone is null, ``\\t``, ``\\n`` and
``\\\\`` give tab, newline and backslash.  Nothing is trimmed or unquoted.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.text import decode_tab_field


def read_lines(spark: SparkSession, paths: list[str] | str) -> DataFrame:
    """Read text files as ``file, line_no, line`` with exact 1-based line numbers.

    Files are read split by split in parallel, so a file of any size is spread
    over the cluster.  Only ``\n`` ends a line (a ``\r`` stays in the text).
    Lines keep their order inside a split; after a checkpoint pins the splits,
    each split's line count (one row per split) gives the number of lines
    before it in its file.
    """
    raw = (
        spark.read.option("lineSep", "\n")
        .text(paths)
        .select(
            F.col("_metadata.file_path").alias("file"),
            F.col("_metadata.file_block_start").alias("_block"),
            F.monotonically_increasing_id().alias("_row"),
            F.col("value").alias("line"),
        )
        .checkpoint(eager=True)
    )
    splits = raw.groupBy("file", "_block").agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("file").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select("file", "_block", "_first", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    return raw.join(F.broadcast(offsets), ["file", "_block"]).select(
        "file", (F.col("_before") + F.col("_row") - F.col("_first") + 1).cast("bigint").alias("line_no"), "line"
    )


def parse_tab_lines(lines: DataFrame, columns: tuple[str, ...] = ("name", "id"), sep: str = "\t") -> DataFrame:
    """Split ``file, line_no, line`` rows into typed fields.

    Rows equal in ``(file, line_no)`` are copies of one line and count once.
    A line with exactly ``len(columns)`` fields is ``ok``; any other count is
    ``malformed`` and its fields are null.
    """
    fields = F.split(F.col("line"), re.escape(sep), -1)
    ok = F.size(fields) == len(columns)
    return lines.dropDuplicates(["file", "line_no"]).select(
        "file",
        "line_no",
        *[F.when(ok, decode_tab_field(F.get(fields, i))).alias(c) for i, c in enumerate(columns)],
        F.when(ok, F.lit("ok")).otherwise(F.lit("malformed")).alias("status"),
    )


def load_delimited(
    spark: SparkSession, paths: list[str] | str, columns: tuple[str, ...] = ("name", "id"), sep: str = "\t"
) -> DataFrame:
    """Read delimited load files through a column list (file order, e.g. name then id).

    Returns ``file, line_no, <columns>..., status``; see :func:`parse_tab_lines`.
    """
    return parse_tab_lines(read_lines(spark, paths), columns, sep)
