"""Input tables and small Arrow helpers of the text operators."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.numbering import bounded_broadcast, number_rows
from tessera.tables import read_table, staged

__all__ = ["documents", "scanned_rows", "slices", "staged", "staged_rows"]

MAX_FILES = 100_000

SLICE_ROWS = 512
SLICE_BYTES = 16 << 20


def documents(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    return read_table(spark, folder, "documents", list(columns) or None)


def staged_rows(docs: DataFrame) -> DataFrame:
    """``row`` (a number of its own for each row) and ``doc`` (all columns), from a copy of any table.

    The copy makes sure that a row keeps its number however often it is read.
    """
    return staged(docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc")), "documents")


def scanned_rows(docs: DataFrame) -> DataFrame:
    """The same for a table read straight from Parquet files, without a copy: rows are numbered by file and place in it."""
    place = [F.col("_metadata.file_path").alias("path"), F.col("_metadata.row_index").alias("place")]
    files = staged(number_rows(docs.select(place[0]).distinct(), [F.col("path")], "file"), "file-numbers")
    rows = docs.select(*place, F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("doc"))
    number = F.shiftleft("file", 40) + F.col("place")
    return rows.join(bounded_broadcast(files, MAX_FILES), "path").select(number.alias("row"), "doc")


def slices(batches: Iterator[pa.RecordBatch], text: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that the working memory of a step stays small, whatever the text lengths."""
    for batch in batches:
        at, column = 0, batch.column(text)
        while at < batch.num_rows:
            rows = min(SLICE_ROWS, batch.num_rows - at)
            while rows > 1 and column.slice(at, rows).nbytes > SLICE_BYTES:
                rows //= 2
            yield batch.slice(at, rows)
            at += rows
