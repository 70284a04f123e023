"""Stream sources and per-batch sinks shared by the streaming jobs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import run_dir


def stream_table(
    spark: SparkSession, folder: str, name: str, columns: list[str] | None = None, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the rows of ``<folder>/<name>.parquet`` (a file or a folder of files).

    ``files_per_batch`` caps how many new files one micro-batch takes.
    """
    path = f"{folder.rstrip('/')}/{name}.parquet"
    batch = spark.read.parquet(path)
    files = batch.inputFiles()
    reader = spark.readStream.schema(batch.schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if len(files) == 1 and files[0].rstrip("/").endswith(f"/{name}.parquet"):
        stream = reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)
    else:
        stream = reader.parquet(path)
    return stream.select(*columns) if columns else stream


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's rows as partition ``batch=<id>``, replacing a replayed one."""
    (
        df.withColumn("batch", F.lit(batch_id).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch")
        .parquet(path)
    )


def read_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """All micro-batch partitions written so far under ``path`` (empty before the first)."""
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], f"{schema}, batch bigint")


def run_until_caught_up(
    stream: DataFrame, handle: Callable[[DataFrame, int], None], root: str, output_mode: str = "append"
) -> None:
    """Process everything available now, one micro-batch at a time, then stop."""
    query = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(handle)
        .option("checkpointLocation", f"{root}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def stream_root(spark: SparkSession, label: str, root: str | None) -> str:
    return root.rstrip("/") if root else run_dir(spark, label)
