"""From raw documents to packed training batches.

Each stage takes (spark, docs, folder), with ``docs`` read straight from
Parquet files, and returns a DataFrame; it works on everything the stage before it kept.  ``run`` writes the result of each stage
as Parquet in the shared folder and reads it back for the next, so a lost
executor never repeats an earlier stage.  All but the last return the columns
of ``documents``.  Null and empty texts, repeated rows, extra columns and an
empty table are handled as each operator states.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.common import scanned_rows, staged
from tessera.llm.exact_duplicates import drop_exact_duplicates
from tessera.llm.mixing import mix
from tessera.llm.near_duplicates import drop_near_duplicates
from tessera.llm.packing import pack
from tessera.llm.toxicity import drop_toxic, held_out, train
from tessera.tables import read_table


def toxicity(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents judged toxic by a model of the labelled ones."""
    labels = read_table(spark, folder, "labels", ["doc_id", "toxic"]).where(~held_out(F.col("doc_id")))
    return drop_toxic(docs, train(docs, labels))


def exact_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each text."""
    return drop_exact_duplicates(docs, scanned_rows)


def near_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return drop_near_duplicates(docs, number=scanned_rows)


def mixing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take each source's documents as often as its target weight asks for."""
    return mix(docs, number=scanned_rows)


def packing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Form training batches of similar length."""
    return pack(docs)


STAGES = [
    ("toxicity", toxicity),
    ("exact dedup", exact_dedup),
    ("near dedup", near_dedup),
    ("mixing", mixing),
    ("packing", packing),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, folder), f"corpus-{name.replace(' ', '-')}")
    return docs
