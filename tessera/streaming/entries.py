"""Continuous candidate registration from a stream of load lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.numbering import bounded_broadcast
from tessera.operators.appends import first_per_key
from tessera.plans.entries import line_rules, loadable
from tessera.sources.delimited import parse_tab_lines
from tessera.streaming.common import read_batches, run_until_caught_up, stream_root, stream_table, write_batch
from tessera.tables import read_table

CANDIDATE_SCHEMA = "id string, name string, prize_id bigint"
BASE_BATCH = -1
BATCH_BROADCAST_IDS = 1_000_000


def stream_entry_registration(
    spark: SparkSession, folder: str, root: str | None = None, files_per_batch: int | None = None
) -> DataFrame:
    """Add new candidates from ``entry_line`` as it streams in; ids already present are skipped.

    The candidate table lives under ``root`` as one partition per micro-batch
    (the starting table is partition -1).  Each batch quarantines the lines that
    break a rule, and appends the first loadable line of every id not yet in
    the table.  A replayed batch ignores its own earlier output, so it adds
    the same rows again in place of the old ones.
    """
    root = stream_root(spark, "stream_entry_registration", root)
    table = f"{root}/candidate"
    if read_batches(spark, table, CANDIDATE_SCHEMA).limit(1).count() == 0:
        write_batch(read_table(spark, folder, "candidate", ["id", "name", "prize_id"]), table, BASE_BATCH)

    def handle(lines: DataFrame, batch_id: int) -> None:
        parsed = parse_tab_lines(lines).persist()
        write_batch(
            parsed.select("file", "line_no", F.explode(line_rules(parsed)).alias("rule")), f"{root}/quarantine", batch_id
        )
        present = read_batches(spark, table, CANDIDATE_SCHEMA).where(F.col("batch") != batch_id).select("id")
        firsts = first_per_key(loadable(parsed), ["id"], ["file", "line_no"], ["name"]).persist()
        # A micro-batch holds few ids: find which already exist by broadcasting
        # them against the table, instead of shuffling the whole table.
        known = present.join(bounded_broadcast(firsts.select("id"), BATCH_BROADCAST_IDS), "id", "left_semi")
        added = firsts.join(known, "id", "left_anti").select("id", "name", F.lit(None).cast("bigint").alias("prize_id"))
        write_batch(added, table, batch_id)
        firsts.unpersist()
        parsed.unpersist()

    lines = stream_table(spark, folder, "entry_line", ["file", "line_no", "line"], files_per_batch)
    run_until_caught_up(lines, handle, root)
    return spark.read.parquet(table).select("id", "name", "prize_id")
