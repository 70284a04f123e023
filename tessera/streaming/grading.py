"""Quiz grading kept current while responses stream in, late rows included."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import assessment
from tessera.sources.question_bank import BANK_COLUMNS
from tessera.streaming.common import read_batches, run_until_caught_up, stream_root, stream_table, write_batch
from tessera.tables import read_table, staged

RESPONSE_COLUMNS = ["attempt_id", "question_id", "selected", "answered_at"]
HISTORY_SCHEMA = "attempt_id bigint, question_id string, selected array<string>, answered_at timestamp_ntz, part int"
# Parts of the response history; a batch writes one file in each part it touches.
HISTORY_PARTS = 32
CHANGE_SCHEMA = "attempt_id bigint, participant string, score bigint, missed array<int>, gradable boolean"


def current_scores(changes: DataFrame) -> DataFrame:
    """The latest change per attempt, keeping gradable attempts only."""
    latest = changes.groupBy("attempt_id").agg(F.max("batch").alias("batch"))
    return changes.join(latest, ["attempt_id", "batch"]).where("gradable").select(
        "attempt_id", "participant", "score", "missed"
    )


def add_responses(batch: DataFrame, path: str, batch_id: int) -> DataFrame:
    """Add a micro-batch to the response history; returns all responses of the attempts it touched.

    The history is partitioned by a hash of the attempt and by batch.  A
    replayed batch replaces its own partitions.  Of the rest only the parts
    with touched attempts are read, and in them the row groups within their
    range of ids, which grow with time.
    """
    part = F.pmod(F.xxhash64("attempt_id"), F.lit(HISTORY_PARTS)).cast("int")
    rows = batch.select(*RESPONSE_COLUMNS).distinct().withColumns({"part": part, "batch": F.lit(batch_id).cast("bigint")})
    writer = rows.repartition("part").sortWithinPartitions("part", "attempt_id").write.mode("overwrite")
    writer.option("partitionOverwriteMode", "dynamic").partitionBy("part", "batch").parquet(path)
    history = read_batches(batch.sparkSession, path, HISTORY_SCHEMA)
    added = history.where(F.col("batch") == batch_id)
    found = added.agg(F.collect_set("part"), F.min("attempt_id"), F.max("attempt_id")).first()  # at most HISTORY_PARTS numbers
    near = history.where(F.col("part").isin(found[0]) & F.col("attempt_id").between(found[1], found[2]) & (F.col("batch") <= batch_id))
    return near.join(added.select("attempt_id").distinct(), "attempt_id", "left_semi").select(*RESPONSE_COLUMNS)


def stream_grade_submissions(
    spark: SparkSession, folder: str, root: str | None = None, files_per_batch: int | None = None
) -> DataFrame:
    """Grade attempts as their responses stream in; returns the current scores.

    Each batch is added to a table of all responses so far and regrades only
    the attempts it touched, from their full history, with the batch grading
    operators.  It writes one change row per touched attempt (its new score, or
    that it is no longer gradable); the current scores are the latest change
    per attempt.  Exact repeats count once, and a batch replayed after a restart
    replaces what it wrote.
    """
    root = stream_root(spark, "stream_grade_submissions", root)
    changes_path = f"{root}/score_changes"
    attempts = read_table(spark, folder, "attempt", ["attempt_id", "participant", "started_at"])
    papers = read_table(spark, folder, "paper", ["attempt_id", "position", "question_id"])
    bank = read_table(spark, folder, "question", BANK_COLUMNS)

    def handle(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        history = staged(add_responses(batch, f"{root}/responses", batch_id), "touched-responses")
        touched = history.select("attempt_id").distinct()
        scores, _, _ = assessment.grade_attempts(
            attempts.join(touched, "attempt_id", "left_semi"),
            papers.join(touched, "attempt_id", "left_semi"),
            history,
            bank,
        )
        change = touched.join(scores, "attempt_id", "left").select(
            "attempt_id", "participant", "score", "missed", F.col("score").isNotNull().alias("gradable")
        )
        write_batch(change, changes_path, batch_id)

    run_until_caught_up(stream_table(spark, folder, "response", RESPONSE_COLUMNS, files_per_batch), handle, root)
    return current_scores(read_batches(spark, changes_path, CHANGE_SCHEMA))
