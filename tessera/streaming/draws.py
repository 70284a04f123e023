"""Draw requests applied as they arrive on a stream, each exactly once, in id order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import allocation
from tessera.plans.draws import PRIZE_FACTS, SEED
from tessera.streaming.common import read_batches, run_until_caught_up, stream_root, stream_table, write_batch
from tessera.tables import TableStore, read_table, staged

REPORT_SCHEMA = allocation.REPORT_SCHEMA


def stream_draw_requests(
    spark: SparkSession, folder: str, root: str | None = None, files_per_batch: int | None = None, seed: int = SEED
) -> DataFrame:
    """Apply ``draw_request`` rows as a stream; returns every report row so far.

    Within a micro-batch requests apply in ascending ``request_id``, each seeing
    earlier awards (as in the batch job).  A request whose id is below one
    already applied is rejected as out of order; a request id seen before is
    skipped.  A batch that awards anything stages a new candidate version named
    after the batch, others keep the files of the version before; every batch writes its report partition and only then
    moves the progress pointer (with the candidate pointer, in one write), so a
    replayed batch recomputes from the last published version.
    """
    root = stream_root(spark, "stream_draw_requests", root)
    store = TableStore(spark, f"{root}/tables")
    report_path = f"{root}/report"
    prizes = read_table(spark, folder, "prize", PRIZE_FACTS)

    def handle(batch: DataFrame, batch_id: int) -> None:
        progress = store.current_path("progress")
        done = -1 if progress is None else int(progress.rsplit("/v", 1)[1])
        if batch_id <= done:
            return
        candidates = (
            store.read("candidate")
            if store.exists("candidate")
            else read_table(spark, folder, "candidate", ["id", "name", "prize_id"])
        )
        earlier = read_batches(spark, report_path, REPORT_SCHEMA).where(F.col("batch") < batch_id)
        highest = earlier.agg(F.max("request_id")).first()[0]
        requests = batch.select("request_id", "prize_name", "draw_count").dropDuplicates(["request_id"])
        arrived = staged(requests.join(earlier.select("request_id"), "request_id", "left_anti"), "draw-requests")
        is_late = F.lit(False) if highest is None else F.col("request_id") < highest
        outcome = allocation.draw_many(candidates, prizes, arrived.where(~is_late), seed)
        nothing = F.lit(None).cast("string")
        message = F.concat(F.lit("Out of order request: "), F.col("request_id").cast("string"))
        late_rows = arrived.where(is_late).select("request_id", nothing.alias("id"), nothing.alias("name"), message.alias("ERROR"))
        pointers = {"progress": f"{root}/progress/v{batch_id}"}
        # Every batch has its candidate version; without awards it is the files of the one before.
        unchanged = outcome.candidates is candidates and store.current_path("candidate")
        pointers["candidate"] = unchanged or store.stage(outcome.candidates, "candidate", batch_id + 1)
        write_batch(outcome.report.unionByName(late_rows), report_path, batch_id)
        store.point(pointers)

    requests = stream_table(spark, folder, "draw_request", ["request_id", "prize_name", "draw_count"], files_per_batch)
    run_until_caught_up(requests, handle, root)
    return read_batches(spark, report_path, REPORT_SCHEMA).select("request_id", "id", "name", "ERROR")
