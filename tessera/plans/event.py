"""A whole prize event, from new prizes and entrants to the list of winners."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.plans.draws import AWARDS, SEED, current_candidates, draw_requests_batch, winner_report
from tessera.plans.entries import entry_lines, ignore_new_entries
from tessera.plans.prizes import PRIZE_COLUMNS, ingest_scripts, parse_scripts
from tessera.tables import job_store, latest_table, read_table


def run_prize_event(spark: SparkSession, folder: str, seed: int = SEED, root: str | None = None) -> DataFrame:
    """Add new prizes, register entrants, apply all draw requests, and list every winner.

    Publishes the prize and candidate tables, the refused scripts, the load
    lines set aside and the draw report, whose ``ERROR`` says why a request was
    rejected.  Later draws with the same ``root`` start from these tables;
    running the event again there applies its draw requests again.
    """
    store = job_store(spark, "prize_event", root)
    rows, failures = parse_scripts(read_table(spark, folder, "prize_script", ["path", "body"]))
    prizes, refused = ingest_scripts(latest_table(spark, folder, "prize", PRIZE_COLUMNS, root), rows, failures)
    present = current_candidates(spark, folder, root)
    candidates, set_aside = ignore_new_entries(present, entry_lines(spark, folder))
    tables = {"refused_scripts": refused, "prize": prizes, "entry_quarantine": set_aside, "candidate": candidates}
    store.point({table: store.stage(df, table) for table, df in tables.items()}, ended=AWARDS)
    draw_requests_batch(spark, folder, seed, store.root)
    return winner_report(spark, folder, store.root)
