"""Prize-draw jobs over the ``prize``, ``candidate`` and ``draw_request`` tables."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.numbering import bounded_broadcast
from tessera.operators import allocation
from tessera.plans.entries import entry_lines, first_new_entries
from tessera.session import run_dir
from tessera.tables import TableStore, job_store, latest_table, read_table, staged

# The prize catalogue without its ASCII art, which reports never need.
PRIZE_FACTS = ["id", "level", "type", "name", "count"]
SEED = 42
# The log of awards (id, prize_id) that no candidate table holds yet.
AWARDS = "award"


def _prizes(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    return latest_table(spark, folder, "prize", PRIZE_FACTS, root)


def _candidates(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "candidate", ["id", "name", "prize_id"])


def count_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Number of rows in the candidate table."""
    return allocation.count_candidates(_candidates(spark, folder))


COUNT_CANDIDATES_SQL = "SELECT CAST(count(*) AS BIGINT) AS n FROM candidate"


def list_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Every candidate's name and id."""
    return allocation.list_candidates(_candidates(spark, folder))


LIST_CANDIDATES_SQL = "SELECT name, id FROM candidate"


def eligible_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """People who hold no prize."""
    return allocation.eligible_candidates(_candidates(spark, folder))


ELIGIBLE_CANDIDATES_SQL = "SELECT id, name FROM candidate WHERE prize_id IS NULL"


def lookup_prize(spark: SparkSession, folder: str, name: str = "Bug Hunter Trophy") -> DataFrame:
    """Id and total stock of the prizes with this exact name."""
    return allocation.lookup_prize(_prizes(spark, folder), name)


LOOKUP_PRIZE_SQL = "SELECT id, count FROM prize WHERE name = 'Bug Hunter Trophy'"


def prizes_of_type(spark: SparkSession, folder: str, tier: str = "Third Prize") -> DataFrame:
    """Name and ASCII art of the prizes in one tier."""
    prizes = read_table(spark, folder, "prize", ["id", "type", "name", "art_name"])
    return allocation.prizes_of_type(prizes, tier)


PRIZES_OF_TYPE_SQL = "SELECT id, name, art_name FROM prize WHERE type = 'Third Prize'"


def prize_match_count(spark: SparkSession, folder: str) -> DataFrame:
    """For each draw request, how many prizes carry the requested name."""
    requests = read_table(spark, folder, "draw_request", ["request_id", "prize_name"])
    return allocation.prize_match_count(_prizes(spark, folder), requests)


PRIZE_MATCH_COUNT_SQL = """
SELECT r.request_id,
       CAST((SELECT count(*) FROM prize p WHERE p.name = r.prize_name) AS BIGINT) AS matches
FROM draw_request r
"""

_HELD_SQL = "SELECT prize_id, count(*) AS awarded FROM candidate WHERE prize_id IS NOT NULL GROUP BY prize_id"


def remaining_stock(spark: SparkSession, folder: str) -> DataFrame:
    """Total, awarded and remaining stock of every prize."""
    return allocation.remaining_stock(_prizes(spark, folder), _candidates(spark, folder))


REMAINING_STOCK_SQL = f"""
SELECT p.id, p.name, p.count AS total,
       CAST(coalesce(h.awarded, 0) AS BIGINT) AS awarded,
       CAST(p.count - coalesce(h.awarded, 0) AS BIGINT) AS remaining
FROM prize p LEFT JOIN ({_HELD_SQL}) h ON h.prize_id = p.id
"""


def awarded_count(spark: SparkSession, folder: str, name: str = "Insulated Travel Mug") -> DataFrame:
    """How many people hold a prize with this exact name."""
    return allocation.awarded_count(_prizes(spark, folder), _candidates(spark, folder), name)


AWARDED_COUNT_SQL = """
SELECT CAST(count(*) AS BIGINT) AS awarded FROM candidate
WHERE prize_id IN (SELECT id FROM prize WHERE name = 'Insulated Travel Mug')
"""


def award_integrity(spark: SparkSession, folder: str) -> DataFrame:
    """Over-awarded prizes, negative stock and holders of unknown prizes."""
    return allocation.award_integrity(_prizes(spark, folder), _candidates(spark, folder))


AWARD_INTEGRITY_SQL = f"""
WITH held AS ({_HELD_SQL})
SELECT 'over_awarded' AS kind, p.id AS prize_id, CAST(h.awarded - p.count AS BIGINT) AS n
FROM prize p JOIN held h ON h.prize_id = p.id WHERE h.awarded > p.count
UNION ALL
SELECT 'negative_stock', id, count FROM prize WHERE count < 0
UNION ALL
SELECT 'dangling_holder', h.prize_id, CAST(h.awarded AS BIGINT) FROM held h
WHERE h.prize_id NOT IN (SELECT id FROM prize)
"""


def validate_draws(spark: SparkSession, folder: str) -> DataFrame:
    """Each draw request checked on its own against the current tables."""
    requests = read_table(spark, folder, "draw_request", ["request_id", "prize_name", "draw_count"])
    return allocation.validate_draws(requests, _prizes(spark, folder), _candidates(spark, folder))


def _check_sql(requests: str) -> str:
    """SQL giving ``request_id, prize_name, draw_count, ERROR`` for a request relation."""
    return f"""
    SELECT f.request_id, f.prize_name, f.draw_count, CASE
      WHEN f.draw_count IS NULL OR f.draw_count <= 0
        THEN 'Invalid Argument. draw_count is invalid: ' || coalesce(CAST(f.draw_count AS VARCHAR), 'NULL')
      WHEN f.matches <> 1
        THEN 'No such prize or more than 1: ' || coalesce(f.prize_name, 'NULL') || '. Prize number is ' || CAST(f.matches AS VARCHAR)
      WHEN f.draw_count > f.total - f.awarded
        THEN 'Prize is not enough. There are ' || CAST(f.total - f.awarded AS VARCHAR) || ' left, but you want ' || CAST(f.draw_count AS VARCHAR)
      END AS "ERROR"
    FROM (SELECT r.request_id, r.prize_name, r.draw_count, coalesce(n.matches, 0) AS matches, n.total,
                 coalesce(h.awarded, 0) AS awarded
          FROM ({requests}) r
          LEFT JOIN (SELECT name, count(*) AS matches, min(id) AS prize_id, min(count) AS total
                     FROM prize GROUP BY name) n ON n.name = r.prize_name
          LEFT JOIN ({_HELD_SQL}) h ON h.prize_id = n.prize_id) f
    """


VALIDATE_DRAWS_SQL = f"""
SELECT request_id, "ERROR" FROM ({_check_sql("SELECT request_id, prize_name, draw_count FROM draw_request")})
"""


def random_pick(spark: SparkSession, folder: str, n: int = 100, seed: int = SEED) -> DataFrame:
    """A reproducible uniform sample of n candidates, with or without a prize."""
    return allocation.random_pick(read_table(spark, folder, "candidate", ["id", "name"]), n, seed)


RANDOM_PICK_SQL = """
SELECT id, name, CAST(rk AS INTEGER) AS rank
FROM (SELECT id, name, row_number() OVER (ORDER BY md5('42:draw:' || id), id) AS rk FROM candidate)
WHERE rk <= 100
"""


def _draw_sql(prize_name: str, draw_count: int) -> str:
    request = f"SELECT CAST(0 AS BIGINT) AS request_id, '{prize_name}' AS prize_name, CAST({draw_count} AS BIGINT) AS draw_count"
    return f"""
    WITH chk AS ({_check_sql(request)}),
    pick AS (SELECT id, name FROM candidate WHERE prize_id IS NULL
             ORDER BY md5('42:draw:' || id), id LIMIT {draw_count})
    SELECT id, name, CAST(NULL AS VARCHAR) AS "ERROR" FROM pick WHERE (SELECT "ERROR" FROM chk) IS NULL
    UNION ALL
    SELECT NULL, NULL, "ERROR" FROM chk WHERE "ERROR" IS NOT NULL
    """


def current_candidates(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """The candidates with every award so far: the newest table under ``root`` and the awards logged since."""
    candidates = latest_table(spark, folder, "candidate", ["id", "name", "prize_id"], root)
    awards = TableStore(spark, root).read_log(AWARDS) if root else None
    if awards is None:
        return candidates
    return allocation.assign_prizes(candidates, bounded_broadcast(awards, allocation.AWARD_BROADCAST_ROWS))


def run_draw(spark: SparkSession, folder: str, store: TableStore, prize_name: str, draw_count: int, seed: int = SEED,
             new_version: bool = False) -> DataFrame:
    """One draw, published with its report.

    An accepted draw logs one award row for each winner and leaves the
    candidate table as it is: later draws and reports in the same place take the
    log into account.  With ``new_version`` it writes a new candidate table instead.
    """
    candidates = current_candidates(spark, folder, store.root)
    outcome = allocation.draw(candidates, _prizes(spark, folder, store.root), prize_name, draw_count, seed)
    report = store.stage(outcome.report, "draw_report")
    paths, ended = {"draw_report": report}, None
    if outcome.accepted:
        winners = spark.read.parquet(report).where("ERROR IS NULL")
        awards = winners.select("id", F.lit(outcome.prize_id).cast("bigint").alias("prize_id"))
        if new_version:
            new_table = allocation.assign_prizes(candidates, awards, draw_count <= allocation.AWARD_BROADCAST_ROWS)
            paths["candidate"], ended = store.stage(new_table, "candidate"), AWARDS
        else:
            entry = store.next_log_entry(AWARDS)
            paths[entry] = store.stage(awards, entry)
    store.point(paths, ended)
    return spark.read.parquet(report)


def publish_candidates(spark: SparkSession, folder: str, store: TableStore) -> DataFrame:
    """Write the logged awards into a new version of the candidate table."""
    path = store.stage(current_candidates(spark, folder, store.root), "candidate")
    store.point({"candidate": path}, ended=AWARDS)
    return spark.read.parquet(path)


def draw_round(spark: SparkSession, folder: str, prize_name: str = "Noise-Cancelling Earbuds",
               draw_count: int = 2, seed: int = SEED, root: str | None = None, new_version: bool = True) -> DataFrame:
    """Run one draw and return this round's winners (or the error row).

    Draws with the same ``root`` follow each other: each sees the awards before
    it.  An accepted draw writes a new candidate table; in a long series of
    draws, ``new_version=False`` leaves that to a later :func:`publish_candidates`.
    """
    return run_draw(spark, folder, job_store(spark, "draw", root), prize_name, draw_count, seed, new_version)


DRAW_ROUND_SQL = _draw_sql("Noise-Cancelling Earbuds", 2)


def draw_requests_batch(spark: SparkSession, folder: str, seed: int = SEED, root: str | None = None) -> DataFrame:
    """Apply all draw requests in request order; report winners and errors per request.

    Stages the report and the final candidate version, checks that no prize
    touched by an accepted request ends above its stock, and only then
    publishes both.
    """
    store = job_store(spark, "draw_requests", root)
    candidates = current_candidates(spark, folder, root)
    prizes = _prizes(spark, folder, root)
    requests = read_table(spark, folder, "draw_request", ["request_id", "prize_name", "draw_count"])
    outcome = allocation.draw_many(candidates, prizes, requests, seed)
    report_path = store.stage(outcome.report, "draw_report")
    candidate_path = store.stage(outcome.candidates, "candidate")
    touched = outcome.awards.select("prize_id").distinct()
    breaches = (
        allocation.remaining_stock(prizes, spark.read.parquet(candidate_path))
        .join(touched, F.col("id") == touched["prize_id"], "left_semi")
        .where(F.col("remaining") < 0)
        .count()
    )
    if breaches:
        raise AssertionError(f"{breaches} prizes would be awarded beyond stock; nothing published")
    store.point({"draw_report": report_path, "candidate": candidate_path}, ended=AWARDS)
    return spark.read.parquet(report_path)


def snapshot_winners(spark: SparkSession, folder: str, prize_id: int = 7) -> DataFrame:
    """Durable list of the current holders of one prize id."""
    store = TableStore(spark, run_dir(spark, "snapshot"))
    return store.write(allocation.snapshot_winners(_candidates(spark, folder), prize_id), "snapshot")


SNAPSHOT_WINNERS_SQL = "SELECT id FROM candidate WHERE prize_id = 7"


def new_winners(spark: SparkSession, folder: str, prize_name: str = "Insulated Travel Mug",
                draw_count: int = 1, seed: int = SEED) -> DataFrame:
    """Holders of a prize after one draw who were not holders before it."""
    store = TableStore(spark, run_dir(spark, "new_winners"))
    before = _candidates(spark, folder)
    prize_ids = _prizes(spark, folder).where(F.col("name") == F.lit(prize_name)).select(F.col("id").alias("prize_id"))
    snapshot = store.write(before.join(prize_ids, "prize_id", "left_semi").select("id"), "snapshot")
    run_draw(spark, folder, store, prize_name, draw_count, seed)
    return allocation.new_winners(current_candidates(spark, folder, store.root), snapshot, prize_ids)


NEW_WINNERS_SQL = f"""
SELECT name, id FROM ({_draw_sql("Insulated Travel Mug", 1)}) WHERE "ERROR" IS NULL
"""


def winner_report(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """All winners sorted by prize level, prize name, person name.

    With ``root``, those of the draws published there.
    """
    candidates = current_candidates(spark, folder, root)
    return allocation.list_winners(candidates, _prizes(spark, folder, root))


def winners_by_entry_file(spark: SparkSession, folder: str, seed: int = SEED) -> DataFrame:
    """Winners whom the load files added, with the file and line that supplied them.

    Loads all entries, applies the draw requests to the loaded table, and also
    publishes ``entry_file_summary``: people added and winners per load file.
    """
    store = job_store(spark, "winners_by_entry_file")
    candidates = _candidates(spark, folder)
    firsts, files = first_new_entries(candidates, entry_lines(spark, folder))
    firsts = staged(firsts, "entries")
    loaded = staged(candidates.unionByName(firsts.select("id", "name", F.lit(None).cast("bigint").alias("prize_id"))), "candidates")
    requests = read_table(spark, folder, "draw_request", ["request_id", "prize_name", "draw_count"])
    outcome = allocation.draw_many(loaded, _prizes(spark, folder), requests, seed)
    report = outcome.report.where("id IS NOT NULL").select("request_id", "id")
    winners = firsts.join(report, "id").join(outcome.awards, "id").select("id", "name", "prize_id", "request_id", "file", "line_no")
    path = store.stage(winners, "winners_by_entry_file")
    winners = spark.read.parquet(path)
    added = firsts.groupBy("file").agg(F.count(F.lit(1)).alias("added"))
    won = winners.groupBy("file").agg(F.count(F.lit(1)).alias("winners"))
    summary = files.join(added, "file", "left").join(won, "file", "left").fillna(0)
    summary_path = store.stage(summary, "entry_file_summary")
    return store.publish_all({"winners_by_entry_file": path, "entry_file_summary": summary_path})["winners_by_entry_file"]


WINNER_REPORT_SQL = """
SELECT row_number() OVER (ORDER BY p.level, p.name, c.name, c.id) AS position,
       c.name, c.id, p.type, p.name AS prize
FROM candidate c JOIN prize p ON c.prize_id = p.id
"""


def draw_fairness_audit(spark: SparkSession, folder: str, seeds: int = 64, winners: int = 10) -> DataFrame:
    """Chi-square tests that draws are uniform over eligible people across many seeds.

    One test asks whether kinds of people are favoured (``grouping`` = kind), the
    other whether single people are (id_bucket, with about ten wins expected in
    each).  One row per group: eligible, expected and observed wins, and its
    test's statistic, degrees of freedom and p-value (Wilson-Hilferty
    approximation), plus ``draws_exact``: every simulated draw had exactly
    min(winners, pool) winners.  Only the counts per group reach the driver.
    """
    per_stratum, per_seed = allocation.draw_fairness(_candidates(spark, folder), seeds, winners)
    rows = per_stratum.collect()
    tests = {g: [r for r in rows if r["grouping"] == g] for g in ("kind", "id_bucket")}
    pool = sum(r["eligible"] for r in tests["kind"])
    expected_each = min(winners, pool)
    exact = per_seed.where(F.col("winners") != expected_each).limit(1).count() == 0 and (
        pool == 0 or per_seed.count() == seeds
    )
    out = []
    for grouping, groups in tests.items():
        wins = [(r["stratum"], r["eligible"], seeds * expected_each * r["eligible"] / pool, r["observed"]) for r in groups]
        stat = sum((observed - expected) ** 2 / expected for _, _, expected, observed in wins)
        dof = max(len(groups) - 1, 1)
        z = ((stat / dof) ** (1 / 3) - (1 - 2 / (9 * dof))) / math.sqrt(2 / (9 * dof))
        out += [(grouping, *w, stat, dof, 0.5 * math.erfc(z / math.sqrt(2)), exact) for w in wins]
    return spark.createDataFrame(
        out,
        "grouping string, stratum string, eligible bigint, expected_wins double, observed_wins bigint, "
        "chi_square double, dof int, p_value double, draws_exact boolean",
    )


def draw_odds(spark: SparkSession, folder: str) -> DataFrame:
    """For each accepted draw request: people in the pool, winners and each person's chance."""
    requests = read_table(spark, folder, "draw_request", ["request_id", "prize_name", "draw_count"])
    return allocation.draw_odds(_candidates(spark, folder), _prizes(spark, folder), requests)
