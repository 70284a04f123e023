"""Prize allocation: stock checks, fair reproducible draws and winner reports.

Tables:

* prizes     ``id, level, type, name, count, art_name`` (``count`` is total
  stock and is never decremented; what is left is always derived);
* candidates ``id, name, prize_id`` (``prize_id`` null until the person wins);
* requests   ``request_id, prize_name, draw_count``, one row per draw call.

A draw ranks the people who hold no prize by ``md5('<seed>:draw:<id>')``
(ties by id) and awards the first ``draw_count`` of them.  Because the key
does not depend on partitioning, a draw is reproducible on any cluster and
consecutive draws with one seed walk down one ranking.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.keys import random_key
from tessera.functions.numbering import bounded_broadcast, number_rows, spread
from tessera.operators.draw_plan import draw_error, plan_requests
from tessera.tables import staged

# A pick of up to this many rows merges the best rows of every partition in
# one task; larger picks first find out how far down the ranking they reach.
TOP_K_LIMIT = 1_000
# Digits of the ranking key that tell how far: 16 ** 4 groups of people.
KEY_DIGITS = 4
# Awards are broadcast to the candidate table when at most this many rows.
AWARD_BROADCAST_ROWS = 100_000
# Prize catalogues are broadcast when at most this many rows.
PRIZE_BROADCAST_ROWS = 1_000_000

# Groups of people, by a checksum of their id, whose wins a fairness audit compares.
FAIRNESS_BUCKETS = 64
# How many people beyond the winners a simulated draw expects to rank.
FAIRNESS_REACH = 200

REPORT_SCHEMA = "request_id bigint, id string, name string, ERROR string"


def list_candidates(candidates: DataFrame) -> DataFrame:
    """Every candidate's name and id, unordered."""
    return candidates.select("name", "id")


def count_candidates(candidates: DataFrame) -> DataFrame:
    """One row ``n``: the number of candidate rows (0 when empty)."""
    return candidates.agg(F.count(F.lit(1)).alias("n"))


def eligible_candidates(candidates: DataFrame) -> DataFrame:
    """People who hold no prize of any kind: ``id, name``."""
    return candidates.where(F.col("prize_id").isNull()).select("id", "name")


def prizes_of_type(prizes: DataFrame, tier: str, columns: tuple[str, ...] = ("id", "name", "art_name")) -> DataFrame:
    """The prizes whose ``type`` equals ``tier`` exactly."""
    return prizes.where(F.col("type") == F.lit(tier)).select(*columns)


def _text_key(col: Column, collation: str | None) -> Column:
    """Text compared byte for byte, or under a Spark collation such as
    ``UTF8_LCASE`` or ``UNICODE_CI_AI_RTRIM``."""
    return col if collation is None else F.collate(col, collation)


def lookup_prize(prizes: DataFrame, name: str, collation: str | None = None) -> DataFrame:
    """Id and total stock of every prize named ``name`` (exactly, unless a collation is given)."""
    return prizes.where(_text_key(F.col("name"), collation) == _text_key(F.lit(name), collation)).select("id", "count")


def holders_per_prize(candidates: DataFrame) -> DataFrame:
    """``prize_id, awarded``: how many candidates hold each prize id."""
    return (
        candidates.where(F.col("prize_id").isNotNull())
        .groupBy("prize_id")
        .agg(F.count(F.lit(1)).alias("awarded"))
    )


def prize_match_count(prizes: DataFrame, requests: DataFrame, collation: str | None = None) -> DataFrame:
    """``request_id, matches``: prizes whose name equals the requested name."""
    per_name = prizes.groupBy(_text_key(F.col("name"), collation).alias("_name")).agg(F.count(F.lit(1)).alias("_matches"))
    wanted = _text_key(requests["prize_name"], collation)
    return requests.join(per_name, wanted == per_name["_name"], "left").select(
        "request_id", F.coalesce("_matches", F.lit(0)).cast("bigint").alias("matches")
    )


def remaining_stock(prizes: DataFrame, candidates: DataFrame) -> DataFrame:
    """``id, name, total, awarded, remaining`` for every prize, not clamped at 0."""
    held = holders_per_prize(candidates)
    return (
        prizes.select("id", "name", F.col("count").alias("total"))
        .join(held, F.col("id") == held["prize_id"], "left")
        .select(
            "id",
            "name",
            "total",
            F.coalesce("awarded", F.lit(0)).cast("bigint").alias("awarded"),
        )
        .withColumn("remaining", F.col("total") - F.col("awarded"))
    )


def awarded_count(prizes: DataFrame, candidates: DataFrame, name: str) -> DataFrame:
    """One row ``awarded``: holders of any prize named exactly ``name``."""
    ids = prizes.where(F.col("name") == F.lit(name)).select(F.col("id").alias("prize_id"))
    return candidates.join(ids, "prize_id", "left_semi").agg(F.count(F.lit(1)).alias("awarded"))


def award_integrity(prizes: DataFrame, candidates: DataFrame) -> DataFrame:
    """Over-awarded prizes, negative stock and holders of unknown prize ids.

    Rows ``kind, prize_id, n``: ``over_awarded`` (n = holders - count),
    ``negative_stock`` (n = count) and ``dangling_holder`` (n = holders).
    """
    held = holders_per_prize(candidates)
    catalogue = prizes.select(F.col("id").alias("prize_id"), "count")
    over = (
        catalogue.join(held, "prize_id")
        .where(F.col("awarded") > F.col("count"))
        .select(F.lit("over_awarded").alias("kind"), "prize_id", (F.col("awarded") - F.col("count")).alias("n"))
    )
    negative = catalogue.where(F.col("count") < 0).select(
        F.lit("negative_stock").alias("kind"), "prize_id", F.col("count").alias("n")
    )
    dangling = held.join(catalogue.select("prize_id"), "prize_id", "left_anti").select(
        F.lit("dangling_holder").alias("kind"), "prize_id", F.col("awarded").alias("n")
    )
    return over.unionByName(negative).unionByName(dangling)


def _request_facts(
    requests: DataFrame, prizes: DataFrame, candidates: DataFrame, collation: str | None = None
) -> DataFrame:
    """Each request with the facts its checks need, taken from the current tables.

    Columns: request_id, prize_name, draw_count, matches, prize_id, total,
    awarded (prize_id/total/awarded are only meaningful when matches = 1).
    """
    per_name = prizes.groupBy(_text_key(F.col("name"), collation).alias("_name")).agg(
        F.count(F.lit(1)).alias("matches"),
        F.min("id").alias("prize_id"),
        F.min("count").alias("total"),
    )
    held = holders_per_prize(candidates).withColumnRenamed("prize_id", "_held_id")
    stats = per_name.join(held, per_name["prize_id"] == held["_held_id"], "left").select(
        "_name", "matches", "prize_id", "total", F.coalesce("awarded", F.lit(0)).alias("awarded")
    )
    return requests.select("request_id", "prize_name", "draw_count").join(
        stats, _text_key(F.col("prize_name"), collation) == stats["_name"], "left"
    ).select(
        "request_id",
        "prize_name",
        "draw_count",
        F.coalesce("matches", F.lit(0)).cast("bigint").alias("matches"),
        "prize_id",
        "total",
        F.coalesce("awarded", F.lit(0)).cast("bigint").alias("awarded"),
    )


def validate_draws(
    requests: DataFrame, prizes: DataFrame, candidates: DataFrame, collation: str | None = None
) -> DataFrame:
    """``request_id, ERROR``: each request judged alone against the current tables.

    Prize names match byte for byte, or under ``collation`` when given.
    """
    facts = _request_facts(requests, prizes, candidates, collation)
    return facts.select(
        "request_id",
        draw_error(F.col("draw_count"), F.col("prize_name"), F.col("matches"), F.col("total"), F.col("awarded")).alias(
            "ERROR"
        ),
    )


def draw_order(seed: int) -> list[Column]:
    """The ranking of a draw: ``md5('<seed>:draw:<id>')``, ties by id."""
    return [random_key(seed, "draw", "id"), F.col("id")]


def ranked_prefix(rows: DataFrame, order: list[Column], n: int, rank_col: str = "rank", size: int | None = None) -> DataFrame:
    """The first ``n`` rows of ``rows`` in ``order`` with their 1-based rank.

    ``order`` starts with a hexadecimal key.  Small ``n`` uses a top-k, which
    keeps at most n rows per partition.  For large ``n`` a histogram of the
    keys' first digits gives the cut-off below which the n rows lie, so only
    those and a few more are sorted and numbered, not the whole table.  That is
    left out when ``size``, the number of rows if known, shows that most are wanted.
    """
    if n <= 0:
        return rows.limit(0).withColumn(rank_col, F.lit(0).cast("bigint"))
    keyed = rows.withColumns({f"_o{i}": c for i, c in enumerate(order)})
    keys = [F.col(f"_o{i}") for i in range(len(order))]
    if n <= TOP_K_LIMIT:
        top = keyed.orderBy(*keys).limit(n)
        ranked = top.withColumn(rank_col, F.row_number().over(Window.orderBy(*keys)).cast("bigint"))
    elif size is not None and n > size / 2:
        ranked = number_rows(keyed, keys, rank_col).where(F.col(rank_col) <= n)
    else:
        lead = F.substring(keys[0], 1, KEY_DIGITS)
        groups = keyed.groupBy(lead.alias("_lead")).agg(F.count(F.lit(1)).alias("_n"))
        reach = groups.select("_lead", F.sum("_n").over(Window.orderBy("_lead")).alias("_reach"))
        cut = reach.where(F.col("_reach") >= n).agg(F.min("_lead")).first()[0]
        near = keyed if cut is None else keyed.where(lead <= cut)
        ranked = number_rows(near, keys, rank_col).where(F.col(rank_col) <= n)
    return ranked.drop(*[f"_o{i}" for i in range(len(order))])


def random_pick(rows: DataFrame, n: int, seed: int) -> DataFrame:
    """Exactly ``min(n, rows)`` rows, uniformly without replacement, with rank."""
    return ranked_prefix(rows, draw_order(seed), n).withColumn("rank", F.col("rank").cast("int"))


def assign_prizes(candidates: DataFrame, awards: DataFrame, few: bool = False) -> DataFrame:
    """Set ``prize_id`` for the ids in ``awards(id, prize_id)``; others unchanged.

    ``few`` says the awards are known to be at most ``AWARD_BROADCAST_ROWS``, so
    they are broadcast and the candidate table is not shuffled.
    """
    won = awards.select("id", F.col("prize_id").alias("_won"))
    won = F.broadcast(won) if few else won
    return candidates.join(won, "id", "left").select(
        "id", "name", F.coalesce(F.col("prize_id"), F.col("_won")).alias("prize_id")
    )


@dataclass
class DrawOutcome:
    """The candidates after the draw, this draw's report rows and its awards."""

    candidates: DataFrame
    report: DataFrame
    awards: DataFrame
    accepted: bool
    prize_id: int | None = None


def draw(
    candidates: DataFrame,
    prizes: DataFrame,
    prize_name: str | None,
    draw_count: int | None,
    seed: int,
    collation: str | None = None,
) -> DrawOutcome:
    """One draw: validate, pick among people without a prize, record the awards.

    The report has one row per winner (``id, name, ERROR`` null), or a single
    row with ``ERROR`` set when a check fails, in which case nothing changes.
    A short pool gives fewer winners and no error.
    """
    spark = candidates.sparkSession
    request = spark.createDataFrame([(0, prize_name, draw_count)], "request_id bigint, prize_name string, draw_count bigint")
    facts = _request_facts(request, prizes, candidates, collation).withColumn(
        "ERROR",
        draw_error(F.col("draw_count"), F.col("prize_name"), F.col("matches"), F.col("total"), F.col("awarded")),
    )
    checked = facts.select("ERROR", "prize_id").first()
    if checked["ERROR"] is not None:
        report = spark.createDataFrame([(None, None, checked["ERROR"])], "id string, name string, ERROR string")
        return DrawOutcome(candidates, report, spark.createDataFrame([], "id string, prize_id bigint"), False)
    winners = random_pick(eligible_candidates(candidates), int(draw_count), seed)
    awards = winners.select("id", F.lit(checked["prize_id"]).cast("bigint").alias("prize_id"))
    report = winners.select("id", "name", F.lit(None).cast("string").alias("ERROR"))
    few = int(draw_count) <= AWARD_BROADCAST_ROWS
    return DrawOutcome(assign_prizes(candidates, awards, few), report, awards, True, checked["prize_id"])


def award_places(
    people: DataFrame, order: list[Column], candidates: DataFrame, prizes: DataFrame, requests: DataFrame, collation: str | None = None
) -> tuple[DataFrame, DataFrame, int]:
    """Apply draw requests in ``request_id`` order to ``people``, each seeing earlier awards.

    The people are ranked once by ``order``: :func:`plan_requests` gives every
    accepted request its places in that one ranking, and the people at those
    places win.  ``candidates`` tells who holds a prize already.  Returns the
    plan, the winners (``people`` with ``request_id`` and ``prize_id``) and their number.
    """
    pool = people.count()
    plan = staged(plan_requests(_request_facts(requests, prizes, candidates, collation), pool), "draw-plan")
    total, slices = plan.agg(F.coalesce(F.sum("winners"), F.lit(0)), F.count_if(F.col("winners") > 0)).first()

    # Places are matched to slices by a coarse bucket of the place.  There are
    # at least as many buckets as slices, so few slices meet in one.
    width = max(1, total // max(4096, slices))
    first, last = F.col("placed"), F.col("placed") + F.col("winners") - 1
    parts = plan.where("winners > 0").select(
        "request_id", "prize_id", first.alias("first"), last.alias("last"), F.explode(F.sequence(F.floor(first / width), F.floor(last / width))).alias("_bucket")
    )
    place = F.col("rank") - 1
    winners = (
        ranked_prefix(people, order, total, size=pool)
        .withColumn("_bucket", F.floor(place / width))
        .join(F.broadcast(parts) if slices <= AWARD_BROADCAST_ROWS else parts, "_bucket")
        .where(place.between(F.col("first"), F.col("last")))
        .select(*people.columns, "request_id", "prize_id")
    )
    return plan, winners, total


def draw_many(
    candidates: DataFrame, prizes: DataFrame, requests: DataFrame, seed: int, collation: str | None = None
) -> DrawOutcome:
    """Apply draw requests in ``request_id`` order, each seeing earlier awards.

    Equivalent to calling :func:`draw` once per request, but the candidates are
    ranked only once.
    """
    spark = candidates.sparkSession
    plan, winners, total = award_places(eligible_candidates(candidates), draw_order(seed), candidates, prizes, requests, collation)
    nobody = F.lit(None).cast("string")
    without_winners = plan.where("winners = 0").select("request_id", nobody.alias("id"), nobody.alias("name"), "ERROR")
    if not total:
        return DrawOutcome(candidates, without_winners, spark.createDataFrame([], "id string, prize_id bigint"), False)
    winners = staged(winners, "draw-winners")
    report = winners.select("request_id", "id", "name", nobody.alias("ERROR")).unionByName(without_winners)
    awards = winners.select("id", "prize_id")
    return DrawOutcome(assign_prizes(candidates, awards, total <= AWARD_BROADCAST_ROWS), report, awards, True)


def snapshot_winners(candidates: DataFrame, prize_id: int) -> DataFrame:
    """Ids of the current holders of ``prize_id`` (materialise it to freeze it)."""
    return candidates.where(F.col("prize_id") == F.lit(prize_id)).select("id")


def new_winners(candidates: DataFrame, snapshot: DataFrame, prize_ids: DataFrame) -> DataFrame:
    """``name, id`` of holders of ``prize_ids(prize_id)`` who are not in ``snapshot``.

    Ids are never null, so the anti join equals ``NOT IN``.
    """
    holders = candidates.join(prize_ids, "prize_id", "left_semi")
    return holders.join(snapshot.select("id"), "id", "left_anti").select("name", "id")


def join_winners(candidates: DataFrame, prizes: DataFrame) -> DataFrame:
    """Holders joined to their prize: ``prize_id, id, name, level, type, prize``.

    An inner equi-join: people without a prize and holders of unknown prize
    ids drop out.  The catalogue (without its art) is broadcast when small.
    """
    catalogue = bounded_broadcast(
        prizes.select(F.col("id").alias("prize_id"), "level", "type", F.col("name").alias("prize")),
        PRIZE_BROADCAST_ROWS,
    )
    return candidates.where(F.col("prize_id").isNotNull()).join(catalogue, "prize_id")


def list_winners(candidates: DataFrame, prizes: DataFrame, collation: str | None = None) -> DataFrame:
    """All winners: ``position, name, id, type, prize``.

    Ordered by prize level, prize name, person name, then id (byte order, or
    names under ``collation``); candidates with no prize or an unknown prize
    id are left out.  The numbering is done across the cluster, not in one task.
    """
    winners = join_winners(candidates, prizes)
    order = [F.col("level"), _text_key(F.col("prize"), collation), _text_key(F.col("name"), collation), F.col("id")]
    numbered = number_rows(winners, order, "position")
    return numbered.select("position", "name", "id", "type", "prize")


def fairness_strata(candidates: DataFrame) -> Column:
    """Groups a fair draw must not favour: generated demo rows, the kiosk
    default name, ids with upper case, and everyone else."""
    return (
        F.when(F.col("id").rlike(r"^abc\d+$"), F.lit("demo"))
        .when(F.col("name") == "guest", F.lit("guest_name"))
        .when(F.col("id") != F.lower("id"), F.lit("upper_case_id"))
        .otherwise(F.lit("other"))
    )


def fairness_key() -> Column:
    """The draw's own key, with the seed taken from the column ``seed``."""
    return F.md5(F.concat(F.col("seed").cast("string"), F.lit(":draw:"), F.col("id")))


def draw_fairness(candidates: DataFrame, seeds: int, winners: int) -> tuple[DataFrame, DataFrame]:
    """Simulate ``seeds`` draws of ``winners`` people and count wins in two groupings.

    ``kind`` groups people by :func:`fairness_strata`.  ``id_bucket`` deals them
    over ``FAIRNESS_BUCKETS`` groups of about equal size by a checksum of their
    id, so that someone who wins too often stands out in a pool of any size.

    Every eligible person gets one draw key per seed (the draw's own md5 key),
    and each seed keeps its top ``winners``.  Keys are spread evenly, so only
    those below a bound that about ``FAIRNESS_REACH`` people more than needed
    should pass are ranked.  Should any seed find too few there, the bound is raised,
    in the end to everyone.  Returns (counts per group
    ``grouping, stratum, eligible, observed``, per-seed winner counts ``seed, winners``).
    """
    bucket = F.crc32("id") % FAIRNESS_BUCKETS
    eligible = eligible_candidates(candidates).select("id", fairness_strata(candidates).alias("kind"), bucket.cast("string").alias("id_bucket"))
    keyed = spread(eligible).select("*", F.explode(F.sequence(F.lit(1), F.lit(seeds))).alias("seed")).withColumn("_k", fairness_key())
    pool, reach = eligible.count(), winners + FAIRNESS_REACH
    while True:
        # a person without an id has no key and comes first, as in any ascending order
        below = F.coalesce("_k", F.lit("")) < f"{reach * 16**12 // max(pool, 1):012x}"
        near = keyed.where(below) if reach < pool else keyed
        place = F.row_number().over(Window.partitionBy("seed").orderBy("_k", "id"))
        ranked = staged(near.withColumn("_r", place).where(F.col("_r") <= winners), "simulated-draws")
        if reach >= pool or ranked.count() == seeds * min(winners, pool):
            break
        reach *= 16
    observed = ranked.groupBy("kind", "id_bucket").agg(F.count(F.lit(1)).alias("observed"))
    sizes = eligible.groupBy("kind", "id_bucket").agg(F.count(F.lit(1)).alias("eligible"))
    counts = sizes.join(observed, ["kind", "id_bucket"], "left").fillna(0, ["observed"])
    per_stratum = counts.unpivot(["eligible", "observed"], ["kind", "id_bucket"], "grouping", "stratum").groupBy("grouping", "stratum").agg(
        F.sum("eligible").alias("eligible"), F.sum("observed").alias("observed")
    )
    per_seed = ranked.groupBy("seed").agg(F.count(F.lit(1)).alias("winners"))
    return per_stratum, per_seed


def draw_odds(candidates: DataFrame, prizes: DataFrame, requests: DataFrame) -> DataFrame:
    """Each accepted request's pool, winners and every eligible person's chance.

    Rows ``request_id, prize_id, pool, winners, odds, left_after`` for the
    requests :func:`draw_many` accepts, in the same fold: ``pool`` is the
    number of people without a prize just before the request, ``odds`` =
    winners / pool (null for an empty pool) and ``left_after`` the prize's
    stock left afterwards.
    """
    plan = plan_requests(_request_facts(requests, prizes, candidates), eligible_candidates(candidates).count())
    odds = F.when(F.col("pool") > 0, F.col("winners") / F.col("pool"))
    return plan.where("ERROR IS NULL").select("request_id", "prize_id", "pool", "winners", odds.alias("odds"), "left_after")
