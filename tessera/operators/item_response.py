"""Question difficulty and attempt ability, estimated together.

An answer is right with chance 1 / (1 + exp(difficulty - ability)).  The
estimates maximise the log-likelihood of all answers minus half the sum of the
squares of all abilities and difficulties, which has exactly one maximum.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.numbering import bounded_broadcast, number_rows
from tessera.tables import staged

TOLERANCE = 1e-8
ABILITY_STEPS = 100
GRID = 64  # points per unit of ability at which the mean chance is tabulated
# The difficulties of at most this many questions are sent to every task; more are joined to the papers.
SENT_QUESTIONS = 1_000_000

_SUMS = "number bigint, _p double, _v double, _a double, _n double"


def chance(ability: Column, difficulty: Column) -> Column:
    """Chance of a right answer."""
    return 1 / (1 + F.exp(difficulty - ability))


def _short(step: Column) -> Column:
    """A Newton step of at most 1: the slope changes little over that distance, so steps never run away."""
    return F.greatest(F.least(step, F.lit(1.0)), F.lit(-1.0))


def best_abilities(right: np.ndarray, difficulties: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The best ability of each paper, and the chance of a right answer to each of its questions.

    ``difficulties`` lists the questions of all papers, ``sizes`` how many each
    has (at least one).  A paper's result depends on no other paper.
    """
    starts = np.cumsum(sizes) - sizes
    ability, moving = np.zeros(len(sizes)), np.ones(len(sizes), bool)
    for _ in range(ABILITY_STEPS):
        p = 1 / (1 + np.exp(difficulties - np.repeat(ability, sizes)))
        step = (right - ability - np.add.reduceat(p, starts)) / (1 + np.add.reduceat(p * (1 - p), starts))
        ability += np.where(moving, np.clip(step, -1, 1), 0)
        moving &= np.abs(step) > 1e-12
        if not moving.any():
            break
    return ability, 1 / (1 + np.exp(difficulties - np.repeat(ability, sizes)))


def _solved(batches: Iterator[pa.RecordBatch], sent: np.ndarray | None) -> Iterator[tuple]:
    """Each batch of papers with its question numbers, the papers' sizes and abilities, and the chances."""
    for batch in batches:
        if batch.num_rows:
            listed = batch.column("numbers")
            numbers, sizes = listed.flatten().to_numpy(), np.diff(listed.offsets.to_numpy())
            difficulties = batch.column("difficulties").flatten().to_numpy() if sent is None else sent[numbers]
            yield batch, numbers, sizes, *best_abilities(batch.column("right").to_numpy(), difficulties, sizes)


def _question_sums(sent: np.ndarray | None) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """What the papers of each batch say about each of their questions."""

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, numbers, sizes, ability, p in _solved(batches, sent):
            found, at = np.unique(numbers, return_inverse=True)
            each = (p, p * (1 - p), np.repeat(ability / sizes, sizes), np.repeat(1 / sizes, sizes))
            totals = [pa.array(np.bincount(at, weights)) for weights in each]
            yield pa.RecordBatch.from_arrays([pa.array(found), *totals], ["number", "_p", "_v", "_a", "_n"])

    return sums


def _paper_abilities(sent: np.ndarray | None) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The ability behind each paper."""

    def abilities(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, _, _, ability, _ in _solved(batches, sent):
            yield pa.RecordBatch.from_arrays([batch.column("attempt_id"), pa.array(ability)], ["attempt_id", "ability"])

    return abilities


def _ready(papers: DataFrame, current: DataFrame, questions: int) -> tuple[DataFrame, np.ndarray | None]:
    """Papers and the difficulties by question number, or papers that list their difficulties themselves."""
    if questions <= SENT_QUESTIONS:
        numbered = current.select("number", "difficulty").toPandas()
        sent = np.zeros(questions)
        sent[numbered["number"]] = numbered["difficulty"]
        return papers, sent
    each = papers.select("attempt_id", "right", F.explode("numbers").alias("number")).join(current.select("number", "difficulty"), "number")
    listed = each.groupBy("attempt_id", "right").agg(F.sort_array(F.collect_list(F.struct("number", "difficulty"))).alias("q"))
    return listed.select("attempt_id", "right", F.col("q.number").alias("numbers"), F.col("q.difficulty").alias("difficulties")), None


def fit(answers: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Difficulties (question_id, difficulty, answered, right) and abilities (attempt_id, ability).

    ``answers`` has one row ``attempt_id, question_id, is_correct`` per answered
    position.  They are grouped once, into one row per attempt that lists its
    question numbers.  Every pass finds each attempt's best ability, moves each
    difficulty one Newton step, and then shifts all of them to their best
    common level, until no difficulty moves any more.  A pass shuffles only sums
    per question, and sends the difficulties to the tasks while they are few.
    """
    answers = staged(answers.select("attempt_id", "question_id", "is_correct"), "answers")
    totals = answers.groupBy("question_id").agg(F.count(F.lit(1)).alias("answered"), F.count_if("is_correct").alias("right"))
    unset = {c: F.lit(0.0) for c in ("difficulty", "_last", "_moved")}
    current = staged(number_rows(totals, ["question_id"], "number", 0).withColumns(unset), "difficulties")
    questions = current.count()
    numbers = bounded_broadcast(current.select("question_id", "number"), SENT_QUESTIONS)
    papers = answers.join(numbers, "question_id").groupBy("attempt_id").agg(
        F.count_if("is_correct").cast("double").alias("right"), F.sort_array(F.collect_list("number")).alias("numbers")
    )
    papers = staged(papers, "papers")
    smallest = 0.0
    while True:
        ready, sent = _ready(papers, current, questions)
        sums = ready.mapInArrow(_question_sums(sent), _SUMS).groupBy("number").agg(*(F.sum(c).alias(c) for c in ("_p", "_v", "_a", "_n")))
        step = _short((F.col("_p") - F.col("right") - F.col("difficulty")) / (1 + F.col("_v")))
        moved = staged(current.join(sums, "number").withColumn("_new", F.col("difficulty") + step), "difficulties")
        level = (F.sum("_a") + F.sum("_new")) / (F.sum("_n") + F.count(F.lit(1)))
        level = moved.agg(level.alias("level")).first()["level"] or 0.0
        aim = F.col("_new") - level
        move = aim - F.col("difficulty")
        turn = move - F.col("_moved")
        change, along, bend = moved.agg(F.max(F.abs(move)), F.sum(move * turn), F.sum(turn * turn)).first()
        change = change or 0.0
        done = change < TOLERANCE
        # groups of questions that share few papers settle slowly: go on along the last two moves while they shrink
        ahead = along / bend if not done and bend and change < smallest else 0.0
        smallest = min(smallest or change, change)
        current = moved.select(
            "number", "question_id", "answered", "right",
            (aim - ahead * (aim - F.col("_last"))).alias("difficulty"), aim.alias("_last"), move.alias("_moved"),
        )
        if done:
            current = staged(current, "difficulties")
            ready, sent = _ready(papers, current, questions)
            abilities = ready.mapInArrow(_paper_abilities(sent), f"attempt_id {papers.schema['attempt_id'].dataType.simpleString()}, ability double")
            return current.select("question_id", "difficulty", "answered", "right"), abilities


def mean_chance(abilities: DataFrame, difficulties: DataFrame) -> DataFrame:
    """``abilities`` with ``mean_chance``: the mean chance of a right answer over all questions.

    The mean depends on the ability alone and is very smooth, so it is computed
    on a fine grid with its slope and interpolated; the error is below 1e-10.
    Without any question the mean is null.
    """
    cell = F.floor(F.col("ability") * GRID)
    low, high = abilities.agg(F.min(cell), F.max(cell)).first()
    points = F.explode(F.sequence(F.lit(low or 0), F.lit((high or 0) + 1))).alias("_cell")
    p = chance(F.col("_cell") / GRID, F.col("difficulty"))
    grid = difficulties.select("difficulty", points).groupBy("_cell").agg(F.avg(p).alias("_m"), (F.avg(p * (1 - p)) / GRID).alias("_s"))
    grid = staged(grid, "chances")
    after = grid.select((F.col("_cell") - 1).alias("_cell"), F.col("_m").alias("_m1"), F.col("_s").alias("_s1"))
    t = F.col("ability") * GRID - F.col("_cell")
    value = (
        (1 + 2 * t) * (1 - t) * (1 - t) * F.col("_m")
        + t * (1 - t) * (1 - t) * F.col("_s")
        + t * t * (3 - 2 * t) * F.col("_m1")
        + t * t * (t - 1) * F.col("_s1")
    )
    placed = abilities.withColumn("_cell", cell).join(grid.join(after, "_cell"), "_cell", "left")
    return placed.withColumn("mean_chance", value).drop("_cell", "_m", "_s", "_m1", "_s1")
