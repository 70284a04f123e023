"""Property and fairness checks: the draw fold, text decoding, and uniform sampling."""

from __future__ import annotations

import math
from collections import Counter

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tessera.functions.text import decode_tab_field, sql_value
from tessera.operators import allocation, sampling

PRIZE_IDS = [1, 2, 3]


@st.composite
def draw_cases(draw):
    totals = {p: draw(st.integers(-2, 12)) for p in PRIZE_IDS}
    held = {p: draw(st.integers(0, 4)) for p in PRIZE_IDS}
    pool = draw(st.integers(0, 25))
    requests = draw(
        st.lists(
            st.tuples(st.sampled_from(PRIZE_IDS + [None]), st.one_of(st.none(), st.integers(-2, 9))), max_size=12
        )
    )
    return totals, held, pool, requests


def _facts(totals, held, requests):
    rows = []
    for i, (pid, count) in enumerate(requests):
        rows.append(
            {
                "request_id": i,
                "prize_name": None if pid is None else f"p{pid}",
                "draw_count": count,
                "matches": 0 if pid is None else 1,
                "prize_id": pid,
                "total": None if pid is None else totals[pid],
                "awarded": None if pid is None else held[pid],
            }
        )
    return rows


def _one_by_one(totals, held, pool, requests):
    """Per request: places given out before it, winners and stock left; None if it is rejected."""
    awarded, left, place, out = dict(held), pool, 0, []
    for pid, count in requests:
        if count is None or count <= 0 or pid is None or count > totals[pid] - awarded[pid]:
            out.append(None)
            continue
        grant = min(count, left)
        awarded[pid] += grant
        out.append((place, grant, totals[pid] - awarded[pid]))
        place += grant
        left -= grant
    assert all(awarded[p] <= max(totals[p], held[p]) for p in PRIZE_IDS) and place <= pool
    return out


_TEXT = st.text(alphabet=st.sampled_from(list("ab \\'\t\n\"NUL,;()-#中é")), max_size=12)


@settings(max_examples=5, deadline=None)
@given(st.lists(st.one_of(st.none(), _TEXT), min_size=1, max_size=40))
def test_escaped_text_decodes_to_itself(spark, values):
    def tab_escape(v):
        return "\\N" if v is None else v.replace("\\", "\\\\").replace("\t", "\\t").replace("\n", "\\n")

    def sql_escape(v):
        return "NULL" if v is None else "'" + v.replace("\\", "\\\\").replace("'", "\\'") + "'"

    df = spark.createDataFrame([(tab_escape(v), sql_escape(v)) for v in values], "tab string, sql string")
    got = df.select(decode_tab_field(F.col("tab")).alias("a"), sql_value(F.col("sql")).alias("b")).collect()
    assert [r["a"] for r in got] == values
    assert [r["b"] for r in got] == values


def _chi_square_p(counts: list[int]) -> float:
    n = sum(counts)
    k = len(counts)
    expected = n / k
    stat = sum((c - expected) ** 2 / expected for c in counts)
    dof = k - 1
    z = ((stat / dof) ** (1 / 3) - (1 - 2 / (9 * dof))) / math.sqrt(2 / (9 * dof))
    return 0.5 * math.erfc(z / math.sqrt(2))


def test_picks_papers_and_shuffles_are_uniform(spark):
    people = spark.range(0, 2000).select(F.concat(F.lit("u"), F.col("id").cast("string")).alias("id"), F.lit("n").alias("name"))
    wins = Counter()
    for seed in range(40):
        wins.update(r["id"][-1] for r in allocation.random_pick(people, 50, seed).collect())
    assert _chi_square_p([wins[str(d)] for d in range(10)]) > 0.001
    attempts = spark.range(0, 3000).withColumnRenamed("id", "attempt_id")
    firsts = Counter(r["question_id"] for r in sampling.sample_papers(attempts, spark.range(12).selectExpr("cast(id AS string) AS question_id"), 42, 5).where("position = 1").collect())
    assert _chi_square_p([firsts[str(i)] for i in range(12)]) > 0.001
    bank = spark.createDataFrame(
        [("q", "t", None, None, "SingleChoice", [("a", True), ("b", False), ("c", False), ("d", False)])],
        "question_id string, title string, description string, level string, type string, answers array<struct<content:string,isCorrect:boolean>>",
    )
    papers = attempts.select("attempt_id", F.lit(1).alias("position"), F.lit("q").alias("question_id"))
    slots = Counter(r["content"] for r in sampling.shuffle_options(papers, bank, 42).where("slot = 1").collect())
    assert _chi_square_p([slots[c] for c in "abcd"]) > 0.001
