"""Reports over whole events, against hand-written results, plain versions and their laws."""

from __future__ import annotations

import random

import numpy as np
import pytest

from tessera.operators import assessment, item_response
from tessera.plans import draws, entries, event, quiz
from tessera.tables import staged
from tests.conftest import rows_of


def _plain_fit(answers: list[tuple[int, str, bool]]) -> tuple[dict, dict]:
    """Newton steps on all abilities and difficulties at once."""
    people, questions = sorted({a for a, _, _ in answers}), sorted({q for _, q, _ in answers})
    who = np.array([people.index(a) for a, _, _ in answers])
    what = np.array([len(people) + questions.index(q) for _, q, _ in answers])
    right = np.array([r for _, _, r in answers], float)
    x = np.zeros(len(people) + len(questions))
    for _ in range(60):
        p = 1 / (1 + np.exp(x[what] - x[who]))
        slope, curve = -x, -np.eye(len(x))
        np.add.at(slope, who, right - p)
        np.add.at(slope, what, p - right)
        for a, b, sign in ((who, who, -1), (what, what, -1), (who, what, 1), (what, who, 1)):
            np.add.at(curve, (a, b), sign * p * (1 - p))
        x = x - np.linalg.solve(curve, slope)
    return dict(zip(people, x, strict=False)), dict(zip(questions, x[len(people):], strict=True))


def test_abilities_and_difficulties_are_the_best_ones(spark):
    coin = random.Random(5)
    answers = [(a, f"q{q}", coin.random() < (a + q) / 24) for a in range(12) for q in coin.sample(range(12), 6)]
    answers += [(12, f"q{q}", True) for q in range(6)] + [(13, f"q{q}", False) for q in range(6)] + [(13, "q1", False)]
    people, questions = _plain_fit(answers)
    difficulties, abilities = item_response.fit(spark.createDataFrame(answers, "attempt_id long, question_id string, is_correct boolean"))
    found = {r["question_id"]: r["difficulty"] for r in difficulties.collect()}
    assert found.keys() == questions.keys() and all(abs(found[q] - questions[q]) < 1e-6 for q in found)
    rated = {r["attempt_id"]: r for r in item_response.mean_chance(abilities, difficulties).collect()}
    assert rated.keys() == people.keys()
    for a, row in rated.items():
        assert abs(row["ability"] - people[a]) < 1e-6
        assert abs(row["mean_chance"] - np.mean([1 / (1 + np.exp(d - people[a])) for d in questions.values()])) < 1e-6


@pytest.mark.parametrize("sent", [0, 1_000_000])
def test_answers_are_grouped_once_for_banks_of_any_size(spark, monkeypatch, sent):
    read = []

    def recorded(df, label):
        read.append((label, df.inputFiles()))
        return staged(df, label)

    monkeypatch.setattr(item_response, "staged", recorded)
    monkeypatch.setattr(item_response, "SENT_QUESTIONS", sent)
    coin = random.Random(6)
    answers = [(a, f"q{q}", coin.random() < 0.6) for a in range(9) for q in coin.sample(range(8), 5)]
    people, questions = _plain_fit(answers)
    difficulties, abilities = item_response.fit(spark.createDataFrame(answers, "attempt_id long, question_id string, is_correct boolean"))
    assert all(abs(r["difficulty"] - questions[r["question_id"]]) < 1e-6 for r in difficulties.collect())
    assert all(abs(r["ability"] - people[r["attempt_id"]]) < 1e-6 for r in abilities.collect())
    passes = [files for label, files in read if label == "difficulties"][1:]
    assert passes and not any("/answers/" in file for files in passes for file in files)


def test_fit_without_answers(spark):
    difficulties, abilities = item_response.fit(spark.createDataFrame([], "attempt_id long, question_id string, is_correct boolean"))
    lonely = spark.createDataFrame([(1, 0.0)], "attempt_id long, ability double")
    assert difficulties.count() == abilities.count() == 0
    assert [r["mean_chance"] for r in item_response.mean_chance(lonely, difficulties).collect()] == [None]


def test_adjusted_scores_cover_gradable_attempts(spark, data_root):
    folder = f"{data_root}/odd"
    rows = quiz.paper_adjusted_scores(spark, folder)
    assert rows_of(rows.select("attempt_id", "participant", "score")) == rows_of(quiz.grade_attempts(spark, folder).drop("missed"))
    assert rows.where("adjusted_score IS NULL OR adjusted_score NOT BETWEEN 0 AND 100").count() == 0


def test_option_report(spark):
    bank = spark.createDataFrame(
        [("q", [("a", True), ("a", None), ("b", False), (None, True)]), ("r", [("x", True)])],
        "question_id string, answers array<struct<content:string,isCorrect:boolean>>",
    )
    graded = spark.createDataFrame(
        [(1, "q", ["a", "a"], 5), (2, "q", ["b", "c"], 0), (2, "gone", ["a"], 5), (3, "q", ["a"], 0)],
        "attempt_id long, question_id string, selected array<string>, points long",
    )
    got = sorted(map(tuple, assessment.option_report(graded, bank).collect()))
    assert got == [("q", "a", True, 3, 2, 2.5), ("q", "b", False, 3, 1, 5.0), ("r", "x", True, 0, 0, None)]


def test_prize_event(spark, data_root, tmp_path):
    folder, root = f"{data_root}/sf0.001", str(tmp_path / "event")
    winners = event.run_prize_event(spark, folder, root=root).collect()
    assert [r["position"] for r in sorted(winners, key=lambda r: r["position"])] == list(range(1, len(winners) + 1))
    names = {r["id"]: r["prize"] for r in winners}
    assert len(names) == len(winners)
    before = {r["id"]: r["prize"] for r in draws.winner_report(spark, folder).collect()}
    assert before.items() <= names.items() and len(before) < len(names)
    people = {r["id"] for r in entries.load_entries_ignore(spark, folder).collect()}
    assert names.keys() <= people
    again = draws.draw_round(spark, folder, "Insulated Travel Mug", 1, root=root).collect()
    assert all(r["ERROR"] or r["id"] not in names for r in again)
