"""Grading rules and paper sampling on small tables built here."""

from __future__ import annotations

from collections import Counter


from tessera.operators import assessment, sampling
from tessera.plans import quiz
from tessera.tables import read_table
from tests.conftest import rows_of

BANK_SCHEMA = "question_id string, title string, description string, level string, type string, answers array<struct<content:string,isCorrect:boolean>>"


def _bank(spark):
    return spark.createDataFrame(
        [
            ("s", "Single", None, "1", "SingleChoice", [("a", True), ("b", False), ("c", None)]),
            ("m", "Multi", None, "1", "MultipleChoice", [("a", True), ("b", True), ("c", None)]),
            ("z", "None right", None, None, "SingleChoice", [("a", False), ("b", None)]),
        ],
        BANK_SCHEMA,
    )


def test_grading_table(spark):
    cases = [
        ("s", ["a"], True), ("s", ["b"], False), ("s", ["A"], False), ("s", ["a", "b"], False),
        ("m", ["b", "a"], True), ("m", ["a"], False), ("m", ["a", "b", "c"], False), ("m", ["a", "a"], False),
        ("z", ["a"], False), ("gone", ["a"], False),
    ]
    papers = spark.createDataFrame([(i, 1, q) for i, (q, _, _) in enumerate(cases)], "attempt_id long, position int, question_id string")
    responses = spark.createDataFrame(
        [(i, q, sel, None) for i, (q, sel, _) in enumerate(cases)],
        "attempt_id long, question_id string, selected array<string>, answered_at timestamp",
    )
    got = {r["attempt_id"]: (r["is_correct"], r["points"]) for r in assessment.grade_responses(papers, responses, _bank(spark)).collect()}
    assert got == {i: (want, 5 if want else 0) for i, (_, _, want) in enumerate(cases)}


def test_attempt_validity_reasons(spark):
    attempts = spark.createDataFrame(
        [(1, "ann", None), (2, "", None), (3, "bo", None), (4, "cy", None), (5, " ", None), (6, "di", None)],
        "attempt_id long, participant string, started_at timestamp",
    )
    papers = spark.createDataFrame(
        [(1, 1, "s"), (1, 1, "s"), (2, 1, "s"), (3, 1, "s"), (4, 1, "s"), (4, 2, "m"), (5, 1, "s"), (7, 1, "s")],
        "attempt_id long, position int, question_id string",
    )
    responses = spark.createDataFrame(
        [(1, "s", ["a"], None), (1, "s", ["a"], None), (1, "m", ["x"], None), (2, "s", ["a"], None),
         (3, "s", ["a"], None), (3, "s", ["b"], None), (4, "s", ["a"], None), (4, "m", [], None), (5, "s", ["a"], None),
         (7, "s", ["a"], None)],
        "attempt_id long, question_id string, selected array<string>, answered_at timestamp",
    )
    got = {r["attempt_id"]: r["reason"] for r in assessment.validate_attempts(attempts, papers, responses).collect()}
    assert got == {1: None, 2: "no_participant", 3: "conflicting_answers", 4: "unanswered", 5: None, 6: "no_paper", 7: "no_attempt"}
    scores, _, _ = assessment.grade_attempts(attempts, papers, responses, _bank(spark))
    assert sorted((r["attempt_id"], r["score"], r["missed"]) for r in scores.collect()) == [(1, 5, []), (5, 5, [])]


def test_papers_are_distinct_reproducible_and_capped_by_bank(spark):
    attempts = spark.range(1, 201).withColumnRenamed("id", "attempt_id")
    bank = spark.range(1, 8).selectExpr("cast(id AS string) AS question_id")
    papers = sampling.sample_papers(attempts, bank, seed=42, n=20).collect()
    per = Counter(r["attempt_id"] for r in papers)
    assert set(per.values()) == {7}
    again = sampling.sample_papers(attempts.repartition(5), bank, seed=42, n=20).collect()
    assert sorted(map(tuple, papers)) == sorted(map(tuple, again))
    firsts = Counter(r["question_id"] for r in papers if r["position"] == 1)
    assert len(firsts) == 7 and max(firsts.values()) < 60


def test_option_shuffle_is_a_permutation(spark):
    bank = _bank(spark)
    papers = spark.createDataFrame([(a, 1, "m") for a in range(50)], "attempt_id long, position int, question_id string")
    rows = sampling.shuffle_options(papers, bank, seed=42).collect()
    by_attempt = {}
    for r in rows:
        by_attempt.setdefault(r["attempt_id"], []).append((r["slot"], r["content"]))
    assert all(sorted(c for _, c in v) == ["a", "b", "c"] and sorted(s for s, _ in v) == [1, 2, 3] for v in by_attempt.values())
    orders = Counter(tuple(c for _, c in sorted(v)) for v in by_attempt.values())
    assert len(orders) > 1


def test_bank_report_flags(spark):
    bank = _bank(spark).union(
        spark.createDataFrame([("r", "Rep", None, "1", "SingleChoice", [("x", True), ("x", False)]),
                               ("e", "Empty", None, "1", "MultipleChoice", [])], BANK_SCHEMA)
    )
    got = sorted(map(tuple, assessment.bank_consistency(bank).collect()))
    assert got == [("e", "no_correct_option"), ("e", "no_options"), ("r", "repeated_option"),
                   ("z", "no_correct_option"), ("z", "type_mismatch")]


def test_grading_jobs_share_the_answer_sheets(spark, data_root, tmp_path):
    folder, root = f"{data_root}/odd", str(tmp_path)
    jobs = (quiz.question_stats, quiz.review_wrong_answers, quiz.grade_attempts, quiz.question_option_report)
    assert [rows_of(job(spark, folder, root)) for job in jobs] == [rows_of(job(spark, folder)) for job in jobs]
    assert len(list((tmp_path / "answer_sheet").iterdir())) == 1


def test_responses_are_shuffled_once(spark, data_root):
    papers, responses = (read_table(spark, f"{data_root}/odd", name) for name in ("paper", "response"))
    plan = assessment.paper_answers(papers, responses)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 2  # papers and responses, once each


def test_papers_from_a_bank_in_chunks(spark, monkeypatch):
    attempts = spark.createDataFrame([(i,) for i in [*range(30), 7, 7]], "attempt_id bigint")
    bank = spark.range(200).selectExpr("'q' || id AS question_id").unionAll(spark.createDataFrame([("q3",)], "question_id string"))
    whole = rows_of(sampling.sample_papers(attempts, bank, 42))
    assert len(whole) == 32 * 20
    monkeypatch.setattr(sampling, "CHUNK_QUESTIONS", 30)
    for most in (100_000, 0):  # chunks broadcast, or joined by a shuffle
        monkeypatch.setattr(sampling, "MAX_BANK", most)
        assert rows_of(sampling.sample_papers(attempts, bank, 42)) == whole
