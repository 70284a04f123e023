"""Answer keys, attempt validation and grading of multiple-choice papers.

Tables:

* bank      ``question_id, title, description, level, type, answers`` with
  ``answers`` a list of ``struct(content, isCorrect)`` (null means wrong);
* attempts  ``attempt_id, participant, started_at, ...``;
* papers    ``attempt_id, position, question_id`` (questions served);
* responses ``attempt_id, question_id, selected, answered_at``.

A question is single-choice exactly when one option is correct; the declared
``type`` never decides grading.  Answers match the key by exact text.  Each
right answer is worth 5 points, with no partial credit.

Repeated rows are removed by aggregations that combine on the map side before
any shuffle, so even a group of copies holding a large share of the rows is
collapsed where it is read.  Papers and responses both end up partitioned by
``(attempt_id, question_id)`` and are joined without a further shuffle; the
bank is broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.numbering import bounded_broadcast

POINTS = 5
MAX_BANK = 100_000
# Checks of an attempt, in the order the first failing one is reported.
ATTEMPT_REASONS = ("no_attempt", "no_paper", "no_participant", "conflicting_answers", "unanswered")


def correct_texts(answers: Column) -> Column:
    """Contents of the options marked correct, in bank order (repeats kept)."""
    return F.transform(F.filter(answers, lambda a: F.coalesce(a["isCorrect"], F.lit(False))), lambda a: a["content"])


def answer_key(bank: DataFrame) -> DataFrame:
    """``question_id, correct``: each question's correct option texts."""
    return bank.select("question_id", correct_texts(F.col("answers")).alias("correct"))


def agrees(declared: Column, single: Column) -> Column:
    return F.coalesce(
        ((declared == "SingleChoice") & single) | ((declared == "MultipleChoice") & ~single), F.lit(False)
    )


def classify_questions(bank: DataFrame) -> DataFrame:
    """``question_id, n_correct, single, declared, agrees`` for each question."""
    n_correct = F.size(correct_texts(F.col("answers"))).cast("int")
    return bank.select(
        "question_id",
        n_correct.alias("n_correct"),
        (n_correct == 1).alias("single"),
        F.col("type").alias("declared"),
    ).withColumn("agrees", agrees(F.col("declared"), F.col("single")))


def bank_consistency(bank: DataFrame) -> DataFrame:
    """``question_id, issue`` for questions whose content makes grading doubtful."""
    key = correct_texts(F.col("answers"))
    contents = F.filter(F.transform("answers", lambda a: a["content"]), lambda c: c.isNotNull())
    single = F.size(key) == 1
    issues = F.array_compact(
        F.array(
            F.when(F.size(key) == 0, F.lit("no_correct_option")),
            F.when(~agrees(F.col("type"), single), F.lit("type_mismatch")),
            F.when(F.size(contents) > F.size(F.array_distinct(contents)), F.lit("repeated_option")),
            F.when(F.coalesce(F.size("answers"), F.lit(0)) <= 0, F.lit("no_options")),
        )
    )
    return bank.select("question_id", F.explode(issues).alias("issue"))


def grading_key(bank: DataFrame) -> DataFrame:
    """``question_id, correct, single, title``: what grading needs, broadcast-ready."""
    key = bank.select(
        "question_id",
        correct_texts(F.col("answers")).alias("correct"),
        "title",
    ).withColumn("single", F.size("correct") == 1)
    return bounded_broadcast(key, MAX_BANK)


def single_right(selected: Column, correct: Column) -> Column:
    """Single choice: exactly one text chosen, and it is in the key."""
    return (F.size(selected) == 1) & F.array_contains(correct, F.get(selected, 0))


def multi_right(selected: Column, correct: Column) -> Column:
    """Multiple choice: every key text chosen and the lists have the same length
    (order free, no partial credit, a text chosen twice counts twice)."""
    return F.forall(correct, lambda k: F.array_contains(selected, k)) & (F.size(selected) == F.size(correct))


def is_right(selected: Column, correct: Column, single: Column) -> Column:
    """The rule the key's size picks; a question absent from the bank is wrong."""
    return F.coalesce(
        F.when(correct.isNull(), F.lit(False))
        .when(single, single_right(selected, correct))
        .otherwise(multi_right(selected, correct)),
        F.lit(False),
    )


def served_questions(papers: DataFrame) -> DataFrame:
    """Each attempt's distinct paper rows."""
    return papers.select("attempt_id", "position", "question_id").dropDuplicates()


def paper_answers(papers: DataFrame, responses: DataFrame) -> DataFrame:
    """Every paper question with its response facts.

    Columns: attempt_id, position, question_id, n (distinct responses to that
    question: 0, 1, or 2 for several), selected (the response when n = 1),
    answered (exactly one response, with a non-empty selection).  Responses to
    questions off the paper are dropped by the join.  A question's responses are
    all alike when the smallest equals the largest, which takes one aggregate
    that combines before the shuffle, whatever the number of copies.  Both
    sides are aggregated by ``(attempt_id, question_id)``, so the join reuses
    their partitioning.
    """
    given = F.struct("selected", "answered_at")
    ends = responses.groupBy("attempt_id", "question_id").agg(F.min(given).alias("_low"), F.max(given).alias("_high"))
    per_question = ends.select(
        "attempt_id", "question_id", F.when(F.col("_low") == F.col("_high"), 1).otherwise(2).alias("n"), F.col("_low.selected").alias("selected")
    )
    served = (
        papers.select("attempt_id", "question_id", "position")
        .groupBy("attempt_id", "question_id")
        .agg(F.collect_set("position").alias("_positions"))
    )
    joined = served.join(per_question, ["attempt_id", "question_id"], "left").select(
        "attempt_id", F.explode("_positions").alias("position"), "question_id", "n", "selected"
    )
    n = F.coalesce(F.col("n"), F.lit(0))
    return joined.select(
        "attempt_id",
        "position",
        "question_id",
        n.cast("bigint").alias("n"),
        F.when(n == 1, F.col("selected")).alias("selected"),
        ((n == 1) & F.col("selected").isNotNull() & (F.size("selected") > 0)).alias("answered"),
    )


def grade_answers(answers: DataFrame, bank: DataFrame) -> DataFrame:
    """Grade answered paper questions: adds is_correct, points, single, correct, title."""
    key = grading_key(bank)
    graded = answers.where("answered").join(key, "question_id", "left")
    right = is_right(F.col("selected"), F.col("correct"), F.col("single"))
    return graded.withColumn("is_correct", right).withColumn(
        "points", F.when(F.col("is_correct"), F.lit(POINTS)).otherwise(F.lit(0)).cast("bigint")
    )


def grade_responses(papers: DataFrame, responses: DataFrame, bank: DataFrame) -> DataFrame:
    """``attempt_id, position, question_id, is_correct, points`` per answered paper question."""
    return grade_answers(paper_answers(papers, responses), bank).select(
        "attempt_id", "position", "question_id", "is_correct", "points"
    )


def attempt_checks(attempts: DataFrame, answers: DataFrame) -> DataFrame:
    """``attempt_id, valid, reason`` for every attempt id in attempts or papers."""
    per_attempt = answers.groupBy("attempt_id").agg(
        F.count_if(F.col("n") > 1).alias("_conflicts"),
        F.count_if(~F.col("answered") & (F.col("n") <= 1)).alias("_unanswered"),
    ).withColumn("_has_paper", F.lit(True))
    known = attempts.select("attempt_id", "participant").withColumn("_known", F.lit(True))
    both = known.join(per_attempt, "attempt_id", "full")
    reason = (
        F.when(F.col("_known").isNull(), F.lit("no_attempt"))
        .when(F.col("_has_paper").isNull(), F.lit("no_paper"))
        .when(F.col("participant").isNull() | (F.col("participant") == ""), F.lit("no_participant"))
        .when(F.col("_conflicts") > 0, F.lit("conflicting_answers"))
        .when(F.col("_unanswered") > 0, F.lit("unanswered"))
    )
    return both.select("attempt_id", reason.alias("reason")).select(
        "attempt_id", F.col("reason").isNull().alias("valid"), "reason"
    )


def validate_attempts(attempts: DataFrame, papers: DataFrame, responses: DataFrame) -> DataFrame:
    """Flag attempts that cannot be graded, with the first reason that applies."""
    return attempt_checks(attempts, paper_answers(papers, responses))


def score_attempts(graded: DataFrame, checks: DataFrame, attempts: DataFrame) -> DataFrame:
    """``attempt_id, participant, score, missed`` for gradable attempts.

    ``missed`` lists the wrongly answered positions in ascending order; the
    list per attempt is bounded by the paper size.
    """
    per_attempt = graded.groupBy("attempt_id").agg(
        F.sum("points").cast("bigint").alias("score"),
        F.sort_array(F.collect_list(F.when(~F.col("is_correct"), F.col("position")))).alias("missed"),
    )
    valid = checks.where("valid").select("attempt_id")
    return (
        per_attempt.join(valid, "attempt_id", "left_semi")
        .join(attempts.select("attempt_id", "participant"), "attempt_id")
        .select("attempt_id", "participant", "score", "missed")
    )


def grade_attempts(attempts: DataFrame, papers: DataFrame, responses: DataFrame, bank: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Validate and score every attempt.

    Returns (scores, checks, graded): scores of gradable attempts, the check of
    every attempt id, and the graded paper questions of all attempts.
    """
    answers = paper_answers(papers, responses)
    checks = attempt_checks(attempts, answers)
    graded = grade_answers(answers, bank)
    return score_attempts(graded, checks, attempts), checks, graded


def gradable_questions(graded: DataFrame, checks: DataFrame) -> DataFrame:
    """Graded paper questions of gradable attempts only."""
    return graded.join(checks.where("valid").select("attempt_id"), "attempt_id", "left_semi")


def review_wrong_answers(graded: DataFrame, checks: DataFrame) -> DataFrame:
    """``attempt_id, position, label, correct``: each missed question with each correct option.

    A missed question without correct options gives one row with null;
    missed questions absent from the bank give none.
    """
    missed = gradable_questions(graded, checks).where(~F.col("is_correct") & F.col("correct").isNotNull())
    return missed.select(
        "attempt_id",
        "position",
        F.concat(F.col("position").cast("string"), F.lit(". "), F.col("title")).alias("label"),
        F.explode_outer("correct").alias("correct"),
    )


def question_stats(graded: DataFrame, checks: DataFrame, bank: DataFrame) -> DataFrame:
    """``question_id, answered, right, rate`` per bank question over gradable attempts."""
    per_question = gradable_questions(graded, checks).groupBy("question_id").agg(
        F.count(F.lit(1)).alias("answered"), F.count_if("is_correct").alias("right")
    )
    return bank.select("question_id").join(per_question, "question_id", "left").select(
        "question_id",
        F.coalesce("answered", F.lit(0)).cast("bigint").alias("answered"),
        F.coalesce("right", F.lit(0)).cast("bigint").alias("right"),
    ).withColumn("rate", F.when(F.col("answered") > 0, F.col("right") / F.col("answered")))


def compare_banks(answers: DataFrame, attempts: DataFrame, old: DataFrame, new: DataFrame) -> DataFrame:
    """``attempt_id, participant, old_score, new_score, old_missed, new_missed`` per gradable attempt.

    ``answers`` (from :func:`paper_answers`) are graded by both banks in one
    pass.  Whether an attempt is gradable does not depend on the bank.
    """
    before = grade_answers(answers, old).select("attempt_id", "position", "question_id", "selected", "answered", F.col("is_correct").alias("_old"))
    both = gradable_questions(grade_answers(before, new), attempt_checks(attempts, answers))

    def total(right: str) -> Column:
        return F.sum(F.when(F.col(right), F.lit(POINTS)).otherwise(F.lit(0))).cast("bigint")

    def missed(right: str) -> Column:
        return F.sort_array(F.collect_list(F.when(~F.col(right), F.col("position"))))

    per_attempt = both.groupBy("attempt_id").agg(
        total("_old").alias("old_score"), total("is_correct").alias("new_score"),
        missed("_old").alias("old_missed"), missed("is_correct").alias("new_missed"),
    )
    return attempts.select("attempt_id", "participant").join(per_attempt, "attempt_id")


def option_report(graded: DataFrame, bank: DataFrame) -> DataFrame:
    """``question_id, content, is_correct, answered, picked, mean_score`` per bank option text.

    ``graded`` holds the graded questions of gradable attempts.  A text picked
    twice in one answer counts once; options without text have no row.
    """
    options = bank.select("question_id", F.explode("answers").alias("a")).where("a.content IS NOT NULL")
    options = options.groupBy("question_id", F.col("a.content").alias("content")).agg(
        F.max(F.coalesce("a.isCorrect", F.lit(False))).alias("is_correct")
    )
    answered = graded.groupBy("question_id").agg(F.count(F.lit(1)).alias("answered"))
    scores = graded.groupBy("attempt_id").agg(F.sum("points").alias("_score"))
    picks = graded.join(scores, "attempt_id").select("question_id", "_score", F.explode(F.array_distinct("selected")).alias("content"))
    picked = picks.groupBy("question_id", "content").agg(F.count(F.lit(1)).alias("picked"), F.avg("_score").alias("mean_score"))
    return (
        options.join(answered, "question_id", "left")
        .join(picked, ["question_id", "content"], "left")
        .fillna(0, ["answered", "picked"])
        .select("question_id", "content", "is_correct", "answered", "picked", "mean_score")
    )


def score_distribution(scores: DataFrame) -> DataFrame:
    """``score, attempts`` for each score that occurs."""
    return scores.groupBy("score").agg(F.count(F.lit(1)).alias("attempts"))


def best_scores(scores: DataFrame, attempts: DataFrame) -> DataFrame:
    """``participant, attempts, best, best_attempt_id`` per participant (byte for byte).

    The best attempt is the earliest started (then smallest id) among those
    with the highest score; one ``min`` over a struct does it, which combines
    on the map side even for a shared kiosk account.
    """
    timed = scores.join(attempts.select("attempt_id", "started_at"), "attempt_id")
    per = timed.groupBy("participant").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.min(F.struct((-F.col("score")).alias("neg"), "started_at", "attempt_id")).alias("_best"),
    )
    return per.select(
        "participant",
        "attempts",
        (-F.col("_best.neg")).cast("bigint").alias("best"),
        F.col("_best.attempt_id").alias("best_attempt_id"),
    )


def shown_answer_effect(graded: DataFrame, attempts: DataFrame) -> DataFrame:
    """``attempt_id, participant, score, shown, shown_right, other_rate`` per repeated attempt.

    ``graded`` holds the graded questions of gradable attempts.  After grading,
    people see the right answers to what they missed, so a question counts as
    ``shown`` once the same participant got it wrong in an earlier attempt.
    Questions without a right answer to show count among the others.  The
    earliest miss of each question decides, so attempts are never paired.
    """
    turns = attempts.select("attempt_id", "participant", F.struct("started_at", "attempt_id").alias("_turn"))
    timed = graded.join(turns, "attempt_id").select("attempt_id", "participant", "question_id", "_turn", "is_correct", "points", "correct")
    missed = timed.where(~F.col("is_correct") & (F.size("correct") > 0))
    first_missed = missed.groupBy("participant", "question_id").agg(F.min("_turn").alias("_missed"))
    seen = F.coalesce(F.col("_missed") < F.col("_turn"), F.lit(False))
    per_attempt = timed.join(first_missed, ["participant", "question_id"], "left").groupBy("attempt_id", "participant", "_turn").agg(
        F.sum("points").cast("bigint").alias("score"),
        F.count_if(seen).alias("shown"),
        F.count_if(seen & F.col("is_correct")).alias("shown_right"),
        F.avg(F.when(~seen, F.col("is_correct").cast("int"))).alias("other_rate"),
    )
    first_turns = timed.groupBy("participant").agg(F.min("_turn").alias("_first"))
    return per_attempt.join(first_turns, "participant").where(F.col("_turn") > F.col("_first")).select(
        "attempt_id", "participant", "score", "shown", "shown_right", "other_rate"
    )


def response_anomalies(papers: DataFrame, responses: DataFrame, bank: DataFrame) -> DataFrame:
    """``attempt_id, question_id, issue`` for responses the quiz form could not produce."""
    rows = responses.select("attempt_id", "question_id", "selected", "answered_at")
    copies = rows.groupBy("attempt_id", "question_id", "selected", "answered_at").agg(F.count(F.lit(1)).alias("_c"))
    per_question = copies.groupBy("attempt_id", "question_id").agg(
        F.max("_c").alias("_max_copies"), F.count(F.lit(1)).alias("_variants")
    )
    on_paper = papers.select("attempt_id", "question_id").distinct().withColumn("_on", F.lit(True))
    options = bounded_broadcast(
        bank.select("question_id", F.transform("answers", lambda a: a["content"]).alias("_opts")), MAX_BANK
    )
    picked = F.filter("selected", lambda s: s.isNotNull())
    unknown = F.exists(
        "selected", lambda s: ~F.coalesce(F.array_contains(F.coalesce(F.col("_opts"), F.array().cast("array<string>")), s), F.lit(False))
    )
    per_row = copies.join(options, "question_id", "left").select(
        "attempt_id",
        "question_id",
        F.array_compact(
            F.array(
                F.when(F.col("selected").isNull(), F.lit("null_selection")),
                F.when(F.size("selected") == 0, F.lit("empty_selection")),
                F.when(F.size(picked) > F.size(F.array_distinct(picked)), F.lit("repeated_pick")),
                F.when(unknown, F.lit("unknown_option")),
            )
        ).alias("_issues"),
    ).select("attempt_id", "question_id", F.explode("_issues").alias("issue"))
    per_group = per_question.join(on_paper, ["attempt_id", "question_id"], "left").select(
        "attempt_id",
        "question_id",
        F.array_compact(
            F.array(
                F.when(F.col("_max_copies") > 1, F.lit("repeated_row")),
                F.when(F.col("_variants") > 1, F.lit("conflicting_rows")),
                F.when(F.col("_on").isNull(), F.lit("off_paper")),
            )
        ).alias("_issues"),
    ).select("attempt_id", "question_id", F.explode("_issues").alias("issue"))
    return per_group.unionByName(per_row).distinct()
