"""Quiz jobs over ``question``, ``bank_file``, ``attempt``, ``paper`` and ``response``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.numbering import number_rows, running_total
from tessera.operators import assessment, item_response, sampling
from tessera.session import run_dir
from tessera.sources.question_bank import BANK_COLUMNS, parse_bank_documents, upsert_questions
from tessera.tables import TableStore, job_store, read_table, staged

SEED = 42
PAPER_SIZE = 20
DISTINCT_RSD = 0.005
QUANTILES = (0.25, 0.5, 0.75, 0.9)
QUANTILE_ACCURACY = 10_000


def _bank(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "question", BANK_COLUMNS)


def _attempts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "attempt", ["attempt_id", "participant", "started_at"])


def _papers(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "paper", ["attempt_id", "position", "question_id"])


def _responses(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "response", ["attempt_id", "question_id", "selected", "answered_at"])


# ---------------------------------------------------------------- the bank

KEY_SQL = "list_transform(list_filter(answers, lambda a: a.isCorrect), lambda a: a.content)"


def answer_key(spark: SparkSession, folder: str) -> DataFrame:
    """Each question's correct option texts, in bank order."""
    return assessment.answer_key(_bank(spark, folder))


ANSWER_KEY_SQL = f"SELECT question_id, {KEY_SQL} AS correct FROM question"


def classify_questions(spark: SparkSession, folder: str) -> DataFrame:
    """Single or multiple choice by the count of correct options, against the declared type."""
    return assessment.classify_questions(_bank(spark, folder))


CLASSIFIED_SQL = f"""
SELECT question_id, n_correct, n_correct = 1 AS single, type AS declared,
       coalesce((type = 'SingleChoice' AND n_correct = 1) OR (type = 'MultipleChoice' AND n_correct <> 1), false) AS agrees
FROM (SELECT question_id, type, CAST(len({KEY_SQL}) AS INTEGER) AS n_correct FROM question)
"""
CLASSIFY_QUESTIONS_SQL = CLASSIFIED_SQL


def bank_consistency_report(spark: SparkSession, folder: str) -> DataFrame:
    """Questions with no correct option, a contradicting type or repeated option text."""
    return assessment.bank_consistency(_bank(spark, folder))


BANK_CONSISTENCY_REPORT_SQL = f"""
WITH c AS ({CLASSIFIED_SQL})
SELECT question_id, 'no_correct_option' AS issue FROM c WHERE n_correct = 0
UNION ALL SELECT question_id, 'type_mismatch' FROM c WHERE NOT agrees
UNION ALL SELECT question_id, 'repeated_option' FROM question
  WHERE len(list_filter(list_transform(answers, lambda a: a.content), lambda x: x IS NOT NULL))
        > len(list_distinct(list_transform(answers, lambda a: a.content)))
UNION ALL SELECT question_id, 'no_options' FROM question WHERE answers IS NULL OR len(answers) = 0
"""


def parse_question_files(spark: SparkSession, folder: str) -> DataFrame:
    """One row per question of each readable bank document; unreadable ones are reported."""
    questions, unreadable = parse_bank_documents(read_table(spark, folder, "bank_file", ["path", "body"]))
    store = TableStore(spark, run_dir(spark, "parse_question_files"))
    store.write(unreadable, "unreadable_documents")
    return questions


PARSE_QUESTION_FILES_SQL = """
SELECT path, CAST(o AS INTEGER) AS ordinal, q.id AS question_id, q.title, q.description, q.level, q.type, q.answers
FROM (SELECT path, unnest(d.questionsData) AS q, generate_subscripts(d.questionsData, 1) AS o
      FROM (SELECT path, from_json(body, '{"questionsData": [{"id": "VARCHAR", "title": "VARCHAR", "description": "VARCHAR",
                   "level": "VARCHAR", "type": "VARCHAR", "answers": [{"content": "VARCHAR", "isCorrect": "BOOLEAN"}]}]}') AS d
            FROM bank_file WHERE json_valid(body)))
"""


def upsert_question_bank(spark: SparkSession, folder: str) -> DataFrame:
    """Merge bank revisions: the latest revision of an id replaces it, new ids are added."""
    store = TableStore(spark, run_dir(spark, "upsert_question_bank"))
    questions, unreadable = parse_bank_documents(read_table(spark, folder, "bank_file", ["path", "body"]))
    merged = upsert_questions(_bank(spark, folder), questions)
    return store.write_all({"unreadable_documents": unreadable, "question": merged})["question"]


UPSERT_QUESTION_BANK_SQL = f"""
WITH latest AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY question_id ORDER BY path DESC, ordinal DESC) AS rn
                               FROM ({PARSE_QUESTION_FILES_SQL}) WHERE question_id IS NOT NULL) WHERE rn = 1)
SELECT question_id, title, description, level, type, answers FROM question
WHERE question_id NOT IN (SELECT question_id FROM latest)
UNION ALL
SELECT question_id, title, description, level, type, answers FROM latest
"""

# ---------------------------------------------------------------- papers

def _sampled(spark: SparkSession, folder: str, seed: int = SEED, n: int = PAPER_SIZE) -> DataFrame:
    bank = _bank(spark, folder)
    return sampling.sample_papers(
        read_table(spark, folder, "attempt", ["attempt_id"]), bank, seed, n
    )


def sample_papers(spark: SparkSession, folder: str) -> DataFrame:
    """20 distinct questions per attempt, ranked by md5 of seed, attempt and question."""
    return _sampled(spark, folder)


SAMPLED_SQL = """
SELECT attempt_id, CAST(position AS INTEGER) AS position, question_id
FROM (SELECT a.attempt_id, q.question_id,
             row_number() OVER (PARTITION BY a.attempt_id
                                ORDER BY md5('42:paper:' || CAST(a.attempt_id AS VARCHAR) || ':' || q.question_id),
                                         q.question_id) AS position
      FROM attempt a CROSS JOIN question q)
WHERE position <= 20
"""
SAMPLE_PAPERS_SQL = SAMPLED_SQL


def number_questions(spark: SparkSession, folder: str) -> DataFrame:
    """Sampled papers with display labels '<position>. <title>'."""
    return sampling.number_questions(_sampled(spark, folder), _bank(spark, folder))


NUMBER_QUESTIONS_SQL = f"""
SELECT s.attempt_id, s.position, s.question_id, CAST(s.position AS VARCHAR) || '. ' || q.title AS label
FROM ({SAMPLED_SQL}) s JOIN question q USING (question_id)
"""


def shuffle_options(spark: SparkSession, folder: str) -> DataFrame:
    """Each served question's options in their own reproducible order."""
    return sampling.shuffle_options(_papers(spark, folder), _bank(spark, folder), SEED)


def _options_sql(pairs: str) -> str:
    return f"""
    SELECT o.*, md5('42:option:' || CAST(o.attempt_id AS VARCHAR) || ':' || o.question_id || ':' || o.content) AS h
    FROM (SELECT p.attempt_id, p.question_id, u.a.content AS content, coalesce(u.a.isCorrect, false) AS is_correct
          FROM ({pairs}) p JOIN (SELECT question_id, unnest(answers) AS a FROM question) u USING (question_id)) o
    """


SHUFFLE_OPTIONS_SQL = f"""
SELECT attempt_id, question_id,
       CAST(row_number() OVER (PARTITION BY attempt_id, question_id ORDER BY h, content, is_correct) AS INTEGER) AS slot,
       content, is_correct
FROM ({_options_sql("SELECT DISTINCT attempt_id, question_id FROM paper")})
"""


def generate_papers(spark: SparkSession, folder: str) -> DataFrame:
    """Full papers: sampled questions, labels, shuffled option texts and choice kind.

    Writes the papers table and returns it.
    """
    bank = _bank(spark, folder)
    sampled = _sampled(spark, folder)
    facts = sampling.bounded_broadcast(
        bank.select(
            "question_id",
            "title",
            "answers",
            (F.size(assessment.correct_texts(F.col("answers"))) == 1).alias("single"),
        ),
        sampling.MAX_BANK,
    )
    options = sampling.shuffled_options(SEED, F.col("attempt_id"), F.col("question_id"), F.col("answers"))
    papers = sampled.join(facts, "question_id").select(
        "attempt_id",
        "position",
        "question_id",
        sampling.label(F.col("position"), F.col("title")).alias("label"),
        F.transform(options, lambda o: o["content"]).alias("options"),
        "single",
    )
    store = TableStore(spark, run_dir(spark, "generate_papers"))
    return store.write(papers, "papers")


GENERATE_PAPERS_SQL = f"""
WITH s AS ({SAMPLED_SQL}),
o AS ({_options_sql("SELECT attempt_id, question_id FROM s")}),
opts AS (SELECT attempt_id, question_id, list(content ORDER BY h, content, is_correct) AS options
         FROM o GROUP BY attempt_id, question_id),
c AS ({CLASSIFIED_SQL})
SELECT s.attempt_id, s.position, s.question_id, CAST(s.position AS VARCHAR) || '. ' || q.title AS label,
       coalesce(opts.options, []) AS options, c.single
FROM s JOIN question q USING (question_id) JOIN c USING (question_id)
LEFT JOIN opts ON opts.attempt_id = s.attempt_id AND opts.question_id = s.question_id
"""


def question_exposure(spark: SparkSession, folder: str) -> DataFrame:
    """How many served papers held each bank question."""
    return sampling.question_exposure(_papers(spark, folder), _bank(spark, folder))


QUESTION_EXPOSURE_SQL = """
SELECT q.question_id, CAST(count(DISTINCT p.attempt_id) AS BIGINT) AS papers
FROM question q LEFT JOIN paper p ON p.question_id = q.question_id
GROUP BY q.question_id
"""

# ---------------------------------------------------------------- grading

PAPER_ANSWERS_SQL = """
WITH pp AS (SELECT DISTINCT attempt_id, position, question_id FROM paper),
rs AS (SELECT attempt_id, question_id, count(*) AS n, any_value(selected) AS selected
       FROM (SELECT DISTINCT attempt_id, question_id, selected, answered_at FROM response)
       GROUP BY attempt_id, question_id)
SELECT pp.attempt_id, pp.position, pp.question_id, coalesce(rs.n, 0) AS n,
       CASE WHEN rs.n = 1 THEN rs.selected END AS selected,
       coalesce(rs.n = 1 AND rs.selected IS NOT NULL AND len(rs.selected) > 0, false) AS answered
FROM pp LEFT JOIN rs ON rs.attempt_id = pp.attempt_id AND rs.question_id = pp.question_id
"""

def _graded_sql(bank: str) -> str:
    return f"""
SELECT pa.attempt_id, pa.position, pa.question_id, pa.selected, k.title, k.correct, len(k.correct) = 1 AS single,
       coalesce(CASE WHEN k.correct IS NULL THEN false
                     WHEN len(k.correct) = 1 THEN len(pa.selected) = 1 AND list_contains(k.correct, pa.selected[1])
                     ELSE len(pa.selected) = len(k.correct)
                          AND len(list_filter(k.correct, lambda c: NOT coalesce(list_contains(pa.selected, c), false))) = 0
                END, false) AS is_correct
FROM ({PAPER_ANSWERS_SQL}) pa
LEFT JOIN (SELECT question_id, title, {KEY_SQL} AS correct FROM {bank}) k USING (question_id)
WHERE pa.answered
"""


GRADED_SQL = _graded_sql("question")

CHECKS_SQL = f"""
WITH pa AS ({PAPER_ANSWERS_SQL}),
agg AS (SELECT attempt_id, count_if(n > 1) AS conflicts, count_if(NOT answered AND n <= 1) AS unanswered
        FROM pa GROUP BY attempt_id),
ids AS (SELECT attempt_id FROM attempt UNION SELECT attempt_id FROM paper),
r AS (SELECT i.attempt_id,
             CASE WHEN a.attempt_id IS NULL THEN 'no_attempt'
                  WHEN agg.attempt_id IS NULL THEN 'no_paper'
                  WHEN a.participant IS NULL OR a.participant = '' THEN 'no_participant'
                  WHEN agg.conflicts > 0 THEN 'conflicting_answers'
                  WHEN agg.unanswered > 0 THEN 'unanswered' END AS reason
      FROM ids i LEFT JOIN attempt a ON a.attempt_id = i.attempt_id LEFT JOIN agg ON agg.attempt_id = i.attempt_id)
SELECT attempt_id, reason IS NULL AS valid, reason FROM r
"""

def _scores_sql(graded: str) -> str:
    return f"""
SELECT g.attempt_id, a.participant, CAST(sum(CASE WHEN g.is_correct THEN 5 ELSE 0 END) AS BIGINT) AS score,
       coalesce(list_sort(list(g.position) FILTER (WHERE NOT g.is_correct)), []) AS missed
FROM ({graded}) g JOIN attempt a USING (attempt_id)
WHERE g.attempt_id IN (SELECT attempt_id FROM ({CHECKS_SQL}) WHERE valid)
GROUP BY g.attempt_id, a.participant
"""


SCORES_SQL = _scores_sql(GRADED_SQL)


def validate_attempts(spark: SparkSession, folder: str) -> DataFrame:
    """Every attempt id with whether it can be graded and, if not, why."""
    return assessment.validate_attempts(_attempts(spark, folder), _papers(spark, folder), _responses(spark, folder))


VALIDATE_ATTEMPTS_SQL = CHECKS_SQL


def grade_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Each answered paper question marked right or wrong, with its points."""
    return assessment.grade_responses(_papers(spark, folder), _responses(spark, folder), _bank(spark, folder))


GRADE_RESPONSES_SQL = f"""
SELECT attempt_id, position, question_id, is_correct, CAST(CASE WHEN is_correct THEN 5 ELSE 0 END AS BIGINT) AS points
FROM ({GRADED_SQL})
"""


def _graded_by_kind(spark: SparkSession, folder: str, single: bool) -> DataFrame:
    graded = assessment.grade_answers(
        assessment.paper_answers(_papers(spark, folder), _responses(spark, folder)), _bank(spark, folder)
    )
    kind = F.col("single") if single else ~F.col("single")
    return graded.where(F.col("correct").isNotNull() & kind).select("attempt_id", "position", "question_id", "is_correct")


def grade_single(spark: SparkSession, folder: str) -> DataFrame:
    """Graded answers to questions with exactly one correct option."""
    return _graded_by_kind(spark, folder, True)


GRADE_SINGLE_SQL = f"SELECT attempt_id, position, question_id, is_correct FROM ({GRADED_SQL}) WHERE correct IS NOT NULL AND single"


def grade_multi(spark: SparkSession, folder: str) -> DataFrame:
    """Graded answers to questions with zero or several correct options."""
    return _graded_by_kind(spark, folder, False)


GRADE_MULTI_SQL = f"SELECT attempt_id, position, question_id, is_correct FROM ({GRADED_SQL}) WHERE correct IS NOT NULL AND NOT single"


def answer_sheets(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Every paper question with its response, joined and written once, each attempt's rows together.

    All grading jobs start from this table.  Jobs given the same ``root`` share
    one: the first writes it, so later responses need a new ``root``.
    """
    store = TableStore(spark, root) if root else None
    if store and store.exists("answer_sheet"):
        return store.read("answer_sheet")
    answers = assessment.paper_answers(_papers(spark, folder), _responses(spark, folder)).repartition("attempt_id")
    return store.write(answers, "answer_sheet") if store else staged(answers, "answer-sheet")


def _grade(spark: SparkSession, folder: str, root: str | None = None):
    """Scores, checks and graded questions over the answer sheets."""
    answers = answer_sheets(spark, folder, root)
    attempts = _attempts(spark, folder)
    checks = assessment.attempt_checks(attempts, answers)
    graded = assessment.grade_answers(answers, _bank(spark, folder))
    return assessment.score_attempts(graded, checks, attempts), checks, graded


def grade_attempts(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Validate and score every attempt; writes the scores and the rejected attempts."""
    scores, checks, _ = _grade(spark, folder, root)
    store = TableStore(spark, run_dir(spark, "grade_attempts"))
    rejected = checks.where(~F.col("valid")).select("attempt_id", "reason")
    return store.write_all({"rejected_attempts": rejected, "scores": scores})["scores"]


GRADE_ATTEMPTS_SQL = SCORES_SQL


def review_wrong_answers(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Each missed question of each gradable attempt with every correct option."""
    _, checks, graded = _grade(spark, folder, root)
    return assessment.review_wrong_answers(graded, checks)


REVIEW_WRONG_ANSWERS_SQL = f"""
WITH g AS ({GRADED_SQL})
SELECT attempt_id, position, CAST(position AS VARCHAR) || '. ' || title AS label, c.correct
FROM g, LATERAL (SELECT unnest(CASE WHEN len(g.correct) = 0 THEN [NULL] ELSE g.correct END) AS correct) c
WHERE NOT g.is_correct AND g.correct IS NOT NULL
  AND g.attempt_id IN (SELECT attempt_id FROM ({CHECKS_SQL}) WHERE valid)
"""


def question_stats(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Times each bank question was graded in gradable attempts, and the share right."""
    _, checks, graded = _grade(spark, folder, root)
    return assessment.question_stats(graded, checks, _bank(spark, folder))


QUESTION_STATS_SQL = f"""
WITH g AS (SELECT * FROM ({GRADED_SQL}) WHERE attempt_id IN (SELECT attempt_id FROM ({CHECKS_SQL}) WHERE valid)),
s AS (SELECT question_id, count(*) AS answered, count_if(is_correct) AS right_n FROM g GROUP BY question_id)
SELECT q.question_id, CAST(coalesce(s.answered, 0) AS BIGINT) AS answered, CAST(coalesce(s.right_n, 0) AS BIGINT) AS "right",
       CASE WHEN coalesce(s.answered, 0) > 0 THEN s.right_n / s.answered END AS rate
FROM question q LEFT JOIN s USING (question_id)
"""


def score_distribution(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """How many gradable attempts have each score."""
    scores, _, _ = _grade(spark, folder, root)
    return assessment.score_distribution(scores)


SCORE_DISTRIBUTION_SQL = f"SELECT score, CAST(count(*) AS BIGINT) AS attempts FROM ({SCORES_SQL}) GROUP BY score"


def participant_best_score(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Each participant's best score, graded attempts and the attempt that first reached it."""
    scores, _, _ = _grade(spark, folder, root)
    return assessment.best_scores(scores, _attempts(spark, folder))


PARTICIPANT_BEST_SCORE_SQL = f"""
SELECT participant, CAST(count(*) AS BIGINT) AS attempts, max(score) AS best,
       arg_min(attempt_id, (-score, started_at, attempt_id)) AS best_attempt_id
FROM ({SCORES_SQL}) s JOIN attempt USING (attempt_id, participant)
GROUP BY participant
"""


def participant_attempt_timeline(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Each participant's attempts in start order, with the change in score.

    The change compares with the participant's latest earlier attempt that has
    a score.  Places are numbered across the cluster, so a shared kiosk name
    with very many attempts is no single task's work.
    """
    scores, _, _ = _grade(spark, folder, root)
    given = read_table(spark, folder, "attempt", ["attempt_id", "participant", "started_at"]).where("participant <> ''").distinct()
    rows = given.join(scores.select("attempt_id", "score"), "attempt_id", "left")
    placed = staged(number_rows(rows, ["participant", "started_at", "attempt_id"], "_place"), "timeline")
    starts = placed.groupBy("participant").agg(F.min("_place").alias("_start"))
    scored = number_rows(placed.where("score IS NOT NULL").select("participant", "attempt_id", "score", "_place"), ["_place"], "_turn")
    scored = staged(scored, "timeline-scores")
    before = scored.select("participant", (F.col("_turn") + 1).alias("_turn"), F.col("score").alias("_before"))
    changes = scored.join(before, ["participant", "_turn"]).select("attempt_id", (F.col("score") - F.col("_before")).cast("bigint").alias("score_change"))
    return placed.join(starts, "participant").join(changes, "attempt_id", "left").select(
        "participant", (F.col("_place") - F.col("_start") + 1).alias("sitting"), "attempt_id", "started_at", F.col("score").cast("bigint").alias("score"), "score_change"
    )


PARTICIPANT_ATTEMPT_TIMELINE_SQL = f"""
WITH a AS (
  SELECT DISTINCT t.participant, t.attempt_id, t.started_at, CAST(s.score AS BIGINT) AS score
  FROM attempt t LEFT JOIN ({SCORES_SQL}) s USING (attempt_id) WHERE t.participant <> '')
SELECT participant, row_number() OVER w AS sitting, attempt_id, started_at, score,
       score - last_value(score IGNORE NULLS) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS score_change
FROM a WINDOW w AS (PARTITION BY participant ORDER BY started_at, attempt_id)
"""


def shown_answer_effect(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """How much of a repeated attempt's score comes from questions whose answers were shown before."""
    _, checks, graded = _grade(spark, folder, root)
    return assessment.shown_answer_effect(assessment.gradable_questions(graded, checks), _attempts(spark, folder))


SHOWN_ANSWER_EFFECT_SQL = f"""
WITH g AS MATERIALIZED (
  SELECT attempt_id, participant, started_at, question_id, is_correct, len(correct) > 0 AS has_answer
  FROM ({GRADED_SQL}) JOIN attempt USING (attempt_id)
  WHERE attempt_id IN (SELECT attempt_id FROM ({CHECKS_SQL}) WHERE valid)),
s AS (SELECT *, EXISTS (SELECT 1 FROM g e WHERE e.participant = g.participant AND e.question_id = g.question_id
                        AND NOT e.is_correct AND e.has_answer
                        AND (e.started_at < g.started_at OR e.started_at = g.started_at AND e.attempt_id < g.attempt_id)) AS seen
      FROM g)
SELECT attempt_id, participant, CAST(5 * count_if(is_correct) AS BIGINT) AS score, CAST(count_if(seen) AS BIGINT) AS shown,
       CAST(count_if(seen AND is_correct) AS BIGINT) AS shown_right,
       avg(CAST(is_correct AS INTEGER)) FILTER (WHERE NOT seen) AS other_rate
FROM s
WHERE attempt_id NOT IN (SELECT arg_min(attempt_id, (started_at, attempt_id)) FROM g GROUP BY participant)
GROUP BY attempt_id, participant
"""


def score_quantiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate quartiles and 90th percentile of scores over gradable attempts."""
    scores, _, _ = _grade(spark, folder)
    qs = F.array(*[F.lit(q) for q in QUANTILES])
    est = scores.agg(F.percentile_approx("score", qs, QUANTILE_ACCURACY).alias("_v"))
    return est.select(F.explode(F.arrays_zip(qs.alias("q"), F.col("_v").alias("score"))).alias("_z")).select(
        F.col("_z.q").cast("double").alias("q"), F.col("_z.score").cast("bigint").alias("score")
    )


def approx_distinct_participants(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated number of distinct participants with a gradable attempt (HyperLogLog++)."""
    scores, _, _ = _grade(spark, folder)
    return scores.agg(F.approx_count_distinct("participant", DISTINCT_RSD).cast("double").alias("participants"))


def response_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Response rows the quiz form could not have produced, by kind."""
    return assessment.response_anomalies(_papers(spark, folder), _responses(spark, folder), _bank(spark, folder))


RESPONSE_ANOMALIES_SQL = """
WITH onp AS (SELECT DISTINCT attempt_id, question_id FROM paper),
copies AS (SELECT attempt_id, question_id, selected, count(*) AS c FROM response
           GROUP BY attempt_id, question_id, selected, answered_at),
grp AS (SELECT attempt_id, question_id, max(c) AS mc, count(*) AS variants FROM copies GROUP BY attempt_id, question_id),
opts AS (SELECT question_id, list_transform(answers, lambda a: a.content) AS o FROM question),
rows_ AS (SELECT c.attempt_id, c.question_id, c.selected, coalesce(opts.o, []) AS o
          FROM copies c LEFT JOIN opts USING (question_id))
SELECT DISTINCT * FROM (
  SELECT attempt_id, question_id, 'repeated_row' AS issue FROM grp WHERE mc > 1
  UNION ALL SELECT attempt_id, question_id, 'conflicting_rows' FROM grp WHERE variants > 1
  UNION ALL SELECT g.attempt_id, g.question_id, 'off_paper' FROM grp g
            WHERE NOT EXISTS (SELECT 1 FROM onp WHERE onp.attempt_id = g.attempt_id AND onp.question_id = g.question_id)
  UNION ALL SELECT attempt_id, question_id, 'null_selection' FROM rows_ WHERE selected IS NULL
  UNION ALL SELECT attempt_id, question_id, 'empty_selection' FROM rows_ WHERE len(selected) = 0
  UNION ALL SELECT attempt_id, question_id, 'repeated_pick' FROM rows_
            WHERE len(list_filter(selected, lambda s: s IS NOT NULL)) > len(list_distinct(selected))
  UNION ALL SELECT attempt_id, question_id, 'unknown_option' FROM rows_
            WHERE len(list_filter(selected, lambda s: NOT coalesce(list_contains(o, s), false))) > 0)
"""


# The quiz event's close: submissions after it are late.
EVENT_CLOSE = "2026-10-26 00:00:00"


def late_submissions(spark: SparkSession, folder: str, close: str = EVENT_CLOSE) -> DataFrame:
    """Attempts submitted after the event closed, with how late and how they were graded.

    Rows ``attempt_id, participant, submitted_at, hours_late, graded, score``:
    ``graded`` says whether the attempt is gradable and ``score`` is its score
    (null when not gradable), so organisers can decide whether late scores count.
    """
    attempts = read_table(spark, folder, "attempt", ["attempt_id", "participant", "started_at", "submitted_at"])
    closing = F.to_timestamp_ntz(F.lit(close))
    late = attempts.where(F.col("submitted_at") > closing)
    # Grade only the late attempts: papers and responses are cut to them first.
    ids = late.select("attempt_id")
    scores, _, _ = assessment.grade_attempts(
        late.select("attempt_id", "participant", "started_at"),
        _papers(spark, folder).join(ids, "attempt_id", "left_semi"),
        _responses(spark, folder).join(ids, "attempt_id", "left_semi"),
        _bank(spark, folder),
    )
    return late.join(scores.select("attempt_id", "score"), "attempt_id", "left").select(
        "attempt_id",
        "participant",
        "submitted_at",
        (F.timestamp_diff("MICROSECOND", closing, F.col("submitted_at")) / F.lit(3_600_000_000)).alias("hours_late"),
        F.col("score").isNotNull().alias("graded"),
        "score",
    )


LATE_SUBMISSIONS_SQL = f"""
SELECT a.attempt_id, a.participant, a.submitted_at,
       (epoch_us(a.submitted_at) - epoch_us(TIMESTAMP '{EVENT_CLOSE}')) / 3600000000.0 AS hours_late,
       s.score IS NOT NULL AS graded, s.score
FROM attempt a LEFT JOIN ({SCORES_SQL}) s USING (attempt_id)
WHERE a.submitted_at > TIMESTAMP '{EVENT_CLOSE}'
"""


def regrade_with_revised_bank(spark: SparkSession, folder: str) -> DataFrame:
    """Every gradable attempt's score and missed positions before and after the bank revisions.

    Publishes the merged bank, the new scores, the comparison and the bank
    documents that do not parse.
    """
    store = job_store(spark, "regrade")
    questions, unreadable = parse_bank_documents(read_table(spark, folder, "bank_file", ["path", "body"]))
    paths = {"unreadable_documents": store.stage(unreadable, "unreadable_documents")}
    paths["question"] = store.stage(upsert_questions(_bank(spark, folder), questions), "question")
    answers = answer_sheets(spark, folder)
    changes = assessment.compare_banks(answers, _attempts(spark, folder), _bank(spark, folder), spark.read.parquet(paths["question"]))
    paths["score_changes"] = store.stage(changes, "score_changes")
    scores = spark.read.parquet(paths["score_changes"]).select(
        "attempt_id", "participant", F.col("new_score").alias("score"), F.col("new_missed").alias("missed")
    )
    paths["scores"] = store.stage(scores, "scores")
    return store.publish_all(paths)["score_changes"]


REGRADE_WITH_REVISED_BANK_SQL = f"""
SELECT o.attempt_id, o.participant, o.score AS old_score, n.score AS new_score, o.missed AS old_missed, n.missed AS new_missed
FROM ({SCORES_SQL}) o JOIN ({_scores_sql(_graded_sql(f"({UPSERT_QUESTION_BANK_SQL})"))}) n USING (attempt_id)
"""


def question_option_report(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """How often each answer option was picked, and the mean score of those who picked it."""
    _, checks, graded = _grade(spark, folder, root)
    rows = assessment.gradable_questions(graded, checks).select("attempt_id", "question_id", "selected", "points")
    return assessment.option_report(staged(rows, "graded"), _bank(spark, folder))


QUESTION_OPTION_REPORT_SQL = f"""
WITH s AS ({SCORES_SQL}),
g AS (SELECT g.question_id, g.selected, s.score FROM ({GRADED_SQL}) g JOIN s USING (attempt_id)),
o AS (SELECT question_id, a.content AS content, bool_or(coalesce(a.isCorrect, false)) AS is_correct
      FROM (SELECT question_id, unnest(answers) AS a FROM question) WHERE a.content IS NOT NULL GROUP BY ALL),
n AS (SELECT question_id, count(*) AS n FROM g GROUP BY question_id),
p AS (SELECT question_id, content, count(*) AS picked, avg(score) AS mean_score
      FROM (SELECT question_id, score, unnest(list_distinct(selected)) AS content FROM g) GROUP BY ALL)
SELECT o.question_id, o.content, o.is_correct, coalesce(n.n, 0) AS answered, coalesce(p.picked, 0) AS picked, p.mean_score
FROM o LEFT JOIN n USING (question_id) LEFT JOIN p USING (question_id, content)
"""


def paper_adjusted_scores(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Scores made comparable although papers differ in difficulty.

    ``adjusted_score`` is 100 times the attempt's mean chance of a right answer
    over all questions that were answered anywhere.  Questions absent from the
    bank are left out.  Publishes the question difficulties and the scores.
    """
    scores, checks, graded = _grade(spark, folder, root)
    difficulties, abilities = item_response.fit(assessment.gradable_questions(graded, checks).where("correct IS NOT NULL"))
    rated = scores.select("attempt_id", "participant", "score").join(abilities, "attempt_id", "left").fillna(0.0, ["ability"])
    adjusted = item_response.mean_chance(staged(rated, "abilities"), difficulties).select(
        "attempt_id", "participant", "score", (100 * F.col("mean_chance")).alias("adjusted_score")
    )
    store = job_store(spark, "adjusted_scores")
    return store.write_all({"question_difficulty": difficulties, "adjusted_scores": adjusted})["adjusted_scores"]


def quiz_peak_load(spark: SparkSession, folder: str) -> DataFrame:
    """For each hour in which attempts start: how many start, and the most that were open at one moment.

    An attempt is open from its start until just before its submission;
    unsubmitted ones are left out.  The number of open attempts is a running
    total over all starts and submissions, taken across the cluster.
    """
    at = F.col("at")
    hour = F.make_timestamp_ntz(F.year(at), F.month(at), F.day(at), F.hour(at), F.lit(0), F.lit(0)).alias("hour")
    sittings = read_table(spark, folder, "attempt", ["started_at", "submitted_at"]).where("submitted_at > started_at")
    starts = sittings.select(F.col("started_at").alias("at"), F.lit(1).alias("started"), F.lit(1).alias("change"))
    ends = sittings.select(F.col("submitted_at").alias("at"), F.lit(0).alias("started"), F.lit(-1).alias("change"))
    hours = starts.select(hour).distinct().select(F.col("hour").alias("at"), F.lit(0).alias("started"), F.lit(0).alias("change"))
    moments = starts.union(ends).union(hours).groupBy("at").agg(F.sum("started").alias("started"), F.sum("change").alias("change"))
    loads = running_total(staged(moments, "moments"), [at], "change", "before")
    per_hour = loads.groupBy(hour).agg(F.sum("started").alias("started"), F.max(F.col("before") + F.col("change")).alias("peak"))
    return per_hour.where("started > 0")


QUIZ_PEAK_LOAD_SQL = """
WITH a AS (SELECT started_at AS s, submitted_at AS e, date_trunc('hour', started_at) AS hour FROM attempt WHERE submitted_at > started_at),
m AS (SELECT hour, hour AS t FROM a UNION SELECT hour, s FROM a),
o AS (SELECT m.hour, m.t, count(*) FILTER (WHERE a.s <= m.t AND a.e > m.t) AS n FROM m, a GROUP BY m.hour, m.t)
SELECT hour, (SELECT CAST(count(*) AS BIGINT) FROM a WHERE a.hour = o.hour) AS started, CAST(max(n) AS BIGINT) AS peak
FROM o GROUP BY hour
"""
