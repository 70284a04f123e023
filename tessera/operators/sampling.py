"""Per-attempt random papers and option orders, reproducible from a seed.

Every attempt ranks the whole bank by ``md5('<seed>:paper:<attempt_id>:<question_id>')``
and keeps the first n; every served question orders its options by
``md5('<seed>:option:<attempt_id>:<question_id>:<content>')``.  Both are
computed inside each row from lists of the bank's ids, so no attempt-by-question
rows are materialised, and a bank of up to ``CHUNK_QUESTIONS`` needs no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.numbering import bounded_broadcast, spread

# Banks of at most this many rows are broadcast; larger ones are joined by a shuffle.
MAX_BANK = 100_000
# Questions that an attempt ranks at a time.
CHUNK_QUESTIONS = 5_000


def bank_chunks(bank: DataFrame) -> tuple[DataFrame, int]:
    """The bank's distinct question ids in rows ``_chunk, _ids`` of about ``CHUNK_QUESTIONS`` each, and their number."""
    chunks = -(-bank.count() // CHUNK_QUESTIONS) or 1
    chunk = F.pmod(F.xxhash64("question_id"), F.lit(chunks)).alias("_chunk")
    return bank.groupBy(chunk).agg(F.collect_set("question_id").alias("_ids")), chunks


def _paper_key(seed: int, attempt_id: Column, question_id: Column) -> Column:
    return F.md5(F.concat(F.lit(f"{seed}:paper:"), attempt_id.cast("string"), F.lit(":"), question_id))


def sample_papers(attempts: DataFrame, bank: DataFrame, seed: int, n: int = 20) -> DataFrame:
    """``attempt_id, position, question_id``: min(n, bank) distinct questions per attempt.

    Every attempt takes its first n questions from each chunk of the bank.  With
    several chunks, these short lists meet by attempt and give the first n of
    all; repeated attempt rows get a paper each.
    """
    chunks, n_chunks = bank_chunks(bank)
    ranked = F.sort_array(
        F.transform("_ids", lambda q: F.struct(_paper_key(seed, F.col("attempt_id"), q).alias("h"), q.alias("q")))
    )
    asked = spread(attempts).withColumn("_chunk", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(n_chunks - 1).cast("bigint"))))
    chunks = F.broadcast(chunks) if n_chunks <= MAX_BANK // CHUNK_QUESTIONS else chunks
    served = asked.join(chunks, "_chunk").select("attempt_id", F.slice(ranked, 1, n).alias("_first"))
    if n_chunks > 1:
        lists = served.groupBy("attempt_id").agg(F.flatten(F.collect_list("_first")).alias("_all"), F.count(F.lit(1)).alias("_lists"))
        best = F.slice(F.sort_array(F.array_distinct("_all")), 1, n).alias("_first")
        rows = F.explode(F.sequence(F.lit(1), F.ceil(F.col("_lists") / n_chunks)))
        served = lists.select("attempt_id", best, rows)
    return served.select("attempt_id", F.posexplode("_first").alias("_pos", "_pick")).select(
        "attempt_id", (F.col("_pos") + 1).cast("int").alias("position"), F.col("_pick.q").alias("question_id")
    )


def label(position: Column, title: Column) -> Column:
    """``'<position>. <title>'`` with the title exactly as stored."""
    return F.concat(position.cast("string"), F.lit(". "), title)


def number_questions(papers: DataFrame, bank: DataFrame) -> DataFrame:
    """``attempt_id, position, question_id, label`` for each paper question."""
    titles = bounded_broadcast(bank.select("question_id", "title"), MAX_BANK)
    return papers.join(titles, "question_id", "left").select(
        "attempt_id", "position", "question_id", label(F.col("position"), F.col("title")).alias("label")
    )


def shuffled_options(seed: int, attempt_id: Column, question_id: Column, answers: Column) -> Column:
    """The options of one served question in their shuffled order.

    An array of ``struct(h, content, is_correct)`` sorted by the option key,
    ties by content (then correctness, so equal texts still order stably).
    """
    prefix = F.concat(F.lit(f"{seed}:option:"), attempt_id.cast("string"), F.lit(":"), question_id, F.lit(":"))
    keyed = F.transform(
        answers,
        lambda a: F.struct(
            F.md5(F.concat(prefix, a["content"])).alias("h"),
            a["content"].alias("content"),
            F.coalesce(a["isCorrect"], F.lit(False)).alias("is_correct"),
        ),
    )
    return F.sort_array(keyed)


def shuffle_options(paper_questions: DataFrame, bank: DataFrame, seed: int) -> DataFrame:
    """``attempt_id, question_id, slot, content, is_correct`` for each option of each served question."""
    answers = bounded_broadcast(bank.select("question_id", "answers"), MAX_BANK)
    served = paper_questions.select("attempt_id", "question_id").distinct().join(answers, "question_id")
    options = shuffled_options(seed, F.col("attempt_id"), F.col("question_id"), F.col("answers"))
    return served.select("attempt_id", "question_id", F.posexplode(options).alias("_slot", "_o")).select(
        "attempt_id",
        "question_id",
        (F.col("_slot") + 1).cast("int").alias("slot"),
        F.col("_o.content").alias("content"),
        F.col("_o.is_correct").alias("is_correct"),
    )


def question_exposure(paper: DataFrame, bank: DataFrame) -> DataFrame:
    """``question_id, papers``: distinct attempts whose paper held each bank question."""
    served = paper.select("attempt_id", "question_id").distinct().groupBy("question_id").agg(
        F.count(F.lit(1)).alias("_n")
    )
    return bank.select("question_id").join(served, "question_id", "left").select(
        "question_id", F.coalesce("_n", F.lit(0)).cast("bigint").alias("papers")
    )
