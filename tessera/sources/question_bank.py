"""Question banks stored as JSON documents ``{"questionsData": [ ... ]}``.

Each question has ``id, title, description, level, type`` and ``answers``, a
list of ``{content, isCorrect}``.  Absent fields (including ``isCorrect``)
read as null and unknown fields are ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

ANSWER = T.StructType([T.StructField("content", T.StringType()), T.StructField("isCorrect", T.BooleanType())])
QUESTION = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("level", T.StringType()),
        T.StructField("type", T.StringType()),
        T.StructField("answers", T.ArrayType(ANSWER)),
    ]
)
DOCUMENT = T.StructType([T.StructField("questionsData", T.ArrayType(QUESTION))])
_MARK = "end of bank document"
_FRAME = T.StructType([T.StructField("document", DOCUMENT), T.StructField(_MARK, T.BooleanType())])
BANK_COLUMNS = ["question_id", "title", "description", "level", "type", "answers"]


def parse_bank_documents(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``path, body`` documents into one row per question.

    Returns (questions, unreadable): questions are ``path, ordinal`` (1-based
    place in the list) and the question fields; unreadable lists the paths whose
    body is not valid JSON, which give no questions.
    """
    # The parser stops after one value.  The mark behind the body is only read
    # when the body is exactly one value, so a cut-off body or text after it shows.
    framed = F.concat(F.lit('{"document":'), "body", F.lit(f',"{_MARK}":true}}'))
    checked = docs.select("path", F.from_json(framed, _FRAME).alias("_frame")).withColumn(
        "_valid", F.coalesce(F.col(f"_frame.`{_MARK}`"), F.lit(False))
    )
    unreadable = checked.where(~F.col("_valid")).select("path")
    parsed = checked.where("_valid").select("path", F.col("_frame.document").alias("_doc"))
    questions = parsed.select("path", F.posexplode("_doc.questionsData").alias("_pos", "_q")).select(
        "path",
        (F.col("_pos") + 1).cast("int").alias("ordinal"),
        F.col("_q.id").alias("question_id"),
        *[F.col(f"_q.{c}").alias(c) for c in ["title", "description", "level", "type", "answers"]],
    )
    return questions, unreadable


def read_bank_files(spark: SparkSession, paths: list[str] | str) -> DataFrame:
    """Read JSON bank files as ``path, body`` rows, one per file."""
    return spark.read.text(paths, wholetext=True).select(
        F.col("_metadata.file_path").alias("path"), F.col("value").alias("body")
    )


def read_question_bank(spark: SparkSession, paths: list[str] | str) -> DataFrame:
    """One row per question of readable JSON bank files: ``path, ordinal`` and the fields."""
    questions, _ = parse_bank_documents(read_bank_files(spark, paths))
    return questions


def latest_versions(questions: DataFrame) -> DataFrame:
    """The revision of each question from the last path (byte order), then last ordinal."""
    latest = questions.where(F.col("question_id").isNotNull()).groupBy("question_id").agg(
        F.max(F.struct("path", "ordinal", *[F.col(c).alias(f"_v_{c}") for c in BANK_COLUMNS[1:]])).alias("_last")
    )
    return latest.select("question_id", *[F.col(f"_last._v_{c}").alias(c) for c in BANK_COLUMNS[1:]])


def upsert_questions(bank: DataFrame, revisions: DataFrame) -> DataFrame:
    """Replace bank rows whole by id with their latest revision and add new ids."""
    latest = latest_versions(revisions)
    kept = bank.select(*BANK_COLUMNS).join(latest.select("question_id"), "question_id", "left_anti")
    return kept.unionByName(latest.select(*BANK_COLUMNS))
