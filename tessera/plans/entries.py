"""Candidate load jobs over ``entry_line`` (tab-separated ``name, id`` lines) and ``candidate``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.numbering import spread
from tessera.operators.appends import first_per_key
from tessera.operators.competing import refused_batches
from tessera.session import run_dir
from tessera.sources.delimited import parse_tab_lines
from tessera.tables import TableStore, read_table, staged

# Candidate ids and names are varchar(60).
MAX_TEXT = 60
# Per-line rules in the order they are reported.
LINE_RULES = ("field_count", "id_null", "name_null", "id_length", "name_length")
DISTINCT_RSD = 0.005


def _parsed(spark: SparkSession, folder: str) -> DataFrame:
    return parse_tab_lines(spread(read_table(spark, folder, "entry_line", ["file", "line_no", "line"])))


def _candidates(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "candidate", ["id", "name", "prize_id"])


def line_rules(parsed: DataFrame) -> Column:
    """Array of the rules a parsed line breaks, in reporting order."""
    ok = F.col("status") == "ok"
    return F.array_compact(
        F.array(
            F.when(~ok, F.lit("field_count")),
            F.when(ok & F.col("id").isNull(), F.lit("id_null")),
            F.when(ok & F.col("name").isNull(), F.lit("name_null")),
            F.when(ok & (F.char_length("id") > MAX_TEXT), F.lit("id_length")),
            F.when(ok & (F.char_length("name") > MAX_TEXT), F.lit("name_length")),
        )
    )


def loadable(parsed: DataFrame) -> DataFrame:
    """Parsed lines that break no line rule."""
    return parsed.where(F.size(line_rules(parsed)) == 0)


def parse_entry_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Split load lines into name and id, marking lines with the wrong field count."""
    return _parsed(spark, folder)


def _decode_sql(expr: str) -> str:
    return (
        f"CASE WHEN {expr} = '\\N' THEN NULL ELSE array_to_string(list_transform(string_split({expr}, '\\\\'), "
        f"lambda p: replace(replace(p, '\\t', chr(9)), '\\n', chr(10))), '\\') END"
    )


PARSED_ENTRY_LINES = f"""
SELECT file, line_no,
       CASE WHEN len(f) = 2 THEN {_decode_sql('f[1]')} END AS name,
       CASE WHEN len(f) = 2 THEN {_decode_sql('f[2]')} END AS id,
       CASE WHEN len(f) = 2 THEN 'ok' ELSE 'malformed' END AS status
FROM (SELECT file, line_no, string_split(line, chr(9)) AS f
      FROM (SELECT DISTINCT file, line_no, line FROM entry_line))
"""

PARSE_ENTRY_LINES_SQL = PARSED_ENTRY_LINES


def entry_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Load lines that break a rule: field count, null id or name, over 60 characters."""
    parsed = _parsed(spark, folder)
    return parsed.select("file", "line_no", F.explode(line_rules(parsed)).alias("rule"))


ENTRY_VIOLATIONS_SQL = f"""
WITH p AS ({PARSED_ENTRY_LINES})
SELECT file, line_no, 'field_count' AS rule FROM p WHERE status = 'malformed'
UNION ALL SELECT file, line_no, 'id_null' FROM p WHERE status = 'ok' AND id IS NULL
UNION ALL SELECT file, line_no, 'name_null' FROM p WHERE status = 'ok' AND name IS NULL
UNION ALL SELECT file, line_no, 'id_length' FROM p WHERE status = 'ok' AND length(id) > 60
UNION ALL SELECT file, line_no, 'name_length' FROM p WHERE status = 'ok' AND length(name) > 60
"""


def candidate_key_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Ids that would repeat if every load line were added to the candidate table."""
    lines = _parsed(spark, folder).where((F.col("status") == "ok") & F.col("id").isNotNull())
    per_id = lines.groupBy("id").agg(
        F.count(F.lit(1)).alias("n_lines"), F.array_sort(F.collect_set("file")).alias("files")
    )
    existing = _candidates(spark, folder).select("id", F.lit(True).alias("in_table"))
    return (
        per_id.join(existing, "id", "left")
        .select("id", F.coalesce("in_table", F.lit(False)).alias("in_table"), "n_lines", "files")
        .where(F.col("n_lines") + F.col("in_table").cast("bigint") > 1)
    )


CANDIDATE_KEY_CONFLICTS_SQL = f"""
WITH p AS ({PARSED_ENTRY_LINES}),
g AS (SELECT id, count(*) AS n_lines, list_sort(list_distinct(list(file))) AS files
      FROM p WHERE status = 'ok' AND id IS NOT NULL GROUP BY id)
SELECT g.id, c.id IS NOT NULL AS in_table, CAST(g.n_lines AS BIGINT) AS n_lines, g.files
FROM g LEFT JOIN candidate c ON c.id = g.id
WHERE g.n_lines + CASE WHEN c.id IS NULL THEN 0 ELSE 1 END > 1
"""


def ignore_new_entries(candidates: DataFrame, parsed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Candidates plus each new id's first loadable line; and the set-aside lines.

    Existing rows win; among lines sharing a new id the first by (file, line_no)
    is kept.  Returns (table, quarantine(file, line_no, rule)).
    """
    rules = line_rules(parsed)
    quarantine = parsed.select("file", "line_no", F.explode(rules).alias("rule"))
    firsts = first_per_key(loadable(parsed), ["id"], ["file", "line_no"], ["name"])
    fresh = firsts.join(candidates.select("id"), "id", "left_anti")
    added = fresh.select("id", "name", F.lit(None).cast("bigint").alias("prize_id"))
    return candidates.unionByName(added), quarantine


def entry_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All parsed load lines."""
    return _parsed(spark, folder)


def first_new_entries(candidates: DataFrame, parsed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The line kept for each new id (``id, name, file, line_no``), and all file names."""
    lines = loadable(parsed).select("id", "name", "file", "line_no", F.col("file").alias("_f"), F.col("line_no").alias("_n"))
    firsts = first_per_key(lines, ["id"], ["_f", "_n"], ["name", "file", "line_no"])
    return firsts.join(candidates.select("id"), "id", "left_anti"), parsed.select("file").distinct()


def load_entries_ignore(spark: SparkSession, folder: str) -> DataFrame:
    """Add every new id from the load lines; existing rows and the earliest line win."""
    store = TableStore(spark, run_dir(spark, "load_entries_ignore"))
    table, quarantine = ignore_new_entries(_candidates(spark, folder), _parsed(spark, folder))
    return store.write_all({"entry_quarantine": quarantine, "candidate": table})["candidate"]


LOAD_ENTRIES_IGNORE_SQL = f"""
WITH p AS ({PARSED_ENTRY_LINES}),
v AS (SELECT * FROM p WHERE status = 'ok' AND id IS NOT NULL AND name IS NOT NULL
        AND length(id) <= 60 AND length(name) <= 60 AND id NOT IN (SELECT id FROM candidate)),
f AS (SELECT id, name FROM (SELECT id, name, row_number() OVER (PARTITION BY id ORDER BY file, line_no) AS rn FROM v)
      WHERE rn = 1)
SELECT id, name, prize_id FROM candidate
UNION ALL SELECT id, name, CAST(NULL AS BIGINT) FROM f
"""


def file_verdicts(candidates: DataFrame, parsed: DataFrame) -> DataFrame:
    """Decide, file by file in byte order, which load files are accepted whole.

    A file is refused at its first failing rule: a line rule, an id repeated
    within the file, or an id already in the table or in an earlier accepted
    file.  Files that share ids are settled by :func:`refused_batches`.
    Returns ``file`` and ``rule``, which is null for an accepted file.
    """
    rank = F.array_position(F.array(*[F.lit(r) for r in LINE_RULES]), F.get(line_rules(parsed), 0))
    line_fail = parsed.groupBy("file").agg(F.min(rank).alias("_r"))
    keyed = parsed.where(F.col("id").isNotNull() & (F.col("status") == "ok"))
    repeats = keyed.groupBy("file", "id").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select("file").distinct()
    existing = keyed.join(candidates.select("id"), "id", "left_semi").select("file").distinct()
    files = parsed.select("file").distinct()
    summary = (
        files.join(line_fail, "file", "left")
        .join(repeats.withColumn("_rep", F.lit(True)), "file", "left")
        .join(existing.withColumn("_old", F.lit(True)), "file", "left")
        .select(
            "file",
            F.when(F.col("_r") > 0, F.get(F.array(*[F.lit(r) for r in LINE_RULES]), F.col("_r") - 1))
            .when(F.col("_rep"), F.lit("repeated_id"))
            .when(F.col("_old"), F.lit("id_exists"))
            .alias("rule"),
        )
    )
    summary = staged(summary, "load-files")
    wanted = keyed.join(summary.where("rule IS NULL").select("file"), "file", "left_semi").select("id", "file")
    shared = wanted.groupBy("id").agg((F.min("file") != F.max("file")).alias("_shared")).where("_shared").select("id")
    refused = refused_batches(wanted.join(shared, "id", "left_semi").select(F.col("file").alias("batch"), F.col("id").alias("key")))
    late = refused.select(F.col("batch").alias("file"), F.lit("id_exists").alias("_late"))
    return summary.join(late, "file", "left").select("file", F.coalesce("rule", "_late").alias("rule"))


def load_entries_strict(spark: SparkSession, folder: str) -> DataFrame:
    """Load each file all-or-nothing; a bad line or repeated id refuses the whole file.

    Writes the refused files with their first failing rule, then the new
    candidate version once every file has been judged.
    """
    store = TableStore(spark, run_dir(spark, "load_entries_strict"))
    candidates = _candidates(spark, folder)
    parsed = _parsed(spark, folder)
    verdicts = staged(file_verdicts(candidates, parsed), "load-verdicts")
    refusals = verdicts.where("rule IS NOT NULL")
    added = parsed.join(verdicts.where("rule IS NULL"), "file", "left_semi").select(
        "id", "name", F.lit(None).cast("bigint").alias("prize_id")
    )
    return store.write_all({"refused_files": refusals, "candidate": candidates.unionByName(added)})["candidate"]


def approx_distinct_entrants(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated number of distinct ids among the parsed load lines (HyperLogLog++)."""
    ids = _parsed(spark, folder).where((F.col("status") == "ok") & F.col("id").isNotNull())
    return ids.agg(F.approx_count_distinct("id", DISTINCT_RSD).cast("double").alias("entrants"))


UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def double_entries(spark: SparkSession, folder: str) -> DataFrame:
    """People in the loaded draw pool under several ids that differ only in case (A-Z) or outer white space.

    Rows ``person`` (the common form of the ids), ``entries``, ``ids`` and
    ``prizes`` (how many of the ids hold one), so that extra chances can be
    removed before a draw.
    """
    pool, _ = ignore_new_entries(_candidates(spark, folder), _parsed(spark, folder))
    person = F.translate(F.regexp_replace("id", r"^[ \t\r\n]+|[ \t\r\n]+$", ""), UPPER, LOWER)
    people = pool.withColumn("person", person).where("person <> ''").groupBy("person")
    found = people.agg(F.count(F.lit(1)).alias("entries"), F.sort_array(F.collect_list("id")).alias("ids"), F.count("prize_id").alias("prizes"))
    return found.where("entries > 1")


DOUBLE_ENTRIES_SQL = f"""
SELECT person, CAST(count(*) AS BIGINT) AS entries, list(id ORDER BY id) AS ids, CAST(count(prize_id) AS BIGINT) AS prizes
FROM (SELECT id, prize_id, translate(trim(id, ' ' || chr(9) || chr(13) || chr(10)), '{UPPER}', '{LOWER}') AS person
      FROM ({LOAD_ENTRIES_IGNORE_SQL}))
WHERE person <> '' GROUP BY person HAVING count(*) > 1
"""
