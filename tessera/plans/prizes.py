"""Prize catalogue jobs: rule checks on ``prize`` and loading ``prize_script`` files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.numbering import number_rows
from tessera.operators.constraints import ColumnRule, TableSpec
from tessera.plans.world import statements_sql, typed_sql
from tessera.session import run_dir
from tessera.sources.sql_dump import parse_statements, raw_values, strip_leading_comments, typed_values
from tessera.tables import TableStore, read_table

# The prize table's declaration: level is unsigned, type varchar(60),
# name varchar(200) and unique, count a signed bigint, art_name longtext.
PRIZE = TableSpec(
    "prize",
    (
        ColumnRule("level", "unsigned", required=True),
        ColumnRule("type", "text", 60, required=True),
        ColumnRule("name", "text", 200, required=True),
        ColumnRule("count", "bigint", required=True),
        ColumnRule("art_name", "text", required=True),
    ),
    key=("name",),
)
PRIZE_COLUMNS = ["id", "level", "type", "name", "count", "art_name"]
# Checks of a prize row in reporting order: required columns, then domains.
ROW_RULES = ("level_null", "type_null", "name_null", "count_null", "art_name_null", "level_negative", "type_length", "name_length")


def row_rules(rows: DataFrame):
    """Array of the column rules a prize row breaks, in ``ROW_RULES`` order."""
    return F.array_compact(
        F.array(
            *[F.when(F.col(c).isNull(), F.lit(f"{c}_null")) for c in ["level", "type", "name", "count", "art_name"]],
            F.when(F.col("level") < 0, F.lit("level_negative")),
            F.when(F.char_length("type") > 60, F.lit("type_length")),
            F.when(F.char_length("name") > 200, F.lit("name_length")),
        )
    )


def prize_name_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Names held by more than one prize row, with their ids ascending."""
    prizes = read_table(spark, folder, "prize", ["id", "name"])
    return (
        prizes.where(F.col("name").isNotNull())
        .groupBy("name")
        .agg(F.count(F.lit(1)).alias("n"), F.sort_array(F.collect_list("id")).alias("ids"))
        .where(F.col("n") > 1)
    )


PRIZE_NAME_DUPLICATES_SQL = """
SELECT name, CAST(count(*) AS BIGINT) AS n, list_sort(list(id)) AS ids FROM prize
WHERE name IS NOT NULL GROUP BY name HAVING count(*) > 1
"""


def prize_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Prize rows breaking a length, unsigned or required-column rule."""
    prizes = read_table(spark, folder, "prize", PRIZE_COLUMNS)
    return prizes.select("id", F.explode(row_rules(prizes)).alias("rule"))


PRIZE_VIOLATIONS_SQL = """
SELECT id, rule FROM (
  SELECT id, unnest([CASE WHEN level IS NULL THEN 'level_null' END, CASE WHEN type IS NULL THEN 'type_null' END,
                     CASE WHEN name IS NULL THEN 'name_null' END, CASE WHEN count IS NULL THEN 'count_null' END,
                     CASE WHEN art_name IS NULL THEN 'art_name_null' END, CASE WHEN level < 0 THEN 'level_negative' END,
                     CASE WHEN length(type) > 60 THEN 'type_length' END, CASE WHEN length(name) > 200 THEN 'name_length' END]) AS rule
  FROM prize)
WHERE rule IS NOT NULL
"""


def parse_scripts(scripts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parse ``path, body`` scripts, each one INSERT into prize with a column list.

    Comment lines before the statement are skipped.  Returns (rows, failures):
    rows are ``path, level, type, name, count, art_name`` mapped by the column
    list (an unlisted column is null); failures are ``path, reason`` for
    scripts that do not parse.
    """
    prepared = scripts.select("path", strip_leading_comments(F.col("body")).alias("statement"))
    statements = parse_statements(prepared, "statement", {"prize": PRIZE}, ["path"])
    known = F.array(*[F.lit(c) for c in PRIZE.names])
    listed = F.col("given").isNotNull() & (F.size(F.array_except("given", known)) == 0)
    good = statements.where(F.col("well_formed") & listed)
    raw = raw_values(good, PRIZE, ["path"])
    rows = typed_values(raw, PRIZE, ["path"]).select("path", "level", "type", "name", "count", "art_name")
    failures = prepared.join(good.select("path"), "path", "left_anti").select("path", F.lit("unparsed").alias("reason"))
    return rows, failures


def parse_prize_scripts(spark: SparkSession, folder: str) -> DataFrame:
    """Typed prize rows from INSERT scripts; scripts that do not parse are reported."""
    rows, failures = parse_scripts(read_table(spark, folder, "prize_script", ["path", "body"]))
    TableStore(spark, run_dir(spark, "parse_prize_scripts")).write(failures, "unparsed_scripts")
    return rows


PRIZE_STATEMENTS_SQL = statements_sql(
    "SELECT path, regexp_replace(body, $re$^(?:[ \t]*(?:--[^\n]*)?\r?\n)*$re$, '') AS line FROM prize_script",
    "path",
    {"prize": PRIZE},
)

PARSE_PRIZE_SCRIPTS_SQL = f"""
SELECT path, level, type, name, count, art_name FROM ({typed_sql(PRIZE, PRIZE_STATEMENTS_SQL, "path")})
WHERE given IS NOT NULL
  AND len(list_filter(given, lambda g: g NOT IN ('level', 'type', 'name', 'count', 'art_name'))) = 0
"""


def ingest_scripts(prizes: DataFrame, rows: DataFrame, failures: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Append parsed scripts in path order, each accepted or refused alone.

    A script is refused at its first failing rule: it did not parse, a column
    rule, a name already in the table, or a name taken by an earlier accepted
    script.  The k-th accepted script gets id = largest existing id + k.
    Returns (final table, refusals(path, rule)).
    """
    checked = rows.withColumn("_rules", row_rules(rows))
    names = prizes.select(F.col("name").alias("_existing")).distinct()
    checked = checked.join(names, checked["name"] == names["_existing"], "left").withColumn(
        "_rule",
        F.coalesce(F.get("_rules", 0), F.when(F.col("_existing").isNotNull(), F.lit("name_exists"))),
    )
    candidates = checked.where(F.col("_rule").isNull())
    first = candidates.groupBy("name").agg(F.min("path").alias("_first"))
    accepted = candidates.join(first, "name").where(F.col("path") == F.col("_first"))
    repeated = candidates.join(accepted.select("path"), "path", "left_anti").select("path", F.lit("name_exists").alias("rule"))
    top = prizes.agg(F.max("id").alias("m")).first()["m"]
    numbered = number_rows(accepted, [F.col("path")], "_k")
    added = numbered.select(
        (F.lit(top if top is not None else 0).cast("bigint") + F.col("_k")).alias("id"), "level", "type", "name", "count", "art_name"
    )
    refusals = (
        failures.select("path", F.col("reason").alias("rule"))
        .unionByName(checked.where(F.col("_rule").isNotNull()).select("path", F.col("_rule").alias("rule")))
        .unionByName(repeated)
    )
    return prizes.select(*PRIZE_COLUMNS).unionByName(added), refusals


INGEST_PRIZE_SCRIPTS_SQL = f"""
WITH parsed AS ({PARSE_PRIZE_SCRIPTS_SQL}),
ok AS (SELECT * FROM parsed
       WHERE level IS NOT NULL AND type IS NOT NULL AND name IS NOT NULL AND count IS NOT NULL AND art_name IS NOT NULL
         AND level >= 0 AND length(type) <= 60 AND length(name) <= 200
         AND name NOT IN (SELECT name FROM prize WHERE name IS NOT NULL)),
accepted AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY name ORDER BY path) AS rn FROM ok) WHERE rn = 1)
SELECT id, level, type, name, count, art_name FROM prize
UNION ALL
SELECT CAST((SELECT coalesce(max(id), 0) FROM prize) + row_number() OVER (ORDER BY path) AS BIGINT),
       level, type, name, count, art_name
FROM accepted
"""


def ingest_prize_scripts(spark: SparkSession, folder: str) -> DataFrame:
    """Load prize scripts into a new prize table version; refused scripts are reported."""
    rows, failures = parse_scripts(read_table(spark, folder, "prize_script", ["path", "body"]))
    table, refusals = ingest_scripts(read_table(spark, folder, "prize", PRIZE_COLUMNS), rows, failures)
    store = TableStore(spark, run_dir(spark, "ingest_prize_scripts"))
    return store.write_all({"refused_scripts": refusals, "prize": table})["prize"]
