"""Rows from SQL ``INSERT`` statements: dump lines and standalone scripts.

A statement is ``INSERT INTO `t` [(`c1`, `c2`, ...)] VALUES (v1, v2, ...)`` with
one row.  Values are single-quoted literals (``\\'`` and ``''`` give a quote,
``\\\\`` a backslash; commas, parentheses, ``;``, ``--`` and ``#`` inside are
text), a bare ``NULL``, or a bare number.  The statement text is never split on
``;`` and comments are never stripped from inside it, so literals survive
whole.  Tokenising uses one possessive regular expression, evaluated by the
JVM for each line in parallel; nothing is parsed on the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.text import SQL_TOKEN, sql_value, sql_values_pattern
from tessera.sources.delimited import read_lines
from tessera.operators.constraints import ColumnRule, TableSpec, domain_rule

_TABLE = r"(?is)^\s*INSERT\s+INTO\s+`?(\w+)`?"
_STATEMENT = r"(?is)^\s*INSERT\s+INTO\s+`?\w+`?\s*(?:\(([^)]*)\))?\s*VALUES\s*\((.*)\)\s*;?\s*$"
_LIST = r"(?is)^\s*INSERT\s+INTO\s+`?\w+`?\s*\(([^)]*)\)"

_SPARK_TYPES = {"int": "int", "smallint": "smallint", "bigint": "bigint", "unsigned": "bigint"}


def spark_type(rule: ColumnRule) -> str:
    if rule.kind == "text":
        return "string"
    if rule.kind == "decimal":
        return f"decimal({rule.precision},{rule.scale})"
    return _SPARK_TYPES[rule.kind]


def parse_statements(lines: DataFrame, text_col: str, specs: dict[str, TableSpec], ident: list[str]) -> DataFrame:
    """Tokenise the INSERT statements into the tables in ``specs``.

    Returns ``ident..., table_name, given, tokens, values_found,
    values_expected, well_formed``: ``given`` is the lower-cased column list
    (null without one), ``tokens`` the raw value tokens (null when the values
    do not tokenise), and a statement is well formed when its value count equals
    the listed, or else declared, column count.
    """
    text = F.col(text_col)
    inserts = lines.where(text.rlike(r"(?is)^\s*INSERT\s+INTO\s")).select(
        *ident, F.lower(F.regexp_extract(text, _TABLE, 1)).alias("table_name"), text.alias("_text")
    )
    known = inserts.where(F.col("table_name").isin(*specs))
    t = F.col("_text")
    shaped = t.rlike(_STATEMENT)
    values = F.regexp_extract(t, _STATEMENT, 2)
    given = F.when(
        t.rlike(_LIST),  # readable even where the statement is cut off
        F.transform(F.split(F.regexp_extract(t, _LIST, 1), ","), lambda c: F.lower(F.regexp_replace(F.trim(c), "`", ""))),
    )
    tokens = F.when(shaped & values.rlike(sql_values_pattern()), F.regexp_extract_all(values, F.lit(SQL_TOKEN), 0))
    declared = None
    for name, spec in specs.items():
        test = F.col("table_name") == name
        width = F.lit(len(spec.columns))
        declared = F.when(test, width) if declared is None else declared.when(test, width)
    parsed = known.select(*ident, "table_name", given.alias("given"), tokens.alias("tokens"))
    expected = F.when(F.col("given").isNotNull(), F.size("given")).otherwise(declared).cast("int")
    return parsed.select(
        *ident,
        "table_name",
        "given",
        "tokens",
        F.when(F.col("tokens").isNotNull(), F.size("tokens")).cast("int").alias("values_found"),
        expected.alias("values_expected"),
    ).withColumn(
        "well_formed", F.coalesce(F.col("values_found") == F.col("values_expected"), F.lit(False))
    )


def _value_of(name: str, given: Column, tokens: Column) -> Column:
    return F.get(tokens, F.array_position(given, name.lower()).cast("int") - 1)


def raw_values(statements: DataFrame, spec: TableSpec, ident: list[str], malformed: bool = False) -> DataFrame:
    """Well-formed rows of one table as raw text per column, defaults applied.

    Also returns ``_given`` (lower-cased names of the columns the statement
    set).  A column the statement omitted takes its declared default text, or
    null without one.  With ``malformed``, malformed statements give rows too, whose
    values mean nothing: name ``well_formed`` in ``ident`` to leave them out later.
    """
    rows = statements.where(F.col("table_name") == spec.name)
    if not malformed:
        rows = rows.where("well_formed")
    names = F.coalesce(F.col("given"), F.array(*[F.lit(c.lower()) for c in spec.names]))
    cols = []
    for c in spec.columns:
        present = F.array_contains(names, c.name.lower())
        value = sql_value(_value_of(c.name, names, F.col("tokens")))
        cols.append(F.when(present, value).otherwise(F.lit(c.default).cast("string")).alias(c.name))
    return rows.select(*ident, *cols, names.alias("_given"))


def typed_value(rule: ColumnRule, raw: Column) -> Column:
    """Raw text as the column's type; null when it does not fit, also by its fraction digits."""
    if rule.kind == "text":
        return raw
    value = raw.try_cast(spark_type(rule))
    return F.when(domain_rule(rule, raw).isNull(), value) if rule.kind == "decimal" else value


def typed_values(raw: DataFrame, spec: TableSpec, ident: list[str]) -> DataFrame:
    """Cast raw text to the declared types; a value that does not fit becomes null.

    Decimals are cast from their text, never through a double.  Text keeps
    every character; nothing is trimmed or truncated.
    """
    return raw.select(
        *ident,
        *[
            typed_value(c, F.col(c.name)).alias(c.name)
            for c in spec.columns
        ],
    )


def strip_leading_comments(text: Column) -> Column:
    """Drop whole comment lines (``-- ...``) and blank lines before a statement."""
    return F.regexp_replace(text, r"^(?:[ \t]*(?:--[^\n]*)?\r?\n)*", "")


def read_insert_dump(spark: SparkSession, paths: list[str] | str, spec: TableSpec) -> DataFrame:
    """Typed rows of one table from dump files with one ``INSERT`` per line.

    DDL, comments and other tables' statements are skipped; returns ``file,
    line_no`` and the table's columns, with declared defaults for omitted ones.
    Lines that are not one row of the right width are left out (see
    :func:`parse_statements` to report them).
    """
    statements = parse_statements(read_lines(spark, paths), "line", {spec.name: spec}, ["file", "line_no"])
    return typed_values(raw_values(statements, spec, ["file", "line_no"]), spec, ["file", "line_no"])


def read_insert_scripts(spark: SparkSession, paths: list[str] | str, spec: TableSpec) -> DataFrame:
    """Typed rows from script files, each one ``INSERT`` with a column list and
    literals that may span lines; comment lines before it are skipped.

    Returns ``path`` and the table's columns (an unlisted column is its default).
    """
    scripts = spark.read.text(paths, wholetext=True).select(
        F.col("_metadata.file_path").alias("path"), strip_leading_comments(F.col("value")).alias("statement")
    )
    statements = parse_statements(scripts, "statement", {spec.name: spec}, ["path"])
    return typed_values(raw_values(statements, spec, ["path"]), spec, ["path"])


def insert_statement(spec: TableSpec) -> Column:
    """A typed row as the ``INSERT`` statement that :func:`parse_statements` reads back to the same values."""

    def written(rule: ColumnRule) -> Column:
        value = F.col(rule.name)
        if rule.kind == "text":
            escaped = F.replace(F.replace(value, F.lit("\\"), F.lit("\\\\")), F.lit("'"), F.lit("\\'"))
            value = F.concat(F.lit("'"), escaped, F.lit("'"))
        return F.coalesce(value.cast("string"), F.lit("NULL"))

    values = F.concat_ws(",", *[written(rule) for rule in spec.columns])
    return F.concat(F.lit(f"INSERT INTO `{spec.name}` VALUES ("), values, F.lit(");"))


def table_definition(spec: TableSpec) -> str:
    """The ``CREATE TABLE`` statement of a declared table, on one line."""

    def declared(rule: ColumnRule) -> str:
        if rule.values:
            kind = "enum(" + ",".join(f"'{v}'" for v in rule.values) + ")"
        elif rule.kind == "text":
            kind = f"char({rule.length})"
        elif rule.kind == "decimal":
            kind = f"decimal({rule.precision},{rule.scale})"
        else:
            kind = {"unsigned": "bigint unsigned"}.get(rule.kind, rule.kind)
        default = "" if rule.default is None else f" DEFAULT '{rule.default}'"
        return f"`{rule.name}` {kind}{' NOT NULL' if rule.required else ''}{default}"

    key = ",".join(f"`{name}`" for name in spec.key)
    return f"CREATE TABLE `{spec.name}` ({', '.join(declared(rule) for rule in spec.columns)}, PRIMARY KEY ({key}));"
