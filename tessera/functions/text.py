"""Text decoding for load files and SQL literals, as JVM-side expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One SQL value: a single-quoted literal (\x escapes and doubled quotes
# inside) or a bare word such as a number or NULL.  The quantifiers are
# possessive so a literal of several hundred kilobytes is matched without
# backtracking or deep recursion.
SQL_TOKEN = r"'(?:[^'\\]++|\\[\s\S]|'')*+'|[^,\s()']++"


def sql_token_pattern() -> str:
    return SQL_TOKEN


def sql_values_pattern() -> str:
    """A whole comma-separated value list, used to tell good rows from bad."""
    return rf"(?s)^\s*(?:{SQL_TOKEN})(?:\s*,\s*(?:{SQL_TOKEN}))*+\s*$"


def decode_sql_string(token: Column) -> Column:
    """Unquote a single-quoted SQL literal: ``\\x`` gives ``x``, ``''`` gives ``'``."""
    body = F.regexp_extract(token, r"(?s)^'(.*)'$", 1)
    return F.regexp_replace(body, r"(?s)\\(.)|'(')", "$1$2")


def sql_value(token: Column) -> Column:
    """The text of one SQL value: null for a bare NULL, unquoted for a literal."""
    return (
        F.when(F.upper(token) == "NULL", F.lit(None).cast("string"))
        .when(token.startswith("'"), decode_sql_string(token))
        .otherwise(token)
    )


def decode_tab_field(field: Column) -> Column:
    """Decode one field of a tab-separated load line.

    ``\\N`` alone is null; ``\\t``, ``\\n`` and ``\\\\`` give tab, newline and
    backslash.  The field is split on escaped backslashes first, so ``\\\\t`` is
    a backslash followed by ``t``.  Nothing is trimmed.
    """
    pieces = F.split(field, r"\\\\", -1)
    decoded = F.transform(
        pieces,
        lambda p: F.regexp_replace(F.regexp_replace(p, r"\\t", "\t"), r"\\n", "\n"),
    )
    return (
        F.when(field == r"\N", F.lit(None).cast("string"))
        .when(~field.contains("\\"), field)
        .otherwise(F.array_join(decoded, "\\"))
    )


def char_length(col: Column) -> Column:
    """Length in Unicode characters, not bytes."""
    return F.char_length(col)
