"""Table rules checked over whole tables: keys, required columns, domains, ids, defaults.

Each check returns the violations as rows; writers refuse to publish while a
batch has any.  Spark's Parquet tables do not enforce keys or identity
columns, so these jobs take that role.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.numbering import number_rows


@dataclass(frozen=True)
class ColumnRule:
    """Declared rules of one column.

    kind: 'text', 'int' (32-bit), 'smallint', 'bigint', 'unsigned' (bigint >= 0)
    or 'decimal'; length: maximum characters for text; values: allowed enum
    values (case-sensitive); precision/scale for decimals; required: NOT NULL;
    default: the text of the declared default, or None.
    """

    name: str
    kind: str = "text"
    length: int | None = None
    values: tuple[str, ...] | None = None
    precision: int | None = None
    scale: int | None = None
    required: bool = False
    default: str | None = None


@dataclass(frozen=True)
class TableSpec:
    """A table's columns in declared order and its primary key."""

    name: str
    columns: tuple[ColumnRule, ...]
    key: tuple[str, ...] = field(default=())

    def column(self, name: str) -> ColumnRule:
        return next(c for c in self.columns if c.name == name)

    @property
    def names(self) -> list[str]:
        return [c.name for c in self.columns]


def duplicate_keys(rows: DataFrame, keys: list[str], collation: str | None = None) -> DataFrame:
    """Key values held by more than one row: ``keys..., n``; null keys are skipped.

    Text keys compare byte for byte, or under ``collation`` (for example
    ``UTF8_LCASE``) when the table's key ignores case.
    """
    def key(name: str) -> Column:
        text = rows.schema[name].dataType.typeName() == "string"
        return F.collate(F.col(name), collation).alias(name) if collation and text else F.col(name)

    group = [key(k) for k in keys]
    return rows.dropna(subset=keys).groupBy(*group).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)


def _breach_rows(rows: DataFrame, ident: list[str], checks: list[tuple[str, Column]], label: str) -> DataFrame:
    """One row per (identity, label) whose check column is true; a single pass."""
    flags = F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]))
    return rows.select(*ident, F.explode(flags).alias(label))


def null_violations(rows: DataFrame, spec: TableSpec, ident: list[str]) -> DataFrame:
    """``ident..., column`` for nulls in required columns; an empty string is valid."""
    checks = [(c.name, F.col(c.name).isNull()) for c in spec.columns if c.required and c.name in rows.columns]
    return _breach_rows(rows, ident, checks, "column")


_INT_BOUNDS = {"int": (-(2**31), 2**31 - 1), "smallint": (-(2**15), 2**15 - 1), "bigint": (-(2**63), 2**63 - 1)}


def domain_rule(rule: ColumnRule, raw: Column) -> Column:
    """The name of the domain rule that text ``raw`` breaks, or null.

    'length' for text over its char(n) in characters, 'enum' for a value
    outside the list, 'range' for an integer outside its type, 'unsigned' for a
    negative unsigned value, 'decimal' for more integer digits than
    precision - scale or more fraction digits than scale.
    """
    if rule.kind == "text":
        cond = None
        if rule.values is not None:
            cond = F.when(~raw.isin(*rule.values), F.lit("enum"))
        if rule.length is not None:
            too_long = F.when(F.char_length(raw) > rule.length, F.lit("length"))
            cond = too_long if cond is None else F.coalesce(cond, too_long)
        return cond if cond is not None else F.lit(None).cast("string")
    if rule.kind in _INT_BOUNDS or rule.kind == "unsigned":
        number = F.trim(raw).try_cast("decimal(38,0)")
        integral = raw.rlike(r"^\s*[+-]?\d+\s*$")
        # more digits than any integer column holds, and perhaps than the decimal above
        long = F.length(F.regexp_extract(raw, r"^\s*[+-]?0*(\d*)\s*$", 1)) > 19
        if rule.kind == "unsigned":
            below = (number < 0) | (long & raw.rlike(r"^\s*-"))
            return F.when(integral & below, F.lit("unsigned")).when(
                integral & (long | (number > F.lit(2**63 - 1).cast("decimal(38,0)"))), F.lit("range")
            )
        low, high = _INT_BOUNDS[rule.kind]
        return F.when(integral & (long | (number < F.lit(low)) | (number > F.lit(high))), F.lit("range"))
    if rule.kind == "decimal":
        parts = F.regexp_extract(raw, r"^\s*[+-]?0*(\d*)(?:\.(\d*))?\s*$", 1)
        frac = F.regexp_extract(raw, r"^\s*[+-]?\d*(?:\.(\d*))?\s*$", 1)
        numeric = raw.rlike(r"^\s*[+-]?(\d+\.?\d*|\.\d+)\s*$")
        return F.when(
            numeric & ((F.length(parts) > rule.precision - rule.scale) | (F.length(frac) > rule.scale)),
            F.lit("decimal"),
        )
    raise ValueError(f"unknown column kind {rule.kind!r}")


def domain_violations(raw_rows: DataFrame, spec: TableSpec, ident: list[str]) -> DataFrame:
    """``ident..., column, rule`` for raw text values that break a domain rule."""
    checks = [
        F.when(domain_rule(c, F.col(c.name)).isNotNull(), F.struct(F.lit(c.name).alias("column"), domain_rule(c, F.col(c.name)).alias("rule")))
        for c in spec.columns
        if c.name in raw_rows.columns
    ]
    return raw_rows.select(*ident, F.explode(F.array_compact(F.array(*checks))).alias("_v")).select(
        *ident, "_v.column", "_v.rule"
    )


def apply_defaults(rows: DataFrame, spec: TableSpec, given: Column) -> DataFrame:
    """Fill columns missing from ``given`` (an array of column names per row).

    A column named in ``given`` keeps its value, null included; an omitted one
    takes its declared default as text, or null when none is declared.
    """
    out = rows
    for c in spec.columns:
        if c.name in rows.columns:
            out = out.withColumn(
                c.name,
                F.when(F.array_contains(given, c.name), F.col(c.name)).otherwise(F.lit(c.default).cast("string")),
            )
    return out


def assign_ids(rows: DataFrame, id_col: str, order: list[Column | str], start_after: Column | int | None = None) -> DataFrame:
    """Give increasing ids to rows whose ``id_col`` is null; explicit ids are kept (0 too).

    New ids are M + 1, M + 2, ... in ``order``, where M is the largest explicit
    id (or ``start_after``).  The numbering runs across the cluster.
    """
    explicit = rows.where(F.col(id_col).isNotNull())
    missing = rows.where(F.col(id_col).isNull())
    if start_after is None:
        top = explicit.agg(F.max(id_col).alias("m")).first()["m"]
        start_after = int(top) if top is not None else 0
    numbered = number_rows(missing, list(order), "_new", start=int(start_after) + 1)
    id_type = rows.schema[id_col].dataType
    filled = numbered.withColumn(id_col, F.col("_new").cast(id_type)).drop("_new")
    return explicit.unionByName(filled)
