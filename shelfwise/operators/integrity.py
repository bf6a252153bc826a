"""Integrity rules of the model as jobs over whole tables.

The database refuses one bad write at a time; here each rule family scans the stored tables
and reports `violations(table_name, rule, row_id)`, one row per distinct triple, so repeated
copies of a row count once. All families are driven by the rule lists in `shelfwise.schema`.
Row-local rules (not null, ranges, lengths, domains) are one narrow pass per table; keys and
references need a shuffle per key.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.functions.columns import to_datetime
from shelfwise.schema import (
    DEFAULTS,
    DOMAINS,
    FOREIGN_KEYS,
    NOT_NULL,
    NOW,
    RANGE_CHECKS,
    SCHEMAS,
    TABLES,
    TENANT_LINKS,
    TEXT_LIMITS,
    UNIQUE_KEYS,
)
from shelfwise.session import materialize

VIOLATION_SCHEMA = "table_name string, rule string, row_id bigint"


def _union(parts: list[DataFrame], spark) -> DataFrame:
    if not parts:
        return spark.createDataFrame([], VIOLATION_SCHEMA)
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def _row_rules(df: DataFrame, table: str, rules: list[tuple[str, Column]]) -> DataFrame:
    """One pass over `df`: each (rule name, broken condition) holding on a row is a violation."""
    tagged = F.array_compact(F.array(*[F.when(broken, F.lit(name)) for name, broken in rules]))
    return df.select(F.col("id").alias("row_id"), F.explode(tagged).alias("rule")).select(
        F.lit(table).alias("table_name"), "rule", "row_id"
    )


def _spark(tables: Mapping[str, DataFrame]):
    return next(iter(tables.values())).sparkSession


def _not_null_rules() -> dict[str, list[tuple[str, Column]]]:
    return {t: [(f"not_null:{c}", F.col(c).isNull()) for c in ("id", *NOT_NULL.get(t, ()))]
            for t in TABLES}


def _range_rules() -> dict[str, list[tuple[str, Column]]]:
    rules: dict[str, list[tuple[str, Column]]] = {}
    for table, name, predicate in RANGE_CHECKS:
        rules.setdefault(table, []).append(
            (f"range:{name}", F.coalesce(~F.expr(predicate), F.lit(False))))
    return rules


def _length_rules() -> dict[str, list[tuple[str, Column]]]:
    return {t: [(f"length:{c}", F.coalesce(F.length(c) > n, F.lit(False))) for c, n in limits]
            for t, limits in TEXT_LIMITS.items()}


def _domain_rules() -> dict[str, list[tuple[str, Column]]]:
    rules: dict[str, list[tuple[str, Column]]] = {}
    for table, column, values in DOMAINS:
        rules.setdefault(table, []).append(
            (f"domain:{column}", F.col(column).isNotNull() & ~F.col(column).isin(*values)))
    return rules


def local_rules(table: str) -> list[tuple[str, Column]]:
    """The (rule, broken condition) pairs of the constraints that one row alone can break: required
    columns, then value ranges, then text lengths."""
    return [rule for family in (_not_null_rules, _range_rules, _length_rules)
            for rule in family().get(table, [])]


def missing_references(child: DataFrame, column: str, parent: DataFrame) -> DataFrame:
    """The distinct values (`id`) of `column` that name no row of `parent`.

    Only distinct values meet the parents, so a reference that very many rows share costs no more than
    any other, and there are rarely any left to look for in the rows.
    """
    return child.select(F.col(column).alias("id")).dropna().distinct().join(
        parent.select("id"), "id", "left_anti")


def _row_local(tables: Mapping[str, DataFrame], *families, distinct: bool = True) -> DataFrame:
    """Row-local rule families in one pass per table: each row is read once and tagged with
    every rule it breaks."""
    merged: dict[str, list[tuple[str, Column]]] = {}
    for family in families:
        for table, rules in family().items():
            merged.setdefault(table, []).extend(rules)
    parts = [_row_rules(tables[t], t, rules) for t, rules in merged.items()]
    out = _union(parts, _spark(tables))
    return out.distinct() if distinct else out


def check_not_null(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Empty required columns; `id` is required everywhere, and blank text is not null."""
    return _row_local(tables, _not_null_rules)


def check_ranges(tables: Mapping[str, DataFrame]) -> DataFrame:
    """The eight value checks; a null operand passes, as in a SQL CHECK constraint."""
    return _row_local(tables, _range_rules)


def check_type_bounds(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Text longer than its declared length, counted in characters; null passes."""
    return _row_local(tables, _length_rules)


def check_domains(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Enumerated text outside its list, compared exactly; null passes."""
    return _row_local(tables, _domain_rules)


def check_unique(tables: Mapping[str, DataFrame], distinct: bool = True) -> DataFrame:
    """Rows whose primary or unique key value occurs in more than one stored row.

    Keys are counted with a partial aggregation; only the (rare) repeated key values are joined
    back to find their rows, so no window puts a hot key into one task.
    """
    parts = []
    for table, key in UNIQUE_KEYS:
        df = tables[table]
        rule = f"unique:{','.join(key)}"
        present = df.where(F.expr(" AND ".join(f"{c} IS NOT NULL" for c in key)))
        repeated = present.groupBy(*key).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
        if key == ("id",):
            rows = repeated.select(F.col("id").alias("row_id"))
        else:
            rows = present.select("id", *key).join(repeated.select(*key), list(key)).select(
                F.col("id").alias("row_id"))
        parts.append(rows.select(F.lit(table).alias("table_name"), F.lit(rule).alias("rule"),
                                 "row_id"))
    out = _union(parts, _spark(tables))
    return out.distinct() if distinct else out


def check_foreign_keys(tables: Mapping[str, DataFrame], distinct: bool = True) -> DataFrame:
    """References to no existing parent row on the nineteen foreign keys; null passes.

    The values without a parent are found and stored first, for all keys in one table; rows are only
    compared with these few.
    """
    broken = materialize(_union([
        missing_references(tables[child], column, tables[parent]).select(
            F.lit(child).alias("table_name"), F.lit(f"fk:{column}").alias("rule"),
            F.col("id").alias("row_id"))
        for child, column, parent, _ in FOREIGN_KEYS], _spark(tables)), "missing-references")
    found = {(r.table_name, r.rule) for r in broken.select("table_name", "rule").distinct().collect()}
    parts = []
    for child, column, *_ in FOREIGN_KEYS:
        if (child, f"fk:{column}") in found:
            values = broken.where((F.col("table_name") == child) & (F.col("rule") == f"fk:{column}"))
            parts.append(tables[child].select("id", column).join(
                values.select(F.col("row_id").alias(column)), column, "left_semi").select(
                F.lit(child).alias("table_name"), F.lit(f"fk:{column}").alias("rule"),
                F.col("id").alias("row_id")))
    out = _union(parts, _spark(tables))
    return out.distinct() if distinct else out


def check_tenant_isolation(tables: Mapping[str, DataFrame], distinct: bool = True) -> DataFrame:
    """Rows whose two references lead to different tenants; a missing parent is not reported."""
    parts = []
    for table, name, left, right in TENANT_LINKS:
        df = tables[table]

        def side(frame: DataFrame, ref: tuple, tag: str) -> DataFrame:
            column, parent = ref
            if column is None:
                return frame.withColumn(tag, F.col("company_id"))
            owners = tables[parent].select(F.col("id").alias(column),
                                           F.col("company_id").alias(tag))
            return frame.join(owners, column)

        cols = {"id"} | {c for c, _ in (left, right) if c} | (
            {"company_id"} if None in (left[0], right[0]) else set())
        both = side(side(df.select(*sorted(cols)), left, "_left"), right, "_right")
        parts.append(both.where(F.col("_left") != F.col("_right")).select(
            F.lit(table).alias("table_name"), F.lit(f"tenant:{name}").alias("rule"),
            F.col("id").alias("row_id")))
    out = _union(parts, _spark(tables))
    return out.distinct() if distinct else out


RULE_FAMILIES = (
    check_not_null, check_ranges, check_type_bounds, check_unique, check_foreign_keys,
    check_domains, check_tenant_isolation,
)


def integrity_violations(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Every family over the same table snapshot, one row per distinct violation.

    The four row-local families share one pass per table; keys, references and tenant links
    each need their own aggregation or join.
    """
    parts = [
        _row_local(tables, _not_null_rules, _range_rules, _length_rules, _domain_rules,
                   distinct=False),
        check_unique(tables, distinct=False), check_foreign_keys(tables, distinct=False),
        check_tenant_isolation(tables, distinct=False),
    ]
    return _union(parts, _spark(tables)).distinct()


def write_violations(violations: DataFrame, path: str) -> DataFrame:
    """Write the violations table to a new folder, partitioned by table, and read it back.

    Each task writes its own share of every table's folder, so one table with many
    violations does not funnel into one writer.
    """
    violations.write.partitionBy("table_name").parquet(path)
    spark = violations.sparkSession
    return spark.read.schema(VIOLATION_SCHEMA).parquet(path).select(
        "table_name", "rule", "row_id")


def _default_literal(value: object, dtype: T.DataType, as_of: datetime) -> Column:
    if value is NOW:
        return F.lit(to_datetime(as_of).isoformat(sep=" ")).cast(dtype)
    return F.lit(value).cast(dtype)


def apply_defaults(rows: DataFrame, table: str, as_of) -> DataFrame:
    """Complete rows that omit columns of `table` with the declared defaults (else null).

    A column present in `rows` keeps its values, an explicit null included; the output has all
    of the table's columns in declared order.
    """
    present = set(rows.columns)
    defaults = DEFAULTS.get(table, {})
    cols = []
    for field in SCHEMAS[table].fields:
        if field.name in present:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        elif field.name in defaults:
            cols.append(_default_literal(defaults[field.name], field.dataType, as_of)
                        .alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return rows.select(*cols)
