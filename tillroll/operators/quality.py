"""Declarative data-quality rules evaluated as Spark aggregations.

A rule set is checked in as few passes as possible: every value rule
(not_null, between, in_set, regex) and the row count come from one
``agg`` over the table; each uniqueness rule is one grouped count with
map-side combining; type rules read only the schema. The report has one row
per rule; nothing but these counts reaches the Spark driver.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

REPORT_COLUMNS = ["table_name", "rule", "column_name", "element_count",
                  "unexpected_count", "success"]


@dataclass(frozen=True)
class Rule:
    """One rule on one column.

    kind is ``not_null``, ``unique``, ``of_type``, ``between``, ``in_set`` or
    ``regex``. NULL values pass every rule but ``not_null``; ``unique``
    counts every row whose non-NULL value occurs more than once.
    """

    kind: str
    column: str
    type_name: str | None = None
    min_value: float | None = None
    max_value: float | None = None
    values: tuple = field(default_factory=tuple)
    pattern: str | None = None

    def violation(self) -> Column:
        """Predicate true on a violating row (value rules only)."""
        c = F.col(self.column)
        if self.kind == "not_null":
            return c.isNull()
        if self.kind == "between":
            return c.isNotNull() & ~c.between(self.min_value, self.max_value)
        if self.kind == "in_set":
            return c.isNotNull() & ~c.isin(*self.values)
        if self.kind == "regex":
            return c.isNotNull() & ~F.regexp_like(c, F.lit(_whole_value(self.pattern)))
        raise ValueError(f"{self.kind} is not a value rule")


def not_null(column: str) -> Rule:
    return Rule("not_null", column)


def unique(column: str) -> Rule:
    return Rule("unique", column)


def of_type(column: str, type_name: str) -> Rule:
    return Rule("of_type", column, type_name=type_name)


def between(column: str, lo: float, hi: float) -> Rule:
    return Rule("between", column, min_value=lo, max_value=hi)


def in_set(column: str, values) -> Rule:
    return Rule("in_set", column, values=tuple(values))


def regex(column: str, pattern: str) -> Rule:
    """The whole value must match ``pattern``: ``$`` does not match before a
    final newline (``\\z`` semantics)."""
    return Rule("regex", column, pattern=pattern)


def _whole_value(pattern: str) -> str:
    # Java's '$' also matches before a final line terminator; '\z' does not.
    return pattern[:-1] + r"\z" if pattern.endswith("$") and not pattern.endswith(r"\$") else pattern


def type_name_of(df: DataFrame, column: str) -> str:
    return df.schema[column].dataType.simpleString()


def validate(df: DataFrame, table_name: str, rules: list[Rule]) -> DataFrame:
    """Evaluate ``rules`` over ``df``; one report row per rule, in rule order."""
    spark = df.sparkSession
    value_rules = [r for r in rules if r.kind in ("not_null", "between", "in_set", "regex")]
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, rule in enumerate(value_rules):
        aggs.append(F.count_if(rule.violation()).alias(f"_bad{i}"))
    base = df.agg(*aggs)
    entries = []
    for i, rule in enumerate(rules):
        if rule.kind == "unique":
            continue
        if rule.kind == "of_type":
            matches = type_name_of(df, rule.column) == rule.type_name
            bad = F.lit(0).cast("bigint") if matches else F.col("_rows")
        else:
            bad = F.col(f"_bad{value_rules.index(rule)}")
        entries.append(F.struct(F.lit(i).alias("rule_no"), F.lit(rule.kind).alias("rule"),
                                F.lit(rule.column).alias("column_name"),
                                F.col("_rows").alias("element_count"),
                                bad.cast("bigint").alias("unexpected_count")))
    parts = []
    if entries:
        parts.append(base.select(F.inline(F.array(*entries))))
    for i, rule in enumerate(rules):
        if rule.kind != "unique":
            continue
        counts = df.groupBy(rule.column).agg(F.count(F.lit(1)).alias("_n"))
        repeated = F.col(rule.column).isNotNull() & (F.col("_n") > 1)
        parts.append(counts.agg(
            F.lit(i).alias("rule_no"), F.lit("unique").alias("rule"),
            F.lit(rule.column).alias("column_name"),
            F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("element_count"),
            F.coalesce(F.sum(F.when(repeated, F.col("_n"))), F.lit(0)).cast("bigint")
            .alias("unexpected_count")))
    if not parts:
        return _empty_report(spark)
    report = parts[0]
    for part in parts[1:]:
        report = report.unionByName(part)
    return report.select(
        F.lit(table_name).alias("table_name"), "rule_no", "rule", "column_name",
        "element_count", "unexpected_count",
        (F.col("unexpected_count") == 0).alias("success"))


def with_broken_rules(df: DataFrame, rules: list[Rule], name: str) -> DataFrame:
    """``df`` with the value and uniqueness rules that each row breaks, in an array column ``name``.

    An entry holds ``rule``, ``column_name`` and ``bad_value``, the column's value as text.
    Rows that break none have an empty array. Values that repeat are counted first and joined
    back, so a value that fills much of the table is never gathered in one place.
    """
    broken, flags = [], []
    for i, rule in enumerate(rules):
        if rule.kind == "of_type":
            continue
        if rule.kind == "unique":
            flag, value = f"_repeated{i}", f"_value{i}"
            repeated = (df.groupBy(F.col(rule.column).alias(value)).agg(F.count("*").alias(flag))
                        .where(F.col(value).isNotNull() & (F.col(flag) > 1)))
            df = df.join(repeated, F.col(rule.column) == F.col(value), "left").drop(value)
            flags.append(flag)
            violation = F.col(flag).isNotNull()
        else:
            violation = rule.violation()
        broken.append(F.when(violation, F.struct(F.lit(rule.kind).alias("rule"), F.lit(rule.column).alias("column_name"),
                                                 F.col(rule.column).cast("string").alias("bad_value"))))
    return df.withColumn(name, F.array_compact(F.array(*broken))).drop(*flags)


def _empty_report(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(
        [], "table_name string, rule_no int, rule string, column_name string, "
            "element_count bigint, unexpected_count bigint, success boolean")


def column_set_check(df: DataFrame, table_name: str, expected: list[str]) -> dict:
    """Compare a table's column names with the expected set (schema only)."""
    actual = set(df.columns)
    want = set(expected)
    missing = ",".join(sorted(want - actual))
    extra = ",".join(sorted(actual - want))
    return {"table_name": table_name, "expected_count": len(want), "actual_count": len(actual),
            "missing": missing, "extra": extra, "success": not missing and not extra}


class QualityGateError(RuntimeError):
    """Raised when a gate finds a failing rule; carries the report rows."""

    def __init__(self, message: str, failed: list):
        super().__init__(message)
        self.failed = failed


def enforce(report: DataFrame, gate: str) -> list:
    """Raise :class:`QualityGateError` when any rule of ``report`` failed.

    Collects only the failed rule rows, never table data.
    """
    failed = report.where(~F.col("success")).collect()
    if failed:
        names = ", ".join(f"{r['table_name']}.{r['column_name']} {r['rule']}" for r in failed[:10])
        raise QualityGateError(f"{gate} failed {len(failed)} rule(s): {names}", failed)
    return failed
