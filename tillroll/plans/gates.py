"""The load's two gates and the shop's rule suites.

The source gate checks column sets before any extraction, reading only
schemas. The load gate runs the value and type rules over the four gold
tables; a failure stops the load before staging, so the warehouse is left
as it was.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tillroll.operators import quality as q
from tillroll.plans.pipeline import clean, model
from tillroll.schemas import GOLD_FIELDS, SOURCE_FIELDS
from tillroll.sources.tables import SOURCE_TABLES, read_source, read_sources

# Pattern every e-mail must match as a whole value.
EMAIL_PATTERN = r"^[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}$"
GENDERS = ["M", "F"]
STATUSES = ["Processing", "Shipped", "Complete", "Returned", "Cancelled"]
LATITUDE_RANGE = (-90.0, 90.0)
LONGITUDE_RANGE = (-180.0, 180.0)


def _types(table: str, skip: set[str]) -> list[q.Rule]:
    return [q.of_type(name, kind) for name, kind in GOLD_FIELDS[table] if name not in skip]


def gold_rules() -> dict[str, list[q.Rule]]:
    """Rules of the load gate for each gold table."""
    return {
        "fact_order_items": [q.not_null("order_id"), q.not_null("created_at")]
        + _types("fact_order_items", {"total_cost", "total_sale_price", "profit",
                                      "created_at_partition"}),
        "dim_products": [q.not_null("product_key"), q.unique("product_key")]
        + _types("dim_products", {"product_key"}),
        "dim_users": [q.not_null("user_key"), q.unique("user_key"),
                      q.regex("email", EMAIL_PATTERN), q.in_set("gender", GENDERS),
                      q.between("latitude", *LATITUDE_RANGE),
                      q.between("longitude", *LONGITUDE_RANGE)]
        + _types("dim_users", {"user_key", "gender"}),
        "dim_distributions": [q.not_null("distribution_center_key"),
                              q.unique("distribution_center_key"),
                              q.between("latitude", *LATITUDE_RANGE),
                              q.between("longitude", *LONGITUDE_RANGE)]
        + _types("dim_distributions", {"distribution_center_key"}),
    }


def load_gate_report(gold: dict[str, DataFrame]) -> DataFrame:
    """Every rule of every gold table, evaluated before deciding."""
    rules = gold_rules()
    report = None
    for table in ["fact_order_items", "dim_products", "dim_users", "dim_distributions"]:
        part = q.validate(gold[table], table, rules[table])
        report = part if report is None else report.unionByName(part)
    return report.select("table_name", "rule", "column_name", "element_count",
                         "unexpected_count", "success")


def gold_load_gate(spark: SparkSession, folder: str) -> DataFrame:
    """Load-gate report over the star schema of the base extract."""
    return load_gate_report(model(clean(read_sources(spark, folder))).as_dict())


def source_gate_rows(tables: dict[str, DataFrame]) -> list[dict]:
    """Column-set check of each source table against its declared columns."""
    return [q.column_set_check(tables[t], t, [n for n, _ in SOURCE_FIELDS[t]])
            for t in SOURCE_TABLES]


def source_gate_report(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    rows = source_gate_rows(tables)
    return spark.createDataFrame(
        rows, "table_name string, expected_count int, actual_count int, missing string, "
              "extra string, success boolean")


def check_sources(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """Report all five tables, then raise if any column set differs."""
    report = source_gate_report(spark, tables)
    failed = [r for r in source_gate_rows(tables) if not r["success"]]
    if failed:
        raise q.QualityGateError(
            "source gate failed: " + "; ".join(
                f"{r['table_name']} missing [{r['missing']}] extra [{r['extra']}]" for r in failed),
            failed)
    return report


def source_column_gate(spark: SparkSession, folder: str) -> DataFrame:
    return check_sources(spark, read_sources(spark, folder).as_dict())


# -- single-rule reports over raw and cleaned tables --------------------------

def _drop_rule(report: DataFrame) -> DataFrame:
    return report.select("table_name", "column_name", "element_count", "unexpected_count",
                         "success")


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def not_null_report(tables: dict[str, DataFrame]) -> DataFrame:
    """NULL count of every column of every table."""
    return _drop_rule(_union([q.validate(df, name, [q.not_null(c) for c in df.columns])
                              for name, df in tables.items()]))


def dq_not_null(spark: SparkSession, folder: str) -> DataFrame:
    silver = clean(read_sources(spark, folder))
    return not_null_report({"users": silver.users, "order_items": silver.order_items})


def dq_unique(spark: SparkSession, folder: str) -> DataFrame:
    ids = {"orders": "order_id", "order_items": "id", "products": "id", "users": "id",
           "distribution_centers": "id"}
    return _drop_rule(_union([q.validate(read_source(spark, folder, t), t, [q.unique(c)])
                              for t, c in ids.items()]))


def dq_types(spark: SparkSession, folder: str) -> DataFrame:
    """Stored type of every source column against its declared type (schema only)."""
    rows = []
    for table in SOURCE_TABLES:
        df = read_source(spark, folder, table)
        declared = dict(SOURCE_FIELDS[table])
        for column in df.columns:
            actual = q.type_name_of(df, column)
            want = declared.get(column)
            rows.append((table, column, want, actual, want == actual))
        for column in declared:
            if column not in df.columns:
                rows.append((table, column, declared[column], None, False))
    rows = [(t, c, want and want.upper(), actual and actual.upper(), same) for t, c, want, actual, same in rows]
    return spark.createDataFrame(
        rows, "table_name string, column_name string, declared_type string, "
              "actual_type string, success boolean")


def dq_between(spark: SparkSession, folder: str) -> DataFrame:
    parts = []
    for table in ["users", "distribution_centers"]:
        rules = [q.between("latitude", *LATITUDE_RANGE), q.between("longitude", *LONGITUDE_RANGE)]
        report = q.validate(read_source(spark, folder, table), table, rules)
        bounds = {"latitude": LATITUDE_RANGE, "longitude": LONGITUDE_RANGE}
        lo = F.when(F.col("column_name") == "latitude", F.lit(bounds["latitude"][0])) \
            .otherwise(F.lit(bounds["longitude"][0]))
        hi = F.when(F.col("column_name") == "latitude", F.lit(bounds["latitude"][1])) \
            .otherwise(F.lit(bounds["longitude"][1]))
        parts.append(report.select("table_name", "column_name", lo.alias("min_value"),
                                   hi.alias("max_value"), "element_count", "unexpected_count",
                                   "success"))
    return _union(parts)


def dq_in_set(spark: SparkSession, folder: str) -> DataFrame:
    return _drop_rule(_union([
        q.validate(read_source(spark, folder, "users"), "users", [q.in_set("gender", GENDERS)]),
        q.validate(read_source(spark, folder, "orders"), "orders", [q.in_set("status", STATUSES)]),
        q.validate(read_source(spark, folder, "order_items"), "order_items",
                   [q.in_set("status", STATUSES)]),
    ]))


def dq_regex(spark: SparkSession, folder: str) -> DataFrame:
    return _drop_rule(q.validate(read_source(spark, folder, "users"), "users",
                                 [q.regex("email", EMAIL_PATTERN)]))
