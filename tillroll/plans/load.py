"""The daily load: gates, landing, cleaning, modelling, staging, merge, publish.

Each stage reads what the previous stage wrote under the load date, so a
stopped run restarts from the zones it already wrote, and every write
replaces its own dated folder: a rerun never appends a second copy.

Layout under a lake root::

    raw/YYYY/MM/DD/<table>.csv        landed source extracts
    clean/YYYY/MM/DD/<table>          silver Parquet
    modeling/YYYY/MM/DD/<table>       gold Parquet
    quarantine/YYYY/MM/DD/<table>     gold rows that a load set aside
    staging/staging_<table>           gold cast to warehouse types
    run_log/load_date=<date>          row counts and failed rules of each load
    warehouse/                        published versions and commit log
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession, functions as F

from tillroll.functions.hashing import full_keys, short_keys
from tillroll.operators.dedupe import survivor_of_repeated
from tillroll.operators.quality import QualityGateError
from tillroll.operators.upsert import Scope, changing_rows, raise_conflicts, upsert, with_changes
from tillroll.plans import cleaning
from tillroll.plans.gates import check_sources, load_gate_report
from tillroll.plans.pipeline import Silver, model
from tillroll.plans.quarantine import read_quarantine, set_aside
from tillroll.schemas import FACT_PARTITION_COLUMN, GOLD_FIELDS, SILVER_FIELDS, SOURCE_FIELDS
from tillroll.session import checkpoint_root
from tillroll.sources import zones
from tillroll.sources.staging import drop_staging, stage, staging_path
from tillroll.sources.tables import SOURCE_TABLES, Sources
from tillroll.sources.warehouse import WAREHOUSE_TABLES, Warehouse

log = logging.getLogger(__name__)

MERGE_RANGE_START = "2015-01-01"
#: Lines of one order day that a task merges; a larger day is dealt to several.
DAY_LINES = 2_000_000
SILVER_TABLES = ["order_items", "products", "users", "distribution_centers"]
GOLD_TABLES = ["fact_order_items", "dim_products", "dim_users", "dim_distributions"]

# What a matched warehouse row takes from the new load. The fact keeps its
# user and centre keys; dimension keys hash content, so a match changes
# nothing but is kept for symmetry with the warehouse's MERGE statements.
FACT_UPDATE_COLUMNS = ["status", "created_at_partition", "created_at", "shipped_at",
                       "delivered_at", "returned_at", "cost", "item_quantity", "sale_price",
                       "total_cost", "total_sale_price", "profit"]
MERGE_RULES = {
    "fact_order_items": (["order_id", "product_key"], FACT_UPDATE_COLUMNS,
                         Scope("created_at_partition", MERGE_RANGE_START)),
    "dim_products": (["product_key"], None, None),
    "dim_users": (["user_key"], None, None),
    "dim_distributions": (["distribution_center_key"], None, None),
}


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def _counts(named: dict[str, DataFrame], name_col: str, count_col: str) -> DataFrame:
    return _union([df.agg(F.count(F.lit(1)).cast("bigint").alias(count_col))
                   .select(F.lit(t).alias(name_col), count_col) for t, df in named.items()])


# -- stages ---------------------------------------------------------------------

RunCounts = dict[tuple[str, str], int]


@contextmanager
def _logged(df: DataFrame, stage: str, load_date: str, table: str, counts: RunCounts | None) -> Iterator[DataFrame]:
    """Log the rows of ``df`` that the write inside the block passes on, and add them to ``counts``."""
    seen = Observation()
    yield df.observe(seen, F.count(F.lit(1)).alias("rows"))
    rows = seen.get.get("rows", 0)
    log.info("%s %s %s: %d rows", stage, load_date, table, rows)
    if counts is not None:
        counts[stage, table] = rows


def land(spark: SparkSession, sources: Sources, lake: str, load_date: str,
         counts: RunCounts | None = None) -> dict[str, DataFrame]:
    """Land the five extracts as CSV; items only for the extracted orders."""
    landed = {}
    # stored first: there are few as a rule, and then the items themselves need not be moved to be joined
    strays = staging_path(lake, "orders_not_extracted")
    cleaning.orders_not_extracted(sources.order_items, sources.orders).write.mode("overwrite").parquet(strays)
    for table in SOURCE_TABLES:
        df = sources.table(table)
        if table == "order_items":
            df = df.where("order_id is not null").join(spark.read.parquet(strays), "order_id", "left_anti").select(*df.columns)
        with _logged(df, "landed", load_date, table, counts) as counted:
            path = zones.land_csv(counted, lake, load_date, table, SOURCE_FIELDS[table])
        landed[table] = zones.read_csv(spark, path, SOURCE_FIELDS[table])
    drop_staging(spark, lake, ["orders_not_extracted"])
    return landed


def read_landed(spark: SparkSession, lake: str, load_date: str) -> Sources:
    return Sources(**{t: zones.read_csv(spark, zones.table_path(lake, zones.RAW, load_date, t, ".csv"),
                                        SOURCE_FIELDS[t]) for t in SOURCE_TABLES})


def clean_zone(spark: SparkSession, lake: str, load_date: str, counts: RunCounts | None = None) -> dict[str, DataFrame]:
    """The cleaning job: landed CSV to four silver tables under the date."""
    raw = read_landed(spark, lake, load_date)
    orders = cleaning.clean_orders(raw.orders)
    items = raw.order_items.repartition("order_id")  # units, survivors and dates of lines all follow in the same tasks
    silver = {
        "order_items": cleaning.clean_order_items(items, orders),
        "products": cleaning.clean_products(raw.products),
        "users": cleaning.clean_users(raw.users, pick=survivor_of_repeated),
        "distribution_centers": cleaning.clean_distribution_centers(raw.distribution_centers),
    }
    written = {}
    for table, df in silver.items():
        path = zones.table_path(lake, zones.CLEAN, load_date, table)
        with _logged(df, "cleaned", load_date, table, counts) as counted:
            zones.write_parquet(counted, path)
        written[table] = zones.read_parquet(spark, path)
    return written


def read_silver(spark: SparkSession, lake: str, load_date: str) -> Silver:
    tables = {}
    for table in SILVER_TABLES:
        df = zones.read_parquet(spark, zones.table_path(lake, zones.CLEAN, load_date, table))
        tables[table] = df.select(*[F.col(n).cast(k).alias(n) for n, k in SILVER_FIELDS[table]])
    return Silver(orders=None, **tables)


def model_zone(spark: SparkSession, lake: str, load_date: str, counts: RunCounts | None = None) -> dict[str, DataFrame]:
    """The modelling job: silver to four gold tables under the date."""
    star = model(read_silver(spark, lake, load_date)).as_dict()
    written = {}
    for table, df in star.items():
        path = zones.table_path(lake, zones.MODELING, load_date, table)
        with _logged(df, "modelled", load_date, table, counts) as counted:
            zones.write_parquet(counted, path)
        written[table] = zones.read_parquet(spark, path)
    return written


def read_gold(spark: SparkSession, lake: str, load_date: str) -> dict[str, DataFrame]:
    return {t: zones.read_parquet(spark, zones.table_path(lake, zones.MODELING, load_date, t))
            for t in GOLD_TABLES}


def merge_tables(current: dict[str, DataFrame], staged: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Upsert each staged table into its warehouse table (conflicts raise)."""
    merged = {}
    for table in WAREHOUSE_TABLES:
        keys, update, scope = MERGE_RULES[table]
        merged[table] = upsert(current[table], staged[table], keys, update, scope)
    return merged


def write_run_log(spark: SparkSession, lake: str, load_date: str, counts: RunCounts) -> None:
    """Keep a load's row counts in the lake's run log; a rerun of the date replaces its rows."""
    rows = [(stage, table, count) for (stage, table), count in counts.items()]
    (spark.createDataFrame(rows, "stage string, table_name string, row_count bigint").coalesce(1)
     .write.mode("overwrite").parquet(f"{lake.rstrip('/')}/run_log/load_date={load_date}"))


def read_run_log(spark: SparkSession, lake: str) -> DataFrame:
    """``(load_date, stage, table_name, row_count)`` of all loads of a lake."""
    log = spark.read.schema("stage string, table_name string, row_count bigint, load_date date").parquet(f"{lake.rstrip('/')}/run_log")
    return log.select("load_date", "stage", "table_name", "row_count")


def _distinct_days(*columns: DataFrame) -> list[dt.date | None]:
    """Order days in any of the given one-column tables: a bounded list for the driver."""
    return [r[0] for r in _union([c.toDF("day") for c in columns]).distinct().collect()]


def merge_and_publish(spark: SparkSession, lake: str, staged: dict[str, DataFrame],
                      merge_from: str = MERGE_RANGE_START, counts: RunCounts | None = None) -> str:
    """Merge staging into the warehouse, publish all four tables, drop staging.

    Each staged table meets its warehouse table once, which finds the rows that change
    something and conflicts. Of the fact only the order days of these rows are read again
    and rewritten. Fact rows dated before ``merge_from`` never match.
    """
    warehouse = Warehouse(spark, f"{lake.rstrip('/')}/warehouse")
    counts = {} if counts is None else counts
    merged, days, first = {}, None, warehouse.current_version() is None
    for table in WAREHOUSE_TABLES:
        keys, update, scope = MERGE_RULES[table]
        scope = scope and Scope(scope.column, merge_from)
        rows = staged[table]
        counts["staged", table] = counts["inserted", table] = rows.count()
        if first:
            merged[table] = rows
        else:
            current, path = warehouse.table(table), staging_path(lake, f"{table}_changes")
            by = FACT_PARTITION_COLUMN if table == "fact_order_items" else keys[0]
            text_keys = [c for c in current.columns if c.endswith("_key")]
            found = changing_rows(short_keys(current), short_keys(rows), keys, by, update, scope)
            found.write.mode("overwrite").parquet(path, compression="zstd")
            changes = spark.read.parquet(path)
            raise_conflicts(full_keys(changes, text_keys), keys)
            counts["inserted", table] = changes.where("not _matched").count()
            parts = 1
            if table == "fact_order_items":
                days = _distinct_days(changes.select(by), changes.where("_matched").select("_old_by"))
                current = warehouse.fact_days(days)
                largest = current.groupBy(by).count().agg(F.max("count")).first()[0] or 0
                parts += largest // DAY_LINES
            elif changes.where("_matched").isEmpty():
                merged[table] = current.union(full_keys(changes, text_keys).select(*current.columns))
            if table not in merged:
                merged[table] = full_keys(with_changes(short_keys(current), changes, keys, by, update, parts), text_keys)
        counts["updated", table] = counts["staged", table] - counts["inserted", table]
    version = warehouse.publish(merged, days, laid_out=not first)
    drop_staging(spark, lake, [*WAREHOUSE_TABLES, *([] if first else [f"{t}_changes" for t in WAREHOUSE_TABLES])])
    return version


@dataclass
class LoadResult:
    """Outcome of one daily run."""

    load_date: str
    status: str
    stage: str
    gate_report: list = field(default_factory=list)
    version: str | None = None

    @property
    def failed_rules(self) -> list:
        return [r for r in self.gate_report if not r["success"]]


def run_daily_load(spark: SparkSession, sources: Sources, lake: str, load_date: str,
                   enforce_gates: bool = True, stop_after: str | None = None,
                   merge_from: str = MERGE_RANGE_START, fail_loudly: bool = False,
                   quarantine: bool = False) -> LoadResult:
    """One daily run for ``load_date``.

    Orders dated before ``merge_from`` are never updated. With ``fail_loudly`` a failed
    gate raises, for schedulers that expect a failed task, instead of returning a result.

    ``stop_after`` ends the run after the named stage (land, clean, model),
    as an operator stopping a run would. With ``enforce_gates`` a failed
    load gate stops the run before staging and leaves the warehouse as it
    was; otherwise the gate is only reported. With ``quarantine`` rows that break
    a rule are set aside and all others loaded; only wrong types still fail the gate.
    """
    check_sources(spark, sources.as_dict())
    counts: RunCounts = {}
    land(spark, sources, lake, load_date, counts)
    if stop_after == "land":
        return LoadResult(load_date, "stopped", "land")
    clean_zone(spark, lake, load_date, counts)
    if stop_after == "clean":
        return LoadResult(load_date, "stopped", "clean")
    gold = model_zone(spark, lake, load_date, counts)
    if stop_after == "model":
        return LoadResult(load_date, "stopped", "model")
    report = load_gate_report(gold).collect()
    failed = [r for r in report if not r["success"]]
    log.info("load gate %s: %d of %d rules failed", load_date, len(failed), len(report))
    for rule in failed:
        log.warning("load gate %s: failed %s", load_date, rule.asDict())
    counts |= {("failed_rules", t): sum(r["table_name"] == t for r in failed) for t in GOLD_TABLES}
    if enforce_gates and any(r["rule"] == "of_type" or not quarantine for r in failed):
        log.error("load gate failed %d rule(s) for %s", len(failed), load_date)
        write_run_log(spark, lake, load_date, counts)
        result = LoadResult(load_date, "failed", "load_gate", report)
        if fail_loudly:
            enforce_result(result)
        return result
    if quarantine:
        gold = set_aside(spark, gold, lake, load_date)
        counts |= {("quarantined", t): read_quarantine(spark, lake, load_date, t).count() for t in GOLD_TABLES}
    staged = stage(spark, gold, lake)
    version = merge_and_publish(spark, lake, staged, merge_from, counts)
    published = Warehouse(spark, f"{lake.rstrip('/')}/warehouse").tables(version)
    counts |= {("warehouse", r["table_name"]): r["rows"] for r in _counts(published, "table_name", "rows").collect()}
    write_run_log(spark, lake, load_date, counts)
    return LoadResult(load_date, "succeeded", "publish", report, version)


def enforce_result(result: LoadResult) -> None:
    """Raise when a run did not succeed, for schedulers that expect a failure."""
    if result.status == "failed":
        raise QualityGateError(f"load of {result.load_date} failed at {result.stage}",
                               result.failed_rules)


def backfill(warehouse: Warehouse, newer: dict[str, DataFrame], first: str, last: str) -> str:
    """Reload the orders of a range of order dates from a newer star schema, and publish.

    An order is in range when any of its lines, old or new, is dated from ``first`` to
    ``last``. If ``newer`` holds it, all its lines are replaced, whatever their dates or
    keys. All other orders stay. The dimensions are merged as well, so that every new key
    is found. A second run changes nothing.
    """
    current, fact = warehouse.tables(), newer["fact_order_items"].select(*gold_columns("fact_order_items"))
    dated = F.col(FACT_PARTITION_COLUMN).between(F.lit(first).cast("date"), F.lit(last).cast("date"))
    orders = (warehouse.fact_range(first, last).select("order_id").union(fact.where(dated).select("order_id")).distinct()
              .join(fact.select("order_id"), "order_id", "left_semi"))
    checkpoint_root(warehouse.spark)
    orders = orders.checkpoint()
    lines = fact.join(orders, "order_id", "left_semi").checkpoint()
    replaced = current["fact_order_items"].join(orders, "order_id", "left_semi")
    days = _distinct_days(lines.select(FACT_PARTITION_COLUMN), replaced.select(FACT_PARTITION_COLUMN))
    merged = {"fact_order_items": warehouse.fact_days(days).join(orders, "order_id", "left_anti").unionByName(lines)}
    for table in WAREHOUSE_TABLES[1:]:
        keys, update, scope = MERGE_RULES[table]
        merged[table] = upsert(current[table], newer[table].select(*gold_columns(table)), keys, update, scope)
    return warehouse.publish(merged, days)


def zone_counts(spark: SparkSession, lake: str, load_date: str) -> DataFrame:
    """Row counts of every table written under the date, per zone."""
    parts = []
    for table in SOURCE_TABLES:
        df = zones.read_csv(spark, zones.table_path(lake, zones.RAW, load_date, table, ".csv"),
                            SOURCE_FIELDS[table])
        parts.append(df.agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))
                     .select(F.lit(zones.RAW).alias("zone"), F.lit(table).alias("table_name"),
                             "row_count"))
    for zone, tables in [(zones.CLEAN, SILVER_TABLES), (zones.MODELING, GOLD_TABLES)]:
        for table in tables:
            df = zones.read_parquet(spark, zones.table_path(lake, zone, load_date, table))
            parts.append(df.agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))
                         .select(F.lit(zone).alias("zone"), F.lit(table).alias("table_name"),
                                 "row_count"))
    return _union(parts)


def gold_columns(table: str) -> list[str]:
    return [n for n, _ in GOLD_FIELDS[table]]
