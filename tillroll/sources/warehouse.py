"""The published warehouse: four tables, replaced together or not at all.

Dimensions are written whole into ``<root>/versions/<version>/<table>``. The fact
is kept by order day, in ``<root>/fact_order_items/created_at_partition=<day>/version=<version>``,
and a publish writes only the days that changed. After the last write has committed,
one record in the commit log ``<root>/_commits`` names the version and, for every day
of the fact, the version that holds it. Readers follow the newest record, so they see
all tables of a run or those of the run before, never a mix; a run that stops midway
leaves folders that no record names.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession, functions as F

from tillroll.functions.hashing import full_keys, short_keys
from tillroll.operators.marks import marks, with_mark
from tillroll.operators.upsert import digest
from tillroll.schemas import FACT_PARTITION_COLUMN, GOLD_FIELDS, conform, struct_from_fields

FACT = "fact_order_items"
COMMIT = "version string, committed_at long, fact_days array<struct<day: string, version: string>>"
WAREHOUSE_TABLES = ["fact_order_items", "dim_products", "dim_users", "dim_distributions"]
FACT_KEYS = ["product_key", "user_key", "distribution_center_key"]


class DateRangeRequired(ValueError):
    """Raised when the day-partitioned fact is read without a date range."""


def _by_day(fact: DataFrame) -> DataFrame:
    """The fact with the rows of each day in one task, or in a few for a large day."""
    return full_keys(short_keys(fact).hint("rebalance", FACT_PARTITION_COLUMN), FACT_KEYS)


def write_partitioned_fact(fact: DataFrame, path: str) -> None:
    """Write the fact with one folder per order day, replacing ``path``.

    The rows are rebalanced by day first: by their measured size, small days
    share a task and a day too large for one task is split.
    """
    _by_day(fact).write.mode("overwrite").partitionBy(FACT_PARTITION_COLUMN).parquet(path, compression="zstd")


def read_fact_range(spark: SparkSession, path: str, start: str | None, end: str | None) -> DataFrame:
    """Rows of a day-partitioned fact with order day in ``[start, end]``.

    Both bounds are required. Only the folders of days in range are listed and read.
    """
    first, last = _range(start, end)
    days = ",".join((first + dt.timedelta(n)).isoformat() for n in range((last - first).days + 1))
    day = F.col(FACT_PARTITION_COLUMN)
    try:
        fact = (spark.read.schema(struct_from_fields(GOLD_FIELDS["fact_order_items"])).option("basePath", path)
                .parquet(f"{path.rstrip('/')}/{FACT_PARTITION_COLUMN}={{{days}}}"))
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return empty_table(spark, "fact_order_items")  # no sales in range
    return fact.where((day >= F.lit(first)) & (day <= F.lit(last)))


def _range(start: str | None, end: str | None) -> tuple[dt.date, dt.date]:
    if not start or not end:
        raise DateRangeRequired("a start and an end date are required to read the fact")
    return dt.date.fromisoformat(start), dt.date.fromisoformat(end)


def empty_table(spark: SparkSession, table: str) -> DataFrame:
    """An empty warehouse table with its declared schema."""
    return spark.createDataFrame([], struct_from_fields(GOLD_FIELDS[table]))


class Warehouse:
    """Versioned warehouse tables under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @property
    def _commits(self) -> str:
        return f"{self.root}/_commits"

    def _log(self) -> DataFrame | None:
        """Records of all publishes, or None before the first.

        A commit log that exists but cannot be read is an error: taking it for an
        empty warehouse would publish the next version without the history.
        """
        try:
            return self.spark.read.schema(COMMIT).option("mode", "FAILFAST").json(self._commits)
        except AnalysisException as exc:
            if exc.getCondition() != "PATH_NOT_FOUND":
                raise
            return None

    def versions(self) -> list[str]:
        """All committed versions, oldest first."""
        log = self._log()
        return [] if log is None else sorted(r.version for r in log.select("version", "committed_at").collect())

    def current_version(self) -> str | None:
        """Newest committed version, or None for a warehouse never published."""
        return max(self.versions(), default=None)

    def _fact_days(self, version: str | None) -> dict[str | None, str]:
        """For each order day of the fact, the version whose folder holds it."""
        if version is None:
            return {}
        record = self._log().where(F.col("version") == version).first()
        if record is None:
            raise ValueError(f"version {version} was never published")
        return {r.day: r.version for r in record.fact_days or []}

    def fact_days(self, days: Sequence[dt.date | None] | None = None, version: str | None = None) -> DataFrame:
        """The fact of the given order days (default: all). No other folder is listed."""
        held = self._fact_days(version or self.current_version())
        wanted = held if days is None else {None if d is None else str(d) for d in days} & held.keys()
        if not wanted:
            return empty_table(self.spark, FACT)
        base = f"{self.root}/{FACT}"
        folders = [f"{base}/{FACT_PARTITION_COLUMN}={day or '__HIVE_DEFAULT_PARTITION__'}/version={held[day]}" for day in wanted]
        fields = GOLD_FIELDS[FACT]
        return (self.spark.read.schema(struct_from_fields([*fields, ("version", "string")])).option("basePath", base)
                .parquet(*folders).select(*[name for name, _ in fields]))

    def table(self, table: str, version: str | None = None) -> DataFrame:
        """A published table; an empty table before the first publish."""
        version = version or self.current_version()
        if version is None:
            return empty_table(self.spark, table)
        if table == FACT:
            return self.fact_days(version=version)
        df = self.spark.read.parquet(f"{self.root}/versions/{version}/{table}")
        return df.select(*[name for name, _ in GOLD_FIELDS[table]])

    def tables(self, version: str | None = None) -> dict[str, DataFrame]:
        version = version or self.current_version()
        return {t: self.table(t, version) for t in WAREHOUSE_TABLES}

    def fact_range(self, start: str | None, end: str | None) -> DataFrame:
        """The published fact from ``start`` to ``end``, both required."""
        first, last = _range(start, end)
        return self.fact_days([first + dt.timedelta(n) for n in range((last - first).days + 1)])

    def changes(self, table: str, before: str, after: str) -> DataFrame:
        """Rows of a table that one published version has more often than another.

        ``change`` is "added" for rows with more copies in ``after`` and "removed" for those with
        fewer, ``copies`` the difference. NULL equals NULL. Days of the fact that both versions
        take from the same folder are not read. Hashes are compared first, so that only rows that
        may differ are moved whole.
        """
        if table == FACT:
            old, new = self._fact_days(before), self._fact_days(after)
            days = [d and dt.date.fromisoformat(d) for d in old.keys() | new.keys() if old.get(d) != new.get(d)]
            sides = self.fact_days(days, before), self.fact_days(days, after)
        else:
            sides = self.table(table, before), self.table(table, after)
        columns, keys = sides[0].columns, [c for c in sides[0].columns if c.endswith("_key")]
        rows = sides[0].withColumn("_copies", F.lit(-1)).union(sides[1].withColumn("_copies", F.lit(1)))
        hashes = rows.select(digest(columns).alias("_hash"), F.hash(*columns).alias("_more"), "_copies").repartition("_hash")
        differing = hashes.groupBy("_hash", "_more").agg(F.sum("_copies").alias("_copies")).where("_copies <> 0")
        rows = with_mark(rows, digest(columns), marks(differing.select("_hash"))).where("_marked").drop("_marked")
        copies = (short_keys(rows).groupBy(*columns).agg(F.sum("_copies").alias("_copies")).where("_copies <> 0"))
        copies = full_keys(copies, keys)
        return copies.select(F.when(F.col("_copies") > 0, "added").otherwise("removed").alias("change"),
                             F.abs("_copies").alias("copies"), *columns)

    def publish(self, tables: dict[str, DataFrame], changed_days: Sequence[dt.date | None] | None = None,
                laid_out: bool = False) -> str:
        """Write all four tables as a new version, then commit it.

        With ``changed_days`` the fact handed in holds all rows of these order days and no
        others; all other days stay as they are in the current version. With ``laid_out`` its
        rows are in tasks by day already, and are not moved again.
        """
        missing = [t for t in WAREHOUSE_TABLES if t not in tables]
        if missing:
            raise ValueError(f"publish needs all four tables; missing {missing}")
        version = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        for table in WAREHOUSE_TABLES:
            df = conform(tables[table], GOLD_FIELDS[table])
            if table != FACT:
                df.write.parquet(f"{self.root}/versions/{version}/{table}", compression="zstd")
        days = {} if changed_days is None else self._fact_days(self.current_version())
        for day in changed_days or []:
            days.pop(None if day is None else str(day), None)
        if changed_days is None or changed_days:
            written, day = Observation(), F.col(FACT_PARTITION_COLUMN)
            fact = conform(tables[FACT], GOLD_FIELDS[FACT])
            fact = (fact if laid_out else _by_day(fact)).observe(
                written, F.collect_set(day.cast("string")).alias("days"), F.max(day.isNull()).alias("undated"))
            (fact.withColumn("version", F.lit(version))
             .write.mode("append").partitionBy(FACT_PARTITION_COLUMN, "version").parquet(f"{self.root}/{FACT}", compression="zstd"))
            seen = written.get
            days |= dict.fromkeys([*(seen["days"] or []), *([None] if seen["undated"] else [])], version)
        record = self.spark.createDataFrame([(version, time.time_ns(), list(days.items()))], COMMIT)
        record.coalesce(1).write.mode("append").json(self._commits)
        return version
