"""Reading the corpus tables and keeping intermediate results."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tillroll.session import new_run_folder

PACKAGE_FOLDER = str(Path(__file__).resolve().parents[2])
#: Python workers live for many tasks. These settings make them return large buffers when a batch is done.
WORKER_MEMORY = {"ARROW_DEFAULT_MEMORY_POOL": "system", "MALLOC_MMAP_THRESHOLD_": "8000000", "MALLOC_TRIM_THRESHOLD_": "16000000"}
_made: ContextVar[list[str] | None] = ContextVar("_made", default=None)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A table of the corpus. Python workers will look for this package where the caller found it."""
    for setting, value in {"PYTHONPATH": PACKAGE_FOLDER, **WORKER_MEMORY}.items():
        spark.sparkContext.environment.setdefault(setting, value)
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to the session's shared folder once and read it from there.

    Later uses neither recompute it nor depend on the executors that made it.
    """
    folder = new_run_folder(df.sparkSession, purpose)
    df.write.parquet(folder, compression="zstd")
    if _made.get() is not None:
        _made.get().append(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


@contextmanager
def only_last_kept(spark: SparkSession) -> Iterator[list[str]]:
    """At the end of the block, delete all tables that ``stored`` wrote inside it, but for the last one.

    Gives the list of their folders. Folders put into it that ``stored`` made before go as
    well, so a chain of steps can pass on what it no longer needs.
    """
    made: list[str] = []
    outer, before = _made.get(), _made.set(made)
    try:
        yield made
    finally:
        _made.reset(before)
        if outer is not None:
            outer.extend(made[-1:])  # which deletes it in its turn
    files = spark.sparkContext._jvm.org.apache.hadoop.fs
    for folder in made[:-1]:
        path = files.Path(folder)
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
