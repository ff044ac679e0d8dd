"""A keyed result table fed by ``foreachBatch`` and read as latest-per-key.

Each micro-batch writes its updated rows to ``<path>/batch_id=<n>``,
replacing that folder, so a batch replayed after a failure overwrites its
own output instead of adding to it. Readers take, per key, the row of the
highest batch: the table always shows the newest state of every key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, functions as F


class KeyedBatchSink:
    def __init__(self, path: str, keys: Sequence[str]):
        self.path = path.rstrip("/")
        self.keys = list(keys)

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{self.path}/batch_id={batch_id}")

    def read(self, spark: SparkSession) -> DataFrame:
        """Newest row of every key over all committed batches."""
        df = spark.read.parquet(self.path)
        columns = [c for c in df.columns if c != "batch_id"]
        values = [c for c in columns if c not in self.keys]
        newest = F.max(F.struct("batch_id", F.struct(*values).alias("_row")))
        best = df.groupBy(*self.keys).agg(newest.alias("_best"))
        return best.select(*[F.col(c) if c in self.keys else F.col(f"_best._row.{c}").alias(c)
                             for c in columns])


def land_files(df: DataFrame, folder: str, name: str) -> None:
    """Drop a table into a landing folder as Parquet files, as many as it has partitions."""
    df.write.mode("overwrite").parquet(f"{folder.rstrip('/')}/{name}")


def run_available(query_builder, checkpoint: str) -> None:
    """Run a streaming query over everything that has landed, then stop.

    The checkpoint keeps offsets and operator state, so a later run picks up
    only new files, with state carried over.
    """
    query = query_builder(checkpoint)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
