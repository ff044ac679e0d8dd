"""Keep one row per key, chosen by an explicit ordering.

The survivor is found with ``min`` over a struct of ordering fields, which
Spark evaluates as a partial aggregation before the shuffle. A key that holds
a large share of all rows is therefore combined inside every map task and
never lands whole in one task, unlike a ``row_number`` window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F

from tillroll.operators.marks import marks, with_mark


def ordering_struct(order_by: Sequence[str], payload: Column | None = None) -> Column:
    """Struct whose natural order is ascending ``order_by`` with NULLs last.

    Used with ``min``: each value is preceded by its NULL flag, so NULLs sort
    after every value; a payload rides along as the last field.
    """
    fields = []
    for i, name in enumerate(order_by):
        fields.append(F.col(name).isNull().alias(f"_null{i}"))
        fields.append(F.col(name).alias(f"_value{i}"))
    return F.struct(*fields, *([] if payload is None else [payload.alias("_row")]))


def survivor(df: DataFrame, keys: Sequence[str], order_by: Sequence[str],
             columns: Sequence[str] | None = None, extra_aggs: Sequence[Column] = ()) -> DataFrame:
    """One row per distinct ``keys``: the row that sorts first by ``order_by``.

    Ordering is ascending with NULLs last; text compares by code point. Ties
    on ``order_by`` fall back to the remaining ``columns`` in order, so the
    result never depends on input order or partitioning. ``extra_aggs`` are
    further aggregates over each key group (for example a unit count).
    Output columns: ``keys``, then ``columns`` (default: all other columns),
    then the extra aggregates.
    """
    keys = list(keys)
    columns = list(columns) if columns is not None else [c for c in df.columns if c not in keys]
    tie_break = [c for c in columns if c not in order_by]
    compared = list(order_by) + tie_break
    place = {c: i for i, c in enumerate(compared)}  # the row is rebuilt from what it was ordered by
    best = df.groupBy(*keys).agg(F.min(ordering_struct(compared)).alias("_best"), *extra_aggs)
    extra_names = [c for c in best.columns if c not in keys and c != "_best"]
    return best.select(*keys, *[F.col(f"_best._value{place[c]}").alias(c) for c in columns], *extra_names)


def survivor_of_repeated(df: DataFrame, keys: Sequence[str], order_by: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """The same rows as ``survivor``, for wide tables whose keys seldom repeat.

    Reads ``df`` twice: first only the keys, so that then only rows that share one are moved.
    """
    key = F.xxhash64(*keys)
    repeated = df.select(key.alias("_key")).repartition("_key").groupBy("_key").count().where("count > 1").select("_key")
    told = with_mark(df.select(*keys, *columns), key, marks(repeated))
    return told.where("not _marked").drop("_marked").unionByName(survivor(told.where("_marked"), keys, order_by, columns))


def latest(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column],
           columns: Sequence[str]) -> DataFrame:
    """One row per key: the row with the largest ``order_by`` tuple.

    ``order_by`` are column expressions; NULL sorts lowest in each position.
    Ties fall back to ``columns`` in order (largest wins).
    """
    fields = []
    for i, col in enumerate(list(order_by) + [F.col(c) for c in columns]):
        fields.append(col.isNotNull().alias(f"_set{i}"))
        fields.append(col.alias(f"_value{i}"))
    best = df.groupBy(*keys).agg(F.max(F.struct(*fields)).alias("_best"))
    return best.select(*keys, *[F.col(f"_best._value{len(order_by) + i}").alias(c)
                                for i, c in enumerate(columns)])
