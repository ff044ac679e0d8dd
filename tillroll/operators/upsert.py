"""Upsert (MERGE) of a source table into a target table, as a DataFrame.

Plain Parquet has no MERGE, so the merge is a full outer join of target and
source on the match condition, with a presence flag on each side: matched
rows take the source's values for the update columns (NULL overwrites),
unmatched source rows are inserted whole, unmatched target rows are kept.
Nothing is deleted. A target row matched by two or more source rows is an
error, as in SQL MERGE: source rows are counted per key in the join's own
shuffle, and a conflict stops whatever reads the merged table.

Rows that can never match (NULL keys, or outside the optional scope) pass
through the same join, so that each input is computed once. They are spread
over all tasks by their content.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, functions as F

from tillroll.operators.marks import marks, with_mark


class MergeConflictError(RuntimeError):
    """Raised when a target row is matched by more than one source row."""


@dataclass(frozen=True)
class Scope:
    """Rows of both sides whose ``column`` is on or after ``start`` may match."""

    column: str
    start: str

    def holds(self, df_col: Column) -> Column:
        return df_col >= F.lit(self.start).cast("date")


def _in_scope(df: DataFrame, keys: Sequence[str], scope: Scope | None) -> Column:
    cond = None
    for k in keys:
        c = F.col(k).isNotNull()
        cond = c if cond is None else cond & c
    if scope is not None:
        cond = cond & F.col(scope.column).isNotNull() & scope.holds(F.col(scope.column))
    return cond


def conflicts(target: DataFrame, source: DataFrame, keys: Sequence[str],
              scope: Scope | None = None) -> DataFrame:
    """Target keys that two or more in-scope source rows would match.

    Columns: the keys and ``match_count``. Both sides are reduced to keys
    first. The source's are dealt by key before they are counted: most come
    once, so that a task which counted them earlier would hold them all.
    """
    keys = list(keys)
    src = source.where(_in_scope(source, keys, scope)).select(*keys).repartition(*keys).groupBy(*keys) \
        .agg(F.count(F.lit(1)).alias("match_count")).where(F.col("match_count") > 1)
    tgt = target.where(_in_scope(target, keys, scope)).select(*keys)
    return tgt.join(src, keys, "inner")


def check_conflicts(target: DataFrame, source: DataFrame, keys: Sequence[str],
                    scope: Scope | None = None) -> None:
    """Raise :class:`MergeConflictError` naming a few conflicting keys."""
    sample = conflicts(target, source, keys, scope).limit(5).collect()
    if sample:
        shown = "; ".join(", ".join(f"{k}={row[k]}" for k in keys) + f" x{row['match_count']}"
                          for row in sample)
        raise MergeConflictError(f"merge would match one target row with several source rows: {shown}")


def upsert(target: DataFrame, source: DataFrame, keys: Sequence[str],
           update_columns: Sequence[str] | None = None, scope: Scope | None = None,
           check: bool = True) -> DataFrame:
    """Merged table with the target's columns, in the target's order.

    ``update_columns`` (default: all non-key columns) take the source value
    on a match; other columns keep the target value. Keys compare with
    ``=``, so NULL never matches. With ``check`` conflicts are looked for at
    once, and raise :class:`MergeConflictError`; without it reading the
    result fails if there are any, and both inputs are read only once.
    """
    keys, columns = list(keys), target.columns
    update = set(update_columns if update_columns is not None else
                 [c for c in columns if c not in keys])
    if check:
        check_conflicts(target, source, keys, scope)

    def side(df: DataFrame, prefix: str, sign: int) -> DataFrame:
        inside = F.coalesce(_in_scope(df, keys, scope), F.lit(False))
        apart = F.when(inside, 0).otherwise(sign * (1 + F.pmod(F.xxhash64(*columns), F.lit(1 << 20))))
        return df.select(*[F.col(c).alias(f"{prefix}{c}") for c in columns], apart.alias(f"{prefix}_apart"), F.lit(True).alias(f"_{prefix}"))

    on = [*keys, "_apart"]  # the signs keep rows apart that must not match
    t, s = side(target, "t_", 1), side(source, "s_", -1)
    s = s.withColumn("_alike", F.count(F.lit(1)).over(Window.partitionBy(*[f"s_{k}" for k in on])))
    joined = t.join(s, [F.col(f"t_{k}") == F.col(f"s_{k}") for k in on], "full_outer")
    from_target, from_source = F.col("_t_").isNotNull(), F.col("_s_").isNotNull()
    conflict = F.raise_error(F.concat_ws(" ", F.lit("merge would match one target row with several source rows:"),
                                         *[F.concat(F.lit(f"{k}="), F.col(f"t_{k}").cast("string")) for k in keys]))
    joined = joined.where(F.when(from_target & from_source & (F.col("_alike") > 1), conflict.cast("boolean")).otherwise(True))
    return joined.select(*[
        F.when(from_source if c in update else ~from_target, F.col(f"s_{c}")).otherwise(F.col(f"t_{c}")).alias(c)
        for c in columns])


def digest(columns: Sequence[str]) -> Column:
    """Hash of the columns' values; NULLs count by their place."""
    return F.xxhash64(*columns, *[F.col(c).isNull() for c in columns])


def _touched(target: DataFrame, source: DataFrame, keys: Sequence[str], update: Sequence[str]) -> DataFrame:
    """Hashes of source keys, but for those with one source row whose values all its target rows have."""
    sides = [df.select(F.xxhash64(*keys).alias("_key"), digest(update).alias("_value"), F.lit(new).alias("_new"))
             for df, new in ((source, True), (target, False))]
    new = F.count_if("_new")
    return (sides[0].union(sides[1]).repartition("_key").groupBy("_key")
            .agg(new.alias("_sources"), F.count(F.lit(1)).alias("_rows"), (F.min("_value") == F.max("_value")).alias("_same"))
            .where("_sources > 0 and not (_sources = 1 and _rows > 1 and _same)").select("_key"))


def changing_rows(target: DataFrame, source: DataFrame, keys: Sequence[str], by: str,
                  update_columns: Sequence[str] | None = None, scope: Scope | None = None) -> DataFrame:
    """Rows that a merge adds to the target: inserted ones, and matched ones that change a value.

    Matched rows come as they are after the merge, one for each target row that changes, with
    ``_old_by`` and ``_old_digest``, by which ``with_changes`` finds the row that they replace.
    Adds ``_matched`` and ``_alike`` (source rows with the same key that may match). As most rows
    of a load repeat what the target holds, hashes of keys and values are compared first, and only
    rows with a key that differs there are moved and joined. Rows with ``_matched`` and ``_alike``
    above 1 are conflicts, which ``raise_conflicts`` looks for.
    """
    keys, columns = list(keys), target.columns
    update = list(update_columns if update_columns is not None else [c for c in columns if c not in keys])
    kept = [c for c in columns if c not in keys and c not in update]
    inside = F.coalesce(_in_scope(source, keys, scope), F.lit(False))
    alike = F.count(F.when(F.col("_inside"), 1)).over(Window.partitionBy(*keys))
    known = target.where(_in_scope(target, keys, scope))
    touched = marks(_touched(known, source.where(inside), keys, update))
    rows = (with_mark(source.select(*columns, inside.alias("_inside")), F.xxhash64(*keys), touched)
            .where("_marked or not _inside").drop("_marked").withColumn("_alike", alike))
    known = with_mark(known, F.xxhash64(*keys), touched).where("_marked").select(
        *[F.col(k).alias(f"_key_{k}") for k in keys], *[F.col(c).alias(f"_kept_{c}") for c in kept],
        F.col(by).alias("_old_by"), digest(update).alias("_old_digest"))
    joined = rows.join(known, [F.col(k) == F.col(f"_key_{k}") for k in keys] + [F.col("_inside")], "left")
    matched = F.col("_old_digest").isNotNull()
    return (joined.where(~matched | (digest(update) != F.col("_old_digest")) | (F.col("_alike") > 1))
            .select(*[F.when(matched, F.col(f"_kept_{c}")).otherwise(F.col(c)).alias(c) if c in kept else F.col(c) for c in columns],
                    matched.alias("_matched"), "_alike", "_old_by", "_old_digest"))


def with_changes(target: DataFrame, changes: DataFrame, keys: Sequence[str], by: str,
                 update_columns: Sequence[str] | None = None, parts: int = 1) -> DataFrame:
    """The target after a merge, from stored ``changing_rows``. Conflicts must be ruled out before.

    Rows are moved once, to tasks by their value of ``by``, and stay there, so that they can be
    written by it. ``parts`` deals the rows of each value to that many tasks.
    """
    keys, columns = list(keys), target.columns
    update = list(update_columns if update_columns is not None else [c for c in columns if c not in keys])
    added = changes.select(*columns, F.lit(None).cast("bigint").alias("_digest"), F.lit("added").alias("_role"))
    replaced = changes.where("_matched").select(
        *[F.col("_old_by" if c == by else c).alias(c) if c == by or c in keys else F.lit(None).cast(target.schema[c].dataType).alias(c)
          for c in columns], F.col("_old_digest").alias("_digest"), F.lit("replaced").alias("_role"))
    rows = (target.select(*columns, F.lit(None).cast("bigint").alias("_digest"), F.lit("known").alias("_role")).union(added).union(replaced)
            .withColumn("_part", F.pmod(F.xxhash64(*keys), F.lit(parts))).hint("rebalance", by, "_part")
            .withColumn("_digest", F.when(F.col("_role") == "known", digest(update)).otherwise(F.col("_digest"))))
    same = Window.partitionBy(by, "_part", *keys, "_digest")
    gone = F.max(F.col("_role") == "replaced").over(same)
    return rows.withColumn("_gone", gone).where("_role = 'added' or not _gone").select(*columns)


def raise_conflicts(changes: DataFrame, keys: Sequence[str]) -> None:
    """Raise :class:`MergeConflictError` if stored ``changing_rows`` hold a conflict."""
    found = changes.where(F.col("_matched") & (F.col("_alike") > 1)).select(*keys, "_alike").limit(5).collect()
    if found:
        shown = "; ".join(", ".join(f"{k}={row[k]}" for k in keys) + f" x{row['_alike']}" for row in found)
        raise MergeConflictError(f"merge would match one target row with several source rows: {shown}")
