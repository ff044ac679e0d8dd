"""Money arithmetic: line amounts are doubles; totals are exact decimals."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

MONEY = "decimal(18,2)"


def as_money(c: Column | str) -> Column:
    """A line amount as ``DECIMAL(18,2)``, rounded half up."""
    c = F.col(c) if isinstance(c, str) else c
    return c.cast(MONEY)


def money_sum(c: Column | str) -> Column:
    """Exact total of line amounts, each first taken as ``DECIMAL(18,2)``;
    NULL amounts are ignored and an empty group totals NULL."""
    return F.sum(as_money(c)).cast(MONEY)


def money_sum_or_zero(c: Column | str) -> Column:
    """As :func:`money_sum`, but an empty or all-NULL group totals 0."""
    return F.coalesce(money_sum(c), F.lit(0).cast(MONEY))
