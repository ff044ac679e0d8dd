"""Helpers for column expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, functions as F


def worked_out_once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` worked out once.

    A column that is named inside a function over array elements would otherwise be
    worked out again for every element.
    """
    return F.get(F.transform(F.array(value), use), F.lit(0))
