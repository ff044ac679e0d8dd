"""Text normalisation used by reports."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# Order lifecycle, in the order a line moves through it.
ORDER_STATUSES = ["Processing", "Shipped", "Complete", "Returned", "Cancelled"]


def canonical_status(c: Column | str, other: str | None = None) -> Column:
    """Status trimmed, compared ignoring case and written capitalised.

    Values outside the lifecycle become ``other`` (NULL by default).
    """
    c = F.col(c) if isinstance(c, str) else c
    folded = F.lower(F.trim(c))
    expr = F.lit(other)
    for status in reversed(ORDER_STATUSES):
        expr = F.when(folded == status.lower(), F.lit(status)).otherwise(expr)
    return expr


def status_rank(c: Column) -> Column:
    """Position of a canonical status in the lifecycle, 1 based; 0 for others."""
    expr = F.lit(0)
    for i, status in reversed(list(enumerate(ORDER_STATUSES, start=1))):
        expr = F.when(c == status, F.lit(i)).otherwise(expr)
    return expr
