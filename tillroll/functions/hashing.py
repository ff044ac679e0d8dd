"""Surrogate keys from row content.

``content_hash`` is the warehouse's key: the MD5 of the columns' text joined
by commas, with NULL values skipped together with their comma. It is cheap and
stable, but (a, NULL, b) and (a, b, NULL) share a key and commas are not
escaped. ``null_safe_hash`` marks NULLs and prefixes every value with its
length, so distinct column tuples always give distinct input strings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import StringType, TimestampType

from tillroll.functions.dates import utc_text


def value_text(df: DataFrame, name: str) -> Column:
    """Text of one column as it enters a key.

    Integers in decimal, doubles as a DOUBLE cast to STRING gives, strings
    unchanged, timestamps as UTC text.
    """
    if isinstance(df.schema[name].dataType, TimestampType):
        return utc_text(F.col(name))
    return F.col(name).cast("string")


def content_hash(df: DataFrame, columns: list[str]) -> Column:
    """Lower-case hex MD5 of the columns' text joined by ',' (NULLs skipped)."""
    return F.md5(F.concat_ws(",", *[value_text(df, c) for c in columns]))


def null_safe_hash(df: DataFrame, columns: list[str]) -> Column:
    """Lower-case hex MD5 of ``len:text`` per value, NULL written as ``~``."""
    parts = []
    for c in columns:
        text = value_text(df, c)
        parts.append(F.when(text.isNull(), F.lit("~"))
                     .otherwise(F.concat(F.length(text).cast("string"), F.lit(":"), text)))
    return F.md5(F.concat(*parts))


def short_keys(df: DataFrame) -> DataFrame:
    """``df`` with its text columns named ``..._key`` as bytes, half as long, for a shuffle.

    A key that is no MD5 in lower-case hex keeps its text behind 17 zero bytes, which tell it from the others.
    """
    return df.withColumns({name: F.when(F.regexp_like(name, F.lit(r"^[0-9a-f]{32}\z")), F.unhex(name))
                           .otherwise(F.concat(F.lit(bytes(17)), F.col(name).cast("binary")))
                           for name in df.columns if name.endswith("_key") and isinstance(df.schema[name].dataType, StringType)})


def full_keys(df: DataFrame, names: list[str]) -> DataFrame:
    """Undo ``short_keys`` for the columns ``names``."""
    return df.withColumns({name: F.when(F.octet_length(name) == 16, F.lower(F.hex(name)))
                           .otherwise(F.substring(name, 18, 1 << 30).cast("string")) for name in names})
