"""Surrogate keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, isnull, lit, xxhash64


def surrogate_key(*columns: str, attempt: int = 0) -> Column:
    """Hash the column values into a deterministic 64-bit key, so fact tables can derive keys without a join.

    Spark's hash skips nulls, so (a, null) and (null, a) would collide. Hashing a null flag with each value prevents
    this. ``attempt`` salts the hash: change it to get an unrelated key after a collision.
    """
    return xxhash64(
        lit(attempt), *(part for name in columns for part in (isnull(name), col(name)))
    )
