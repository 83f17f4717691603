"""Keyed uniform hash used for every reproducible sample and split.

``u(seed, key)`` is the first eight hex digits of ``md5('<seed>:<key>')`` read
as an unsigned 32-bit number and divided by 2^32.  It depends only on the
seed and the key, so parts never change with partitioning, row order or
executor loss, and any SQL engine with md5 can reproduce them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_32 = float(2**32)


def unit_hash(seed: int | str | Column, key: str | Column) -> Column:
    """Uniform value in [0, 1) derived from ``seed`` and ``key``; ``seed`` may be a column."""
    k = F.col(key) if isinstance(key, str) else key
    s = seed if isinstance(seed, Column) else F.lit(str(seed))
    h = F.md5(F.concat(s.cast("string"), F.lit(":"), k.cast("string")))
    return F.conv(F.substring(h, 1, 8), 16, 10).cast("long") / F.lit(TWO_32)


def unit_hash_sql(seed: int | str, key_sql: str) -> str:
    """The same hash as DuckDB SQL text, for oracle queries."""
    return f"(('0x' || substr(md5('{seed}:' || CAST({key_sql} AS VARCHAR)), 1, 8))::BIGINT / 4294967296.0)"
