"""Joins of the star schema: size-checked lookups and null-safe matches.

A dimension is broadcast only after its row count is known to be below a
limit (the count comes from the table's manifest or a cheap Parquet count);
above it the join stays a shuffle join, where adaptive execution can still
split skewed keys. Rows whose join key is NULL can never match; their key
is spread over the partitions instead of piling onto the one task that
would receive every NULL key.
"""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgermart.settings import setting

_ids = itertools.count()


def _tmp(prefix: str) -> str:
    return f"_{prefix}{next(_ids)}"


def broadcast_if_small(df: DataFrame, rows: int | None = None, limit: int | None = None) -> DataFrame:
    """Hint a broadcast when ``df`` has at most ``limit`` rows.

    ``limit`` defaults to the session setting ``spark.ledgermart.broadcastRowLimit``.
    ``rows`` is the known row count; when omitted it is counted, which is
    cheap for a materialised dimension.
    """
    if limit is None:
        limit = setting(df.sparkSession, "spark.ledgermart.broadcastRowLimit")
    n = df.count() if rows is None else rows
    return F.broadcast(df) if n <= limit else df


def lookup(
    fact: DataFrame,
    dim: DataFrame,
    fact_key: str | Column,
    dim_key: str,
    take: dict[str, str],
    dim_rows: int | None = None,
    how: str = "left",
) -> DataFrame:
    """Left (or inner) lookup of ``dim`` attributes by a business or surrogate key.

    ``take`` maps dimension columns to output names. The dimension key must
    be unique, so the lookup never multiplies fact rows.
    """
    key = _tmp("k")
    right = dim.select(F.col(dim_key).alias(key), *[F.col(c).alias(o) for c, o in take.items()])
    right = broadcast_if_small(right, dim_rows)
    left_key = F.col(fact_key) if isinstance(fact_key, str) else fact_key
    return fact.join(right, left_key == F.col(key), how).drop(key)


def left_join_spread_nulls(left: DataFrame, right: DataFrame, key: str, spread: str,
                           right_key: str | None = None) -> DataFrame:
    """``left`` LEFT JOIN ``right`` on ``key``, with NULL keys spread instead of piled up.

    A plain equi-join sends every NULL-key row to the one partition that
    NULL hashes to. Here the join key is the pair (key is NULL, key or the
    row's ``spread`` column as text) against (false, right key): NULL-key
    rows are distributed by ``spread`` and, since the right side's flag is
    always false, never match. Same rows and columns as a plain left join.
    ``right_key`` is the right side's key column (dropped from the output);
    right columns must not clash with left ones.
    """
    rk = right_key or key
    flag, value = _tmp("nf"), _tmp("nv")
    r = right.select(F.lit(False).alias(flag), F.col(rk).cast("string").alias(value),
                     *[c for c in right.columns if c != rk])
    lk = F.col(key)
    cond = (lk.isNull() == F.col(flag)) & (F.coalesce(lk.cast("string"), F.col(spread).cast("string")) == F.col(value))
    return left.join(r, cond, "left").drop(flag, value)
