"""Dimension members: harvesting keys from facts and merging member sets.

Harvesting stacks the key columns of a table, so that one scan finds the
members of every dimension. The merges are the three upsert flavours of a
dimension load, each a join on the business key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgermart.functions.text import clean_key


def harvest_members(df: DataFrame, sources: list[tuple[str, str, str | None]]) -> DataFrame:
    """``kind, member, label``: the members that the rows of ``df`` mention, all kinds in one pass.

    ``sources`` lists a kind of member with its key column and the column that names it, or None. Each row gives
    one small entry per source; entries are combined before they are shuffled. The greatest name is the label.
    Equal entries are dropped by hashing first, since Spark finds a greatest text only among sorted rows.
    """
    entries = F.array(*[F.struct(F.lit(kind).alias("kind"), clean_key(key).alias("member"),
                                 (F.col(name) if name else F.lit(None)).cast("string").alias("label"))
                        for kind, key, name in sources])
    found = df.select(F.explode(entries).alias("e")).select("e.*").where(F.col("member").isNotNull())
    return found.distinct().repartition("kind", "member").groupBy("kind", "member").agg(F.max("label").alias("label"))


def upsert_prefer_new(target: DataFrame, incoming: DataFrame, key: str, attrs: list[str]) -> DataFrame:
    """Full join on ``key``: each attribute is the incoming value unless NULL.

    Keys of either side appear once; target-only rows are unchanged.
    """
    t = target.select(key, *[F.col(a).alias(f"_t_{a}") for a in attrs])
    i = incoming.select(key, *[F.col(a).alias(f"_i_{a}") for a in attrs])
    j = t.join(i, key, "full")
    return j.select(key, *[F.coalesce(F.col(f"_i_{a}"), F.col(f"_t_{a}")).alias(a) for a in attrs])


def upsert_fill_gaps(target: DataFrame, incoming: DataFrame, key: str, attrs: list[str]) -> DataFrame:
    """Full join on ``key``: existing values win, incoming ones fill NULLs and add keys."""
    t = target.select(key, *[F.col(a).alias(f"_t_{a}") for a in attrs])
    i = incoming.select(key, *[F.col(a).alias(f"_i_{a}") for a in attrs])
    j = t.join(i, key, "full")
    return j.select(key, *[F.coalesce(F.col(f"_t_{a}"), F.col(f"_i_{a}")).alias(a) for a in attrs])


def insert_missing_keys(target: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Add key-only members for ``keys`` absent from ``target``; other columns NULL."""
    new = keys.select(key).join(target.select(key), key, "left_anti")
    return target.unionByName(new, allowMissingColumns=True)
