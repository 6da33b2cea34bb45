"""Mixing sources to target weights by temperature.

Source weights are the token shares raised to an exponent between 1 (as they
are) and 0 (all equal). The exponent is found by bisection, either for a wanted
entropy or for a limit on how often a source's documents repeat. The weights
are realised as blocks of whole documents in random order, each holding every
source at its weight.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgermart.llm.textio import read_table

MAX_REPEATS = 2.0
BLOCK_TOKENS = 1_000_000

#: The plan of so many sources fits every executor; the plan of more is joined by a shuffle.
BROADCAST_SOURCES = 10_000


def word_count(text: Column) -> Column:
    """Words parted by spaces and line ends, an even estimate of tokens; null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)).cast("bigint")


def tempered(shares: list[float], exponent: float) -> list[float]:
    raised = [share ** exponent if share > 0 else 0.0 for share in shares]
    return [value / sum(raised) for value in raised]


def entropy(weights: list[float]) -> float:
    return -sum(w * math.log(w) for w in weights if w > 0)


def repeats(shares: list[float], weights: list[float]) -> list[float]:
    """How often each source is read until every document of all sources was read once."""
    slowest = max((share / weight for share, weight in zip(shares, weights) if weight > 0), default=1.0)
    return [max(1.0, slowest * weight / share) if share > 0 else 1.0 for share, weight in zip(shares, weights)]


def find_exponent(shares: list[float], max_repeats: float | None = None, least_entropy: float | None = None) -> float:
    """The exponent nearest to 1 that reaches the entropy, or the one nearest to 0 that keeps the repetition limit.

    With both, the limit wins. Without either, the shares stay as they are.
    """
    def bisect(right: Callable[[float], bool]) -> float:
        """The smallest exponent for which ``right`` holds, as it does from there up to 1."""
        low, high = 0.0, 1.0
        if right(low):
            return low
        for _ in range(60):
            middle = (low + high) / 2
            low, high = (low, middle) if right(middle) else (middle, high)
        return high

    limit = 1.0 if max_repeats is None else bisect(lambda x: max(repeats(shares, tempered(shares, x))) <= max_repeats)
    if least_entropy is None:
        return limit
    wanted = bisect(lambda x: entropy(tempered(shares, x)) < least_entropy)
    return wanted if max_repeats is None else max(wanted, limit)


def mix_sources(docs: DataFrame, max_repeats: float | None = MAX_REPEATS, least_entropy: float | None = None,
                block_tokens: int = BLOCK_TOKENS, seed: int = 0, tokens: Column | None = None) -> DataFrame:
    """``row, copy, block, place`` and ``tokens``: every document once, and those of smaller sources again.

    ``row`` holds the document's own columns, whatever their names. A block is read in the order of ``place``.
    No document is dropped: the budget is the smallest that reads the largest source once at its weight. The
    last, partial reading of a source fills its share of each block and stops there, at most one document over.
    Null counts as a source of its own. Totals per source reach the driver: one number for each source.
    """
    rows = docs.select(F.struct("*").alias("row"), F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")),
                                                            F.lit("")).alias("source_key"),
                       (word_count(F.col("text")) if tokens is None else tokens).alias("tokens"))
    totals = [(r[0], r[1] or 0) for r in rows.groupBy("source_key").agg(F.sum("tokens")).sort("source_key").collect()]
    total = sum(n for _, n in totals) or 1
    shares = [n / total for _, n in totals]
    weights = tempered(shares, find_exponent(shares, max_repeats, least_entropy)) if any(shares) else shares
    times = repeats(shares, weights)
    budget = sum(n * t for (_, n), t in zip(totals, times))
    blocks = max(1, math.ceil(budget / block_tokens))
    plan = docs.sparkSession.createDataFrame(
        [(name, math.floor(t + 1e-9), max(0.0, t - math.floor(t + 1e-9)), n) for (name, n), t in zip(totals, times)],
        "source_key string, whole int, part double, source_tokens bigint")
    plan = F.broadcast(plan) if len(totals) <= BROADCAST_SOURCES else plan
    place = F.xxhash64("row.doc_id", "copy", F.lit(seed))
    copies = (rows.join(plan, "source_key")
              .withColumn("copy", F.explode(F.expr("sequence(1, whole + if(part > 1e-6, 1, 0))")))
              .withColumn("place", place)
              .withColumn("block", F.pmod(F.xxhash64("place", F.lit(1)), F.lit(blocks)).cast("int")))
    columns = ["row", "copy", "block", "place", "tokens"]
    before = Window.partitionBy("source_key", "block").orderBy("place", "row.doc_id").rowsBetween(
        Window.unboundedPreceding, -1)
    partial = (copies.where("copy > whole").withColumn("filled", F.coalesce(F.sum("tokens").over(before), F.lit(0)))
               .where(F.col("filled") < F.col("part") * F.col("source_tokens") / blocks))
    return copies.where("copy <= whole").select(columns).unionByName(partial.select(columns))


def mix_corpus(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The reading plan of all documents: which document is read in which block, and the how-manieth time."""
    mixed = mix_sources(read_table(spark, sf_dir, "documents"))
    return mixed.select("row.doc_id", "row.source", "copy", "block", "place", "tokens")
