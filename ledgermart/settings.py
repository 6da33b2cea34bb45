"""Tuning knobs read from the Spark session, with defaults.

    spark.ledgermart.broadcastRowLimit   largest dimension broadcast to every task (rows, default 2,000,000)
    spark.ledgermart.singleTaskRows      largest member set numbered in one sorted task (default 2,000,000)
    spark.ledgermart.concurrentJobs      independent jobs submitted side by side (default 4)

Set them like any Spark setting, e.g. ``--conf spark.ledgermart.concurrentJobs=8``.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

DEFAULTS = {
    "spark.ledgermart.broadcastRowLimit": 2_000_000,
    "spark.ledgermart.singleTaskRows": 2_000_000,
    "spark.ledgermart.concurrentJobs": 4,
}


def setting(spark: SparkSession | None, key: str) -> int:
    """An integer setting from the session, or its default."""
    default = DEFAULTS[key]
    if spark is None:
        return default
    value = spark.conf.get(key, None)
    return default if value in (None, "") else int(value)


def compile_wide_projections(spark: SparkSession) -> None:
    """Have Spark split generated methods that the JVM would only interpret, unless the session sets a limit itself.

    HotSpot compiles no method above 8,000 bytes of bytecode. Conforming a ledger row in one method exceeds that.
    """
    key = "spark.sql.codegen.hugeMethodLimit"
    if spark.conf.get(key, None) is None:
        spark.conf.set(key, "8000")
