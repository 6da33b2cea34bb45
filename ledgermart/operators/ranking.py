"""Survivorship and numbering: one row per key, and dense ordered ids.

``first_per_key`` is an aggregation, not a window: ``min`` over a struct of
the ordering columns (each preceded by its NULL flag, so NULLs sort last)
combines on the map side, so a key holding a third of all rows is reduced
in every map task before the shuffle instead of landing whole on one task.

``number_rows`` assigns 1..n in a global order without a single-partition
window: rows are range-partitioned and sorted, each partition's size is
counted, and a row's id is its partition's offset plus its position.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgermart.settings import setting
from ledgermart.sources.tables import lineage_cut


def _null_last_struct(cols: list[str]) -> Column:
    parts: list[Column] = []
    for i, c in enumerate(cols):
        parts.append(F.col(c).isNull().alias(f"_n{i}"))
        parts.append(F.col(c).alias(f"_v{i}"))
    return F.struct(*parts)


def first_per_key(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """Keep one whole row per key: the smallest by ``order``, NULLs last.

    Columns not named in ``order`` break remaining ties in their frame
    order, so the survivor never depends on input order or partitioning.
    Rows are returned with the original column order.
    """
    rest = [c for c in df.columns if c not in keys and c not in order]
    ranked = order + rest
    best = df.groupBy(*keys).agg(F.min(_null_last_struct(ranked)).alias("_best"))
    picked = {c: F.col(f"_best._v{i}") for i, c in enumerate(ranked)}
    return best.select(*[F.col(c) if c in keys else picked[c].alias(c) for c in df.columns])


def dedupe_entries(df: DataFrame, key: str = "entry_no", first: str = "loaded_at") -> DataFrame:
    """One row per non-NULL entry number: earliest ``first``, then the smallest row.

    Few entry numbers are repeated. They are found on the key column alone and written to the checkpoint folder.
    Only their rows are shuffled and ranked; all others pass as they are scanned.
    """
    entries = df.where(F.col(key).isNotNull())
    repeated = lineage_cut(entries.groupBy(key).count().where(F.col("count") > 1).select(F.col(key).alias("_repeated")))
    n = repeated.count()
    if not n:
        return entries
    small = n <= setting(df.sparkSession, "spark.ledgermart.broadcastRowLimit")
    repeated = F.broadcast(repeated) if small else repeated.hint("shuffle_hash")
    once = entries.join(repeated, F.col(key) == F.col("_repeated"), "left_anti")
    several = entries.join(repeated, F.col(key) == F.col("_repeated"), "left_semi")
    others = [c for c in df.columns if c not in (key, first)]
    return once.unionByName(first_per_key(several, [key], [first, *others]))


def number_rows(df: DataFrame, order: list[str], id_col: str, start: int = 1, id_type: str = "int",
                max_rows: int | None = None) -> DataFrame:
    """Add ``id_col`` numbering rows from ``start`` in ascending ``order``, NULLs last.

    The order must be total (e.g. a unique key) for ids to be reproducible.
    ``max_rows`` is a proven upper bound of the input size (e.g. the sum of
    the row counts of the tables it is derived from). Within
    ``spark.ledgermart.singleTaskRows`` (a session setting) one sorted task
    numbers the rows; otherwise, or
    without a bound, rows are range-partitioned and sorted, cut from their
    lineage by a reliable checkpoint, counted per partition, and numbered by
    a broadcast of one offset per partition, so no task sees more than its
    range.
    """
    sort = [F.col(c).asc_nulls_last() for c in order]
    if max_rows is not None and max_rows <= setting(df.sparkSession, "spark.ledgermart.singleTaskRows"):
        w = Window.orderBy(*sort)
        return df.select((F.row_number().over(w) + F.lit(start - 1)).cast(id_type).alias(id_col), *df.columns)
    ranged = (
        df.repartitionByRange(*sort)
        .sortWithinPartitions(*sort)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
    )
    ranged = lineage_cut(ranged)
    sizes = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_pid",
        (F.coalesce(F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
        .alias("_offset"),
    )
    pos = F.col("_mid") - F.shiftleft(F.col("_pid").cast("bigint"), 33)
    numbered = ranged.join(F.broadcast(offsets), "_pid").withColumn(
        id_col, (F.col("_offset") + pos + F.lit(start)).cast(id_type)
    )
    return numbered.select(id_col, *df.columns)
