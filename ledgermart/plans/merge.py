"""Merging a fresh master batch into a published dimension.

The merged dimension replaces the old one in a new mart version; every
other table of the version is shared, so readers switch atomically.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgermart.operators.members import upsert_prefer_new
from ledgermart.operators.ranking import number_rows
from ledgermart.plans.dimensions import VENDOR_ATTRS


def merge_vendors(target: DataFrame, incoming: DataFrame) -> DataFrame:
    """Per vendor, incoming non-NULL attributes win; known vendors keep their ids.

    New vendors are numbered above the target's largest id in ascending
    ``vendor_no``. Merging the same batch again changes nothing.
    """
    merged = upsert_prefer_new(target.select("vendor_no", *VENDOR_ATTRS), incoming.select("vendor_no", *VENDOR_ATTRS),
                               "vendor_no", VENDOR_ATTRS)
    merged = merged.join(target.select("vendor_no", "vendor_id"), "vendor_no", "left")
    top = target.agg(F.max("vendor_id").alias("m")).collect()[0]["m"] or 0
    known = merged.where(F.col("vendor_id").isNotNull())
    new = number_rows(merged.where(F.col("vendor_id").isNull()).drop("vendor_id"), ["vendor_no"], "vendor_id",
                      start=int(top) + 1)
    return known.unionByName(new).select(F.col("vendor_id").cast("int"), "vendor_no", *VENDOR_ATTRS)


def merge_vendor_batch(loaded, target: DataFrame, incoming: DataFrame) -> DataFrame:
    """Merge ``incoming`` into ``target`` and publish it as the mart's ``dim_vendor``.

    Fails if another version was published since ``loaded`` was opened, so no other table goes back to an old state.
    """
    spark = loaded.spark
    path = f"{loaded.wh.root}/mart/merge-{uuid.uuid4().hex}/dim_vendor"
    merge_vendors(target, incoming).write.mode("errorifexists").parquet(path)
    back = spark.read.parquet(path)
    parts = dict(loaded.manifest.parts)
    parts["dim_vendor"] = {"path": path, "rows": int(back.count())}
    loaded.store.publish(parts, {**loaded.manifest.meta, "merged": "dim_vendor"}, after=loaded.manifest)
    return back
