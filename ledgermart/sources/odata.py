"""Scan of landed OData page files.

A page is a JSON document ``{"value": [record, ...], "@odata.nextLink": ...}``;
the scan concatenates the ``value`` arrays of all pages into one row per
record, and a page without ``value`` adds nothing. The fields of an entity are
declared, so each page is parsed once, straight into its columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def odata_page_scan(spark: SparkSession, folder: str, fields: list[str], multi_line: bool = False) -> DataFrame:
    """All records of a folder of page files as text columns named as in the source.

    ``fields`` are the entity's fields, which become the columns in that order after ``page_file`` and
    ``position``. A field that a record lacks is NULL, and others are left out. JSON scalars arrive as text
    (booleans as ``true``/``false``), JSON null as NULL. A line holds a page, or with ``multi_line`` a file does.
    """
    record = T.StructType([T.StructField(name, T.StringType()) for name in fields])
    schema = T.StructType([T.StructField("value", T.ArrayType(record))])
    pages = spark.read.schema(schema).option("multiLine", multi_line).json(folder)
    return pages.select(F.input_file_name().alias("page_file"), F.posexplode("value").alias("position", "record")).select(
        "page_file", "position", "record.*")
