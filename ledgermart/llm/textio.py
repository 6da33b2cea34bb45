"""Reading text columns in Arrow batches, with memory bounded by bytes rather than rows."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

BLOCK_BYTES = 4 << 20
BLOCK_ROWS = 2000


def read_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir.rstrip('/')}/{name}.parquet")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Use the shared folder that the session names; a local session without one gets a fresh folder."""
    context = spark.sparkContext
    if context.getCheckpointDir():
        return
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        if not context.master.startswith("local[") and context.master != "local":
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        folder = tempfile.mkdtemp(prefix="llm-checkpoints-")
    context.setCheckpointDir(folder)


def checkpoint(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and cut its lineage there."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` as Parquet under the shared checkpoint folder and read it from there."""
    ensure_checkpoint_dir(df.sparkSession)
    path = f"{df.sparkSession.sparkContext.getCheckpointDir()}/tables-{uuid.uuid4()}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def blocks(batches: Iterable[pa.RecordBatch], text: str = "text",
           max_bytes: int = BLOCK_BYTES, max_rows: int = BLOCK_ROWS) -> Iterator[pa.RecordBatch]:
    """Slices of the batches whose ``text`` holds about ``max_bytes``; a longer text is a slice of its own."""
    for batch in batches:
        if not batch.num_rows:
            continue
        column = batch.column(batch.schema.get_field_index(text))
        binary = pa.types.is_binary(column.type) or pa.types.is_large_binary(column.type)
        sizes = column.fill_null(b"" if binary else "").cast(pa.large_binary() if binary else pa.large_string())
        ends = np.frombuffer(sizes.buffers()[1], np.int64, len(sizes) + 1, 8 * sizes.offset)
        start = 0
        while start < batch.num_rows:
            stop = max(start + 1, int(np.searchsorted(ends, ends[start] + max_bytes, "right")) - 1)
            stop = min(stop, start + max_rows, batch.num_rows)
            yield batch.slice(start, stop - start)
            start = stop


def map_blocks(df: DataFrame, work: Callable[[pa.RecordBatch], dict], schema: str, text: str = "text") -> DataFrame:
    """Apply ``work`` to each slice; it returns a column of values per name in ``schema``."""
    names = [field.split()[0] for field in schema.split(",")]
    types = {"bigint": pa.int64(), "int": pa.int32(), "double": pa.float64(), "string": pa.string(),
             "boolean": pa.bool_(), "binary": pa.binary()}
    arrow = pa.schema([(name, types[field.split()[1]]) for name, field in zip(names, schema.split(","))])

    def run(batches):
        for block in blocks(batches, text):
            out = work(block)
            yield pa.RecordBatch.from_arrays([pa.array(out[f.name], f.type) for f in arrow], schema=arrow)

    return df.mapInArrow(run, schema)


def texts_of(block: pa.RecordBatch, name: str = "text") -> list[str]:
    """The texts of a block; null counts as empty."""
    return block.column(block.schema.get_field_index(name)).fill_null("").to_pylist()


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a public vocabulary in ``folder``, which defaults to the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
