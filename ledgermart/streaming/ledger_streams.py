"""Structured Streaming over ledger landings.

Landed files of each extraction run arrive in a landing folder; a file
stream picks them up. Two kinds of jobs:

* **Staging streams** keep a ledger staging table current: every micro-batch
  is split into its extraction runs, applied in date order by the same
  replace-the-look-back-window step as the batch refresh. The table's
  manifest records the last applied run, so a batch replayed after a crash
  or restart is skipped, and each run becomes visible at once.

* **Totals over latest states** count each entry's latest landed version once.
  A micro-batch adds the newest version of its entries to a table of states.
  Totals are read from that table at any time: the newest state of each entry,
  summed per group. A version that lands again, or a batch that is replayed
  after a crash, adds nothing. When the table has grown by many batches, it is
  written anew with one row per entry.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgermart.operators.conform import conform_columns
from ledgermart.plans.contracts import ENTITIES
from ledgermart.plans.staging import DEFAULT_LOOKBACK, DEFAULT_START, Warehouse, replay_runs
from ledgermart.sources.landing import LANDING_SCHEMAS, runs_of
from ledgermart.sources.tables import VersionedTable

#: Batches that a table of states takes before it is written anew.
MOST_BATCHES = 50


def landing_stream(spark: SparkSession, folder: str, landing: str, max_files: int | None = None) -> DataFrame:
    """A file stream of landed Parquet files of one landing, with its declared schema."""
    reader = spark.readStream.schema(LANDING_SCHEMAS[landing])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(folder)


# -- staging streams ------------------------------------------------------------------
def start_staging_stream(spark: SparkSession, folder: str, warehouse: Warehouse, landing: str, checkpoint: str,
                         start_date: _dt.date = DEFAULT_START, lookback_days: int = DEFAULT_LOOKBACK,
                         available_now: bool = True) -> StreamingQuery:
    """Stream a ledger landing into its staging table, run by run.

    The stream itself carries only extraction times. They tell which runs have new rows, and these are read from the
    files that hold them, not from the whole folder.
    """
    contract = ENTITIES[landing]
    table = warehouse.staging(contract.table)

    def apply_batch(batch: DataFrame, epoch_id: int) -> None:
        # A run may land in several batches: each is applied with all that the folder holds of it by now.
        first = batch.agg(F.min("extracted_at")).first()[0]
        if first is not None:
            landed = spark.read.schema(LANDING_SCHEMAS[landing]).parquet(folder)
            landed = landed.where(F.col("extracted_at") >= F.lit(first).cast("date").cast("timestamp_ntz"))
            file = F.col("_metadata.file_path")
            landed = landed.where(file.isin([r[0] for r in landed.select(file).distinct().collect()]))
            replay_runs(table, contract, landed, runs_of(landed), start_date, lookback_days)

    times = landing_stream(spark, folder, landing).select("extracted_at")
    writer = times.writeStream.foreachBatch(apply_batch).option(
        "checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


# -- totals over latest states -------------------------------------------------------------
def entry_states(rows: DataFrame, landing: str) -> DataFrame:
    """The newest landed version of each entry in ``rows``: its number, version, groups and measures."""
    groups, measures = SPECS[landing](rows)
    return newest_states(rows.where(F.col("entry_no").isNotNull()).select(
        "entry_no", F.col("extracted_at").alias("version"), *[e.cast(t).alias(n) for n, e, t in groups + measures]))


def newest_states(states: DataFrame) -> DataFrame:
    """One row per entry: its newest version. Map tasks combine the versions before they are shuffled."""
    rest = [c for c in states.columns if c != "entry_no"]
    return states.groupBy("entry_no").agg(F.max(F.struct(*rest)).alias("newest")).select("entry_no", "newest.*")


def states_table(spark: SparkSession, path: str, landing: str) -> VersionedTable:
    """The table that a totals stream keeps its entries' states in."""
    return VersionedTable(spark, path, entry_states(spark.createDataFrame([], LANDING_SCHEMAS[landing]), landing).schema)


def start_totals_stream(spark: SparkSession, folder: str, landing: str, path: str, checkpoint: str,
                        available_now: bool = True, most_batches: int = MOST_BATCHES) -> StreamingQuery:
    """Keep the states of a ledger's entries current in the table at ``path``; :func:`read_totals` sums them up."""
    table = states_table(spark, path, landing)

    def add_states(batch: DataFrame, epoch_id: int) -> None:
        added = table.append(entry_states(batch, landing))
        if added is not None and len(added.parts) > most_batches:
            table.overwrite(newest_states(table.read(added)))

    writer = landing_stream(spark, folder, landing).writeStream.foreachBatch(add_states).option(
        "checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_totals(spark: SparkSession, path: str, landing: str) -> DataFrame:
    """The current totals per group of ``SPECS[landing]``, counting each entry's newest version once."""
    states = newest_states(states_table(spark, path, landing).read())
    groups, measures = SPECS[landing](spark.createDataFrame([], LANDING_SCHEMAS[landing]))
    return states.groupBy(*[n for n, _, _ in groups]).agg(*[F.sum(n).cast(t).alias(n) for n, _, t in measures])


def conformed(stream: DataFrame, landing: str) -> dict[str, Column]:
    """The landing's contract columns over a stream, cleaned and parsed as in staging."""
    contract = ENTITIES[landing]
    return {f.name: e for f, e in zip(contract.fields, conform_columns(stream, contract, by_name=True))}


def open_payables_spec(stream: DataFrame) -> tuple[list, list]:
    """Groups and measures of open payables per vendor over latest entry versions."""
    c = conformed(stream, "vendor_entries_raw")
    is_open = F.coalesce(c["open"], F.lit(False))
    groups = [("vendor_no", c["vendor_no"], "string")]
    measures = [
        ("open_amount", F.when(is_open, F.coalesce(c["remaining_amount_lcy"], F.lit(0))).otherwise(F.lit(0))
         .cast("decimal(38,2)"), "decimal(38,2)"),
        ("open_entries", F.when(is_open, F.lit(1)).otherwise(F.lit(0)).cast("bigint"), "bigint"),
        ("entries", F.lit(1).cast("bigint"), "bigint"),
    ]
    return groups, measures


def account_month_spec(stream: DataFrame) -> tuple[list, list]:
    """Groups and measures of G/L totals per account and posting month over latest versions."""
    c = conformed(stream, "gl_entries_raw")
    groups = [("gl_account_no", c["gl_account_no"], "string"),
              ("year_month", F.date_format(c["posting_date"], "yyyy-MM"), "string")]
    measures = [("entries", F.lit(1).cast("bigint"), "bigint"),
                ("amount_sum", F.coalesce(c["amount"], F.lit(0)).cast("decimal(38,2)"), "decimal(38,2)")]
    return groups, measures


SPECS = {"vendor_entries_raw": open_payables_spec, "gl_entries_raw": account_month_spec}
