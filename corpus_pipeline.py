"""A corpus for training, from raw documents to packed sequences.

Each stage takes ``(spark, docs, sf_dir)`` and returns the documents that the
next one works on, with their columns; the last returns pieces of sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermart.llm import language, mixing, near_duplicates, packing, personal_data
from ledgermart.llm.textio import read_table, stored, tokenizer_file

#: The columns that say in which block and at which place each document is read.
ORDER = ("reading_block", "reading_place")


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language can't be told."""
    return language.keep_identified(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    return near_duplicates.keep_one_of_each(docs)


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace e-mail and IP addresses, card and phone numbers by their kind."""
    return personal_data.redact_personal_data(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat documents of small sources, at most twice, so that large ones weigh less.

    The columns of ``ORDER`` follow as the last ones.
    """
    width = max(map(len, docs.columns))  # longer names than all others clash with none
    return mixing.mix_sources(docs).select(
        "row.*", *[F.col(name).alias(column.ljust(width + 1, "_")) for name, column in zip(("block", "place"), ORDER)])


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fill sequences of 4096 tokens with related documents of the same blocks."""
    return packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json"), order=tuple(docs.columns[-2:]))


STAGES = [
    ("language identification", identify_language),
    ("near duplicates", drop_near_duplicates),
    ("personal data", redact_personal_data),
    ("source mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``; what each stage keeps is written before the next starts."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)
