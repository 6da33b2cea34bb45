"""Document fingerprints whose bits follow a weighted vote of term hashes, and the search for close ones.

Terms are pairs of neighbouring words, weighted by the square root of their
count. Similar texts share most votes, so few bits of their fingerprints
differ. Tables of permuted blocks find all fingerprints within a number of
differing bits without comparing each with each.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgermart.llm.near_duplicates import bit_votes, packed
from ledgermart.llm.textio import blocks, checkpoint, read_table, texts_of
from ledgermart.llm.words import mixed, split_words

BITS = 64
RADIUS = 3
BLOCKS = 5


def fingerprints(texts: list[str]) -> np.ndarray:
    """One signed 64-bit fingerprint per text; a text without words has 0, and a single word is a term itself."""
    words = split_words(texts)
    first = np.ones(len(words.text), bool)
    first[1:] = words.text[1:] != words.text[:-1]
    single = first & (words.per_text[words.text] == 1)
    terms = np.where(first, words.hash, mixed(np.roll(words.hash, 1) * np.uint64(3) + words.hash))
    use = ~first | single
    order = np.lexsort((terms[use], words.text[use]))
    text, terms = words.text[use][order], terms[use][order]
    new = np.ones(len(text), bool)
    new[1:] = (terms[1:] != terms[:-1]) | (text[1:] != text[:-1])
    at = np.flatnonzero(new)
    weights = np.sqrt(np.diff(np.append(at, len(text))))
    votes = bit_votes(text[at], terms[at], len(texts), weights)
    total = np.bincount(text[at], weights, len(texts))
    return packed(2 * votes - total[:, None] > 1e-9)


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The share of equal bits, from 0 to 1."""
    return 1 - np.bitwise_count(a.view(np.uint64) ^ b.view(np.uint64)) / BITS


def edited(text: str, other: str) -> str:
    """``text`` with its last third replaced by as much of the beginning of ``other``."""
    third = len(text) // 3
    return text[:len(text) - third] + other[:third]


_COLUMNS = ("doc_id bigint,n_chars bigint,edited_sha256 string,fp bigint,edited_fp bigint,near_edited double,"
            "near_next double,part int,head string,tail string")
_SCHEMA = pa.schema([("doc_id", pa.int64()), ("n_chars", pa.int64()), ("edited_sha256", pa.string()),
                     ("fp", pa.int64()), ("edited_fp", pa.int64()), ("near_edited", pa.float64()),
                     ("near_next", pa.float64()), ("part", pa.int32()), ("head", pa.string()), ("tail", pa.string())])


def _compared(ids: list, texts: list[str], following: list[str], part: int, head: str | None = None,
              tail: str | None = None) -> pa.RecordBatch:
    """Result rows for texts and the text that follows each; ``head`` and ``tail`` mark a partition's ends."""
    changed = [edited(text, other) for text, other in zip(texts, following)]
    own, new, other = fingerprints(texts), fingerprints(changed), fingerprints(following)
    heads = [head] + [None] * (len(ids) - 1)
    tails = [None] * (len(ids) - 1) + [tail]
    columns = [ids, [len(text) for text in texts],
               [hashlib.sha256(text.encode("utf-8", "replace")).hexdigest() for text in changed],
               own, new, likeness(own, new), likeness(own, other), [part] * len(ids), heads, tails]
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _SCHEMA)], schema=_SCHEMA)


def _compare_in_order(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare each row with the next one of the partition; its last row waits for the next partition's first."""
    part = TaskContext.get().partitionId()
    ids, texts, head = [], [], None
    for block in blocks(batches):
        ids += block.column(0).to_pylist()
        texts += texts_of(block)
        first, head = (texts[0], texts[0]) if head is None else (None, head)
        if len(ids) > 1:
            yield _compared(ids[:-1], texts[:-1], texts[1:], part, first)
            first = None
            ids, texts = ids[-1:], texts[-1:]
        elif first is not None:
            head = None
    if ids:
        yield _compared(ids, texts, [""], part, texts[0] if head is None else None, texts[0])


def _finish_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            ids, tails, following = (batch.column(k).to_pylist() for k in range(3))
            yield _compared(ids, tails, following, -1)


def compare_with_next(docs: DataFrame) -> DataFrame:
    """Fingerprints of every text, of its edited text, and their likeness, by descending ``doc_id``.

    The edited text ends with the beginning of the next document; after the last document comes the first. One
    range shuffle puts neighbours side by side. Only the texts at partition ends are handled again. Null text
    counts as empty, null ids come last, and rows that share an id follow each other in the order of their text.
    """
    order = [F.col("doc_id").desc_nulls_last(), F.col("text").asc_nulls_first()]
    ordered = (docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
               .repartitionByRange(order[0]).sortWithinPartitions(*order))
    rows = checkpoint(ordered.mapInArrow(_compare_in_order, _COLUMNS))
    heads = rows.where(F.col("head").isNotNull()).select("part", "head")
    following = heads.select(
        F.coalesce(F.lead("part").over(Window.orderBy("part")), F.min("part").over(Window.partitionBy(F.lit(0)))
                   ).alias("next_part"), "part")
    ends = (rows.where(F.col("tail").isNotNull()).select("doc_id", "tail", "part").join(following, "part")
            .join(heads.select(F.col("part").alias("next_part"), F.col("head").alias("following")), "next_part")
            .select("doc_id", "tail", "following").mapInArrow(_finish_ends, _COLUMNS))
    return rows.where(F.col("tail").isNull()).unionByName(ends).drop("part", "head", "tail")


def block_tables(fp: Column) -> Column:
    """The keys of a fingerprint in all tables: each table is led by two of five blocks of bits.

    At most three differing bits leave two blocks whole, so close fingerprints meet in at least one table.
    """
    edges = np.linspace(0, BITS, BLOCKS + 1).round().astype(int).tolist()
    masks = [(1 << stop) - (1 << start) for start, stop in zip(edges, edges[1:])]
    keys = []
    for number, (one, two) in enumerate(combinations(masks, 2)):
        mask = one | two
        signed = mask - (1 << 64) if mask >= 1 << 63 else mask
        keys.append(F.struct(F.lit(number).cast("tinyint").alias("table"), fp.bitwiseAND(F.lit(signed)).alias("lead")))
    return F.array(*keys)


def within_radius(queries: DataFrame, stored: DataFrame, radius: int = RADIUS) -> DataFrame:
    """``query, fp, bits``: for each distinct ``fp`` of ``queries``, all of ``stored`` within ``radius`` bits."""
    if not 0 <= radius <= BLOCKS - 2:
        raise ValueError(f"the tables serve a radius from 0 to {BLOCKS - 2}")

    def tables(df: DataFrame, name: str) -> DataFrame:
        return df.select(F.col("fp").alias(name), F.explode(block_tables(F.col("fp"))).alias("key")).select(
            name, "key.table", "key.lead")

    bits = F.bit_count(F.col("query").bitwiseXOR(F.col("fp")))
    return (tables(stored.select("fp").distinct(), "fp").join(tables(queries.select("fp").distinct(), "query"),
                                                              ["table", "lead"])
            .where(bits <= radius).select("query", "fp", bits.alias("bits")).distinct())


def fingerprint_corpus(spark: SparkSession, sf_dir: str, query_step: int = 20) -> DataFrame:
    """Fingerprints of all documents and their edited texts.

    ``near_documents`` counts the other documents within three bits, for every ``query_step``-th id; it is null
    for the rest.
    """
    rows = compare_with_next(read_table(spark, sf_dir, "documents"))
    counts = rows.groupBy("fp").agg(F.count("*").alias("n"))
    asked = F.col("doc_id") % query_step == 0
    found = (within_radius(rows.where(asked), counts).join(counts, "fp").groupBy("query")
             .agg((F.sum("n") - 1).alias("near_documents")))
    answered = rows.where(asked).join(found.withColumnRenamed("query", "fp"), "fp")
    rest = rows.where(F.coalesce(~asked, F.lit(True))).withColumn("near_documents", F.lit(None).cast("bigint"))

    def shown(name: str) -> Column:
        return F.lower(F.lpad(F.hex(name), 16, "0"))

    return answered.unionByName(rest).select(
        "doc_id", "n_chars", "edited_sha256", shown("fp").alias("fingerprint"),
        shown("edited_fp").alias("edited_fingerprint"), "near_edited", "near_next", "near_documents")
