"""Near-duplicate documents by SimHash, found through an index of fingerprint bytes.

A fingerprint of 64 bits is eight bytes at fixed positions. Two fingerprints
that differ in at most ``max_bits`` bits share at least ``8 - max_bits`` of
them. The index lists fingerprints under several bytes at once, so that its
lists stay short however many documents there are; pairs from a list must
reach the guaranteed number of shared bytes and are then compared bit by bit.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermart.llm.components import connected_components
from ledgermart.llm.textio import checkpoint, map_blocks, read_table, texts_of

SHINGLE_WORDS = 3
MAX_BITS = 2

#: For each byte value, its eight bits.
_BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(float)


def bit_votes(text: np.ndarray, hashes: np.ndarray, n_texts: int, weights: np.ndarray | None = None) -> np.ndarray:
    """Per text and bit, the sum of weights (1 by default) of the hashes that have the bit."""
    votes = np.empty((n_texts, 64))
    for position, values in enumerate(hashes.astype("<u8").view(np.uint8).reshape(-1, 8).T):
        counts = np.bincount(text * 256 + values, weights, n_texts * 256)
        votes[:, 8 * position:8 * position + 8] = counts.reshape(n_texts, 256) @ _BYTE_BITS
    return votes


def packed(bits: np.ndarray) -> np.ndarray:
    """Rows of 64 booleans as signed 64-bit numbers, bit 0 first."""
    return np.packbits(bits, axis=1, bitorder="little").view("<i8").ravel()


def simhashes(texts: list[str], shingle_words: int = SHINGLE_WORDS) -> np.ndarray:
    """A bit is set if over half of the text's word shingles have it in their XXH64 (seed 42).

    ASCII letters count in lower case, words end at ASCII white space, repeated shingles count each time, a text
    with fewer words is one shingle, and a text without words has fingerprint 0.
    """
    hashes: list[int] = []
    per_text = np.zeros(len(texts), np.int64)
    digest = xxhash.xxh64_intdigest
    for k, text in enumerate(texts):
        words = text.encode("utf-8", "replace").lower().split()
        if len(words) > shingle_words:
            joined = b" ".join(words)
            ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
            starts = np.concatenate([[0], ends[:-shingle_words]]).tolist()
            own = [digest(joined[i:j], 42) for i, j in zip(starts, (ends[shingle_words - 1:] - 1).tolist())]
        else:
            own = [digest(b" ".join(words), 42)] if words else []
        hashes += own
        per_text[k] = len(own)
    votes = bit_votes(np.repeat(np.arange(len(texts)), per_text), np.array(hashes, np.uint64), len(texts))
    return packed(2 * votes > per_text[:, None])


def fingerprint_documents(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id, fp`` for each row of ``docs`` (``doc_id``, ``text``); null text counts as empty."""
    return map_blocks(
        docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")),
        lambda block: {"doc_id": block.column(0), "fp": simhashes(texts_of(block), shingle_words)},
        "doc_id bigint,fp bigint")


def _shared_bytes(a: Column, b: Column) -> Column:
    differing = a.bitwiseXOR(b)
    return sum(F.when(F.shiftrightunsigned(differing, 8 * i).bitwiseAND(F.lit(255)) == 0, 1).otherwise(0)
               for i in range(8))


def index_keys(fp: Column, max_bits: int = MAX_BITS) -> Column:
    """Keys under which a fingerprint is listed: every choice of byte groups that ``max_bits`` bits can't all spoil.

    The eight bytes form ``max_bits + 2`` groups. Differing bits spoil at most ``max_bits`` groups, so any two
    fingerprints within reach agree on two whole groups, and with them on one key.
    """
    groups = [[int(p) for p in part] for part in np.array_split(np.arange(8), max_bits + 2)]
    keys = []
    for number, (one, two) in enumerate(combinations(groups, 2)):
        mask = sum(255 << (8 * position) for position in one + two)
        signed = mask - (1 << 64) if mask >= 1 << 63 else mask
        keys.append(F.struct(F.lit(number).cast("tinyint").alias("part"), fp.bitwiseAND(F.lit(signed)).alias("bytes")))
    return F.array(*keys)


def near_pairs(fingerprints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Pairs ``a < b`` of different fingerprints (column ``fp``, each once) that differ in at most ``max_bits`` bits."""
    listed = fingerprints.select("fp", F.explode(index_keys(F.col("fp"), max_bits)).alias("key"))
    listed = listed.select("fp", "key.part", "key.bytes")
    a, b = listed.withColumnRenamed("fp", "a"), listed.withColumnRenamed("fp", "b")
    return (a.join(b, ["part", "bytes"])
            .where((F.col("a") < F.col("b")) & (_shared_bytes(F.col("a"), F.col("b")) >= 8 - max_bits)
                   & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits))
            .select("a", "b").distinct())


def near_duplicate_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``doc_id, fp, component_id`` per row of ``docs``: the smallest ``doc_id`` reachable over near fingerprints.

    Documents with equal fingerprints count as one node, so thousands of copies cost one row in the search.
    """
    rows = checkpoint(fingerprint_documents(docs, shingle_words))
    nodes = checkpoint(rows.groupBy("fp").agg(F.min("doc_id").alias("first_id")))
    linked = connected_components(near_pairs(nodes.select("fp"), max_bits))
    groups = nodes.join(linked.withColumnRenamed("node", "fp"), "fp", "left").select(
        "fp", "first_id", F.coalesce("root", "fp").alias("root"))
    firsts = groups.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return rows.join(groups.join(firsts, "root").select("fp", "component_id"), "fp").select(
        "doc_id", "fp", "component_id")


def find_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = near_duplicate_groups(read_table(spark, sf_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """The documents without near duplicates of a smaller ``doc_id``, with all their columns.

    Rows that repeat a ``doc_id`` collapse to one; rows without a ``doc_id`` stay as they are.
    """
    known = docs.where(F.col("doc_id").isNotNull())
    kept = near_duplicate_groups(known).where("doc_id = component_id").select("doc_id").distinct()
    once = known.join(kept, "doc_id", "left_semi")
    repeated = known.groupBy("doc_id").count().where("count > 1").limit(1).count() > 0
    once = once.dropDuplicates(["doc_id"]) if repeated else once
    return once.select(docs.columns).unionByName(docs.where(F.col("doc_id").isNull()))
