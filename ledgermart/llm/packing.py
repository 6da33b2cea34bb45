"""Packing documents into training sequences next to their lexical neighbours.

An inverted index with BM25 weights covers each shard of documents. A seed
document opens a window and the index returns its best unused neighbours,
which fill the window in order. The one that doesn't fit is cut, and its rest
opens the next window.
"""

from __future__ import annotations

import math
import unicodedata
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from ledgermart.llm.textio import blocks, read_table, texts_of, tokenizer_file
from ledgermart.llm.tokens import WordEncoder
from ledgermart.llm.words import prefix_powers, split_words

WINDOW = 4096
END_OF_DOCUMENT = 2
SHARD_BYTES = 4 << 20
SHARD_DOCS = 4000
NEIGHBOURS = 64

#: A term leads documents to a shard if at least one in so many documents has it. That bounds the list of such terms.
RAREST_SHARE = 5000
COUNTED_BYTES = 64 << 20
COUNTED_AT_ONCE = 1 << 20
MOST_WAITING = 4_000_000


class LexicalIndex:
    """BM25 weights of one shard, term by term. Terms that a single document has connect nothing and are left out."""

    def __init__(self, terms: list[np.ndarray], k1: float = 1.2, b: float = 0.75):
        n = len(terms)
        sizes = np.array([len(own) for own in terms])
        docs = np.repeat(np.arange(n), sizes)
        keys, counts = np.unique(np.concatenate([*terms, np.zeros(0, np.int64)]).astype(np.int64) * n + docs, return_counts=True)
        term, doc = keys // n, keys % n
        change = np.flatnonzero(np.diff(term, prepend=-1))
        spread = np.diff(np.append(change, len(term)))
        common = np.repeat(spread > 1, spread)
        frequency = np.repeat(spread, spread)
        length = sizes / max(1.0, sizes.mean())
        weight = np.log1p((n - frequency + 0.5) / (frequency + 0.5)) * counts * (k1 + 1) / (
            counts + k1 * (1 - b + b * length[doc]))
        self.doc, self.weight = doc[common], weight[common]
        spread = spread[spread > 1]
        self.sizes, self.starts = spread, np.cumsum(spread) - spread
        own = np.argsort(self.doc, kind="stable")
        self.terms = np.repeat(np.arange(len(spread)), spread)[own]
        self.bounds = np.searchsorted(self.doc[own], np.arange(n + 1))

    def scores(self, seed: int) -> np.ndarray:
        """The BM25 score of every document of the shard for the seed's terms."""
        terms = self.terms[self.bounds[seed]:self.bounds[seed + 1]]
        sizes = self.sizes[terms]
        ends = np.cumsum(sizes)
        at = np.repeat(self.starts[terms] - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)
        return np.bincount(self.doc[at], self.weight[at], len(self.bounds) - 1)


def pack(lengths: list[int], index: LexicalIndex, window: int = WINDOW,
         names: list | None = None) -> Iterator[tuple[int, int, int, int, int]]:
    """Pieces ``(document, start, length, sequence, offset)``; every token lies in exactly one.

    All sequences are full but the last, which is cut into sequences whose lengths are powers of two. Rows with
    the same name are copies of one document and share a sequence only when nothing else is left.
    """
    rows_of: dict = {}
    for row, name in enumerate(names or []):
        if name is not None:
            rows_of.setdefault(name, []).append(row)
    copies = {row: rows for rows in rows_of.values() if len(rows) > 1 for row in rows}
    unused, barred = np.ones(len(lengths), bool), np.zeros(len(lengths), bool)
    sequence, filled, last, waiting, seed = 0, 0, [], iter(()), None
    while unused.any():
        doc = next((d for d in waiting if unused[d] and not barred[d]), None)
        free = unused & ~barred
        if doc is None and seed is not None:
            scores = np.where(free, index.scores(seed), 0.0)
            best = np.argpartition(-scores, NEIGHBOURS)[:NEIGHBOURS] if len(scores) > NEIGHBOURS else np.arange(len(scores))
            best = best[scores[best] > 0]
            waiting = iter(best[np.lexsort((best, -scores[best]))].tolist())
            doc = next(waiting, None)
            seed = None if doc is None else seed
        if doc is None:
            doc = int((free if free.any() else unused).argmax())
        unused[doc] = False
        barred[copies.get(doc, [])] = True
        start, opened = 0, filled == 0
        while start < lengths[doc]:
            take = min(window - filled, lengths[doc] - start)
            last.append((doc, start, take, sequence, filled))
            start, filled = start + take, filled + take
            if filled == window:
                yield from last
                sequence, filled, last, opened = sequence + 1, 0, [], True
                barred[:] = False
                if start < lengths[doc]:
                    barred[copies.get(doc, [])] = True
        if opened:
            waiting, seed = iter(()), doc if filled else None
    room = offset = 0
    for doc, start, length, _, _ in last:
        while length:
            if not room:
                room, offset, sequence = 1 << (filled.bit_length() - 1), 0, sequence + 1
            take = min(room, length)
            yield doc, start, take, sequence, offset
            start, length, room, offset, filled = start + take, length - take, room - take, offset + take, filled - take


@dataclass
class RareTerms:
    """Terms, the rarest first, by their hashes, and over how many parts their documents spread."""

    hashes: np.ndarray
    parts: np.ndarray

    def __post_init__(self):
        self.order = np.argsort(self.hashes, kind="stable")
        self.sorted = self.hashes[self.order]

    def ranks(self, words: list[str]) -> np.ndarray:
        """The place of each word's term in the order of frequency; the last place is that of all other terms."""
        hashes = term_hashes(words)
        if not len(self.sorted):
            return np.zeros(len(hashes), np.int64)
        at = np.minimum(np.searchsorted(self.sorted, hashes), len(self.sorted) - 1)
        return np.where(self.sorted[at] == hashes, self.order[at], len(self.sorted))


def term_hashes(words: list[str]) -> np.ndarray:
    """A word's term is its first run of letters and digits, without marks before it, or else its marks."""
    found = split_words(words)
    hashes = np.zeros(len(words), np.uint32)
    for kind in (2, 1):
        own = np.flatnonzero(found.kind == kind)[::-1]  # of several values, the last one stays
        hashes[found.text[own]] = found.hash[own].astype(np.uint32)
    return hashes


def _counts(terms: np.ndarray, numbers: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Each term once, with the sum of its numbers, which are 1 by default."""
    if numbers is None:
        terms = np.sort(terms)
    else:
        order = np.argsort(terms)
        terms, numbers = terms[order], numbers[order]
    starts = np.flatnonzero(np.append(True, terms[1:] != terms[:-1])[:len(terms)])
    if numbers is None:
        return terms[starts], np.diff(np.append(starts, len(terms)))
    return terms[starts], np.add.reduceat(numbers, starts) if len(starts) else numbers


def _count_terms(buckets: int):
    """In how many documents each term occurs, by a bucket that depends on the term."""
    def run(batches):
        powers, waiting = prefix_powers(2 * COUNTED_AT_ONCE), []
        counted = np.zeros(0, np.uint32), np.zeros(0, np.int64)
        for block in blocks(batches, max_bytes=COUNTED_AT_ONCE):
            texts = [text if text.isascii() else unicodedata.normalize("NFC", text).lower() for text in texts_of(block)]
            words = split_words(texts, powers)
            keys = (words.text.astype(np.uint64) << np.uint64(32)) | (words.hash & np.uint64(0xFFFFFFFF))
            keys.sort()
            waiting.append(keys[np.append(True, keys[1:] != keys[:-1])[:len(keys)]].astype(np.uint32))
            if sum(map(len, waiting)) > max(MOST_WAITING, len(counted[0])):
                counted, waiting = _counts(*map(np.append, counted, _counts(np.concatenate(waiting)))), []
        terms, numbers = _counts(*map(np.append, counted, _counts(np.concatenate([counted[0][:0], *waiting]))))
        bounds = np.searchsorted(terms, np.arange(buckets + 1, dtype=np.uint64) * np.uint64((1 << 32) // buckets + 1))
        parts = [slice(a, b) for a, b in zip(bounds, bounds[1:])]
        yield pa.RecordBatch.from_arrays(
            [pa.array(range(buckets), pa.int64()), pa.array([terms[k].tobytes() for k in parts], pa.binary()),
             pa.array([numbers[k].tobytes() for k in parts], pa.binary())], names=["bucket", "terms", "numbers"])

    return run


def find_rare_terms(docs: DataFrame, shard_docs: int = SHARD_DOCS, rarest_share: int = RAREST_SHARE) -> RareTerms:
    """How many documents have each term, counted over the whole texts of all documents.

    Terms of at least two documents and one in ``rarest_share`` are listed: rarer ones would part documents into
    groups too small to fill a sequence.
    """
    total, size = docs.agg(F.count("*"), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    least = max(2, math.ceil(total / rarest_share))

    def common(table: pa.Table) -> pa.Table:
        terms, numbers = _counts(*[np.frombuffer(b"".join(table.column(name).to_pylist()), kind)
                                   for name, kind in (("terms", np.uint32), ("numbers", np.int64))])
        return pa.table({"term": terms[numbers >= least].astype(np.int64), "n": numbers[numbers >= least]})

    counted = docs.select("text").mapInArrow(_count_terms(max(8, math.ceil(size / COUNTED_BYTES))),
                                             "bucket bigint,terms binary,numbers binary")
    found = counted.groupBy("bucket").applyInArrow(common, "term bigint,n bigint").toArrow()
    terms, numbers = (found.column(name).to_numpy() for name in ("term", "n"))
    order = np.lexsort((terms, numbers))
    parts = np.ceil(numbers[order] / shard_docs).astype(np.int64)
    return RareTerms(terms[order].astype(np.uint32), np.append(parts, max(1, math.ceil(total / shard_docs))))


def encode_documents(docs: DataFrame, tokenizer_path: str, rare: RareTerms | None = None) -> DataFrame:
    """``docs`` with ``ids`` and ``terms`` in place of ``text``, the last column.

    With ``rare``, the two rarest terms of each document and the number of parts of the first follow.
    """
    kept = docs.drop("text")
    schema = StructType([*kept.schema.fields, *[StructField(name, BinaryType()) for name in ("ids", "terms")],
                         StructField("doc_tokens", LongType())])
    if rare:
        schema = StructType([*schema.fields, *[StructField(name, LongType()) for name in ("rarest", "next", "parts")]])

    def run(batches):
        encoder = WordEncoder(tokenizer_path)
        known, ranks = encoder.numbers, np.zeros(0, np.int64)
        width = "<u2" if encoder.tokenizer.get_vocab_size() <= 1 << 16 else "<u4"
        for block in blocks(batches):
            ids, numbers = encoder.encode(texts_of(block))
            ids = [np.append(own, END_OF_DOCUMENT).astype(width) for own in ids]
            columns = [*block.columns[:-1], pa.array([own.tobytes() for own in ids], pa.binary()),
                       pa.array([encoder.checksums[own].tobytes() for own in numbers], pa.binary()),
                       pa.array(map(len, ids), pa.int64())]
            if rare:
                none = len(rare.hashes)
                if encoder.numbers is not known:  # the encoder has forgotten its words
                    known, ranks = encoder.numbers, ranks[:0]
                ranks = np.append(ranks, rare.ranks([*islice(known, len(ranks), None)]))
                rarest = np.full((len(numbers), 2), none)
                for k, own in enumerate(numbers):
                    own = ranks[own]
                    rarest[k, 0] = own.min(initial=none)
                    rarest[k, 1] = own[own > rarest[k, 0]].min(initial=none)
                columns += [pa.array(rarest[:, 0]), pa.array(rarest[:, 1]), pa.array(rare.parts[rarest[:, 0]])]
            yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return docs.mapInArrow(run, schema)


def deal_by_content(docs: DataFrame, tokenizer_path: str, shard_docs: int = SHARD_DOCS) -> DataFrame:
    """Encoded ``docs`` (``doc_id``, ``text``) in partitions and an order in which documents with the same rare terms meet.

    A document goes where its rarest term leads that others have too; among those, the next rarest decides. Terms
    that lead more than a shard of documents are split by a hash of the id.
    """
    encoded = encode_documents(docs, tokenizer_path, find_rare_terms(docs, shard_docs))
    part = F.pmod(F.xxhash64("doc_id", "doc_tokens"), "parts")
    return encoded.repartition(F.xxhash64("rarest", part)).sortWithinPartitions("rarest", part, "next", "doc_id")


def pack_documents(docs: DataFrame, tokenizer_path: str, window: int = WINDOW, shard_bytes: int = SHARD_BYTES,
                   shard_docs: int = SHARD_DOCS, order: tuple[str, str] | None = None) -> DataFrame:
    """One row per piece of a document: where it starts and lies, its length and the checksum of its ids.

    Null text counts as empty; every document ends with an extra id. Documents with the same rare terms
    are dealt to the same shards. ``order`` names two columns, a block and a place in it, that decide instead. A
    shard holds at most ``shard_docs`` documents and about ``shard_bytes`` of ids, however large the table is.
    Rows with the same id are copies, which are kept out of each other's sequences.
    """
    schema = pa.schema([(name, pa.int64()) for name in (
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")])

    def run(batches):
        sequence = TaskContext.get().partitionId() << 40
        for block in blocks(batches, "ids", shard_bytes, shard_docs):
            doc_ids, encoded, terms, lengths = (column.to_pylist() for column in block.columns)
            # Ids take two or four bytes, as the vocabulary needs.
            ids = [np.frombuffer(own, f"<u{len(own) // length}").astype("<u4") for own, length in zip(encoded, lengths)]
            index = LexicalIndex([np.frombuffer(own, np.uint32) for own in terms])
            rows = [(doc_ids[doc], start, length, zlib.crc32(ids[doc][start:start + length]), lengths[doc],
                     sequence + number, offset)
                    for doc, start, length, number, offset in pack(lengths, index, window, doc_ids)]
            sequence = max(row[5] for row in rows) + 1
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], schema=schema)

    doc_id, text = F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text")
    if order:
        places = [F.col(name).alias(key) for name, key in zip(order, ("block", "place"))]
        dealt = encode_documents(docs.select(doc_id, *places, text), tokenizer_path).repartition(
            "block").sortWithinPartitions("block", "place", "doc_id")
    else:
        dealt = deal_by_content(docs.select(doc_id, text), tokenizer_path, shard_docs)
    return dealt.select("doc_id", "ids", "terms", "doc_tokens").mapInArrow(
        run, ",".join(f"{field.name} bigint" for field in schema))


def pack_corpus(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack all documents into sequences of 4096 tokens."""
    return pack_documents(read_table(spark, sf_dir, "documents"), tokenizer_file("word_bpe_49k.json", tokenizer_dir))
