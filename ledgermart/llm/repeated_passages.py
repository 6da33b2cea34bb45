"""Removal of passages that an earlier document holds already, exact to the byte.

A passage counts from ``LENGTH`` bytes on. Every string of that length is known
by an anchor inside it: the smallest hash among its short substrings, which
depends on the string alone. Neighbouring strings mostly have the same anchor,
and the bytes that they cover form the anchor's segment. Documents that share a
string share its anchor, so segments meet in buckets by anchor, in three steps:

1. Segments are compared by digest. All but the first of equal ones are copies
   as a whole, which settles the inside of passages.
2. Where one anchor has different segments, as at the ends of passages, those
   may share a string that also share the bytes on one side of the anchor: half
   of a string's other bytes at least lie on one side. The bytes of the first
   document of each travel. Bounded shards sort all their suffixes, binary
   search merges the shards, and every string learns the first document that
   holds it.
3. An anchor with very many different segments would fill one bucket, so its
   segments travel by document instead. Each bucket then names one document per
   string, and these few meet again by string.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgermart.llm.textio import blocks, read_table, stored
from ledgermart.llm.words import mixed, prefix_powers
from ledgermart.operators.ranking import number_rows

LENGTH = 50
ANCHOR = 16
BEFORE = LENGTH - ANCHOR
AROUND = BEFORE + LENGTH
SIDE = BEFORE // 2
BUCKET_BYTES = 4 << 20

#: Hashes and their minima take about a hundred times the room of the text.
BLOCK_BYTES = 1 << 20
PACKED_BYTES = BLOCK_BYTES // 3
SHARD_SEGMENTS = 20_000

#: Anchors with more different segments than this are spread over all buckets.
COMMON = 2000

_BYTE_VALUES = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))


@dataclass
class Anchors:
    """Anchors in order: their text, place and hash, the first and last start of their strings, the segment's digest.

    ``left`` and ``right`` are hashes of the anchor with ``SIDE`` more bytes on that side. Strings that are equal
    have one of them in common. Where no string of a segment holds these bytes, the digest stands for them.
    """

    text: np.ndarray
    place: np.ndarray
    hash: np.ndarray
    first: np.ndarray
    last: np.ndarray
    digest: np.ndarray
    left: np.ndarray
    right: np.ndarray


def anchors(texts: list[bytes]) -> Anchors:
    """The anchors of all strings of ``LENGTH`` bytes in the texts."""
    sizes = np.array([len(text) for text in texts], np.int64)
    ends = np.cumsum(sizes)
    data = b"".join(texts) + bytes(2 * LENGTH)
    n = len(data) - 2 * LENGTH
    starts = np.flatnonzero(np.arange(n) + LENGTH <= np.repeat(ends, sizes))
    if not len(starts):
        return Anchors(*(np.zeros(0, kind) for kind in ("i8", "i8", "u8", "i8", "i8", "u8", "u4", "u4")))
    words = np.ndarray(n + LENGTH, "<u8", data, strides=(1,))
    hashes = mixed(mixed(words[:-8]) * np.uint64(3) + words[8:])
    least = (hashes & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(hashes), dtype=np.uint64)
    width = 1
    while 2 * width <= BEFORE + 1:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    rest = BEFORE + 1 - width
    least = np.minimum(least[:-rest], least[rest:]) if rest else least
    found = (least[starts] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    change = np.flatnonzero(np.diff(found, prepend=-1))
    place, first, last = found[change], starts[change], starts[np.append(change[1:], len(starts)) - 1]
    up, down = prefix_powers(n + 1)
    totals = np.zeros(n + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[np.frombuffer(data, np.uint8, n)] * up[:-1], out=totals[1:])
    digest = mixed((totals[last + LENGTH] - totals[first]) * down[first] + (last - first).astype(np.uint64))
    sides = []
    for start, held in ((place - SIDE, first <= place - SIDE), (place, last >= place - SIDE)):
        start = np.where(held, start, 0)
        end = np.where(held, start + ANCHOR + SIDE, 0)
        sides.append(np.where(held, mixed((totals[end] - totals[start]) * down[start]), digest).astype("<u4"))
    text = np.searchsorted(ends, place, "right")
    offset = (ends - sizes)[text]
    return Anchors(text, place - offset, hashes[place], first - offset, last - offset, digest, *sides)


def _bucket(hashes: np.ndarray, buckets: int) -> np.ndarray:
    return (mixed(hashes >> np.uint64(32)) % np.uint64(buckets)).astype(np.int64)


def _parts(keys: np.ndarray) -> Iterable[tuple[int, np.ndarray]]:
    """Each value of ``keys`` with the places where it stands, in order."""
    order = np.argsort(keys, kind="stable")
    change = np.flatnonzero(np.diff(keys[order], prepend=-1))
    for start, stop in zip(change, np.append(change[1:], len(order))):
        yield int(keys[order[start]]), order[start:stop]


def _texts(block: pa.RecordBatch) -> list[bytes]:
    return block.column(1).fill_null("").cast(pa.binary()).to_pylist()


def _pack(batches):
    """Compress the texts for the joins that ship them."""
    pack = zstandard.ZstdCompressor(3).compress
    for batch in batches:
        texts = pa.array(map(pack, _texts(batch)), pa.binary())
        yield pa.RecordBatch.from_arrays([batch.column(0), texts, *batch.columns[2:]],
                                         names=[batch.schema[0].name, "packed", *batch.schema.names[2:]])


def _unpacked(block: pa.RecordBatch) -> list[bytes]:
    unpack = zstandard.ZstdDecompressor().decompress
    return [unpack(text) for text in block.column(1).to_pylist()]


def _table(schema: pa.Schema, rows: list[tuple]) -> pa.Table:
    return pa.table([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema) if rows \
        else schema.empty_table()


_ANCHORS = pa.schema([("bucket", pa.int64()), ("docs", pa.binary()), ("hashes", pa.binary()), ("digests", pa.binary()),
                     ("sides", pa.binary())])
_KNOWN = pa.schema([("doc_id", pa.int64()), ("copied", pa.binary()), ("open", pa.binary()), ("common", pa.binary())])
_SPANS = pa.schema([("doc_id", pa.int64()), ("spans", pa.binary())])
_SEGMENTS = pa.schema([*_SPANS, ("bucket", pa.int64()), ("docs", pa.binary()), ("places", pa.binary()), ("bytes", pa.binary())])
_FOUND = pa.schema([*_SPANS, ("bucket", pa.int64()), ("docs", pa.binary()), ("starts", pa.binary()), ("strings", pa.binary())])


def _planes(numbers: np.ndarray) -> bytes:
    """The numbers' first bytes, then their second ones and so on: like bytes side by side shrink when shuffled."""
    return numbers.view(np.uint8).reshape(-1, numbers.itemsize).T.tobytes()


def _unplaned(column: pa.ChunkedArray, kind: str) -> np.ndarray:
    """All numbers of a column written by :func:`_planes`."""
    size = np.dtype(kind).itemsize
    parts = [np.frombuffer(x, np.uint8).reshape(size, -1) for x in column.to_pylist()]
    return np.ascontiguousarray(np.concatenate(parts, axis=1).T).view(kind).ravel() if parts else np.zeros(0, kind)


def _ddl(schema: pa.Schema) -> str:
    return ",".join(f"`{f.name}` {'bigint' if f.type == pa.int64() else 'binary'}" for f in schema)


def _list_anchors(buckets: int):
    def run(batches):
        for block in blocks(batches, max_bytes=BLOCK_BYTES):
            ids = block.column(0).to_numpy(zero_copy_only=False)
            found = anchors(_texts(block))
            sides = np.stack([found.left, found.right], axis=1)
            rows = [(bucket, _planes(ids[found.text[k]]), found.hash[k].astype("<u4").tobytes(), found.digest[k].tobytes(),
                     sides[k].tobytes())
                    for bucket, k in _parts(_bucket(found.hash, buckets))]
            yield from _table(_ANCHORS, rows).to_batches()

    return run


def _by_document(docs: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> list[tuple[int, bytes]]:
    """Each document with its stretches (start, end, start, ...), joined where they touch."""
    order = np.lexsort((starts, docs))
    docs, starts, ends = docs[order], starts[order], ends[order]
    change = np.flatnonzero(np.diff(docs, prepend=docs[:1] - 1))
    rows = []
    for a, b in zip(change, np.append(change[1:], len(docs))):
        reach = np.maximum.accumulate(ends[a:b])
        gap = np.flatnonzero(starts[a + 1:b] > reach[:-1]) + 1
        spans = np.stack([starts[a:b][np.append(0, gap)], reach[np.append(gap, b - a) - 1]], axis=1)
        rows.append((int(docs[a]), spans.astype("<u4").tobytes()))
    return rows


def _shared(keys: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """Whether documents with different ids have the same key, for each row."""
    order = np.lexsort((docs, keys))
    starts = np.flatnonzero(np.append(True, np.diff(keys[order]) != 0)[:len(order)])
    sizes = np.diff(np.append(starts, len(order)))
    several = np.empty(len(order), bool)
    several[order] = np.repeat(docs[order[starts]] < docs[order[starts + sizes - 1]], sizes)
    return several


def _known_segments(table: pa.Table, common: int, row_bits: int = 0) -> pa.Table:
    """What a bucket's anchors tell each document: its copied segments, and those to compare byte by byte."""
    docs = _unplaned(table.column("docs"), "<i8")
    hashes = np.frombuffer(b"".join(table.column("hashes").to_pylist()), "<u4")
    digests = np.frombuffer(b"".join(table.column("digests").to_pylist()), "<u8")
    sides = np.frombuffer(b"".join(table.column("sides").to_pylist()), "<u4").reshape(-1, 2)
    order = np.lexsort((docs, digests, hashes))
    docs, hashes, digests, sides = docs[order], hashes[order], digests[order], sides[order]
    new_anchor = np.diff(hashes.astype(np.int64), prepend=-1) != 0
    new = new_anchor | np.append(True, digests[1:] != digests[:-1])[:len(docs)]
    owners = docs >> row_bits
    copied = owners > owners[new][np.cumsum(new) - 1]
    one = np.flatnonzero(~copied & (new | (np.diff(docs, prepend=docs[:1]) != 0)))
    anchor = np.cumsum(new_anchor)[one] - 1
    several = np.zeros(len(one), bool)
    for side in sides[one].T:
        several |= _shared((anchor.astype(np.uint64) << np.uint64(32)) | side, owners[one])
    often = np.bincount(anchor[several], minlength=len(one))[anchor] > common
    kind = np.where(copied, 0, -1)
    kind[one[several]] = 1 + often[several]
    keep = np.flatnonzero(kind >= 0)
    keep = keep[np.argsort(docs[keep], kind="stable")]
    change = np.flatnonzero(np.diff(docs[keep], prepend=docs[keep][:1] - 1))
    return _table(_KNOWN, [(int(docs[part[0]]), *[digests[part[kind[part] == k]].tobytes() for k in range(3)])
                           for part in np.split(keep, change[1:]) if len(part)])


def _keyed(owner: np.ndarray, digests: np.ndarray) -> np.ndarray:
    """Digests told apart by the text they belong to."""
    return mixed(digests + mixed(owner.astype(np.uint64) + np.uint64(1)))


def _listed(lists: list[list[bytes]]) -> np.ndarray:
    """The digests in each text's lists, told apart by text."""
    digests = [np.frombuffer(b"".join(x or ()), "<u8") for x in lists]
    return _keyed(np.repeat(np.arange(len(digests)), [len(x) for x in digests]), np.concatenate(digests))


def _list_segments(buckets: int):
    """Stretches of copied segments by document, and the bytes of open ones by bucket; zeros fill them up."""
    def run(batches):
        for block in blocks(batches, "packed", PACKED_BYTES):
            ids, texts = block.column(0).to_numpy(zero_copy_only=False), _unpacked(block)
            found = anchors(texts)
            own = _keyed(found.text, found.digest)
            copied, single, common = (np.isin(own, _listed(block.column(k).to_pylist())) for k in (2, 3, 4))
            rows = [(*row, *[None] * 4) for row in _by_document(
                ids[found.text[copied]], found.first[copied], found.last[copied] + LENGTH)]
            keep = np.flatnonzero(single | common)
            text, place, common = found.text[keep], found.place[keep], common[keep]
            data = np.frombuffer(bytes(AROUND) + b"".join(texts) + bytes(AROUND), np.uint8)
            sizes = np.array([len(x) for x in texts])
            before, after = place - found.first[keep], found.last[keep] + LENGTH - place
            at = np.arange(-BEFORE, LENGTH)
            inside = (at >= -before[:, None]) & (at < after[:, None])
            offset = AROUND + np.cumsum(sizes) - sizes
            segments = np.where(inside, data[(offset[text] + place)[:, None] + at], 0).astype(np.uint8)
            places = np.stack([place, before, after, common], axis=1).astype("<u4")
            spread = mixed(ids[text].astype(np.uint64)) % np.uint64(buckets)
            rows += [(None, None, bucket, _planes(ids[text[k]]), _planes(places[k].ravel()), segments[k].tobytes())
                     for bucket, k in _parts(np.where(common, spread.astype(np.int64), _bucket(found.hash[keep], buckets)))]
            yield from _table(_SEGMENTS, rows).to_batches()

    return run


def string_ranks(around: np.ndarray, before: np.ndarray, after: np.ndarray) -> np.ndarray:
    """Ranks among all strings of ``LENGTH`` bytes in the rows; they start in the first ``BEFORE + 1`` columns.

    A row's strings lie between ``before`` bytes ahead of column ``BEFORE`` and ``after`` bytes from there. Ranks
    at other columns mean nothing.

    This is the suffix sorting of Larsson and Sadakane, ended at ``LENGTH`` bytes: suffixes are ranked by their
    first eight bytes, and each round doubles that by the rank of the suffix that follows. Suffixes that already
    differ from all others keep their rank, and only the groups of equal ones are sorted on.
    """
    width = around.shape[1]
    column = np.tile(np.arange(width), len(around))
    ends = np.repeat(BEFORE + after, width)
    places = np.flatnonzero((column >= np.repeat(BEFORE - before, width)) & (column + 8 <= ends))
    flat = np.append(around.ravel(), np.zeros(8, np.uint8))
    leads = np.unique(np.ndarray(around.size, ">u8", flat, strides=(1,))[places].astype(np.uint64), return_inverse=True)[1]
    sizes = np.bincount(leads, minlength=1)
    ranks = np.zeros(around.size, np.int64)
    ranks[places] = (np.cumsum(sizes) - sizes)[leads]
    for length, step in ((16, 8), (32, 16), (LENGTH, LENGTH - 32)):
        places = places[column[places] + length <= ends[places]]
        places = places[np.bincount(ranks[places], minlength=1)[ranks[places]] > 1]
        keys = (ranks[places] << 32) | ranks[places + step]
        order = np.argsort(keys)
        places, keys = places[order], keys[order]
        at = np.arange(len(keys))
        part = np.maximum.accumulate(np.where(np.diff(keys, prepend=-1) != 0, at, 0))
        group = np.maximum.accumulate(np.where(np.diff(keys >> 32, prepend=-1) != 0, at, 0))
        refined = (keys >> 32) + part - group
        ranks[places] = refined
    ranks = ranks.reshape(around.shape)[:, :BEFORE + 1]
    used = np.zeros(ranks.max(initial=0) + 1, bool)
    used[ranks] = True
    return (np.cumsum(used) - 1)[ranks]


def first_documents(around: np.ndarray, before: np.ndarray, after: np.ndarray, docs: np.ndarray,
                    shard: int = SHARD_SEGMENTS) -> np.ndarray:
    """For each row and start column, the smallest document whose row holds the same string."""
    never = np.iinfo(np.int64).max
    first = np.full((len(around), BEFORE + 1), never)
    merged: list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]] = []
    columns = np.arange(BEFORE + 1)
    for start in range(0, len(around), shard):
        rows = slice(start, start + shard)
        ranks = string_ranks(around[rows], before[rows], after[rows])
        row, column = np.nonzero((columns >= BEFORE - before[rows, None]) & (columns - BEFORE + LENGTH <= after[rows, None]))
        ranks, row = ranks[row, column], row + start
        used = np.bincount(ranks) > 0  # other columns have ranks too, which mean nothing
        ranks = (np.cumsum(used) - 1)[ranks]
        least, sample = np.full(np.count_nonzero(used), never), np.zeros(np.count_nonzero(used), np.int64)
        np.minimum.at(least, ranks, docs[row])
        sample[ranks] = np.arange(len(ranks))
        place = row * (BEFORE + 1) + column
        strings = around[row[sample][:, None], column[sample][:, None] + np.arange(LENGTH)] if len(around) > shard \
            else np.zeros((0, LENGTH), np.uint8)
        merged.append((np.ascontiguousarray(strings).view(f"S{LENGTH}").ravel(), least, ranks, place))
    for k, (strings, least, ranks, place) in enumerate(merged):
        known = least.copy()
        for j, (others, their, _, _) in enumerate(merged):
            if j != k and len(others):
                at = np.minimum(np.searchsorted(others, strings), len(others) - 1)
                known = np.where(others[at] == strings, np.minimum(known, their[at]), known)
        first.ravel()[place] = known[ranks]
    return first


def string_digests(strings: np.ndarray) -> np.ndarray:
    """Two independent hashes of 64 bits for each row of bytes."""
    words = np.pad(strings, ((0, 0), (0, -strings.shape[1] % 8))).view("<u8")
    digests = np.empty((len(strings), 2), "<u8")
    for lane, factor in enumerate((3, 5)):
        value = np.full(len(strings), factor, np.uint64)
        for word in words.T:
            value = mixed(value * np.uint64(factor) + mixed(word + np.uint64(lane)))
        digests[:, lane] = value
    return digests


def _repeated_starts(buckets: int, row_bits: int = 0):
    """Where in each document strings stand that a document with a smaller id in the bucket holds too.

    Strings of common anchors may stand in other buckets as well. Those of the first document here are
    listed with their digests, by a bucket that depends on the string.
    """
    def run(table: pa.Table) -> pa.Table:
        docs = _unplaned(table.column("docs"), "<i8")
        places = _unplaned(table.column("places"), "<u4").reshape(-1, 4).astype(np.int64)
        around = np.frombuffer(b"".join(table.column("bytes").to_pylist()), np.uint8).reshape(-1, AROUND)
        first = first_documents(around, places[:, 1], places[:, 2], docs)
        first, owners = first >> row_bits, docs >> row_bits
        row, column = np.nonzero(first < owners[:, None])
        start = places[row, 0] - BEFORE + column
        rows = [(*found, *[None] * 4) for found in _by_document(docs[row], start, start + LENGTH)]
        common = np.flatnonzero(places[:, 3])
        row, column = np.nonzero(first[common] == owners[common, None])
        row = common[row]
        start = (places[row, 0] - BEFORE + column).astype("<u4")
        digests = string_digests(around[row[:, None], column[:, None] + np.arange(LENGTH)])
        rows += [(None, None, bucket, _planes(docs[row[k]]), start[k].tobytes(), digests[k].tobytes())
                 for bucket, k in _parts((digests[:, 0] % np.uint64(buckets)).astype(np.int64))]
        return _table(_FOUND, rows)

    return run


def _repeated_elsewhere(table: pa.Table, row_bits: int = 0) -> pa.Table:
    """Of the listed strings of one bucket, those that a document with a smaller id holds too."""
    docs = _unplaned(table.column("docs"), "<i8")
    starts = np.frombuffer(b"".join(table.column("starts").to_pylist()), "<u4").astype(np.int64)
    digests = np.frombuffer(b"".join(table.column("strings").to_pylist()), "<u8").reshape(-1, 2)
    order = np.lexsort((docs, *digests.T))
    new = np.append(True, (digests[order[1:]] != digests[order[:-1]]).any(1))[:len(order)]
    owners = docs[order] >> row_bits
    later = order[owners > owners[new][np.cumsum(new) - 1]]
    return _table(_SPANS, _by_document(docs[later], starts[later], starts[later] + LENGTH))


def without_spans(text: bytes, spans: np.ndarray) -> tuple[bytes, int]:
    """The text without the stretches in ``spans`` (start, end), and the number of runs removed."""
    change = np.zeros(len(text) + 1, np.int64)
    np.add.at(change, spans[:, 0], 1)
    np.add.at(change, spans[:, 1], -1)
    gone = np.cumsum(change)[:-1] > 0
    return np.frombuffer(text, np.uint8)[~gone].tobytes(), int(np.count_nonzero(np.diff(gone, prepend=False) & gone))


_RESULT = pa.schema([("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()),
                     ("n_spans", pa.int64()), ("kept_sha256", pa.string())])


def _remove(batches):
    for block in blocks(batches, "packed", PACKED_BYTES):
        rows = []
        for doc, text, copy, found in zip(block.column(0).to_pylist(), _unpacked(block), block.column(2).to_pylist(),
                                          block.column(3).to_pylist()):
            kept, spans = text, 0
            if copy and len(text) >= LENGTH:
                kept, spans = b"", 1
            elif found:
                kept, spans = without_spans(text, np.frombuffer(b"".join(found), "<u4").reshape(-1, 2).astype(np.int64))
            rows.append((doc, len(text), len(text) - len(kept), spans, hashlib.sha256(kept).hexdigest()))
        yield from _table(_RESULT, rows).to_batches()


def remove_repeated_passages(docs: DataFrame, bucket_bytes: int = BUCKET_BYTES, common: int = COMMON) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept_sha256`` per row of ``docs`` (``doc_id``, ``text``).

    Every byte goes that lies in a string of 50 bytes which also starts in a document with a smaller id. Strings
    are judged on the texts as given. Null text counts as empty, and rows without an id keep their text. Rows that
    share an id take nothing from each other, since none has a smaller one. Whole copies are set aside first, so they
    add nothing to the search. Anchors with more than ``common`` different segments are spread over all buckets, which
    changes no result.
    """
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    known = texts.where("doc_id is not null")
    most = known.groupBy("doc_id").count().agg(F.max("count")).first()[0] or 1
    if most == 1:
        return _remove_repeated(texts, bucket_bytes, common)
    row_bits = most.bit_length()
    ranks = number_rows(known.select("doc_id").distinct(), ["doc_id"], "rank", id_type="bigint")
    row = F.row_number().over(Window.partitionBy("doc_id").orderBy(F.md5(F.col("text").cast("binary"))))
    placed = stored(known.withColumn("row", row).join(ranks, "doc_id").select(
        (F.shiftleft("rank", row_bits) + F.col("row")).alias("place"), "doc_id", "text"))
    rows = placed.select(F.col("place").alias("doc_id"), "text").unionByName(texts.where("doc_id is null"))
    found = _remove_repeated(rows, bucket_bytes, common, row_bits).withColumnRenamed("doc_id", "place")
    return found.join(placed.select("place", "doc_id"), "place", "left").select("doc_id", *_RESULT.names[1:])


def _remove_repeated(texts: DataFrame, bucket_bytes: int, common: int, row_bits: int = 0) -> DataFrame:
    """The result for texts whose ids differ. The last ``row_bits`` bits only tell rows of one document apart."""
    total = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(8, math.ceil(total / bucket_bytes))
    ids = texts.where("doc_id is not null").select("doc_id", F.md5(F.col("text").cast("binary")).alias("digest"))
    firsts = ids.groupBy("digest").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("n")).where("n > 1")
    copies = ids.join(firsts, "digest").where(
        F.shiftright("doc_id", row_bits) > F.shiftright("first_id", row_bits)).select("doc_id", F.lit(True).alias("copy"))
    copies = stored(copies)
    packed = texts.mapInArrow(_pack, "doc_id bigint,packed binary")
    listed = texts.where("doc_id is not null").join(copies, "doc_id", "left_anti").mapInArrow(
        _list_anchors(buckets), _ddl(_ANCHORS))
    known = listed.groupBy("bucket").applyInArrow(lambda table: _known_segments(table, common, row_bits), _ddl(_KNOWN))
    lists = known.groupBy("doc_id").agg(*[F.collect_list(name).alias(name) for name in _KNOWN.names[1:]])
    buckets *= 2
    segments = stored(packed.where("doc_id is not null").join(lists, "doc_id").select(
        "doc_id", "packed", *_KNOWN.names[1:]).mapInArrow(_list_segments(buckets), _ddl(_SEGMENTS)))
    found = stored(segments.where("bucket is not null").groupBy("bucket").applyInArrow(
        _repeated_starts(buckets, row_bits), _ddl(_FOUND)))
    elsewhere = found.where("bucket is not null").groupBy("bucket").applyInArrow(
        lambda table: _repeated_elsewhere(table, row_bits), _ddl(_SPANS))
    spans = elsewhere
    for part in (segments, found):
        spans = spans.unionByName(part.where("bucket is null").select("doc_id", "spans"))
    removed = spans.groupBy("doc_id").agg(F.collect_list("spans").alias("spans"))
    return packed.join(copies, "doc_id", "left").join(removed, "doc_id", "left").select(
        "doc_id", "packed", "copy", "spans").mapInArrow(
        _remove, "doc_id bigint,n_bytes bigint,n_removed bigint,n_spans bigint,kept_sha256 string")


def deduplicate_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What remains of every document without passages that earlier documents hold."""
    return remove_repeated_passages(read_table(spark, sf_dir, "documents"))
