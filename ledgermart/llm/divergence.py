"""How far the sources of a language differ in their use of words.

A source's use of a term is its share of the source's words, in parts of a
billion and smoothed by two occurrences. Two shares ``p`` and ``q`` differ by
``(p - q)^2 / (p + q)``, rounded down. Comparing all sources over all terms
one by one repeats itself: most terms are rare, and thousands of them occur
equally often in both sources. So terms become indicator columns, one per
source and number of occurrences. The product of the transposed indicator
matrix with itself tells how many terms have one count here and another
there, for every pair of sources. Each entry is priced once. Matrices are
products of blocks of terms, exact in whole numbers, and blocks add up.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgermart.llm.runs import ASCII_LETTERS, BEYOND_ASCII, COUNTED_AT_ONCE, run_table, runs
from ledgermart.llm.textio import blocks, read_table, stored, texts_of

#: Terms are runs of ASCII letters and characters beyond ASCII.
TERMS = run_table(ASCII_LETTERS, BEYOND_ASCII)

LEAST_DOCUMENTS = 10
TOP_TERMS = 10

#: A share is a whole number of billionths.
SHARES = 1_000_000_000

#: Terms in a block, and sources in a block: a pair of blocks is one unit of work.
BLOCK_TERMS = 1 << 14
BLOCK_SOURCES = 64

#: Terms in one product, and indicator columns that it has at most (or one term).
PRODUCT_TERMS = 4096
PRODUCT_COLUMNS = 512


def share(count, total):
    """``1 + floor(SHARES * count / total)`` in 64-bit whole numbers, of columns or arrays with count <= total.

    Long division in three steps of a thousand stays exact up to 9 * 10^15 occurrences.
    """
    whole = (lambda a, b: F.call_function("div", a, b)) if isinstance(count, Column) else np.floor_divide
    quotient, rest = 0, count
    for _ in range(3):
        rest = rest * 1000
        digit = whole(rest, total)
        quotient = quotient * 1000 + digit
        rest = rest - digit * total
    return 1 + quotient


def count_terms(docs: DataFrame) -> DataFrame:
    """``lang, term, source, n, docs``: occurrences, and documents with the term, per language and source."""
    schema = pa.schema([("lang", pa.string()), ("source", pa.string()), ("term", pa.binary()),
                        ("n", pa.int64()), ("docs", pa.int64())])

    def emit(groups: dict) -> Iterator[pa.RecordBatch]:
        for (lang, source), (n, docs_with) in groups.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(n), pa.string()), pa.array([source] * len(n), pa.string()),
                 pa.array(list(n), pa.binary()), pa.array(list(n.values()), pa.int64()),
                 pa.array([docs_with[term] for term in n], pa.int64())], schema=schema)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups: dict = defaultdict(lambda: (Counter(), Counter()))
        held = 0
        for block in blocks(batches):
            for lang, source, text in zip(block.column(0).to_pylist(), block.column(1).to_pylist(), texts_of(block)):
                n, docs_with = groups[lang, source]
                before = len(n)
                own: set = set()
                for terms in runs(text, TERMS):
                    n.update(terms)
                    own.update(terms)
                docs_with.update(own)
                held += len(n) - before
                if held >= COUNTED_AT_ONCE:
                    yield from emit(groups)
                    groups.clear()
                    held = 0
        yield from emit(groups)

    rows = docs.select("lang", "source", "text").mapInArrow(
        count, "lang string, source string, term binary, n bigint, docs bigint")
    return (rows.repartition("lang", "term").groupBy("lang", "term", "source")
            .agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")))


def kept_terms(counts: DataFrame, least_documents: int = LEAST_DOCUMENTS) -> DataFrame:
    """``lang, term, total, uses``: terms in enough documents of a language; ``uses`` has the count per source."""
    return (counts.groupBy("lang", "term")
            .agg(F.sum("docs").alias("docs"), F.sum("n").alias("total"),
                 F.collect_list(F.struct("source", "n")).alias("uses"))
            .where(F.col("docs") >= least_documents)
            .select("lang", F.col("term").cast("string").alias("term"), "total", "uses"))


def group_totals(groups: DataFrame, terms: DataFrame) -> DataFrame:
    """``lang, source, size, lang_size, terms, place`` per group: the divisors of shares, and a number from 0.

    ``size`` and ``lang_size`` are occurrences of kept terms, smoothed by two for each term.
    """
    own = terms.select("lang", F.inline("uses")).groupBy("lang", "source").agg(F.sum("n").alias("n"))
    whole = terms.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("total").alias("total"))
    kept = F.coalesce("terms", F.lit(0))
    return groups.join(own, ["lang", "source"], "left").join(whole, "lang", "left").select(
        "lang", "source", (F.coalesce("n", F.lit(0)) + 2 * kept).alias("size"),
        (F.coalesce("total", F.lit(0)) + 2 * kept).alias("lang_size"), kept.alias("terms"),
        (F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1).alias("place"))


def joint_levels(one: np.ndarray, two: np.ndarray) -> Iterator[tuple]:
    """Joint tables of the counts of all sources in ``one`` with all in ``two`` (terms by sources).

    Each item is one product: the source and count of every indicator column on both sides, and the number of
    terms for each pair of columns. Terms are taken by rising counts, so that rare ones share their columns.
    """
    most = np.maximum(one.max(1, initial=0), two.max(1, initial=0))
    order = np.argsort(most, kind="stable")
    few = max(1, PRODUCT_COLUMNS // max(one.shape[1], two.shape[1]))
    rare = int(np.searchsorted(most[order], few))
    cuts = [*range(0, rare, PRODUCT_TERMS), *range(rare, len(order), few), len(order)]
    for start, stop in zip(cuts, cuts[1:]):
        sides = []
        for counts in (one, two):
            part = counts[order[start:stop]]
            columns, column = np.unique(part + (np.arange(part.shape[1]) * (int(part.max()) + 1)), return_inverse=True)
            levels = np.zeros((len(part), len(columns)), np.float32)
            levels[np.arange(len(part))[:, None], column.reshape(part.shape)] = 1
            sides.append((*np.divmod(columns, int(part.max()) + 1), levels))
        (source, count, left), (other, other_count, right) = sides
        yield source, count, other, other_count, (left.T @ right).astype(np.int64)


def price_block(one: np.ndarray, two: np.ndarray, one_size: np.ndarray, two_size: np.ndarray) -> np.ndarray:
    """Sum of differences over the terms (rows) for each source in ``one`` with each in ``two``."""
    sums = np.zeros((len(one_size), len(two_size)), np.int64)
    for source, count, other, other_count, terms in joint_levels(one, two):
        a, b = np.nonzero(terms)
        p = share(count + 2, one_size[source])[a]
        q = share(other_count + 2, two_size[other])[b]
        np.add.at(sums, (source[a], other[b]), (p - q) ** 2 // (p + q) * terms[a, b])
    return sums


def _price(rows: pa.Table, sources: pa.Table) -> pa.Table:
    """One block of terms for a pair of source blocks."""
    places = sources.column("place").to_numpy()
    order = np.argsort(places)
    names, sizes = sources.column("source").take(pa.array(order)), sources.column("size").to_numpy()[order]
    sides = sources.column("side").to_numpy()[order]
    lists = rows.column("uses").combine_chunks()
    per_row = lists.value_lengths().to_numpy(zero_copy_only=False)
    uses = lists.flatten()
    counts = np.zeros((rows.num_rows, len(order)), np.int64)
    at = np.searchsorted(places[order], uses.field("place").to_numpy(zero_copy_only=False))
    counts[np.repeat(np.arange(rows.num_rows), per_row), at] = uses.field("n").to_numpy(zero_copy_only=False)
    first, second = np.flatnonzero(sides == 0), np.flatnonzero(sides == sides.max(initial=0))
    sums = price_block(counts[:, first], counts[:, second], sizes[first], sizes[second])
    a, b = (grid.ravel() for grid in np.meshgrid(first, second, indexing="ij"))
    lang = sources.column("lang")[0].as_py()
    return pa.table({"lang": pa.array([lang] * len(a), pa.string()), "source": names.take(pa.array(a)),
                     "other": names.take(pa.array(b)), "value": sums.ravel()})


def compare_sources(terms: DataFrame, totals: DataFrame) -> DataFrame:
    """``lang, source, other, value`` for all pairs of different sources of a language, both ways round.

    A unit of work is a block of terms for two blocks of sources, so neither a large vocabulary nor many sources
    meet in one task.
    """
    unit = ["lang", "one", "two", "part"]
    blocks_of = F.floor(F.col("place") / BLOCK_SOURCES).cast("int")
    last = totals.groupBy("lang").agg(F.max(blocks_of).alias("last"), F.max("terms").alias("terms"))
    pairs = last.select("lang", F.ceil(F.col("terms") / BLOCK_TERMS).cast("int").alias("parts"), "last",
                        F.explode(F.sequence(F.lit(0), "last")).alias("one")).select(
        "lang", F.greatest("parts", F.lit(1)).alias("parts"), "one",
        F.explode(F.sequence("one", "last")).alias("two"))
    sides = pairs.select("*", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
    sources = totals.select("lang", "source", "size", "place", blocks_of.alias("block"))
    sources = sides.join(sources, "lang").where("block IN (one, two)").select(
        *unit, "source", "size", "place", (F.col("block") != F.col("one")).cast("int").alias("side"))
    placed = terms.select("lang", "term", F.explode_outer("uses").alias("use")).select(
        "lang", "term", "use.source", "use.n").join(totals.select("lang", "source", "place"), ["lang", "source"])
    rows = (placed.groupBy("lang", "term").agg(F.collect_list(F.struct("place", "n")).alias("uses"))
            .join(pairs.toDF(*pairs.columns), "lang")
            .select("lang", "one", "two", F.pmod(F.xxhash64("term"), "parts").cast("int").alias("part"),
                    F.filter("uses", lambda use: F.floor(use["place"] / BLOCK_SOURCES).isin(F.col("one"), F.col("two"))
                             ).alias("uses")))
    priced = rows.groupBy(*unit).cogroup(sources.groupBy(*unit)).applyInArrow(
        _price, "lang string, source string, other string, value bigint")
    sums = stored(priced.groupBy("lang", "source", "other").agg(F.sum("value").alias("value")).where("source != other"))
    turned = sums.select("lang", F.col("other").alias("source"), F.col("source").alias("other"), "value")
    return sums.unionByName(turned).distinct()


def typical_terms(terms: DataFrame, totals: DataFrame) -> DataFrame:
    """``lang, source, term, value``: terms that a source uses more than its language does."""
    uses = terms.select("lang", "term", "total", F.inline("uses"))
    p, q = share(F.col("n") + 2, F.col("size")), share(F.col("total") + 2, F.col("lang_size"))
    shares = uses.join(totals, ["lang", "source"]).select("lang", "source", "term", p.alias("p"), q.alias("q"))
    return shares.where("p > q").select("lang", "source", "term", F.expr("(p - q) * (p - q) div (p + q)").alias("value"))


def audit_sources(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS, top: int = TOP_TERMS) -> DataFrame:
    """How each source of a language differs from the others, and by which terms it differs from the language.

    ``docs`` has ``text``, ``lang`` and ``source``; nulls count as empty. Per ``lang`` and ``source``, ``part`` is
    ``pair`` for every other source ``item`` of the language with the difference ``value``, or ``term`` for the
    ``top`` terms that it uses more than the language. ``rank`` goes by falling value, then by ``item``. Only terms
    in at least ``least_documents`` documents of the language count. A language without such terms has pairs of
    value 0. Repeated rows count each time; without documents there are no rows.
    """
    docs = docs.select(*[F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
                         for name in ("lang", "source", "text")])
    terms = stored(kept_terms(count_terms(docs), least_documents))
    totals = stored(group_totals(docs.select("lang", "source").distinct(), terms))
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    pairs = compare_sources(terms, totals).withColumnRenamed("other", "item")
    named = typical_terms(terms, totals).withColumnRenamed("term", "item")
    found = pairs.select("*", F.lit("pair").alias("part"), rank.alias("rank")).unionByName(
        named.select("*", F.lit("term").alias("part"), rank.alias("rank")).where(F.col("rank") <= top))
    return found.select("lang", "source", "part", "item", "value", "rank")


def audit_corpus(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Differences between the sources of all documents."""
    return audit_sources(read_table(spark, sf_dir, "documents"))
