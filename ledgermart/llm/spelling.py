"""Spelling variants: words that differ by one letter, grouped under their most frequent form.

Every word is marked with a terminator and turned through all its rotations,
as in a permuterm index. Two words that differ at one place have rotations
that agree up to that place: rotated behind the differing letter, it comes
last, and all letters before it form a common prefix. Words with the same
prefix lie side by side once the rotations are sorted, and a scan of each
group sees all neighbours. A group holds one word per letter of the alphabet
at most, however large the vocabulary is.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgermart.llm.runs import ASCII_LETTERS, COUNTED_AT_ONCE, run_table, runs
from ledgermart.llm.textio import blocks, stored, texts_of

END = "$"

#: Letters of the words, as bytes of Latin-1: a to z and U+00C0 to U+00FF.
LATIN_LETTERS = run_table(ASCII_LETTERS, range(0xC0, 0x100))

LEAST_LETTERS = 7
LEAST_COUNT = 2

#: A near word is taken for the right form when it is at least so many times as frequent.
FORM_FACTOR = 10


def count_words(docs: DataFrame, least_letters: int = LEAST_LETTERS) -> DataFrame:
    """``word, n``: occurrences of every run of at least ``least_letters`` letters in the column ``text``.

    ``A-Z`` count in lower case, null text has no words.
    """
    schema = pa.schema([("word", pa.string()), ("n", pa.int64())])

    def emit(counts: Counter) -> pa.RecordBatch:
        kept = [(word.decode("latin-1"), n) for word, n in counts.items() if len(word) >= least_letters]
        return pa.RecordBatch.from_arrays([pa.array([w for w, _ in kept], pa.string()),
                                           pa.array([n for _, n in kept], pa.int64())], schema=schema)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for block in blocks(batches):
            for text in texts_of(block):
                for words in runs(text, LATIN_LETTERS, "latin-1"):
                    counts.update(words)
                    if len(counts) >= COUNTED_AT_ONCE:
                        yield emit(counts)
                        counts.clear()
        yield emit(counts)

    return (docs.select(F.col("text").cast("string")).mapInArrow(count, "word string, n bigint")
            .groupBy("word").agg(F.sum("n").alias("n")))


def rotations(words: DataFrame) -> DataFrame:
    """``lead, letter, first, n``: the rotations of each word, split into a common prefix and the letter behind it.

    ``letter`` is null where the prefix is a whole rotation: there a word with one more letter continues.
    ``first`` tells whether the letter differs from the one before it. Dropping any letter of a run of equal
    ones gives the same shorter word, and only the first of them may count.
    """
    word, at = F.col("word"), F.col("at")
    size = F.length(word)
    turned = words.select("word", "n", F.explode(F.sequence(F.lit(0), size)).alias("at"))
    before = F.substring(word, F.lit(1), at)
    whole = F.struct(F.concat(F.substring(word, at + 1, size), F.lit(END), before).alias("lead"),
                     F.lit(None).cast("string").alias("letter"), F.lit(False).alias("first"))
    letter = F.substring(word, at + 1, F.lit(1))
    split = F.struct(F.concat(F.substring(word, at + 2, size), F.lit(END), before).alias("lead"),
                     letter.alias("letter"),
                     ((at == 0) | (letter != F.substring(word, at, F.lit(1)))).alias("first"))
    both = turned.select("n", "at", size.alias("size"), F.explode(F.array(whole, split)).alias("turn"))
    return both.where((F.col("at") < F.col("size")) | F.col("turn.letter").isNull()).select(
        "turn.lead", "turn.letter", "turn.first", "n")


def _word(lead: Column, letter: Column) -> Column:
    """The word behind a rotation: what follows the terminator, the letter, what precedes the terminator."""
    return F.concat(F.substring_index(lead, END, -1), F.coalesce(letter, F.lit("")), F.substring_index(lead, END, 1))


def near_words(words: DataFrame) -> DataFrame:
    """``word, n, n_near, best`` for distinct words: how many others differ by one letter, and the most frequent.

    One letter may be inserted, deleted or replaced. ``best`` has the fields ``less`` (minus its count) and
    ``word``, and is null without near words; of equally frequent ones it is the first in code-point order.
    """
    letter, n = F.col("letter"), F.col("n")
    group = Window.partitionBy("lead")
    ordered = group.orderBy(letter.isNull(), n.desc(), letter).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing)
    member = F.struct("n", "letter")
    scanned = rotations(words).select(
        "lead", "letter", "first", "n",
        F.count("letter").over(ordered).alias("n_split"),
        F.count(F.when(F.col("first"), 1)).over(ordered).alias("n_first"),
        F.first(member).over(ordered).alias("one"),
        F.nth_value(member, 2).over(ordered).alias("two"),
        F.last(member).over(ordered).alias("end"),
        F.min(F.when(F.col("first"), F.struct((-n).alias("less"), "letter"))).over(ordered).alias("longer"))

    def candidate(who: Column, count: Column, fits: Column) -> Column:
        return F.when(fits, F.struct((-count).alias("less"), _word(F.col("lead"), who).alias("word")))

    other = F.when(F.col("one.letter") == letter, F.col("two")).otherwise(F.col("one"))
    has_shorter = F.col("first") & F.col("end.letter").isNull()
    is_whole = letter.isNull()
    near = F.when(is_whole, F.col("n_first")).otherwise(F.col("n_split") - 1 + has_shorter.cast("int"))
    best = F.when(is_whole, candidate(F.col("longer.letter"), -F.col("longer.less"), F.col("longer").isNotNull())
                  ).otherwise(F.least(
                      candidate(other["letter"], other["n"], other["letter"].isNotNull()),
                      candidate(F.lit(None).cast("string"), F.col("end.n"), has_shorter)))
    found = scanned.where((near > 0) | (is_whole & F.col("lead").endswith(END))).select(
        _word(F.col("lead"), letter).alias("word"), "n", near.alias("near"), best.alias("best"))
    return found.groupBy("word").agg(F.max("n").alias("n"), F.sum("near").alias("n_near"), F.min("best").alias("best"))


def follow_forms(forms: DataFrame) -> DataFrame:
    """``word, root``: the end of the chain of forms that starts at each word with a form (``word, form``).

    Each round doubles the length of chain that is covered. Forms grow in frequency, so chains are short.
    """
    roots = stored(forms.select("word", F.col("form").alias("root")))
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        after = stored(roots.join(ahead, "root", "left").select(
            "word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")))
        roots = after.select("word", "root")
        if after.where("moved").isEmpty():
            return roots


def group_variants(docs: DataFrame, least_letters: int = LEAST_LETTERS, least_count: int = LEAST_COUNT,
                   factor: int = FORM_FACTOR) -> DataFrame:
    """Every word of ``docs`` (column ``text``) with its near words and the form it is a variant of.

    Words have at least ``least_letters`` letters and ``least_count`` occurrences ``n``. ``form`` is the most
    frequent near word, if it has at least ``factor`` times the occurrences, ``form_n`` its number and ``root`` the
    form's last form, or the word itself. Words without near words have ``n_near`` 0. Repeated rows count each
    time; without documents there are no rows.
    """
    if factor <= 1:
        raise ValueError("a form must be more frequent than its variants")
    words = stored(count_words(docs, least_letters).where(F.col("n") >= least_count))
    named = F.when(-F.col("best.less") >= factor * F.col("n"), F.col("best"))
    near = stored(near_words(words).select("word", "n", "n_near", named.alias("best")).select(
        "word", F.col("best.word").alias("form"), "n", "n_near", (-F.col("best.less")).alias("form_n")))
    roots = follow_forms(near.where("form IS NOT NULL"))
    return near.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
