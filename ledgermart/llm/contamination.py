"""Benchmark text in documents, found by a suffix automaton of the benchmark's items.

The automaton accepts every sequence of words that some item contains. A
document's words run through it one after another, and its state gives the
longest sequence up to the current word that an item has too. Where that
reaches the length of a window, the words of the window are marked.

Large benchmarks become several automata of bounded size. Documents pass
through them in turn and keep what earlier ones marked.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermart.llm.runs import ASCII_DIGITS, ASCII_LETTERS, BEYOND_ASCII, run_table, runs
from ledgermart.llm.textio import blocks, read_table, stored

#: Words are runs of ASCII letters and digits and of characters beyond ASCII.
WORDS = run_table(ASCII_LETTERS, ASCII_DIGITS, BEYOND_ASCII)
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")

WINDOW = 10

#: Words of items in one automaton, which takes about 200 bytes a word.
AUTOMATON_WORDS = 200_000


@dataclass
class ItemAutomaton:
    """States of a suffix automaton: the moves by word, the longest sequence, and the state of its next shorter class.

    ``ends`` lists, per state, the windows that end there: their length and their items. ``least`` is the length
    of the shortest of them.
    """

    window: int
    moves: list[dict[bytes, int]] = field(default_factory=lambda: [{}])
    longest: list[int] = field(default_factory=lambda: [0])
    shorter: list[int] = field(default_factory=lambda: [-1])
    ends: list[tuple] = field(default_factory=list)
    least: list[int] = field(default_factory=list)

    def _state(self, moves: dict[bytes, int], longest: int, shorter: int) -> int:
        self.moves.append(moves)
        self.longest.append(longest)
        self.shorter.append(shorter)
        return len(self.moves) - 1

    def _split(self, state: int, word: bytes) -> int:
        """The state behind ``word`` whose longest sequence is one longer than that of ``state``."""
        target = self.moves[state][word]
        size = self.longest[state] + 1
        if self.longest[target] == size:
            return target
        part = self._state(dict(self.moves[target]), size, self.shorter[target])
        self.shorter[target] = part
        while state >= 0 and self.moves[state].get(word) == target:
            self.moves[state][word] = part
            state = self.shorter[state]
        return part

    def _extend(self, last: int, word: bytes) -> int:
        if word in self.moves[last]:
            return self._split(last, word)
        new = self._state({}, self.longest[last] + 1, 0)
        while last >= 0 and word not in self.moves[last]:
            self.moves[last][word] = new
            last = self.shorter[last]
        if last >= 0:
            self.shorter[new] = self._split(last, word)
        return new

    @classmethod
    def of(cls, items: Iterable[tuple[object, list[bytes]]], window: int = WINDOW) -> ItemAutomaton:
        """The automaton of items given as id and words; an item of fewer than ``window`` words is one window."""
        items = [(item, words) for item, words in items if words]
        built = cls(window)
        for _, words in items:
            last = 0
            for word in words:
                last = built._extend(last, word)
        own: dict[tuple[int, int], dict] = {}
        for item, words in items:
            state, size = 0, min(window, len(words))
            for place, word in enumerate(words, 1):
                state = built.moves[state][word]
                while built.longest[built.shorter[state]] >= size:
                    state = built.shorter[state]
                if place >= size:
                    own.setdefault((state, size), {})[item] = None
        built._collect_ends(own)
        return built

    def _collect_ends(self, own: dict[tuple[int, int], dict]) -> None:
        """Give each state its own windows and those of all shorter classes."""
        at_state: dict[int, list] = {}
        for (state, size), items in own.items():
            at_state.setdefault(state, []).append((size, tuple(items)))
        self.ends, self.least = [()] * len(self.moves), [1 << 62] * len(self.moves)
        for state in sorted(range(1, len(self.moves)), key=self.longest.__getitem__):
            inherited = self.ends[self.shorter[state]]
            self.ends[state] = (*inherited, *at_state[state]) if state in at_state else inherited
            self.least[state] = min((size for size, _ in self.ends[state]), default=1 << 62)

    def mark(self, text: str) -> tuple[int, list[int], set]:
        """Number of words in ``text``, the marked stretches (start, end, start, ...) and the items found."""
        moves, longest, shorter, least, ends = self.moves, self.longest, self.shorter, self.least, self.ends
        place, state, size = 0, 0, 0
        stretches: list[int] = []
        found: set = set()
        for words in runs(text, WORDS):
            for place, word in enumerate(words, place + 1):
                following = moves[state].get(word)
                while following is None and state:
                    state = shorter[state]
                    size = longest[state]
                    following = moves[state].get(word)
                if following is None:
                    continue
                state = following
                size += 1
                if size >= least[state]:
                    reached = [window for window in ends[state] if window[0] <= size]
                    found.update(reached)
                    start = place - max(window[0] for window in reached)
                    while stretches and stretches[-1] >= start:
                        start = min(start, stretches[-2])
                        del stretches[-2:]
                    stretches += (start, place)
        return place, stretches, {item for _, items in found for item in items}


def merged(one: list[int], two: list[int]) -> list[int]:
    """The union of two lists of stretches."""
    union: list[int] = []
    for start, end in sorted([*zip(one[::2], one[1::2]), *zip(two[::2], two[1::2])]):
        if union and union[-1] >= start:
            union[-1] = max(union[-1], end)
        else:
            union += (start, end)
    return union


def item_automata(benchmark: DataFrame, window: int = WINDOW, most_words: int = AUTOMATON_WORDS
                  ) -> Iterator[ItemAutomaton]:
    """Automata that cover ``benchmark`` (``item_id``, ``text``), one after another, each of about ``most_words``.

    An item of more words is cut into parts that overlap by all but one word of a window, so no window is lost.
    """
    schema = pa.schema([("item_id", pa.string()), ("words", pa.binary()), ("size", pa.int64())])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            for item, text in zip(block.column(0).to_pylist(), block.column(1).to_pylist()):
                words = [word for part in runs(text or "", WORDS) for word in part]
                for start in range(0, max(1, len(words) - window + 1), most_words):
                    part = words[start:start + most_words + window - 1]
                    if part:
                        yield pa.RecordBatch.from_arrays(
                            [pa.array([item], pa.string()), pa.array([b" ".join(part)], pa.binary()),
                             pa.array([len(part)], pa.int64())], schema=schema)

    parts = stored(benchmark.select(F.col("item_id").cast("string"), F.col("text").cast("string"))
                   .mapInArrow(cut, "item_id string, words binary, size bigint").distinct())
    n_words = parts.agg(F.sum("size")).first()[0] or 0
    shards = -(-n_words // most_words) or 1
    shard = F.pmod(F.xxhash64("item_id", "words"), F.lit(shards))
    for number in range(shards):
        rows = parts.where(shard == number).select("item_id", "words").collect()
        yield ItemAutomaton.of(((row.item_id, bytes(row.words).split()) for row in rows), window)


def mark_benchmark_text(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW,
                        most_words: int = AUTOMATON_WORDS, keep: list[str] | None = None) -> DataFrame:
    """``row, n_words, hits, items`` for each row of ``docs``; ``row`` holds its columns, or those in ``keep``.

    Words compare in lower case for ``A-Z``. ``hits`` lists the stretches of words that stand in a window of
    ``window`` words of an item, or in a whole item of fewer, as start, end, start and so on, from 0. ``items`` are
    the ids of these items as strings; an item without id marks words, but isn't listed. Null texts have no words.
    """
    marked = docs.select(F.struct(*(keep or docs.columns)).alias("row"), F.col("text").cast("string").alias("text"),
                         F.lit(0).cast("bigint").alias("n_words"), F.array().cast("array<bigint>").alias("hits"),
                         F.array().cast("array<string>").alias("items"))
    context = docs.sparkSession.sparkContext
    schema = marked.schema
    for number, automaton in enumerate(item_automata(benchmark, window, most_words)):
        shared = context.broadcast(automaton)

        def mark(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            automaton = shared.value
            for block in blocks(batches):
                rows, texts, _, hits, items = block.columns
                found = [automaton.mark(text or "") for text in texts.to_pylist()]
                hits = [merged(old, new) if old else new for old, (_, new, _) in zip(hits.to_pylist(), found)]
                items = [sorted({*old, *new} - {None}) for old, (_, _, new) in zip(items.to_pylist(), found)]
                yield pa.RecordBatch.from_arrays(
                    [rows, texts, pa.array([n for n, _, _ in found], pa.int64()), pa.array(hits, block.schema[3].type),
                     pa.array(items, block.schema[4].type)], schema=block.schema)

        marked = (stored(marked) if number else marked).mapInArrow(mark, schema)
    return marked.drop("text")


def without_words(text: str, hits: list[int]) -> str:
    """``text`` without the given stretches of words; what separates words stays."""
    kept, done, stretches = [], 0, iter(zip(hits[::2], hits[1::2]))
    start, end = next(stretches, (-1, -1))
    for place, word in enumerate(WORD.finditer(text)):
        if place == start:
            kept.append(text[done:word.start()])
        if place == end - 1:
            done = word.end()
            start, end = next(stretches, (-1, -1))
    return "".join([*kept, text[done:]])


def decontaminate(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, most_share: float = 0.5) -> DataFrame:
    """``docs`` without benchmark text: marked stretches are cut out, and documents with too many go.

    A document goes if more than ``most_share`` of its words are marked. Documents without marked words stay as
    they are, also those without text.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [without_words(text, hits) if hits else text
                     for text, hits in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist())]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, batch.schema[1].type), batch.column(2)],
                                             schema=batch.schema)

    marked = mark_benchmark_text(docs, benchmark, window)
    kept = marked.where(hit_words() <= most_share * F.col("n_words"))
    rows = kept.select("row", F.col("row.text").cast("string").alias("text"), "hits")
    rows = rows.mapInArrow(cut, rows.schema)
    return rows.select(*[F.col("text") if name == "text" else F.col("row").getField(name).alias(name)
                         for name in docs.columns])


def hit_words() -> Column:
    """Number of marked words of a row: ends count up, starts count down."""
    return F.aggregate(F.transform("hits", lambda place, k: F.when(k % 2 == 1, place).otherwise(-place)),
                       F.lit(0).cast("bigint"), lambda total, place: total + place)


def find_benchmark_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which documents contain benchmark items, and how many of their words."""
    marked = mark_benchmark_text(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"), keep=["doc_id"])
    return marked.select(
        "row.doc_id", "n_words", hit_words().alias("n_hit"), F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.size("hits") > 0).alias("contaminated"))
