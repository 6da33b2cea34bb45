"""Language identification by compression.

Each language owns zstandard dictionaries of raw text. A document takes the
language whose dictionary compresses it best: text shares more fragments with
its own language. Words are compared in lower case without digits and
punctuation, and directly repeated words count once.
"""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter
from dataclasses import dataclass, field

import zstandard
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgermart.llm.textio import map_blocks, read_table, texts_of

UNDETERMINED = "und"
PIECE_BYTES = 4096

#: Text in one language saves more than this per byte, even if it repeats a few words; evenly mixed text saves less.
LEAST_MARGIN = 0.005

#: Short text is stored, not compressed, so these bytes, which no dictionary holds, make it longer.
_FILLER = bytes(range(33, 65)) + bytes(range(91, 97))
_SHORT_BYTES = 100

#: Lower-case ASCII letters and all bytes of other scripts stay; everything else becomes a space.
_LETTERS = bytes(c if c >= 128 or 97 <= c <= 122 else 32 for c in range(256))


def normal_words(text: str) -> bytes:
    words = text.lower().encode("utf-8", "replace").translate(_LETTERS).split()
    return b" ".join([word for word, before in zip(words, [b"", *words]) if word != before])


def has_letters(text: str | None) -> bool:
    return bool(text) and any(map(str.isalpha, text))


@dataclass
class LanguageModel:
    """Raw-content dictionaries per language: one large, and smaller ones that settle close calls."""

    dictionaries: dict[str, list[bytes]]
    _ready: dict | None = field(default=None, repr=False)

    def __getstate__(self):
        return {"dictionaries": self.dictionaries, "_ready": None}

    def _compressors(self) -> dict[str, list[zstandard.ZstdCompressor]]:
        if self._ready is None:
            settings = zstandard.ZstdCompressionParameters(
                window_log=18, hash_log=17, chain_log=17, search_log=4, min_match=4,
                strategy=zstandard.STRATEGY_LAZY2, write_content_size=False, write_checksum=False)
            self._ready = {}
            for language, contents in sorted(self.dictionaries.items()):
                self._ready[language] = []
                for content in contents:
                    words = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
                    words.precompute_compress(compression_params=settings)
                    self._ready[language].append(
                        zstandard.ZstdCompressor(dict_data=words, compression_params=settings))
        return self._ready

    def _sizes(self, words: bytes) -> dict[str, float]:
        """The compressed size of normal words by language."""
        if len(words) < _SHORT_BYTES:
            words = b" " + words + b" " + _FILLER
        pieces = [words[i:i + PIECE_BYTES] for i in range(0, len(words), PIECE_BYTES)]
        ready = self._compressors()
        sizes = {name: float(sum(len(own[0].compress(p)) for p in pieces)) for name, own in ready.items()}
        least = min(sizes.values())
        if sum(size < least + 3 for size in sizes.values()) > 1:
            for name, own in ready.items():
                sizes[name] += sum(len(c.compress(p)) for c in own[1:] for p in pieces) / max(1, len(own) - 1)
        return sizes

    def predict(self, text: str | None) -> tuple[str, float]:
        """The language and its share of 2^-bits over all languages; (``und``, 0) for text without letters."""
        if not self.dictionaries or not has_letters(text):
            return UNDETERMINED, 0.0
        sizes = self._sizes(normal_words(text))
        best = min(sizes, key=sizes.get)
        return best, 1 / sum(2.0 ** -min(8 * (size - sizes[best]), 1000) for size in sizes.values())

    def margin(self, text: str | None) -> float:
        """How many bytes the best language saves against the second, per byte of normal words.

        Text without letters has no margin; with fewer than two languages nothing competes, and it is infinite.
        """
        if not has_letters(text):
            return 0.0
        if len(self.dictionaries) < 2:
            return math.inf
        words = normal_words(text)
        best, second = sorted(self._sizes(words).values())[:2]
        return (second - best) / len(words)


def fit_languages(docs: DataFrame, usable: Column | None = None, sample_docs: int = 600, sample_chars: int = 1500,
                  dictionary_bytes: int = 131_072, small: int = 4) -> LanguageModel:
    """Dictionaries from at most ``sample_docs`` labelled documents per language, each up to ``sample_chars``.

    ``docs`` has ``doc_id``, ``text`` and ``lang``; rows without a language or text teach nothing. The sample
    is chosen by a hash of the id, so it doesn't depend on the order of rows. Only the sample reaches the
    driver; it is bounded by the two parameters and the number of languages. Sentences that several documents
    of the sample share are left out: a passage copied across languages says nothing about either.
    """
    rows = docs.where(F.col("lang").isNotNull()) if usable is None else docs.where(F.col("lang").isNotNull() & usable)
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    # Twice the sample by the same hash, cut off where the rows are read, holds the sample and keeps ranking small.
    counts = F.broadcast(rows.groupBy("lang").agg(F.count("*").alias("of_language")))
    near = F.xxhash64("doc_id") / F.lit(2.0 ** 64) + 0.5 < F.lit(2.0 * sample_docs + 100) / F.col("of_language")
    chosen = (rows.select("doc_id", "lang").join(counts, "lang").where(near).withColumn("rank", F.row_number().over(order))
              .where(F.col("rank") <= sample_docs).select("doc_id").distinct())
    sample = rows.join(F.broadcast(chosen), "doc_id").select("lang", F.substring("text", 1, sample_chars).alias("text"))
    by_language: dict[str, set[tuple[bytes, ...]]] = {}
    for language, text in sample.where(F.length("text") > 0).collect():
        sentences = filter(None, map(normal_words, re.split(r"[.\n]", text)))
        by_language.setdefault(language, set()).add(tuple(dict.fromkeys(sentences)))
    seen = Counter(sentence for texts in by_language.values() for text in texts for sentence in text)
    size = dictionary_bytes // (2 * small)
    contents = {}
    for language, texts in by_language.items():
        own = (b" ".join(sentence for sentence in text if seen[sentence] == 1) for text in texts)
        ordered = sorted(filter(None, own), key=zlib.crc32)
        parts = [b"\n".join(ordered)[:dictionary_bytes], *(b"\n".join(ordered[i::small])[:size] for i in range(small))]
        if parts := [part for part in parts if len(part) >= 8]:
            contents[language] = parts
    return LanguageModel(contents)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id, lang_pred, score`` for each row of ``docs`` (``doc_id``, ``text``).

    Null text and text without a letter get ``und`` with score 0. The score lies between 0 and 1; a narrow
    margin between languages gives a low one. Equal scores take the first language by name.
    """
    def work(block):
        found = [model.predict(text) for text in texts_of(block)]
        return {"doc_id": block.column(0), "lang_pred": [x[0] for x in found], "score": [x[1] for x in found]}

    return map_blocks(docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")), work,
                      "doc_id bigint,lang_pred string,score double")


def held_out(key: str, folds: int, fold: int) -> Column:
    """Whether the row belongs to the fold that no model learns from; a null key doesn't."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % folds == fold, F.lit(False))


def predict_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict every document's language, learning from three of four folds of the labelled documents."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text", "lang")
    model = fit_languages(docs, ~held_out("doc_id", 4, 2))
    return identify_languages(docs, model).select(
        "doc_id", held_out("doc_id", 4, 2).alias("held_out"), "lang_pred", "score")


def keep_identified(docs: DataFrame, least_margin: float = LEAST_MARGIN) -> DataFrame:
    """The documents whose language can be told, with all their columns.

    Text without letters goes, and so does text that two languages compress about equally well. Where no document
    or only one language is labelled, nothing can be compared, and every text with letters stays.
    """
    model = fit_languages(docs)

    def run(batches):
        import pyarrow as pa

        for batch in batches:
            keep = [margin > least_margin for margin in map(model.margin, texts_of(batch))]
            yield batch.filter(pa.array(keep, pa.bool_()))

    return docs.mapInArrow(run, docs.schema)
