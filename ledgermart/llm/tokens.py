"""Token ids of many texts, encoding each distinct word once."""

from __future__ import annotations

import re
import unicodedata
import zlib
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, normalizers

#: What makes a text's ids depend on more than its single words in lower case: marks that combine across letters,
#: control characters that only some definitions count as white space, a letter whose lower case has two forms, and the
#: start of special tokens. The first control character also separates words while they are encoded.
_IRREGULAR = "[\u0300-\u036f\x01\x1c-\x1f\u03a3]|<\\|"
_SEPARATOR = "\x01"
_LETTERS = re.compile("[a-z\u00e0-\u00f6\u00f8-\u00ff]+")
#: Letters never share an id with a mark after them, so both are looked up apart: far fewer distinct words remain.
BEFORE_MARK = r"([\pL\pN])([!-/:-@\[-`{-~])"
_MOST_WORDS = 400_000
#: Texts and words are handled in parts, since Python objects take many times the room of their text.
_PART_CHARS = 4 << 20
_PART_WORDS = 20_000


def checksums(words: list[str]) -> np.ndarray:
    """A number for each word that is the same in every task."""
    return np.fromiter((zlib.crc32(word.encode("utf-8", "replace")) for word in words), np.uint32, len(words))


class WordEncoder:
    """Encodes with a vocabulary that ignores case and white space: a text's ids are those of its words in a row."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.normalizer, self.words_only = self.tokenizer.normalizer, normalizers.Sequence([])
        self.tokenizer.normalizer = self.words_only
        self.tokenizer.model._resize_cache(0)  # each word is looked up once
        self.separator, = self.tokenizer.encode(_SEPARATOR, add_special_tokens=False).ids
        suffix = self.tokenizer.model.end_of_word_suffix
        vocabulary = self.tokenizer.get_vocab()
        self.marks_ends, self.ends_word = bool(suffix), np.zeros(max(vocabulary.values()) + 1, bool)
        if suffix:
            self.ends_word[[number for token, number in vocabulary.items() if token.endswith(suffix)]] = True
        self.forget()

    def forget(self) -> None:
        self.numbers: dict[str, int] = {}
        self.starts, self.sizes, self.ids = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint32)
        self.checksums = np.zeros(0, np.uint32)

    def _learn(self, words: list[str]) -> None:
        """Encode new words in long rows, which costs far less than one call result per word.

        Where a vocabulary marks the last id of a run of letters, words of letters need no separator between them.
        """
        letters = np.fromiter((self.marks_ends and _LETTERS.fullmatch(word) is not None for word in words), bool, len(words))
        sizes, starts, ids, first = np.zeros(len(words), np.int64), np.zeros(len(words), np.int64), [], len(self.ids)
        for chosen, separator in (np.flatnonzero(letters), " "), (np.flatnonzero(~letters), f" {_SEPARATOR} "):
            for start in range(0, len(chosen), _PART_WORDS):
                part = chosen[start:start + _PART_WORDS]
                row = separator.join([*[words[k] for k in part.tolist()], ""])
                found = np.array(self.tokenizer.encode_batch_fast([row], add_special_tokens=False)[0].ids, np.uint32)
                if separator == " ":
                    ends = np.flatnonzero(self.ends_word[found]) + 1
                    sizes[part] = np.diff(ends, prepend=0)
                else:
                    sizes[part] = np.diff(np.flatnonzero(found == self.separator), prepend=-1) - 1
                    found = found[found != self.separator]
                starts[part] = first + np.cumsum(sizes[part]) - sizes[part]
                ids.append(found)
                first += len(found)
        self.numbers.update(zip(words, range(len(self.numbers), len(self.numbers) + len(words))))
        self.starts, self.sizes = np.concatenate([self.starts, starts]), np.concatenate([self.sizes, sizes])
        self.ids = np.concatenate([self.ids, *ids])
        self.checksums = np.concatenate([self.checksums, checksums(words)])

    def _encode_whole(self, text: str) -> np.ndarray:
        self.tokenizer.normalizer = self.normalizer
        found = self.tokenizer.encode(text, add_special_tokens=False).ids
        self.tokenizer.normalizer = self.words_only
        return np.array(found, np.uint32)

    def encode(self, texts: list[str]) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """The ids of each text, and the numbers of its words (valid until ``forget``)."""
        if len(self.numbers) > _MOST_WORDS:
            self.forget()
        ids, numbers, part, chars = [], [], [], 0
        for k, text in enumerate(texts):
            part.append(text)
            chars += len(text)
            if chars >= _PART_CHARS or k + 1 == len(texts):
                self._encode_part(part, ids, numbers)
                part, chars = [], 0
        return ids, numbers

    def _encode_part(self, texts: list[str], ids: list[np.ndarray], numbers: list[np.ndarray]) -> None:
        plain = [unicodedata.normalize("NFC", text).lower().replace(_SEPARATOR, " ").strip() for text in texts]
        apart = pc.replace_substring_regex(pa.array(plain, pa.large_string()), pattern=BEFORE_MARK, replacement=r"\1 \2")
        split = pc.utf8_split_whitespace(apart)
        words = split.flatten().dictionary_encode()
        distinct = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        known = np.fromiter(map(self.numbers.get, distinct, repeat(-1)), np.int32, len(distinct))
        unseen = np.flatnonzero(known < 0)
        if len(unseen):
            known[unseen] = np.arange(len(self.numbers), len(self.numbers) + len(unseen))
            self._learn([distinct[k] for k in unseen.tolist()])
        number = known[words.indices.to_numpy()]
        bounds = split.offsets.to_numpy()
        sizes = self.sizes[number]
        ends = np.cumsum(sizes)
        every = self.ids[np.repeat(self.starts[number] - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)]
        ends = np.append(0, ends)[bounds]
        whole = pc.match_substring_regex(pa.array(texts, pa.large_string()), _IRREGULAR).to_numpy(zero_copy_only=False)
        for k, text in enumerate(texts):
            numbers.append(number[bounds[k]:bounds[k + 1]] if plain[k] else number[:0])
            if whole[k]:
                ids.append(self._encode_whole(text))
            else:
                ids.append(every[ends[k]:ends[k + 1]] if plain[k] else every[:0])
