"""Spelling variants, source differences and benchmark text against plain versions. All texts are made up."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgermart.llm import contamination, divergence, spelling

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
SCHEMA = "doc_id bigint, text string, lang string, source string, row string, word int, n int, at int"


def table(spark, texts, langs=(None,), sources=(None,)):
    """Rows with further columns whose names the operators use themselves."""
    pick = random.Random(1)
    return spark.createDataFrame(
        [(k, text, pick.choice(langs), pick.choice(sources), "mine", 1, 2, 3) for k, text in enumerate(texts)], SCHEMA)


def one_letter_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:k] + long[k + 1:] == short for k in range(len(long)))


def plain_variants(texts, least_letters, factor):
    counts = Counter(run for text in texts for run in re.findall("[A-Za-zÀ-ÿ]+", (text or "").translate(LOWER)))
    words = {word: n for word, n in counts.items() if len(word) >= least_letters and n >= 2}
    near = {word: [other for other in words if one_letter_apart(word, other)] for word in words}
    best = {word: min(near[word], key=lambda other: (-words[other], other), default=None) for word in words}
    form = {word: other if other and words[other] >= factor * words[word] else None for word, other in best.items()}

    def root(word):
        return root(form[word]) if form[word] else word

    return {(w, form[w], root(w), words[w], len(near[w]), words.get(form[w])) for w in words}


def test_variants_equal_comparing_all_words(spark):
    pick = random.Random(4)
    words = ["".join(pick.choices("aabÉé", k=pick.randint(2, 6))) for _ in range(120)]
    texts = [None, "", "...", "aa" * 40000] + [
        " ".join(pick.choices(words, weights=[3.0 ** -(k % 9) for k in range(len(words))], k=400)) for _ in range(12)]
    texts += texts[-2:]
    expected = plain_variants(texts, 3, 2)
    found = spelling.group_variants(table(spark, texts), least_letters=3, factor=2).collect()
    assert {tuple(row) for row in found} == expected and len(found) == len(expected)
    assert any(form and root != form for _, form, root, *_ in expected)
    assert spelling.group_variants(table(spark, texts).limit(0)).count() == 0
    with pytest.raises(ValueError):
        spelling.group_variants(table(spark, texts), factor=1)


def plain_differences(rows, least_documents, top):
    counts, documents = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
        counts[lang or "", source or ""].update(terms)
        documents[lang or ""].update(set(terms))
    expected = set()
    for lang, with_term in documents.items():
        kept = [term for term, n in with_term.items() if n >= least_documents]
        own = {source: n for (other, source), n in counts.items() if other == lang}

        def shares(n):
            total = sum(n[term] for term in kept) + 2 * len(kept)
            return [1 + 10 ** 9 * (n[term] + 2) // total for term in kept]

        p, q = {source: shares(n) for source, n in own.items()}, shares(sum(own.values(), Counter()))
        for source in own:
            pairs = [(-sum((a - b) ** 2 // (a + b) for a, b in zip(p[source], p[other])), other)
                     for other in own if other != source]
            typical = [(-((a - b) ** 2 // (a + b)), term) for a, b, term in zip(p[source], q, kept)
                       if own[source][term] and a > b]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(typical)[:top])):
                expected |= {(lang, source, part, item, -less, k) for k, (less, item) in enumerate(found, 1)}
    return expected


@pytest.mark.parametrize("source_block", [64, 2])
def test_source_differences_equal_term_by_term_sums(spark, monkeypatch, source_block):
    monkeypatch.setattr(divergence, "BLOCK_SOURCES", source_block)
    monkeypatch.setattr(divergence, "BLOCK_TERMS", 30)
    pick = random.Random(2)
    words = ["".join(pick.choices("aeioubcdÄß", k=4)) for _ in range(100)]
    texts = [None, "", "1 2 3", "lonely"] + [
        " ".join(pick.choices(words, weights=[1 / (k + 1) for k in range(100)], k=60)) for _ in range(80)]
    docs = table(spark, texts, ("en", "de", None), ("a", "b", "ç", "d", None)).unionByName(
        table(spark, ["few"] * 2, ("xx",), ("a",))).unionByName(table(spark, ["words"], ("xx",), ("b",)))
    expected = plain_differences([(r.text, r.lang, r.source) for r in docs.collect()], 4, 3)
    found = divergence.audit_sources(docs, least_documents=4, top=3).collect()
    assert {tuple(row) for row in found} == expected and len(found) == len(expected)
    assert divergence.audit_sources(docs.limit(0)).count() == 0


def test_shares_are_exact_for_large_counts():
    counts, total = np.array([2, 7 * 10 ** 14 + 1, 9 * 10 ** 15 - 1]), 9 * 10 ** 15
    assert divergence.share(counts, total).tolist() == [1 + 10 ** 9 * int(n) // total for n in counts]


def plain_windows(items, window):
    found = defaultdict(set)
    for item, text in items:
        words = (text or "").lower().split()
        size = min(window, len(words))
        for k in range(len(words) - size + 1 if words else 0):
            found[tuple(words[k:k + size])].add(item)
    return found


@pytest.mark.parametrize("automaton_words", [6, 1000])
def test_marked_words_equal_a_search_for_every_window(spark, automaton_words):
    pick = random.Random(3)
    items = [(k, " ".join(pick.choices("abc", k=pick.randint(0, 9)))) for k in range(12)]
    items += [(None, "Z z z z"), (50, None), items[-1], (3, "d d d d d d d d d d d d")]
    texts = [None, "", "z z z z", "d " * 4000] + [" ".join(pick.choices("abcdABC", k=pick.randint(0, 60)))
                                                 for _ in range(150)]
    windows = plain_windows(items, 4)
    benchmark = spark.createDataFrame(items, "item_id int, text string")
    rows = contamination.mark_benchmark_text(table(spark, texts), benchmark, 4, automaton_words).collect()
    assert len(rows) == len(texts)
    for row in rows:
        words = (texts[row.row.doc_id] or "").lower().split()
        hit, found = set(), set()
        for size in {len(w) for w in windows}:
            for k in range(len(words) - size + 1):
                own = windows.get(tuple(words[k:k + size]))
                if own:
                    hit |= set(range(k, k + size))
                    found |= own - {None}
        marked = [p for a, b in zip(row.hits[::2], row.hits[1::2]) for p in range(a, b)]
        assert (row.n_words, marked, row["items"]) == (len(words), sorted(hit), sorted(map(str, found)))


def test_benchmark_text_is_cut_and_copies_go(spark):
    item = "which river runs through the old town of the valley and where does it end"
    clean = "A clean text, about other things."
    texts = [clean, None, "", item.upper(), f"{clean * 4} Q: {item}? Yes. {clean}"]
    docs = table(spark, texts)
    benchmark = spark.createDataFrame([(1, item)], "item_id int, text string")
    kept = contamination.decontaminate(docs, benchmark)
    assert kept.columns == docs.columns
    assert {row.doc_id: row.text for row in kept.collect()} == {
        0: clean, 1: None, 2: "", 4: f"{clean * 4} Q: ? Yes. {clean}"}
    untouched = contamination.decontaminate(docs, benchmark.limit(0))
    assert untouched.exceptAll(docs).count() == 0 and untouched.count() == len(texts)
    assert contamination.decontaminate(docs.where(F.lit(False)), benchmark).count() == 0
