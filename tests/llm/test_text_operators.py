"""Operators on texts against plain versions of the same rules. All texts here are made up for the tests."""

from __future__ import annotations

import hashlib
from collections import defaultdict
import os
import re
import textwrap
import time
import zlib

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from tokenizers import Tokenizer

import corpus_pipeline
from ledgermart.llm import (
    fingerprints, language, licenses, near_duplicates, packing, personal_data, quality, repeated_passages)
from ledgermart.llm.textio import tokenizer_file
from ledgermart.llm.tokens import WordEncoder

SCHEMA = "doc_id bigint, text string, lang string, source string, fp string, block int"
SHARED = "this passage stands in several documents and is well over fifty bytes long"
TEXTS = ["", None, "...", "one", "One  TWO\tthree\n", SHARED + " one", "before " + SHARED, SHARED, SHARED,
         "grüße aus köln " * 5, "ab" * 90, "a b c d e f g " * 3000, "mail ann@example.org or +1 555 010 9999 now",
         "Released under the MIT License.", "x 4111 1111 1111 1111 y 10.0.0.300 z 10.0.0.30"]


@pytest.fixture(scope="module")
def docs(spark):
    """Odd texts, with columns whose names the operators use themselves."""
    rows = [(k, text, "en" if k % 2 else None, "web", "mine", 7) for k, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows, SCHEMA).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(df):
    rows = df.collect()
    found = {row.doc_id: row for row in rows}
    assert len(found) == len(rows) == len(TEXTS)
    return found


def plain_simhash(text):
    words = text.encode().lower().split()
    parts = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(part, 42) for part in parts]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_near_duplicates_match_pairwise_comparison(docs, nothing):
    expected = {k: plain_simhash(text or "") for k, text in enumerate(TEXTS)}
    group = {k: k for k in expected}
    for _ in expected:
        group = {a: min(group[b] for b in expected if (expected[a] ^ expected[b]).bit_count() <= 2) for a in expected}
    found = by_id(near_duplicates.near_duplicate_groups(docs))
    assert {k: (row.fp % 2 ** 64, row.component_id) for k, row in found.items()} == {
        k: (expected[k], group[k]) for k in expected}
    kept = near_duplicates.keep_one_of_each(docs)
    assert kept.columns == docs.columns and {row.doc_id for row in kept.collect()} == set(group.values())
    assert near_duplicates.keep_one_of_each(nothing).count() == 0


def test_index_finds_every_pair_within_reach(spark):
    pick = np.random.default_rng(3)
    values = {int(v) for v in pick.integers(-2 ** 63, 2 ** 63, 40)}
    for value in list(values):
        for bits in (1, 2, 3):
            flips = sum(1 << int(b) for b in pick.choice(63, bits, replace=False))
            values.add(value ^ flips)
    expected = {(a, b) for a in values for b in values if a < b and ((a ^ b) % 2 ** 64).bit_count() <= 2}
    found = near_duplicates.near_pairs(spark.createDataFrame([(v,) for v in values], "fp bigint")).collect()
    assert {tuple(row) for row in found} == expected and len(found) == len(expected)


def test_repeated_passages_match_a_search_for_every_string(docs, nothing):
    seen, expected = {}, {}
    for doc, text in enumerate(TEXTS):
        data = (text or "").encode()
        strings = [data[i:i + 50] for i in range(len(data) - 49)]
        gone = np.zeros(len(data), bool)
        for i, string in enumerate(strings):
            if string in seen:
                gone[i:i + 50] = True
        for string in strings:
            seen.setdefault(string, doc)
        kept = bytes(b for b, out in zip(data, gone) if not out)
        spans = int(np.count_nonzero(np.diff(gone, prepend=False) & gone))
        expected[doc] = (len(data), int(gone.sum()), spans, hashlib.sha256(kept).hexdigest())
    found = by_id(repeated_passages.remove_repeated_passages(docs))
    assert {k: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for k, r in found.items()} == expected
    assert repeated_passages.remove_repeated_passages(nothing).count() == 0


def test_rows_that_share_an_id_are_judged_apart(spark):
    own = "a text of its own that no other row has, longer than fifty bytes"
    rows = [(1, SHARED), (5, own), (5, SHARED), (5, None), (5, own), (None, SHARED), (7, own[:20]), (8, own)]
    found = repeated_passages.remove_repeated_passages(spark.createDataFrame(rows, "doc_id int, text string"))
    left = sorted((r.doc_id or 0, r.n_bytes, r.n_removed) for r in found.collect())
    assert left == sorted([(1, len(SHARED), 0), (5, len(own), 0), (5, len(SHARED), len(SHARED)), (5, 0, 0),
                           (5, len(own), 0), (0, len(SHARED), 0), (7, 20, 0), (8, len(own), len(own))])


def test_common_passages_spread_over_buckets_without_loss(spark):
    pick = np.random.default_rng(4)
    own = ["".join(pick.choice(list("abcdefgh "), 60)) for _ in range(300)]
    rows = [(k, text + SHARED * (k % 3 > 0) + own[k // 2]) for k, text in enumerate(own)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    whole, spread = ({tuple(row) for row in repeated_passages.remove_repeated_passages(docs, 4000, common).collect()}
                     for common in (10 ** 9, 20))
    assert whole == spread and sum(row[2] > 0 for row in spread) > 190
    listed = repeated_passages.anchors([SHARED.encode()] * 50)
    packed, = repeated_passages._pack([pa.RecordBatch.from_pydict({"doc_id": np.arange(50), "text": [SHARED] * 50})])
    lists = pa.array([[listed.digest[listed.text == k].tobytes()] for k in range(50)])
    for name, column in (("copied", pa.array([[]] * 50, lists.type)), ("open", pa.array([[]] * 50, lists.type)),
                         ("common", lists)):
        packed = packed.append_column(name, column)
    sent = pa.Table.from_batches(repeated_passages._list_segments(10)([packed]))
    assert max(len(docs) for docs in sent.column("docs").to_pylist()) < 8 * len(listed.text) / 2


def test_shards_of_surroundings_merge_without_loss():
    pick = np.random.default_rng(5)
    around = pick.integers(97, 99, (60, repeated_passages.AROUND)).astype(np.uint8)
    around[30:] = around[:30]
    full = np.full(60, repeated_passages.BEFORE), np.full(60, repeated_passages.LENGTH), np.arange(60)
    whole, parts = (repeated_passages.first_documents(around, *full, shard=size) for size in (100, 7))
    assert (whole == parts).all() and (whole[30:] < 30).all()


def test_shards_merge_strings_of_cut_surroundings():
    pick = np.random.default_rng(6)
    pool = pick.integers(97, 99, 300).astype(np.uint8)
    middle, width = repeated_passages.BEFORE, repeated_passages.LENGTH
    before = pick.integers(0, middle + 1, 60)
    after = pick.integers(width - before, width + 1)
    around = np.zeros((60, repeated_passages.AROUND), np.uint8)
    docs = pick.integers(0, 20, 60)
    least, never = {}, np.iinfo(np.int64).max
    places = [(row, column) for row in range(60)
              for column in range(middle - before[row], middle + min(after[row] - width, 0) + 1)]
    for row in range(60):
        start = 10 * pick.integers(0, 5)
        around[row, middle - before[row]:middle + after[row]] = pool[start:start + before[row] + after[row]]
    for row, column in places:
        string = around[row, column:column + width].tobytes()
        least[string] = min(least.get(string, never), docs[row])
    expected = np.full((60, middle + 1), never)
    for row, column in places:
        expected[row, column] = least[around[row, column:column + width].tobytes()]
    for size in (7, 100):
        assert (repeated_passages.first_documents(around, before, after, docs, size) == expected).all()


def test_packing_places_every_token_once(docs, nothing):
    path = tokenizer_file("word_bpe_49k.json")
    plain = Tokenizer.from_file(path)
    ids = {k: [*plain.encode(text or "", add_special_tokens=False).ids, 2] for k, text in enumerate(TEXTS)}
    pieces = packing.pack_documents(docs.coalesce(1), path, window=256).collect()
    placed = {k: [] for k in ids}
    sequences = {}
    for piece in pieces:
        placed[piece.doc_id] += range(piece.start, piece.start + piece.length)
        own = np.array(ids[piece.doc_id], "<u4")
        assert piece.doc_tokens == len(own)
        assert piece.ids_crc32 == zlib.crc32(own[piece.start:piece.start + piece.length].tobytes())
        sequences.setdefault(piece.sequence_id, []).append((piece.offset, piece.length))
    assert {k: sorted(v) for k, v in placed.items()} == {k: list(range(len(v))) for k, v in ids.items()}
    for parts in sequences.values():
        parts.sort()
        assert [offset for offset, _ in parts] == [sum(n for _, n in parts[:i]) for i in range(len(parts))]
        assert sum(n for _, n in parts) in [1 << bit for bit in range(9)]
    assert packing.pack_documents(nothing, path).count() == 0


def test_related_documents_meet_in_one_shard(spark):
    """Pairs that share a rare word, among documents of common words."""
    pick = np.random.default_rng(6)
    rows = [(k, " ".join([*pick.choice(list("abcdefgh"), 30), f"topic{k % 400}"])) for k in range(800)]
    dealt = packing.deal_by_content(
        spark.createDataFrame(rows, "doc_id bigint, text string"), tokenizer_file("word_bpe_49k.json"), shard_docs=20)
    order = [row.doc_id for row in dealt.collect()]
    assert sorted(order) == list(range(800))
    assert all(a % 400 == b % 400 for a, b in zip(order[::2], order[1::2]))



def test_terms_are_counted_over_whole_texts(spark):
    rows = [(k, "the same start " * 300 + f"topic{k // 2}, own{k}") for k in range(20)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(3)
    dealt = packing.deal_by_content(docs, tokenizer_file("word_bpe_49k.json")).collect()
    rarest = {row.doc_id: row.rarest for row in dealt}
    assert len(set(rarest.values())) == 10 and all(rarest[k] == rarest[k + 1] for k in range(0, 20, 2))

def test_neighbours_go_on_after_the_first_are_used():
    terms = [np.array([k % 2, 2 + k % 2]) for k in range(400)]
    pieces = list(packing.pack([1] * 400, packing.LexicalIndex(terms), 200))
    assert {doc % 2 for doc, _, _, sequence, _ in pieces if sequence == 0} == {0}


def test_copies_stay_out_of_the_same_sequence():
    terms = [np.array([k // 2, 100]) for k in range(80)]
    pieces = list(packing.pack([10] * 80, packing.LexicalIndex(terms), 100, [k // 2 for k in range(80)]))
    sequences = defaultdict(list)
    for doc, _, _, sequence, _ in pieces:
        sequences[sequence].append(doc // 2)
    assert sum(len(found) - len(set(found)) for found in list(sequences.values())[:4]) == 0


def test_words_encode_as_whole_texts_do():
    path = tokenizer_file("word_bpe_49k.json")
    texts = [t or "" for t in TEXTS] + ["İstanbul ΟΔΟΣ Σας it's,", "éá don't!’,. 3.14²", "<|endoftext|> a"]
    plain = [Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids for text in texts]
    assert [ids.tolist() for ids in WordEncoder(path).encode(texts)[0]] == plain


def test_personal_data_keeps_regular_spans_and_learns_others(docs):
    field = personal_data.SpanField()
    sums = defaultdict(float)
    for text, spans in personal_data.written_examples(["call", "me", "today", "order"], 1500):
        field.learn(text, spans, sums)
    found = by_id(personal_data.find_personal_data(docs, field))
    assert (found[12].n_email, found[12].n_phone, found[14].n_card, found[14].n_ip) == (1, 1, 1, 1)
    regular = personal_data.listed(personal_data.regular_spans(TEXTS[12]))
    assert regular == "email:5:20,phone:24:39"
    assert found[12].base_sha256 == hashlib.sha256(regular.encode()).hexdigest()
    assert set(regular.split(",")) <= set(found[12].spans.split(","))
    hits = sum(field.best(text) == spans for text, spans in personal_data.written_examples(["see", "note"], 300, seed=8))
    assert hits > 240
    clean = personal_data.redact_personal_data(docs, field)
    assert clean.columns == docs.columns
    texts = {row.doc_id: row.text for row in clean.collect()}
    assert texts[1] is None and texts[7] == SHARED and "ann@" not in texts[12]


def test_language_model_tells_languages_apart(spark, docs):
    words = {"en": "the and with from that have this will your about people".split(),
             "de": "der und mit von dass haben diese wird euer über leute".split()}
    pick = np.random.default_rng(1)
    rows = [(k, " ".join(pick.choice(words[lang], 40)), lang) for k, lang in enumerate(["en", "de"] * 30)]
    labelled = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    model = language.fit_languages(labelled.where("doc_id < 40"))
    found = language.identify_languages(labelled.where("doc_id >= 40"), model).collect()
    assert all(row.lang_pred == rows[row.doc_id][2] and 0 <= row.score <= 1 for row in found)
    odd = by_id(language.identify_languages(docs, model))
    assert [odd[k].lang_pred for k in (0, 1, 2)] == ["und"] * 3


def test_phone_numbers_in_text_without_white_space_are_found():
    """Compact JSON and comma-separated lines with made-up numbers."""
    field, sums = personal_data.SpanField(), defaultdict(float)
    for text, spans in personal_data.written_examples(["call", "me", "today", "order"], 3000):
        field.learn(text, spans, sums)
    numbers = [f"415-555-{n:04}" for n in range(100, 140)]
    row = '{"name":"someone","note":"nothing to say","city":"somewhere","phone":"%s","more":"words"}'.replace(" ", "_")
    for line in (",".join(row % number for number in numbers), ",".join(numbers)):
        found = personal_data.all_spans(line, field)[1]
        assert [line[start:end] for _, start, end in found] == numbers


def test_text_between_two_languages_goes_and_clean_text_stays(spark):
    words = {"en": "the and with from that have this will your about people".split(),
             "de": "der und mit von dass haben diese wird euer über leute".split()}
    pick = np.random.default_rng(2)
    rows = [(k, " ".join(pick.choice(words[lang], 40)), lang) for k, lang in enumerate(["en", "de"] * 30)]
    rows += [(100 + k, " ".join(pick.choice(words[lang], 40)), None) for k, lang in enumerate(["en", "de"] * 5)]
    rows += [(200, "zq xj", None), (201, "12 34", None), (202, None, None)]
    kept = language.keep_identified(spark.createDataFrame(rows, "doc_id bigint, text string, lang string"))
    assert sorted(row.doc_id for row in kept.collect()) == [*range(60), *range(100, 110)]


def test_documents_stay_when_no_language_is_labelled(spark):
    rows = [(1, "plain words in a row", None), (2, "12 34", None), (3, None, None), (None, "more words", None)]
    kept = language.keep_identified(spark.createDataFrame(rows, "doc_id bigint, text string, lang string"))
    assert {row.doc_id for row in kept.collect()} == {1, None}


def test_quality_model_learns_and_scores_every_row(spark, docs):
    good, bad = "a clear account of what happened and why", "buy now click here best price buy now"
    rows = [(k, (good if k % 2 else bad) + f" {k}", k % 2) for k in range(200)]
    labelled = spark.createDataFrame(rows, "doc_id bigint, text string, label int")
    weights = quality.fit_quality(labelled.where("doc_id < 150"))
    scored = quality.score_quality(labelled.where("doc_id >= 150"), weights).collect()
    assert all((row.score >= 0.5) == bool(row.doc_id % 2) for row in scored)
    assert by_id(quality.score_quality(docs, weights))[0].score == by_id(quality.score_quality(docs, weights))[1].score


def test_licence_notices_are_found_in_their_lines(docs, nothing):
    found = licenses.scan_licenses(docs).collect()
    assert [(row.doc_id, row.license, row.dice) for row in found] == [(13, "MIT", 1.0)]
    assert licenses.scan_licenses(nothing).count() == 0


def test_paragraphs_of_licence_texts_are_found_across_lines(spark):
    permission = next(text for name, text in licenses.NOTICES if name == "MIT" and "sublicense" in text)
    conditions = "Permission to use, copy, modify, and/or distribute this software for any\npurpose with or without fee is " \
        "hereby granted, provided that the above\ncopyright notice and this permission notice appear in all copies."
    rows = [(k, f"Copyright someone\n\n{text}\n\nThe end") for k, text in enumerate(
        ["\n".join(textwrap.wrap(permission, 78)), conditions])]
    found = licenses.scan_licenses(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert {(row.doc_id, row.license, row.dice) for row in found} == {(0, "MIT", 1.0), (1, "ISC", 1.0)}


def test_licences_equal_comparing_every_stretch(spark):
    """Random lines around notices, some with words changed, and the forms that licences take in real files."""
    pick = np.random.default_rng(3)
    texts = [" ".join(["Released under the MIT License."] * 30), "// SPDX-License-Identifier: MIT", None, "", "license",
             "You may copy this book, which is licensed under the MIT License, as you like.",
             "GNU GENERAL PUBLIC LICENSE\n   Version 3, 29 June 2007\n\nEveryone may copy."]
    for _ in range(60):
        words = licenses.NOTICES[pick.integers(len(licenses.NOTICES))][1].split()
        for at in pick.integers(len(words), size=pick.integers(3)):
            words[at] = "other"
        texts.append(" ".join([*pick.choice(["the", "under", "license", "tree"], pick.integers(6)), *words, "and", "so"]))

    def pairs(text):
        words = re.sub(r"[\W_]+", " ", text.lower()).split()
        return [f"{a} {b}" for a, b in zip(words, words[1:])]

    def dice(a, b):
        return 2 * len(set(a) & set(b)) / (len(set(a)) + len(set(b)))

    notices = [(name, pairs(text)) for name, text in licenses.NOTICES]
    expected = {}
    for k, text in enumerate(texts):
        for no, passage in enumerate([*(text or "").split("\n"), *((text or "").split("\n\n") if "\n\n" in (text or "") else [])]):
            own = pairs(passage)
            best = max((max([dice(own, notice), *[dice(own[i:i + len(notice)], notice) for i in range(len(own)) if own[i] in notice]]), name)
                       for name, notice in notices)
            if best[0] >= 0.8:
                expected[k, no] = best[1], round(best[0], 9)
    rows = licenses.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")).collect()
    assert {(row.doc_id, row.passage_no): (row.license, round(row.dice, 9)) for row in rows} == expected
    assert [expected.get(key, [None])[0] for key in ((0, 0), (1, 0), (5, 0), (6, 4))] == ["MIT", "MIT", "MIT", "GPL-3.0"]


def test_fingerprints_compare_each_text_with_the_next(docs, nothing):
    texts = [text or "" for text in TEXTS]
    found = by_id(fingerprints.compare_with_next(docs))
    for k, text in enumerate(texts):
        third, following = len(text) // 3, texts[k - 1]
        changed = text[:len(text) - third] + following[:third]
        assert (found[k].n_chars, found[k].edited_sha256) == (len(text), hashlib.sha256(changed.encode()).hexdigest())
        own, new, other = (int(fingerprints.fingerprints([t])[0]) for t in (text, changed, following))
        assert (found[k].fp, found[k].edited_fp) == (own, new)
        assert found[k].near_next == pytest.approx(1 - ((own ^ other) % 2 ** 64).bit_count() / 64)
    assert fingerprints.compare_with_next(nothing).count() == 0


def test_permuted_tables_find_all_close_fingerprints(spark):
    pick = np.random.default_rng(9)
    stored = [int(v) for v in pick.integers(-2 ** 63, 2 ** 63, 50)]
    asked = [v ^ sum(1 << int(b) for b in pick.choice(63, k % 5, replace=False)) for k, v in enumerate(stored)]
    frames = [spark.createDataFrame([(v,) for v in values], "fp bigint") for values in (asked, stored)]
    expected = {(a, b) for a in asked for b in stored if ((a ^ b) % 2 ** 64).bit_count() <= 3}
    assert {(row.query, row.fp) for row in fingerprints.within_radius(*frames).collect()} == expected


def test_long_logs_full_of_addresses_take_seconds():
    text = "\n".join(f"10.{k % 250}.{k // 250 % 250}.7 get /page{k} ann{k}@example.org" for k in range(15_000))
    start = time.monotonic()
    regular, every = personal_data.all_spans(text, personal_data.SpanField())
    assert len(regular) == 30_000 and len(every) >= len(regular) and len(text) > 600_000
    assert time.monotonic() - start < 60


def test_pipeline_runs_on_columns_that_clash(spark, tmp_path):
    rows = [(k, f"{text} number{k}" if text else text, "en", "web" if k % 3 else "book", "mine", "its")
            for k, text in enumerate(TEXTS * 2)]
    docs = spark.createDataFrame(
        rows, "doc_id bigint, text string, lang string, source string, reading_block string, place string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert pieces and {piece.doc_id for piece in pieces} <= set(range(len(rows)))
