"""Vector search against a full comparison, and mixing against its targets, on made-up rows."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from ledgermart.llm import mixing
from ledgermart.llm.vector_search import nearest_by_product


def test_search_equals_comparing_all_vectors(spark):
    pick = np.random.default_rng(2)
    vectors = {k: pick.normal(size=20).round(1).tolist() for k in range(300)}
    vectors |= {k: vectors[5] for k in range(300, 320)}  # ties
    odd = [(900, None), (901, [None] * 20), (902, [float("nan")] * 20), (903, [float("inf")] * 20)]
    df = spark.createDataFrame([*vectors.items(), *odd], "vec_id bigint, embedding array<double>")
    whole = {k: np.floor(np.array(v) * 1024).astype(int) for k, v in vectors.items()}
    expected = set()
    for query in range(0, 320, 50):
        best = sorted((-int(whole[query] @ v), k) for k, v in whole.items() if k != query)[:10]
        expected |= {(query, rank, k, -score) for rank, (score, k) in enumerate(best, 1)}
    found = nearest_by_product(df, F.col("vec_id") % 50 == 0, shard_vectors=70, query_block=3).collect()
    assert {tuple(row) for row in found} == expected and len(found) == len(expected)
    assert nearest_by_product(df.limit(0), F.col("vec_id") % 50 == 0).count() == 0


def test_exponent_meets_its_target():
    shares = [0.7, 0.2, 0.1]
    tempered = mixing.tempered(shares, mixing.find_exponent(shares, least_entropy=1.0))
    assert mixing.entropy(tempered) == pytest.approx(1.0, abs=1e-6)
    limited = mixing.tempered(shares, mixing.find_exponent(shares, max_repeats=2.0))
    assert max(mixing.repeats(shares, limited)) == pytest.approx(2.0, abs=1e-6)


def test_mixing_keeps_all_documents_and_repeats_small_sources(spark):
    rows = [(k, "word " * 20, "big" if k % 10 else None if k % 20 else "small", k) for k in range(1000)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string, copy int")
    mixed = mixing.mix_sources(docs, block_tokens=5000)
    counts = {row.source: (row.n, row.d) for row in mixed.groupBy("row.source").agg(
        F.count("*").alias("n"), F.countDistinct("row.doc_id").alias("d")).collect()}
    assert counts["big"] == (900, 900)
    for source in ("small", None):
        assert counts[source][1] == 50 and 95 <= counts[source][0] <= 105
    assert mixed.select("row.*").columns == docs.columns
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_mixed_documents_keep_their_place_in_the_reading_order(spark):
    docs = spark.createDataFrame([(k, "word " * 20, f"s{k % 3}") for k in range(30)], "doc_id bigint, text string, source string")
    mixed = corpus_pipeline.mix_sources(spark, docs, "")
    assert mixed.columns == [*docs.columns, *corpus_pipeline.ORDER]
    assert mixed.where("reading_block is null or reading_place is null").count() == 0
