"""Quality score of documents: logistic regression over hashed word n-grams.

The model is trained with follow-the-regularised-leader updates on labelled
documents and scores a text as a sparse dot product.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermart.llm.language import held_out
from ledgermart.llm.textio import map_blocks, read_table, texts_of
from ledgermart.llm.words import mixed, split_words

BITS = 18
_BIAS = 0
_REPEAT = np.uint64(0x51ED270B0B9F4E6D)


def ngram_features(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows, feature numbers and values of the words and word pairs of each text, plus a constant.

    A word that repeats the one before gives a pair feature shared by all such words. Values are the square
    roots of counts over the text's number of words, so every text has length one but for pairs.
    """
    words = split_words(texts)
    before = np.roll(words.hash, 1)
    paired = np.flatnonzero((np.roll(words.text, 1) == words.text) & (np.arange(len(words.text)) > 0))
    pairs = np.where(words.hash[paired] == before[paired], _REPEAT,
                     mixed(before[paired] * np.uint64(3) + words.hash[paired]))
    rows = np.concatenate([words.text, words.text[paired]])
    number = np.concatenate([words.hash, pairs]) >> np.uint64(64 - BITS)
    keys, counts = np.unique((rows.astype(np.uint64) << np.uint64(BITS)) | number, return_counts=True)
    rows, number = (keys >> np.uint64(BITS)).astype(np.int64), (keys & np.uint64((1 << BITS) - 1)).astype(np.int64)
    values = np.sqrt(counts / np.maximum(words.per_text, 1)[rows])
    every = np.arange(len(texts))
    return np.concatenate([every, rows]), np.concatenate([np.full(len(texts), _BIAS), number]), \
        np.concatenate([np.ones(len(texts)), values])


def document_features(labelled: DataFrame) -> DataFrame:
    """``doc_id, label, number, value`` for rows of ``doc_id, text, label``: each text's features as packed arrays."""
    def work(block):
        texts = texts_of(block)
        rows, number, values = ngram_features(texts)
        order = np.argsort(rows, kind="stable")
        bounds = np.searchsorted(rows[order], np.arange(1, len(texts)))
        return {"doc_id": block.column(0), "label": block.column(2),
                "number": [x.tobytes() for x in np.split(number[order].astype(np.int32), bounds)],
                "value": [x.tobytes() for x in np.split(values[order].astype(np.float32), bounds)]}

    return map_blocks(labelled, work, "doc_id bigint,label double,number binary,value binary")


def fit_ftrl(features: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, epochs: int = 3, alpha: float = 0.3,
             beta: float = 1.0, l1: float = 0.05, l2: float = 0.1) -> np.ndarray:
    """Weights by FTRL-proximal updates, one document (feature numbers and values) at a time in the given order."""
    z, n = np.zeros(1 << BITS), np.zeros(1 << BITS)

    def weights(zi, ni):
        return np.where(np.abs(zi) <= l1, 0.0, (np.sign(zi) * l1 - zi) / ((beta + np.sqrt(ni)) / alpha + l2))

    for _ in range(epochs):
        for (at, x), label in zip(features, labels):
            zi, ni = z[at], n[at]
            w = weights(zi, ni)
            gradient = (1 / (1 + np.exp(-np.clip(w @ x, -35, 35))) - label) * x
            grown = ni + gradient * gradient
            z[at] = zi + gradient - (np.sqrt(grown) - np.sqrt(ni)) / alpha * w
            n[at] = grown
    return weights(z, n).astype(np.float32)


def fit_quality(labelled: DataFrame, sample_docs: int = 12_000, sample_chars: int = 20_000) -> np.ndarray:
    """Train on at most about ``sample_docs`` of the rows (``doc_id``, ``text``, ``label`` 0 or 1).

    The sample is taken by a hash of the id; of a longer text, the first ``sample_chars`` characters teach.
    Features are made where the texts are read; one task trains on them, since each update needs the one before. Without labelled rows all weights are zero.
    """
    rows = labelled.where(F.col("label").isin(0, 1))
    share = min(1.0, sample_docs / max(1, rows.select("doc_id").count()))
    sample = (rows.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
              .select(F.col("doc_id").cast("bigint"), F.substring(F.coalesce("text", F.lit("")), 1, sample_chars).alias("text"),
                      F.col("label").cast("double")))

    def train(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.assign(order=frame["doc_id"] * 2654435761 % (1 << 32)).sort_values(["order", "doc_id", "number"])
        features = [(np.frombuffer(a, np.int32), np.frombuffer(b, np.float32)) for a, b in zip(frame["number"], frame["value"])]
        fitted = fit_ftrl(features, frame["label"].to_numpy())
        return pd.DataFrame({"weights": [fitted.tobytes()]})

    found = document_features(sample).groupBy().applyInPandas(train, "weights binary").collect()
    return np.frombuffer(bytes(found[0][0]), np.float32) if found else np.zeros(1 << BITS, np.float32)


def score_quality(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """``doc_id, score`` for each row (``doc_id``, ``text``); null text scores as empty text does."""
    def work(block):
        texts = texts_of(block)
        rows, number, values = ngram_features(texts)
        total = np.bincount(rows, weights[number] * values, len(texts))
        return {"doc_id": block.column(0), "score": 1 / (1 + np.exp(-np.clip(total, -35, 35)))}

    return map_blocks(docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")), work,
                      "doc_id bigint,score double")


def predict_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document, learning from two of three folds of the labelled ones."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, sf_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    learn = labels.where(~held_out("doc_id", 3, 1)).groupBy("doc_id").agg(F.max("label").alias("label"))
    weights = fit_quality(docs.join(learn, "doc_id"))
    return score_quality(docs, weights).select(
        "doc_id", held_out("doc_id", 3, 1).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
