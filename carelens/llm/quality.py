"""Quality scores from supervised subword embeddings.

Words, pairs of neighbouring words and runs of three bytes are hashed to learned
vectors. Their average describes a document, and a softmax layer on it gives the score.
Both are trained together by stochastic gradient descent.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.llm.frames import held_out, read_table
from carelens.llm.learning import collect_features, count_pairs, sample_texts, sigmoid
from carelens.llm.words import blocks, mix, words_of

BUCKETS = 1 << 15  # of each of the three kinds
MOST_LABELLED = 5000
DIMENSIONS = 8
THRESHOLD = 0.3


def subwords(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Text and bucket of every feature.

    A pair of words is hashed by their difference, so that a repeated word has one
    bucket whatever the word is, and repetition can be learned.
    """
    words = words_of(texts)
    pairs = np.flatnonzero(words.text[:-1] == words.text[1:])
    difference = mix(words.hash[pairs + 1] - words.hash[pairs])
    b = words.data.astype(np.uint64)
    triples = mix((b[:-2] << np.uint64(16)) + (b[1:-1] << np.uint64(8)) + b[2:]) if len(b) > 2 else np.zeros(0, np.uint64)
    sizes = np.diff(words.offsets)
    owner = np.repeat(np.arange(words.n_texts), sizes)
    inside = np.flatnonzero(owner[:-2] == owner[2:]) if len(b) > 2 else np.zeros(0, np.int64)
    size = np.uint64(BUCKETS)
    text = np.concatenate([words.text, words.text[pairs], owner[inside]])
    return text, np.concatenate([words.hash % size, difference % size + size, triples[inside] % size + size + size]).astype(np.int64)


def counted_subwords(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return count_pairs(*subwords(texts), 3 * BUCKETS)


def fit_embeddings(text: np.ndarray, feature: np.ndarray, count: np.ndarray, label: np.ndarray, epochs: int = 12, batch: int = 32, rate: float = 2.0, seed: int = 7) -> tuple[np.ndarray, float]:
    """Train vectors and softmax layer; returns what each feature adds to the log-odds of label 1, and the bias."""
    rng = np.random.default_rng(seed)
    vectors = rng.uniform(-1, 1, (3 * BUCKETS, DIMENSIONS)).astype(np.float32) / DIMENSIONS
    layer, bias = np.zeros((DIMENSIONS, 2), np.float32), np.zeros(2, np.float32)
    total = np.bincount(text, count, len(label))
    starts = np.searchsorted(text, np.arange(len(label) + 1))
    filled = np.flatnonzero(total > 0)
    steps, done = epochs * -(-len(filled) // batch), 0
    for _ in range(epochs):
        order = rng.permutation(filled)
        for chosen in np.split(order, range(batch, len(order), batch)):
            at = np.concatenate([np.arange(starts[i], starts[i + 1]) for i in chosen])
            sizes = starts[chosen + 1] - starts[chosen]
            share = (count[at] / np.repeat(total[chosen], sizes)).astype(np.float32)[:, None]
            mean = np.add.reduceat(vectors[feature[at]] * share, np.cumsum(sizes) - sizes)
            logits = mean @ layer + bias
            error = np.exp(logits - logits.max(1, keepdims=True))
            error /= error.sum(1, keepdims=True)
            error[np.arange(len(chosen)), label[chosen]] -= 1
            step = rate * (1 - done / steps)
            down = np.repeat(error @ layer.T, sizes, 0) * share
            layer -= step * mean.T @ error / len(chosen)
            bias -= step * error.mean(0) * 0.1
            used, place = np.unique(feature[at], return_inverse=True)
            change = np.stack([np.bincount(place, down[:, k], len(used)) for k in range(DIMENSIONS)], 1)
            vectors[used] -= step * change.astype(np.float32)
            done += 1
    return vectors @ (layer[:, 1] - layer[:, 0]), float(bias[1] - bias[0])


def score_texts(odds: np.ndarray, bias: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            text, feature = subwords(batch.column("text"))
            total = np.bincount(text, minlength=batch.num_rows)
            score = sigmoid(np.bincount(text, odds[feature], batch.num_rows) / np.maximum(total, 1) + bias)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(score)], ["doc_id", "score"])

    return run


def score_quality(docs: DataFrame, labels: DataFrame, held: Column, threshold: float = THRESHOLD) -> DataFrame:
    """One row per document: ``doc_id``, ``held_out``, ``score`` (0 to 1), ``predicted`` (1 from ``threshold`` on).

    Learns from at most MOST_LABELLED labelled documents that aren't held out. Empty and
    null texts get the score of the bias alone. Without labels every score is 0.5.
    Repeated rows are scored as often as they occur.
    """
    sample = collect_features(sample_texts(docs, labels, "quality", held, MOST_LABELLED), counted_subwords)
    odds, bias = fit_embeddings(*sample) if len(sample[3]) else (np.zeros(3 * BUCKETS), 0.0)
    scored = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(score_texts(odds.astype(np.float32), bias), "doc_id long, score double")
    return scored.select("doc_id", held.alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))


def quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality of every document in ``documents``."""
    return score_quality(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels"), held_out(5, 0))
