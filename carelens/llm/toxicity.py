"""Toxicity scores learned from confirmed toxic examples and unlabelled text.

Nobody confirms that a text is harmless, so the classifier never sees negatives. Its
risk estimator takes them from unlabelled text and subtracts the share of toxic text
hidden there, by the class prior. The corrected part of the risk can't be negative;
where it would be, the step goes back, which keeps the learner from overfitting.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.llm.frames import held_out, read_table
from carelens.llm.learning import collect_features, count_pairs, sample_texts, sigmoid
from carelens.llm.words import LETTERS_DIGITS, blocks, mix, words_of

BUCKETS = 1 << 20
STEM_BYTES = 6
STEM_SHARES = (1 / 300, 1 / 100, 1 / 30)
MOST_TOXIC = 3000
MOST_UNLABELLED = 8000
THRESHOLD = 0.3


def text_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct features of each text: its words, their stems, and stems that make up a notable share of it.

    A stem is the first bytes of a word. Shares don't grow with a text's length, so long texts don't collect odds by chance.
    """
    words = words_of(texts, LETTERS_DIGITS)
    stem = np.zeros(len(words.hash), np.uint64)
    for k in range(STEM_BYTES):
        at = words.start + k
        stem = stem * np.uint64(257) + np.where(at < words.end, words.data[np.minimum(at, len(words.data) - 1)], 0) + np.uint64(1)
    size, length = np.uint64(BUCKETS), np.bincount(words.text, minlength=words.n_texts)
    text, stem, count = count_pairs(words.text, mix(stem) % size, BUCKETS)
    features = [(words.text, words.hash % size), (text, stem)]
    for level, share in enumerate(STEM_SHARES, 1):
        often = count >= length[text] * share
        features.append((text[often], mix(stem[often].astype(np.uint64) + size * np.uint64(level)) % size))
    return count_pairs(np.concatenate([x[0] for x in features]), np.concatenate([x[1].astype(np.int64) for x in features]), BUCKETS)


def fit_positive_unlabelled(toxic: tuple, unlabelled: tuple, prior: float, steps: int = 400, rate: float = 0.1, sparse: float = 0.002) -> tuple[np.ndarray, float]:
    """Weights of the words and a bias that minimise the non-negative positive-unlabelled risk under logistic loss.

    ``toxic`` and ``unlabelled`` are (text, word, number of texts). A text's words count
    once each. ``sparse`` is the weight of an absolute-value penalty. Only words in more than the square root of the number of toxic texts
    get a weight, so that a few near copies can't make their words look toxic.
    """
    (p_text, p_word, p_n), (u_text, u_word, u_n) = toxic, unlabelled
    words, texts = np.unique(p_word, return_counts=True)
    words = words[texts > np.sqrt(p_n)]
    known = [np.isin(x, words) for x in (p_word, u_word)]
    p_text, u_text = p_text[known[0]], u_text[known[1]]
    p_at, u_at = (np.searchsorted(words, x[k]) for x, k in zip((p_word, u_word), known, strict=True))
    weights = np.zeros(len(words) + 1)
    weights[-1] = np.log(prior / (1 - prior))
    mean, square = np.zeros_like(weights), np.zeros_like(weights)

    def slope(text, at, each):
        return np.append(np.bincount(at, each[text], len(words)), each.sum())

    for step in range(1, steps + 1):
        p = np.bincount(p_text, weights[p_at], p_n) + weights[-1]
        u = np.bincount(u_text, weights[u_at], u_n) + weights[-1]
        negative = np.logaddexp(0, u).mean() - prior * np.logaddexp(0, p).mean()
        down = slope(u_text, u_at, sigmoid(u) / u_n) - prior * slope(p_text, p_at, sigmoid(p) / p_n)
        gradient = down - prior * slope(p_text, p_at, sigmoid(-p) / p_n) if negative >= 0 else -down
        mean, square = 0.9 * mean + 0.1 * gradient, 0.99 * square + 0.01 * gradient**2
        pace = rate / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
        weights -= pace * mean / (1 - 0.9**step)
        weights[:-1] = np.sign(weights[:-1]) * np.maximum(np.abs(weights[:-1]) - sparse * pace[:-1], 0)
    table = np.zeros(BUCKETS, np.float32)
    table[words] = weights[:-1]
    return table, float(weights[-1])


def score_texts(table: np.ndarray, bias: float):
    used = np.flatnonzero(table)
    values = table[used]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weight = np.zeros(BUCKETS, np.float32)
        weight[used] = values
        for batch in blocks(batches):
            text, word, _ = text_words(batch.column("text"))
            score = sigmoid(np.bincount(text, weight[word], batch.num_rows) + bias)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(score)], ["doc_id", "score"])

    return run


def score_toxicity(docs: DataFrame, labels: DataFrame, held: Column, threshold: float = THRESHOLD) -> DataFrame:
    """One row per document: ``doc_id``, ``held_out``, ``score`` (0 to 1), ``predicted`` (1 from ``threshold`` on).

    Learns from at most MOST_TOXIC confirmed texts and MOST_UNLABELLED others, none of
    them held out. The class prior is the share of toxic texts among labelled ones.
    Empty and null texts get the score of a text without known words. Without a
    confirmed toxic text every score is 0. Repeated rows are scored as often as they occur.
    """
    marked = labels.where("toxic IS NOT NULL")
    confirmed = sample_texts(docs, marked.where("toxic = 1"), "toxic", held, MOST_TOXIC)
    anything = sample_texts(docs, docs.select("doc_id", F.lit(0).alias("any")), "any", held, MOST_UNLABELLED)
    share = marked.where(~held).agg(F.avg(F.col("toxic").cast("double"))).first()[0]
    toxic, unlabelled = ((x[0], x[1], len(x[3])) for x in (collect_features(confirmed, text_words), collect_features(anything, text_words)))
    table, bias = np.zeros(BUCKETS, np.float32), -np.inf
    if toxic[2] and unlabelled[2]:
        table, bias = fit_positive_unlabelled(toxic, unlabelled, min(max(share, 0.001), 0.999))
    scored = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(score_texts(table, bias), "doc_id long, score double")
    return scored.select("doc_id", held.alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))


def toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document in ``documents``."""
    return score_toxicity(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels"), held_out(4, 2))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that the toxicity classifier accepts."""
    rejected = score_toxicity(docs, read_table(spark, sf_dir, "labels"), held_out(4, 2)).where("predicted = 1").select("doc_id").distinct()
    return docs.join(rejected, "doc_id", "left_anti").select(*docs.columns)
