"""Bounded samples of labelled documents for the learners, and common numeric steps."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def sample_texts(docs: DataFrame, labels: DataFrame, label: str, held: Column, most: int) -> DataFrame:
    """At most ``most`` labelled documents: ``text``, ``label``.

    Documents are chosen by a hash of their id, so the sample is the same for any
    partitioning. Null labels and ids, null texts and held-out documents are left out.
    Of equal texts only one is returned.
    """
    marked = labels.select("doc_id", F.col(label).alias("label")).where("label IS NOT NULL").dropDuplicates(["doc_id"])
    chosen = docs.select("doc_id").where(~held).distinct().join(marked, "doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    return docs.where("text IS NOT NULL").select("doc_id", F.col("text").cast("string")).join(F.broadcast(chosen), "doc_id").groupBy("text").agg(F.min("label").alias("label"))


def collect_features(sample: DataFrame, features: Callable[[pa.Array], tuple[np.ndarray, np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Compute features on the executors and bring them to the learner: text, feature, count (sorted by text) and label of each text."""
    from carelens.llm.words import blocks

    def run(batches):
        for batch in blocks(batches):
            text, feature, count = features(batch.column("text"))
            ends = pa.array(np.searchsorted(text, np.arange(batch.num_rows + 1)).astype(np.int32))
            lists = [pa.ListArray.from_arrays(ends, pa.array(x.astype(np.int32))) for x in (feature, count)]
            yield pa.RecordBatch.from_arrays([*lists, batch.column("label")], ["feature", "count", "label"])

    table = sample.select("text", F.col("label").cast("int")).mapInArrow(run, "feature array<int>, count array<int>, label int").toArrow().combine_chunks()
    sizes = np.array([len(x) for x in table.column("feature")], np.int64)
    flat = [np.concatenate([x.values.to_numpy() for x in table.column(c)] or [np.zeros(0, np.int32)]) for c in ("feature", "count")]
    return np.repeat(np.arange(len(sizes)), sizes), *flat, table.column("label").to_numpy()


def count_pairs(text: np.ndarray, feature: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct (text, feature) pairs in order, and how often each occurs."""
    pairs, count = np.unique(text.astype(np.int64) * buckets + feature.astype(np.int64), return_counts=True)
    return pairs // buckets, pairs % buckets, count


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))
