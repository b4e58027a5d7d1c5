"""Which documents can be alike at all, told by their rarest word n-grams.

Order all n-grams from rare to common. Two sets that share a given part of their members then
share one among the first few of each: with 80 %, among the first fifth and one more. N-grams that stand in a
single document come first, so a document with more than a fifth of such n-grams is like no other.
To find these documents, a part of the n-grams is enough: each carries the doc_id of a holder along, and
when it turns up only once, that document has an n-gram of its own. All n-grams are then counted in the
documents that are left, which are few in most corpora.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carelens.llm.frames import saved
from carelens.llm.words import blocks, signed

COUNTED_BYTES = 2 << 20
NAME_BITS = np.uint64((1 << 40) - 1)  # shorter names take less space; n-grams that share one count as held by several


def held_ngrams(sets_of, percent: int):
    """Some of the n-grams of a block, each with its holder, or null where several texts of the block hold it.

    Their number is 5/3 of the part of its n-grams that a document may have for itself alone.
    """
    named = np.uint64(min(300, 5 * (100 - percent)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, most=COUNTED_BYTES):
            sets = [np.unique(x[x % np.uint64(300) < named] & NAME_BITS) for x in sets_of(batch.column("text"))]
            tokens, first, count = np.unique(np.concatenate(sets), return_index=True, return_counts=True)
            row = np.searchsorted(np.cumsum([len(x) for x in sets]), first, "right")
            holder = batch.column("doc_id").take(pa.array(row, pa.int64(), mask=count > 1))
            yield pa.RecordBatch.from_arrays([pa.array(signed(tokens)), holder], ["token", "holder"])

    return run


def count_ngrams(sets_of):
    """How many texts of a block hold each n-gram."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, most=COUNTED_BYTES):
            tokens, count = np.unique(np.concatenate(sets_of(batch.column("text"))), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(signed(tokens)), pa.array(count.astype(np.int32))], ["token", "holders"])

    return run


def ngrams_of(sets_of, percent: int):
    """All n-grams of each text, and how many of them texts like it may lack."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            sets = sets_of(batch.column("text"))
            ends = pa.array(np.append(0, np.cumsum([len(x) for x in sets])).astype(np.int32))
            spare = pa.array([len(x) - -(-len(x) * percent // 100) for x in sets], pa.int32())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), spare, pa.ListArray.from_arrays(ends, pa.array(signed(np.concatenate(sets))))], ["doc_id", "spare", "tokens"])

    return run


def likely_alike(docs: DataFrame, sets: DataFrame, sets_of, percent: int) -> tuple[DataFrame, DataFrame]:
    """The documents that may be like another one, and all n-grams that several of them hold (``token``, ``holders``).

    ``sets_of`` gives the distinct n-gram hashes of each text of an Arrow array, ``sets`` their
    number (``doc_id``, ``n_shingles``). Rows that repeat a doc_id all stay.
    """
    held = docs.mapInArrow(held_ngrams(sets_of, percent), "token long, holder long")
    single = held.groupBy("token").agg(F.count("*").alias("n"), F.min("holder").alias("doc_id")).where("n = 1 AND doc_id IS NOT NULL")
    own = single.groupBy("doc_id").agg(F.count("*").alias("own"))
    spare = F.col("n_shingles") - F.ceil(F.col("n_shingles") * percent / 100)
    rows = sets.where("n_shingles > 0").groupBy("doc_id").agg(F.count("*").alias("rows"), F.max(spare).alias("spare"))
    likely = saved(rows.join(own, "doc_id", "left").where("rows > 1 OR own IS NULL OR own <= spare").select("doc_id"))
    alike = saved(docs.join(likely, "doc_id", "left_semi"))
    counts = alike.mapInArrow(count_ngrams(sets_of), "token long, holders int")
    return alike, counts.groupBy("token").agg(F.sum("holders").alias("holders")).where("holders > 1")


def rarest_ngrams(docs: DataFrame, shared: DataFrame, sets_of, percent: int) -> DataFrame:
    """``doc_id`` and ``signature``: any two documents (``doc_id``, ``text``) whose sets are alike have one in common."""
    rows = saved(docs.mapInArrow(ngrams_of(sets_of, percent), "doc_id long, spare int, tokens array<long>").withColumn("row", F.monotonically_increasing_id()))
    held = rows.select("row", "doc_id", "spare", F.explode("tokens").alias("token")).join(shared, "token", "left")
    place = F.row_number().over(Window.partitionBy("row").orderBy(F.asc_nulls_first("holders"), "token"))
    return held.withColumn("place", place).where("place <= spare + 1 AND holders IS NOT NULL").select("doc_id", F.col("token").alias("signature"))
