"""Ranked search of whole texts for many items at once, by pipelined term partitioning.

Terms are dealt to owners by how common they are. Items travel from owner to owner, rare
terms first, in bundles: an item, its terms, and the scores that documents of one shard
have gathered so far. Each owner adds what its terms contribute. After each one, a bundle
drops the documents that its remaining terms can no longer lift into the best of the shard,
so the owners of common terms see few candidates, and the ranking stays exact.

All scores are integers, so they don't depend on the order in which they are added.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelens.llm.frames import read_table, saved
from carelens.llm.words import LETTERS_DIGITS, blocks, signed, words_of

BEST = 20
OWNED = (0.01, 0.1, 1.0)  # the largest share of documents that hold a term of each owner
SHARD_DOCUMENTS = 8192
BLOCK_ITEMS = 500
SLOTS = 1 << 20  # size of the filter that tells tasks which words any item may hold

BUNDLE = "block int, shard long, item_id long, terms array<long>, gains array<long>, tops array<long>, owners array<int>, rows array<long>, doc_ids array<long>, scores array<long>"


def slot_of(terms: np.ndarray) -> np.ndarray:
    return (terms & np.uint64(SLOTS - 1)).astype(np.int64)


def list_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in blocks(batches):
        words = words_of(batch.column("text"), LETTERS_DIGITS)
        yield pa.RecordBatch.from_arrays([batch.column("item_id").take(pa.array(words.text)), pa.array(signed(words.hash)), pa.array(slot_of(words.hash))], ["item_id", "term", "slot"])


def count_terms(wanted: np.ndarray):
    """Each text's number of words, and how often it holds each word whose slot is wanted."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            words = words_of(batch.column("text"), LETTERS_DIGITS)
            chosen = wanted[slot_of(words.hash)]
            text, term = words.text[chosen], words.hash[chosen]
            order = np.lexsort((term, text))
            text, term = text[order], term[order]
            first = np.flatnonzero(np.append(True, (np.diff(text) != 0) | (term[1:] != term[:-1]))[: len(text)])
            ends = pa.array(np.searchsorted(text[first], np.arange(batch.num_rows + 1)).astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), batch.column("doc_id"), pa.array(np.diff(words.bounds())),
                 pa.ListArray.from_arrays(ends, pa.array(signed(term[first]))), pa.ListArray.from_arrays(ends, pa.array(np.diff(first, append=len(text))))],
                ["row", "doc_id", "words", "terms", "times"],
            )

    return run


def lists(table: pa.Table, name: str) -> tuple[np.ndarray, np.ndarray]:
    """The values of a list column end to end, and where each row's begin and the last one's end."""
    column = table.column(name).combine_chunks()
    return column.flatten().to_numpy(), np.append(0, np.cumsum(column.value_lengths().to_numpy()))


def visit_owner(owner: int, best: int):
    """Add what the terms of one owner contribute to the bundles of one shard."""

    def run(bundles: pa.Table, postings: pa.Table) -> pa.Table:
        term, row, doc_id, part = (postings.column(c).to_numpy() for c in ("term", "row", "doc_id", "part"))
        (terms, slots), (gains, _), (tops, _), (owners, _) = (lists(bundles, c) for c in ("terms", "gains", "tops", "owners"))
        (held, ends), (held_ids, _), (held_scores, _) = (lists(bundles, c) for c in ("rows", "doc_ids", "scores"))
        rows, at = np.unique(np.concatenate([held, row]), return_index=True)
        ids = np.concatenate([held_ids, doc_id])[at]
        order = np.argsort(term, kind="stable")
        known, start = np.unique(term[order], return_index=True)
        start, place, part = np.append(start, len(term)), np.searchsorted(rows, row[order]), part[order]
        found = []
        for i in range(bundles.num_rows):
            score = np.zeros(len(rows), np.int64)
            score[np.searchsorted(rows, held[ends[i] : ends[i + 1]])] = held_scores[ends[i] : ends[i + 1]]
            own = slice(slots[i], slots[i + 1])
            here = owners[own] == owner
            for t, gain in zip(terms[own][here], gains[own][here]):
                k = np.searchsorted(known, t)
                if k < len(known) and known[k] == t:
                    score[place[start[k] : start[k + 1]]] += gain * part[start[k] : start[k + 1]]
            least = np.partition(score, -best)[-best] if len(score) > best else 0
            to_come = tops[own][owners[own] > owner].sum()
            found.append((kept := np.flatnonzero((score > 0) & (score + to_come >= least)), score[kept]))
        size = pa.array(np.append(0, np.cumsum([len(k) for k, _ in found])).astype(np.int32))
        kept, scores = (np.concatenate([x[i] for x in found]) for i in (0, 1))
        for name, values in (("rows", rows[kept]), ("doc_ids", ids[kept]), ("scores", scores)):
            bundles = bundles.set_column(bundles.column_names.index(name), name, pa.ListArray.from_arrays(size, pa.array(values, pa.int64())))
        return bundles

    return run


def rank_documents(docs: DataFrame, items: DataFrame, best: int = BEST, shard_documents: int = SHARD_DOCUMENTS, block_items: int = BLOCK_ITEMS) -> DataFrame:
    """The ``best`` documents for each item: ``item_id``, ``rank`` from 1, ``doc_id``, ``score``.

    Terms are runs of letters, digits and non-ASCII characters, A-Z in lower case. A term adds
    more the rarer it is, the oftener it stands in the document and the shorter that is.
    Equal scores rank by doc_id, null last. Items and documents without a common term are not
    returned, so null and empty texts never are. Rows that repeat an item_id, null included,
    are one item with the terms of all; rows that repeat a doc_id are ranked one by one.
    Other columns are ignored.
    """
    asked = saved(items.select(F.col("item_id").cast("long"), F.col("text").cast("string")).mapInArrow(list_terms, "item_id long, term long, slot long"))
    wanted = np.zeros(SLOTS, bool)
    wanted[[r.slot for r in asked.select("slot").distinct().collect()]] = True  # SLOTS numbers at most

    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.coalesce(F.col("doc_id").cast("long"), F.lit((1 << 63) - 1)).alias("doc_id"), F.col("text").cast("string"))
    counted = saved(rows.mapInArrow(count_terms(wanted), "row long, doc_id long, words long, terms array<long>, times array<long>"))
    n, total = counted.where("words > 0").agg(F.count("*"), F.coalesce(F.sum("words"), F.lit(1))).first()
    shards = n // shard_documents + 1
    norm = F.expr(f"75 + (25 * words * {n}L) div {total}L")
    postings = (
        counted.select("row", "doc_id", F.pmod(F.xxhash64("row"), F.lit(shards)).alias("shard"), norm.alias("norm"), F.explode(F.arrays_zip("terms", "times")).alias("held"))
        .select("row", "doc_id", "shard", F.col("held.terms").alias("term"), F.expr("(1000000000L * held.times) div (1000 * held.times + 12 * norm)").alias("part"))
    )

    # What each term adds at most tells bundles which documents are out of reach.
    slots = asked.groupBy("item_id", "term").agg(F.count("*").alias("times"))
    weight = F.floor(1000 * F.log((2.0 * n + 2) / (2 * F.col("holders") + 1)))
    known = postings.join(slots.select("term").distinct(), "term").groupBy("term").agg(F.count("*").alias("holders"), F.max("part").alias("most"))
    owner = sum((F.col("holders") > share * n).cast("int") for share in OWNED[:-1])
    known = saved(known.select("term", "most", weight.alias("weight"), owner.alias("owner")).where("weight > 0"))
    gains = slots.join(known, "term").select("item_id", F.struct("term", (F.col("times") * F.col("weight")).alias("gain"), (F.col("times") * F.col("weight") * F.col("most")).alias("top"), "owner").alias("slot"))
    bundles = gains.groupBy("item_id").agg(F.collect_list("slot").alias("slots"))
    item_blocks = bundles.count() // block_items + 1
    none = F.array().cast("array<long>")
    bundles = bundles.select(
        F.pmod(F.xxhash64("item_id"), F.lit(item_blocks)).cast("int").alias("block"), F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long"))).alias("shard"), "item_id",
        F.col("slots.term").alias("terms"), F.col("slots.gain").alias("gains"), F.col("slots.top").alias("tops"), F.col("slots.owner").alias("owners"), none.alias("rows"), none.alias("doc_ids"), none.alias("scores"))

    every_block = F.explode(F.sequence(F.lit(0), F.lit(item_blocks - 1))).alias("block")
    for k in range(len(OWNED)):
        owned = postings.join(known.where(F.col("owner") == k).select("term"), "term").select(every_block, "shard", "term", "row", "doc_id", "part")
        bundles = bundles.groupBy("block", "shard").cogroup(owned.groupBy("block", "shard")).applyInArrow(visit_owner(k, best), BUNDLE)

    first = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    scored = bundles.select("item_id", F.explode(F.arrays_zip("doc_ids", "scores")).alias("found")).select("item_id", F.col("found.doc_ids").alias("doc_id"), F.col("found.scores").alias("score"))
    ranked = scored.withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= best)
    return ranked.select("item_id", "rank", F.nullif("doc_id", F.lit((1 << 63) - 1)).alias("doc_id"), "score")


def search_benchmark(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The documents that rank highest for each item of ``benchmark``."""
    return rank_documents(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))
