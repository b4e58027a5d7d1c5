"""Removal of passages that stand in several documents.

A run of twenty words that occurs more than once in the corpus is repeated. The first
occurrence, by doc_id and place, stays, and words that any other one covers are removed,
wherever sentences begin or end.

Runs overlap, so a row for each would take many times the corpus's space. Neighbours are kept
together instead: every run has an anchor, the shorter run inside it with the smallest hash, and
neighbours mostly share theirs. The choice depends on the words alone, so equal runs have equal
anchors, and such a stretch of runs is compared only with others that have its anchor. Equal
stretches are settled at once; only where stretches differ are their runs compared one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelens.llm.frames import read_table
from carelens.llm.words import blocks, buffer_of, mix, powers, signed, words_of

LEAST_WORDS = 20
ANCHOR_WORDS = 8
RUN_BYTES = 6  # of a run's hash; runs are only compared with those of the same anchor

STRETCHES = "anchor long, doc_id long, version int, place int, words int, runs binary"


def first_rows(batch: pa.RecordBatch) -> pa.RecordBatch:
    """A batch by ``doc_id`` and ``version``, each pair once."""
    ids, versions = (batch.column(c).to_numpy() for c in ("doc_id", "version"))
    order = np.lexsort((versions, ids))
    new = np.append(True, (np.diff(ids[order]) != 0) | (np.diff(versions[order]) != 0))
    return batch.take(pa.array(order[new]))


def stretches(least: int, short: int):
    """Runs of ``least`` words in stretches that share an anchor of ``short`` words, with the hashes of their runs.

    Stretches that stand earlier in the same block of texts are known to be repeated. They come without hashes,
    neighbours as one, so a passage that stands everywhere has few rows to compare.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in map(first_rows, blocks(batches)):
            words = words_of(batch.column("text"))
            at, hashes = words.ngrams(short)
            width = least - short + 1
            if len(at) < width:
                continue
            windows = np.lib.stride_tricks.sliding_window_view(hashes, width)
            inside = np.flatnonzero(words.text[at[: len(windows)]] == words.text[at[width - 1 :]])
            if not len(inside):
                continue
            begin, anchor = at[inside], inside + windows.argmin(1)[inside]
            head = np.flatnonzero(np.append(True, np.diff(anchor) != 0))
            count = np.diff(np.append(head, len(begin)))
            scale, back = powers(len(words.hash))
            total = np.append(np.uint64(0), np.cumsum(words.hash * scale))
            hash_of = lambda start, stop: mix((total[stop] - total[start]) * back[start])

            place, size = begin[head], count + least - 1
            text = words.text[place]
            _, first = np.unique(hash_of(place, place + size) ^ mix(count), return_index=True)
            new = np.zeros(len(head), bool)
            new[first] = True
            old = np.flatnonzero(~new)
            apart = np.append(True, (np.diff(old) > 1) | (np.diff(text[old]) != 0))[: len(old)]
            opens, closes = old[apart], old[np.append(apart[1:], True)[: len(old)]]

            rows = np.append(np.flatnonzero(new), opens)
            ids, start = batch.column("doc_id").to_numpy()[text[rows]], place - words.bounds()[text]
            spread = mix(mix(ids[new.sum() :].astype(np.uint64)) + start[opens].astype(np.uint64))
            keys = hash_of(begin, begin + least)[np.repeat(new, count)].astype("<u8").view(np.uint8).reshape(-1, 8)[:, :RUN_BYTES]
            ends = np.append(0, np.cumsum(count[new]) * RUN_BYTES).astype(np.int32)
            runs = pa.Array.from_buffers(pa.binary(), int(new.sum()), [None, pa.py_buffer(ends), pa.py_buffer(np.ascontiguousarray(keys))])
            yield pa.RecordBatch.from_arrays([
                pa.array(signed(np.append(hashes[anchor[head[new]]], spread))),
                pa.array(ids),
                batch.column("version").take(pa.array(text[rows])),
                pa.array(start[rows].astype(np.int32)),
                pa.array(np.append(size[new], place[closes] + size[closes] - place[opens]).astype(np.int32)),
                pa.concat_arrays([runs, pa.nulls(len(opens), pa.binary())]),
            ], ["anchor", "doc_id", "version", "place", "words", "runs"])

    return run


def repeated_words(parts: DataFrame, least: int) -> DataFrame:
    """The words that repeated runs cover: ``doc_id``, ``version``, ``place`` of the first one and their number, ``words``."""
    order = ["doc_id", "version", "place"]
    # Rows of one document and place are the same occurrence, so they share a rank.
    equal = F.rank().over(Window.partitionBy("anchor", "runs").orderBy(*order))
    differing = F.count_if((F.col("nth") == 1) & F.col("runs").isNotNull()).over(Window.partitionBy("anchor"))
    settled = F.col("runs").isNull() | (F.col("nth") > 1)
    ranked = parts.repartition("anchor").withColumn("nth", equal).withColumn("differing", differing).where(settled | (F.col("differing") > 1))
    whole = F.array(F.struct(F.lit(None).cast("binary").alias("run"), "place", "words"))
    single = F.transform(F.sequence(F.lit(0), F.col("words") - least), lambda k: F.struct(
        F.substring("runs", k * RUN_BYTES + 1, F.lit(RUN_BYTES)).alias("run"), (F.col("place") + k).alias("place"), F.lit(least).alias("words")))
    pieces = ranked.select("anchor", "doc_id", "version", F.explode(F.when(settled, whole).otherwise(single)).alias("piece")).select("anchor", "doc_id", "version", "piece.*")
    again = F.rank().over(Window.partitionBy("anchor", "run").orderBy(*order)) > 1
    return pieces.withColumn("again", again).where("run IS NULL OR again").select(*order, "words")


def cut_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts without the words in ``ranges``, each with the white space after it."""
    for batch in blocks(batches):
        texts, ranges = batch.column("text"), batch.column("ranges")
        words, (raw, offsets) = words_of(texts), buffer_of(texts)
        packed = ranges.flatten().to_numpy()
        row = np.repeat(np.arange(batch.num_rows), pc.fill_null(pc.list_value_length(ranges), 0).to_numpy())
        begin = words.bounds()[row] + (packed >> 32)
        edges = np.bincount(begin, minlength=len(words.hash) + 1) - np.bincount(begin + (packed & 0xFFFFFFFF), minlength=len(words.hash) + 1)
        gone = np.flatnonzero(np.cumsum(edges)[:-1] > 0)
        follows = np.minimum(np.append(words.start, len(raw))[gone + 1], offsets[words.text[gone] + 1])  # the next word, or the text's end
        edges = np.bincount(words.start[gone], minlength=len(raw) + 1) - np.bincount(follows, minlength=len(raw) + 1)
        kept = np.cumsum(edges)[:-1] == 0
        ends = np.append(0, np.cumsum(kept))[offsets]
        left = pa.Array.from_buffers(pa.large_string(), batch.num_rows, [None, pa.py_buffer(ends), pa.py_buffer(raw[kept])]).cast(pa.string())
        removed = np.diff(offsets) - np.diff(ends)
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pc.if_else(pc.is_valid(texts), left, None), pa.array(removed)], ["doc_id", "text", "removed_bytes"])


def remove_repeated(docs: DataFrame, least: int = LEAST_WORDS, short: int = ANCHOR_WORDS) -> DataFrame:
    """One row per document: ``doc_id``, ``text`` without repeated passages, ``removed_bytes``.

    A later copy of a whole document ends up empty. Null texts stay null; texts of fewer
    than ``least`` words stay as they are. Rows that repeat a doc_id with the same text
    count as one document, those with another text as a document of their own.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).withColumn("version", F.hash("text"))
    parts = docs.where("doc_id IS NOT NULL").mapInArrow(stretches(least, short), STRETCHES)
    packed = F.shiftleft(F.col("place").cast("long"), 32) + F.col("words")
    ranges = repeated_words(parts, least).groupBy("doc_id", "version").agg(F.collect_set(packed).alias("ranges"))
    return docs.join(ranges, ["doc_id", "version"], "left").select("doc_id", "text", "ranges").mapInArrow(cut_texts, "doc_id long, text string, removed_bytes long")


def without_repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """``documents`` with every repeated passage kept only where it stands first."""
    return remove_repeated(read_table(spark, sf_dir, "documents"))
