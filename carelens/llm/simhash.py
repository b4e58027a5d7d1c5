"""Near copies by SimHash: documents whose 64-bit fingerprints differ in few bits.

Two fingerprints that differ in at most two bits agree on two of their four 16-bit
blocks. Joining on every pair of blocks therefore meets all of them, and the few
candidates are verified by counting bits. Blocks shared by very many fingerprints
would form too many pairs; there, fingerprints meet on common neighbours instead.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.llm.frames import read_table, saved
from carelens.llm.graph import connected_components
from carelens.llm.words import blocks, signed, words_of

SHINGLE = 3
SEED = 42
DISTANCE = 2
BLOCK_PAIRS = [0xFFFF << 16 * i | 0xFFFF << 16 * j for i, j in combinations(range(4), 2)]
LARGE = 65  # from here on, pairs of a block outnumber the neighbours of its fingerprints
LANES = np.uint64(0x0101010101010101)


def shingle_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """XXH64 of every run of three words joined by spaces, repeats included, and how many each text has."""
    words = words_of(texts)
    count = np.diff(words.bounds())
    runs = np.where(count > 0, np.maximum(count - SHINGLE + 1, 1), 0)
    # The words end to end with one space after each.
    size = words.end - words.start
    begin = np.cumsum(size + 1) - size - 1
    joined = np.full(int((size + 1).sum()), 32, np.uint8)
    shift = np.repeat(words.start - begin, size)
    place = np.arange(size.sum()) + np.repeat(np.arange(len(size)), size)
    joined[place] = words.data[place + shift]
    text = np.repeat(np.arange(len(runs)), runs)
    first = words.bounds()[text] + np.arange(len(text)) - np.repeat(np.cumsum(runs) - runs, runs)
    last = np.minimum(first + SHINGLE, words.bounds()[text + 1]) - 1
    data, digest = joined.tobytes(), xxhash.xxh64_intdigest
    spans = zip(begin[first].tolist(), (begin + size)[last].tolist())
    return np.fromiter((digest(data[a:b], SEED) for a, b in spans), np.uint64, len(text)), runs


def fingerprints(texts: pa.Array) -> np.ndarray:
    """A bit is set if it is set in over half of the text's hashes; texts without words get zero."""
    hashes, runs = shingle_hashes(texts)
    found = np.zeros(len(runs), np.uint64)
    if not len(hashes):
        return found
    # Eight one-byte counters are added at a time, so a sum may take 255 hashes at most.
    text = np.repeat(np.arange(len(runs)), runs)
    within = np.arange(len(text)) - np.repeat(np.cumsum(runs) - runs, runs)
    starts = np.flatnonzero(within % 255 == 0)
    texts_at = np.flatnonzero(np.diff(text[starts], prepend=-1))
    some = np.flatnonzero(runs)
    for bit in range(8):
        sums = np.add.reduceat(hashes >> np.uint64(bit) & LANES, starts)
        ones = np.add.reduceat(sums.astype("<u8").view(np.uint8).reshape(-1, 8).astype(np.int64), texts_at)
        most = (2 * ones > runs[some, None]).astype(np.uint64)
        found[some] |= (most << np.arange(bit, 64, 8, dtype=np.uint64)).sum(1, dtype=np.uint64)
    return found


def fingerprint_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in blocks(batches):
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(signed(fingerprints(batch.column("text"))))], ["doc_id", "print"])


def close_pairs(prints: DataFrame, large: int = LARGE) -> DataFrame:
    """Links ``a``, ``b`` between the ``node`` values of distinct fingerprints (``print``) that connect all close ones.

    Every link is between fingerprints at most two bits apart. Blocks with more than
    ``large`` fingerprints are not searched in pairs: each fingerprint names itself
    and its 64 neighbours at one bit. Those that name the same value, 65 at most, are
    close to each other, and all close ones have such a value in common.
    """
    keyed = prints.select("node", "print", F.posexplode(F.array(*(F.col("print").bitwiseAND(F.lit(m - (m >> 63 << 64)).cast("long")) for m in BLOCK_PAIRS))).alias("blocks", "value"))
    sizes = keyed.groupBy("blocks", "value").agg(F.count("*").alias("size")).where("size > 1")
    shared = saved(keyed.join(sizes, ["blocks", "value"]))
    left, right = (shared.where(F.col("size") <= large).select("blocks", "value", F.col("node").alias(n), F.col("print").alias(f"print_{n}")) for n in "ab")
    pairs = left.join(right, ["blocks", "value"]).where((F.col("a") < F.col("b")) & (F.bit_count(F.col("print_a").bitwiseXOR(F.col("print_b"))) <= DISTANCE))
    crowded = shared.where(F.col("size") > large).select("node", "print").distinct()
    near = F.concat(F.array("print"), F.transform(F.sequence(F.lit(0), F.lit(63)), lambda k: F.col("print").bitwiseXOR(F.call_function("shiftleft", F.lit(1).cast("long"), k))))
    met = crowded.select("node", F.explode(near).alias("near")).groupBy("near").agg(F.collect_list("node").alias("nodes")).where("size(nodes) > 1")
    stars = met.select(F.array_min("nodes").alias("a"), F.explode("nodes").alias("b")).where("a < b")
    return pairs.select("a", "b").unionByName(stars).distinct()


def link_fingerprints(docs: DataFrame, large: int = LARGE) -> DataFrame:
    """One row per document: ``doc_id``, ``fingerprint`` (16 hex digits), ``component_id``.

    ``component_id`` is the smallest doc_id reachable over fingerprints at most two bits
    apart, itself included. Words are runs without ASCII white space, A-Z in lower case.
    Null and blank texts have fingerprint zero and link like any other. Rows that repeat
    a doc_id are each judged by their own text. A null doc_id takes its group's component,
    or null without one. Other columns are ignored.
    """
    prints = saved(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(fingerprint_texts, "doc_id long, print long"))
    distinct = saved(prints.groupBy("print").agg(F.min("doc_id").alias("node")).where("node IS NOT NULL"))
    linked = connected_components(close_pairs(distinct, large))
    groups = distinct.join(linked, "node", "left").select("print", F.coalesce("component", "node").alias("component_id"))
    return prints.join(groups, "print", "left").select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def similar_fingerprints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The component of close fingerprints of every document in ``documents``."""
    return link_fingerprints(read_table(spark, sf_dir, "documents"))
