"""Packing documents into token sequences of a fixed length with little padding.

Shortest-pack-first over the histogram of lengths: only counts of lengths are packed,
so the planning takes the same small memory for any number of documents. Each pattern
of lengths is then filled with documents by their rank among those of equal length.
"""

from __future__ import annotations

import heapq
import os
import zlib
from collections import defaultdict
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.llm.frames import read_table, saved
from carelens.llm.words import blocks, kept_by_worker

MOST_TOKENS = 4096
END_OF_TEXT = 2
CACHED_WORDS = 1_000_000  # words whose ids a worker remembers at a time


def pack_histogram(counts: dict[int, int], most: int) -> list[tuple[tuple[int, ...], int]]:
    """Patterns of lengths with the number of sequences that use each.

    Lengths are placed longest first, each into the sequences with the least
    tokens, if they have room; all sequences of one pattern are treated together.
    """
    by_total: dict[int, list[tuple[tuple[int, ...], int]]] = defaultdict(list)
    for length in sorted(counts, reverse=True):
        left = counts[length]
        open_totals = [t for t in by_total if t + length <= most]
        heapq.heapify(open_totals)
        while left and open_totals:
            total = open_totals[0]
            if not by_total[total]:
                heapq.heappop(open_totals)
                continue
            pattern, number = by_total[total].pop()
            taken = min(number, left)
            if taken < number:
                by_total[total].append((pattern, number - taken))
            if not by_total[total + length] and total + 2 * length <= most:
                heapq.heappush(open_totals, total + length)
            by_total[total + length].append(((*pattern, length), taken))
            left -= taken
        each = most // length
        if left // each:
            by_total[each * length].append(((length,) * each, left // each))
        if left % each:
            by_total[left % each * length].append(((length,) * (left % each), 1))
    return [x for total in sorted(by_total) for x in by_total[total]]


def slots(patterns: list[tuple[tuple[int, ...], int]]) -> list[tuple[int, int, int, int]]:
    """For each length, runs of ranks: length, first rank, first sequence, offset in the sequence."""
    out, used, sequence = [], defaultdict(int), 0
    for pattern, number in patterns:
        offset = 0
        for length in pattern:
            out.append((length, used[length], sequence, offset))
            used[length] += number
            offset += length
        sequence += number
    return sorted(out)


class WordIds:
    """Token ids of texts through the ids of their words.

    The tokenizer lowers case and never joins what white space parts, nor a word and the
    punctuation after it. So each distinct word is encoded once and looked up from then on.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.ids, self.starts = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def places(self, words: list[str]) -> np.ndarray:
        """Where the ids of each distinct word are kept; new words are encoded first."""
        new = [x for x in words if x not in self.known]
        if len(self.known) + len(new) > CACHED_WORDS:
            self.forget()
            new = words
        if new:
            found = [x.ids for x in self.tokenizer.encode_batch_fast(new, add_special_tokens=False)]
            self.known.update(zip(new, range(len(self.known), len(self.known) + len(new)), strict=True))
            self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(found), np.uint32)])
            self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum([len(x) for x in found])])
        return np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        texts = pc.fill_null(texts, "")
        parted = pc.replace_substring_regex(pc.ascii_lower(texts), r"(\pL)([.,;:!?]+)(\s|$)", r"\1 \2\3")
        split = pc.split_pattern(pc.replace_substring(parted, "\n", " "), " ")
        words = split.flatten().dictionary_encode()
        at = self.places(words.dictionary.to_pylist())[words.indices.to_numpy()]
        length = self.starts[at + 1] - self.starts[at]
        after = np.append(0, np.cumsum(length))
        ids = self.ids[np.arange(after[-1], dtype=np.int32) + np.repeat((self.starts[at] - after[:-1]).astype(np.int32), length)]
        bounds = after[split.offsets.to_numpy()]
        # Encoded whole: texts with what may be a special token, matched before all else, or with a letter that becomes two in lower case.
        special = pc.match_substring_regex(texts, r"<\||İ").to_pylist()
        for k, whole in enumerate(special):
            yield np.array(self.tokenizer.encode(texts[k].as_py(), add_special_tokens=False).ids, np.uint32) if whole else ids[bounds[k] : bounds[k + 1]]


def cut_pieces(tokenizer: str, most: int, end: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = kept_by_worker("word ids", tokenizer, lambda: WordIds(tokenizer))
        for batch in blocks(batches):
            rows = []
            for doc, ids in zip(batch.column("doc_id").to_pylist(), words.encode(batch.column("text")), strict=True):
                ids = np.append(ids, np.uint32(end)).astype("<u4")
                for start in range(0, len(ids), most):
                    piece = ids[start : start + most]
                    rows.append((doc, start, len(piece), zlib.crc32(piece.tobytes()), len(ids)))
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*rows, strict=True)], ["doc_id", "start", "length", "ids_crc32", "doc_tokens"])

    return run


def place_pieces(table: list[tuple[int, int, int, int]]):
    lengths, firsts, sequences, offsets = (np.array(x, np.int64) for x in zip(*table, strict=True))
    begins = np.searchsorted(lengths, np.arange(lengths.max() + 2))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = (batch.column(c).to_numpy() for c in ("length", "rank"))
            run_of = np.zeros(len(rank), np.int64)
            for own in np.unique(length):
                chosen = length == own
                low, high = begins[own], begins[own + 1]
                run_of[chosen] = low + np.searchsorted(firsts[low:high], rank[chosen], "right") - 1
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in batch.schema.names if c != "rank"), pa.array(sequences[run_of] + rank - firsts[run_of]), pa.array(offsets[run_of])],
                [*(c for c in batch.schema.names if c != "rank"), "sequence_id", "offset"],
            )

    return run


def pack_documents(docs: DataFrame, tokenizer: str, most: int = MOST_TOKENS, end: int = END_OF_TEXT) -> DataFrame:
    """One row per piece of a document: ``doc_id``, ``start``, ``length``, ``ids_crc32``, ``doc_tokens``, ``sequence_id``, ``offset``.

    ``tokenizer`` is a vocabulary file that every executor can read. Each document's ids
    end with ``end``; an empty or null text has that id alone. Longer documents are cut
    every ``most`` ids. Repeated rows are packed as often as they occur; other columns
    are ignored. An empty table gives no rows.
    """
    schema = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"
    pieces = saved(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(cut_pieces(tokenizer, most, end), schema))
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}  # at most one row per length
    if not counts:
        return pieces.withColumns({"sequence_id": F.lit(0).cast("long"), "offset": F.lit(0).cast("long")})

    # Ranks among pieces of one length: inside small parts first, then by the parts' sizes, so no length is sorted in one task.
    parts = max(1, sum(counts.values()) // 20_000)
    keyed = pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "start"), F.lit(parts)))
    ahead = keyed.groupBy("length", "part").count().selectExpr("length", "part", "sum(count) OVER (PARTITION BY length ORDER BY part) - count AS ahead")
    ranked = keyed.selectExpr("*", "row_number() OVER (PARTITION BY length, part ORDER BY doc_id, start) - 1 AS inside").join(ahead, ["length", "part"])
    columns = [c.strip().split()[0] for c in schema.split(",")]
    ranked = ranked.select(*columns, (F.col("inside") + F.col("ahead")).alias("rank"))
    return ranked.mapInArrow(place_pieces(slots(pack_histogram(counts, most))), schema + ", sequence_id long, offset long")


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All ``documents`` packed into training sequences."""
    return pack_documents(read_table(spark, sf_dir, "documents"), default_tokenizer())


def pack_corpus(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return pack_documents(docs, default_tokenizer())
