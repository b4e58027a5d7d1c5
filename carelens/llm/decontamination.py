"""Benchmark items that leaked into documents, word for word or rephrased.

Documents are cut into overlapping passages of a few dozen words. Passages and benchmark
items become TF-IDF vectors over the benchmark's vocabulary, and a randomised singular
value decomposition, computed on the executors, gives the latent space in which they are
compared. A large benchmark gets several spaces of few items each, so short rephrased
items stand out in it as they do in a small one. Passages near an item are then checked on their words: how much of the item
stands there in order, and whether its answer does.

Word counts, latent spaces and the search all cover every document. Items of few words have
no passage of their own to compare, so they are also looked up word for word. Each character
of a script that is written without spaces counts as a word.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.llm.frames import read_table
from carelens.llm.words import LETTERS_DIGITS, Words, blocks, buffer_of, words_of

STEP = 16  # a passage is two steps long
COMMON = 0.003  # words that occur more often than this in a step say little
RAREST = 8  # but so many words of each item always count
LEAST_WORDS = 3  # telling words that a passage needs to be compared
RANK = 128
SPARE = 32  # random directions beyond RANK, which make the largest ones exact
SLICE = 64  # words whose vectors are added up together
COSINE = 0.65
SAME_WORDS = 0.8  # share of an item that is a leak by itself
SOME_WORDS, ANSWER = 0.5, 0.8  # or with the answer
SHORT_ITEM = 12  # items of up to so many words are also looked up word for word
LEAST_REPHRASED = 8  # of fewer words, only the item itself is a leak: some of them in order stand in many clean texts
LONG_ITEM = 64  # longer ones are compared in sections as long as a passage
ITEMS_PER_SEARCH = 2000
ITEMS_PER_SPACE = 100  # fewer than RANK, so that a space tells all its items apart


@dataclass
class Items:
    """Benchmark items as word hashes, with the words of their answers and the common vocabulary."""

    ids: list
    words: list[np.ndarray]
    answers: list[np.ndarray]
    vocabulary: np.ndarray
    filter: np.ndarray

    def find(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        return find_known(self.vocabulary, self.filter, words)


def filter_of(vocabulary: np.ndarray) -> np.ndarray:
    seen = np.zeros(1 << 20, bool)
    seen[(vocabulary & np.uint64(0xFFFFF)).astype(np.int64)] = True
    return seen


def find_known(vocabulary: np.ndarray, seen: np.ndarray, words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Positions of a vocabulary's words, and which ones they are."""
    at = np.flatnonzero(seen[(words.hash & np.uint64(0xFFFFF)).astype(np.int64)])
    place = np.minimum(np.searchsorted(vocabulary, words.hash[at]), len(vocabulary) - 1)
    same = vocabulary[place] == words.hash[at]
    return at[same], place[same]


UNSPACED = r"([\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}])"
# First bytes of the characters of these scripts in UTF-8; a few others share them.
UNSPACED_FIRST = np.isin(np.arange(256), [0xE0, 0xE1, *range(0xE3, 0xEA), 0xEF, 0xF0])


def item_words(texts: pa.Array) -> Words:
    """Words of letters and digits; each character of a script that is written without spaces is one."""
    raw, offsets = buffer_of(texts)
    at = np.flatnonzero(UNSPACED_FIRST[raw])
    if len(at):
        some = np.zeros(len(texts), bool)
        some[np.searchsorted(offsets, at, "right") - 1] = True
        mask = pa.array(some)
        texts = pc.replace_with_mask(texts, mask, pc.replace_substring_regex(texts.filter(mask), UNSPACED, r" \1 "))
    return words_of(texts, LETTERS_DIGITS)


def answer_of(text: str) -> str:
    """The part of an item that gives its result away: its last sentence."""
    sentences = [x for x in re.split(r"(?<=[.!?:])\s+|(?<=[。！？：])|\n+", text) if re.search(r"\w", x)]
    return sentences[-1] if sentences else ""


def read_items(rows: list) -> Items:
    split = lambda texts: [x for w in [item_words(pa.array(texts, pa.string()))] for x in np.split(w.hash, w.bounds()[1:-1])]
    texts = [r["text"] for r in rows]
    words, answers = split(texts), split([answer_of(x) for x in texts])
    vocabulary = np.unique(np.concatenate(words))
    return Items([r["item_id"] for r in rows], words, answers, vocabulary, filter_of(vocabulary))


def steps_of(words: Words, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the step that each position lies in, and the first step of each text; texts are one step apart."""
    bounds = words.bounds()
    first = np.append(0, np.cumsum(-(-np.diff(bounds) // STEP) + 1))
    text = words.text[at]
    return first[text] + (at - bounds[text]) // STEP, first


def count_words(items: Items):
    """How often each word occurs; the number of steps comes as word -1."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size, passages = len(items.vocabulary), 0
        counts = np.zeros(size, np.int64)
        for batch in blocks(batches):
            words = item_words(batch.column("text"))
            _, word = items.find(words)
            counts += np.bincount(word, minlength=size)
            passages += len(words.hash) // STEP + 1
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(-1, size)), pa.array(np.append(passages, counts))], ["word", "n"])

    return run


def passage_vectors(space: Space, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Vectors of all passages with enough telling words: first step, vector, and the first step of each text."""
    table = space.table
    at, word = space.find(words)
    step, first = steps_of(words, at)
    if not len(step):
        return step, np.zeros((0, table.shape[1]), np.float32), first
    filled, start, count = np.unique(step, return_index=True, return_counts=True)
    follows = np.append(filled[1:] == filled[:-1] + 1, False)
    total = count + np.where(follows, np.append(count[1:], 0), 0)
    chosen = total >= LEAST_WORDS
    needed = chosen | np.append(False, (chosen & follows)[:-1])
    used = np.repeat(needed, count)
    vectors = np.zeros((len(filled), table.shape[1]), np.float32)
    if needed.any():
        vectors[needed] = np.add.reduceat(table[word[used]], np.cumsum(count[needed]) - count[needed])
    vectors[:-1][follows[:-1]] += vectors[1:][follows[:-1]] if len(filled) else 0
    return filled[chosen], vectors[chosen], first


@dataclass
class Space:
    """The items that are compared in one latent space, which of their words are telling, and each word's weight and vector."""

    items: Items
    telling: np.ndarray
    weights: np.ndarray
    table: np.ndarray | None = None

    def __post_init__(self):
        self.places = np.flatnonzero(self.telling)
        self.known = self.items.vocabulary[self.places]
        self.filter = filter_of(self.known)

    def find(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Positions of the telling words, and which words of the vocabulary they are."""
        at, word = find_known(self.known, self.filter, words)
        return at, self.places[word]

    def random(self, width: int, seed: int = 11) -> np.ndarray:
        return np.random.default_rng(seed).normal(size=(len(self.weights), width)).astype(np.float32)

    def probe(self, width: int) -> np.ndarray:
        return self.random(width) * self.weights[:, None]


def sketch(spaces: list[Space], width: int):
    """One task's part of the product of the passages' matrix, its transpose and a random matrix, for each space and slice of words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        probes = [x.probe(width) for x in spaces]
        totals = [np.zeros_like(x) for x in probes]
        for batch in blocks(batches):
            words = item_words(batch.column("text"))
            for space, probe, total in zip(spaces, probes, totals, strict=True):
                at, word = space.find(words)
                step, _ = steps_of(words, at)
                order = np.argsort(word, kind="stable")
                if len(step):
                    filled, start, of = np.unique(step, return_index=True, return_inverse=True)
                    products = np.add.reduceat(probe[word], start)[of[order]]
                    own, begin = np.unique(word[order], return_index=True)
                    total[own] += np.add.reduceat(products, begin) * space.weights[own, None]
        for k, total in enumerate(totals):
            starts = range(0, len(total), SLICE)
            columns = [pa.array([k] * len(starts), pa.int32()), pa.array(starts, pa.int32()), pa.array([total[i : i + SLICE].tobytes() for i in starts], pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["space", "first", "part"])

    return run


def add_parts(key: tuple, parts: pa.Table) -> pa.Table:
    total = np.sum([np.frombuffer(x.as_py(), np.float32) for x in parts.column("part")], 0, dtype=np.float64)
    return pa.table({"space": [key[0]], "first": [key[1]], "part": pa.array([total.astype(np.float32).tobytes()], pa.binary())})


def leading_directions(random: np.ndarray, product: np.ndarray, rank: int) -> np.ndarray:
    """The singular vectors with the largest values of a symmetric matrix, from its product with a random one."""
    small = random.T @ product
    values, vectors = np.linalg.eigh((small + small.T) / 2)
    keep = values > values[-1] * 1e-6
    return np.linalg.svd(product @ (vectors[:, keep] / np.sqrt(values[keep])), full_matrices=False)[0][:, :rank]


def ordered_share(part: np.ndarray, region: np.ndarray) -> float:
    """Share of ``part`` that stands in ``region`` in the same order: longest common subsequence, with a bit for each word."""
    if not len(part):
        return 0.0
    places: dict[int, int] = {}
    for k, word in enumerate(part.tolist()):
        places[word] = places.get(word, 0) | 1 << k
    full = (1 << len(part)) - 1
    open_bits = full
    for word in region.tolist():
        hit = open_bits & places.get(word, 0)
        open_bits = ((open_bits + hit) | (open_bits - hit)) & full
    return (len(part) - open_bits.bit_count()) / len(part)


class ShortItems:
    """Items of a few words, found word for word at the places of one of their words, the rarest."""

    def __init__(self, items: Items, counts: np.ndarray):
        self.items, self.by_word = items, {}
        for number, words in enumerate(items.words):
            if 2 <= len(words) <= SHORT_ITEM:
                places = np.searchsorted(items.vocabulary, words)
                anchor = int(np.argmin(counts[places]))
                self.by_word.setdefault(int(places[anchor]), []).append((number, anchor))
        self.anchors = np.array(sorted(self.by_word), np.int64)

    def find(self, words: Words) -> Iterator[tuple[int, int, int]]:
        """Text, item and first word of each item's first place in each text."""
        if not len(self.anchors):
            return
        at, word = self.items.find(words)
        known = np.isin(word, self.anchors)
        at, word = at[known], word[known]
        order = np.argsort(word, kind="stable")
        found, start = np.unique(word[order], return_index=True)
        for anchor_word, places in zip(found.tolist(), np.split(at[order], start[1:]), strict=True) if len(found) else ():
            for item, anchor in self.by_word[anchor_word]:
                wanted = self.items.words[item]
                begin = places - anchor
                begin = begin[(begin >= 0) & (begin + len(wanted) <= len(words.hash))]
                for k, value in enumerate(wanted):
                    begin = begin[(words.hash[begin + k] == value) & (words.text[begin + k] == words.text[begin])]
                texts, first = np.unique(words.text[begin], return_index=True)
                yield from zip(texts.tolist(), [item] * len(texts), begin[first].tolist(), strict=True)


def search(spaces: list[Space], short: ShortItems):
    targets = []
    for space in spaces:
        sections = []
        for k, words in enumerate(space.items.words):
            if len(words) > LONG_ITEM:
                sections += [(k, words[i : i + 2 * STEP]) for i in range(0, len(words), 2 * STEP)]
            elif len(words) >= LEAST_REPHRASED:
                sections.append((k, words))
        sums = np.zeros((len(sections), space.table.shape[1]), np.float32)
        for row, (_, words) in zip(sums, sections, strict=True):
            places = np.searchsorted(space.items.vocabulary, words)
            row += space.table[places[space.telling[places]]].sum(0)
        targets.append((np.array([k for k, _ in sections], np.int64), sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-9)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            words = item_words(batch.column("text"))
            bounds = words.bounds()
            whole = {(t, short.items.ids[i]): (1.0, 1.0, 1.0, place - int(bounds[t])) for t, i, place in short.find(words)}
            for space, (owner, target) in zip(spaces, targets, strict=True):
                items, best = space.items, {}
                step, vectors, first = passage_vectors(space, words)
                cosine = vectors @ target.T / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
                for passage, section in zip(*np.nonzero(cosine >= COSINE), strict=True):
                    text, item = int(np.searchsorted(first, step[passage], "right")) - 1, int(owner[section])
                    if best.get((text, item), (0.0,))[0] == 1:
                        continue
                    wanted = items.words[item]
                    place = int(bounds[text] + (step[passage] - first[text]) * STEP)
                    region = words.hash[max(bounds[text], place - len(wanted)) : min(bounds[text + 1], place + 2 * STEP + len(wanted))]
                    share, answer = ordered_share(wanted, region), ordered_share(items.answers[item], region)
                    if share >= SAME_WORDS or share >= SOME_WORDS and answer >= ANSWER:
                        best[text, item] = max(best.get((text, item), (0.0,)), (share, answer, float(cosine[passage, section]), place - int(bounds[text])))
                for (t, i), x in best.items():
                    whole[t, items.ids[i]] = max(whole.get((t, items.ids[i]), x), x)
            rows = [(batch.column("doc_id")[t].as_py(), i, *x) for (t, i), x in whole.items()]
            columns = list(zip(*rows, strict=True)) or [()] * 6
            kinds = [pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.float64(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["doc_id", "item_id", "share", "answer_share", "cosine", "near_word"])

    return run


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents that contain benchmark items, one row per document and item.

    ``share`` and ``answer_share`` tell how much of the item and of its answer stands in
    the document in order, ``near_word`` where. Items of less than two words and null or
    empty texts match nothing. Rows that repeat a doc_id are searched one by one, and a null
    doc_id is returned as such. Items are searched in blocks of ITEMS_PER_SEARCH, each against
    all documents.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.lower("text").alias("text"))
    benchmark = benchmark.select(F.col("item_id").cast("long"), F.lower("text").alias("text")).where(F.col("text").rlike(r"[\p{L}\p{N}]")).distinct()
    count = benchmark.count()
    searches = max(1, -(-count // ITEMS_PER_SEARCH))
    out = docs.sparkSession.createDataFrame([], "doc_id long, item_id long, share double, answer_share double, cosine double, near_word long")
    for number in range(searches if count else 0):
        rows = benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(searches)) == number).orderBy("item_id", "text").collect()
        if rows:
            out = out.unionByName(search_block(docs, rows)) if number else search_block(docs, rows)
    return out


def space_of(items: Items, counts: np.ndarray, passages: float) -> Space:
    """Choose the telling words of some items and weigh them."""
    telling = counts <= max(COMMON * passages, 3)
    for words in items.words:
        own = np.unique(np.searchsorted(items.vocabulary, words))
        telling[own[np.argsort(counts[own], kind="stable")[:RAREST]]] = True
    return Space(items, telling, np.where(telling, np.log1p(passages / (counts + 1)), 0).astype(np.float32))


def search_block(docs: DataFrame, rows: list) -> DataFrame:
    every = read_items(rows)
    counted = docs.mapInArrow(count_words(every), "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).collect()
    counts = np.zeros(len(every.vocabulary) + 1)
    for row in counted:
        counts[row["word"]] = row["n"]
    passages = max(counts[-1], 1)
    number = -(-len(rows) // ITEMS_PER_SPACE)
    groups = [read_items(rows[k::number]) for k in range(number)]
    spaces = [space_of(x, counts[np.searchsorted(every.vocabulary, x.vocabulary)], passages) for x in groups]

    short = ShortItems(every, counts)

    width = RANK + SPARE
    totals = [np.zeros((len(x.weights), width), np.float32) for x in spaces]
    parts = docs.select("text").mapInArrow(sketch(spaces, width), "space int, first int, part binary")
    for row in parts.groupBy("space", "first").applyInArrow(add_parts, "space int, first int, part binary").collect():
        totals[row["space"]][row["first"] : row["first"] + SLICE] = np.frombuffer(row["part"], np.float32).reshape(-1, width)
    for space, total in zip(spaces, totals, strict=True):
        # The items are passages too; without them the space would miss words that only they have.
        probe, scale = space.probe(width), max(float(np.linalg.norm(total)), 1.0)
        own = np.zeros_like(probe)
        for words in space.items.words:
            at = np.unique(np.searchsorted(space.items.vocabulary, words))
            own[at] += probe[at].sum(0) * space.weights[at, None]
        product = own + total * (float(np.linalg.norm(own)) / scale / 4)
        basis = leading_directions(space.random(width).astype(float), product.astype(float), RANK)
        space.table = (basis * space.weights[:, None]).astype(np.float32)
    return docs.mapInArrow(search(spaces, short), "doc_id long, item_id long, share double, answer_share double, cosine double, near_word long")


def leaked_items(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Items of ``benchmark`` that stand in ``documents``."""
    return find_leaks(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents without benchmark items.

    Rows are told apart by id and text together, so a null or repeated doc_id neither
    saves a row with an item nor costs one without.
    """
    row = F.xxhash64(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    leaks = find_leaks(docs.select(row.alias("doc_id"), "text"), read_table(spark, sf_dir, "benchmark")).select(F.col("doc_id").alias("_leaking_row")).distinct()
    return docs.join(leaks, row == F.col("_leaking_row"), "left_anti")
