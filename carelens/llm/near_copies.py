"""Similarity join of documents by the Jaccard similarity of their word n-gram sets.

Exact, in three steps that never form all pairs:

1. Each distinct set is split into so many segments that two linked sets must
   agree on a whole segment. Sets that share one fall into the same coarse group.
   Where sets may differ so much that segments get short, their rarest n-grams take
   the place of segments.
2. Inside a group, an inverted index answers T-occurrence searches with
   DivideSkip: short lists are merged, long ones are probed by binary search, and
   the sets that reach the required overlap are checked exactly.
3. Links become connected components.

Groups too large for one task are first compared with one pivot set. Only the sets
that the pivot doesn't link are then searched, in blocks, against the whole group.
"""

from __future__ import annotations

import math
from functools import partial
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.llm.frames import read_table, saved
from carelens.llm.graph import connected_components
from carelens.llm.rare_ngrams import likely_alike, rarest_ngrams
from carelens.llm.words import blocks, mix, signed, words_of

NGRAM = 3
PERCENT = 90
CORPUS_NGRAM, CORPUS_PERCENT = 5, 80  # what a corpus keeps only one document of
GROUP_NGRAMS = 2_000_000  # n-grams of one search block; sets the memory of a task


def ngram_sets(texts: pa.Array, ngram: int) -> list[np.ndarray]:
    """The sorted distinct n-gram hashes of each text; a text with fewer words counts as one n-gram of all its words."""
    words = words_of(texts)
    at, hashes = words.ngrams(ngram)
    bounds = words.bounds()
    cuts = np.searchsorted(words.text[at], np.arange(words.n_texts + 1))
    out = []
    for i in range(words.n_texts):
        if bounds[i + 1] - bounds[i] >= ngram:
            out.append(np.unique(hashes[cuts[i] : cuts[i + 1]]))
        else:
            own = words.hash[bounds[i] : bounds[i + 1]]
            place = np.arange(1, len(own) + 1, dtype=np.uint64)
            out.append(mix(np.array([(mix(own + place) * (place + np.uint64(7))).sum()], np.uint64)) if len(own) else own)
    return out


def size_classes(percent: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Smallest set size of each class, its number of segments, and how many of them may be empty without a signature.

    Linked sets whose smaller one has n members differ in at most n * (100 - percent) / percent
    members. With more segments than that, one segment is the same in both.
    """
    low = [1]
    while low[-1] < 1 << 40:
        low.append(max(low[-1] + 1, low[-1] * 13 // 10))
    low = np.array(low)
    differ = (np.append(low[1:], low[-1] * 2) - 1) * (100 - percent) // percent
    spare = np.where(differ >= 8, 2, 1)
    return low, np.where(differ > 0, differ + 1 + spare, 0), spare


def signatures(sets: list[np.ndarray], percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the segments of each set: index of the set, signature.

    Empty segments say nothing, so they count only for the rare sets that have more
    of them than the spare segments make up for.
    """
    low, segments, spare = size_classes(percent)
    sizes = np.array([len(x) for x in sets])
    own = np.searchsorted(low, sizes, "right") - 1
    reach = np.searchsorted(low, sizes * 100 // percent, "right") - 1  # larger partners meet it in their class
    who, out = [], []
    for size_class, chosen in ((own, sizes > 0), (reach, (sizes > 0) & (reach > own))):
        index = np.flatnonzero(chosen & (segments[np.maximum(size_class, 0)] > 0))
        if not len(index):
            continue
        kind = size_class[index]
        count = segments[kind]
        base = np.cumsum(count) - count
        members = np.concatenate([sets[i] for i in index])
        owner = np.repeat(np.arange(len(index)), sizes[index])
        slot = base[owner] + (mix(members) % count[owner].astype(np.uint64)).astype(np.int64)
        halves = [np.bincount(slot, (members >> np.uint64(s) & np.uint64(0xFFFFFFFF)).astype(float), count.sum()).astype(np.uint64) for s in (0, 32)]
        filled = np.bincount(slot, minlength=count.sum()) > 0
        of = np.repeat(np.arange(len(index)), count)
        place = np.arange(count.sum()) - base[of]
        empty = np.bincount(of, ~filled, len(index))
        keep = filled | (empty > spare[kind])[of]
        name = mix((kind[of] * 1_000_003 + place).astype(np.uint64))
        out.append(mix(mix(halves[0] + name) + halves[1])[keep])
        who.append(index[of][keep])
    return (np.concatenate(who), np.concatenate(out)) if who else (np.zeros(0, np.int64), np.zeros(0, np.uint64))


def describe_sets(ngram: int, percent: int | None):
    """Size and keys of each text's set, and its segments unless ``percent`` is None."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            sets = ngram_sets(batch.column("text"), ngram)
            who, found = signatures(sets if percent else [], percent or 100)
            order = np.argsort(who, kind="stable")
            ends = np.append(0, np.cumsum(np.bincount(who, minlength=len(sets)))).astype(np.int32)
            keys = [np.array([f(x) if len(x) else 0 for x in sets], np.uint64) for f in (lambda x: mix(x).sum(), lambda x: mix(x ^ np.uint64(0x5DEECE66D)).sum())]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([len(x) for x in sets], pa.int64()), *(pa.array(signed(k)) for k in keys), pa.ListArray.from_arrays(pa.array(ends), pa.array(signed(found[order])))],
                ["doc_id", "n_shingles", "key_a", "key_b", "signatures"],
            )

    return run


class Index:
    """Inverted lists over some sets, for T-occurrence searches.

    N-grams that most of the sets hold have the longest lists. They are kept by the sets that
    lack them instead, so many variants of one text don't make each other's searches slow.
    """

    def __init__(self, sets: list[np.ndarray], members: np.ndarray):
        self.members, self.sizes = members, np.array([len(sets[i]) for i in members])
        tokens = np.concatenate([sets[i] for i in members])
        owner = np.repeat(np.arange(len(members)), self.sizes)
        order = np.argsort(tokens, kind="stable")
        self.tokens, first = np.unique(tokens[order], return_index=True)
        self.owner, self.first = owner[order], np.append(first, len(order))
        held = np.diff(self.first)
        common = held * 2 > len(members)
        self.common = np.where(common, np.cumsum(common) - 1, -1)
        has = np.zeros((int(common.sum()), len(members)), bool)
        has[np.repeat(self.common[common], held[common]), self.owner[np.repeat(common, held)]] = True
        lacked, self.lacking = np.nonzero(~has)
        self.lacked = np.searchsorted(lacked, np.arange(len(has) + 1))
        self.common_held = has.sum(0)

    def count(self, lists: list[np.ndarray]) -> np.ndarray:
        return np.bincount(np.concatenate(lists), minlength=len(self.members)) if lists else np.zeros(len(self.members), np.int64)

    def common_overlap(self, wanted: np.ndarray) -> np.ndarray:
        """How many of some common n-grams each set holds, from the lists of those wanted or of those not, whichever are fewer."""
        inside = np.zeros(len(self.lacked) - 1, bool)
        inside[wanted] = True
        few = len(wanted) * 2 <= len(inside)
        chosen = np.flatnonzero(inside == few)
        held = len(chosen) - self.count([self.lacking[self.lacked[k] : self.lacked[k + 1]] for k in chosen])
        return held if few else self.common_held - held

    def search(self, query: np.ndarray, percent: int) -> np.ndarray:
        """The indexed sets with 100 * intersection >= percent * union."""
        size = len(query)
        need = -(-size * percent // 100)
        at = np.minimum(np.searchsorted(self.tokens, query), len(self.tokens) - 1)
        hit = at[self.tokens[at] == query]
        if len(hit) < need:
            return self.members[:0]
        common = self.common[hit]
        lists = sorted((self.owner[self.first[k] : self.first[k + 1]] for k in hit[common < 0]), key=len)
        common = common[common >= 0]
        left_over = need - len(common)  # what the other lists must give at least
        long = max(0, min(left_over - 1, int(left_over / (0.0085 * math.log2(len(lists[-1]) + 1) + 1)))) if lists else 0
        overlap = self.common_overlap(common) + self.count(lists[: len(lists) - long])
        who = np.flatnonzero(overlap >= need - long)
        overlap = overlap[who]
        for left, longer in zip(range(long, 0, -1), lists[len(lists) - long :], strict=True):
            if not len(who):
                break
            overlap = overlap + (longer[np.minimum(np.searchsorted(longer, who), len(longer) - 1)] == who)
            keep = overlap + left - 1 >= need
            who, overlap = who[keep], overlap[keep]
        return self.members[who[100 * overlap >= percent * (size + self.sizes[who] - overlap)]]


def search_group(nodes: np.ndarray, sets: list[np.ndarray], asks: np.ndarray, holds: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links that connect what is connected: each set that ``asks`` is searched among those that ``holds``.

    A set found from another one needs no second finding, so it leaves the index
    if it still asks itself; its own search then meets only sets not yet reached.
    """
    links, reached = [], np.zeros(len(sets), bool)
    live = holds.copy()
    index = Index(sets, np.flatnonzero(live)) if live.any() else None
    for root in np.flatnonzero(asks):
        if reached[root] or index is None:
            continue
        reached[root], waiting = True, [root]
        live[root] &= not asks[root]
        while waiting and live.any():
            if live.sum() * 2 < len(index.members):
                index = Index(sets, np.flatnonzero(live))
            query = waiting.pop()
            found = index.search(sets[query], percent)
            for other in found[live[found]]:
                if nodes[other] != nodes[query]:
                    links.append((int(nodes[query]), int(nodes[other])))
                if asks[other] and not reached[other]:
                    reached[other] = True
                    live[other] = False
                    waiting.append(other)
    return links


def find_links(ngram: int, percent: int):
    def run(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        sets = [x for part in blocks(table.to_batches()) for x in ngram_sets(part.column("text"), ngram)]
        flags = [table.column(c).to_numpy(zero_copy_only=False).astype(bool) for c in ("asks", "holds")]
        links = search_group(table.column("node").to_numpy(), sets, *flags, percent)
        return pa.table({"a": pa.array([x[0] for x in links], pa.int64()), "b": pa.array([x[1] for x in links], pa.int64())})

    return run


def compare_with_pivot(ngram: int, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            own, pivots = ngram_sets(batch.column("text"), ngram), ngram_sets(batch.column("pivot_text"), ngram)
            both = [len(np.intersect1d(a, b, assume_unique=True)) for a, b in zip(own, pivots, strict=True)]
            linked = [100 * n >= percent * (len(a) + len(b) - n) for n, a, b in zip(both, own, pivots, strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("node"), batch.column("pivot"), pa.array(linked, pa.bool_())], ["node", "pivot", "linked"])

    return run


def link_documents(docs: DataFrame, ngram: int = NGRAM, percent: int = PERCENT, group_ngrams: int = GROUP_NGRAMS, by_rare: bool = False) -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles`` (size of its set), ``component_id``.

    ``component_id`` is the smallest doc_id reachable by links, itself included.
    Words are runs without ASCII white space, A-Z in lower case. Documents without
    words link with nothing. Rows that repeat a doc_id are one node. A null doc_id
    takes its group's component, or null without one. Other columns are ignored.

    ``by_rare`` gathers documents by their rarest n-grams instead of segments. That counts all
    n-grams first and pays where linked documents may differ much. The result is the same.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    sets = saved(docs.mapInArrow(
        describe_sets(ngram, None if by_rare else percent), "doc_id long, n_shingles long, key_a long, key_b long, signatures array<long>"))
    keys = ["n_shingles", "key_a", "key_b"]
    distinct = saved(sets.where("n_shingles > 0").groupBy(*keys).agg(F.min("doc_id").alias("node")).where("node IS NOT NULL"))

    # Coarse groups: sets that share a segment or one of their rarest n-grams.
    if by_rare:
        docs, shared_ngrams = likely_alike(docs, sets, partial(ngram_sets, ngram=ngram), percent)
        signed_sets = saved(rarest_ngrams(docs, shared_ngrams, partial(ngram_sets, ngram=ngram), percent))
    else:
        signed_sets = sets.select("doc_id", F.explode("signatures").alias("signature"))
    segments = signed_sets.join(distinct.select(F.col("node").alias("doc_id")), "doc_id", "left_semi").select("signature", F.col("doc_id").alias("node"))
    shared = segments.groupBy("signature").agg(F.min("node").alias("low"), F.max("node").alias("high")).where("low < high")
    coarse = connected_components(segments.join(shared, "signature").where("node > low").select(F.col("node").alias("a"), F.col("low").alias("b")).distinct())
    sized = coarse.join(distinct.select("node", "n_shingles"), "node")
    totals = sized.groupBy("component").agg(F.ceil(F.sum("n_shingles") / group_ngrams).cast("int").alias("parts"))
    members = saved(sized.join(totals, "component").select("node", "component", "parts"))
    texts = docs.select(F.col("doc_id").cast("long").alias("node"), F.col("text").cast("string")).join(members, "node").dropDuplicates(["node"])

    # Groups of one part are searched whole; of larger ones, what the pivot doesn't link.
    whole = texts.where("parts = 1").select("component", F.lit(0).alias("i"), F.lit(0).alias("j"), "node", "text", F.lit(True).alias("asks"), F.lit(True).alias("holds"))
    links = None
    if members.where("parts > 1").limit(1).count():
        large = saved(texts.where("parts > 1"))
        pivot = large.where("node = component").select("component", F.col("node").alias("pivot"), F.col("text").alias("pivot_text"))
        compared = saved(large.join(pivot, "component").select("node", "pivot", "text", "pivot_text").mapInArrow(compare_with_pivot(ngram, percent), "node long, pivot long, linked boolean"))
        links = compared.where("linked AND node <> pivot").select(F.col("node").alias("a"), F.col("pivot").alias("b"))
        part = F.pmod(F.xxhash64("node"), F.col("parts")).cast("int")
        asking = large.join(compared.where("NOT linked").select("node"), "node", "left_semi")
        counts = asking.groupBy("component").agg(F.max(F.col("parts")).alias("all"), F.count("*").alias("n"))
        average = large.groupBy("component").agg(F.count("*").alias("size")).join(counts, "component").select("component", F.ceil(F.col("n") * F.col("all") / F.col("size")).cast("int").alias("asking_parts"))
        asks = asking.join(average, "component").select("component", F.pmod(F.xxhash64("node"), F.col("asking_parts")).cast("int").alias("i"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("j"), "node", "text", F.lit(True).alias("asks"), F.lit(False).alias("holds"))
        holds = large.join(average, "component").select("component", F.explode(F.sequence(F.lit(0), F.col("asking_parts") - 1)).alias("i"), part.alias("j"), "node", "text", F.lit(False).alias("asks"), F.lit(True).alias("holds"))
        whole = whole.unionByName(asks).unionByName(holds)
    found = whole.groupBy("component", "i", "j").applyInArrow(find_links(ngram, percent), "a long, b long")
    linked = connected_components(found if links is None else found.unionByName(links))

    nodes = distinct.join(linked, "node", "left").select(*keys, F.coalesce("component", "node").alias("component_id"))
    return sets.select("doc_id", *keys).join(nodes, keys, "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def near_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The component of near copies of every document in ``documents``."""
    return link_documents(read_table(spark, sf_dir, "documents"))


def keep_one_per_component(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop all but the document with the smallest doc_id of each component of near copies."""
    extra = link_documents(docs, CORPUS_NGRAM, CORPUS_PERCENT, by_rare=True).where("component_id <> doc_id").select("doc_id").distinct()
    return docs.join(extra, "doc_id", "left_anti").select(*docs.columns)
