"""Near copies where very many documents are alike or share single phrases, on texts made up for the tests."""

import random
import time

import numpy as np
import pyarrow as pa

from carelens.llm import near_copies
from carelens.llm.rare_ngrams import likely_alike


def variants(count: int) -> list[str]:
    """One text with a few words changed, more in some copies than in others."""
    rng = random.Random(5)
    words = [f"w{k}" for k in range(400)]
    return [" ".join(rng.choice(["x", "y", str(n)]) if rng.random() < share else w for w in words) for n in range(count) for share in [rng.random() * 0.06]]


def test_many_variants_of_one_text_are_searched_quickly():
    sets = near_copies.ngram_sets(pa.array(variants(1500)), 5)
    every = np.ones(len(sets), bool)
    began = time.process_time()
    links = near_copies.search_group(np.arange(len(sets)), sets, every, every, 80)
    assert time.process_time() - began < 15

    tokens = np.unique(np.concatenate(sets))
    holds = np.zeros((len(sets), len(tokens)), np.float32)
    for row, own in zip(holds, sets, strict=True):
        row[np.searchsorted(tokens, own)] = 1
    overlap, sizes = holds @ holds.T, holds.sum(1)
    alike = 100 * overlap >= 80 * (sizes[:, None] + sizes - overlap)
    assert all(alike[a, b] for a, b in links)
    component = np.arange(len(sets))
    for a, b in links:
        component[component == component[b]] = component[a]
    assert not (alike & (component[:, None] != component)).any()
    assert 1 < len(set(component)) < len(sets)


def test_documents_with_enough_ngrams_of_their_own_are_not_compared(spark):
    rng = random.Random(6)
    phrases = [" ".join(f"p{k}_{i}" for i in range(8)) for k in range(40)]
    unlike = {n: " ".join(w for k in range(60) for w in ([rng.choice(phrases)] if k % 9 == 0 else [f"{n}_{k}"])) for n in range(300)}
    copies = {1000 + n: text + " end" for n, text in list(unlike.items())[:5]}
    repeated = {(7, "a text of another row with the same number"), (7, unlike[7])}
    docs = spark.createDataFrame([*unlike.items(), *copies.items(), *repeated], "doc_id long, text string")
    sets_of = lambda texts: near_copies.ngram_sets(texts, 5)
    sets = docs.mapInArrow(near_copies.describe_sets(5, None), "doc_id long, n_shingles long, key_a long, key_b long, signatures array<long>")
    likely, _ = likely_alike(docs.coalesce(3), sets, sets_of, 80)
    found = {r.doc_id for r in likely.collect()}
    assert {*range(5), 7, *copies} <= found and len(found) < 60


def test_only_ngrams_of_documents_that_may_be_alike_are_kept(spark):
    phrase = " ".join(f"p{i}" for i in range(8))
    texts = {n: " ".join([phrase, *(f"{n}_{k}" for k in range(60))]) for n in range(20)}
    texts |= {100: texts[0] + " end"}
    docs = spark.createDataFrame([*texts.items()], "doc_id long, text string")
    sets_of = lambda texts: near_copies.ngram_sets(texts, 5)
    sets = docs.mapInArrow(near_copies.describe_sets(5, None), "doc_id long, n_shingles long, key_a long, key_b long, signatures array<long>")
    likely, shared = likely_alike(docs, sets, sets_of, 80)
    assert {r.doc_id for r in likely.collect()} == {0, 100}
    kept = {r.token: r.holders for r in shared.collect()}
    assert kept == dict.fromkeys(sets_of(pa.array([texts[0]]))[0].view(np.int64).tolist(), 2)
