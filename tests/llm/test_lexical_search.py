"""Ranked search against a plain loop over all documents, on texts made up for the tests."""

import collections
import math
import random
import re

import pytest

from carelens.llm import lexical_search


def terms_of(text: str | None) -> list[str]:
    lower = "".join(c.lower() if c.isascii() else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower)


def ranked(docs: list[tuple], items: dict, best: int) -> set[tuple]:
    counts = [(k, collections.Counter(terms_of(text))) for k, text in docs]
    n, total = sum(1 for _, c in counts if c), sum(c.total() for _, c in counts)
    holders = collections.Counter(t for _, c in counts for t in c)
    out = set()
    for item, text in items.items():
        found = []
        for k, c in counts:
            norm = 100 - 25 + 25 * c.total() * n // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * holders[t] + 1))) * (1_000_000_000 * c[t] // (1000 * c[t] + 12 * norm)) for t in terms_of(text) if t in c)
            if score > 0:
                found.append((-score, math.inf if k is None else k, k))
        out |= {(item, rank + 1, k, -score) for rank, (score, _, k) in enumerate(sorted(found)[:best])}
    return out


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    words = ["the", "of", "Élan", "7", "naïve"] + [f"w{i}" for i in range(300)]
    weights = [400, 300, 80, 50, 30] + [100 / (i + 1) for i in range(300)]
    text = lambda size: rng.choice([" ", ", ", "\n"]).join(rng.choices(words, weights, k=size))
    docs = [(k, text(rng.choice([1, 5, 60, 200]))) for k in range(300)]
    docs += [(400 + k, docs[7][1]) for k in range(40)]  # more equal scores than are asked for
    docs += [(500, None), (501, ""), (502, "?! --"), (503, "The " * 50_000), (None, docs[8][1]), (504, "漢字 w1")]
    items = {k: " ".join(t.upper() if i % 3 else t for i, t in enumerate(docs[k][1].split()[:30])) for k in range(25)}
    return docs, items | {30: "the the the of", 31: "nowhere", 32: "", 33: None, 34: "漢字"}


@pytest.mark.parametrize("sizes", [{}, {"shard_documents": 40, "block_items": 7}])
def test_ranking_matches_a_plain_loop(spark, texts, sizes):
    docs, items = texts
    table = spark.createDataFrame([(*d, 1, 2) for d in docs], "doc_id long, text string, item_id int, score int").repartition(5)
    asked = spark.createDataFrame(list(items.items()), "item_id long, text string")
    found = lexical_search.rank_documents(table, asked, **sizes).collect()
    assert {tuple(r) for r in found} == ranked(docs, items, lexical_search.BEST) and len(found) > 400


def test_repeated_items_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "red green"), (2, "blue"), (3, "x"), (4, "y")], "doc_id long, text string")
    items = spark.createDataFrame([(9, "red"), (9, "blue"), (None, "green")], "item_id long, text string")
    assert {(r.item_id, r.doc_id) for r in lexical_search.rank_documents(docs, items).collect()} == {(9, 1), (9, 2), (None, 1)}
    for a, b in ((docs.limit(0), items), (docs, items.limit(0))):
        assert lexical_search.rank_documents(a, b).collect() == []
