"""SimHash fingerprints and their components against plain versions, on texts made up for the tests."""

import random
import re

import pytest
import xxhash

from carelens.llm import simhash


def fingerprint(text: str | None) -> int:
    lower = "".join(c.lower() if c.isascii() else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    runs = [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(prints: dict[int, int]) -> dict[int, int]:
    parent = {k: k for k in prints}

    def root(k):
        return k if parent[k] == k else root(parent[k])

    for a in prints:
        for b in prints:
            if a < b and (prints[a] ^ prints[b]).bit_count() <= 2:
                low, high = sorted((root(a), root(b)))
                parent[high] = low
    return {k: root(k) for k in prints}


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    rng = random.Random(1)
    word = lambda: "".join(rng.choice(["ka", "lo", "MI", "ré", "tu", "ves"]) for _ in range(rng.randint(1, 4)))
    base = {k: [word() for _ in range(rng.choice([1, 2, 3, 4, 40, 900]))] for k in range(40)}
    near = {100 + 10 * k + i: base[k][:20] + ["changed"] * i + base[k][20 + i :] for k in range(9) for i in range(4)}
    spaced = {500: "\tOne  two\n\nthree four ", 501: "one two three FOUR", 502: "one two", 503: "one two three"}
    return {k: " ".join(v) for k, v in (base | near).items()} | spaced | {600: None, 601: "", 602: " \n", 603: "漢字 かな " * 3000, 604: "x" * 100_000}


def test_fingerprints_and_components_match_all_pairs(spark, texts):
    docs = spark.createDataFrame([(k, v, "clash") for k, v in texts.items()], "doc_id long, text string, print string").repartition(4)
    expected = {k: fingerprint(v) for k, v in texts.items()}
    groups = components(expected)
    found = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.link_fingerprints(docs).collect()}
    assert found == {k: (f"{v:016x}", groups[k]) for k, v in expected.items()}
    assert groups[601] == groups[602] == 600


@pytest.mark.parametrize("large", [simhash.LARGE, 1, 10_000])
def test_crowded_blocks_lose_no_link(spark, large):
    rng = random.Random(2)
    centres = [rng.getrandbits(64) for _ in range(6)] + [0, (1 << 64) - 1]
    prints = {c ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 4))) for c in centres for _ in range(60)}
    nodes = dict(enumerate(sorted(prints)))
    rows = [(k, v - (v >> 63 << 64)) for k, v in nodes.items()]
    links = simhash.close_pairs(spark.createDataFrame(rows, "node long, print long"), large).collect()
    assert all((nodes[r.a] ^ nodes[r.b]).bit_count() <= 2 for r in links)
    found = {r.node: r.component for r in simhash.connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert {k: found.get(k, k) for k in nodes} == components(nodes)


def test_rows_without_ids_and_empty_tables(spark):
    rows = [(None, "a b c d"), (3, "a b c d"), (3, "other words here now"), (None, "alone in the world"), (7, "a b c d")]
    found = simhash.link_fingerprints(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((str(r.doc_id), str(r.component_id)) for r in found) == [("3", "3"), ("3", "3"), ("7", "3"), ("None", "3"), ("None", "None")]
    assert simhash.link_fingerprints(spark.createDataFrame([], "doc_id long, text string")).collect() == []
