"""Operators on texts against brute-force versions, on small rows made up for the tests."""

import collections
import hashlib
import os
import random
import re
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from carelens.llm import decontamination, exact_copies, language, license_scan, near_copies, packing, repeated_passages, surrogates
from carelens.llm.graph import connected_components
from carelens.llm.words import NOT_SPACE, words_of
from carelens.session import checkpoint_dir

SCHEMA = "doc_id long, text string, lang string, component_id string"


def sentences(seed: int, count: int) -> str:
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice(["ka", "lo", "mi", "ré", "tu", "ves", "on"]) for _ in range(rng.randint(1, 4)))
    return " ".join(" ".join(word() for _ in range(rng.randint(4, 12))).capitalize() + "." for _ in range(count))


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    base = {k: sentences(k, 12) for k in range(12)}
    near = {20 + k: base[0].replace(base[0].split()[k * 9], "changed", 1) for k in range(6)}
    shared = sentences(99, 9)
    mixed = {40 + k: f"{sentences(50 + k, 4)} {shared} {sentences(60 + k, 3)}" for k in range(3)}
    odd = {70: None, 71: "", 72: "  \n", 73: "one", 74: "ONE", 75: "two words", 76: "long " * 30_000, 77: "x" * 200_000, 78: "Ünïcödé 漢字 12.5%", 79: "İZMİR BELEDİYESİ, Türkiye"}
    return base | near | mixed | odd | {80: base[3], 81: base[3], 82: base[3]}


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(k, v, "xx", "clash") for k, v in texts.items()], SCHEMA).repartition(5).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_words_match_a_pattern():
    given = ["A b\tc", None, "", " x ", "Élan vital\n\nend", "end"]
    words = words_of(pa.array(given), NOT_SPACE)
    found = [(int(t), bytes(words.data[a:b]).decode()) for t, a, b in zip(words.text, words.start, words.end)]
    assert found == [(0, "a"), (0, "b"), (0, "c"), (3, "x"), (4, "Élan"), (4, "vital"), (4, "end"), (5, "end")]
    assert len(set(words.hash[-2:].tolist())) == 1 and len(set(words.hash.tolist())) == 7


def test_components(spark):
    edges = [(k, k + 1) for k in range(1, 30)] + [(50, 40), (41, 50), (60, 60)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {k: 1 for k in range(1, 31)} | {40: 40, 41: 40, 50: 40}


def linked(texts: dict, percent: int = 90, ngram: int = 3) -> dict[int, tuple[int, int]]:
    sets = {}
    for k, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if c.isascii() else c for c in text or ""))
        sets[k] = {tuple(words[i : i + ngram]) for i in range(len(words) - ngram + 1)} or ({tuple(words)} if words else set())
    parent = {k: k for k in sets}

    def root(k):
        return k if parent[k] == k else root(parent[k])

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((root(a), root(b)))
                parent[high] = low
    return {k: (len(sets[k]), root(k)) for k in sets}


@pytest.mark.parametrize("group_ngrams", [near_copies.GROUP_NGRAMS, 150])
@pytest.mark.parametrize("by_rare", [False, True])
def test_near_copies_match_all_pairs(docs, texts, group_ngrams, by_rare):
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_copies.link_documents(docs, group_ngrams=group_ngrams, by_rare=by_rare).collect()}
    assert found == linked(texts)


def test_near_copies_among_shared_passages_match_all_pairs(spark):
    """Texts put together from few passages, so most share some words but few are alike."""
    rng = random.Random(4)
    passages = [sentences(700 + k, 2) for k in range(12)]
    texts = {k: " ".join(rng.sample(passages, rng.randint(1, 6))) for k in range(150)}
    texts |= {200 + k: f"{texts[k]} {sentences(900 + k, 1)}" for k in range(60)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(4)
    for percent in (80, 60):
        found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_copies.link_documents(docs, 5, percent, by_rare=True).collect()}
        assert found == linked(texts, percent, 5)


def test_corpus_keeps_one_of_looser_near_copies(spark, texts):
    long = {100 + k: sentences(300 + k, 20) for k in range(4)}
    looser = {k + 10: " ".join("changed" if i in (20, 50, 80) else w for i, w in enumerate(text.split())) for k, text in long.items()}
    given = texts | long | looser
    first = {k for k, (_, component) in linked(given, 80, 5).items() if k == component}
    assert not first & set(looser) and set(looser) <= {k for k, (_, component) in linked(given).items() if k == component}
    rows = spark.createDataFrame([(k, v, "xx", "clash") for k, v in given.items()], SCHEMA)
    assert {r.doc_id for r in near_copies.keep_one_per_component(spark, rows, "").collect()} == first


def test_near_copies_of_nothing(spark, empty):
    assert near_copies.link_documents(empty).count() == 0
    assert [tuple(r) for r in near_copies.link_documents(spark.createDataFrame([(None, "a b c d", None, None)], SCHEMA)).collect()] == [(None, 2, None)]


@pytest.mark.parametrize("digest", [exact_copies.sha256, lambda text: F.substring(exact_copies.sha256(text), 1, 1)])
def test_exact_copies_even_where_digests_clash(docs, texts, digest):
    groups = collections.defaultdict(list)
    for k, text in texts.items():
        groups[text or ""].append(k)
    found = exact_copies.assign_copies(exact_copies.with_locator(docs), digest, files_per_batch=2).collect()
    assert {r.doc_id: (r.keep.doc_id, r.group_size) for r in found} == {k: (max(v), len(v)) for v in groups.values() for k in v}


def test_one_row_of_each_text_stays(spark, empty):
    rows = spark.createDataFrame([(1, "a", "en", "x"), (1, "a", "en", "x"), (2, None, "en", "x"), (3, "", None, None), (None, "b", "en", "x")], SCHEMA)
    kept = exact_copies.drop_exact_copies(spark, rows, "")
    assert kept.columns == rows.columns and sorted((r.doc_id or 0, r.text) for r in kept.collect()) == [(0, "b"), (1, "a"), (3, "")]
    assert exact_copies.drop_exact_copies(spark, empty, "").count() == 0


def test_copies_go_whatever_other_columns_are_called(spark):
    rows = [(1, "same", "a", 0), (2, "same", "b", 0), (3, "other", None, None)]
    found = exact_copies.drop_exact_copies(spark, spark.createDataFrame(rows, "doc_id long, text string, file string, row int"), "")
    assert found.columns == ["doc_id", "text", "file", "row"] and {tuple(r) for r in found.collect()} == set(rows[1:])


def test_packing_round_trip(docs, texts, empty):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer, pieces, sequences = Tokenizer.from_file(path), collections.defaultdict(list), collections.defaultdict(list)
    for r in packing.pack_documents(docs, path).collect():
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append((r.offset, r.length))
    for k, text in texts.items():
        ids, at = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4"), 0
        for r in sorted(pieces[k], key=lambda r: r.start):
            assert (r.start, r.doc_tokens, r.ids_crc32) == (at, len(ids), zlib.crc32(ids[at : at + r.length].tobytes()))
            at += r.length
        assert at == len(ids)
    for parts in sequences.values():
        ends = np.cumsum([length for _, length in sorted(parts)])
        assert [offset for offset, _ in sorted(parts)] == [0, *ends[:-1]] and ends[-1] <= 4096
    assert packing.pack_documents(empty, path).count() == 0


def test_packing_wastes_little():
    rng = np.random.default_rng(0)
    counts = collections.Counter(np.minimum(rng.lognormal(6, 1, 20_000).astype(int) + 1, 4096).tolist())
    patterns = packing.pack_histogram(counts, 4096)
    packed = collections.Counter()
    for lengths, number in patterns:
        assert sum(lengths) <= 4096
        for length in lengths:
            packed[length] += number
    assert packed == counts and sum(k * n for k, n in counts.items()) > 0.995 * 4096 * sum(n for _, n in patterns)


def test_repeated_passages_stay_once(docs, texts, empty):
    found = {r.doc_id: r for r in repeated_passages.remove_repeated(docs).collect()}
    passage = " ".join(sentences(99, 9).split()[10:50])
    assert [passage in found[k].text for k in (40, 41, 42)] == [True, False, False]
    assert all(found[k].text == texts[k] and not found[k].removed_bytes for k in (0, 5, 40, 70, 71, 73, 78))
    assert all(texts[41].split()[k] == found[41].text.split()[k] for k in range(12)) and found[81].text == ""
    assert repeated_passages.remove_repeated(empty).count() == 0


def test_passages_are_found_wherever_they_stand(spark):
    rng = random.Random(7)
    draw = lambda count: [f"w{rng.randrange(10**6)}" for _ in range(count)]
    rows, left = [], {}
    for k in range(0, 400, 2):
        passage, inner = draw(51), k % 4 == 0
        for doc in (k, k + 1):
            before, after = draw(rng.randint(1, 40)), draw(rng.randint(1, 40))
            # Half of them stand in the middle of a sentence, half in texts without any punctuation.
            text = f"{' '.join(draw(5))}. {' '.join(before + passage + after)}. {' '.join(draw(5))}." if inner else " ".join(before + passage + after)
            rows.append((doc, text))
            left[doc] = text if doc == k else text.replace(" ".join(passage) + " ", "")
    found = repeated_passages.remove_repeated(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.text for r in found} == left


def test_repeated_words_agree_with_a_plain_search(spark):
    rng = random.Random(3)
    source = [rng.choice("abc") for _ in range(300)] + ["a"] * 60 + ["b", "a"] * 40
    rows = []
    for k in range(200):
        start = rng.randrange(len(source) - 30)
        rows.append((k, " ".join(source[start : start + rng.randint(5, 120)] + [f"w{rng.randrange(50)}" for _ in range(rng.randrange(40))])))
    first, left = {}, {}
    for k, text in rows:
        words = text.split()
        gone = set()
        for i in range(len(words) - 19):
            if first.setdefault(tuple(words[i : i + 20]), (k, i)) != (k, i):
                gone.update(range(i, i + 20))
        left[k] = [w for i, w in enumerate(words) if i not in gone]
    found = repeated_passages.remove_repeated(spark.createDataFrame(rows + rows[:50], "doc_id long, text string").repartition(7)).collect()
    assert len(found) == 250 and all(r.text.split() == left[r.doc_id] for r in found)


def test_texts_that_share_an_id_are_cut_apart(spark):
    passage, other = (" ".join(f"{c}{k}" for k in range(40)) for c in "pq")
    rows = [(0, passage), (1, f"x {passage} y"), (1, other)]
    found = repeated_passages.remove_repeated(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.text) for r in found} == {(0, passage), (1, "x y"), (1, other)}


def test_repeated_passages_take_little_disk(spark):
    def used():
        manager = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
        folders = [d.getPath() for d in manager.localDirs()] + [spark.sparkContext.getCheckpointDir().removeprefix("file:")]
        return sum(p.stat().st_size for folder in folders for p in Path(folder).rglob("*") if p.is_file())

    rng = random.Random(5)
    texts = [" ".join(f"w{rng.randrange(10**6)}" for _ in range(1000)) for _ in range(500)]
    docs = spark.createDataFrame([(k, f"{k} {texts[k % 500]}") for k in range(1500)], "doc_id long, text string")
    checkpoint_dir(spark)
    before = used()
    repeated_passages.remove_repeated(docs).write.format("noop").mode("overwrite").save()
    assert used() - before < 3 * 3 * sum(map(len, texts))


def test_license_notices(spark, empty):
    rows = [(1, "x y. Released under the MIT License! MIT license", "", ""), (2, None, "", ""), (3, "Redistribution and use in source and in binary forms, with or without modification, are permitted", "", ""), (4, "Licensed under CC BY-NC 4.0.", "", "")]
    found = {r.doc_id: tuple(r)[1:] for r in license_scan.scan_licenses(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found[1] == (9, 2, 5, 7, "mit", "mit", 1.0) and found[2] == (0, 0, None, None, "", "", 0.0)
    assert found[3][:6] == (15, 0, None, None, "", "bsd") and found[4][4:6] == ("cc-by", "cc-by,cc-by-nc")
    assert license_scan.scan_licenses(empty).count() == 0


def test_replacements_are_consistent(spark, empty):
    # Personal data below is made up for the test.
    rows = [(1, "Mrs. Anna Smith: a.b@c.org, +1 (017) 555-7713", "", ""), (1, "Mr. Smith, 017-555-7713, A.B@c.org", "", ""), (2, "Госпожа Иванова 1.2.3.4 4465758382889437", "", ""), (3, None, "", ""), (None, "no data", "", "")]
    found = [(r.doc_id, r.text, r.n_replaced) for r in surrogates.replace_personal_data(spark.createDataFrame(rows, SCHEMA), "key").collect()]
    first, second = (next(t for k, t, _ in found if k == 1 and t.startswith(x)) for x in ("Mrs.", "Mr."))
    assert re.fullmatch(r"Mrs\. \w+ \w+: \S+@example\.org, \+1 \(\d{3}\) \d{3}-\d{4}", first) and "Smith" not in first + second
    assert first.split()[2].strip(":") == second.split()[1].strip(",") and first.split()[3].strip(",") == second.split()[3]
    assert re.sub(r"\D", "", first.split("+1")[1]) == re.sub(r"\D", "", second.split(",")[1])
    assert re.fullmatch(r"Госпожа [А-Я][а-я]+ 10(\.\d+){3} \d{16}", next(t for k, t, _ in found if k == 2))
    assert (3, None, 0) in found and (None, "no data", 0) in found
    assert surrogates.replace_personal_data(empty, "key").count() == 0


def test_european_phone_numbers(spark):
    # Phone numbers below are made up for the test.
    phones = ["+33 6 12 34 56 78", "06 12 34 56 78", "+33 (0)6 12 34 56 78", "030 1234567", "+49 30 1234567", "+34 612 345 678", "612 34 56 78", "91 123 45 67"]
    clean = ["12.05.2024", "2024-05-12", "1 234 567", "612 345 678 EUR", "12 345,67", "01.02.2024 10:30", "3.14159"]
    rows = [(k, f"Nr. {x}, danke") for k, x in enumerate(phones + clean)]
    found = {r.doc_id: r for r in surrogates.replace_personal_data(spark.createDataFrame(rows, "doc_id long, text string"), "key").collect()}
    assert [found[k].n_replaced for k in range(len(rows))] == [1] * len(phones) + [0] * len(clean)
    assert all(re.sub(r"\d", "0", found[k].text) == re.sub(r"\d", "0", x) != x != found[k].text for k, x in rows[: len(phones)])
    national = [re.sub(r"\D", "", found[k].text)[-9:] for k in range(7)]
    assert national[0] == national[1] == national[2] and national[3] == national[4] and national[5] == national[6]
    assert found[0].text.startswith("Nr. +33 5") and found[3].text.startswith("Nr. 05")


def test_no_two_originals_share_a_replacement(spark):
    names = spark.createDataFrame([("given-f-latin", f"name{k}") for k in range(60)] + [("given-f-latin", "anna")], "role string, identity string")
    found = surrogates.distinct_replacements(names, "key").collect()
    assert len({r.replacement for r in found}) == 61 and "Anna" not in {r.replacement for r in found}


def test_leaked_benchmark_items(spark, docs, texts, empty):
    items = {1: sentences(201, 4), 2: sentences(202, 3), 3: sentences(203, 5), 4: ""}
    rephrased = " ".join(w for k, w in enumerate(items[3].split()) if k % 8 != 3)
    leaks = [(101, f"{texts[5]} {items[1].upper()} {texts[6]}"), (102, f"{texts[7]} {rephrased} {texts[8]}")]
    corpus = docs.select("doc_id", "text").unionByName(spark.createDataFrame(leaks, "doc_id long, text string"))
    benchmark = spark.createDataFrame(list(items.items()), "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in decontamination.find_leaks(corpus, benchmark).collect()} == {(101, 1), (102, 3)}
    assert decontamination.find_leaks(empty, benchmark).count() == 0 and decontamination.find_leaks(corpus, empty.select(F.col("doc_id").alias("item_id"), "text")).count() == 0


def test_short_rephrased_items_of_a_large_benchmark(spark):
    rng = np.random.default_rng(5)
    common = 1 / np.arange(20, 20_020)
    draw = lambda count: [f"w{k}" for k in rng.choice(20_000, count, p=common / common.sum())]
    items = [draw(15) for _ in range(2000)]
    rows = []
    for k, item in enumerate(items[:400]):
        kept = set(rng.choice(12, 6, replace=False).tolist())
        rephrased = [w if i in kept or i >= 12 else f"other{rng.integers(10_000)}" for i, w in enumerate(item)]
        rows.append((k, " ".join([*draw(60), *rephrased, *draw(60)])))
    benchmark = spark.createDataFrame([(k, f"{' '.join(x[:12])}. {' '.join(x[12:])}") for k, x in enumerate(items)], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontamination.find_leaks(spark.createDataFrame(rows, "doc_id long, text string"), benchmark).collect()}
    assert sum((k, k) in found for k in range(400)) >= 380


def test_leading_directions_of_a_matrix():
    rng = np.random.default_rng(3)
    axes, _ = np.linalg.qr(rng.normal(size=(300, 20)))
    matrix, random = (axes * 2.0 ** -np.arange(20)) @ axes.T, rng.normal(size=(300, 16))
    found = decontamination.leading_directions(random, matrix @ random, 4)
    assert np.allclose(np.abs(found.T @ axes[:, :4]), np.eye(4), atol=0.01)


def test_recurrent_network_gradient():
    network, rng = language.Network(["a", "b"], 3), np.random.default_rng(1)
    network.weights = {k: v.astype(float) for k, v in network.weights.items()}
    codes, label = rng.integers(97, 100, (4, 5)), np.array([0, 1, 1, 0])
    mask = (np.arange(5) < np.array([5, 2, 1, 4])[:, None]).astype(float)

    def loss():
        return -(np.log(network.label(codes, mask)[0][np.arange(4), :, label]) * mask).sum() / mask.sum()

    for name, slope in network.gradient(codes, mask, label).items():
        at = np.unravel_index(np.abs(slope).argmax(), slope.shape)
        network.weights[name][at] += 1e-4
        above = loss()
        network.weights[name][at] -= 2e-4
        assert (above - loss()) / 2e-4 == pytest.approx(slope[at], rel=1e-3)
        network.weights[name][at] += 1e-4
