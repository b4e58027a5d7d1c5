"""Leaked benchmark items against a plain search, on texts made up for the tests."""

import random

import pytest

from carelens.llm import decontamination

LENGTHS = [2, 3, 4, 5, 7, 10, 12, 13, 20, 50, 200, 1000]


def draw(rng: random.Random, count: int) -> list[str]:
    return [f"w{int(rng.paretovariate(0.4)) % 50_000}" for _ in range(count)]


def test_verbatim_items_of_any_length(spark):
    rng = random.Random(3)
    items = {k: " ".join(draw(rng, LENGTHS[k % len(LENGTHS)])) for k in range(8 * len(LENGTHS))}
    docs = {k: " ".join([*draw(rng, rng.randint(0, 80)), items[k].upper(), *draw(rng, rng.randint(0, 80))]) for k in items}
    docs |= {1000 + k: " ".join(draw(rng, 150)) for k in range(100)}
    expected = {(d, i) for d, text in docs.items() for i, item in items.items() if f" {item} " in f" {text.lower()} "}
    rows = spark.createDataFrame(list(docs.items()), "doc_id long, text string").repartition(4)
    found = {(r.doc_id, r.item_id): r for r in decontamination.find_leaks(rows, spark.createDataFrame(list(items.items()), "item_id long, text string")).collect()}
    for length in LENGTHS:
        wanted = {(d, i) for d, i in expected if len(items[i].split()) == length}
        assert len(wanted & set(found)) >= (1 if length <= decontamination.SHORT_ITEM else 0.9) * len(wanted), length
    short = {(d, i) for d, i in found if len(items[i].split()) <= 4}
    assert short <= expected
    assert all(docs[d].lower().split()[r.near_word :][: len(items[i].split())] == items[i].split() for (d, i), r in found.items() if (d, i) in short)


def test_items_in_scripts_without_spaces(spark):
    items = [(1, "水在标准大气压下的沸点是多少？一百摄氏度。"), (2, "富士山の高さは何メートルですか。三千七百七十六メートルです。"), (3, "เมืองหลวงของประเทศไทยคือกรุงเทพมหานคร"), (4, "大气")]
    docs = [(k, f"前文 {text} 后文") for k, text in items[:3]] + [(5, "今天天气很好，我们去公园散步。"), (6, None), (7, "")]
    found = decontamination.find_leaks(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(1, 1), (1, 4), (2, 2), (3, 3)}


@pytest.fixture
def benchmark_folder(spark, tmp_path) -> str:
    spark.createDataFrame([(1, "the narrow bridge closes at dawn. it reopens at noon."), (2, None), (3, "one")], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_corpus_loses_rows_with_items_whatever_their_ids(spark, benchmark_folder):
    leak = "They say the narrow bridge closes at dawn. It reopens at noon. Who knew?"
    rows = [(None, leak, "a"), (None, "a clean text", "b"), (4, leak, "c"), (4, "another clean one", "d"), (5, None, None), (6, "", "e")]
    kept = decontamination.drop_leaks(spark, spark.createDataFrame(rows, "doc_id long, text string, item_id string"), benchmark_folder)
    assert kept.columns == ["doc_id", "text", "item_id"] and {tuple(r) for r in kept.collect()} == {rows[1], rows[3], rows[4], rows[5]}


@pytest.fixture
def fitted_on(spark, monkeypatch):
    """Counts the documents that shape the latent spaces."""
    seen, sketch = spark.sparkContext.accumulator(0), decontamination.sketch

    def counting(spaces, width):
        run = sketch(spaces, width)

        def count(batches):
            for batch in batches:
                seen.add(batch.num_rows)
                yield batch

        return lambda batches: run(count(batches))

    monkeypatch.setattr(decontamination, "sketch", counting)
    return seen


def many_documents(spark):
    return spark.range(20_000).selectExpr("id AS doc_id", "concat('they cross the bridge at dawn ', id) AS text")


def test_every_document_shapes_the_latent_spaces(spark, benchmark_folder, fitted_on):
    decontamination.find_leaks(many_documents(spark), spark.read.parquet(f"{benchmark_folder}/benchmark.parquet"))
    assert fitted_on.value == 20_000


def test_every_document_of_a_corpus_shapes_the_latent_spaces(spark, benchmark_folder, fitted_on):
    decontamination.drop_leaks(spark, many_documents(spark), benchmark_folder)
    assert fitted_on.value == 20_000
