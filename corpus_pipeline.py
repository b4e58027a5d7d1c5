"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept and returns those that it
keeps, with the same columns; the last one returns packed pieces. Results of stages are
written as Parquet to the shared checkpoint folder, so a lost executor costs no earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carelens.llm.decontamination import drop_leaks
from carelens.llm.exact_copies import drop_exact_copies
from carelens.llm.frames import read_table, saved
from carelens.llm.near_copies import keep_one_per_component
from carelens.llm.packing import pack_corpus
from carelens.llm.toxicity import drop_toxic

STAGES = [
    ("toxicity", drop_toxic),
    ("exact copies", drop_exact_copies),
    ("near copies", keep_one_per_component),
    ("benchmark leaks", drop_leaks),
    ("packing", pack_corpus),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir))
    return docs
