"""License notices in documents, also shortened or slightly changed ones.

Every run of three words is joined to the places where known notices have it. A copy of
a notice then shows as many hits on one diagonal, the distance between a word's place in
the document and in the notice. Words put in or left out shift the rest to a neighbouring
diagonal, so those are merged before the covered part of the notice is measured.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelens.llm.frames import read_table
from carelens.llm.words import LETTERS_DIGITS, blocks, signed, words_of

GRAM = 3
SHIFT = 3  # diagonals closer than this belong to one copy
COVERED = 0.6

PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}

# Standard wording of public license notices, with the label of each.
NOTICES = [
    ("apache", "Licensed under the Apache License, Version 2.0"),
    ("apache", "you may not use this file except in compliance with the License. You may obtain a copy of the License at"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0"),
    ("cc-by-sa", "Licensed under CC BY-SA 4.0"),
    ("gpl", "This work is licensed under the GNU General Public License, version 3"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation"),
    ("mit", "Released under the MIT License"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
]


def word_runs(gram: int):
    """Every run of ``gram`` words: ``doc_id``, ``place`` of its first word, ``hash``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            words = words_of(batch.column("text"), LETTERS_DIGITS)
            at, hashes = words.ngrams(gram)
            text = words.text[at]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(text)), pa.array((at - words.bounds()[text]).astype(np.int32)), pa.array(signed(hashes))], ["doc_id", "place", "hash"])

    return run


def find_phrases(phrases: dict[str, str]):
    """Per document the number of words and the places where phrases stand."""
    known = [(words_of(pa.array([x]), LETTERS_DIGITS).hash, label) for x, label in phrases.items()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            words = words_of(batch.column("text"), LETTERS_DIGITS)
            bounds = words.bounds()
            found = []
            for phrase, label in known:
                at = np.flatnonzero(words.hash == phrase[0])
                at = at[at + len(phrase) <= len(words.hash)]
                for k, part in enumerate(phrase):
                    at = at[(words.hash[at + k] == part) & (words.text[at + k] == words.text[at])]
                found += [(int(words.text[i]), int(i - bounds[words.text[i]]), label) for i in at]
            rows = [[] for _ in range(batch.num_rows)]
            for text, place, label in found:
                rows[text].append((place, label))
            columns = [
                pa.array(np.diff(bounds), pa.int64()),
                pa.array([len(x) for x in rows], pa.int64()),
                pa.array([min(x)[0] if x else None for x in rows], pa.int64()),
                pa.array([max(x)[0] if x else None for x in rows], pa.int64()),
                pa.array([sorted({label for _, label in x}) for x in rows], pa.list_(pa.string())),
            ]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], ["doc_id", "n_words", "n_base", "first_word", "last_word", "base"])

    return run


def find_notices(docs: DataFrame, notices: list[tuple[str, str]] = NOTICES, covered: float = COVERED) -> DataFrame:
    """Copies of notices in documents: ``doc_id``, ``notice`` (its number), ``label``, ``first_word``, ``last_word``, ``share`` of its words found."""
    spark = docs.sparkSession
    words = words_of(pa.array([x for _, x in notices]), LETTERS_DIGITS)
    at, hashes = words.ngrams(GRAM)
    bounds = words.bounds()
    rows = [(int(words.text[i]), notices[words.text[i]][0], int(i - bounds[words.text[i]]), int(np.diff(bounds)[words.text[i]]), int(h)) for i, h in zip(at, signed(hashes), strict=True)]
    places = spark.createDataFrame(rows, "notice int, label string, notice_place int, notice_words int, hash long")
    runs = docs.mapInArrow(word_runs(GRAM), "doc_id long, place int, hash long")
    # The notices are a fixed list of a few hundred runs, so every task can hold them.
    hits = runs.join(F.broadcast(places), "hash")
    votes = hits.groupBy("doc_id", "notice", "label", "notice_words", (F.col("place") - F.col("notice_place")).alias("diagonal")).agg(
        F.collect_set("notice_place").alias("places"), F.min("place").alias("low"), F.max("place").alias("high"))
    order = Window.partitionBy("doc_id", "notice").orderBy("diagonal")
    starts = (F.col("diagonal") - F.lag("diagonal").over(order) >= SHIFT).cast("int")
    copies = votes.withColumn("start", F.coalesce(starts, F.lit(0))).withColumn("copy", F.sum("start").over(order)).groupBy("doc_id", "notice", "label", "notice_words", "copy").agg(
        F.flatten(F.collect_list("places")).alias("places"), F.min("low").alias("first_word"), (F.max("high") + GRAM - 1).alias("last_word"))
    found = F.size(F.array_distinct(F.flatten(F.transform("places", lambda p: F.sequence(p, p + GRAM - 1)))))
    return copies.withColumn("share", found / F.col("notice_words")).where(F.col("share") >= covered).select("doc_id", "notice", "label", "first_word", "last_word", "share")


def scan_licenses(docs: DataFrame) -> DataFrame:
    """One row per document with the license phrases and notices in it.

    Phrases (``n_base`` places, from ``first_word`` to ``last_word``) give ``base_labels``;
    ``labels`` adds those of notices. Labels are sorted and joined by commas, empty
    without any. ``score`` is 1 with a phrase, else the largest share of a notice found.
    Null texts count as empty. Documents that share a doc_id share their notices.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    phrases = docs.mapInArrow(find_phrases(PHRASES), "doc_id long, n_words long, n_base long, first_word long, last_word long, base array<string>")
    notices = find_notices(docs).groupBy("doc_id").agg(F.collect_set("label").alias("more"), F.max("share").alias("share"))
    joined = phrases.join(notices, "doc_id", "left")
    labels = F.array_sort(F.array_union("base", F.coalesce("more", F.array().cast("array<string>"))))
    score = F.when(F.col("n_base") > 0, 1.0).otherwise(F.coalesce("share", F.lit(0.0)))
    return joined.select("doc_id", "n_words", "n_base", "first_word", "last_word", F.array_join("base", ",").alias("base_labels"), F.array_join(labels, ",").alias("labels"), score.alias("score"))


def licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """License phrases and notices of every document in ``documents``."""
    return scan_licenses(read_table(spark, sf_dir, "documents"))
