"""License notices in texts, found by diagonal voting.

Every run of three words of every text is hashed and joined with the runs of the
license templates.  A match at word p of the text and word t of a template votes
for diagonal p - t, the place where the template would start.  Votes are counted
per diagonal; neighbouring diagonals, which a word left out or put in tells
apart, are merged; and a merged span counts if enough of the template's runs lie
in it.  A phrase stands word for word where one diagonal has all its runs.

Words are runs of digits, letters a to z (A to Z lower-cased) and characters
beyond ASCII.  The templates are a short fixed list, so they are broadcast; only
matches, and one row per text, are ever shuffled.  Runs are compared by two
independent 64-bit hashes.

Null texts count as empty: no words, no labels, score 0.  Every row of the input
gives one row, repeated ones too.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesflow.llm.common import slabs, texts_of

#: Phrases that name a license wherever they stand word for word.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
#: Sentences of common license notices and texts, which may vary a little.
NOTICES = {
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
    "software and associated documentation files": "mit",
    "The above copyright notice and this permission notice shall be included in all copies or "
    "substantial portions of the Software": "mit",
    "SPDX-License-Identifier: MIT": "mit",
    "Licensed under the Apache License, Version 2.0; you may not use this file except in "
    "compliance with the License": "apache-2",
    "distributed under the License is distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR "
    "CONDITIONS OF ANY KIND": "apache-2",
    "SPDX-License-Identifier: Apache": "apache-2",
    "Redistribution and use in source and binary forms, with or without modification, are "
    "permitted provided that the following conditions are met": "bsd",
    "Redistributions of source code must retain the above copyright notice, this list of "
    "conditions and the following disclaimer": "bsd",
    "licensed under the BSD License": "bsd",
    "SPDX-License-Identifier: BSD": "bsd",
    "This program is free software: you can redistribute it and/or modify it under the terms of "
    "the GNU General Public License": "gpl",
    "licensed under the GNU General Public License": "gpl",
    "SPDX-License-Identifier: GPL": "gpl",
    "licensed under the GNU Lesser General Public License": "lgpl",
    "GNU Lesser General Public License": "lgpl",
    "SPDX-License-Identifier: LGPL": "lgpl",
    "GNU Affero General Public License": "agpl",
    "This Source Code Form is subject to the terms of the Mozilla Public License": "mpl",
    "licensed under the Mozilla Public License": "mpl",
    "SPDX-License-Identifier: MPL": "mpl",
    "This work is licensed under a Creative Commons Attribution-NonCommercial International "
    "License": "cc-by-nc",
    "This work is licensed under a Creative Commons Attribution International License": "cc-by",
    "licensed under a Creative Commons Attribution-ShareAlike": "cc-by-sa",
    "licensed under CC BY-SA": "cc-by-sa",
}
RUN = 3            # words hashed together
SLACK = 2          # diagonals this near belong to one span
COVERED = 0.75     # share of a notice's runs that a span must have

WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127
                   else 32 for b in range(256))
BASES = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F))


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over the whole number."""
    x = (x ^ x >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ x >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return x ^ x >> np.uint64(31)


def run_hashes(texts: list[str]) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Of all runs of words in some texts, one after the other: the number of
    words of each text, the first word's place in its text (and the text) of
    each run as columns, and two hashes of each run."""
    data = [t.encode("utf-8", "surrogatepass").translate(WORD_BYTES) for t in texts]
    sizes = np.array([len(d) + 1 for d in data])
    text = np.frombuffer(b" ".join([*data, b""]), dtype=np.uint8)
    inside = text != 32
    edge = np.diff(inside, prepend=False, append=False)
    start, end = np.flatnonzero(edge).reshape(-1, 2).T
    owner = np.searchsorted(sizes.cumsum(), start, side="right")
    words = np.bincount(owner, minlength=len(texts))
    first = np.arange(len(start)) - (words.cumsum() - words)[owner]
    full = first + RUN <= words[owner]
    if not full.any():
        return words, np.zeros((2, 0), dtype=np.int64), [np.zeros(0, dtype=np.int64)] * 2
    found, letters = [], text[inside].astype(np.uint64) + np.uint64(1)
    size = end - start
    place = np.arange(len(letters)) - np.repeat(size.cumsum() - size, size)
    for base in BASES:
        powers = np.cumprod(np.full(size.max(), base))
        word = mixed(np.add.reduceat(letters * powers[place], size.cumsum() - size))
        run = word.copy()
        for i in range(1, RUN):
            run[:-i] = run[:-i] * base + word[i:]
        found.append(mixed(run[full]).view(np.int64))
    return words, np.stack([owner[full], first[full]]), found


def template_runs(templates: list[tuple[str, str, bool]]) -> list[tuple]:
    """(template, place, hash, check, runs, label, phrase) for each run."""
    rows = []
    for n, (text, label, phrase) in enumerate(templates):
        _, (_, place), (one, two) = run_hashes([text])
        if not len(place):
            raise ValueError(f"a template needs {RUN} words at least: {text!r}")
        rows += [(n, int(p), int(a), int(b), len(place), label, phrase)
                 for p, a, b in zip(place, one, two, strict=True)]
    return rows


def find_licenses(docs: DataFrame, phrases: dict[str, str] = PHRASES,
                  notices: dict[str, str] = NOTICES) -> DataFrame:
    """``(doc_id, n_words, n_base, first_word, last_word, base_labels, labels,
    score)`` per row: how many words, at how many places a phrase stands, the
    first and last of them, the labels of phrases, those of notices too, and the
    largest share of a template found (1 for a phrase)."""
    templates = [(t, x, True) for t, x in phrases.items()] + [(t, x, False)
                                                              for t, x in notices.items()]
    known = docs.sparkSession.createDataFrame(
        template_runs(templates), "template int, at int, run long, check long, runs int, "
                                  "label string, phrase boolean")

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slabs(batches):
            words, (owner, first), (run, check) = run_hashes(texts_of(batch))
            row, doc = batch.column("row"), batch.column("doc_id")
            yield pa.RecordBatch.from_arrays(
                [row, doc, pa.array(np.full(len(row), -1)), pa.array(words), pa.nulls(
                    len(row), pa.int64())], names)
            at = pa.array(owner)
            yield pa.RecordBatch.from_arrays(
                [row.take(at), doc.take(at), pa.array(first), pa.array(run), pa.array(check)],
                names)

    # A row with place -1 carries the number of words of its text, so that texts
    # without any match stay in the result.
    names = ["row", "doc_id", "place", "run", "check"]
    runs = (docs.select(F.monotonically_increasing_id().alias("row"),
                        F.col("doc_id").cast("long"), F.col("text").cast("string"))
            .mapInArrow(hashed, "row long, doc_id long, place long, run long, check long"))
    votes = (runs.join(F.broadcast(known), ["run", "check"], "left")
             .where("template is not null or place < 0")
             .groupBy("row", "doc_id", "template", (F.col("place") - F.coalesce("at", F.lit(0)))
                      .alias("diagonal"))
             .agg(F.collect_set("at").alias("hits"), F.first("runs").alias("runs"),
                  F.first("label").alias("label"), F.first("phrase").alias("phrase"),
                  F.max(F.when(F.col("place") < 0, F.col("run"))).alias("n_words")))
    near = Window.partitionBy("row", "template").orderBy("diagonal")
    whole = F.col("phrase") & (F.size("hits") == F.col("runs"))
    spans = (votes.withColumn("new", (F.col("diagonal") - F.lag("diagonal").over(near) > SLACK)
                              .cast("int"))
             .withColumn("span", F.sum(F.coalesce("new", F.lit(0))).over(near))
             .groupBy("row", "doc_id", "template", "span")
             .agg((F.size(F.array_distinct(F.flatten(F.collect_list("hits")))) / F.first("runs"))
                  .alias("covered"),
                  F.first("label").alias("label"), F.first("phrase").alias("phrase"),
                  F.max("n_words").alias("n_words"), F.count_if(whole).alias("places"),
                  F.min(F.when(whole, F.col("diagonal"))).alias("first_word"),
                  F.max(F.when(whole, F.col("diagonal"))).alias("last_word")))
    base = F.col("places") > 0
    verified = base | (~F.col("phrase") & (F.col("covered") >= COVERED))

    def joined(condition):
        return F.array_join(F.array_sort(F.collect_set(F.when(condition, F.col("label")))), ",")

    return (spans.groupBy("row", "doc_id")
            .agg(F.max("n_words").alias("n_words"), F.sum("places").alias("n_base"),
                 F.min("first_word").alias("first_word"), F.max("last_word").alias("last_word"),
                 joined(base).alias("base_labels"), joined(verified).alias("labels"),
                 F.coalesce(F.max(F.when(verified, F.when(base, F.lit(1.0))
                                         .otherwise(F.col("covered")))), F.lit(0.0)).alias("score"))
            .drop("row"))
