"""The text operators as jobs over a folder of tables.

Each function takes the session and the folder, runs one operator with its usual
parameters over a whole table and returns digests of what the operator made, so
that two runs can be compared without moving texts.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesflow.llm import (fingerprints, licenses, mixing, packing, pieces, pii, quality,
                           resampling, simhash, topk, toxicity, warc)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in the packed training sequences."""
    return packing.pack(packing.token_pieces(table(spark, folder, "documents"),
                                             tokenizer("word_bpe_49k.json")))


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is to be toxic."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    model = toxicity.fit_toxicity(docs, table(spark, folder, "labels"))
    return toxicity.score_toxicity(docs, model).drop("text")


def licensed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The license notices of each document."""
    return licenses.find_licenses(table(spark, folder, "documents"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """The places of personal data in each document, and how many of each kind."""
    found = pii.find_personal_data(table(spark, folder, "documents"))

    def number(kind: int) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long")

    counts = [number(k).alias(f"n_{name}") for k, name in enumerate(pii.KINDS)]
    return found.select("doc_id", *counts, F.sha2(pii.spans_text(F.col("base")), 256)
                        .alias("base_sha256"), pii.spans_text(F.col("spans")).alias("spans"))


def edited_likeness(spark: SparkSession, folder: str) -> DataFrame:
    """How like each document's fingerprint is to that of an edited copy, whose
    last quarter comes from the next document, and to the next document's."""
    return fingerprints.compare_edited(table(spark, folder, "documents"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    groups = simhash.near_duplicates(table(spark, folder, "documents"), words=3, distance=2)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
                         .alias("fingerprint"), "component_id")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best matches of every twentieth vector among all vectors."""
    vectors = table(spark, folder, "embeddings")
    return topk.top_k(vectors, vectors.where("vec_id % 20 = 0"), k=20, scale=64)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is to be of good quality."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    model = quality.fit_quality(docs, table(spark, folder, "labels"))
    return quality.score_quality(docs, model).drop("text")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages, then read every record back through the index."""
    index, archives = warc.archive_pages(table(spark, folder, "pages"))
    return warc.read_records(index, archives).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of each document's subword ids and of the text they decode to."""
    return pieces.piece_digests(table(spark, folder, "documents"),
                                tokenizer("piece_bpe_32k.model"))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of all sources takes, in which the
    sources weigh 1, 2 and 3 in turn and no text is read more than three times."""
    return mixing.taken_words(table(spark, folder, "documents"))


def benchmark_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A quarter of the documents, drawn by their likeness to the benchmark texts."""
    return resampling.draw_like(table(spark, folder, "documents"),
                                table(spark, folder, "benchmark"))
