"""Every stage of the pipeline bears odd rows and hands on the documents' columns."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("corpus"))
    labels = spark.createDataFrame([(i, i % 2, i % 3 == 0) for i in range(10, 80)],
                                   "doc_id long, quality int, toxic boolean")
    labels.withColumn("toxic", F.col("toxic").cast("int")).write.parquet(f"{root}/labels.parquet")
    return root


@pytest.mark.parametrize("name,stage", corpus_pipeline.STAGES, ids=lambda s: s if isinstance(s, str) else "")
def test_stages_bear_odd_rows(spark, folder, odd_docs, no_docs, name, stage):
    own = odd_docs.withColumns({"score": F.lit(-7.0), "predicted": F.lit("mine"),
                                "held_out": F.lit(None).cast("string")})
    rows = stage(spark, own, folder).collect()
    assert rows and stage(spark, no_docs, folder).count() == 0
    if name != "packing":
        known = Counter((r.doc_id, r.score, r.predicted, r.held_out, r.row) for r in own.collect())
        assert rows[0].__fields__ == own.columns
        assert not Counter((r.doc_id, r.score, r.predicted, r.held_out, r.row) for r in rows) - known
