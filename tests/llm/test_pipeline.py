"""The corpus pipeline as a whole, on small odd tables."""

from __future__ import annotations

import re

import corpus_pipeline
from tessera.llm.common import scanned_rows
from tests.llm.conftest import SCHEMA, prose


def test_rows_of_a_scan_have_numbers_of_their_own(spark, odd_docs, tmp_path):
    for part in range(3):
        odd_docs.write.mode("append").parquet(str(tmp_path))
    docs = spark.read.parquet(str(tmp_path))
    first, again = ({r.row: repr(r.doc) for r in scanned_rows(docs).collect()} for _ in range(2))
    assert len(first) == 3 * odd_docs.count() and first == again
    assert scanned_rows(docs).select("doc.*").columns == docs.columns


def test_all_stages_on_odd_documents(spark, odd_rows, tmp_path):
    near = prose(900, 200)
    rows = odd_rows + [(i, f"{near} w{i}" if i % 2 else prose(i, 30), "en", "ab"[i % 3 == 0], 1, "", "", 0.0) for i in range(1000, 1040)]
    spark.createDataFrame(rows, SCHEMA).repartition(4).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id bigint, toxic int, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    docs, sizes = spark.read.parquet(f"{tmp_path}/documents.parquet"), {}
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        sizes[name] = docs.count()
        assert name == "packing" or docs.columns == columns
    texts = {re.sub(r"[\x20\x09-\x0D]+", " ", r[1] or "") for r in rows}
    assert sizes["toxicity"] == len(rows) and sizes["exact dedup"] == len(texts)
    assert sizes["near dedup"] == len(texts) - 19  # the near copies leave one of 20
    assert sizes["mixing"] > 0 and sizes["packing"] > 0


def test_an_empty_corpus(spark, no_docs, tmp_path):
    no_docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id bigint, toxic int, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
