"""Streaming jobs end equal to their batch versions and survive a rerun on the same folder."""

from __future__ import annotations

import uuid

from tessera.plans import draws, entries, quiz
from tessera.session import shared_dir
from tessera.streaming import draws as draw_stream
from tessera.streaming import entries as entry_stream
from tessera.streaming import grading as grading_stream
from tests.conftest import rows_of


def _root(spark, label):
    return f"{shared_dir(spark)}/test-streams/{label}-{uuid.uuid4().hex}"


def test_draw_stream_equals_batch_and_rerun_applies_nothing_twice(spark, data_root):
    folder = f"{data_root}/sf0.001"
    root = _root(spark, "draws")
    first = rows_of(draw_stream.stream_draw_requests(spark, folder, root))
    assert first == rows_of(draws.draw_requests_batch(spark, folder))
    assert rows_of(draw_stream.stream_draw_requests(spark, folder, root)) == first


def test_entry_stream_equals_batch_and_rerun_adds_nothing(spark, data_root):
    folder = f"{data_root}/odd"
    root = _root(spark, "entries")
    first = rows_of(entry_stream.stream_entry_registration(spark, folder, root))
    assert first == rows_of(entries.load_entries_ignore(spark, folder))
    assert rows_of(entry_stream.stream_entry_registration(spark, folder, root)) == first


def test_grading_stream_equals_batch(spark, data_root):
    folder = f"{data_root}/odd"
    root = _root(spark, "grading")
    first = rows_of(grading_stream.stream_grade_submissions(spark, folder, root))
    assert first == rows_of(quiz.grade_attempts(spark, folder))
    assert rows_of(grading_stream.stream_grade_submissions(spark, folder, root)) == first


def _staged_folder(spark, source, tables, streamed, order, parts):
    """Copy ``tables`` whole and ``streamed`` as ``parts`` files in ``order``, oldest first."""
    import time

    from pyspark.sql import Window
    from pyspark.sql import functions as F

    folder = _root(spark, "input")
    for name in tables:
        spark.read.parquet(f"{source}/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")
    rows = spark.read.parquet(f"{source}/{streamed}.parquet")
    ranked = rows.withColumn("_part", F.ntile(parts).over(Window.orderBy(*order))).collect()
    for k in range(1, parts + 1):
        chunk = [r[:-1] for r in ranked if r["_part"] == k]
        spark.createDataFrame(chunk, rows.schema).coalesce(1).write.mode("append").parquet(f"{folder}/{streamed}.parquet")
        time.sleep(0.2)
    return folder


def test_grading_stream_over_several_batches_with_late_rows(spark, data_root):
    folder = _staged_folder(spark, f"{data_root}/odd", ["attempt", "paper", "question"], "response", ["answered_at", "attempt_id"], 3)
    streamed = grading_stream.stream_grade_submissions(spark, folder, _root(spark, "grading3"), files_per_batch=1)
    assert rows_of(streamed) == rows_of(quiz.grade_attempts(spark, folder))


def test_draw_stream_over_several_batches_and_out_of_order(spark, data_root):
    folder = _staged_folder(spark, f"{data_root}/sf0.001", ["prize", "candidate"], "draw_request", ["request_id"], 3)
    streamed = draw_stream.stream_draw_requests(spark, folder, _root(spark, "draws3"), files_per_batch=1)
    assert rows_of(streamed) == rows_of(draws.draw_requests_batch(spark, folder))
    backwards = _staged_folder(spark, f"{data_root}/sf0.001", ["prize", "candidate"], "draw_request", [_descending("request_id")], 2)
    got = draw_stream.stream_draw_requests(spark, backwards, _root(spark, "draws-back"), files_per_batch=1).collect()
    late = [r for r in got if (r["ERROR"] or "").startswith("Out of order request: ")]
    assert late and all(r["ERROR"] == f"Out of order request: {r['request_id']}" for r in late)


def test_entry_stream_over_several_batches(spark, data_root):
    folder = _staged_folder(spark, f"{data_root}/odd", ["candidate"], "entry_line", ["file", "line_no"], 3)
    streamed = entry_stream.stream_entry_registration(spark, folder, _root(spark, "entries3"), files_per_batch=1)
    batch = entries.load_entries_ignore(spark, folder)
    assert sorted(r["id"] for r in streamed.collect()) == sorted(r["id"] for r in batch.collect())


def _descending(name):
    """Sort key putting the highest values in the first files."""
    from pyspark.sql import functions as F

    return F.col(name).desc()
