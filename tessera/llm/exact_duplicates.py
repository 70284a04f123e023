"""Exact duplicates by Grace hashing.

Spark's shuffle is the first partitioning pass: equal texts meet in the same
task.  There, texts enter an open-addressing hash table (a ``dict``) that
compares whole contents.  When the table outgrows its memory, its entries and
the rest of the records are dealt over spill files by another hash, and each
file is handled the same way, until everything fits.

Copies are merged in every batch before the shuffle, so a text that fills a
third of the table travels once per batch.  The documents then look up their
text's entry by its SHA-256; that join carries no texts, and adaptive
execution splits its hot keys.
"""

from __future__ import annotations

import hashlib
import pickle
import tempfile
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.common import documents, staged_rows

TABLE_BYTES = 96 << 20
FAN_OUT = 16
_ENTRY_BYTES = 400

Record = tuple[str, bytes, tuple, int]  # text, digest, first copy, number of copies


def normalised(text: Column) -> Column:
    """White space runs (ASCII) as one space; null as the empty text."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def grace_groups(records: Iterable[Record], table_bytes: int = TABLE_BYTES, level: int = 0) -> Iterator[Record]:
    """One record per distinct text: its smallest first copy and the sum of its copies."""
    table: dict[str, tuple[bytes, tuple, int]] = {}
    used, records = 0, iter(records)
    for text, digest, first, copies in records:
        seen = table.get(text)
        if seen:
            table[text] = (digest, min(seen[1], first), seen[2] + copies)
            continue
        table[text] = (digest, first, copies)
        used += len(text) + _ENTRY_BYTES
        if used > table_bytes and len(table) > 1:
            break
    else:
        yield from ((text, *entry) for text, entry in table.items())
        return
    files = [tempfile.TemporaryFile() for _ in range(FAN_OUT)]
    try:
        salt = level.to_bytes(4, "little")
        while table:
            text, entry = table.popitem()
            _spill(files, salt, (text, *entry))
        for record in records:
            _spill(files, salt, record)
        for file in files:
            file.seek(0)
            yield from grace_groups(_read(file), table_bytes, level + 1)
            file.close()
    finally:
        for file in files:
            file.close()


def _spill(files: list, salt: bytes, record: Record) -> None:
    place = hashlib.blake2b(record[0].encode(), digest_size=4, salt=salt).digest()
    pickle.dump(record, files[int.from_bytes(place, "little") % len(files)], pickle.HIGHEST_PROTOCOL)


def _read(file) -> Iterator[Record]:
    while True:
        try:
            yield pickle.load(file)
        except EOFError:
            return


def _merge_copies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per distinct text of a batch; rows are (text, digest, first copy, copies)."""
    for batch in batches:
        merged: dict[str, list] = {}
        columns = (batch.column(c).to_pylist() for c in ("text", "digest", "doc_id", "row"))
        for text, digest, doc_id, row in zip(*columns, strict=True):
            first = (doc_id is None, doc_id, row) if doc_id is not None else (True, 0, row)
            seen = merged.setdefault(text, [digest, first, 0])
            seen[1] = min(seen[1], first)
            seen[2] += 1
        yield _batch((text, *entry) for text, entry in merged.items())


def _meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def records() -> Iterator[Record]:
        for batch in batches:
            columns = (batch.column(c).to_pylist() for c in ("text", "digest", "nameless", "doc_id", "row", "copies"))
            for text, digest, nameless, doc_id, row, copies in zip(*columns, strict=True):
                yield text, digest, (nameless, doc_id, row), copies

    held = []
    for _, *entry in grace_groups(records()):
        held.append(("", *entry))
        if len(held) == 10_000:
            yield _batch(held)
            held = []
    yield _batch(held)


def _batch(records: Iterable[Record]) -> pa.RecordBatch:
    rows = [(text, digest, *first, copies) for text, digest, first, copies in records]
    kinds = (pa.string(), pa.binary(), pa.bool_(), pa.int64(), pa.int64(), pa.int64())
    columns = list(zip(*rows, strict=True)) or [[]] * len(kinds)
    names = ["text", "digest", "nameless", "doc_id", "row", "copies"]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)


_RECORD = "text string, digest binary, nameless boolean, doc_id bigint, row bigint, copies bigint"


def _resolved(rows: DataFrame) -> DataFrame:
    """``rows`` (row, doc) with the text's digest, the copy that stays and the number of copies."""
    text = normalised(F.col("doc.text"))
    marked = rows.select("row", "doc", F.unhex(F.sha2(text, 256)).alias("digest"))
    texts = marked.select("row", F.col("doc.doc_id").cast("bigint").alias("doc_id"), text.alias("text"), "digest")
    merged = texts.mapInArrow(_merge_copies, _RECORD).repartition("digest")
    groups = merged.mapInArrow(_meet, _RECORD).select(
        "digest", F.col("row").alias("keep_row"), F.when(~F.col("nameless"), F.col("doc_id")).alias("keep_id"), F.col("copies").alias("group_size")
    )
    return marked.join(groups, "digest").withColumn("kept", F.col("row") == F.col("keep_row"))


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """For each row of ``docs``: the row that stays for its text, and how many rows share it.

    ``docs`` needs ``doc_id`` (whole number) and ``text``; other columns are ignored.
    Texts are equal when they are identical after every run of ASCII white
    space becomes one space; null counts as empty.  The smallest doc_id stays
    (null ids last); of rows that repeat it, one stays.  Returns ``doc_id``,
    ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` (of the normalised
    text); an empty table gives an empty result.
    """
    return _resolved(staged_rows(docs.select("doc_id", "text"))).select(
        F.col("doc.doc_id").alias("doc_id"), "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256")
    )


def drop_exact_duplicates(docs: DataFrame, number: Callable[[DataFrame], DataFrame] = staged_rows) -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns as they were.

    ``number=scanned_rows`` saves the copy of a table read straight from Parquet.
    """
    return _resolved(number(docs)).where("kept").select("doc.*")


def find_exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Exact duplicates among all ``documents``."""
    return exact_duplicates(documents(spark, folder, "doc_id", "text"))
