"""Document fingerprints from prefix polynomial hashes.

For a text c[0], c[1], ... the prefix array P[i] is the sum of c[j] * B**j for
j < i, modulo a prime.  The hash of any span is a difference of two entries,
brought back to power 0, so two spans of any length are compared in constant
time, and a binary search finds how far two texts agree from given places.

A fingerprint samples such span hashes: all spans of ``SPAN`` characters are
dealt over ``SLOTS`` slots by hash, each slot keeps its smallest, and one byte of
it goes into the fingerprint.  Equal texts have equal fingerprints, and the
share of equal slots estimates how much two texts have in common.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.common import documents, staged
from tessera.llm.shingles import mix64

PRIME = np.uint64(2**31 - 1)
BASES = (1_103_515_245, 1_812_433_253)
SPAN = 16
SLOTS = 128


def _reduce(x: np.ndarray) -> np.ndarray:
    """x modulo PRIME for x below 2**62, by shifts."""
    x = (x & PRIME) + (x >> np.uint64(31))
    x = (x & PRIME) + (x >> np.uint64(31))
    return np.where(x >= PRIME, x - PRIME, x)


class _Powers:
    """Powers of a base and of its inverse, extended when a longer text comes."""

    def __init__(self, base: int):
        self.base, self.values = base % int(PRIME), np.ones((2, 1), np.uint64)

    def upto(self, n: int) -> np.ndarray:
        while self.values.shape[1] < n:
            size = self.values.shape[1]
            step = [pow(self.base, size, int(PRIME)), pow(self.base, -size, int(PRIME))]
            self.values = np.concatenate([self.values, _reduce(self.values * np.array(step, np.uint64)[:, None])], axis=1)
        return self.values


_POWERS = tuple(map(_Powers, BASES))


class PrefixHashes:
    """Prefix arrays of one text; with both bases, unequal spans agree once in 2**62."""

    def __init__(self, text: str, bases: int = 2):
        codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64) + np.uint64(1)
        self.size, self.sums = len(codes), []
        self.powers = [powers.upto(len(codes) + 1) for powers in _POWERS[:bases]]
        for up, _ in self.powers:
            total = np.cumsum(_reduce(codes * up[: len(codes)]), dtype=np.uint64)
            self.sums.append(np.concatenate([np.zeros(1, np.uint64), _reduce(total)]))

    def spans(self, starts: np.ndarray | slice, length: int, base: int = 0) -> np.ndarray:
        """Hashes of the spans of ``length`` characters at ``starts``."""
        sums, (_, down) = self.sums[base], self.powers[base]
        ends = np.arange(self.size + 1)[starts] + length
        return _reduce(_reduce(sums[ends] + PRIME - sums[starts]) * down[: self.size + 1][starts])

    def span(self, start: int, length: int, base: int = 0) -> int:
        """Hash of one span."""
        sums, (_, down) = self.sums[base], self.powers[base]
        return (int(sums[start + length]) - int(sums[start])) * int(down[start]) % int(PRIME)

    def same(self, start: int, other: PrefixHashes, other_start: int, length: int) -> bool:
        """Whether ``length`` characters at ``start`` equal those of ``other`` at ``other_start``."""
        if start + length > self.size or other_start + length > other.size:
            return False
        return all(self.span(start, length, k) == other.span(other_start, length, k) for k in range(len(self.sums)))

    def common_extension(self, start: int, other: PrefixHashes, other_start: int) -> int:
        """How many characters agree from ``start`` here and ``other_start`` there."""
        low, high = 0, min(self.size - start, other.size - other_start)
        while low < high:
            middle = (low + high + 1) // 2
            low, high = (middle, high) if self.same(start, other, other_start, middle) else (low, middle - 1)
        return low


def fingerprint(hashes: PrefixHashes) -> bytes:
    """``SLOTS`` bytes; empty for the empty text.  A shorter text than ``SPAN`` is one span."""
    if not hashes.size:
        return b""
    length = min(SPAN, hashes.size)
    spans = np.sort(mix64(hashes.spans(slice(0, hashes.size - length + 1), length)))
    edges = np.arange(SLOTS, dtype=np.uint64) << np.uint64(64 - SLOTS.bit_length() + 1)
    # a slot without spans takes the next smallest hash, mixed with its own number
    first = spans[np.searchsorted(spans, edges) % len(spans)]
    return (mix64(first ^ edges) & np.uint64(255)).astype(np.uint8).tobytes()


def likeness(a: bytes, b: bytes) -> float:
    """Estimated share of text that two fingerprinted texts have in common, from 0 to 1."""
    if not a or not b:
        return float(a == b)
    equal = np.count_nonzero(np.frombuffer(a, np.uint8) == np.frombuffer(b, np.uint8)) / SLOTS
    shared = max(0.0, (equal - 1 / 256) / (1 - 1 / 256))  # bytes also agree by chance
    return 2 * shared / (1 + shared)


def edited(text: str, following: str) -> str:
    """``text`` with its second half replaced by the beginning of the following one."""
    half = len(text) // 2
    return text[: len(text) - half] + following[:half]


def first_change(text: str, hashes: PrefixHashes, changed: str, changed_hashes: PrefixHashes) -> int:
    """How many characters ``changed`` leaves as they were before its first change."""
    kept = hashes.common_extension(0, changed_hashes, 0)
    if text[:kept] != changed[:kept]:  # two spans share a hash of one base
        kept = PrefixHashes(text).common_extension(0, PrefixHashes(changed), 0)
    return kept


_FIELDS = "n_chars bigint, edited_sha256 binary, fingerprint binary, edited_fingerprint binary, near_edited double, near_next double, first_change bigint"


class _Document:
    """A text with its prefix hashes and fingerprint."""

    def __init__(self, text: str):
        self.text, self.hashes = text, PrefixHashes(text, bases=1)
        self.print = fingerprint(self.hashes)


def _compare(own: _Document, following: _Document) -> tuple:
    text = edited(own.text, following.text)
    changed = own if text == own.text else _Document(text)
    digest = hashlib.sha256(text.encode()).digest()
    kept = first_change(own.text, own.hashes, text, changed.hashes)
    return len(own.text), digest, own.print, changed.print, likeness(own.print, changed.print), likeness(own.print, following.print), kept


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare each row of a sorted partition with the next.

    The partition's first and last texts are passed on, as their neighbours are elsewhere.
    """
    schema = pa.schema([("doc_id", pa.int64()), *((n, pa.int64()) for n in ("part", "n_chars")), *((n, pa.binary()) for n in ("edited_sha256", "fingerprint", "edited_fingerprint")), ("near_edited", pa.float64()), ("near_next", pa.float64()), ("first_change", pa.int64()), ("first_text", pa.string()), ("last_text", pa.string())])
    before, part = None, 0
    for batch in batches:
        rows = []
        for doc_id, text, part in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "part")), strict=True):
            own = _Document(text)
            if before is None:
                rows.append((None, part, *[None] * 7, text, None))
            else:
                rows.append((before[0], part, *_compare(before[1], own), None, None))
            before = (doc_id, own)
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), schema, strict=True)], schema=schema)
    if before is not None:
        last = (before[0], part, *[None] * 7, None, before[1].text)
        yield pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(last, schema, strict=True)], schema=schema)


def _across(texts: pa.Array, following: pa.Array) -> pa.Array:
    rows = [_compare(_Document(a), _Document(b)) for a, b in zip(texts.to_pylist(), following.to_pylist(), strict=True)]
    names = [f.split()[0] for f in _FIELDS.split(", ")]
    return pa.array([dict(zip(names, row, strict=True)) for row in rows], pa.struct([(n, pa.binary() if "print" in n or "sha" in n else pa.float64() if "near" in n else pa.int64()) for n in names]))


def fingerprints(docs: DataFrame) -> DataFrame:
    """Fingerprints of every text of ``docs``, of an edited version, and their likeness.

    ``docs`` needs ``doc_id`` (whole number) and ``text``; other columns are ignored.
    Documents follow each other by falling doc_id, the last by the first; a
    document's edited version ends like the next one begins.  Returns
    ``doc_id``, ``n_chars``, ``edited_sha256``, ``fingerprint`` and
    ``edited_fingerprint`` (hexadecimal), ``near_edited`` and ``near_next`` (0 to 1),
    and ``first_change``, the place from which the edited version differs.
    Null texts count as empty, whose fingerprint is empty and like no other.
    Rows that repeat a doc_id follow each other by text, null ids come last,
    a single row follows itself, and an empty table gives an empty result.

    Texts move once, by ranges of doc_id.  Only the two texts at the ends of
    every range meet in a second, small step.
    """
    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    order = [F.col("doc_id").desc_nulls_last(), F.col("text")]
    ranged = rows.repartitionByRange(order[0]).sortWithinPartitions(*order).withColumn("part", F.spark_partition_id().cast("bigint"))
    found = staged(ranged.mapInArrow(_neighbours, f"doc_id bigint, part bigint, {_FIELDS}, first_text string, last_text string"), "fingerprints")
    firsts = found.where("first_text IS NOT NULL").select("part", "first_text")
    lasts = found.where("last_text IS NOT NULL").select("part", "doc_id", "last_text")
    parts = sorted(r[0] for r in firsts.select("part").collect())  # one number per partition
    if not parts:
        return _readable(found)
    follows = docs.sparkSession.createDataFrame(list(zip(parts, parts[1:] + parts[:1], strict=True)), "part bigint, next bigint")
    ends = lasts.join(follows, "part").join(firsts.withColumnRenamed("part", "next"), "next")
    ends = ends.select("doc_id", F.arrow_udf(_across, f"struct<{_FIELDS.replace(' ', ':').replace(',:', ', ')}>")("last_text", "first_text").alias("found"))
    names = ["doc_id", *(f.split()[0] for f in _FIELDS.split(", "))]
    return _readable(found.where("n_chars IS NOT NULL").select(names).union(ends.select("doc_id", "found.*")))


def _readable(found: DataFrame) -> DataFrame:
    """The result columns, with digests and fingerprints in hexadecimal."""
    text = [F.lower(F.hex(c)).alias(c) for c in ("edited_sha256", "fingerprint", "edited_fingerprint")]
    return found.select("doc_id", "n_chars", *text, "near_edited", "near_next", "first_change")


def fingerprint_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all ``documents``."""
    return fingerprints(documents(spark, folder, "doc_id", "text"))
