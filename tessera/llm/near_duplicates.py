"""Near-duplicate documents: banded MinHash, odd sketches and exact confirmation.

1. Every text becomes a set of word shingles.  Texts with equal sets form a
   class, and only classes are compared from here on, so any number of copies
   costs one comparison.
2. A class has ``SAMPLES`` MinHash values.  Runs of them, the bands, are
   bucket keys; classes that share a bucket are tied to the bucket's smallest
   class.  The components of these ties are candidate clusters: any two
   classes that could be linked lie in the same one.
3. The MinHash values are also folded into an odd sketch, a bitmap in which
   each value flips one bit.  The share of bits that differ between two
   sketches estimates a high similarity closely.
4. Inside a cluster the sketches pick the pairs worth confirming and the full
   shingle sets decide.  Pairs that are already connected are skipped, so few
   sets are intersected and no pair table is ever written.  Clusters of more
   than ``BLOCK`` classes are compared block against block in separate tasks.
5. The components of the confirmed links are the groups of near duplicates.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.common import documents, slices, staged, staged_rows
from tessera.llm.components import connected_components
from tessera.llm.shingles import mix64, shingle_sets

SAMPLES = 320
SKETCH_BITS = 1024
BLOCK = 1000
BLOCK_SHINGLES = 4_000_000

_SEEDS = mix64(np.arange(1, 2 * SAMPLES + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
_FACTORS = (_SEEDS[:SAMPLES] >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
_SHIFTS = (_SEEDS[SAMPLES:] >> np.uint64(32)).astype(np.uint32)


def band_rows(threshold: float, miss: float = 1e-5) -> int:
    """The longest band with which a pair at the threshold shares no bucket with chance below ``miss``."""
    fits = [r for r in range(1, 33) if SAMPLES // r * math.log1p(-(threshold**r)) < math.log(miss)]
    return max(fits, default=1)


def minhash(shingles: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One row of ``SAMPLES`` minima for each set; sets must not be empty."""
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    out = np.empty((len(bounds) - 1, SAMPLES), np.uint32)
    work = np.empty_like(short)
    for k in range(SAMPLES):
        np.multiply(short, _FACTORS[k], out=work)
        work += _SHIFTS[k]
        out[:, k] = np.minimum.reduceat(work, bounds[:-1])
    return out


def odd_sketches(samples: np.ndarray) -> np.ndarray:
    """Parity bitmaps: MinHash value k of a set flips the bit its hash names."""
    spread = mix64(samples.astype(np.uint64) + (np.arange(SAMPLES, dtype=np.uint64) << np.uint64(32)))
    places = (spread % np.uint64(SKETCH_BITS)).astype(np.int64)
    places += np.arange(len(samples))[:, None] * SKETCH_BITS
    flips = np.bincount(places.ravel(), minlength=len(samples) * SKETCH_BITS)
    return np.packbits((flips & 1).astype(np.uint8).reshape(-1, SKETCH_BITS), axis=1)


def sketch_similarity(differing: np.ndarray) -> np.ndarray:
    """Jaccard similarity estimated from the number of differing sketch bits."""
    left = np.clip(1 - 2 * differing / SKETCH_BITS, 1e-9, None)
    return 1 + SKETCH_BITS / (4 * SAMPLES) * np.log(left)


def _signatures(size: int, rows: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bands = SAMPLES // rows
        for batch in slices(batches):
            shingles, bounds = shingle_sets(batch.column("text"), size)
            counts = np.diff(bounds)
            full = counts > 0
            n = int(full.sum())
            digests, sketches, keys = np.zeros((n, 2), np.uint64), np.zeros((n, SKETCH_BITS // 8), np.uint8), np.zeros((n, bands), np.uint64)
            if n:
                ends = np.concatenate([[0], np.cumsum(counts[full])])
                for k in (0, 1):
                    digests[:, k] = np.add.reduceat(mix64(shingles ^ _SEEDS[k]), ends[:-1])
                samples = minhash(shingles, ends)
                sketches = odd_sketches(samples)
                for k in range(rows):
                    keys = mix64(keys + samples[:, k : bands * rows : rows])
                keys = mix64(keys + np.arange(bands, dtype=np.uint64))
            where = np.cumsum(full) - 1
            digest_list = [digests[i].tobytes() if ok else None for i, ok in zip(where, full, strict=True)]
            sketch_list = [sketches[i].tobytes() if ok else None for i, ok in zip(where, full, strict=True)]
            offsets = np.concatenate([[0], np.cumsum(full * bands)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    batch.column("text_key"),
                    pa.array(counts, pa.int64()),
                    pa.array(digest_list, pa.binary()),
                    pa.array(sketch_list, pa.binary()),
                    pa.ListArray.from_arrays(pa.array(offsets), pa.array(keys.view(np.int64).ravel())),
                ],
                ["doc_id", "text_key", "n_shingles", "class", "sketch", "bands"],
            )

    return run


def _root(parent: list[int], x: int) -> int:
    while parent[x] != x:
        parent[x] = parent[parent[x]]
        x = parent[x]
    return x


def confirmed_links(sets: list[np.ndarray], sketches: np.ndarray, left: np.ndarray, right: np.ndarray, threshold: float) -> list[tuple[int, int]]:
    """Links between ``left`` and ``right`` members that connect all their linked members.

    Pairs are taken by falling estimated similarity, skipped when already
    connected, and confirmed by intersecting their whole sets.  Only pairs
    whose sketches put them far below the threshold are not confirmed.
    """
    sizes = np.array([len(s) for s in sets])
    floor = threshold - 5 * math.sqrt(threshold * (1 - threshold) / SAMPLES)
    words = sketches.view(np.uint64)
    found = []
    for x in left.tolist():
        others = right[right > x] if np.array_equal(left, right) else right
        near = np.minimum(sizes[others], sizes[x]) >= threshold * np.maximum(sizes[others], sizes[x])
        others = others[near]
        guess = sketch_similarity(np.bitwise_count(words[others] ^ words[x]).sum(axis=1))
        kept = guess >= floor
        found.append(np.stack([guess[kept], np.full(kept.sum(), x), others[kept]], axis=1))
    pairs = np.concatenate(found) if found else np.empty((0, 3))
    parent, links = list(range(len(sets))), []
    for x, y in pairs[np.argsort(-pairs[:, 0], kind="stable"), 1:].astype(np.int64).tolist():
        a, b = _root(parent, x), _root(parent, y)
        if a != b:
            common = len(np.intersect1d(sets[x], sets[y], assume_unique=True))
            if 100 * common >= round(100 * threshold) * (len(sets[x]) + len(sets[y]) - common):
                parent[a] = b
                links.append((x, y))
    return links


def _confirm(size: int, threshold: float):
    def run(group: pa.Table) -> pa.Table:
        group = group.combine_chunks()
        names = group["class"].to_pylist()
        group = group.take(list(dict(zip(names, range(len(names)), strict=True)).values()))  # rows may repeat
        sets = []
        for batch in slices(iter(group.to_batches())):
            shingles, bounds = shingle_sets(batch.column("text"), size)
            sets += np.split(shingles, bounds[1:-1])
        sketches = np.frombuffer(b"".join(group["sketch"].to_pylist()), np.uint8).reshape(len(sets), -1)
        block, (low, high) = group["block"].to_numpy(), group["blocks"][0].as_py()
        links = confirmed_links(sets, sketches, np.flatnonzero(block == low), np.flatnonzero(block == high), threshold)
        names = group["class"].to_pylist()
        return pa.table(
            {"a": pa.array([names[x] for x, _ in links], pa.binary()), "b": pa.array([names[y] for _, y in links], pa.binary())}
        )

    return run


def near_duplicates(docs: DataFrame, size: int = 5, threshold: float = 0.8) -> DataFrame:
    """Group documents whose word shingle sets are similar, directly or through others.

    ``docs`` needs ``doc_id`` (whole number) and ``text``; other columns are ignored.  The
    result has one row for each input row: ``doc_id``, ``n_shingles``,
    ``component_id`` (the smallest doc_id of its group) and ``kept`` (whether
    that is its own).  A null text counts as empty; texts without words have no
    shingles and stay alone.  A text shorter than ``size`` words is one shingle.
    Of rows that repeat a doc_id, all are grouped by their own text.  An empty
    table gives an empty result.
    """
    marks = docs.select(F.col("doc_id").cast("bigint"), F.coalesce(F.col("text"), F.lit("")).alias("text"))
    marks = marks.withColumn("text_key", F.xxhash64("text"))
    signed = marks.mapInArrow(
        _signatures(size, band_rows(threshold)),
        "doc_id bigint, text_key bigint, n_shingles bigint, class binary, sketch binary, bands array<bigint>",
    )
    signed = staged(signed, "signatures")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("nameless"), "doc_id", "text_key"))
    classes = signed.where("class IS NOT NULL").groupBy("class").agg(
        first.alias("first"), *(F.first(c).alias(c) for c in ("sketch", "n_shingles", "bands"))
    )
    classes = staged(classes, "classes")

    keys = classes.select("class", F.explode("bands").alias("band"))
    hubs = keys.groupBy("band").agg(F.min("class").alias("hub"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    ties = keys.join(hubs, "band").where("class <> hub").select(F.col("class").alias("a"), F.col("hub").alias("b"))
    clusters = connected_components(ties).withColumnRenamed("node", "class")
    links = _links(marks, classes.drop("bands").join(clusters, "class"), size, threshold)

    groups = connected_components(links).withColumnRenamed("node", "class")
    smallest = groups.join(classes.select("class", "first"), "class").groupBy("component").agg(F.min("first.doc_id").alias("component_id"))
    linked = groups.join(smallest, "component").select("class", "component_id")
    resolved = classes.select("class", "first").join(linked, "class", "left").select("class", F.coalesce("component_id", "first.doc_id").alias("component_id"))
    return (
        signed.select("doc_id", "n_shingles", "class")
        .join(resolved, "class", "left")
        .select("doc_id", "n_shingles", F.when(F.col("class").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"))
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
    )


def _links(marks: DataFrame, members: DataFrame, size: int, threshold: float) -> DataFrame:
    """Confirmed links inside the candidate clusters (``component``) of ``members``."""
    blocks_needed = F.ceil(F.greatest(F.count(F.lit(1)) / BLOCK, F.sum("n_shingles") / BLOCK_SHINGLES)).cast("int")
    members = members.join(members.groupBy("component").agg(blocks_needed.alias("n_blocks")), "component")
    same = marks["doc_id"].eqNullSafe(members["first.doc_id"]) & (marks["text_key"] == members["first.text_key"])
    texts = marks.join(members, same).select(
        "component", "class", "sketch", "text", "n_blocks", F.pmod(F.xxhash64("class"), F.col("n_blocks")).cast("int").alias("block")
    )
    other = F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1))
    paired = texts.withColumn("other", other).withColumn("blocks", F.array(F.least("block", "other"), F.greatest("block", "other")))
    return paired.drop("other", "n_blocks").groupBy("component", "blocks").applyInArrow(_confirm(size, threshold), "a binary, b binary")


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of ``documents``: three-word shingles, similarity of at least 0.85."""
    return near_duplicates(documents(spark, folder, "doc_id", "text"), size=3, threshold=0.85)


def drop_near_duplicates(
    docs: DataFrame, size: int = 5, threshold: float = 0.8, number: Callable[[DataFrame], DataFrame] = staged_rows
) -> DataFrame:
    """The rows of ``docs`` that stay, one of each group, with their columns as they were.

    The smallest doc_id stays (null ids last); of rows that repeat it, one
    stays.  ``number=scanned_rows`` saves the copy of a table read straight from Parquet.
    """
    rows = number(docs)
    groups = near_duplicates(rows.select(F.col("row").alias("doc_id"), F.col("doc.text").alias("text")), size, threshold)
    groups = groups.select(F.col("doc_id").alias("row"), F.col("component_id").alias("group"))
    doc_id = F.col("doc.doc_id").cast("bigint")
    first = F.min(F.struct(F.col("nameless"), F.col("doc_id"), F.col("row")))
    ids = rows.select("row", doc_id.isNull().alias("nameless"), doc_id.alias("doc_id"))
    stays = groups.join(ids, "row").groupBy("group").agg(first.alias("first")).select(F.col("first.row").alias("row"))
    return rows.join(stays, "row", "left_semi").select("doc.*")
