"""Secret scan: patterns for known forms, and a battery of randomness tests for the rest.

Generated keys have no fixed form, but they look random in their own alphabet.
Each long run of key characters is taken as the narrowest encoding that holds
it (hexadecimal, base32, letters and digits, base64).  Three tests compare it
with a random string of that encoding: a chi-squared test of how evenly the
alphabet is used, a runs test of how often neighbours change between its lower
and upper half, and the correlation of neighbouring characters.  Fisher's
method joins them into one score between 0 (structured) and 1.

Ordinary strings can pass for random by chance, so the corpus itself is the
yardstick: the words of every text, joined and cut to the length of the class,
say how often ordinary letters look at least as random.  Prose yields many such
strings of any length, however rare long words are.  That share is the p-value
of a candidate, and the Benjamini-Hochberg rule keeps the rate of false finds
among all reported ones of a length class below a limit, for plain words and
other strings apart.  Both need only small histograms of the whole corpus.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.common import documents, slices, staged

KINDS = ("assign", "access", "hex", "random")
_ASSIGN = re.compile(r"(?ai:(password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)")
_ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
_HEX = re.compile(r"[0-9a-f]{16,}")
_LONG = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
# what a text must hold for any of the patterns above to match
_HINT = r"""[A-Za-z0-9+/_=-]{16}|(?i:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]"""

_LOWER, _UPPER, _DIGITS = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789"
ENCODINGS = (_DIGITS + "abcdef", _DIGITS + "ABCDEF", _UPPER + "234567", _LOWER + _DIGITS, _UPPER + _LOWER + _DIGITS, _UPPER + _LOWER + _DIGITS + "+/-_=")
LENGTHS = (16, 20, 24, 32, 48)
BINS = 200
FALSE_FINDS = 0.01


_erfc = np.vectorize(math.erfc, otypes=[float])


def row_randomness(values: np.ndarray, k: int) -> np.ndarray:
    """How well each row of ``values`` passes for random whole numbers below ``k``, from 0 to 1."""
    rows, n = values.shape
    counts = np.bincount((values + np.arange(rows)[:, None] * k).ravel(), minlength=rows * k).reshape(rows, k)
    uneven = (counts**2).sum(axis=1) * k / n - n
    free, part = k - 1, 2 / (9 * (k - 1))
    chances = [_erfc((np.maximum(uneven, 0) / free) ** (1 / 3) / math.sqrt(2 * part) - (1 - part) / math.sqrt(2 * part)) / 2]
    high = 2 * values >= k
    a = high.sum(axis=1)
    runs = 1 + (high[:, 1:] != high[:, :-1]).sum(axis=1)
    expected = 1 + 2 * a * (n - a) / n
    spread = np.sqrt(np.maximum((expected - 1) * (expected - 2) / max(n - 1, 1), 1e-9))
    chances.append(np.where((a > 0) & (a < n), _erfc(np.abs(runs - expected) / spread / math.sqrt(2)), 0.0))
    apart = values - values.mean(axis=1, keepdims=True)
    power = (apart**2).sum(axis=1)
    serial = np.where(power > 0, (apart[:, 1:] * apart[:, :-1]).sum(axis=1) / np.where(power > 0, power, 1.0), 1.0)
    chances.append(_erfc(np.abs(serial) * math.sqrt(n / 2)))
    half = -np.log(np.maximum(chances, 1e-300)).sum(axis=0)
    return np.exp(-half) * (1 + half + half**2 / 2)


def randomness(text: str, alphabet: str) -> float:
    """How well ``text`` passes for a random string over ``alphabet``, from 0 to 1."""
    return float(row_randomness(np.array([[alphabet.index(c) for c in text]]), len(alphabet))[0])


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of every match of the fixed patterns, in code points."""
    spans = [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 12]
    spans += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text)]
    return sorted(spans + [(m.start(), 2, m.end()) for m in _HEX.finditer(text)])


def _scan(text: str) -> tuple[list[dict], list[dict]]:
    """Pattern matches of one text, and its other long strings with their scores."""
    base, others, past = base_spans(text), [], 0
    for m in _LONG.finditer(text):
        while past < len(base) and base[past][2] <= m.start():
            past += 1
        if any(start < m.end() and end > m.start() for start, _, end in base[past : past + 8]):
            continue
        found = m.group()
        plain = found.isalpha() and found[1:].islower()
        alphabet = _LOWER if plain else next(a for a in ENCODINGS if set(found) <= set(a))
        level = min(int(randomness(found.lower() if plain else found, alphabet) * BINS), BINS - 1)
        others.append({"start": m.start(), "end": m.end(), "plain": plain, "length": sum(len(found) >= n for n in LENGTHS), "level": level})
    return [{"start": a, "kind": k, "end": b} for a, k, b in base], others


_SPAN = pa.struct([("start", pa.int64()), ("kind", pa.int32()), ("end", pa.int64())])
_OTHER = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("plain", pa.bool_()), ("length", pa.int32()), ("level", pa.int32())])


_FOUND = (
    "struct<base: array<struct<start: bigint, kind: int, end: bigint>>, "
    "others: array<struct<start: bigint, end: bigint, plain: boolean, length: int, level: int>>>"
)


def _scanned(texts: pa.Array) -> pa.Array:
    texts = pc.fill_null(texts, "")
    found = [([], [])] * len(texts)
    for i in pc.indices_nonzero(pc.match_substring_regex(texts, _HINT)).to_pylist():
        found[i] = _scan(texts[i].as_py())
    return pa.StructArray.from_arrays(
        [pa.array([f[0] for f in found], pa.list_(_SPAN)), pa.array([f[1] for f in found], pa.list_(_OTHER))], ["base", "others"]
    )


_BYTES = np.arange(256, dtype=np.uint8)
_IS_KEY = np.isin(_BYTES, np.frombuffer(ENCODINGS[-1].encode(), np.uint8))
_IS_UPPER = np.isin(_BYTES, np.frombuffer(_UPPER.encode(), np.uint8))
_IS_LETTER = _IS_UPPER | np.isin(_BYTES, np.frombuffer(_LOWER.encode(), np.uint8))


def joined_words(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The ASCII letters of all texts as numbers from 0, and how many each text has.

    Long strings that are not plain words may be keys and are left out.
    """
    coded = [f"{text}\n".encode() for text in texts]
    data = np.frombuffer(b"".join(coded), np.uint8)
    key = _IS_KEY[data]
    starts = np.concatenate([[0], np.flatnonzero(key[1:] != key[:-1]) + 1])
    odd = ~_IS_LETTER[data]
    odd[1:] |= _IS_UPPER[data[1:]] & key[:-1]
    sizes = np.diff(np.append(starts, len(data)))
    used = _IS_LETTER[data] & np.repeat((sizes < LENGTHS[0]) | ~np.logical_or.reduceat(odd, starts), sizes)
    firsts = np.cumsum([0, *map(len, coded[:-1])])
    return (data[used] | 32) - ord("a"), np.add.reduceat(used, firsts, dtype=np.int64)


def _ordinary(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(length class, level, number of strings) of the joined words of each text, summed within each batch."""
    for batch in slices(batches):
        letters, counts = joined_words(batch.column("text").to_pylist())
        for length, n in enumerate(LENGTHS, 1):
            whole = np.tile([True, False], len(counts))
            strings = letters[np.repeat(whole, np.stack([counts - counts % n, counts % n], axis=1).ravel())].reshape(-1, n)
            levels = np.zeros(BINS, np.int64)
            for at in range(0, len(strings), 10_000):
                scores = row_randomness(strings[at : at + 10_000].astype(np.int64), len(_LOWER))
                levels += np.bincount(np.minimum((scores * BINS).astype(np.int64), BINS - 1), minlength=BINS)
            level = np.flatnonzero(levels)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(level), length), pa.int32()), pa.array(level, pa.int32()), pa.array(levels[level])], ["length", "level", "n"]
            )


def find_levels(strings: list[tuple[int, bool, int, int]], ordinary: list[tuple[int, int, int]], rate: float = FALSE_FINDS) -> dict[tuple[int, bool], int]:
    """The lowest reported score level of each length class and kind, by the Benjamini-Hochberg rule.

    ``strings`` counts the long strings by (length class, plain, level) and
    ``ordinary`` the joined words by (length class, level).  A class in which
    the joined words are too few or too random to support any find is not in
    the result.
    """
    candidates: dict[tuple[int, bool], list[int]] = defaultdict(lambda: [0] * BINS)
    for length, plain, level, n in strings:
        candidates[length, plain][level] += n
    yardstick: dict[int, list[int]] = defaultdict(lambda: [0] * BINS)
    for length, level, n in ordinary:
        yardstick[length][level] += n
    lowest = {}
    for kind, counts in candidates.items():
        words = yardstick[kind[0]]
        total, tested, worse, found = sum(words), sum(counts), 0, 0
        for level in range(BINS - 1, -1, -1):
            worse, found = worse + words[level], found + counts[level]
            if found and (1 + worse) / (1 + total) <= rate * found / tested:
                lowest[kind] = level
    return lowest


def _listed(spans: Column) -> Column:
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(":", F.element_at(names, s["kind"] + 1), s["start"], s["end"])), ",")


def find_secrets(docs: DataFrame, rate: float = FALSE_FINDS) -> DataFrame:
    """Secrets in every text of ``docs``, which needs ``doc_id`` and ``text``.

    Returns ``doc_id``; the number of matches ``n_assign``, ``n_access`` and
    ``n_hex`` of the fixed patterns; ``base_sha256``, a digest of their list;
    ``n_random``, the strings the test battery adds; and ``spans``, all finds
    as ``kind:start:end`` in code points, by start.  Null texts count as
    empty and hold none; repeated rows are scanned each; an empty table gives an
    empty result.
    """
    scanned = staged(docs.select("doc_id", F.arrow_udf(_scanned, _FOUND)(F.col("text")).alias("found")).select("doc_id", "found.*"), "secrets")
    each = scanned.select(F.explode("others").alias("o")).groupBy("o.length", "o.plain", "o.level").count()
    words = docs.select(F.coalesce("text", F.lit("")).alias("text")).mapInArrow(_ordinary, "length int, level int, n bigint")
    words = words.groupBy("length", "level").agg(F.sum("n"))
    lowest = find_levels([tuple(r) for r in each.collect()], [tuple(r) for r in words.collect()], rate)  # at most a few thousand rows

    def random(o: Column) -> Column:
        hit = F.lit(False)
        for (length, plain), level in lowest.items():
            hit = hit | ((o["length"] == length) & (o["plain"] == plain) & (o["level"] >= level))
        return hit

    added = F.transform(F.filter("others", random), lambda o: F.struct(o["start"].alias("start"), F.lit(3).alias("kind"), o["end"].alias("end")))

    def number(kind: int) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{KINDS[kind]}")

    return scanned.withColumn("added", added).select(
        "doc_id",
        *map(number, range(3)),
        F.sha2(_listed(F.col("base")), 256).alias("base_sha256"),
        _listed(F.concat("base", "added")).alias("spans"),
        F.size("added").cast("bigint").alias("n_random"),
    )


def scan_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in all ``documents``."""
    return find_secrets(documents(spark, folder, "doc_id", "text"))
