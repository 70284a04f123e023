"""Language model scores by Katz backoff.

The model counts word n-grams up to some order in the texts it learns from.  A
seen n-gram keeps its Good-Turing discounted share of its history's count.
What the discounts free is given to the words never seen after that history,
in proportion to their probability after the next shorter history, with a
weight that makes each history's probabilities add up to exactly 1.

The counts live in tables partitioned by n-gram hash, never in one place:

1. texts are cut into words once and kept in batches of about a million;
2. each batch asks the count tables about its distinct n-grams, which at the same time
   adds its own counts to them, and gets the totals of the whole corpus back;
3. for every n-gram type one batch, its owner, adds the discount and the lower-order
   probability to the sums of its history, from which the backoff weights follow;
4. batches ask for the weights of the histories at which they had to back off.

Questions and answers are compressed arrays, one for each batch and table
part, so Spark moves few rows however many words there are.  N-grams are known
by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.common import documents, slices, staged
from tessera.llm.shingles import mix64, word_hashes

BATCH_WORDS = 1_000_000
PART_WORDS = 1_000_000
SMALL_COUNTS = 5  # Good-Turing discounts apply up to here
LARGE_LOSS = 0.5  # what larger counts give up, so that every history has something left for unseen words

_START, _END, _STEP = np.uint64(0x5BD1E995A7C15F39), np.uint64(0xC2B2AE3D27D4EB4F), np.uint64(0x9E3779B97F4A7C15)
_ZSTD = pa.Codec("zstd", compression_level=1)


def pack(values: np.ndarray) -> bytes:
    """An array as compressed bytes; equal places of the numbers stand together, so small or sorted ones shrink."""
    raw = values.reshape(-1, 1).view(np.uint8).T.tobytes() if len(values) else b""
    return len(values).to_bytes(8, "little") + _ZSTD.compress(raw, asbytes=True)


def unpack(data: bytes, kind: type) -> np.ndarray:
    n, width = int.from_bytes(data[:8], "little"), np.dtype(kind).itemsize
    if not n:
        return np.empty(0, kind)
    raw = _ZSTD.decompress(data[8:], n * width, asbytes=True)
    return np.ascontiguousarray(np.frombuffer(raw, np.uint8).reshape(width, n).T).view(kind).ravel()


def joined(blobs: list[bytes], kind: type) -> np.ndarray:
    return np.concatenate([np.empty(0, kind), *(unpack(b, kind) for b in blobs)])


_BATCH = "batch bigint, doc_ids array<bigint>, learns array<boolean>, lengths array<bigint>, words binary, codes binary, seen bigint, seen_docs bigint, n bigint"


def _batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Word sequences of many texts in one row: distinct word hashes, and for each word its number among them."""
    first, made = TaskContext.get().partitionId() << 33, 0
    held, size = [], 0

    def row() -> pa.RecordBatch:
        ids, learns, lengths, words = (np.concatenate(c) for c in zip(*held, strict=True))
        distinct, codes, counts = np.unique(words, return_inverse=True, return_counts=True)
        order = np.argsort(-counts, kind="stable")
        place = np.empty(len(order), np.uint32)
        place[order] = np.arange(len(order), dtype=np.uint32)
        known = learns.astype(bool)
        out = {
            "batch": first + made, "doc_ids": ids.tolist(), "learns": known.tolist(), "lengths": lengths.tolist(), "words": pack(distinct[order]),
            "codes": pack(place[codes]), "seen": int((lengths[known] + 1).sum()), "seen_docs": int(known.sum()), "n": int(lengths.sum()) + len(lengths),
        }
        lists = {"doc_ids": pa.list_(pa.int64()), "learns": pa.list_(pa.bool_()), "lengths": pa.list_(pa.int64())}
        return pa.RecordBatch.from_arrays([pa.array([v], lists.get(k)) for k, v in out.items()], list(out))

    for part in slices(rows):
        words, starts = word_hashes(part.column("text"))
        ids = np.array(part.column("doc_id").to_pylist(), object)
        held.append((ids, part.column("learns").to_numpy(zero_copy_only=False), np.diff(starts), words))
        size += len(words) + len(ids)
        if size >= BATCH_WORDS:
            yield row()
            held, size, made = [], 0, made + 1
    if held:
        yield row()


class Sequence:
    """The texts of a batch back to back, each as start mark, words, end mark, with their n-gram hashes."""

    def __init__(self, row: dict, order: int):
        self.lengths = np.array(row["lengths"], np.int64) + 2
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.learns = np.repeat(np.array(row["learns"], bool), self.lengths)
        self.offset = np.arange(self.lengths.sum()) - np.repeat(self.starts, self.lengths)
        is_word = np.ones(len(self.offset), bool)
        is_word[self.starts] = is_word[self.starts + self.lengths - 1] = False
        symbols = np.full(len(self.offset), _END)
        symbols[self.starts] = _START
        symbols[is_word] = unpack(row["words"], np.uint64)[unpack(row["codes"], np.uint32)]
        self.keys = [symbols]
        for _ in range(1, order):
            longer = mix64(symbols)
            longer[1:] = mix64(mix64(self.keys[-1][:-1] + _STEP) + symbols[1:])
            self.keys.append(longer)

    def places(self, n: int) -> np.ndarray:
        """Where an n-gram ends: after the start mark, with n - 1 symbols before."""
        return np.flatnonzero(self.offset >= max(1, n - 1))


def _parted(keys: np.ndarray, parts: int) -> Iterator[tuple[int, slice]]:
    """Cut sorted keys at the borders of the table's parts."""
    borders = np.array([(i << 64) // parts for i in range(1, parts)], np.uint64)
    cuts = [0, *np.searchsorted(keys, borders).tolist(), len(keys)]
    yield from ((i, slice(a, b)) for i, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)) if b > a)


def _table(rows: list[tuple], schema: str) -> pa.Table:
    kinds = {"bigint": pa.int64(), "int": pa.int32(), "binary": pa.binary(), "double": pa.float64(), "boolean": pa.bool_(), "array<bigint>": pa.list_(pa.int64())}
    fields = [f.split(" ", 1) for f in schema.split(", ")]
    columns = list(zip(*rows, strict=True)) or [[]] * len(fields)
    return pa.table({name: pa.array(c, kinds[kind]) for (name, kind), c in zip(fields, columns, strict=True)})


_COUNTS = "level int, part int, batch bigint, keys binary, counts binary"
_TOTALS = "level int, part int, batch bigint, totals binary, owned binary, tally array<bigint>"


def _ask_counts(order: int, parts: int):
    def run(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for b in rows for r in b.to_pylist()):
            texts = Sequence(row, order)
            for n in range(1, order + 1):
                at = texts.places(n)
                keys, which = np.unique(texts.keys[n - 1][at], return_inverse=True)
                counts = np.bincount(which, texts.learns[at], len(keys)).astype(np.uint32)
                found = [(n, i, row["batch"], pack(keys[cut]), pack(counts[cut])) for i, cut in _parted(keys, parts)]
                yield from _table(found, _COUNTS).to_batches()

    return run


def _total_counts(group: pa.Table) -> pa.Table:
    """One part of the count table: the corpus total of every n-gram asked about, and who owns it.

    ``tally`` (in one row of the part) holds the number of n-grams seen once, twice, ... and more than that.
    """
    rows = group.sort_by("batch").to_pylist()
    keys, counts = [unpack(r["keys"], np.uint64) for r in rows], joined([r["counts"] for r in rows], np.uint32)
    distinct, which = np.unique(np.concatenate(keys), return_inverse=True)
    totals = np.bincount(which, counts, len(distinct)).astype(np.uint64)
    adds = np.flatnonzero(counts)
    owned = np.zeros(len(counts), np.uint8)
    owned[adds[np.unique(which[adds], return_index=True)[1]]] = 1
    tally = np.bincount(np.minimum(totals, SMALL_COUNTS + 2).astype(np.int64), minlength=SMALL_COUNTS + 3)[1:].tolist()
    out, at = [], 0
    for r, own in zip(rows, keys, strict=True):
        cut = slice(at, at := at + len(own))
        out.append((r["level"], r["part"], r["batch"], pack(totals[which[cut]]), pack(owned[cut]), tally))
        tally = None
    return _table(out, _TOTALS)


def good_turing_losses(tally: list[int]) -> np.ndarray:
    """What a count of 0, 1, 2, ... gives up to unseen events, from the numbers of n-grams with each count.

    Katz's form: the Good-Turing estimates, scaled so that counts above
    ``SMALL_COUNTS`` need no discount.  These, and small counts for which the
    tally gives no usable estimate, give up ``LARGE_LOSS``.
    """
    losses = np.full(SMALL_COUNTS + 2, LARGE_LOSS)
    losses[0] = 0
    rest = (SMALL_COUNTS + 1) * tally[SMALL_COUNTS] / tally[0] if tally[0] else 1.0
    for r in range(1, SMALL_COUNTS + 1):
        if tally[r - 1] and rest < 1:
            ratio = (r + 1) * tally[r] / tally[r - 1] / r
            share = (ratio - rest) / (1 - rest)
            if 0 < share < 1:
                losses[r] = r * (1 - share)
    return losses


class Model:
    """What all tasks know of the corpus: its size and the discounts of each order."""

    def __init__(self, tokens: int, texts: int, tallies: list[list[int]]):
        self.tokens, self.texts = tokens, texts
        self.words = sum(tallies[0])
        self.losses = [good_turing_losses(t) for t in tallies]
        freed = sum(n * self.losses[0][min(r, SMALL_COUNTS + 1)] for r, n in enumerate(tallies[0], 1))
        self.unknown = freed / tokens if tokens else 1.0  # probability of a word never seen

    def loss(self, n: int, counts: np.ndarray) -> np.ndarray:
        return self.losses[n - 1][np.minimum(counts, SMALL_COUNTS + 1).astype(np.int64)]


_SCORED = "batch bigint, level int, part int, keys binary, freed binary, lower binary, asked binary, doc_ids array<bigint>, learns binary, lengths array<bigint>, known array<bigint>, base binary, score binary, open_docs binary, open_keys binary"


def _score(order: int, parts: int, model: Model):
    def run(batch: pa.Table, answers: pa.Table) -> pa.Table:
        row = batch.to_pylist()[0]
        texts = Sequence(row, order)
        heard = answers.sort_by([("level", "ascending"), ("part", "ascending")]).to_pylist()
        size = len(texts.offset)
        doc = np.repeat(np.arange(len(texts.lengths)), texts.lengths)
        out, opened = [], []
        shorter = chance = None
        for n in range(1, order + 1):
            mine = [r for r in heard if r["level"] == n]
            at = texts.places(n)
            keys, first, which = np.unique(texts.keys[n - 1][at], return_index=True, return_inverse=True)
            totals = joined([r["totals"] for r in mine], np.uint64).astype(np.float64)
            counts = np.zeros(size)
            counts[at] = totals[which]
            kept = counts - model.loss(n, counts)
            if n == 1:
                chance = np.where(counts > 0, kept / max(model.tokens, 1), model.unknown)
                base = np.log10((counts + 0.5) / (model.tokens + 0.5 * (model.words + 1)))
                known = np.bincount(doc, counts > 0, len(texts.lengths))
                base[texts.starts], chance[texts.starts], counts[texts.starts] = 0, 1, model.texts
            else:
                history = np.zeros(size)
                history[at] = shorter[at - 1]
                unseen = at[(counts[at] == 0) & (history[at] > 0)]
                owner = joined([r["owned"] for r in mine], np.uint8).astype(bool)
                types = at[first[owner]]  # one place of every n-gram that this batch answers for
                before = texts.keys[n - 2]
                names, of = np.unique(np.concatenate([before[types - 1], before[unseen - 1]]), return_inverse=True)
                freed = np.bincount(of[: len(types)], model.loss(n, counts[types]), len(names))
                lower = np.bincount(of[: len(types)], chance[types], len(names))
                asked = np.bincount(of[len(types) :], minlength=len(names)) > 0
                for i, cut in _parted(names, parts):
                    sums = (pack(names[cut]), pack(freed[cut]), pack(lower[cut]), pack(asked[cut].astype(np.uint8)))
                    out.append((row["batch"], n, i, *sums, *[None] * 8))
                seen = counts > 0
                chance[seen] = kept[seen] / history[seen]
                chance[unseen] /= history[unseen]  # the weight still lacks this history's sums
                opened.append((doc[unseen], (np.cumsum(asked) - 1)[of[len(types) :]], int(asked.sum())))
            shorter = counts
        skip = np.cumsum([0, *(k for _, _, k in opened)])
        open_docs = np.concatenate([np.empty(0, np.int64), *(d for d, _, _ in opened)]).astype(np.uint32)
        open_keys = np.concatenate([np.empty(0, np.int64), *(k + s for (_, k, _), s in zip(opened, skip, strict=False))]).astype(np.uint32)
        total = lambda x: pack(np.bincount(doc, x, len(texts.lengths)))
        found = (row["doc_ids"], pack(np.array(row["learns"], np.uint8)), (texts.lengths - 1).tolist(), known.astype(np.int64).tolist())
        out.append((row["batch"], 0, None, *[None] * 4, *found, total(base), total(np.log10(chance)), pack(open_docs), pack(open_keys)))
        return _table(out, _SCORED)

    return run


_WEIGHTS = "level int, part int, batch bigint, weights binary"


def _weigh(group: pa.Table) -> pa.Table:
    """log10 of each asked history's freed count over the probability that its unseen words have one order below."""
    rows = group.select(["level", "part", "batch", "keys", "freed", "lower", "asked"]).sort_by("batch").to_pylist()
    keys = [unpack(r["keys"], np.uint64) for r in rows]
    distinct, which = np.unique(np.concatenate(keys), return_inverse=True)
    freed, lower = (np.bincount(which, joined([r[c] for r in rows], np.float64), len(distinct)) for c in ("freed", "lower"))
    out, at = [], 0
    for r, own in zip(rows, keys, strict=True):
        mine = which[at : (at := at + len(own))][unpack(r["asked"], np.uint8) > 0]
        if len(mine):
            out.append((r["level"], r["part"], r["batch"], pack(np.log10(freed[mine] / (1 - lower[mine])))))
    return _table(out, _WEIGHTS)


_RESULT = "doc_id bigint, learned boolean, n_tokens bigint, n_known bigint, base_score double, score double"


def _close(batch: pa.Table, weights: pa.Table) -> pa.Table:
    """Add the backoff weights to the scores of a batch: one row for each document."""
    row = batch.to_pylist()[0]
    heard = joined([r["weights"] for r in weights.sort_by([("level", "ascending"), ("part", "ascending")]).to_pylist()], np.float64)
    score = unpack(row["score"], np.float64)
    score = score + np.bincount(unpack(row["open_docs"], np.uint32), heard[unpack(row["open_keys"], np.uint32)], len(score))
    columns = (row["doc_ids"], unpack(row["learns"], np.uint8).astype(bool).tolist(), row["lengths"], row["known"], unpack(row["base"], np.float64).tolist(), score.tolist())
    return _table(list(zip(*columns, strict=True)), _RESULT)


def score_texts(docs: DataFrame, learns: Column, order: int = 2) -> tuple[DataFrame, Model]:
    """log10 probability of every text of ``docs`` under a model of those for which ``learns`` holds.

    ``docs`` needs ``doc_id`` (whole number) and ``text``.  Words are the runs
    of characters other than ASCII white space, with A-Z lowered; the end of a
    text is a token too.  All unknown words share one probability.  Returns
    ``doc_id``, ``learned``, ``n_tokens``, ``n_known`` (tokens that the model has seen),
    ``base_score`` (a smoothed unigram model, for comparison) and ``score``, and the model's sizes.  Null
    texts count as empty, repeated rows are texts of their own, and an
    empty table gives an empty result.
    """
    texts = docs.select(F.col("doc_id").cast("bigint"), F.coalesce("text", F.lit("")).alias("text"), F.coalesce(learns, F.lit(False)).alias("learns"))
    batches = staged(texts.mapInArrow(_batches, _BATCH), "word-batches")
    size = batches.agg(*(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("seen", "seen_docs", "n"))).first()
    parts = size["n"] // PART_WORDS + 1
    asked = batches.select("batch", "learns", "lengths", "words", "codes").mapInArrow(_ask_counts(order, parts), _COUNTS)
    totals = staged(asked.groupBy("level", "part").applyInArrow(_total_counts, _TOTALS), "ngram-totals")
    tallies = [[0] * (SMALL_COUNTS + 2) for _ in range(order)]
    for level, count, n in totals.select("level", F.posexplode("tally")).groupBy("level", "pos").agg(F.sum("col")).collect():
        tallies[level - 1][count] = n
    model = Model(size["seen"], size["seen_docs"], tallies)
    scored = batches.groupBy("batch").cogroup(totals.drop("tally").groupBy("batch")).applyInArrow(_score(order, parts, model), _SCORED)
    scored = staged(scored, "scored-batches")
    histories = scored.where("level > 0").select("level", "part", "batch", "keys", "freed", "lower", "asked")
    weights = histories.groupBy("level", "part").applyInArrow(_weigh, _WEIGHTS)
    done = scored.where("level = 0").drop("level", "part", "keys", "freed", "lower", "asked")
    return done.groupBy("batch").cogroup(weights.groupBy("batch")).applyInArrow(_close, _RESULT), model


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of all ``documents``; a fixed fifth of them, by the checksum of the id, is held out from learning."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1, F.lit(False))
    scored, model = score_texts(documents(spark, folder, "doc_id", "text"), ~held_out)
    return scored.select(
        "doc_id", (~F.col("learned")).alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("bigint").alias("train_tokens"), "base_score", "score"
    )
