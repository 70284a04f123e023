"""Exact token counts of every prefix, by dynamic programming.

For a byte-pair vocabulary, the encoding of a text is the only sequence of
pieces in which every neighbouring pair stays apart when it is encoded on its
own.  So the last token of a prefix is the one piece that ends there and can
stand behind the last token of the shorter prefix before it, and

    count[i] = count[i - length of that piece] + cost of that piece.

Pieces never cross from one word into the next, so words are solved once each
and texts add them up.  The tokenizer library itself only answers, once per
pair of pieces, whether the pair stays apart.
"""

from __future__ import annotations

import os
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

from tessera.llm.common import documents, slices

MODEL = "piece_bpe_32k.model"
TOKEN_LIMIT = 4096
SPACE = "▁"
_MOST_WORDS = 800_000
_MOST_PAIRS = 1_000_000
_PLAIN, _DEFINED, _UNUSED = 1, 4, 5


class PrefixCounter:
    """Token counts of all prefixes under a SentencePiece BPE model given as bytes."""

    def __init__(self, model: bytes):
        proto = sentencepiece_model_pb2.ModelProto.FromString(model)
        rules = proto.normalizer_spec
        if proto.trainer_spec.model_type != 2 or rules.precompiled_charsmap or rules.remove_extra_whitespaces or not rules.add_dummy_prefix:
            raise ValueError("prefix counts need a BPE model that keeps its text as it is")
        pieces = [p.piece for p in proto.pieces if p.type in (_PLAIN, _DEFINED, _UNUSED)]
        if any(SPACE in p.lstrip(SPACE) for p in pieces):
            raise ValueError("prefix counts need a vocabulary whose pieces end with their word")
        rules.add_dummy_prefix = False
        self._encode = sentencepiece.SentencePieceProcessor(model_proto=proto.SerializeToString()).encode
        alone = self._encode(pieces, num_threads=1)
        self._names = [p for p, ids in zip(pieces, alone, strict=True) if len(ids) == 1]
        self._costs = [1] * len(self._names)
        self._starts = {p[:i]: -1 for p in self._names for i in range(1, len(p))}  # starts of pieces, and pieces
        self._starts |= {p: i for i, p in enumerate(self._names)}
        self._apart: dict[int, bool] = {}
        self._words: dict[str, Sequence[int]] = {}

    def _unlisted(self, character: str) -> int:
        """A character outside the vocabulary is a piece that costs its bytes."""
        self._names.append(character)
        self._costs.append(len(self._encode(character)))
        self._starts[character] = len(self._names) - 1
        return len(self._names) - 1

    def _stays_apart(self, a: int, b: int) -> bool:
        a, b = self._names[a], self._names[b]
        return self._encode(a + b) == self._encode(a) + self._encode(b)

    def word(self, word: str) -> Sequence[int]:
        """Counts for the prefixes of one word (with its leading spaces as ``SPACE``), from length 0."""
        counts = self._words.get(word)
        if counts is not None:
            return counts
        starts, apart, costs, size = self._starts, self._apart, self._costs, len(word)
        counts, last = [0] * (size + 1), [-1] * (size + 1)
        for start in range(size):
            before, count = last[start], counts[start]
            for end in range(start + 1, size + 1):
                piece = starts.get(word[start:end])
                if piece is None:
                    if end > start + 1:
                        break
                    piece = self._unlisted(word[start])
                elif piece < 0:
                    if end > start + 1:
                        continue
                    piece = self._unlisted(word[start])
                if start:
                    pair = before << 32 | piece
                    fits = apart.get(pair)
                    if fits is None:
                        fits = apart[pair] = self._stays_apart(before, piece)
                    if not fits:
                        continue
                last[end], counts[end] = piece, count + costs[piece]
        if len(self._words) >= _MOST_WORDS:  # common words came first: they stay
            self._words = dict(islice(self._words.items(), _MOST_WORDS // 2))
        if len(apart) >= _MOST_PAIRS:
            apart.clear()
        counts = self._words[word] = bytes(counts) if max(counts) < 256 else tuple(counts)
        return counts

    def words(self, text: str) -> list[str]:
        """The text as the model sees it, cut before each run of spaces."""
        if not text:
            return []
        parts = text.replace(SPACE, " ").split(" ")
        if "" not in parts:
            return [SPACE + part for part in parts]
        words, spaces = [], ""
        for part in parts:
            spaces += SPACE
            if part:
                words.append(spaces + part)
                spaces = ""
        return [*words, spaces] if spaces else words

    def prefixes(self, text: str) -> np.ndarray:
        """The token count of ``text[:i]`` for i from 0 to its length."""
        counts, total = [0], 0
        for k, word in enumerate(self.words(text)):
            own = self.word(word)
            # the space before the first word is the model's own, not a character of the text
            counts += [total + c for c in own[2 if k == 0 else 1 :]]
            total += own[-1]
        return np.array(counts, np.int64)

    def count(self, texts: pa.Array) -> np.ndarray:
        """The token count of each whole text: the last entry of its ``prefixes``."""
        gaps = pc.or_(pc.match_substring_regex(texts, f"^ |  | $|{SPACE}"), pc.equal(texts, ""))
        lists = pc.split_pattern(pc.if_else(gaps, "", texts), " ")
        coded = lists.flatten().dictionary_encode()
        ends = np.array([self.word(SPACE + w)[-1] for w in coded.dictionary.to_pylist()], np.int64)
        totals = np.concatenate([[0], np.cumsum(ends[coded.indices.to_numpy()])])
        counts = np.diff(totals[lists.offsets.to_numpy() - lists.offsets[0].as_py()])
        for i in np.flatnonzero(gaps.to_numpy(zero_copy_only=False)).tolist():
            counts[i] = sum(self.word(w)[-1] for w in self.words(texts[i].as_py()))
        return counts

    def fit(self, text: str, limit: int) -> int:
        """The length of the longest prefix of ``text`` that has at most ``limit`` tokens."""
        total, at, best = 0, -1, 0
        for word in self.words(text):
            own = self.word(word)
            if total + min(own[1:]) > limit:
                break  # counts before this word's end only grow from here on
            fits = [i for i, c in enumerate(own) if i and total + c <= limit]
            best = at + fits[-1] if fits else best
            total, at = total + own[-1], at + len(word)
        return max(best, 0)


@lru_cache(maxsize=2)
def counter(model: bytes) -> PrefixCounter:
    """One counter per worker process and model, so that its words stay known from task to task."""
    return PrefixCounter(model)


def read_model(path: str | None = None) -> bytes:
    """The model file at ``path``, by default the one in the folder ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL), "rb") as file:
        return file.read()


def count_tokens(docs: DataFrame, model: bytes, limit: int = TOKEN_LIMIT) -> DataFrame:
    """Token counts and the cut that meets a budget, for each row of ``docs``.

    ``docs`` needs ``doc_id`` (whole number) and ``text``; other columns are ignored.
    Returns ``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens``, ``over_limit`` and
    ``fit_chars``: how many leading characters can be kept so that they have at
    most ``limit`` tokens.  Null texts count as empty and have no tokens; rows
    that repeat are counted each; an empty table gives an empty result.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = counter(shared.value)
        for batch in slices(batches):
            texts = batch.column("text")
            counts, fits = known.count(texts), pc.utf8_length(texts).to_numpy().astype(np.int64)
            for i in np.flatnonzero(counts > limit).tolist():
                fits[i] = known.fit(texts[i].as_py(), limit)
            columns = [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(fits, pa.int64()), batch.column("n_bytes")]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_tokens", "fit_chars", "n_bytes"])

    text = F.coalesce("text", F.lit(""))
    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), text.alias("text"), F.octet_length(text).cast("bigint").alias("n_bytes"))
    counted = rows.mapInArrow(run, "doc_id bigint, n_tokens bigint, fit_chars bigint, n_bytes bigint")
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"), "fit_chars")


def count_document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of all ``documents``."""
    return count_tokens(documents(spark, folder, "doc_id", "text"), read_model())
