"""Word shingle sets of whole Arrow text batches, as 64-bit hashes.

Words are the runs of characters other than ASCII white space after lowering
A-Z.  Each distinct word of a batch is hashed once; shingle hashes combine the
word hashes with numpy, so no Python code runs per word.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

_STEP = np.uint64(0x9E3779B97F4A7C15)
_MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_2 = np.uint64(0x94D049BB133111EB)


def mix64(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values, so that close inputs give unrelated outputs."""
    x = (x ^ (x >> np.uint64(30))) * _MIX_1
    x = (x ^ (x >> np.uint64(27))) * _MIX_2
    return x ^ (x >> np.uint64(31))


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a batch in order, and each text's first word position (plus the end)."""
    lists = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
    starts = lists.offsets.to_numpy().astype(np.int64)
    coded = lists.flatten().dictionary_encode()
    words, codes = coded.dictionary, coded.indices.to_numpy()
    if not len(codes):
        return np.empty(0, np.uint64), starts - starts[0]
    hashes = pd.util.hash_array(words.to_numpy(zero_copy_only=False), categorize=False)
    starts = starts - starts[0]
    real = (pc.binary_length(words).to_numpy() > 0)[codes]
    if not real.all():  # leading or trailing white space leaves empty pieces
        starts = np.concatenate([[0], np.cumsum(real)])[starts]
        codes = codes[real]
    return hashes[codes], starts


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text, sorted, back to back, with each text's bounds.

    A text with fewer than ``size`` words has its whole word sequence as one
    shingle; a text without words has none.
    """
    words, starts = word_hashes(texts)
    rolled = words.copy()
    for k in range(1, size):
        rolled[: len(words) - k] = mix64(rolled[: len(words) - k] + _STEP) + words[k:]
    rolled = mix64(rolled)
    sets = []
    for a, b in zip(starts[:-1].tolist(), starts[1:].tolist(), strict=True):
        if b - a >= size:
            sets.append(np.unique(rolled[a : b - size + 1]))
        elif b > a:
            whole = words[a : a + 1]
            for k in range(a + 1, b):
                whole = mix64(whole + _STEP) + words[k : k + 1]
            sets.append(mix64(whole ^ np.uint64(b - a)))
        else:
            sets.append(words[:0])
    bounds = np.concatenate([[0], np.cumsum([len(s) for s in sets])]).astype(np.int64)
    return (np.concatenate(sets) if sets else words), bounds
