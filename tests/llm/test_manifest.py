"""The dataset manifest against a tree built node by node."""

from __future__ import annotations

import hashlib
import zlib

import pytest

from tessera.llm import manifest
from tests.llm.conftest import SCHEMA


def _hash(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def _leaf(values) -> str:
    return _hash("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def _climb(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """Root, and each node's siblings (before, after)."""
    proofs, at, level = [[] for _ in nodes], list(range(len(nodes))), nodes
    while len(level) > 1:
        for proof, i in zip(proofs, at, strict=True):
            other = level[i ^ 1] if i ^ 1 < len(level) else ""
            proof.append((other, "") if i % 2 else ("", other))
        level = [_hash("".join(level[i : i + 2])) for i in range(0, len(level), 2)]
        at = [i // 2 for i in at]
    return level[0], proofs


def _wanted(rows) -> list[tuple]:
    """Per row: doc_id, leaf, subroot, root, hash of the proof, folded root of the changed row."""
    trees = {}
    for doc_id, text, lang, source, n_chars in rows:
        leaf = _leaf((doc_id, source, lang, n_chars, text))
        is_changed = doc_id is not None and zlib.crc32(str(doc_id).encode()) % 7 == 0 and n_chars is not None
        seen = _leaf((doc_id, source, lang, n_chars + 1, text)) if is_changed else leaf
        trees.setdefault(lang, []).append((doc_id is not None, doc_id or 0, leaf, doc_id, seen))
    langs = sorted(trees, key=lambda lang: (lang is not None, (lang or "").encode()))
    lower = [_climb([r[2] for r in sorted(trees[lang])]) for lang in langs]
    root, upper = _climb([subroot for subroot, _ in lower])
    out = []
    for lang, (subroot, proofs), rest in zip(langs, lower, upper, strict=True):
        for (_, _, leaf, doc_id, seen), proof in zip(sorted(trees[lang]), proofs, strict=True):
            for before, after in proof + rest:
                seen = _hash(before + seen + after)
            out.append((doc_id, leaf, subroot, root, _hash("".join(b + a for b, a in proof + rest)), seen, seen == root))
    return sorted(out, key=repr)


@pytest.mark.parametrize("levels", [1, 2, 8])
def test_manifest_equals_a_plain_tree(spark, odd_rows, tmp_path, monkeypatch, levels):
    monkeypatch.setattr(manifest, "BLOCK_LEVELS", levels)
    rows = [r[:5] for r in odd_rows] + [(100 + i, f"text {i}", ["de", "fr", None, "én"][i * i % 4], "s", i if i % 5 else None) for i in range(60)]
    rows.append((999, "the only one", "zz", None, 3))
    spark.createDataFrame([(*r, "", "", 0.0) for r in rows], SCHEMA).repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    got = manifest.verify_documents(spark, str(tmp_path)).collect()
    assert sorted(map(tuple, got), key=repr) == _wanted(rows)
    assert {r.verified for r in got} == {True, False}


def test_more_than_one_block(spark, tmp_path):
    rows = [(i, f"text {i}", "en", "s", i) for i in range(700)]
    spark.createDataFrame([(*r, "", "", 0.0) for r in rows], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    got = manifest.verify_documents(spark, str(tmp_path)).collect()
    assert sorted(map(tuple, got), key=repr) == _wanted(rows)


def test_empty_table(spark, no_docs, tmp_path):
    no_docs.write.parquet(f"{tmp_path}/documents.parquet")
    assert manifest.verify_documents(spark, str(tmp_path)).collect() == []
