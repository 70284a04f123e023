"""Exact and near duplicates against plain comparisons of all pairs."""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict

import numpy as np

from tessera.llm import near_duplicates as near
from tessera.llm.components import connected_components
from tessera.llm.exact_duplicates import drop_exact_duplicates, exact_duplicates, grace_groups
from tests.llm.conftest import SCHEMA, prose


def _plain(text):
    return re.sub(r"[\x20\x09-\x0D]+", " ", text or "")


def test_exact_duplicates_of_odd_rows(odd_docs, odd_rows):
    groups = defaultdict(list)
    for row in odd_rows:
        groups[_plain(row[1])].append(row[0])
    got = exact_duplicates(odd_docs).collect()
    assert len(got) == len(odd_rows)
    digests = {hashlib.sha256(t.encode()).hexdigest(): ids for t, ids in groups.items()}
    for row in got:
        ids = digests[row.text_sha256]
        assert row.group_size == len(ids) and row.keep_id == min(i for i in ids if i is not None)
        assert row.doc_id in ids and (not row.kept or row.doc_id == row.keep_id)
    assert sum(r.kept for r in got) == len(groups)
    kept = drop_exact_duplicates(odd_docs)
    assert kept.columns == odd_docs.columns and kept.count() == len(groups)


def test_spilling_gives_the_same_groups():
    records = [(f"text {i % 700}", b"", (False, i, i), 1) for i in range(5000)]
    wanted = sorted(grace_groups(records))
    assert len(wanted) == 700 and sorted(grace_groups(records, table_bytes=3000)) == wanted


def test_components_are_named_by_their_smallest_node(spark):
    chain = [(i, i + 1) for i in range(1, 60)] + [(70, 71), (72, 71), (5, 5), (None, 3)]
    got = dict(connected_components(spark.createDataFrame(chain, "a bigint, b bigint")).collect())
    assert got == {**dict.fromkeys(range(1, 61), 1), 70: 70, 71: 70, 72: 70}


def _shingles(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def _groups_by_all_pairs(rows, size, percent):
    sets, group = [_shingles(r[1], size) for r in rows], list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                group = [group[j] if g == group[i] else g for g in group]
    smallest = {g: min((r[0] for r, h in zip(rows, group, strict=True) if h == g and r[0] is not None), default=None) for g in group}
    return sorted((str(r[0]), len(s), str(smallest[g])) for r, s, g in zip(rows, sets, group, strict=True))


def _near_copies():
    """Versions of a few texts with more and more words changed."""
    rows = []
    for base in range(12):
        words = prose(base + 100, 120 + 40 * base).split()
        for version in range(10):
            changed = list(words)
            for k in range(version):
                changed[(37 * k + 11 * version) % len(words)] = f"new{version}x{k}"
            rows.append((1000 - len(rows), " ".join(changed), "en", "a", 1, "", "", 0.0))
    return rows


def test_near_duplicates_match_all_pairs(spark, odd_rows, monkeypatch):
    rows = _near_copies() + odd_rows
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    wanted = _groups_by_all_pairs(rows, 3, 85)
    got = near.near_duplicates(docs, 3, 0.85)
    assert sorted((str(r.doc_id), r.n_shingles, str(r.component_id)) for r in got.collect()) == wanted
    monkeypatch.setattr(near, "BLOCK", 3)  # clusters now span several tasks
    split = near.near_duplicates(docs, 3, 0.85)
    assert sorted((str(r.doc_id), r.n_shingles, str(r.component_id)) for r in split.collect()) == wanted


def test_near_copies_leave_by_row(spark):
    texts = {name: prose(seed, 80) for seed, name in enumerate(("shared", "alone", "other", "last"), 500)}
    near_copy = texts["shared"] + " end"
    rows = [(1, texts["shared"]), (None, near_copy), (None, texts["alone"]), (2, near_copy), (2, texts["other"]), (3, texts["last"]), (3, texts["last"]), (None, ""), (None, None)]
    docs = spark.createDataFrame([(i, t, "en", "a", 1, "clash", "clash", 0.5) for i, t in rows], SCHEMA).repartition(3)
    kept = near.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    wanted = [(1, texts["shared"]), (None, texts["alone"]), (2, texts["other"]), (3, texts["last"]), (None, ""), (None, None)]
    assert sorted(map(repr, ((r.doc_id, r.text) for r in kept.collect()))) == sorted(map(repr, wanted))


def test_sketches_estimate_high_similarities():
    rng = np.random.default_rng(5)
    shared, extra = rng.integers(0, 2**63, 900, dtype=np.uint64), rng.integers(0, 2**63, 200, dtype=np.uint64)
    sets = [np.concatenate([shared, extra[:100]]), np.concatenate([shared, extra[100:]])]
    sketches = near.odd_sketches(near.minhash(np.concatenate(sets), np.array([0, 1000, 2000]))).view(np.uint64)
    guess = near.sketch_similarity(np.bitwise_count(sketches[0] ^ sketches[1]).sum())
    assert abs(guess - 900 / 1100) < 0.08


def test_empty_tables(no_docs):
    assert exact_duplicates(no_docs).count() == 0 and near.near_duplicates(no_docs).count() == 0
    assert near.drop_near_duplicates(no_docs).columns == no_docs.columns
