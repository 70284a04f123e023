"""Jobs without reference SQL, checked against plain sequential versions on the given tables."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from tessera.operators import allocation
from tessera.plans import draws, entries, quiz
from tessera.tables import read_table


def _decode(field: str):
    if field == "\\N":
        return None
    return "\\".join(p.replace("\\t", "\t").replace("\\n", "\n") for p in field.split("\\\\"))


def _parse(line: str):
    fields = line.split("\t")
    if len(fields) != 2:
        return None
    return _decode(fields[0]), _decode(fields[1])


def test_draw_requests_batch_equals_repeated_draws(spark, data_root):
    folder = f"{data_root}/sf0.001"
    batch = sorted(
        (r["request_id"], r["id"] or "", r["ERROR"] or "") for r in draws.draw_requests_batch(spark, folder).collect()
    )
    prizes = read_table(spark, folder, "prize", draws.PRIZE_FACTS)
    state = read_table(spark, folder, "candidate", ["id", "name", "prize_id"])
    expected = []
    for req in read_table(spark, folder, "draw_request").orderBy("request_id").collect():
        one = allocation.draw(state, prizes, req["prize_name"], req["draw_count"], seed=42)
        rows = one.report.collect()
        expected += [(req["request_id"], r["id"] or "", r["ERROR"] or "") for r in rows]
        if one.accepted and not rows:
            expected.append((req["request_id"], "", ""))
        state = spark.createDataFrame(one.candidates.collect(), state.schema)
    assert batch == sorted(expected)


def test_load_entries_strict_equals_sequential_loader(spark, data_root):
    folder = f"{data_root}/odd"
    lines = {}
    for r in read_table(spark, folder, "entry_line").collect():
        lines.setdefault(r["file"], {})[r["line_no"]] = r["line"]
    table = {r["id"]: (r["name"], r["prize_id"]) for r in read_table(spark, folder, "candidate").collect()}
    for name in sorted(lines):
        parsed = [_parse(line) for line in lines[name].values()]
        ok = all(
            p is not None and p[0] is not None and p[1] is not None and len(p[0]) <= 60 and len(p[1]) <= 60
            for p in parsed
        )
        ids = [p[1] for p in parsed if p is not None]
        if ok and len(ids) == len(set(ids)) and not set(ids) & set(table):
            table.update({p[1]: (p[0], None) for p in parsed})
    got = {r["id"]: (r["name"], r["prize_id"]) for r in entries.load_entries_strict(spark, folder).collect()}
    assert got == table


def test_approximate_counts_within_two_percent(spark, data_root):
    folder = f"{data_root}/sf0.01"
    ids = {p[1] for r in read_table(spark, folder, "entry_line").collect() if (p := _parse(r["line"])) and p[1] is not None}
    estimate = entries.approx_distinct_entrants(spark, folder).first()["entrants"]
    assert abs(estimate - len(ids)) <= 0.02 * len(ids)
    scores = quiz.grade_attempts(spark, folder)
    exact = scores.select("participant").distinct().count()
    estimate = quiz.approx_distinct_participants(spark, folder).first()["participants"]
    assert abs(estimate - exact) <= 0.02 * exact
    values = sorted(r["score"] for r in scores.collect())
    n = len(values)
    for r in quiz.score_quantiles_approx(spark, folder).collect():
        below = sum(v < r["score"] for v in values)
        upto = sum(v <= r["score"] for v in values)
        assert r["score"] in values and below <= (r["q"] + 0.01) * n and upto >= (r["q"] - 0.01) * n


def test_question_bank_upsert_takes_last_revision(spark, data_root):
    folder = f"{data_root}/sf0.001"
    import json

    revisions = {}
    for r in sorted(read_table(spark, folder, "bank_file").collect(), key=lambda r: r["path"]):
        try:
            doc = json.loads(r["body"])
        except ValueError:
            continue
        for q in doc.get("questionsData") or []:
            revisions[q.get("id")] = q.get("title")
    bank = {r["question_id"]: r["title"] for r in read_table(spark, folder, "question").collect()}
    bank.update({k: v for k, v in revisions.items() if k is not None})
    got = {r["question_id"]: r["title"] for r in quiz.upsert_question_bank(spark, folder).collect()}
    assert got == bank
    parsed = quiz.parse_question_files(spark, folder)
    assert parsed.select("path", "ordinal").distinct().count() == parsed.count()


def test_fairness_audit_shape(spark, data_root):
    rows = draws.draw_fairness_audit(spark, f"{data_root}/sf0.001", seeds=16, winners=5).collect()
    assert {r["stratum"] for r in rows if r["grouping"] == "kind"} <= {"demo", "guest_name", "upper_case_id", "other"}
    for grouping in ("kind", "id_bucket"):
        tested = [r for r in rows if r["grouping"] == grouping]
        assert sum(r["observed_wins"] for r in tested) == 16 * 5
        assert abs(sum(r["expected_wins"] for r in tested) - 80) < 1e-6
    assert all(r["draws_exact"] and 0.0 <= r["p_value"] <= 1.0 for r in rows)


def test_draw_odds_agree_with_batch_report(spark, data_root):
    folder = f"{data_root}/sf0.001"
    report = draws.draw_requests_batch(spark, folder).collect()
    odds = {r["request_id"]: r for r in draws.draw_odds(spark, folder).collect()}
    accepted = {r["request_id"] for r in report if r["ERROR"] is None}
    assert set(odds) == accepted
    pool = read_table(spark, folder, "candidate").where("prize_id IS NULL").count()
    for rid in sorted(odds):
        won = sum(1 for r in report if r["request_id"] == rid and r["id"] is not None)
        assert (odds[rid]["pool"], odds[rid]["winners"]) == (pool, won)
        assert odds[rid]["left_after"] >= 0
        pool -= won


def test_fairness_audit_counts_match_plain_python(spark, data_root):
    import hashlib
    import re
    import zlib
    from collections import Counter

    folder = f"{data_root}/odd"
    people = [(r["id"], r["name"]) for r in read_table(spark, folder, "candidate").collect() if r["prize_id"] is None]

    def stratum(pid, name):
        if re.fullmatch(r"abc\d+", pid):
            return "demo"
        if name == "guest":
            return "guest_name"
        return "upper_case_id" if pid != pid.lower() else "other"

    def groups(pid, name):
        return ("kind", stratum(pid, name)), ("id_bucket", str(zlib.crc32(pid.encode()) % 64))

    wins = Counter()
    for seed in range(1, 9):
        ranked = sorted(people, key=lambda p: (hashlib.md5(f"{seed}:draw:{p[0]}".encode()).hexdigest(), p[0].encode()))
        wins.update(group for person in ranked[:7] for group in groups(*person))
    sizes = Counter(group for person in people for group in groups(*person))
    rows = draws.draw_fairness_audit(spark, folder, seeds=8, winners=7).collect()
    assert {(r["grouping"], r["stratum"]): (r["eligible"], r["observed_wins"]) for r in rows} == {
        s: (n, wins.get(s, 0)) for s, n in sizes.items()
    }


def test_fairness_audit_notices_a_person_who_always_wins(spark, tmp_path, monkeypatch):
    people = [(f"p{i}", "n", None) for i in range(3000)]
    spark.createDataFrame(people, "id string, name string, prize_id long").write.parquet(str(tmp_path / "candidate.parquet"))
    fair = {r["grouping"]: r["p_value"] for r in draws.draw_fairness_audit(spark, str(tmp_path)).collect()}
    assert min(fair.values()) > 0.001
    # the test makes one person win every draw, by a key that sorts before all others
    unfair = F.when(F.col("id") == "p7", F.lit("")).otherwise(F.md5(F.concat(F.col("seed").cast("string"), F.col("id"))))
    monkeypatch.setattr(allocation, "fairness_key", lambda: unfair)
    found = {r["grouping"]: r["p_value"] for r in draws.draw_fairness_audit(spark, str(tmp_path)).collect()}
    assert found["id_bucket"] < 1e-6 < found["kind"]


@pytest.mark.parametrize("start", ["", "f"])
def test_fairness_audit_ranks_few_people_and_misses_none(spark, monkeypatch, start):
    import hashlib
    import zlib
    from collections import Counter

    ranked = []

    def kept(df, label):
        ranked.append(df._jdf.queryExecution().optimizedPlan().toString())
        return df

    monkeypatch.setattr(allocation, "staged", kept)
    # with "f", every key lies above the first bound, and all people must be ranked in the end
    key = F.concat(F.lit(start), F.md5(F.concat(F.col("seed").cast("string"), F.lit(":draw:"), F.col("id"))))
    monkeypatch.setattr(allocation, "fairness_key", lambda: key)
    people = [f"p{i}" for i in range(3000)]
    candidates = spark.createDataFrame([(p, "n", None) for p in people], "id string, name string, prize_id long")
    groups, per_seed = allocation.draw_fairness(candidates, seeds=4, winners=6)
    wins = Counter()
    for seed in range(1, 5):
        best = sorted(people, key=lambda p: hashlib.md5(f"{seed}:draw:{p}".encode()).hexdigest())[:6]
        wins.update(str(zlib.crc32(p.encode()) % 64) for p in best)
    assert {r["stratum"]: r["observed"] for r in groups.collect() if r["grouping"] == "id_bucket" and r["observed"]} == wins
    assert {r["seed"]: r["winners"] for r in per_seed.collect()} == dict.fromkeys(range(1, 5), 6)
    assert re.search(r"Window.*Filter[^\n]*md5[^\n]* < ", ranked[0], re.S)
    assert (len(ranked) > 1) == (start == "f")
