"""Draw semantics on small tables built here: checks, messages, folding and fairness."""

from __future__ import annotations

from pyspark.sql import functions as F
from pyspark.sql import Window

from tessera.functions.numbering import number_rows
from tessera.operators import allocation

PRIZES = [
    (1, 1, "Top", "Gold", 2),
    (2, 2, "Mid", "Silver", 3),
    (3, 2, "Mid", "Twin", 1),
    (4, 2, "Mid", "Twin", 1),
    (5, 3, "Low", "Broken", -1),
]
PRIZE_SCHEMA = "id long, level long, type string, name string, count long"


def _tables(spark, people=12, holders=None):
    holders = holders or {}
    cands = [(f"p{i}", f"Person {i % 5}", holders.get(f"p{i}")) for i in range(people)]
    return (
        spark.createDataFrame(cands, "id string, name string, prize_id long"),
        spark.createDataFrame(PRIZES, PRIZE_SCHEMA),
    )


def _report(df):
    return sorted((r["request_id"], r["id"], r["ERROR"]) for r in df.collect())


def test_validation_messages_in_order(spark):
    candidates, prizes = _tables(spark, holders={"p0": 1, "p1": 99})
    requests = spark.createDataFrame(
        [(1, "Gold", 0), (2, "Nope", -1), (3, "Nope", 1), (4, "Twin", 1), (5, None, 2), (6, "Gold", None),
         (7, "Gold", 2), (8, "Gold", 1), (9, "Broken", 1)],
        "request_id long, prize_name string, draw_count long",
    )
    got = {r["request_id"]: r["ERROR"] for r in allocation.validate_draws(requests, prizes, candidates).collect()}
    assert got == {
        1: "Invalid Argument. draw_count is invalid: 0",
        2: "Invalid Argument. draw_count is invalid: -1",
        3: "No such prize or more than 1: Nope. Prize number is 0",
        4: "No such prize or more than 1: Twin. Prize number is 2",
        5: "No such prize or more than 1: NULL. Prize number is 0",
        6: "Invalid Argument. draw_count is invalid: NULL",
        7: "Prize is not enough. There are 1 left, but you want 2",
        8: None,
        9: "Prize is not enough. There are -1 left, but you want 1",
    }


def test_failed_draw_changes_nothing(spark):
    candidates, prizes = _tables(spark)
    outcome = allocation.draw(candidates, prizes, "Gold", 3, seed=7)
    assert not outcome.accepted
    assert outcome.report.collect()[0]["ERROR"] == "Prize is not enough. There are 2 left, but you want 3"
    assert sorted(map(tuple, outcome.candidates.collect())) == sorted(map(tuple, candidates.collect()))


def test_draw_many_equals_repeated_draws(spark):
    candidates, prizes = _tables(spark, people=9, holders={"p3": 2})
    requests = [(1, "Silver", 1), (2, "Silver", 5), (3, "Silver", 2), (4, "Gold", 2), (5, "Twin", 1),
                (6, "Gold", 1), (7, "Broken", 0), (8, "Silver", 0)]
    batch = allocation.draw_many(
        candidates, prizes, spark.createDataFrame(requests, "request_id long, prize_name string, draw_count long"), seed=3
    )
    state = candidates
    expected = []
    for rid, name, count in requests:
        one = allocation.draw(state, prizes, name, count, seed=3)
        rows = one.report.collect()
        expected += [(rid, r["id"], r["ERROR"]) for r in rows]
        if one.accepted and not rows:
            expected.append((rid, None, None))
        state = spark.createDataFrame(one.candidates.collect(), candidates.schema)
    assert _report(batch.report) == sorted(expected, key=lambda t: (t[0], t[1] or "", t[2] or ""))
    after = {r["id"]: r["prize_id"] for r in batch.candidates.collect()}
    assert after == {r["id"]: r["prize_id"] for r in state.collect()}
    held = [v for v in after.values() if v is not None]
    assert held.count(1) <= 2 and held.count(2) <= 3


def _one_at_a_time(spark, candidates, prizes, requests, seed):
    """Report and final table of repeated single draws."""
    state, expected = candidates, []
    for rid, name, count in requests:
        one = allocation.draw(state, prizes, name, count, seed)
        rows = one.report.collect()
        expected += [(rid, r["id"], r["ERROR"]) for r in rows] or [(rid, None, None)]
        state = spark.createDataFrame(one.candidates.collect(), candidates.schema)
    return sorted(expected, key=repr), sorted(map(tuple, state.collect()), key=repr)


def test_pool_that_runs_out_midway(spark, monkeypatch):
    from tessera.functions import numbering

    monkeypatch.setattr(numbering, "SMALL_NUMBERING", 4)  # places are given out across partitions
    candidates, prizes = _tables(spark, people=7, holders={"p3": 2})
    prizes = prizes.union(spark.createDataFrame([(9, 9, "Bulk", "Bulk", 10), (8, 9, "Bulk", "Pens", 4)], PRIZE_SCHEMA))
    # the third request finds two people for four pens, so pens are left that nobody can win
    requests = [(1, "Bulk", 3), (2, "Gold", 1), (3, "Pens", 4), (4, "Pens", 2), (5, "Pens", 3), (6, "Bulk", 8), (7, "Bulk", 7), (8, "Gold", 0), (9, "No", 1)]
    asked = spark.createDataFrame(requests, "request_id long, prize_name string, draw_count long").repartition(3)
    batch = allocation.draw_many(candidates, prizes, asked, seed=3)
    report, table = _one_at_a_time(spark, candidates, prizes, requests, 3)
    assert sorted(((r.request_id, r.id, r.ERROR) for r in batch.report.collect()), key=repr) == report
    assert sorted(map(tuple, batch.candidates.collect()), key=repr) == table
    assert {r[0] for r in report if r[1:] == (None, None)} == {4, 7}


def test_many_small_requests_share_one_ranking(spark):
    candidates, prizes = _tables(spark, people=150)
    prizes = prizes.union(spark.createDataFrame([(100 + i, 9, "Bulk", f"b{i}", 5) for i in range(40)], PRIZE_SCHEMA))
    requests = [(i, f"b{i % 40}", 1 + i % 3) for i in range(90)]
    asked = spark.createDataFrame(requests, "request_id long, prize_name string, draw_count long")
    got = allocation.draw_many(candidates, prizes, asked, seed=4)
    ranked = [r.id for r in candidates.orderBy(*allocation.draw_order(4)).collect()]
    held, place, wanted = {}, 0, []
    for rid, name, count in requests:
        if held.get(name, 0) + count <= 5:
            won = ranked[place : place + count]
            held[name] = held.get(name, 0) + len(won)
            place += len(won)
            wanted += [(rid, person, None) for person in won] or [(rid, None, None)]
    assert sorted(r for r in _pairs(got.report) if r[2] is None) == sorted(wanted)


def _pairs(report):
    return [(r.request_id, r.id, r.ERROR) for r in report.collect()]


def test_short_pool_gives_fewer_winners_without_error(spark):
    candidates, prizes = _tables(spark, people=2)
    prizes = prizes.union(spark.createDataFrame([(9, 9, "Bulk", "Bulk", 100)], PRIZE_SCHEMA))
    outcome = allocation.draw(candidates, prizes, "Bulk", 50, seed=1)
    assert outcome.accepted and outcome.report.count() == 2
    again = allocation.draw(outcome.candidates, prizes, "Bulk", 5, seed=1)
    assert again.accepted and again.report.count() == 0


def test_pick_ignores_partitioning_and_numbering_is_global(spark):
    rows = spark.range(0, 500).select(F.concat(F.lit("id"), F.col("id").cast("string")).alias("id"), F.lit("n").alias("name"))
    a = [r["id"] for r in allocation.random_pick(rows.repartition(2), 25, 42).orderBy("rank").collect()]
    b = [r["id"] for r in allocation.random_pick(rows.repartition(7), 25, 42).orderBy("rank").collect()]
    assert a == b and len(a) == 25
    big = allocation.ranked_prefix(rows.repartition(5), allocation.draw_order(42), 400, "rank")
    small = rows.withColumn("rank", F.row_number().over(Window.orderBy(*allocation.draw_order(42)))).where("rank <= 400")
    assert sorted(map(tuple, big.select("id", "rank").collect())) == sorted(map(tuple, small.select("id", "rank").collect()))
    numbered = number_rows(rows.repartition(6), [F.col("id")], "n")
    assert sorted(r["n"] for r in numbered.collect()) == list(range(1, 501))


def test_cluster_numbering_beyond_the_small_bound(spark, monkeypatch):
    from tessera.functions import numbering

    monkeypatch.setattr(numbering, "SMALL_NUMBERING", 10)
    rows = spark.range(0, 500).select(F.concat(F.lit("id"), F.col("id").cast("string")).alias("id"))
    numbered = numbering.number_rows(rows.repartition(6), [F.col("id")], "n", start=3)
    want = {r["id"]: i + 3 for i, r in enumerate(sorted(rows.collect(), key=lambda r: r["id"]))}
    assert {r["id"]: r["n"] for r in numbered.collect()} == want


def test_large_draw_uses_cluster_numbering(spark, monkeypatch):
    monkeypatch.setattr(allocation, "TOP_K_LIMIT", 3)
    candidates, prizes = _tables(spark, people=30)
    prizes = prizes.union(spark.createDataFrame([(9, 9, "Bulk", "Bulk", 100)], PRIZE_SCHEMA))
    requests = spark.createDataFrame([(1, "Bulk", 10), (2, "Bulk", 7)], "request_id long, prize_name string, draw_count long")
    outcome = allocation.draw_many(candidates, prizes, requests, seed=5)
    ranked = [r["id"] for r in candidates.orderBy(*allocation.draw_order(5)).limit(17).collect()]
    got = outcome.report.collect()
    assert sorted(r["id"] for r in got if r["request_id"] == 1) == sorted(ranked[:10])
    assert sorted(r["id"] for r in got if r["request_id"] == 2) == sorted(ranked[10:17])


def test_large_pick_sorts_only_its_part_of_the_pool(spark, monkeypatch):
    monkeypatch.setattr(allocation, "TOP_K_LIMIT", 10)
    people = spark.range(20_000).select(F.concat(F.lit("id"), F.col("id").cast("string")).alias("id"), F.lit("n").alias("name"))
    sorted_rows = []
    monkeypatch.setattr(allocation, "number_rows", lambda df, *rest: sorted_rows.append(df.count()) or number_rows(df, *rest))
    got = {r.id: r.rank for r in allocation.random_pick(people, 500, 42).collect()}
    ranked = people.orderBy(*allocation.draw_order(42)).limit(500).collect()
    assert got == {r.id: i for i, r in enumerate(ranked, 1)}
    assert 500 <= sorted_rows[0] < 520
    assert allocation.random_pick(people, 30_000, 42).count() == 20_000


def test_winner_report_order(spark):
    candidates, prizes = _tables(spark, holders={"p1": 2, "p2": 1, "p3": 2, "p4": 77})
    rows = allocation.list_winners(candidates, prizes).orderBy("position").collect()
    assert [(r["position"], r["id"], r["prize"]) for r in rows] == [(1, "p2", "Gold"), (2, "p1", "Silver"), (3, "p3", "Silver")]


def test_fairness_audit_counts(spark):
    candidates, _ = _tables(spark, people=40)
    per_stratum, per_seed = allocation.draw_fairness(candidates, seeds=20, winners=5)
    rows = per_stratum.collect()
    for grouping in ("kind", "id_bucket"):
        assert sum(r["observed"] for r in rows if r["grouping"] == grouping) == 100
        assert sum(r["eligible"] for r in rows if r["grouping"] == grouping) == 40
    assert {r["winners"] for r in per_seed.collect()} == {5}


def test_generated_candidates_append_once(spark):
    from tessera.operators.appends import append_strict
    from tessera.sources.generate import generate_candidates

    assert generate_candidates(spark, 0).count() == 0
    demo = generate_candidates(spark, 3)
    assert sorted(map(tuple, demo.collect())) == [("abc1", "abc1", None), ("abc2", "abc2", None), ("abc3", "abc3", None)]
    empty = spark.createDataFrame([], "id string, name string, prize_id long")
    once, ok = append_strict(empty, demo, ["id"])
    assert ok and once.count() == 3
    twice, ok = append_strict(spark.createDataFrame(once.collect(), once.schema), demo, ["id"])
    assert not ok and twice.count() == 3


def test_optional_collation_for_names_and_keys(spark):
    from tessera.operators.constraints import duplicate_keys

    prizes = spark.createDataFrame(
        [(1, 1, "T", "Hoodie", 1), (2, 1, "T", "hoodie ", 1), (3, 1, "T", "Höodie", 1)], PRIZE_SCHEMA
    )
    assert allocation.lookup_prize(prizes, "hoodie").count() == 0
    assert allocation.lookup_prize(prizes, "HOODIE", "UTF8_LCASE").count() == 1
    assert allocation.lookup_prize(prizes, "hoodie", "UNICODE_CI_AI_RTRIM").count() == 3
    requests = spark.createDataFrame([(1, "HOODIE")], "request_id long, prize_name string")
    assert allocation.prize_match_count(prizes, requests, "UTF8_LCASE").first()["matches"] == 1
    assert duplicate_keys(prizes, ["name"]).count() == 0
    assert duplicate_keys(prizes, ["name"], "UNICODE_CI_AI_RTRIM").first()["n"] == 3


def test_draws_resolve_names_under_a_collation(spark):
    candidates, prizes = _tables(spark)
    plain = allocation.draw(candidates, prizes, "gold", 1, seed=2)
    assert not plain.accepted
    folded = allocation.draw(candidates, prizes, "gold", 1, seed=2, collation="UTF8_LCASE")
    assert folded.accepted and folded.prize_id == 1 and folded.report.count() == 1
    requests = spark.createDataFrame([(1, "SILVER", 1)], "request_id long, prize_name string, draw_count long")
    assert allocation.validate_draws(requests, prizes, candidates, "UTF8_LCASE").first()["ERROR"] is None
    batch = allocation.draw_many(candidates, prizes, requests, seed=2, collation="UTF8_LCASE")
    assert [r["prize_id"] for r in batch.awards.collect()] == [2]
