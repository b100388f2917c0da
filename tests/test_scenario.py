"""The hand-built scenario: staging, three merge runs, the one-pass drain, and the
reference SQL of every query on the same small tables."""

import pytest
from pyspark.sql import functions as F

from rosterline import jobs
from rosterline.operators import matching, merge
from rosterline.plans import runs
from rosterline.sources.schemas import SCHEMAS
from rosterline.sources.store import TableStore
from rosterline.sources.tables import table_path
from rosterline.sql import reference_sql
from tests import scenario
from tests.helpers import diff, duckdb_rows, spark_rows
from tests.scenario import G, R, TEAM


def store_for(spark, folder, root):
    return TableStore(spark, root, {n: table_path(folder, n) for n in SCHEMAS})


@pytest.fixture()
def staged_store(spark, scratch):
    folder = scenario.write_scenario(f"{scratch}")
    store = store_for(spark, folder, f"{scratch}/store")
    runs.stage(spark, store, scenario.T0)
    return store


def golden_by_key(df):
    return {(r["full_name"], r["source_team_id"]): r for r in df.collect()}


def test_stage_one_members(staged_store):
    staged = staged_store.read(runs.STAGED)
    rows = {(r["research_uuid"], r["source_position"]): r for r in staged.collect()}
    assert len(rows) == 11
    assert set(rows) == {(R(1), p) for p in (1, 2, 3, 4, 5, 8, 9)} | {(R(2), p) for p in (2, 3, 4)} | {(R(3), 1)}
    bob = rows[(R(1), 1)]
    assert bob["member_name"] == "Bob Stone" and bob["member_designation"] == "Broker"
    assert bob["email_normalized"] == ["bob@acme.example", "bs@acme.example"]
    assert bob["phone_normalized"] == ["5550100001"]
    assert rows[(R(1), 2)]["phone_normalized"] == ["5550100002"]
    assert rows[(R(1), 2)]["member_designation"] is None
    assert rows[(R(2), 3)]["phone_normalized"] == ["5550100003"]
    assert all(r["processed"] is False for r in rows.values())


def test_staging_twice_adds_nothing(spark, staged_store):
    before = staged_store.read(runs.STAGED).count()
    after = runs.stage(spark, staged_store, scenario.RUN1)
    assert after.count() == before
    assert after.select("record_hash").distinct().count() == before


def test_best_scores(spark, staged_store):
    pending = matching.pending_members(staged_store.read(runs.STAGED))
    agents = matching.eligible_agents(staged_store.read(runs.AGENTS))
    best = {r["member_id"]: r for r in matching.best_match(pending, agents).collect()}
    names = {r["member_id"]: r["member_name"] for r in pending.collect()}
    got = {names[m]: (r["supabase_uuid"], r["score"]) for m, r in best.items()}
    assert got == {
        "Bob Stone": (G(1), 100), "Liz Park": (G(2), 90), "OMAR HADDAD": (G(3), 80),
        "Maria Garcia Jr": (G(4), 60), "Robert Stone": (G(1), 80), "Kim Cho": (G(6), 90),
        "Lee Ray": (G(7), 100),
    }
    pairs = matching.best_match_from_pairs(matching.scored_pairs(pending, agents))
    assert sorted(map(tuple, pairs.collect())) == sorted(map(tuple, matching.best_match(pending, agents).collect()))


EXPECTED_RUN1 = {
    ("Elizabeth Park", TEAM(1)): (None, ["ep@acme.example"], ["5550100002"], 90, False),
    ("Jon Smith", TEAM(1)): (None, ["a", "n"], [], 0, True),
    ("Maria Garcia", TEAM(1)): (None, [], [], 60, True),
    ("Omar Haddad", TEAM(1)): (None, [], [], 80, False),
    ("Pat Lee", TEAM(1)): (None, [], [], 0, True),
    ("Robert Stone", TEAM(1)): ("Broker", ["bob@acme.example", "bs@acme.example"], ["5550100001", "5550100099"],
                                100, False),
    ("Ana Diaz", TEAM(2)): (None, ["office@beta.example"], [], 100, False),
    ("Bobby S", TEAM(2)): (None, ["bob@acme.example"], [], 0, True),
    ("Kim Cho", TEAM(2)): (None, [], ["5550100003"], 90, False),
}


def summary(golden):
    return {k: (r["designation"], r["emails"], r["phone_numbers"], r["confidence_score"], r["needs_review"])
            for k, r in golden_by_key(golden).items()}


def test_three_runs_and_drain(spark, staged_store, scratch):
    first = runs.merge_batch(spark, staged_store, scenario.RUN1)
    assert first.total_processed == 9
    assert summary(first.golden) == EXPECTED_RUN1
    log = first.log.first()
    assert (log["id"], log["status"], log["total_processed"]) == (1, "completed", 9)
    assert log["started_at"] <= log["finished_at"]

    second = runs.merge_batch(spark, staged_store, scenario.RUN2)
    assert second.total_processed == 1
    after2 = golden_by_key(second.golden)
    bob = after2[("Robert Stone", TEAM(1))]
    assert bob["emails"] == ["bob@acme.example", "bs@acme.example", "rs@home.example"]
    assert bob["designation"] == "Broker" and bob["confidence_score"] == 100
    assert bob["last_updated"].date() == scenario.RUN2.date()
    assert bob["created_at"].date() == scenario.RUN1.date()
    third = runs.merge_batch(spark, staged_store, scenario.RUN3)
    assert third.total_processed == 0
    assert staged_store.read(runs.LOGS).count() == 3

    folder = scenario.write_scenario(f"{scratch}/again")
    drained = store_for(spark, folder, f"{scratch}/again/store")
    runs.stage(spark, drained, scenario.T0)
    result = runs.merge_drain(spark, drained, scenario.RUN1)
    assert result.total_processed == 10
    assert summary(result.golden) == summary(third.golden)
    no_team = [r for r in runs.staged_members(drained).collect() if r["team_id"] is None]
    assert [r["processed"] for r in no_team] == [False]


def test_run_series_leaves_what_single_runs_leave(spark, staged_store, scratch):
    folder = scenario.write_scenario(f"{scratch}/single")
    single = store_for(spark, folder, f"{scratch}/single/store")
    runs.stage(spark, single, scenario.T0)
    totals = [runs.merge_batch(spark, single, scenario.RUN1).total_processed for _ in range(3)]
    assert runs.merge_until_settled(spark, staged_store, scenario.RUN1) == totals == [9, 1, 0]
    for table, columns in ((runs.GOLDEN, "*"), (runs.STAGED, ["record_hash", "processed"]),
                           (runs.LOGS, ["id", "status", "total_processed"])):
        left, right = ([repr(r) for r in (runs.staged_members(s) if table == runs.STAGED else s.read(table)).select(columns).collect()]
                       for s in (staged_store, single))
        assert sorted(left) == sorted(right)


def test_run_series_counts_equal_key_depths(spark, staged_store):
    combined_keys = {}
    pending = matching.pending_members(staged_store.read(runs.STAGED))
    agents = matching.eligible_agents(staged_store.read(runs.AGENTS))
    for r in merge.combine_records(pending, agents, matching.best_match(pending, agents)).collect():
        combined_keys[(r["full_name"], r["source_team_id"])] = combined_keys.get((r["full_name"], r["source_team_id"]), 0) + 1
    counts = runs.merge_until_settled(spark, staged_store, scenario.RUN1)
    depth = max(combined_keys.values())
    assert len(counts) == depth + 1
    assert counts == [sum(1 for n in combined_keys.values() if n >= r) for r in range(1, depth + 2)]


def _deep_keys(spark, folder, depths):
    """Made-up staged members without contacts to match by, so many for each name."""
    base = spark.read.parquet(table_path(folder, runs.STAGED)).limit(1)
    people = spark.createDataFrame([(f"{name}-{i}", name, [f"{i}@{name}.example"]) for name, n in depths.items() for i in range(n)],
                                   "id string, member_name string, email_normalized array<string>")
    return (people.join(base.drop(*people.columns), how="cross").withColumns(
        {"record_hash": F.col("id"), "team_id": F.lit(TEAM(1)), "processed": F.lit(False),
         "phone_normalized": F.array().cast("array<string>")}).select(*base.columns))


def test_later_runs_of_a_series_leave_finished_records_alone(spark, scratch, monkeypatch):
    monkeypatch.setattr("rosterline.sources.store.MAX_APPENDS", 2)
    folder = scenario.write_scenario(scratch, staged=scenario.existing_staged(), golden=scenario.existing_golden())
    store = store_for(spark, folder, f"{scratch}/store")
    depths = {"Qqa": 6, "Wwb": 3, "Zzc": 3, "Xxd": 1}
    before = store.read(runs.GOLDEN).count()
    store.write(runs.STAGED, _deep_keys(spark, folder, depths))
    assert runs.merge_until_settled(spark, store, scenario.RUN1) == [4, 3, 3, 1, 1, 1, 0]
    golden = store.read(runs.GOLDEN)
    assert golden.count() == before + 4 and runs.pending_members(store).isEmpty()
    assert {r["full_name"]: len(r["emails"]) for r in golden.collect() if r["full_name"] in depths} == depths
    assert [r["total_processed"] for r in store.read(runs.LOGS).orderBy("id").collect()][-7:] == [4, 3, 3, 1, 1, 1, 0]
    last = f"{store.root}/{runs.GOLDEN}/v{store.version(runs.GOLDEN):06d}-over-{store.version(runs.GOLDEN) - 1:06d}"
    assert [r["full_name"] for r in spark.read.parquet(last).collect()] == ["Qqa"], "only the record that the run changed"
    assert runs.merge_until_settled(spark, store, scenario.RUN2) == [0]
    store.append(runs.STAGED, _deep_keys(spark, folder, {"Qqa": 8}).filter("id > 'Qqa-5'"))
    assert runs.merge_until_settled(spark, store, scenario.RUN2) == [1, 1, 0]
    assert store.read(runs.GOLDEN).count() == before + 4


def test_failed_run_is_logged_and_rerun_repairs(spark, staged_store, scratch, monkeypatch):
    def broken(*args, **kwargs):
        raise RuntimeError("stopped between writes")

    original = merge.mark_processed
    monkeypatch.setattr(merge, "mark_processed", broken)
    with pytest.raises(RuntimeError):
        runs.merge_batch(spark, staged_store, scenario.RUN1)
    log = staged_store.read(runs.LOGS).collect()
    assert [(r["status"], r["error_message"]) for r in log] == [("failed", "stopped between writes")]
    monkeypatch.setattr(merge, "mark_processed", original)
    rerun = runs.merge_batch(spark, staged_store, scenario.RUN1)
    assert rerun.total_processed == 9
    assert summary(rerun.golden) == EXPECTED_RUN1
    assert rerun.log.first()["id"] == 2


def test_unfinished_snapshot_is_ignored(spark, staged_store):
    import os
    version = staged_store.version(runs.STAGED)
    root = staged_store.root.replace("file:", "")
    os.makedirs(f"{root}/{runs.STAGED}/v{version + 1:06d}")
    assert staged_store.version(runs.STAGED) == version
    staged = runs.stage(spark, staged_store, scenario.RUN1)
    assert staged_store.version(runs.STAGED) == version + 2
    assert staged.count() == 11
    before = staged_store.paths(runs.STAGED)
    first = runs.merge_batch(spark, staged_store, scenario.RUN1)
    assert staged_store.paths(runs.STAGED) == before and first.staged.count() == 11
    assert first.staged.filter("processed").count() == 9


def test_queries_match_reference_sql(spark, scratch):
    folder = scenario.write_scenario(scratch, odd=True, staged=scenario.existing_staged(),
                                     golden=scenario.existing_golden(), logs=scenario.existing_logs())
    sqls = reference_sql()
    failures = {}
    for name, sql in sorted(sqls.items()):
        got = diff(spark_rows(getattr(jobs, name)(spark, folder)), duckdb_rows(folder, sql))
        if got:
            failures[name] = got
    assert not failures, failures


def test_drain_with_lineage_records_sources(spark, staged_store):
    import json
    result = runs.merge_drain(spark, staged_store, scenario.RUN1, lineage=True)
    golden = golden_by_key(result.golden)
    meta = json.loads(golden[("Robert Stone", TEAM(1))]["source_metadata"])
    assert meta["agent_ids"] == [G(1)] and len(meta["member_ids"]) == 2
    assert json.loads(golden[("Pat Lee", TEAM(1))]["source_metadata"])["agent_ids"] == []


def test_write_breaking_a_rule_is_refused_and_logged(spark, staged_store, monkeypatch):
    original = merge.upsert_golden

    def bad_scores(golden, batch, run_ts):
        return original(golden, batch.withColumn("confidence_score", F.lit(150)), run_ts)

    monkeypatch.setattr(merge, "upsert_golden", bad_scores)
    before = staged_store.version(runs.GOLDEN)
    with pytest.raises(ValueError, match="score_range"):
        runs.merge_batch(spark, staged_store, scenario.RUN1)
    assert staged_store.version(runs.GOLDEN) == before
    assert staged_store.read(runs.LOGS).first()["status"] == "failed"


def test_results_ignore_row_order_and_partitioning(spark, scratch):
    folder = scenario.write_scenario(scratch, odd=True, staged=scenario.existing_staged(),
                                     golden=scenario.existing_golden(), logs=scenario.existing_logs())
    names = ["hash_dedup", "best_match", "final_dedup", "merge_drain", "stage_members"]
    baseline = {n: sorted(map(repr, getattr(jobs, n)(spark, folder).collect())) for n in names}
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "7")
        for n in names:
            assert sorted(map(repr, getattr(jobs, n)(spark, folder).collect())) == baseline[n], n
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
    reversed_folder = f"{scratch}/reversed"
    rows = list(reversed(scenario.odd_company_rows()))
    scenario.write_scenario(reversed_folder, staged=scenario.existing_staged(), golden=scenario.existing_golden(),
                            logs=scenario.existing_logs())
    scenario.write_table(reversed_folder, "company_info_raw", rows)
    for n in names:
        assert sorted(map(repr, getattr(jobs, n)(spark, reversed_folder).collect())) == baseline[n], n
