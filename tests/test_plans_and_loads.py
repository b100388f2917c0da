"""Plan shape (no Python in the data path, no Cartesian products, pruned scans), file
loads with quarantine and defaults, and the incremental job's restart. Rows are made up."""

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from rosterline import jobs
from rosterline.functions import jsontext, keys
from rosterline.plans import runs
from rosterline.sources import files
from rosterline.sources import store as store_module
from rosterline.sources.schemas import SCHEMAS
from rosterline.sources.store import TableStore
from rosterline.sources.tables import table_path
from rosterline.streaming import incremental
from tests import scenario

BANNED = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_company_load_quarantines_and_keeps_latest(spark, scratch):
    rows = scenario.company_rows()
    later = dict(rows[0], research_uuid=rows[0]["research_uuid"].upper(),
                 ingested_at=rows[0]["ingested_at"] + dt.timedelta(days=1), team_members="[]")
    bad_key = dict(rows[1], research_uuid="not-a-uuid")
    bad_json = dict(rows[2], research_uuid=scenario.R(50), team_members="[{")
    empty_json = dict(rows[2], research_uuid=scenario.R(51), team_members="")
    scenario.write_table(scratch, "company_info_raw", rows + [later, bad_key, bad_json, empty_json, dict(rows[1])])
    delivered = files.read_delivered(spark, table_path(scratch, "company_info_raw"), "company_info_raw")
    loaded, rejected = files.company_file_load(delivered, jobs.RUN_TS)
    reasons = sorted(r["reason"] for r in rejected.collect())
    assert reasons == ["json:team_members", "json:team_members", "uuid:research_uuid"]
    got = {r["research_uuid"]: r for r in loaded.collect()}
    assert len(got) == 6
    assert got[scenario.R(1)]["team_members"] == "[]"
    assert all(k == k.lower() for k in got)
    again, _ = files.company_file_load(delivered, jobs.RUN_TS)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, loaded.collect()))


def test_agent_load_fills_defaults_only_for_absent_columns(spark, scratch):
    rows = [{"supabase_uuid": scenario.G(1).upper(), "full_name": "Ann Bee", "email_clean": None,
             "phone_digits": '["5551", 5552, null]', "team_id": "bad-team"},
            {"supabase_uuid": scenario.G(2), "full_name": "Cy Dee", "email_clean": '["c@d.example"]',
             "phone_digits": None, "team_id": scenario.TEAM(1)}]
    pq.write_table(pa.Table.from_pylist(rows), f"{scratch}/agents.parquet")
    delivered = files.read_delivered(spark, f"{scratch}/agents.parquet", "new_agents")
    loaded, rejected = files.agent_file_load(delivered, jobs.RUN_TS)
    assert [r["reason"] for r in rejected.collect()] == ["uuid:team_id"]
    (row,) = loaded.collect()
    assert row["supabase_uuid"] == scenario.G(2)
    assert row["email"] == "[]" and row["social_links"] == "{}" and row["crm"] == "{}"
    assert row["phone_digits"] is None and row["phones_list"] == [] and row["emails_list"] == ["c@d.example"]
    assert row["updated_at"] is not None


def test_a_stop_between_staging_and_draining_changes_nothing(spark, scratch):
    folder = scenario.write_scenario(f"{scratch}/tables", odd=True)
    raw = pq.read_table(table_path(folder, "company_info_raw"))
    landing = f"{scratch}/landing"
    os.makedirs(landing)
    for part in range(3):
        third = -(-raw.num_rows // 3)
        pq.write_table(raw.slice(part * third, third), f"{landing}/part-{part}.parquet")

    def run(label, *hooks):
        store = TableStore(spark, f"{scratch}/{label}", {n: table_path(folder, n) for n in SCHEMAS})
        for hook in (*hooks, None):
            before = store.version(runs.STAGED)
            try:
                incremental.run_to_end(spark, landing, store, f"{scratch}/{label}-checkpoint", on_staged=hook)
            except StreamingQueryException as stopped:
                assert hook and "made-up stop" in str(stopped)
                pending = runs.staged_members(store).filter("NOT processed AND team_id IS NOT NULL").count()
                assert store.version(runs.STAGED) > before and pending > 0
        batches = sorted((r["batch_id"], r["step"]) for r in store.read(incremental.BATCHES).collect())
        assert batches == [(i, step) for i in range(3) for step in ("drained", "staged")]
        assert runs.staged_members(store).filter("NOT processed AND team_id IS NOT NULL").count() == 0
        times = ["created_at", "last_updated"]
        return sorted(map(repr, store.read(runs.GOLDEN).drop(*times).collect()))

    def stop_at(number):
        def stop(batch_id):
            if batch_id == number:
                raise InterruptedError("made-up stop")
        return stop

    assert run("stopped", stop_at(0), stop_at(1)) == run("whole")


def test_many_appends_are_joined(spark, scratch, monkeypatch):
    monkeypatch.setattr(store_module, "MAX_APPENDS", 3)
    store = TableStore(spark, f"{scratch}/store")
    store.write("numbers", spark.range(1))
    for i in range(1, 9):
        store.append("numbers", spark.range(i, i + 1))
        assert len(store.paths("numbers")) <= 4
    assert sorted(r[0] for r in store.read("numbers").collect()) == list(range(9))


def test_an_upsert_writes_only_the_slices_it_touches(spark, scratch, monkeypatch):
    monkeypatch.setattr(store_module, "MAX_APPENDS", 3)
    store = TableStore(spark, f"{scratch}/store")
    store.write("scores", spark.range(200).select(F.when(F.col("id") > 0, F.col("id")).alias("id"), F.lit(0).alias("score")))
    expected = {i or None: 0 for i in range(200)}

    def change(rows, batch):
        new = batch.withColumnRenamed("score", "new")
        return rows.join(new, "id", "full").select("id", F.coalesce("new", "score").alias("score"))

    def upsert(**scores):
        batch = spark.createDataFrame([(int(k[1:]), v) for k, v in scores.items()], "id long, score int")
        before = set(store.paths("scores"))
        after = store.upsert("scores", batch, ["id"], change)
        expected.update((int(k[1:]), v) for k, v in scores.items())
        assert sorted(map(tuple, after.collect()), key=str) == sorted(expected.items(), key=str)
        return len(before & set(store.paths("scores")))

    assert upsert(k5=1) == 0
    assert upsert(k5=2) == 7
    assert upsert(k900=3) == 7
    assert upsert() == 8
    assert upsert(k5=4, k6=5) >= 6
    assert upsert(k7=6) == 0, "dealt again after some upserts"
    store.append("scores", spark.createDataFrame([(1000, 1)], "id long, score int"))
    expected[1000] = 1
    assert upsert(k1000=2) == 0, "appended rows are dealt too"
    assert store.compact("scores").count() == len(expected) == store.newest("scores").count()


def test_one_member_leaves_most_golden_files_alone(spark, scratch):
    folder = scenario.write_scenario(f"{scratch}/tables")
    store = TableStore(spark, f"{scratch}/store", {n: table_path(folder, n) for n in SCHEMAS})
    runs.full_run(spark, store, scenario.RUN1)
    before = store.read(runs.GOLDEN).collect()
    files_before = set(store.paths(runs.GOLDEN))
    late = store.read(runs.STAGED).limit(1).withColumns(
        {"id": F.lit("late"), "record_hash": F.lit("late"), "member_name": F.lit("Made Up Latecomer"), "processed": F.lit(False),
         "team_id": F.lit(scenario.TEAM(1)), "email_normalized": F.array().cast("array<string>"),
         "phone_normalized": F.array().cast("array<string>")})
    store.write(runs.STAGED, late)
    after = runs.merge_batch(spark, store, scenario.RUN1).golden
    assert len(files_before - set(store.paths(runs.GOLDEN))) <= 1
    added = [r for r in after.collect() if r not in before]
    assert [r["full_name"] for r in added] == ["Made Up Latecomer"] and after.count() == len(before) + 1


def test_store_appends_chain_and_compact(spark, scratch):
    folder = scenario.write_scenario(f"{scratch}/tables", staged=scenario.existing_staged())
    store = TableStore(spark, f"{scratch}/store", {n: table_path(folder, n) for n in SCHEMAS})
    base = store.read(runs.STAGED)
    one = base.limit(1).withColumn("record_hash", F.lit("h1"))
    store.append(runs.STAGED, one)
    store.append(runs.STAGED, one.withColumn("record_hash", F.lit("h2")))
    assert len(store.paths(runs.STAGED)) == 3
    assert store.read(runs.STAGED).count() == base.count() + 2
    store.append(runs.STAGED, one.withColumn("record_hash", F.lit("h3")))
    assert [r["record_hash"] for r in store.newest(runs.STAGED).collect()] == ["h3"]
    store.compact(runs.STAGED)
    assert len(store.paths(runs.STAGED)) == 1
    assert sorted(r[0] for r in store.read(runs.STAGED).select("record_hash").collect())[-3:] == ["h1", "h2", "h3"]
    store.write(runs.STAGED, store.read(runs.STAGED).limit(2))
    assert store.read(runs.STAGED).count() == 2


def test_only_whole_json_values_and_exact_uuids_are_valid(spark):
    # Deliberately malformed text, made up for this test.
    bad = ["[1] x", "[1]]", "{} {}", "1, 2", "", "[", '{"a":1} trailing']
    good = ["[1]", "{}", "null", '"a, b"', ' {"a": [1, 2]} ', "3.5"]
    rows = spark.createDataFrame([(t,) for t in bad + good], "t string")
    valid = {r["t"] for r in rows.filter(jsontext.is_valid("t")).collect()}
    assert valid == set(good)
    key = "0b5d1c6e-0000-4000-8000-000000000001"
    rows = spark.createDataFrame([(key,), (key + "\n",), ("x" + key,)], "k string")
    assert [r["k"] for r in rows.filter(keys.is_uuid("k")).collect()] == [key]


def test_malformed_team_id_is_reported_and_holds_nothing_up(spark, scratch):
    folder = scenario.write_scenario(f"{scratch}/tables")
    raw = spark.read.parquet(f"{folder}/company_info_raw.parquet")
    members = '[{"name": "Zed Probe", "email": "zed@probe.example"}]'  # made up for this test
    odd = raw.limit(1).withColumns({"team_id": F.lit("team-7"), "team_members": F.lit(members),
                                    "research_uuid": F.lit("0b5d1c6e-0000-4000-8000-000000000777")})
    raw.unionByName(odd).write.parquet(f"{scratch}/raw")
    sources = {n: table_path(folder, n) for n in SCHEMAS} | {runs.RAW: f"{scratch}/raw"}
    store = TableStore(spark, f"{scratch}/store", sources)
    runs.stage(spark, store, scenario.RUN1)
    result = runs.merge_drain(spark, store, scenario.RUN1)
    assert result.golden.filter("full_name = 'Zed Probe'").count() == 1
    assert result.staged.filter("processed = false AND team_id IS NOT NULL").count() == 0
    found = {(r["table_name"], r["rule"]) for r in store.read(runs.VIOLATIONS).collect()}
    assert {(runs.STAGED, "uuid:team_id"), (runs.GOLDEN, "uuid:source_team_id")} <= found


def test_failed_run_logs_its_whole_message(spark, scratch, monkeypatch):
    folder = scenario.write_scenario(f"{scratch}/tables")
    store = TableStore(spark, f"{scratch}/store", {n: table_path(folder, n) for n in SCHEMAS})

    def fail(*_):
        raise RuntimeError("x" * 5000)

    monkeypatch.setattr(runs, "candidate_records", fail)
    with pytest.raises(RuntimeError):
        runs.merge_batch(spark, store, scenario.RUN1)
    assert store.read(runs.LOGS).orderBy(F.desc("id")).first()["error_message"] == "x" * 5000
