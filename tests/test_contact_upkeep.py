"""Teams filled in, last listings, enrichment, the cutoff report, erasure and settled members. People are made up here."""

import datetime as dt
import itertools
import json
import time

import pytest
from pyspark.sql import functions as F

from rosterline import jobs
from rosterline.functions import jsontext, trigram
from rosterline.operators import agents as agent_reports
from rosterline.operators import erasure as removal
from rosterline.operators import matching, merge
from rosterline.plans import erasure, runs
from rosterline.sources.schemas import COMPANY_INFO_RAW, NEW_AGENTS, SCHEMAS, UNIFIED_COMPANY_MEMBER
from rosterline.sources.store import TableStore
from rosterline.sources.tables import table_path
from tests import scenario

DAY = [dt.datetime(2026, 1, d) for d in range(1, 8)]
AGENTS = "supabase_uuid string, team_id string, full_name string, emails array<string>, phones array<string>"


def _table(spark, schema, rows):
    names = schema.fieldNames()
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schema)


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_only_sure_matches_enrich_the_master_list(spark):
    masters = spark.createDataFrame([("k1", "t", "Zoe Park", ["a@x", " "], ["1"]), ("k2", "t", "Zoe Park", ["a@x"], None),
                                     ("k3", "t", "Roberta Brown Jr", [], [])], AGENTS)
    people = [("1", "T", "Z", ["a@x", "new@x"], [], True), ("2", "t", "zoe park", [], ["2", "1"], None), ("3", "t", "Robert Brown Jr", ["r@x"], [], False),
              ("4", None, "Zoe Park", ["lost@x"], [], False)]
    members = matching.named_team_members(_table(spark, UNIFIED_COMPANY_MEMBER, [
        dict(zip(("id", "team_id", "member_name", "email_normalized", "phone_normalized", "processed"), p)) for p in people]))
    assert _rows(agent_reports.enrich(masters, members, matching.best_match(members, masters))) == [
        ("k1", "t", "Zoe Park", 2, ["new@x"], ["2"], ["a@x", "new@x"], ["1", "2"]), ("k2", "t", "Zoe Park", 0, [], [], ["a@x"], []),
        ("k3", "t", "Roberta Brown Jr", 0, [], [], [], [])]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_cutoff_report_equals_counting_all_pairs(spark, data_dir, folder):
    path = f"{data_dir}/{folder}"
    members = matching.named_team_members(spark.read.parquet(f"{path}/unified_company_member.parquet")).select(
        "team_id", trigram.trigrams(F.col("member_name")).alias("tg"), F.col("email_normalized").alias("e"), F.col("phone_normalized").alias("p")).collect()
    masters = matching.eligible_agents(spark.read.parquet(f"{path}/new_agents.parquet")).select(
        "team_id", trigram.trigrams(F.col("full_name")).alias("tg"), F.col("emails").alias("e"), F.col("phones").alias("p")).collect()

    def items(row):
        return [{x for x in row[c] or [] if x is not None and x.strip(" ")} for c in "ep"]
    counts = {}
    for m, a in itertools.product(members, masters):
        if m["team_id"] != a["team_id"] or not m["tg"] or not a["tg"]:
            continue
        shared, union = len(set(m["tg"]) & set(a["tg"])), len(set(m["tg"]) | set(a["tg"]))
        if 2 * shared >= union:
            both = list(zip(items(m), items(a)))
            row = counts.setdefault(10 * shared // union, [0, 0, 0])
            row[0] += 1
            row[1] += any(x and y for x, y in both)
            row[2] += any(x & y for x, y in both)
    assert counts
    assert _rows(jobs.match_cutoff_report(spark, path)) == sorted(
        ((level, *n, n[2] / n[1] if n[1] else None) for level, n in counts.items()), key=str)


def test_items_of_a_json_array_keep_their_text(spark):
    items = ['{"b":1.50,"a":"x","a":12345678901234567890123}', '"s\\"q"', '"true"', "1.50", "5e3", "null", "true", "[1,2.0]", '"7"', '{"email":"é"}']
    rows = spark.createDataFrame([(f"[ {' , '.join(items)} ]",), ("[]",), (None,)], "t string")
    assert [r[0] for r in rows.select(jsontext.array_items("t")).collect()] == [items, [], None]


def _erasure_store(spark, scratch):
    folder = scenario.write_scenario(f"{scratch}/tables", odd=True, staged=scenario.existing_staged(), golden=scenario.existing_golden())
    store = TableStore(spark, f"{scratch}/store", {n: table_path(folder, n) for n in SCHEMAS})
    pages = ['[{"name":"Ann","email":"Gone@x; b@x","n":1.50},"text",{"email":" gone@x "},{"name":"Bo","email":"b@x","n":1.50}]', '[{"email":"gone@x"}]']
    store.append(runs.RAW, _table(spark, COMPANY_INFO_RAW, [{"research_uuid": f"u{i}", "team_members": p, "ingested_at": DAY[0]} for i, p in enumerate(pages)]))
    store.append(runs.STAGED, _table(spark, UNIFIED_COMPANY_MEMBER, [{"id": "s", "record_hash": "s", "email_normalized": e} for e in (["gone@x", "b@x"], ["b@x"])]))
    store.append(runs.AGENTS, _table(spark, NEW_AGENTS, [{"supabase_uuid": "k", "email_clean": e} for e in ('["GONE@x "]', '["b@x"]', "broken")]))
    return store


def test_erased_people_are_gone_everywhere_and_stay_away(spark, scratch, monkeypatch):
    store = _erasure_store(spark, scratch)
    before = {n: store.read(n) for n in (removal.PAGES, *removal.HOLDERS)}
    asked = spark.createDataFrame([("gone@x",), (" GONE@x",), ("nobody@x",), (" ",), (None,)], "email string")
    original = removal.rows_without

    def stopped(*args):
        raise InterruptedError("made-up stop")
    monkeypatch.setattr(removal, "rows_without", stopped)
    with pytest.raises(InterruptedError):
        erasure.erase(store, asked)
    monkeypatch.setattr(removal, "rows_without", original)
    counts = [("gone@x", 3, 1, 0, 1), ("nobody@x", 0, 0, 0, 0)]
    assert _rows(erasure.erase(store, asked.limit(0))) == counts, "a second call finishes the first"
    pages = {r["research_uuid"]: r["team_members"] for r in store.read(runs.RAW).collect() if r["research_uuid"] in ("u0", "u1")}
    assert pages == {"u0": '["text",{"name":"Bo","email":"b@x","n":1.50}]', "u1": "[]"} and json.loads(pages["u0"])
    assert [before[n].count() - store.read(n).count() for n in before] == [0, 1, 0, 1]
    untouched = F.coalesce(~F.col("research_uuid").isin("u0", "u1"), F.lit(True))
    assert _rows(store.read(runs.RAW).filter(untouched)) == _rows(before[runs.RAW].filter(untouched))
    staged = runs.stage(spark, store, DAY[6])
    assert staged.filter(F.array_contains("email_normalized", "gone@x")).isEmpty()
    later = _table(spark, NEW_AGENTS, [{"supabase_uuid": "back", "email_clean": '["gone@x"]'}])
    store.append(runs.AGENTS, later)
    assert _rows(erasure.erase(store, asked)) == counts
    assert store.read(runs.AGENTS).filter("supabase_uuid = 'back'").isEmpty()


def test_settled_members_are_noted_in_the_staging_table_after_some_runs(spark, scratch, monkeypatch):
    monkeypatch.setattr(runs, "RUNS_APART", 3)
    store = TableStore(spark, f"{scratch}/store")
    rows = [{"id": i, "member_name": "N", "team_id": "t", "processed": flag} for i, flag in (("a", False), ("b", False), ("c", None), (None, False), ("d", False))]
    expected = store.write(runs.STAGED, _table(spark, UNIFIED_COMPANY_MEMBER, rows))
    written = store.version(runs.STAGED)
    for number, ids in enumerate((["a"], ["b", "b"], [], ["d"])):
        winners = spark.createDataFrame([(i,) for i in ids], "member_id string")
        expected = merge.mark_processed(expected, winners)
        assert _rows(runs.settle_members(store, winners)) == _rows(runs.staged_members(store)) == _rows(expected)
        assert _rows(runs.pending_members(store)) == _rows(matching.pending_members(expected))
        assert store.version(runs.STAGED) == written + (number > 1)


def test_items_of_a_long_list_are_read_in_linear_time(spark):
    people = [f'{{"name":"Made Up {i}"}}' for i in range(15000)]
    started = time.monotonic()
    row = spark.createDataFrame([(f"[{','.join(people)}]",)], "t string").select(jsontext.array_items("t")).first()
    assert row[0] == people and time.monotonic() - started < 20


def test_similar_names_are_not_joined_with_agents_again(spark):
    pending = spark.createDataFrame([("m", "t", "Made Upp", ["a"], ["1"])],
                                    "member_id string, team_id string, member_name string, email_normalized array<string>, phone_normalized array<string>")
    agents = spark.createDataFrame([(i, "t", "Made Upp Upp, made", ["b"], ["2"]) for i in ("y", "X")],
                                   "supabase_uuid string, team_id string, full_name string, emails array<string>, phones array<string>")
    best = matching.best_match(pending, agents)
    assert [tuple(r) for r in best.collect()] == [("m", "X", "t", 60)]
    joins = [line for line in best._jdf.queryExecution().analyzed().toString().splitlines() if "Join " in line]
    assert joins and not any("rid#" in line for line in joins)
