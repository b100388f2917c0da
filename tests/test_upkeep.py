"""Roster changes, site hosts, team-scoped staging, re-matching, consolidation and publishing, on small rows made up here."""

import datetime as dt

import pytest

from rosterline import jobs
from rosterline.operators import agents, companies, merge
from rosterline.sources.schemas import COMPANY_INFO_RAW, NEW_UNIFIED_AGENTS

DAY = [dt.datetime(2026, 1, d) for d in range(1, 6)]
AGENTS = "supabase_uuid string, team_id string, full_name string, emails array<string>, phones array<string>"


def _companies(spark, *rows):
    return spark.createDataFrame([{"research_uuid": u, "team_id": t, "website": w, "team_members": m, "ingested_at": at}
                                  for u, t, w, m, at in rows], COMPANY_INFO_RAW)


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_roster_changes(spark):
    raw = _companies(
        spark, ("A", None, None, '[{"name":"Ann"},{"name":"Bob"}]', DAY[0]), ("a", None, None, "[]", DAY[1]),
        ("A", None, None, "broken", DAY[2]), ("a", None, None, '[{"name":"ANN"},{"name":"ann"}]', DAY[3]),
        ("a", None, None, '[{"name":"ANN"},{"name":"ann"}]', DAY[3]), ("b", None, None, '[{"name":"Cy"}]', DAY[0]))
    assert _rows(companies.roster_changes(raw).select("research_uuid", "ingested_at", "member_name", "change")) == sorted(
        [("a", DAY[1], "ann", "left"), ("a", DAY[1], "bob", "left"), ("a", DAY[3], "ann", "joined")], key=str)


def test_site_hosts(spark):
    sites = [" https://me@www.Acme.example:443/team?x=1\n", "ACME.example", "http://acme.example/", "www.www.b.example#x", "https://", None]
    raw = _companies(spark, *[(f"u{i // 2}", "T" if i % 2 else "t", s, None, DAY[i % 5]) for i, s in enumerate(sites)])
    assert _rows(companies.site_hosts(raw)) == [("acme.example", 2, 1, DAY[2]), ("www.b.example", 1, 1, DAY[3])]


def test_review_is_cleared_only_by_a_sure_match(spark):
    def golden(key, name, emails, score, review):
        return (key, name, None, emails, [], "T", score, review, "{}", DAY[0], DAY[0])
    table = spark.createDataFrame([golden("1", "Ann Lee", ["a@x"], 0, True), golden("2", "Robert Brown Jr", [], 0, True),
                                   golden("3", "Ann Lee", ["a@x"], 60, False)], NEW_UNIFIED_AGENTS)
    masters = spark.createDataFrame([("k2", "t", "Zoe", ["a@x", " "], ["55"]), ("k1", "t", "Zoe", ["a@x", "b@x"], ["5"]),
                                     ("k3", "t", "Roberta Brown Jr", [], [])], AGENTS)
    after = merge.review_rematch(table, masters, DAY[1])
    cleared = golden("1", "Ann Lee", ["a@x", "b@x"], 100, False)
    assert _rows(after) == [(*cleared[:4], ["5"], *cleared[5:10], DAY[1]), *_rows(table)[1:]]
    assert _rows(merge.review_rematch(after, masters, DAY[2])) == _rows(after)


def test_agents_of_one_person_are_merged(spark):
    masters = spark.createDataFrame([
        ("a", "t", "Alexandra Winterbottom", ["o@x", None], []), ("b", "t", "Winterbottom, Alexandra", ["o@x", "b@x"], ["1"]),
        ("c", "t", "Alexandra Winterbottoms", [], ["1"]), ("d", "t", "Bo Dean", ["o@x"], []), ("e", "t", None, ["o@x"], []),
        ("f", "u", "Alexandra Winterbottom", ["o@x"], [])], AGENTS)
    merged = agents.consolidate(masters, agents.same_people(masters))
    assert _rows(merged) == [("a", "t", "Alexandra Winterbottom", ["b@x", "o@x"], ["1"], 3), ("d", "t", "Bo Dean", ["o@x"], [], 1),
                             ("e", "t", None, ["o@x"], [], 1), ("f", "u", "Alexandra Winterbottom", ["o@x"], [], 1)]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_published_copy_keeps_every_row(spark, data_dir, folder):
    path = f"{data_dir}/{folder}"
    before = spark.read.parquet(f"{path}/new_unified_agents.parquet")
    after = jobs.publish_golden_by_team(spark, path)
    assert after.count() == before.count()
    assert sorted(r[0] for r in after.select("agent_id").collect()) == sorted(r[0] for r in before.select("agent_id").collect())
