"""Connected components against union-find, the MinHash groups, the EM weights and
the sketched reports against exact answers. All names and contacts are made up."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from rosterline.operators import graph, sketch, weights
from rosterline.sources.schemas import NEW_UNIFIED_AGENTS

T0 = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def golden_df(spark, rows):
    full = [(a, n, None, e, p, t, 0, True, "{}", T0, T0) for a, n, e, p, t in rows]
    return spark.createDataFrame(full, NEW_UNIFIED_AGENTS)


def union_find(rows):
    parent = {r[0]: r[0] for r in rows}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    owner = {}
    for agent, _, emails, phones, _ in rows:
        for item in [("e", e) for e in emails if e and e.strip(" ")] + [("p", p) for p in phones if p and p.strip(" ")]:
            if item in owner:
                a, b = find(agent), find(owner[item])
                if a != b:
                    parent[max(a, b)] = min(a, b)
            else:
                owner[item] = agent
    comps = {}
    for r in rows:
        comps.setdefault(find(r[0]), []).append(r[0])
    return {a: (min(m), len(m)) for m in comps.values() for a in m}


def test_contact_clusters_match_union_find(spark):
    rng = random.Random(7)
    rows = []
    for i in range(120):
        emails = [f"u{rng.randrange(90)}@x.example" for _ in range(rng.randrange(3))]
        phones = [str(5550000 + rng.randrange(150)) for _ in range(rng.randrange(2))]
        if i % 17 == 0:
            emails.append("office@shared.example")
        if i % 23 == 0:
            emails += ["", " ", None]
        rows.append((f"id{i:04d}", f"Name {i}", emails, phones, f"t{i % 5}"))
    chain = [(f"ch{i:03d}", "Chain", [f"c{i}@x", f"c{i + 1}@x"], [], "t9") for i in range(40)]
    rows += chain
    got = {r["agent_id"]: (r["cluster_id"], r["cluster_size"])
           for r in graph.contact_clusters(golden_df(spark, rows)).collect()}
    assert got == union_find(rows)


def test_minhash_groups_find_identical_names_across_teams(spark):
    rows = [(f"a{i}", "Corin Baluso", [], [], f"team{i}") for i in range(3)]
    rows += [(f"b{i}", f"Unique Person{i} Zq{i}x", [], [], "team0") for i in range(5)]
    rows += [("c1", "Corin Baluso", [], [], "team0")]
    got = {r["agent_id"]: r for r in sketch.approx_name_neighbors(golden_df(spark, rows)).collect()}
    assert set(got) == {"a0", "a1", "a2", "c1"}
    assert {r["group_id"] for r in got.values()} == {"a0"}
    assert all(r["group_teams"] == 3 and r["group_size"] == 4 for r in got.values())


def test_em_recovers_known_parameters():
    rng = random.Random(3)
    p, m, u = 0.3, [0.95, 0.8, 0.7, 0.9], [0.02, 0.05, 0.01, 0.1]
    counts = {}
    for _ in range(60000):
        match = rng.random() < p
        g = tuple(int(rng.random() < (m[i] if match else u[i])) for i in range(4))
        counts[g] = counts.get(g, 0) + 1
    est_p, est_m, est_u = weights.estimate(list(counts.items()))
    assert abs(est_p - p) < 0.02
    assert all(abs(a - b) < 0.03 for a, b in zip(est_m, m))
    assert all(abs(a - b) < 0.02 for a, b in zip(est_u, u))


@pytest.mark.parametrize("threshold", [(4, 5), (3, 10), (1, 2)])
def test_similarity_join_equals_brute_force(spark, threshold):
    from rosterline.functions import trigram
    from rosterline.operators.similarity import similarity_join
    rng = random.Random(11)
    syll = ["ba", "ko", "ri", "zel", "mor", "an", "ta", "lu"]
    names = [" ".join("".join(rng.choice(syll) for _ in range(rng.randrange(1, 4))) for _ in range(2))
             for _ in range(80)] + ["", "!!", None]
    left = spark.createDataFrame([(f"l{i}", "t", n) for i, n in enumerate(names)], "id string, team string, name string")
    left = left.withColumn("tg", trigram.trigrams(F.col("name")))
    right = left.withColumnRenamed("id", "rid")
    got = {(r["lid"], r["rid"]) for r in similarity_join(left, right, ["team"], threshold, "id", "rid").collect()}
    sets = {r["id"]: set(r["tg"] or []) for r in left.collect()}
    num, den = threshold
    want = set()
    for a, sa in sets.items():
        for b, sb in sets.items():
            shared, union = len(sa & sb), len(sa | sb)
            if shared > 0 and shared * den >= num * union:
                want.add((a, b))
    assert got == want
    self_pairs = {(r["lid"], r["rid"]) for r in similarity_join(left, None, ["team"], threshold, "id").collect()}
    assert self_pairs == {(a, b) for a, b in want if a < b}


def test_few_pairs_are_compared_in_full(spark):
    """Sets of up to 150 trigrams (more than a signature has bits), mostly of frequent ones."""
    from rosterline.operators.similarity import candidate_pairs, similarity_join
    rng = random.Random(5)
    sets = []
    for i in range(150):
        near = set(rng.choice(sets)) if i % 3 == 2 else set(rng.sample(range(200), rng.choice([3, 12, 20, 150])))
        sets.append(sorted(near ^ set(rng.sample(range(200), i % 3 // 2))) or [0])
    df = spark.createDataFrame([(i, [str(g) for g in s]) for i, s in enumerate(sets)], "id long, tg array<string>")
    want = {(a, b) for b in range(len(sets)) for a in range(b)
            if 5 * len(set(sets[a]) & set(sets[b])) >= 4 * len(set(sets[a]) | set(sets[b]))}
    found = {(r["lid"], r["rid"]) for r in similarity_join(df, None, [], (4, 5), "id").collect()}
    assert found == want and len(want) > 20
    short = df.filter(F.size("tg") < 64).select(F.col("id").alias("sid"), "tg", F.xxhash64("id").alias("h"))
    alike = sum(len(sets[a]) < 64 and len(sets[b]) < 64 for a, b in want)
    compared = candidate_pairs(short, None, [], (4, 5)).filter("lh < rh").count()
    assert alike <= compared < 2 * alike


def test_only_similar_pairs_leave_the_join(spark):
    """Names of one large team, made up, that share many trigrams. Dissimilar pairs grow with its square."""
    from rosterline.functions import trigram
    from rosterline.operators.similarity import candidate_pairs
    rng = random.Random(3)
    names = sorted({" ".join("ba" + "".join(rng.choice(["ko", "ri", "mo", "ta"]) for _ in range(3)) for _ in range(2)) for _ in range(150)})
    df = spark.createDataFrame([(i, n) for i, n in enumerate(names)], "sid long, name string").select(
        "sid", trigram.trigrams(F.col("name")).alias("tg"), F.xxhash64("sid").alias("h"))
    sets = [set(r["tg"]) for r in df.orderBy("sid").collect()]
    alike = sum(5 * len(a & b) >= 4 * len(a | b) for i, a in enumerate(sets) for b in sets[:i])
    assert alike and candidate_pairs(df, None, [], (4, 5)).filter("lh <> rh").count() == alike


def test_pairs_are_not_joined_with_contacts_again(spark):
    """One join finds shared contacts and names, one similar names. Every other join would move each pair once more."""
    contacts = "array('a@b.example'), array('5551')"  # made up for the test
    members = spark.sql(f"SELECT 't' AS team_id, 'm' AS member_id, 'Ann Bee' AS member_name, {contacts}").toDF(
        "team_id", "member_id", "member_name", "email_normalized", "phone_normalized")
    agents = spark.sql(f"SELECT 't' AS team_id, 'a' AS supabase_uuid, 'ann bee' AS full_name, {contacts}").toDF(
        "team_id", "supabase_uuid", "full_name", "emails", "phones")
    pairs = weights.candidate_pairs(members, agents)
    assert [tuple(r) for r in pairs.collect()] == [("t", "m", "a", 1, 1, 1, 1)]
    assert pairs._jdf.queryExecution().optimizedPlan().toString().count("Join ") == 2


def test_weight_ranking_covers_every_scored_pair(spark, scratch):
    from tests import scenario
    from rosterline import jobs
    from rosterline.operators import matching
    from rosterline.plans import runs
    from rosterline.sources.schemas import SCHEMAS
    from rosterline.sources.store import TableStore
    from rosterline.sources.tables import table_path
    folder = scenario.write_scenario(scratch)
    store = TableStore(spark, f"{scratch}/store", {n: table_path(folder, n) for n in SCHEMAS})
    staged = runs.stage(spark, store, scenario.T0)
    pending, agents = matching.pending_members(staged), matching.eligible_agents(store.read(runs.AGENTS))
    pairs = weights.candidate_pairs(pending, agents)
    model = weights.match_weight_model(spark, pending, agents)
    ranked = weights.ranked_candidates(pairs, model).collect()
    scored = {(r["member_id"], r["supabase_uuid"]) for r in matching.scored_pairs(pending, agents).collect()}
    assert scored <= {(r["member_id"], r["supabase_uuid"]) for r in ranked}
    by_member = {}
    for r in ranked:
        by_member.setdefault(r["member_id"], []).append(r)
    for rows in by_member.values():
        rows.sort(key=lambda r: r["rank"])
        assert [r["rank"] for r in rows] == list(range(1, len(rows) + 1))
        assert all(a["match_weight"] >= b["match_weight"] for a, b in zip(rows, rows[1:]))
    assert jobs.RUN_TS is not None


def stored(df, path):
    """``df`` as read from a file, as Spark knows the size of files."""
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def assert_no_broadcast(found):
    """Spark takes arrays for smaller than they are, so it would broadcast tables that don't fit into memory."""
    assert "BroadcastHashJoin" not in found._jdf.queryExecution().executedPlan().toString()
    assert found.count() > 0


def test_last_listings_broadcast_no_contacts(spark, scratch):
    from rosterline.operators import agents
    master = spark.createDataFrame([("a", "t", ["a@x.org"], ["1"])], "supabase_uuid string, team_id string, emails array<string>, phones array<string>")
    pages = spark.createDataFrame([("r", "t", "x.org", '[{"email": "a@x.org"}]', dt.datetime(2026, 1, 1))],
                                  "research_uuid string, team_id string, website string, team_members string, ingested_at timestamp")
    assert_no_broadcast(agents.last_listed(stored(pages, f"{scratch}/pages"), stored(master, f"{scratch}/master")))


def test_name_neighbors_broadcast_no_signatures(spark, scratch):
    golden = spark.createDataFrame([("a", "Ann Bell", "t"), ("b", "Ann Bell", "u")], "agent_id string, full_name string, source_team_id string")
    assert_no_broadcast(sketch.approx_name_neighbors(stored(golden, f"{scratch}/golden")))


def test_roster_changes_broadcast_no_deliveries(spark, scratch):
    from rosterline.operators import companies
    pages = spark.createDataFrame([("r", "t", "x.org", '[{"name": "Ann"}]', dt.datetime(2026, 1, 1)), ("r", "t", "x.org", "[]", dt.datetime(2026, 1, 2))],
                                  "research_uuid string, team_id string, website string, team_members string, ingested_at timestamp")
    assert_no_broadcast(companies.roster_changes(stored(pages, f"{scratch}/pages")))
