"""One very large team: a shared office address, repeated and near-duplicate names. The
token-join best match must equal the best over all scored pairs, and both must equal a
plain-Python cascade over every member x agent pair. All people are made up."""

import json
import random

from pyspark.sql import functions as F

from rosterline.operators import matching, merge
from rosterline.sources.schemas import NEW_AGENTS, UNIFIED_COMPANY_MEMBER
from tests.scenario import T0, uid

SYLLABLES = ["ba", "ko", "ri", "zel", "mor", "an", "ta", "lu", "pe", "sho"]


def name(rng):
    first = "".join(rng.choice(SYLLABLES) for _ in range(2)).title()
    last = "Ba" + "".join(rng.choice(SYLLABLES) for _ in range(2))
    return f"{first} {last}"


def build(rng, big_members=300, big_agents=120):
    teams = [uid("b", 0)] * big_members + [uid("b", 1 + i % 5) for i in range(40)]
    agent_teams = [uid("b", 0)] * big_agents + [uid("b", 1 + i % 5) for i in range(20)]
    agents = []
    for i, team in enumerate(agent_teams):
        n = name(rng)
        emails = [f"a{i}@firm.example"] + (["office@firm.example"] if i % 7 == 0 else [])
        phones = [str(5550000 + rng.randrange(400))] if i % 3 else []
        agents.append((uid("c", i), n if i % 11 else None, None, None, json.dumps(emails), json.dumps(emails),
                       json.dumps(phones), json.dumps(phones), team, "{}", None, None, None, None, "{}", T0))
    names = [a[1] for a in agents if a[1]]
    members = []
    for i, team in enumerate(teams):
        roll = rng.random()
        if roll < 0.3:
            n = rng.choice(names)
        elif roll < 0.5:
            n = rng.choice(names) + " Jr"
        elif roll < 0.6:
            n = rng.choice(names).upper()
        else:
            n = name(rng)
        emails = sorted({rng.choice([f"a{rng.randrange(len(agents))}@firm.example", "office@firm.example",
                                     f"m{i}@home.example"])}) if rng.random() < 0.6 else []
        phones = [str(5550000 + rng.randrange(400))] if rng.random() < 0.4 else []
        members.append((uid("d", i), uid("a", i), team, None, None, n, emails, phones, None, f"{i:032x}", 1, T0, False))
    return members, agents


def trigrams(s):
    import re
    grams = set()
    for w in re.findall(r"[^\W_]+", s.lower()):
        padded = "  " + w + " "
        grams |= {padded[i:i + 3] for i in range(len(w) + 1)}
    return grams


def brute_force(members, agents):
    best = {}
    for m in members:
        for a in agents:
            if a[8] is None or a[8].lower() != m[2].lower():
                continue
            emails, phones = json.loads(a[5]), json.loads(a[7])
            score = None
            if set(m[6]) & set(emails):
                score = 100
            elif set(m[7]) & set(phones):
                score = 90
            elif a[1] is not None and m[5].lower() == a[1].lower():
                score = 80
            elif a[1] is not None:
                ta, tm = trigrams(a[1]), trigrams(m[5])
                shared, union = len(ta & tm), len(ta | tm)
                if shared > 0 and 5 * shared >= 4 * union:
                    score = 60
            if score is not None:
                key = (-score, a[0].lower(), a[0])
                if m[0] not in best or key < best[m[0]]:
                    best[m[0]] = key
    return {k: (v[2], -v[0]) for k, v in best.items()}


def test_large_team_plans_agree(spark):
    members, agents = build(random.Random(5))
    staged = spark.createDataFrame(members, UNIFIED_COMPANY_MEMBER)
    master = spark.createDataFrame(agents, NEW_AGENTS)
    pending, eligible = matching.pending_members(staged), matching.eligible_agents(master)
    token = {r["member_id"]: (r["supabase_uuid"], r["score"]) for r in matching.best_match(pending, eligible).collect()}
    pairs = {r["member_id"]: (r["supabase_uuid"], r["score"])
             for r in matching.best_match_from_pairs(matching.scored_pairs(pending, eligible)).collect()}
    want = brute_force(members, agents)
    assert token == want
    assert pairs == want
    assert {s for _, s in want.values()} == {60, 80, 90, 100}

    combined = merge.combine_records(pending, eligible, matching.best_match(pending, eligible))
    assert combined.count() == len(members)
    folded = merge.drain_records(combined)
    assert folded.select("full_name", "source_team_id").distinct().count() == folded.count()
    assert folded.agg(F.sum("members")).first()[0] == len(members)
