"""Stage two, matching: pair pending members with master agents of the same team.

The reference cascade scores a pair 100 when they share an email, else 90 for a shared
phone, else 80 for names equal ignoring case, else 60 for names sharing at least four
fifths of their word trigrams. The rules are in descending score order, so a pair's
score is the largest score any single rule gives it, and each rule can be evaluated as
its own equi-join on (team, token) instead of pairing every member with every agent of
its team, which is quadratic in a large team.

For the best match per member, the agent side is pre-aggregated to the lowest agent key
per (team, token) before joining, so an office address or name shared by many agents
costs one row, not one row per agent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterline.functions import jsontext, text, trigram
from rosterline.operators.similarity import similarity_join

SCORE_EMAIL, SCORE_PHONE, SCORE_NAME, SCORE_FUZZY, SCORE_NONE = 100, 90, 80, 60, 0
REVIEW_CUTOFF = 60

PENDING_COLUMNS = ["member_id", "team_id", "member_name", "email_normalized", "phone_normalized",
                   "member_designation", "research_uuid", "source_position"]


def pending_members(staged: DataFrame) -> DataFrame:
    """Staged members waiting for a merge: processed = false (NULL is not pending), with
    a team and a name. The team is lower-cased."""
    return (staged.filter((F.col("processed") == F.lit(False)) & F.col("team_id").isNotNull()
                          & F.col("member_name").isNotNull())
            .select(F.col("id").alias("member_id"), F.lower("team_id").alias("team_id"),
                    "member_name", "email_normalized", "phone_normalized", "member_designation",
                    "research_uuid", "source_position"))


def named_team_members(staged: DataFrame) -> DataFrame:
    """All staged members with a team and a name, whether settled or not, in the form of ``pending_members``."""
    return pending_members(staged.withColumn("processed", F.lit(False)))


def decode_agent_contacts(agents: DataFrame) -> DataFrame:
    """The master list's JSON email and phone lists as text arrays."""
    return agents.select("supabase_uuid", jsontext.string_array(F.col("email_clean")).alias("emails"),
                         jsontext.string_array(F.col("phone_digits")).alias("phones"))


def eligible_agents(agents: DataFrame) -> DataFrame:
    """Master agents with a team, team lower-cased, contact lists decoded."""
    return (agents.filter(F.col("team_id").isNotNull())
            .select("supabase_uuid", F.lower("team_id").alias("team_id"), "full_name",
                    jsontext.string_array(F.col("email_clean")).alias("emails"),
                    jsontext.string_array(F.col("phone_digits")).alias("phones")))


def team_candidate_counts(pending: DataFrame, agents: DataFrame) -> DataFrame:
    """Per team with both: pending members, eligible agents and member x agent pairs."""
    m = pending.groupBy("team_id").agg(F.count(F.lit(1)).alias("members"))
    a = agents.groupBy("team_id").agg(F.count(F.lit(1)).alias("agents"))
    return m.join(a, "team_id").withColumn("pairs", F.col("members") * F.col("agents"))


def _member_items(pending: DataFrame, column: str) -> DataFrame:
    return (pending.select("team_id", "member_id", F.explode(F.array_distinct(column)).alias("item"))
            .filter(F.col("item").isNotNull()))


def _agent_items(agents: DataFrame, column: str) -> DataFrame:
    return (agents.select("team_id", "supabase_uuid", F.explode(F.array_distinct(column)).alias("item"))
            .filter(F.col("item").isNotNull()))


def _pairs(df: DataFrame, score: int) -> DataFrame:
    return df.select("member_id", "supabase_uuid", "team_id").distinct().withColumn("score", F.lit(score))


def match_email(pending: DataFrame, agents: DataFrame) -> DataFrame:
    """Same-team pairs sharing an email item, exactly (agent items are not renormalised)."""
    joined = _member_items(pending, "email_normalized").join(_agent_items(agents, "emails"), ["team_id", "item"])
    return _pairs(joined, SCORE_EMAIL)


def match_phone(pending: DataFrame, agents: DataFrame) -> DataFrame:
    """Same-team pairs sharing a digit string, exactly."""
    joined = _member_items(pending, "phone_normalized").join(_agent_items(agents, "phones"), ["team_id", "item"])
    return _pairs(joined, SCORE_PHONE)


def _member_names(pending: DataFrame) -> DataFrame:
    return pending.select("team_id", "member_id", F.lower("member_name").alias("lname"))


def _agent_names(agents: DataFrame) -> DataFrame:
    return (agents.filter(F.col("full_name").isNotNull())
            .select("team_id", "supabase_uuid", F.lower("full_name").alias("lname")))


def match_exact_name(pending: DataFrame, agents: DataFrame) -> DataFrame:
    """Same-team pairs whose names are equal ignoring case; NULL agent names never match."""
    return _pairs(_member_names(pending).join(_agent_names(agents), ["team_id", "lname"]), SCORE_NAME)


def name_trigrams(pending: DataFrame, agents: DataFrame) -> DataFrame:
    """Word-trigram sets of member and agent names."""
    members = pending.select(F.lit("member").alias("source"), F.col("member_id").alias("row_id"),
                             F.col("member_name").alias("name"))
    masters = agents.select(F.lit("agent").alias("source"), F.col("supabase_uuid").alias("row_id"),
                            F.col("full_name").alias("name"))
    both = members.unionByName(masters).withColumn("trigrams", trigram.trigrams(F.col("name")))
    return both.withColumn("n_trigrams", F.when(F.col("trigrams").isNotNull(), F.size("trigrams")).cast("int"))


def match_fuzzy_name(pending: DataFrame, agents: DataFrame, threshold=trigram.FUZZY_THRESHOLD) -> DataFrame:
    """Same-team pairs whose name trigram sets reach the fuzzy threshold."""
    m = pending.select("team_id", "member_id", trigram.trigrams(F.col("member_name")).alias("tg"))
    a = (agents.filter(F.col("full_name").isNotNull())
         .select("team_id", "supabase_uuid", trigram.trigrams(F.col("full_name")).alias("tg")))
    pairs = similarity_join(m, a, ["team_id"], threshold, "member_id", "supabase_uuid")
    return pairs.select(F.col("lid").alias("member_id"), F.col("rid").alias("supabase_uuid"), "team_id",
                        F.lit(SCORE_FUZZY).alias("score"),
                        (F.col("shared") / F.col("union")).alias("similarity"))


def scored_pairs(pending: DataFrame, agents: DataFrame) -> DataFrame:
    """Every same-team pair some rule holds for, with the highest score it gets."""
    rules = [match_email(pending, agents), match_phone(pending, agents),
             match_exact_name(pending, agents), match_fuzzy_name(pending, agents).drop("similarity")]
    union = rules[0]
    for r in rules[1:]:
        union = union.unionByName(r)
    return union.groupBy("member_id", "supabase_uuid", "team_id").agg(F.max("score").alias("score"))


def _lowest_agent(df: DataFrame, by: list[str]) -> DataFrame:
    """The lowest agent key (lower-case text, then as stored) per group."""
    return df.groupBy(*by).agg(F.min(F.struct(F.lower("supabase_uuid").alias("k"),
                                              F.col("supabase_uuid").alias("supabase_uuid"))).alias("a"))


def _set_id():
    return F.array_join("tg", "|")


def best_match(pending: DataFrame, agents: DataFrame) -> DataFrame:
    """Each pending member's single best agent: highest score, ties to the lowest agent
    key. Members no rule matches are absent.

    Every rule joins members with the lowest agent per (team, token), so the work is
    linear in members' tokens. The fuzzy rule, the costliest, runs only for members no
    higher rule matched, and on distinct trigram sets per team: members or agents with
    identical sets are compared once.
    """
    email = (_member_items(pending, "email_normalized")
             .join(_lowest_agent(_agent_items(agents, "emails"), ["team_id", "item"]), ["team_id", "item"])
             .select("member_id", "team_id", "a", F.lit(SCORE_EMAIL).alias("score")))
    phone = (_member_items(pending, "phone_normalized")
             .join(_lowest_agent(_agent_items(agents, "phones"), ["team_id", "item"]), ["team_id", "item"])
             .select("member_id", "team_id", "a", F.lit(SCORE_PHONE).alias("score")))
    name = (_member_names(pending)
            .join(_lowest_agent(_agent_names(agents), ["team_id", "lname"]), ["team_id", "lname"])
            .select("member_id", "team_id", "a", F.lit(SCORE_NAME).alias("score")))

    def best_of(candidates):
        best = candidates.groupBy("member_id").agg(
            F.min(F.struct((-F.col("score")).alias("neg"), F.col("a.k").alias("k"),
                           F.col("a.supabase_uuid").alias("supabase_uuid"), "team_id")).alias("b"))
        return best.select("member_id", F.col("b.supabase_uuid").alias("supabase_uuid"),
                           F.col("b.team_id").alias("team_id"), (-F.col("b.neg")).cast("int").alias("score"))

    higher = best_of(email.unionByName(phone).unionByName(name))
    # A higher rule always wins, so only members no higher rule matched need the fuzzy
    # rule, and its winners are disjoint from the others.
    unsettled = pending.join(higher.select("member_id"), "member_id", "left_anti")
    member_sets = (unsettled.select("team_id", "member_id", trigram.trigrams(F.col("member_name")).alias("tg"))
                   .filter(F.size("tg") > 0).withColumn("sid", _set_id()))
    agent_sets = _lowest_agent(
        agents.filter(F.col("full_name").isNotNull())
        .select("team_id", "supabase_uuid", trigram.trigrams(F.col("full_name")).alias("tg"))
        .filter(F.size("tg") > 0), ["team_id", "tg"])
    # The agent itself stands for its set, so that pairs are reduced to the lowest one where they are found.
    set_pairs = similarity_join(member_sets.select("team_id", "sid", "tg").distinct(), agent_sets, ["team_id"],
                                trigram.FUZZY_THRESHOLD, "sid", "a")
    fuzzy_best = set_pairs.groupBy("team_id", F.col("lid").alias("sid")).agg(F.min("rid").alias("a"))
    fuzzy = (member_sets.select("team_id", "member_id", "sid").join(fuzzy_best, ["team_id", "sid"])
             .select("member_id", F.col("a.supabase_uuid").alias("supabase_uuid"), "team_id",
                     F.lit(SCORE_FUZZY).alias("score")))
    return higher.unionByName(fuzzy)


def match_cutoff_report(members: DataFrame, agents: DataFrame) -> DataFrame:
    """How often contacts confirm a similar name, for each tenth of similarity from a half up.

    Pairs are counted, not listed: names are compared once for each distinct trigram set of a team, and
    people with the same set and contacts are one row with a number. Only pairs that do share a contact
    are joined, and shared contacts are looked up within similar names, so that an office address
    doesn't pair everyone who holds it.
    """
    def people(rows, name, emails, phones):
        sets = rows.select("team_id", trigram.trigrams(F.col(name)).alias("tg"), text.clean_items(emails).alias("email"),
                           text.clean_items(phones).alias("phone")).filter(F.size("tg") > 0)
        return (sets.withColumn("sid", _set_id()).groupBy("team_id", "sid", "tg", "email", "phone")
                .agg(F.count(F.lit(1)).alias("n")))

    def reachable(rows, side):
        flags = [(F.size(c) > 0).alias(f"{side}_{c}") for c in ("email", "phone")]
        return rows.groupBy("team_id", F.col("sid").alias(f"{side}id"), *flags).agg(F.sum("n").alias(f"{side}_n"))

    def items(rows, side):
        both = F.concat(F.transform("email", lambda x: F.struct(F.lit("email").alias("kind"), x.alias("item"))),
                        F.transform("phone", lambda x: F.struct(F.lit("phone").alias("kind"), x.alias("item"))))
        person = F.struct("email", "phone").alias(f"{side}_person")
        return rows.select("team_id", F.col("sid").alias(f"{side}id"), person, F.col("n").alias(f"{side}_n"), F.explode(both).alias("held"))

    left = people(members, "member_name", "email_normalized", "phone_normalized")
    right = people(agents, "full_name", "emails", "phones")
    alike = (similarity_join(*[side.select("team_id", "sid", "tg").distinct() for side in (left, right)], ["team_id"], (1, 2), "sid", "sid")
             .select("team_id", "lid", "rid", F.expr("10 * shared div union").cast("int").alias("level")))
    number = F.col("l_n") * F.col("r_n")
    comparable = (F.col("l_email") & F.col("r_email")) | (F.col("l_phone") & F.col("r_phone"))
    counted = (alike.join(reachable(left, "l"), ["team_id", "lid"]).join(reachable(right, "r"), ["team_id", "rid"])
               .select("level", number.alias("pairs"), F.when(comparable, number).otherwise(0).alias("comparable"), F.lit(0).alias("confirmed")))
    sharing = (alike.join(items(left, "l"), ["team_id", "lid"]).join(items(right, "r"), ["team_id", "rid", "held"])
               .select("team_id", "level", "lid", "rid", "l_person", "r_person", "l_n", "r_n").distinct()
               .select("level", F.lit(0).alias("pairs"), F.lit(0).alias("comparable"), number.alias("confirmed")))
    totals = counted.unionByName(sharing).groupBy("level").agg(*[F.sum(c).alias(c) for c in ("pairs", "comparable", "confirmed")])
    return totals.withColumn("confirmed_share", F.try_divide("confirmed", "comparable"))


def best_match_from_pairs(pairs: DataFrame) -> DataFrame:
    """Best agent per member from explicit scored pairs (highest score, lowest key)."""
    best = pairs.groupBy("member_id").agg(F.min(F.struct(
        (-F.col("score")).alias("neg"), F.lower("supabase_uuid").alias("k"), "supabase_uuid", "team_id")).alias("b"))
    return best.select("member_id", F.col("b.supabase_uuid").alias("supabase_uuid"),
                       F.col("b.team_id").alias("team_id"), (-F.col("b.neg")).cast("int").alias("score"))


def unmatched_members(pending: DataFrame, best: DataFrame) -> DataFrame:
    """Pending members with no scored agent."""
    return pending.join(best.select("member_id"), "member_id", "left_anti").select(
        "member_id", "team_id", "member_name")


def match_score_distribution(pending: DataFrame, best: DataFrame) -> DataFrame:
    """Pending members per best score; unmatched members count at 0."""
    scored = pending.select("member_id").join(best.select("member_id", "score"), "member_id", "left")
    return (scored.groupBy(F.coalesce("score", F.lit(SCORE_NONE)).cast("int").alias("score"))
            .agg(F.count(F.lit(1)).alias("members")))


# ---- reference SQL (DuckDB), for checking the queries above with another engine ------

def _json_strings_sql(col: str) -> str:
    return (f"CASE WHEN json_type(TRY_CAST({col} AS JSON)) = 'ARRAY' THEN list_transform("
            f"from_json(TRY_CAST({col} AS JSON), '[\"json\"]'), lambda x: CASE json_type(x) WHEN 'VARCHAR' "
            f"THEN x->>'$' ELSE CAST(x AS VARCHAR) END) ELSE CAST([] AS VARCHAR[]) END")


def _trigrams_sql(col: str) -> str:
    return (f"list_sort(list_distinct(flatten(list_transform(regexp_extract_all(lower({col}), "
            f"'[\\p{{L}}\\p{{Nd}}]+'), lambda w: list_transform(range(1, length(w) + 2), "
            f"lambda i: substr('  ' || w || ' ', i, 3))))))")


_MATCH_CTE = f"""
p AS (
  SELECT id AS member_id, lower(team_id) AS team_id, member_name, email_normalized, phone_normalized,
         member_designation, research_uuid, source_position
  FROM unified_company_member WHERE processed = false AND team_id IS NOT NULL AND member_name IS NOT NULL
),
a AS (
  SELECT supabase_uuid, lower(team_id) AS team_id, full_name, {_json_strings_sql('email_clean')} AS emails,
         {_json_strings_sql('phone_digits')} AS phones
  FROM new_agents WHERE team_id IS NOT NULL
),
me AS (SELECT team_id, member_id, unnest(email_normalized) AS item FROM p),
ae AS (SELECT team_id, supabase_uuid, unnest(emails) AS item FROM a),
mp AS (SELECT team_id, member_id, unnest(phone_normalized) AS item FROM p),
ap AS (SELECT team_id, supabase_uuid, unnest(phones) AS item FROM a),
r_email AS (SELECT DISTINCT member_id, supabase_uuid, me.team_id, 100 AS score
            FROM me JOIN ae ON me.team_id = ae.team_id AND me.item = ae.item),
r_phone AS (SELECT DISTINCT member_id, supabase_uuid, mp.team_id, 90 AS score
            FROM mp JOIN ap ON mp.team_id = ap.team_id AND mp.item = ap.item),
r_name AS (SELECT member_id, supabase_uuid, p.team_id, 80 AS score
           FROM p JOIN a ON p.team_id = a.team_id AND lower(p.member_name) = lower(a.full_name)),
tp AS (SELECT team_id, member_id, {_trigrams_sql('member_name')} AS tg FROM p),
ta AS (SELECT team_id, supabase_uuid, {_trigrams_sql('full_name')} AS tg FROM a WHERE full_name IS NOT NULL),
tpair AS (SELECT tp.member_id, ta.supabase_uuid, tp.team_id, len(list_intersect(tp.tg, ta.tg)) AS shared,
                 len(tp.tg) + len(ta.tg) - len(list_intersect(tp.tg, ta.tg)) AS uni
          FROM tp JOIN ta ON tp.team_id = ta.team_id),
r_fuzzy AS (SELECT member_id, supabase_uuid, team_id, 60 AS score, shared / uni AS similarity
            FROM tpair WHERE shared > 0 AND 5 * shared >= 4 * uni),
scored AS (
  SELECT member_id, supabase_uuid, team_id, CAST(max(score) AS INTEGER) AS score FROM (
    SELECT * FROM r_email UNION ALL SELECT * FROM r_phone UNION ALL SELECT * FROM r_name
    UNION ALL SELECT member_id, supabase_uuid, team_id, score FROM r_fuzzy) u
  GROUP BY member_id, supabase_uuid, team_id
),
best AS (
  SELECT member_id, supabase_uuid, team_id, score FROM (
    SELECT *, row_number() OVER (PARTITION BY member_id ORDER BY score DESC, lower(supabase_uuid), supabase_uuid) AS rn
    FROM scored) b WHERE rn = 1
)"""

PENDING_MEMBERS_SQL = f"WITH {_MATCH_CTE} SELECT * FROM p"

DECODE_AGENT_CONTACTS_SQL = f"""SELECT supabase_uuid, {_json_strings_sql('email_clean')} AS emails,
       {_json_strings_sql('phone_digits')} AS phones FROM new_agents"""

ELIGIBLE_AGENTS_SQL = f"WITH {_MATCH_CTE} SELECT * FROM a"

TEAM_CANDIDATE_COUNTS_SQL = f"""WITH {_MATCH_CTE},
pm AS (SELECT team_id, count(*) AS members FROM p GROUP BY team_id),
am AS (SELECT team_id, count(*) AS agents FROM a GROUP BY team_id)
SELECT pm.team_id, members, agents, members * agents AS pairs FROM pm JOIN am ON pm.team_id = am.team_id"""

MATCH_EMAIL_SQL = f"WITH {_MATCH_CTE} SELECT member_id, supabase_uuid, team_id, CAST(score AS INTEGER) AS score FROM r_email"

MATCH_PHONE_SQL = f"WITH {_MATCH_CTE} SELECT member_id, supabase_uuid, team_id, CAST(score AS INTEGER) AS score FROM r_phone"

MATCH_EXACT_NAME_SQL = f"WITH {_MATCH_CTE} SELECT member_id, supabase_uuid, team_id, CAST(score AS INTEGER) AS score FROM r_name"

NAME_TRIGRAMS_SQL = f"""WITH {_MATCH_CTE},
n AS (SELECT 'member' AS source, member_id AS row_id, member_name AS name FROM p
      UNION ALL SELECT 'agent', supabase_uuid, full_name FROM a)
SELECT source, row_id, name, {_trigrams_sql('name')} AS trigrams,
       CAST(len({_trigrams_sql('name')}) AS INTEGER) AS n_trigrams FROM n"""

MATCH_FUZZY_NAME_SQL = f"""WITH {_MATCH_CTE}
SELECT member_id, supabase_uuid, team_id, CAST(score AS INTEGER) AS score, similarity FROM r_fuzzy"""

SCORED_PAIRS_SQL = f"WITH {_MATCH_CTE} SELECT * FROM scored"

BEST_MATCH_SQL = f"WITH {_MATCH_CTE} SELECT * FROM best"

UNMATCHED_MEMBERS_SQL = f"""WITH {_MATCH_CTE}
SELECT member_id, team_id, member_name FROM p WHERE member_id NOT IN (SELECT member_id FROM best)"""

MATCH_SCORE_DISTRIBUTION_SQL = f"""WITH {_MATCH_CTE}
SELECT CAST(coalesce(best.score, 0) AS INTEGER) AS score, count(*) AS members
FROM p LEFT JOIN best ON p.member_id = best.member_id GROUP BY 1"""
