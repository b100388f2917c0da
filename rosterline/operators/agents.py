"""Reports on the master agent list: contacts shared by several agents of a team and
agent pairs that likely describe one person."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rosterline.functions import text, trigram
from rosterline.operators import staging
from rosterline.operators.matching import _MATCH_CTE, REVIEW_CUTOFF
from rosterline.operators.graph import connected_components
from rosterline.operators.similarity import similarity_join


def _contact_items(agents: DataFrame) -> DataFrame:
    def items(column, kind):
        return (agents.select("team_id", "supabase_uuid", F.lit(kind).alias("kind"),
                              F.explode(F.array_distinct(column)).alias("item"))
                .filter(F.col("item").isNotNull() & (F.trim("item") != "")))
    return items("emails", "email").unionByName(items("phones", "phone"))


def shared_agent_contacts(agents: DataFrame) -> DataFrame:
    """(team, kind, item) held by two or more distinct eligible agents."""
    return (_contact_items(agents).groupBy("team_id", "kind", "item")
            .agg(F.countDistinct("supabase_uuid").alias("agents"),
                 F.array_sort(F.collect_set("supabase_uuid")).alias("agent_ids"))
            .filter(F.col("agents") >= 2))


def same_people(agents: DataFrame) -> DataFrame:
    """``supabase_uuid`` and ``person``, the lowest key of the agents that describe the same person.

    Agents of a team are linked when they share a contact item and their names pass the fuzzy test.
    Names are compared once per distinct trigram set, and holders of one item and set are linked
    through that pair, so neither a shared office address nor a frequent name makes pairs of agents.
    """
    named = (agents.select("team_id", "supabase_uuid", trigram.trigrams(F.col("full_name")).alias("tg"))
             .filter(F.size("tg") > 0).withColumn("name", F.array_join("tg", "|")))
    holders = (_contact_items(agents).join(named.select("team_id", "supabase_uuid", "name"), ["team_id", "supabase_uuid"])
               .groupBy("team_id", "kind", "item", "name", "supabase_uuid").agg(F.lit(1).alias("one")).drop("one"))
    key = F.to_json(F.struct("team_id", "kind", "item", "name"))
    alike = similarity_join(named.select("team_id", "name", "tg").distinct(), None, ["team_id"],
                            trigram.FUZZY_THRESHOLD, "name").select("team_id", F.col("lid").alias("name"), F.col("rid").alias("other"))
    first = holders.groupBy("team_id", "kind", "item", "name").agg(F.min("supabase_uuid").alias("node"))
    across = (first.join(alike, ["team_id", "name"]).drop("name").withColumnRenamed("other", "name")
              .join(first.drop("node"), ["team_id", "kind", "item", "name"]).select("node", key.alias("item")))
    edges = holders.select(F.col("supabase_uuid").alias("node"), key.alias("item")).unionByName(across)
    found = connected_components(agents.select(F.col("supabase_uuid").alias("node")).distinct(), edges)
    return found.select(F.col("node").alias("supabase_uuid"), F.col("component").alias("person"))


def consolidate(agents: DataFrame, people: DataFrame) -> DataFrame:
    """One row per person of ``same_people``: the agent with the lowest key, with the contacts of all."""
    rows = agents.join(people, "supabase_uuid")
    lowest = F.min(F.struct("supabase_uuid", "team_id", "full_name"))
    merged = rows.groupBy("person").agg(lowest.alias("a"), F.count(F.lit(1)).alias("agents"))
    for column in ("emails", "phones"):
        items = rows.select("person", F.explode(column).alias("item")).groupBy("person").agg(F.collect_set("item").alias(column))
        merged = merged.join(items, "person", "left")
    return merged.select("a.*", text.clean_items("emails").alias("emails"), text.clean_items("phones").alias("phones"), "agents")


def last_listed(raw: DataFrame, agents: DataFrame) -> DataFrame:
    """When each agent was last listed on a page of its own team, and on one of another team.

    A page lists an agent if one of its people shares an email or a phone with the agent. Pages are first
    reduced to the latest time for each contact and team. Of the other teams only a contact's two latest
    can matter, since an agent is in one of them at most. So a contact that many pages and many agents
    share costs two rows for each agent. All sides grow with the tables, and Spark takes lists of contacts for smaller
    than they are, so none is left to be broadcast.
    """
    people = staging.member_fields(staging.flatten_members(raw.filter(F.col("team_id").isNotNull())))
    contacts = F.array(F.struct(F.lit("email").alias("kind"), text.normalize_emails("email_text").alias("items")),
                       F.struct(F.lit("phone").alias("kind"), text.normalize_phones("phone_text").alias("items")))
    seen = (people.select(F.col("team_id").alias("team"), "ingested_at", F.explode(contacts).alias("c"))
            .select("team", "ingested_at", "c.kind", F.explode("c.items").alias("item"))
            .groupBy("kind", "item", "team").agg(F.max("ingested_at").alias("at")).checkpoint())  # pages are parsed once
    latest = Window.partitionBy("kind", "item").orderBy(F.desc("at"), "team")
    others = seen.withColumn("place", F.row_number().over(latest)).filter("place <= 2").drop("place")
    held = _contact_items(agents)
    times = (held.join(seen.withColumnRenamed("team", "team_id").hint("merge"), ["kind", "item", "team_id"])
             .select("supabase_uuid", "team_id", F.col("at").alias("own"), F.lit(None).cast("timestamp").alias("other"), F.lit(None).cast("string").alias("team"))
             .unionByName(held.join(others.hint("merge"), ["kind", "item"]).filter("team != team_id")
                          .select("supabase_uuid", "team_id", F.lit(None).cast("timestamp").alias("own"), F.col("at").alias("other"), "team")))
    newest = F.min(F.when(F.col("team").isNotNull(), F.struct((-F.unix_micros("other")).alias("age"), "other", "team")))
    found = times.groupBy("supabase_uuid", "team_id").agg(F.max("own").alias("own_team_seen"), newest.alias("newest"))
    own, other = F.col("own_team_seen"), F.col("newest.other")
    status = (F.when(own.isNull() & other.isNull(), "unlisted")
              .when(other.isNotNull() & (own.isNull() | (own < other)), "moved").otherwise("listed"))
    return (agents.select("supabase_uuid", "team_id").join(found.hint("merge"), ["supabase_uuid", "team_id"], "left")
            .select("supabase_uuid", "team_id", "own_team_seen", other.alias("other_team_seen"),
                    F.col("newest.team").alias("other_team_id"), status.alias("status")))


def enrich(agents: DataFrame, members: DataFrame, best: DataFrame) -> DataFrame:
    """The master list with the contacts that members bring whose best match is sure, not up for review."""
    agent = ["supabase_uuid", "team_id"]
    sure = best.filter(F.col("score") > REVIEW_CUTOFF).select("member_id", *agent)
    out = agents.join(sure.groupBy(*agent).agg(F.count(F.lit(1)).alias("members")), agent, "left")
    brought = members.select("member_id", "email_normalized", "phone_normalized").join(sure, "member_id")
    for column, source in (("emails", "email_normalized"), ("phones", "phone_normalized")):
        items = brought.select(*agent, F.explode(source).alias("item")).groupBy(*agent).agg(F.collect_set("item").alias(f"found_{column}"))
        out = out.join(items, agent, "left")
    return out.select(
        *agent, "full_name", F.coalesce("members", F.lit(0)).cast("long").alias("members"),
        *[F.array_except(text.clean_items(f"found_{c}"), text.clean_items(c)).alias(f"new_{c}") for c in ("emails", "phones")],
        *[text.array_merge_unique(c, f"found_{c}").alias(c) for c in ("emails", "phones")])


REASONS = {"email": 1, "phone": 2, "name": 3, "fuzzy": 4}


def agent_near_duplicates(agents: DataFrame) -> DataFrame:
    """Same-team agent pairs sharing an email or phone item, an equal name ignoring case,
    or names passing the fuzzy trigram test; one row per unordered pair with the first
    reason that holds."""
    items = _contact_items(agents)
    a, b = items.alias("a"), items.alias("b")
    contact = (a.join(b, ["team_id", "kind", "item"])
               .filter(F.col("a.supabase_uuid") < F.col("b.supabase_uuid"))
               .select("team_id", F.col("a.supabase_uuid").alias("agent_a"),
                       F.col("b.supabase_uuid").alias("agent_b"), "kind"))

    named = agents.filter(F.col("full_name").isNotNull()).select(
        "team_id", "supabase_uuid", F.lower("full_name").alias("lname"))
    x, y = named.alias("x"), named.alias("y")
    same_name = (x.join(y, ["team_id", "lname"]).filter(F.col("x.supabase_uuid") < F.col("y.supabase_uuid"))
                 .select("team_id", F.col("x.supabase_uuid").alias("agent_a"),
                         F.col("y.supabase_uuid").alias("agent_b"), F.lit("name").alias("kind")))

    sets = agents.filter(F.col("full_name").isNotNull()).select(
        "team_id", "supabase_uuid", trigram.trigrams(F.col("full_name")).alias("tg"))
    fuzzy = (similarity_join(sets, None, ["team_id"], trigram.FUZZY_THRESHOLD, "supabase_uuid")
             .select("team_id", F.col("lid").alias("agent_a"), F.col("rid").alias("agent_b"),
                     F.lit("fuzzy").alias("kind")))

    order = F.create_map(*[v for kv in REASONS.items() for v in (F.lit(kv[0]), F.lit(kv[1]))])
    every = contact.unionByName(same_name).unionByName(fuzzy).withColumn("o", order[F.col("kind")])
    first = every.groupBy("team_id", "agent_a", "agent_b").agg(F.min(F.struct("o", "kind")).alias("r"))
    return first.select("team_id", "agent_a", "agent_b", F.col("r.kind").alias("reason"))


# ---- reference SQL (DuckDB), for checking the queries above with another engine ------

_AGENT_CTE = f"""{_MATCH_CTE},
ai AS (SELECT team_id, supabase_uuid, 'email' AS kind, unnest(emails) AS item FROM a
       UNION ALL SELECT team_id, supabase_uuid, 'phone', unnest(phones) FROM a),
aic AS (SELECT DISTINCT * FROM ai WHERE item IS NOT NULL AND trim(item, ' ') <> '')"""

SHARED_AGENT_CONTACTS_SQL = f"""WITH {_AGENT_CTE}
SELECT team_id, kind, item, count(DISTINCT supabase_uuid) AS agents,
       list_sort(list_distinct(list(supabase_uuid))) AS agent_ids
FROM aic GROUP BY team_id, kind, item HAVING count(DISTINCT supabase_uuid) >= 2"""

AGENT_NEAR_DUPLICATES_SQL = f"""WITH {_AGENT_CTE},
pairs AS (
  SELECT x.team_id, x.supabase_uuid AS agent_a, y.supabase_uuid AS agent_b,
         CASE x.kind WHEN 'email' THEN 1 ELSE 2 END AS o
  FROM aic x JOIN aic y ON x.team_id = y.team_id AND x.kind = y.kind AND x.item = y.item
   AND x.supabase_uuid < y.supabase_uuid
  UNION ALL
  SELECT x.team_id, x.supabase_uuid, y.supabase_uuid, 3 FROM a x JOIN a y
    ON x.team_id = y.team_id AND lower(x.full_name) = lower(y.full_name) AND x.supabase_uuid < y.supabase_uuid
  UNION ALL
  SELECT x.team_id, x.supabase_uuid, y.supabase_uuid, 4 FROM ta x JOIN ta y
    ON x.team_id = y.team_id AND x.supabase_uuid < y.supabase_uuid
  WHERE len(list_intersect(x.tg, y.tg)) > 0
    AND 5 * len(list_intersect(x.tg, y.tg)) >= 4 * (len(x.tg) + len(y.tg) - len(list_intersect(x.tg, y.tg)))
)
SELECT team_id, agent_a, agent_b,
       CASE min(o) WHEN 1 THEN 'email' WHEN 2 THEN 'phone' WHEN 3 THEN 'name' ELSE 'fuzzy' END AS reason
FROM pairs GROUP BY team_id, agent_a, agent_b"""
