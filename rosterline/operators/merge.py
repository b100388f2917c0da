"""Stage two, merging: build candidate golden records and upsert them.

A pending member's record takes the best agent's name (or its own when unmatched or
when the agent has none), the member's designation, and the union of both sides'
contacts. One record per exact (full_name, team) survives a run and is upserted into the
golden table; the losers stay pending for a later run. ``drain_records`` instead folds
all records of a key at once, which equals repeating the run until nothing is pending.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rosterline.functions import keys, text
from rosterline.operators.matching import _MATCH_CTE, REVIEW_CUTOFF, SCORE_NONE, best_match

GOLDEN_KEY = ["full_name", "source_team_id"]
RECORD_COLUMNS = ["member_id", "full_name", "designation", "source_team_id", "emails", "phone_numbers",
                  "confidence_score", "needs_review"]
GOLDEN_COLUMNS = ["agent_id", "full_name", "designation", "emails", "phone_numbers", "source_team_id",
                  "confidence_score", "needs_review", "source_metadata", "created_at", "last_updated"]
EMPTY_METADATA = "{}"


def needs_review(score) -> F.Column:
    """Scores of 60 or less wait for a manual review."""
    return F.col(score) <= F.lit(REVIEW_CUTOFF) if isinstance(score, str) else score <= F.lit(REVIEW_CUTOFF)


def combine_records(pending: DataFrame, agents: DataFrame, best: DataFrame) -> DataFrame:
    """One candidate golden record per pending member.

    A single left join to the best match with its agent covers both matched and
    unmatched members: with no agent, the name falls back to the member's, the contact
    union reduces to the member's own cleaned items, and the score is 0.
    Columns: RECORD_COLUMNS, research_uuid, source_position and supabase_uuid (the best
    agent, NULL when unmatched).
    """
    agent_side = agents.select("supabase_uuid", F.col("full_name").alias("agent_name"),
                               F.col("emails").alias("agent_emails"), F.col("phones").alias("agent_phones"))
    found = best.select("member_id", "supabase_uuid", "score").join(agent_side, "supabase_uuid", "left")
    joined = pending.join(found, "member_id", "left")
    score = F.coalesce(F.col("score"), F.lit(SCORE_NONE)).cast("int")
    return joined.select(
        "member_id",
        F.coalesce("agent_name", "member_name").alias("full_name"),
        F.col("member_designation").alias("designation"),
        F.col("team_id").alias("source_team_id"),
        text.array_merge_unique("email_normalized", "agent_emails").alias("emails"),
        text.array_merge_unique("phone_normalized", "agent_phones").alias("phone_numbers"),
        score.alias("confidence_score"),
        needs_review(score).alias("needs_review"),
        "research_uuid", "source_position", "supabase_uuid",
    )


def survivorship_records(combined: DataFrame) -> DataFrame:
    """Records of matched members."""
    return combined.filter(F.col("supabase_uuid").isNotNull()).select(*RECORD_COLUMNS)


def new_records(combined: DataFrame) -> DataFrame:
    """Records of unmatched members, built from the member alone with score 0."""
    return combined.filter(F.col("supabase_uuid").isNull()).select(*RECORD_COLUMNS)


RUN_ORDER = ["research_uuid", "source_position", "member_id"]


def final_dedup(combined: DataFrame) -> DataFrame:
    """One record per exact (full_name, team): highest score, then lowest research_uuid,
    source_position and member id. An aggregation with a partial step, so a key shared
    by many members is reduced map-side."""
    rest = [c for c in combined.columns if c not in GOLDEN_KEY + RUN_ORDER + ["confidence_score"]]
    winner = F.min(F.struct((-F.col("confidence_score")).alias("neg"), *RUN_ORDER, "confidence_score", *rest))
    out = combined.groupBy(*GOLDEN_KEY).agg(winner.alias("w"))
    return out.select(*[F.col(f"w.{c}").alias(c) if c not in GOLDEN_KEY else F.col(c) for c in combined.columns])


def with_run_number(combined: DataFrame) -> DataFrame:
    """Add the merge run that settles each record when runs are repeated: its place among
    the records of its key, in the order in which ``final_dedup`` picks them. ``more_wait`` tells
    whether the next run settles another record of the key."""
    place = Window.partitionBy(*GOLDEN_KEY).orderBy(F.desc("confidence_score"), *RUN_ORDER)
    return combined.withColumns({"run_number": F.row_number().over(place),
                                 "more_wait": F.lead(F.lit(True), 1, False).over(place)})


def drain_records(combined: DataFrame) -> DataFrame:
    """One record per key folding all of its members: the highest score, the designation
    of the top record, and the distinct union of all contacts.

    Contacts are exploded and de-duplicated before they are gathered, so a key's list
    holds each item once however many members bring it.
    """
    top = combined.groupBy(*GOLDEN_KEY).agg(
        F.min(F.struct((-F.col("confidence_score")).alias("neg"), *RUN_ORDER, "designation")).alias("t"),
        F.max("confidence_score").alias("confidence_score"),
        F.count(F.lit(1)).alias("members"))

    def items(column):
        return (combined.select(*GOLDEN_KEY, F.explode(column).alias("item"))
                .groupBy(*GOLDEN_KEY).agg(F.array_sort(F.collect_set("item")).alias(column)))

    return (top.join(items("emails"), GOLDEN_KEY, "left").join(items("phone_numbers"), GOLDEN_KEY, "left")
            .select(*GOLDEN_KEY, F.col("t.designation").alias("designation"),
                    F.coalesce("emails", text.empty_strings()).alias("emails"),
                    F.coalesce("phone_numbers", text.empty_strings()).alias("phone_numbers"),
                    "confidence_score", "members"))


def update_golden(golden: DataFrame, batch: DataFrame, run_ts: dt.datetime, *carried: str) -> DataFrame:
    """The golden rows after bringing in the records of ``batch`` that have their key, without inserts.
    Columns named in ``carried`` are added from the batch."""
    ts = F.lit(run_ts).cast("timestamp")
    b = batch.select(F.col("full_name").alias("b_name"), F.col("source_team_id").alias("b_team"),
                     F.col("emails").alias("b_emails"), F.col("phone_numbers").alias("b_phones"),
                     F.col("confidence_score").alias("b_score"), *carried)
    g = golden.select(*GOLDEN_COLUMNS)
    touched = g.join(b, (g["full_name"] == b["b_name"]) & (g["source_team_id"] == b["b_team"]), "left")
    hit = F.col("b_name").isNotNull()
    score = F.when(hit, F.greatest("confidence_score", "b_score")).otherwise(F.col("confidence_score"))
    return touched.select(
        "agent_id", "full_name", "designation",
        F.when(hit, text.array_merge_unique("emails", "b_emails")).otherwise(F.col("emails")).alias("emails"),
        F.when(hit, text.array_merge_unique("phone_numbers", "b_phones")).otherwise(F.col("phone_numbers"))
        .alias("phone_numbers"),
        "source_team_id", score.cast("int").alias("confidence_score"),
        F.when(hit, needs_review(score)).otherwise(F.col("needs_review")).alias("needs_review"),
        "source_metadata", "created_at",
        F.when(hit, ts).otherwise(F.col("last_updated")).alias("last_updated"), *carried)


def upsert_golden(golden: DataFrame, batch: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """The golden table after upserting one record per key of ``batch``.

    An existing key gains the union of contacts, the greater score, a review flag
    recomputed from that score (a hand-cleared flag is raised again) and
    ``last_updated = run_ts``; its designation, metadata, created_at and id stay, even
    a NULL designation. A new key is inserted with a key-derived id. Rows the batch does
    not touch are unchanged and no row is removed.

    Written as a left join of the golden table with the batch plus an anti join for the
    inserts: when the batch is small, adaptive execution broadcasts it and the golden
    rows are updated where they are read, with no shuffle of the golden table.
    """
    updated = update_golden(golden, batch, run_ts)
    ts, g = F.lit(run_ts).cast("timestamp"), golden.select(*GOLDEN_COLUMNS)
    metadata = F.col("source_metadata") if "source_metadata" in batch.columns else F.lit(EMPTY_METADATA)
    inserted = (batch.join(g.select(*GOLDEN_KEY), GOLDEN_KEY, "left_anti")
                .select(keys.golden_key(F.col("source_team_id"), F.col("full_name")).alias("agent_id"),
                        "full_name", "designation", text.clean_items("emails").alias("emails"),
                        text.clean_items("phone_numbers").alias("phone_numbers"), "source_team_id",
                        F.col("confidence_score").cast("int").alias("confidence_score"),
                        needs_review("confidence_score").alias("needs_review"),
                        metadata.alias("source_metadata"), ts.alias("created_at"), ts.alias("last_updated")))
    return updated.unionByName(inserted)


def review_rematch(golden: DataFrame, agents: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """The golden table after matching records that await review against the master list again.

    A record whose best agent scores above the review limit gains that agent's contacts and the
    greater score, and is cleared. All other rows stay as they are.
    """
    waiting = golden.filter(F.col("needs_review") & F.col("source_team_id").isNotNull()).select(
        F.col("agent_id").alias("member_id"), F.lower("source_team_id").alias("team_id"),
        F.col("full_name").alias("member_name"), F.col("emails").alias("email_normalized"),
        F.col("phone_numbers").alias("phone_normalized"))
    contacts = agents.select("supabase_uuid", F.col("emails").alias("a_emails"), F.col("phones").alias("a_phones"))
    confirmed = (best_match(waiting, agents).filter(F.col("score") > REVIEW_CUTOFF)
                 .join(contacts.dropDuplicates(["supabase_uuid"]), "supabase_uuid")
                 .select(F.col("member_id").alias("agent_id"), "score", "a_emails", "a_phones"))
    hit = F.col("score").isNotNull() & F.col("needs_review") & F.col("source_team_id").isNotNull()
    changed = {
        "emails": text.array_merge_unique("emails", "a_emails"),
        "phone_numbers": text.array_merge_unique("phone_numbers", "a_phones"),
        "confidence_score": F.greatest("confidence_score", "score").cast("int"),
        "needs_review": F.lit(False),
        "last_updated": F.lit(run_ts).cast("timestamp"),
    }
    return golden.join(confirmed, "agent_id", "left").select(
        *[F.when(hit, changed[c]).otherwise(F.col(c)).alias(c) if c in changed else F.col(c) for c in GOLDEN_COLUMNS])


def mark_processed(staged: DataFrame, winners: DataFrame) -> DataFrame:
    """Staging rows with ``processed = true`` for the winning members; every other row,
    NULL flags included, keeps its flag. Winners are usually few, so adaptive execution
    broadcasts them and the staging table is rewritten without a shuffle."""
    hits = winners.select(F.col("member_id").alias("id")).distinct().withColumn("_hit", F.lit(True))
    return (staged.join(hits, "id", "left")
            .withColumn("processed", F.when(F.col("_hit"), F.lit(True)).otherwise(F.col("processed")))
            .select(*staged.columns))


def winning_members(staged: DataFrame, winners: DataFrame) -> DataFrame:
    """Staging rows whose id is among a run's winning members."""
    return staged.join(winners.select(F.col("member_id").alias("id")), "id", "left_semi")


def golden_lineage(combined: DataFrame) -> DataFrame:
    """Per golden key: the members whose records have it, their best agents, and both as
    a JSON metadata object."""
    out = combined.groupBy(*GOLDEN_KEY).agg(
        F.array_sort(F.collect_set("member_id")).alias("member_ids"),
        F.array_sort(F.collect_set("supabase_uuid")).alias("agent_ids"))
    return out.withColumn("source_metadata", F.to_json(F.struct("member_ids", "agent_ids")))


def golden_changes(before: DataFrame, after: DataFrame, batch: DataFrame) -> DataFrame:
    """Golden rows one run inserted or updated, with what each gained."""
    keys_ = batch.select(*GOLDEN_KEY).distinct()
    old = before.select(*GOLDEN_KEY, F.col("confidence_score").alias("old_score"),
                        F.col("emails").alias("old_emails"), F.col("phone_numbers").alias("old_phones"),
                        F.col("needs_review").alias("review_before"), F.lit(True).alias("_existed"))
    new = after.join(keys_, GOLDEN_KEY, "left_semi").select(
        *GOLDEN_KEY, F.col("confidence_score").alias("new_score"), "emails", "phone_numbers",
        F.col("needs_review").alias("review_after"))
    j = new.join(old, GOLDEN_KEY, "left")
    empty = text.empty_strings()
    return j.select(
        *GOLDEN_KEY,
        F.when(F.col("_existed"), "updated").otherwise("inserted").alias("change"),
        "old_score", "new_score",
        F.array_sort(F.array_except("emails", F.coalesce("old_emails", empty))).alias("added_emails"),
        F.array_sort(F.array_except("phone_numbers", F.coalesce("old_phones", empty))).alias("added_phones"),
        "review_before", "review_after")


# ---- reference SQL (DuckDB), for checking the queries above with another engine ------

def _merge_unique_sql(a: str, b: str) -> str:
    return (f"list_sort(list_distinct(list_filter(list_concat(coalesce({a}, CAST([] AS VARCHAR[])), "
            f"coalesce({b}, CAST([] AS VARCHAR[]))), lambda x: x IS NOT NULL AND trim(x, ' ') <> '')))")


_RECORDS_CTE = f"""{_MATCH_CTE},
combined AS (
  SELECT p.member_id, coalesce(a.full_name, p.member_name) AS full_name, p.member_designation AS designation,
         p.team_id AS source_team_id, {_merge_unique_sql('p.email_normalized', 'a.emails')} AS emails,
         {_merge_unique_sql('p.phone_normalized', 'a.phones')} AS phone_numbers,
         CAST(coalesce(best.score, 0) AS INTEGER) AS confidence_score, coalesce(best.score, 0) <= 60 AS needs_review,
         p.research_uuid, p.source_position, best.supabase_uuid
  FROM p LEFT JOIN best ON p.member_id = best.member_id LEFT JOIN a ON a.supabase_uuid = best.supabase_uuid
),
dedup AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY full_name, source_team_id
                                 ORDER BY confidence_score DESC, research_uuid, source_position, member_id) AS rn
    FROM combined) d WHERE rn = 1
)"""

_RECORD_COLS = ("member_id, full_name, designation, source_team_id, emails, phone_numbers, confidence_score, "
                "needs_review")

SURVIVORSHIP_RECORDS_SQL = f"WITH {_RECORDS_CTE} SELECT {_RECORD_COLS} FROM combined WHERE supabase_uuid IS NOT NULL"

NEW_RECORDS_SQL = f"WITH {_RECORDS_CTE} SELECT {_RECORD_COLS} FROM combined WHERE supabase_uuid IS NULL"

COMBINE_RECORDS_SQL = f"WITH {_RECORDS_CTE} SELECT {_RECORD_COLS}, research_uuid, source_position FROM combined"

FINAL_DEDUP_SQL = f"WITH {_RECORDS_CTE} SELECT {_RECORD_COLS}, research_uuid, source_position FROM dedup"

PROCESSED_COUNT_SQL = f"WITH {_RECORDS_CTE} SELECT CAST(count(*) AS INTEGER) AS total_processed FROM dedup"

# Run time the ready-made jobs pass (see ``rosterline.jobs.RUN_TS``).
_RUN_TS_SQL = "TIMESTAMPTZ '2026-11-01 00:00:00+00'"


def _uuid_sql(hex32: str) -> str:
    return (f"(substr({hex32}, 1, 8) || '-' || substr({hex32}, 9, 4) || '-' || substr({hex32}, 13, 4) || '-' || "
            f"substr({hex32}, 17, 4) || '-' || substr({hex32}, 21, 12))")


def _upsert_sql(batch: str) -> str:
    hit = "d.full_name IS NOT NULL"
    score = f"CASE WHEN {hit} THEN greatest(g.confidence_score, d.confidence_score) ELSE g.confidence_score END"
    return f"""updated AS (
  SELECT g.agent_id, g.full_name, g.designation,
         CASE WHEN {hit} THEN {_merge_unique_sql('g.emails', 'd.emails')} ELSE g.emails END AS emails,
         CASE WHEN {hit} THEN {_merge_unique_sql('g.phone_numbers', 'd.phone_numbers')} ELSE g.phone_numbers END
           AS phone_numbers,
         g.source_team_id, CAST({score} AS INTEGER) AS confidence_score,
         CASE WHEN {hit} THEN ({score}) <= 60 ELSE g.needs_review END AS needs_review,
         g.source_metadata, g.created_at,
         CASE WHEN {hit} THEN {_RUN_TS_SQL} ELSE g.last_updated END AS last_updated
  FROM new_unified_agents g LEFT JOIN {batch} d
    ON g.full_name = d.full_name AND g.source_team_id = d.source_team_id
),
inserted AS (
  SELECT {_uuid_sql("md5(d.source_team_id || ':' || d.full_name)")} AS agent_id, d.full_name, d.designation,
         d.emails, d.phone_numbers, d.source_team_id, CAST(d.confidence_score AS INTEGER) AS confidence_score,
         d.confidence_score <= 60 AS needs_review, '{{}}' AS source_metadata,
         {_RUN_TS_SQL} AS created_at, {_RUN_TS_SQL} AS last_updated
  FROM {batch} d
  WHERE NOT EXISTS (SELECT 1 FROM new_unified_agents g
                    WHERE g.full_name = d.full_name AND g.source_team_id = d.source_team_id)
),
upserted AS (SELECT * FROM updated UNION ALL SELECT * FROM inserted)"""


_DRAIN_CTE = f"""{_RECORDS_CTE},
top AS (
  SELECT full_name, source_team_id, designation, confidence_score FROM (
    SELECT *, row_number() OVER (PARTITION BY full_name, source_team_id
                                 ORDER BY confidence_score DESC, research_uuid, source_position, member_id) AS rn
    FROM combined) t WHERE rn = 1
),
folded AS (
  SELECT top.full_name, top.source_team_id, top.designation, top.confidence_score, c.emails, c.phone_numbers
  FROM top JOIN (
    SELECT full_name, source_team_id, list_sort(list_distinct(flatten(list(emails)))) AS emails,
           list_sort(list_distinct(flatten(list(phone_numbers)))) AS phone_numbers
    FROM combined GROUP BY full_name, source_team_id) c
  ON top.full_name = c.full_name AND top.source_team_id = c.source_team_id
),
{_upsert_sql('folded')}"""

MERGE_BATCH_SQL = f"WITH {_RECORDS_CTE}, {_upsert_sql('dedup')} SELECT * FROM upserted"

MERGE_DRAIN_SQL = f"WITH {_DRAIN_CTE} SELECT * FROM upserted"

MARK_PROCESSED_SQL = f"""WITH {_RECORDS_CTE}
SELECT id, record_hash, CASE WHEN id IN (SELECT member_id FROM dedup) THEN true ELSE processed END AS processed
FROM unified_company_member"""

GOLDEN_CHANGES_SQL = f"""WITH {_RECORDS_CTE}, {_upsert_sql('dedup')}
SELECT n.full_name, n.source_team_id, CASE WHEN o.agent_id IS NULL THEN 'inserted' ELSE 'updated' END AS change,
       o.confidence_score AS old_score, n.confidence_score AS new_score,
       list_sort(list_distinct(list_filter(n.emails, lambda x: NOT list_contains(coalesce(o.emails, CAST([] AS VARCHAR[])), x))))
         AS added_emails,
       list_sort(list_distinct(list_filter(n.phone_numbers,
         lambda x: NOT list_contains(coalesce(o.phone_numbers, CAST([] AS VARCHAR[])), x)))) AS added_phones,
       o.needs_review AS review_before, n.needs_review AS review_after
FROM upserted n JOIN dedup d ON n.full_name = d.full_name AND n.source_team_id = d.source_team_id
LEFT JOIN new_unified_agents o ON o.full_name = n.full_name AND o.source_team_id = n.source_team_id"""

GOLDEN_LINEAGE_SQL = f"""WITH {_RECORDS_CTE},
lin AS (
  SELECT full_name, source_team_id, list_sort(list_distinct(list(member_id))) AS member_ids,
         list_sort(list_distinct(list(supabase_uuid))) AS agent_ids
  FROM combined GROUP BY full_name, source_team_id)
SELECT full_name, source_team_id, member_ids, agent_ids,
       CAST(json_object('member_ids', member_ids, 'agent_ids', agent_ids) AS VARCHAR) AS source_metadata
FROM lin"""
