"""Ready-to-run jobs: each takes a session and a folder of ``<table>.parquet`` tables.

Read-only jobs return a lazy DataFrame. Jobs that change tables never write into the
given folder: they copy nothing, read the given tables as the initial state, and write
new snapshots to a fresh folder under ``spark.checkpoint.dir`` (see ``sources.store``);
the DataFrame they return is read back from what they wrote.

Jobs with a run time use ``RUN_TS`` so that repeated runs give identical tables; the
functions in ``plans`` and ``operators`` take any time.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterline.functions import text
from rosterline.operators import agents as agent_reports
from rosterline.operators import companies, graph, lookup, matching, merge, profile, quality, sketch, staging, weights
from rosterline.plans import runs
from rosterline.session import prepare, run_folder, shared_folder
from rosterline.sources import csvtext, files
from rosterline.sources.schemas import SCHEMAS
from rosterline.sources.store import TableStore
from rosterline.sources.tables import read_folder, table_path

# Run time of the jobs below: just after the newest timestamp the tables hold.
RUN_TS = dt.datetime(2026, 11, 1, tzinfo=dt.timezone.utc)


def _t(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_folder(prepare(spark), folder, name)


def open_store(spark: SparkSession, folder: str, label: str) -> TableStore:
    """A store whose initial state is the tables in ``folder`` and whose writes go to a
    new folder under the session's shared folder."""
    prepare(spark)
    return TableStore(spark, run_folder(spark, label), {n: table_path(folder, n) for n in SCHEMAS})


def _pending(spark, folder):
    return matching.pending_members(_t(spark, folder, "unified_company_member"))


def _agents(spark, folder):
    return matching.eligible_agents(_t(spark, folder, "new_agents"))


def _combined(spark, folder):
    pending, agents = _pending(spark, folder), _agents(spark, folder)
    return merge.combine_records(pending, agents, matching.best_match(pending, agents))


# ---- stage one -----------------------------------------------------------------------

def member_array_companies(spark: SparkSession, folder: str) -> DataFrame:
    return staging.member_array_companies(_t(spark, folder, "company_info_raw"))


def flatten_members(spark: SparkSession, folder: str) -> DataFrame:
    return staging.flatten_members_report(_t(spark, folder, "company_info_raw"))


def member_fields(spark: SparkSession, folder: str) -> DataFrame:
    raw = _t(spark, folder, "company_info_raw")
    return staging.member_fields(staging.flatten_members(raw)).select(
        "research_uuid", "ingested_at", "source_position", "member_name", "email_text", "phone_text",
        "member_designation")


def named_members(spark: SparkSession, folder: str) -> DataFrame:
    return member_fields(spark, folder).filter(F.col("member_name").isNotNull()).select(
        "research_uuid", "ingested_at", "source_position", "member_name")


def company_domain(spark: SparkSession, folder: str) -> DataFrame:
    raw = _t(spark, folder, "company_info_raw")
    return raw.select(F.lower("research_uuid").alias("research_uuid"), "ingested_at", "website",
                      text.company_domain(F.col("website")).alias("domain"))


def split_multivalue(spark: SparkSession, folder: str) -> DataFrame:
    raw = _t(spark, folder, "company_info_raw")
    return staging.split_pieces(staging.member_fields(staging.flatten_members(raw)))


def normalize_emails(spark: SparkSession, folder: str) -> DataFrame:
    fields = staging.member_fields(staging.flatten_members(_t(spark, folder, "company_info_raw")))
    return fields.select("research_uuid", "ingested_at", "source_position",
                         text.normalize_emails(F.col("email_text")).alias("email_normalized"))


def normalize_phones(spark: SparkSession, folder: str) -> DataFrame:
    fields = staging.member_fields(staging.flatten_members(_t(spark, folder, "company_info_raw")))
    return fields.select("research_uuid", "ingested_at", "source_position",
                         text.normalize_phones(F.col("phone_text")).alias("phone_normalized"))


def record_fingerprint(spark: SparkSession, folder: str) -> DataFrame:
    return staging.normalized_members(_t(spark, folder, "company_info_raw")).select(
        "research_uuid", "ingested_at", "source_position", "record_hash")


def hash_dedup(spark: SparkSession, folder: str) -> DataFrame:
    people = staging.hash_dedup(staging.normalized_members(_t(spark, folder, "company_info_raw")))
    return people.select("record_hash", "research_uuid", "source_position", "ingested_at", "team_id", "member_name",
                         "email_normalized", "phone_normalized", "member_designation")


def staging_delta(spark: SparkSession, folder: str) -> DataFrame:
    delta = staging.staging_delta(_t(spark, folder, "company_info_raw"),
                                  _t(spark, folder, "unified_company_member"))
    return delta.select("record_hash", "research_uuid", "team_id", "website", "domain", "member_name",
                        "email_normalized", "phone_normalized", "member_designation", "source_position")


def stage_members(spark: SparkSession, folder: str) -> DataFrame:
    """Stage one over the whole company table, written as a new staging snapshot."""
    return runs.stage(spark, open_store(spark, folder, "stage"), RUN_TS)


def malformed_member_json(spark: SparkSession, folder: str) -> DataFrame:
    return staging.malformed_member_json(_t(spark, folder, "company_info_raw"))


def member_element_kinds(spark: SparkSession, folder: str) -> DataFrame:
    return staging.member_element_kinds(_t(spark, folder, "company_info_raw"))


# ---- matching ------------------------------------------------------------------------

def pending_members(spark: SparkSession, folder: str) -> DataFrame:
    return _pending(spark, folder)


def decode_agent_contacts(spark: SparkSession, folder: str) -> DataFrame:
    return matching.decode_agent_contacts(_t(spark, folder, "new_agents"))


def eligible_agents(spark: SparkSession, folder: str) -> DataFrame:
    return _agents(spark, folder)


def team_candidate_counts(spark: SparkSession, folder: str) -> DataFrame:
    return matching.team_candidate_counts(_pending(spark, folder), _agents(spark, folder))


def match_email(spark: SparkSession, folder: str) -> DataFrame:
    return matching.match_email(_pending(spark, folder), _agents(spark, folder))


def match_phone(spark: SparkSession, folder: str) -> DataFrame:
    return matching.match_phone(_pending(spark, folder), _agents(spark, folder))


def match_exact_name(spark: SparkSession, folder: str) -> DataFrame:
    return matching.match_exact_name(_pending(spark, folder), _agents(spark, folder))


def name_trigrams(spark: SparkSession, folder: str) -> DataFrame:
    return matching.name_trigrams(_pending(spark, folder), _agents(spark, folder))


def match_fuzzy_name(spark: SparkSession, folder: str) -> DataFrame:
    return matching.match_fuzzy_name(_pending(spark, folder), _agents(spark, folder))


def scored_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return matching.scored_pairs(_pending(spark, folder), _agents(spark, folder))


def best_match(spark: SparkSession, folder: str) -> DataFrame:
    return matching.best_match(_pending(spark, folder), _agents(spark, folder))


def unmatched_members(spark: SparkSession, folder: str) -> DataFrame:
    pending, agents = _pending(spark, folder), _agents(spark, folder)
    return matching.unmatched_members(pending, matching.best_match(pending, agents))


def match_score_distribution(spark: SparkSession, folder: str) -> DataFrame:
    pending, agents = _pending(spark, folder), _agents(spark, folder)
    return matching.match_score_distribution(pending, matching.best_match(pending, agents))


# ---- merge ---------------------------------------------------------------------------

def survivorship_records(spark: SparkSession, folder: str) -> DataFrame:
    return merge.survivorship_records(_combined(spark, folder))


def new_records(spark: SparkSession, folder: str) -> DataFrame:
    return merge.new_records(_combined(spark, folder))


def combine_records(spark: SparkSession, folder: str) -> DataFrame:
    return _combined(spark, folder).drop("supabase_uuid")


def final_dedup(spark: SparkSession, folder: str) -> DataFrame:
    return merge.final_dedup(_combined(spark, folder)).drop("supabase_uuid")


def processed_count(spark: SparkSession, folder: str) -> DataFrame:
    return merge.final_dedup(_combined(spark, folder)).agg(
        F.count(F.lit(1)).cast("int").alias("total_processed"))


def golden_lineage(spark: SparkSession, folder: str) -> DataFrame:
    return merge.golden_lineage(_combined(spark, folder))


def golden_changes(spark: SparkSession, folder: str) -> DataFrame:
    """What one merge run would insert or update. The run's winners feed both the upsert
    and the comparison, so they are checkpointed once rather than matched twice."""
    shared_folder(spark)
    before = _t(spark, folder, "new_unified_agents")
    winners = merge.final_dedup(_combined(spark, folder)).checkpoint()
    return merge.golden_changes(before, merge.upsert_golden(before, winners, RUN_TS), winners)


def merge_batch(spark: SparkSession, folder: str) -> DataFrame:
    """One merge run; returns the golden table it wrote."""
    return runs.merge_batch(spark, open_store(spark, folder, "merge"), RUN_TS).golden


def mark_processed(spark: SparkSession, folder: str) -> DataFrame:
    """One merge run; returns the staging flags it wrote."""
    staged = runs.merge_batch(spark, open_store(spark, folder, "mark"), RUN_TS).staged
    return staged.select("id", "record_hash", "processed")


def merge_drain(spark: SparkSession, folder: str) -> DataFrame:
    """The golden table after folding every pending member in one pass."""
    return runs.merge_drain(spark, open_store(spark, folder, "drain"), RUN_TS).golden


def merge_run_series(spark: SparkSession, folder: str) -> DataFrame:
    """Merge runs until one processes nothing; members settled per run."""
    counts = runs.merge_until_settled(spark, open_store(spark, folder, "series"), RUN_TS)
    return spark.createDataFrame([(i + 1, c) for i, c in enumerate(counts)],
                                 "run_number int, total_processed bigint")


def full_run(spark: SparkSession, folder: str) -> DataFrame:
    """Stage one, then one merge run; returns the run's log row."""
    return runs.full_run(spark, open_store(spark, folder, "full"), RUN_TS)


# ---- quality -------------------------------------------------------------------------

def _all_tables(spark, folder):
    return {name: _t(spark, folder, name) for name in SCHEMAS}


def constraint_violations(spark: SparkSession, folder: str) -> DataFrame:
    return quality.constraint_violations(_all_tables(spark, folder))


def duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    return quality.duplicate_keys(_all_tables(spark, folder))


def golden_invariants(spark: SparkSession, folder: str) -> DataFrame:
    return quality.golden_invariants(_t(spark, folder, "new_unified_agents"))


def processed_status(spark: SparkSession, folder: str) -> DataFrame:
    return quality.processed_status(_t(spark, folder, "unified_company_member"))


def stuck_members(spark: SparkSession, folder: str) -> DataFrame:
    return quality.stuck_members(_t(spark, folder, "unified_company_member"))


# ---- lookups and reports -------------------------------------------------------------

def unified_count(spark: SparkSession, folder: str) -> DataFrame:
    return lookup.unified_count(_t(spark, folder, "new_unified_agents"))


def unified_preview(spark: SparkSession, folder: str) -> DataFrame:
    return lookup.unified_preview(_t(spark, folder, "new_unified_agents"))


def latest_run(spark: SparkSession, folder: str) -> DataFrame:
    """The newest merge run's log row; an empty log is an error."""
    logs = _t(spark, folder, "unified_merge_logs")
    if logs.isEmpty():
        raise LookupError("the merge log is empty")
    return logs.orderBy(F.desc("started_at"), F.desc("id")).limit(1)


def sample_teams(golden: DataFrame, n: int = 3) -> list[str]:
    """The ``n`` lowest team ids of the golden table, as example roster parameters."""
    rows = (golden.select(F.lower("source_team_id").alias("t")).filter(F.col("t").isNotNull())
            .distinct().orderBy("t").limit(n).collect())
    return [r["t"] for r in rows]


def team_roster(spark: SparkSession, folder: str) -> DataFrame:
    """Roster of the three lowest team ids, given upper-cased to show case is ignored."""
    golden = _t(spark, folder, "new_unified_agents")
    return lookup.team_roster(golden, [t.upper() for t in sample_teams(golden)])


def confidence_band(spark: SparkSession, folder: str) -> DataFrame:
    return lookup.confidence_band(_t(spark, folder, "new_unified_agents"), 60, 80)


def review_queue(spark: SparkSession, folder: str) -> DataFrame:
    return lookup.review_queue(_t(spark, folder, "new_unified_agents"))


def email_owners(spark: SparkSession, folder: str) -> DataFrame:
    return lookup.email_owners(_t(spark, folder, "company_info_raw"), _t(spark, folder, "new_unified_agents"))


def phone_owners(spark: SparkSession, folder: str) -> DataFrame:
    return lookup.phone_owners(_t(spark, folder, "company_info_raw"), _t(spark, folder, "new_unified_agents"))


def metadata_lookup(spark: SparkSession, folder: str) -> DataFrame:
    return lookup.metadata_lookup(_t(spark, folder, "new_unified_agents"), "member_ids", None)


def name_search(spark: SparkSession, folder: str) -> DataFrame:
    return lookup.name_search(_t(spark, folder, "new_agents"), _t(spark, folder, "new_unified_agents"))


def team_summary(spark: SparkSession, folder: str) -> DataFrame:
    return lookup.team_summary(_t(spark, folder, "new_unified_agents"))


def cross_team_contacts(spark: SparkSession, folder: str) -> DataFrame:
    return lookup.cross_team_contacts(_t(spark, folder, "new_unified_agents"))


# ---- profiles ------------------------------------------------------------------------

def ingest_daily_volume(spark: SparkSession, folder: str) -> DataFrame:
    return profile.ingest_daily_volume(_t(spark, folder, "company_info_raw"))


def approx_distinct_emails_by_team(spark: SparkSession, folder: str) -> DataFrame:
    return profile.approx_distinct_emails_by_team(_t(spark, folder, "unified_company_member"))


def members_per_company_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return profile.members_per_company_quantiles(_t(spark, folder, "company_info_raw"))


def approx_top_email_domains(spark: SparkSession, folder: str) -> DataFrame:
    return profile.approx_top_email_domains(_t(spark, folder, "company_info_raw"))


# ---- graphs, agents, models ----------------------------------------------------------

def contact_clusters(spark: SparkSession, folder: str) -> DataFrame:
    shared_folder(spark)
    return graph.contact_clusters(_t(spark, folder, "new_unified_agents"))


def approx_name_neighbors(spark: SparkSession, folder: str) -> DataFrame:
    shared_folder(spark)
    return sketch.approx_name_neighbors(_t(spark, folder, "new_unified_agents"))


def shared_agent_contacts(spark: SparkSession, folder: str) -> DataFrame:
    return agent_reports.shared_agent_contacts(_agents(spark, folder))


def agent_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    return agent_reports.agent_near_duplicates(_agents(spark, folder))


def match_weight_model(spark: SparkSession, folder: str) -> DataFrame:
    return weights.match_weight_model(spark, _pending(spark, folder), _agents(spark, folder))


# ---- loads ---------------------------------------------------------------------------

def company_file_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the delivered company files; writes the bronze table and its quarantine."""
    store = open_store(spark, folder, "company-load")
    loaded, rejected = files.company_file_load(
        files.read_delivered(spark, table_path(folder, "company_info_raw"), "company_info_raw"), RUN_TS)
    store.write("company_info_raw_quarantine", rejected)
    return store.write("company_info_raw", loaded)


def company_csv_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load company pages delivered as CSV text; writes the bronze table and a quarantine of broken records."""
    store = open_store(spark, folder, "company-csv-load")
    loaded, rejected = csvtext.company_csv_load(_t(spark, folder, "company_csv_files"), RUN_TS)
    store.write("company_csv_quarantine", rejected)
    return store.write("company_info_raw", loaded)


def agent_file_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the delivered agent files; writes the agent table and its quarantine."""
    store = open_store(spark, folder, "agent-load")
    loaded, rejected = files.agent_file_load(
        files.read_delivered(spark, table_path(folder, "new_agents"), "new_agents"), RUN_TS)
    store.write("new_agents_quarantine", rejected)
    store.write("new_agents", loaded.drop("emails_list", "phones_list"))
    return store.write("new_agents_decoded", loaded)


def golden_pipeline(spark: SparkSession, folder: str) -> DataFrame:
    """Stage one, then the one-pass drain: the golden table a scheduled run produces."""
    store = open_store(spark, folder, "pipeline")
    runs.stage(spark, store, RUN_TS)
    return runs.merge_drain(spark, store, RUN_TS).golden


def match_weight_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Candidate member-agent pairs ranked per member by their learned match weight."""
    pending, agents = _pending(spark, folder), _agents(spark, folder)
    return weights.ranked_candidates(weights.candidate_pairs(pending, agents),
                                     weights.match_weight_model(spark, pending, agents))


# ---- upkeep of the tables ------------------------------------------------------------

def stage_members_by_team(spark: SparkSession, folder: str) -> DataFrame:
    """Stage people by team, name and contact lists; returns those that were added."""
    store = open_store(spark, folder, "stage-by-team")
    delta = staging.staging_delta_by_team(store.read(runs.RAW), store.read(runs.STAGED))
    runs.append_staged(store, delta, RUN_TS)
    return store.newest(runs.STAGED).select(*staging.TEAM_IDENTITY, "research_uuid", "source_position", "website",
                                            "member_designation", "record_hash")


def review_rematch(spark: SparkSession, folder: str) -> DataFrame:
    """Match records that await review against the master list again; returns the golden table written."""
    store = open_store(spark, folder, "rematch")
    return store.write(runs.GOLDEN, merge.review_rematch(store.read(runs.GOLDEN), _agents(spark, folder), RUN_TS))


def agent_consolidation(spark: SparkSession, folder: str) -> DataFrame:
    """Merge master agents that describe one person; writes the list and who went into which row."""
    store = open_store(spark, folder, "consolidate")
    agents = _agents(spark, folder)
    people = store.write("agent_people", agent_reports.same_people(agents))
    return store.write("consolidated_agents", agent_reports.consolidate(agents, people))


def publish_golden_by_team(spark: SparkSession, folder: str) -> DataFrame:
    """Write the golden table sorted by team, so that a roster is read from few files."""
    store = open_store(spark, folder, "publish")
    golden = store.read(runs.GOLDEN).withColumn("source_team_id", F.lower("source_team_id"))
    by_team = ["source_team_id", "agent_id"]  # a large team spreads over several files
    return store.write(runs.GOLDEN, golden.repartitionByRange(*by_team).sortWithinPartitions(*by_team))


def roster_changes(spark: SparkSession, folder: str) -> DataFrame:
    return companies.roster_changes(_t(spark, folder, "company_info_raw"))


def site_hosts(spark: SparkSession, folder: str) -> DataFrame:
    return companies.site_hosts(_t(spark, folder, "company_info_raw"))


def fill_missing_teams(spark: SparkSession, folder: str) -> DataFrame:
    """Give staged members without a team that of their company; returns the staging table written."""
    store = open_store(spark, folder, "fill-teams")
    return store.write(runs.STAGED, staging.fill_missing_teams(*[store.read(n) for n in (runs.STAGED, runs.RAW, runs.AGENTS)]))


def agent_last_listed(spark: SparkSession, folder: str) -> DataFrame:
    shared_folder(spark)
    return agent_reports.last_listed(_t(spark, folder, "company_info_raw"), _agents(spark, folder))


def _everyone(spark, folder):
    return matching.named_team_members(_t(spark, folder, "unified_company_member"))


def master_enrichment(spark: SparkSession, folder: str) -> DataFrame:
    """Add the contacts of surely matched members to the master list; returns the lists written."""
    members, agents = _everyone(spark, folder), _agents(spark, folder)
    store = open_store(spark, folder, "enrich")
    return store.write("enriched_agents", agent_reports.enrich(agents, members, matching.best_match(members, agents)))


def match_cutoff_report(spark: SparkSession, folder: str) -> DataFrame:
    return matching.match_cutoff_report(_everyone(spark, folder), _agents(spark, folder))
