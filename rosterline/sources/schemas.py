"""Declared schemas of the five pipeline tables.

UUIDs and JSON are kept as text; timestamps are instants (session time zone UTC).
"""

from __future__ import annotations

from pyspark.sql import types as T

S, TS, I, L, B = T.StringType(), T.TimestampType(), T.IntegerType(), T.LongType(), T.BooleanType()
STR_ARRAY = T.ArrayType(T.StringType(), True)


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(name, kind, True) for name, kind in fields])


COMPANY_INFO_RAW = _schema(
    ("research_uuid", S), ("team_id", S), ("website", S), ("team_page_url", S),
    ("team_members", S), ("research_email", S), ("research_phone", S), ("analysis", S),
    ("sample_master_agent_uuid", S), ("master_brokerage_name", S), ("ingested_at", TS),
)

NEW_AGENTS = _schema(
    ("supabase_uuid", S), ("full_name", S), ("first_name", S), ("last_name", S),
    ("email", S), ("email_clean", S), ("phone", S), ("phone_digits", S), ("team_id", S),
    ("social_links", S), ("facebook", S), ("instagram", S), ("social_score", S),
    ("brokerage", S), ("crm", S), ("updated_at", TS),
)

UNIFIED_COMPANY_MEMBER = _schema(
    ("id", S), ("research_uuid", S), ("team_id", S), ("website", S), ("domain", S),
    ("member_name", S), ("email_normalized", STR_ARRAY), ("phone_normalized", STR_ARRAY),
    ("member_designation", S), ("record_hash", S), ("source_position", I),
    ("created_at", TS), ("processed", B),
)

NEW_UNIFIED_AGENTS = _schema(
    ("agent_id", S), ("full_name", S), ("designation", S), ("emails", STR_ARRAY),
    ("phone_numbers", STR_ARRAY), ("source_team_id", S), ("confidence_score", I),
    ("needs_review", B), ("source_metadata", S), ("created_at", TS), ("last_updated", TS),
)

UNIFIED_MERGE_LOGS = _schema(
    ("id", L), ("started_at", TS), ("finished_at", TS), ("total_processed", I),
    ("status", S), ("error_message", S),
)

SCHEMAS: dict[str, T.StructType] = {
    "company_info_raw": COMPANY_INFO_RAW,
    "new_agents": NEW_AGENTS,
    "unified_company_member": UNIFIED_COMPANY_MEMBER,
    "new_unified_agents": NEW_UNIFIED_AGENTS,
    "unified_merge_logs": UNIFIED_MERGE_LOGS,
}

# Columns that hold UUID text, per table.
UUID_COLUMNS = {
    "company_info_raw": ["research_uuid", "team_id", "sample_master_agent_uuid"],
    "new_agents": ["supabase_uuid", "team_id"],
    "unified_company_member": ["id", "research_uuid", "team_id"],
    "new_unified_agents": ["agent_id", "source_team_id"],
    "unified_merge_logs": [],
}

# Columns that hold JSON text, per table.
JSON_COLUMNS = {
    "company_info_raw": ["team_members"],
    "new_agents": ["email", "email_clean", "phone", "phone_digits", "social_links", "crm"],
    "unified_company_member": [],
    "new_unified_agents": ["source_metadata"],
    "unified_merge_logs": [],
}

# Columns declared NOT NULL, per table.
NOT_NULL_COLUMNS = {
    "company_info_raw": ["research_uuid", "ingested_at"],
    "new_agents": [],
    "unified_company_member": [],
    "new_unified_agents": ["full_name", "emails", "phone_numbers", "confidence_score",
                           "needs_review", "source_metadata", "created_at", "last_updated"],
    "unified_merge_logs": ["started_at", "status"],
}

# Declared primary and unique keys, per table.
UNIQUE_KEYS = {
    "company_info_raw": [["research_uuid"]],
    "new_agents": [["supabase_uuid"]],
    "unified_company_member": [["id"], ["record_hash"]],
    "new_unified_agents": [["agent_id"], ["full_name", "source_team_id"]],
    "unified_merge_logs": [["id"]],
}

# Values a merge run may log as its status.
RUN_STATUSES = ["running", "completed", "failed"]
