"""Small hand-built tables covering every score, both de-duplications, a second run and
malformed input. All people, companies and contacts are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json
import os

import pyarrow as pa
import pyarrow.parquet as pq

from rosterline.sources.schemas import SCHEMAS


def uid(prefix: str, n: int) -> str:
    """A UUID-shaped key; keys with one prefix sort in the order of ``n``."""
    return f"{prefix}0000000-0000-4000-8000-{n:012d}"


def R(n: int) -> str:
    return uid("a", n)


def TEAM(n: int) -> str:
    return uid("b", n)


def G(n: int) -> str:
    return uid("c", n)

T0 = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
RUN1 = dt.datetime(2026, 2, 1, tzinfo=dt.timezone.utc)
RUN2 = dt.datetime(2026, 2, 2, tzinfo=dt.timezone.utc)
RUN3 = dt.datetime(2026, 2, 3, tzinfo=dt.timezone.utc)

R1_MEMBERS = [
    {"name": " Bob Stone ", "email": "BOB@acme.example; bob@acme.example / bs@acme.example",
     "phone": "(555) 010-0001 ext. 12", "designation": " Broker "},
    {"name": "Liz Park", "phone": "555.010.0002, Fax: 555-010-0009", "designation": ""},
    {"name": "OMAR HADDAD"},
    {"name": "Maria Garcia Jr"},
    {"name": "Jon Smith", "email": "N/A"},
    {"name": "   ", "email": "ghost@acme.example"},
    "just a string",
    {"name": "Robert Stone", "email": "rs@home.example", "designation": "Owner"},
    {"name": "Pat Lee"},
    {"name": "Pat Lee", "designation": "Agent"},
]
R2_MEMBERS = [
    {"name": "Pat Lee"},
    {"name": "Bobby S", "email": "bob@acme.example"},
    {"name": "Kim Cho", "phone": 5550100003},
    {"name": "Lee Ray", "email": "office@beta.example"},
]


def company_rows() -> list[dict]:
    def row(n, team, members, minutes=0, **extra):
        base = {"research_uuid": R(n), "team_id": team, "website": f"https://r{n}.example/team",
                "team_page_url": None, "team_members": members, "research_email": None, "research_phone": None,
                "analysis": None, "sample_master_agent_uuid": None, "master_brokerage_name": None,
                "ingested_at": T0 + dt.timedelta(minutes=minutes)}
        base.update(extra)
        return base

    return [
        row(1, TEAM(1), json.dumps(R1_MEMBERS), 1, research_email="Info@acme.example; bob@acme.example",
            research_phone="555-010-0002 x7"),
        row(2, TEAM(2), json.dumps(R2_MEMBERS), 2),
        row(3, None, json.dumps([{"name": "No Team"}]), 3),
        row(4, TEAM(1), json.dumps({"name": "Obj"}), 4),
        row(5, TEAM(1), None, 5),
        row(6, TEAM(1), "[]", 6),
    ]


def odd_company_rows() -> list[dict]:
    """Malformed and awkward member lists (all made up)."""
    rows = company_rows()
    extra = [
        (7, TEAM(3).upper(), '[{"name": "Dup Key", "name": "Kept Last"}, null, 5, [1, 2], true]'),
        (8, TEAM(3), '[{"name": "Trunc'),
        (9, TEAM(3), ""),
        (10, TEAM(3), "null"),
        (11, TEAM(3), '"just text"'),
        (12, TEAM(3), '[{"name": "\\tTab Name", "email": "A@x.example,,b@x.example;"}, {"name": "\\u00a0"}]'),
        (13, TEAM(3), '[{"name": "José Núñez", "phone": "+1 (555) 010-0042\\nx99"}]'),
    ]
    for n, team, members in extra:
        rows.append({**rows[0], "research_uuid": R(n), "team_id": team, "team_members": members,
                     "research_email": None, "research_phone": None,
                     "ingested_at": T0 + dt.timedelta(minutes=10 + n)})
    rows.append(dict(rows[1]))  # a row delivered twice
    return rows


def agent_rows() -> list[dict]:
    def agent(n, team, name, emails, phones):
        return {"supabase_uuid": G(n), "full_name": name, "first_name": None, "last_name": None,
                "email": json.dumps(emails), "email_clean": json.dumps(emails), "phone": json.dumps(phones),
                "phone_digits": json.dumps(phones), "team_id": team, "social_links": "{}", "facebook": None,
                "instagram": None, "social_score": None, "brokerage": None, "crm": "{}", "updated_at": T0}

    return [
        agent(1, TEAM(1), "Robert Stone", ["bob@acme.example"], ["5550100099"]),
        agent(2, TEAM(1), "Elizabeth Park", ["ep@acme.example"], ["5550100002"]),
        agent(3, TEAM(1), "Omar Haddad", [], []),
        agent(4, TEAM(1), "Maria Garcia", [], []),
        agent(5, TEAM(1), "John Smith", [], []),
        agent(6, TEAM(2), None, [], ["5550100003"]),
        agent(7, TEAM(2), "Ana Diaz", ["office@beta.example"], []),
        agent(8, TEAM(2), "Zed Wu", ["office@beta.example"], []),
        agent(9, None, "No Team", [], []),
    ]


def write_table(folder: str, name: str, rows: list[dict]) -> None:
    schema = SCHEMAS[name]
    fields = []
    for f in schema.fields:
        t = f.dataType.simpleString()
        kind = {"string": pa.string(), "int": pa.int32(), "bigint": pa.int64(), "boolean": pa.bool_(),
                "timestamp": pa.timestamp("us", tz="UTC"), "array<string>": pa.list_(pa.string())}[t]
        fields.append(pa.field(f.name, kind))
    arrow_schema = pa.schema(fields)
    table = pa.Table.from_pylist([{f.name: r.get(f.name) for f in schema.fields} for r in rows], schema=arrow_schema)
    pq.write_table(table, f"{folder}/{name}.parquet")


def write_scenario(folder: str, odd: bool = False, staged=None, golden=None, logs=None) -> str:
    os.makedirs(folder, exist_ok=True)
    write_table(folder, "company_info_raw", odd_company_rows() if odd else company_rows())
    write_table(folder, "new_agents", agent_rows())
    write_table(folder, "unified_company_member", staged or [])
    write_table(folder, "new_unified_agents", golden or [])
    write_table(folder, "unified_merge_logs", logs or [])
    return folder


def existing_golden() -> list[dict]:
    """Golden rows from earlier runs, including hand-cleared flags and junk items."""
    def g(n, name, team, score, review, emails, phones, designation=None, metadata="{}"):
        return {"agent_id": uid("e", n), "full_name": name, "designation": designation, "emails": emails,
                "phone_numbers": phones, "source_team_id": team, "confidence_score": score, "needs_review": review,
                "source_metadata": metadata, "created_at": T0, "last_updated": T0}

    return [
        g(1, "Robert Stone", TEAM(1), 80, False, ["old@acme.example"], [], None,
          '{"member_ids": ["m1"], "agent_ids": []}'),
        g(2, "Ana Diaz", TEAM(2), 60, False, ["office@beta.example", "a", "n"], ["5550100777"]),
        g(3, "Ana Diaz", TEAM(1).upper(), 0, True, ["office@beta.example"], []),
        g(4, "Solo Person", None, 90, False, ["x@y.example", "x@y.example"], ["B", "A"], "Lead", "not json"),
        g(5, "Kim Cho", TEAM(2), 100, True, [], ["5550100003"]),
    ]


def existing_staged() -> list[dict]:
    def s(n, name, team, processed, emails=(), phones=()):
        return {"id": uid("f", n), "research_uuid": R(90 + n), "team_id": team, "website": None, "domain": None,
                "member_name": name, "email_normalized": list(emails), "phone_normalized": list(phones),
                "member_designation": None, "record_hash": f"{n:032x}", "source_position": 1,
                "created_at": T0, "processed": processed}

    return [
        s(1, "Done Person", TEAM(1), True, ["done@acme.example"]),
        s(2, "Flagless Person", TEAM(1), None),
        s(3, "Teamless Person", None, False),
        s(4, "Omar Haddad", TEAM(1).upper(), False, [], ["5550100123"]),
    ]


def existing_logs() -> list[dict]:
    return [
        {"id": 3, "started_at": T0, "finished_at": T0, "total_processed": 4, "status": "completed", "error_message": None},
        {"id": 7, "started_at": T0, "finished_at": None, "total_processed": None, "status": "running",
         "error_message": None},
        {"id": 8, "started_at": T0, "finished_at": T0, "total_processed": None, "status": "odd", "error_message": "x"},
    ]
