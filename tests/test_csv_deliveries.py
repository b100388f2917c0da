"""Company pages delivered as CSV text, against Python's own CSV reader."""

import csv
import datetime as dt
import io
import json
import re
from collections import defaultdict

import duckdb
import pytest

from rosterline import jobs
from rosterline.sources import csvtext
from rosterline.sources.schemas import COMPANY_INFO_RAW

NAMES = COMPANY_INFO_RAW.fieldNames()
HEADER = ",".join(NAMES)
KEY, TEAM = "76551660-FC0E-4e5c-89d4-3573ada5d28c", "a6d0f762-87fe-46d6-a4c9-b38c59e6844d"
UUID = re.compile(r"[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}")


def load(spark, files):
    table = spark.createDataFrame(list(files.items()), "file_name string, content string")
    loaded, rejected = csvtext.company_csv_load(table, dt.datetime(2026, 1, 1))
    return [r.asDict() for r in loaded.collect()], {(r["file_name"], r["record"]): r["reason"] for r in rejected.collect()}


@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_a_broken_record_loses_only_itself(spark, end):
    good = f'{KEY},{TEAM},"",,"[{{""name"": ""A, B""}}]", x@y.example ,,"two\r\nlines, ""quoted"" and \\n",,, 2026-03-01 09:30:00.5-05'.replace(", 2026", ",2026")
    other = KEY.replace("7655", "0000")
    lines = [HEADER, "too,few", good, good + ",more", f",{TEAM},,,,,,,,,2026-03-01 09:30:00+00", good.replace(",2026", ",soon"),
             good.replace(TEAM, "team 5"), good.replace('[{""', '[{'), "", good.replace(KEY, other), f'{KEY},{TEAM},"cut off']
    loaded, rejected = load(spark, {"a.csv": end.join(lines)})
    assert {r["research_uuid"] for r in loaded} == {KEY.lower(), other.lower()}
    row = next(r for r in loaded if r["research_uuid"] == KEY.lower())
    assert row["website"] == "" and row["team_page_url"] is None and row["research_email"] == " x@y.example "
    assert row["team_members"] == '[{"name": "A, B"}]' and row["analysis"] == 'two\r\nlines, "quoted" and \\n'
    assert row["ingested_at"].astimezone(dt.timezone.utc) == dt.datetime(2026, 3, 1, 14, 30, 0, 500000, dt.timezone.utc)
    assert list(rejected.values()) == ["fields:2", "fields:12", "missing:research_uuid", "timestamp:ingested_at", "uuid:team_id",
                                       "json:team_members", "open quote"]


def test_long_fields_and_empty_files(spark):
    long = "word, \n" * 300_000
    loaded, rejected = load(spark, {"a": f'{HEADER}\n{KEY},,,,,,,"{long}",,,2026-03-01 09:30:00Z', "b": HEADER, "c": ""})
    assert loaded[0]["analysis"] == long and not rejected


def expected(folder):
    """The newest row of each company, and the number of records that can't be loaded."""
    rows, broken = defaultdict(list), 0
    for content, in duckdb.sql(f"SELECT content FROM '{folder}/company_csv_files.parquet'").fetchall():
        whole = content.count('"') % 2 == 0
        records = list(csv.reader(io.StringIO(content, newline=""), quoting=csv.QUOTE_NOTNULL))[1:]
        for number, record in enumerate(records, 1):
            try:
                assert len(record) == 11 and (whole or number < len(records))
                uuids = [record[i] for i in (0, 1, 8)]
                assert record[0] and all(u is None or UUID.fullmatch(u) for u in uuids)
                if record[4] is not None:
                    json.loads(record[4])
                when = dt.datetime.fromisoformat(record[10]).astimezone(dt.timezone.utc)
            except (AssertionError, ValueError, TypeError):
                broken += 1
                continue
            row = [u and u.lower() if i in (0, 1, 8) else u for i, u in enumerate(record[:10])]
            rows[row[0]].append((when, row[4] is not None, row[4] or "", row))
    return {key: (*max(found, key=lambda r: r[:3])[3], max(found, key=lambda r: r[:3])[0]) for key, found in rows.items()}, broken


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01", "odd"])
def test_whole_deliveries(spark, data_dir, size):
    want, broken = expected(f"{data_dir}/{size}")
    got = jobs.company_csv_load(spark, f"{data_dir}/{size}")
    assert got.columns == NAMES
    assert {r[0]: (*r[:10], r[10].astimezone(dt.timezone.utc)) for r in got.collect()} == want
    table = spark.read.parquet(f"{data_dir}/{size}/company_csv_files.parquet")
    assert csvtext.company_csv_load(table, jobs.RUN_TS)[1].count() == broken > 0
