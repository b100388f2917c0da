"""Loading delivered company and agent files into typed tables.

Rows with malformed keys or JSON are not loaded; they go to a quarantine table with
their reasons. Loads are deterministic, so loading the same files again gives the same
table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterline.functions import jsontext, keys
from rosterline.session import prepare
from rosterline.sources.schemas import SCHEMAS, UUID_COLUMNS

# Values a column takes when the delivered files lack it.
DEFAULTS = {
    "company_info_raw": {"ingested_at": "load_time"},
    "new_agents": {"email": "[]", "email_clean": "[]", "phone": "[]", "phone_digits": "[]",
                   "social_links": "{}", "crm": "{}", "updated_at": "load_time"},
}


# A value no delivered field holds, so only bare empty CSV fields read as NULL.
CSV_NULL_SENTINEL = "\u0001"


def read_delivered(spark: SparkSession, path: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read delivered files of table ``name``. CSV files have a header and may quote
    fields across lines; a bare empty field is NULL and a quoted empty field is empty
    text (the sentinel null value keeps the two apart). Parquet and JSON files are read
    by column name."""
    prepare(spark)
    if fmt == "csv":
        return (spark.read.schema(SCHEMAS[name]).option("header", True).option("multiLine", True)
                .option("escape", '"').option("nullValue", CSV_NULL_SENTINEL).csv(path))
    if fmt == "json":
        return spark.read.schema(SCHEMAS[name]).json(path)
    return spark.read.parquet(path)


def with_defaults(delivered: DataFrame, name: str, load_time: dt.datetime) -> DataFrame:
    """Project onto the declared schema; columns absent from the files take their
    default, while explicit NULLs stay NULL."""
    present = set(delivered.columns)
    cols = []
    for f in SCHEMAS[name].fields:
        if f.name in present:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
            continue
        default = DEFAULTS.get(name, {}).get(f.name)
        value = F.lit(load_time) if default == "load_time" else F.lit(default)
        cols.append(value.cast(f.dataType).alias(f.name))
    return delivered.select(cols)


def _reasons(checks: list[str], json_cols: list[str]) -> Column:
    rules = [F.when(F.col(c).isNotNull() & ~keys.is_uuid(F.col(c)), F.lit(f"uuid:{c}")) for c in checks]
    rules += [F.when(F.col(c).isNotNull() & ~jsontext.is_valid(F.col(c)), F.lit(f"json:{c}")) for c in json_cols]
    return F.array_compact(F.array(*rules))


def company_reasons() -> Column:
    """Why a company row can't be loaded; empty if it can."""
    return _reasons(["research_uuid", "team_id", "sample_master_agent_uuid"], ["team_members"])


def _split(df: DataFrame, reasons: Column) -> tuple[DataFrame, DataFrame]:
    tagged = df.withColumn("_reasons", reasons)
    rejected = (tagged.filter(F.size("_reasons") > 0)
                .withColumn("reason", F.array_join("_reasons", ",")).drop("_reasons"))
    return tagged.filter(F.size("_reasons") == 0).drop("_reasons"), rejected


def _lower_uuids(df: DataFrame, name: str) -> DataFrame:
    return df.withColumns({c: F.lower(c) for c in UUID_COLUMNS[name] if c in df.columns})


def company_file_load(delivered: DataFrame, load_time: dt.datetime) -> tuple[DataFrame, DataFrame]:
    """(bronze companies, quarantine). One row per research_uuid ignoring case: the
    latest ingested_at, ties to the greatest member list text (NULL lowest)."""
    name = "company_info_raw"
    typed = with_defaults(delivered, name, load_time)
    good, rejected = _split(typed, company_reasons())
    good = _lower_uuids(good, name)
    rest = [c for c in good.columns if c not in ("research_uuid", "ingested_at", "team_members")]
    latest = good.groupBy("research_uuid").agg(F.max(F.struct("ingested_at", "team_members", *rest)).alias("w"))
    loaded = latest.select("research_uuid", *[F.col(f"w.{c}").alias(c) for c in ["ingested_at", "team_members", *rest]])
    return loaded.select(*SCHEMAS[name].fieldNames()), rejected


def agent_file_load(delivered: DataFrame, load_time: dt.datetime) -> tuple[DataFrame, DataFrame]:
    """(agents, quarantine). One row per supabase_uuid ignoring case with UUIDs
    lower-cased and the cleaned contact lists decoded into ``emails_list`` and
    ``phones_list``; contacts are not renormalised."""
    name = "new_agents"
    typed = with_defaults(delivered, name, load_time)
    good, rejected = _split(typed, _reasons(["supabase_uuid", "team_id"], []))
    good = _lower_uuids(good, name)
    rest = [c for c in good.columns if c not in ("supabase_uuid", "updated_at")]
    latest = good.groupBy("supabase_uuid").agg(F.max(F.struct("updated_at", *rest)).alias("w"))
    loaded = latest.select("supabase_uuid", *[F.col(f"w.{c}").alias(c) for c in ["updated_at", *rest]])
    return (loaded.select(*SCHEMAS[name].fieldNames())
            .withColumn("emails_list", jsontext.string_array(F.col("email_clean")))
            .withColumn("phones_list", jsontext.string_array(F.col("phone_digits"))), rejected)
