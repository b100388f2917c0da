"""Company pages delivered as CSV text, one file to a row.

A delivery is read record by record, so that a broken one costs only itself. A line break ends a record if an even
number of quotes stands before it; the same holds for commas and fields. A bare empty field is NULL and a quoted one
is empty text, which Spark's own CSV reader can't tell apart in the same file that holds broken records.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterline.sources import files
from rosterline.sources.schemas import COMPANY_INFO_RAW

# Runs of text up to a line break or comma outside quotes. The possessive quantifiers keep long fields off the stack.
QUOTED = r'"[^"]*+"?+'
RECORD = rf'(?:[^"\n]++|{QUOTED})++'
FIELD = rf',((?:[^",]++|{QUOTED})*+)'
MOMENT = r"^\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(\.\d{1,6})? ?(Z|[+-]\d\d(:?\d\d)?)$"

RECORD_COLUMNS = ["file_name", "record", "record_text"]


def _plain(field: Column) -> Column:
    """A field without its quotes; NULL if it is bare and empty."""
    quoted = F.replace(F.substr(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"'))
    return F.when(field.startswith('"'), quoted).when(field != "", field)


def csv_records(deliveries: DataFrame) -> DataFrame:
    """``file_name``, ``record`` (its number in the file, from 1 after the header), ``record_text`` and ``fields`` of each
    record; ``fields`` is NULL if the text ends inside quotes."""
    found = deliveries.select("file_name", F.posexplode(F.regexp_extract_all("content", F.lit(RECORD), F.lit(0))).alias("record", "raw"))
    open_quote = (F.length("raw") - F.length(F.replace("raw", F.lit('"'), F.lit("")))) % 2 == 1
    text = F.when(open_quote, F.col("raw")).otherwise(F.regexp_replace("raw", r"\r$", ""))  # of a line end in two characters
    raw_fields = F.regexp_extract_all(F.concat(F.lit(","), F.col("record_text")), F.lit(FIELD), F.lit(1))
    return (found.withColumns({"record_text": text, "open_quote": open_quote})
            .filter((F.col("record") > 0) & (F.col("record_text") != ""))
            .select(*RECORD_COLUMNS, F.when(~F.col("open_quote"), F.transform(raw_fields, _plain)).alias("fields")))


def company_records(deliveries: DataFrame) -> DataFrame:
    """Records of company files under the declared schema, with an array of ``reasons`` why one can't be read."""
    names = COMPANY_INFO_RAW.fieldNames()
    whole = F.coalesce(F.size("fields") == len(names), F.lit(False))
    values = {name: F.when(whole, F.get("fields", F.lit(i))) for i, name in enumerate(names)}
    # An offset of hours alone, as some databases write it, gets its minutes.
    moment = F.regexp_replace(F.regexp_replace(values["ingested_at"], r" ?([+-]\d\d)$", "$1:00"), r" ?([+-]\d\d)(\d\d)$", "$1:$2")
    values["ingested_at"] = F.when(values["ingested_at"].rlike(MOMENT), moment.try_cast("timestamp"))
    reasons = F.array_compact(F.array(
        F.when(F.col("fields").isNull(), F.lit("open quote")),
        F.when(F.size("fields") != len(names), F.concat(F.lit("fields:"), F.size("fields").cast("string"))),
        F.when(whole & F.col("research_uuid").isNull(), F.lit("missing:research_uuid")),
        F.when(whole & F.col("ingested_at").isNull(), F.lit("timestamp:ingested_at"))))
    return deliveries.transform(csv_records).withColumns(values).withColumn("reasons", reasons).drop("fields")


def company_csv_load(deliveries: DataFrame, load_time: dt.datetime) -> tuple[DataFrame, DataFrame]:
    """(bronze companies, quarantine) of CSV files, given as ``file_name`` and ``content``. The quarantine holds the text of each
    rejected record with its file, its number there and the reasons."""
    records = company_records(deliveries).withColumn("reasons", F.concat("reasons", files.company_reasons()))
    rejected = records.filter(F.size("reasons") > 0).select(*RECORD_COLUMNS, F.array_join("reasons", ",").alias("reason"))
    loaded, _ = files.company_file_load(records.filter(F.size("reasons") == 0), load_time)
    return loaded, rejected
